"""Invoice operators on rows the tests build (odd rows included) and brute-force checks."""

from __future__ import annotations

import datetime as dt
import json
from decimal import ROUND_HALF_UP, Decimal

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tillstream.functions.json import parse_json
from tillstream.operators import invoices as inv
from tillstream.plans import feed
from tillstream.schemas import INVOICE_FIELDS, INVOICE_SCHEMA, LANDED_INVOICE_SCHEMA
from tillstream.session import read_table

T0 = dt.datetime(2026, 3, 1, 10, 0, 0)


def invoice(number, items, address=None, **kw):
    row = {f: None for f in INVOICE_FIELDS}
    row.update(InvoiceNumber=number, InvoiceLineItems=items, DeliveryAddress=address, StoreID="STR0001")
    row.update(kw)
    return row


def landed(spark, rows):
    full = []
    for r, file, at in rows:
        d = dict(r)
        d.update(landing_file=file, landed_at=at)
        full.append(tuple(d[f.name] for f in LANDED_INVOICE_SCHEMA.fields))
    return spark.createDataFrame(full, LANDED_INVOICE_SCHEMA)


ITEM = ("A1", "soap", 2.5, 2, 5.0)


def test_flatten_keeps_null_elements_and_drops_empty_arrays(spark):
    rows = [
        (invoice("1", [ITEM, None], ("l", "Pune", "MH", "0411", None)), "f1", T0),
        (invoice("2", []), "f1", T0),
        (invoice("3", None), "f1", T0),
        (invoice("4", [ITEM]), "f1", T0),
    ]
    flat = inv.flatten_invoices(landed(spark, rows))
    got = [(r.InvoiceNumber, r.City, r.PinCode, r.ItemCode) for r in flat.collect()]
    assert sorted(got, key=str) == sorted([("1", "Pune", "0411", "A1"), ("1", "Pune", "0411", None), ("4", None, None, "A1")], key=str)
    assert flat.columns == inv.FILE_HEADER + inv.FLAT_ADDRESS + inv.ITEM_FIELDS


def test_line_positions_are_one_based_and_count_every_element(spark):
    rows = [(invoice("1", [ITEM, None, ITEM]), "f", T0), (invoice("2", None), "f", T0)]
    got = [(r.InvoiceNumber, r.line_no, r.ItemCode) for r in inv.line_positions(landed(spark, rows)).collect()]
    assert sorted(got, key=str) == sorted([("1", 1, "A1"), ("1", 2, None), ("1", 3, "A1")], key=str)


def test_current_invoice_is_latest_landing_then_greatest_file(spark):
    rows = [
        (invoice("1", [ITEM], TotalAmount=1.0), "f1", T0),
        (invoice("1", [ITEM], TotalAmount=2.0), "f2", T0),
        (invoice("1", [ITEM], TotalAmount=3.0), "f0", T0 + dt.timedelta(hours=1)),
        (invoice(None, [ITEM], TotalAmount=9.0), "f9", T0),
        (invoice("2", [ITEM], TotalAmount=4.0), "f1", T0),
        (invoice("2", [ITEM], TotalAmount=4.0), "f1", T0),
    ]
    got = {r.InvoiceNumber: r.TotalAmount for r in inv.current_invoices(landed(spark, rows)).collect()}
    assert got == {"1": 3.0, "2": 4.0}


def test_merging_in_runs_equals_one_run_and_reruns_change_nothing(spark, sf001):
    feed_df = read_table(spark, sf001, "invoice_feed")
    files = sorted(r.landing_file for r in feed_df.select("landing_file").distinct().collect())
    once = rows_of(inv.current_invoices(feed_df))
    current = None
    for chunk in (files[: len(files) // 2], files[len(files) // 2:]):
        current = inv.merge_invoices(current, feed_df.where(F.col("landing_file").isin(chunk)))
    assert rows_of(current) == once
    again = inv.merge_invoices(current, feed_df)
    assert rows_of(again) == once


def test_line_item_merge_replaces_and_deletes_lines(spark):
    first = landed(spark, [(invoice("1", [ITEM, ITEM, ITEM]), "f1", T0), (invoice("2", [ITEM]), "f1", T0)])
    current = inv.merge_invoices(None, first)
    lines = inv.merge_line_items(None, first, current)
    correction = landed(spark, [(invoice("1", [("B2", "x", 1.0, 1, 1.0)]), "f2", T0 + dt.timedelta(hours=1))])
    lines2 = inv.merge_line_items(lines, correction, inv.merge_invoices(current, correction))
    got = sorted((r.InvoiceNumber, r.line_no, r.ItemCode) for r in lines2.collect())
    assert got == [("1", 1, "B2"), ("2", 1, "A1")]
    expected = rows_of(inv.current_line_items(inv.merge_invoices(current, correction)))
    assert rows_of(lines2) == expected


def test_total_check_against_python(spark, tables):
    rows = read_table(spark, tables, "invoice_feed").collect()
    expected = []
    for r in rows:
        items = r.InvoiceLineItems
        total = 0.0
        for x in items or []:
            if x is not None and x.TotalValue is not None:
                total += x.TotalValue
        count = len(items) if items is not None else 0
        amount_ok = r.TotalAmount is not None and abs(r.TotalAmount - total) <= 0.005
        count_ok = r.NumberOfItems is not None and r.NumberOfItems == count
        if not (amount_ok and count_ok):
            expected.append((r.InvoiceNumber, r.landing_file, r.TotalAmount, total, r.NumberOfItems, count, amount_ok, count_ok))
    assert expected
    assert_same_rows([tuple(r) for r in feed.invoice_total_check(spark, tables).collect()], expected)


def test_line_value_check_against_python(spark, tables):
    expected = []
    for r in read_table(spark, tables, "invoice_feed").collect():
        for pos, x in enumerate(r.InvoiceLineItems or [], start=1):
            if x is None:
                continue
            exp = None
            if x.ItemPrice is not None and x.ItemQty is not None:
                exp = float(Decimal(repr(x.ItemPrice * x.ItemQty)).quantize(Decimal("0.01"), ROUND_HALF_UP))
            if exp is None or x.TotalValue is None or abs(exp - x.TotalValue) > 0.005:
                expected.append((r.InvoiceNumber, pos, x.ItemCode, x.ItemPrice, x.ItemQty, x.TotalValue, exp))
    assert expected
    assert_same_rows([tuple(r) for r in feed.line_value_check(spark, tables).collect()], expected)


def test_late_arrivals_threshold_is_strict(spark):
    created = int(T0.replace(tzinfo=dt.timezone.utc).timestamp() * 1000)
    at = T0.replace(tzinfo=dt.timezone.utc).astimezone(dt.timezone.utc).replace(tzinfo=None)
    rows = [
        (invoice("exact", [], CreatedTime=created), "f", at + dt.timedelta(hours=1)),
        (invoice("late", [], CreatedTime=created), "f", at + dt.timedelta(hours=1, seconds=1, microseconds=999)),
        (invoice("early", [], CreatedTime=created), "f", at - dt.timedelta(hours=3)),
        (invoice("none", [], CreatedTime=None), "f", at + dt.timedelta(days=3)),
    ]
    got = [(r.InvoiceNumber, r.delay_seconds) for r in inv.late_arrivals(landed(spark, rows)).collect()]
    assert got == [("late", 3601)]


def test_distinct_card_estimates_within_five_percent(spark, sf001):
    df = read_table(spark, sf001, "invoice_feed")
    exact = {r.StoreID: r.n for r in df.groupBy("StoreID").agg(F.countDistinct("CustomerCardNo").alias("n")).collect()}
    est = {r.StoreID: r.est_cards for r in feed.approx_distinct_cards(spark, sf001).collect()}
    assert est.keys() == exact.keys()
    for store, n in exact.items():
        assert abs(est[store] - n) <= 0.05 * n, (store, est[store], n)


def test_publish_round_trips_and_writes_nulls(spark, sf001):
    out = feed.invoice_publish(spark, sf001)
    back = out.select("key", parse_json(F.col("value").cast("string"), INVOICE_SCHEMA).alias("i")).select("key", "i.*")
    original = read_table(spark, sf001, "invoice_feed").select(F.col("InvoiceNumber").alias("key"), *INVOICE_FIELDS)
    assert rows_of(back) == rows_of(original)
    sample = json.loads(out.where(F.col("key").isNotNull()).first().value.decode("utf-8"))
    assert set(sample) == set(INVOICE_FIELDS)


def test_upsert_table_versions_and_reruns(spark, sf001, scratch):
    feed_df = read_table(spark, sf001, "invoice_feed")
    files = sorted(r.landing_file for r in feed_df.select("landing_file").distinct().collect())
    table = f"{scratch}/invoices"
    feed.upsert_invoices(spark, table, feed_df.where(F.col("landing_file").isin(files[:3])))
    feed.upsert_invoices(spark, table, feed_df)
    again = feed.upsert_invoices(spark, table, feed_df)
    assert rows_of(again) == rows_of(inv.current_invoices(feed_df))
    work = f"{scratch}/lines"
    feed.upsert_line_items(spark, f"{work}/inv", f"{work}/lines", feed_df.where(F.col("landing_file").isin(files[:3])))
    lines = feed.upsert_line_items(spark, f"{work}/inv", f"{work}/lines", feed_df)
    assert rows_of(lines) == rows_of(inv.current_line_items(inv.current_invoices(feed_df)))


def test_published_invoices_are_records_of_the_invoice_topic(spark, sf001):
    published = feed.invoice_publish(spark, sf001)
    assert published.count() == read_table(spark, sf001, "invoice_feed").count()
    assert dict(published.dtypes) == {"key": "string", "value": "binary"}
