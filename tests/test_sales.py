"""Hourly sales: any split into batches, restarts and replaced invoices give the same totals."""

from __future__ import annotations

import datetime as dt
import json

from tests.conftest import assert_same_rows, rows_of
from tillstream.operators import log
from tillstream.plans import streams
from tillstream.session import read_table
from tillstream.sources import stream_log_archive


def plain_totals(spark, folder):
    """The same totals by a batch parse and plain Python."""
    best = {}
    records = log.of_topic(read_table(spark, folder, "topic_log"), log.INVOICE_TOPIC)
    for r in log.with_invoice(records).where("invoice.InvoiceNumber IS NOT NULL").select("timestamp", "partition", "offset", "invoice").collect():
        order = (r.timestamp, r.partition, r.offset)
        if r.invoice.InvoiceNumber not in best or order > best[r.invoice.InvoiceNumber][0]:
            best[r.invoice.InvoiceNumber] = order, r.invoice
    totals = {}
    for _, i in best.values():
        if i.CreatedTime is not None:
            n, total, tax = totals.get((i.StoreID, i.CreatedTime // 3_600_000), (0, 0.0, 0.0))
            more = (i.CGST or 0) + (i.SGST or 0) + (i.CESS or 0)
            totals[i.StoreID, i.CreatedTime // 3_600_000] = n + 1, total + (i.TotalAmount or 0), tax + more
    hour = lambda h: dt.datetime.fromtimestamp(h * 3600)
    return [(store, hour(h), *values) for (store, h), values in totals.items()]


def test_totals_equal_plain_python(spark, tables):
    assert_same_rows([tuple(r) for r in streams.store_hourly_sales(spark, tables).collect()], plain_totals(spark, tables))


def test_batches_and_restarts_do_not_change_the_totals(spark, sf0001, scratch):
    rows = read_table(spark, sf0001, "topic_log").orderBy("value")
    archive = f"{scratch}/archive"
    rows.limit(400).repartition(3).write.parquet(archive)
    for _ in range(2):
        streams.run_hourly_sales(stream_log_archive(spark, archive, max_files_per_trigger=1), scratch)
        rows.offset(400).repartition(2).write.mode("ignore" if _ else "append").parquet(archive)
    streams.run_hourly_sales(stream_log_archive(spark, archive), scratch)
    assert_same_rows([tuple(r) for r in streams.read_hourly_sales(spark, f"{scratch}/sales").collect()], plain_totals(spark, sf0001))


def test_a_replaced_invoice_moves_its_amounts(spark, scratch):
    # Made-up records of one invoice: its second version names another store, and an older one arrives last.
    def publish(offset, second, **fields):
        value = json.dumps({"InvoiceNumber": "1", "CreatedTime": 7_200_001, "TotalAmount": 10.0, "CGST": 1.5, **fields})
        row = (None, value.encode(), log.INVOICE_TOPIC, 0, offset, dt.datetime(2026, 3, 1, 0, 0, second), 0)
        spark.createDataFrame([row], streams.ENVELOPE_SCHEMA).write.mode("append").parquet(f"{scratch}/archive")
        streams.run_hourly_sales(stream_log_archive(spark, f"{scratch}/archive"), scratch)
        return [(r.StoreID, r.invoices, r.total_amount, r.tax) for r in streams.read_hourly_sales(spark, f"{scratch}/sales").collect()]

    assert publish(1, 10, StoreID="A") == [("A", 1, 10.0, 1.5)]
    assert publish(2, 20, StoreID="B", TotalAmount=12.0) == [("B", 1, 12.0, 1.5)]
    assert publish(3, 15, StoreID="C") == [("B", 1, 12.0, 1.5)]
    assert publish(4, 30, CreatedTime=None) == []


def test_text_after_an_object_counts_for_no_store(spark):
    value = b'{"StoreID": "S1"}'  # made-up records
    rows = [(None, value + more, log.INVOICE_TOPIC, 0, i, None, 0) for i, more in enumerate([b"", b" x", b"]", b"}", b", \"w\": 1", b"\r\n"])]
    assert [r[0] for r in rows_of(streams.store_keys(spark.createDataFrame(rows, streams.ENVELOPE_SCHEMA)))].count("S1") == 2
