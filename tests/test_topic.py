"""Log-record jobs against plain-Python versions over the archived topics, plus odd records."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, rows_of
from tillstream.operators import log
from tillstream.plans import topic
from tillstream.schemas import ENVELOPE_SCHEMA, INVOICE_SCHEMA
from tillstream.session import read_table
from tillstream.sources import read_log_archive

NUMBER_FIELDS = {"CreatedTime": "int", "TotalAmount": "num", "NumberOfItems": "int", "CGST": "num", "SGST": "num",
                 "CESS": "num", "ItemPrice": "num", "ItemQty": "int", "TotalValue": "num"}


def text_of(b):
    return None if b is None else bytes(b).decode("utf-8", "replace")


def kind_ok(name, v):
    """Whether a JSON value has an acceptable kind for the declared field ``name``."""
    if v is None:
        return True
    kind = NUMBER_FIELDS.get(name)
    if kind == "int":
        return isinstance(v, int) and not isinstance(v, bool)
    if kind == "num":
        return isinstance(v, (int, float)) and not isinstance(v, bool)
    if name == "DeliveryAddress":
        return isinstance(v, dict) and all(kind_ok(k, x) for k, x in v.items())
    if name == "InvoiceLineItems":
        return isinstance(v, list) and all(
            x is None or (isinstance(x, dict) and all(kind_ok(k, y) for k, y in x.items())) for x in v
        )
    return True


def reason_of(value):
    if value is None or bytes(value).decode("utf-8", "replace").strip(" \t\r\n") == "":
        return "null_value"
    try:
        text = bytes(value).decode("utf-8")
    except UnicodeDecodeError:
        return "bad_utf8"
    try:
        doc = json.loads(text)
    except ValueError:
        return "malformed_json"
    if not isinstance(doc, dict):
        return "malformed_json"
    declared = {f.name for f in INVOICE_SCHEMA.fields}
    if not all(kind_ok(k, v) for k, v in doc.items() if k in declared):
        return "bad_type"
    number = doc.get("InvoiceNumber")
    if number is None or number == "":
        return "no_invoice_number"
    return None


@pytest.fixture(scope="module")
def records(spark, tables):
    return read_table(spark, tables, "topic_log").collect()


def invoices_of(records):
    return [r for r in records if r.topic == log.INVOICE_TOPIC]


def test_quarantine_against_python(spark, tables, records):
    expected = []
    for r in invoices_of(records):
        reason = reason_of(r.value)
        if reason:
            expected.append((r.partition, r.offset, reason, text_of(r.value)))
    assert {e[2] for e in expected} >= {"null_value", "malformed_json", "no_invoice_number"}
    assert_same_rows([tuple(r) for r in topic.invoice_quarantine(spark, tables).collect()], expected)


def test_quarantine_on_made_up_records(spark):
    # Invented payloads covering every check, for this test only.
    values = {
        1: None, 2: b"   \r\n", 3: b'{"InvoiceNumber":"1","StoreID":"S\xff"}', 4: b'{"InvoiceNumber":"1",',
        5: b"[1,2]", 6: b'{"InvoiceNumber":"1","TotalAmount":"12.5"}', 7: b'{"InvoiceNumber":"1","NumberOfItems":2.5}',
        8: b'{"InvoiceNumber":"1","DeliveryAddress":"x"}', 9: b'{"InvoiceNumber":"1","InvoiceLineItems":{"a":1}}',
        10: b'{"InvoiceNumber":"1","InvoiceLineItems":[{"ItemQty":"two"}]}', 11: b'{"invoicenumber":"1"}',
        12: b'{"InvoiceNumber":""}', 13: b'{"InvoiceNumber":7,"LoyaltyTier":"gold"}', 14: b" {\"InvoiceNumber\":\"2\"}\r\n",
        15: b'{"InvoiceNumber":"3","InvoiceLineItems":[null]}', 16: b"",
        17: b'{"InvoiceNumber":"4"} tail', 18: b'{"InvoiceNumber":"5"}{"InvoiceNumber":"6"}', 19: b"null",
        20: b'"{not an object}"',
    }
    ts = dt.datetime(2026, 3, 1)
    rows = [(None, v, log.INVOICE_TOPIC, 0, o, ts, 0) for o, v in values.items()]
    df = spark.createDataFrame(rows, ENVELOPE_SCHEMA)
    got = {r.offset: r.reason for r in log.quarantine_split(df)[1].collect()}
    expected = {o: reason_of(v) for o, v in values.items() if reason_of(v)}
    assert got == expected
    assert got[3] == "bad_utf8" and got[10] == "bad_type" and 13 not in got and 15 not in got
    assert got[17] == got[18] == got[19] == got[20] == "malformed_json"


def test_payload_text_matches_python_decoding(spark, tables, records):
    expected = [(r.topic, r.partition, r.offset, text_of(r.value)) for r in records]
    assert_same_rows([tuple(r) for r in topic.topic_payload_text(spark, tables).collect()], expected)


def test_console_renderings(spark, tables, records):
    values = [(r.partition, r.offset, text_of(r.value) if r.value is not None else "null") for r in invoices_of(records)]
    assert_same_rows([tuple(r) for r in topic.topic_console_consume(spark, tables).collect()], values)
    tellers = [r for r in records if r.topic == log.TELLER_TOPIC]
    keyed = [
        (r.partition, r.offset, (text_of(r.key) if r.key is not None else "null") + ":" + (text_of(r.value) if r.value is not None else "null"))
        for r in tellers
    ]
    assert_same_rows([tuple(r) for r in topic.keyed_console_consume(spark, tables).collect()], keyed)
    counts = {}
    for r in tellers:
        k = text_of(r.key)
        counts[k] = counts.get(k, 0) + 1
    assert_same_rows([tuple(r) for r in topic.teller_branch_count(spark, tables).collect()], list(counts.items()))


def parsed_fields(value):
    """The three loyalty fields as Spark's permissive parser yields them."""
    try:
        doc = json.loads(bytes(value).decode("utf-8", "replace")) if value is not None else None
    except ValueError:
        doc = None
    if not isinstance(doc, dict):
        return None, None, None
    number = doc.get("InvoiceNumber")
    number = json.dumps(number) if isinstance(number, (int, float)) and not isinstance(number, bool) else number
    card = doc.get("CustomerCardNo")
    card = json.dumps(card) if isinstance(card, (int, float)) and not isinstance(card, bool) else card
    amount = doc.get("TotalAmount")
    amount = float(amount) if isinstance(amount, (int, float)) and not isinstance(amount, bool) else None
    return number, card, amount


def message(card, amount):
    body = {}
    if card is not None:
        body["CustomerCardNo"] = card
    if amount is not None:
        body["TotalAmount"] = amount
        body["EarnedLoyaltyPoints"] = amount * 0.2
    return body


def test_loyalty_notifications_against_python(spark, tables, records):
    expected = []
    for r in invoices_of(records):
        number, card, amount = parsed_fields(r.value)
        expected.append((r.partition, r.offset, number, message(card, amount)))
    got = [(r.partition, r.offset, r.key, json.loads(r.value)) for r in topic.loyalty_notifications(spark, tables).collect()]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert any(m == {} for *_, m in got)


def latest_python(records):
    best = {}
    for r in invoices_of(records):
        number, card, amount = parsed_fields(r.value)
        if number is None:
            continue
        rank = (r.timestamp, r.partition, r.offset)
        if number not in best or rank > best[number][0]:
            best[number] = (rank, card, amount)
    return best


def test_once_and_balance_against_python(spark, tables, records):
    best = latest_python(records)
    got = {r.key: json.loads(r.value) for r in topic.loyalty_notifications_once(spark, tables).collect()}
    assert got == {k: message(c, a) for k, (_, c, a) in best.items()}
    totals = {}
    for _, card, amount in best.values():
        if card is None or amount is None:
            continue
        n, t, p = totals.get(card, (0, 0.0, 0.0))
        totals[card] = (n + 1, t + amount, p + amount * 0.2)
    assert_same_rows(
        [tuple(r) for r in topic.customer_loyalty_balance(spark, tables).collect()],
        [(k, *v) for k, v in totals.items()],
    )


def test_archive_appends_only_new_offsets(spark, sf001, scratch):
    path = f"{scratch}/archive"
    source = read_table(spark, sf001, "topic_log")
    topic.archive_topics(spark, source, path)
    topic.archive_topics(spark, source, path)
    assert rows_of(read_log_archive(spark, path).select(*source.columns)) == rows_of(source)
    # Two invented records appended after the archive was taken.
    ends = source.groupBy("topic", "partition").agg(F.max("offset").alias("m")).orderBy("topic", "partition").first()
    new = spark.createDataFrame(
        [(b"k", b"v", ends.topic, ends.partition, ends.m + 1, dt.datetime(2026, 4, 1), 0),
         (None, b"", ends.topic, ends.partition, ends.m + 3, dt.datetime(2026, 4, 1), 0)],
        ENVELOPE_SCHEMA,
    )
    topic.archive_topics(spark, source.unionByName(new), path)
    assert rows_of(read_log_archive(spark, path).select(*source.columns)) == rows_of(source.unionByName(new))


def test_quarantine_tables_cover_every_record(spark, sf001, scratch):
    records = log.of_topic(read_table(spark, sf001, "topic_log"), log.INVOICE_TOPIC)
    clean, rejected = topic.quarantine_invoices(records, f"{scratch}/q")
    keys = sorted((r.partition, r.offset) for r in clean.select("partition", "offset").collect())
    keys += sorted((r.partition, r.offset) for r in rejected.select("partition", "offset").collect())
    assert sorted(keys) == sorted((r.partition, r.offset) for r in records.collect())
    assert clean.where(F.col("InvoiceNumber").isNull()).count() == 0
