"""Messages sent again are read once, and fields nobody declared are kept."""

from __future__ import annotations

import json

from tests.conftest import rows_of
from tillstream import streaming
from tillstream.operators import log
from tillstream.plans import streams, topic
from tillstream.schemas import ENVELOPE_SCHEMA, INVOICE_FIELDS
from tillstream.session import read_table
from tillstream.sinks.messages import MESSAGE_SCHEMA, each_message_once
from tillstream.sources import stream_log_archive


def test_batches_sent_again_are_read_once(spark, sf0001, scratch):
    read_table(spark, sf0001, "topic_log").repartition(3).write.parquet(f"{scratch}/log")
    for attempt in (1, 2, 3):
        records = stream_log_archive(spark, f"{scratch}/log", max_files_per_trigger=attempt)
        streaming.wait(streams.send_loyalty_job(records, f"{scratch}/sent", f"{scratch}/progress-{attempt}", streaming.AVAILABLE_NOW))
    got = each_message_once(spark.read.schema(MESSAGE_SCHEMA).parquet(f"{scratch}/sent"))
    assert [r.sent for r in got.select("sent").distinct().collect()] == [3]
    assert rows_of(got.drop("sent")) == rows_of(topic.loyalty_notifications(spark, sf0001))


def test_no_field_of_a_record_is_lost(spark, tables):
    parsed = {(r.partition, r.offset): r for r in topic.invoice_payload_parse(spark, tables).collect()}
    texts = {(r.partition, r.offset): r.text for r in topic.topic_payload_text(spark, tables).where(f"topic = '{log.INVOICE_TOPIC}'").collect()}
    want = {}
    for place, text in texts.items():
        try:
            value = json.loads(text or "")
        except ValueError:
            continue
        if isinstance(value, dict):
            want[place] = {k: v for k, v in value.items() if k not in INVOICE_FIELDS} or None
    got = {(r.partition, r.offset): r for r in streams.invoice_evolving_ingest(spark, tables).collect()}
    assert {k: r.extra and json.loads(r.extra) for k, r in got.items()} == want
    assert any(want.values())
    assert all(tuple(r)[2:-1] == tuple(parsed[k])[2:] for k, r in got.items())


def test_extra_fields_keep_their_names_and_values(spark):
    # Made-up records.
    values = ['{"StoreID": "A", "storeid": null, "new": {"x": [1, null]}, "n": 1.5}', '{"StoreID": "A"}', "{}", "[1]", '{"a": 1} x', ""]
    rows = [(None, v.encode(), log.INVOICE_TOPIC, 0, i, None, 0) for i, v in enumerate(values)]
    got = {r.offset: r.extra and json.loads(r.extra) for r in log.evolving_invoices(spark.createDataFrame(rows, ENVELOPE_SCHEMA)).collect()}
    assert got == {0: {"storeid": None, "new": {"x": [1, None]}, "n": 1.5}, 1: None, 2: None}


def test_a_topic_kept_as_a_folder_of_part_files_is_read_whole(spark, scratch):
    # Made-up records.
    rows = [(None, b'{"StoreID": "A", "new": 1}', log.INVOICE_TOPIC, 0, i, None, 0) for i in range(6)]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).repartition(3).write.parquet(f"{scratch}/full/topic_log.parquet")
    spark.createDataFrame([], ENVELOPE_SCHEMA).write.parquet(f"{scratch}/empty/topic_log.parquet")
    assert sorted(r.offset for r in streams.invoice_evolving_ingest(spark, f"{scratch}/full").collect()) == list(range(6))
    assert streams.loyalty_notifications_stream(spark, f"{scratch}/full").count() == 6
    assert streams.invoice_evolving_ingest(spark, f"{scratch}/empty").collect() == []
