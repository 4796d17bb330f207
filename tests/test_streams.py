"""Streaming jobs: stream results equal batch results, and restarts neither repeat nor lose rows."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillstream import streaming
from tillstream.operators import invoices as inv
from tillstream.operators import log
from tillstream.operators import words as wd
from tillstream.plans import streams, topic
from tillstream.schemas import INVOICE_FIELDS
from tillstream.session import read_table
from tillstream.sinks import publish_to_archive
from tillstream.sinks.changes import read_snapshot
from tillstream.sources import stream_json_files, stream_lines, stream_log_archive


def invoice_doc(n, items):
    # Made-up invoice documents for this test only.
    d = {f: None for f in INVOICE_FIELDS}
    d.update(InvoiceNumber=str(n), StoreID="STR0001", InvoiceLineItems=items, CreatedTime=1772323200000 + n)
    return d


ITEM = {"ItemCode": "A1", "ItemDescription": "soap", "ItemPrice": 2.5, "ItemQty": 2, "TotalValue": 5.0}


def land_file(folder, name, docs):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        for d in docs:
            fh.write(json.dumps(d) + "\n")


def run(query):
    streaming.wait(query, 300)


def test_file_flatten_restarts_without_duplicates(spark, scratch):
    drop, out, chk = f"{scratch}/drop", f"{scratch}/out", f"{scratch}/chk"
    land_file(drop, "landing/d1/a.json", [invoice_doc(1, [ITEM, None]), invoice_doc(2, [])])
    run(streams.flatten_invoice_files_job(spark, drop, out, chk, streaming.AVAILABLE_NOW, 1))
    run(streams.flatten_invoice_files_job(spark, drop, out, chk, streaming.AVAILABLE_NOW, 1))
    assert streams.read_flat_lines(spark, out).count() == 2
    land_file(drop, "landing/d2/b.json", [invoice_doc(3, [ITEM]), invoice_doc(3, [ITEM])])
    run(streams.flatten_invoice_files_job(spark, drop, out, chk, streaming.AVAILABLE_NOW, 1))
    got = sorted(((r.InvoiceNumber, r.ItemCode) for r in streams.read_flat_lines(spark, out).collect()), key=str)
    assert got == sorted([("1", "A1"), ("1", None), ("3", "A1"), ("3", "A1")], key=str)


def test_ingest_names_source_files_and_takes_each_once(spark, scratch):
    drop, out, chk = f"{scratch}/drop", f"{scratch}/table", f"{scratch}/chk"
    land_file(drop, "landing/d1/a.json", [invoice_doc(1, [ITEM])])
    run(streams.ingest_invoice_files_job(spark, drop, out, chk, streaming.AVAILABLE_NOW))
    land_file(drop, "landing/d1/b.json", [invoice_doc(2, None), invoice_doc(2, None)])
    run(streams.ingest_invoice_files_job(spark, drop, out, chk, streaming.AVAILABLE_NOW))
    run(streams.ingest_invoice_files_job(spark, drop, out, chk, streaming.AVAILABLE_NOW))
    got = sorted((r.InvoiceNumber, r.landing_file) for r in spark.read.parquet(out).collect())
    assert got == [("1", "landing/d1/a.json"), ("2", "landing/d1/b.json"), ("2", "landing/d1/b.json")]


def test_word_count_carries_counts_over_restart(spark, scratch):
    src, snap, chk = f"{scratch}/lines", f"{scratch}/counts", f"{scratch}/chk"
    os.makedirs(src)
    with open(f"{src}/1.txt", "w") as fh:
        fh.write("a b  a\n\n")
    run(streams.word_count_job(stream_lines(spark, src), snap, chk, streaming.AVAILABLE_NOW))
    with open(f"{src}/2.txt", "w") as fh:
        fh.write("b a\n")
    run(streams.word_count_job(stream_lines(spark, src), snap, chk, streaming.AVAILABLE_NOW))
    got = {r.word: r["count"] for r in read_snapshot(spark, snap, "word string, count bigint").collect()}
    assert got == {"a": 3, "b": 2, "": 2}
    changes, chk2 = f"{scratch}/changes", f"{scratch}/chk2"
    for _ in range(2):
        run(streams.word_count_job(stream_lines(spark, src), changes, chk2, streaming.AVAILABLE_NOW, output_mode="update"))
    got = {r.word: r["count"] for r in streams.read_running_counts(spark, changes, "word", "count").collect()}
    assert got == {"a": 3, "b": 2, "": 2}


def split_archive(spark, sf001, folder):
    """The topic archive written as several files, so a stream sees several batches."""
    read_table(spark, sf001, "topic_log").repartition(4).write.parquet(folder)


def test_running_counts_survive_restart_and_match_batch(spark, sf001, scratch):
    arch, changes, chk = f"{scratch}/archive", f"{scratch}/changes", f"{scratch}/chk"
    split_archive(spark, sf001, arch)
    for _ in range(2):
        stream = stream_log_archive(spark, arch, max_files_per_trigger=1)
        run(streams.running_count_job(streams.branch_keys(stream), "branch", "records", changes, chk, streaming.AVAILABLE_NOW))
    got = streams.read_running_counts(spark, changes, "branch", "records")
    assert rows_of(got) == rows_of(topic.teller_branch_count(spark, sf001))
    stores = streams.store_running_invoice_count(spark, sf001)
    batch = streams.store_keys(read_table(spark, sf001, "topic_log")).groupBy("StoreID").count()
    assert rows_of(stores) == rows_of(batch)


def test_topic_streams_equal_batch(spark, sf001, scratch):
    arch = f"{scratch}/archive"
    split_archive(spark, sf001, arch)
    out, chk = f"{scratch}/loyalty", f"{scratch}/chk1"
    for _ in range(2):
        run(streams.loyalty_notifications_job(stream_log_archive(spark, arch, max_files_per_trigger=2), out, chk, streaming.AVAILABLE_NOW))
    got = spark.read.schema(streams.NOTIFICATION_OUT_SCHEMA).parquet(out)
    assert rows_of(got) == rows_of(topic.loyalty_notifications(spark, sf001))
    flat = streams.invoice_topic_flatten(spark, sf001)
    parsed = log.with_invoice(log.of_topic(read_table(spark, sf001, "topic_log"), log.INVOICE_TOPIC)).select("invoice.*")
    assert rows_of(flat) == rows_of(inv.flatten_invoices(parsed, inv.TOPIC_HEADER))


def test_latest_subscription_reads_only_new_records(spark, sf001, scratch):
    arch, out, chk = f"{scratch}/archive", f"{scratch}/out", f"{scratch}/chk"
    source = read_table(spark, sf001, "topic_log")
    source.write.parquet(f"{arch}/part1")
    ends = log.partition_bounds(source)
    newer = source.withColumn("offset", F.col("offset") + F.lit(1_000_000))
    newer.write.parquet(f"{arch}/part2")
    stream = spark.readStream.schema(source.schema).option("recursiveFileLookup", "true").parquet(arch)
    run(streaming.start(streams.latest_subscription(stream, ends), chk, fmt="parquet", path=out, trigger=streaming.AVAILABLE_NOW))
    assert rows_of(spark.read.parquet(out).select(*source.columns)) == rows_of(newer)


def test_word_count_batch_equals_stream(spark, sf001):
    lines_df = read_table(spark, sf001, "socket_lines")
    assert rows_of(streams.streaming_word_count(spark, sf001)) == rows_of(wd.token_counts(lines_df))


def test_streamed_records_publish_to_an_archive_by_topic(spark, sf001, scratch):
    arch = f"{scratch}/archive"
    split_archive(spark, sf001, arch)
    messages = log.loyalty_notifications(log.of_topic(stream_log_archive(spark, arch), log.INVOICE_TOPIC))
    run(publish_to_archive(messages, f"{scratch}/published", "notifications", f"{scratch}/chk", streaming.AVAILABLE_NOW))
    published = spark.read.parquet(f"{scratch}/published")
    assert published.select("topic").distinct().collect()[0].topic == "notifications"
    assert published.count() == log.of_topic(read_table(spark, sf001, "topic_log"), log.INVOICE_TOPIC).count()


def test_json_stream_infers_a_schema_when_none_is_given(spark, scratch):
    drop = f"{scratch}/drop"
    land_file(drop, "a/x.json", [invoice_doc(1, [ITEM])])
    stream = stream_json_files(spark, drop, sampling_ratio=0.5)
    assert stream.isStreaming and "InvoiceLineItems" in stream.columns


def test_latest_subscription_job_over_a_finished_archive_reads_nothing(spark, sf001):
    out = streams.topic_latest_subscribe(spark, sf001)
    assert out.count() == 0
    assert out.columns == ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]
