"""Jobs that stop, fail or run again: nothing is lost, nothing delivered twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import rows_of
from tillstream import streaming
from tillstream.operators import invoices as inv
from tillstream.plans import feed, groups, streams
from tillstream.session import read_table


def test_subscription_delivers_once_what_arrived_while_it_was_down(spark, sf0001, scratch):
    archive, out, checkpoint = f"{scratch}/archive", f"{scratch}/out", f"{scratch}/checkpoint"
    source = read_table(spark, sf0001, "topic_log")
    source.write.parquet(f"{archive}/part1")

    def run() -> int:
        records = spark.readStream.schema(source.schema).option("recursiveFileLookup", "true").parquet(archive)
        known = spark.read.option("recursiveFileLookup", "true").schema(source.schema).parquet(archive)
        streaming.wait(streams.latest_subscription_job(known, records, out, checkpoint, streaming.AVAILABLE_NOW))
        return spark.read.schema(source.schema).parquet(out).count()

    assert run() == 0
    source.withColumn("offset", F.col("offset") + 1_000_000).write.parquet(f"{archive}/part2")
    assert run() == source.count()
    assert run() == source.count()


def test_line_items_catch_up_after_a_run_that_died_between_the_tables(spark, sf0001, scratch):
    landed = read_table(spark, sf0001, "invoice_feed")
    files = sorted(r.landing_file for r in landed.select("landing_file").distinct().collect())
    early, late = landed.where(F.col("landing_file") == files[0]), landed.where(F.col("landing_file") != files[0])
    invoices, lines = f"{scratch}/invoices", f"{scratch}/lines"
    feed.upsert_line_items(spark, invoices, lines, early)
    feed.upsert_invoices(spark, invoices, late)  # the run ends here, before it writes the lines
    again = feed.upsert_line_items(spark, invoices, lines, early.limit(1))
    assert rows_of(again) == rows_of(inv.current_line_items(inv.current_invoices(landed)))


def test_tied_copies_of_an_invoice_in_separate_runs(spark, sf0001, scratch):
    one = read_table(spark, sf0001, "invoice_feed").where("size(InvoiceLineItems) > 0 AND StoreID IS NOT NULL AND InvoiceNumber IS NOT NULL").limit(1)
    one = spark.createDataFrame(one.collect(), one.schema)
    invoices, lines = f"{scratch}/invoices", f"{scratch}/lines"
    feed.upsert_line_items(spark, invoices, lines, one.withColumn("StoreID", F.lit(None).cast("string")))
    table = feed.upsert_line_items(spark, invoices, lines, one)
    assert table.where("StoreID IS NULL").isEmpty()


def test_a_group_resumes_where_its_last_round_ended(spark, sf0001, scratch):
    commits, records = read_table(spark, sf0001, "offset_commits"), read_table(spark, sf0001, "topic_log")
    kept = f"{scratch}/commits"
    first = groups.consume_round(spark, commits, records, kept, f"{scratch}/first")
    assert first.count() > 0
    assert groups.consume_round(spark, commits, records, kept, f"{scratch}/second").count() == 0
    newer = records.withColumn("offset", F.col("offset") + 1_000_000)
    third = groups.consume_round(spark, commits, records.union(newer), kept, f"{scratch}/third")
    assert third.where("offset < 1000000").isEmpty() and third.count() > 0


def test_a_failed_read_commits_nothing(spark, sf0001, scratch):
    commits, records = read_table(spark, sf0001, "offset_commits"), read_table(spark, sf0001, "topic_log")
    records.limit(1).write.parquet(f"{scratch}/taken")  # a path in use makes the delivery fail
    with pytest.raises(Exception):
        groups.consume_round(spark, commits, records, f"{scratch}/commits", f"{scratch}/taken")
    assert not os.path.exists(f"{scratch}/commits")
