"""Source and sink helpers: Kafka options, CSV null text, text output and changelog folding."""

from __future__ import annotations

import os
import shutil

from tillstream import sinks, sources
from tillstream.operators import survey as sv
from tillstream.sinks import changes as ch
from tillstream.sinks.keyed import read_keyed, update_keyed


def test_kafka_options_start_latest_unless_told():
    opts = sources.kafka_options("broker:9092", "pos-invoices")
    assert opts == {"kafka.bootstrap.servers": "broker:9092", "subscribe": "pos-invoices"}
    assert sources.kafka_options("b:1", "t", "earliest")["startingOffsets"] == "earliest"
    assert sinks.kafka_writer_options("b:1", "notifications") == {"kafka.bootstrap.servers": "b:1", "topic": "notifications"}


def test_csv_null_text_turns_rows_into_nulls(spark, scratch):
    path = os.path.join(scratch, "ages.csv")
    with open(path, "w", encoding="utf-8") as fh:
        fh.write("Age,Country\n31,A\nNA,A\n,B\n")
    as_text = sources.read_csv(spark, path)
    assert sorted((r.Age or "", r.Country) for r in as_text.collect()) == [("", "B"), ("31", "A"), ("NA", "A")]
    nulls = sources.read_csv(spark, path, null_value="NA")
    assert sum(r.Age is None for r in nulls.collect()) == 2
    assert [r.Country for r in sv.under_age(nulls, 40).collect()] == ["A"]


def test_changelog_keeps_each_keys_latest_batch(spark):
    changes = spark.createDataFrame(
        [("a", 1, 0), ("b", 2, 0), ("a", 5, 1), ("a", 5, 1), (None, 3, 2)], "k string, n bigint, batch_id bigint"
    )
    got = sorted((r.k or "", r.n) for r in ch.latest_from_changelog(changes, ["k"]).collect())
    assert got == [("", 3), ("a", 5), ("b", 2)]


def test_versioned_table_reads_latest_complete_version(spark, scratch):
    path = os.path.join(scratch, "table")
    assert sinks.read_current_version(spark, path) is None
    sinks.write_next_version(spark.createDataFrame([(1,)], "x int"), path)
    sinks.write_next_version(spark.createDataFrame([(2,)], "x int"), path)
    os.makedirs(os.path.join(path, "version=3"))
    assert [r.x for r in sinks.read_current_version(spark, path).collect()] == [2]
    sinks.write_next_version(spark.createDataFrame([(4,)], "x int"), path)
    assert [r.x for r in sinks.read_current_version(spark, path).collect()] == [4]


def test_command_line_runs_a_job(spark, sf0001, scratch):
    from tillstream.__main__ import main

    out = os.path.join(scratch, "counts")
    main(["feed.invoice_store_count", sf0001, out])
    written = spark.read.parquet(out)
    assert written.columns == ["StoreID", "count"] and written.count() > 0


def test_batch_writer_never_rewrites_and_skips_replays(spark, scratch):
    path = os.path.join(scratch, "changes")
    write = ch.changelog_writer(path, ["k"])
    first = spark.createDataFrame([("a", 1)], "k string, n bigint")
    os.makedirs(os.path.join(path, "era=0", "batch_id=0", "attempt=left-by-a-failed-run"))
    write(first, 0)
    write(spark.createDataFrame([("a", 99)], "k string, n bigint"), 0)
    write(spark.createDataFrame([("a", 2), ("b", 1)], "k string, n bigint"), 1)
    assert len(os.listdir(os.path.join(path, "era=0", "batch_id=0"))) == 2
    log = ch.read_changelog(spark, path, first.schema)
    assert sorted((r.k, r.n, r.batch_id) for r in log.collect()) == [("a", 1, 0), ("a", 2, 1), ("b", 1, 1)]
    assert sorted(tuple(r) for r in ch.latest_from_changelog(log, ["k"]).collect()) == [("a", 2), ("b", 1)]
    assert sorted(tuple(r) for r in ch.read_snapshot(spark, path, first.schema).collect()) == [("a", 2), ("b", 1)]


def test_reading_a_changelog_opens_no_more_after_many_batches(spark, scratch):
    path = os.path.join(scratch, "changes")
    write = ch.changelog_writer(path, ["k"], era_batches=3)
    for i in range(11):
        write(spark.createDataFrame([(f"k{i % 4}", i), (None, -i)], "k string, n int").coalesce(1), i)
        log = ch.read_changelog(spark, path, "k string, n int")
        now = {r.k: r.n for r in ch.latest_from_changelog(log, ["k"]).collect()}
        assert now == {None: -i} | {f"k{j % 4}": j for j in range(i + 1)}
        assert len({f.rsplit("/attempt", 1)[0] for f in log.inputFiles()}) <= 4
    shutil.rmtree(os.path.join(path, "era=0"))  # as a retention job would
    assert ch.latest_from_changelog(ch.read_changelog(spark, path, "k string, n int"), ["k"]).count() == 5


def test_an_update_rewrites_only_the_buckets_it_touches(spark, scratch):
    path, schema = os.path.join(scratch, "table"), "k string, n int"
    merge = lambda old, new: new.unionByName(old.join(new.select("k"), "k", "left_anti"))
    rows = lambda pairs: spark.createDataFrame(pairs, schema)
    table = update_keyed(rows([(f"k{i}", i) for i in range(200)]), path, "k", merge, schema, buckets=8)
    before = set(table.inputFiles())
    table = update_keyed(rows([("k5", -5)]), path, "k", merge, schema)
    assert {r.k: r.n for r in table.collect()} == {f"k{i}": -5 if i == 5 else i for i in range(200)}
    folders = lambda files: {f.rsplit("/", 1)[0] for f in files}
    assert len(folders(before)) == 8 and len(folders(table.inputFiles()) - folders(before)) == 1
    assert len(folders(read_keyed(spark, path, schema, near=rows([("k5", 0)]), key="k").inputFiles())) == 1
    os.makedirs(os.path.join(path, "version=3"))  # left by a run that failed
    table = update_keyed(rows([]), path, "k", merge, schema)
    assert table.count() == 200
    assert update_keyed(rows([]), os.path.join(scratch, "none"), "k", merge, schema).count() == 0
