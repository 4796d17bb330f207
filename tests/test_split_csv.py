"""CSV rows are the same whether one task reads a file or many do."""

from __future__ import annotations

import csv
import random

import pytest

from tillstream.sources import read_csv
from tillstream.sources.split_csv import csv_records


@pytest.fixture()
def small_ranges(spark):
    """Files are read in ranges of some hundred bytes."""
    names = ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")
    before = {n: spark.conf.get(n) for n in names}
    for n in names:
        spark.conf.set(n, "300")
    yield
    for n, v in before.items():
        spark.conf.set(n, v)


def test_rows_with_line_breaks_are_read_by_many_tasks(spark, scratch, small_ranges):
    # Made-up answers with quotes, commas and line breaks, some longer than several ranges.
    rng = random.Random(4)
    parts = ["a", "b c", ",", '"', "\n", "\n\n", "é", "x" * 90, " "]
    rows = [(str(i), "".join(rng.choice(parts) for _ in range(rng.choice([1, 3, 30]))), rng.choice(["", "NA", "end"])) for i in range(700)]
    for name, own in (("a.csv", rows[:600]), ("b.csv", rows[600:]), ("c.csv", [])):
        with open(f"{scratch}/{name}", "w", newline="", encoding="utf-8") as file:
            csv.writer(file, lineterminator="\r\n" if name == "b.csv" else "\n").writerows([("id", "text", "last"), *own])
    table = read_csv(spark, scratch, infer_schema=True)
    assert [t for _, t in table.dtypes] == ["int", "string", "string"]
    assert table.rdd.getNumPartitions() > 50
    got = sorted((r.id, r.text, r.last) for r in table.collect())
    whole = spark.read.options(header="true", quote='"', escape='"', multiLine="true", inferSchema="true").csv(scratch)
    assert got == sorted((r.id, r.text, r.last) for r in whole.collect())
    assert [t for _, t, _ in got] == [text for _, text, _ in rows]


def test_records_of_a_header_alone(spark, scratch):
    with open(f"{scratch}/a.csv", "w") as file:
        file.write('"a","b\nc"\n')
    assert csv_records(spark, scratch).count() == 0
    assert read_csv(spark, scratch).columns == ["a", "b\nc"]
