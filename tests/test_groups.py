"""Consumer-group operators on commit histories the tests build, and a plain-Python resume."""

from __future__ import annotations

import datetime as dt

from tests.conftest import assert_same_rows
from tillstream.operators import offsets
from tillstream.plans import groups
from tillstream.schemas import COMMIT_SCHEMA, ENVELOPE_SCHEMA
from tillstream.session import read_table

T = dt.datetime(2026, 3, 1)


def log_rows(spark, offsets_by_partition):
    rows = [
        (None, f"v{o}".encode(), "t", p, o, T, 0)
        for p, offs in offsets_by_partition.items()
        for o in offs
    ]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def commit_rows(spark, rows):
    return spark.createDataFrame(
        [(g, "t", p, o, T + dt.timedelta(minutes=m), "") for g, p, o, m in rows], COMMIT_SCHEMA
    )


def test_shift_clamps_to_log_and_starts_unknown_partitions_at_lo(spark):
    log_df = log_rows(spark, {0: range(100, 110), 1: range(50, 53)})
    commits = commit_rows(spark, [("g", 0, 101, 1), ("g", 0, 109, 2), ("h", 0, 5000, 1)])
    positions = offsets.reset_by_shift(commits, log_df, -2)
    replayed = offsets.shared_replay(positions, log_df)
    assert sorted((r.partition, r.offset, r.groups) for r in replayed.collect()) == (
        [(0, o, ["g"]) for o in (107, 108, 109)] + [(1, o, ["g", "h"]) for o in (50, 51, 52)]
    )
    got = {(r.group_id, r.partition): (r.new_offset, r.records) for r in offsets.count_shared(positions, replayed).collect()}
    assert got == {("g", 0): (107, 3), ("g", 1): (50, 3), ("h", 0): (110, 0), ("h", 1): (50, 3)}


def test_describe_reports_null_lag_without_commit_and_latest_wins_ties(spark):
    log_df = log_rows(spark, {0: range(100, 110), 1: range(50, 53)})
    commits = commit_rows(spark, [("g", 0, 104, 1), ("g", 0, 102, 1), ("g", 0, 101, 0)])
    got = {(r.partition): (r.committed, r.log_end, r.lag) for r in offsets.describe_groups(commits, log_df).collect()}
    assert got == {0: (104, 110, 6), 1: (None, 53, None)}


def test_positions_detect_moves_back(spark):
    commits = commit_rows(spark, [("g", 0, 5, 1), ("g", 0, 7, 2), ("g", 0, 7, 3), ("g", 1, 5, 1), ("g", 1, 3, 2), ("g", 1, 9, 3)])
    got = {r.partition: (r.committed_offset, r.commits, r.moved_back) for r in offsets.current_positions(commits).collect()}
    assert got == {0: (7, 3, False), 1: (9, 3, True)}


def test_resume_consume_against_python(spark, tables):
    commits = read_table(spark, tables, "offset_commits").collect()
    records = read_table(spark, tables, "topic_log").collect()
    latest = {}
    for c in commits:
        k = (c.group_id, c.topic, c.partition)
        rank = (c.commit_time, c.committed_offset)
        if k not in latest or rank > latest[k][0]:
            latest[k] = (rank, c.committed_offset)
    lo = {}
    for r in records:
        k = (r.topic, r.partition)
        lo[k] = min(lo.get(k, r.offset), r.offset)
    expected = []
    for (g, t, p), (_, start) in latest.items():
        if (t, p) not in lo or start < lo[(t, p)]:
            continue
        for r in records:
            if r.topic == t and r.partition == p and r.offset >= start:
                expected.append((g, t, p, r.offset, None if r.value is None else bytes(r.value).decode("utf-8", "replace")))
    assert expected
    assert_same_rows([tuple(r) for r in groups.group_resume_consume(spark, tables).collect()], expected)


def test_reset_commits_record_new_positions(spark):
    log_df = log_rows(spark, {0: range(100, 110)})
    commits = commit_rows(spark, [("g", 0, 104, 1)])
    new = offsets.as_commits(offsets.reset_to_earliest(commits, log_df)).collect()
    assert [(r.group_id, r.partition, r.committed_offset, r.metadata) for r in new] == [("g", 0, 100, "reset")]
    positions = offsets.positions_after(offsets.resume_positions(commits, log_df))
    assert sorted(r.offset for r in offsets.delivered_records(positions, log_df).collect()) == list(range(104, 110))
    assert [(r.partition, r.committed) for r in positions.collect()] == [(0, 110)]


def test_apply_reset_appends_commits(spark, scratch):
    log_df = log_rows(spark, {0: range(100, 110)})
    commits = commit_rows(spark, [("g", 0, 104, 1)])
    out = groups.apply_reset(spark, offsets.reset_by_shift(commits, log_df, -2), log_df, f"{scratch}/commits", f"{scratch}/first")
    assert [(r.new_offset, r.records) for r in out.collect()] == [(102, 8)]
    written = spark.read.parquet(f"{scratch}/commits").collect()
    assert [(r.group_id, r.partition, r.committed_offset, r.metadata) for r in written] == [("g", 0, 102, "reset")]
    delivered = groups.apply_reset(
        spark, offsets.reset_by_shift(commits, log_df, -2), log_df, f"{scratch}/commits2", f"{scratch}/replayed"
    )
    assert [(r.new_offset, r.records) for r in delivered.collect()] == [(102, 8)]
    replayed = spark.read.parquet(f"{scratch}/replayed")
    assert sorted(r.offset for r in replayed.collect()) == list(range(102, 110))


def test_moves_back_across_range_chunks(spark):
    # One hot partition with a long history split over several range chunks.
    rows = [("hot", 0, o, m) for m, o in enumerate(range(0, 4000, 2))]
    rows[2500 // 2] = ("hot", 0, 1, 1250)
    rows += [("calm", 0, o, m) for m, o in enumerate(range(0, 400, 4))]
    commits = commit_rows(spark, rows).repartition(8)
    got = {r.group_id: r.moved_back for r in offsets.moves_back(commits).collect()}
    assert got == {"hot": True, "calm": False}
    ordered = commit_rows(spark, [r for r in rows if r[0] == "hot"][:1000])
    assert offsets.moves_back(ordered).first().moved_back is False


def test_reset_commits_cover_every_group_partition(spark, sf001):
    rows = groups.group_reset_commits(spark, sf001).collect()
    earliest = groups.group_reset_earliest(spark, sf001).collect()
    assert sorted((r.group_id, r.topic, r.partition, r.committed_offset) for r in rows) == sorted(
        (r.group_id, r.topic, r.partition, r.new_offset) for r in earliest
    )
    assert {r.metadata for r in rows} == {"reset"}


def test_no_group_gets_a_record_twice_as_the_log_grows(spark, scratch):
    whole, part = log_rows(spark, {0: range(100, 110), 1: range(50, 53)}), log_rows(spark, {0: range(100, 105)})
    commits = commit_rows(spark, [("ahead", 0, 108, 1), ("behind", 0, 102, 1), ("expired", 0, 3, 1)])
    rows = groups.consume_rounds(spark, commits, [part, whole, whole], scratch).collect()
    got = {(r.run, r.group_id, r.partition): (r.start_offset, r.records, r.committed_offset) for r in rows}
    assert {k: v for k, v in got.items() if k[2] == 0} == {
        (1, "ahead", 0): (108, 0, 108), (1, "behind", 0): (102, 3, 105), (1, "expired", 0): (105, 0, 105),
        (2, "ahead", 0): (108, 2, 110), (2, "behind", 0): (105, 5, 110), (2, "expired", 0): (105, 5, 110),
        (3, "ahead", 0): (110, 0, 110), (3, "behind", 0): (110, 0, 110), (3, "expired", 0): (110, 0, 110),
    }
