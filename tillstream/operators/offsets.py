"""Consumer-group operators: current positions, lag, resets and replays.

Positions are data here: a group's commit history is a table of
``(group_id, topic, partition, committed_offset, commit_time)`` rows, and the
log's extent per partition comes from the records themselves.  Resets and
resumes therefore work the same on a live cluster's exported commits and on
an archive.

Positions are tiny next to the log (groups x partitions).  Joins of the log
with positions broadcast the positions after measuring them, so the log is
scanned in place and never shuffled; the counts that follow pre-aggregate in
every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import utf8_text
from tillstream.operators.log import partition_bounds
from tillstream.session import broadcast_if_small

POSITION_KEY = ["group_id", "topic", "partition"]


def moves_back(commits: DataFrame) -> DataFrame:
    """Per group and topic partition: whether any commit went below the one before it
    (commits ordered by time, then offset).

    Skew-safe and exact: the history is range-partitioned on (key, time,
    offset), so one partition's long history is split across tasks into
    ordered chunks.  Descents inside a chunk are found with a window over
    that chunk only; descents across chunks are found by comparing each
    chunk's first offset with the previous chunk's last offset.
    """
    order = ["commit_time", "committed_offset"]
    ranged = commits.select(*POSITION_KEY, *order).repartitionByRange(*POSITION_KEY, *order)
    chunked = ranged.withColumn("_chunk", F.spark_partition_id())
    inside = Window.partitionBy(*POSITION_KEY, "_chunk").orderBy(*order)
    steps = chunked.withColumn("_back", F.col("committed_offset") < F.lag("committed_offset").over(inside))
    at = F.struct(*order)
    chunks = steps.groupBy(*POSITION_KEY, "_chunk").agg(
        F.coalesce(F.max("_back"), F.lit(False)).alias("_inner"),
        F.min_by("committed_offset", at).alias("_first"),
        F.max_by("committed_offset", at).alias("_last"),
    )
    across = Window.partitionBy(*POSITION_KEY).orderBy("_chunk")
    chunks = chunks.withColumn("_cross", F.coalesce(F.col("_first") < F.lag("_last").over(across), F.lit(False)))
    return chunks.groupBy(*POSITION_KEY).agg((F.max("_inner") | F.max("_cross")).alias("moved_back"))


def current_positions(commits: DataFrame) -> DataFrame:
    """Each group's latest commit per topic partition, with history facts.

    ``committed_offset``/``commit_time`` of the latest commit (greatest time,
    then greatest offset), ``commits`` = rows in the history, and
    ``moved_back`` = some commit went below the one before it.  The counts
    and latest commit are partial aggregates; see :func:`moves_back`.
    """
    latest = commits.groupBy(*POSITION_KEY).agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed_offset"),
        F.max("commit_time").alias("commit_time"),
        F.count(F.lit(1)).alias("commits"),
    )
    return latest.join(moves_back(commits), POSITION_KEY).select(
        *POSITION_KEY, "committed_offset", "commit_time", "commits", "moved_back"
    )


def latest_commits(commits: DataFrame) -> DataFrame:
    """Only the latest committed offset per group and topic partition (no window)."""
    return commits.groupBy(*POSITION_KEY).agg(
        F.max_by("committed_offset", F.struct("commit_time", "committed_offset")).alias("committed")
    )


def group_partitions(commits: DataFrame, bounds: DataFrame) -> DataFrame:
    """Every partition of every topic a group has committed on, with the partition's bounds.

    Partitions are those holding records, plus any a group committed on that
    holds none (their bounds are null).
    """
    group_topics = commits.select("group_id", "topic").distinct()
    from_log = group_topics.join(bounds, "topic")
    committed = commits.select(*POSITION_KEY).distinct()
    return from_log.join(committed, POSITION_KEY, "full").select(*POSITION_KEY, "lo", "hi", "records")


def describe_groups(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Per group and partition: committed position, log end and lag (null when never committed)."""
    bounds = partition_bounds(records)
    rows = group_partitions(commits, bounds).join(latest_commits(commits), POSITION_KEY, "left")
    return rows.select(
        *POSITION_KEY, "committed", F.col("hi").alias("log_end"), (F.col("hi") - F.col("committed")).alias("lag")
    )


def lag_summary(described: DataFrame) -> DataFrame:
    """Per group and topic: partitions, committed partitions, total and largest lag."""
    return described.groupBy("group_id", "topic").agg(
        F.count(F.lit(1)).alias("partitions"),
        F.count("committed").alias("committed_partitions"),
        F.sum("lag").alias("total_lag"),
        F.max("lag").alias("max_lag"),
    )


def expired_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Current positions that point below the oldest record still in the log."""
    bounds = partition_bounds(records).select("topic", "partition", "lo")
    cur = latest_commits(commits).withColumnRenamed("committed", "committed_offset")
    out = cur.join(bounds, ["topic", "partition"]).where(F.col("committed_offset") < F.col("lo"))
    return out.select(*POSITION_KEY, "committed_offset", "lo", (F.col("lo") - F.col("committed_offset")).alias("missing"))


def reset_to_earliest(commits: DataFrame, records: DataFrame) -> DataFrame:
    """New positions: every partition of the group's topics at its lowest offset."""
    rows = group_partitions(commits, partition_bounds(records))
    return rows.select(*POSITION_KEY, F.col("lo").alias("new_offset"))


def reset_by_shift(commits: DataFrame, records: DataFrame, shift: int = -2) -> DataFrame:
    """New positions: the current one moved by ``shift``, clamped to ``[lo, hi]``; ``lo`` if none.

    The shift is applied to the position, never passed to a source as an
    offset (negative offsets mean "earliest"/"latest" there).
    """
    rows = group_partitions(commits, partition_bounds(records)).join(latest_commits(commits), POSITION_KEY, "left")
    moved = F.least(F.greatest(F.col("committed") + F.lit(shift), F.col("lo")), F.col("hi"))
    new = F.when(F.col("committed").isNull(), F.col("lo")).otherwise(moved)
    return rows.select(*POSITION_KEY, new.alias("new_offset"))


def replay(positions: DataFrame, records: DataFrame, start: str = "new_offset", measured: bool = False) -> DataFrame:
    """Records each group reads from its position on: offset >= ``start``, per partition.

    The positions are broadcast after a size check (pass ``measured`` when
    they already went through :func:`broadcast_if_small`), so the log is
    filtered where it lies.
    """
    pos = positions.where(F.col(start).isNotNull())
    if not measured:
        pos = broadcast_if_small(pos)
    joined = records.join(pos, ["topic", "partition"])
    return joined.where(F.col("offset") >= F.col(start))


def shared_replay(positions: DataFrame, records: DataFrame, start: str = "new_offset") -> DataFrame:
    """Every record that some group reads from its position on, once, with the ``groups`` that read it.

    The start offsets are gathered into one row per partition, so what is written
    for a replay does not grow with the number of groups.
    """
    starts = positions.where(F.col(start).isNotNull()).groupBy("topic", "partition").agg(
        F.min(start).alias("_first"), F.sort_array(F.collect_list(F.struct(F.col(start).alias("start"), "group_id"))).alias("_starts")
    )
    joined = records.join(broadcast_if_small(starts), ["topic", "partition"]).where(F.col("offset") >= F.col("_first"))
    reading = F.filter("_starts", lambda s: s["start"] <= F.col("offset"))
    return joined.withColumn("groups", F.transform(reading, lambda s: s["group_id"])).drop("_first", "_starts")


def count_shared(positions: DataFrame, replayed: DataFrame, start: str = "new_offset") -> DataFrame:
    """Positions with the number of records of :func:`shared_replay` that each group reads (0 when none)."""
    by_readers = replayed.groupBy("topic", "partition", "groups").agg(F.count(F.lit(1)).alias("n"))
    each = by_readers.select("topic", "partition", F.explode("groups").alias("group_id"), "n")
    counts = each.groupBy(*POSITION_KEY).agg(F.sum("n").alias("records"))
    return positions.join(counts, POSITION_KEY, "left").select(
        *POSITION_KEY, start, F.coalesce(F.col("records"), F.lit(0)).cast("bigint").alias("records")
    )


def as_commits(positions: DataFrame, offset: str = "new_offset", metadata: str = "reset") -> DataFrame:
    """Positions shaped as new rows of the commit history."""
    return positions.where(F.col(offset).isNotNull()).select(
        *POSITION_KEY,
        F.col(offset).alias("committed_offset"),
        F.current_timestamp().alias("commit_time"),
        F.lit(metadata).alias("metadata"),
    )


def resume_positions(commits: DataFrame, records: DataFrame) -> DataFrame:
    """Where each group resumes: its committed offset, or the log end when it never
    committed on the partition or its position expired below the log start."""
    rows = group_partitions(commits, partition_bounds(records)).join(latest_commits(commits), POSITION_KEY, "left")
    valid = F.col("committed").isNotNull() & (F.col("committed") >= F.col("lo"))
    start = F.when(valid, F.col("committed")).otherwise(F.col("hi"))
    return rows.select(*POSITION_KEY, start.alias("start"), F.col("hi"))


def delivered_records(positions: DataFrame, records: DataFrame) -> DataFrame:
    """Records each group reads from ``start`` to the log end ``hi`` of its positions (already measured)."""
    read = replay(positions, records, "start", measured=True).where(F.col("offset") < F.col("hi"))
    return read.select(*POSITION_KEY, "offset", utf8_text("value").alias("value"))


def positions_after(positions: DataFrame) -> DataFrame:
    """Positions with ``committed``: the log end, or the start where a group already stood beyond it."""
    return positions.withColumn("committed", F.greatest("start", "hi"))
