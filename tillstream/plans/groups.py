"""Consumer-group jobs over the commit history and the archived log."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.operators import offsets
from tillstream.operators.log import partition_bounds
from tillstream.session import broadcast_if_small, new_work_dir, path_exists, read_table
from tillstream.sinks import write_table

COMMITS = "offset_commits"
TOPIC_LOG = "topic_log"


def _tables(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, folder, COMMITS), read_table(spark, folder, TOPIC_LOG)


def group_positions_current(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's current position per topic partition, from its commit history."""
    return offsets.current_positions(read_table(spark, folder, COMMITS))


GROUP_POSITIONS_CURRENT_SQL = """
WITH h AS (
  SELECT *, lag(committed_offset) OVER (PARTITION BY group_id, topic, "partition"
                                        ORDER BY commit_time, committed_offset) AS prev
  FROM offset_commits)
SELECT group_id, topic, "partition",
       arg_max(committed_offset, (commit_time, committed_offset)) AS committed_offset,
       max(commit_time) AS commit_time, count(*) AS commits,
       coalesce(bool_or(committed_offset < prev), false) AS moved_back
FROM h GROUP BY group_id, topic, "partition"
"""

_CURRENT_SQL = """
cur AS (SELECT group_id, topic, "partition",
               arg_max(committed_offset, (commit_time, committed_offset)) AS committed
        FROM offset_commits GROUP BY ALL),
bounds AS (SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi, count(*) AS records
           FROM topic_log GROUP BY ALL),
gp AS (SELECT g.group_id, b.topic, b."partition", b.lo, b.hi
       FROM (SELECT DISTINCT group_id, topic FROM offset_commits) g JOIN bounds b USING (topic))
"""


def consumer_group_describe(spark: SparkSession, folder: str) -> DataFrame:
    """Current position, log end and lag per group and topic partition."""
    return offsets.describe_groups(*_tables(spark, folder))


CONSUMER_GROUP_DESCRIBE_SQL = f"""
WITH {_CURRENT_SQL}
SELECT gp.group_id, gp.topic, gp."partition", cur.committed, gp.hi AS log_end, gp.hi - cur.committed AS lag
FROM gp LEFT JOIN cur USING (group_id, topic, "partition")
"""


def group_lag_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's lag summed and maximised over the partitions of a topic."""
    return offsets.lag_summary(offsets.describe_groups(*_tables(spark, folder)))


GROUP_LAG_SUMMARY_SQL = f"""
SELECT group_id, topic, count(*) AS partitions, count(committed) AS committed_partitions,
       sum(lag) AS total_lag, max(lag) AS max_lag
FROM ({CONSUMER_GROUP_DESCRIBE_SQL}) GROUP BY group_id, topic
"""


def expired_group_positions(spark: SparkSession, folder: str) -> DataFrame:
    """Positions that point below the oldest record still in the log."""
    return offsets.expired_positions(*_tables(spark, folder))


EXPIRED_GROUP_POSITIONS_SQL = f"""
WITH {_CURRENT_SQL}
SELECT cur.group_id, cur.topic, cur."partition", cur.committed AS committed_offset, bounds.lo,
       bounds.lo - cur.committed AS missing
FROM cur JOIN bounds USING (topic, "partition") WHERE cur.committed < bounds.lo
"""


def apply_reset(
    spark: SparkSession, positions: DataFrame, records: DataFrame, commits_path: str, delivery_path: str
) -> DataFrame:
    """Record new group positions as commits (appended to the commit table at
    ``commits_path``) and replay the records from them; returns each position
    with the number of records replayed.

    A replayed record is written to ``delivery_path`` once, with the groups that
    read it, and the counts are taken from that stored table.
    """
    small = broadcast_if_small(positions)
    offsets.as_commits(small).write.mode("append").parquet(commits_path)
    replayed = offsets.shared_replay(small, records).select("topic", "partition", "offset", "key", "value", "timestamp", "groups")
    return offsets.count_shared(small, write_table(replayed, delivery_path))


def group_reset_earliest(spark: SparkSession, folder: str) -> DataFrame:
    """Reset every group to the earliest offsets, commit that, and count the records it replays."""
    commits, records = _tables(spark, folder)
    work = new_work_dir(spark, "reset-earliest")
    positions = offsets.reset_to_earliest(commits, records)
    return apply_reset(spark, positions, records, f"{work}/commits", f"{work}/replayed")


GROUP_RESET_EARLIEST_SQL = f"""
WITH {_CURRENT_SQL}
SELECT gp.group_id, gp.topic, gp."partition", gp.lo AS new_offset,
       (SELECT count(*) FROM topic_log t WHERE t.topic = gp.topic AND t."partition" = gp."partition"
                                            AND t."offset" >= gp.lo) AS records
FROM gp
"""


def group_reset_shift(spark: SparkSession, folder: str, shift: int = -2) -> DataFrame:
    """Move every group back by two offsets per partition, commit that, and count what it replays."""
    commits, records = _tables(spark, folder)
    work = new_work_dir(spark, "reset-shift")
    positions = offsets.reset_by_shift(commits, records, shift)
    return apply_reset(spark, positions, records, f"{work}/commits", f"{work}/replayed")


GROUP_RESET_SHIFT_SQL = f"""
WITH {_CURRENT_SQL},
np AS (SELECT gp.group_id, gp.topic, gp."partition",
              CASE WHEN cur.committed IS NULL THEN gp.lo ELSE least(greatest(cur.committed - 2, gp.lo), gp.hi) END
                AS new_offset
       FROM gp LEFT JOIN cur USING (group_id, topic, "partition"))
SELECT np.*, (SELECT count(*) FROM topic_log t WHERE t.topic = np.topic AND t."partition" = np."partition"
                                               AND t."offset" >= np.new_offset) AS records
FROM np
"""


def consume_round(spark: SparkSession, commits: DataFrame, records: DataFrame, commits_path: str, delivery_path: str) -> DataFrame:
    """Let every group read on from its committed positions; returns the records delivered.

    Positions are the latest of ``commits`` and of the commit table at
    ``commits_path``.  The records are written to ``delivery_path`` first and the
    new positions appended to the commit table after that, so the next round
    starts where this one ended, and a failed read commits nothing.  No position
    moves back, also where a group already stood beyond the end of ``records``.
    """
    return _consume(spark, commits, records, commits_path, delivery_path)[0]


def _consume(
    spark: SparkSession, commits: DataFrame, records: DataFrame, commits_path: str, delivery_path: str
) -> tuple[DataFrame, DataFrame]:
    """The delivered records of a round, and the positions it started from and committed."""
    if path_exists(spark, f"{commits_path}/_SUCCESS"):
        commits = commits.unionByName(spark.read.schema(commits.schema).parquet(commits_path))
    positions = broadcast_if_small(offsets.positions_after(offsets.resume_positions(commits, records)))
    stored = write_table(offsets.delivered_records(positions, records), delivery_path)
    offsets.as_commits(positions, "committed", "").write.mode("append").parquet(commits_path)
    return stored, positions


def consume_rounds(spark: SparkSession, commits: DataFrame, logs: list[DataFrame], work: str) -> DataFrame:
    """Let every group consume a log as it grows: one round for each state of the log in ``logs``.

    Returns, per round, group and partition, where the group started, how many
    records it was given, and the position it committed.
    """
    rounds = []
    for number, records in enumerate(logs, 1):
        stored, positions = _consume(spark, commits, records, f"{work}/commits", f"{work}/delivered-{number}")
        counts = stored.groupBy(*offsets.POSITION_KEY).agg(F.count(F.lit(1)).alias("records"))
        rounds.append(
            positions.where("hi IS NOT NULL").join(counts, offsets.POSITION_KEY, "left").select(
                F.lit(number).alias("run"), *offsets.POSITION_KEY, F.col("start").alias("start_offset"),
                F.coalesce("records", F.lit(0)).alias("records"), F.col("committed").alias("committed_offset"),
            )
        )
    return reduce(DataFrame.unionByName, rounds)


def group_consume_rounds(spark: SparkSession, folder: str) -> DataFrame:
    """Every group consumes the log in two rounds, the first while only half of each partition is there."""
    commits, records = _tables(spark, folder)
    middle = F.col("lo") + F.ceil((F.col("hi") - F.col("lo")) / 2)
    ends = broadcast_if_small(partition_bounds(records).select("topic", "partition", middle.alias("_middle")))
    half = records.join(ends, ["topic", "partition"]).where("offset < _middle").drop("_middle")
    return consume_rounds(spark, commits, [half, records], new_work_dir(spark, "consume-rounds"))


GROUP_CONSUME_ROUNDS_SQL = f"""
WITH {_CURRENT_SQL},
seen AS (SELECT t.*, t."offset" < lo + ceil((hi - lo) / 2) AS early FROM topic_log t JOIN bounds USING (topic, "partition")),
ends AS (SELECT topic, "partition", max("offset") FILTER (early) + 1 AS half, max("offset") + 1 AS hi FROM seen GROUP BY ALL),
first AS (SELECT gp.group_id, gp.topic, gp."partition", half, ends.hi,
                 CASE WHEN committed >= lo THEN committed ELSE half END AS start_offset
          FROM gp JOIN ends USING (topic, "partition") LEFT JOIN cur USING (group_id, topic, "partition")),
runs AS (SELECT 1 AS run, * FROM first
         UNION ALL BY NAME
         SELECT 2 AS run, group_id, topic, "partition", half, hi, greatest(start_offset, half) AS start_offset FROM first)
SELECT run, group_id, topic, "partition", start_offset,
       (SELECT count(*) FROM seen WHERE seen.topic = runs.topic AND seen."partition" = runs."partition"
                                    AND seen."offset" >= start_offset AND (early OR run = 2)) AS records,
       greatest(start_offset, CASE run WHEN 1 THEN half ELSE hi END) AS committed_offset
FROM runs
"""


def group_resume_consume(spark: SparkSession, folder: str) -> DataFrame:
    """Records each group reads when it resumes from its committed positions, which are then moved on."""
    work = new_work_dir(spark, "resume-consume")
    return consume_round(spark, *_tables(spark, folder), f"{work}/commits", f"{work}/delivered")


def group_reset_commits(spark: SparkSession, folder: str) -> DataFrame:
    """The commit rows a reset to the earliest offsets writes: one per group and
    partition of its topics, with the new offset and metadata ``reset``."""
    commits, records = _tables(spark, folder)
    work = new_work_dir(spark, "reset-commits")
    apply_reset(spark, offsets.reset_to_earliest(commits, records), records, f"{work}/commits", f"{work}/replayed")
    return spark.read.parquet(f"{work}/commits").select("group_id", "topic", "partition", "committed_offset", "metadata")
