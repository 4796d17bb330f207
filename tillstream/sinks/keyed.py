"""Keyed tables in hash buckets: an update rewrites only the buckets that it touches.

A table is a folder of bucket folders and a list of versions.  A version names the
folder that holds each bucket; the next one repeats these names except for the
buckets that were rewritten.  It becomes current once its list is complete, so a
run that fails leaves the table as it was, and readers never see half an update.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.session import is_complete
from tillstream.sinks.changes import numbered

# Fixed when a table is first written; a bucket should hold some hundred MB in the end.
BUCKETS = 16
LIST_SCHEMA = "bucket int, folder string, buckets int"


def _latest_list(spark: SparkSession, path: str) -> tuple[int, dict[int, str], int | None]:
    """Number of the current version (0 if none), the folder of each bucket, and how many buckets keys are dealt to."""
    for number in reversed(numbered(spark, path, "version")):
        if is_complete(spark, f"{path}/version={number}"):
            rows = spark.read.schema(LIST_SCHEMA).parquet(f"{path}/version={number}").collect()
            return number, {r.bucket: r.folder for r in rows if r.folder}, rows[0].buckets
    return 0, {}, None


def table_version(spark: SparkSession, path: str) -> int:
    """Number of the current version of a keyed table; 0 if it has none."""
    return _latest_list(spark, path.rstrip("/"))[0]


def _bucket_of(key: str, buckets: int) -> Column:
    return F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")


def _touched(rows: DataFrame, key: str, buckets: int) -> list[int]:
    """Buckets that hold the keys of ``rows``: at most one number for each bucket."""
    return sorted(r[0] for r in rows.select(_bucket_of(key, buckets)).distinct().collect())


def read_keyed(spark: SparkSession, path: str, schema, near: DataFrame | None = None, key: str | None = None) -> DataFrame:
    """The current rows of a keyed table (empty if it does not exist).

    With ``near``, only the buckets that may hold its values of ``key`` are read.
    """
    _, folders, buckets = _latest_list(spark, path.rstrip("/"))
    if near is not None and folders:
        folders = {b: folders[b] for b in _touched(near, key, buckets) if b in folders}
    return spark.read.schema(schema).parquet(*folders.values()) if folders else spark.createDataFrame([], schema)


def update_keyed(
    updates: DataFrame,
    path: str,
    key: str,
    merge: Callable[[DataFrame, DataFrame], DataFrame],
    schema,
    buckets: int = BUCKETS,
    version: int | None = None,
) -> DataFrame:
    """Write the next version of a keyed table, and return the table.

    ``merge`` takes the stored rows of the buckets that ``updates`` touch, and the
    updates, and gives the new rows of these buckets; it must keep each row's
    ``key``.  ``buckets`` counts only when the table is new.  ``version`` numbers
    the new version, for tables that follow another one.
    """
    spark, path = updates.sparkSession, path.rstrip("/")
    number, folders, dealt = _latest_list(spark, path)
    buckets = dealt or buckets
    touched = _touched(updates, key, buckets)
    stored = [folders[b] for b in touched if b in folders]
    current = spark.read.schema(schema).parquet(*stored) if stored else spark.createDataFrame([], schema)
    written = f"{path}/rows-{uuid.uuid4().hex}"
    rows = merge(current, updates).withColumn("_bucket", _bucket_of(key, buckets))
    rows.hint("rebalance", "_bucket").write.partitionBy("_bucket").parquet(written)
    filled = set(numbered(spark, written, "_bucket"))
    folders = {b: f for b, f in folders.items() if b not in touched} | {b: f"{written}/_bucket={b}" for b in filled}
    entries = [(b, f, buckets) for b, f in sorted(folders.items())] or [(None, None, buckets)]
    number = max([number, *numbered(spark, path, "version")]) + 1 if version is None else version
    spark.createDataFrame(entries, LIST_SCHEMA).coalesce(1).write.parquet(f"{path}/version={number}")
    return read_keyed(spark, path, schema)
