"""Per-batch output of streams that stays as quick to read after years as on the first day.

Every micro-batch writes its own folder, so nothing is overwritten and a batch
that runs again after a restart adds nothing.  Batches are filed by era, a fixed
number of them each.  A changelog's new era starts with a base: the latest row of
each key up to then.  Readers open the newest era alone, however many came before;
older eras are left for a retention job to delete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.session import is_complete, subfolders

ERA_BATCHES = 50


def numbered(spark: SparkSession, path: str, prefix: str) -> list[int]:
    """Numbers N of the folders ``<prefix>=N`` inside ``path``, ascending."""
    return sorted(int(n.split("=", 1)[1]) for n in subfolders(spark, path) if n.startswith(f"{prefix}="))


def _attempt(spark: SparkSession, folder: str) -> str | None:
    """The complete attempt that readers take from a folder, if it has one."""
    names = sorted(n for n in subfolders(spark, folder) if n.startswith("attempt="))
    return next((f"{folder}/{n}" for n in names if is_complete(spark, f"{folder}/{n}")), None)


def _write_attempt(df: DataFrame, folder: str) -> None:
    df.write.mode("errorifexists").parquet(f"{folder}/attempt={uuid.uuid4().hex}")


def _batches(spark: SparkSession, era: str) -> list[str]:
    """Complete batch folders of an era, in order."""
    found = (_attempt(spark, f"{era}/batch_id={n}") for n in numbered(spark, era, "batch_id"))
    return [f for f in found if f]


def _open_folders(spark: SparkSession, path: str, before: int | None = None) -> list[str]:
    """Folders that hold the current rows: a base and the batches after it, of eras below ``before``."""
    folders: list[str] = []
    for number in reversed(numbered(spark, path, "era")):
        if before is None or number < before:
            era = f"{path.rstrip('/')}/era={number}"
            base = _attempt(spark, f"{era}/base")
            folders = [*([base] if base else []), *_batches(spark, era), *folders]
            if base:
                break
    return folders


def latest_from_changelog(changelog: DataFrame, keys: list[str]) -> DataFrame:
    """Current table from a changelog: each key's row from its latest batch."""
    values = [c for c in changelog.columns if c not in keys and c != "batch_id"]
    latest = F.max_by(F.struct(*values), F.col("batch_id")).alias("_row")
    return changelog.groupBy(*keys).agg(latest).select(*keys, "_row.*")


def changelog_writer(path: str, keys: list[str], era_batches: int = ERA_BATCHES) -> Callable[[DataFrame, int], None]:
    """Per-batch function recording the rows a batch updated, ``keys`` naming what they update.

    Used with update output mode; :func:`read_changelog` and
    :func:`latest_from_changelog` give the current table.
    """
    path = path.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark, number = batch.sparkSession, batch_id // era_batches
        era = f"{path}/era={number}"
        folder = f"{era}/batch_id={batch_id}"
        if _attempt(spark, folder):
            return
        numbered_rows = batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
        if not _attempt(spark, f"{era}/base") and (earlier := _open_folders(spark, path, number)):
            rows = spark.read.schema(numbered_rows.schema).parquet(*earlier)
            base = latest_from_changelog(rows, keys).withColumn("batch_id", F.lit(number * era_batches - 1).cast("long"))
            _write_attempt(base, f"{era}/base")
        _write_attempt(numbered_rows, folder)

    return write


def read_changelog(spark: SparkSession, path: str, schema) -> DataFrame:
    """The rows since the newest base, and that base, with the ``batch_id`` they come from (empty if there are none)."""
    schema = schema if isinstance(schema, T.StructType) else T.StructType.fromDDL(schema)
    full = T.StructType([*schema.fields, T.StructField("batch_id", T.LongType())])
    folders = _open_folders(spark, path)
    return spark.read.schema(full).parquet(*folders) if folders else spark.createDataFrame([], full)


def snapshot_writer(path: str, era_batches: int = ERA_BATCHES) -> Callable[[DataFrame, int], None]:
    """Per-batch function publishing the whole current result of each batch.

    Used with complete output mode: readers (:func:`read_snapshot`) always see a
    complete table, never one being rewritten.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        folder = f"{path.rstrip('/')}/era={batch_id // era_batches}/batch_id={batch_id}"
        if not _attempt(batch.sparkSession, folder):
            _write_attempt(batch, folder)

    return write


def read_snapshot(spark: SparkSession, path: str, schema) -> DataFrame:
    """The latest complete snapshot (empty if there is none)."""
    for number in reversed(numbered(spark, path, "era")):
        era = f"{path.rstrip('/')}/era={number}"
        for batch in reversed(numbered(spark, era, "batch_id")):
            if folder := _attempt(spark, f"{era}/batch_id={batch}"):
                return spark.read.schema(schema).parquet(folder)
    return spark.createDataFrame([], schema)
