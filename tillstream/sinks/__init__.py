"""Sinks: JSON-lines files, log topics, whole tables and text; see also the modules of this package.

Writers choose the streaming or batch path from ``df.isStreaming``, so one
job definition serves both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import streaming
from tillstream.session import is_complete
from tillstream.sinks.changes import numbered


def write_json_lines(
    df: DataFrame,
    path: str,
    checkpoint: str | None = None,
    trigger: str | None = streaming.EVERY_MINUTE,
    query_name: str | None = None,
) -> StreamingQuery | None:
    """Append rows as JSON-lines files (null fields omitted).

    A stream is written through the file sink, whose log makes each batch's
    output appear exactly once even when a batch is retried.
    """
    if df.isStreaming:
        return streaming.start(
            df, checkpoint, fmt="json", path=path, output_mode="append", trigger=trigger, query_name=query_name
        )
    df.write.mode("append").json(path)
    return None


def kafka_writer_options(bootstrap_servers: str, topic: str) -> dict[str, str]:
    """Options of Spark's Kafka sink; rows need ``key`` and ``value`` columns."""
    return {"kafka.bootstrap.servers": bootstrap_servers, "topic": topic}


def publish_to_kafka(
    df: DataFrame,
    bootstrap_servers: str,
    topic: str,
    checkpoint: str | None = None,
    trigger: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery | None:
    """Publish ``key``, ``value`` rows to a Kafka topic (at-least-once)."""
    out = df.select("key", "value")
    opts = kafka_writer_options(bootstrap_servers, topic)
    if out.isStreaming:
        return streaming.start(
            out, checkpoint, fmt="kafka", options=opts, trigger=trigger, query_name=query_name
        )
    out.write.format("kafka").options(**opts).save()
    return None


def as_records(df: DataFrame, topic: str) -> DataFrame:
    """Shape ``key``, ``value`` rows as outgoing log records: binary key and value plus topic."""
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def publish_to_archive(
    df: DataFrame,
    path: str,
    topic: str,
    checkpoint: str | None = None,
    trigger: str | None = None,
    query_name: str | None = None,
) -> StreamingQuery | None:
    """File variant of :func:`publish_to_kafka`: append the records as Parquet, by topic."""
    out = as_records(df, topic)
    if out.isStreaming:
        return streaming.start(
            out, checkpoint, fmt="parquet", path=path, trigger=trigger, query_name=query_name, partition_by=["topic"],
        )
    out.write.mode("append").partitionBy("topic").parquet(path)
    return None


def write_text(df: DataFrame, path: str, num_files: int | None = None) -> None:
    """Write one line per row of a single string column; fails if ``path`` exists.

    ``num_files`` fixes the number of output files; the repartition keeps the
    work upstream of it parallel.  By default every task writes its own file.
    """
    if num_files:
        df = df.repartition(num_files)
    df.write.mode("errorifexists").text(path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists") -> DataFrame:
    """Write ``df`` as a Parquet table and return the table as written.

    Reading the written table back cuts the lineage: later steps (publishing,
    committing, returning the result) reuse the stored rows instead of
    recomputing the job.
    """
    df.write.mode(mode).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_current_version(spark, path: str, schema=None) -> DataFrame | None:
    """The latest complete version of a versioned table, or None when it has none."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    for number in reversed(numbered(spark, path, "version")):
        folder = f"{path.rstrip('/')}/version={number}"
        if is_complete(spark, folder):
            return reader.parquet(folder)
    return None


def write_next_version(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as the next version of a versioned table and return it as written.

    A version becomes current only once complete (its success marker is
    written last), so a failed run leaves the previous version current, and
    a rerun simply writes another version.
    """
    number = max(numbered(df.sparkSession, path, "version"), default=0) + 1
    return write_table(df, f"{path.rstrip('/')}/version={number}")
