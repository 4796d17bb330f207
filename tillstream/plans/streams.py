"""Streaming jobs: landed-file ingestion and flattening, topic flattening,
loyalty messages, running counts and latest-offset subscriptions.

Each ``*_job`` function defines and starts one Structured Streaming query from
a streaming source frame, with its own checkpoint folder; the default
trigger is one micro-batch a minute.  The ``(spark, folder)`` functions run
a job over a given archive to completion (``available-now``) in a fresh
folder under the shared checkpoint root and read back what it wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tillstream import streaming
from tillstream.functions.text import utf8_text
from tillstream.operators import invoices as inv
from tillstream.operators import log, sales
from tillstream.operators import words as wd
from tillstream.schemas import ENVELOPE_SCHEMA, INVOICE_FIELDS, INVOICE_SCHEMA
from tillstream.session import broadcast_if_small, new_work_dir, table_path, table_pattern
from tillstream.sinks import publish_to_archive, read_current_version, write_json_lines, write_next_version
from tillstream.sinks.changes import changelog_writer, latest_from_changelog, read_changelog, read_snapshot, snapshot_writer
from tillstream.sinks.messages import as_messages, send_to_archive
from tillstream.sources import read_log_archive, stream_json_files, stream_lines, stream_log_archive

FLAT_FILE_SCHEMA = T.StructType(
    [INVOICE_SCHEMA[c] for c in inv.FILE_HEADER]
    + [T.StructField(a, T.StringType()) for a in inv.FLAT_ADDRESS]
    + list(inv.LINE_ITEM_SCHEMA.fields)
)
FLAT_TOPIC_SCHEMA = T.StructType([f for f in FLAT_FILE_SCHEMA.fields if f.name != "StoreID"])
INGESTED_SCHEMA = T.StructType(INVOICE_SCHEMA.fields + [T.StructField("landing_file", T.StringType())])
EVOLVING_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        *INVOICE_SCHEMA.fields,
        T.StructField("extra", T.StringType()),
    ]
)
NOTIFICATION_OUT_SCHEMA = T.StructType(
    [
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("key", T.StringType()),
        T.StructField("value", T.StringType()),
    ]
)
STORE_ONLY_SCHEMA = T.StructType([INVOICE_SCHEMA["StoreID"]])


def _archive_stream(spark: SparkSession, folder: str, name: str, topics: list[str] | None = None) -> DataFrame:
    return stream_log_archive(spark, table_pattern(folder, name), topics=topics)


# ---------------------------------------------------------------- landed files


def relative_file_path(root: str) -> F.Column:
    """Path of the row's source file relative to ``root`` (the folder the source follows)."""
    bare = root.split(":", 1)[1] if ":" in root.split("/", 1)[0] else root
    bare = bare.rstrip("/").lstrip("/")
    return F.regexp_extract(F.col("_metadata.file_path"), r"\Q" + bare + r"\E/(.*)$", 1)


def ingest_invoice_files_job(
    spark: SparkSession,
    landing_dir: str,
    table_dir: str,
    checkpoint: str,
    trigger: str | None = streaming.EVERY_MINUTE,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Ingest landed JSON-lines invoice files into a Parquet table, each file exactly once.

    The file source records every file it has taken in the checkpoint and
    the file sink commits every batch's files atomically, so restarts and
    files listed twice neither add nor lose rows.  ``landing_file`` names the
    source file relative to the landing folder.
    """
    stream = stream_json_files(spark, landing_dir, INVOICE_SCHEMA, max_files_per_trigger)
    rows = stream.select(*INVOICE_FIELDS, relative_file_path(landing_dir).alias("landing_file"))
    return streaming.start(
        rows, checkpoint, fmt="parquet", path=table_dir, trigger=trigger, query_name="invoice-file-ingest"
    )


def flatten_invoice_files_job(
    spark: SparkSession,
    landing_dir: str,
    output_dir: str,
    checkpoint: str,
    trigger: str | None = streaming.EVERY_MINUTE,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Flatten landed invoice files to one JSON line per line item, appended as files arrive."""
    stream = stream_json_files(spark, landing_dir, INVOICE_SCHEMA, max_files_per_trigger)
    return write_json_lines(inv.flatten_invoices(stream), output_dir, checkpoint, trigger, "invoice-file-flatten")


def read_flat_lines(spark: SparkSession, path: str, schema: T.StructType = FLAT_FILE_SCHEMA) -> DataFrame:
    return spark.read.schema(schema).json(path)


# ---------------------------------------------------------------- topic streams


def flatten_invoice_topic_job(
    records: DataFrame, output_dir: str, checkpoint: str, trigger: str | None = streaming.EVERY_MINUTE
) -> StreamingQuery:
    """Parse invoice records from the topic stream and append one JSON line per line item (no store)."""
    invoices = log.with_invoice(log.of_topic(records, log.INVOICE_TOPIC)).select("invoice.*")
    flat = inv.flatten_invoices(invoices, inv.TOPIC_HEADER)
    return write_json_lines(flat, output_dir, checkpoint, trigger, "invoice-topic-flatten")


def loyalty_notifications_job(
    records: DataFrame, output_dir: str, checkpoint: str, trigger: str | None = streaming.EVERY_MINUTE
) -> StreamingQuery:
    """Turn new invoice records into loyalty messages and append them to an output table.

    Append-only and checkpointed: a restart continues after the last
    committed batch.  (To publish on a live cluster, pass the same frame to
    :func:`tillstream.sinks.publish_to_kafka`.)
    """
    messages = log.loyalty_notifications(log.of_topic(records, log.INVOICE_TOPIC))
    return streaming.start(
        messages, checkpoint, fmt="parquet", path=output_dir, trigger=trigger, query_name="loyalty-notifications"
    )


def send_loyalty_job(
    records: DataFrame, archive_dir: str, checkpoint: str, trigger: str | None = streaming.EVERY_MINUTE,
    topic_name: str = "notifications",
) -> StreamingQuery:
    """Send loyalty messages for new invoice records to an archive of the notifications topic.

    Read them with :func:`tillstream.sinks.messages.each_message_once`.
    """
    notifications = log.loyalty_notifications(log.of_topic(records, log.INVOICE_TOPIC))
    return send_to_archive(as_messages(notifications, log.INVOICE_TOPIC, topic_name), archive_dir, checkpoint, trigger)


def ingest_evolving_job(
    records: DataFrame, table_dir: str, checkpoint: str, trigger: str | None = streaming.EVERY_MINUTE
) -> StreamingQuery:
    """Append invoice records to a table that also keeps the fields the declared schema lacks (see :func:`tillstream.operators.log.evolving_invoices`)."""
    rows = log.evolving_invoices(log.of_topic(records, log.INVOICE_TOPIC))
    return streaming.start(rows, checkpoint, fmt="parquet", path=table_dir, trigger=trigger, query_name="evolving-ingest")


def running_count_job(
    keys: DataFrame, key: str, name: str, changelog_dir: str, checkpoint: str,
    trigger: str | None = streaming.EVERY_MINUTE,
) -> StreamingQuery:
    """Keep a running count per key in the state store and record the updated counts
    of every batch in a changelog (update output mode)."""
    counts = keys.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    return streaming.start(
        counts, checkpoint, output_mode="update", trigger=trigger, foreach_batch=changelog_writer(changelog_dir, [key])
    )


def store_keys(records: DataFrame) -> DataFrame:
    """StoreID of each invoice record (null for malformed, null or empty values)."""
    return log.with_invoice(log.of_topic(records, log.INVOICE_TOPIC), STORE_ONLY_SCHEMA).select("invoice.StoreID")


def branch_keys(records: DataFrame) -> DataFrame:
    """Branch (the message key as text) of each teller record."""
    return log.of_topic(records, log.TELLER_TOPIC).select(utf8_text("key").alias("branch"))


def read_running_counts(spark: SparkSession, changelog_dir: str, key: str, name: str, key_type: str = "string") -> DataFrame:
    """The current counts from a running-count changelog."""
    schema = T.StructType.fromDDL(f"{key} {key_type}, {name} bigint")
    return latest_from_changelog(read_changelog(spark, changelog_dir, schema), [key]).select(key, name)


def sales_changes_job(
    records: DataFrame, changes_dir: str, checkpoint: str, trigger: str | None = streaming.EVERY_MINUTE
) -> StreamingQuery:
    """Append what each batch of invoice records changes in the hourly sales (see :func:`tillstream.operators.sales.sales_changes`)."""
    return streaming.start(
        sales.sales_changes(records), checkpoint, fmt="parquet", path=changes_dir, trigger=trigger, query_name="sales-changes"
    )


def hourly_sales_job(
    changes: DataFrame, changelog_dir: str, checkpoint: str, trigger: str | None = streaming.EVERY_MINUTE
) -> StreamingQuery:
    """Add up the changes that :func:`sales_changes_job` writes, and publish the changed hours after each batch."""
    return streaming.start(
        sales.hourly_totals(changes), checkpoint, output_mode="update", trigger=trigger,
        foreach_batch=changelog_writer(changelog_dir, ["StoreID", "hour"]), query_name="hourly-sales",
    )


def read_hourly_sales(spark: SparkSession, changelog_dir: str) -> DataFrame:
    """Current sales and tax per store and till hour; hours whose invoices all moved away have no row."""
    totals = latest_from_changelog(read_changelog(spark, changelog_dir, sales.CHANGE_SCHEMA), ["StoreID", "hour"])
    return totals.where("invoices > 0").withColumn("hour", F.col("hour").cast("timestamp"))


def run_hourly_sales(records: DataFrame, work: str) -> None:
    """Take in what ``records`` (a stream) holds by now, and bring the sales under ``work`` up to date."""
    spark = records.sparkSession
    _run(sales_changes_job(records, f"{work}/changes", f"{work}/checkpoint-changes", streaming.AVAILABLE_NOW))
    changes = spark.readStream.schema(sales.CHANGE_SCHEMA).parquet(f"{work}/changes")
    _run(hourly_sales_job(changes, f"{work}/sales", f"{work}/checkpoint-sales", streaming.AVAILABLE_NOW))


def store_hourly_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Sales and tax per store and till hour from the invoice topic stream, each invoice counted once."""
    work = new_work_dir(spark, "hourly-sales")
    run_hourly_sales(_archive_stream(spark, folder, "topic_log", [log.INVOICE_TOPIC]), work)
    return read_hourly_sales(spark, f"{work}/sales")


def word_count_job(
    lines: DataFrame, snapshot_dir: str, checkpoint: str, trigger: str | None = streaming.EVERY_MINUTE,
    column: str = "value", sep: str = " ", output_mode: str = "complete",
) -> StreamingQuery:
    """Running count of every token of a line stream.

    ``complete`` (the default) republishes the whole table after each batch
    as a new snapshot (read it with :func:`tillstream.sinks.changes.read_snapshot`); ``update`` records only the words a batch changed
    in a changelog (read it with :func:`read_running_counts`), which suits
    large vocabularies.
    """
    counts = wd.token_counts(lines, column, sep)
    writer = snapshot_writer(snapshot_dir) if output_mode == "complete" else changelog_writer(snapshot_dir, ["word"])
    return streaming.start(
        counts, checkpoint, output_mode=output_mode, trigger=trigger, foreach_batch=writer, query_name="word-count",
    )


def latest_subscription(records: DataFrame, start_ends: DataFrame) -> DataFrame:
    """Only records appended after the subscription started.

    ``start_ends`` holds each partition's log end (``hi``) when the
    subscription began; partitions created later are read from their start.
    The ends are one row per partition and are broadcast after a size check.
    """
    ends = broadcast_if_small(start_ends.select("topic", "partition", F.col("hi").alias("_start")))
    joined = records.join(ends, ["topic", "partition"], "left")
    return joined.where(F.col("_start").isNull() | (F.col("offset") >= F.col("_start"))).drop("_start")


def latest_subscription_job(
    archive: DataFrame, records: DataFrame, output: str, checkpoint: str, trigger: str | None = streaming.EVERY_MINUTE
) -> StreamingQuery:
    """Deliver records appended after the subscription was first started to the table at ``output``.

    The log ends of the first start are kept beside the checkpoint, and a restart
    uses them again, so what arrived while the subscription was down is delivered.
    """
    spark, kept = archive.sparkSession, f"{checkpoint.rstrip('/')}-start"
    ends = read_current_version(spark, kept)
    if ends is None:
        ends = write_next_version(log.partition_bounds(archive), kept)
    return streaming.start(latest_subscription(records, ends), checkpoint, fmt="parquet", path=output, trigger=trigger)


# ---------------------------------------------------------------- runs over an archive


def _run(query: StreamingQuery) -> None:
    streaming.wait(query)


def invoice_topic_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice records streamed from the archived topic, flattened to line items."""
    work = new_work_dir(spark, "invoice-topic-flatten")
    records = _archive_stream(spark, folder, "topic_log", [log.INVOICE_TOPIC])
    _run(flatten_invoice_topic_job(records, f"{work}/out", f"{work}/checkpoint", streaming.AVAILABLE_NOW))
    return read_flat_lines(spark, f"{work}/out", FLAT_TOPIC_SCHEMA)


def loyalty_notifications_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty messages for every invoice record, streamed from the topic's first record."""
    work = new_work_dir(spark, "loyalty-stream")
    records = _archive_stream(spark, folder, "topic_log", [log.INVOICE_TOPIC])
    _run(loyalty_notifications_job(records, f"{work}/out", f"{work}/checkpoint", streaming.AVAILABLE_NOW))
    messages = spark.readStream.schema(NOTIFICATION_OUT_SCHEMA).parquet(f"{work}/out")
    _run(publish_to_archive(messages, f"{work}/published", "notifications", f"{work}/checkpoint-publish", streaming.AVAILABLE_NOW))
    return spark.read.schema(NOTIFICATION_OUT_SCHEMA).parquet(f"{work}/out")


def invoice_evolving_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice records streamed into a table, with all fields that the declared schema lacks."""
    work = new_work_dir(spark, "evolving-ingest")
    records = _archive_stream(spark, folder, "topic_log", [log.INVOICE_TOPIC])
    _run(ingest_evolving_job(records, f"{work}/table", f"{work}/checkpoint", streaming.AVAILABLE_NOW))
    return spark.read.schema(EVOLVING_SCHEMA).parquet(f"{work}/table")


def store_running_invoice_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of invoice records per store from the topic stream."""
    work = new_work_dir(spark, "store-running-count")
    keys = store_keys(_archive_stream(spark, folder, "topic_log", [log.INVOICE_TOPIC]))
    _run(running_count_job(keys, "StoreID", "count", f"{work}/changelog", f"{work}/checkpoint", streaming.AVAILABLE_NOW))
    return read_running_counts(spark, f"{work}/changelog", "StoreID", "count")


def teller_running_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running count of teller records per branch key from the topic stream."""
    work = new_work_dir(spark, "teller-running-count")
    keys = branch_keys(_archive_stream(spark, folder, "topic_log", [log.TELLER_TOPIC]))
    _run(running_count_job(keys, "branch", "records", f"{work}/changelog", f"{work}/checkpoint", streaming.AVAILABLE_NOW))
    return read_running_counts(spark, f"{work}/changelog", "branch", "records")


def streaming_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Running token counts over the stream of received lines."""
    work = new_work_dir(spark, "word-count")
    lines = stream_lines(spark, table_pattern(folder, "socket_lines"), fmt="parquet").select("value")
    _run(word_count_job(lines, f"{work}/counts", f"{work}/checkpoint", streaming.AVAILABLE_NOW))
    return read_snapshot(spark, f"{work}/counts", "word string, count bigint")


def topic_latest_subscribe(spark: SparkSession, folder: str) -> DataFrame:
    """A subscription with no start position: only records appended after it started.

    Run over a finished archive, it starts at the end and reads nothing.
    """
    work = new_work_dir(spark, "latest-subscribe")
    archive = read_log_archive(spark, table_path(folder, "topic_log"))
    records = _archive_stream(spark, folder, "topic_log")
    _run(latest_subscription_job(archive, records, f"{work}/out", f"{work}/checkpoint", streaming.AVAILABLE_NOW))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{work}/out")


def received_line_stream(spark: SparkSession, folder: str) -> DataFrame:
    """The received lines as a line stream (``value`` only), copied through a file sink."""
    work = new_work_dir(spark, "line-stream")
    lines = stream_lines(spark, table_pattern(folder, "socket_lines"), fmt="parquet").select("value")
    _run(streaming.start(lines, f"{work}/checkpoint", fmt="parquet", path=f"{work}/out", trigger=streaming.AVAILABLE_NOW))
    return spark.read.schema("value string").parquet(f"{work}/out")
