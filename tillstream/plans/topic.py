"""Jobs over archived log records (the ``topic_log`` table, Kafka record envelope)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators import log
from tillstream.operators.invoices import count_rows_by
from tillstream.operators.repair import repair_invoices
from tillstream.schemas import ENVELOPE_SCHEMA, INVOICE_FIELDS, INVOICE_SCHEMA
from tillstream.session import broadcast_if_small, new_work_dir, path_exists, read_table
from tillstream.sinks import publish_to_archive, write_table
from tillstream.sources import read_log_archive

# Topic the loyalty-points messages are published to.
NOTIFICATION_TOPIC = "notifications"

TOPIC_LOG = "topic_log"


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, TOPIC_LOG)


def _topic(spark: SparkSession, folder: str, topic: str) -> DataFrame:
    return log.of_topic(_log(spark, folder), topic)


def topic_partition_bounds(spark: SparkSession, folder: str) -> DataFrame:
    """Offset range, record count and offset gaps per topic partition."""
    return log.partition_bounds(_log(spark, folder))


TOPIC_PARTITION_BOUNDS_SQL = """
SELECT topic, "partition", min("offset") AS lo, max("offset") + 1 AS hi, count(*) AS records,
       max("offset") + 1 - min("offset") - count(*) AS gaps
FROM topic_log GROUP BY topic, "partition"
"""


def topic_record_count(spark: SparkSession, folder: str) -> DataFrame:
    """Records and partitions per topic."""
    return log.topic_counts(_log(spark, folder))


TOPIC_RECORD_COUNT_SQL = """
SELECT topic, count(*) AS records, count(DISTINCT "partition") AS partitions FROM topic_log GROUP BY topic
"""


def topic_payload_text(spark: SparkSession, folder: str) -> DataFrame:
    """Every record's value bytes decoded to text."""
    return log.payload_text(_log(spark, folder))


def topic_retry_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Records appended more than once with identical key and value bytes."""
    return log.retry_duplicates(_log(spark, folder))


TOPIC_RETRY_DUPLICATES_SQL = """
SELECT topic, "key", "value", count(*) AS copies FROM topic_log GROUP BY topic, "key", "value" HAVING count(*) >= 2
"""


def topic_console_consume(spark: SparkSession, folder: str) -> DataFrame:
    """The invoice topic from the beginning, each value printed as a text line."""
    return log.value_lines(_topic(spark, folder, log.INVOICE_TOPIC))


def keyed_console_consume(spark: SparkSession, folder: str) -> DataFrame:
    """The teller topic from the beginning, each record printed as ``key:value``."""
    return log.keyed_lines(_topic(spark, folder, log.TELLER_TOPIC), ":")


def teller_branch_count(spark: SparkSession, folder: str) -> DataFrame:
    """Teller records per message key."""
    keys = log.record_key_text(_topic(spark, folder, log.TELLER_TOPIC), "branch")
    return count_rows_by(keys, ["branch"], "records")


TELLER_BRANCH_COUNT_SQL = """
SELECT decode("key") AS branch, count(*) AS records FROM topic_log WHERE topic = 'teller-events' GROUP BY 1
"""


KEYED_CONSOLE_CONSUME_SQL = """
SELECT "partition", "offset", coalesce(decode("key"), 'null') || ':' || coalesce(decode("value"), 'null') AS line
FROM topic_log WHERE topic = 'teller-events'
"""


def publish_keyed(spark: SparkSession, messages: DataFrame, label: str, topic_name: str) -> DataFrame:
    """Store a job's keyed messages as its output table, publish them to ``topic_name``
    (as records in a topic archive), and return the stored table."""
    work = new_work_dir(spark, label)
    stored = write_table(messages, f"{work}/messages")
    publish_to_archive(stored, f"{work}/published", topic_name)
    return stored


def loyalty_notifications(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice record, read from the earliest offset, as one keyed loyalty message, published."""
    messages = log.loyalty_notifications(_topic(spark, folder, log.INVOICE_TOPIC))
    return publish_keyed(spark, messages, "loyalty-notifications", NOTIFICATION_TOPIC)


def loyalty_notifications_once(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly one loyalty message per invoice number despite producer retries, published."""
    messages = log.loyalty_notifications_once(_topic(spark, folder, log.INVOICE_TOPIC))
    return publish_keyed(spark, messages, "loyalty-once", NOTIFICATION_TOPIC)


def customer_loyalty_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Loyalty points per customer card over distinct invoices."""
    return log.loyalty_balance(_topic(spark, folder, log.INVOICE_TOPIC))


def quarantine_invoices(records: DataFrame, path: str) -> tuple[DataFrame, DataFrame]:
    """Validate invoice records and write them, in one pass, as a clean table
    (``outcome=clean``: parsed invoices) and a quarantine table
    (``outcome=quarantine``: records with their reason).  Returns both tables."""
    checked = log.checked_records(records).withColumn(
        "outcome", F.when(F.col("reason").isNull(), F.lit("clean")).otherwise(F.lit("quarantine"))
    )
    checked.write.partitionBy("outcome").parquet(path)
    clean = _with_outcome(records.sparkSession, path, "clean").drop("reason", "payload")
    return clean, _with_outcome(records.sparkSession, path, "quarantine").select("partition", "offset", "reason", "payload")


CHECKED_SCHEMA = T.StructType(
    [ENVELOPE_SCHEMA[c] for c in ("topic", "partition", "offset", "timestamp")]
    + [T.StructField("reason", T.StringType()), T.StructField("payload", T.StringType())]
    + INVOICE_SCHEMA.fields
)


def _with_outcome(spark: SparkSession, path: str, outcome: str) -> DataFrame:
    where = f"{path}/outcome={outcome}"
    return spark.read.schema(CHECKED_SCHEMA).parquet(where) if path_exists(spark, where) else spark.createDataFrame([], CHECKED_SCHEMA)


RECORD_KEY = ["topic", "partition", "offset"]


def clean_invoices(spark: SparkSession, path: str) -> DataFrame:
    """The clean invoice table at ``path``, repaired records included."""
    return _with_outcome(spark, path, "clean").unionByName(_with_outcome(spark, path, "repaired")).drop("reason", "payload")


def quarantined_records(spark: SparkSession, path: str) -> DataFrame:
    """Records that are still in quarantine at ``path``."""
    repaired = _with_outcome(spark, path, "repaired").select(*RECORD_KEY)
    return _with_outcome(spark, path, "quarantine").join(repaired, RECORD_KEY, "left_anti").select(*RECORD_KEY, "timestamp", "reason", "payload")


def repair_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Move repairable records from the quarantine at ``path`` to its clean table.

    Records repaired before are out of quarantine, so a rerun adds none twice.
    Returns all repaired records.
    """
    found = repair_invoices(quarantined_records(spark, path)).select(*RECORD_KEY, "timestamp", "invoice.*")
    found.write.mode("append").parquet(f"{path}/outcome=repaired")
    return _with_outcome(spark, path, "repaired").drop("reason", "payload")


def invoice_quarantine_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined invoice records that only had names in the wrong case or numbers sent as text, repaired."""
    path = f"{new_work_dir(spark, 'quarantine-repair')}/invoices"
    quarantine_invoices(_topic(spark, folder, log.INVOICE_TOPIC), path)
    return repair_quarantine(spark, path).select("partition", "offset", *INVOICE_FIELDS)


def invoice_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice records that fail validation, with the first failing check as reason.

    Clean records go, parsed, to the clean table next to the quarantine table.
    """
    path = f"{new_work_dir(spark, 'invoice-quarantine')}/invoices"
    return quarantine_invoices(_topic(spark, folder, log.INVOICE_TOPIC), path)[1]


def invoice_clean_records(spark: SparkSession, folder: str) -> DataFrame:
    """The clean side of the invoice quarantine: records that passed every check,
    parsed into the 16 invoice fields, with topic, partition, offset and timestamp."""
    path = f"{new_work_dir(spark, 'invoice-clean')}/invoices"
    return quarantine_invoices(_topic(spark, folder, log.INVOICE_TOPIC), path)[0]


def archive_topics(spark: SparkSession, records: DataFrame, archive_path: str) -> None:
    """Append records past each partition's highest archived offset to a Parquet archive.

    The archive is partitioned by topic.  On the first run every record is
    written; a rerun after more records arrived adds only the new offsets.
    The archived ends are one row per partition and are broadcast after a
    size check, so the records are filtered where they lie, never shuffled.
    """
    fresh = records
    if path_exists(spark, archive_path):
        ends = read_log_archive(spark, archive_path).groupBy("topic", "partition").agg(F.max("offset").alias("_archived"))
        fresh = records.join(broadcast_if_small(ends), ["topic", "partition"], "left").where(
            F.col("_archived").isNull() | (F.col("offset") > F.col("_archived"))
        )
    fresh = fresh.select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")
    fresh.write.mode("append").partitionBy("topic").parquet(archive_path)


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics, from the earliest offset, kept as a columnar archive partitioned by topic."""
    path = f"{new_work_dir(spark, 'topic-archive')}/archive"
    archive_topics(spark, _log(spark, folder), path)
    return read_log_archive(spark, path).select("key", "value", "topic", "partition", "offset", "timestamp", "timestampType")


def invoice_payload_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Every invoice record's value parsed against the declared invoice schema.

    One row per record (retries and malformed values included): partition,
    offset and the 16 invoice fields; a malformed, null or empty value gives
    null fields.
    """
    records = log.with_invoice(_topic(spark, folder, log.INVOICE_TOPIC))
    return records.select("partition", "offset", "invoice.*")
