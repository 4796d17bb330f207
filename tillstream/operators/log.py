"""Operators on log records (the Kafka record envelope).

They work on a live topic read through Spark's Kafka source and on a
Parquet archive of one alike, batch or streaming.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.json import encode_json, parse_payload, with_computed_once
from tillstream.functions.records import format_keyed_line
from tillstream.functions.text import is_blank, utf8_is_valid, utf8_text
from tillstream.operators.invoices import latest_per_key
from tillstream.schemas import INVOICE_SCHEMA, with_corrupt_column
from tillstream.session import broadcast_if_small

INVOICE_TOPIC = "pos-invoices"
TELLER_TOPIC = "teller-events"
# Loyalty points earned per unit of invoice amount.
LOYALTY_RATE = 0.2

NOTIFICATION_SCHEMA = T.StructType(
    [f for f in INVOICE_SCHEMA.fields if f.name in ("InvoiceNumber", "CustomerCardNo", "TotalAmount")]
)


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == F.lit(topic))


def payload_text(records: DataFrame) -> DataFrame:
    """Every record's value decoded as UTF-8, invalid bytes as U+FFFD; never fails."""
    return records.select("topic", "partition", "offset", utf8_text("value").alias("text"))


def value_lines(records: DataFrame) -> DataFrame:
    """Console rendering of values: one line per record, ``null`` for a null value."""
    return records.select("partition", "offset", F.coalesce(utf8_text("value"), F.lit("null")).alias("line"))


def keyed_lines(records: DataFrame, sep: str = ":") -> DataFrame:
    """Console rendering of keyed records: ``key<sep>value``."""
    return records.select(
        "partition", "offset", format_keyed_line(utf8_text("key"), utf8_text("value"), sep).alias("line")
    )


def record_key_text(records: DataFrame, name: str = "branch") -> DataFrame:
    return records.select(utf8_text("key").alias(name))


def partition_bounds(records: DataFrame) -> DataFrame:
    """Per (topic, partition): ``lo`` = lowest offset, ``hi`` = highest + 1, record count, gaps."""
    b = records.groupBy("topic", "partition").agg(
        F.min("offset").alias("lo"),
        (F.max("offset") + 1).alias("hi"),
        F.count(F.lit(1)).alias("records"),
    )
    return b.withColumn("gaps", F.col("hi") - F.col("lo") - F.col("records"))


def topic_counts(records: DataFrame) -> DataFrame:
    """Records and partitions holding records, per topic."""
    return records.groupBy("topic").agg(
        F.count(F.lit(1)).alias("records"), F.countDistinct("partition").alias("partitions")
    )


def retry_duplicates(records: DataFrame) -> DataFrame:
    """Groups of records with identical topic, key bytes and value bytes, appended twice or more.

    Hashes are counted first, so that only payloads whose hash repeats are
    shuffled and compared; the repeated hashes go to the log by a size-checked
    broadcast.
    """
    hashed = records.withColumn("_hash", F.xxhash64("topic", "key", "value"))
    repeated = hashed.groupBy("_hash").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("_hash")
    groups = hashed.join(broadcast_if_small(repeated), "_hash", "left_semi").groupBy("topic", "key", "value")
    return groups.agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def one_json_object(text) -> Column:
    """True when the text (white space around it ignored) is exactly one JSON object.

    Spark's JSON reader stops after the first complete value and takes single
    quotes.  So the text must hold as the only element of an array, and as the
    value of a field by strict rules; what follows a complete object breaks one
    of the two.
    """
    text = F.col(text) if isinstance(text, str) else text
    elements = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    field = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string, _corrupt_record string", _STRICT)
    whole = field.getField("_corrupt_record").isNull() & field.getField("v").isNotNull()
    return F.coalesce(text.rlike(r"^\s*\{") & (elements == 1) & whole, F.lit(False))


def with_invoice(records: DataFrame, schema: T.StructType = INVOICE_SCHEMA) -> DataFrame:
    """Add ``invoice``: the value parsed as an invoice against ``schema``.

    A value that is not one whole JSON object gives a null invoice, also if its
    first fields could be read; a field of the wrong kind is null while the
    others survive.  Pass a narrower schema when only a few fields are needed;
    Spark then skips the rest of each document.
    """
    text = utf8_text("value")
    wrapped = T.StructType([T.StructField("v", schema), T.StructField("_corrupt_record", T.StringType())])
    first = F.struct(
        F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), wrapped, _STRICT).alias("typed"),
        F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))).alias("elements"),
    )

    def judged(read: Column) -> Column:
        # Only a record that fails this parse is read again, to tell a field of the wrong kind from malformed text.
        clean = (read["elements"] == 1) & read["typed"]["_corrupt_record"].isNull()
        return F.when(clean, read["typed"]["v"]).when(one_json_object(text), parse_payload("value", schema))

    return with_computed_once(records, invoice=F.get(F.transform(F.array(first), judged), F.lit(0)))


def evolving_invoices(records: DataFrame) -> DataFrame:
    """Invoice records with their declared fields, and ``extra``: a JSON object of all other top-level fields.

    Names count in exact case.  A field nobody declared is hence kept from the
    first record that has it, without a change of schema or a restart, and rows
    written before stay readable.  ``extra`` is null if there are no such fields;
    values that are not one whole JSON object give no row.
    """
    declared = F.array(*[F.lit(f) for f in INVOICE_SCHEMA.names])
    fields = F.try_variant_get(F.try_parse_json(utf8_text("value")), "$", "map<string,variant>")
    others = F.map_filter(fields, lambda name, _: ~F.array_contains(declared, name))
    rows = with_computed_once(with_invoice(records).where("invoice IS NOT NULL"), _others=others)
    extra = F.when(F.size("_others") > 0, F.to_json(F.to_variant_object("_others")))
    return rows.select("partition", "offset", "invoice.*", extra.alias("extra"))


def loyalty_value(invoice: Column, rate: float = LOYALTY_RATE) -> Column:
    """JSON of card number, amount and unrounded points; null fields are omitted."""
    amount = invoice.getField("TotalAmount")
    return encode_json(
        F.struct(
            invoice.getField("CustomerCardNo").alias("CustomerCardNo"),
            amount.alias("TotalAmount"),
            (amount * F.lit(rate)).alias("EarnedLoyaltyPoints"),
        )
    )


def loyalty_notifications(records: DataFrame, rate: float = LOYALTY_RATE) -> DataFrame:
    """One keyed loyalty message per invoice record; no filter, no per-customer total."""
    parsed = with_invoice(records, NOTIFICATION_SCHEMA)
    inv = F.col("invoice")
    return parsed.select(
        "partition", "offset", inv.getField("InvoiceNumber").alias("key"), loyalty_value(inv, rate).alias("value")
    )


def latest_invoice_records(records: DataFrame, schema: T.StructType = NOTIFICATION_SCHEMA) -> DataFrame:
    """One record per invoice number despite producer retries: latest timestamp,
    then greatest partition, then greatest offset.  Records without a number are dropped."""
    parsed = with_invoice(records, schema).select(
        F.col("invoice").getField("InvoiceNumber").alias("InvoiceNumber"), "invoice", "timestamp", "partition", "offset"
    )
    parsed = parsed.where(F.col("InvoiceNumber").isNotNull())
    return latest_per_key(parsed, ["InvoiceNumber"], ["timestamp", "partition", "offset"])


def loyalty_notifications_once(records: DataFrame, rate: float = LOYALTY_RATE) -> DataFrame:
    """Exactly one loyalty message per invoice number."""
    latest = latest_invoice_records(records)
    return latest.select(F.col("InvoiceNumber").alias("key"), loyalty_value(F.col("invoice"), rate).alias("value"))


def loyalty_balance(records: DataFrame, rate: float = LOYALTY_RATE) -> DataFrame:
    """Invoices, amount and points per card, over distinct invoices."""
    inv = latest_invoice_records(records).select("invoice.CustomerCardNo", "invoice.TotalAmount")
    inv = inv.where(F.col("CustomerCardNo").isNotNull() & F.col("TotalAmount").isNotNull())
    return inv.groupBy("CustomerCardNo").agg(
        F.count(F.lit(1)).alias("invoices"),
        F.sum("TotalAmount").alias("total_amount"),
        F.sum(F.col("TotalAmount") * F.lit(rate)).alias("points"),
    )


# Reasons a log record cannot become a clean invoice, in the order they are checked.
REJECT_REASONS = ["null_value", "bad_utf8", "malformed_json", "bad_type", "no_invoice_number"]


def validate_invoice_records(records: DataFrame, schema: T.StructType = INVOICE_SCHEMA) -> DataFrame:
    """Add ``reason`` (null when the record is clean) and ``invoice`` (the parsed value).

    Two parses of the same text, each evaluated once per record: a syntax
    check (:func:`one_json_object`), and a permissive parse against the
    declared schema whose corrupt-record column is filled when any declared
    field, at any depth, holds the wrong kind of value.
    """
    out = with_computed_once(
        records,
        _text=utf8_text("value"),
        _typed=parse_payload("value", with_corrupt_column(schema)),
        _object=one_json_object(F.col("value").cast("string")),
    )
    number = F.col("_typed").getField("InvoiceNumber")
    reason = (
        F.when(F.col("value").isNull() | is_blank(F.col("_text")), F.lit("null_value"))
        .when(~utf8_is_valid("value"), F.lit("bad_utf8"))
        .when(~F.col("_object"), F.lit("malformed_json"))
        .when(F.col("_typed").getField("_corrupt_record").isNotNull(), F.lit("bad_type"))
        .when(number.isNull() | (number == F.lit("")), F.lit("no_invoice_number"))
    )
    invoice = F.col("_typed").dropFields("_corrupt_record")
    return out.withColumns({"reason": reason, "invoice": invoice, "payload": F.when(reason.isNotNull(), F.col("_text"))}).drop(
        "_text", "_typed", "_object"
    )


def quarantine_split(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """``(clean, rejected)``: parsed clean invoices, and failing records with their reason."""
    checked = validate_invoice_records(records)
    clean = checked.where(F.col("reason").isNull()).select("topic", "partition", "offset", "timestamp", "invoice.*")
    rejected = checked.where(F.col("reason").isNotNull()).select("partition", "offset", "reason", "payload")
    return clean, rejected


def checked_records(records: DataFrame) -> DataFrame:
    """Every record with ``reason`` (null when clean), ``payload`` text and the parsed invoice fields."""
    checked = validate_invoice_records(records)
    return checked.select("topic", "partition", "offset", "timestamp", "reason", "payload", "invoice.*")
