"""Declared schemas of the point-of-sale data model.

Invoices are nested documents (a delivery address struct and an array of line
items).  Log records use the envelope that Spark's Kafka source produces, so
every log operator runs unchanged on a live topic or on a Parquet archive of
one.  Declaring schemas (instead of inferring them) keeps streaming queries
stable across restarts and lets JSON parsing skip inference scans.
"""

from __future__ import annotations

from pyspark.sql import types as T

ADDRESS_SCHEMA = T.StructType(
    [
        T.StructField("AddressLine", T.StringType()),
        T.StructField("City", T.StringType()),
        T.StructField("State", T.StringType()),
        T.StructField("PinCode", T.StringType()),
        T.StructField("ContactNumber", T.StringType()),
    ]
)

LINE_ITEM_SCHEMA = T.StructType(
    [
        T.StructField("ItemCode", T.StringType()),
        T.StructField("ItemDescription", T.StringType()),
        T.StructField("ItemPrice", T.DoubleType()),
        T.StructField("ItemQty", T.IntegerType()),
        T.StructField("TotalValue", T.DoubleType()),
    ]
)

INVOICE_SCHEMA = T.StructType(
    [
        T.StructField("InvoiceNumber", T.StringType()),
        T.StructField("CreatedTime", T.LongType()),
        T.StructField("StoreID", T.StringType()),
        T.StructField("PosID", T.StringType()),
        T.StructField("CashierID", T.StringType()),
        T.StructField("CustomerType", T.StringType()),
        T.StructField("CustomerCardNo", T.StringType()),
        T.StructField("TotalAmount", T.DoubleType()),
        T.StructField("NumberOfItems", T.IntegerType()),
        T.StructField("PaymentMethod", T.StringType()),
        T.StructField("CGST", T.DoubleType()),
        T.StructField("SGST", T.DoubleType()),
        T.StructField("CESS", T.DoubleType()),
        T.StructField("DeliveryType", T.StringType()),
        T.StructField("DeliveryAddress", ADDRESS_SCHEMA),
        T.StructField("InvoiceLineItems", T.ArrayType(LINE_ITEM_SCHEMA)),
    ]
)

INVOICE_FIELDS = [f.name for f in INVOICE_SCHEMA.fields]

# An invoice as landed in the file drop: the document plus where and when it landed.
LANDED_INVOICE_SCHEMA = T.StructType(
    INVOICE_SCHEMA.fields
    + [
        T.StructField("landing_file", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
    ]
)

# Record envelope of a log topic, as produced by Spark's Kafka source.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# One consumer-group offset commit.
COMMIT_SCHEMA = T.StructType(
    [
        T.StructField("group_id", T.StringType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("commit_time", T.TimestampType()),
        T.StructField("metadata", T.StringType()),
    ]
)

# Column names of the mental-health survey CSV, in file order.
SURVEY_COLUMNS = [
    "Timestamp", "Age", "Gender", "Country", "state", "self_employed",
    "family_history", "treatment", "work_interfere", "no_employees",
    "remote_work", "tech_company", "benefits", "care_options",
    "wellness_program", "seek_help", "anonymity", "leave",
    "mental_health_consequence", "phys_health_consequence", "coworkers",
    "supervisor", "mental_health_interview", "phys_health_interview",
    "mental_vs_physical", "obs_consequence", "comments",
]

SURVEY_TEXT_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in SURVEY_COLUMNS])


def with_corrupt_column(schema: T.StructType, name: str = "_corrupt_record") -> T.StructType:
    """Append the column that permissive JSON parsing fills with a failing record's text."""
    return T.StructType(schema.fields + [T.StructField(name, T.StringType())])
