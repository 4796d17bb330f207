"""Invoice operators: flattening, current versions, consistency checks and counts.

All of them are narrow projections, generators or keyed aggregations over
Spark's built-in expressions.  Keyed aggregations use partial (map-side)
aggregation, so a hot store or item code is pre-aggregated in every task
before the shuffle instead of landing whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.text import strip_space
from tillstream.schemas import INVOICE_FIELDS, INVOICE_SCHEMA, LINE_ITEM_SCHEMA

ITEM_FIELDS = [f.name for f in LINE_ITEM_SCHEMA.fields]
ADDRESS_LEAVES = ["AddressLine", "City", "State", "PinCode", "ContactNumber"]

# Invoice columns repeated on every flattened line item of a landed file.
FILE_HEADER = ["InvoiceNumber", "CreatedTime", "StoreID", "PosID", "CustomerType", "PaymentMethod", "DeliveryType"]
# The same for invoices read from the log topic, which carry no store column.
TOPIC_HEADER = ["InvoiceNumber", "CreatedTime", "PosID", "CustomerType", "PaymentMethod", "DeliveryType"]
# Delivery-address fields lifted onto every flattened line item.
FLAT_ADDRESS = ["City", "State", "PinCode"]


def flatten_invoices(invoices: DataFrame, header: list[str] = FILE_HEADER, address: list[str] = FLAT_ADDRESS) -> DataFrame:
    """One row per line item: header columns, address leaves, then item fields.

    A null element gives a row with null item fields; a null or empty array
    gives no row.  Values are copied, never recomputed.  No shuffle.
    """
    exploded = invoices.select(
        *header,
        *[F.col("DeliveryAddress").getField(a).alias(a) for a in address],
        F.explode("InvoiceLineItems").alias("_item"),
    )
    return exploded.select(*header, *address, *[F.col("_item").getField(f).alias(f) for f in ITEM_FIELDS])


def line_positions(invoices: DataFrame, keep: list[str] = ["InvoiceNumber"]) -> DataFrame:
    """One row per line item with its 1-based array position ``line_no``."""
    exploded = invoices.select(*keep, F.posexplode("InvoiceLineItems").alias("_pos", "_item"))
    return exploded.select(
        *keep[:1],
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        *keep[1:],
        *[F.col("_item").getField(f).alias(f) for f in ITEM_FIELDS],
    )


def delivery_fields(invoices: DataFrame) -> DataFrame:
    """Lift the delivery-address leaves to top-level columns named after the leaf."""
    return invoices.select(
        "InvoiceNumber", "DeliveryType", *[F.col("DeliveryAddress").getField(a).alias(a) for a in ADDRESS_LEAVES]
    )


def latest_per_key(df: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Keep, per key, the row that is greatest in ``order`` (lexicographically).

    A single ``max_by`` aggregate: each task keeps one candidate row per key
    before the shuffle, so a key holding a large share of the rows costs one
    row per task, not a task full of rows.  Among rows still tied on
    ``order``, the copy with more non-null columns wins (a repeat that lost a
    field is the worse copy), then a 64-bit hash of the content decides, so
    the same input always keeps the same row, however it is split into
    batches or tasks.
    """
    rest = [c for c in df.columns if c not in keys]
    row = F.struct(*rest)
    filled = sum((F.col(c).isNotNull().cast("int") for c in rest), F.lit(0))
    best = F.max_by(row, F.struct(*[F.col(c) for c in order], filled, F.xxhash64(*rest))).alias("_best")
    return df.groupBy(*keys).agg(best).select(*keys, *[F.col("_best").getField(c).alias(c) for c in rest])


def current_invoices(landed: DataFrame) -> DataFrame:
    """The current version of every invoice: latest ``landed_at``, then greatest ``landing_file``.

    Resends and corrections collapse onto one row; rows without an invoice
    number are left out.  Merging is associative and idempotent, so applying
    the same files again, or file by file, gives the same table.
    """
    keyed = landed.where(F.col("InvoiceNumber").isNotNull())
    cols = INVOICE_FIELDS + ["landing_file", "landed_at"]
    return latest_per_key(keyed.select(*cols), ["InvoiceNumber"], ["landed_at", "landing_file"]).select(*cols)


def merge_invoices(current: DataFrame | None, updates: DataFrame) -> DataFrame:
    """Merge new landed rows into a current-invoice table (upsert by invoice number)."""
    cols = INVOICE_FIELDS + ["landing_file", "landed_at"]
    combined = updates.select(*cols) if current is None else current.select(*cols).unionByName(updates.select(*cols))
    return current_invoices(combined)


LINE_ITEM_TABLE_KEEP = ["InvoiceNumber", "StoreID", "CreatedTime"]
LINE_TABLE_SCHEMA = T.StructType(
    [T.StructField("InvoiceNumber", T.StringType()), T.StructField("line_no", T.IntegerType())]
    + [INVOICE_SCHEMA[c] for c in LINE_ITEM_TABLE_KEEP[1:]]
    + list(LINE_ITEM_SCHEMA.fields)
)


def current_line_items(current: DataFrame) -> DataFrame:
    """Flat line items of current invoices, keyed by (InvoiceNumber, line_no)."""
    return line_positions(current, LINE_ITEM_TABLE_KEEP)


def merge_line_items(lines: DataFrame | None, updates: DataFrame, merged: DataFrame) -> DataFrame:
    """The line-item table after ``updates`` went into the current-invoice table, now ``merged``.

    Invoices that the updates name have all their lines replaced (new positions
    inserted, vanished ones deleted); lines of other invoices are kept as they
    are.  Without a previous line table, all lines are derived from ``merged``.
    """
    if lines is None:
        return current_line_items(merged)
    changed = updates.where("InvoiceNumber IS NOT NULL").select("InvoiceNumber").distinct()
    kept = lines.join(changed, "InvoiceNumber", "left_anti")
    fresh = current_line_items(merged.join(changed, "InvoiceNumber", "left_semi"))
    return kept.unionByName(fresh)


def array_length(c: Column) -> Column:
    """Length of an array, 0 for null, independent of the session's null-size setting."""
    return F.when(c.isNull(), F.lit(0)).otherwise(F.size(c))


def total_check(landed: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Invoices whose total amount or item count disagrees with their line items."""
    items = F.col("InvoiceLineItems")
    line_total = F.coalesce(
        F.aggregate(items, F.lit(0.0), lambda acc, x: acc + F.coalesce(x.getField("TotalValue"), F.lit(0.0))),
        F.lit(0.0),
    )
    checked = landed.select(
        "InvoiceNumber", "landing_file", "TotalAmount", line_total.alias("line_total"),
        "NumberOfItems", array_length(items).cast("int").alias("line_count"),
    )
    amount_ok = F.col("TotalAmount").isNotNull() & (F.abs(F.col("TotalAmount") - F.col("line_total")) <= tolerance)
    count_ok = F.col("NumberOfItems").isNotNull() & (F.col("NumberOfItems") == F.col("line_count"))
    checked = checked.withColumns({"amount_ok": amount_ok, "count_ok": count_ok})
    return checked.where(~F.col("amount_ok") | ~F.col("count_ok"))


def line_value_check(landed: DataFrame, tolerance: float = 0.005) -> DataFrame:
    """Line items whose value differs from price times quantity (rounded half up to cents).

    Null elements are skipped; an element with a null price, quantity or
    value is always reported.
    """
    exploded = landed.select("InvoiceNumber", F.posexplode("InvoiceLineItems").alias("_pos", "_item"))
    item = F.col("_item")
    expected = F.round(item.getField("ItemPrice") * item.getField("ItemQty"), 2)
    out = exploded.where(item.isNotNull()).select(
        "InvoiceNumber",
        (F.col("_pos") + 1).cast("int").alias("line_no"),
        *[item.getField(f).alias(f) for f in ("ItemCode", "ItemPrice", "ItemQty", "TotalValue")],
        expected.alias("expected"),
    )
    bad = F.col("expected").isNull() | F.col("TotalValue").isNull() | (F.abs(F.col("expected") - F.col("TotalValue")) > tolerance)
    return out.where(bad)


def late_arrivals(landed: DataFrame, threshold_seconds: int = 3600) -> DataFrame:
    """Invoices that landed more than ``threshold_seconds`` after the till created them."""
    delay_us = F.unix_micros("landed_at") - F.col("CreatedTime") * F.lit(1000)
    out = landed.where(F.col("CreatedTime").isNotNull()).select(
        "InvoiceNumber", "StoreID", "landing_file",
        F.timestamp_millis("CreatedTime").alias("created_at"), "landed_at", delay_us.alias("_delay_us"),
    )
    out = out.where(F.col("_delay_us") > F.lit(threshold_seconds * 1_000_000))
    return out.withColumn("delay_seconds", F.expr("_delay_us div 1000000")).drop("_delay_us")


def landing_file_audit(landed: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct invoices, rows without number, first and last landing."""
    return landed.groupBy("landing_file").agg(
        F.count(F.lit(1)).alias("rows"),
        F.countDistinct("InvoiceNumber").alias("invoices"),
        F.sum(F.when(F.col("InvoiceNumber").isNull(), 1).otherwise(0)).cast("bigint").alias("missing_number"),
        F.min("landed_at").alias("first_landed"),
        F.max("landed_at").alias("last_landed"),
    )


def normalised_method(c: Column) -> Column:
    """Payment method with surrounding white space removed, upper-cased."""
    return F.upper(strip_space(c))


def count_rows_by(df: DataFrame, keys: list, name: str = "count") -> DataFrame:
    """Rows per key (null keys form their own group) with map-side pre-aggregation."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def returned_items(landed: DataFrame) -> DataFrame:
    """Every item returned by a customer card, with what the card bought and returned of it until then.

    A negative quantity returns units.  ``covered`` tells whether the card had
    bought as many units as it returned, this invoice included.  Only the latest
    landing of an invoice counts; where two tie, the one with the greater fields.
    Invoices without a card or creation time are left out, and so are lines without
    code or quantity.  Histories are kept per card and item, so a card
    used for many purchases is spread over tasks.
    """
    latest = F.max(F.struct("landed_at", "landing_file", *INVOICE_FIELDS)).alias("latest")
    invoices = landed.where("InvoiceNumber IS NOT NULL").groupBy("InvoiceNumber").agg(latest).select("latest.*")
    items = invoices.where("CustomerCardNo IS NOT NULL AND CreatedTime IS NOT NULL").select(
        "InvoiceNumber", "CustomerCardNo", "CreatedTime", F.explode("InvoiceLineItems").alias("item")
    )
    quantity = F.col("item.ItemQty").cast("bigint")
    moved = items.where("item.ItemCode IS NOT NULL AND item.ItemQty <> 0").groupBy(
        "CustomerCardNo", F.col("item.ItemCode").alias("ItemCode"), "CreatedTime", "InvoiceNumber"
    ).agg(F.sum(F.greatest(quantity, F.lit(0))).alias("bought"), F.sum(F.greatest(-quantity, F.lit(0))).alias("returned"))

    history = Window.partitionBy("CustomerCardNo", "ItemCode").orderBy("CreatedTime", "InvoiceNumber")
    so_far = history.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    found = moved.select(
        "InvoiceNumber", "ItemCode", "CustomerCardNo", "returned",
        F.sum("bought").over(so_far).alias("bought_total"),
        F.sum("returned").over(so_far).alias("returned_total"),
        F.last(F.when(F.col("bought") > 0, F.col("InvoiceNumber")), ignorenulls=True).over(so_far).alias("last_purchase"),
    )
    return found.where("returned > 0").withColumn("covered", F.col("returned_total") <= F.col("bought_total"))
