"""Jobs over landed invoices (the ``invoice_feed`` table of JSON-lines landings)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.functions.json import encode_json_bytes
from tillstream.operators import invoices as inv
from tillstream.schemas import INVOICE_FIELDS, LANDED_INVOICE_SCHEMA
from tillstream.session import new_work_dir, read_table
from tillstream.sinks import publish_to_archive, write_table
from tillstream.sinks.keyed import read_keyed, table_version, update_keyed

# Topic that landed invoices are published to.
INVOICE_TOPIC = "pos-invoices"

FEED = "invoice_feed"


def _feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, FEED)


def invoice_store_count(spark: SparkSession, folder: str) -> DataFrame:
    """Landed invoice rows per store, repeats and corrections included."""
    return inv.count_rows_by(_feed(spark, folder), ["StoreID"])


INVOICE_STORE_COUNT_SQL = "SELECT StoreID, count(*) AS count FROM invoice_feed GROUP BY StoreID"


def cashier_invoice_count(spark: SparkSession, folder: str) -> DataFrame:
    """Landed invoice rows per store, till and cashier."""
    return inv.count_rows_by(_feed(spark, folder), ["StoreID", "PosID", "CashierID"], "invoices")


CASHIER_INVOICE_COUNT_SQL = (
    "SELECT StoreID, PosID, CashierID, count(*) AS invoices FROM invoice_feed GROUP BY StoreID, PosID, CashierID"
)


def card_invoice_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct invoices and rows per customer card, to find frequent customers."""
    df = _feed(spark, folder).where(F.col("InvoiceNumber").isNotNull() & F.col("CustomerCardNo").isNotNull())
    return df.groupBy("CustomerCardNo").agg(
        F.countDistinct("InvoiceNumber").alias("invoices"), F.count(F.lit(1)).alias("rows")
    )


CARD_INVOICE_COUNT_SQL = """
SELECT CustomerCardNo, count(DISTINCT InvoiceNumber) AS invoices, count(*) AS rows
FROM invoice_feed WHERE InvoiceNumber IS NOT NULL AND CustomerCardNo IS NOT NULL
GROUP BY CustomerCardNo
"""


def store_payment_count(spark: SparkSession, folder: str) -> DataFrame:
    """Landed invoices per store and normalised payment method."""
    df = _feed(spark, folder).select("StoreID", inv.normalised_method(F.col("PaymentMethod")).alias("method"))
    return inv.count_rows_by(df, ["StoreID", "method"], "invoices")


STORE_PAYMENT_COUNT_SQL = """
SELECT StoreID, upper(trim(PaymentMethod)) AS method, count(*) AS invoices
FROM invoice_feed GROUP BY StoreID, upper(trim(PaymentMethod))
"""


def delivery_city_count(spark: SparkSession, folder: str) -> DataFrame:
    """Home-delivery invoices per delivery city."""
    df = _feed(spark, folder).where(F.col("DeliveryType") == F.lit("HOME-DELIVERY"))
    return inv.count_rows_by(df.select(F.col("DeliveryAddress").getField("City").alias("City")), ["City"], "invoices")


DELIVERY_CITY_COUNT_SQL = """
SELECT DeliveryAddress.City AS City, count(*) AS invoices
FROM invoice_feed WHERE DeliveryType = 'HOME-DELIVERY' GROUP BY DeliveryAddress.City
"""


def landing_file_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per landed file: rows, distinct invoices, rows without a number, landing times."""
    return inv.landing_file_audit(_feed(spark, folder))


LANDING_FILE_AUDIT_SQL = """
SELECT landing_file, count(*) AS rows, count(DISTINCT InvoiceNumber) AS invoices,
       count(*) FILTER (WHERE InvoiceNumber IS NULL) AS missing_number,
       min(landed_at) AS first_landed, max(landed_at) AS last_landed
FROM invoice_feed GROUP BY landing_file
"""


def late_invoice_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that landed more than an hour after the till created them."""
    return inv.late_arrivals(_feed(spark, folder), 3600)


LATE_INVOICE_ARRIVALS_SQL = """
SELECT InvoiceNumber, StoreID, landing_file, make_timestamp(CreatedTime * 1000) AS created_at, landed_at,
       (epoch_us(landed_at) - CreatedTime * 1000) // 1000000 AS delay_seconds
FROM invoice_feed
WHERE CreatedTime IS NOT NULL AND epoch_us(landed_at) - CreatedTime * 1000 > 3600000000
"""


def invoice_total_check(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices whose amount or item count disagrees with their line items."""
    return inv.total_check(_feed(spark, folder))


INVOICE_TOTAL_CHECK_SQL = """
WITH t AS (
  SELECT InvoiceNumber, landing_file, TotalAmount,
         coalesce(list_sum(list_transform(InvoiceLineItems, lambda x: coalesce(x.TotalValue, 0.0))), 0.0) AS line_total,
         NumberOfItems, coalesce(len(InvoiceLineItems), 0)::INTEGER AS line_count
  FROM invoice_feed)
SELECT *, coalesce(TotalAmount IS NOT NULL AND abs(TotalAmount - line_total) <= 0.005, false) AS amount_ok,
          coalesce(NumberOfItems IS NOT NULL AND NumberOfItems = line_count, false) AS count_ok
FROM t
WHERE NOT (coalesce(TotalAmount IS NOT NULL AND abs(TotalAmount - line_total) <= 0.005, false)
           AND coalesce(NumberOfItems IS NOT NULL AND NumberOfItems = line_count, false))
"""


def line_value_check(spark: SparkSession, folder: str) -> DataFrame:
    """Invoice lines whose value differs from price times quantity."""
    return inv.line_value_check(_feed(spark, folder))


def returned_item_check(spark: SparkSession, folder: str) -> DataFrame:
    """Items returned by a customer card, checked against what the card had bought."""
    return inv.returned_items(_feed(spark, folder))


def invoice_delivery_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Nested delivery-address fields of each invoice as top-level columns."""
    return inv.delivery_fields(_feed(spark, folder))


INVOICE_DELIVERY_FIELDS_SQL = """
SELECT InvoiceNumber, DeliveryType, DeliveryAddress.AddressLine AS AddressLine, DeliveryAddress.City AS City,
       DeliveryAddress.State AS State, DeliveryAddress.PinCode AS PinCode,
       DeliveryAddress.ContactNumber AS ContactNumber
FROM invoice_feed
"""


def invoice_line_positions(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line item with its position, repeating the invoice number."""
    return inv.line_positions(_feed(spark, folder))


INVOICE_LINE_POSITIONS_SQL = """
SELECT InvoiceNumber, line_no::INTEGER AS line_no, item.ItemCode AS ItemCode, item.ItemDescription AS ItemDescription,
       item.ItemPrice AS ItemPrice, item.ItemQty AS ItemQty, item.TotalValue AS TotalValue
FROM (SELECT InvoiceNumber, unnest(InvoiceLineItems) AS item,
             unnest(generate_series(1, len(InvoiceLineItems))) AS line_no
      FROM invoice_feed WHERE len(InvoiceLineItems) > 0)
"""


def flat_line_items(spark: SparkSession, folder: str) -> DataFrame:
    """Landed invoices flattened to one row per line item (batch form of the file stream job)."""
    return inv.flatten_invoices(_feed(spark, folder))


FLAT_LINE_ITEMS_SQL = """
SELECT InvoiceNumber, CreatedTime, StoreID, PosID, CustomerType, PaymentMethod, DeliveryType,
       DeliveryAddress.City AS City, DeliveryAddress.State AS State, DeliveryAddress.PinCode AS PinCode,
       item.ItemCode AS ItemCode, item.ItemDescription AS ItemDescription, item.ItemPrice AS ItemPrice,
       item.ItemQty AS ItemQty, item.TotalValue AS TotalValue
FROM (SELECT *, unnest(InvoiceLineItems) AS item FROM invoice_feed WHERE len(InvoiceLineItems) > 0)
"""


def item_line_count(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened invoice lines and total quantity per item code."""
    flat = inv.flatten_invoices(_feed(spark, folder))
    return flat.groupBy("ItemCode").agg(
        F.count(F.lit(1)).alias("lines"), F.coalesce(F.sum("ItemQty"), F.lit(0)).cast("bigint").alias("quantity")
    )


ITEM_LINE_COUNT_SQL = f"""
SELECT ItemCode, count(*) AS lines, coalesce(sum(ItemQty), 0)::BIGINT AS quantity
FROM ({FLAT_LINE_ITEMS_SQL}) GROUP BY ItemCode
"""


def store_item_count(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened invoice lines per store and item code (a heavily skewed grouping).

    Partial aggregation collapses the hot store's lines inside every task
    before the shuffle; adaptive execution splits any shuffle partition that
    is still oversized.
    """
    flat = inv.flatten_invoices(_feed(spark, folder))
    return inv.count_rows_by(flat, ["StoreID", "ItemCode"], "lines")


STORE_ITEM_COUNT_SQL = f"SELECT StoreID, ItemCode, count(*) AS lines FROM ({FLAT_LINE_ITEMS_SQL}) GROUP BY StoreID, ItemCode"


# log2 of the HLL sketch's register count: relative standard error about 0.8%,
# at most 16 KiB per store; small stores are counted exactly (coupon lists).
CARD_SKETCH_LG_K = 14


def approx_distinct_cards(spark: SparkSession, folder: str, lg_k: int = CARD_SKETCH_LG_K) -> DataFrame:
    """Estimated distinct customer cards per store, from a fixed-size HLL sketch per store.

    Sketches are built per task and merged, so a hot store costs one sketch
    per task, never its rows; null cards are ignored (an all-null store is 0).
    """
    df = _feed(spark, folder)
    # The sketch passes over empty texts, so it gets a hash of each card.
    card = F.when(F.col("CustomerCardNo").isNotNull(), F.xxhash64("CustomerCardNo"))
    return df.groupBy("StoreID").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg(card, lg_k)).cast("bigint").alias("est_cards")
    )


EXACT_DISTINCT_CARDS_SQL = "SELECT StoreID, count(DISTINCT CustomerCardNo) AS est_cards FROM invoice_feed GROUP BY StoreID"


def upsert_invoices(spark: SparkSession, table_path: str, updates: DataFrame) -> DataFrame:
    """Merge landed rows into the keyed current-invoice table at ``table_path``, and return the table.

    Only the hash buckets of the invoices that landed are rewritten; applying the
    same rows again leaves the content unchanged.
    """
    return update_keyed(updates.where("InvoiceNumber IS NOT NULL"), table_path, "InvoiceNumber", inv.merge_invoices, LANDED_INVOICE_SCHEMA)


def upsert_line_items(spark: SparkSession, invoices_path: str, lines_path: str, updates: DataFrame) -> DataFrame:
    """Merge landed rows into the current-invoice table and its flat line-item table.

    Lines of the invoices that landed are replaced (positions that vanished are
    deleted); other lines are kept, and buckets without any such invoice are not
    touched.  A line table has the version number of the invoice table that it
    follows; where a run failed between the two and left it behind, all lines are
    derived anew.  Returns the new line table.
    """
    landed = updates.where("InvoiceNumber IS NOT NULL")
    in_step = table_version(spark, lines_path) == table_version(spark, invoices_path)
    invoices = upsert_invoices(spark, invoices_path, updates)
    if in_step:
        invoices = read_keyed(spark, invoices_path, LANDED_INVOICE_SCHEMA, near=landed, key="InvoiceNumber")

    def replace(lines: DataFrame, changed: DataFrame) -> DataFrame:
        return inv.merge_line_items(lines if in_step else None, changed, invoices)

    changed, number = landed if in_step else invoices, table_version(spark, invoices_path)
    return update_keyed(changed, lines_path, "InvoiceNumber", replace, inv.LINE_TABLE_SCHEMA, version=number)


def invoice_current_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """The current version of every landed invoice, merged into a keyed invoice table."""
    table = f"{new_work_dir(spark, 'current-invoices')}/invoices"
    return upsert_invoices(spark, table, _feed(spark, folder))


INVOICE_CURRENT_SQL = """
SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY InvoiceNumber ORDER BY landed_at DESC, landing_file DESC) AS rn
  FROM invoice_feed WHERE InvoiceNumber IS NOT NULL) WHERE rn = 1
"""


CURRENT_LINE_ITEMS_SQL = f"""
SELECT InvoiceNumber, line_no::INTEGER AS line_no, StoreID, CreatedTime, item.ItemCode AS ItemCode,
       item.ItemDescription AS ItemDescription, item.ItemPrice AS ItemPrice, item.ItemQty AS ItemQty,
       item.TotalValue AS TotalValue
FROM (SELECT InvoiceNumber, StoreID, CreatedTime, unnest(InvoiceLineItems) AS item,
             unnest(generate_series(1, len(InvoiceLineItems))) AS line_no
      FROM ({INVOICE_CURRENT_SQL}) WHERE len(InvoiceLineItems) > 0)
"""


def line_item_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Flat line items of the current version of each invoice, merged into a keyed line table."""
    work = new_work_dir(spark, "current-line-items")
    return upsert_line_items(spark, f"{work}/invoices", f"{work}/lines", _feed(spark, folder))


def invoice_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Landed invoices as keyed UTF-8 JSON messages (null fields written as null), published
    to the invoice topic; returns the messages as published."""
    df = _feed(spark, folder)
    messages = df.select(
        F.col("InvoiceNumber").alias("key"), encode_json_bytes(F.struct(*INVOICE_FIELDS), keep_nulls=True).alias("value")
    )
    path = f"{new_work_dir(spark, 'invoice-publish')}/published"
    publish_to_archive(messages, path, INVOICE_TOPIC)
    published = spark.read.parquet(path)
    return published.select(F.col("key").cast("string").alias("key"), "value")
