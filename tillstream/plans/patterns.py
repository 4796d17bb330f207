"""Patterns over all landed invoices: numbers that never landed, cards that hop
between stores, and items bought together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.session import broadcast_if_small, new_work_dir, read_table
from tillstream.sinks import write_table

HOUR_MS = 3_600_000


def number_gaps(invoices: DataFrame, block_bits: int = 20) -> DataFrame:
    """Runs of missing numbers between the lowest and highest ``InvoiceNumber`` present.

    Texts that are not plain digits, or too large for 64 bits, are ignored.
    Neighbours are found inside blocks of about a million numbers; only each
    block's first and last number meet in one place.
    """
    digits = F.when(F.col("InvoiceNumber").rlike(r"\A[0-9]+\z"), F.regexp_replace("InvoiceNumber", "^0+(?=[0-9])", ""))
    numbers = invoices.select(digits.try_cast("bigint").alias("number")).where("number IS NOT NULL").distinct()
    numbers = numbers.withColumn("block", F.shiftright("number", block_bits))
    inside = numbers.select(F.lag("number").over(Window.partitionBy("block").orderBy("number")).alias("lower"), F.col("number").alias("upper"))
    blocks = numbers.groupBy("block").agg(F.min("number").alias("first"), F.max("number").alias("last"))
    between = blocks.select(F.lag("last").over(Window.orderBy("block")).alias("lower"), F.col("first").alias("upper"))
    gaps = inside.union(between).where("upper > lower + 1")
    return gaps.selectExpr("lower + 1 AS first_missing", "upper - 1 AS last_missing", "upper - lower - 1 AS missing")


def invoice_number_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Invoices that never landed, as gaps in the running invoice numbers."""
    return number_gaps(read_table(spark, folder, "invoice_feed"))


INVOICE_NUMBER_GAPS_SQL = """
WITH numbers AS (
  SELECT DISTINCT try_cast(InvoiceNumber AS BIGINT) AS lower
  FROM invoice_feed WHERE regexp_full_match(InvoiceNumber, '[0-9]+')),
neighbours AS (SELECT lower, lead(lower) OVER (ORDER BY lower) AS upper FROM numbers WHERE lower IS NOT NULL)
SELECT lower + 1 AS first_missing, upper - 1 AS last_missing, upper - lower - 1 AS missing
FROM neighbours WHERE upper > lower + 1
"""


def store_hops(invoices: DataFrame, limit_ms: int = HOUR_MS) -> DataFrame:
    """Invoices whose card was used in another store at most ``limit_ms`` before.

    The latest landed version of each invoice counts.  A card's invoices are cut
    into time slots of the limit's length, each with the last invoice of the slot
    before it: an earlier one is too old to matter, and a card that is used all
    the time is spread over many tasks.
    """
    order = ["landed_at", "landing_file", "CreatedTime", "CustomerCardNo", "StoreID"]
    current = invoices.where("InvoiceNumber IS NOT NULL").groupBy("InvoiceNumber").agg(F.max(F.struct(*order)).alias("v"))
    used = current.select(
        F.col("v.CustomerCardNo").alias("card"),
        F.floor((F.col("v.CreatedTime") - F.pmod("v.CreatedTime", F.lit(limit_ms))) / limit_ms).alias("slot"),
        F.struct(F.col("v.CreatedTime").alias("time"), F.col("InvoiceNumber").alias("invoice"), F.col("v.StoreID").alias("store")).alias("use"),
    ).where("card IS NOT NULL AND use.time IS NOT NULL AND use.store IS NOT NULL")
    last = used.groupBy("card", "slot").agg(F.max("use").alias("use")).select("card", F.col("slot") + 1, "use", F.lit(False))
    slots = used.withColumn("own", F.lit(True)).union(last)
    before = F.lag("use").over(Window.partitionBy("card", "slot").orderBy("use"))
    hops = slots.withColumn("before", before).where(f"own AND before.store <> use.store AND use.time - before.time <= {limit_ms}")
    return hops.select(
        F.col("card").alias("CustomerCardNo"),
        F.col("use.invoice").alias("InvoiceNumber"),
        F.col("use.store").alias("StoreID"),
        F.timestamp_millis("use.time").alias("created_at"),
        F.col("before.invoice").alias("previous_invoice"),
        F.col("before.store").alias("previous_store"),
        F.expr("(use.time - before.time) div 1000").alias("seconds"),
    )


def card_store_hops(spark: SparkSession, folder: str) -> DataFrame:
    """Customer cards used in two different stores within an hour, a sign of a copied card."""
    return store_hops(read_table(spark, folder, "invoice_feed"))


CARD_STORE_HOPS_SQL = """
WITH current AS (
  SELECT * FROM invoice_feed WHERE InvoiceNumber IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY InvoiceNumber ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST,
    CreatedTime DESC NULLS LAST, CustomerCardNo DESC NULLS LAST, StoreID DESC NULLS LAST) = 1),
ordered AS (
  SELECT *, lag(InvoiceNumber) OVER card AS previous_invoice, lag(StoreID) OVER card AS previous_store, lag(CreatedTime) OVER card AS previous_time
  FROM current WHERE CreatedTime IS NOT NULL AND CustomerCardNo IS NOT NULL AND StoreID IS NOT NULL
  WINDOW card AS (PARTITION BY CustomerCardNo ORDER BY CreatedTime, InvoiceNumber))
SELECT CustomerCardNo, InvoiceNumber, StoreID, make_timestamp(CreatedTime * 1000) AS created_at, previous_invoice, previous_store,
       (CreatedTime - previous_time) // 1000 AS seconds
FROM ordered WHERE previous_store <> StoreID AND CreatedTime - previous_time <= 3600000
"""


def baskets(invoices: DataFrame) -> DataFrame:
    """The distinct item codes, ascending, of each invoice's latest landed version; rows that tie for it are pooled."""
    codes = F.filter(F.transform("InvoiceLineItems", lambda line: line["ItemCode"]), lambda code: code.isNotNull())
    rows = invoices.where("InvoiceNumber IS NOT NULL").select("InvoiceNumber", "landed_at", "landing_file", F.array_distinct(codes).alias("codes"))
    versions = rows.groupBy("InvoiceNumber", "landed_at", "landing_file").agg(F.flatten(F.collect_set("codes")).alias("codes"))
    latest = versions.groupBy("InvoiceNumber").agg(F.max_by("codes", F.struct("landed_at", "landing_file")).alias("codes"))
    return latest.select(F.sort_array(F.array_distinct("codes")).alias("codes")).where("size(codes) > 0")


def item_pair_affinity(spark: SparkSession, folder: str) -> DataFrame:
    """Items bought together: how often, and how much more often than by chance (``lift``)."""
    held = write_table(baskets(read_table(spark, folder, "invoice_feed")), new_work_dir(spark, "baskets"))
    total = held.count()
    firsts = held.select("codes", F.posexplode("codes").alias("at", "item_a"))
    behind = F.slice("codes", F.col("at") + 2, F.size("codes"))
    pairs = firsts.select("item_a", F.explode(behind).alias("item_b")).groupBy("item_a", "item_b").agg(F.count("*").alias("together"))
    items = broadcast_if_small(held.select(F.explode("codes").alias("item")).groupBy("item").agg(F.count("*").alias("n")))
    for side in ("a", "b"):
        pairs = pairs.join(items.select(F.col("item").alias(f"item_{side}"), F.col("n").alias(f"baskets_{side}")), f"item_{side}")
    lift = F.col("together") * F.lit(float(total)) / (F.col("baskets_a").cast("double") * F.col("baskets_b"))
    return pairs.select("item_a", "item_b", "together", "baskets_a", "baskets_b", lift.alias("lift"))


ITEM_PAIR_AFFINITY_SQL = """
WITH latest AS (
  SELECT InvoiceNumber, InvoiceLineItems FROM invoice_feed WHERE InvoiceNumber IS NOT NULL
  QUALIFY rank() OVER (PARTITION BY InvoiceNumber ORDER BY landed_at DESC NULLS LAST, landing_file DESC NULLS LAST) = 1),
lines AS (SELECT InvoiceNumber, unnest(InvoiceLineItems).ItemCode AS item FROM latest),
held AS (SELECT DISTINCT InvoiceNumber, item FROM lines WHERE item IS NOT NULL),
items AS (SELECT item, count(*) AS n FROM held GROUP BY item),
pairs AS (
  SELECT a.item AS item_a, b.item AS item_b, count(*) AS together
  FROM held a JOIN held b ON a.InvoiceNumber = b.InvoiceNumber AND a.item < b.item GROUP BY a.item, b.item)
SELECT item_a, item_b, together, x.n AS baskets_a, y.n AS baskets_b,
       together * (SELECT count(DISTINCT InvoiceNumber) FROM held)::DOUBLE / (x.n::DOUBLE * y.n) AS lift
FROM pairs JOIN items x ON x.item = item_a JOIN items y ON y.item = item_b
"""
