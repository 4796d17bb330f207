"""Mix the documents of several sources to target weights by systematic sampling.

Each source gets a target number of words.  Every document of a source is
expected in the mix ``target / source size`` times; the expected copies are
summed up over the source's documents, shifted by one random offset, and a
document is emitted once for each whole number that its share of the sum
crosses.  Documents are summed in order of size, so a source's taken words stay
within about one long document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.tables import partition_of, saved
from tillstream.session import broadcast_if_small, read_table

WORD = r"[^\x20\x09-\x0D]+"
WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MOST_COPIES = 2.0


def source_targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most_copies: float = MOST_COPIES) -> DataFrame:
    """A target for each ``source``, given its ``source_size``.

    Sources take ``weights`` in turn, by code point and null last, and share
    ``share`` times all sizes by weight.  A target stops at ``most_copies`` times
    its source's size, and the excess is shared again.  That is one water level:
    each target is weight times level, or its limit if that is lower.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int"))
    limits = sizes.withColumn("weight", weight).withColumn("limit", F.col("source_size") * F.lit(float(most_copies)))
    limits = limits.withColumn("full_at", F.col("limit") / F.col("weight"))
    by_level = Window.orderBy("full_at", F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum("limit").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(by_level.rowsBetween(0, Window.unboundedFollowing))
    total = F.sum("source_size").over(Window.partitionBy()) * F.lit(float(share))
    level = (total - full) / open_weight
    levels = limits.withColumn("level", F.when(level <= F.col("full_at"), level))
    water = F.max("level").over(Window.partitionBy())
    return levels.select("source", "source_size", F.coalesce(F.least(F.col("weight") * water, "limit"), "limit").alias("target"))


def mix_sources(docs: DataFrame, *, carry: Sequence[str] | None = None, seed: int = 17, **target_options) -> DataFrame:
    """Each document with the number of ``copies`` the mix takes of it.

    Columns: ``doc`` (the input row as a struct, or its ``carry`` columns),
    ``size`` (words of the text, null counts as none), the ``source_size`` and
    ``target`` of its source, and ``copies``.  A null source is a source of its
    own.  Repeated rows count one by one, a source without words has target 0,
    and no documents give no rows.  The same rows and ``seed`` give the same mix.
    """
    names = list(carry or docs.columns)
    size = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sized = docs.select(F.struct(*names).alias("doc"), F.col("source").cast("string").alias("source"), size.alias("size"))
    # Eight classes for each doubling of size: the order of the running sum over all partitions.
    sized = sized.withColumn("size_class", F.floor(F.log2(F.col("size") + 1) * 8).cast("int"))
    sized = sized.sortWithinPartitions("source", "size", F.xxhash64("doc"))
    rows = saved(sized.withColumn("row", F.monotonically_increasing_id()), "sized-documents")
    rows = rows.withColumn("part", partition_of(F.col("row")))

    runs = rows.groupBy("source", "size_class", "part").agg(F.count("*").alias("n"), F.min("row").alias("first_row"), F.sum("size").alias("words"))
    runs = saved(runs, "size-runs")
    targets = source_targets(runs.groupBy("source").agg(F.sum("words").alias("source_size")), **target_options)
    before = Window.partitionBy("source").orderBy("size_class", "part").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("docs_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
    runs = runs.alias("r").join(targets.alias("t"), F.expr("r.source <=> t.source")).select("r.*", "t.source_size", "t.target")
    runs = broadcast_if_small(runs.drop("n", "words"))

    same_run = F.expr("d.source <=> r.source AND d.size_class = r.size_class AND d.part = r.part")
    placed = rows.alias("d").join(runs.alias("r"), same_run)
    expected = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(F.lit(0.0))
    position = F.col("docs_before") + F.col("row") - F.col("first_row")
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("d.source")), F.lit(1 << 30)) / F.lit(float(1 << 30))
    crossed = lambda documents: F.floor(offset + expected * documents)
    copies = (crossed(position + 1) - crossed(position)).cast("long")
    return placed.select("doc", "size", "source_size", "target", copies.alias("copies"))


def mixed_documents(docs: DataFrame, **options) -> DataFrame:
    """The rows of the mix: each document as often as it is taken, in the columns of ``docs``."""
    mix = mix_sources(docs, **options).where("copies > 0")
    return mix.select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mix of all documents takes from each, next to the target of its source."""
    mix = mix_sources(read_table(spark, folder, "documents"), carry=["doc_id"])
    taken = (F.col("copies") * F.col("size")).alias("taken")
    return mix.select("doc.doc_id", "size", "source_size", "target", taken)
