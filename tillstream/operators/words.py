"""Word counting over text lines: exact token counts, folded words, top-k and heavy hitters."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillstream.functions.text import composed_signs, fold_words, needs_nfc, positioned_tokens, split_tokens, word_runs


def line_tokens(lines: DataFrame, column: str = "value", sep: str = " ", key: str = "line_id") -> DataFrame:
    """One row per token with its 1-based position in the line."""
    out = lines.select(key, positioned_tokens(column, sep).alias("_pos", "token"))
    return out.select(key, (F.col("_pos") + 1).cast("int").alias("pos"), "token")


def token_counts(lines: DataFrame, column: str = "value", sep: str = " ") -> DataFrame:
    """Occurrences of every ``sep``-separated token (empty tokens included), no folding.

    Works on a bounded table and, as a running count, on a stream.
    """
    words = lines.select(F.explode(split_tokens(column, sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def raw_words(lines: DataFrame, column: str) -> tuple[DataFrame, DataFrame]:
    """The words of the lines as they are written: of those that normalisation leaves alone, and of the others.

    Only the second frame passes through Python.
    """
    other = F.coalesce(needs_nfc(column), F.lit(False))
    plain = lines.where(~other).select(F.explode(word_runs(column)).alias("raw"))
    return plain, lines.where(other).select(composed_signs(column).alias("text")).select(F.explode(word_runs("text")).alias("raw"))


def folded_word_counts(lines: DataFrame, column: str = "value") -> DataFrame:
    """Occurrences of words with case, Unicode form and punctuation ignored.

    Lines are cut into runs of letters, marks and digits in the JVM and the
    raw runs counted first (pre-aggregated in every task); only then are the
    distinct spellings folded and their counts merged, so the normaliser sees
    the vocabulary, not the text.
    """
    plain, others = raw_words(lines, column)
    raw_counts = plain.union(others).groupBy("raw").agg(F.count(F.lit(1)).alias("n"))
    folded = raw_counts.select(fold_words("raw").alias("word"), "n")
    return folded.groupBy("word").agg(F.sum("n").cast("bigint").alias("count"))


def top_words(counts: DataFrame, k: int = 100) -> DataFrame:
    """The ``k`` most frequent words: count descending, then word in code-point order.

    ``orderBy(...).limit(k)`` runs as a per-task top-k merged once, so only
    ``k`` rows per task move; ranking then works on those ``k`` rows only.
    """
    top = counts.orderBy(F.col("count").desc(), F.col("word").asc()).limit(k)
    rank = F.row_number().over(Window.orderBy(F.col("count").desc(), F.col("word").asc()))
    return top.select(rank.cast("int").alias("rank"), "word", "count")


# The frequent-items sketch errs by about 3.5 / (tracked items) of the word total.
# So many tracked items, times the number of words that can reach the reported
# share, keep the error near a seventh of that share.
TRACKED_PER_WORD = 25
MOST_TRACKED = 1_000_000
# Word-hash buckets sketched separately (and merged in parallel).
FREQUENT_ITEMS_BUCKETS = 16


def frequent_words(
    lines: DataFrame,
    column: str = "value",
    report_share: float = 0.00075,
    buckets: int = FREQUENT_ITEMS_BUCKETS,
) -> DataFrame:
    """Estimated frequent folded words and their counts, in bounded memory.

    Words are spread over ``buckets`` by a hash of the word, and each bucket
    gets a mergeable frequent-items sketch (``approx_top_k``) of fixed size:
    every task keeps one sketch per bucket, and the buckets' sketches are
    merged in parallel, each over its own words only.  Words whose estimate
    reaches ``report_share`` of the total are reported: with the default every
    word of share 0.001 or more, and none below 0.0005.  The sketch is sized so
    that no such word is cut off; a share too small for any sketch is an error.
    """
    most_words = math.ceil(2 / report_share)
    tracked = TRACKED_PER_WORD * math.ceil(1 / report_share)
    if tracked > MOST_TRACKED:
        raise ValueError(f"report_share must be at least {TRACKED_PER_WORD / MOST_TRACKED}; count smaller shares exactly")
    plain, others = raw_words(lines, column)
    words = plain.select(F.lower("raw").alias("word")).union(others.select(fold_words("raw").alias("word")))
    sketches = words.groupBy(F.pmod(F.xxhash64("word"), F.lit(buckets)).alias("bucket")).agg(
        F.expr(f"approx_top_k(word, {most_words}, {tracked})").alias("top"),
        F.count(F.lit(1)).alias("n"),
    )
    # One row per bucket: the total over buckets is a window over a handful of rows.
    sketches = sketches.withColumn("total", F.sum("n").over(Window.partitionBy()))
    items = sketches.select(F.explode("top").alias("t"), "total")
    items = items.select(
        F.col("t").getField("item").alias("word"), F.col("t").getField("count").cast("bigint").alias("est_count"), "total"
    )
    return items.where(F.col("est_count") >= F.col("total") * F.lit(report_share)).select("word", "est_count")
