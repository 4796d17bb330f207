"""Keep the documents that read like a target set, by importance resampling over hashed n-grams.

Two generative models, bags of hashed words and word pairs, are counted over all
documents and over the labelled good ones.  The log ratio of their probabilities
is a document's importance weight.  With Gumbel noise added, the documents with
the highest keys are a sample without replacement in proportion to their weights.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.hashing import in_groups, mix, token_hashes
from tillstream.llm.tables import saved
from tillstream.session import broadcast_if_small, read_table

BUCKETS = 1 << 16
# An n-gram bucket needs several times this count before it says much.
SMOOTHING = 5.0
# Share of held-out good documents whose weights the selection is sized to reach.
GOOD_KEPT = 0.995
# One labelled document in so many sizes the selection and is not counted.
HELD_OUT = 5


def ngram_buckets(texts: Sequence[str | None]) -> tuple[np.ndarray, np.ndarray]:
    """Hash buckets of the texts' words and word pairs, and the text that each comes from."""
    hashes, counts = token_hashes(texts, fold_case=False, marks_apart=True)
    text = np.repeat(np.arange(len(counts)), counts)
    together = text[1:] == text[:-1]
    pairs = mix(hashes[:-1][together] * np.uint64(3) + hashes[1:][together])
    return (np.concatenate([hashes, pairs]) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate([text, text[1:][together]])


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros((2, BUCKETS), np.int64)
    for batch in batches:
        texts, good = batch.column(0).to_pylist(), batch.column(1).to_numpy(zero_copy_only=False)
        for part in in_groups(texts):
            buckets, text = ngram_buckets(texts[part])
            total[0] += np.bincount(buckets, minlength=BUCKETS)
            total[1] += np.bincount(buckets[good[part][text]], minlength=BUCKETS)
    seen = np.flatnonzero(total[0])
    yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0][seen]), pa.array(total[1][seen])], ["bucket", "n_all", "n_good"])


def bucket_weights(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """Log ratio of target to raw probability for each bucket; the driver gets one row for each bucket."""
    marked = docs.select("doc_id", "text").join(good.select("doc_id", F.lit(True).alias("good")), "doc_id", "left")
    counts = marked.select("text", F.coalesce("good", F.lit(False)).alias("good")).mapInArrow(_count, "bucket long, n_all long, n_good long")
    rows = counts.groupBy("bucket").agg(F.sum("n_all").alias("n_all"), F.sum("n_good").alias("n_good")).toPandas()
    found = np.zeros((2, BUCKETS))
    found[:, rows["bucket"].astype(int)] = rows[["n_all", "n_good"]].to_numpy(float).T
    expected = found[0] * (found[1].sum() / max(1.0, found[0].sum()))
    return np.log((found[1] + SMOOTHING) / (expected + SMOOTHING)).astype(np.float32)


def _scorer(weights: np.ndarray) -> Callable:
    def score(texts: pd.Series) -> pd.Series:
        found = []
        for part in in_groups(values := texts.tolist()):
            buckets, text = ngram_buckets(values[part])
            found.append(np.bincount(text, weights[buckets], part.stop - part.start))
        return pd.Series(np.concatenate(found) if found else [], dtype="float64")

    return F.pandas_udf(score, "double")


def resample_to_target(docs: DataFrame, labels: DataFrame, *, carry: Sequence[str] | None = None, seed: int = 29) -> DataFrame:
    """``doc`` (the input row as a struct, or its ``carry`` columns), ``log_weight`` and ``kept``.

    The target are documents that ``labels`` (``doc_id``, ``quality``, ``toxic``)
    call good and not toxic.  The number kept is the number of documents whose
    weight reaches the level of nearly all held-out target documents (within
    one in 100,000).  A null or empty text has weight 0.  Without any such label
    all documents are kept.  Repeated rows are scored one by one.  Without
    ``carry`` the texts are scored again for the result, so that no copy of them
    is written.
    """
    good = labels.where("quality = 1 AND coalesce(toxic, 0) = 0 AND doc_id IS NOT NULL").select("doc_id").distinct()
    held_out = F.pmod(F.xxhash64("doc_id", F.lit(seed)), F.lit(HELD_OUT)) == 0
    weights = bucket_weights(docs, broadcast_if_small(good.where(~held_out)))
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    rows = docs.select(
        F.struct(*(carry or docs.columns)).alias("doc"),
        F.col("doc_id").alias("id"),
        _scorer(weights)(F.coalesce("text", F.lit(""))).alias("log_weight"),
        (-F.log(-F.log(uniform))).alias("noise"),
    )
    rows = rows.withColumn("noise", F.coalesce("noise", F.lit(0.0)))
    scored = saved(rows if carry else rows.drop("doc"), "scored-documents")
    rows = scored if carry else rows
    tested = scored.select("id", "log_weight").join(broadcast_if_small(good.where(held_out).withColumnRenamed("doc_id", "id")), "id", "left_semi")
    level = tested.agg(F.percentile_approx("log_weight", 1 - GOOD_KEPT, 100_000)).first()[0]
    if level is None:
        return rows.select("doc", "log_weight", F.lit(True).alias("kept"))
    key = F.col("log_weight") + F.col("noise")
    left_out = scored.agg(F.avg((F.col("log_weight") < level).cast("double"))).first()[0]
    cut = scored.agg(F.percentile_approx(key, float(left_out), 100_000)).first()[0]
    return rows.select("doc", "log_weight", (key >= cut).alias("kept"))


def resampling_report(spark: SparkSession, folder: str) -> DataFrame:
    """Importance weight of every document, and whether the resampled corpus keeps it."""
    found = resample_to_target(read_table(spark, folder, "documents"), read_table(spark, folder, "labels"), carry=["doc_id"])
    return found.select("doc.doc_id", "log_weight", "kept")
