"""Nearest vectors by randomly rotated one-bit codes.

Vectors are centred and rotated at random, and only the sign of each coordinate
is kept, with two scalars: the distance from the centre, and how well the signs
agree with the vector.  From these a query estimates its distance to every
vector, with a bound on the error.  Vectors whose lower bound beats the k-th
smallest upper bound are ranked again on the original values.

Vectors are dealt into groups, and queries pass through each group in turn: the
work is queries times rows, at a few operations on bits each, and a group gives
back no more than the nearest of its own.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.tables import saved
from tillstream.session import read_table

NEAREST = 10
QUERY_EVERY = 100
CODES_PER_BLOCK = 8192
QUERIES_AT_ONCE = 512
# Each query is sent to each group of vectors, and a task holds one group at a time.
VECTORS_PER_GROUP = 1 << 17
LEAST_GROUPS = 64
# Standard deviations of the estimate's error within which the bounds lie.
ERROR_WIDTH = 2.0
SEED = 11
# Vectors are rotated into a space so many times larger: longer codes, narrower bounds.
BITS_PER_VALUE = 8
NO_ID = -(1 << 63)

FOUND_SCHEMA = "query_id long, vec_id long, score double"


def rotation(dims: int, bits_per_value: int = BITS_PER_VALUE) -> np.ndarray:
    """A random rotation into a space of more dimensions, the same for each call; lengths and distances stay."""
    q, r = np.linalg.qr(np.random.default_rng(SEED).standard_normal((dims * bits_per_value, dims)))
    return q * np.sign(np.diag(r))


def encode(vectors: np.ndarray, centre: np.ndarray, turn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Packed signs, distance from the centre, and agreement of signs and direction, for each vector."""
    turned = (vectors - centre) @ turn.T
    radius = np.linalg.norm(turned, axis=1)
    agreement = np.abs(turned).sum(1) / np.where(radius > 0, radius, 1) / np.sqrt(len(turn))
    return np.packbits(turned > 0, axis=1), radius, np.where(radius > 0, agreement, 1.0)


def distance_bounds(codes: np.ndarray, radius: np.ndarray, agreement: np.ndarray, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper bounds of the squared distance of each (centred, rotated) query to each coded vector."""
    dims = queries.shape[1]
    length = np.linalg.norm(queries, axis=1).astype(np.float32)[:, None]
    scale = 2 * radius / agreement
    signs = np.unpackbits(codes, axis=1, count=dims).astype(np.float32)
    signs *= 2
    signs -= 1
    signs *= (-scale / np.sqrt(dims)).astype(np.float32)[:, None]
    squares = queries.astype(np.float32) @ signs.T
    squares += (radius**2).astype(np.float32)
    squares += length**2
    error = length * (scale * ERROR_WIDTH * np.sqrt(np.maximum(0, 1 - agreement**2)) / np.sqrt(max(1, dims - 1)) + 2e-5 * radius).astype(np.float32)
    return squares - error, squares + error


def _matrix(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


class _Group:
    """A group of vectors, coded block by block, in which queries look for the nearest."""

    def __init__(self, centre: np.ndarray, nearest: int) -> None:
        self.centre, self.nearest, self.turn = centre, nearest, rotation(len(centre))
        self.blocks: list[tuple] = []

    def add(self, ids: pa.Array, vectors: np.ndarray) -> None:
        for at in range(0, len(ids), CODES_PER_BLOCK):
            own = vectors[at : at + CODES_PER_BLOCK]
            self.blocks.append((ids.slice(at, CODES_PER_BLOCK), own, encode(own, self.centre, self.turn)))

    def search(self, query_ids: np.ndarray, queries: np.ndarray) -> pa.RecordBatch:
        """The nearest vectors of the group to each query, with any that are as near as the last of them."""
        turned = (queries - self.centre) @ self.turn.T
        best = np.full((len(queries), self.nearest), np.inf, np.float32)
        asking, vec_ids, scores = [], [], []
        for ids, vectors, codes in self.blocks:
            lower, upper = distance_bounds(*codes, turned)
            own = np.nonzero(query_ids[:, None] == ids.fill_null(NO_ID).to_numpy())
            upper[own], lower[own] = np.inf, np.nan
            best = np.partition(np.hstack([best, upper]), self.nearest - 1, axis=1)[:, : self.nearest]
            query, vector = np.nonzero(lower <= best.max(1)[:, None])
            asking.append(query)
            vec_ids.append(ids.take(pa.array(vector)))
            scores.append(np.sqrt(np.square(vectors[vector] - queries[query]).cumsum(1)[:, -1]))
        query, score = np.concatenate(asking), np.concatenate(scores)
        order = np.lexsort((score, query))
        first = np.searchsorted(query[order], np.arange(len(queries) + 1))
        full = np.diff(first) >= self.nearest
        last = np.full(len(queries), np.inf)
        last[full] = score[order][first[:-1][full] + self.nearest - 1]
        near = np.flatnonzero(score <= last[query])
        columns = [pa.array(query_ids[query[near]]), pa.concat_arrays(vec_ids).take(pa.array(near)), pa.array(score[near])]
        return pa.RecordBatch.from_arrays(columns, ["query_id", "vec_id", "score"])


def _searcher(centre: np.ndarray, nearest: int) -> Callable:
    """Takes rows in order of their group, the vectors of each before the queries."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        number, group = None, None
        for batch in batches:
            numbers, asks = batch.column("group").to_numpy(), batch.column("asks").to_numpy(zero_copy_only=False)
            edges = np.flatnonzero((numbers[1:] != numbers[:-1]) | (asks[1:] != asks[:-1])) + 1
            for start, end in zip([0, *edges], [*edges, len(batch)]):
                if start == end:
                    continue
                if numbers[start] != number:
                    number, group = numbers[start], _Group(centre, nearest)
                ids = batch.column("vec_id").slice(start, end - start)
                vectors = _matrix(batch.column("embedding").slice(start, end - start), len(centre))
                if not asks[start]:
                    group.add(ids, vectors)
                elif group.blocks:
                    for q in range(0, len(ids), QUERIES_AT_ONCE):
                        yield group.search(ids.slice(q, QUERIES_AT_ONCE).to_numpy(), vectors[q : q + QUERIES_AT_ONCE])

    return task


def _usable(vector: Column) -> Column:
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest_vectors(vectors: DataFrame, queries: Column, nearest: int = NEAREST) -> DataFrame:
    """The ``nearest`` rows of ``vectors`` (``vec_id``, ``embedding``) to each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the Euclidean
    distance in double precision; ties go to the smaller id.  A query does not
    find rows with its own id.  Vectors that are null, zero, or hold null or
    non-finite values take no part, nor do those whose length is not the most
    common one.  Repeated rows count once; of different vectors with one id, the
    smallest asks and all can be found.  Null ids are found last and never ask.

    Of equal vectors only the first ``nearest + 1`` ids can be among a query's
    nearest, so further copies are left out of the codes without changing any
    result.
    """
    rows = vectors.select(F.col("vec_id").cast("long"), F.transform("embedding", lambda x: x.cast("double") + 0.0).alias("embedding"))
    rows = rows.where(_usable(F.col("embedding"))).withColumn("dims", F.size("embedding"))
    common = rows.groupBy("dims").count().orderBy(F.desc("count"), "dims").first()
    dims = common["dims"] if common else 1
    rows = rows.where(F.col("dims") == dims).drop("dims").distinct()
    copy = Window.partitionBy("embedding").orderBy(F.col("vec_id").asc_nulls_last())
    asked = vectors.where(queries & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long").alias("query_id"))
    first = rows.withColumn("copy", F.row_number().over(copy)).where(F.col("copy") <= nearest + 1).drop("copy")
    table = saved(first, "vectors")
    asking = rows.join(asked.distinct(), F.col("vec_id") == F.col("query_id"), "left_semi").groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    asking = saved(asking, "queries")

    means = table.agg(F.count("*").alias("n"), *(F.avg(F.get("embedding", F.lit(i))).alias(f"m{i}") for i in range(dims))).first()
    centre = np.array([m or 0.0 for m in means[1:]])
    groups = max(-(-means.n // VECTORS_PER_GROUP), min(LEAST_GROUPS, -(-means.n // CODES_PER_BLOCK)), 1)
    group = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(groups)).cast("int")
    coded = table.select(group.alias("group"), F.lit(False).alias("asks"), "vec_id", "embedding")
    asked = asking.select(F.explode(F.sequence(F.lit(0), F.lit(groups - 1))).alias("group"), F.lit(True), "vec_id", "embedding")
    met = coded.union(asked).repartitionByRange(groups, "group").sortWithinPartitions("group", "asks")
    scored = met.mapInArrow(_searcher(centre, nearest), FOUND_SCHEMA)
    order = Window.partitionBy("query_id").orderBy("score", F.col("vec_id").asc_nulls_last())
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def vector_search(spark: SparkSession, folder: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % QUERY_EVERY == 0)
