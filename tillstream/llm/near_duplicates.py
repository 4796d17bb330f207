"""Near-duplicate documents by b-bit MinHash.

Every document becomes its set of word shingles and 320 minima of hash functions
over that set.  Bands of several full minima, forty of eight for a threshold of
85%, find candidates; only the two low bits of each minimum are kept, packed, and
counting equal ones estimates a candidate pair's similarity, corrected for chance
matches.  A parity sketch of the sets
then rules out pairs that differ in too many shingles, without ever losing a
link.  The few that remain are confirmed on the full sets.

No band bucket is expanded into all its pairs.  Two of its members are compared
with all others: the first, and the one that shares most bands with other texts,
which in a family of copies is the text nearest to the original.  After
components are formed from these links, only members that are still in different
components meet.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.components import connected_components
from tillstream.llm.hashing import in_groups, mix, token_hashes
from tillstream.llm.tables import saved
from tillstream.session import broadcast_if_small, read_table

SHINGLE = 5
MINIMA = 320
PLANES = 2
# Share of the pairs at the threshold that may have no band in common.
MISSED = 1 / 20_000
# Bits of the parity sketch; it tells texts of up to some 1,400 words apart at a threshold of 85%.
PARITY_BITS = 1024

_random = np.random.default_rng(20)
_FACTORS = _random.integers(1, 1 << 63, MINIMA, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SHIFTS = _random.integers(0, 1 << 63, MINIMA, dtype=np.uint64)

SET_FIELDS = "n_shingles long, set_hash long, set_sum long, members binary, planes array<long>, parity array<long>, bands array<long>"


def shingle_sets(texts: Sequence[str | None]) -> Iterator[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle, without words none."""
    for part in in_groups(texts):
        words, counts = token_hashes(texts[part], fold_case=True, marks_apart=False)
        rolled = words.copy()
        for k in range(1, SHINGLE):
            rolled[:-k] = rolled[:-k] if len(words) <= k else mix(rolled[:-k] * np.uint64(5)) + words[k:]
        start = 0
        for n in counts.tolist():
            if n >= SHINGLE:
                yield np.unique(mix(rolled[start : start + n - SHINGLE + 1]))
            elif n:
                whole = np.uint64(n)
                for word in words[start : start + n]:
                    whole = mix(np.array([whole]) * np.uint64(7) + word)[0]
                yield np.array([whole])
            else:
                yield np.empty(0, np.uint64)
            start += n


def minima(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of each hash function over the set."""
    least = np.full(MINIMA, 0xFFFFFFFF, np.uint32)
    for at in range(0, len(shingles), 512):
        values = (shingles[at : at + 512, None] * _FACTORS + _SHIFTS) >> np.uint64(32)
        np.minimum(least, values.min(0).astype(np.uint32), out=least)
    return least


def band_rows(percent: int) -> int:
    """The most minima a band can have for pairs that overlap by ``percent`` to share one."""
    return max((n for n in range(1, 17) if (1 - (percent / 100) ** n) ** (MINIMA // n) <= MISSED), default=1)


def band_hashes(least: np.ndarray, rows: int) -> np.ndarray:
    """One hash for each band of ``rows`` minima."""
    bands = MINIMA // rows
    band = np.arange(bands, dtype=np.uint64)
    for column in least[: bands * rows].reshape(bands, rows).T.astype(np.uint64):
        band = mix(band * np.uint64(31) + column)
    return band


def least_equal(percent: int) -> int:
    """Equal two-bit codes expected of a pair at the threshold, less five standard deviations."""
    equal = percent / 100 + (1 - percent / 100) / 2**PLANES
    return round(MINIMA * equal - 5 * (MINIMA * equal * (1 - equal)) ** 0.5)


def packed_bits(least: np.ndarray) -> np.ndarray:
    """The low bits of the minima: one plane of 64-bit words for each bit."""
    bits = (least[None, :] >> np.arange(PLANES, dtype=np.uint32)[:, None] & 1).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").view("<i8").ravel()


def parity_bits(shingles: np.ndarray) -> np.ndarray:
    """For each of the slots that the hashes fall into, whether it holds an odd number of them, in 64-bit words.

    A shingle that only one of two sets holds flips one bit, so the sets differ
    in at least as many shingles as their sketches do in bits.
    """
    odd = np.bincount((shingles % np.uint64(PARITY_BITS)).astype(np.int64), minlength=PARITY_BITS) & 1
    return np.packbits(odd.astype(np.uint8), bitorder="little").view("<i8")


def pack_set(shingles: np.ndarray) -> bytes:
    """Forty bits of each hash, ascending."""
    low = np.unique(shingles & np.uint64((1 << 40) - 1))
    return low.astype("<u4").tobytes() + (low >> np.uint64(32)).astype(np.uint8).tobytes()


def unpack_set(data: bytes) -> np.ndarray:
    n = len(data) // 5
    return np.frombuffer(data, "<u4", n).astype(np.uint64) | np.frombuffer(data, np.uint8, n, 4 * n).astype(np.uint64) << np.uint64(32)


def _signatures(batches: Iterator[pa.RecordBatch], band_size: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, len(batch), 1024):
            own = batch.slice(at, 1024)
            rows = []
            for shingles in shingle_sets(own.column("text").to_pylist()):
                if not len(shingles):
                    rows.append((0, 0, 0, b"", [], [], []))
                    continue
                least = minima(shingles)
                both = np.array([np.bitwise_xor.reduce(shingles), shingles.sum()]).view(np.int64)
                rows.append((len(shingles), *both.tolist(), pack_set(shingles), packed_bits(least), parity_bits(shingles), band_hashes(least, band_size).view(np.int64)))
            types = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), *[pa.list_(pa.int64())] * 3]
            found = [pa.array(list(c), t) for c, t in zip(zip(*rows), types)]
            names = [f.split()[0] for f in SET_FIELDS.split(", ")]
            yield pa.RecordBatch.from_arrays([own.column("row"), own.column("doc"), *found], ["row", "doc", *names])


def _confirm(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        linked = []
        for a, b in zip(batch.column("set_a"), batch.column("set_b")):
            x, y = unpack_set(a.as_py()), unpack_set(b.as_py())
            common = len(np.intersect1d(x, y, assume_unique=True))
            linked.append(100 * common >= percent * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(linked))


def _may_link(a: str, b: str, percent: int) -> Column:
    """Enough equal codes, few enough different shingles, and set sizes near enough for the threshold."""
    equal = F.lit(MINIMA)
    for word in range(MINIMA // 64):
        differ = [F.get(F.col(f"{a}.planes"), F.lit(word + p * (MINIMA // 64))).bitwiseXOR(F.get(F.col(f"{b}.planes"), F.lit(word + p * (MINIMA // 64)))) for p in range(PLANES)]
        any_plane = differ[0]
        for more in differ[1:]:
            any_plane = any_plane.bitwiseOR(more)
        equal = equal - F.bit_count(any_plane)
    small, large = F.least(f"{a}.n_shingles", f"{b}.n_shingles"), F.greatest(f"{a}.n_shingles", f"{b}.n_shingles")
    differ = F.lit(0)
    for word in map(F.lit, range(PARITY_BITS // 64)):
        differ = differ + F.bit_count(F.get(F.col(f"{a}.parity"), word).bitwiseXOR(F.get(F.col(f"{b}.parity"), word)))
    near = (100 + percent) * differ <= (100 - percent) * (small + large)
    return (100 * small >= percent * large) & (equal >= least_equal(percent)) & near


def _links(pairs: DataFrame, codes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of the candidate ``pairs`` (``a``, ``b``) that link, confirmed on the full sets."""
    codes = codes.select("row", "n_shingles", "planes", "parity")
    near = pairs.join(codes.alias("x"), F.col("a") == F.col("x.row")).join(codes.alias("y"), F.col("b") == F.col("y.row"))
    near = saved(near.where(_may_link("x", "y", percent)).select("a", "b"), "candidate-pairs")
    involved = near.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    members = saved(sets.select("row", "members").join(broadcast_if_small(involved), "row", "left_semi"), "compared-sets")
    full = near.join(members.select(F.col("row").alias("a"), F.col("members").alias("set_a")), "a")
    full = full.join(members.select(F.col("row").alias("b"), F.col("members").alias("set_b")), "b")
    return full.select("a", "b", "set_a", "set_b").mapInArrow(partial(_confirm, percent=percent), "a long, b long")


def _pair(x: Column, y: Column) -> list[Column]:
    return [F.least(x, y).alias("a"), F.greatest(x, y).alias("b")]


def near_duplicates(docs: DataFrame, *, percent: int = 85, carry: Sequence[str] | None = None) -> DataFrame:
    """``doc`` (the input row as a struct, or its ``carry`` columns), ``n_shingles``, ``component_id`` and ``kept``.

    Documents link if their sets of lower-cased (A to Z) five-word shingles
    overlap by ``percent`` of their union; ``component_id`` is the smallest ``doc_id``
    reachable over links, and the document that has it is ``kept``.  Texts
    without words link with nothing.  Of rows that repeat an id, one is kept;
    a null id comes after all others.
    """
    kind = docs.select(F.struct(*(carry or docs.columns)).alias("doc")).schema["doc"].dataType.simpleString()
    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*(carry or docs.columns)).alias("doc"), F.col("text"))
    rows = saved(rows.mapInArrow(partial(_signatures, band_size=band_rows(percent)), f"row long, doc {kind}, {SET_FIELDS}"), "shingle-sets")

    same = ["set_hash", "set_sum", "n_shingles"]
    texts = rows.where("n_shingles > 0").groupBy(*same).agg(F.min("row").alias("first"))
    members = saved(rows.select("row", *same).join(texts, same).select("row", "first"), "equal-sets")
    codes = rows.select("row", "n_shingles", "planes", "parity", "bands").join(members.where("row = first").select("row"), "row", "left_semi")
    codes = saved(codes, "codes")

    bands = codes.select("row", F.explode("bands").alias("band"))
    sizes = bands.groupBy("band").agg(F.min("row").alias("low"), F.count("*").alias("n")).where("n > 1")
    shared = saved(bands.join(sizes, "band"), "shared-bands")
    common = shared.groupBy("row").agg(F.sum("n").alias("common"))
    central = shared.join(common, "row").groupBy("band").agg(F.max(F.struct("common", "row")).alias("most"))
    shared = saved(shared.join(central.select("band", F.col("most.row").alias("centre")), "band"), "shared-bands")
    pairs = [shared.where(F.col(one) != F.col("row")).select(*_pair(F.col(one), F.col("row"))) for one in ("low", "centre")]
    links = saved(_links(pairs[0].union(pairs[1]).distinct(), codes, rows, percent), "links")
    found = connected_components(links)

    # Buckets of two are done; of larger ones, members in different components may still link.
    # That holds for three as well, as the first text can also be the central one.
    own = shared.where("n > 2").join(found.withColumnRenamed("node", "row"), "row", "left")
    own = own.select("band", "row", "low", "centre", F.coalesce("component", "row").alias("component"))
    mixed = own.groupBy("band").agg(F.min("component").alias("x"), F.max("component").alias("y")).where("x < y").select("band")
    rest = own.where("row <> low AND row <> centre").join(mixed, "band", "left_semi").select("band", "row", "component")
    rest = saved(rest.join(codes, "row"), "open-bands")
    meet = (F.col("x.band") == F.col("y.band")) & (F.col("x.component") < F.col("y.component"))
    here = F.col("x.band") == F.get(F.array_intersect("x.bands", "y.bands"), F.lit(0))  # a pair counts in one of its bands
    open_pairs = rest.alias("x").join(rest.alias("y"), meet & _may_link("x", "y", percent) & here)
    more = saved(_links(open_pairs.select(*_pair(F.col("x.row"), F.col("y.row"))).distinct(), codes, rows, percent), "links")
    if not more.isEmpty():
        found = connected_components(links.union(more))

    grouped = members.join(found.withColumnRenamed("node", "first"), "first", "left").select("row", F.coalesce("component", "first").alias("component"))
    ids = rows.select("row", F.col("doc.doc_id").alias("id")).join(grouped, "row", "left").select("row", "id", F.coalesce("component", "row").alias("component"))
    best = ids.groupBy("component").agg(F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("best"))
    verdicts = ids.join(best, "component").select("row", F.col("best.id").alias("component_id"), (F.col("row") == F.col("best.row")).alias("kept"))
    return rows.select("row", "doc", "n_shingles").join(verdicts, "row").drop("row")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document, and whether it stays."""
    return near_duplicates(read_table(spark, folder, "documents"), carry=["doc_id"]).select("doc.doc_id", "n_shingles", "component_id", "kept")
