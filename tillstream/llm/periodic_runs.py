"""Find passages that repeat themselves back to back, and keep one copy of what they repeat.

A run is a stretch of words with some period that no neighbouring word extends.
Every run holds a Lyndon word (smaller than its own suffixes, under the order of
words or its reverse) as long as its period, so each word of a text starts at most
two candidates.  A candidate is extended both ways by the longest common prefixes
of suffixes, in constant time, from the suffix trees of the text and its reversal.

Trees are built only where runs can lie.  A run of at least ``least`` words that
holds its period twice agrees with itself over half of ``least`` words or more, so
windows of that size recur in it; stretches where none does are passed over.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.hashing import BASE, in_groups, mix, token_hashes
from tillstream.llm.suffix_tree import CommonPrefixes, SuffixTree

LEAST_WORDS = 12
# Rounds of narrowing the stretches; more would only save work.
NARROWING_ROUNDS = 4


def _lyndon_ends(suffixes: np.ndarray) -> np.ndarray:
    """Where the longest Lyndon word from each place ends: at the next smaller suffix."""
    ranks = np.empty(len(suffixes), np.int64)
    ranks[suffixes] = np.arange(len(suffixes))
    ranks = ranks.tolist()
    ends = [0] * len(ranks)
    waiting: list[int] = []
    for i, rank in enumerate(ranks):
        while waiting and ranks[waiting[-1]] > rank:
            ends[waiting.pop()] = i
        waiting.append(i)
    return np.array(ends[:-1], np.int64)


def periodic_runs(symbols: list[int], least: int = LEAST_WORDS) -> np.ndarray:
    """``start``, ``length`` and smallest ``period`` of each run of ``least`` symbols or more, in that order.

    Symbols are whole numbers from 1.  A run holds its period at least twice.
    """
    n = len(symbols)
    tree = SuffixTree(symbols)
    suffixes, turns = tree.tour()
    onward = CommonPrefixes(suffixes, turns)
    backward = CommonPrefixes(*SuffixTree(symbols[::-1]).tour())
    start = np.tile(np.arange(n), 2)
    period = np.concatenate([_lyndon_ends(suffixes), _lyndon_ends(tree.tour(descending=True)[0])]) - start
    twice = 2 * period <= n
    start, period = start[twice], period[twice]
    end = start + period + onward.lengths(start, start + period)
    start = start - backward.lengths(n - start, n - start - period)
    runs = np.stack([start, end - start, period], axis=1)
    return np.unique(runs[end - start >= np.maximum(2 * period, least)], axis=0)


def recurrent_stretches(hashes: np.ndarray, counts: np.ndarray, least: int = LEAST_WORDS) -> np.ndarray:
    """``begin`` and ``end`` of the stretches of words that may hold runs, for texts of ``counts`` words.

    Windows are compared by hash; a collision only adds a stretch.
    """
    size = (least + 1) // 2
    windows = np.zeros(max(0, len(hashes) - size + 1), np.uint64)
    for k in range(size):
        windows = windows * BASE + hashes[k : k + len(windows)]
    end = np.cumsum(counts)
    begin = end - counts
    for _ in range(NARROWING_ROUNDS):
        before = len(begin), int((end - begin).sum())
        long = end - begin >= least
        begin, end = begin[long], end[long]
        each = end - begin - size + 1
        owner = np.repeat(np.arange(len(begin)), each)
        at = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each) + begin[owner]
        _, same, times = np.unique(mix(windows[at] + mix(owner.astype(np.uint64))), return_inverse=True, return_counts=True)
        again = times[same] > 1
        at, owner = at[again], owner[again]
        opens = np.ones(len(at), bool)
        opens[1:] = (at[1:] > at[:-1] + size) | (owner[1:] != owner[:-1])
        begin = at[opens]
        end = at[np.append(opens[1:], True)] + size if len(at) else begin
        if before == (len(begin), int((end - begin).sum())):
            break
    return np.stack([begin, end], axis=1)


def _runs_of_text(words: list[bytes], stretches: np.ndarray, least: int) -> np.ndarray:
    found = [np.empty((0, 3), np.int64)]
    for begin, end in stretches.tolist():
        numbers: dict[bytes, int] = {}
        runs = periodic_runs([numbers.setdefault(w, len(numbers) + 1) for w in words[begin:end]], least)
        found.append(runs + [begin, 0, 0])
    return np.concatenate(found)


def _without_repeats(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0).tolist()]


RUNS_SCHEMA = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, text string"
RUN_ARROW = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _finder(least: int) -> Callable:
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, texts = batch.column(0), batch.column(1).to_pylist()
            for group in in_groups(texts):
                hashes, counts = token_hashes(texts[group], fold_case=False, marks_apart=False)
                stretches = recurrent_stretches(hashes, counts, least)
                ends = np.cumsum(counts)
                bounds = np.searchsorted(stretches[:, 0], np.append(0, ends))
                runs, sizes, collapsed = [], [], []
                for i, text in enumerate(texts[group]):
                    words = (text or "").encode("utf-8", "surrogatepass").split()
                    own = stretches[bounds[i] : bounds[i + 1]]
                    runs.append(_runs_of_text(words, own - (ends[i] - counts[i]), least))
                    sizes.append(len(runs[-1]))
                    collapsed.append(b" ".join(_without_repeats(words, runs[-1]) if len(runs[-1]) else words))
                every = np.concatenate(runs)
                columns = [
                    keys[group.start : group.stop],
                    pa.array(counts.astype(np.int64)),
                    pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(sizes)).astype(np.int32),
                        pa.StructArray.from_arrays([pa.array(every[:, i]) for i in range(3)], fields=list(RUN_ARROW)),
                    ),
                    pa.array(collapsed, pa.binary()).cast(pa.string()),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "text"])

    return find


def collapse_repeats(docs: DataFrame, *, least: int = LEAST_WORDS) -> DataFrame:
    """``docs`` (``doc_id``, ``text``) with the ``runs`` of each text, and ``text`` without their repeats.

    Words lie between ASCII white space and are numbered from 0.  ``runs`` are
    ordered by start, then length.  A word is dropped if any run holds it after
    that run's first period; the others are joined by single spaces.

    One row comes back for each row, repeated ones included.  Null and empty
    texts have no words and no runs.  Ids may be null, other columns are ignored,
    and no documents give no rows.  A text is one task's work; time and memory
    grow with its length, by some hundred bytes for each word in a stretch.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_finder(least), RUNS_SCHEMA)


def run_digests(docs: DataFrame) -> DataFrame:
    """How many runs each document has, its longest one, and digests of all runs and of the text without repeats.

    Among runs of the same length the first counts, then that of the smallest period.
    """
    found = collapse_repeats(docs)
    order = F.array_sort(F.transform("runs", lambda r: F.struct((-r["length"]).alias("a"), r["start"].alias("start"), r["period"].alias("period"))))
    longest = F.get(order, F.lit(0))
    by_start = F.array_sort(F.transform("runs", lambda r: F.struct(r["start"], r["period"], r["length"])))
    lines = F.transform(by_start, lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return found.withColumn("longest", longest).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        F.col("longest.start").alias("start"),
        (-F.col("longest.a")).alias("length"),
        F.col("longest.period").alias("period"),
        F.expr("(1000 * -longest.a) DIV longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
