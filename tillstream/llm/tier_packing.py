"""Pack documents into training windows of several lengths, with almost no padding.

Each document is routed to the shortest context size that holds it.  Every size
is packed by itself, longest first: one document opens a window, and documents
of shorter sizes fill the gap behind it, cut where the window ends.  All windows
end up full, so none needs padding.  Windows are dealt to training steps of
equal token counts, with the same mix of sizes in each.

Nothing is shuffled: each task packs the documents it reads, a few million
tokens at a time.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.llm.tokens import encoder, tokenizer_file
from tillstream.session import read_table

WINDOW = 4096
SHORTEST = 256
STEP_WINDOWS = 64
CHUNK_TOKENS = 1 << 21
END_ID = 2

Pieces = tuple[np.ndarray, np.ndarray, np.ndarray]  # document, start in it, length
PIECE_FIELDS = (
    "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long, sequence_length long, step_id long"
)


def _fill(filler: Pieces, gaps: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray, Pieces]:
    """Lay ``filler`` end to end into ``gaps``: (document, start, length, gap, offset in it) of each cut, and what is left."""
    doc, start, length = filler
    ends, gap_ends = np.cumsum(length), np.cumsum(gaps)
    room = int(gap_ends[-1]) if len(gaps) else 0
    cuts = np.unique(np.concatenate([ends[ends <= room], gap_ends]))
    cuts = cuts[cuts > 0]
    begins = np.r_[0, cuts[:-1]].astype(np.int64)[: len(cuts)]
    piece = np.searchsorted(ends, begins, "right")
    gap = np.searchsorted(gap_ends, begins, "right")
    used = np.clip(room - (ends - length), 0, length)
    left = used < length
    rest = doc[left], start[left] + used[left], length[left] - used[left]
    inside = begins - (ends[piece] - length[piece])
    return doc[piece], start[piece] + inside, cuts - begins, gap, begins - (gap_ends[gap] - gaps[gap]), rest


def _longest_first(pieces: Pieces) -> Pieces:
    order = np.argsort(-pieces[2], kind="stable")
    return pieces[0][order], pieces[1][order], pieces[2][order]


def fill_windows(lengths: np.ndarray, window: int, shortest: int, last: bool) -> tuple[np.ndarray, np.ndarray, Pieces]:
    """Pack pieces of these lengths into full windows.

    Returns a row (piece, start, length, sequence, offset) for each cut, the
    length of each sequence, and the pieces left over: fewer than ``shortest``
    tokens, or none if ``last``, when they go into windows of powers of two.
    """
    rows: list[np.ndarray] = []
    sizes: list[np.ndarray] = []
    made = 0

    def add(doc, start, length, sequence, offset) -> None:
        rows.append(np.stack([doc, start, length, sequence, offset], 1))

    def cut_whole(pieces: Pieces, size: int) -> Pieces:
        """Windows filled by a single piece, and what remains of the pieces."""
        nonlocal made
        doc, start, length = pieces
        whole = length // size
        n = int(whole.sum())
        piece = np.repeat(np.arange(len(length)), whole)
        nth = np.arange(n) - np.repeat(np.cumsum(whole) - whole, whole)
        add(doc[piece], start[piece] + nth * size, np.full(n, size), made + np.arange(n), np.zeros(n, np.int64))
        sizes.append(np.full(n, size))
        made += n
        left = length % size > 0
        return _longest_first((doc[left], (start + whole * size)[left], (length % size)[left]))

    pool = np.arange(len(lengths)), np.zeros(len(lengths), np.int64), lengths
    size = window
    while size >= shortest:
        pool = cut_whole(pool, size)
        own = len(pool[2]) if size == shortest else int((pool[2] > size // 2).sum())
        n = min(own, int(pool[2].sum()) // size)
        if n:
            first = [x[:n] for x in pool]
            add(*first, made + np.arange(n), np.zeros(n, np.int64))
            shorter_first = tuple(np.concatenate([x[own:], x[n:own]]) for x in pool)
            doc, start, length, gap, offset, rest = _fill(shorter_first, size - first[2])
            add(doc, start, length, made + gap, first[2][gap] + offset)
            sizes.append(np.full(n, size))
            made += n
            pool = _longest_first(rest)
        size //= 2
    if last and (left := int(pool[2].sum())):
        powers = np.array([1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1])
        doc, start, length, gap, offset, pool = _fill(pool, powers)
        add(doc, start, length, made + gap, offset)
        sizes.append(powers)
    return np.concatenate(rows).astype(np.int64), np.concatenate(sizes).astype(np.int64), pool


def balanced_steps(sizes: np.ndarray, window: int, step_windows: int) -> np.ndarray:
    """A step for each sequence: steps get equal token counts and the same mix of lengths."""
    order = np.argsort(-sizes, kind="stable")
    slot = np.empty(len(sizes), np.int64)
    slot[order] = (np.cumsum(sizes[order]) - sizes[order]) // window
    return slot % max(1, -(-int(sizes.sum()) // (window * step_windows)))


def _packer(tokenizer: str, end_id: int, window: int, shortest: int, step_windows: int, schema: pa.Schema) -> Callable:
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base = TaskContext.get().partitionId() << 33
        sequences = steps = 0
        keys: list = []
        ids: list[np.ndarray] = []
        first: list[int] = []  # where each held piece starts in its document
        totals: list[int] = []

        def packed(last: bool) -> Iterator[pa.RecordBatch]:
            nonlocal sequences, steps, keys, ids, first, totals
            rows, sizes, rest = fill_windows(np.array([len(x) for x in ids], np.int64), window, shortest, last)
            step = balanced_steps(sizes, window, step_windows)
            for at in range(0, len(rows), 4096):
                doc, start, length, sequence, offset = rows[at : at + 4096].T
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array([keys[d] for d in doc], schema.field(0).type),
                        pa.array(start + np.array(first)[doc]),
                        pa.array(length),
                        pa.array([ids[d][a : a + n].astype("<u4").tobytes() for d, a, n in zip(doc, start, length)], pa.binary()),
                        pa.array(np.array(totals)[doc]),
                        pa.array(base + sequences + sequence),
                        pa.array(offset),
                        pa.array(sizes[sequence]),
                        pa.array(base + steps + step[sequence]),
                    ],
                    schema=schema,
                )
            sequences += len(sizes)
            steps += int(step.max()) + 1 if len(step) else 0
            doc, start, length = (x.tolist() for x in rest)
            keys, totals = [keys[d] for d in doc], [totals[d] for d in doc]
            ids, first = [ids[d][a : a + n].copy() for d, a, n in zip(doc, start, length)], [first[d] + a for d, a in zip(doc, start)]

        held = 0
        for batch in batches:
            for key, found in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode_all(text.as_py() for text in batch.column(1))):
                keys.append(key)
                ids.append(np.append(found, np.uint32(end_id)))
                first.append(0)
                totals.append(len(ids[-1]))
                held += totals[-1]
                if held >= CHUNK_TOKENS:
                    yield from packed(False)
                    held = sum(map(len, ids))
        if ids:
            yield from packed(True)

    return pack


def pack_documents(
    docs: DataFrame,
    tokenizer: str,
    *,
    end_id: int = END_ID,
    window: int = WINDOW,
    shortest: int = SHORTEST,
    step_windows: int = STEP_WINDOWS,
) -> DataFrame:
    """One row for each piece of a document in a sequence, with the piece's token ids.

    ``ids`` holds little-endian unsigned 32-bit ids; ``end_id`` closes each
    document.  A null or empty text is that id alone.  Repeated rows and null
    ids are packed as documents of their own.  Other columns are ignored, and no
    documents give no rows.  ``window`` and ``shortest`` are powers of two.

    Every sequence is exactly ``sequence_length`` tokens, a power of two; only
    the last few of a task are shorter than ``shortest``.
    """
    docs = docs.select("doc_id", "text")
    key = docs.schema["doc_id"].dataType.simpleString()
    spark_schema = f"doc_id {key}, {PIECE_FIELDS}"
    types = {"long": pa.int64(), "binary": pa.binary(), "bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}
    schema = pa.schema([(name, types[kind]) for name, kind in (f.split() for f in spark_schema.split(", "))])
    return docs.mapInArrow(_packer(tokenizer, end_id, window, shortest, step_windows, schema), spark_schema)


def packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in the packed sequences, with a checksum of its ids."""
    pieces = pack_documents(read_table(spark, folder, "documents"), tokenizer_file("word_bpe_49k.json"))
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
