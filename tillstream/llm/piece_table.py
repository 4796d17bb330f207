"""Rearrange documents so that a model learns to fill in a missing middle.

A document is a piece table: descriptors of ranges in buffers that never change,
its own text and the three sentinels.  Cutting splits a descriptor, an arrangement
permutes them, and the inverse permutation restores the document.  Texts are
copied only when a result is written; digests run over the pieces in place.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstream.session import read_table

SENTINELS = {"prefix": b"<P>", "suffix": b"<S>", "middle": b"<M>"}
# Order of the parts in the output; each follows its sentinel.
FORMS = {"psm": ("prefix", "suffix", "middle"), "spm": ("suffix", "prefix", "middle")}
IN_TEXT = ("prefix", "middle", "suffix")

REARRANGED_PERCENT = 50
SPM_PERCENT = 80
SEED = 42
# Texts are handed back in batches of about so many bytes.
BATCH_BYTES = 1 << 22

_IS_WORD = ~np.isin(np.arange(256), [32, *range(9, 14)])


class Piece(NamedTuple):
    """Bytes ``start`` to ``end`` of a buffer."""

    buffer: bytes
    start: int
    end: int


class PieceTable:
    """A text as a list of pieces."""

    def __init__(self, pieces: Sequence[Piece]):
        self.pieces = list(pieces)

    @classmethod
    def of(cls, text: bytes) -> PieceTable:
        return cls([Piece(text, 0, len(text))])

    def cut(self, *places: int) -> PieceTable:
        """Split the only piece at ascending ``places``; a part may be empty."""
        (whole,) = self.pieces
        edges = [whole.start, *(whole.start + at for at in places), whole.end]
        return PieceTable([Piece(whole.buffer, a, b) for a, b in zip(edges, edges[1:])])

    def permuted(self, order: Sequence[int]) -> PieceTable:
        return PieceTable([self.pieces[i] for i in order])

    def restored(self, order: Sequence[int]) -> PieceTable:
        """Undo ``permuted(order)``."""
        return self.permuted(np.argsort(order).tolist())

    def marked(self, marks: Sequence[bytes]) -> PieceTable:
        """Each piece behind its mark."""
        return PieceTable([p for mark, piece in zip(marks, self.pieces) for p in (Piece(mark, 0, len(mark)), piece)])

    def chunks(self) -> Iterator[memoryview]:
        for piece in self.pieces:
            yield memoryview(piece.buffer)[piece.start : piece.end]

    def text(self) -> bytes:
        return b"".join(self.chunks())

    def sha256(self) -> str:
        digest = hashlib.sha256()
        for chunk in self.chunks():
            digest.update(chunk)
        return digest.hexdigest()


def _order(form: str) -> list[int]:
    return [IN_TEXT.index(part) for part in FORMS[form]]


def arranged(parts: PieceTable, form: str) -> PieceTable:
    """Prefix, middle and suffix in the order of ``form``, each behind its sentinel."""
    return parts.permuted(_order(form)).marked([SENTINELS[part] for part in FORMS[form]])


def restored(text: bytes, form: str) -> PieceTable:
    """The document that ``arranged`` made ``text`` from; a plain text is itself."""
    table = PieceTable.of(text)
    if form not in FORMS:
        return table
    places = []
    for part in FORMS[form]:
        at = text.index(SENTINELS[part], places[-1] if places else 0)
        places += [at, at + len(SENTINELS[part])]
    return PieceTable(table.cut(*places).pieces[2::2]).restored(_order(form))


def unit_ends(text: bytes) -> np.ndarray:
    """Where each unit ends: a word with the white space before it, or white space that ends the text."""
    word = _IS_WORD[np.frombuffer(text, np.uint8)]
    return np.append(np.flatnonzero(word[:-1] & ~word[1:]) + 1, len(text)) if text else np.empty(0, np.int64)


def _characters(text: bytes, start: int, end: int) -> int:
    """Code points in a range of UTF-8 bytes."""
    return int(np.count_nonzero(np.frombuffer(text, np.uint8)[start:end] & 0xC0 != 0x80))


def _draws(doc_id: int | None, seed: int) -> tuple[int, int, int, int]:
    """Four 32-bit numbers that depend on the seed and the document's id alone."""
    name = "" if doc_id is None else doc_id
    return struct.unpack(">4I", hashlib.sha256(f"{seed}:{name}".encode()).digest()[:16])


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """Rows, the last value of each a text, as record batches of bounded size."""
    held: list[tuple] = []
    size = 0
    for row in rows:
        held.append(row)
        size += len(row[-1])
        if size >= BATCH_BYTES or len(held) == 4096:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), schema.types)], schema=schema)


ARRANGED_SCHEMA = "doc_id long, n_units long, form string, prefix_chars long, middle_chars long, sha256 string, text binary"
ARRANGED_ARROW = pa.schema(
    [
        ("doc_id", pa.int64()), ("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
        ("middle_chars", pa.int64()), ("sha256", pa.string()), ("text", pa.binary()),
    ]
)


def _arranger(percent: int, spm_percent: int, seed: int) -> Callable:
    def row(doc_id: int | None, text: bytes) -> tuple:
        ends = unit_ends(text)
        n = len(ends)
        first, second, chance, which = _draws(doc_id, seed)
        if not text or any(mark in text for mark in SENTINELS.values()) or chance % 100 >= percent:
            return doc_id, n, "plain", None, None, PieceTable.of(text).sha256(), text
        form = "spm" if which % 100 < spm_percent else "psm"
        a, b = (int(ends[k - 1]) if k else 0 for k in sorted((first % (n + 1), second % (n + 1))))
        table = arranged(PieceTable.of(text).cut(a, b), form)
        return doc_id, n, form, _characters(text, 0, a), _characters(text, a, b), table.sha256(), table.text()

    def arrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row(key.as_py(), text.as_py() or b"") for batch in batches for key, text in zip(batch.column(0), batch.column(1)))
        return _in_batches(rows, ARRANGED_ARROW)

    return arrange


RESTORED_SCHEMA = ARRANGED_SCHEMA.replace("text binary", "restored_sha256 string, text binary")
RESTORED_ARROW = ARRANGED_ARROW.insert(6, pa.field("restored_sha256", pa.string()))


def _restore(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def rows() -> Iterator[tuple]:
        for batch in batches:
            for row in zip(*batch.columns):
                *others, text = (v.as_py() for v in row)
                table = restored(text, others[2])
                yield *others, table.sha256(), table.text()

    return _in_batches(rows(), RESTORED_ARROW)


def fill_in_middle(
    docs: DataFrame, *, percent: int = REARRANGED_PERCENT, spm_percent: int = SPM_PERCENT, seed: int = SEED
) -> DataFrame:
    """``docs`` (``doc_id``, ``text``), some of them rearranged: one row for each document.

    ``percent`` of documents are cut at two random places between units (see
    :func:`unit_ends`) and written as ``form`` spm (suffix first), which
    ``spm_percent`` of them take, or psm.  The others stay plain, as do null and
    empty texts, which count as empty, and texts that hold a sentinel.  ``sha256``
    is the digest of the resulting ``text``.

    Places and form depend on the seed and the id alone, so repeated rows give the
    same result and reruns agree.  A null id counts as an empty name.  Other
    columns are ignored, and no documents give no rows.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(_arranger(percent, spm_percent, seed), ARRANGED_SCHEMA).withColumn("text", F.col("text").cast("string"))


def restore_documents(rows: DataFrame) -> DataFrame:
    """The rows of :func:`fill_in_middle` with the original texts, rebuilt from text and form alone.

    ``restored_sha256`` is the digest of the rebuilt text; ``sha256`` stays that of the rearranged one.
    """
    pieces = rows.withColumn("text", F.col("text").cast("binary"))
    return pieces.mapInArrow(_restore, RESTORED_SCHEMA).withColumn("text", F.col("text").cast("string"))


def fill_in_middle_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Every document rearranged and restored: its form, the lengths of its parts, and digests of both texts."""
    rows = restore_documents(fill_in_middle(read_table(spark, folder, "documents")))
    return rows.select(
        "doc_id", F.col("n_units").alias("n"), "form", "prefix_chars", "middle_chars", F.col("sha256").alias("output_sha256"), "restored_sha256"
    )
