"""Store tokenised documents as concatenated ids with Elias-Fano coded boundaries.

A store is a folder of Parquet rows.  Each row is a block of up to a few million
ids: the ids of whole documents one after the other, 2 bytes each if the
vocabulary allows, and where each document ends.  Blocks ascend by document id
over ``part`` and ``block``, so offsets in the whole store are prefix sums over
blocks, and no table of 64-bit offsets is kept.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.elias_fano import Offsets
from tillstream.llm.tokens import encoder, tokenizer_file
from tillstream.session import new_work_dir, read_table

END_ID = 2
BLOCK_IDS = 1 << 21

BLOCK_SCHEMA = (
    "part int, block int, n_ids long, id_bytes int, doc_ids array<long>, "
    "width int, ends_low binary, ends_high binary, ends_marks binary, ids binary"
)
BLOCK_ARROW = pa.schema(
    [
        ("part", pa.int32()), ("block", pa.int32()), ("n_ids", pa.int64()), ("id_bytes", pa.int32()),
        ("doc_ids", pa.list_(pa.int64())), ("width", pa.int32()), ("ends_low", pa.binary()), ("ends_high", pa.binary()),
        ("ends_marks", pa.binary()), ("ids", pa.binary()),
    ]
)
DOC_SCHEMA = "part int, block int, doc_id long, start_in_block long, n_tokens long, ids binary"
DOC_ARROW = pa.schema(
    [("part", pa.int32()), ("block", pa.int32()), ("doc_id", pa.int64()), ("start_in_block", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())]
)


def _blocks(tokenizer: str, end_id: int) -> Callable:
    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = TaskContext.get().partitionId()
        block = held = 0
        keys: list[int | None] = []
        ids: list[np.ndarray] = []
        width = 2 if max(len(encoder(tokenizer).opens), end_id + 1) <= 1 << 16 else 4

        def done() -> pa.RecordBatch:
            ends = Offsets.encode(np.cumsum([len(x) for x in ids]))
            row = {
                "part": part, "block": block, "n_ids": held, "id_bytes": width, "doc_ids": keys, "width": ends.width,
                "ends_low": ends.low, "ends_high": ends.high, "ends_marks": ends.marks,
                "ids": np.concatenate(ids).astype(f"<u{width}").tobytes(),
            }
            return pa.RecordBatch.from_pylist([row], schema=BLOCK_ARROW)

        for batch in batches:
            for key, found in zip(batch.column(0).to_pylist(), encoder(tokenizer).encode_all(batch.column(1).to_pylist())):
                keys.append(key)
                ids.append(np.append(found, np.uint32(end_id)))
                held += len(ids[-1])
                if held >= BLOCK_IDS:
                    yield done()
                    block, held, keys, ids = block + 1, 0, [], []
        if keys:
            yield done()

    return encode


def write_token_store(docs: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Tokenise ``docs`` (``doc_id``, ``text``) and store them at ``path`` in ascending order of id.

    ``end_id`` closes each document.  A null or empty text is that id alone;
    null ids come first; repeated rows are stored as often as they occur; other
    columns are ignored; no documents give a store without blocks.
    """
    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks(tokenizer, end_id), BLOCK_SCHEMA).write.parquet(path)


def block_offsets(row: dict) -> Offsets:
    """Where the documents of a stored block end."""
    return Offsets(len(row["doc_ids"]), row["width"], row["ends_low"], row["ends_high"], row["ends_marks"])


def _documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for i in range(len(batch)):
            row = batch.slice(i, 1).to_pylist()[0]
            offsets = block_offsets(row)
            ids = np.frombuffer(row["ids"], f"<u{row['id_bytes']}")
            start = 0
            for at in range(0, offsets.count, 4096):
                b = offsets.select_range(at, 4096)
                a = np.append(start, b[:-1])
                start = b[-1]
                n = len(a)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(n, row["part"], np.int32)),
                        pa.array(np.full(n, row["block"], np.int32)),
                        pa.array(row["doc_ids"][at : at + 4096], pa.int64()),
                        pa.array(a),
                        pa.array(b - a),
                        pa.array([ids[x:y].astype("<u4").tobytes() for x, y in zip(a, b)], pa.binary()),
                    ],
                    schema=DOC_ARROW,
                )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """The stored documents, with their ids as little-endian unsigned 32-bit integers."""
    return spark.read.schema(BLOCK_SCHEMA).parquet(path).mapInArrow(_documents, DOC_SCHEMA)


def block_starts(spark: SparkSession, path: str) -> DataFrame:
    """How many ids the store holds before each block; one small row for each block."""
    blocks = spark.read.schema(BLOCK_SCHEMA).parquet(path).select("part", "block", "n_ids")
    before = Window.orderBy("part", "block").rowsBetween(Window.unboundedPreceding, -1)
    return blocks.select("part", "block", F.coalesce(F.sum("n_ids").over(before), F.lit(0)).alias("block_start"))


def stored_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to a token store, read it back, and report each one's place, length and checksum."""
    path = new_work_dir(spark, "token-store")
    write_token_store(read_table(spark, folder, "documents"), path, tokenizer_file("byte_bpe_50k.json"))
    docs = read_token_store(spark, path).withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")
    return docs.join(block_starts(spark, path), ["part", "block"]).select(
        "doc_id", (F.col("block_start") + F.col("start_in_block")).alias("start"), "n_tokens", "ids_crc32"
    )
