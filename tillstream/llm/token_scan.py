"""Count the tokens of each document in flat token files that have no index.

Files hold ids of a fixed width, one document after the other, each closed by an
end-of-document id; a document may run over from one file into the next.  Tasks
search blocks of a file for that id, and a prefix scan over the blocks joins the
documents that cross their borders.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillstream.llm.tables import saved

BLOCK_IDS = 1 << 20

SCAN_SCHEMA = "path string, block int, n_ids long, last_end int, docs array<struct<previous:int,end:int>>"


def _scanner(end_id: int, id_bytes: int) -> Callable:
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column(0), batch.column(1)):
                data = content.as_buffer()
                if data.size % id_bytes:
                    raise ValueError(f"{path} does not hold whole ids of {id_bytes} bytes")
                ids = np.frombuffer(data, f"<u{id_bytes}")
                for block, at in enumerate(range(0, len(ids), BLOCK_IDS)):
                    part = ids[at : at + BLOCK_IDS]
                    ends = (np.flatnonzero(part == end_id) + 1).astype(np.int32)
                    first = np.arange(len(ends)) == 0
                    docs = pa.StructArray.from_arrays([pa.array(np.r_[0, ends][: len(ends)].astype(np.int32), mask=first), pa.array(ends)], ["previous", "end"])
                    columns = [
                        pa.array([path.as_py()]),
                        pa.array([block], pa.int32()),
                        pa.array([len(part)], pa.int64()),
                        pa.array([int(ends[-1]) if len(ends) else None], pa.int32()),
                        pa.ListArray.from_arrays([0, len(ends)], docs),
                    ]
                    yield pa.RecordBatch.from_arrays(columns, ["path", "block", "n_ids", "last_end", "docs"])

    return scan


def count_document_tokens(spark: SparkSession, path: str, end_id: int, id_bytes: int = 2) -> DataFrame:
    """A row for each document of the token files at ``path``, in the order of file names.

    ``document`` numbers them from 0, ``start`` is the number of ids before the
    document, ``n_tokens`` counts its ids with the end id, and ``ended`` is false
    only for ids that follow the last end id of all.  Empty files and empty
    documents (an end id alone) are allowed.  A task reads a file as one value, so
    a file may hold up to 2 GB.
    """
    files = spark.read.format("binaryFile").load(path).select("path", "content")
    blocks = saved(files.mapInArrow(_scanner(end_id, id_bytes), SCAN_SCHEMA), "token-blocks")
    order = Window.orderBy("path", "block")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    slim = blocks.select("path", "block", "n_ids", F.size("docs").alias("n_docs"), "last_end")
    slim = slim.withColumn("offset", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))
    slim = slim.select(
        "path",
        "block",
        "offset",
        "n_ids",
        F.coalesce(F.sum("n_docs").over(before), F.lit(0)).alias("first_doc"),
        F.coalesce(F.max(F.col("offset") + F.col("last_end")).over(before), F.lit(0)).alias("open_since"),
        (F.col("offset") + F.col("last_end")).alias("closed_at"),
        "n_docs",
    )
    ends = blocks.select("path", "block", F.posexplode("docs").alias("i", "doc")).select("path", "block", "i", "doc.*")
    start = F.coalesce(F.col("offset") + F.col("previous"), F.col("open_since"))
    closed = ends.join(slim, ["path", "block"]).select(
        (F.col("first_doc") + F.col("i")).alias("document"),
        start.alias("start"),
        (F.col("offset") + F.col("end") - start).alias("n_tokens"),
        F.lit(True).alias("ended"),
    )
    total = slim.agg(
        F.sum("n_docs").alias("document"),
        F.coalesce(F.max("closed_at"), F.lit(0)).alias("start"),
        F.sum("n_ids").alias("n_ids"),
    )
    rest = total.where("n_ids > start").select("document", "start", (F.col("n_ids") - F.col("start")).alias("n_tokens"), F.lit(False).alias("ended"))
    return closed.unionByName(rest)
