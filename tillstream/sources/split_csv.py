"""CSV files read by many tasks each, although quoted fields may hold line breaks.

A line break ends a row only outside quotes, which a task that starts in the
middle of a file cannot see.  So quotes are counted for each byte range first; a
prefix scan over the ranges tells which ones begin inside a quoted field.  Each
task then cuts its own range into rows, and the few rows that cross from one range
into the next are joined in the end.

Quotes inside quoted fields are doubled, and unquoted fields hold none.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

ROWS_SCHEMA = "record string, file string, range long, part int"
_ROWS_ARROW = pa.schema([("record", pa.string()), ("file", pa.string()), ("range", pa.int64()), ("part", pa.int32())])
# Parts of a row that crosses ranges, in the order in which a range may hold them.
ENDS, GOES_ON, BEGINS = 0, 1, 2


def _lines(spark: SparkSession, path: str) -> DataFrame:
    place = [F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("range")]
    return spark.read.option("lineSep", "\n").text(path).select("value", *place)


def _begin_quoted(lines: DataFrame) -> set[tuple[str, int]]:
    """The byte ranges that begin inside a quoted field: at most one entry for each task that reads the files."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    ranges = lines.groupBy("file", "range").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    inside = ranges.withColumn("before", F.sum("quotes").over(before)).where("before % 2 = 1")
    return {(r.file, r.range) for r in inside.select("file", "range").collect()}


def _cutter(begin_quoted: set[tuple[str, int]], header: bool) -> Callable:
    def batch(records: list[str] | pa.Array, file: str, start: int, part: int | None) -> pa.RecordBatch:
        n = len(records)
        columns = [pa.array(records, pa.string()) if isinstance(records, list) else records, pa.array([file] * n), pa.array([start] * n, pa.int64()), pa.array([part] * n, pa.int32())]
        return pa.RecordBatch.from_arrays(columns, schema=_ROWS_ARROW)

    def stretches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple[str, int], pa.Array]]:
        """Lines of one range at a time, in order; a range may come in several stretches."""
        for rows in batches:
            files, starts = rows.column(1).dictionary_encode(), rows.column(2).to_numpy()
            names = files.indices.to_numpy()
            edges = np.flatnonzero((names[1:] != names[:-1]) | (starts[1:] != starts[:-1])) + 1
            for a, b in zip([0, *edges.tolist()], [*edges.tolist(), len(rows)]):
                if a < b:
                    yield (files.dictionary[int(names[a])].as_py(), int(starts[a])), rows.column(0).slice(a, b - a)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        place, held, quoted, opened, skip = None, [], 0, False, False
        for at, lines in stretches(batches):
            if at != place:
                if held:
                    yield batch(["\n".join(held)], *place, GOES_ON if opened else BEGINS)
                place, held, opened = at, [], at in begin_quoted
                quoted, skip = int(opened), header and at[1] == 0
            after = (quoted + np.cumsum(pc.count_substring(lines, '"').to_numpy())) % 2
            before = np.append(quoted, after[:-1])
            quoted = int(after[-1])
            whole = (before == 0) & (after == 0)
            if skip and whole[0]:
                whole[0] = False
                before[0] = after[0] = -1
                skip = False
            if whole.any():
                yield batch(lines.filter(pa.array(whole)), *place, None)
            for i in np.flatnonzero(~whole & (before >= 0)).tolist():
                held.append(lines[i].as_py())
                if after[i] == 0:
                    if not skip:
                        yield batch(["\n".join(held)], *place, ENDS if opened else None)
                    held, opened, skip = [], False, False
        if held:
            yield batch(["\n".join(held)], *place, GOES_ON if opened else BEGINS)

    return cut


def csv_records(spark: SparkSession, path: str, header: bool = True) -> DataFrame:
    """The rows of CSV files as text, one ``record`` each, without header rows and empty lines."""
    lines = _lines(spark, path)
    rows = lines.mapInArrow(_cutter(_begin_quoted(lines), header), ROWS_SCHEMA)
    order = Window.partitionBy("file").orderBy("range", "part")
    parts = rows.where("part IS NOT NULL").withColumn("row", F.sum((F.col("part") == BEGINS).cast("int")).over(order))
    joined = parts.groupBy("file", "row").agg(F.array_sort(F.collect_list(F.struct("range", "part", "record"))).alias("parts"))
    crossing = joined.select(F.array_join(F.transform("parts", lambda p: p["record"]), "\n").alias("record"))
    records = rows.where("part IS NULL").select("record").union(crossing)
    return records.select(F.regexp_replace("record", "\r$", "").alias("record")).where("record <> ''")
