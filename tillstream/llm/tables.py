"""Written intermediate tables, and ranks that no single task has to hold."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillstream.session import new_work_dir


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once as Parquet under the shared checkpoint folder, and read back.

    Later steps read only the columns they need, and a lost executor costs a
    re-read, not a recomputation.
    """
    path = new_work_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def partition_of(row: Column) -> Column:
    """Partition number inside a ``monotonically_increasing_id``."""
    return F.shiftright(row, 33)
