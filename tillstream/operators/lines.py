"""Operators on small text records: pairs and keyed console lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.functions.records import format_pair, keyed_parts, pair_parts


def parse_pairs(lines: DataFrame, column: str = "value", sep: str = " ", strict: bool = False) -> DataFrame:
    """``(name, number, text)`` of every ``"name number"`` line that parses.

    ``strict`` fails the job on the first line that does not parse instead of
    leaving it out.
    """
    p = pair_parts(column, sep)
    parsed = lines.withColumns({"name": p["name"], "number": p["number"], "_reason": p["reason"]})
    if strict:
        # A filter is never pruned away, so the check runs on every line.
        failure = F.concat(F.lit("unparsable pair line ("), F.col("_reason"), F.lit("): "), F.col(column))
        check = F.when(F.col("_reason").isNotNull(), F.raise_error(failure).cast("boolean")).otherwise(F.lit(True))
        return parsed.where(check).drop("_reason").withColumn("text", format_pair("name", "number"))
    ok = parsed.where(F.col("_reason").isNull()).drop("_reason")
    return ok.withColumn("text", format_pair("name", "number"))


def pair_rejects(lines: DataFrame, column: str = "value", sep: str = " ") -> DataFrame:
    """Lines that do not parse into a pair, with ``reason``."""
    p = pair_parts(column, sep)
    return lines.withColumn("reason", p["reason"]).where(F.col("reason").isNotNull())


def keyed_messages(lines: DataFrame, column: str = "line", sep: str = ":") -> DataFrame:
    """Key and value of each typed line, split at the first separator."""
    p = keyed_parts(column, sep)
    return lines.withColumns({"key": p["key"], "value": p["value"]})


def keyed_rejects(lines: DataFrame, column: str = "line", sep: str = ":") -> DataFrame:
    """Lines that cannot become a clean keyed message, with ``reason``.

    Checked in order: ``empty_line``, ``no_separator``, ``empty_key``,
    ``empty_value``; white space counts as content.
    """
    line = F.col(column)
    at = F.instr(line, sep)
    reason = (
        F.when(line == F.lit(""), F.lit("empty_line"))
        .when(at == 0, F.lit("no_separator"))
        .when(at == 1, F.lit("empty_key"))
        .when(at + F.lit(len(sep) - 1) == F.length(line), F.lit("empty_value"))
    )
    return lines.withColumn("reason", reason).where(F.col("reason").isNotNull())
