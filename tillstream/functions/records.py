"""Parsing and rendering of small text records: name-number pairs and keyed lines."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillstream.functions.text import split_tokens

# A whole number as it may appear in a pair line: optional minus sign, decimal digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def pair_parts(line, sep: str = " ") -> dict[str, Column]:
    """Name, number and failure reason of a ``"name number"`` line.

    The line is split at every ``sep``; the first token is the name (possibly
    empty), the second must be a 64-bit integer, further tokens are ignored.
    ``reason`` is null for a line that parses, else ``missing_number`` or
    ``bad_number``.
    """
    tokens = split_tokens(line, sep)
    name = F.get(tokens, 0)
    second = F.get(tokens, 1)
    number = F.when(second.rlike(INTEGER_PATTERN), second.try_cast("bigint"))
    reason = (
        F.when(second.isNull(), F.lit("missing_number"))
        .when(number.isNull(), F.lit("bad_number"))
    )
    return {"name": name, "number": number, "reason": reason}


def format_pair(name, number) -> Column:
    """Render a pair as tuple text, ``('name', 1)``; the name is written as is."""
    return F.concat(F.lit("('"), _col(name), F.lit("', "), _col(number).cast("string"), F.lit(")"))


def keyed_parts(line, sep: str = ":") -> dict[str, Column]:
    """Key and value of a ``key<sep>value`` line, split at the first separator.

    Without a separator the key is null and the value is the whole line.
    Nothing is trimmed; empty keys and values stay empty strings.
    """
    line = _col(line)
    at = F.instr(line, sep)
    has_sep = at > 0
    key = F.when(has_sep, F.substring(line, F.lit(1), at - 1))
    value = F.when(has_sep, F.substr(line, at + len(sep))).otherwise(line)
    return {"key": key, "value": value}


def format_keyed_line(key, value, sep: str = ":") -> Column:
    """Render a keyed record as ``key<sep>value``; null parts print as ``null``."""
    return F.concat(
        F.coalesce(_col(key), F.lit("null")), F.lit(sep), F.coalesce(_col(value), F.lit("null"))
    )
