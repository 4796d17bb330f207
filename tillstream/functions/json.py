"""JSON functions: decoding payloads against a declared schema, and encoding."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.functions.text import utf8_text


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_json(text, schema: T.StructType, corrupt_column: str | None = None) -> Column:
    """Parse JSON text into a struct of ``schema`` (permissive).

    A field holding the wrong kind of value becomes null while the others
    survive; malformed text gives a struct of nulls; null or empty text gives
    null.  With ``corrupt_column`` (which must be a string field of
    ``schema``) a failing record's text is kept in that field.
    """
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
    if corrupt_column:
        options["columnNameOfCorruptRecord"] = corrupt_column
    return F.from_json(_col(text), schema, options)


def parse_payload(value, schema: T.StructType, corrupt_column: str | None = None) -> Column:
    """Decode log-record bytes as UTF-8 (invalid bytes become U+FFFD) and parse them."""
    return parse_json(utf8_text(value), schema, corrupt_column)


def encode_json(struct: Column, keep_nulls: bool = False) -> Column:
    """Serialise a struct as JSON text; null fields are omitted unless ``keep_nulls``."""
    return F.to_json(struct, {"ignoreNullFields": "true" if not keep_nulls else "false"})


def encode_json_bytes(struct: Column, keep_nulls: bool = True) -> Column:
    """Serialise a struct as UTF-8 JSON bytes, null fields written as JSON null."""
    return F.encode(encode_json(struct, keep_nulls), "UTF-8")


def with_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add columns whose expressions are evaluated exactly once per row.

    Spark pushes a filter that mentions a computed column below the
    projection that computes it, inlining the expression, so an expensive
    parse would run in the filter and again in the projection.  Computing the
    columns in a one-row generator keeps filters above it and the parse single.
    """
    packed = F.struct(*[c.alias(name) for name, c in columns.items()])
    return df.select("*", F.inline(F.array(packed)))
