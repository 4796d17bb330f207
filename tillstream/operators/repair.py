"""Repair of JSON records by a declared schema: names in the wrong case, and numbers sent as text."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.operators.log import validate_invoice_records
from tillstream.schemas import INVOICE_SCHEMA

REPAIRABLE = ["bad_type", "no_invoice_number"]

JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?$"
# A whole number may be written with a fraction of zeros or an exponent; this holds any 64-bit one.
_WHOLE = "decimal(38,10)"


def _let(value: Column, use) -> Column:
    """``use(value)`` with ``value`` computed once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def _ascii_lower(name: Column) -> Column:
    return F.translate(name, string.ascii_uppercase, string.ascii_lowercase)


def _field(fields: Column, name: str) -> Column:
    """The value under ``name``, or under the only name that differs from it in ASCII case alone."""
    alike = F.filter(F.map_keys(fields), lambda k: _ascii_lower(k) == name.translate(str.maketrans(string.ascii_uppercase, string.ascii_lowercase)))
    other = F.when(F.size(alike) == 1, F.try_element_at(fields, F.get(alike, F.lit(0))))
    return F.when(F.map_contains_key(fields, name), F.try_element_at(fields, F.lit(name))).otherwise(other)


def _number(text: Column, whole: bool) -> Column:
    """The number that a text holds, as a variant; null if it holds none."""
    number = F.when(text.rlike(JSON_NUMBER), F.try_parse_json(text))
    if not whole:
        return number
    exact = F.try_variant_get(number, "$", _WHOLE)
    return F.when(exact == F.floor(exact), F.try_parse_json(exact.cast("decimal(38,0)").cast("string"))).otherwise(number)


def repaired(value: Column, kind: T.DataType) -> Column:
    """A variant with what can be repaired in it, at every depth; values of another kind stay as they are."""
    found = F.schema_of_variant(value)
    if isinstance(kind, T.StructType):
        fields = F.try_variant_get(value, "$", "map<string,variant>")
        rebuilt = _let(fields, lambda m: F.to_variant_object(F.struct(*[repaired(_field(m, f.name), f.dataType).alias(f.name) for f in kind.fields])))
        return F.when(found.startswith("OBJECT"), rebuilt).otherwise(value)
    if isinstance(kind, T.ArrayType):
        elements = F.transform(F.try_variant_get(value, "$", "array<variant>"), lambda e: repaired(e, kind.elementType))
        return F.when(found.startswith("ARRAY"), F.to_variant_object(elements)).otherwise(value)
    if isinstance(kind, T.NumericType):
        text = F.regexp_replace(F.try_variant_get(value, "$", "string"), r"^\s+|\s+$", "")
        whole = isinstance(kind, T.IntegralType)
        return F.when(found == "STRING", F.coalesce(_number(text, whole), value)).otherwise(value)
    return value


def repair_invoices(rejected: DataFrame) -> DataFrame:
    """Records of a quarantine (``payload`` and ``reason``) that pass every check once repaired, with their ``invoice``.

    Only field names and the form of numbers are repaired; no value is guessed.
    """
    text = F.to_json(_let(F.try_parse_json("payload"), lambda v: repaired(v, INVOICE_SCHEMA)))
    broken = rejected.where(F.col("reason").isin(REPAIRABLE)).withColumn("value", text).drop("reason", "payload")
    return validate_invoice_records(broken).where("reason IS NULL").drop("value", "reason", "payload")
