"""Hourly sales from a stream of invoice records that repeat, arrive late and replace each other."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillstream.operators.log import INVOICE_TOPIC, of_topic, with_invoice
from tillstream.schemas import INVOICE_SCHEMA

HOUR_MS = 3_600_000
SALES_FIELDS = ["InvoiceNumber", "CreatedTime", "StoreID", "TotalAmount", "CGST", "SGST", "CESS"]
SALES_SCHEMA = T.StructType([INVOICE_SCHEMA[f] for f in SALES_FIELDS])

# What an invoice adds to its store and hour; `hour` is in epoch seconds.
CHANGE_SCHEMA = "StoreID string, hour long, invoices long, total_amount double, tax double"
_STATE_SCHEMA = "at long, partition int, offset long, StoreID string, hour long, dated boolean, total_amount double, tax double"


def invoice_amounts(records: DataFrame) -> DataFrame:
    """Store, hour and amounts of each invoice record that has a number, and the record's place in time and log.

    ``dated`` is false where the till's time is missing; null amounts count as 0.
    """
    rows = with_invoice(of_topic(records, INVOICE_TOPIC), SALES_SCHEMA).where("invoice.InvoiceNumber IS NOT NULL")
    created = F.col("invoice.CreatedTime")
    amount = lambda name: F.coalesce(F.col(f"invoice.{name}"), F.lit(0.0))
    return rows.select(
        "invoice.InvoiceNumber",
        F.unix_micros("timestamp").alias("at"),
        "partition",
        "offset",
        "invoice.StoreID",
        # whole hours below the time, also before 1970
        F.coalesce(F.floor((created - F.pmod(created, F.lit(HOUR_MS))) / 1000), F.lit(0)).alias("hour"),
        created.isNotNull().alias("dated"),
        amount("TotalAmount").alias("total_amount"),
        (amount("CGST") + amount("SGST") + amount("CESS")).alias("tax"),
    )


def _replace(key: Any, batches: Iterable[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Keep an invoice's latest record; give its amounts, and take back those of the record it replaces."""
    before = state.get if state.exists else None
    best = before
    for batch in batches:
        for row in batch.drop(columns="InvoiceNumber").itertuples(index=False, name=None):
            if best is None or row[:3] > tuple(best[:3]):
                best = row
    if best is before:
        return
    at, partition, offset, store, hour, dated, total, tax = best
    state.update((int(at), int(partition), int(offset), store, int(hour), bool(dated), float(total), float(tax)))
    changes = [(r[3], int(r[4]), sign, sign * r[6], sign * r[7]) for r, sign in ((before, -1), (best, 1)) if r is not None and r[5]]
    if changes:
        yield pd.DataFrame(changes, columns=["StoreID", "hour", "invoices", "total_amount", "tax"])


def sales_changes(records: DataFrame) -> DataFrame:
    """A stream of what each batch of ``records`` adds to, and takes from, the sales of a store and hour.

    One record counts for each invoice number: the latest, then that of the
    greatest partition and offset.  The sum of all changes is hence the same
    however the records are ordered and split into batches.
    """
    by_invoice = invoice_amounts(records).groupBy("InvoiceNumber")
    return by_invoice.applyInPandasWithState(_replace, CHANGE_SCHEMA, _STATE_SCHEMA, "append", GroupStateTimeout.NoTimeout)


def hourly_totals(changes: DataFrame) -> DataFrame:
    """Sales of each store and hour from their changes."""
    return changes.groupBy("StoreID", "hour").agg(
        F.sum("invoices").alias("invoices"), F.sum("total_amount").alias("total_amount"), F.sum("tax").alias("tax")
    )
