"""Running Structured Streaming queries: triggers, sinks, and waiting.

Every query takes its own checkpoint folder; offsets, the file-sink log and
aggregation state live there, so a restarted query continues where it
stopped without repeating or losing output.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

# The trigger of long-running jobs: one micro-batch a minute.
EVERY_MINUTE = "1 minute"
# Trigger for bounded runs: process everything available, then stop.
AVAILABLE_NOW = "available-now"


def with_trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """Apply a trigger: a processing-time interval, ``available-now``, or none
    (micro-batches back to back)."""
    if trigger is None:
        return writer
    if trigger == AVAILABLE_NOW:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def start(
    df: DataFrame,
    checkpoint: str,
    *,
    fmt: str | None = None,
    path: str | None = None,
    output_mode: str = "append",
    trigger: str | None = EVERY_MINUTE,
    query_name: str | None = None,
    options: dict[str, str] | None = None,
    foreach_batch: Callable[[DataFrame, int], None] | None = None,
    partition_by: list[str] | None = None,
) -> StreamingQuery:
    """Start a streaming query writing to a sink or to a per-batch function."""
    writer = df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if query_name:
        writer = writer.queryName(query_name)
    if options:
        writer = writer.options(**options)
    if foreach_batch is not None:
        writer = writer.foreachBatch(foreach_batch)
    elif fmt:
        writer = writer.format(fmt)
    writer = with_trigger(writer, trigger)
    return writer.start(path) if path and foreach_batch is None else writer.start()


def wait(query: StreamingQuery, timeout_seconds: float | None = None) -> StreamingQuery:
    """Block until the query ends; re-raise its failure; stop it after a timeout."""
    finished = query.awaitTermination(timeout_seconds) if timeout_seconds else query.awaitTermination()
    if finished is False:
        query.stop()
        raise TimeoutError(f"streaming query {query.name or query.id} did not finish in time")
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
    return query


def finish_batch(query: StreamingQuery, poll_seconds: float = 0.1) -> None:
    """Stop a query once the batch it is working on is committed; an idle query stops at once.

    If another batch begins before the stop takes effect, that batch is run anew
    when the query starts again, so no row is lost or repeated.
    """
    number = lambda: (query.lastProgress or {}).get("batchId")
    seen = number()
    while query.isActive and query.status["isTriggerActive"] and number() == seen:
        time.sleep(poll_seconds)
    query.stop()


def run_until(query: StreamingQuery, stop_requested: Callable[[], bool], poll_seconds: float = 0.5) -> None:
    """Wait until a query ends by itself, or finish its batch and stop it once asked to; re-raise its failure."""
    while not query.awaitTermination(poll_seconds):
        if stop_requested():
            finish_batch(query)
            break
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query failed: {error}")
