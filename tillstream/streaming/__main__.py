"""Run a stream job until it is stopped.

    python -m tillstream.streaming word-count /data/lines /data/counts /checkpoints/counts --stop-file /data/stop-counts

The job follows new files in the source folder.  Writing (or rewriting) the stop
file lets the current batch finish and ends the job; started again with the same
arguments, it goes on from its checkpoint.
"""

from __future__ import annotations

import argparse
from collections.abc import Callable

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillstream import streaming
from tillstream.operators.log import INVOICE_TOPIC
from tillstream.plans import streams
from tillstream.session import listing_session, modified_at
from tillstream.sources import stream_lines, stream_log_archive


def _file_flatten(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    return streams.flatten_invoice_files_job(spark, args.source, args.output, args.checkpoint, args.trigger, args.files_per_trigger)


def _on_topic(job: Callable) -> Callable:
    def start(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
        records = stream_log_archive(spark, args.source, topics=[INVOICE_TOPIC], max_files_per_trigger=args.files_per_trigger)
        return job(records, args.output, args.checkpoint, args.trigger)

    return start


def _word_count(spark: SparkSession, args: argparse.Namespace) -> StreamingQuery:
    lines = stream_lines(spark, args.source, args.lines_format, max_files_per_trigger=args.files_per_trigger)
    return streams.word_count_job(lines.select("value"), args.output, args.checkpoint, args.trigger)


JOBS = {
    "invoice-file-flatten": _file_flatten,
    "invoice-topic-flatten": _on_topic(streams.flatten_invoice_topic_job),
    "loyalty-notifications": _on_topic(streams.loyalty_notifications_job),
    "sales-changes": _on_topic(streams.sales_changes_job),
    "word-count": _word_count,
}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="python -m tillstream.streaming", description=__doc__.split("\n\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source", help="folder whose files the job follows: JSON lines, log archive (Parquet) or text lines")
    parser.add_argument("output", help="folder the job writes to")
    parser.add_argument("checkpoint", help="folder that keeps the job's progress")
    parser.add_argument("--trigger", default=streaming.EVERY_MINUTE, help="time between batches, or 'available-now' to end when all input is taken")
    parser.add_argument("--files-per-trigger", type=int, help="most files to take in one batch")
    parser.add_argument("--lines-format", default="text", choices=["text", "parquet"], help="how the source of word-count holds its lines")
    parser.add_argument("--state-partitions", type=int, help="in how many parts running counts are kept (fixed by a job's first start)")
    parser.add_argument("--stop-file", help="file that ends the job when it is written after the start")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"tillstream {args.job}").getOrCreate()
    own = listing_session(spark)
    if args.state_partitions:
        own.conf.set("spark.sql.shuffle.partitions", args.state_partitions)
    before = modified_at(spark, args.stop_file) if args.stop_file else None
    stop_requested = lambda: bool(args.stop_file) and modified_at(spark, args.stop_file) != before
    streaming.run_until(JOBS[args.job](own, args), stop_requested)


if __name__ == "__main__":
    main()
