"""Sources: CSV, JSON lines, whole JSON documents, line streams and log topics.

Every reader takes an optional schema and infers one only when it is
omitted.  Log topics are read either from Kafka (the connector jar must be on
the classpath) or from a Parquet archive holding the same record envelope,
so downstream operators never know which one they got.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillstream.schemas import ENVELOPE_SCHEMA
from tillstream.sources.split_csv import csv_records

# RFC 4180 dialect: fields quoted with double quotes, quotes doubled inside them.
CSV_OPTIONS = {"quote": '"', "escape": '"'}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    infer_schema: bool = False,
    null_value: str | None = None,
) -> DataFrame:
    """Read CSV files with a header row.

    Quoted fields may hold line breaks, and large files are read by many tasks
    (see :mod:`tillstream.sources.split_csv`).  Without a schema every column is
    text, unless ``infer_schema`` asks Spark to scan the data for types.
    ``null_value`` names a text, such as ``NA``, to read as null.
    """
    options = CSV_OPTIONS if null_value is None else CSV_OPTIONS | {"nullValue": null_value}
    records = csv_records(spark, path)
    if schema is None:
        names = spark.read.options(**options, header="true", multiLine="true").csv(path).columns
        types = [T.StringType()] * len(names)
        if infer_schema:
            types = _inferred_types(records, options) or types
        schema = T.StructType([T.StructField(n, t) for n, t in zip(names, types)])
    # Plain names while parsing, as a header may name a column anything.
    fields = ", ".join(f"c{i} {f.dataType.simpleString()}" for i, f in enumerate(schema.fields))
    return records.select(F.from_csv("record", fields, options).alias("row")).select("row.*").toDF(*schema.names)


def _inferred_types(records: DataFrame, options: dict[str, str]) -> list[T.DataType]:
    """The types Spark's CSV reader finds for the columns of text ``records``."""
    spark = records.sparkSession
    texts = getattr(records._jdf, "as")(spark._jvm.org.apache.spark.sql.Encoders.STRING())
    reader = spark.read.options(**options, inferSchema="true")._jreader
    return [f.dataType for f in DataFrame(reader.csv(texts), spark).schema.fields]


def read_json_lines(spark: SparkSession, path: str, schema: T.StructType | None = None) -> DataFrame:
    """Read JSON-lines files as a bounded table."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def stream_json_files(
    spark: SparkSession,
    path: str,
    schema: T.StructType | None = None,
    max_files_per_trigger: int | None = None,
    recursive: bool = True,
    sampling_ratio: float = 1.0,
) -> DataFrame:
    """Stream JSON-lines files as they land in ``path`` (and, by default, its subfolders).

    Each file is taken exactly once: the source records the files it has
    processed in the query's checkpoint.  Without a schema, one is inferred
    from the files already present, by a batch read, before the stream
    starts; ``sampling_ratio`` below 1 infers it from a share of the rows,
    which keeps inference cheap over a large landing folder.
    """
    if schema is None:
        base = spark.read.option("recursiveFileLookup", str(recursive).lower())
        schema = base.option("samplingRatio", str(sampling_ratio)).json(path).schema
        if not schema.fields and sampling_ratio < 1.0:
            schema = base.option("samplingRatio", "1.0").json(path).schema
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", str(recursive).lower())
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.json(path)


def read_json_documents(
    spark: SparkSession, path: str, schema: T.StructType | None = None, recursive: bool = False
) -> DataFrame:
    """Read files that each hold one whole, possibly pretty-printed, JSON document.

    A document whose top level is an array gives one row per element.  Each
    file is parsed by one task, so many moderate files parallelise well.
    """
    reader = spark.read.option("multiLine", "true").option("recursiveFileLookup", str(recursive).lower())
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def stream_lines(
    spark: SparkSession,
    path: str | None = None,
    fmt: str = "text",
    column: str = "value",
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    host: str | None = None,
    port: int | None = None,
) -> DataFrame:
    """A stream of text lines with one string column, ``value``.

    ``fmt="text"`` follows text files landing in ``path``; ``fmt="parquet"``
    follows Parquet files whose ``column`` holds the lines; ``fmt="socket"``
    reads a TCP socket (for demonstrations only: it neither scales nor
    replays after a failure).
    """
    if fmt == "socket":
        return spark.readStream.format("socket").option("host", host).option("port", str(port)).load()
    reader = spark.readStream
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "text":
        return reader.text(path)
    if fmt == "parquet":
        schema = spark.read.parquet(f"{path.rstrip('/')}/{file_pattern}" if file_pattern else path).schema
        return reader.schema(schema).parquet(path).withColumnRenamed(column, "value")
    raise ValueError(f"unknown line-stream format: {fmt}")


def kafka_options(
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | None = None,
    extra: dict[str, str] | None = None,
) -> dict[str, str]:
    """Options of Spark's Kafka source for one subscribed topic.

    With no ``starting_offsets`` a new streaming query starts at the latest
    offsets, i.e. it reads only records appended after it starts; a bounded
    read always starts at the earliest.
    """
    opts = {"kafka.bootstrap.servers": bootstrap_servers, "subscribe": topic}
    if starting_offsets is not None:
        opts["startingOffsets"] = starting_offsets
    opts.update(extra or {})
    return opts


def read_topic(spark: SparkSession, bootstrap_servers: str, topic: str, extra: dict[str, str] | None = None) -> DataFrame:
    """A Kafka topic as a bounded table, from the earliest to the latest offset."""
    return spark.read.format("kafka").options(**kafka_options(bootstrap_servers, topic, "earliest", extra)).load()


def stream_topic(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting_offsets: str | None = None,
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """Subscribe to a Kafka topic; starts at the latest offsets unless told otherwise."""
    extra = {"maxOffsetsPerTrigger": str(max_offsets_per_trigger)} if max_offsets_per_trigger else None
    return spark.readStream.format("kafka").options(
        **kafka_options(bootstrap_servers, topic, starting_offsets, extra)
    ).load()


def read_log_archive(spark: SparkSession, path: str, topics: list[str] | None = None) -> DataFrame:
    """A Parquet archive of log records, with the record envelope, as a bounded table."""
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(path)
    return df.where(df.topic.isin(topics)) if topics else df


def stream_log_archive(
    spark: SparkSession,
    folder: str,
    file_pattern: str | None = None,
    topics: list[str] | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Follow a Parquet archive of log records as a stream, from its first record.

    New archive files are picked up as they appear; ``file_pattern``
    restricts which file names in ``folder`` belong to the archive.
    """
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    df = reader.parquet(folder)
    return df.where(df.topic.isin(topics)) if topics else df
