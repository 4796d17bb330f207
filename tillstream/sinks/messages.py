"""Messages that readers can take once, although a restarted publisher may send them again.

A log topic takes whatever it is sent: a publisher that dies between sending a
batch and saving its progress sends the whole batch again.  So every message
carries, as a header, the place of the record it was made from.  Two messages from
the same record are one sent twice; equal messages from two records are two.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tillstream import streaming

SOURCE_HEADER = "source"
MESSAGE_SCHEMA = "key binary, value binary, headers array<struct<key:string,value:binary>>, topic string"


def as_messages(df: DataFrame, source_topic: str, topic: str) -> DataFrame:
    """``key``, ``value`` rows made from the records at ``partition`` and ``offset`` of ``source_topic``, as messages to send."""
    source = F.concat_ws("/", F.lit(source_topic), F.col("partition"), F.col("offset")).cast("binary")
    header = F.struct(F.lit(SOURCE_HEADER).alias("key"), source.alias("value"))
    return df.select(
        F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"), F.array(header).alias("headers"), F.lit(topic).alias("topic")
    )


def send_to_archive(
    messages: DataFrame, path: str, checkpoint: str, trigger: str | None = streaming.EVERY_MINUTE
) -> StreamingQuery:
    """Append a stream of messages to a Parquet archive of their topic; like Kafka, it keeps a batch that is sent again."""

    def send(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("append").partitionBy("topic").parquet(path)

    return streaming.start(messages, checkpoint, trigger=trigger, foreach_batch=send, query_name="message-sender")


def each_message_once(messages: DataFrame) -> DataFrame:
    """One row for each source record: its ``partition`` and ``offset``, the message, and how often it was ``sent``.

    Repeats are dropped inside every task before messages are compared across tasks.
    """
    header = F.filter("headers", lambda h: h["key"] == SOURCE_HEADER)
    source = F.split(F.get(header, F.lit(0))["value"].cast("string"), "/")
    placed = messages.select(
        F.get(source, F.size(source) - 2).cast("int").alias("partition"), F.get(source, F.size(source) - 1).cast("long").alias("offset"), "headers", "key", "value"
    )
    once = placed.groupBy("headers", "partition", "offset").agg(F.first(F.struct("key", "value")).alias("m"), F.count(F.lit(1)).alias("sent"))
    return once.select("partition", "offset", F.col("m.key").cast("string").alias("key"), F.col("m.value").cast("string").alias("value"), "sent")
