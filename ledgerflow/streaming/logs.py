"""Message logs that jobs write to and read from: Kafka topics, or files with the same columns.

Both give the same promise: a message that was appended is delivered at least once.  An append that is
repeated after a failure can deliver it again, so whoever reads a log must expect repeats.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.plans.producer import kafka_sink_options
from ledgerflow.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from ledgerflow.sources.topics import read_kafka_topics, read_message_stream


class MessageLog(Protocol):
    def append(self, messages: DataFrame, batch_id: int) -> None:
        """Send ``messages`` (``topic``, ``key``, ``value``)."""

    def stream(self, spark: SparkSession) -> DataFrame:
        """The whole log from its start, with the seven columns of a Kafka source."""


@dataclass(frozen=True)
class KafkaLog:
    """Topics of a Kafka cluster; needs the Kafka connector on the classpath."""
    bootstrap_servers: str
    topics: tuple[str, ...]

    def append(self, messages: DataFrame, batch_id: int) -> None:
        options = kafka_sink_options(self.bootstrap_servers)
        messages.select("topic", "key", "value").write.format("kafka").options(**options).save()

    def stream(self, spark: SparkSession) -> DataFrame:
        return read_kafka_topics(spark, list(self.topics), self.bootstrap_servers, starting_offsets="earliest")


@dataclass(frozen=True)
class FileLog:
    """A folder of Parquet files, one set for each append.  Files are only ever added, so a reader
    never loses one that it has listed.  A message's partition is the number of its batch."""
    path: str

    def append(self, messages: DataFrame, batch_id: int) -> None:
        (messages.select("key", "value", "topic", F.lit(batch_id).cast("int").alias("partition"),
                         F.monotonically_increasing_id().alias("offset"), F.current_timestamp().alias("timestamp"),
                         F.lit(0).alias("timestampType"))
         .select(*MESSAGE_COLUMNS).write.mode("append").parquet(self.path))

    def stream(self, spark: SparkSession) -> DataFrame:
        # A stream can start before the first message only if the folder exists.
        spark.createDataFrame([], MESSAGE_SCHEMA).write.mode("ignore").parquet(self.path)
        return read_message_stream(spark, self.path)
