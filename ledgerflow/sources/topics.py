"""The message log: one topic per chain, read together as one source.

Live, the log is Kafka and the source is Spark's Kafka reader.  Offline, the log is a
Parquet table with the same seven columns; it can be read as a batch or as a file
stream.  Either way the rows are passed on unchanged: parsing takes the chain from
the payload, not from the topic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.schemas import MESSAGE_COLUMNS, MESSAGE_SCHEMA
from ledgerflow.sources.tables import read_table


def kafka_source_options(topics: list[str], bootstrap_servers: str,
                         starting_offsets: str = "latest",
                         extra: dict[str, str] | None = None) -> dict[str, str]:
    """Options for ``spark.readStream.format("kafka")`` subscribing to every topic.

    A first run starts at the latest offset unless ``starting_offsets="earliest"``;
    offsets that have expired from the log do not fail the query.
    """
    if starting_offsets not in ("latest", "earliest") and not starting_offsets.startswith("{"):
        raise ValueError("starting_offsets must be 'latest', 'earliest' or a JSON offset map")
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(sorted(set(topics))),
        "startingOffsets": starting_offsets,
        "failOnDataLoss": "false",
    }
    options.update(extra or {})
    return options


def read_kafka_topics(spark: SparkSession, topics: list[str], bootstrap_servers: str,
                      starting_offsets: str = "latest", stream: bool = True,
                      extra: dict[str, str] | None = None) -> DataFrame:
    """Read every topic from a Kafka cluster (needs the Kafka connector on the classpath)."""
    reader = spark.readStream if stream else spark.read
    options = kafka_source_options(topics, bootstrap_servers, starting_offsets, extra)
    if not stream:
        options.pop("failOnDataLoss")
    return reader.format("kafka").options(**options).load().select(*MESSAGE_COLUMNS)


def listed_topics(chain_topics: DataFrame) -> DataFrame:
    """Distinct topic names of the chain registry (a handful of rows)."""
    return chain_topics.select("topic").distinct()


def select_topics(messages: DataFrame, chain_topics: DataFrame) -> DataFrame:
    """Messages whose topic the registry lists, all seven columns unchanged.

    A left-semi join: the registry holds one row per chain, and once its size is
    checked it is broadcast, so the log is never shuffled.
    """
    return messages.join(listed_topics(chain_topics), "topic", "left_semi") \
        .select(*MESSAGE_COLUMNS)


def read_topics(spark: SparkSession, folder: str) -> DataFrame:
    """Both chains' topics as one batch source with the log's own columns."""
    messages = read_table(spark, folder, "topic_messages").select(*MESSAGE_COLUMNS)
    return select_topics(messages, read_table(spark, folder, "chain_topics"))


def union_chains(messages: DataFrame, chain_topics: DataFrame) -> DataFrame:
    """The feeds of all chains, one for each row of the registry, as one feed; every row is kept.

    The log is read once, however many chains there are.
    """
    return messages.join(chain_topics.select("topic"), "topic").select(*MESSAGE_COLUMNS)


def read_message_stream(spark: SparkSession, log: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """The offline log as a file stream with the Kafka source's columns.

    ``log`` is a folder of Parquet files or a pattern for them.  Files landing there later are picked up by the next micro-batch; the
    checkpoint records which files were read, so a restart reads only new ones.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(log).select(*MESSAGE_COLUMNS)


# The messages of every listed topic in SQL (DuckDB dialect), used to test the readers.
LISTED_TOPIC_MESSAGES_SQL = """
SELECT key, value, topic, partition, "offset", timestamp, timestampType
FROM topic_messages WHERE topic IN (SELECT topic FROM chain_topics)
"""
