"""Read and write topics of keyed JSON messages, backed by Kafka or by Parquet files with ``MESSAGE_SCHEMA``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from pyspark.sql.types import StructType

from riskloom.functions.times import to_utc_ntz
from riskloom.schemas import MESSAGE_SCHEMA
from riskloom.sources.files import Location
from riskloom.sources.tables import observe_metrics

# Default micro-batch size per core when streaming a file-backed topic.
BATCH_BYTES_PER_CORE = 32 * 2**20
_MIN_BYTES_PER_TASK = 2**19
# Parquet files split on row group boundaries. Large row groups would leave most cores idle in a batch with few files.
_ROW_GROUP_BYTES = BATCH_BYTES_PER_CORE // 16

TOPIC_PARTITIONS = 16


def read_topic(topic: Location) -> DataFrame:
    """Read all messages currently in a file-backed topic."""
    return (
        topic.require()
        .spark.read.schema(MESSAGE_SCHEMA)
        .parquet(topic.path, recursiveFileLookup=True)
    )


def read_payloads(topic: Location) -> DataFrame:
    """Read a topic like ``read_topic``, repartitioning as needed for jobs that decode every message."""
    return _repartition_for_decoding(read_topic(topic), topic)


def stream_topic(
    topic: Location,
    batch_bytes: int | None = None,
    schema: StructType | str = MESSAGE_SCHEMA,
) -> DataFrame:
    """Stream a file-backed topic from the beginning, oldest file first, including files that arrive later.

    Each micro-batch reads whole files up to ``batch_bytes``, and always at least one file.
    """
    reader = (
        topic.require()
        .spark.readStream.schema(schema)
        .option("recursiveFileLookup", True)
    )
    reader = reader.option(
        "maxBytesPerTrigger", batch_bytes or default_batch_bytes(topic.spark)
    )
    # Accept files of any age. By default, the file source ignores files over a week older than the newest one.
    reader = reader.option("maxFileAge", "36500d")
    # The file source only accepts a single file if its path is written as a glob pattern.
    path = topic.path if topic.is_folder() else re.sub(r"([^/]+)$", r"{\1}", topic.path)
    stream = reader.parquet(path)
    return (
        _repartition_for_decoding(stream, topic)
        if "payload" in stream.columns
        else stream
    )


class TopicWriter:
    """Appends to a file-backed topic. The last offset is read only once, so concurrent writers are not supported."""

    def __init__(
        self, topic: Location, name: str, num_partitions: int = TOPIC_PARTITIONS
    ):
        self.topic = topic
        self.name = name
        self.partitions = num_partitions
        last_offset = (
            read_topic(topic).agg(F.max("msg_offset")).first()[0]
            if topic.exists()
            else None
        )
        self._next_offset = 0 if last_offset is None else last_offset + 1

    def append(self, messages: DataFrame) -> int:
        """Append messages with ``broker_time``, ``msg_key`` and ``payload`` columns and return the number written.

        Messages are hash-partitioned by key. Offsets are unique and greater than existing ones, but not contiguous.
        """
        records_df = messages.withColumns(
            {
                "msg_offset": monotonically_increasing_id() + self._next_offset,
                "partition_id": pmod(xxhash64("msg_key"), lit(self.partitions)),
                "topic": lit(self.name),
            }
        )
        metrics = {"messages": count("*"), "next_offset": F.max("msg_offset") + 1}
        records_df, observation = observe_metrics(
            records_df.select(*MESSAGE_SCHEMA.names), metrics
        )
        records_df.write.mode("append").option(
            "parquet.block.size", _ROW_GROUP_BYTES
        ).parquet(self.topic.path)
        self._next_offset = observation.get["next_offset"] or self._next_offset
        return observation.get["messages"]


def stream_kafka(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "earliest",
    max_offsets_per_trigger: int = 1_000_000,
) -> DataFrame:
    """Read a Kafka topic as a stream with ``MESSAGE_SCHEMA``. Requires the Spark Kafka connector."""
    options = {
        "kafka.bootstrap.servers": servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets,
        "maxOffsetsPerTrigger": max_offsets_per_trigger,
    }
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def from_kafka_records(records_df: DataFrame) -> DataFrame:
    return records_df.select(
        col("offset").alias("msg_offset"),
        col("partition").cast("long").alias("partition_id"),
        "topic",
        to_utc_ntz(col("timestamp")).alias("broker_time"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    return messages.select(
        "topic", col("msg_key").alias("key"), col("payload").alias("value")
    )


def send_to_kafka(messages: DataFrame, servers: str) -> int:
    """Publish each message to its ``topic`` with at-least-once delivery and return the message count."""
    records_df, observation = observe_metrics(
        to_kafka_records(messages), {"messages": count("*")}
    )
    records_df.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return observation.get["messages"]


def default_batch_bytes(spark: SparkSession) -> int:
    return BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism


def _repartition_for_decoding(messages: DataFrame, topic: Location) -> DataFrame:
    """Repartition a small topic to use more cores, as JSON parsing costs far more than the compressed size suggests."""
    size_bytes = topic.size()
    num_partitions = min(
        size_bytes // _MIN_BYTES_PER_TASK, topic.spark.sparkContext.defaultParallelism
    )
    if num_partitions < 2 or size_bytes > default_batch_bytes(topic.spark) // 4:
        return messages
    return messages.repartition(num_partitions, "partition_id", "msg_offset")
