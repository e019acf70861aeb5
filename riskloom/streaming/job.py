"""Base class and helpers for streaming jobs: job directory, checkpointing and trigger modes."""

import time
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from riskloom.schemas import MESSAGE_SCHEMA
from riskloom.session import is_local, session_settings
from riskloom.sources.files import Location
from riskloom.sources.topics import stream_topic

_STREAM_SETTINGS = {
    # Keep state on executor disk instead of the JVM heap, and upload only the changelog for each batch.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Inferred null filters narrow the state schema except in no-data batches, causing a schema mismatch on restart.
    "spark.sql.constraintPropagation.enabled": "false",
    # Cached batches are read immediately and then unpersisted, so compression is not worth the cost.
    "spark.sql.inMemoryColumnarStorage.compressed": "false",
    # The JVM won't JIT-compile methods above this size, and decoding plus scoring in one generated method exceeds it.
    "spark.sql.codegen.hugeMethodLimit": "8000",
}


class StreamJob(ABC):
    """Base class for jobs that process message streams and store their checkpoint and outputs in ``job_dir``.

    A new instance with the same directory resumes from the checkpoint. Spark replays an incomplete
    batch with the same messages and batch ID, so ``write_batch`` must be idempotent: for exactly-once
    results, it must overwrite any earlier output for that ID rather than append to it.
    """

    output_mode = "append"
    source_schema: StructType | str = MESSAGE_SCHEMA

    def __init__(self, job_dir: Location):
        self.folder = job_dir

    @abstractmethod
    def transform(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming DataFrame from the job's input streams."""

    @abstractmethod
    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        """Write one micro-batch of the transformed stream."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the output written so far."""

    def start(
        self, *streams: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start the query in the background, triggering every ``poll_seconds``, or with ``availableNow`` if omitted."""
        writer = (
            self.transform(*streams)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self.write_batch)
        )
        writer = writer.option("checkpointLocation", (self.folder / "checkpoint").path)
        if poll_seconds is None:
            writer = writer.trigger(availableNow=True)
        else:
            writer = writer.trigger(
                processingTime=f"{int(poll_seconds * 1000)} milliseconds"
            )
        with session_settings(
            self.folder.spark, _get_stream_settings(self.folder.spark)
        ):
            return writer.start()

    def drain(self, *streams: DataFrame) -> DataFrame:
        """Process all available messages, stop the query and return ``result()``."""
        with running(self.start(*streams)) as query:
            query.awaitTermination()
        return self.result()

    def catch_up(self, *topics: Location, batch_bytes: int | None = None) -> DataFrame:
        """Drain file-backed topics, one per input stream, in micro-batches of up to roughly ``batch_bytes``."""
        return self.drain(
            *(stream_topic(topic, batch_bytes, self.source_schema) for topic in topics)
        )


@contextmanager
def running(
    query: StreamingQuery, grace_seconds: float = 30
) -> Iterator[StreamingQuery]:
    """Stop the query when the ``with`` block exits, waiting up to ``grace_seconds`` for an active batch to finish."""
    try:
        yield query
    finally:
        deadline = time.monotonic() + grace_seconds
        while (
            query.isActive
            and query.status["isTriggerActive"]
            and time.monotonic() < deadline
        ):
            time.sleep(0.02)
        query.stop()


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Cache a micro-batch for reuse across multiple outputs and unpersist it on exit."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def _get_stream_settings(spark: SparkSession) -> dict[str, str]:
    if not is_local(spark):
        return _STREAM_SETTINGS
    # State partitions are never coalesced, so the default of 200 would open 200 state stores in a single process.
    return _STREAM_SETTINGS | {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
