"""Streaming jobs that parse and score the payment topic."""

import logging
from abc import abstractmethod
from collections import Counter
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from riskloom.functions.times import utc_now
from riskloom.models.bundle import ScoringBundle
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.messages import (
    parse_predictions,
    parse_requests,
    prediction_messages,
)
from riskloom.operators.monitoring import TOPIC_PARTITION, current_offsets, end_offsets
from riskloom.schemas import MESSAGE_SCHEMA, REQUEST_SCHEMA
from riskloom.sources.files import Location, write_metrics_report
from riskloom.sources.run_store import RunStore
from riskloom.sources.tables import observe_metrics, read_table, write_table
from riskloom.streaming.job import StreamJob, cached
from riskloom.streaming.sinks import BatchLog

log = logging.getLogger(__name__)

CONSUMER_GROUP = "continuous_scorer"
START_POSITIONS = ("committed", "earliest", "latest")

_PARSED_REQUEST_SCHEMA = f"topic string, partition_id bigint, msg_offset bigint, event_id string, {REQUEST_SCHEMA}"
_COMMIT_SCHEMA = "group_name string, topic string, partition_id bigint, next_offset bigint, committed_at timestamp_ntz"
_START_OFFSET_SCHEMA = "topic string, partition_id bigint, start_offset bigint"


class _RequestJob(StreamJob):
    """Routes valid requests to ``write_requests`` and other messages, with their raw payload, to a dead-letter table."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.dead_letters = BatchLog(
            folder / "dead_letters.parquet",
            f"{MESSAGE_SCHEMA.toDDL()}, parse_status string",
        )
        self.counts = Counter(ok=0, malformed=0, bad_field=0)

    @abstractmethod
    def write_requests(self, requests: DataFrame, batch_id: int) -> None:
        """Process a micro-batch's valid requests and write the output."""

    def transform(self, messages: DataFrame) -> DataFrame:
        parsed_df = parse_requests(messages)
        return parsed_df.withColumn(
            "payload", when(col("parse_status") != "ok", col("payload"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self.route(batch_df, batch_id)

    def route(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = col("parse_status") == "ok"
        status_metrics = {
            status: count_if(col("parse_status") == status) for status in self.counts
        }
        observed_df, observation = observe_metrics(batch_df, status_metrics)
        # The first write populates the cache. With concurrent writes, two executors could parse the same messages.
        self.dead_letters.append(observed_df.where(~is_valid), batch_id)
        self.write_requests(batch_df.where(is_valid), batch_id)
        log.info("batch %d: %s", batch_id, observation.get)
        self.counts.update(observation.get)

    def drain(self, *streams: DataFrame) -> DataFrame:
        result = super().drain(*streams)
        write_metrics_report(self.folder, "messages_of_last_run", self.counts)
        return result


class RequestParser(_RequestJob):
    """Writes valid requests to a typed table."""

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.requests = BatchLog(folder / "requests.parquet", _PARSED_REQUEST_SCHEMA)

    def write_requests(self, requests: DataFrame, batch_id: int) -> None:
        self.requests.append(requests, batch_id)

    def result(self) -> DataFrame:
        """Return every message with its ``parse_status``, plus the request fields when the status is ``ok``."""
        valid_df = (
            self.requests.read().drop("topic").withColumn("parse_status", lit("ok"))
        )
        invalid_df = self.dead_letters.read().select(
            "partition_id", "msg_offset", "parse_status"
        )
        return invalid_df.unionByName(valid_df, allowMissingColumns=True)


class Scorer(_RequestJob):
    """Scores valid requests and publishes a prediction message for each.

    ``predictions`` is a stored topic. The optional ``forward`` callback also receives each batch's
    messages with at-least-once delivery, for example to send them to Kafka.
    """

    def __init__(
        self,
        folder: Location,
        bundle: ScoringBundle,
        forward: Callable[[DataFrame], object] | None = None,
    ):
        super().__init__(folder)
        self.bundle = bundle
        self.forward = forward
        self.predictions = BatchLog(
            folder / "prediction_messages.parquet", MESSAGE_SCHEMA
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return self.bundle.score(super().transform(messages))

    def write_requests(self, requests: DataFrame, batch_id: int) -> None:
        published_df = self.predictions.append(
            prediction_messages(requests, batch_id), batch_id
        )
        if self.forward:
            self.forward(published_df)

    def result(self) -> DataFrame:
        """Read and parse the published predictions."""
        return parse_predictions(self.predictions.read()).withColumn(
            "cc_num", col("cc_num").cast("bigint")
        )


class ContinuousScorer(Scorer):
    """A scorer that emulates a consumer group: it starts from saved offsets and commits offsets after publishing.

    ``open`` resumes the group's latest run. An offset reset starts a new run and leaves the previous
    run's outputs unchanged. Partitions added later are read from their earliest offset.
    """

    _STARTS_TABLE = "start_offsets.parquet"

    def __init__(self, folder: Location, bundle: ScoringBundle, group: str):
        super().__init__(folder, bundle)
        self.group = group
        self.commits = BatchLog(folder / "consumer_commits.parquet", _COMMIT_SCHEMA)

    @classmethod
    def open(
        cls,
        root: Location,
        bundle: ScoringBundle,
        group: str,
        stored: DataFrame,
        commits: DataFrame | None = None,
        reset: str | None = None,
    ) -> "ContinuousScorer":
        """Resume the latest run, or start from the offsets in ``commits`` on first use.

        ``stored`` holds the messages currently in the topic. ``reset``, if given, is one of ``START_POSITIONS``.
        """
        run_store = RunStore(root, f"scoring_{group}")
        run_id = None if reset else run_store.latest(having=[cls._STARTS_TABLE])
        if run_id is None:
            run_id = run_store.new_run_id()
            start_offsets = resolve_start_offsets(
                stored, commits, group, reset or "committed"
            )
            write_table(start_offsets, run_store.folder(run_id) / cls._STARTS_TABLE)
        return cls(run_store.folder(run_id), bundle, group)

    def transform(self, messages: DataFrame) -> DataFrame:
        offsets_location = self.folder / self._STARTS_TABLE
        start_offsets = broadcast_if_small(
            read_table(offsets_location, _START_OFFSET_SCHEMA), offsets_location.size()
        )
        should_consume = coalesce(col("msg_offset") >= col("start_offset"), lit(True))
        return super().transform(
            messages.join(start_offsets, list(TOPIC_PARTITION), "left").where(
                should_consume
            )
        )

    def route(self, batch_df: DataFrame, batch_id: int) -> None:
        super().route(batch_df, batch_id)
        commit_columns = {
            "group_name": lit(self.group),
            "next_offset": col("log_end_offset"),
            "committed_at": utc_now(),
        }
        self.commits.append(end_offsets(batch_df).withColumns(commit_columns), batch_id)


def resolve_start_offsets(
    stored: DataFrame, commits: DataFrame | None, group: str, position: str
) -> DataFrame:
    """Return each partition's ``start_offset``. Without a current commit, ``committed`` falls back to ``latest``."""
    if position not in START_POSITIONS:
        raise ValueError(
            f"unknown start position {position!r}; use one of {START_POSITIONS}"
        )
    if position == "earliest":
        return stored.groupBy(*TOPIC_PARTITION).agg(
            F.min("msg_offset").alias("start_offset")
        )
    if position == "latest" or commits is None:
        return end_offsets(stored).withColumnRenamed("log_end_offset", "start_offset")
    committed_offsets = current_offsets(commits.where(col("group_name") == group))
    offsets = end_offsets(stored).join(committed_offsets, list(TOPIC_PARTITION), "full")
    return offsets.select(
        *TOPIC_PARTITION,
        coalesce("current_offset", "log_end_offset").alias("start_offset"),
    )
