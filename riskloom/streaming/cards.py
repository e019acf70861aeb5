"""Per-card jobs over the payment stream: velocity, sessionization and scoring with live velocity.

Events may arrive arbitrarily late, so a watermark cannot evict a card's history, and a hot card may
have too many events for a single state store entry. History is therefore stored in tables partitioned
by event day and card bucket. Each batch reads only the partitions around its events and passes them
to the batch operators, which handle skew by spreading a hot card across many tasks.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, lit, pmod

from riskloom.models.bundle import ScoringBundle
from riskloom.operators.joins import lookup_join
from riskloom.operators.live_velocity import with_velocity_on_arrival
from riskloom.operators.messages import (
    parse_predictions,
    parse_requests,
    parse_payment_events,
    prediction_messages,
)
from riskloom.operators.sessions import sessionize_card_events
from riskloom.operators.velocity import VELOCITY, with_velocity
from riskloom.schemas import ARRIVAL_ORDER, MESSAGE_SCHEMA, REQUEST_SCHEMA
from riskloom.sources.files import Location
from riskloom.streaming.events import DeduplicationJob
from riskloom.streaming.job import cached
from riskloom.streaming.sinks import (
    PARTITION_COLUMN,
    BatchLog,
    MutableTable,
    PartitionedLog,
    to_day_partition,
)


class _CardEventJob(DeduplicationJob):
    """Base class for jobs that process events with a non-null ID, card number and event time.

    Increasing ``card_buckets`` makes late events cheaper to process. It must not change for an existing job directory.
    """

    event_layout = "event_id string, unix_time bigint, cc_num bigint, amt double"
    card_buckets = 4

    def decode(self, messages: DataFrame) -> DataFrame:
        return parse_payment_events(messages).dropna(
            subset=["event_id", "cc_num", "unix_time"]
        )

    def part_at(self, time_col: str) -> Column:
        bucket = pmod(F.hash("cc_num"), lit(self.card_buckets))
        return to_day_partition(col(time_col)) * self.card_buckets + bucket

    def with_days(self, partitions: set[int], day_offset: int) -> set[int]:
        """Return the given partition IDs plus those of the same buckets shifted by ``day_offset`` days."""
        return partitions | {
            partition + day_offset * self.card_buckets for partition in partitions
        }


class CardVelocity(_CardEventJob):
    """Maintains each event's 24-hour velocity as computed in training, recomputing values affected by late events."""

    def __init__(self, job_dir: Location):
        super().__init__(job_dir)
        schema = f"event_id string, cc_num bigint, unix_time bigint, {VELOCITY} bigint, {PARTITION_COLUMN} int"
        self.velocities = MutableTable(job_dir / "velocities", schema)

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        events = events.drop("amt").withColumn(
            PARTITION_COLUMN, self.part_at("unix_time")
        )
        changed_partitions = self.with_days(_collect_partition_ids(events), 1)
        existing_df = self.velocities.read_before(
            batch_id, self.with_days(changed_partitions, -1)
        )
        affected_df, unaffected_df = _split_by_card(existing_df, events)
        recomputed_df = with_velocity(
            affected_df.drop(VELOCITY).unionByName(events), key="event_id"
        )
        self.velocities.replace(
            changed_partitions,
            recomputed_df.drop("copies").unionByName(unaffected_df),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.velocities.read()


class CardSessions(_CardEventJob):
    """Maintains each card's open and closed sessions, partitioned by end day. A late event may merge two sessions."""

    def __init__(self, job_dir: Location):
        super().__init__(job_dir)
        fields = "cc_num bigint, first_time bigint, last_time bigint, event_count bigint, max_amount double"
        self.sessions = MutableTable(
            job_dir / "sessions", f"{fields}, {PARTITION_COLUMN} int"
        )

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        event_partitions = _collect_partition_ids(
            events.withColumn(PARTITION_COLUMN, self.part_at("unix_time"))
        )
        num_buckets = self.card_buckets
        # An event can extend a session that ended the previous day, or fall within any session that ends later.
        min_partition_by_bucket = {
            partition % num_buckets: partition - num_buckets
            for partition in sorted(event_partitions, reverse=True)
        }
        candidate_partitions = {
            partition
            for partition in self.sessions.parts_before(batch_id)
            if partition
            >= min_partition_by_bucket.get(partition % num_buckets, partition + 1)
        }
        affected_df, unaffected_df = _split_by_card(
            self.sessions.read_before(batch_id, candidate_partitions), events
        )
        with cached(
            sessionize_card_events(events, affected_df).withColumn(
                PARTITION_COLUMN, self.part_at("last_time")
            )
        ) as merged_df:
            changed_partitions = _collect_partition_ids(
                merged_df.unionByName(affected_df)
                .groupBy(*merged_df.columns)
                .count()
                .where("count = 1")
            )
            self.sessions.replace(
                changed_partitions, merged_df.unionByName(unaffected_df), batch_id
            )

    def result(self) -> DataFrame:
        return self.sessions.read()


class LiveVelocityScorer(_CardEventJob):
    """Scores each event once, using the card's velocity as of arrival instead of the producer-supplied value.

    See ``scoring.Scorer`` for ``predictions`` and ``forward``.
    """

    event_layout = (
        "broker_time timestamp_ntz, partition_id bigint, msg_offset bigint, event_id string, unix_time bigint,"
        f" true_fraud_label int, {REQUEST_SCHEMA}"
    )

    def __init__(
        self,
        job_dir: Location,
        bundle: ScoringBundle,
        forward: Callable[[DataFrame], object] | None = None,
    ):
        super().__init__(job_dir)
        self.bundle = bundle
        self.forward = forward
        self.history = PartitionedLog(
            job_dir / "history.parquet", "cc_num bigint, unix_time bigint"
        )
        self.predictions = BatchLog(
            job_dir / "prediction_messages.parquet", MESSAGE_SCHEMA
        )

    def decode(self, messages: DataFrame) -> DataFrame:
        return parse_requests(messages).dropna(
            subset=["event_id", "sent_cc_num", "unix_time"]
        )

    def write_events(self, events: DataFrame, batch_id: int) -> None:
        new_history_df = events.select(
            "cc_num", "unix_time", self.part_at("unix_time").alias(PARTITION_COLUMN)
        )
        history_df = self.history.read(
            self.with_days(_collect_partition_ids(new_history_df), -1), before=batch_id
        )
        requests_df = with_velocity_on_arrival(
            events.drop(VELOCITY), history_df, "event_id", ARRIVAL_ORDER
        )
        published_df = self.predictions.append(
            prediction_messages(self.bundle.score(requests_df), batch_id), batch_id
        )
        self.history.append(
            new_history_df.hint("rebalance", PARTITION_COLUMN), batch_id
        )
        if self.forward:
            self.forward(published_df)

    def result(self) -> DataFrame:
        """Read and parse the published predictions."""
        predictions_df = parse_predictions(self.predictions.read())
        return predictions_df.withColumns(
            {name: col(name).cast("bigint") for name in ("cc_num", VELOCITY)}
        )


def _collect_partition_ids(df: DataFrame) -> set[int]:
    return set(df.agg(collect_set(PARTITION_COLUMN)).first()[0])


def _split_by_card(
    existing_df: DataFrame, events: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split existing rows into those for cards with new events and those for all other cards."""
    cards_df = events.select("cc_num").distinct()
    return lookup_join(existing_df, cards_df, ["cc_num"], "left_semi"), lookup_join(
        existing_df, cards_df, ["cc_num"], "left_anti"
    )
