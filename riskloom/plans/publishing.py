"""Publish stored payments to the payment topic, in full or as a random replay with optional rate limiting."""

import logging
import time
from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat_ws, lit

from riskloom.functions.draws import DEFAULT_SEED, random_index
from riskloom.operators.messages import build_payment_envelopes
from riskloom.operators.ordering import Numbered, number_rows
from riskloom.schemas import PAYMENT_TOPIC
from riskloom.sources.files import Location
from riskloom.sources.topics import TopicWriter, send_to_kafka
from riskloom.sources.workspace import materialize

log = logging.getLogger(__name__)

# Sends a DataFrame of messages and returns the number sent.
Sender = Callable[[DataFrame], int]


def make_topic_sender(topic: Location) -> Sender:
    return TopicWriter(topic, PAYMENT_TOPIC).append


def make_kafka_sender(servers: str, topic: str = PAYMENT_TOPIC) -> Sender:
    return lambda messages: send_to_kafka(
        messages.withColumn("topic", lit(topic)), servers
    )


def publish_payments(
    payments: DataFrame, send: Sender, sent_at: datetime | None = None
) -> int:
    """Publish each distinct payment once with timestamp ``sent_at`` (UTC, default now) and return the count."""
    return send(build_payment_envelopes(payments.distinct(), col("row_id"), sent_at))


def replay_payments(
    payments: DataFrame,
    send: Sender,
    events: int | None = None,
    per_second: float | None = None,
    seed: int = DEFAULT_SEED,
) -> int:
    """Publish ``events`` payments sampled with replacement (default: the distinct count) to load test a scorer.

    If ``per_second`` is set, events are sent in batches throttled to that rate. A payment sampled
    more than once gets a new event id each time, so it isn't mistaken for a redelivery.
    """
    if per_second is not None and per_second <= 0:
        raise ValueError(f"the rate must be positive, not {per_second}")
    population = number_rows(payments.distinct(), ["row_id"], "place")
    if not population.size:
        raise ValueError("there are no payments to replay")
    events = population.size if events is None else events
    sampled_df = _sample_with_replacement(population, events, seed)
    if per_second:
        # Materialize in send order so that each batch reads only the row groups it needs.
        sampled_df = materialize(sampled_df.orderBy("draw"), "replay")
    sent_count, start_time = 0, time.monotonic()
    while sent_count < events:
        batch_end = events
        if per_second:
            time.sleep(
                max(start_time + (sent_count + 1) / per_second - time.monotonic(), 0)
            )
            batch_end = min(
                max(int((time.monotonic() - start_time) * per_second), sent_count + 1),
                events,
            )
        batch_df = sampled_df.where(col("draw").between(sent_count, batch_end - 1))
        sent_count += send(
            build_payment_envelopes(batch_df, concat_ws("-", "row_id", "draw"))
        )
        log.info("replayed %d of %d events", sent_count, events)
    return sent_count


def _sample_with_replacement(population: Numbered, events: int, seed: int) -> DataFrame:
    draws = population.rows.sparkSession.range(events).toDF("draw")
    return draws.withColumn(
        "place", random_index(col("draw"), population.size, seed, "replay")
    ).join(population.rows, "place")
