"""Streaming jobs that consume a stored topic until all available messages are processed."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, lit, split

from riskloom.operators.velocity import VELOCITY
from riskloom.plans.lifecycle import retrain_and_score
from riskloom.plans.message_loop import run_message_loop
from riskloom.plans.publishing import (
    publish_payments,
    replay_payments,
    make_topic_sender,
)
from riskloom.plans.scoring import DECISION_COLUMNS
from riskloom.queries.preparation import build_preparation_settings
from riskloom.queries.scoring import load_saved_bundle
from riskloom.sources.files import Location, write_metrics_report
from riskloom.sources.tables import load, load_payments, table_location
from riskloom.sources.topics import read_topic, stream_topic
from riskloom.sources.workspace import new_workspace
from riskloom.streaming.analytics import (
    ActionTotals,
    HourlyStatistics,
    RiskiestPayments,
)
from riskloom.streaming.cards import CardSessions, CardVelocity, LiveVelocityScorer
from riskloom.streaming.events import UniqueEvents
from riskloom.streaming.job import running
from riskloom.streaming.matching import PredictionMatcher
from riskloom.streaming.scoring import (
    CONSUMER_GROUP,
    ContinuousScorer,
    RequestParser,
    Scorer,
)
from riskloom.streaming.tracking import BatchTracker

PAYMENTS = "transaction_messages"
PREDICTIONS = "prediction_messages"

_PUBLISHED_COLUMNS = (
    "partition_id",
    "msg_offset",
    "event_id",
    "cc_num",
    *DECISION_COLUMNS,
)
_SENT_PAYLOAD_SCHEMA = "row_id bigint, event_id string, cc_num bigint, merchant string, amt double, true_fraud_label int"


def publish_transaction_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each distinct stored payment as a keyed JSON envelope, then read the messages back from the topic."""
    output_dir = new_workspace(spark, "publish_transaction_events")
    topic = output_dir / f"{PAYMENTS}.parquet"
    sent_count = publish_payments(
        load_payments(spark, data_dir), make_topic_sender(topic)
    )
    write_metrics_report(output_dir, "publishing", {"messages_sent": sent_count})
    return _read_sent_messages(topic)


def replay_sampled_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish as many load-test events as there are payments, sampled with replacement and given new event IDs."""
    output_dir = new_workspace(spark, "replay_sampled_events")
    topic = output_dir / f"{PAYMENTS}.parquet"
    sent_count = replay_payments(
        load_payments(spark, data_dir), make_topic_sender(topic)
    )
    write_metrics_report(output_dir, "publishing", {"messages_sent": sent_count})
    return _read_sent_messages(topic)


def parse_transaction_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each payment message into a typed scoring request with defaults, or report its dead-letter reason."""
    parser = RequestParser(new_workspace(spark, "parse_transaction_messages"))
    return parser.catch_up(table_location(spark, data_dir, PAYMENTS))


def score_message_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each valid message in the payment topic's backlog and return the published decisions."""
    scorer = Scorer(
        new_workspace(spark, "score_message_backlog"),
        load_saved_bundle(spark, data_dir),
    )
    return scorer.catch_up(table_location(spark, data_dir, PAYMENTS)).select(
        *_PUBLISHED_COLUMNS
    )


def resume_continuous_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resume a polling scorer from its consumer group's committed offsets and return its decisions."""
    scorer = ContinuousScorer.open(
        new_workspace(spark, "resume_continuous_scoring"),
        load_saved_bundle(spark, data_dir),
        CONSUMER_GROUP,
        stored=load(spark, data_dir, PAYMENTS),
        commits=load(spark, data_dir, "consumer_commits"),
    )
    with running(
        scorer.start(_read_topic_stream(spark, data_dir, PAYMENTS), poll_seconds=0.1)
    ) as query:
        query.processAllAvailable()
    return scorer.result().select(*_PUBLISHED_COLUMNS)


def score_stream_with_live_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each payment event once, using card velocity computed as of the event's arrival."""
    scorer = LiveVelocityScorer(
        new_workspace(spark, "score_stream_with_live_velocity"),
        load_saved_bundle(spark, data_dir),
    )
    decisions_df = scorer.catch_up(table_location(spark, data_dir, PAYMENTS))
    return decisions_df.select("event_id", "cc_num", VELOCITY, "probability", "action")


def retrain_and_score_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the data, train and save a model, then score the payment stream with it in the same run."""
    scorer = retrain_and_score(
        load_payments(spark, data_dir),
        _read_topic_stream(spark, data_dir, PAYMENTS),
        new_workspace(spark, "retrain_and_score_stream"),
        settings=build_preparation_settings(spark, data_dir),
    )
    threshold = lit(scorer.bundle.thresholds.decision).alias("decision_threshold")
    return scorer.result().select(
        "partition_id",
        "msg_offset",
        "event_id",
        "true_fraud_label",
        "probability",
        threshold,
        "action",
    )


def publish_score_and_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish stored payments as of 1 June 2024, score them from the topic and return each decision and outcome."""
    output_dir = new_workspace(spark, "publish_score_and_reconcile")
    bundle = load_saved_bundle(spark, data_dir)
    outcomes_df = run_message_loop(
        load_payments(spark, data_dir), bundle, output_dir, datetime(2024, 6, 1)
    )
    row_id = split("event_id", "_")[1].cast("bigint").alias("row_id")
    decision_cols = "probability", "prediction", "action"
    return outcomes_df.select(
        row_id, "true_fraud_label", *decision_cols, "prediction_count", "outcome"
    )


def stream_unique_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate payment events, keeping the first arrival no matter how late a duplicate arrives."""
    job = UniqueEvents(new_workspace(spark, "stream_unique_events"))
    return job.catch_up(table_location(spark, data_dir, PAYMENTS))


def stream_card_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each streamed payment's 24-hour card velocity by event time, matching the value used in training."""
    job = CardVelocity(new_workspace(spark, "stream_card_velocity"))
    return job.catch_up(table_location(spark, data_dir, PAYMENTS))


def stream_card_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize streamed payments by card, starting a new session after more than 30 minutes of inactivity."""
    job = CardSessions(new_workspace(spark, "stream_card_sessions"))
    return job.catch_up(table_location(spark, data_dir, PAYMENTS))


def stream_prediction_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals and the five highest probabilities per action."""
    job = ActionTotals(new_workspace(spark, "stream_prediction_totals"))
    return job.catch_up(table_location(spark, data_dir, PREDICTIONS))


def stream_top_risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a running list of the five highest-risk scored payments."""
    job = RiskiestPayments(new_workspace(spark, "stream_top_risk_predictions"))
    return job.catch_up(table_location(spark, data_dir, PREDICTIONS))


def stream_inference_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log latency, probability and risk tier statistics for every 100 requests of a tracking run as they arrive."""
    tracker = BatchTracker(new_workspace(spark, "stream_inference_batch_stats"))
    tracker.catch_up(table_location(spark, data_dir, "inference_log"))
    return tracker.close()


def stream_hourly_prediction_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate alert counts and risk tiers by processing hour, including late messages."""
    job = HourlyStatistics(new_workspace(spark, "stream_hourly_prediction_stats"))
    return job.catch_up(table_location(spark, data_dir, PREDICTIONS))


def stream_match_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join payment messages to predictions that arrive within ten minutes, and report each match's delay."""
    job = PredictionMatcher(new_workspace(spark, "stream_match_predictions"))
    return job.catch_up(
        *(table_location(spark, data_dir, topic) for topic in (PAYMENTS, PREDICTIONS))
    )


def _read_topic_stream(spark: SparkSession, data_dir: str, topic: str) -> DataFrame:
    return stream_topic(table_location(spark, data_dir, topic))


def _read_sent_messages(topic: Location) -> DataFrame:
    parsed_df = read_topic(topic).withColumn(
        "data", from_json("payload", f"data struct<{_SENT_PAYLOAD_SCHEMA}>")["data"]
    )
    return parsed_df.select("data.*", "msg_key", "payload").select(
        "row_id",
        "msg_key",
        "event_id",
        "cc_num",
        "merchant",
        "amt",
        "true_fraud_label",
        "payload",
    )
