"""Commands for publishing, scoring and monitoring streams."""

import signal
import threading
import time
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from riskloom.cli.arguments import (
    SparkPath,
    add_command,
    add_model_arguments,
    add_store_argument,
    load_bundle,
    print_json,
)
from riskloom.cli.models import add_model_spec_arguments, model_spec_from_args
from riskloom.operators.messages import parse_predictions
from riskloom.operators.monitoring import riskiest_predictions
from riskloom.plans.analytics import summarize_predictions
from riskloom.plans.lifecycle import retrain_and_score
from riskloom.plans.message_loop import run_message_loop
from riskloom.plans.preparation import PreparationSettings
from riskloom.plans.publishing import (
    publish_payments,
    replay_payments,
    make_kafka_sender,
    make_topic_sender,
)
from riskloom.sources.files import Location
from riskloom.sources.tables import read_table
from riskloom.sources.topics import (
    read_payloads,
    read_topic,
    send_to_kafka,
    stream_kafka,
    stream_topic,
)
from riskloom.streaming.analytics import (
    ActionTotals,
    HourlyStatistics,
    RiskiestPayments,
)
from riskloom.streaming.cards import CardSessions, CardVelocity, LiveVelocityScorer
from riskloom.streaming.events import UniqueEvents
from riskloom.streaming.job import StreamJob, running
from riskloom.streaming.matching import PredictionMatcher
from riskloom.streaming.replay import OrderedJob
from riskloom.streaming.scoring import (
    CONSUMER_GROUP,
    START_POSITIONS,
    ContinuousScorer,
    RequestParser,
    Scorer,
)
from riskloom.streaming.tracking import BatchTracker

# Maps each incrementally maintained table to its job class and source topics.
LIVE_TABLES = {
    "requests": (RequestParser, ["payments"]),
    "unique-events": (UniqueEvents, ["payments"]),
    "card-velocity": (CardVelocity, ["payments"]),
    "card-sessions": (CardSessions, ["payments"]),
    "action-totals": (ActionTotals, ["predictions"]),
    "hourly-statistics": (HourlyStatistics, ["predictions"]),
    "riskiest-payments": (RiskiestPayments, ["predictions"]),
    "matches": (PredictionMatcher, ["payments", "predictions"]),
}


def add_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "publish", publish)
    parser.add_argument("payments", type=SparkPath)
    parser.add_argument("topic", type=SparkPath)
    parser.add_argument(
        "--replay",
        type=int,
        metavar="EVENTS",
        help="send this many random payments instead of all",
    )
    parser.add_argument(
        "--rate",
        type=float,
        help="events per second of a replay; by default all at once",
    )
    _add_kafka_arguments(parser)

    parser = add_command(subparsers, "score-stream", score_stream)
    parser.add_argument("topic", type=SparkPath)
    parser.add_argument(
        "--live-velocity",
        action="store_true",
        help="count each card's velocity on arrival",
    )
    add_model_arguments(parser)
    _add_stream_source_arguments(parser)
    _add_polling_arguments(parser, default=None)

    parser = add_command(subparsers, "score-as-group", score_as_group)
    parser.add_argument("topic", type=SparkPath)
    parser.add_argument("--group", default=CONSUMER_GROUP)
    parser.add_argument(
        "--commits", type=SparkPath, help="the table of commits to take over from"
    )
    parser.add_argument(
        "--reset",
        choices=START_POSITIONS,
        help="begin a new run from here instead of resuming",
    )
    add_model_arguments(parser)
    _add_polling_arguments(parser, default=3.0)

    parser = add_command(subparsers, "retrain-and-score", retrain)
    parser.add_argument("payments", type=SparkPath)
    parser.add_argument("topic", type=SparkPath)
    parser.add_argument(
        "--run-id", help="resume this run instead of starting a new one"
    )
    add_store_argument(parser)
    add_model_spec_arguments(parser)
    _add_stream_source_arguments(parser)

    parser = add_command(subparsers, "maintain", maintain)
    parser.add_argument("table", choices=LIVE_TABLES)
    parser.add_argument("--payments", type=SparkPath, help="the payment topic")
    parser.add_argument("--predictions", type=SparkPath, help="the prediction topic")
    add_store_argument(parser)
    _add_stream_source_arguments(parser)
    _add_polling_arguments(parser, default=None)

    parser = add_command(subparsers, "track", track)
    parser.add_argument(
        "log", type=SparkPath, help="a Parquet file or folder of scored requests"
    )
    parser.add_argument(
        "--close",
        action="store_true",
        help="end the tracking, and store the short batches too",
    )
    add_store_argument(parser)

    parser = add_command(subparsers, "message-loop", message_loop)
    parser.add_argument("payments", type=SparkPath)
    add_model_arguments(parser)

    parser = add_command(subparsers, "analytics", analytics)
    parser.add_argument("topic", type=SparkPath, help="a stored prediction topic")


def publish(spark: SparkSession, arguments: Namespace) -> None:
    """Publish stored payments to the payment topic."""
    if arguments.rate is not None and arguments.replay is None:
        raise ValueError("--rate needs --replay")
    payments_df = read_table(arguments.payments)
    topic = arguments.topic
    sender = (
        make_kafka_sender(arguments.kafka, topic.path)
        if arguments.kafka
        else make_topic_sender(topic)
    )
    if arguments.replay is None:
        sent_count = publish_payments(payments_df, sender)
    else:
        sent_count = replay_payments(
            payments_df, sender, arguments.replay, arguments.rate
        )
    print_json({"messages_sent": sent_count})


def score_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Score the payments that are waiting and publish the decisions; with --poll-seconds, keep going."""
    kafka_sender = (
        partial(send_to_kafka, servers=arguments.kafka) if arguments.kafka else None
    )
    scorer_cls, stream_name = (
        (LiveVelocityScorer, "live-scoring")
        if arguments.live_velocity
        else (Scorer, "scoring")
    )
    scorer = scorer_cls(
        arguments.store / "streams" / stream_name, load_bundle(arguments), kafka_sender
    )
    _drain_or_poll(scorer, [arguments.topic], arguments)
    print(scorer.predictions.location)


def score_as_group(spark: SparkSession, arguments: Namespace) -> None:
    """Continuously score a stored topic as a consumer group, resuming from its committed offsets."""
    commits_df = read_table(arguments.commits) if arguments.commits else None
    scorer = ContinuousScorer.open(
        arguments.store,
        load_bundle(arguments),
        arguments.group,
        read_topic(arguments.topic),
        commits_df,
        arguments.reset,
    )
    _poll(scorer, [stream_topic(arguments.topic)], arguments)
    print(scorer.predictions.location)


def retrain(spark: SparkSession, arguments: Namespace) -> None:
    """Prepare features, train a model and score pending payments, all under one run id."""
    scorer = retrain_and_score(
        read_table(arguments.payments),
        _read_stream(arguments.topic, arguments),
        arguments.store,
        arguments.run_id,
        PreparationSettings(source=arguments.payments.fingerprint()),
        model_spec_from_args(arguments),
    )
    print(scorer.predictions.location)


def maintain(spark: SparkSession, arguments: Namespace) -> None:
    """Bring a table up to date with its topics; with --poll-seconds, keep it so."""
    job_cls, required_topics = LIVE_TABLES[arguments.table]
    topics = [getattr(arguments, name) for name in required_topics]
    if not all(topics):
        raise ValueError(
            f"{arguments.table} needs {' and '.join(f'--{name}' for name in required_topics)}"
        )
    job = job_cls(arguments.store / "streams" / arguments.table)
    _drain_or_poll(job, topics, arguments)
    job.result().show(truncate=60)


def track(spark: SparkSession, arguments: Namespace) -> None:
    """Log statistics for each batch of 100 requests that a tracking run has collected since the last call."""
    tracker = BatchTracker(arguments.store / "streams" / "tracking")
    tracker.catch_up(arguments.log)
    (tracker.close() if arguments.close else tracker.result()).show(truncate=60)


def message_loop(spark: SparkSession, arguments: Namespace) -> None:
    """Publish stored payments, consume and score them, and print a reconciliation of decisions against labels."""
    output_dir = arguments.store / "streams" / "message-loop"
    run_message_loop(read_table(arguments.payments), load_bundle(arguments), output_dir)
    print((output_dir / "reconciliation.json").read_text())


def analytics(spark: SparkSession, arguments: Namespace) -> None:
    """Print the totals of a prediction topic and its five riskiest payments."""
    riskiest_df = riskiest_predictions(
        parse_predictions(read_payloads(arguments.topic))
    )
    totals = summarize_predictions(arguments.topic).first().asDict()
    print_json(
        {**totals, "riskiest": [payment.asDict() for payment in riskiest_df.collect()]}
    )


def _add_kafka_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--kafka",
        metavar="SERVERS",
        help="topics are names on these brokers instead of folders",
    )


def _add_stream_source_arguments(parser: ArgumentParser) -> None:
    _add_kafka_arguments(parser)
    parser.add_argument(
        "--batch-bytes", type=int, help="how much of a stored topic one batch takes"
    )


def _add_polling_arguments(parser: ArgumentParser, default: float | None) -> None:
    parser.add_argument(
        "--poll-seconds",
        type=float,
        default=default,
        help="look for new messages at this interval",
    )
    parser.add_argument(
        "--stop-after",
        type=float,
        default=float("inf"),
        metavar="SECONDS",
        help="stop polling then",
    )


def _read_stream(topic: Location, arguments: Namespace) -> DataFrame:
    if arguments.kafka:
        return stream_kafka(topic.spark, arguments.kafka, topic.path)
    return stream_topic(topic, arguments.batch_bytes)


def _drain_or_poll(
    job: StreamJob, topics: list[Location], arguments: Namespace
) -> None:
    if arguments.poll_seconds is None and arguments.kafka:
        job.drain(*(_read_stream(topic, arguments) for topic in topics))
    elif arguments.poll_seconds is None:
        job.catch_up(*topics, batch_bytes=arguments.batch_bytes)
    elif isinstance(job, OrderedJob) and not arguments.kafka:
        with _graceful_shutdown(arguments.stop_after) as should_continue_after:
            job.catch_up(*topics, batch_bytes=arguments.batch_bytes)
            while should_continue_after(arguments.poll_seconds):
                job.catch_up(*topics, batch_bytes=arguments.batch_bytes)
    else:
        _poll(job, [_read_stream(topic, arguments) for topic in topics], arguments)


def _poll(job: StreamJob, streams: list[DataFrame], arguments: Namespace) -> None:
    """Run the streaming query until stopped, letting the in-flight micro-batch finish."""
    with (
        _graceful_shutdown(arguments.stop_after) as should_continue_after,
        running(job.start(*streams, poll_seconds=arguments.poll_seconds)) as query,
    ):
        while query.isActive and should_continue_after(0.2):
            pass
    if error := query.exception():
        raise error


@contextmanager
def _graceful_shutdown(seconds: float) -> Iterator[Callable[[float], bool]]:
    """Yield a function that sleeps, then returns True unless the timeout expired or SIGINT or SIGTERM was received."""
    deadline = time.monotonic() + seconds
    stop_event = threading.Event()
    old_handlers = {
        sig: signal.signal(sig, lambda *_: stop_event.set())
        for sig in (signal.SIGINT, signal.SIGTERM)
    }

    def should_continue_after(sleep_seconds: float) -> bool:
        time.sleep(0 if stop_event.is_set() else sleep_seconds)
        return not stop_event.is_set() and time.monotonic() < deadline

    try:
        yield should_continue_after
    finally:
        for sig, handler in old_handlers.items():
            signal.signal(sig, handler)
