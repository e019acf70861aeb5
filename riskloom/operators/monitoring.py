"""Scoring service monitoring: alert rates, latency, reconciliation with true labels, and consumer lag."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    expr,
    greatest,
    lit,
    max_by,
    min_by,
    posexplode,
    row_number,
    sort_array,
    stddev_pop,
    struct,
    try_divide,
    when,
)

from riskloom.functions.decisions import risk_tier_counts
from riskloom.operators.evaluation import metric_columns
from riskloom.operators.hot_keys import HOT_KEY_ROWS, split_hot_keys
from riskloom.operators.ordering import number_within
from riskloom.schemas import ARRIVAL_ORDER

BATCH_SIZE = 100
TOPIC_PARTITION = ("topic", "partition_id")

_CONFUSION_OUTCOMES = {
    (1, 1): "true_positive",
    (0, 1): "false_positive",
    (1, 0): "false_negative",
    (0, 0): "true_negative",
}
OUTCOMES = ("orphan", "unscored", "unlabelled", *_CONFUSION_OUTCOMES.values())


def prediction_totals(predictions: DataFrame) -> DataFrame:
    """Aggregate parsed prediction messages into one row: counts, alert rate, and mean and max probability."""
    is_scored = col("has_prediction")
    probability = when(is_scored, col("probability"))
    scored_count = count_if(is_scored)
    fraud_count = count_if(col("prediction") == 1)
    return predictions.agg(
        scored_count.alias("scored_count"),
        count_if(~is_scored).alias("skipped_count"),
        fraud_count.alias("fraud_count"),
        (scored_count - fraud_count).alias("legitimate_count"),
        try_divide(100 * fraud_count, scored_count).alias("fraud_percent"),
        try_divide(100 * (scored_count - fraud_count), scored_count).alias(
            "legitimate_percent"
        ),
        avg(probability).alias("mean_probability"),
        F.max(probability).alias("max_probability"),
    )


def riskiest_predictions(predictions: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the ``top_n`` parsed predictions by probability, breaking ties by lowest partition and offset."""
    order_by = [-col("probability"), "partition_id", "msg_offset"]
    record = struct(
        "partition_id",
        "msg_offset",
        coalesce("cc_num", lit("")).alias("cc_num"),
        coalesce("category", lit("")).alias("category"),
        coalesce("amount", lit(0.0)).alias("amount"),
        "probability",
        when(col("prediction") == 1, "FRAUD").otherwise("CLEAN").alias("status"),
    )
    entries = predictions.where("has_prediction").select(
        struct(*order_by, record.alias("line")).alias("entry")
    )
    top_df = (
        entries.orderBy("entry")
        .limit(top_n)
        .agg(sort_array(collect_list("entry")).alias("entries"))
    )
    return top_df.select(posexplode("entries")).selectExpr(
        "pos + 1 AS risk_rank", "col.line.*"
    )


def filter_valid_predictions(predictions: DataFrame) -> DataFrame:
    """Keep parsed prediction messages with a non-null ``event_id`` and ``prediction``."""
    return predictions.dropna(subset=["event_id", "prediction"])


def reconcile(
    events: DataFrame, predictions: DataFrame, details: Sequence[str] = ()
) -> DataFrame:
    """Full-join each event's first payment label to its latest prediction and ``details``, and add ``outcome``."""
    arrival_order = struct(*ARRIVAL_ORDER)
    labels_df = (
        events.dropna(subset="event_id")
        .groupBy("event_id")
        .agg(
            min_by("true_fraud_label", arrival_order).alias("true_fraud_label"),
            count("*").alias("payment_count"),
        )
    )
    latest_predictions_df = (
        filter_valid_predictions(predictions)
        .groupBy("event_id")
        .agg(
            *(
                max_by(name, arrival_order).alias(name)
                for name in ("prediction", *details)
            ),
            count("*").alias("prediction_count"),
        )
    )
    label = col("true_fraud_label")
    prediction = col("prediction")
    outcome = when(col("payment_count").isNull(), "orphan")
    outcome = outcome.when(prediction.isNull(), "unscored").when(
        label.isNull(), "unlabelled"
    )
    for (actual, predicted), name in _CONFUSION_OUTCOMES.items():
        outcome = outcome.when((label == actual) & (prediction == predicted), name)
    return labels_df.join(latest_predictions_df, "event_id", "full").select(
        "event_id",
        label,
        prediction,
        *details,
        coalesce("prediction_count", lit(0)).alias("prediction_count"),
        outcome.alias("outcome"),
    )


def outcome_summary(reconciled_df: DataFrame) -> DataFrame:
    """Return one row with the count of each outcome, and the live precision, recall and F1."""
    counts_df = reconciled_df.agg(
        *(count_if(col("outcome") == name).alias(name) for name in OUTCOMES)
    )
    return counts_df.withColumns(
        metric_columns("true_positive", "false_positive", "false_negative")
    )


def with_batch_numbers(
    log_df: DataFrame, batch_size: int = BATCH_SIZE, hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Add a 1-based ``batch_no`` that splits each tracking run into consecutive batches."""
    order_by = ["logged_at", "request_id"]
    regular_df, hot_df = split_hot_keys(log_df, "tracker_run", hot_rows)
    numbered_df = regular_df.withColumn(
        "_place",
        row_number().over(Window.partitionBy("tracker_run").orderBy(*order_by)) - 1,
    )
    if hot_df is not None:
        numbered_df = numbered_df.unionByName(
            number_within(hot_df, ["tracker_run"], order_by, "_place")
        )
    return numbered_df.withColumn(
        "batch_no", expr(f"_place DIV {batch_size} + 1")
    ).drop("_place")


def batch_aggregates() -> list[Column]:
    """Return aggregate expressions for the latency, probability, classes and risk tiers of logged requests."""
    return [
        count("*").alias("batch_size"),
        avg("inference_time_ms").alias("mean_ms"),
        F.min("inference_time_ms").alias("min_ms"),
        F.max("inference_time_ms").alias("max_ms"),
        avg("fraud_probability").alias("mean_probability"),
        stddev_pop("fraud_probability").alias("std_probability"),
        *_logged_class_counts(),
        *risk_tier_counts(col("fraud_probability")),
    ]


def batch_statistics(log_df: DataFrame, batch_keys: Sequence[str]) -> DataFrame:
    """Compute ``batch_aggregates`` for each batch."""
    return log_df.groupBy(*batch_keys).agg(*batch_aggregates())


def run_summary(log_df: DataFrame) -> DataFrame:
    """Compute class counts, mean probability and risk tier counts for each tracking run."""
    return log_df.groupBy("tracker_run").agg(
        count("*").alias("prediction_count"),
        *_logged_class_counts(),
        (count_if(col("predicted_class") == 1) / count("*")).alias("fraud_share"),
        avg("fraud_probability").alias("mean_probability"),
        *risk_tier_counts(col("fraud_probability")),
    )


def partition_statistics(messages: DataFrame) -> DataFrame:
    """Compute the message count, offset range and time range per topic partition, plus topic-level totals."""
    topic_window = Window.partitionBy("topic")
    stats_df = messages.groupBy(*TOPIC_PARTITION).agg(
        count("*").alias("message_count"),
        F.min("msg_offset").alias("first_offset"),
        F.max("msg_offset").alias("last_offset"),
        F.min("broker_time").alias("first_time"),
        F.max("broker_time").alias("last_time"),
    )
    return stats_df.withColumns(
        {
            "topic_messages": F.sum("message_count").over(topic_window),
            "topic_partitions": count("*").over(topic_window),
        }
    )


def end_offsets(messages: DataFrame) -> DataFrame:
    """Return ``log_end_offset``, the last message's offset plus one, for each topic partition."""
    return messages.groupBy(*TOPIC_PARTITION).agg(
        (F.max("msg_offset") + 1).alias("log_end_offset")
    )


def current_offsets(commits: DataFrame) -> DataFrame:
    """Return the latest committed offset per consumer group and topic partition, even if reset or expired."""
    latest = F.max(struct("committed_at", "next_offset"))
    return commits.groupBy("group_name", *TOPIC_PARTITION).agg(
        latest["next_offset"].alias("current_offset")
    )


def offset_lags(commits: DataFrame, messages: DataFrame) -> DataFrame:
    """Compute each consumer group's lag per partition it has committed to, and its total lag per topic."""
    offsets_df = current_offsets(commits).join(
        end_offsets(messages), list(TOPIC_PARTITION), "left"
    )
    lag = col("log_end_offset") - col("current_offset")
    total_lag = F.sum(greatest(lag, lit(0))).over(
        Window.partitionBy("group_name", "topic")
    )
    return offsets_df.select(
        "group_name",
        *TOPIC_PARTITION,
        "current_offset",
        "log_end_offset",
        lag.alias("offset_lag"),
        total_lag.alias("total_lag"),
    )


def _logged_class_counts() -> list[Column]:
    is_fraud = col("predicted_class").eqNullSafe(1)
    return [
        count_if(is_fraud).alias("fraud_count"),
        count_if(~is_fraud).alias("legitimate_count"),
    ]
