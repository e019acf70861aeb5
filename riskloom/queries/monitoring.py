"""Monitoring queries for scoring, based on stored topics, consumer offset commits and the inference log."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators import monitoring
from riskloom.operators.messages import parse_predictions, parse_payment_events
from riskloom.plans.analytics import summarize_predictions
from riskloom.sources.files import write_metrics_report
from riskloom.sources.tables import load, save_parquet, table_location
from riskloom.sources.topics import read_payloads
from riskloom.sources.workspace import new_workspace


def prediction_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute totals, alert rate, and mean and maximum fraud probability over the entire prediction topic."""
    return summarize_predictions(table_location(spark, data_dir, "prediction_messages"))


def top_risk_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five scored payments with the highest fraud probability."""
    return monitoring.riskiest_predictions(_load_predictions(spark, data_dir))


def reconcile_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event's true label with its latest prediction, flagging unscored events and orphan predictions."""
    output = new_workspace(spark, "reconcile_predictions")
    events = parse_payment_events(
        read_payloads(table_location(spark, data_dir, "transaction_messages"))
    )
    reconciled = save_parquet(
        monitoring.reconcile(events, _load_predictions(spark, data_dir)),
        output / "outcomes.parquet",
    )
    write_metrics_report(
        output, "live_quality", monitoring.outcome_summary(reconciled).first().asDict()
    )
    return reconciled


def inference_batch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize latency, probability and risk tiers per batch of 100 consecutive predictions in a tracking run."""
    batched = monitoring.with_batch_numbers(
        load(spark, data_dir, "inference_log").drop("input_data")
    )
    return monitoring.batch_statistics(batched, ["tracker_run", "batch_no"])


def inference_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prediction counts, predicted fraud rate and risk tiers per tracking run."""
    return monitoring.run_summary(load(spark, data_dir, "inference_log"))


def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's offset lag, per partition and in total."""
    return monitoring.offset_lags(
        load(spark, data_dir, "consumer_commits"), _load_all_messages(spark, data_dir)
    )


def topic_partition_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the message count, offset range and time range per topic and partition."""
    return monitoring.partition_statistics(_load_all_messages(spark, data_dir))


def _load_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    return parse_predictions(
        read_payloads(table_location(spark, data_dir, "prediction_messages"))
    )


def _load_all_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "transaction_messages").unionByName(
        load(spark, data_dir, "prediction_messages")
    )
