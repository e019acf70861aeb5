"""Batch scoring for the stored payment history, logged requests and single payments."""

import json
from collections.abc import Mapping
from typing import Any
from urllib.parse import quote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    expr,
    lit,
    reflect,
    sort_array,
    struct,
)

from riskloom.functions.times import utc_now
from riskloom.models.bundle import ScoringBundle
from riskloom.operators.features import FEATURE_INPUTS
from riskloom.operators.messages import (
    REQUEST_FIELDS,
    parse_requests,
    prediction_struct,
)
from riskloom.operators.monitoring import BATCH_SIZE, batch_statistics
from riskloom.operators.ordering import number_rows
from riskloom.operators.velocity import VELOCITY, with_velocity
from riskloom.schemas import LABEL
from riskloom.session import run_concurrently
from riskloom.sources.files import Location
from riskloom.sources.run_store import INFERENCE_ARTIFACTS_DIR, RunStore
from riskloom.sources.tables import save_parquet, write_table

DECISION_COLUMNS = ("probability", "prediction", "status", "action", "confidence")


def score_history(
    payments: DataFrame, bundle: ScoringBundle, root: Location
) -> DataFrame:
    """Score each distinct stored payment using its actual velocity. A rerun overwrites the same model's predictions."""
    requests = with_velocity(
        payments.select("row_id", "trans_num", LABEL, *FEATURE_INPUTS)
    )
    predictions = bundle.score(requests).select(
        "row_id", "trans_num", LABEL, VELOCITY, *DECISION_COLUMNS
    )
    output_path = root / "predictions" / f"run_{quote(bundle.run_id, safe='')}.parquet"
    return save_parquet(predictions, output_path, mode="overwrite")


def score_and_track(
    requests: DataFrame,
    bundle: ScoringBundle,
    root: Location,
    batch_size: int = BATCH_SIZE,
) -> DataFrame:
    """Score requests and log them in ``request_id`` order, as one JSON line per numbered batch.

    Per-batch statistics are saved alongside the log. Each task scores requests sequentially and reads
    its clock before and after each one to measure ``inference_time_ms``.
    """
    store = RunStore(root, INFERENCE_ARTIFACTS_DIR)
    run_dir = store.folder(store.new_run_id())
    numbered_df = number_rows(
        requests.select("request_id", *REQUEST_FIELDS), ["request_id"], "position"
    ).rows
    scored_df = bundle.score(numbered_df.withColumn("started_ns", _clock_ns()))
    timed_df = scored_df.withColumn(
        "inference_time_ms", (_clock_ns() - col("started_ns")) / 1e6
    ).drop("started_ns")
    scored_df = save_parquet(timed_df, run_dir / "predictions.parquet")

    log_entries = scored_df.select(
        expr(f"position DIV {batch_size} + 1").alias("batch_no"),
        "request_id",
        struct(*REQUEST_FIELDS).alias("input_data"),
        prediction_struct().alias("prediction"),
        "inference_time_ms",
        col("probability").alias("fraud_probability"),
        col("prediction").alias("predicted_class"),
    )
    records = sort_array(collect_list(struct(*log_entries.drop("batch_no").columns)))
    batches = log_entries.groupBy("batch_no").agg(
        lit(bundle.run_id).alias("run_id"), records.alias("records")
    )
    run_concurrently(
        root.spark,
        [
            lambda: write_table(
                batches, run_dir / "batches.json", ignoreNullFields=False
            ),
            lambda: write_table(
                batch_statistics(log_entries, ["batch_no"]),
                run_dir / "batch_statistics.parquet",
            ),
        ],
    )
    return scored_df.select(
        "request_id", lit(bundle.run_id).alias("run_id"), *DECISION_COLUMNS
    )


def score_payment(
    spark: SparkSession, bundle: ScoringBundle, payment: Mapping[str, Any]
) -> dict[str, Any]:
    """Score a single payment as if it had just arrived on the payment topic, and return the decision."""
    message_df = spark.range(1).select(
        utc_now().alias("broker_time"), lit(json.dumps(payment)).alias("payload")
    )
    decision = (
        bundle.score(parse_requests(message_df))
        .select("parse_status", prediction_struct())
        .first()
    )
    if decision["parse_status"] != "ok":
        raise ValueError("the payment has a wrongly typed field or an impossible date")
    return decision[1].asDict()


def _clock_ns() -> Column:
    """Read the executor's monotonic clock. Spark does not reorder or merge nondeterministic expressions."""
    return reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
