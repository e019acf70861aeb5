"""Physical plan tests for scans and shuffles, which affect performance at scale but not query results."""

import re

import pytest
from pyspark.sql.functions import col

from riskloom.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    broadcast_if_small,
    lookup_join,
)
from riskloom.queries import (
    cleaning,
    features,
    monitoring,
    profiling,
    sampling,
    scoring,
)
from riskloom.session import session_settings
from tests.support import get_final_plan

NO_AUTOMATIC_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.mark.parametrize(
    ("job", "columns"),
    [
        (features.card_velocity_by_position, {"row_id", "cc_num", "unix_time"}),
        (features.bin_age_by_config, {"row_id", "trans_date_trans_time", "dob"}),
        (
            monitoring.topic_partition_stats,
            {"topic", "partition_id", "msg_offset", "broker_time"},
        ),
        (
            monitoring.inference_run_summary,
            {"tracker_run", "fraud_probability", "predicted_class"},
        ),
    ],
)
def test_scans_prune_unused_columns(spark, data_dir, job, columns):
    schemas = re.findall(
        r"ReadSchema: struct<(.*)>", get_final_plan(job(spark, data_dir))
    )
    assert set(re.findall(r"(\w+):", ",".join(schemas))) == columns


@pytest.mark.parametrize(
    "job", [cleaning.standardize_transactions, scoring.build_serving_features]
)
def test_row_wise_jobs_have_no_shuffles_or_python_udfs(spark, data_dir, job):
    assert not re.search("Exchange|Python|Pandas", get_final_plan(job(spark, data_dir)))


def test_sampling_runs_before_deduplication(spark, data_dir):
    assert re.search(
        r"Exchange.*Filter.*xxhash64",
        get_final_plan(sampling.sample_fraction(spark, data_dir)),
        re.DOTALL,
    )


@pytest.mark.parametrize(
    "job", [profiling.top_column_values, cleaning.keep_latest_per_transaction]
)
def test_distinct_counts_share_one_scan_with_other_aggregates(spark, data_dir, job):
    assert get_final_plan(job(spark, data_dir)).count("FileScan") == 1


def test_only_tables_within_size_limit_are_broadcast(spark):
    with session_settings(spark, NO_AUTOMATIC_BROADCAST):
        for size_bytes, is_broadcast in (
            (BROADCAST_LIMIT_BYTES, True),
            (BROADCAST_LIMIT_BYTES + 1, False),
        ):
            joined_df = spark.range(9).join(
                broadcast_if_small(spark.range(5), size_bytes), "id"
            )
            assert ("Broadcast" in get_final_plan(joined_df)) == is_broadcast


def test_lookup_join_uses_skew_join_when_not_broadcast(spark):
    skewed_df = spark.range(60_000, numPartitions=8).selectExpr(
        "id", "IF(id % 10 > 0, 0, id) AS card"
    )
    lookup_df = spark.range(60_000).groupBy(col("id").alias("card")).count()
    low_skew_thresholds = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k",
    }
    with session_settings(spark, NO_AUTOMATIC_BROADCAST | low_skew_thresholds):
        assert "skew=true" in get_final_plan(
            lookup_join(skewed_df, lookup_df, ["card"])
        )
