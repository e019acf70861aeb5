"""Test jobs on small synthetic datasets against hand-computed results rather than reference SQL."""

import json
import logging
import math
from datetime import timedelta
from functools import partial

import pytest

from riskloom.queries import (
    cleaning,
    features,
    monitoring,
    outliers,
    preparation,
    profiling,
    sampling,
    scoring,
    storage,
    streams,
)
from riskloom.schemas import (
    MESSAGE_SCHEMA,
    PAYMENT_TOPIC,
    REQUEST_SCHEMA,
    TRANSACTION_SCHEMA,
)
from riskloom.session import run_concurrently
from tests.awkward_tables import (
    START,
    make_prediction,
    make_event,
    make_message,
    payment,
)
from tests.support import collect_as_dict, make_table

TABLE_SCHEMAS = {
    "card_transactions": TRANSACTION_SCHEMA,
    "transaction_messages": MESSAGE_SCHEMA,
    "prediction_messages": MESSAGE_SCHEMA,
    "name_genders": "first string, last string, gender string, looked_up_at timestamp_ntz",
    "holdout_scores": "row_id bigint, model_name string, holdout string, probability double, is_fraud int",
    "artifact_objects": "object_key string, size_bytes bigint, modified_at timestamp_ntz",
    "saved_artifacts": "run_id string, file_name string, content string",
    "consumer_commits": (
        "group_name string, topic string, partition_id bigint, next_offset bigint, committed_at timestamp_ntz"
    ),
    "inference_log": (
        "request_id bigint, tracker_run string, logged_at timestamp_ntz, inference_time_ms double,"
        f" fraud_probability double, predicted_class int, input_data struct<{REQUEST_SCHEMA}>"
    ),
}
LATER = START + timedelta(seconds=1)


@pytest.fixture
def run(spark, tmp_path):
    """Return a function that writes the given tables to Parquet and runs a job on all tables written so far."""

    def run_job(job, **tables):
        for name, rows in tables.items():
            make_table(spark, rows, TABLE_SCHEMAS[name]).coalesce(1).write.parquet(
                str(tmp_path / f"{name}.parquet")
            )
        return job(spark, str(tmp_path))

    return run_job


@pytest.fixture
def check(spark, run, caplog):
    """Return a function that checks ``(job, condition, columns, expected)`` cases, each matching exactly one row.

    The function returns the jobs' output directories, keyed by job name.
    """

    def check_case(job, condition: str, columns: str, expected: tuple) -> None:
        (row,) = run(job).where(condition).selectExpr(*columns.split()).collect()
        assert tuple(row) == pytest.approx(expected), job.__name__

    def check_cases(cases, **tables) -> dict:
        run(lambda *_: None, **tables)
        with caplog.at_level(logging.INFO, "riskloom.sources.workspace"):
            run_concurrently(spark, [partial(check_case, *case) for case in cases])
        return dict(
            record.args
            for record in caplog.records
            if record.name == "riskloom.sources.workspace"
        )

    return check_cases


def test_batch_jobs_on_five_payments(check):
    amounts = (1.0, 3.0, 7.0, 1023.0, None)
    categories = ("home", "home", "travel", " Kids & Pets", None)
    common_fields = {"dob": "2004-01-01", "merch_lat": 41.5}
    payments = [
        payment(
            n,
            amt=amounts[n],
            category=categories[n],
            city_pop=1000 if n == 3 else 10,
            unix_time=n,
            **common_fields,
        )
        for n in range(5)
    ]
    km_per_degree = 6371 * math.pi / 180
    ln2 = math.log(2)
    city_pop_std = 990 / math.sqrt(5)
    time_cols = "transaction_hour day_of_week customer_age night_transaction"
    cases = [
        (
            cleaning.drop_incomplete_rows,
            "row_id >= 3 AND policy = 'any_column'",
            "row_id",
            (3,),
        ),
        (
            cleaning.fill_missing_with_constants,
            "row_id = 4",
            "amt category",
            (0, "misc_pos"),
        ),
        (
            cleaning.standardize_transactions,
            "row_id = 3",
            "merchant_category amount",
            ("kids___pets", 1023),
        ),
        (
            cleaning.clean_transactions,
            "row_id = 4",
            "amount merchant_category velocity_last_24h",
            (3, "home", 4),
        ),
        (
            features.engineer_features,
            "row_id = 2",
            f"{time_cols} amount_log",
            (2, 6, 20, 1, 3 * ln2),
        ),
        (
            features.card_velocity_by_position,
            "row_id = 3",
            "velocity_by_position",
            (3,),
        ),
        (
            features.merchant_distance,
            "row_id = 0",
            "*",
            (0, km_per_degree, 3958.8 * math.pi / 180, 1, 0),
        ),
        (
            features.assemble_feature_vectors,
            "row_id >= 3",
            "features[0] features[1] features[4]",
            (1023, 1000, 41.5),
        ),
        (features.bin_age_by_config, "row_id = 0", "*", (0, 20, "Youth", 0)),
        (
            features.bin_feature_cohorts,
            "row_id = 0",
            "*",
            (0, "Youth", 0, "Night", 3, "Far", 2),
        ),
        (
            features.fit_category_encoders,
            "label = 'travel'",
            "label_index label_count",
            (2, 1),
        ),
        (
            features.one_hot_encode_categories,
            "row_id = 4",
            "category_index category_vector[3]",
            (3, 1),
        ),
        (
            features.fit_scaler_from_raw,
            "column_name = 'amount_log'",
            "mean std",
            (4 * ln2, math.sqrt(50 / 3) * ln2),
        ),
        (
            features.minmax_scale_columns,
            "row_id = 2",
            "amount_log city_population_log",
            (2 / 9, 0),
        ),
        (
            features.standard_scale_population,
            "row_id = 3",
            "velocity_last_24h city_population",
            (math.sqrt(0.5), 2),
        ),
        (
            outliers.flag_and_cap_iqr_outliers,
            "amount_outlier",
            "amount_capped city_population_capped",
            (16, 10),
        ),
        (outliers.remove_outlier_rows, "row_id >= 3", "row_id outlier_count", (4, 0)),
        (
            outliers.flag_sigma_outliers,
            "row_id = 3",
            "city_population_zscore",
            (792 / city_pop_std,),
        ),
        (
            outliers.sigma_cap_report,
            "measure = 'city_population'",
            "mean upper_bound",
            (208, 208 + 3 * city_pop_std),
        ),
        (
            outliers.log_and_cap_features,
            "row_id = 4",
            "amount_log distance_to_merchant",
            (2 * ln2, km_per_degree),
        ),
        (
            outliers.feature_box_plots,
            "column_name = 'amount'",
            "*",
            ("amount", 1, 3, 3, 7, 7, 0, 1),
        ),
        (
            profiling.profile_numeric_columns,
            "column_name = 'amt'",
            "missing_percent mean q1 q3",
            (20, 258.5, 1, 7),
        ),
        (
            profiling.count_missing_values,
            "missing_count > 0 AND column_name != 'amt'",
            "*",
            ("category", 1, 0, 0, 1),
        ),
        (
            profiling.top_column_values,
            "column_value = 'travel'",
            "value_rank distinct_count",
            (4, 4),
        ),
        (
            profiling.validate_training_input,
            "failed_rows > 1",
            "*",
            ("category", 5, 2, False),
        ),
        (
            preparation.preparation_stage_metrics,
            "stage = 'engineered'",
            "*",
            ("engineered", 5, 13, 2, 0),
        ),
        (
            storage.export_and_reload_transactions,
            "category = 'Kids & Pets'",
            "file_format copies",
            ("csv", 1),
        ),
        (
            storage.rejoin_features_and_labels,
            "row_id = 3",
            "amt city_pop is_fraud",
            (1023, 1000, 0),
        ),
    ]
    output_dirs = check(cases, card_transactions=payments)
    assert set(
        (output_dirs["drop_incomplete_rows"] / "rows_dropped.json").read_json().values()
    ) == {1}
    assert (output_dirs["remove_outlier_rows"] / "outliers.json").read_json() == {
        "rows_kept": 4,
        "rows_removed": 1,
    }
    assert (output_dirs["log_and_cap_features"] / "capping.json").read_json()["limits"][
        "customer_age"
    ] == [20, 20]
    assert (
        output_dirs["rejoin_features_and_labels"] / "feature_rows.json"
    ).read_json() == {"unlabelled": 0}
    assert output_dirs["bin_feature_cohorts"].children() == [
        "binned.parquet",
        "rows_per_cohort.json",
    ]
    assert (
        output_dirs["minmax_scale_columns"].children()
        == output_dirs["fit_scaler_from_raw"].children()
        == ["scaler.json"]
    )


def test_storage_jobs_on_six_artifact_runs(check):
    objects = [
        (f"artifacts/model_artifacts/2024010{day}000000/scores.csv", day, START)
        for day in range(1, 7)
    ]
    objects += [
        (f"artifacts/model_artifacts/2024010{day}000000/model.json", day % 6, START)
        for day in range(1, 7)
    ]
    cases = [
        (
            storage.latest_run_artifacts,
            "artifact_name = 'scores.csv'",
            "run_id total_bytes",
            ("20240106000000", 6),
        ),
        (
            storage.artifact_version_inventory,
            "version_no = 2",
            "run_id",
            ("20240105000000",),
        ),
        (
            storage.expire_old_runs,
            "true",
            "run_id object_count freed_bytes",
            ("20240101000000", 2, 2),
        ),
        (
            storage.validate_run_outputs,
            "true",
            "run_id problem",
            ("20240106000000", "empty"),
        ),
    ]
    output_dirs = check(cases, artifact_objects=objects)
    assert len((output_dirs["expire_old_runs"] / "objects.parquet").glob("fate=*")) == 2


def test_streaming_and_scoring_jobs_with_decision_stump(check):
    tree = [
        {"feature": "velocity_last_24h", "threshold": 1, "left": 1, "right": 2},
        {"leaf": -2.0},
        {"leaf": 0.0},
    ]
    artifacts = {
        "model.json": {"base_margin": 0.0, "trees": [tree]},
        "features.json": ["velocity_last_24h"],
        "scaler.json": {"columns_to_scale": []},
        **{
            f"{column}_encoder.json": {"categories": []}
            for column in ("merchant_category", "gender")
        },
    }
    # The second event arrives late, and the third message is a duplicate of the first.
    payloads = [
        make_event(0, unix_time=100),
        make_event(1, unix_time=50),
        make_event(0, unix_time=100),
        make_event(2, unix_time=1901),
        "ping",
    ]
    predictions = [
        make_message(0, make_prediction("evt_1"), seconds=601),
        make_message(1, make_prediction("evt_2", 0, 0.1), seconds=604),
    ]
    cases = [
        (
            streams.parse_transaction_messages,
            "parse_status != 'ok'",
            "msg_offset parse_status",
            (4, "malformed"),
        ),
        (streams.stream_unique_events, "event_id = 'evt_0'", "msg_offset", (0,)),
        (streams.stream_card_velocity, "event_id = 'evt_0'", "velocity_last_24h", (1,)),
        (
            streams.score_stream_with_live_velocity,
            "velocity_last_24h > 0",
            "event_id action",
            ("evt_2", "Auto-Block"),
        ),
        (
            streams.stream_card_sessions,
            "event_count = 2",
            "first_time last_time",
            (50, 100),
        ),
        (
            streams.stream_match_predictions,
            "prediction IS NOT NULL",
            "event_id delay_us",
            ("evt_1", 600_000_000),
        ),
        (
            streams.stream_prediction_totals,
            "true",
            "scored_count fraud_count mean_probability",
            (2, 1, 0.5),
        ),
        (
            streams.stream_hourly_prediction_stats,
            "true",
            "high_risk medium_risk low_risk",
            (1, 0, 1),
        ),
        (
            streams.score_message_backlog,
            "msg_offset = 3",
            "probability",
            (1 / (1 + math.e**2),),
        ),
        (
            streams.resume_continuous_scoring,
            "true",
            "msg_offset event_id action",
            (3, "evt_2", "Auto-Approve"),
        ),
        (
            streams.stream_top_risk_predictions,
            "risk_rank = 2",
            "msg_offset probability status",
            (1, 0.1, "CLEAN"),
        ),
        (
            scoring.backtest_saved_models,
            "is_best",
            "blocked_count review_count tp fp fn tn",
            (1, 0, 0, 1, 0, 1),
        ),
        (
            scoring.score_stored_transactions,
            "action = 'Auto-Block'",
            "row_id confidence",
            (1, 50),
        ),
        (scoring.build_serving_features, "true", "features[0]", (3,)),
        (scoring.score_and_track_requests, "true", "run_id probability", ("only", 0.5)),
    ]
    check(
        cases,
        transaction_messages=[
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
        prediction_messages=predictions,
        consumer_commits=[
            ("continuous_scorer", PAYMENT_TOPIC, partition, 3, START)
            for partition in range(3)
        ],
        card_transactions=[payment(n, unix_time=n) for n in range(2)],
        inference_log=[(1, "run", START, 1.0, 0.0, 0, {"velocity_last_24h": 3.0})],
        saved_artifacts=[
            ("only", name, json.dumps(content)) for name, content in artifacts.items()
        ],
    )


def test_consumer_lag_uses_latest_commit_and_excludes_negative_lag_from_total(run):
    messages = [
        make_message(offset, "") | {"partition_id": partition}
        for partition, offset in ((0, 5), (0, 9), (1, 3))
    ]
    commits = [
        ("g", PAYMENT_TOPIC, *commit)
        for commit in ((0, 8, START), (0, 6, LATER), (1, 7, START))
    ]
    lag_df = run(
        monitoring.consumer_lag,
        transaction_messages=messages,
        prediction_messages=[],
        consumer_commits=commits,
    )
    assert sorted(row[2:] for row in lag_df.collect()) == [
        (0, 6, 10, 4, 4),
        (1, 7, 4, -3, 4),
    ]
    assert collect_as_dict(
        run(monitoring.topic_partition_stats), "partition_id", "message_count"
    ) == {0: 2, 1: 1}


def test_reconciliation_joins_latest_prediction_to_first_label(run):
    labels = [
        ("hit", 1),
        ("hit", 0),
        ("miss", 1),
        ("alarm", 0),
        ("silent", 0),
        ("blank", None),
    ]
    predicted_labels = [
        ("hit", 0),
        ("hit", 1),
        ("miss", 0),
        ("alarm", 1),
        ("blank", 0),
        ("stray", 1),
    ]
    payments = [
        make_message(n, {"event_id": event_id, "true_fraud_label": label})
        for n, (event_id, label) in enumerate(labels)
    ]
    predictions = [
        make_message(n, make_prediction(event_id, label, n / 10))
        for n, (event_id, label) in enumerate(predicted_labels)
    ]
    outcomes_df = run(
        monitoring.reconcile_predictions,
        transaction_messages=payments,
        prediction_messages=predictions,
    )
    assert collect_as_dict(outcomes_df, "event_id", "outcome") == {
        "hit": "true_positive",
        "miss": "false_negative",
        "alarm": "false_positive",
        "silent": "unscored",
        "blank": "unlabelled",
        "stray": "orphan",
    }
    assert tuple(run(monitoring.prediction_analytics).first()) == pytest.approx(
        (6, 0, 3, 3, 50, 50, 0.25, 0.5)
    )
    assert collect_as_dict(
        run(monitoring.top_risk_predictions), "risk_rank", "msg_offset"
    ) == {1: 5, 2: 4, 3: 3, 4: 2, 5: 1}


def test_imputes_gender_from_latest_lookup_and_group_mode(run):
    cardholders = [
        ("Ana", None),
        ("Ana", "M"),
        ("Ana", "M"),
        ("Ana", "F"),
        ("Bo", ""),
        ("ANA", None),
    ]
    payments = [
        payment(n, first=first_name, gender=gender)
        for n, (first_name, gender) in enumerate(cardholders)
    ]
    lookups = [
        ("Ana", "M", START),
        ("Ana", "F", LATER),
        ("Bo", "M", START),
        ("Bo", "F", START),
        ("Bo", "", LATER),
    ]
    lookup_rows = [
        (first_name, "Example", gender, looked_up_at)
        for first_name, gender, looked_up_at in lookups
    ]
    lookup_imputed_df = run(
        cleaning.impute_gender_from_lookup,
        card_transactions=payments,
        name_genders=lookup_rows,
    )
    assert collect_as_dict(lookup_imputed_df, "row_id", "gender") == {
        0: "F",
        1: "M",
        2: "M",
        3: "F",
        4: "F",
        5: None,
    }
    mode_imputed_df = run(cleaning.impute_gender_by_group_mode)
    assert collect_as_dict(mode_imputed_df, "row_id", "gender") == {
        0: "M",
        1: "M",
        2: "M",
        3: "F",
        4: None,
        5: None,
    }


def test_deduplication_mean_imputation_and_class_weights(run):
    original = payment(1, trans_num="a", amt=2.0)
    payments = [
        original,
        original,
        payment(2, trans_num="a", amt=8.0),
        payment(3, amt=None, is_fraud=1),
    ]
    latest_df = run(cleaning.keep_latest_per_transaction, card_transactions=payments)
    assert collect_as_dict(latest_df, "row_id", "versions") == {2: 2, 3: 1}
    assert run(cleaning.drop_duplicate_rows).count() == 3
    assert run(cleaning.fill_missing_with_mean).where("row_id = 3").first().amt == 4
    assert collect_as_dict(run(sampling.class_weights), "row_id", "weight") == {
        1: 1,
        2: 1,
        3: 2,
    }


def test_risk_tier_upper_bounds_are_inclusive(run):
    rows = [
        (n, "run", START, 1.0 + n, probability, n // 2, None)
        for n, probability in enumerate((0.5, 0.7, 0.9))
    ]
    batch_stats = run(monitoring.inference_batch_stats, inference_log=rows).first()
    assert batch_stats[1:] == pytest.approx(
        (1, 3, 2, 1, 3, 0.7, (0.08 / 3) ** 0.5, 1, 2, 1, 1, 1)
    )
    assert run(monitoring.inference_run_summary).first()[1:] == pytest.approx(
        (3, 1, 2, 1 / 3, 0.7, 1, 1, 1)
    )
    stream_stats = run(streams.stream_inference_batch_stats).first()
    assert stream_stats[1:] == pytest.approx((1, 0, 2, *batch_stats[2:]))
