"""Tests for the preparation job: features, saved artifacts, and when runs are reused or rebuilt."""

import math
import re
from dataclasses import replace
from pathlib import Path

import pytest

from riskloom.operators.inventory import missing_outputs
from riskloom.operators.profiling import check_training_input
from riskloom.operators.shaping import drop_columns, standardize
from riskloom.plans.cleaning import write_cleaned
from riskloom.plans.preparation import (
    PreparationSettings,
    find_latest_prepared_run,
    prepare,
    prepare_source,
    refresh,
    find_reusable_run,
)
from riskloom.queries import preparation, preparation_sql, profiling
from riskloom.schemas import (
    FEATURE_COLUMNS,
    FEATURE_NAMES,
    LOG_COLUMNS,
    TRANSACTION_SCHEMA,
)
from riskloom.sources.files import Location
from riskloom.sources.run_store import DATA_ARTIFACTS_DIR, RunStore, list_objects
from riskloom.sources.tables import load_payments, read_table, write_table
from riskloom.sources.workspace import get_checkpoint_dir
from tests import awkward_tables
from tests.support import (
    assert_same_rows,
    get_final_plan,
    to_pandas,
    make_table,
    records,
    run_sql,
)


@pytest.fixture
def payments(spark, awkward_dir):
    return load_payments(spark, awkward_dir)


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])
def test_features_match_reference_sql_and_twenty_percent_of_each_class_is_held_out(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    features_df = preparation.prepare_model_data(spark, input_dir)

    assert_same_rows(
        records(features_df.drop("split")),
        run_sql(preparation_sql.MODEL_FEATURES, input_dir),
    )
    for _, group in to_pandas(features_df).groupby("is_fraud"):
        assert abs((group.split == "test").sum() - 0.2 * len(group)) <= 2 * math.sqrt(
            len(group)
        )


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_configured_features_match_reference_sql(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    features_df = preparation.prepare_from_settings(spark, input_dir)
    assert_same_rows(
        records(features_df.drop("split")),
        run_sql(preparation_sql.CONFIGURED_FEATURES, input_dir),
    )


def test_prepared_run_has_all_outputs_and_matches_experiment_rows(
    spark, data_dir, prepared, folder
):
    store = Location(spark, prepared.folder.path.partition("/artifacts/")[0])
    assert missing_outputs(list_objects(store)).collect() == []
    assert_same_rows(
        records(preparation.build_experiment_rows(data_dir, folder)),
        records(prepared.complete_rows()),
    )


def test_split_filter_prunes_partitions(prepared):
    assert re.search(
        r"PartitionFilters: \[[^]]*split#\d+ = test",
        get_final_plan(prepared.rows().where("split = 'test'")),
    )


def test_completed_run_leaves_no_files_in_checkpoint_dir(spark, payments, folder):
    scratch_dir = get_checkpoint_dir(spark) / "riskloom"
    entries_before = scratch_dir.children()
    run = prepare(payments, folder, PreparationSettings(formats=()))
    assert scratch_dir.children() == entries_before
    assert run.rows().count() == payments.distinct().count()


def test_new_files_trigger_rebuild_and_older_runs_expire_once(payments, folder):
    source = folder / "input.parquet"
    store = folder / "store"
    write_table(payments.where("row_id < 20"), source)
    first = refresh(source, store, keep=1)
    first_rerun = refresh(source, store, keep=1)
    write_table(payments.where("row_id >= 20"), source, "append")
    second = refresh(source, store, keep=1)
    second_rerun = refresh(source, store, keep=1)

    assert [result.reused for result in (first, first_rerun, second, second_rerun)] == [
        False,
        True,
        False,
        True,
    ]
    assert (
        first.run.rows().count()
        < second.run.rows().count()
        == payments.distinct().count()
    )
    assert (second.kept, second.newly_expired, second_rerun.newly_expired) == (
        [second.run.run_id],
        [first.run.run_id],
        [],
    )
    assert RunStore(store, DATA_ARTIFACTS_DIR).expired() == [first.run.run_id]


def test_fit_on_train_standardizes_train_rows(spark, data_dir):
    model_data = to_pandas(preparation.prepare_model_data_fit_on_train(spark, data_dir))
    log_features = model_data[model_data.split == "train"][list(LOG_COLUMNS)]
    assert list(log_features.mean()) == pytest.approx([0, 0, 0], abs=1e-9)
    assert list(log_features.std()) == pytest.approx([1, 1, 1])


def test_fit_on_train_does_not_leak_test_amounts_into_train_rows(
    spark, payments, folder
):
    settings = PreparationSettings(fit_on="train", formats=())
    baseline_rows = records(prepare(payments, folder / "before", settings).rows())
    holdout_ids = {row["row_id"] for row in baseline_rows if row["split"] == "test"}
    modified_rows = [
        row | {"amt": 9e9} if row["row_id"] in holdout_ids else row
        for row in awkward_tables.payments()
    ]

    result_df = prepare(
        make_table(spark, modified_rows, TRANSACTION_SCHEMA), folder / "after", settings
    ).rows()
    assert holdout_ids and find_reusable_run(folder / "after", settings) is None
    assert_same_rows(
        records(result_df.where("split = 'train'")),
        [row for row in baseline_rows if row["split"] == "train"],
    )


def test_run_exports_splits_and_is_reused_unless_corrupted_or_rebuild_is_forced(
    payments, folder
):
    settings = PreparationSettings(source="the awkward payments")
    first_run = prepare(payments, folder, settings)
    for split, prefix, extension in (
        ("train", "X", "csv"),
        ("test", "X", "parquet"),
        ("test", "Y", "csv"),
    ):
        columns = FEATURE_COLUMNS if prefix == "X" else ["is_fraud"]
        expected_df = (
            first_run.rows().where(f"split = '{split}'").select("row_id", *columns)
        )
        exported_df = read_table(
            first_run.folder / f"{prefix}_{split}.{extension}", expected_df.schema
        )
        assert_same_rows(records(exported_df), records(expected_df))
    assert first_run.recipe().names == list(FEATURE_NAMES)
    assert prepare(payments, folder, settings).run_id == first_run.run_id

    Path((first_run.folder / "scaler.json").path).write_text("")
    assert find_latest_prepared_run(folder) is None
    rebuilt_run = prepare(payments, folder, settings)
    no_export_run = prepare(payments, folder, replace(settings, formats=()))
    forced_run = prepare(payments, folder, replace(settings, formats=()), force=True)
    assert (
        first_run.run_id
        < rebuilt_run.run_id
        < no_export_run.run_id
        < forced_run.run_id
        == find_latest_prepared_run(folder).run_id
    )


def test_serving_features_match_training_features(spark, folder):
    clean_rows = [
        awkward_tables.payment(
            n, unix_time=9000 * n, category=("home", "travel")[n % 2]
        )
        for n in range(30)
    ]
    payments_df = make_table(spark, clean_rows, TRANSACTION_SCHEMA)
    run = prepare(payments_df, folder, PreparationSettings(formats=()))

    recipe = run.recipe()
    serving_df = recipe.apply(
        payments_df.join(run.rows().select("row_id", "velocity_last_24h"), "row_id")
    )
    training_df = run.rows().selectExpr(
        "row_id", *(f"double({name}) AS {name}" for name in FEATURE_COLUMNS)
    )
    assert_same_rows(
        records(
            serving_df.select("row_id", *recipe.columns).toDF(*training_df.columns)
        ),
        records(training_df),
    )


def test_invalid_input_and_settings_are_rejected(payments, folder):
    with pytest.raises(FileNotFoundError):
        prepare_source(folder / "nothing.parquet", folder)
    with pytest.raises(ValueError, match="is_fraud"):
        prepare(payments.drop("is_fraud"), folder)
    with pytest.raises(ValueError, match="dob"):
        check_training_input(payments.drop("dob"))
    for invalid_kwargs in (
        {"test_share": 1.0},
        {"fit_on": "test"},
        {"formats": ("xlsx",)},
    ):
        with pytest.raises(ValueError):
            PreparationSettings(**invalid_kwargs)


def test_missing_training_input_fails_every_rule_with_warning(spark, tmp_path, caplog):
    assert [
        rule.passed
        for rule in profiling.validate_training_input(spark, str(tmp_path)).collect()
    ] == [False] * 8
    assert "input not found" in caplog.text


def test_cleaning_reports_dropped_duplicates_and_is_idempotent(payments, folder):
    cleaned_df = write_cleaned(payments, folder / "once")
    raw_count = len(awkward_tables.payments())
    distinct_count = len({row["row_id"] for row in awkward_tables.payments()})

    metrics = (folder / "once" / "cleaning.json").read_json()
    assert metrics == {
        "rows": distinct_count,
        "repeats_dropped": raw_count - distinct_count,
        "values_still_missing": 0,
    }
    assert_same_rows(
        records(write_cleaned(cleaned_df.union(cleaned_df), folder / "twice")),
        records(cleaned_df),
    )


def test_standardize_skips_missing_columns_with_warning(payments, caplog):
    assert standardize(payments.select("row_id", "amt", "street")).columns == [
        "row_id",
        "amount",
    ]
    assert (
        "rename of absent columns" in caplog.text
        and "cast of absent columns" in caplog.text
    )


def test_columns_are_dropped_by_name_and_by_suffix(payments):
    flagged_df = payments.selectExpr("row_id", "zip", "true AS amt_outlier")
    assert drop_columns(flagged_df, ["zip", "unheard_of"], ("_outlier",)).columns == [
        "row_id"
    ]
