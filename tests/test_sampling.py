"""Tests for samples, splits and folds: size, bias, and independence from row order and partitioning."""

import math
from collections import Counter

import pandas as pd
import pytest
from pyspark.sql.functions import col, desc

from riskloom.operators import splits
from riskloom.queries import sampling
from tests.support import collect_as_dict, to_pandas, make_table, run_sql


@pytest.fixture(scope="module")
def payments(data_dir) -> pd.DataFrame:
    rows = run_sql(
        "SELECT DISTINCT row_id, cc_num::VARCHAR AS card, is_fraud FROM card_transactions",
        data_dir,
    )
    return pd.DataFrame(rows).set_index("row_id").sort_index()


@pytest.fixture(scope="module")
def labelled(payments) -> pd.DataFrame:
    return payments[payments.is_fraud.notna()]


def assert_representative_sample(
    sampled_ids: pd.Series, payments: pd.DataFrame, fraction: float
) -> None:
    """Assert the sampling rate is about ``fraction`` overall and for frauds, the most used card and the older half."""
    assert sampled_ids.is_unique and sampled_ids.isin(payments.index).all()
    frauds = payments[payments.is_fraud == 1]
    top_card_payments = payments[payments.card == payments.card.mode()[0]]
    for group in (
        payments,
        frauds,
        top_card_payments,
        payments.head(len(payments) // 2),
    ):
        assert abs(
            group.index.isin(sampled_ids).sum() - fraction * len(group)
        ) <= 1.5 * math.sqrt(len(group))


def make_labels(spark, legitimate_count: int, fraud_count: int):
    return make_table(
        spark,
        enumerate([0] * legitimate_count + [1] * fraud_count),
        "row_id bigint, is_fraud int",
    )


def test_samples_have_expected_size_and_are_unbiased(spark, data_dir, payments):
    sampled_ids = to_pandas(sampling.sample_fixed_size(spark, data_dir)).row_id
    assert sampled_ids.nunique() == len(sampled_ids) == 100
    assert 30 <= (sampled_ids < payments.index[len(payments) // 2]).sum() <= 70
    assert_representative_sample(
        to_pandas(sampling.sample_fraction(spark, data_dir)).row_id, payments, 0.1
    )


def test_random_split_holds_out_twenty_percent_of_distinct_payments(
    spark, data_dir, payments
):
    assignments = to_pandas(sampling.random_split(spark, data_dir))
    assert sorted(assignments.row_id) == list(payments.index)
    assert_representative_sample(
        assignments.row_id[assignments.split == "test"], payments, 0.2
    )


def test_stratified_split_has_exact_sizes(spark, data_dir, labelled):
    assignments = to_pandas(sampling.stratified_holdout_split(spark, data_dir))
    assert sorted(assignments.row_id) == list(labelled.index)
    for _, group in assignments.groupby("is_fraud"):
        test_size = (20 * len(group) + 50) // 100
        validation_size = (15 * (len(group) - test_size) + 50) // 100
        assert Counter(group.split) == {
            "test": test_size,
            "validation": validation_size,
            "train": len(group) - test_size - validation_size,
        }
    assert_representative_sample(
        assignments.row_id[assignments.split == "test"], labelled, 0.2
    )


def test_folds_are_balanced_within_each_class(spark, data_dir, labelled):
    assignments = to_pandas(sampling.stratified_folds(spark, data_dir))
    fold_sizes = pd.crosstab(assignments.is_fraud, assignments.fold)
    assert sorted(assignments.row_id) == list(labelled.index)
    assert list(fold_sizes.columns) == [1, 2, 3, 4, 5, 6]
    assert (fold_sizes.max(axis=1) - fold_sizes.min(axis=1) <= 1).all()
    assert_representative_sample(
        assignments.row_id[assignments.fold == 3], labelled, 1 / 6
    )


def test_undersampling_keeps_twenty_legitimate_payments_per_fraud(
    spark, data_dir, labelled
):
    flagged = to_pandas(sampling.undersample_majority(spark, data_dir))
    fraud_count = int(labelled.is_fraud.sum())
    assert sorted(flagged.row_id) == list(labelled.index)
    assert Counter(flagged.is_fraud[flagged.kept]) == {
        1: fraud_count,
        0: 20 * fraud_count,
    }


@pytest.mark.parametrize(
    ("legitimate", "frauds", "kept"), [(9, 0, 0), (9, 1, 10), (0, 2, 2), (0, 0, 0)]
)
def test_undersampling_and_folds_handle_small_or_empty_classes(
    spark, legitimate, frauds, kept
):
    df = make_labels(spark, legitimate, frauds)
    assignments = df.select(
        "is_fraud", splits.undersample_mask(df), splits.stratified_fold(df)
    ).collect()
    assert sum(is_sampled for _, is_sampled, _ in assignments) == kept
    assert sorted(fold for label, _, fold in assignments if label) == list(
        range(1, frauds + 1)
    )


def test_split_sizes_round_half_up(spark):
    df = make_labels(spark, 13, 0)
    assert (
        Counter(row[0] for row in df.select(splits.stratified_split(df)).collect())[
            "validation"
        ]
        == 2
    )


def test_splits_follow_sort_key_order_when_keys_are_clustered(spark):
    df = make_labels(spark, 3000, 0)
    split_col = splits.assign_stratified_splits(
        df,
        col("row_id") - 1500,
        lambda sizes: {0: {"a": 1499, "b": 2, "c": 700}},
        list_limit=4,
    )
    expected = ["a"] * 1499 + ["b"] * 2 + ["c"] * 700 + [None] * 799
    assert collect_as_dict(df.withColumn("part", split_col), "row_id", "part") == dict(
        enumerate(expected)
    )


def test_splits_and_samples_depend_on_seed_but_not_row_order_or_partitioning(spark):
    def split_and_sample(df, seed):
        split_df = df.withColumn("split", splits.stratified_split(df, seed=seed))
        return collect_as_dict(split_df, "row_id", "split"), set(
            splits.sample_rows(df, 20, seed=seed).collect()
        )

    df = make_labels(spark, 300, 40)
    baseline = split_and_sample(df, 42)
    assert (
        split_and_sample(df.repartition(5).sortWithinPartitions(desc("row_id")), 42)
        == baseline
    )
    assert all(
        reseeded != original
        for reseeded, original in zip(split_and_sample(df, 43), baseline)
    )


def test_duplicate_rows_do_not_affect_sample(spark):
    df = make_labels(spark, 60, 0)
    duplicated_df = df.union(
        spark.range(5000).selectExpr("7L AS row_id", "0 AS is_fraud")
    )
    assert (
        splits.sample_rows(duplicated_df, 10).collect()
        == splits.sample_rows(df, 10).collect()
    )


def test_adding_payments_preserves_existing_split_assignments(spark):
    original, extended = (
        collect_as_dict(
            splits.with_random_split(make_labels(spark, size, 0)), "row_id", "split"
        )
        for size in (100, 900)
    )
    assert original.items() <= extended.items()


@pytest.mark.parametrize("share", [0, 1, -0.2, math.nan])
def test_split_fraction_outside_open_unit_interval_is_rejected(spark, share):
    with pytest.raises(ValueError, match="strictly between"):
        splits.with_random_split(make_labels(spark, 1, 1), share)
