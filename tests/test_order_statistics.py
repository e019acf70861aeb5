"""Tests for ranks, running totals, quantiles and sketches, using plain Python as the reference."""

import math
import random
from bisect import bisect_left, bisect_right
from itertools import accumulate

import pytest

from riskloom.operators.features import NUMERIC_BASE_FEATURES
from riskloom.operators.monitoring import with_batch_numbers
from riskloom.operators.ordering import number_within, running_totals
from riskloom.operators.quantiles import exact_quantiles
from riskloom.queries import cleaning, outliers, outliers_sql, profiling
from riskloom.schemas import RAW_MEASURES
from riskloom.session import session_settings
from riskloom.sources.tables import load
from tests.support import collect_as_dict, make_table, records, run_sql

TABLES = pytest.mark.parametrize("tables", ["data_dir", "awkward_dir", "empty_dir"])


def is_present(value) -> bool:
    return value is not None and value == value


def get_sorted_present_values(rows: list[dict], column: str) -> list:
    return sorted(row[column] for row in rows if is_present(row[column]))


def assert_near_in_rank(
    value: float, sorted_values: list[float], probability: float
) -> None:
    lower_rank = bisect_left(sorted_values, value - 1e-9)
    upper_rank = bisect_right(sorted_values, value + 1e-9)
    assert lower_rank < upper_rank
    assert upper_rank >= math.floor((probability - 0.01) * len(sorted_values))
    assert lower_rank <= math.ceil((probability + 0.01) * len(sorted_values))


def test_row_numbers_and_running_totals_continue_across_partitions_of_large_group(
    spark,
):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, str(key % 50)]), key, rng.randrange(9))
        for key in range(2000)
    ]
    df = make_table(spark, rows, "name string, key int, amount int")
    amounts_by_group = {}
    for name, key, amount in rows:
        amounts_by_group.setdefault(name, {})[key] = amount

    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        row_numbers = collect_as_dict(
            number_within(df, ["name"], ["key"], "number"), "key", "number"
        )
        totals = collect_as_dict(
            running_totals(df, ["name"], ["key"], {"so_far": "amount"}), "key", "so_far"
        )
    assert row_numbers == {
        key: number
        for group in amounts_by_group.values()
        for number, key in enumerate(group)
    }
    assert totals == {
        key: total
        for group in amounts_by_group.values()
        for key, total in zip(group, accumulate(group.values()))
    }


def test_skew_handling_does_not_change_batch_numbers(spark, awkward_dir):
    log_df = load(spark, awkward_dir, "inference_log")
    skew_handled_batches = collect_as_dict(
        with_batch_numbers(log_df, 7, hot_rows=50), "request_id", "batch_no"
    )
    assert skew_handled_batches == collect_as_dict(
        with_batch_numbers(log_df, 7), "request_id", "batch_no"
    )


@pytest.mark.parametrize(
    "effort",
    [
        {},
        {"sketch_error": 0.02, "list_limit": 3},
        {"sketch_error": 0.1},
        {"sketch_error": 0.02, "most_rows": 10**9},
    ],
)
def test_exact_quantiles_are_independent_of_sketch_settings(spark, effort):
    rng = random.Random(2)
    probabilities = [0.0, 0.25, 0.5, 0.75, 1.0]
    rows = [
        {
            "spread": rng.lognormvariate(0, 30) * rng.choice([-1, 1]),
            "tied": rng.choice([0.0, -0.0, 0.0, 7.0, rng.random(), math.nan, None]),
            "rare": 5.0 if i == 77 else None,
            "absent": None,
        }
        for i in range(3001)
    ]
    df = make_table(
        spark, rows, "spread double, tied double, rare double, absent double"
    )

    quantiles_by_column = exact_quantiles(df, df.columns, probabilities, **effort)
    assert quantiles_by_column.pop("absent") == [None] * len(probabilities)
    for name, quantiles in quantiles_by_column.items():
        values = get_sorted_present_values(rows, name)
        assert quantiles == [
            values[max(math.ceil(p * len(values)), 1) - 1] for p in probabilities
        ]


@TABLES
def test_approximate_quartiles_are_within_one_percent_rank_error(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    measures = run_sql(f"WITH {outliers_sql.MEASURE_CTES} FROM measures", input_dir)
    bounds = records(outliers.approximate_iqr_bounds(spark, input_dir))

    assert [row["measure"] for row in bounds] == list(NUMERIC_BASE_FEATURES)
    for measure, value_count, q1, median, q3, lower, upper in (
        row.values() for row in bounds
    ):
        values = get_sorted_present_values(measures, measure)
        assert value_count == len(values)
        if not values:
            assert {q1, median, q3, lower, upper} == {None}
            continue
        for quartile, probability in ((q1, 0.25), (median, 0.5), (q3, 0.75)):
            assert_near_in_rank(quartile, values, probability)
        assert (lower, upper) == (q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1))


@pytest.mark.parametrize("tables", ["data_dir", "awkward_dir"])
def test_missing_values_are_imputed_with_one_approximate_median_per_column(
    spark, request, tables
):
    input_dir = request.getfixturevalue(tables)
    raw_rows = run_sql("FROM card_transactions ORDER BY row_id", input_dir)
    imputed_rows = records(
        cleaning.fill_missing_with_approximate_median(spark, input_dir).orderBy(
            "row_id"
        )
    )

    pairs = list(zip(raw_rows, imputed_rows, strict=True))
    for name in RAW_MEASURES:
        assert all(
            after[name] == before[name]
            for before, after in pairs
            if is_present(before[name])
        )
        fill_values = {
            after[name] for before, after in pairs if not is_present(before[name])
        }
        assert len(fill_values) <= 1
        for fill_value in fill_values:
            assert_near_in_rank(
                fill_value, get_sorted_present_values(raw_rows, name), 0.5
            )
    for before, after in pairs:
        assert after["filled_count"] == sum(
            not is_present(before[name]) for name in RAW_MEASURES
        )


@TABLES
def test_distinct_estimates_are_within_five_percent(spark, request, tables):
    input_dir = request.getfixturevalue(tables)
    payments = run_sql("FROM card_transactions", input_dir)
    estimates = records(profiling.approximate_distinct_counts(spark, input_dir))

    assert len(estimates) == 23
    for row in estimates:
        values = get_sorted_present_values(payments, row["column_name"])
        assert row["present_count"] == len(values)
        assert row["distinct_estimate"] == pytest.approx(len(set(values)), rel=0.05)
