"""Edge-case tests for column expressions."""

import math
from datetime import datetime

import pytest
from pyspark.sql.functions import col, struct

from riskloom.functions.binning import (
    Bin,
    bin_code,
    bin_name,
    bins_from_settings,
    ordinal_code,
)
from riskloom.functions.decisions import Thresholds, decision_columns
from riskloom.functions.geo import EARTH_RADIUS_KM, haversine
from riskloom.functions.numbers import floor_div
from riskloom.functions.times import format_iso_timestamp, to_utc_ntz, from_utc_ntz
from riskloom.functions.trees import ensemble_probability
from tests.support import make_table


def evaluate(spark, values, data_type, expression) -> list:
    return [
        row[0]
        for row in make_table(spark, zip(values), f"x {data_type}")
        .select(expression)
        .collect()
    ]


def test_configured_bins_include_lower_bound_and_can_be_unbounded(spark):
    bins = bins_from_settings({"low": [0, 10], "high": [20]}, {"low": 5, "high": 6})
    name_and_code = struct(bin_name(col("x"), bins), bin_code(col("x"), bins))
    no_bin = (None, None)
    binned = evaluate(
        spark, [-0.1, 0.0, 10.0, 20.0, 1e300, math.nan, None], "double", name_and_code
    )
    assert binned == [
        no_bin,
        ("low", 5),
        no_bin,
        ("high", 6),
        ("high", 6),
        no_bin,
        no_bin,
    ]


@pytest.mark.parametrize(
    "make",
    [
        lambda: Bin("empty", 0, 5, 5),
        lambda: bins_from_settings({"a": [1, 2, 3]}, {"a": 0}),
        lambda: bins_from_settings({"a": [1, 2]}, {}),
    ],
)
def test_invalid_bins_are_rejected(make):
    with pytest.raises(ValueError):
        make()


def test_unmapped_labels_have_no_ordinal_code(spark):
    encoded = ordinal_code(col("x"), {"Close": 0, "Far": 2})
    assert evaluate(spark, ["Far", "Close", "far", None], "string", encoded) == [
        2,
        0,
        None,
        None,
    ]


def test_haversine_is_zero_for_same_point_and_half_circumference_for_antipode(spark):
    points = [(lat / 7, lat * 0.27) for lat in range(-630, 631)]
    points_df = make_table(
        spark,
        [(lat, lon, -lat, lon + 180) for lat, lon in points],
        "a double, b double, c double, d double",
    )
    for self_km, forward_km, reverse_km in points_df.select(
        haversine(*"abab"), haversine(*"abcd"), haversine(*"cdab")
    ).collect():
        assert self_km == 0
        assert forward_km == reverse_km == pytest.approx(math.pi * EARTH_RADIUS_KM)


def test_floor_division_is_exact_for_all_longs(spark):
    values = [-(2**63), -86_401, -86_400, -1, 0, 86_399, 2**63 - 1]
    assert evaluate(spark, values, "bigint", floor_div(col("x"), 86_400)) == [
        value // 86_400 for value in values
    ]


def test_utc_timestamps_round_trip_across_session_dst_transitions(spark):
    timestamps = [
        datetime(2024, 3, 10, 2, 30, 0, 7),
        datetime(2024, 11, 3, 1, 30),
        datetime(1969, 12, 31, 23, 59, 59, 5),
    ]
    formatted = format_iso_timestamp(to_utc_ntz(from_utc_ntz(col("x"))))
    assert evaluate(spark, timestamps, "timestamp_ntz", formatted) == [
        f"{ts:%Y-%m-%dT%H:%M:%S.%f}" for ts in timestamps
    ]


def test_tree_branches_right_at_or_above_threshold_and_left_on_null(spark):
    tree = [
        {"feature": "amount", "threshold": 2, "left": 1, "right": 2},
        {"leaf": -1},
        {"leaf": 1},
    ]
    probability = ensemble_probability(1.0, [tree], {"amount": "x"})
    right_probability = 1 / (1 + math.exp(-2))
    assert evaluate(spark, [1.9, 2.0, None], "double", probability) == pytest.approx(
        [0.5, right_probability, 0.5]
    )
    assert evaluate(spark, [1.0], "double", ensemble_probability(0.0, [], {})) == [0.5]


@pytest.mark.parametrize(
    ("thresholds", "actions"),
    [
        (Thresholds(0.5, 0.2), ["Auto-Approve", "Manual Review", "Auto-Block", None]),
        (Thresholds(0.2, 0.5), ["Auto-Approve", "Auto-Block", "Auto-Block", None]),
    ],
)
def test_thresholds_are_inclusive_and_blocking_takes_precedence(
    spark, thresholds, actions
):
    action = decision_columns(col("x"), thresholds)["action"]
    assert evaluate(spark, [0.19, 0.2, 0.5, None], "double", action) == actions
