"""Per-card counts match a brute-force pairwise count on both the regular and hot-key code paths."""

import random
import re
from collections import Counter

import pytest

from riskloom.operators.hot_keys import HOT_KEY_ROWS, split_hot_keys
from riskloom.operators.live_velocity import with_velocity_on_arrival
from riskloom.operators.velocity import VELOCITY, with_card_history, with_velocity
from riskloom.sources.tables import save_parquet
from tests.support import (
    assert_same_rows,
    collect_as_dict,
    get_final_plan,
    make_table,
    records,
)

VELOCITY_INPUT_SCHEMA = "row_id bigint, cc_num bigint, unix_time bigint"
SECONDS_PER_DAY = 86_400


def make_edge_case_payments(count: int = 500) -> list[tuple]:
    """Generate payments for a few cards with timestamps that tie, span midnight and the epoch, or differ by exactly a day."""
    rng = random.Random(3)
    seconds = [
        0,
        1,
        9,
        10,
        999,
        1000,
        43_210,
        43_211,
        SECONDS_PER_DAY - 1,
        *rng.sample(range(SECONDS_PER_DAY), 12),
    ]
    timestamps = [
        None,
        *(
            day * SECONDS_PER_DAY + second
            for day in (-1, 0, 1, 2, 5)
            for second in seconds
        ),
    ]
    row_ids = rng.sample(range(-(2**19), 2**20), count)
    return [
        (row_id, rng.choice([7, 7, 7, 0, 0, None, None, 8]), rng.choice(timestamps))
        for row_id in row_ids
    ]


def compute_expected_velocity(rows: list[tuple]) -> list[dict]:
    row_counts, expected = Counter(rows), []
    for row_id, card, time in row_counts:
        card_events = [
            (t, i)
            for i, c, t in row_counts
            if c == card and None not in (card, time, t)
        ]
        prior_event_ages = [time - t for t, i in card_events if (t, i) < (time, row_id)]
        expected.append(
            {
                "row_id": row_id,
                "cc_num": card,
                "unix_time": time,
                "copies": row_counts[row_id, card, time],
                VELOCITY: sum(1 <= age <= SECONDS_PER_DAY for age in prior_event_ages),
                "velocity_by_position": sum(
                    age <= SECONDS_PER_DAY for age in prior_event_ages
                ),
                "prior_count": len(prior_event_ages),
            }
        )
    return expected


@pytest.mark.parametrize(
    "hot_rows",
    [HOT_KEY_ROWS, 100, 1],
    ids=["no card hot", "some cards hot", "all cards hot"],
)
def test_counts_match_brute_force(spark, hot_rows):
    rows = make_edge_case_payments()
    rows += rows[:40] + rows[:1] * 25 + [(2**40, 7, -(2**63)), (2**41, 7, 2**63 - 1)]
    payments_df = make_table(spark, rows, VELOCITY_INPUT_SCHEMA)
    expected = compute_expected_velocity(rows)

    assert_same_rows(records(with_card_history(payments_df, hot_rows)), expected)
    velocities = collect_as_dict(
        with_velocity(payments_df, hot_rows=hot_rows), "row_id", VELOCITY
    )
    assert velocities == {row["row_id"]: row[VELOCITY] for row in expected}


def test_split_hot_keys_isolates_all_rows_of_each_hot_key(spark):
    df = make_table(
        spark,
        [(key,) for key in [1] * 30 + [None] * 20 + [2] * 10 + [3]],
        "card bigint",
    )
    regular_df, hot_df = split_hot_keys(df, "card", hot_rows=10)
    assert Counter(row.card for row in hot_df.collect()) == {1: 30, None: 20}
    assert Counter(row.card for row in regular_df.collect()) == {2: 10, 3: 1}
    assert split_hot_keys(df, "card", hot_rows=30).hot is None


def test_regular_keys_are_shuffled_and_sorted_once(spark):
    plan = get_final_plan(
        with_card_history(
            make_table(spark, make_edge_case_payments(), VELOCITY_INPUT_SCHEMA)
        )
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)


@pytest.mark.parametrize("count", [with_velocity, with_card_history])
def test_hot_keys_add_only_one_payments_scan(spark, folder, count):
    payments_df = save_parquet(
        make_table(spark, make_edge_case_payments(), VELOCITY_INPUT_SCHEMA),
        folder / "payments.parquet",
    )
    scans = re.findall(
        r"FileScan parquet \[(.*?)\]",
        get_final_plan(count(payments_df, hot_rows=100).drop("copies")),
    )
    payment_scans = [columns for columns in scans if "unix_time" in columns]
    assert (
        len(payment_scans) == 2 and len(scans) == 3
    ), "the third scan is that of the stored hot cards"


@pytest.mark.parametrize(
    "hot_rows",
    [HOT_KEY_ROWS, 90, 7],
    ids=["no card hot", "some cards hot", "tiny chunks"],
)
def test_velocity_on_arrival_ignores_later_arrivals(spark, hot_rows):
    events = [
        (arrival_index, *payment[1:])
        for arrival_index, payment in enumerate(make_edge_case_payments())
        if None not in payment
    ]
    schema = "turn bigint, cc_num bigint, unix_time bigint"
    history_df = make_table(spark, events[:100], schema)
    new_df = make_table(spark, events[100:], schema)

    velocity_df = with_velocity_on_arrival(
        new_df.selectExpr("-turn AS id", "*"), history_df, "id", ["turn"], hot_rows
    )
    assert collect_as_dict(velocity_df, "turn", VELOCITY) == {
        arrival_index: sum(
            i < arrival_index and c == card and 1 <= time - t <= SECONDS_PER_DAY
            for i, c, t in events
        )
        for arrival_index, card, time in events[100:]
    }
