"""Tests for nearest-neighbour search and synthetic fraud oversampling, using a brute-force reference."""

import random

import numpy as np
import pandas as pd
import pytest
from riskloom.queries import preparation
from riskloom.schemas import LOG_COLUMNS, NOMINAL_COLUMNS
from tests.support import (
    compute_pairwise_distances,
    assert_same_rows,
    to_pandas,
    records,
    find_exact_neighbours,
)

POINT_SCHEMA = "row_id bigint, x double, y double, kind int, flag int"


@pytest.fixture(scope="module")
def model_rows(prepared) -> pd.DataFrame:
    return to_pandas(prepared.complete_rows())


@pytest.fixture(scope="module")
def fraud_distances(model_rows) -> pd.DataFrame:
    return compute_pairwise_distances(
        model_rows[model_rows.is_fraud == 1], LOG_COLUMNS, NOMINAL_COLUMNS
    )


def make_skewed_points(count: int) -> list[tuple]:
    """Generate points: one third identical, one third on a coarse grid with many ties, and the rest widely spread."""
    rng = random.Random(4)
    point_factories = [
        lambda: (1.0, 1.0, 0, 0),
        lambda: (
            float(rng.randrange(4)),
            float(rng.randrange(4)),
            rng.randrange(-1, 3),
            0,
        ),
        lambda: (
            rng.gauss(0, 1) ** 3,
            rng.random(),
            rng.randrange(3),
            rng.randrange(2),
        ),
    ]
    return [
        (row_id, *point_factories[i % 3]())
        for i, row_id in enumerate(rng.sample(range(-5000, 5000), count))
    ]


def test_nearest_fraud_neighbours_match_brute_force(spark, data_dir, fraud_distances):
    assert_same_rows(
        records(preparation.nearest_fraud_neighbours(spark, data_dir)),
        find_exact_neighbours(fraud_distances),
    )


def test_approximate_neighbours_are_ranked_by_exact_distance_with_high_recall(
    spark, data_dir, fraud_distances
):
    neighbours = to_pandas(preparation.approximate_fraud_neighbours(spark, data_dir))
    neighbours = neighbours.sort_values(["row_id", "distance", "neighbour_row_id"])
    fifth_nearest_distance = fraud_distances.apply(
        lambda row: row.nsmallest(5).max(), axis=1
    )

    assert list(neighbours.neighbour_rank) == [1, 2, 3, 4, 5] * len(fraud_distances)
    assert not neighbours.duplicated(["row_id", "neighbour_row_id"]).any()
    assert np.allclose(
        neighbours.distance,
        [
            fraud_distances.at[pair]
            for pair in zip(neighbours.row_id, neighbours.neighbour_row_id)
        ],
    )
    assert (
        neighbours.distance <= neighbours.row_id.map(fifth_nearest_distance) + 1e-9
    ).mean() >= 0.9


def test_synthetic_frauds_interpolate_between_neighbouring_train_frauds(
    spark, data_dir, model_rows
):
    oversampled = to_pandas(preparation.prepare_oversampled_data(spark, data_dir))
    source = model_rows.set_index("row_id")
    real = oversampled[~oversampled.is_synthetic].set_index("row_no").loc[source.index]
    synthetic = oversampled[oversampled.is_synthetic]
    log_features = source[list(LOG_COLUMNS)]
    nominal_features = source[list(NOMINAL_COLUMNS)]

    assert len(oversampled) == len(source) + len(synthetic)
    assert (
        real[list(LOG_COLUMNS)].equals(log_features)
        and (np.stack(real.nominal) == nominal_features.to_numpy()).all()
    )
    assert real[["base_row_id", "neighbour_row_id", "gap"]].isna().all(axis=None)
    assert all(
        (group.split == "test").sum() == round(len(group) / 5)
        for _, group in real.groupby("is_fraud")
    )

    train = real[real.split == "train"]
    expected_synthetic_count = (train.is_fraud == 0).sum() // 10 - train.is_fraud.sum()
    assert sorted(synthetic.row_no) == list(range(1, expected_synthetic_count + 1))
    assert set(zip(synthetic.split, synthetic.is_fraud)) == {("train", 1)}
    assert synthetic.gap.between(0, 1).all() and 0.45 < synthetic.gap.mean() < 0.55

    distances = compute_pairwise_distances(
        source.loc[train.index[train.is_fraud == 1]].reset_index(),
        LOG_COLUMNS,
        NOMINAL_COLUMNS,
    )
    for row in synthetic.to_dict("records"):
        base_id = int(row["base_row_id"])
        neighbour_id = int(row["neighbour_row_id"])
        nearest_ids = distances.loc[base_id].nsmallest(5).index
        assert neighbour_id in nearest_ids
        interpolated = log_features.loc[base_id] + row["gap"] * (
            log_features.loc[neighbour_id] - log_features.loc[base_id]
        )
        assert np.allclose([row[name] for name in LOG_COLUMNS], interpolated)
        assert list(row["nominal"]) == [
            np.bincount(votes).argmax()
            for votes in nominal_features.loc[nearest_ids].to_numpy().T
        ]
