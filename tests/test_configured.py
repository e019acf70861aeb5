"""Tests for config-driven feature preparation and serving from its saved artifacts."""

import math

import pytest

from riskloom.plans.configured import (
    DEFAULT_FILL_STRATEGIES,
    ConfiguredRun,
    FeatureSettings,
    FillStrategy,
    prepare_configured,
)
from riskloom.schemas import TRANSACTION_SCHEMA
from riskloom.sources.tables import read_table
from tests.awkward_tables import payment
from tests.support import assert_same_rows, collect_as_dict, make_table, records


@pytest.fixture
def payments(spark):
    amounts = (0.0, math.e**2 - 1, math.e**4 - 1, None)
    categories = ("home", "Home", "home", "")
    rows = [
        payment(n, amt=amounts[n], category=categories[n], unix_time=n, gender=None)
        for n in range(4)
    ]
    return make_table(spark, rows, TRANSACTION_SCHEMA)


@pytest.mark.parametrize(
    ("scaling", "expected"),
    [
        ({"scaling_type": "minmax"}, [0, 0.5, 1, 0.5]),
        ({"with_std": False}, [-2, 0, 2, 0]),
    ],
)
def test_serving_features_match_training_features_with_custom_settings(
    payments, folder, scaling, expected
):
    settings = FeatureSettings(
        fills=DEFAULT_FILL_STRATEGIES
        | {"merchant_category": FillStrategy("constant", "other")},
        **scaling
    )
    run = prepare_configured(
        payments, folder, settings, impute=lambda df: df.fillna({"gender": "X"})
    )
    prepared_df = run.rows()

    assert collect_as_dict(prepared_df, "row_id", "amount_log") == pytest.approx(
        dict(enumerate(expected))
    )
    assert collect_as_dict(prepared_df, "row_id", "category_indicators") == {
        0: [1, 0, 0],
        1: [0, 1, 0],
        2: [1, 0, 0],
        3: [0, 0, 1],
    }
    assert (
        read_table(run.folder / "X_train.parquet").columns[1:]
        == (run.folder / "features.json").read_json()
    )

    requests_df = payments.join(
        prepared_df.select("row_id", "velocity_last_24h"), "row_id"
    ).drop("is_fraud")
    serving_df = ConfiguredRun.newest(folder).serve(requests_df, keep=["row_id"])
    training_df = prepared_df.withColumn(
        "velocity_last_24h", prepared_df.velocity_last_24h.cast("double")
    ).select(*serving_df.columns)
    assert_same_rows(records(serving_df), records(training_df))


@pytest.mark.parametrize(
    "document",
    [
        {"fills": {"amount": {"method": "guess"}}},
        {"fills": {"amount": {"method": "constant"}}},
        {"fills": {"shoe_size": {"method": "mean"}}},
        {"outlier_rule": "hunch"},
        {"scaling_type": "robust"},
        {"colour": "red"},
    ],
)
def test_rejects_invalid_settings(document):
    with pytest.raises(ValueError):
        FeatureSettings.from_document(document)
