"""Payment feature engineering, shared by training and serving."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, hour, month, weekday

from riskloom.functions.geo import distance_flags, haversine
from riskloom.functions.numbers import as_double
from riskloom.functions.times import (
    age_in_years,
    night_flag,
    parse_date,
    parse_time,
    weekend_flag,
)
from riskloom.operators.outliers import with_logarithms
from riskloom.operators.velocity import with_card_history
from riskloom.schemas import COORDINATES, LABEL

# The raw columns that features are derived from.
FEATURE_INPUTS = (
    "trans_date_trans_time",
    "unix_time",
    "cc_num",
    "amt",
    "category",
    "gender",
    "city_pop",
    "dob",
    *COORDINATES,
)

# The continuous features used for outlier detection.
NUMERIC_BASE_FEATURES = (
    "amount",
    "city_population",
    "customer_age",
    "distance_to_merchant",
)
_OTHER_BASE_FEATURES = (
    "merchant_category",
    "gender",
    "transaction_hour",
    "day_of_week",
    "transaction_month",
)


def with_base_features(payments: DataFrame) -> DataFrame:
    """Add row-level amount, location, time and cardholder features; null where an input is missing or invalid."""
    paid_at = col("_paid_at")
    parsed = payments.withColumn("_paid_at", parse_time(col("trans_date_trans_time")))
    features = parsed.withColumns(
        {
            "amount": as_double("amt"),
            "merchant_category": col("category"),
            "city_population": col("city_pop"),
            "distance_to_merchant": haversine(*COORDINATES),
            "transaction_hour": hour(paid_at),
            "day_of_week": weekday(paid_at),
            "transaction_month": month(paid_at),
            "customer_age": age_in_years(paid_at, parse_date(col("dob"))),
        }
    )
    return features.drop("_paid_at")


def with_flags(features: DataFrame) -> DataFrame:
    """Add 0/1 weekend, night and distance flags; a flag is 0 when its input feature is missing."""
    return features.withColumns(
        {
            "is_weekend": weekend_flag(col("day_of_week")),
            "night_transaction": night_flag(col("transaction_hour")),
            **distance_flags(col("distance_to_merchant")),
        }
    )


def build_all_features(payments: DataFrame) -> DataFrame:
    """Return the ID, label, base features, flags, ``amount_log`` and card history counts for each distinct payment."""
    base_features = with_base_features(payments).select(
        "row_id",
        LABEL,
        "cc_num",
        "unix_time",
        *NUMERIC_BASE_FEATURES,
        *_OTHER_BASE_FEATURES
    )
    features = with_card_history(base_features).withColumnRenamed(
        "prior_count", "transaction_frequency"
    )
    return with_logarithms(with_flags(features), ["amount"])
