"""DuckDB SQL equivalents of the ``preparation`` queries, excluding the random split."""

from riskloom.operators.features import NUMERIC_BASE_FEATURES
from riskloom.plans.cleaning import CAPPED_COLUMNS
from riskloom.queries.cleaning_sql import GENDERS_FROM_LOOKUP
from riskloom.queries.common_sql import (
    AGE,
    AGE_CODE,
    ANGLE,
    CAPPED_CTES,
    DISTANCE_CODE,
    ENGINEERED_CTES,
    HOUR_CODE,
    PAID_AT,
    expand_template,
    flag,
    logarithm,
    nan_to_null,
)
from riskloom.schemas import (
    CLEAN_COLUMNS,
    FEATURE_COLUMNS,
    LOG_COLUMNS,
    MERCHANT_CATEGORIES,
    SKEWED_COLUMNS,
    TRANSACTION_SCHEMA,
)

_STANDARDIZED = """CASE WHEN max(@) OVER () > min(@) OVER () THEN (@ - avg(@) OVER ()) / stddev_samp(@) OVER ()
    WHEN @ IS NOT NULL THEN 0 END AS @"""
_IS_CATEGORY = flag("merchant_category = '@'")

_ENCODED_CTES = f"""{CAPPED_CTES},
encoded AS (
    SELECT row_id, day_of_week, is_weekend, location_mismatch, velocity_last_24h, foreign_transaction, amount,
        city_population, {expand_template(_STANDARDIZED, LOG_COLUMNS)}, {AGE_CODE} AS customer_age_binned,
        {HOUR_CODE} AS transaction_hour_binned, {DISTANCE_CODE} AS distance_to_merchant_binned,
        {expand_template(f"{_IS_CATEGORY} AS merchant_category_@", MERCHANT_CATEGORIES)},
        {flag("gender = 'F'")} AS gender_f, {flag("gender = 'M'")} AS gender_m, is_fraud
    FROM capped
)"""

MODEL_FEATURES = f"WITH {_ENCODED_CTES} SELECT * FROM encoded"

_STAGES = {
    "raw": ("card_transactions", TRANSACTION_SCHEMA.names),
    "deduplicated": ("counted", TRANSACTION_SCHEMA.names),
    "engineered": ("engineered", CLEAN_COLUMNS),
    "missing_handled": ("cleaned", CLEAN_COLUMNS),
    "encoded": ("encoded", [*FEATURE_COLUMNS, "is_fraud"]),
}

STAGE_METRICS = f"WITH {_ENCODED_CTES} " + " UNION ALL ".join(
    f"""SELECT '{stage}' AS stage, count(*) AS row_count, {len(columns)} AS column_count,
        {expand_template("count(*) - count(@)", columns, " + ")} AS null_cells, count(*) FILTER (is_fraud = 1) AS fraud_rows
    FROM {table}"""
    for stage, (table, columns) in _STAGES.items()
)

_MEAN_FILLED = "coalesce(@, (SELECT avg(@) FROM derived WHERE trains)) AS @"
_MODE_FILLED = """CASE WHEN @::VARCHAR <> '' THEN @ ELSE (
    SELECT @ FROM derived WHERE trains AND @::VARCHAR <> '' GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1) END AS @"""
_IQR_BOUND = "(SELECT 2.5 * quantile_disc(@, {}) - 1.5 * quantile_disc(@, {}) FROM filled WHERE trains)"
_IQR_CAPPED = f"least(greatest(@, {_IQR_BOUND.format(0.25, 0.75)}), {_IQR_BOUND.format(0.75, 0.25)}) AS @"
_STD_SCALED_LOG = f"""{logarithm("@")} * coalesce((
    SELECT CASE WHEN max(@) > min(@) THEN 1 / stddev_samp({logarithm("@")}) END FROM filled WHERE trains AND @ > -1
), 0) AS @_log"""
_INDICATORS = """list_transform((
    SELECT coalesce(list(label ORDER BY n DESC, label), []) FROM (
        SELECT @ AS label, count(*) AS n FROM filled WHERE trains AND @ IS NOT NULL GROUP BY @)
), lambda known: (known = @)::INTEGER)"""

# Payments and inference requests share the same transformations, with statistics fitted on the training rows.
_CONFIGURED_CTES = f"""{ENGINEERED_CTES},
derived AS (
    SELECT true AS trains, engineered.* EXCLUDE (gender), looked_up.gender
    FROM engineered JOIN (SELECT DISTINCT row_id, gender FROM ({GENDERS_FROM_LOOKUP})) looked_up USING (row_id)
    UNION ALL BY NAME
    SELECT false AS trains, request_id AS row_id, {nan_to_null("amt")} AS amount, {nan_to_null("city_pop")} AS city_population,
        category AS merchant_category, gender, 6371 * {ANGLE} AS distance_to_merchant, {AGE} AS customer_age,
        hour({PAID_AT})::INTEGER AS transaction_hour, (isodow({PAID_AT}) - 1)::INTEGER AS day_of_week,
        {flag("day_of_week IN (5, 6)")} AS is_weekend, {flag("distance_to_merchant > 80")} AS location_mismatch,
        {flag("distance_to_merchant > 150")} AS foreign_transaction,
        coalesce({nan_to_null("velocity_last_24h")}, 0) AS velocity_last_24h
    FROM (SELECT request_id, unnest(input_data) FROM inference_log)
),
filled AS (
    SELECT * REPLACE ({expand_template(_MEAN_FILLED, NUMERIC_BASE_FEATURES)},
        {expand_template(_MODE_FILLED, ["transaction_hour", "day_of_week", "gender", "is_fraud"])},
        coalesce(nullif(merchant_category, ''), 'misc_pos') AS merchant_category)
    FROM derived
),
configured AS (
    SELECT trains, row_id, day_of_week, is_weekend, location_mismatch, velocity_last_24h, foreign_transaction,
        {expand_template("@", NUMERIC_BASE_FEATURES)}, {expand_template(_STD_SCALED_LOG, SKEWED_COLUMNS)},
        CASE WHEN customer_age >= 0 AND customer_age < 100 THEN floor(customer_age / 25)::INTEGER END
            AS customer_age_binned,
        {HOUR_CODE} AS transaction_hour_binned, {DISTANCE_CODE} AS distance_to_merchant_binned,
        {expand_template(_INDICATORS, ["merchant_category"])} AS category_indicators,
        {expand_template(_INDICATORS, ["gender"])} AS gender_indicators, is_fraud
    FROM (SELECT * REPLACE ({expand_template(_IQR_CAPPED, CAPPED_COLUMNS)}) FROM filled)
)"""

CONFIGURED_FEATURES = f"""
WITH {_CONFIGURED_CTES}
SELECT * EXCLUDE (trains) REPLACE (velocity_last_24h::BIGINT AS velocity_last_24h) FROM configured WHERE trains
"""

CONFIGURED_REQUEST_FEATURES = f"""
WITH {_CONFIGURED_CTES}
SELECT row_id AS request_id, * EXCLUDE (trains, row_id, is_fraud) FROM configured WHERE NOT trains
"""
