"""DuckDB SQL equivalents of the ``features`` queries."""

from riskloom.queries.common_sql import (
    AGE,
    AGE_CODE,
    ANGLE,
    CAPPED_CTES,
    DISTANCE_CODE,
    ENGINEERED_CTES,
    HOUR_CODE,
    expand_template,
    flag,
    logarithm,
)
from riskloom.schemas import LOG_COLUMNS, SKEWED_COLUMNS

ENGINEERED_FEATURES = f"WITH {ENGINEERED_CTES} SELECT * FROM engineered"

MERCHANT_DISTANCES = f"""
SELECT row_id, 6371 * {ANGLE} AS distance_km, 3958.8 * {ANGLE} AS distance_miles,
    {flag("distance_km > 80")} AS location_mismatch, {flag("distance_km > 150")} AS foreign_transaction
FROM card_transactions
"""

POSITIONAL_VELOCITY = f"""
WITH {ENGINEERED_CTES}
SELECT row_id, cc_num, transaction_frequency AS prior_count,
    velocity_last_24h + row_number() OVER (PARTITION BY cc_num, unix_time ORDER BY row_id) - 1 AS velocity_by_position,
    velocity_last_24h AS velocity_strict
FROM counted WHERE cc_num IS NOT NULL AND unix_time IS NOT NULL
"""

FEATURE_VECTORS = """
SELECT row_id, [amt, city_pop, lat, long, merch_lat, merch_long] AS features, is_fraud
FROM card_transactions WHERE isfinite(amt + city_pop + lat + long + merch_lat + merch_long)
"""

AGE_GROUPS = f"""
SELECT row_id, customer_age, ['Youth', 'Adult', 'Senior', 'Elderly'][age_code + 1] AS age_bin, age_code
FROM (
    SELECT row_id, {AGE} AS customer_age,
        CASE WHEN customer_age BETWEEN 0 AND 99 THEN customer_age // 25 END AS age_code
    FROM card_transactions
)
"""

COHORTS = f"""
WITH {CAPPED_CTES}
SELECT row_id,
    ['Youth', 'Young-Adult', 'Middle-Aged', 'Senior'][{AGE_CODE} + 1] AS customer_age_binned,
    {AGE_CODE} AS customer_age_code,
    ['Morning', 'Afternoon', 'Evening', 'Night'][{HOUR_CODE} + 1] AS transaction_hour_binned,
    {HOUR_CODE} AS transaction_hour_code,
    ['Close', 'Moderate', 'Far'][{DISTANCE_CODE} + 1] AS distance_to_merchant_binned,
    {DISTANCE_CODE} AS distance_to_merchant_code
FROM capped
"""

_ENCODER_CTES = expand_template(
    """@_labels AS (
        SELECT @ AS label, (row_number() OVER (ORDER BY count(*) DESC, @) - 1)::INTEGER AS label_index,
            count(*) AS label_count
        FROM card_transactions WHERE @ IS NOT NULL GROUP BY @
    )""",
    ["category", "gender"],
)

ENCODERS = f"""
WITH {_ENCODER_CTES}
SELECT 'merchant_category' AS column_name, * FROM category_labels UNION ALL SELECT 'gender', * FROM gender_labels
"""

ONE_HOT_VECTORS = f"""
WITH {_ENCODER_CTES},
indexed AS (
    SELECT row_id, {expand_template("(SELECT count(*)::INTEGER FROM @_labels) AS @_size", ["category", "gender"])},
        coalesce(c.label_index, (SELECT count(*)::INTEGER FROM category_labels)) AS category_index,
        coalesce(g.label_index, (SELECT count(*)::INTEGER FROM gender_labels)) AS gender_index
    FROM card_transactions
    LEFT JOIN category_labels c ON c.label = category LEFT JOIN gender_labels g ON g.label = gender
)
SELECT row_id,
    {expand_template("@_index, [(slot = @_index)::INTEGER FOR slot IN range(@_size + 1)] AS @_vector", ["category", "gender"])}
FROM indexed
"""

_LOGARITHM_CTES = f"""{ENGINEERED_CTES},
logarithms AS (SELECT row_id, {expand_template(f"{logarithm('@')} AS @_log", SKEWED_COLUMNS)} FROM engineered)"""

_SCALER_STATS_TEMPLATE = """SELECT '@' AS column_name, count(@) AS value_count, avg(@) AS mean, stddev_samp(@) AS std,
    min(@) AS min_value, max(@) AS max_value FROM logarithms"""

RAW_SCALER = f"WITH {_LOGARITHM_CTES} {expand_template(_SCALER_STATS_TEMPLATE, LOG_COLUMNS, ' UNION ALL ')}"

_MINMAX = """CASE WHEN max(@) OVER () > min(@) OVER () THEN (@ - min(@) OVER ()) / (max(@) OVER () - min(@) OVER ())
    WHEN @ IS NOT NULL THEN 0.5 END AS @"""

MINMAX_SCALED = f"WITH {_LOGARITHM_CTES} SELECT row_id, {expand_template(_MINMAX, LOG_COLUMNS)} FROM logarithms"

_STANDARDIZED = """CASE WHEN max(@) OVER () > min(@) OVER () THEN (@ - avg(@) OVER ()) / stddev_pop(@) OVER ()
    WHEN @ IS NOT NULL THEN 0 END AS @"""

POPULATION_SCALED = f"""
WITH {CAPPED_CTES}
SELECT row_id, {expand_template(_STANDARDIZED, [name for pair in zip(SKEWED_COLUMNS, LOG_COLUMNS) for name in pair])} FROM capped
"""
