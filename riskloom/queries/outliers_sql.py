"""DuckDB SQL equivalents of the ``outliers`` queries."""

from riskloom.operators.features import NUMERIC_BASE_FEATURES
from riskloom.queries.common_sql import (
    AGE,
    ANGLE,
    CAPPED_CTES,
    CLEANED_CTES,
    expand_template,
    flag,
    logarithm,
    nan_to_null,
)
from riskloom.schemas import LOG_COLUMNS, SKEWED_COLUMNS

MEASURE_CTES = f"""
measures AS (
    SELECT row_id, trans_num, is_fraud, {nan_to_null("amt")} AS amount, city_pop::DOUBLE AS city_population,
        {AGE}::DOUBLE AS customer_age, 6371 * {ANGLE} AS distance_to_merchant
    FROM card_transactions
)"""

_IQR_BOUNDS_CTES = f"""{MEASURE_CTES},
fenced AS (
    SELECT *, {expand_template("@_q[1] - 1.5 * (@_q[2] - @_q[1]) AS @_low, @_q[2] + 1.5 * (@_q[2] - @_q[1]) AS @_high", NUMERIC_BASE_FEATURES)}
    FROM (SELECT *, {expand_template("(SELECT quantile_disc(@, [0.25, 0.75]) FROM measures) AS @_q", NUMERIC_BASE_FEATURES)} FROM measures)
)"""

IQR_FLAGS_AND_CAPS = f"""
WITH {_IQR_BOUNDS_CTES}
SELECT row_id, {expand_template("@ NOT BETWEEN @_low AND @_high AS @_outlier", NUMERIC_BASE_FEATURES)},
    {expand_template("CASE WHEN @ IS NOT NULL THEN least(greatest(@, @_low), @_high) END AS @_capped", NUMERIC_BASE_FEATURES)}
FROM fenced
"""

ROWS_WITHOUT_OUTLIERS = f"""
WITH {_IQR_BOUNDS_CTES}
SELECT row_id, trans_num, is_fraud, {expand_template(flag("@ NOT BETWEEN @_low AND @_high"), NUMERIC_BASE_FEATURES, " + ")} AS outlier_count
FROM fenced WHERE outlier_count < 2
"""

_Z_SCORE = """CASE WHEN max(@) OVER () > min(@) OVER () THEN (@ - avg(@) OVER ()) / stddev_samp(@) OVER ()
    WHEN @ IS NOT NULL THEN 0 END AS @_zscore"""

Z_SCORES = f"""
WITH {MEASURE_CTES}
SELECT *, {expand_template("@_zscore NOT BETWEEN -3 AND 3 AS @_outlier", NUMERIC_BASE_FEATURES)}
FROM (SELECT row_id, {expand_template(_Z_SCORE, NUMERIC_BASE_FEATURES)} FROM measures)
"""

SIGMA_LIMITS = f"""
WITH {MEASURE_CTES},
cells AS ({expand_template("SELECT '@' AS measure, @ AS x FROM measures", NUMERIC_BASE_FEATURES, " UNION ALL ")}),
limits AS (
    SELECT measure, count(x) AS value_count, avg(x) AS mean, stddev_samp(x) AS std,
        mean - 3 * std AS lower_bound, mean + 3 * std AS upper_bound
    FROM (VALUES {expand_template("('@')", NUMERIC_BASE_FEATURES)}) names(measure) LEFT JOIN cells USING (measure) GROUP BY measure
)
SELECT limits.*, count(*) FILTER (x < lower_bound) AS capped_low, count(*) FILTER (x > upper_bound) AS capped_high,
    count(*) FILTER (x NOT BETWEEN lower_bound AND upper_bound) AS capped_total
FROM limits LEFT JOIN cells USING (measure) GROUP BY ALL
"""

LOGGED_AND_CAPPED = f"""
WITH {CAPPED_CTES}
SELECT row_id, amount_log, velocity_last_24h_log, city_population_log, customer_age, distance_to_merchant FROM capped
"""

_BOX_PLOT_COLUMNS = [
    *SKEWED_COLUMNS,
    *LOG_COLUMNS,
    "customer_age",
    "distance_to_merchant",
]

BOX_PLOTS = f"""
WITH {CLEANED_CTES},
logged AS (SELECT *, {expand_template(f"{logarithm('@')} AS @_log", SKEWED_COLUMNS)} FROM cleaned),
cells AS (
    FROM (VALUES {expand_template("('@')", _BOX_PLOT_COLUMNS)}) names(column_name)
    LEFT JOIN ({expand_template("SELECT '@' AS column_name, @::DOUBLE AS x FROM logged", _BOX_PLOT_COLUMNS, " UNION ALL ")})
    USING (column_name)
),
boxes AS (
    SELECT column_name, quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.5) AS median, quantile_disc(x, 0.75) AS q3,
        q1 - 1.5 * (q3 - q1) AS low, q3 + 1.5 * (q3 - q1) AS high
    FROM cells GROUP BY column_name
)
SELECT column_name, min(x) FILTER (x >= low) AS lower_whisker, q1, median, q3,
    max(x) FILTER (x <= high) AS upper_whisker, count(*) FILTER (x < low) AS outliers_below,
    count(*) FILTER (x > high) AS outliers_above
FROM boxes JOIN cells USING (column_name) GROUP BY ALL
"""
