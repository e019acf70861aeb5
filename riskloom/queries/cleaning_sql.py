"""DuckDB reference queries for the ``cleaning`` jobs."""

from riskloom.queries.common_sql import (
    BORN_ON,
    CLEANED_CTES,
    PAID_AT,
    WHITE_SPACE,
    expand_template,
    nan_to_null,
)
from riskloom.schemas import CLEAN_COLUMNS, RAW_MEASURES

DISTINCT_ROWS = "SELECT *, count(*) AS copies FROM card_transactions GROUP BY ALL"

LATEST_VERSIONS = """
SELECT *, count(*) OVER (PARTITION BY trans_num) AS versions
FROM (SELECT DISTINCT * FROM card_transactions)
QUALIFY row_id = max(row_id) OVER (PARTITION BY trans_num)
"""

COMPLETE_ROWS = """
SELECT 'any_column' AS policy, row_id, trans_num, cc_num, unix_time, amt, is_fraud FROM card_transactions
WHERE COLUMNS(*) IS NOT NULL AND isfinite(amt + lat + long + merch_lat + merch_long)
UNION ALL
SELECT 'critical_columns', row_id, trans_num, cc_num, unix_time, amt, is_fraud FROM card_transactions
WHERE cc_num IS NOT NULL AND unix_time IS NOT NULL AND isfinite(amt) AND is_fraud IS NOT NULL
"""

MEAN_FILLED = f"""
WITH measures AS (SELECT row_id, {expand_template(f"{nan_to_null('@')} AS @", RAW_MEASURES)} FROM card_transactions)
SELECT row_id, {expand_template("coalesce(m.@, avg(m.@) OVER ()) AS @", RAW_MEASURES)},
    {expand_template("(m.@ IS NULL AND count(m.@) OVER () > 0)::INTEGER", RAW_MEASURES, " + ")} AS filled_count
FROM measures m
"""

DEFAULT_FILLED = f"""
SELECT row_id, coalesce({nan_to_null("amt")}, 0) AS amt, coalesce(nullif(category, ''), 'misc_pos') AS category,
    coalesce(nullif(gender, ''), 'F') AS gender, coalesce({nan_to_null("lat")}, 40) AS lat,
    coalesce({nan_to_null("long")}, -80) AS long, coalesce(city_pop, 1000) AS city_pop,
    coalesce(nullif(dob, ''), '1990-01-01') AS dob, coalesce({nan_to_null("merch_lat")}, 40) AS merch_lat,
    coalesce({nan_to_null("merch_long")}, -80) AS merch_long
FROM card_transactions
"""

_FILLED_GENDERS = """
SELECT row_id, coalesce(nullif(p.gender, ''), answers.gender) AS gender,
    CASE WHEN p.gender <> '' THEN 'given' WHEN answers.gender <> '' THEN '{source}' ELSE 'unknown' END AS gender_source
FROM card_transactions p LEFT JOIN answers USING (first, last)
"""

GENDERS_FROM_LOOKUP = f"""
WITH answers AS (
    SELECT first, last, first(gender ORDER BY looked_up_at DESC, gender) AS gender
    FROM name_genders WHERE gender <> '' GROUP BY ALL
) {_FILLED_GENDERS.format(source="lookup")}
"""

GENDERS_FROM_GROUP = f"""
WITH answers AS (
    SELECT first, last, first(gender ORDER BY votes DESC, gender) AS gender
    FROM (SELECT first, last, gender, count(*) AS votes FROM card_transactions WHERE gender <> '' GROUP BY ALL)
    GROUP BY ALL
) {_FILLED_GENDERS.format(source="group")}
"""

STANDARDIZED_PAYMENTS = f"""
SELECT row_id, trans_num, cc_num, {PAID_AT} AS transaction_time, unix_time AS transaction_unix_time, amt AS amount,
    regexp_replace(trim(lower(category), {WHITE_SPACE}), '[ &/]', '_', 'g') AS merchant_category,
    trim(upper(gender), {WHITE_SPACE}) AS gender, {BORN_ON} AS birth_date, city AS customer_city,
    state AS customer_state, lat AS customer_latitude, long AS customer_longitude, city_pop AS city_population,
    job AS occupation, merch_lat AS merchant_latitude, merch_long AS merchant_longitude, is_fraud
FROM card_transactions
"""

CLEANED_PAYMENTS = f"WITH {CLEANED_CTES} SELECT row_id, {expand_template('@', CLEAN_COLUMNS)} FROM cleaned"
