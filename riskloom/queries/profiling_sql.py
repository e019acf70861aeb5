"""DuckDB SQL equivalents of the ``profiling`` queries."""

from pyspark.sql.types import StringType

from riskloom.queries.common_sql import BORN_ON, PAID_AT, expand_template, nan_to_null
from riskloom.schemas import MERCHANT_CATEGORIES, TRANSACTION_SCHEMA

_TEXT_COLUMNS = [
    field.name for field in TRANSACTION_SCHEMA if field.dataType == StringType()
]
_NUMERIC_COLUMNS = [
    name for name in TRANSACTION_SCHEMA.names if name not in _TEXT_COLUMNS
]

NUMERIC_PROFILE = expand_template(
    f"""SELECT '@' AS column_name, count(*) AS row_count, count(*) - count(x) AS missing_count,
        100 * missing_count / nullif(row_count, 0) AS missing_percent, avg(x) AS mean, stddev_samp(x) AS std,
        min(x) AS min_value, quantile_disc(x, 0.25) AS q1, quantile_disc(x, 0.5) AS median,
        quantile_disc(x, 0.75) AS q3, max(x) AS max_value
    FROM (SELECT {nan_to_null("@")} AS x FROM card_transactions)""",
    _NUMERIC_COLUMNS,
    " UNION ALL ",
)

MISSING_VALUES = expand_template(
    """SELECT '@' AS column_name, count(*) - count(@) AS null_count,
        count(*) FILTER (typeof(@) = 'DOUBLE' AND NOT isfinite(TRY_CAST(@ AS DOUBLE))) AS nan_count,
        count(*) FILTER (@::VARCHAR = '') AS empty_count, null_count + nan_count + empty_count AS missing_count
    FROM card_transactions""",
    TRANSACTION_SCHEMA.names,
    " UNION ALL ",
)

MOST_FREQUENT_VALUES = expand_template(
    """(SELECT '@' AS column_name, (row_number() OVER (ORDER BY count(*) DESC, @ NULLS FIRST))::INTEGER AS value_rank,
        @ AS column_value, count(*) AS value_count, count(*) OVER () AS distinct_count
    FROM card_transactions GROUP BY @ QUALIFY value_rank <= 10)""",
    _TEXT_COLUMNS,
    " UNION ALL ",
)

_RULES = {
    "label": "is_fraud IN (0, 1)",
    "card_time": "cc_num IS NOT NULL AND unix_time IS NOT NULL",
    "time_text": f"{PAID_AT} IS NOT NULL",
    "birth_date": f"{BORN_ON} IS NOT NULL",
    "amount": "amt > -1 AND isfinite(amt)",
    "coordinates": "isfinite(lat + long + merch_lat + merch_long)",
    "gender": "gender IN ('F', 'M')",
    "category": f"category IN {MERCHANT_CATEGORIES}",
}

RULE_FAILURES = " UNION ALL ".join(
    f"""SELECT '{name}' AS rule_name, count(*) AS checked_rows, count(*) - count(*) FILTER ({predicate}) AS failed_rows,
        checked_rows > 0 AND failed_rows = 0 AS passed
    FROM card_transactions"""
    for name, predicate in _RULES.items()
)
