"""DuckDB SQL fragments shared by the ``*_sql`` modules. Each ``*_CTES`` constant lists CTEs for a ``WITH`` clause."""

from collections.abc import Iterable

ARRIVAL = "broker_time, partition_id, msg_offset"
WHITE_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"


def expand_template(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Render ``template`` once per name, substituting the name for every ``@``, and join with ``separator``."""
    return separator.join(template.replace("@", name) for name in names)


def nan_to_null(column: str) -> str:
    """Convert NaN and infinity to null. Parquet statistics omit NaN, so DuckDB would fold ``isnan`` to false."""
    return f"CASE WHEN isfinite({column}::DOUBLE) THEN {column}::DOUBLE END"


def flag(condition: str) -> str:
    return f"coalesce({condition}, false)::INTEGER"


def logarithm(value: str) -> str:
    return f"CASE WHEN {value} > -1 THEN ln(1 + {value}::DOUBLE) END"


def json_string(document: str, path: str) -> str:
    return f"CASE WHEN json_type({document}, '$.{path}') = 'VARCHAR' THEN {_json_text(document, path)} END"


def json_integer(document: str, path: str) -> str:
    value = f"TRY_CAST({_json_text(document, path)} AS BIGINT)"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT') THEN {value} END"


def json_number(document: str, path: str) -> str:
    value = f"TRY_CAST({_json_text(document, path)} AS DOUBLE)"
    return f"CASE WHEN json_type({document}, '$.{path}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN {value} END"


def json_class(document: str, path: str) -> str:
    return f"CASE {json_number(document, path)} WHEN 0 THEN 0 WHEN 1 THEN 1 END"


def _json_text(document: str, path: str) -> str:
    return f"json_extract_string({document}, '$.{path}')"


def risk_tiers(probability: str) -> str:
    return f"""count(*) FILTER ({probability} > 0.7) AS high_risk,
        count(*) FILTER ({probability} > 0.5 AND {probability} <= 0.7) AS medium_risk,
        count(*) FILTER ({probability} <= 0.5) AS low_risk"""


def _parse_timestamp_strict(column: str, pattern: str) -> str:
    parsed = f"try_strptime({column}, '{pattern}')"
    return f"CASE WHEN strftime({parsed}, '{pattern}') = {column} AND year({parsed}) > 0 THEN {parsed} END"


PAID_AT = _parse_timestamp_strict("trans_date_trans_time", "%Y-%m-%d %H:%M:%S")
BORN_ON = f"({_parse_timestamp_strict('dob', '%Y-%m-%d')})::DATE"
AGE = f"floor((({PAID_AT})::DATE - {BORN_ON}) / 365)::INTEGER"
ANGLE = """CASE WHEN isfinite(lat + long + merch_lat + merch_long) THEN 2 * asin(sqrt(least(1,
    pow(sin(radians(merch_lat - lat) / 2), 2)
    + cos(radians(lat)) * cos(radians(merch_lat)) * pow(sin(radians(merch_long - long) / 2), 2)))) END"""

AGE_CODE = "(customer_age >= 30)::INTEGER + (customer_age >= 45)::INTEGER + (customer_age >= 65)::INTEGER"
DISTANCE_CODE = (
    "(distance_to_merchant >= 10)::INTEGER + (distance_to_merchant >= 80)::INTEGER"
)
HOUR_CODE = """CASE WHEN transaction_hour BETWEEN 6 AND 11 THEN 0 WHEN transaction_hour BETWEEN 12 AND 16 THEN 1
    WHEN transaction_hour BETWEEN 17 AND 21 THEN 2 WHEN transaction_hour IS NOT NULL THEN 3 END"""

ENGINEERED_CTES = f"""
counted AS (
    SELECT *,
        CASE WHEN cc_num IS NULL OR unix_time IS NULL THEN 0 ELSE count(*) OVER (
            PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING
        ) END AS velocity_last_24h,
        CASE WHEN cc_num IS NULL OR unix_time IS NULL THEN 0
            ELSE row_number() OVER (PARTITION BY cc_num ORDER BY unix_time, row_id) - 1 END AS transaction_frequency
    FROM (SELECT DISTINCT * FROM card_transactions)
),
engineered AS (
    SELECT row_id, {nan_to_null("amt")} AS amount, category AS merchant_category, city_pop AS city_population,
        gender, is_fraud, 6371 * {ANGLE} AS distance_to_merchant, hour({PAID_AT})::INTEGER AS transaction_hour,
        (isodow({PAID_AT}) - 1)::INTEGER AS day_of_week, month({PAID_AT})::INTEGER AS transaction_month,
        {AGE} AS customer_age, {flag("day_of_week IN (5, 6)")} AS is_weekend,
        {flag("transaction_hour NOT BETWEEN 7 AND 21")} AS night_transaction,
        {flag("distance_to_merchant > 80")} AS location_mismatch,
        {flag("distance_to_merchant > 150")} AS foreign_transaction,
        {logarithm("amount")} AS amount_log, velocity_last_24h, transaction_frequency
    FROM counted
)"""

_MEDIAN_FILLED = "coalesce(@, (SELECT quantile_disc(@, 0.5) FROM engineered)) AS @"
_MODE_FILLED = """CASE WHEN @::VARCHAR <> '' THEN @ ELSE (
    SELECT @ FROM engineered WHERE @::VARCHAR <> '' GROUP BY @ ORDER BY count(*) DESC, @ LIMIT 1) END AS @"""

CLEANED_CTES = f"""{ENGINEERED_CTES},
cleaned AS (
    SELECT row_id, is_weekend, location_mismatch, velocity_last_24h, foreign_transaction,
        {expand_template(_MEDIAN_FILLED, ["distance_to_merchant", "customer_age", "amount", "city_population"])},
        {expand_template(_MODE_FILLED, ["transaction_hour", "day_of_week", "merchant_category", "gender", "is_fraud"])}
    FROM engineered
)"""

_CLIPPED = """least(greatest(@, avg(@) OVER () - 3 * stddev_samp(@) OVER ()),
    avg(@) OVER () + 3 * stddev_samp(@) OVER ()) AS @"""

CAPPED_CTES = f"""{CLEANED_CTES},
capped AS (
    SELECT * REPLACE ({expand_template(_CLIPPED, ["customer_age", "distance_to_merchant"])}),
        {expand_template(f"{logarithm('@')} AS @_log", ["amount", "velocity_last_24h", "city_population"])}
    FROM cleaned
)"""

_JSON_OBJECT = "CASE WHEN json_type(TRY_CAST(payload AS JSON)) = 'OBJECT' THEN TRY_CAST(payload AS JSON) END"

EVENT_CTES = f"""
records AS (
    SELECT *, CASE WHEN json_type(document, '$.data') = 'OBJECT' THEN json_extract(document, '$.data')
        ELSE document END AS record
    FROM (SELECT *, {_JSON_OBJECT} AS document FROM transaction_messages)
),
payment_events AS (
    SELECT {ARRIVAL}, {json_string("record", "event_id")} AS event_id,
        {json_string("record", "trans_num")} AS trans_num, {json_integer("record", "cc_num")} AS cc_num,
        {json_integer("record", "unix_time")} AS unix_time, {json_number("record", "amt")} AS amt,
        {json_class("record", "true_fraud_label")} AS true_fraud_label
    FROM records WHERE record IS NOT NULL
)"""

PREDICTION_CTES = f"""
predictions AS (
    SELECT {ARRIVAL}, document, {json_string("document", "event_id")} AS event_id,
        {json_class("document", "prediction.Prediction")} AS prediction,
        coalesce({json_number("document", "prediction.Probability")}, 0) AS probability
    FROM (SELECT *, {_JSON_OBJECT} AS document FROM prediction_messages)
    WHERE json_type(document, '$.prediction') = 'OBJECT'
)"""
