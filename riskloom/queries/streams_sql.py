"""DuckDB SQL that computes the final results of the ``streams`` queries over the complete topics."""

from riskloom.queries.common_sql import (
    ARRIVAL,
    BORN_ON,
    EVENT_CTES,
    PAID_AT,
    PREDICTION_CTES,
    expand_template,
    json_integer,
    json_number,
    json_string,
    risk_tiers,
)
from riskloom.queries.scoring_sql import DECISION_CTES

# Maps each request field to its typed JSON extractor and default value.
_FIELDS = {
    "trans_date_trans_time": (
        json_string,
        "strftime(broker_time, '%Y-%m-%d %H:%M:%S')",
    ),
    "cc_num": (json_integer, "0"),
    "amt": (json_number, "0"),
    "category": (json_string, "'misc_pos'"),
    "gender": (json_string, "'F'"),
    "lat": (json_number, "40"),
    "long": (json_number, "-80"),
    "city_pop": (json_number, "1000"),
    "dob": (json_string, "'1990-01-01'"),
    "merch_lat": (json_number, "40"),
    "merch_long": (json_number, "-80"),
    "velocity_last_24h": (json_number, "0"),
}
_TYPED_FIELDS = ", ".join(
    f"CASE WHEN json_type(record, '$.{name}') <> 'NULL' THEN {extract('record', name)} ELSE {default} END AS {name}"
    for name, (extract, default) in _FIELDS.items()
)

_PARSED_CTES = f"""{EVENT_CTES},
parsed AS MATERIALIZED (
    SELECT *, row_number() OVER (ORDER BY {ARRIVAL}) AS request_key,
        CASE WHEN record IS NULL THEN 'malformed'
            WHEN {expand_template("(@) IS NULL", [*_FIELDS, PAID_AT, BORN_ON], " OR ")} THEN 'bad_field'
            ELSE 'ok' END AS parse_status
    FROM (SELECT *, {json_string("record", "event_id")} AS event_id, {_TYPED_FIELDS} FROM records)
)"""

PARSED_MESSAGES = f"""
WITH {_PARSED_CTES}
SELECT partition_id, msg_offset, parse_status,
    {expand_template("CASE WHEN parse_status = 'ok' THEN @ END AS @", ["event_id", *_FIELDS])}
FROM parsed
"""

_PUBLISHED = """
SELECT partition_id, msg_offset, event_id, cc_num, decisions.* EXCLUDE (request_key)
FROM requests JOIN decisions USING (request_key)
"""

BACKLOG_DECISIONS = f"""
WITH RECURSIVE {_PARSED_CTES}, requests AS (FROM parsed WHERE parse_status = 'ok'), {DECISION_CTES} {_PUBLISHED}
"""

RESUMED_DECISIONS = f"""
WITH RECURSIVE {_PARSED_CTES},
starts AS (
    SELECT topic, partition_id, first(next_offset ORDER BY committed_at DESC, next_offset DESC NULLS LAST) AS start
    FROM consumer_commits WHERE group_name = 'continuous_scorer' GROUP BY ALL
),
requests AS (FROM parsed JOIN starts USING (topic, partition_id) WHERE parse_status = 'ok' AND msg_offset >= start),
{DECISION_CTES} {_PUBLISHED}
"""

LIVE_VELOCITY_DECISIONS = f"""
WITH RECURSIVE {_PARSED_CTES},
firsts AS MATERIALIZED (
    SELECT *, {json_integer("record", "unix_time")} AS unix_time FROM parsed
    WHERE parse_status = 'ok' AND event_id IS NOT NULL AND {json_integer("record", "cc_num")} IS NOT NULL
        AND unix_time IS NOT NULL
    QUALIFY request_key = min(request_key) OVER (PARTITION BY event_id)
),
requests AS MATERIALIZED (
    SELECT * REPLACE ((
        SELECT count(*) FROM firsts earlier
        WHERE earlier.cc_num = e.cc_num AND earlier.request_key < e.request_key
            AND e.unix_time - earlier.unix_time BETWEEN 1 AND 86400
    ) AS velocity_last_24h)
    FROM firsts e
),
{DECISION_CTES}
SELECT event_id, cc_num, velocity_last_24h, probability, action FROM requests JOIN decisions USING (request_key)
"""

_IS_FIRST = f"row_number() OVER (PARTITION BY event_id ORDER BY {ARRIVAL}) = 1"

UNIQUE_EVENTS = f"""
WITH {EVENT_CTES}
SELECT partition_id, msg_offset, event_id, trans_num, cc_num, amt FROM payment_events
QUALIFY event_id IS NULL OR {_IS_FIRST}
"""

_CARD_EVENT_CTES = f"""{EVENT_CTES},
card_events AS (
    FROM payment_events WHERE event_id IS NOT NULL AND cc_num IS NOT NULL AND unix_time IS NOT NULL QUALIFY {_IS_FIRST}
)"""

EVENT_VELOCITY = f"""
WITH {_CARD_EVENT_CTES}
SELECT event_id, cc_num, unix_time, count(*) OVER (
    PARTITION BY cc_num ORDER BY unix_time RANGE BETWEEN 86400 PRECEDING AND 1 PRECEDING
) AS velocity_last_24h
FROM card_events
"""

CARD_SESSIONS = f"""
WITH {_CARD_EVENT_CTES},
gaps AS (SELECT *, unix_time - lag(unix_time) OVER (PARTITION BY cc_num ORDER BY unix_time) AS gap FROM card_events)
SELECT cc_num, min(unix_time) AS first_time, max(unix_time) AS last_time, count(*) AS event_count,
    max(amt) AS max_amount
FROM (SELECT *, count(*) FILTER (gap > 1800) OVER (PARTITION BY cc_num ORDER BY unix_time) AS session_no FROM gaps)
GROUP BY cc_num, session_no
"""

ACTION_TOTALS = f"""
WITH {PREDICTION_CTES}
SELECT coalesce({json_string("document", "prediction.Action")}, 'unknown') AS action, count(*) AS scored_count,
    count(*) FILTER (prediction = 1) AS fraud_count, avg(probability) AS mean_probability,
    max(probability, 5) AS top_probabilities
FROM predictions GROUP BY action
"""

HOURLY_STATISTICS = f"""
WITH {PREDICTION_CTES}
SELECT date_trunc('hour', coalesce(
        timezone('UTC', TRY_CAST(regexp_replace({json_string("document", "processed_at")}, '(T[0-9:.]+)$', '\\1Z')
            AS TIMESTAMPTZ)),
        broker_time
    )) AS hour_start,
    count(*) AS scored_count, count(*) FILTER (prediction = 1) AS fraud_count, avg(probability) AS mean_probability,
    max(probability) AS max_probability, {risk_tiers("probability")}
FROM predictions GROUP BY hour_start
"""

MATCHED_PAYMENTS = f"""
WITH {EVENT_CTES}, {PREDICTION_CTES}
SELECT e.partition_id, e.msg_offset, e.event_id, true_fraud_label, prediction,
    epoch_us(p.broker_time) - epoch_us(e.broker_time) AS delay_us
FROM payment_events e LEFT JOIN predictions p ON p.event_id = e.event_id AND prediction IS NOT NULL
    AND p.broker_time BETWEEN e.broker_time AND e.broker_time + INTERVAL 600 SECONDS
WHERE e.event_id IS NOT NULL
"""
