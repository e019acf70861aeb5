"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from riskloom.queries.common_sql import (
    ARRIVAL,
    EVENT_CTES,
    PREDICTION_CTES,
    json_number,
    json_string,
    risk_tiers,
)

PREDICTION_TOTALS = f"""
WITH {PREDICTION_CTES}
SELECT count(*) AS scored_count, (SELECT count(*) FROM prediction_messages) - count(*) AS skipped_count,
    count(*) FILTER (prediction = 1) AS fraud_count, scored_count - fraud_count AS legitimate_count,
    100 * fraud_count / nullif(scored_count, 0) AS fraud_percent, 100 - fraud_percent AS legitimate_percent,
    avg(probability) AS mean_probability, max(probability) AS max_probability
FROM predictions
"""

RISKIEST_PREDICTIONS = f"""
WITH {PREDICTION_CTES}
SELECT (row_number() OVER (ORDER BY probability DESC, partition_id, msg_offset))::INTEGER AS risk_rank,
    partition_id, msg_offset, coalesce({json_string("document", "cc_num")}, '') AS cc_num,
    coalesce({json_string("document", "original_data.category")}, '') AS category,
    coalesce({json_number("document", "original_data.amt")}, 0) AS amount, probability,
    CASE prediction WHEN 1 THEN 'FRAUD' ELSE 'CLEAN' END AS status
FROM predictions QUALIFY risk_rank <= 5
"""

OUTCOMES = f"""
WITH {EVENT_CTES}, {PREDICTION_CTES},
paid AS (
    SELECT event_id, first(true_fraud_label ORDER BY {ARRIVAL}) AS true_fraud_label
    FROM payment_events WHERE event_id IS NOT NULL GROUP BY event_id
),
answered AS (
    SELECT event_id, last(prediction ORDER BY {ARRIVAL}) AS prediction, count(*) AS answers
    FROM predictions WHERE event_id IS NOT NULL AND prediction IS NOT NULL GROUP BY event_id
)
SELECT event_id, true_fraud_label, prediction, coalesce(answers, 0) AS prediction_count,
    CASE WHEN paid.event_id IS NULL THEN 'orphan' WHEN answers IS NULL THEN 'unscored'
        WHEN true_fraud_label IS NULL THEN 'unlabelled'
        ELSE (true_fraud_label = prediction)::VARCHAR || ['_negative', '_positive'][prediction + 1] END AS outcome
FROM paid FULL JOIN answered USING (event_id)
"""

_CLASS_COUNTS = """count(*) FILTER (predicted_class = 1) AS fraud_count,
    count(*) FILTER (predicted_class <> 1) AS legitimate_count"""

TRACKED_BATCHES = f"""
SELECT tracker_run, batch_no, first(request_id ORDER BY logged_at, request_id) AS first_request_id,
    last(request_id ORDER BY logged_at, request_id) AS last_request_id,
    count(*) AS batch_size, avg(inference_time_ms) AS mean_ms,
    min(inference_time_ms) AS min_ms, max(inference_time_ms) AS max_ms, avg(fraud_probability) AS mean_probability,
    stddev_pop(fraud_probability) AS std_probability, {_CLASS_COUNTS}, {risk_tiers("fraud_probability")}
FROM (
    SELECT *, (row_number() OVER (PARTITION BY tracker_run ORDER BY logged_at, request_id) + 99) // 100 AS batch_no
    FROM inference_log
)
GROUP BY tracker_run, batch_no
"""

BATCH_STATISTICS = (
    f"SELECT * EXCLUDE (first_request_id, last_request_id) FROM ({TRACKED_BATCHES})"
)

RUN_SUMMARY = f"""
SELECT tracker_run, count(*) AS prediction_count, {_CLASS_COUNTS}, fraud_count / prediction_count AS fraud_share,
    avg(fraud_probability) AS mean_probability, {risk_tiers("fraud_probability")}
FROM inference_log GROUP BY tracker_run
"""

_ALL_MESSAGES = "(FROM transaction_messages UNION ALL FROM prediction_messages)"

OFFSET_LAGS = f"""
WITH positions AS (
    SELECT group_name, topic, partition_id,
        first(next_offset ORDER BY committed_at DESC, next_offset DESC NULLS LAST) AS current_offset
    FROM consumer_commits GROUP BY ALL
),
ends AS (SELECT topic, partition_id, max(msg_offset) + 1 AS log_end_offset FROM {_ALL_MESSAGES} GROUP BY ALL)
SELECT *,
    coalesce(sum(offset_lag) FILTER (offset_lag > 0) OVER (PARTITION BY group_name, topic), 0)::BIGINT AS total_lag
FROM (SELECT *, log_end_offset - current_offset AS offset_lag FROM positions LEFT JOIN ends USING (topic, partition_id))
"""

PARTITION_STATISTICS = f"""
SELECT topic, partition_id, count(*) AS message_count, min(msg_offset) AS first_offset, max(msg_offset) AS last_offset,
    min(broker_time) AS first_time, max(broker_time) AS last_time,
    (sum(count(*)) OVER (PARTITION BY topic))::BIGINT AS topic_messages,
    count(*) OVER (PARTITION BY topic) AS topic_partitions
FROM {_ALL_MESSAGES} GROUP BY topic, partition_id
"""
