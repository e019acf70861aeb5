"""DuckDB SQL equivalents of the ``scoring`` queries."""

from riskloom.queries.common_sql import (
    AGE,
    AGE_CODE,
    ANGLE,
    DISTANCE_CODE,
    ENGINEERED_CTES,
    HOUR_CODE,
    PAID_AT,
    WHITE_SPACE,
    expand_template,
    logarithm,
    nan_to_null,
)
from riskloom.schemas import SKEWED_COLUMNS

_DECISION = """(probability >= least({decision}, {review}))::INTEGER AS prediction,
    CASE prediction WHEN 1 THEN 'Fraud' ELSE 'Legitimate' END AS status,
    CASE WHEN probability >= {decision} THEN 'Auto-Block' WHEN probability >= {review} THEN 'Manual Review'
        ELSE 'Auto-Approve' END AS action,
    round(100 * CASE prediction WHEN 1 THEN probability ELSE 1 - probability END, 2) AS confidence"""

# Requires a preceding "requests" CTE with the twelve request fields and a unique "request_key".
_FEATURE_CTES = f"""
run_files AS (
    SELECT run_id, file_name, content::JSON AS document FROM saved_artifacts
    WHERE run_id = (SELECT max(run_id) FROM saved_artifacts WHERE file_name = 'model.json')
),
scaler AS (
    SELECT unnest(document.columns_to_scale::VARCHAR[]) AS name, unnest(document.mean::DOUBLE[]) AS mean,
        unnest(document.std::DOUBLE[]) AS std
    FROM run_files WHERE file_name = 'scaler.json'
),
indicators AS (
    SELECT replace(file_name, 'encoder.json', unnest(document.categories::VARCHAR[])) AS name
    FROM run_files WHERE file_name LIKE '%encoder.json'
),
measured AS (
    SELECT request_key, coalesce({nan_to_null("amt")}, 0) AS amount, coalesce({nan_to_null("city_pop")}, 1000) AS city_population,
        coalesce({nan_to_null("velocity_last_24h")}, 0) AS velocity_last_24h,
        regexp_replace(trim(lower(coalesce(category, 'travel')), {WHITE_SPACE}), '[ &/]', '_', 'g') AS category,
        trim(upper(coalesce(gender, 'F')), {WHITE_SPACE}) AS gender,
        coalesce(isodow({PAID_AT}) - 1, 0) AS day_of_week, coalesce(hour({PAID_AT}), 12) AS transaction_hour,
        coalesce({AGE}, 35) AS customer_age, coalesce(6371 * {ANGLE}, 10) AS distance_to_merchant,
        (SELECT document::VARCHAR[] FROM run_files WHERE file_name = 'features.json') AS names
    FROM requests
),
feature_values AS MATERIALIZED (
    SELECT request_key, place, name, (CASE name
        {expand_template(f"WHEN '@' THEN @ WHEN '@_log' THEN {logarithm('@')}", SKEWED_COLUMNS, " ")}
        WHEN 'day_of_week' THEN day_of_week
        WHEN 'is_weekend' THEN (day_of_week IN (5, 6))::INTEGER
        WHEN 'location_mismatch' THEN (distance_to_merchant > 80)::INTEGER
        WHEN 'foreign_transaction' THEN (distance_to_merchant > 150)::INTEGER
        WHEN 'customer_age_binned' THEN {AGE_CODE}
        WHEN 'transaction_hour_binned' THEN {HOUR_CODE}
        WHEN 'distance_to_merchant_binned' THEN {DISTANCE_CODE}
        ELSE (name IN ('merchant_category_' || category, 'gender_' || gender) AND name IN (FROM indicators))::INTEGER
    END - coalesce(mean, 0)) / coalesce(std, 1) AS x
    FROM (SELECT *, unnest(names) AS name, generate_subscripts(names, 1) AS place FROM measured)
    LEFT JOIN scaler USING (name)
)"""

_THRESHOLD = "coalesce((SELECT document.{}_threshold::DOUBLE FROM run_files WHERE file_name = 'thresholds.json'), {})"

# Uses a recursive CTE to traverse every tree for each request.
DECISION_CTES = f"""{_FEATURE_CTES},
nodes AS MATERIALIZED (
    SELECT tree_no, generate_subscripts(tree, 1) - 1 AS node_no, unnest(tree, recursive := true)
    FROM (
        SELECT unnest(trees) AS tree, generate_subscripts(trees, 1) AS tree_no
        FROM (
            SELECT from_json(document.trees,
                '[[{{"feature": "VARCHAR", "threshold": "DOUBLE", "left": "INT", "right": "INT", "leaf": "DOUBLE"}}]]'
            ) AS trees
            FROM run_files WHERE file_name = 'model.json'
        )
    )
),
walk(request_key, tree_no, node_no) AS (
    SELECT request_key, unnest((SELECT list(DISTINCT tree_no) FROM nodes)), 0 FROM requests
    UNION ALL
    SELECT w.request_key, w.tree_no, CASE WHEN v.x >= n.threshold THEN n."right" ELSE n."left" END
    FROM walk w JOIN nodes n USING (tree_no, node_no)
    LEFT JOIN feature_values v ON v.request_key = w.request_key AND v.name = n.feature
    WHERE n.leaf IS NULL
),
decisions AS (
    SELECT request_key, probability,
        {_DECISION.format(decision="decision_threshold", review="review_threshold")}
    FROM (
        SELECT request_key,
            1 / (1 + exp(-sum(leaf) - (
                SELECT document.base_margin::DOUBLE FROM run_files WHERE file_name = 'model.json'
            ))) AS probability,
            {_THRESHOLD.format("decision", 0.5)} AS decision_threshold,
            {_THRESHOLD.format("review", 0.2)} AS review_threshold
        FROM walk JOIN nodes USING (tree_no, node_no) GROUP BY request_key
    )
)"""

_LOGGED_REQUESTS = "requests AS (SELECT request_id AS request_key, unnest(input_data) FROM inference_log)"

SERVING_FEATURES = f"""
WITH {_LOGGED_REQUESTS}, {_FEATURE_CTES}
SELECT request_key AS request_id, list(x ORDER BY place) AS features FROM feature_values GROUP BY request_key
"""

DEFAULT_DECISIONS = f"""
SELECT model_name, row_id, {_DECISION.format(decision=0.5, review=0.2)} FROM holdout_scores WHERE isfinite(probability)
"""

REQUEST_DECISIONS = f"""
WITH RECURSIVE {_LOGGED_REQUESTS}, {DECISION_CTES}
SELECT request_key AS request_id, (SELECT max(run_id) FROM run_files) AS run_id, * EXCLUDE (request_key) FROM decisions
"""

HISTORY_DECISIONS = f"""
WITH RECURSIVE {ENGINEERED_CTES}, requests AS (SELECT row_id AS request_key, * FROM counted), {DECISION_CTES}
SELECT row_id, trans_num, is_fraud, velocity_last_24h, decisions.* EXCLUDE (request_key)
FROM requests JOIN decisions USING (request_key)
"""
