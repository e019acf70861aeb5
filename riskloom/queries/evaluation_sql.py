"""DuckDB SQL equivalents of the ``evaluation`` queries."""

_CLASSIFICATION_METRICS = """coalesce(tp / nullif(tp + fp, 0), 0) AS precision, coalesce(tp / nullif(tp + fn, 0), 0) AS recall,
    coalesce(2 * tp / nullif(2 * tp + fp + fn, 0), 0) AS f1"""

_CONFUSION = """count(*) FILTER (probability >= {0} AND is_fraud = 1) AS tp,
    count(*) FILTER (probability >= {0} AND is_fraud = 0) AS fp,
    count(*) FILTER (probability < {0} AND is_fraud = 1) AS fn,
    count(*) FILTER (probability < {0} AND is_fraud = 0) AS tn"""

_SCORE_CTES = """
scores AS (
    SELECT *, sum(is_fraud) OVER falling::BIGINT AS frauds_above, count(*) OVER falling AS rows_above,
        sum(is_fraud) OVER (PARTITION BY model_name, holdout)::BIGINT AS frauds,
        rank() OVER (PARTITION BY model_name, holdout ORDER BY probability)
            + (count(*) OVER (PARTITION BY model_name, holdout, probability) - 1) / 2 AS mean_rank
    FROM holdout_scores WHERE isfinite(probability) AND is_fraud IN (0, 1)
    WINDOW falling AS (PARTITION BY model_name, holdout ORDER BY probability DESC)
)"""

MODEL_METRICS = f"""
WITH {_SCORE_CTES}
SELECT model_name, holdout, {_CONFUSION.format(0.5)}, (tp + tn) / count(*) AS accuracy, {_CLASSIFICATION_METRICS},
    (sum(mean_rank * is_fraud) - (tp + fn) * (tp + fn + 1) / 2) / nullif((tp + fn) * (fp + tn), 0) AS roc_auc,
    avg(frauds_above / rows_above) FILTER (is_fraud = 1) AS average_precision
FROM scores GROUP BY model_name, holdout
"""

_CURVE_CTES = f"""{_SCORE_CTES},
curve AS (
    SELECT DISTINCT model_name, probability AS threshold, frauds, frauds_above AS tp, rows_above - frauds_above AS fp,
        frauds - frauds_above AS fn, {_CLASSIFICATION_METRICS}
    FROM scores WHERE holdout = 'validation'
)"""

VALIDATION_CURVE = f"WITH {_CURVE_CTES} SELECT model_name, threshold, tp, fp, precision, recall FROM curve"

TUNED_THRESHOLDS = f"""
WITH {_CURVE_CTES}
SELECT model_name, CASE WHEN frauds = 0 THEN 0.5 ELSE threshold END AS decision_threshold,
    0.4 * decision_threshold AS review_threshold,
    CASE WHEN frauds = 0 THEN 'default' WHEN precision >= 0.7 THEN 'precision' ELSE 'f1' END AS chosen_by,
    precision, recall, f1
FROM curve
QUALIFY row_number() OVER (
    PARTITION BY model_name
    ORDER BY CASE WHEN precision >= 0.7 THEN recall END DESC NULLS LAST,
        CASE WHEN precision < 0.7 THEN f1 END DESC, threshold
) = 1
"""

_SWEEP_CTES = f"""{_SCORE_CTES},
sweep AS (
    SELECT *, row_number() OVER (PARTITION BY model_name, holdout ORDER BY f1 DESC, threshold_percent) = 1 AS is_best
    FROM (
        SELECT model_name, holdout, step::INTEGER AS threshold_percent, {_CONFUSION.format("step / 100")}, {_CLASSIFICATION_METRICS}
        FROM (SELECT *, unnest(range(1, 100)) AS step FROM scores) GROUP BY model_name, holdout, step
    )
)"""

F1_SWEEP = f"WITH {_SWEEP_CTES} SELECT * EXCLUDE (holdout, tn) FROM sweep WHERE holdout = 'validation'"

DEFAULT_VS_TUNED = f"""
WITH {_SWEEP_CTES},
tested AS (
    SELECT *, 'default' AS setting FROM sweep WHERE holdout = 'test' AND threshold_percent = 50
    UNION ALL
    SELECT *, 'tuned' FROM sweep t WHERE holdout = 'test' AND threshold_percent = coalesce((
        SELECT threshold_percent FROM sweep v
        WHERE v.model_name = t.model_name AND v.holdout = 'validation' AND v.is_best AND v.f1 > 0
    ), 50)
)
SELECT model_name, setting, threshold_percent / 100 AS threshold, tp, fp, fn, tn, precision, recall, f1 FROM tested
"""

CLASS_REPORT = f"""
WITH {_SCORE_CTES},
counts AS (SELECT model_name, {_CONFUSION.format(0.7)} FROM scores WHERE holdout = 'test' GROUP BY model_name),
classes AS (
    SELECT model_name, class_name, {_CLASSIFICATION_METRICS}, tp + fn AS support
    FROM (
        SELECT model_name, 'fraud' AS class_name, tp, fp, fn FROM counts
        UNION ALL SELECT model_name, 'legitimate', tn, fn, fp FROM counts
    )
)
SELECT * FROM classes
UNION ALL
SELECT model_name, 'macro_avg', avg(precision), avg(recall), avg(f1), sum(support)::BIGINT
FROM classes GROUP BY model_name
UNION ALL
SELECT model_name, 'weighted_avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
    sum(f1 * support) / sum(support), sum(support)::BIGINT
FROM classes GROUP BY model_name
"""

CLASS_DISTRIBUTION = """
SELECT holdout, CASE is_fraud WHEN 1 THEN 'fraud' WHEN 0 THEN 'legitimate' ELSE 'unlabelled' END AS class_name,
    count(*) AS row_count, (sum(count(*)) OVER (PARTITION BY holdout))::BIGINT AS holdout_rows,
    100 * row_count / holdout_rows AS percent
FROM (SELECT DISTINCT holdout, row_id, is_fraud FROM holdout_scores) GROUP BY holdout, class_name
"""

SCORE_HISTOGRAM = f"""
WITH {_SCORE_CTES}
SELECT model_name, step::INTEGER AS "percent", count(*) FILTER (is_fraud = 1) AS frauds,
    count(*) FILTER (is_fraud = 0) AS legitimate
FROM scores JOIN range(100) steps(step) ON probability >= step / 100 AND (probability < (step + 1) / 100 OR step = 99)
WHERE holdout = 'test' GROUP BY ALL
"""
