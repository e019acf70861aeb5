"""DuckDB SQL equivalents of the ``storage`` queries."""

from pyspark.sql.types import StringType

from riskloom.queries.common_sql import WHITE_SPACE, expand_template, nan_to_null
from riskloom.schemas import TRANSACTION_SCHEMA

_TEXT_COLUMNS = [
    field.name for field in TRANSACTION_SCHEMA if field.dataType == StringType()
]

RELOADED_ROWS = f"""
SELECT *, count(*) AS copies FROM (
    SELECT unnest(['json', 'parquet']) AS file_format, * FROM card_transactions
    UNION ALL
    SELECT 'csv', * REPLACE ({expand_template(f"nullif(trim(@, {WHITE_SPACE}), '') AS @", _TEXT_COLUMNS)}) FROM card_transactions
) GROUP BY ALL
"""

PAIRED_FEATURES_AND_LABELS = f"""
SELECT DISTINCT row_id, cc_num, {nan_to_null("amt")} AS amt, city_pop, unix_time, is_fraud FROM card_transactions
"""

_VERSION_CTES = """
objects AS (
    SELECT * FROM (
        SELECT *, unnest(regexp_extract(
            object_key, '^artifacts/([^/]+)/([0-9]{14})/([^/]*)', ['area', 'run_id', 'artifact_name']
        ))
        FROM artifact_objects
    ) WHERE run_id <> ''
),
versions AS (
    SELECT area, artifact_name, run_id, count(*) AS object_count, sum(size_bytes)::BIGINT AS total_bytes,
        max(modified_at) AS last_modified
    FROM objects WHERE artifact_name <> '' GROUP BY ALL
)"""

LATEST_ARTIFACTS = f"""
WITH {_VERSION_CTES}
SELECT area, artifact_name, run_id, concat_ws('/', 'artifacts', area, run_id, artifact_name) AS artifact_path,
    object_count, total_bytes
FROM versions QUALIFY run_id = max(run_id) OVER (PARTITION BY area)
"""

VERSION_HISTORY = f"""
WITH {_VERSION_CTES}
SELECT area, artifact_name, run_id,
    row_number() OVER (PARTITION BY area, artifact_name ORDER BY run_id DESC) AS version_no,
    object_count, total_bytes, last_modified
FROM versions WHERE artifact_name LIKE '%.csv' OR artifact_name LIKE '%.parquet'
"""

EXPIRED_RUNS = f"""
WITH {_VERSION_CTES}
SELECT area, run_id, count(*) AS object_count, sum(size_bytes)::BIGINT AS freed_bytes
FROM objects GROUP BY area, run_id QUALIFY row_number() OVER (PARTITION BY area ORDER BY run_id DESC) > 5
"""

MISSING_OUTPUTS = f"""
WITH {_VERSION_CTES},
expected AS (
    SELECT DISTINCT area, run_id, unnest(CASE area
        WHEN 'model_artifacts' THEN ['model.json']
        WHEN 'data_artifacts'
            THEN ['features.json', {expand_template("'@.csv', '@.parquet'", ["X_train", "X_test", "Y_train", "Y_test"])}]
    END) AS artifact_name
    FROM versions
)
SELECT area, run_id, artifact_name, CASE WHEN total_bytes IS NULL THEN 'absent' ELSE 'empty' END AS problem
FROM expected LEFT JOIN versions USING (area, run_id, artifact_name) WHERE coalesce(total_bytes, 0) = 0
"""
