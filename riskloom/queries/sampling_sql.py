"""DuckDB SQL equivalent of the only ``sampling`` query that involves no randomness."""

CLASS_WEIGHTS = """
SELECT *, CASE WHEN is_fraud = 1 THEN sum(1 - is_fraud) OVER () / sum(is_fraud) OVER () ELSE 1 END AS weight
FROM (SELECT DISTINCT row_id, is_fraud FROM card_transactions WHERE is_fraud IN (0, 1))
"""
