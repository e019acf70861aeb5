"""Data skew handling: isolate hot keys that have too many rows for a single task."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, to_json

from riskloom.operators.joins import broadcast_if_small, lookup_join
from riskloom.sources.workspace import materialize

HOT_KEY_ROWS = 200_000

_SAMPLED_ROWS_PER_HOT_KEY = 100
_BYTES_PER_ROW = 32


class HotKeySplit(NamedTuple):
    ordinary: DataFrame
    hot: DataFrame | None


def split_hot_keys(
    df: DataFrame, key: str, hot_rows: int = HOT_KEY_ROWS
) -> HotKeySplit:
    """Split ``df`` into ordinary and hot keys, where a hot key has more than about ``hot_rows`` rows.

    ``hot`` is ``None`` if there are no hot keys. Null is treated as a key value.

    Row counts are estimated from a small sample of the key column. Sampling error only affects which
    output a key is routed to: all rows with the same key always end up in exactly one output.
    """
    sample_fraction = min(_SAMPLED_ROWS_PER_HOT_KEY / hot_rows, 1.0)
    sample_counts = df.select(key).sample(sample_fraction, seed=0).groupBy(key).count()
    hot_keys = sample_counts.where(col("count") > sample_fraction * hot_rows).select(
        key
    )
    size_bytes = hot_keys.agg(
        F.sum(octet_length(to_json(struct(key))) + _BYTES_PER_ROW)
    ).first()[0]
    if not size_bytes:
        return HotKeySplit(df, None)
    # Materialize the hot keys so that both joins use the same sample.
    hot_keys = broadcast_if_small(materialize(hot_keys, "hot_keys"), size_bytes)
    return HotKeySplit(
        *(lookup_join(df, hot_keys, [key], how) for how in ("left_anti", "left_semi"))
    )
