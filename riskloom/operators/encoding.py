"""Encode categorical and numeric columns as indexes, indicators and cohort codes."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    coalesce,
    col,
    concat,
    count,
    desc,
    lit,
    octet_length,
)

from riskloom.functions.binning import COHORTS, Bin, bin_code, bin_name
from riskloom.functions.numbers import flag
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.ordering import number_within
from riskloom.sources.files import Location

_ENCODER_SCHEMA = (
    "column_name string, label string, label_index int, label_count bigint"
)
_ENCODER_ROW_BYTES = 48


def fit_encoders(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per ``column_name`` and non-null ``label``, indexed from 0 by descending count, then by label.

    The encoders remain a DataFrame because a dirty column can have unbounded cardinality.
    """
    string_df = df.select(*(col(name).cast("string") for name in columns))
    labels = string_df.unpivot([], list(columns), "column_name", "label").dropna()
    label_counts = labels.groupBy("column_name", "label").agg(
        count("*").alias("label_count")
    )
    indexed = number_within(
        label_counts, ["column_name"], [desc("label_count"), "label"], "label_index"
    )
    return indexed.select(
        "column_name", "label", col("label_index").cast("int"), "label_count"
    )


def save_encoders(encoders: DataFrame, location: Location) -> DataFrame:
    """Write the encoders to Parquet, partitioned by ``column_name``, and read them back."""
    encoders.write.partitionBy("column_name").parquet(location.path)
    return load_encoders(location)


def load_encoders(location: Location) -> DataFrame:
    encoders = location.spark.read.schema(_ENCODER_SCHEMA).parquet(location.path)
    return encoders.select("column_name", "label", "label_index", "label_count")


def one_hot_encode(
    df: DataFrame, encoders: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add ``<column>_index`` and ``<column>_vector``. Null and unseen labels map to an extra last index."""
    stats = encoders.groupBy("column_name").agg(
        count("*"), F.sum(octet_length("label") + _ENCODER_ROW_BYTES)
    )
    sizes = {
        name: (num_labels, size_bytes)
        for name, num_labels, size_bytes in stats.collect()
    }
    zero = lit(0)
    for name in columns:
        num_labels, size_bytes = sizes.get(name, (0, 0))
        encoder = encoders.where(col("column_name") == name).select(
            col("label").alias(name), "label_index"
        )
        index = coalesce("label_index", lit(num_labels))
        vector = concat(
            array_repeat(zero, index),
            array(lit(1)),
            array_repeat(zero, num_labels - index),
        )
        joined = df.join(broadcast_if_small(encoder, size_bytes), name, "left")
        df = joined.select(
            *df.columns, index.alias(f"{name}_index"), vector.alias(f"{name}_vector")
        )
    return df


def indicator_columns(vocabulary: Mapping[str, Sequence[str]]) -> dict[str, Column]:
    """Build a ``<column>_<label>`` indicator for each known label: 1 on an exact match, otherwise 0."""
    return {
        f"{name}_{label}": flag(col(name) == label)
        for name, labels in vocabulary.items()
        for label in labels
    }


def cohort_code_columns(
    cohorts: Mapping[str, Sequence[Bin]] = COHORTS,
) -> dict[str, Column]:
    """Return cohort code expressions keyed by model feature name, ``<column>_binned``."""
    return {
        f"{name}_binned": bin_code(col(name), bins) for name, bins in cohorts.items()
    }


def bin_columns(
    df: DataFrame, cohorts: Mapping[str, Sequence[Bin]] = COHORTS
) -> DataFrame:
    """Replace each column with its cohort name (``<column>_binned``) and code (``<column>_code``)."""
    binned_columns = {}
    for name, bins in cohorts.items():
        binned_columns[f"{name}_binned"] = bin_name(col(name), bins)
        binned_columns[f"{name}_code"] = bin_code(col(name), bins)
    return df.withColumns(binned_columns).drop(*cohorts)
