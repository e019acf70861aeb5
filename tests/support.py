"""Test helpers for comparing DataFrames and computing brute-force reference results."""

import io
import math
from collections.abc import Iterable, Sequence
from contextlib import redirect_stdout
from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def make_table(
    spark: SparkSession,
    rows: Iterable[Sequence | dict],
    schema_or_ddl: StructType | str,
) -> DataFrame:
    schema = (
        StructType.fromDDL(schema_or_ddl)
        if isinstance(schema_or_ddl, str)
        else schema_or_ddl
    )
    row_dicts = [
        row if isinstance(row, dict) else dict(zip(schema.names, row, strict=True))
        for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(row_dicts, to_arrow_schema(schema)), schema
    )


def records(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def to_pandas(df: DataFrame) -> pd.DataFrame:
    return df.toArrow().to_pandas()


def get_final_plan(df: DataFrame) -> str:
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue().partition("== Initial Plan ==")[0]


def collect_as_dict(df: DataFrame, key_col: str, value_col: str) -> dict:
    pairs = df.select(key_col, value_col).collect()
    assert len(dict(pairs)) == len(pairs), f"{key_col} is not unique"
    return dict(pairs)


def run_sql(sql: str, data_dir: str, **tables) -> list[dict]:
    """Run DuckDB SQL over the Parquet tables in ``data_dir`` and the given Arrow tables, which take precedence."""
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            if file.stem not in tables:
                connection.read_parquet(str(file)).create_view(file.stem)
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(sql).to_arrow_table().to_pylist()


def assert_same_rows(actual: Sequence[dict], expected: Sequence[dict]) -> None:
    """Assert that rows and column order match, ignoring row order and comparing floats with a tolerance."""
    assert len(actual) == len(expected)
    if actual:
        assert list(actual[0]) == list(expected[0])
    for row, expected_row in zip(
        sorted(actual, key=_sort_key), sorted(expected, key=_sort_key)
    ):
        mismatches = {
            col: (row[col], expected_row[col])
            for col in row
            if not _values_match(row[col], expected_row[col], col)
        }
        assert not mismatches, f"{mismatches} in {row}"


def roc_auc(labels: Iterable[int], scores: Iterable[float]) -> float:
    """Compute ROC AUC as the fraction of correctly ranked fraud/legitimate pairs, counting ties as half."""
    labels = np.array(list(labels))
    scores = np.array(list(scores))
    return float(
        (np.sign(scores[labels == 1, None] - scores[None, labels == 0]).mean() + 1) / 2
    )


def f1(labels: pd.Series, predictions: pd.Series) -> float:
    return 2 * (labels & predictions).sum() / max(labels.sum() + predictions.sum(), 1)


def compute_pairwise_distances(
    pdf: pd.DataFrame, continuous_cols: Sequence[str], nominal_cols: Sequence[str]
) -> pd.DataFrame:
    """Return the pairwise distance matrix indexed by ``row_id``, with infinity on the diagonal."""
    pdf = pdf.sort_values("row_id")
    continuous = pdf[list(continuous_cols)].to_numpy(float)
    nominal = pdf[list(nominal_cols)].to_numpy()
    squared_distances = ((continuous[:, None] - continuous[None]) ** 2).sum(axis=2)
    squared_distances += np.median(continuous.std(axis=0)) ** 2 * (
        nominal[:, None] != nominal[None]
    ).sum(axis=2)
    np.fill_diagonal(squared_distances, np.inf)
    return pd.DataFrame(
        np.sqrt(squared_distances),
        index=pdf.row_id.to_numpy(),
        columns=pdf.row_id.to_numpy(),
    )


def find_exact_neighbours(distances: pd.DataFrame, k: int = 5) -> list[dict]:
    return [
        {
            "row_id": row_id,
            "neighbour_rank": rank,
            "neighbour_row_id": neighbour_id,
            "distance": distance,
        }
        for row_id, row_distances in distances.iterrows()
        for rank, (neighbour_id, distance) in enumerate(
            row_distances.sort_values(kind="stable").head(k).items(), start=1
        )
        if math.isfinite(distance)
    ]


def _values_match(actual, expected, column: str) -> bool:
    if isinstance(actual, list) and isinstance(expected, list):
        return len(actual) == len(expected) and all(
            _values_match(*pair, column) for pair in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        # Confidence is rounded to two decimals, and ties may round in either direction.
        tolerance = 0.0100001 if column == "confidence" else 1e-9
        return math.isclose(actual, expected, rel_tol=1e-7, abs_tol=tolerance) or (
            math.isnan(actual) and math.isnan(expected)
        )
    return actual == expected and type(actual) is type(expected)


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, (float, list))
    ]
    return exact_values, [
        f"{value:.6g}" for value in row.values() if isinstance(value, float)
    ]
