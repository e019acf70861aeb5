"""Tests for intermediate table cleanup, especially which tables must be preserved."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrame

from riskloom.session import run_concurrently
from riskloom.sources.files import Location
from riskloom.sources.tables import save_parquet
from riskloom.sources.workspace import (
    materialize,
    materialize_with_count,
    new_workspace,
    temporary_intermediates,
)


def is_stored(table: DataFrame) -> bool:
    return all(
        Location(table.sparkSession, file).exists() for file in table.inputFiles()
    )


@pytest.fixture
def intermediate(spark):
    return lambda: materialize(spark.range(3, numPartitions=1), "numbers")


def test_context_removes_only_its_own_intermediates(spark, intermediate):
    existing_df = intermediate()
    with temporary_intermediates():
        outer_df = intermediate()
        with temporary_intermediates():
            inner_dfs = run_concurrently(spark, [intermediate, intermediate])
        assert is_stored(outer_df) and not any(map(is_stored, inner_dfs))
        result_df = save_parquet(
            outer_df.union(existing_df), new_workspace(spark, "result")
        )
        with ThreadPoolExecutor(1) as pool:
            other_job_df = pool.submit(intermediate).result()
    assert not is_stored(outer_df)
    assert (
        all(map(is_stored, (existing_df, other_job_df, intermediate())))
        and result_df.count() == 6
    )


def test_context_removes_intermediates_on_exception(intermediate):
    with pytest.raises(TimeoutError), temporary_intermediates():
        table = intermediate()
        raise TimeoutError
    assert not is_stored(table)


@pytest.mark.parametrize("size", [0, 25])
def test_materialize_with_count_returns_written_row_count(spark, size):
    df, row_count = materialize_with_count(
        spark.range(100).where(f"id < {size}").distinct(), "numbers"
    )
    assert df.count() == row_count == size
