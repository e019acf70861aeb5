"""Tests for shuffle volume and output compression in payment exports."""

import re

import pytest

from riskloom.operators.dedup import (
    deduplicate_with_counts,
    deduplicate_sparse_with_counts,
)
from riskloom.plans.preparation import prepare_source, refresh
from riskloom.queries import storage
from riskloom.sources.tables import read_table, table_location
from tests.support import assert_same_rows, get_final_plan, make_table, records


@pytest.mark.parametrize("most_ids", [0, 100])
def test_sparse_deduplication_matches_standard_deduplication(spark, most_ids):
    rows = [
        ("a", 1, "x"),
        ("b", 1, "x"),
        ("a", 2, "x"),
        ("a", 2, "x"),
        ("a", 2, None),
        ("b", 2, "x"),
    ]
    rows += [
        ("a", None, "x"),
        ("a", None, "x"),
        ("b", None, "y"),
        (None, 3, "z"),
        (None, 3, "z"),
    ]
    df = make_table(spark, rows, "source string, row_id bigint, text string")
    assert_same_rows(
        records(deduplicate_sparse_with_counts(df, "row_id", ["source"], most_ids)),
        records(deduplicate_with_counts(df)),
    )


def test_export_compresses_json_and_shuffles_only_duplicate_payments(
    spark, awkward_dir, folder, monkeypatch
):
    monkeypatch.setattr(storage, "new_workspace", lambda *_: folder)
    plan = get_final_plan(storage.export_and_reload_transactions(spark, awkward_dir))

    assert re.search(r"Exchange hashpartitioning.*Filter.*_repeats", plan, re.DOTALL)
    assert {file.path[-8:] for file in (folder / "transactions.json").data_files()} == {
        ".json.gz"
    }


def test_scheduled_run_compresses_csv_losslessly_and_is_reused(
    spark, awkward_dir, folder
):
    source = table_location(spark, awkward_dir, "card_transactions")
    run = refresh(source, folder).run
    csv_dir = run.folder / "X_train.csv"
    parquet_df = read_table(run.folder / "X_train.parquet")

    assert {file.path[-7:] for file in csv_dir.data_files()} == {".csv.gz"}
    assert_same_rows(
        records(read_table(csv_dir, parquet_df.schema)), records(parquet_df)
    )
    assert prepare_source(source, folder).run_id == run.run_id
