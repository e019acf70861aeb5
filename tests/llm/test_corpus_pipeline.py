import pytest

import corpus_pipeline
from riskloom.sources.tables import save_parquet
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.llm.test_packing import compute_expected_chunks, build_packed_sequences
from tests.support import make_table

# Deliberately corrupted texts that only the classifier can distinguish from prose, and a fake password.
LOW_QUALITY_DOCS = [
    (n, generate_text(60, n).replace(" ", "?? ")) for n in range(100, 130)
]
CLEAN = [(n, generate_text(20 + n % 30 * 20, n)) for n in range(200, 230)]
REPETITIVE_DOC = (300, f"{generate_text(63, 300)} " * 3)
DUPLICATE_DOCS = [(301, CLEAN[20][1]), (302, CLEAN[20][1] + " More.")]
DOC_WITH_SECRET = (303, generate_text(80, 303) + " password=k9Zr2mQ7 end.")


def write_input_tables(spark, folder, rows, labels) -> str:
    save_parquet(
        with_conflicting_columns(documents(spark, rows)).drop("a.b"),
        folder / "documents.parquet",
    )
    save_parquet(
        make_table(spark, labels, "doc_id long, quality int"), folder / "labels.parquet"
    )
    return folder.path


def test_each_stage_processes_previous_stage_output(spark, folder):
    labels = [(n, 0) for n, _ in LOW_QUALITY_DOCS[:20]] + [
        (n, 1) for n, _ in CLEAN[:20]
    ]
    input_dir = write_input_tables(
        spark,
        folder,
        [
            *EDGE_CASE_ROWS,
            *LOW_QUALITY_DOCS,
            *CLEAN,
            REPETITIVE_DOC,
            *DUPLICATE_DOCS,
            DOC_WITH_SECRET,
        ],
        labels,
    )
    docs_df = spark.read.parquet(f"{input_dir}/documents.parquet")
    stage_outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        previous_df = docs_df
        docs_df = save_parquet(stage(spark, docs_df, input_dir), folder / name)
        assert name == "packing" or docs_df.dtypes == previous_df.dtypes
        stage_outputs[name] = docs_df.collect()

    def get_retained_ids(stage: str) -> list[int]:
        return sorted(
            row.doc_id for row in stage_outputs[stage] if row.doc_id in range(100, 400)
        )

    clean_ids = [n for n, _ in CLEAN]
    assert get_retained_ids("quality_classifier") == [*clean_ids, 300, 301, 302, 303]
    assert get_retained_ids("quality_rules") == [*clean_ids, 301, 302, 303]
    assert (
        get_retained_ids("near_duplicates")
        == get_retained_ids("secret_scan")
        == [*clean_ids, 303]
    )

    (masked_row,) = set(stage_outputs["secret_scan"]) - set(
        stage_outputs["near_duplicates"]
    )
    assert masked_row.text == DOC_WITH_SECRET[1].replace(
        "k9Zr2mQ7", "[SECRET]"
    ) and masked_row.n_chars == len(masked_row.text)
    assert {value for row in stage_outputs["secret_scan"] for value in row[5:]} == {
        "extra"
    }
    expected = compute_expected_chunks(
        (row[:2] for row in stage_outputs["secret_scan"]), 2048
    )
    assert to_sorted_tuples(
        row[:5] for row in stage_outputs["packing"]
    ) == to_sorted_tuples(expected)
    assert build_packed_sequences(stage_outputs["packing"], 2048)


@pytest.mark.parametrize(
    "stage", [corpus_pipeline.mask_owned_secrets, corpus_pipeline.keep_good_by_rules]
)
def test_downstream_stages_handle_unfiltered_edge_case_rows(spark, odd_docs, stage):
    rows = stage(spark, odd_docs, "").collect()
    assert rows and set(rows) <= set(odd_docs.collect())


def test_pipeline_handles_empty_corpus(spark, folder):
    assert (
        corpus_pipeline.run(spark, write_input_tables(spark, folder, [], [])).collect()
        == []
    )
