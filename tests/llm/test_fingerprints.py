import random
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, when

from riskloom.llm.fingerprints import (
    SketchConfig,
    compare_fingerprints,
    fingerprint_documents,
)
from riskloom.llm.queries import document_fingerprints
from tests.llm.corpus import EDGE_CASE_ROWS, generate_text
from tests.support import collect_as_dict, make_table

TEXT_VERSIONS_SCHEMA = "text string, later string"


def digests(text: str | None) -> set[int]:
    return set(
        SketchConfig().digests(pa.array([text or ""])).values.view("i8").tolist()
    )


def test_peeling_recovers_exact_paragraph_diff_at_any_size(spark):
    rng = random.Random(0)

    def generate_lines(size: int) -> str:
        return "\n".join(
            f"line {rng.randrange(size)}" for _ in range(rng.randint(0, size))
        )

    pairs = [
        (generate_lines(size), generate_lines(size))
        for size in (1, 3, 10, 50, 5000)
        for _ in range(20)
    ] + [(None, "a"), ("", None)]
    rows = fingerprint_documents(
        make_table(spark, pairs, TEXT_VERSIONS_SCHEMA).coalesce(1), ["later"], keep=[]
    ).collect()
    for (old, new), (_, diff) in zip(pairs, rows, strict=True):
        assert sorted(diff.removed) == sorted(digests(old) - digests(new))
        assert sorted(diff.added) == sorted(digests(new) - digests(old))
        old_counts, new_counts = (
            Counter((text or "").splitlines()) for text in (old, new)
        )
        union_size = (old_counts | new_counts).total()
        assert diff.likeness == pytest.approx(
            (old_counts & new_counts).total() / union_size if union_size else 1
        )
    assert (
        min(row.later.cells for row in rows) == 36
        and max(row.later.cells for row in rows) > 1000
    )


def test_stored_fingerprints_decode_small_diffs_and_return_null_for_large_diffs(spark):
    text = generate_text(20_000, 0)
    versions_df = make_table(
        spark,
        [
            (text, text + "\nAn added line."),
            (text, generate_text(20_000, 1)),
            ("a", None),
        ],
        TEXT_VERSIONS_SCHEMA,
    )
    fingerprints_df = fingerprint_documents(
        versions_df.coalesce(1), ["later"], keep=["text"]
    )
    fingerprints_df = fingerprints_df.withColumn(
        "new", when(col("text") != "a", col("later.fingerprint"))
    )
    small_diff, large_diff, deletion_diff = compare_fingerprints(
        fingerprints_df, "fingerprint", "new", keep=[]
    ).collect()
    assert (small_diff.removed, set(small_diff.added)) == (
        [],
        digests("An added line."),
    ) and small_diff.likeness > 0.99
    assert tuple(large_diff) == (None, None, None)
    assert (deletion_diff.likeness, set(deletion_diff.removed)) == (0, digests("a"))


def test_only_long_paragraphs_are_hashed_by_sentence():
    parts = SketchConfig(paragraph_bytes=10).paragraphs(b" A. B.\r\n\nOne! Two? Three")
    assert parts == [b"A. B.", b"One!", b"Two?", b"Three"]


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    rows = fingerprint_documents(odd_docs, keep=odd_docs.columns).collect()
    pairs = {((row.text or "").strip(), row.fingerprint) for row in rows}
    assert (
        len(rows) == len(EDGE_CASE_ROWS)
        and len({len(row.fingerprint) for row in rows}) == 1
    )
    assert (
        len(pairs) == len(dict(pairs)) == len({fingerprint for _, fingerprint in pairs})
    )
    assert fingerprint_documents(no_docs, ["source"]).collect() == []


def test_job_assigns_unique_fingerprint_per_distinct_text(
    spark, data_dir, sample_texts
):
    fingerprints = collect_as_dict(
        document_fingerprints(spark, data_dir), "doc_id", "fingerprint"
    )
    pairs = {(text, fingerprints[doc_id]) for doc_id, text in sample_texts.items()}
    assert (
        len(pairs) == len(set(sample_texts.values())) == len(set(fingerprints.values()))
    )
