import zlib

import numpy as np
import pytest
from pyspark.sql.functions import coalesce, col, when

from riskloom.llm.network import Network, fit_temperature
from riskloom.llm.quality_model import QualityModel
from riskloom.llm.queries import quality_scores
from riskloom.llm.random_indexing import (
    DIMENSIONS,
    context_sums,
    pool_word_vectors,
    word_vectors,
)
from riskloom.sources.tables import load
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, make_table, roc_auc

LABEL_SCHEMA = "doc_id long, quality int"


def test_words_with_shared_context_have_similar_vectors():
    sentences = [b"my %s eats" % pet for pet in (b"fox", b"dog")] + [
        b"one tax rises",
        generate_text(500, 0).encode(),
    ]
    vectors = word_vectors(context_sums(sentences * 3))
    fox, dog, tax = (
        pool_word_vectors(word, vectors)[:DIMENSIONS]
        for word in (b"fox", b"dog", b"tax")
    )
    assert fox @ dog > 0.9 > 0.5 > fox @ tax


def test_hidden_layer_learns_nonlinear_decision_boundary():
    inputs = np.random.default_rng(0).normal(size=(3000, 2))
    labels = (inputs.prod(axis=1) > 0).astype(float)
    network = Network.fit(inputs[:2000], labels[:2000])
    assert ((network.probabilities(inputs[2000:]) > 0.5) == labels[2000:]).mean() > 0.95


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = rng.normal(0, 2, 20_000)
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-logits))).astype(float)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)


def test_saved_model_trained_on_dirty_labels_scores_edge_case_rows(spark, folder):
    # Deliberately corrupted text is the negative class.
    examples = [
        (
            n,
            (
                generate_text(40, n)
                if n % 2
                else generate_text(40, n).upper().replace(" ", "!! ")
            ),
        )
        for n in range(100, 160)
    ]
    labels = [(n, n % 2) for n, _ in examples[:40]] * 2
    labels += [(None, 1), (7, 0), (3, None), (4, 9), (5, 0), (5, 1), (999, 1)]
    docs_df = with_conflicting_columns(documents(spark, EDGE_CASE_ROWS + examples))
    QualityModel.fit(
        docs_df, make_table(spark, labels, LABEL_SCHEMA), max_examples=30
    ).save(folder / "model.npz")
    rows = (
        QualityModel.load(folder / "model.npz")
        .score(docs_df, docs_df.columns)
        .collect()
    )
    assert len(rows) == len(EDGE_CASE_ROWS + examples) and all(
        0 <= row.score <= 1 for row in rows
    )
    scores = {(row.text or "", row.score) for row in rows}
    assert len(scores) == len(dict(scores))
    assert all((dict(scores)[text] >= 0.5) == n % 2 for n, text in examples[40:])


def test_scores_default_to_half_without_training_data(spark, odd_docs, no_docs):
    model = QualityModel.fit(no_docs, make_table(spark, [], LABEL_SCHEMA))
    assert {row.score for row in model.score(odd_docs).collect()} == {0.5}
    assert model.score(no_docs).collect() == []


def test_job_is_accurate_on_held_out_set_without_label_leakage(
    spark, data_dir, tmp_path
):
    rows = quality_scores(spark, data_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 3 == 1) for row in rows
    )
    labels = collect_as_dict(load(spark, data_dir, "labels"), "doc_id", "quality")
    held_out = [row for row in rows if row.held_out and row.doc_id in labels]
    assert (
        roc_auc(
            (labels[row.doc_id] for row in held_out), (row.score for row in held_out)
        )
        > 0.95
    )
    assert np.mean([row.predicted == labels[row.doc_id] for row in held_out]) > 0.97

    flipped_label = when(
        col("doc_id").isin([row.doc_id for row in held_out]), 1 - col("quality")
    )
    modified_labels_df = load(spark, data_dir, "labels").withColumn(
        "quality", coalesce(flipped_label, "quality")
    )
    modified_labels_df.write.parquet(str(tmp_path / "labels.parquet"))
    docs_df = load(spark, data_dir, "documents").select("doc_id", "text")
    docs_df.repartition(3).write.parquet(str(tmp_path / "documents.parquet"))
    rerun_scores = collect_as_dict(
        quality_scores(spark, str(tmp_path)), "doc_id", "score"
    )
    assert rerun_scores == pytest.approx({row.doc_id: row.score for row in rows})
