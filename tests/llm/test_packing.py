import zlib
from collections import Counter, defaultdict
from itertools import accumulate, combinations_with_replacement

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from riskloom.llm.packing_plan import (
    best_fit_decreasing,
    solve_pricing_problem,
    plan_sequences,
)
from riskloom.llm.queries import packed_pieces
from riskloom.llm.tokenizing import Vocabulary, tokenizer_file
from tests.llm.corpus import EDGE_CASE_ROWS, to_sorted_tuples
from tests.llm.test_token_files import get_reference_token_ids
from tests.support import make_table

BYTE_BPE_PATH = tokenizer_file("byte_bpe_50k.json")


def compute_expected_chunks(rows, capacity: int):
    doc_ids, texts = zip(*rows)
    for doc_id, ids in zip(doc_ids, get_reference_token_ids(BYTE_BPE_PATH, texts)):
        ids = np.array([*ids, 0], "<u4")
        ends = sorted(range(len(ids), 0, -capacity))
        for chunk_index, (start, end) in enumerate(zip([0, *ends], ends)):
            yield doc_id, chunk_index, start, end - start, ids[start:end].tobytes()


def build_packed_sequences(rows, capacity: int) -> dict[int, list]:
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        sequences[row.sequence_id].append(row)
    for chunks in sequences.values():
        *offsets, total_length = accumulate(
            (chunk.length for chunk in chunks), initial=0
        )
        assert (
            offsets == [chunk.offset for chunk in chunks] and total_length <= capacity
        )
    assert sorted(sequences) == list(range(len(sequences)))
    return sequences


@settings(max_examples=40, deadline=None, database=None)
@given(
    st.dictionaries(
        st.integers(1, 24), st.integers(1, 5) | st.integers(1, 10**12), min_size=1
    )
)
def test_plan_covers_length_histogram_exactly(histogram):
    plan = plan_sequences(histogram, 24)
    packed_counts = Counter()
    for pattern, num_sequences in plan.items():
        assert 0 < sum(pattern) <= 24 and num_sequences > 0
        packed_counts.update(
            {
                length: count * num_sequences
                for length, count in Counter(pattern).items()
            }
        )
    assert packed_counts == histogram
    assert plan.total() <= 1.002 * best_fit_decreasing(histogram, 24).total() + 1


def test_pricing_finds_optimal_pattern_for_each_length():
    prices = np.array([0, 0, 0.15, 0.35, 0, 0.5, 0, 0.8, 0, 0, 0, 0, 0])
    patterns = [
        p
        for n in range(1, 7)
        for p in combinations_with_replacement([2, 3, 5, 7], n)
        if sum(p) <= 12
    ]
    for length, best_pattern in zip(
        [2, 3, 5, 7], solve_pricing_problem(prices), strict=True
    ):
        assert length in best_pattern and sum(best_pattern) <= 12
        assert prices[list(best_pattern)].sum() == pytest.approx(
            max(prices[list(p)].sum() for p in patterns if length in p)
        )


def test_linear_program_solves_greedy_packing_worst_case():
    histogram = {51: 6000, 27: 6000, 26: 6000, 23: 12_000}
    assert best_fit_decreasing(histogram, 100).total() == 11_000
    assert plan_sequences(histogram, 100).total() <= 9002


def test_edge_case_rows_are_chunked_packed_and_assembled(odd_docs):
    packed_df = pack_pieces(
        split_into_pieces(odd_docs, Vocabulary(BYTE_BPE_PATH), 0, capacity=200),
        capacity=200,
    )
    rows = packed_df.collect()
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(
        compute_expected_chunks(EDGE_CASE_ROWS, 200)
    )
    expected = {
        sequence_id: b"".join(chunk.ids for chunk in chunks)
        for sequence_id, chunks in build_packed_sequences(rows, 200).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected


def test_duplicate_chunks_preserve_passthrough_columns(spark):
    chunks_df = make_table(
        spark,
        [(3, "a", "b", "c")] * 100,
        "length long, rank string, salt string, offset string",
    )
    rows = pack_pieces(chunks_df, 10).collect()
    assert len(build_packed_sequences(rows, 10)) == 34
    assert [(row.rank, row.salt) for row in rows] == [("a", "b")] * 100


def test_handles_empty_input_and_rejects_invalid_lengths(no_docs):
    assert (
        pack_pieces(split_into_pieces(no_docs, Vocabulary(BYTE_BPE_PATH), 0)).collect()
        == []
    )
    for length in (0, 11, None):
        with pytest.raises(ValueError):
            plan_sequences({length: 1}, 10)


def test_job_packs_within_one_sequence_of_lower_bound(spark, data_dir, sample_texts):
    rows = packed_pieces(spark, data_dir).collect()
    expected = [
        (*chunk[:4], zlib.crc32(chunk[4]))
        for chunk in compute_expected_chunks(sample_texts.items(), 2048)
    ]
    assert to_sorted_tuples(row[:5] for row in rows) == to_sorted_tuples(expected)
    assert (
        len(build_packed_sequences(rows, 2048))
        <= -(-sum(row.length for row in rows) // 2048) + 1
    )
