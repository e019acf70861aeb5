import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.alignment import has_common_subsequence, banded_lcs_length
from riskloom.llm.components import connected_components
from riskloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    cluster_near_duplicates,
)
from riskloom.llm.order_minhash import OrderMinHash, word_hashes
from riskloom.llm.queries import duplicate_classes
from riskloom.session import session_settings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples, generate_text
from tests.support import collect_as_dict, get_final_plan, make_table

SEQUENCES = st.lists(st.integers(0, 3), max_size=25)


def compute_lcs_length(left, right, max_lag=10**9, max_lead=10**9) -> int:
    left, lcs_lengths = np.array(left, np.int64), np.zeros(len(left) + 1, np.int64)
    for i, item in enumerate(right):
        offsets = np.arange(len(left)) - i
        is_match = (left == item) & (offsets >= -max_lag) & (offsets <= max_lead)
        lcs_lengths[1:] = np.maximum.accumulate(
            np.maximum(lcs_lengths[1:], lcs_lengths[:-1] + is_match)
        )
    return int(lcs_lengths[-1])


def find_connected_components(nodes, edges) -> dict[int, int]:
    components = {node: node for node in nodes}
    for edge in edges:
        min_label, max_label = sorted(components[node] for node in edge)
        components = {
            node: min_label if label == max_label else label
            for node, label in components.items()
        }
    return components


def cluster_by_brute_force(texts: dict[int, str]) -> dict[int, int]:
    words = {doc_id: text.lower().split() for doc_id, text in texts.items()}
    shingles = {
        doc_id: [hash(tuple(tokens[i : i + 5])) for i in range(max(len(tokens) - 4, 1))]
        for doc_id, tokens in words.items()
    }
    inverted_index = defaultdict(list)
    overlap_counts = Counter()
    for doc_id, doc_shingles in shingles.items():
        for shingle, count in Counter(doc_shingles).items():
            for occurrence in range(count):
                inverted_index[shingle, occurrence].append(doc_id)
    for doc_ids in inverted_index.values():
        overlap_counts.update(combinations(doc_ids, 2))

    def meets_threshold(overlap: int, pair: tuple[int, int]) -> bool:
        return 5 * overlap >= 4 * (
            sum(len(shingles[doc_id]) for doc_id in pair) - overlap
        )

    candidates = (
        pair for pair, count in overlap_counts.items() if meets_threshold(count, pair)
    )
    return find_connected_components(
        texts,
        (
            pair
            for pair in candidates
            if meets_threshold(compute_lcs_length(*map(shingles.get, pair)), pair)
        ),
    )


def apply_random_edits(text: str, num_edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randint(0, 1)] = [f"new{rng.random()}"][
            : rng.randint(0, 1)
        ]
    return " ".join(words)


@settings(max_examples=300, deadline=None, database=None)
@given(SEQUENCES, SEQUENCES, st.integers(0, 6), st.integers(0, 6))
def test_banded_lcs_matches_full_dp_table(left, right, max_lag, max_lead):
    assert banded_lcs_length(left, right, max_lag, max_lead) == compute_lcs_length(
        left, right, max_lag, max_lead
    )
    lcs_length = compute_lcs_length(left, right)
    assert has_common_subsequence(np.array(left), np.array(right), lcs_length)
    assert not has_common_subsequence(np.array(left), np.array(right), lcs_length + 1)


def test_band_widens_to_cover_large_offset():
    assert has_common_subsequence(np.arange(9000), np.arange(900, 9900), 8100)


def test_minhash_collision_rate_reflects_similarity_and_order():
    minhash = OrderMinHash(bands=2000)
    lines = [generate_text(100, seed) for seed in range(10)]

    def compute_collision_rate(other_lines: list[str]) -> float:
        left_keys, right_keys = (
            minhash.keys(minhash.shingles(word_hashes(" ".join(text))))
            for text in (lines, other_lines)
        )
        return (left_keys == right_keys).mean()

    assert abs(compute_collision_rate(lines[:8]) - 0.8**4) < 0.04
    assert compute_collision_rate(lines[::-1]) < 0.01


def test_connected_components_handles_path_and_star_exceeding_task_limit(spark):
    edges = (
        [(n, n + 1) for n in range(60)]
        + [(100, n) for n in range(101, 160)]
        + [(200, 201), (201, 200), (202, 202)]
    )
    roots = collect_as_dict(
        connected_components(make_table(spark, edges, "a long, b long"), 40),
        "node",
        "root",
    )
    min_node_by_root = {
        root: node for node, root in sorted(roots.items(), reverse=True)
    }
    nodes = {node for edge in edges for node in edge}
    assert {
        node: min_node_by_root[root] for node, root in roots.items()
    } == find_connected_components(nodes, edges)


def test_threshold_is_exact_and_swapped_halves_are_not_duplicates(spark):
    words = generate_text(104, 1).split()
    other_words = generate_text(104, 2).split()
    texts = [
        words,
        words[:84],
        other_words,
        other_words[:83],
        other_words[52:] + other_words[:52],
        [word.upper() for word in words],
    ]
    clusters_df = cluster_near_duplicates(
        documents(spark, enumerate(map(" ".join, texts)))
    )
    assert collect_as_dict(clusters_df, "doc_id", "class_id") == {
        0: 0,
        1: 0,
        2: 2,
        3: 3,
        4: 4,
        5: 0,
    }


def test_skewed_buckets_do_not_miss_duplicates(spark):
    rng = random.Random(0)
    variants = [generate_text(150, 0)]
    prefix = generate_text(100, 1)
    while len(variants) < 150:
        variants.append(
            apply_random_edits(rng.choice(variants), rng.choice([1, 2, 5, 6]), rng)
        )
    prefixed_texts = [
        f"{prefix} {generate_text(rng.randint(5, 30), seed)}" for seed in range(10, 70)
    ]
    texts = dict(
        enumerate(
            [
                *variants,
                *prefixed_texts,
                *(apply_random_edits(text, 2, rng) for text in prefixed_texts),
                *[variants[0]] * 100,
            ]
        )
    )
    clusters_df = cluster_near_duplicates(
        documents(spark, texts.items()), NearDuplicateConfig(block_texts=3)
    )
    assert collect_as_dict(clusters_df, "doc_id", "class_id") == cluster_by_brute_force(
        texts
    )


def test_handles_edge_case_rows(odd_docs):
    clusters = cluster_near_duplicates(odd_docs).collect()
    assert to_sorted_tuples(clusters) == to_sorted_tuples(
        (doc_id, doc_id if text and text.strip() else 3)
        for doc_id, text in EDGE_CASE_ROWS
    )


def test_deduplication_keeps_one_row_per_cluster_with_all_columns(odd_docs):
    deduplicated_df = drop_near_duplicates(odd_docs)
    assert deduplicated_df.columns == odd_docs.columns
    expected = {
        (doc_id, text)
        for doc_id, text in EDGE_CASE_ROWS
        if doc_id == 3 or text and text.strip()
    }
    assert to_sorted_tuples(
        deduplicated_df.select("doc_id", "text").collect()
    ) == to_sorted_tuples(expected)


def test_duplicate_rows_are_partially_aggregated_before_shuffle(spark):
    docs_df = documents(
        spark, [(1, generate_text(40, 1))] * 300 + [(2, generate_text(40, 2))]
    )
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        deduplicated_df = drop_near_duplicates(docs_df)
        assert sorted(row.doc_id for row in deduplicated_df.collect()) == [1, 2]
        assert re.search(
            r"Exchange hashpartitioning\(key#.*\n.*partial_first\(row#",
            get_final_plan(deduplicated_df),
        )


def test_handles_empty_input(no_docs):
    assert cluster_near_duplicates(no_docs).collect() == []


def test_job_matches_brute_force(spark, data_dir, sample_texts):
    assert collect_as_dict(
        duplicate_classes(spark, data_dir), "doc_id", "class_id"
    ) == cluster_by_brute_force(sample_texts)
