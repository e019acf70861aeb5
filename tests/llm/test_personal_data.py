"""Tests for PII detection. All names, addresses and numbers are synthetic."""

import re
from hashlib import sha256
from itertools import pairwise, product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.crf import forward_backward, transition_counts, viterbi
from riskloom.llm.personal_data import (
    PATTERN_KINDS,
    SpanTagger,
    find_personal_data,
    pattern_spans,
)
from riskloom.llm.personal_data_examples import (
    create_examples_df,
    generate_synthetic_examples,
)
from riskloom.llm.queries import personal_data_findings
from tests.llm.corpus import EDGE_CASE_ROWS, documents, to_sorted_tuples

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
EDGE_CASE_FRAGMENTS = [
    *"a@._+ -(0🙂",
    "x@y.z",
    "1.2.",
    "256",
    "0025",
    "4111 1111 1111 1111",
    "+1555",
]


def find_reference_spans(text: str) -> list[tuple[int, int, str]]:
    def is_valid_match(kind: str, match: str) -> bool:
        digits = re.findall("[0-9]", match)
        luhn_digits = "".join(
            str(int(digit) * (1 + position % 2))
            for position, digit in enumerate(reversed(digits))
        )
        return (
            kind == "email"
            or kind == "ip"
            and max(map(int, match.split("."))) <= 255
            or kind == "card"
            and 12 <= len(digits) <= 19
            and sum(map(int, luhn_digits)) % 10 == 0
            or kind == "phone"
            and 9 <= len(digits) <= 15
        )

    matches = (
        (kind, match)
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
    )
    spans = [
        (*match.span(), kind)
        for kind, match in matches
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[0])


@pytest.fixture(scope="module")
def tagger(spark):
    return SpanTagger.fit(create_examples_df(spark))


def test_crf_inference_matches_exhaustive_path_enumeration():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 2, 2, 7, 8, 12])
    emissions = rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    best_tags = []
    marginals = np.zeros((12, 3))
    expected_counts = np.zeros((3, 3))
    for start, stop in filter(lambda bounds: bounds[0] < bounds[1], pairwise(offsets)):
        positions, paths = np.arange(start, stop), np.array(
            list(product(range(3), repeat=stop - start))
        )
        path_transition_counts = np.array(
            [transition_counts(path, np.array([0, len(path)]), 3) for path in paths]
        )
        weights = np.exp(
            emissions[positions, paths].sum(axis=1)
            + (path_transition_counts * transitions).sum(axis=(1, 2))
        )
        best_tags += paths[weights.argmax()].tolist()
        for path, counts, probability in zip(
            paths, path_transition_counts, weights / weights.sum()
        ):
            marginals[positions, path] += probability
            expected_counts += probability * counts
    assert viterbi(emissions, transitions, offsets).tolist() == best_tags
    for actual, expected in zip(
        forward_backward(emissions, transitions, offsets), (marginals, expected_counts)
    ):
        np.testing.assert_allclose(actual, expected)


@settings(max_examples=400, deadline=None, database=None)
@given(st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS), max_size=14))
def test_pattern_spans_match_reference_regexes(fragments):
    assert [span[:3] for span in pattern_spans("".join(fragments))] == sorted(
        find_reference_spans("".join(fragments))
    )


def test_long_character_runs_are_scanned_in_linear_time():
    assert pattern_spans("a" * 10**6 + " @ " + "1" * 10**5 + ".1.1.1") == []


def test_tagger_is_accurate_on_held_out_sentences(tagger):
    texts, spans = zip(*generate_synthetic_examples(1000, seed=99))
    expected = {
        (i, span["start"], span["end"], span["kind"])
        for i, text_spans in enumerate(spans)
        for span in text_spans
    }
    predicted = {
        (i, *span[:3])
        for i, text_spans in enumerate(tagger.tag(texts))
        for span in text_spans
    }
    assert len(expected & predicted) >= 0.95 * len(expected | predicted)


def test_tagger_detects_pii_missed_by_patterns(spark, tagger):
    text = (
        "🙂 Write to Dr. Jane Roe at jane@mail.example.org or call (415) 555-0134, please.\n"
        "Their SSN is 900-12-3456 and they live at 12 Maple Street. Version 3.11.2 came out on 2023-02-08."
    )
    assert find_personal_data(
        documents(spark, [(1, text)]), tagger, redact=True
    ).first().redacted == (
        "🙂 Write to Dr. [NAME] at [EMAIL] or call [PHONE], please.\n"
        "Their SSN is [IDENTITY] and they live at [ADDRESS]. Version 3.11.2 came out on 2023-02-08."
    )


def test_handles_edge_case_rows_and_empty_input(spark, tagger, odd_docs, no_docs):
    findings_df = find_personal_data(odd_docs, tagger, keep=odd_docs.columns).select(
        "doc_id", "spans"
    )
    assert to_sorted_tuples(findings_df.collect()) == to_sorted_tuples(
        (doc_id, []) for doc_id, _ in EDGE_CASE_ROWS
    )
    assert find_personal_data(no_docs, tagger).collect() == []
    assert tagger.tag(["", " "]) == [[], []]
    assert SpanTagger.fit(create_examples_df(spark, sentences=0)).tag(
        ["call 415-555-0134"]
    ) == [[]]


def test_job_preserves_pattern_spans_and_does_not_flag_prose(
    spark, data_dir, sample_texts
):
    rows = personal_data_findings(spark, data_dir).collect()
    assert sorted(row.doc_id for row in rows) == list(sample_texts)
    for row in rows:
        text = sample_texts[row.doc_id]
        expected = [
            f"{kind}:{start}:{end}" for start, end, kind in find_reference_spans(text)
        ]
        assert row.base_sha256 == sha256(",".join(expected).encode()).hexdigest()
        assert row[1:5] == tuple(
            sum(span.startswith(kind) for span in expected) for kind in PATTERN_KINDS
        )
        assert [span for span in row.spans.split(",") if span in expected] == expected
        assert bool(row.spans) == bool(
            expected or re.search("(?<![0-9a-f])[0-9]{16}(?![0-9a-f])", text)
        )
