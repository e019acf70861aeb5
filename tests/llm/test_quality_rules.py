import random
import re
from collections import Counter

import pytest

from riskloom.llm.quality_rules import (
    POLICIES,
    RULES,
    STANDARD,
    rule_ablations,
    build_rule_ledger,
)
from riskloom.llm.queries import quality_rule_ablations, quality_rule_verdicts
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_as_dict, get_final_plan

BASE_METRICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def compute_reference_metrics(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    num_symbols = len(re.findall("[#*$%&|<>]", text))
    return (
        len(words),
        sum(map(len, words)),
        num_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


def test_metrics_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(0)
    fragments, weights = ["a ", "b ", "a\n", "🙂#", "\x0b", "\r\n", "\u00a0", "&&<"], [
        20,
        8,
        5,
        1,
        1,
        1,
        1,
        1,
    ]
    rows = EDGE_CASE_ROWS + [
        (n, "".join(rng.choices(fragments, weights, k=n % 40))) for n in range(300)
    ]
    docs_df = with_conflicting_columns(documents(spark, rows))
    metrics_df = build_rule_ledger(docs_df, keep=docs_df.columns).select(
        "doc_id", *BASE_METRICS
    )
    assert to_sorted_tuples(metrics_df.collect()) == to_sorted_tuples(
        (doc_id, *compute_reference_metrics(text or "")) for doc_id, text in rows
    )


def test_each_rule_flags_its_violation_and_accepts_prose(spark):
    words = generate_text(60, 0).split()
    failing_texts = {
        "too_few_words": " ".join(words[:9]),
        "repeated_phrases": " ".join(words + words[:8]),
        "many_symbols": " | ".join(words),
        "repeated_lines": " ".join(words) + "\nyes" * 4,
        "odd_word_length": " ".join(word * 9 for word in words),
        "few_letters": " ".join(map(str, range(100, 160))),
        "shouting": " ".join(words).upper(),
        "stuttering": " ".join(f"{word} {word}" for word in words),
        "only_bullets": "\n".join(f"- {word}" for word in words),
        "cut_off_lines": "...\n".join(words),
        "too_short_for_prose": " ".join(words[:49]),
        "too_long_for_prose": generate_text(100_001, 0),
    }
    assert list(failing_texts) == [rule.name for rule in RULES]
    docs_df = documents(
        spark, [*enumerate(failing_texts.values()), (-1, generate_text(60, 0))]
    )
    failure_masks = collect_as_dict(
        build_rule_ledger(docs_df), "doc_id", "failure_bits"
    )
    assert failure_masks.pop(-1) == 0
    assert all(mask >> bit & 1 for bit, mask in failure_masks.items())


def test_filter_computes_metrics_once_without_shuffle_or_python_udfs(spark, data_root):
    docs_df = spark.read.parquet(str(data_root / "sf0.001" / "documents.parquet"))
    plan = get_final_plan(build_rule_ledger(docs_df).where(STANDARD.keeps()))
    assert plan.count("regexp_extract_all") == 1 and not re.search(
        "Exchange|Python|Arrow", plan
    )


def test_handles_empty_input_and_rejects_duplicate_rule_bits(no_docs):
    assert (
        build_rule_ledger(no_docs).collect()
        == rule_ablations(build_rule_ledger(no_docs)).collect()
        == []
    )
    with pytest.raises(ValueError):
        build_rule_ledger(no_docs, rules=[RULES[0], RULES[0]])


def test_jobs_match_brute_force(spark, data_dir, sample_texts):
    rows = quality_rule_verdicts(spark, data_dir).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        doc_id: compute_reference_metrics(text) for doc_id, text in sample_texts.items()
    }
    for row in rows:
        assert row.base_failed == (
            row.n_words < 10 or 100 * row.n_repeat_words > 20 * row.n_words
        )
        assert not (row.base_failed and row.kept)

    def get_passing_word_counts(rules) -> list[int]:
        return [
            row.n_words
            for row in rows
            if not any(row.failure_bits >> rule.bit & 1 for rule in rules)
        ]

    expected = []
    for policy in POLICIES:
        for rule in policy.rules:
            baseline = get_passing_word_counts(policy.rules)
            ablated = get_passing_word_counts(set(policy.rules) - {rule})
            deltas = len(ablated) - len(baseline), sum(ablated) - sum(baseline)
            expected.append(
                (
                    policy.version,
                    rule.name,
                    len(baseline),
                    len(rows) - len(get_passing_word_counts([rule])),
                    *deltas,
                )
            )
    assert to_sorted_tuples(
        quality_rule_ablations(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)
