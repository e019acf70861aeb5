"""Tests for secret scanning and masking. All credentials are fake."""

import random
import re
from hashlib import sha256

from pyspark.sql.functions import col

from riskloom.llm.queries import secret_findings
from riskloom.llm.secret_scan import mask_secrets, scan_secrets
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import get_final_plan

REFERENCE_PATTERNS = {
    "assign": (
        r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    "access": ("AKIA[A-Z0-9]+", 0, 20),
    "hex": ("[0-9a-f]+", 0, 24),
}
OWN_KEY = "Zq7Lm2Xw9Rt4Kp8Vn3Hs6Jy1Gu"
COPIED_KEY = "Mx5Tq8Wz2Nk7Pr4Ls9Vh3Gy6Ju"


def find_reference_spans(text: str) -> list[tuple[int, int, str]]:
    spans = [
        (*match.span(), kind)
        for kind, (pattern, group, min_length) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[0])


def scan_and_mask_secrets(spark, rows):
    docs_df = with_conflicting_columns(documents(spark, rows))
    findings_df = scan_secrets(docs_df, "source", "doc_id", keep=docs_df.columns)
    return findings_df.select(
        "doc_id",
        "text",
        "secrets",
        mask_secrets(col("text"), col("secrets")).alias("masked"),
    )


def test_spans_and_masks_match_brute_force_on_edge_case_rows(spark):
    rng = random.Random(0)
    fragments = [
        *" =:'\"\n🙂\ufeffzK",
        "token",
        "API_KEY",
        "toKen: ",
        "ſecret=",
        "AKIA",
        "A1" * 8,
        "0af" * 7,
        "abc",
    ]
    random_rows = [(n // 2, "".join(rng.choices(fragments, k=25))) for n in range(400)]
    rows = [*EDGE_CASE_ROWS, *random_rows, (1, "é token=abcdef" * 20_000)]
    findings_df = scan_and_mask_secrets(spark, rows + rows[-5:-1])
    results = findings_df.collect()
    assert to_sorted_tuples(row[:2] for row in results) == to_sorted_tuples(
        rows + rows[-5:-1]
    )
    for _, text, secrets, masked in results:
        pattern_spans = [
            (secret.start, secret.end, secret.kind)
            for secret in secrets
            if secret.kind != "key"
        ]
        assert sorted(pattern_spans) == sorted(find_reference_spans(text or ""))
        masked_positions = {
            position
            for secret in secrets
            for position in range(secret.value_start, secret.end)
        }
        unmasked_text = text and "".join(
            character
            for position, character in enumerate(text)
            if position not in masked_positions
        )
        assert (masked and masked.replace("[SECRET]", "")) == unmasked_text
    assert not re.search("Python|Pandas|MapInArrow", get_final_plan(findings_df))


def test_owner_count_distinguishes_examples_from_live_secrets(spark):
    rows = [
        *(
            (n, f"password=letmein123 and {COPIED_KEY}", f"owner{n % 5}")
            for n in range(10)
        ),
        *((n, f"token: 'a1b2c3d4' and {OWN_KEY}", "one owner") for n in range(10, 40)),
        *[(40, "secret=changeme", None)] * 20,
        (41, f"api_key={OWN_KEY}x", None),
    ]
    findings = {row.doc_id: row for row in scan_and_mask_secrets(spark, rows).collect()}

    def get_verdicts(doc_id: int) -> list[tuple]:
        return [
            (secret.kind, secret.owners, secret.repositories, secret.verdict)
            for secret in findings[doc_id].secrets
        ]

    assert (
        get_verdicts(0) == [("assign", 5, 10, "example")]
        and findings[0].masked == findings[0].text
    )
    assert get_verdicts(10) == [("assign", 1, 30, "live"), ("key", 1, 30, "live")]
    assert findings[10].masked == "token: '[SECRET]' and [SECRET]"
    assert get_verdicts(40) == [("assign", 1, 1, "weak")]
    assert get_verdicts(41) == [("assign", 1, 1, "live")]


def test_handles_empty_input(spark):
    assert scan_and_mask_secrets(spark, []).collect() == []


def test_job_reports_pattern_spans(spark, data_dir, sample_texts):
    def build_expected_row(doc_id: int, text: str) -> tuple:
        spans = find_reference_spans(text)
        serialized = ",".join(f"{kind}:{start}:{end}" for start, end, kind in spans)
        return (
            doc_id,
            *(serialized.count(kind) for kind in REFERENCE_PATTERNS),
            sha256(serialized.encode()).hexdigest(),
            serialized,
        )

    expected = (build_expected_row(*document) for document in sample_texts.items())
    assert to_sorted_tuples(
        row[:6] for row in secret_findings(spark, data_dir).collect()
    ) == to_sorted_tuples(expected)
