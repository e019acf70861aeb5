"""Detect personal data (PII) using regexes with validators for standard formats and a trained tagger for the rest.

The tagger is a linear-chain conditional random field (CRF) over the words of a line. It uses the shape features
of a word and its two neighbours on either side to assign a BIO (beginning, inside, outside) label.
"""

from bisect import bisect_left
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from riskloom.llm.adam import run_adam
from riskloom.llm.batches import map_arrow_columns
from riskloom.llm.columns import text_or_empty
from riskloom.llm.crf import forward_backward, transition_counts, viterbi
from riskloom.llm.personal_data_examples import CUE_WORDS
from riskloom.llm.word_shapes import Words, tokenize_words

_CONTEXT_OFFSETS = (-2, -1, 0, 1, 2)
_FORBIDDEN_SCORE = -50.0
_SPANS_SCHEMA = (
    "spans array<struct<start: int, end: int, kind: string, by_pattern: boolean>>"
)


class Span(NamedTuple):
    start: int
    end: int
    kind: str
    by_pattern: bool


def _extract_digits(match: str) -> list[int]:
    return [int(character) for character in match if character.isdigit()]


def _is_ip(match: str) -> bool:
    return all(
        len(digits := octet.lstrip("0")) <= 3 and int(digits or 0) <= 255
        for octet in match.split(".")
    )


def _is_card(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


# Maps each PII kind to its regex, prefilter characters (a match contains at least one) and validator. A leftmost match
# starts at the start of a run or the end of the previous match; anchoring there avoids quadratic time on long runs.
_PATTERNS: dict[str, tuple[regex.Pattern, str, Callable[[str], bool]]] = {
    "email": (
        regex.compile(
            r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]+)+"
        ),
        "@",
        bool,
    ),
    "ip": (regex.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"), "0123456789", _is_ip),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9])++"), "0123456789", _is_card),
    "phone": (
        regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"),
        "+",
        lambda match: 9 <= len(_extract_digits(match)) <= 15,
    ),
}
PATTERN_KINDS = tuple(_PATTERNS)


def pattern_spans(text: str) -> list[Span]:
    """Return each kind's valid leftmost, non-overlapping matches, sorted by start. Different kinds may overlap."""
    return sorted(
        Span(*match.span(), kind, True)
        for kind, (pattern, prefilter_chars, is_valid) in _PATTERNS.items()
        if any(character in text for character in prefilter_chars)
        for match in pattern.finditer(text)
        if is_valid(match[0])
    )


@dataclass
class SpanTagger:
    """A CRF tagger with BIO labels: 0 is outside, ``2k + 1`` begins a ``kinds[k]`` span and ``2k + 2`` is inside one."""

    kinds: Sequence[str]
    cues: Mapping[str, str]
    features: dict[str, int]
    weights: np.ndarray
    transitions: np.ndarray

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        cues: Mapping[str, str] = CUE_WORDS,
        max_examples: int = 5000,
        l2_penalty: float = 0.1,
    ) -> "SpanTagger":
        """Fit by L2-regularized maximum likelihood on a DataFrame of ``text`` and ``spans`` (kind, start, end).

        At most ``max_examples`` rows are sampled by hash. Null ``spans`` are treated as empty, and training
        data with no spans produces a tagger that detects nothing.
        """
        shuffled_df = examples.select(
            text_or_empty("text").alias("text"), "spans"
        ).orderBy(xxhash64("text", "spans"))
        rows = shuffled_df.limit(max_examples).collect()
        words = tokenize_words([row.text for row in rows], cues)
        kinds = sorted({span.kind for row in rows for span in row.spans or ()})
        labels = np.zeros(len(words.forms), np.int64)
        for row, text_start in zip(rows, words.text_starts, strict=False):
            for span in row.spans or ():
                first_word = np.searchsorted(
                    words.ends, text_start + span.start, "right"
                )
                span_labels = labels[
                    first_word : np.searchsorted(words.starts, text_start + span.end)
                ]
                span_labels[:] = 2 * kinds.index(span.kind) + 2
                span_labels[:1] -= 1

        feature_names = sorted(
            {name for form_features in words.traits for name in form_features}
        )
        n_labels = 2 * len(kinds) + 1
        weights = np.zeros(
            (len(feature_names), len(_CONTEXT_OFFSETS), n_labels), np.float32
        )
        features = {name: idx for idx, name in enumerate(feature_names)}
        tagger = cls(
            kinds,
            cues,
            features,
            weights,
            np.where(_allowed_transitions(n_labels), np.float32(0), _FORBIDDEN_SCORE),
        )
        tagger._train(words, labels, l2_penalty)
        return tagger

    def tag(self, texts: Sequence[str]) -> list[list[Span]]:
        """Return the predicted spans for each text, with surrounding punctuation trimmed."""
        words = tokenize_words(texts, self.cues)
        emissions = self._emissions(
            self._known_traits(words),
            len(words.traits),
            map(words.forms_at, _CONTEXT_OFFSETS),
        )
        labels = viterbi(emissions, self.transitions, words.line_offsets)
        kind_ids = np.append((labels - 1) // 2, -1)
        is_continuation = np.append(labels % 2 == 0, False) & (
            kind_ids == np.roll(kind_ids, 1)
        )
        is_continuation[words.line_offsets] = False
        first_words, last_words = (
            np.flatnonzero((kind_ids >= 0) & ~np.roll(is_continuation, shift))
            for shift in (0, -1)
        )

        spans_by_text: list[list[Span]] = [[] for _ in texts]
        for first_word, last_word in zip(first_words, last_words, strict=True):
            text_idx = (
                np.searchsorted(words.text_starts, words.starts[first_word], "right")
                - 1
            )
            start, end = (
                int(offset - words.text_starts[text_idx])
                for offset in (words.starts[first_word], words.ends[last_word])
            )
            if trimmed := regex.search(
                r"[(+]?\w(?:.*\w)?", texts[text_idx], pos=start, endpos=end
            ):
                spans_by_text[text_idx].append(
                    Span(*trimmed.span(), self.kinds[kind_ids[first_word]], False)
                )
        return spans_by_text

    def _known_traits(self, words: Words) -> np.ndarray:
        """Return (form index, feature index) pairs as a two-row array, skipping features not seen in training."""
        pairs = [
            (form_idx, self.features[name])
            for form_idx, form_features in enumerate(words.traits)
            for name in form_features
            if name in self.features
        ]
        return np.array(pairs).T

    def _emissions(
        self,
        feature_pairs: np.ndarray,
        n_forms: int,
        context_forms: Iterable[np.ndarray],
    ) -> np.ndarray:
        form_scores = np.zeros((n_forms, *self.weights.shape[1:]), np.float32)
        np.add.at(form_scores, feature_pairs[0], self.weights[feature_pairs[1]])
        return sum(
            form_scores[:, context_idx].take(forms, axis=0)
            for context_idx, forms in enumerate(context_forms)
        )

    def _train(self, words: Words, labels: np.ndarray, l2_penalty: float) -> None:
        feature_pairs = self._known_traits(words)
        n_forms = len(words.traits)
        n_labels = len(self.transitions)
        context_forms = [words.forms_at(offset) for offset in _CONTEXT_OFFSETS]
        flat_indices = [
            (forms[:, None] * n_labels + np.arange(n_labels)).ravel()
            for forms in context_forms
        ]
        observed = transition_counts(labels, words.line_offsets, n_labels)

        def compute_gradients() -> tuple[np.ndarray, np.ndarray]:
            emissions = self._emissions(feature_pairs, n_forms, context_forms).astype(
                float
            )
            emission_grad, expected = forward_backward(
                emissions, self.transitions.astype(float), words.line_offsets
            )
            emission_grad[np.arange(len(labels)), labels] -= 1
            form_grads = [
                np.bincount(indices, emission_grad.ravel(), n_forms * n_labels).reshape(
                    n_forms, n_labels
                )
                for indices in flat_indices
            ]
            weight_grad = l2_penalty * self.weights.astype(float)
            np.add.at(
                weight_grad,
                feature_pairs[1],
                np.stack(form_grads, axis=1)[feature_pairs[0]],
            )
            return weight_grad, (
                expected - observed + l2_penalty * self.transitions
            ) * _allowed_transitions(n_labels)

        run_adam(
            [self.weights, self.transitions], compute_gradients, steps=60, rate=0.4
        )


def find_personal_data(
    docs: DataFrame,
    tagger: SpanTagger,
    keep: Iterable[str] = ("doc_id",),
    redact: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and the detected PII ``spans`` for each input row, without a shuffle.

    A span has ``start`` and ``end`` in code points, a ``kind`` and ``by_pattern``. All regex spans are kept,
    and tagger spans are added only if they overlap no regex span. A null or empty text has no spans.
    If ``redact`` is set, a ``redacted`` column holds the text with spans replaced by placeholders for their kinds.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)

    def detect_spans(column: pa.Array) -> tuple:
        texts = column.to_pylist()
        spans = list(
            map(
                _merge_spans,
                map(pattern_spans, texts),
                broadcast_tagger.value.tag(texts),
            )
        )
        return (spans, list(map(_redact_spans, texts, spans))) if redact else (spans,)

    return map_arrow_columns(
        docs,
        [text_or_empty(text_column)],
        detect_spans,
        f"{_SPANS_SCHEMA}, redacted string" if redact else _SPANS_SCHEMA,
        keep,
    )


def _allowed_transitions(n_labels: int) -> np.ndarray:
    """Return the mask of valid BIO transitions: an I label must follow a B or I label of the same kind."""
    from_label, to_label = np.indices((n_labels, n_labels))
    return (
        (to_label == 0)
        | (to_label % 2 == 1)
        | (from_label == to_label)
        | (from_label == to_label - 1)
    )


def _merge_spans(certain: list[Span], tagged: list[Span]) -> list[Span]:
    starts = [span.start for span in certain]
    max_ends = list(accumulate((span.end for span in certain), max, initial=0))
    return sorted(
        certain
        + [
            span
            for span in tagged
            if max_ends[bisect_left(starts, span.end)] <= span.start
        ]
    )


def _redact_spans(text: str, spans: list[Span]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += text[cursor : span.start], f"[{span.kind.upper()}]"
        cursor = max(cursor, span.end)
    return "".join(parts) + text[cursor:]
