"""Rule-based quality filtering using only built-in Spark SQL functions.

One pass over the texts builds a ledger of each document's metrics and a bitmask of the rules it fails.
Policies are versioned rule sets. They can be applied, and their rules ablated, without rereading the texts.
"""

from collections.abc import Callable, Iterable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    col,
    concat_ws,
    get,
    inline,
    least,
    lit,
    regexp_extract_all,
    regexp_replace,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.columns import passthrough_columns, let, text_or_empty

_WHITESPACE_CHARS = r"\x20\x09-\x0D"


@dataclass(frozen=True)
class Rule:
    """A quality check on a document's metrics. Persisted ledgers depend on its ``bit``, so never reuse one."""

    bit: int
    name: str
    fails: Callable[[Column], Column]


RULES = (
    Rule(0, "too_few_words", lambda m: m.n_words < 10),
    Rule(1, "repeated_phrases", lambda m: 100 * m.n_repeat_words > 20 * m.n_words),
    Rule(2, "many_symbols", lambda m: 100 * m.n_symbols > 10 * m.n_words),
    Rule(3, "repeated_lines", lambda m: 2 * m.n_dup_lines > m.n_lines),
    Rule(
        4,
        "odd_word_length",
        lambda m: ~m.word_chars.between(2 * m.n_words, 15 * m.n_words),
    ),
    Rule(5, "few_letters", lambda m: 100 * m.n_letters < 40 * m.word_chars),
    Rule(6, "shouting", lambda m: 2 * m.n_capitals > m.n_letters),
    Rule(7, "stuttering", lambda m: 100 * m.n_stutters > 30 * m.n_words),
    Rule(8, "only_bullets", lambda m: 100 * m.n_bullet_lines > 90 * m.n_lines),
    Rule(9, "cut_off_lines", lambda m: 100 * m.n_ellipsis_lines > 30 * m.n_lines),
    Rule(10, "too_short_for_prose", lambda m: m.n_words < 50),
    Rule(11, "too_long_for_prose", lambda m: m.n_words > 100_000),
)


@dataclass(frozen=True)
class Policy:
    """The rules that a document must pass. Published versions are immutable."""

    version: str
    rules: tuple[Rule, ...]

    @property
    def mask(self) -> int:
        return sum({1 << rule.bit for rule in self.rules})

    def keeps(self) -> Column:
        """Return a predicate that is true for ledger rows that pass this policy."""
        return col("failure_bits").bitwiseAND(self.mask) == 0


MINIMAL = Policy("minimal-1", RULES[:2])
STANDARD = Policy("standard-1", RULES[:10])
PROSE = Policy("prose-1", RULES[:12])
POLICIES = (MINIMAL, STANDARD, PROSE)


def build_rule_ledger(
    docs: DataFrame,
    keep: Iterable[str] = ("doc_id",),
    rules: Sequence[Rule] = RULES,
    text_column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns, text metrics and ``failure_bits`` for each input row without a shuffle.

    Words are delimited by ASCII whitespace. A null or empty text has all-zero metrics and fails only
    the minimum word count rules. The cost per text is O(n log n).
    """
    if len({rule.bit for rule in rules if 0 <= rule.bit < 63}) < len(rules):
        raise ValueError("every rule needs a bit of its own from 0 to 62")

    def add_failure_bits(metrics: Column) -> Column:
        bits = (shiftleft(rule.fails(metrics).cast("long"), rule.bit) for rule in rules)
        return metrics.withField(
            "failure_bits", reduce(Column.bitwiseOR, bits, lit(0).cast("long"))
        )

    # A Spark generator is evaluated once per row, and predicate pushdown cannot duplicate its expression.
    entry = inline(
        transform(
            array(_compute_text_metrics(text_or_empty(text_column))), add_failure_bits
        )
    )
    return docs.select(*passthrough_columns(keep, docs.select(entry).columns), entry)


def rule_ablations(
    ledger: DataFrame, policies: Sequence[Policy] = POLICIES
) -> DataFrame:
    """Measure the effect of removing each rule from each policy. An empty ledger produces no rows.

    ``kept`` counts the documents that pass the policy and ``failed`` those that fail the rule.
    ``regained`` and ``regained_words`` count the additional documents and words kept without the rule.
    """
    counts_by_mask = ledger.groupBy("failure_bits").agg(
        F.count("*").alias("documents"), F.sum("n_words").alias("words")
    )
    policy_rules = [
        struct(
            lit(policy.version).alias("policy"),
            lit(rule.name).alias("rule"),
            lit(1 << rule.bit).cast("long").alias("flag"),
            col("failure_bits").bitwiseAND(policy.mask).alias("failures"),
        )
        for policy in policies
        for rule in policy.rules
    ]
    failures, flag = col("failures"), col("flag")

    def sum_if(column: str, condition: Column) -> Column:
        return F.sum(when(condition, col(column)).otherwise(0))

    return (
        counts_by_mask.select("documents", "words", inline(array(*policy_rules)))
        .groupBy("policy", "rule")
        .agg(
            sum_if("documents", failures == 0).alias("kept"),
            sum_if("documents", failures.bitwiseAND(flag) != 0).alias("failed"),
            sum_if("documents", failures == flag).alias("regained"),
            sum_if("words", failures == flag).alias("regained_words"),
        )
    )


def _compute_text_metrics(text: Column) -> Column:
    def count_chars(char_class: str) -> Column:
        return F.length(regexp_replace(text, f"[^{char_class}]+", ""))

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": F.length(concat_ws("", words)),
            "n_symbols": count_chars("#*$%&|<>"),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_ngram_words(words, 5),
            "n_lines": size(lines),
            "n_letters": count_chars(r"\p{L}\p{M}"),
            "n_capitals": count_chars(r"\p{Lu}"),
            "n_stutters": size(
                F.filter(words, lambda word, i: word == get(words, i + 1))
            ),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: line.rlike(r"^\s*+[-*•‣◦]\s"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0)
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_metrics(words, lines)),
    )


def _count_repeated_ngram_words(words: Column, ngram_size: int) -> Column:
    """Count the words covered by repeated n-grams.

    Most texts short-circuit because all their n-gram hashes are distinct. For the rest, the n-grams are
    sorted so that duplicates are adjacent.
    """
    starts = sequence(lit(0), size(words) - ngram_size)

    def get_ngram(start: Column) -> list[Column]:
        return [words[start + offset] for offset in range(ngram_size)]

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram.phrase.isin(
                get(sorted_ngrams, i - 1).phrase, get(sorted_ngrams, i + 1).phrase
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate).start)

    def count_covered_words(dup_starts: Column) -> Column:
        lengths = transform(
            dup_starts,
            lambda start, i: least(get(dup_starts, i + 1) - start, lit(ngram_size)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    def build_ngram_struct(start: Column) -> Column:
        return struct(
            concat_ws(" ", *get_ngram(start)).alias("phrase"), start.alias("start")
        )

    n_distinct_hashes = size(
        array_distinct(transform(starts, lambda start: xxhash64(*get_ngram(start))))
    )
    return (
        when(size(words) <= ngram_size, 0)
        .when(n_distinct_hashes == size(words) - ngram_size + 1, 0)
        .otherwise(
            let(
                let(
                    sort_array(transform(starts, build_ngram_struct)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
