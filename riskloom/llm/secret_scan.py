"""Secret detection and classification using only built-in Spark SQL functions.

Regex detectors extract candidates, and distinct repositories and owners are then counted for each value's
hash across the corpus. A value shared by many owners is treated as a copied example, while a random-looking
value with few owners is probably a live credential.
"""

from collections.abc import Iterable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    decode,
    desc,
    encode,
    explode,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from riskloom.llm.columns import passthrough_columns, let, quoted_col, text_or_empty
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialize

EXAMPLE, LIVE, WEAK = "example", "live", "weak"


@dataclass(frozen=True)
class Detector:
    """A regex made of a ``lead`` prefix and a captured ``value``. Values shorter than ``min_length`` are dropped.

    Matches from a ``certain`` detector are always reported. Other matches are reported only if they are
    classified as live and do not overlap a certain match.
    """

    kind: str
    value: str
    lead: str = ""
    min_length: int = 0
    certain: bool = True

    @property
    def pattern(self) -> str:
        return f"{self.lead}({self.value})"


# The published prefixes of GitHub, GitLab, Slack, Stripe, Google and npm keys, and of JSON web tokens.
_KEY_PREFIXES = "gh[opsru]_|github_pat_|glpat-|xox[abprs]-|[rs]k_live_|AIza|npm_|eyJ"
_KEY_CHAR = "[A-Za-z0-9_-]"
_MIXED_CHARS_LOOKAHEAD = (
    f"(?={_KEY_CHAR}*[a-z])(?={_KEY_CHAR}*[A-Z])(?={_KEY_CHAR}*[0-9][A-Za-z])"
)

DETECTORS = (
    Detector(
        "assign",
        "[A-Za-z0-9+/_.=-]+",
        lead=r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?""",
        min_length=6,
    ),
    Detector("access", "AKIA[A-Z0-9]{16,}"),
    Detector("hex", "[0-9a-f]{24,}"),
    Detector(
        "key",
        rf"(?:{_KEY_PREFIXES}|{_MIXED_CHARS_LOOKAHEAD}){_KEY_CHAR}+(?:\.{_KEY_CHAR}{{16,}}){{0,2}}",
        lead=f"(?<!{_KEY_CHAR})(?={_KEY_CHAR}{{24}})",
        certain=False,
    ),
)
KINDS = tuple(detector.kind for detector in DETECTORS)
CERTAIN_KINDS = tuple(detector.kind for detector in DETECTORS if detector.certain)

# Every detector match contains one of these patterns, which are much cheaper to search for.
_PREFILTER_PATTERNS = ("[:=]", "AKIA", f"{_KEY_CHAR}{{24}}")
_PLACEHOLDER = "(?i)example|sample|dummy|changeme|placeholder|your[_-]|xxxx"


@dataclass(frozen=True)
class SecretThresholds:
    """Thresholds for classifying a value as an example, live or weak.

    A value is an example if it reaches both ``example_owners`` and ``example_repositories``. Otherwise it is
    live if it has at least ``live_characters`` distinct characters and no placeholder text, and weak if not.
    """

    example_owners: int = 5
    example_repositories: int = 10
    live_characters: int = 6


def scan_secrets(
    docs: DataFrame,
    owner_column: str,
    repository_column: str,
    keep: Iterable[str] = ("doc_id",),
    thresholds: SecretThresholds = SecretThresholds(),
    text_column: str = "text",
) -> DataFrame:
    """Return the ``keep`` columns and a ``secrets`` array for each input row.

    Each secret has ``start``, ``end`` and ``value_start`` offsets in code points, a ``kind``, the ``digest``
    of its value, corpus-wide ``owners`` and ``repositories`` counts, and a ``verdict``. A null or empty text
    yields an empty array. Null owners count as one owner, and an owner's null repositories as one repository.
    Duplicate rows affect neither count. Only documents with candidates are shuffled.
    """
    text = text_or_empty(text_column)
    matches = concat(*(_extract_matches(text, detector) for detector in DETECTORS))
    passes_prefilter = reduce(
        or_, (text.rlike(pattern) for pattern in _PREFILTER_PATTERNS)
    )
    # Add a placeholder for the result field, since Parquet cannot store an empty struct.
    passthrough = struct(
        *passthrough_columns(keep, ["secrets"]), lit(True).alias("secrets")
    )
    scanned = materialize(
        docs.select(
            passthrough.alias("kept"),
            monotonically_increasing_id().alias("row_no"),
            quoted_col(owner_column).cast("string").alias("owner"),
            quoted_col(repository_column).cast("string").alias("repository"),
            explode(array(when(passes_prefilter, matches).otherwise(array()))).alias(
                "matches"
            ),
        ).withColumn("suspect", size("matches") > 0),
        "secret-candidates",
        folders_by=["suspect"],
        compression="zstd",
    )
    matched_docs = scanned.where("suspect")
    findings = _aggregate_findings(
        _classify_candidates(_explode_matches(matched_docs), thresholds)
    )
    empty_array = array().cast(findings.schema["secrets"].dataType)
    rows = matched_docs.join(findings, "row_no", "left").unionByName(
        scanned.where(~col("suspect")), True
    )
    return rows.select(
        col("kept").withField("secrets", coalesce("secrets", empty_array)).alias("row")
    ).select("row.*")


def mask_secrets(text: Column, secrets: Column, mask: str = "[SECRET]") -> Column:
    """Replace every non-example secret value with ``mask``. Overlapping values are merged into one mask."""
    to_mask = F.filter(secrets, lambda secret: secret.verdict != EXAMPLE)
    starts = sort_array(to_mask.value_start)
    ends = sort_array(to_mask.end)

    def split_around_secrets(utf32_text: Column) -> Column:
        def extract_segment(begin: Column, stop: Column) -> Column:
            # Decoding strips a leading byte order mark, so prepend one to preserve any in the text itself.
            segment = concat(
                lit(b"\x00\x00\xfe\xff"),
                substring(utf32_text, 4 * begin + 1, 4 * (stop - begin)),
            )
            return when(begin <= stop, decode(segment, "UTF-32"))

        return zip_with(
            array_prepend(ends, 0), array_append(starts, length(text)), extract_segment
        )

    # UTF-32 uses four bytes per code point, so segments can be sliced without scanning from the start.
    masked = array_join(let(encode(text, "UTF-32"), split_around_secrets), mask)
    return when(size(to_mask) > 0, masked).otherwise(text)


def _extract_matches(text: Column, detector: Detector) -> Column:
    """Return each match with its end offset relative to the previous match's end. Values are kept only as hashes."""

    def build_match(
        gaps: Column, full_matches: Column, value: Column, i: Column
    ) -> Column:
        n_distinct_chars = size(array_distinct(regexp_extract_all(value, lit("."), 0)))
        return struct(
            lit(detector.kind).alias("kind"),
            i.alias("place"),
            (length(gaps[i]) + length(full_matches[i])).alias("advance"),
            length(full_matches[i]).alias("length"),
            length(value).alias("value_length"),
            (length(value) >= detector.min_length).alias("valid"),
            sha2(value, 256).alias("digest"),
            when(value.rlike(_PLACEHOLDER), 0)
            .otherwise(n_distinct_chars)
            .alias("variety"),
        )

    def extract_group(group_index: int) -> Column:
        return regexp_extract_all(text, lit(detector.pattern), group_index)

    def build_matches(gaps: Column, full_matches: Column) -> Column:
        return transform(
            extract_group(1), lambda value, i: build_match(gaps, full_matches, value, i)
        )

    matches = let(
        split(text, detector.pattern),
        lambda gaps: let(
            extract_group(0), lambda full_matches: build_matches(gaps, full_matches)
        ),
    )
    return when(text.rlike(detector.pattern), matches).otherwise(array())


def _explode_matches(matched_docs: DataFrame) -> DataFrame:
    """Return one row per valid match, with its absolute offsets."""
    running_window = (
        Window.partitionBy("row_no", "kind")
        .orderBy("place")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    end = col("end")
    return (
        matched_docs.select("row_no", "owner", "repository", inline("matches"))
        .withColumn("end", F.sum("advance").over(running_window).cast("int"))
        .withColumns(
            {"start": end - col("length"), "value_start": end - col("value_length")}
        )
        .where("valid")
    )


def _classify_candidates(
    candidates: DataFrame, thresholds: SecretThresholds
) -> DataFrame:
    """Add owner and repository counts and a verdict to each candidate.

    Counting in stages, each with partial aggregation, avoids skew even if a value appears in a third of the corpus.
    """
    by_owner = (
        candidates.select("digest", "owner", "repository")
        .distinct()
        .groupBy("digest", "owner")
        .count()
    )
    digest_counts = by_owner.groupBy("digest").agg(
        count("*").alias("owners"), F.sum("count").alias("repositories")
    )
    is_example = (col("owners") >= thresholds.example_owners) & (
        col("repositories") >= thresholds.example_repositories
    )
    verdict = (
        when(is_example, EXAMPLE)
        .when(col("variety") >= thresholds.live_characters, LIVE)
        .otherwise(WEAK)
    )
    return lookup_join(candidates, digest_counts, ["digest"]).withColumn(
        "verdict", verdict
    )


def _aggregate_findings(classified: DataFrame) -> DataFrame:
    is_certain = col("kind").isin(*CERTAIN_KINDS)
    doc_window = Window.partitionBy("row_no")
    max_preceding_end = F.max(when(is_certain, col("end"))).over(
        doc_window.orderBy("start")
    )
    min_following_start = F.min(when(is_certain, col("start"))).over(
        doc_window.orderBy(desc("start"))
    )
    overlapped = coalesce(
        (max_preceding_end > col("start")) | (min_following_start < col("end")),
        lit(False),
    )
    secret = struct(
        "start",
        "end",
        "value_start",
        "kind",
        "digest",
        "owners",
        "repositories",
        "verdict",
    )
    return (
        classified.withColumn("overlapped", overlapped)
        .where(is_certain | (col("verdict") == LIVE) & ~col("overlapped"))
        .groupBy("row_no")
        .agg(sort_array(collect_list(secret)).alias("secrets"))
    )
