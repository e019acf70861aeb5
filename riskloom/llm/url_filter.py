"""Classify URLs by explicit rules, falling back to a tree of path templates learned per host.

The tree is built one path level at a time from counts per host and path. Variable segments become
wildcards, and sibling branches with statistically similar labels are merged. A template is blocked when
its smoothed bad-page rate is high, and that verdict also applies to its unlabelled pages.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase
from typing import Literal, NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    format_string,
    get,
    lit,
    regexp_extract,
    size,
    split,
    sqrt,
    struct,
    transform,
    translate,
    try_divide,
    when,
)

from riskloom.llm.columns import passthrough_columns, text_or_empty
from riskloom.operators.joins import lookup_join
from riskloom.sources.workspace import materialize

ALLOW, BLOCK = "allow", "block"

_RESULT_COLUMNS = ("host", "path", "rule", "verdict", "template", "purity")
_COUNT_COLUMNS = ("pages", "labelled", "bad")
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Matches numbers (with an optional file extension), dates or serial numbers, and hashes or long slugs.
_VARIABLE_SEGMENT = r"^[0-9]++(\.[A-Za-z]+)?$|[0-9]{4}|^.{32}"


class UrlRule(NamedTuple):
    """Matches URLs on ``host`` or its subdomains whose path starts with ``path``."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class TemplateTreeConfig:
    """Parameters for learning and classifying path templates.

    Segments beyond ``depth`` levels collapse into a single ``**`` wildcard. Branches with fewer than ``min_pages``
    pages become ``*`` if a node has at least ``min_fanout`` of them. Branches with the same majority label merge
    if they are within ``merge_z`` standard errors of their pooled bad-page rate. A template's purity is its
    bad-page rate, smoothed with ``prior_pages`` pseudo-counts at ``prior_purity``. Templates with a purity of at
    least ``block_purity`` are blocked.
    """

    depth: int = 4
    min_pages: int = 3
    min_fanout: int = 10
    merge_z: float = 2.0
    prior_purity: float = 0.2
    prior_pages: float = 2.0
    block_purity: float = 0.7


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule] = (),
    bad: Column | None = None,
    config: TemplateTreeConfig = TemplateTreeConfig(),
    keep: Iterable[str] = ("page_id",),
    url_column: str = "url",
) -> DataFrame:
    """Return the ``keep`` columns, ``host``, ``path``, ``rule``, ``verdict``, ``template`` and ``purity`` per row.

    The longest matching rule applies, with ties going to the earlier rule. The tree is trained on rule
    verdicts and, for unmatched pages, on the ``bad`` label, which is null when unknown. Duplicate rows
    are each counted. A null URL, or one without ``://``, has an empty host and path.
    """
    url = text_or_empty(url_column)
    host = translate(
        regexp_extract(url, _HOST_AND_PATH, 1), ascii_uppercase, ascii_lowercase
    )
    row = struct(
        *passthrough_columns(keep, _RESULT_COLUMNS),
        host.alias("host"),
        regexp_extract(url, _HOST_AND_PATH, 2).alias("path"),
    )
    url_parts = pages.select(row.alias("row"), lit(bad).cast("boolean").alias("label"))
    host, path = col("row.host"), col("row.path")
    parsed = url_parts.withColumns(
        {
            "host": host,
            "ruling": _match_rule(host, path, rules),
            "segments": _split_path_segments(path, config),
        }
    )

    label = coalesce(col("ruling.verdict") == BLOCK, "label")
    counts = (
        count("*").alias("pages"),
        count(label).alias("labelled"),
        count_if(label).alias("bad"),
    )
    templates = _learn_templates(
        parsed.groupBy("host", "segments").agg(*counts), config
    )

    template_verdict = when(col("purity") >= config.block_purity, BLOCK).otherwise(
        ALLOW
    )
    verdict = coalesce("ruling.verdict", template_verdict).alias("verdict")
    scored = lookup_join(parsed, templates, ["host", "segments"])
    return scored.select("row.*", "ruling.rule", verdict, "template", "purity")


def _match_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    if any(rule.verdict not in (ALLOW, BLOCK) for rule in rules):
        raise ValueError(f"a rule's verdict is {ALLOW!r} or {BLOCK!r}")
    matches = (
        when(
            ((host == rule.host) | host.endswith(f".{rule.host}"))
            & path.startswith(rule.path),
            struct(lit(rule.name).alias("rule"), lit(rule.verdict).alias("verdict")),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.name))
    )
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _split_path_segments(path: Column, config: TemplateTreeConfig) -> Column:
    def normalize_segment(segment: Column, level: Column) -> Column:
        return (
            when(level == config.depth, "**")
            .when(segment.rlike(_VARIABLE_SEGMENT), "*")
            .otherwise(segment)
        )

    return transform(
        F.slice(array_remove(split(path, "/"), ""), 1, config.depth + 1),
        normalize_segment,
    )


def _learn_templates(paths: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Compute ``template`` and ``purity`` for each host and ``segments``.

    Only aggregated counts are combined per host, never individual rows.
    """
    paths = materialize(paths.withColumn("template", lit("")), "paths")
    for level in range(paths.agg(F.max(size("segments"))).first()[0] or 0):
        paths = materialize(
            _extend_templates(
                paths.withColumn("segment", get("segments", level)), config
            ),
            "paths",
        )
    purity = (F.sum("bad") + config.prior_pages * config.prior_purity) / (
        F.sum("labelled") + config.prior_pages
    )
    scored = lookup_join(
        paths,
        paths.groupBy("host", "template").agg(purity.alias("purity")),
        ["host", "template"],
    )
    return scored.select("host", "segments", "template", "purity")


def _extend_templates(paths: DataFrame, config: TemplateTreeConfig) -> DataFrame:
    """Extend each template with its next ``segment``, a wildcard, or the name of its merged sibling group."""
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    labelled = col("labelled")
    bad = col("bad")
    category = col("leaning")
    literal_paths = paths.where(~col("segment").isin("*", "**"))
    category_expr = (
        when(col("pages") < config.min_pages, "rare")
        .when(2 * bad > labelled, "bad")
        .when(labelled > 0, "good")
    )
    branches = (
        literal_paths.groupBy("host", "template", "segment")
        .agg(*sums)
        .withColumn("leaning", category_expr)
        .dropna()
    )

    sibling_keys = ["host", "template", "leaning"]
    sibling_stats = branches.groupBy(*sibling_keys).agg(
        count("*").alias("fanout"),
        try_divide(F.sum("bad"), F.sum("labelled")).alias("share"),
        format_string("{%s..%s}", F.min("segment"), F.max("segment")).alias("name"),
    )
    bad_rate, fanout = col("share"), col("fanout")
    is_similar = F.abs(bad - labelled * bad_rate) <= config.merge_z * sqrt(
        labelled * bad_rate * (1 - bad_rate)
    )
    replacement = when(category == "rare", when(fanout >= config.min_fanout, "*")).when(
        (fanout > 1) & is_similar, col("name")
    )
    replacements = (
        lookup_join(branches, sibling_stats, sibling_keys)
        .select("host", "template", "segment", replacement.alias("step"))
        .dropna()
    )

    template = concat_ws("/", "template", coalesce("step", "segment")).alias("template")
    return lookup_join(paths, replacements, ["host", "template", "segment"]).select(
        "host", "segments", *_COUNT_COLUMNS, template
    )
