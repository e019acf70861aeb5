"""Fraud model evaluation: confusion matrices, curves, AUC metrics and threshold selection.

A scores DataFrame has ``probability``, ``is_fraud`` and at least one grouping column, such as
the model name. Rows without a score or a 0/1 label are ignored. A probability at or above a
threshold predicts fraud.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    count_if,
    create_map,
    desc,
    explode,
    expr,
    format_string,
    greatest,
    inline,
    isnan,
    least,
    lit,
    map_from_entries,
    max_by,
    percentile_approx,
    rint,
    row_number,
    sequence,
    spark_partition_id,
    struct,
    try_divide,
    try_element_at,
    when,
)

from riskloom.functions.decisions import REVIEW_RATIO, TARGET_PRECISION
from riskloom.functions.numbers import safe_divide
from riskloom.operators.ordering import running_totals
from riskloom.schemas import LABEL

DEFAULT_THRESHOLD = 0.5
CONFUSION_COLUMNS = ("tp", "fp", "fn", "tn")
METRIC_NAMES = ("precision", "recall", "f1")

# Merge the quantile sketches in this many groups so that no single task has to merge them all.
_MERGE_GROUPS = 64


def is_scored() -> Column:
    return col("probability").isNotNull() & ~isnan("probability")


def metric_columns(tp: str = "tp", fp: str = "fp", fn: str = "fn") -> dict[str, Column]:
    """Build ``precision``, ``recall`` and ``f1`` columns from confusion counts; each is 0 when undefined."""
    true_positives = col(tp)
    false_positives = col(fp)
    false_negatives = col(fn)
    return {
        "precision": safe_divide(true_positives, true_positives + false_positives),
        "recall": safe_divide(true_positives, true_positives + false_negatives),
        "f1": safe_divide(
            2 * true_positives, 2 * true_positives + false_positives + false_negatives
        ),
    }


def confusion_counts(
    scores: DataFrame, group_cols: Sequence[str], threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Compute confusion counts, precision, recall and F1 per group at the given threshold."""
    class_counts = _count_classes(
        scores, group_cols, (col("probability") >= threshold).alias("flagged")
    )
    return (
        class_counts.groupBy(*group_cols)
        .agg(*_confusion_aggregates(col("flagged")))
        .withColumns(metric_columns())
    )


def f1_score(scores: DataFrame, threshold: float = DEFAULT_THRESHOLD) -> float:
    """Return the F1 score of the fraud class over all rows, or 0 when undefined."""
    return confusion_counts(scores, [], threshold).first()["f1"]


def score_curve(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute counts, precision, recall and F1 per group, using each distinct probability as a ``threshold``."""
    class_counts = _count_classes(
        scores, group_cols, col("probability").alias("threshold")
    )
    curve = running_totals(
        class_counts,
        group_cols,
        [desc("threshold")],
        {"tp": "frauds", "fp": "legitimate"},
    )
    return curve.withColumn("fn", col("tp_total") - col("tp")).withColumns(
        metric_columns()
    )


def evaluate(
    scores: DataFrame,
    group_cols: Sequence[str],
    threshold: float | Column = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Compute per-group confusion counts and metrics at ``threshold``, plus exact ROC AUC and average precision."""
    fraud_count = col("frauds")
    legitimate_count = col("legitimate")
    # For each legitimate row, count the fraud rows with a higher score; ties count as half.
    concordant_pairs = F.sum(legitimate_count * (col("tp") - fraud_count / 2))
    aggregated = (
        score_curve(scores, group_cols)
        .groupBy(*group_cols)
        .agg(
            *_confusion_aggregates(col("threshold") >= threshold),
            try_divide(
                concordant_pairs,
                F.sum(fraud_count).cast("double") * F.sum(legitimate_count),
            ).alias("roc_auc"),
            try_divide(F.sum(fraud_count * col("precision")), F.sum(fraud_count)).alias(
                "average_precision"
            ),
        )
    )
    metrics = aggregated.withColumns(
        {"accuracy": expr("(tp + tn) / (tp + fp + fn + tn)"), **metric_columns()}
    )
    return metrics.select(
        *group_cols,
        *CONFUSION_COLUMNS,
        "accuracy",
        *METRIC_NAMES,
        "roc_auc",
        "average_precision",
    )


def format_report(title: Column) -> Column:
    """Format an ``evaluate`` result row as a text report with its metrics and confusion matrix."""
    metric_names = ("accuracy", *METRIC_NAMES, "roc_auc", "average_precision")
    lines = [
        when(
            col(name).isNotNull(), format_string(f"  {name:<18} %.6f", name)
        ).otherwise(f"  {name:<18} n/a")
        for name in metric_names
    ]
    return concat_ws(
        "\n",
        title,
        *lines,
        lit(f"  {'':<18} {'called legitimate':>18} {'called fraud':>14}"),
        format_string(f"  {'truly legitimate':<18} %18d %14d", "tn", "fp"),
        format_string(f"  {'truly fraud':<18} %18d %14d", "fn", "tp"),
    )


def choose_thresholds(
    curve: DataFrame,
    group_cols: Sequence[str],
    target_precision: float = TARGET_PRECISION,
) -> DataFrame:
    """Select the ``score_curve`` threshold that maximizes each group's recall at the target precision.

    Falls back to the best F1 if no threshold meets the target. Ties go to the lowest threshold.
    Groups with no fraud rows use the default threshold.
    """
    meets_target = col("precision") >= target_precision
    sort_key = struct(
        meets_target,
        when(meets_target, col("recall")).otherwise(col("f1")),
        -col("threshold"),
    )
    has_frauds = col("tp_total") > 0
    decision_threshold = when(has_frauds, col("threshold")).otherwise(DEFAULT_THRESHOLD)
    candidate = struct(
        decision_threshold.alias("decision_threshold"),
        (REVIEW_RATIO * decision_threshold).alias("review_threshold"),
        when(~has_frauds, "default")
        .when(meets_target, "precision")
        .otherwise("f1")
        .alias("chosen_by"),
        *METRIC_NAMES,
    )
    return (
        curve.groupBy(*group_cols)
        .agg(max_by(candidate, sort_key).alias("best"))
        .select(*group_cols, "best.*")
    )


def percent_histogram(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Count ``frauds`` and ``legitimate`` rows per group and ``percent`` score bin (rounded down, capped at 99)."""
    probability = col("probability")
    # Floating-point error can cross an integer boundary (e.g. 0.29 * 100), so round and then compare with the score.
    nearest_percent = rint(probability * 100)
    floor_percent = (
        nearest_percent - (probability < nearest_percent / 100).cast("int")
    ).cast("int")
    return _count_classes(
        scores,
        group_cols,
        greatest(least(floor_percent, lit(99)), lit(0)).alias("percent"),
    )


def threshold_sweep(scores: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute confusion counts and metrics per group for each ``threshold_percent`` from 1 to 99.

    ``is_best`` marks the lowest threshold with the best F1. Each score is binned once, at the
    highest integer percent threshold it meets.
    """
    counts_by_percent = map_from_entries(
        collect_list(struct("percent", struct("frauds", "legitimate")))
    )
    grid = (
        percent_histogram(scores, group_cols)
        .groupBy(*group_cols)
        .agg(counts_by_percent.alias("counts"))
    )
    grid = grid.withColumn("threshold_percent", explode(sequence(lit(0), lit(99))))

    threshold_window = Window.partitionBy(*group_cols).orderBy("threshold_percent")
    at_or_above_window = threshold_window.rowsBetween(0, Window.unboundedFollowing)
    below_window = threshold_window.rowsBetween(Window.unboundedPreceding, -1)
    bin_counts = try_element_at("counts", col("threshold_percent"))
    fraud_count = coalesce(bin_counts["frauds"], lit(0))
    legitimate_count = coalesce(bin_counts["legitimate"], lit(0))
    confusion = grid.select(
        *group_cols,
        "threshold_percent",
        F.sum(fraud_count).over(at_or_above_window).alias("tp"),
        F.sum(legitimate_count).over(at_or_above_window).alias("fp"),
        F.sum(fraud_count).over(below_window).alias("fn"),
        F.sum(legitimate_count).over(below_window).alias("tn"),
    )
    f1_rank_window = Window.partitionBy(*group_cols).orderBy(
        desc("f1"), "threshold_percent"
    )
    metrics = confusion.where(col("threshold_percent") > 0).withColumns(
        metric_columns()
    )
    return metrics.withColumn("is_best", row_number().over(f1_rank_window) == 1)


def compare_default_and_tuned_thresholds(
    scores: DataFrame, group_cols: Sequence[str], split_col: str
) -> DataFrame:
    """Compute per-group test metrics at the default (0.5) and tuned thresholds in a single pass.

    ``split_col`` holds ``validation`` or ``test``. The tuned threshold is the integer percent with
    the best validation F1, or 0.5 if no threshold has a positive F1.
    """
    default_percent = lit(int(DEFAULT_THRESHOLD * 100))
    sweep = threshold_sweep(
        scores.where(col(split_col).isin("validation", "test")),
        [*group_cols, split_col],
    )
    is_validation_best = (
        (col(split_col) == "validation") & col("is_best") & (col("f1") > 0)
    )
    tuned_percent = F.max(when(is_validation_best, col("threshold_percent"))).over(
        Window.partitionBy(*group_cols)
    )
    settings = create_map(
        lit("default"),
        default_percent,
        lit("tuned"),
        coalesce("tuned", default_percent),
    )
    return (
        sweep.withColumn("tuned", tuned_percent)
        .select("*", explode(settings).alias("setting", "percent"))
        .where(
            (col(split_col) == "test") & (col("threshold_percent") == col("percent"))
        )
        .select(
            *group_cols,
            "setting",
            (col("percent") / 100).alias("threshold"),
            *CONFUSION_COLUMNS,
            *METRIC_NAMES,
        )
    )


def classification_report(
    scores: DataFrame, group_cols: Sequence[str], threshold: float
) -> DataFrame:
    """Compute per-class metrics and support for each group, plus macro and support-weighted averages."""
    fraud = metric_columns("tp", "fp", "fn")
    legitimate = metric_columns("tn", "fn", "fp")
    n_fraud = col("tp") + col("fn")
    n_legitimate = col("tn") + col("fp")
    total = n_fraud + n_legitimate
    report_rows = {
        "fraud": (fraud, n_fraud),
        "legitimate": (legitimate, n_legitimate),
        "macro_avg": (
            {name: (fraud[name] + legitimate[name]) / 2 for name in METRIC_NAMES},
            total,
        ),
        "weighted_avg": (
            {
                name: (fraud[name] * n_fraud + legitimate[name] * n_legitimate) / total
                for name in METRIC_NAMES
            },
            total,
        ),
    }
    structs = [
        struct(
            lit(class_name).alias("class_name"),
            *(metrics[name].alias(name) for name in METRIC_NAMES),
            support.alias("support"),
        )
        for class_name, (metrics, support) in report_rows.items()
    ]
    return confusion_counts(scores, group_cols, threshold).select(
        *group_cols, inline(array(*structs))
    )


def approx_roc_auc(
    scores: DataFrame, group_cols: Sequence[str], num_quantiles: int = 500
) -> DataFrame:
    """Compute exact class counts and an approximate ROC AUC per group without shuffling the raw scores.

    Each class is summarized by ``num_quantiles`` evenly spaced quantiles, giving an AUC within
    ``2 / num_quantiles`` of the exact value. The quantile error is in rank, not value, so the bound
    also holds for clustered or tied scores.
    """
    percentiles = expr(
        f"array({', '.join(f'{(index + 0.5) / num_quantiles!r}D' for index in range(num_quantiles))})"
    )
    sketches = (
        _filter_valid_scores(scores)
        .groupBy(*group_cols, LABEL, spark_partition_id() % _MERGE_GROUPS)
        .agg(
            count("*").alias("size"),
            percentile_approx("probability", percentiles, 4 * num_quantiles).alias(
                "quantiles"
            ),
        )
    )
    quantile_points = sketches.select(
        *group_cols, LABEL, "size", explode("quantiles").alias("probability")
    )
    fraud_weight = col("size") * col(LABEL)
    legitimate_weight = col("size") * (1 - col(LABEL))
    score_window = Window.partitionBy(*group_cols).orderBy(desc("probability"))
    fraud_weight_above = (
        F.sum(fraud_weight).over(score_window)
        - F.sum(fraud_weight).over(Window.partitionBy(*group_cols, "probability")) / 2
    )
    total_pairs = F.sum(fraud_weight).cast("double") * F.sum(legitimate_weight)
    return (
        quantile_points.withColumn("outscoring", fraud_weight_above)
        .groupBy(*group_cols)
        .agg(
            call_function("div", F.sum(fraud_weight), lit(num_quantiles)).alias(
                "fraud_count"
            ),
            call_function("div", F.sum(legitimate_weight), lit(num_quantiles)).alias(
                "legitimate_count"
            ),
            try_divide(
                least(F.sum(legitimate_weight * col("outscoring")), total_pairs),
                total_pairs,
            ).alias("roc_auc"),
        )
    )


def _filter_valid_scores(scores: DataFrame) -> DataFrame:
    return scores.where(is_scored() & col(LABEL).isin(0, 1))


def _count_classes(
    scores: DataFrame, group_cols: Sequence[str], score_bin: Column
) -> DataFrame:
    return (
        _filter_valid_scores(scores)
        .groupBy(*group_cols, score_bin)
        .agg(
            count_if(col(LABEL) == 1).alias("frauds"),
            count_if(col(LABEL) == 0).alias("legitimate"),
        )
    )


def _confusion_aggregates(is_flagged: Column) -> list[Column]:
    cells = zip(
        CONFUSION_COLUMNS,
        (is_flagged, is_flagged, ~is_flagged, ~is_flagged),
        ("frauds", "legitimate") * 2,
    )
    return [
        F.sum(when(condition, col(count_col)).otherwise(0)).alias(name)
        for name, condition, count_col in cells
    ]
