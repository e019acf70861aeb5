"""Sampling, train/test splits, cross-validation folds and class balancing.

Assignments are based on a hash of the row key, so they are independent of row order and partitioning.
Exact-size splits need no sort or shuffle of the rows: a few counting passes find the hash values at
the split boundaries, and each row is then assigned by comparison. Keys should be unique;
rows with the same key get the same assignment.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Mapping, Sequence
from fractions import Fraction
from itertools import accumulate
from typing import Any, NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, shiftright, when

from riskloom.functions.draws import DEFAULT_SEED, random_long, random_uniform
from riskloom.schemas import LABEL

TEST_FRACTION = 0.2
VALIDATION_FRACTION = 0.15
FOLDS = 6
LEGITIMATE_PER_FRAUD = 20

LEGITIMATE, FRAUD = 0, 1

# Maps the row count of each class to its target split sizes, as {label: {split: size}}.
SplitSizes = Callable[[Mapping[int, int]], Mapping[int, Mapping[Any, int]]]

_BITS_PER_PASS = 10
_OVERSAMPLING_MARGIN = 8


class _SplitBoundary(NamedTuple):
    """Upper bound of a split: the ``rank``-th of the ``size`` hashes in its class that start with ``prefix``."""

    label: int
    part: Any
    rank: int
    prefix: int = 0
    size: int = 0


def require_fraction(name: str, fraction: float) -> None:
    if not 0 < fraction < 1:
        raise ValueError(f"{name} must lie strictly between 0 and 1, not {fraction}")


def sample_rows(
    df: DataFrame, count: int, key: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Randomly sample exactly ``count`` distinct rows, or all of them if there are fewer.

    Takes the rows with the lowest hashes, pre-filtering on a threshold so that only candidate rows are shuffled.
    """
    key_hash = random_uniform(col(key), seed, "sample")
    threshold = _OVERSAMPLING_MARGIN * count / max(df.count(), 1)
    while (
        threshold < 1
        and df.where(key_hash < threshold).select(key).distinct().count() < count
    ):
        threshold *= _OVERSAMPLING_MARGIN
    return df.where(key_hash < threshold).distinct().orderBy(key_hash, key).limit(count)


def sample_by_fraction(
    df: DataFrame, fraction: float, key: str = "row_id", seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample each distinct row with probability ``fraction``."""
    require_fraction("the sample share", fraction)
    return df.where(random_uniform(col(key), seed, "sample") < fraction).distinct()


def with_random_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add ``split``: ``test`` with probability ``test_fraction``, else ``train``. Stable when rows are added."""
    require_fraction("the test share", test_fraction)
    is_test = random_uniform(col(key), seed, "split") < test_fraction
    return df.withColumn("split", when(is_test, "test").otherwise("train"))


def with_validation_rows(
    df: DataFrame,
    fraction: float = VALIDATION_FRACTION,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Reassign each ``train`` row to ``validation`` with probability ``fraction``."""
    require_fraction("the validation share", fraction)
    is_validation = (col("split") == "train") & (
        random_uniform(col(key), seed, "validation") < fraction
    )
    return df.withColumn(
        "split", when(is_validation, "validation").otherwise(col("split"))
    )


def stratified_split(
    df: DataFrame,
    test_fraction: float = TEST_FRACTION,
    validation_fraction: float = VALIDATION_FRACTION,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a column assigning each row to train, validation or test, stratified by class.

    Exactly ``test_fraction`` of each class goes to test, and ``validation_fraction`` of the rest to validation.
    """
    require_fraction("the test share", test_fraction)
    if validation_fraction:
        require_fraction("the validation share", validation_fraction)

    def get_split_sizes(size: int) -> dict[str, int]:
        test_size = _fraction_to_count(size, test_fraction)
        return {
            "test": test_size,
            "validation": _fraction_to_count(size - test_size, validation_fraction),
        }

    key_hash = random_long(col(key), seed, "stratified split")
    split = assign_stratified_splits(
        df,
        key_hash,
        lambda sizes: {label: get_split_sizes(size) for label, size in sizes.items()},
    )
    return coalesce(split, lit("train"))


def stratified_fold(
    df: DataFrame, num_folds: int = FOLDS, key: str = "row_id", seed: int = DEFAULT_SEED
) -> Column:
    """Return each row's fold, from 1 to ``num_folds``. Within a class, fold sizes differ by at most one."""
    if num_folds < 2:
        raise ValueError(f"cross-validation needs at least 2 folds, not {num_folds}")

    def get_fold_sizes(size: int) -> dict[int, int]:
        return {
            fold: (size + num_folds - fold) // num_folds
            for fold in range(1, num_folds + 1)
        }

    key_hash = random_long(col(key), seed, "fold")
    return assign_stratified_splits(
        df,
        key_hash,
        lambda sizes: {label: get_fold_sizes(size) for label, size in sizes.items()},
    ).cast("int")


def undersample_mask(
    df: DataFrame,
    legitimate_per_fraud: int = LEGITIMATE_PER_FRAUD,
    key: str = "row_id",
    seed: int = DEFAULT_SEED,
) -> Column:
    """Return a mask selecting every fraud row and a random sample of legitimate rows.

    Selects exactly ``legitimate_per_fraud`` legitimate rows per fraud row, or all of them if there are fewer.
    """

    def get_sample_sizes(sizes: Mapping[int, int]) -> dict[int, dict[bool, int]]:
        return {
            LEGITIMATE: {
                True: min(sizes[LEGITIMATE], legitimate_per_fraud * sizes[FRAUD])
            }
        }

    is_sampled = assign_stratified_splits(
        df, random_long(col(key), seed, "undersample"), get_sample_sizes
    )
    return coalesce(is_sampled, col(LABEL).eqNullSafe(FRAUD))


def class_sizes(df: DataFrame) -> dict[int, int]:
    counts = df.agg(
        *(count_if(col(LABEL) == label) for label in (LEGITIMATE, FRAUD))
    ).first()
    return dict(zip((LEGITIMATE, FRAUD), counts))


def balancing_weight(sizes: Mapping[int, int]) -> float:
    """Return the fraud class weight that gives both classes the same total weight."""
    return sizes[LEGITIMATE] / sizes[FRAUD] if sizes[FRAUD] else 1.0


def with_class_weights(df: DataFrame, fraud_weight: float) -> DataFrame:
    return df.withColumn(
        "weight", when(col(LABEL) == FRAUD, float(fraud_weight)).otherwise(1.0)
    )


def class_distribution(df: DataFrame, group_col: str) -> DataFrame:
    """Return ``row_count``, the group total ``<group_col>_rows`` and ``percent`` for each group and class."""
    label = col(LABEL)
    class_name = (
        when(label == FRAUD, "fraud")
        .when(label == LEGITIMATE, "legitimate")
        .otherwise("unlabelled")
    )
    counts_df = df.groupBy(group_col, class_name.alias("class_name")).agg(
        F.count("*").alias("row_count")
    )
    totals_df = counts_df.withColumn(
        f"{group_col}_rows", F.sum("row_count").over(Window.partitionBy(group_col))
    )
    return totals_df.withColumn(
        "percent", 100 * col("row_count") / col(f"{group_col}_rows")
    )


def class_counts(subsets: Mapping[str, Column]) -> dict[str, Column]:
    """Build ``<subset>_rows``, ``<subset>_fraud`` and ``<subset>_legitimate`` aggregates for each named condition."""
    counts = {}
    for name, condition in subsets.items():
        counts[f"{name}_rows"] = count_if(condition)
        counts[f"{name}_fraud"] = count_if(condition & (col(LABEL) == FRAUD))
        counts[f"{name}_legitimate"] = count_if(condition & (col(LABEL) == LEGITIMATE))
    return counts


def split_class_counts(splits: Iterable[str]) -> dict[str, Column]:
    return class_counts({name: col("split") == name for name in splits})


def assign_stratified_splits(
    df: DataFrame, key_hash: Column, get_split_sizes: SplitSizes, list_limit: int = 4096
) -> Column:
    """Assign the rows of each class to exact-size splits in ``key_hash`` order. Any remaining rows get null.

    Each pass counts hashes by a prefix ten bits longer, only in buckets that contain a split boundary,
    until each such bucket holds at most ``list_limit`` hashes.
    """
    hashes_df = df.where(col(LABEL).isin(LEGITIMATE, FRAUD)).select(
        LABEL, key_hash.alias("draw")
    )
    shift = 64 - _BITS_PER_PASS
    counts = _count_prefixes(hashes_df, shift)
    sizes = {
        label: sum(size for _, size in counts[label]) for label in (LEGITIMATE, FRAUD)
    }
    bounds = [
        _narrow_boundary(_SplitBoundary(label, split, rank), counts[label])
        for label, split_sizes in get_split_sizes(sizes).items()
        for split, rank in zip(split_sizes, accumulate(split_sizes.values()))
        if split_sizes[split]
    ]
    while bounds and shift:
        step = (
            shift
            if max(bound.size for bound in bounds) <= list_limit
            else min(shift, _BITS_PER_PASS)
        )
        candidates_df = hashes_df.where(
            shiftright("draw", shift).isin([bound.prefix for bound in bounds])
        )
        shift -= step
        counts = _count_prefixes(candidates_df, shift)
        bounds = [
            _narrow_boundary(
                bound,
                [
                    bucket
                    for bucket in counts[bound.label]
                    if bucket[0] >> step == bound.prefix
                ],
            )
            for bound in bounds
        ]
    split_exprs = [
        when((col(LABEL) == bound.label) & (key_hash <= bound.prefix), bound.part)
        for bound in bounds
    ]
    return coalesce(*split_exprs, lit(None))


def _count_prefixes(
    hashes_df: DataFrame, shift: int
) -> dict[int, list[tuple[int, int]]]:
    counts = defaultdict(list)
    for label, prefix, size in sorted(
        hashes_df.groupBy(LABEL, shiftright("draw", shift)).count().collect()
    ):
        counts[label].append((prefix, size))
    return counts


def _narrow_boundary(
    bound: _SplitBoundary, prefix_counts: Sequence[tuple[int, int]]
) -> _SplitBoundary:
    rank = bound.rank
    for prefix, size in prefix_counts:
        if rank <= size:
            return bound._replace(rank=rank, prefix=prefix, size=size)
        rank -= size
    raise ValueError(
        f"class {bound.label} has too few rows to fill part {bound.part!r}"
    )


def _fraction_to_count(size: int, fraction: float) -> int:
    """Round ``size * fraction`` half up, using exact arithmetic to avoid floating-point error."""
    return math.floor(size * Fraction(str(fraction)) + Fraction(1, 2))
