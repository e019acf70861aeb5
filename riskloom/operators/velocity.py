"""Transaction velocity features: counts of a card's payments before each payment.

Payments on non-hot cards are deduplicated and counted with a single shuffle and sort. A hot card
(a skewed key) may account for much of the table, so no per-card window runs over its rows. They are
pre-aggregated per second, then windowed per card and day over that day and the previous one, which
limits each partition to two days of per-second counts. The results are joined back to the payments.

Payments need ``cc_num``, ``unix_time`` and a key. Rows with the same key must be exact duplicates.
Rows with a null card or time get 0 and are excluded from the counts.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count_if,
    dense_rank,
    explode,
    lit,
    pmod,
    rank,
    row_number,
    shiftright,
    when,
    xxhash64,
)

from riskloom.functions.times import DAY_SECONDS, epoch_day
from riskloom.operators.dedup import deduplicate_with_counts
from riskloom.operators.hot_keys import HOT_KEY_ROWS, split_hot_keys

VELOCITY = "velocity_last_24h"

# A hot card's payments within one second are sorted in blocks of 2 ** _BLOCK_BITS consecutive row ids.
_BLOCK_BITS = 18

# A one-day lookback from any earlier timestamp would overflow, and one such message must not fail a stream.
_EARLIEST_TIME = -(2**63) + DAY_SECONDS + 1


def with_velocity(
    payments: DataFrame, key: str = "row_id", hot_rows: int = HOT_KEY_ROWS
) -> DataFrame:
    """Deduplicate payments and add ``copies`` and ``velocity_last_24h``.

    Velocity is the number of payments on the same card 1 to 86,400 seconds earlier.
    """
    return _count_by_card(payments, key, [VELOCITY], _hot_card_velocity, hot_rows)


def with_card_history(payments: DataFrame, hot_rows: int = HOT_KEY_ROWS) -> DataFrame:
    """Extend ``with_velocity`` with two counts that break timestamp ties by ``row_id``.

    ``velocity_by_position`` also counts earlier payments within the same second, and
    ``prior_count`` counts all of the card's earlier payments.
    """
    count_cols = [VELOCITY, "velocity_by_position", "prior_count"]
    return _count_by_card(payments, "row_id", count_cols, _hot_card_history, hot_rows)


def two_day_frames(df: DataFrame, time_col: str) -> DataFrame:
    """Explode each row into its own ``_day`` and the next.

    ``_second`` is the offset from the start of ``_day``, so it is negative in the next day's copy.
    """
    days_back = col("_days_back")
    offset_seconds = pmod(time_col, lit(DAY_SECONDS)) - days_back * DAY_SECONDS
    exploded_df = df.withColumn("_days_back", explode(lit([0, 1])))
    return exploded_df.withColumns(
        {"_day": epoch_day(col(time_col)) + days_back, "_second": offset_seconds}
    ).drop("_days_back")


def cumulative_sum_before(
    value: Column, time_window: WindowSpec, seconds: int
) -> Column:
    """Sum ``value`` over rows at least ``seconds`` before the current row.

    Velocity is the difference of two cumulative sums, because Spark recomputes a sliding window sum for every row.
    """
    return coalesce(
        F.sum(value).over(
            time_window.rangeBetween(Window.unboundedPreceding, -seconds)
        ),
        lit(0),
    )


def _count_by_card(
    payments: DataFrame,
    key: str,
    count_cols: Sequence[str],
    count_hot_cards: Callable[[DataFrame], DataFrame],
    hot_rows: int,
) -> DataFrame:
    non_hot_df, hot_df = split_hot_keys(payments, "cc_num", hot_rows)
    has_card_and_time = col("cc_num").isNotNull() & col("unix_time").isNotNull()
    masked_counts = [
        when(col("_known"), col(name).cast("long")).otherwise(0).alias(name)
        for name in count_cols
    ]
    output_cols = [*payments.columns, "copies", *masked_counts]
    non_hot_counts_df = (
        _non_hot_card_history(non_hot_df, key)
        .withColumn("_known", has_card_and_time)
        .select(*output_cols)
    )
    if hot_df is None:
        return non_hot_counts_df
    # The deduplicated rows feed both sides of a join, and Spark reuses the shuffle only if both subplans
    # match. So both read `copies`, and the join keys are non-null to avoid an inferred filter on one side.
    # Null timestamps are salted with a hash of the key so that they don't all land in one partition.
    keyed = deduplicate_with_counts(hot_df).withColumns(
        {
            "_known": has_card_and_time & (col("copies") > 0),
            "_card": coalesce("cc_num", lit(0)),
            "_time": coalesce("unix_time", shiftright(xxhash64(key), 40)),
        }
    )
    return non_hot_counts_df.unionByName(count_hot_cards(keyed).select(*output_cols))


def _non_hot_card_history(payments: DataFrame, key: str) -> DataFrame:
    time_window = Window.partitionBy("cc_num").orderBy(asc_nulls_last("_time"))
    time_key_window = time_window.orderBy(asc_nulls_last("_time"), key)
    clamped_time = when(col("unix_time") < _EARLIEST_TIME, _EARLIEST_TIME).otherwise(
        col("unix_time")
    )
    ranked_df = payments.withColumn("_time", clamped_time).withColumns(
        {
            "copies": F.count("*").over(
                time_key_window.rangeBetween(Window.currentRow, Window.currentRow)
            ),
            "prior_count": dense_rank().over(time_key_window) - 1,
            "_is_first_copy": row_number().over(time_key_window)
            == rank().over(time_key_window),
        }
    )
    earlier, expired = (
        cumulative_sum_before(lit(1), time_window, seconds)
        for seconds in (1, DAY_SECONDS + 1)
    )
    velocity_exprs = {
        VELOCITY: earlier - expired,
        "velocity_by_position": col("prior_count") - expired,
    }
    return ranked_df.where("_is_first_copy").withColumns(velocity_exprs)


def _hot_card_velocity(keyed: DataFrame) -> DataFrame:
    bucket_keys = ["_card", "_time"]
    return keyed.join(
        _bucket_frames(keyed, bucket_keys)
        .where("_second >= 0")
        .select(*bucket_keys, VELOCITY),
        bucket_keys,
        "left",
    )


def _hot_card_history(keyed: DataFrame) -> DataFrame:
    """Count prior payments by summing earlier days, earlier buckets in the day and lower row ids in the bucket."""
    bucket_keys = ["_card", "_time", "_block"]
    keyed = keyed.withColumn(
        "_block", coalesce(shiftright("row_id", _BLOCK_BITS), lit(0))
    )
    frames_df = _bucket_frames(keyed, bucket_keys)
    same_day_count = when(col("_second") >= 0, col("_payments"))

    daily_df = frames_df.groupBy("_card", "_day").agg(
        F.sum(same_day_count).alias("_payments")
    )
    day_window = Window.partitionBy("_card").orderBy("_day")
    prior_days_df = daily_df.select(
        "_card",
        "_day",
        _sum_of_earlier_rows(col("_payments"), day_window).alias("_earlier_days"),
    )

    bucket_window = Window.partitionBy("_card", "_day").orderBy("_second", "_block")
    prior_in_frame, prior_in_day = (
        _sum_of_earlier_rows(count, bucket_window)
        for count in (col("_payments"), same_day_count)
    )
    buckets_df = (
        frames_df.withColumns(
            {"_recent": prior_in_frame - col("_expired"), "_in_day": prior_in_day}
        )
        .where("_second >= 0")
        .join(prior_days_df, ["_card", "_day"], "left")
        .select(
            *bucket_keys,
            VELOCITY,
            "_recent",
            (col("_earlier_days") + col("_in_day")).alias("_prior")
        )
    )

    prior_in_bucket = _sum_of_earlier_rows(
        col("_known").cast("int"), Window.partitionBy(*bucket_keys).orderBy("row_id")
    )
    joined_df = keyed.withColumn("_place", prior_in_bucket).join(
        buckets_df, bucket_keys, "left"
    )
    return joined_df.selectExpr(
        "*",
        "_recent + _place AS velocity_by_position",
        "_prior + _place AS prior_count",
    )


def _bucket_frames(keyed: DataFrame, bucket_keys: Sequence[str]) -> DataFrame:
    """Return the ``two_day_frames`` of per-bucket payment counts, with velocity and the frame's ``_expired`` count."""
    frames_df = two_day_frames(
        keyed.groupBy(*bucket_keys).agg(count_if("_known").alias("_payments")), "_time"
    )
    time_window = Window.partitionBy("_card", "_day").orderBy("_second")
    earlier, expired = (
        cumulative_sum_before(col("_payments"), time_window, seconds)
        for seconds in (1, DAY_SECONDS + 1)
    )
    return frames_df.withColumns({VELOCITY: earlier - expired, "_expired": expired})


def _sum_of_earlier_rows(value: Column, window: WindowSpec) -> Column:
    return coalesce(
        F.sum(value).over(window.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )
