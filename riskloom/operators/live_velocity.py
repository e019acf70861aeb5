"""Point-in-time card velocity as of each payment's arrival. Later arrivals are excluded regardless of event time.

Events are partitioned by card and day, and hot cards are split further into chunks. An event's velocity
is the count at the start of its chunk plus the earlier arrivals within the chunk, which avoids a pairwise self-join.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    explode,
    expr,
    get,
    lead,
    lit,
    sequence,
    when,
)

from riskloom.functions.times import DAY_SECONDS
from riskloom.operators.hot_keys import HOT_KEY_ROWS, split_hot_keys
from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import number_within
from riskloom.operators.velocity import VELOCITY, cumulative_sum_before, two_day_frames

_CARD_DAY_KEYS = ["cc_num", "_day"]
_CHUNK_KEYS = [*_CARD_DAY_KEYS, "_chunk"]
_DIGIT_UNITS = [10_000, 1_000, 100, 10, 1]


def with_velocity_on_arrival(
    events: DataFrame,
    history: DataFrame,
    id_col: str,
    arrival_cols: Sequence[str],
    hot_rows: int = HOT_KEY_ROWS,
) -> DataFrame:
    """Add ``velocity_last_24h``, counting only earlier arrivals as ordered by ``arrival_cols``.

    ``history`` holds the events that arrived before all of ``events``. Both DataFrames must have
    non-null ``cc_num`` and ``unix_time`` columns.
    """
    new_events = events.select(id_col, *arrival_cols, "cc_num", "unix_time")
    past_events = history.select("cc_num", "unix_time", lit(1).alias("_known"))
    ordinary_events, hot_events = split_hot_keys(
        new_events.unionByName(past_events, allowMissingColumns=True),
        "cc_num",
        hot_rows,
    )
    chunked = two_day_frames(ordinary_events, "unix_time").withColumn("_chunk", lit(0))
    if hot_events is not None:
        hot_chunks = _split_into_chunks(
            two_day_frames(hot_events, "unix_time"), arrival_cols, hot_rows
        )
        chunked = chunked.unionByName(hot_chunks, allowMissingColumns=True)

    event_time_window = Window.partitionBy(*_CHUNK_KEYS).orderBy("_second")
    prior_count, expired_count = (
        cumulative_sum_before(col("_known"), event_time_window, seconds)
        for seconds in (1, DAY_SECONDS + 1)
    )
    arrivals = chunked.withColumn("_at_opening", prior_count - expired_count).where(
        col("_known").isNull()
    )
    grouped_by_event = (
        _with_earlier_arrivals(arrivals, arrival_cols)
        .where("_second >= 0")
        .groupBy(*_CHUNK_KEYS, id_col, "_at_opening")
    )
    velocities = grouped_by_event.agg(
        (col("_at_opening") + F.sum("_earlier_arrivals")).alias(VELOCITY)
    )
    return events.join(velocities.select(id_col, VELOCITY), id_col)


def _split_into_chunks(
    frames: DataFrame, arrival_cols: Sequence[str], chunk_size: int
) -> DataFrame:
    """Split new events into chunks of ``chunk_size`` rows and add each chunk's baseline counts.

    A baseline row's ``_known`` is the number of payments in that second that arrived before the chunk.
    """
    is_new = col("_known").isNull()
    ranked = number_within(frames.where(is_new), _CARD_DAY_KEYS, arrival_cols, "_turn")
    new_events = ranked.withColumn("_chunk", expr(f"_turn DIV {chunk_size}")).drop(
        "_turn"
    )
    past_events = frames.where(~is_new).withColumn("_chunk", lit(-1))

    last_chunks = new_events.groupBy(*_CARD_DAY_KEYS).agg(
        F.max("_chunk").alias("_last_chunk")
    )
    before_last_chunk = lookup_join(
        past_events.unionByName(new_events), last_chunks, _CARD_DAY_KEYS, "inner"
    ).where("_chunk < _last_chunk")
    counts = before_last_chunk.groupBy(*_CHUNK_KEYS, "_second", "_last_chunk").count()
    chunk_order_window = Window.partitionBy(*_CARD_DAY_KEYS, "_second").orderBy(
        "_chunk"
    )
    # Forward-fill each second's running total through the next chunk that adds to it.
    target_chunks = sequence(
        col("_chunk") + 1,
        coalesce(lead("_chunk").over(chunk_order_window), col("_last_chunk")),
    )
    totals = counts.withColumns(
        {"_known": F.sum("count").over(chunk_order_window), "_opened": target_chunks}
    )
    baselines = totals.select(
        *_CARD_DAY_KEYS, "_second", "_known", explode("_opened").alias("_chunk")
    )
    return new_events.unionByName(baselines, allowMissingColumns=True)


def _with_earlier_arrivals(
    arrivals: DataFrame, arrival_cols: Sequence[str]
) -> DataFrame:
    """Explode each event into one row per time-of-day digit, with a partial count in ``_earlier_arrivals``.

    The partial counts sum to the chunk's earlier arrivals in the 24-hour lookback: same-day events at an
    earlier time of day, and previous-day events at the same or a later one. Two times of day are ordered
    by their first differing decimal digit, so a running count per digit value among events with the same
    prefix is enough. In a chunk with no late events, event-time order matches arrival order, so only one
    row per event is needed.
    """
    chunk_window = Window.partitionBy(*_CHUNK_KEYS)
    with_late_flag = arrivals.withColumn(
        "_late",
        col("_second") < F.max("_second").over(chunk_window.orderBy(*arrival_cols)),
    )
    prior_count, expired_count = (
        cumulative_sum_before(lit(1), chunk_window.orderBy("_second"), seconds)
        for seconds in (1, DAY_SECONDS + 1)
    )
    with_in_order_count = with_late_flag.withColumn(
        "_by_time",
        when(~bool_or("_late").over(chunk_window), prior_count - expired_count),
    )
    digit_units = when(col("_by_time").isNull(), lit(_DIGIT_UNITS)).when(
        col("_second") >= 0, lit([1])
    )

    time_of_day = f"pmod(_second, {DAY_SECONDS})"
    digits = with_in_order_count.withColumn("_unit", explode(digit_units)).selectExpr(
        "*",
        f"{time_of_day} DIV (10 * _unit) AS _leading",
        f"{time_of_day} DIV _unit % 10 AS _digit",
    )
    prefix_window = Window.partitionBy(*_CHUNK_KEYS, "_unit", "_leading")
    running_window = prefix_window.orderBy(*arrival_cols).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    running_counts = [
        expr(
            f"count_if(IF(_second >= 0, _digit < {digit}, _digit + int(_unit = 1) > {digit}))"
        ).over(running_window)
        for digit in range(10)
    ]
    partial_count = get(array(*running_counts), col("_digit").cast("int"))
    return digits.withColumn("_earlier_arrivals", coalesce("_by_time", partial_count))
