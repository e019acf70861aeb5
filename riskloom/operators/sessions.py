"""Sessionization of card payments by inactivity gap."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, try_subtract

from riskloom.functions.numbers import floor_div

SESSION_GAP_SECONDS = 1800


def sessionize_card_events(
    events: DataFrame,
    existing_sessions: DataFrame | None = None,
    gap_seconds: int = SESSION_GAP_SECONDS,
) -> DataFrame:
    """Sessionize ``events`` (``cc_num``, ``unix_time``, ``amt``) and merge with ``existing_sessions`` of other events.

    A session ends after more than ``gap_seconds`` of inactivity. Events in the same time bucket of
    that length always share a session and are pre-aggregated, so even a hot card sends one row per
    bucket to the window rather than one per payment.
    """
    event_time = col("unix_time")
    intervals = events.select(
        "cc_num",
        event_time.alias("first_time"),
        event_time.alias("last_time"),
        lit(1).alias("event_count"),
        col("amt").alias("max_amount"),
    )
    intervals = _merge_sessions(intervals, floor_div(col("first_time"), gap_seconds))
    if existing_sessions is not None:
        intervals = intervals.unionByName(existing_sessions.select(*intervals.columns))
    card_window = Window.partitionBy("cc_num").orderBy("first_time", "last_time")
    previous_end = F.max("last_time").over(
        card_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    within_gap = coalesce(
        try_subtract("first_time", previous_end) <= gap_seconds, lit(False)
    )
    numbered_df = intervals.withColumn("starts", ~within_gap).withColumn(
        "session", count_if("starts").over(card_window)
    )
    return _merge_sessions(numbered_df, col("session"))


def _merge_sessions(intervals: DataFrame, group_key: Column) -> DataFrame:
    merged_df = intervals.groupBy("cc_num", group_key.alias("together")).agg(
        F.min("first_time").alias("first_time"),
        F.max("last_time").alias("last_time"),
        F.sum("event_count").alias("event_count"),
        F.max("max_amount").alias("max_amount"),
    )
    return merged_df.drop("together")
