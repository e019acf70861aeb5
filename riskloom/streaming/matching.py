"""Join the payment and prediction streams to measure scoring latency and find unmatched payments."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    explode,
    unix_micros,
    unix_seconds,
)

from riskloom.functions.numbers import floor_div
from riskloom.functions.times import from_utc_ntz
from riskloom.operators.messages import parse_predictions, parse_payment_events
from riskloom.operators.monitoring import filter_valid_predictions
from riskloom.sources.files import Location
from riskloom.streaming.job import StreamJob, cached
from riskloom.streaming.sinks import (
    BATCH_COLUMN,
    PARTITION_COLUMN,
    BatchLog,
    MutableTable,
    PartitionedLog,
    to_day_partition,
)

MATCH_WINDOW_SECONDS = 600

_MATCH_WINDOW_MICROS = MATCH_WINDOW_SECONDS * 1_000_000
_PAYMENT_COLUMNS = ("partition_id", "msg_offset", "event_id", "true_fraud_label")
_PAYMENT_SCHEMA = (
    "partition_id bigint, msg_offset bigint, event_id string, true_fraud_label int"
)


class PredictionMatcher(StreamJob):
    """Joins each payment message to the predictions for its event that arrive within ``MATCH_WINDOW_SECONDS``.

    Both message types are appended to a log partitioned by broker date, and each micro-batch is joined
    with the logged messages around its time range. There is no watermark, so the result is independent
    of message order and of the lag between the two streams.
    """

    def __init__(self, folder: Location):
        super().__init__(folder)
        self.seen = PartitionedLog(
            folder / "seen.parquet", f"{_PAYMENT_SCHEMA}, prediction int, micros bigint"
        )
        self.matched = BatchLog(
            folder / "matched.parquet",
            f"{_PAYMENT_SCHEMA}, prediction int, delay_us bigint",
        )
        self.unanswered = MutableTable(
            folder / "unanswered", f"{_PAYMENT_SCHEMA}, {PARTITION_COLUMN} int"
        )

    def transform(
        self, payment_messages: DataFrame, prediction_messages: DataFrame
    ) -> DataFrame:
        """Parse and union the two streams. Payment rows have a null ``prediction``."""
        payments = (
            parse_payment_events(payment_messages)
            .dropna(subset="event_id")
            .select(*_PAYMENT_COLUMNS, "broker_time")
        )
        predictions = filter_valid_predictions(
            parse_predictions(prediction_messages)
        ).select("event_id", "prediction", "broker_time")
        arrival_time = from_utc_ntz(col("broker_time"))
        messages = payments.unionByName(predictions, allowMissingColumns=True)
        return messages.withColumns(
            {
                "micros": unix_micros(arrival_time),
                PARTITION_COLUMN: to_day_partition(unix_seconds(arrival_time)),
            }
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            days, min_micros, max_micros = batch_df.agg(
                collect_set(PARTITION_COLUMN), F.min("micros"), F.max("micros")
            ).first()
            if not days:
                return
            self.seen.append(batch_df, batch_id)

        candidates = self.seen.read(
            {day + delta for day in days for delta in (-1, 0, 1)}, before=batch_id + 1
        )
        candidates = candidates.where(
            col("micros").between(
                min_micros - _MATCH_WINDOW_MICROS, max_micros + _MATCH_WINDOW_MICROS
            )
        )
        payments = candidates.where("prediction IS NULL")
        predictions = candidates.where("prediction IS NOT NULL")
        is_new = col(BATCH_COLUMN) == batch_id
        new_matches = _pairs(payments.where(is_new), predictions).union(
            _pairs(payments.where(~is_new), predictions.where(is_new))
        )
        matched_df = self.matched.append(new_matches, batch_id)

        affected_days = {day + delta for day in days for delta in (-1, 0)}
        pending_df = self.unanswered.read_before(batch_id, affected_days)
        pending_df = pending_df.unionByName(
            payments.where(is_new).select(*pending_df.columns)
        )
        self.unanswered.replace(
            affected_days,
            pending_df.join(matched_df, ["partition_id", "msg_offset"], "left_anti"),
            batch_id,
        )

    def result(self) -> DataFrame:
        """Return one row per match, plus one with null ``prediction`` and ``delay_us`` per payment not yet matched."""
        return self.matched.read().unionByName(
            self.unanswered.read(), allowMissingColumns=True
        )


def _pairs(payments: DataFrame, predictions: DataFrame) -> DataFrame:
    """Join payments to their predictions within the match window.

    The join key includes a time bucket, so a repeatedly resent event is not joined to all of its predictions.
    """
    micros = col("micros")
    time_bucket = floor_div(micros, _MATCH_WINDOW_MICROS)
    bucketed_payments = payments.select(
        *_PAYMENT_COLUMNS, micros.alias("asked_at"), time_bucket.alias("slot")
    )
    bucketed_predictions = predictions.select(
        "event_id",
        "prediction",
        micros,
        explode(array(time_bucket, time_bucket - 1)).alias("slot"),
    )
    joined_df = bucketed_payments.join(
        bucketed_predictions, ["event_id", "slot"]
    ).withColumn("delay_us", micros - col("asked_at"))
    return joined_df.where(col("delay_us").between(0, _MATCH_WINDOW_MICROS))
