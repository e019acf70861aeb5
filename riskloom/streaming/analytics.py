"""Real-time metrics over the prediction stream. All are independent of message order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    desc,
    flatten,
    hour,
    lit,
    sort_array,
    timestamp_add,
    unix_seconds,
)

from riskloom.functions.decisions import risk_tier_counts
from riskloom.functions.times import from_utc_ntz
from riskloom.operators.messages import parse_predictions
from riskloom.operators.monitoring import riskiest_predictions
from riskloom.operators.ordering import top_per_group
from riskloom.sources.files import Location
from riskloom.streaming.job import StreamJob, cached
from riskloom.streaming.sinks import PARTITION_COLUMN, MutableTable, to_day_partition

TOP_PROBABILITIES = 5


class ActionTotals(StreamJob):
    """Maintains counts, the mean probability and the top probabilities per action.

    Streaming aggregation has no bounded top-N aggregate, so each batch is aggregated by action and
    merged into the stored totals.
    """

    _ONLY_PART = 0

    def __init__(self, job_dir: Location):
        super().__init__(job_dir)
        self.totals = MutableTable(
            job_dir / "totals",
            "action string, scored_count bigint, fraud_count bigint, probability_sum double,"
            f" top_probabilities array<double>, {PARTITION_COLUMN} int",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        action = coalesce("action", lit("unknown")).alias("action")
        return (
            parse_predictions(messages)
            .where("has_prediction")
            .select(action, "prediction", "probability")
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            batch_totals_df = batch.groupBy("action").agg(
                count("*").alias("scored_count"),
                count_if(col("prediction") == 1).alias("fraud_count"),
                F.sum("probability").alias("probability_sum"),
            )
            top_n_df = top_per_group(
                batch, ["action"], [desc("probability")], TOP_PROBABILITIES, "rank"
            )
            top_n_df = top_n_df.select(
                "action", array("probability").alias("top_probabilities")
            )
            existing_df = self.totals.read_before(batch_id, [self._ONLY_PART])
            combined_df = existing_df.unionByName(
                batch_totals_df, allowMissingColumns=True
            ).unionByName(top_n_df, allowMissingColumns=True)
            probabilities_desc = sort_array(
                flatten(collect_list("top_probabilities")), asc=False
            )
            merged_df = combined_df.groupBy("action").agg(
                *(
                    F.sum(name).alias(name)
                    for name in ("scored_count", "fraud_count", "probability_sum")
                ),
                F.slice(probabilities_desc, 1, TOP_PROBABILITIES).alias(
                    "top_probabilities"
                ),
            )
            self.totals.replace(
                [self._ONLY_PART],
                merged_df.withColumn(PARTITION_COLUMN, lit(self._ONLY_PART)),
                batch_id,
            )

    def result(self) -> DataFrame:
        mean_probability = (col("probability_sum") / col("scored_count")).alias(
            "mean_probability"
        )
        return self.totals.read().select(
            "action",
            "scored_count",
            "fraud_count",
            mean_probability,
            "top_probabilities",
        )


class RiskiestPayments(StreamJob):
    """Maintains the top five scored payments by fraud probability, with their card, category and amount."""

    _ONLY_PART = 0

    def __init__(self, job_dir: Location):
        super().__init__(job_dir)
        self.riskiest = MutableTable(
            job_dir / "riskiest",
            "risk_rank int, partition_id bigint, msg_offset bigint, cc_num string, category string, amount double,"
            f" probability double, status string, {PARTITION_COLUMN} int",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        return parse_predictions(messages).where("has_prediction").drop("payload")

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        prediction_cols = {
            "has_prediction": lit(True),
            "prediction": (col("status") == "FRAUD").cast("int"),
        }
        existing_df = self.riskiest.read_before(
            batch_id, [self._ONLY_PART]
        ).withColumns(prediction_cols)
        top_risk_df = riskiest_predictions(
            existing_df.unionByName(batch, allowMissingColumns=True)
        )
        self.riskiest.replace(
            [self._ONLY_PART],
            top_risk_df.withColumn(PARTITION_COLUMN, lit(self._ONLY_PART)),
            batch_id,
        )

    def result(self) -> DataFrame:
        return self.riskiest.read()


class HourlyStatistics(StreamJob):
    """Maintains alert and risk tier counts per processing hour.

    The state is one small row per hour, so no watermark is needed and late messages are never dropped.
    """

    output_mode = "update"

    def __init__(self, job_dir: Location):
        super().__init__(job_dir)
        self.hours = MutableTable(
            job_dir / "hours",
            "hour_start timestamp_ntz, scored_count bigint, fraud_count bigint, mean_probability double,"
            f" max_probability double, high_risk bigint, medium_risk bigint, low_risk bigint, {PARTITION_COLUMN} int",
        )

    def transform(self, messages: DataFrame) -> DataFrame:
        scored_df = parse_predictions(messages).where("has_prediction")
        timestamped_df = scored_df.withColumn(
            "time", coalesce("processed_at", "broker_time")
        )
        hour_start = timestamp_add(
            "HOUR", hour("time"), col("time").cast("date").cast("timestamp_ntz")
        )
        hourly_df = timestamped_df.groupBy(hour_start.alias("hour_start")).agg(
            count("*").alias("scored_count"),
            count_if(col("prediction") == 1).alias("fraud_count"),
            avg("probability").alias("mean_probability"),
            F.max("probability").alias("max_probability"),
            *risk_tier_counts(col("probability")),
        )
        return hourly_df.withColumn(
            PARTITION_COLUMN,
            to_day_partition(unix_seconds(from_utc_ntz(col("hour_start")))),
        )

    def write_batch(self, batch: DataFrame, batch_id: int) -> None:
        with cached(batch):
            day_partitions = [
                day for (day,) in batch.select(PARTITION_COLUMN).distinct().collect()
            ]
            unchanged_df = self.hours.read_before(batch_id, day_partitions).join(
                batch, "hour_start", "left_anti"
            )
            self.hours.replace(
                day_partitions, unchanged_df.unionByName(batch), batch_id
            )

    def result(self) -> DataFrame:
        return self.hours.read()
