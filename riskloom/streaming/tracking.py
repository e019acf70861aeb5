"""Track scored requests as they arrive, in fixed-size batches per tracking run."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    element_at,
    first,
    inline,
    lit,
    pmod,
    sort_array,
    struct,
    when,
    xxhash64,
)

from riskloom.operators.joins import lookup_join
from riskloom.operators.monitoring import (
    BATCH_SIZE,
    batch_aggregates,
    with_batch_numbers,
)
from riskloom.schemas import REQUEST_SCHEMA
from riskloom.sources.files import Location
from riskloom.sources.tables import create_small_dataframe
from riskloom.streaming.job import cached
from riskloom.streaming.replay import OrderedJob
from riskloom.streaming.sinks import PARTITION_COLUMN, BatchLog, MutableTable

_RUN_BUCKETS = 8
# Field order matters: structs with this schema sort in arrival order.
_TRACKED_REQUEST_SCHEMA = (
    "logged_at timestamp_ntz, request_id bigint, inference_time_ms double, fraud_probability double,"
    f" predicted_class int, input_data struct<{REQUEST_SCHEMA}>"
)


class BatchTracker(OrderedJob):
    """Writes each run's batches, with their statistics and requests, as soon as they are full.

    A run's partial batch stays buffered across pauses and restarts, until ``close`` flushes it and ends tracking.
    """

    source_schema = f"tracker_run string, {_TRACKED_REQUEST_SCHEMA}"
    arrival_order = ("logged_at", "request_id")

    def __init__(self, folder: Location):
        super().__init__(folder)
        batch_schema = _aggregate_batches(
            create_small_dataframe(
                folder.spark, [], f"batch_no bigint, {self.source_schema}"
            )
        ).schema
        self.full = BatchLog(folder / "batches.parquet", batch_schema)
        self.short = BatchLog(folder / "last_batches.parquet", batch_schema)
        state_schema = f"tracker_run string, finished bigint, requests array<struct<{_TRACKED_REQUEST_SCHEMA}>>, {PARTITION_COLUMN} int"
        self.runs = MutableTable(folder / "runs", state_schema)

    def transform(self, requests: DataFrame) -> DataFrame:
        return requests

    def write_in_order(self, batch_df: DataFrame, batch_id: int) -> None:
        if self.short.location.exists():
            raise ValueError(f"tracking in {self.folder} has ended")
        bucket = pmod(xxhash64("tracker_run"), lit(_RUN_BUCKETS)).cast("int")
        partitions = batch_df.agg(collect_set(bucket)).first()[0]
        previous_state = self.runs.read_before(batch_id, partitions).drop(
            PARTITION_COLUMN
        )
        numbered_df = with_batch_numbers(
            previous_state.select("tracker_run", inline("requests")).unionByName(
                batch_df
            )
        )
        renumbered_df = lookup_join(
            numbered_df, previous_state.drop("requests"), ["tracker_run"]
        ).fillna({"finished": 0})
        renumbered_df = renumbered_df.withColumn(
            "batch_no", col("batch_no") + col("finished")
        ).drop("finished")

        with cached(_aggregate_batches(renumbered_df)) as batches:
            is_full = col("batch_size") == BATCH_SIZE
            self.full.append(batches.where(is_full), batch_id)
            updated_state = batches.groupBy("tracker_run").agg(
                F.max(col("batch_no") - (~is_full).cast("int")).alias("finished"),
                first(when(~is_full, col("requests")), ignorenulls=True).alias(
                    "requests"
                ),
            )
            unchanged_state = lookup_join(
                previous_state, updated_state, ["tracker_run"], "left_anti"
            )
            self.runs.replace(
                partitions,
                unchanged_state.unionByName(updated_state).withColumn(
                    PARTITION_COLUMN, bucket
                ),
                batch_id,
            )

    def close(self) -> DataFrame:
        """End tracking, flush the partial batches and return ``result()``."""
        buffered_requests = self.runs.read().selectExpr(
            "tracker_run", "finished + 1 AS batch_no", "inline(requests)"
        )
        self.short.append(_aggregate_batches(buffered_requests), 0)
        return self.result()

    def result(self) -> DataFrame:
        """Return the statistics of every stored batch."""
        return self.full.read().unionByName(self.short.read()).drop("requests")


def _aggregate_batches(requests: DataFrame) -> DataFrame:
    sorted_requests = sort_array(
        collect_list(struct(*requests.drop("tracker_run", "batch_no").columns))
    )
    return requests.groupBy("tracker_run", "batch_no").agg(
        element_at(sorted_requests.request_id, 1).alias("first_request_id"),
        element_at(sorted_requests.request_id, -1).alias("last_request_id"),
        *batch_aggregates(),
        sorted_requests.alias("requests"),
    )
