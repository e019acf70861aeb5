"""Ordered replay of stored topics, for jobs that need their micro-batches in arrival order.

A stored topic can have any file layout, such as one file per partition. Unprocessed files are therefore
range-partitioned, in a single pass, into periods of one micro-batch each. The periods are then moved into
the job's streaming source directory one at a time. Jobs must sort the rows within a batch themselves.
"""

import logging
import math
from abc import abstractmethod
from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    floor,
    format_string,
    spark_partition_id,
    unix_micros,
)

from riskloom.functions.times import from_utc_ntz
from riskloom.schemas import ARRIVAL_ORDER
from riskloom.sources.files import FileInfo, Location
from riskloom.sources.topics import BATCH_BYTES_PER_CORE, default_batch_bytes
from riskloom.streaming.job import StreamJob, cached

log = logging.getLogger(__name__)

# Manifest of a delivery's source files. Written after its periods, so it also serves as a completion marker.
_SOURCES_FILE = "sources.json"


class OrderedJob(StreamJob):
    """A single-stream job whose batches retain the ``arrival_order`` columns: a timestamp, then tie-breakers.

    ``catch_up`` returns the same result regardless of file layout and batch size. Late rows from a live
    source are treated as current arrivals. They are never dropped, but each out-of-order batch is logged
    and counted in ``arrivals``.
    """

    arrival_order: Sequence[str] = ARRIVAL_ORDER

    @abstractmethod
    def write_in_order(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write the next micro-batch in arrival order."""

    def catch_up(self, *topics: Location, batch_bytes: int | None = None) -> DataFrame:
        (topic,) = topics
        source_dir = self.folder / "replay" / "released"
        for delivery_dir in self._deliveries(
            topic, batch_bytes or default_batch_bytes(topic.spark)
        ):
            for period_dir in (delivery_dir / "periods").glob("period=*"):
                completion_marker = delivery_dir / f"{period_dir.name}.drained"
                target_dir = source_dir / delivery_dir.name / period_dir.name
                if not completion_marker.exists():
                    for file in list(period_dir.data_files()):
                        Location(topic.spark, file.path).move_into(target_dir)
                    super().catch_up(source_dir, batch_bytes=target_dir.size())
                    completion_marker.write_text("")
        return self.result()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            self._record_arrivals(batch_df, batch_id)
            self.write_in_order(batch_df, batch_id)

    def arrivals(self, batch_id: int) -> dict:
        """Return the ``latest`` arrival key and the ``batches_out_of_order`` count as of ``batch_id``."""
        stats_file = self.folder / "arrivals" / f"{batch_id}.json"
        return (
            stats_file.read_json()
            if stats_file.exists()
            else {"latest": [], "batches_out_of_order": 0}
        )

    def _record_arrivals(self, batch_df: DataFrame, batch_id: int) -> None:
        time_column, *tie_breakers = self.arrival_order
        arrival_key = array(unix_micros(from_utc_ntz(col(time_column))), *tie_breakers)
        min_key, max_key = (
            batch_df.dropna(subset=list(self.arrival_order))
            .agg(F.min(arrival_key), F.max(arrival_key))
            .first()
        )
        stats = self.arrivals(batch_id - 1)
        if min_key and min_key < stats["latest"]:
            log.warning(
                "batch %d of %s starts before an earlier batch ended",
                batch_id,
                self.folder,
            )
            stats["batches_out_of_order"] += 1
        stats["latest"] = max(stats["latest"], max_key or [])
        (self.folder / "arrivals" / f"{batch_id}.json").write_json(stats)

    def _deliveries(self, topic: Location, batch_bytes: int) -> Iterator[Location]:
        """Yield the last delivery directory, in case it was interrupted, then stage and yield one for any new files."""
        staging_dir = self.folder / "replay"
        manifests = [
            file
            for file in staging_dir.glob(f"delivery_*/{_SOURCES_FILE}")
            if file.size()
        ]
        if manifests:
            yield staging_dir / f"delivery_{len(manifests) - 1}"
        staged_paths = {path for manifest in manifests for path in manifest.read_json()}
        if new_files := [
            file
            for file in topic.require().data_files()
            if file.path not in staged_paths
        ]:
            delivery_dir = staging_dir / f"delivery_{len(manifests)}"
            self._cut_into_periods(new_files, delivery_dir / "periods", batch_bytes)
            (delivery_dir / _SOURCES_FILE).write_json([file.path for file in new_files])
            yield delivery_dir

    def _cut_into_periods(
        self, files: Sequence[FileInfo], target_dir: Location, batch_bytes: int
    ) -> None:
        total_bytes = sum(file.size for file in files) or 1
        num_periods = math.ceil(total_bytes / batch_bytes)
        files_per_period = math.ceil(
            min(total_bytes, batch_bytes) / BATCH_BYTES_PER_CORE
        )
        source_df = target_dir.spark.read.schema(self.source_schema).parquet(
            *(file.path for file in files)
        )
        period = format_string("%09d", floor(spark_partition_id() / files_per_period))
        partitioned_df = source_df.repartitionByRange(
            num_periods * files_per_period, *self.arrival_order
        ).withColumn("period", period)
        partitioned_df.write.partitionBy("period").mode("overwrite").parquet(
            target_dir.path
        )
