"""Idempotent Parquet sinks: retrying a micro-batch leaves the output unchanged."""

import math
from collections.abc import Collection, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, greatest, least, lit
from pyspark.sql.types import StructType

from riskloom.functions.times import epoch_day
from riskloom.sources.files import Location
from riskloom.sources.tables import create_small_dataframe

BATCH_COLUMN = "batch"
PARTITION_COLUMN = "part"

# 1 January 2100.
_MAX_EPOCH_DAY = 47_482


def to_day_partition(unix_time: Column) -> Column:
    """Return the epoch day as a partition value, clamping out-of-range timestamps to bound the partition count."""
    return greatest(least(epoch_day(unix_time), lit(_MAX_EPOCH_DAY)), lit(0)).cast(
        "int"
    )


class _BatchPartitionedTable:
    """A table partitioned by batch ID, and then by ``part`` if the schema has that column."""

    def __init__(self, location: Location, schema: StructType | str):
        self.location = location
        self.schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema

    def parts_written(self, batch_id: int) -> list[int]:
        names = self._folder(batch_id).children()
        return [
            int(name.removeprefix(f"{PARTITION_COLUMN}="))
            for name in names
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _folder(self, batch_id: int, partition: int | None = None) -> Location:
        batch_dir = self.location / f"{BATCH_COLUMN}={batch_id}"
        return (
            batch_dir
            if partition is None
            else batch_dir / f"{PARTITION_COLUMN}={partition}"
        )

    def _write(self, df: DataFrame, batch_id: int) -> None:
        partition_columns = (
            [PARTITION_COLUMN] if PARTITION_COLUMN in self.schema.names else []
        )
        df.select(*self.schema.names).write.partitionBy(*partition_columns).mode(
            "overwrite"
        ).parquet(self._folder(batch_id).path)

    def _read(self, folders: Iterable[Location]) -> DataFrame:
        spark = self.location.spark
        paths = [folder.path for folder in folders]
        if not paths:
            return create_small_dataframe(spark, [], self.schema.toDDL())
        return (
            spark.read.schema(self.schema)
            .option("basePath", self.location.path)
            .parquet(*paths)
            .drop(BATCH_COLUMN)
        )


class BatchLog(_BatchPartitionedTable):
    """An append-only table partitioned by batch ID."""

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write the batch and return its rows as read back from storage.

        Output completed by an earlier attempt is not overwritten, since a stream may already have read those files.
        """
        if (self._folder(batch_id) / "_SUCCESS").exists():
            # Force evaluation: a stateful stream only commits its state when the batch is computed.
            df.write.format("noop").mode("append").save()
        else:
            self._write(df, batch_id)
        return self._read([self._folder(batch_id)])

    def read(self) -> DataFrame:
        return self._read([self.location] if self.location.exists() else [])


class PartitionedLog:
    """An append-only table partitioned by ``part`` first, so reading one partition avoids listing the others."""

    def __init__(self, location: Location, schema_ddl: str):
        self.location = location
        self.schema = StructType.fromDDL(
            f"{schema_ddl}, {PARTITION_COLUMN} int, {BATCH_COLUMN} bigint"
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        output_df = df.withColumn(BATCH_COLUMN, lit(batch_id)).select(
            *self.schema.names
        )
        writer = output_df.write.partitionBy(PARTITION_COLUMN, BATCH_COLUMN).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.location.path)

    def read(self, partitions: Iterable[int], before: int) -> DataFrame:
        """Read the rows in ``partitions`` whose batch ID is less than ``before``."""
        spark = self.location.spark
        partition_dirs = (
            self.location / f"{PARTITION_COLUMN}={partition}"
            for partition in partitions
        )
        if not (paths := [folder.path for folder in partition_dirs if folder.exists()]):
            return create_small_dataframe(spark, [], self.schema.toDDL())
        df = (
            spark.read.schema(self.schema)
            .option("basePath", self.location.path)
            .parquet(*paths)
        )
        return df.where(col(BATCH_COLUMN) < before)


class MutableTable(_BatchPartitionedTable):
    """A copy-on-write table in which each batch rewrites only the affected partitions.

    After writing its data, a batch commits an index mapping each partition to the batch that holds it.
    Readers use the latest index, and a batch uses the latest one before its own, so partial writes from
    a failed attempt are never visible.
    """

    def __init__(self, location: Location, schema: StructType | str):
        super().__init__(location, schema)
        self._indexes = location / "_index"
        self._created = set()

    def read(self) -> DataFrame:
        return self._read(
            self._folder(version, partition)
            for partition, version in self._index().items()
        ).drop(PARTITION_COLUMN)

    def parts_before(self, batch_id: int) -> list[int]:
        return list(self._index(before=batch_id))

    def read_before(self, batch_id: int, partitions: Collection[int]) -> DataFrame:
        """Read ``partitions`` from the latest table version before ``batch_id``."""
        index = self._index(before=batch_id)
        return self._read(
            self._folder(version, partition)
            for partition, version in index.items()
            if partition in partitions
        )

    def replace(
        self, partitions: Collection[int], df: DataFrame, batch_id: int
    ) -> None:
        """Overwrite ``partitions`` with the rows of ``df`` that belong to them."""
        if not partitions:
            return
        previous_index = self._index(before=batch_id)
        self._write(
            df.where(col(PARTITION_COLUMN).isin(*partitions)).hint(
                "rebalance", PARTITION_COLUMN
            ),
            batch_id,
        )
        new_entries = dict.fromkeys(self.parts_written(batch_id), batch_id)
        index = {
            partition: version
            for partition, version in previous_index.items()
            if partition not in partitions
        } | new_entries
        (self._indexes / str(batch_id)).write_json(index)
        created_locations = [
            self._indexes / str(batch_id),
            *(self._folder(batch_id, partition) for partition in new_entries),
        ]
        self._created.update(location.path for location in created_locations)
        self._remove_superseded(
            in_use=self._paths_of(batch_id)
            | self._paths_of(self._newest_index(batch_id))
        )

    def _newest_index(self, before: float) -> int | None:
        batch_ids = sorted(map(int, self._indexes.children()), reverse=True)
        return next(
            (
                batch_id
                for batch_id in batch_ids
                if batch_id < before and (self._indexes / str(batch_id)).size()
            ),
            None,
        )

    def _index(self, before: float = math.inf) -> dict[int, int]:
        batch_id = self._newest_index(before)
        raw_index = (
            {} if batch_id is None else (self._indexes / str(batch_id)).read_json()
        )
        return {int(partition): version for partition, version in raw_index.items()}

    def _paths_of(self, batch_id: int | None) -> set[str]:
        """Return the paths of the batch's index file and the partition directories it references."""
        if batch_id is None:
            return set()
        partition_dirs = (
            self._folder(version, partition)
            for partition, version in self._index(batch_id + 1).items()
        )
        return {
            location.path
            for location in (self._indexes / str(batch_id), *partition_dirs)
        }

    def _remove_superseded(self, in_use: set[str]) -> None:
        """Delete paths written by this instance that the last two table versions no longer reference."""
        for stale_path in self._created - in_use:
            fs, path = Location(self.location.spark, stale_path).hadoop()
            fs.delete(path, True)
        self._created &= in_use
