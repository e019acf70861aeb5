"""Read and write tables in Parquet, CSV, JSON or any other format Spark supports."""

import json
from collections.abc import Iterable, Mapping, Sequence
from pathlib import PurePosixPath
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, from_json, inline, lit, nullif
from pyspark.sql.types import ArrayType, StructType

from riskloom.functions.text import trim_ascii
from riskloom.sources.files import Location

FORMAT_BY_EXTENSION = {".csv": "csv", ".json": "json", ".parquet": "parquet"}
SAVE_MODES = ("overwrite", "append", "ignore", "error")
# Write options for CSV or JSON. Gzip files are decompressed automatically on read, but are not splittable.
FAST_GZIP = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}

_CSV_DIALECT = {"header": True, "quote": '"', "escape": '"'}
_READ_OPTIONS = {"csv": _CSV_DIALECT}
_WRITE_OPTIONS = {
    "csv": {
        **_CSV_DIALECT,
        "ignoreLeadingWhiteSpace": False,
        "ignoreTrailingWhiteSpace": False,
    },
}


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read the table at ``<data_dir>/<table>.parquet``."""
    return read_table(table_location(spark, data_dir, table))


def load_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "card_transactions")


def table_location(spark: SparkSession, data_dir: str, table: str) -> Location:
    return Location(spark, data_dir) / f"{table}.parquet"


def infer_format(location: Location) -> str:
    """Infer the file format from the extension. For a directory without one, use its first data file."""
    extension = PurePosixPath(location.name).suffix
    if not extension and location.is_folder():
        extension = next(
            (PurePosixPath(file.path).suffix for file in location.data_files()), ""
        )
    if extension.lower() not in FORMAT_BY_EXTENSION:
        raise ValueError(
            f"unknown file extension {extension!r} at {location}; use one of {list(FORMAT_BY_EXTENSION)}"
        )
    return FORMAT_BY_EXTENSION[extension.lower()]


def read_table(
    location: Location,
    schema: StructType | str | None = None,
    file_format: str | None = None,
    **options: Any,
) -> DataFrame:
    """Read a file or directory, inferring the format (from the extension) and the schema unless they are given.

    Large CSV files are split on line boundaries. Pass ``multiLine=True`` if fields may contain newlines; each
    file is then read by a single task.
    """
    location.require()
    file_format = file_format or infer_format(location)
    reader = location.spark.read.format(file_format)
    reader = (
        reader.option("inferSchema", True) if schema is None else reader.schema(schema)
    )
    return reader.options(**{**_READ_OPTIONS.get(file_format, {}), **options}).load(
        location.path
    )


def write_table(
    rows: DataFrame,
    location: Location,
    mode: str = "error",
    file_format: str | None = None,
    **options: Any,
) -> None:
    """Write ``rows`` to a directory with the given save ``mode``. By default, the extension determines the format.

    For CSV, strings are trimmed and empty strings become null; other formats preserve values unchanged.
    """
    if mode not in SAVE_MODES:
        raise ValueError(f"unknown save mode {mode!r}; use one of {SAVE_MODES}")
    if mode == "overwrite" and _is_input_location(rows, location):
        raise ValueError(
            f"overwriting {location} would destroy the rows that are to be written"
        )
    file_format = file_format or infer_format(location)
    if file_format == "csv":
        string_cols = [name for name, dtype in rows.dtypes if dtype == "string"]
        rows = rows.withColumns(
            {name: nullif(trim_ascii(col(name)), lit("")) for name in string_cols}
        )
    options = {**_WRITE_OPTIONS.get(file_format, {}), **options}
    rows.write.format(file_format).mode(mode).options(**options).save(location.path)


def rebalance_partitions(rows: DataFrame) -> DataFrame:
    """Rebalance to the session's advisory partition size to avoid writing small or oversized files."""
    return rows.hint("rebalance")


def save_parquet(
    rows: DataFrame,
    location: Location,
    folders_by: Sequence[str] = (),
    mode: str = "error",
    **options: Any,
) -> DataFrame:
    """Write ``rows`` as Parquet and read them back. Use ``overwrite`` for jobs that may rerun in the same directory."""
    rows.write.partitionBy(*folders_by).mode(mode).options(**options).parquet(
        location.path
    )
    return (
        location.spark.read.schema(rows.schema)
        .parquet(location.path)
        .select(*rows.columns)
    )


def observe_metrics(
    rows: DataFrame, metrics: Mapping[str, Column]
) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics that are computed during the next action, without an extra pass."""
    observation = Observation()
    return (
        rows.observe(
            observation, *(metric.alias(name) for name, metric in metrics.items())
        ),
        observation,
    )


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows, parsing them in the JVM to avoid starting a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    )
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(records_json), ArrayType(struct_type)))
    )


def _is_input_location(rows: DataFrame, location: Location) -> bool:
    prefix = f"{location.uri()}/"
    return location.exists() and any(
        f"{file}/".startswith(prefix) for file in rows.inputFiles()
    )
