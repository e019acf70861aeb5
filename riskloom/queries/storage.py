"""File format conversion for payments, and artifact store maintenance."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from riskloom.functions.numbers import as_double
from riskloom.operators import inventory
from riskloom.operators.dedup import deduplicate_sparse_with_counts, distinct_payments
from riskloom.operators.shaping import cast_columns
from riskloom.schemas import LABEL
from riskloom.session import run_concurrently
from riskloom.sources.files import Location, write_metrics_report
from riskloom.sources.tables import (
    FAST_GZIP,
    load,
    load_payments,
    observe_metrics,
    read_table,
    save_parquet,
    write_table,
)
from riskloom.sources.workspace import new_workspace

# Multiline CSV files are not splittable across tasks, so cap the rows per file.
EXPORT_FILE_ROWS = 500_000


def export_and_reload_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip payments through CSV, JSON and Parquet. Return each format's distinct rows with a ``copies`` count."""
    payments_df = load_payments(spark, data_dir)
    output_dir = new_workspace(spark, "export_and_reload_transactions")

    def export_and_reload(file_format: str) -> DataFrame:
        target = output_dir / f"transactions.{file_format}"
        # Compress JSON: every line repeats all column names, which makes it twice the size of the CSV.
        compression_options = FAST_GZIP if file_format == "json" else {}
        write_table(
            payments_df,
            target,
            "overwrite",
            maxRecordsPerFile=EXPORT_FILE_ROWS,
            **compression_options,
        )
        reloaded_df = read_table(
            target, payments_df.schema, multiLine=file_format == "csv"
        )
        return reloaded_df.select(lit(file_format).alias("file_format"), "*")

    reloaded_dfs = run_concurrently(
        spark, [partial(export_and_reload, fmt) for fmt in ("csv", "json", "parquet")]
    )
    return deduplicate_sparse_with_counts(
        reduce(DataFrame.unionByName, reloaded_dfs), "row_id", within=["file_format"]
    )


def rejoin_features_and_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write features and labels as separate CSV tables, reload them with schema inference and join on ``row_id``."""
    payments_df = load_payments(spark, data_dir).withColumn("amt", as_double("amt"))
    output_dir = new_workspace(spark, "rejoin_features_and_labels")
    tables = {
        "features.csv": distinct_payments(
            payments_df, "cc_num", "amt", "city_pop", "unix_time"
        ),
        "labels.csv": distinct_payments(payments_df, LABEL).dropna(),
    }
    jobs = [
        partial(_round_trip_csv, df, output_dir / name) for name, df in tables.items()
    ]
    features_df, labels_df = run_concurrently(spark, jobs)
    joined_df = features_df.join(labels_df, "row_id", "left")
    joined_df, observation = observe_metrics(
        joined_df, {"unlabelled": count_if(col(LABEL).isNull())}
    )
    saved_df = save_parquet(joined_df, output_dir / "paired.parquet")
    write_metrics_report(output_dir, "feature_rows", observation.get)
    return saved_df


def latest_run_artifacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the artifacts of the latest run in each artifact area."""
    return inventory.latest_artifacts(load(spark, data_dir, "artifact_objects"))


def artifact_version_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every stored version of each CSV and Parquet artifact, numbered newest first."""
    return inventory.version_history(load(spark, data_dir, "artifact_objects"))


def expire_old_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return runs older than each area's latest five, and write the keys to delete and retain. Nothing is deleted."""
    output_dir = new_workspace(spark, "expire_old_runs")
    objects_df = inventory.with_expiry(load(spark, data_dir, "artifact_objects"))
    retention_action = when(col("expired"), "delete").otherwise("survive")
    saved_df = save_parquet(
        objects_df.withColumn("fate", retention_action),
        output_dir / "objects.parquet",
        folders_by=["fate"],
    )
    return inventory.expired_runs(saved_df)


def validate_run_outputs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the expected outputs of preparation and training runs that are missing or empty."""
    return inventory.missing_outputs(load(spark, data_dir, "artifact_objects"))


def _round_trip_csv(rows: DataFrame, target: Location) -> DataFrame:
    """Write and reload a CSV table, restoring the original types since schema inference picks the narrowest ones."""
    write_table(rows, target)
    return cast_columns(read_table(target, multiLine=False), dict(rows.dtypes))
