"""Versioned snapshots of the payment table, with retention limited to the latest runs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from riskloom.schemas import LABEL, TRANSACTION_SCHEMA
from riskloom.sources.files import Location
from riskloom.sources.run_store import MAX_RETAINED_RUNS, SnapshotStore
from riskloom.sources.tables import create_small_dataframe

SNAPSHOT_AREA = "payment_snapshots"


def store_snapshots(
    snapshots: Mapping[str, DataFrame], root: Location, keep: int = MAX_RETAINED_RUNS
) -> list[str]:
    """Write each snapshot under its run id, oldest first, then delete those outside the latest ``keep`` runs.

    Expired runs written by earlier calls are not deleted. Their ids are returned and recorded in the store.
    """
    store = SnapshotStore(root, SNAPSHOT_AREA)
    for run_id in sorted(snapshots):
        store.write(run_id, snapshots[run_id])
    return store.retain(keep)


def describe_snapshots(root: Location) -> DataFrame:
    """Return one row per stored run with its row, fraud and card counts, last payment time and ``is_latest`` flag."""
    store = SnapshotStore(root, SNAPSHOT_AREA)
    run_ids = store.runs()
    snapshots = (
        store.read(run_ids)
        if run_ids
        else create_small_dataframe(
            root.spark, [], f"run_id string, {TRANSACTION_SCHEMA.toDDL()}"
        )
    )
    summary_df = snapshots.groupBy("run_id").agg(
        count("*").alias("row_count"),
        count_if(col(LABEL) == 1).alias("fraud_count"),
        count_distinct("cc_num").alias("card_count"),
        F.max("unix_time").alias("last_unix_time"),
    )
    return summary_df.withColumn("is_latest", col("run_id") == lit(store.latest()))
