"""Version history, retention and completeness checks over an artifact store listing.

A listing has ``object_key``, ``size_bytes`` and ``modified_at``. Keys have the form
``artifacts/AREA/RUN/NAME``, where RUN is a 14-digit timestamp and NAME is a file or directory. Runs
are always ordered by that timestamp, because modification times change when files are copied or repaired.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count,
    desc,
    explode,
    get,
    lit,
    map_from_entries,
    split,
    struct,
    substring_index,
    try_element_at,
    when,
)

from riskloom.operators.joins import lookup_join
from riskloom.operators.ordering import number_within, top_per_group
from riskloom.sources.run_store import EXPECTED_OUTPUTS, MAX_RETAINED_RUNS

_RUN_KEY_PATTERN = r"\Aartifacts/[^/]+/[0-9]{14}/"


def artifact_versions(listing: DataFrame) -> DataFrame:
    """Aggregate object count, total size and last modified time by ``area``, ``artifact_name`` and ``run_id``."""
    return (
        _with_key_parts(listing)
        .where(col("artifact_name") != "")
        .groupBy("area", "artifact_name", "run_id")
        .agg(
            count("*").alias("object_count"),
            F.sum("size_bytes").alias("total_bytes"),
            F.max("modified_at").alias("last_modified"),
        )
    )


def latest_artifacts(listing: DataFrame) -> DataFrame:
    """Return the artifacts from the latest run in each area, even if that run is incomplete."""
    versions = artifact_versions(listing)
    latest_runs = versions.groupBy("area").agg(F.max("run_id").alias("run_id"))
    path = concat_ws("/", lit("artifacts"), "area", "run_id", "artifact_name")
    return versions.join(latest_runs, ["area", "run_id"], "left_semi").select(
        "area",
        "artifact_name",
        "run_id",
        path.alias("artifact_path"),
        "object_count",
        "total_bytes",
    )


def version_history(
    listing: DataFrame, extensions: Sequence[str] = ("csv", "parquet")
) -> DataFrame:
    """List all versions of the artifacts with the given extensions; ``version_no`` 1 is the latest."""
    name = col("artifact_name")
    versions = artifact_versions(listing).where(
        name.contains(".") & substring_index(name, ".", -1).isin(*extensions)
    )
    ranked = number_within(
        versions, ["area", "artifact_name"], [desc("run_id")], "newer_versions"
    )
    version_no = (col("newer_versions") + 1).alias("version_no")
    return ranked.select(
        "area",
        name,
        "run_id",
        version_no,
        "object_count",
        "total_bytes",
        "last_modified",
    )


def with_expiry(listing: DataFrame, max_runs: int = MAX_RETAINED_RUNS) -> DataFrame:
    """Add ``area``, ``run_id`` and an ``expired`` flag for runs older than their area's latest ``max_runs`` runs."""
    if max_runs < 1:
        raise ValueError(f"at least one run must be kept, not {max_runs}")
    objects = _with_key_parts(listing).drop("artifact_name")
    runs = objects.select("area", "run_id").dropna().distinct()
    retained_runs = top_per_group(runs, ["area"], [desc("run_id")], max_runs, "age")
    retention_cutoffs = retained_runs.groupBy("area").agg(
        F.min("run_id").alias("oldest_kept")
    )
    is_expired = coalesce(col("run_id") < col("oldest_kept"), lit(False))
    return (
        lookup_join(objects, retention_cutoffs, ["area"])
        .withColumn("expired", is_expired)
        .drop("oldest_kept")
    )


def expired_runs(objects: DataFrame) -> DataFrame:
    """Compute ``object_count`` and ``freed_bytes`` for each expired run in the output of ``with_expiry``."""
    runs = objects.where("expired").groupBy("area", "run_id")
    return runs.agg(
        count("*").alias("object_count"), F.sum("size_bytes").alias("freed_bytes")
    )


def missing_outputs(
    listing: DataFrame, expected: Mapping[str, Sequence[str]] = EXPECTED_OUTPUTS
) -> DataFrame:
    """Return one row per run and expected artifact that is ``absent`` or ``empty``, as recorded in ``problem``."""
    expected_names = coalesce(
        *(
            when(col("area") == area, lit(list(names)))
            for area, names in expected.items()
        )
    )
    size_entry = when(
        array_contains(expected_names, col("artifact_name")),
        struct("artifact_name", "total_bytes"),
    )
    versions = artifact_versions(listing).where(col("area").isin(*expected))
    runs = versions.groupBy("area", "run_id").agg(
        map_from_entries(collect_list(size_entry)).alias("sizes")
    )
    size = try_element_at("sizes", col("artifact_name"))
    return (
        runs.withColumn("artifact_name", explode(expected_names))
        .withColumn("problem", when(size.isNull(), "absent").when(size == 0, "empty"))
        .where(col("problem").isNotNull())
        .drop("sizes")
    )


def _with_key_parts(listing: DataFrame) -> DataFrame:
    """Parse ``area``, ``run_id`` and ``artifact_name`` from the object key; all are null outside a run prefix."""
    key = col("object_key")
    parts = when(key.rlike(_RUN_KEY_PATTERN), split(key, "/", 5))
    return listing.withColumns(
        {"area": get(parts, 1), "run_id": get(parts, 2), "artifact_name": get(parts, 3)}
    )
