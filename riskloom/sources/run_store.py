"""Versioned outputs stored at ``<root>/artifacts/<area>/<run id>/<name>``, where the run ID is a UTC timestamp."""

import logging
import re
from collections.abc import Iterable
from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, substr, substring_index

from riskloom.functions.times import to_utc_ntz
from riskloom.sources.files import Location, write_metrics_report

log = logging.getLogger(__name__)

DATA_ARTIFACTS_DIR = "data_artifacts"
MODEL_ARTIFACTS_DIR = "model_artifacts"
INFERENCE_ARTIFACTS_DIR = "inference_artifacts"

RUN_ID_FORMAT = "%Y%m%d%H%M%S"
MAX_RETAINED_RUNS = 5

# Feature (X) and label (Y) tables for each split, and the outputs expected from a completed run in each area.
SPLIT_TABLES = ("X_train", "X_test", "Y_train", "Y_test")
EXPECTED_OUTPUTS = {
    DATA_ARTIFACTS_DIR: (
        "features.json",
        *(f"{table}.{ext}" for table in SPLIT_TABLES for ext in ("csv", "parquet")),
    ),
    MODEL_ARTIFACTS_DIR: ("model.json",),
}

_EXPIRED_RUNS_DIR = "expired_runs"
_RUN_ID_PATTERN = re.compile("[0-9]{14}")


class RunStore:
    """Manages the runs of one job type, with one directory per run ID."""

    def __init__(self, root: Location, area: str):
        self.location = root / "artifacts" / area

    def folder(self, run_id: str) -> Location:
        if not _RUN_ID_PATTERN.fullmatch(run_id):
            raise ValueError(f"a run id is a timestamp of 14 digits, not {run_id!r}")
        return self.location / run_id

    def runs(self) -> list[str]:
        """Return the stored run IDs, newest first."""
        return [
            name
            for name in reversed(self.location.children())
            if _RUN_ID_PATTERN.fullmatch(name)
        ]

    def latest(self, having: Iterable[str] = ()) -> str | None:
        """Return the latest run ID for which every output in ``having`` exists and is non-empty, if any."""
        return next(
            (
                run_id
                for run_id in self.runs()
                if not find_incomplete_outputs(self.folder(run_id), having)
            ),
            None,
        )

    def new_run_id(self) -> str:
        """Generate a run ID from the current UTC time or one second after the latest run, whichever is later."""
        run_time = datetime.now(UTC).replace(tzinfo=None)
        if latest_run_id := self.latest():
            run_time = max(
                run_time,
                datetime.strptime(latest_run_id, RUN_ID_FORMAT) + timedelta(seconds=1),
            )
        return run_time.strftime(RUN_ID_FORMAT)

    def expire(self, keep: int = MAX_RETAINED_RUNS) -> list[str]:
        """Mark all but the latest ``keep`` runs for cleanup by listing them in ``expired_runs.json``, oldest first."""
        if keep < 1:
            raise ValueError(f"at least one run must be kept, not {keep}")
        expired_ids = sorted(self.runs()[keep:])
        write_metrics_report(self.location, _EXPIRED_RUNS_DIR, {"run_ids": expired_ids})
        return expired_ids

    def expired(self) -> list[str]:
        """Return the run IDs recorded by the last call to ``expire``."""
        report_file = self.location / f"{_EXPIRED_RUNS_DIR}.json"
        return report_file.read_json()["run_ids"] if report_file.size() else []


class SnapshotStore(RunStore):
    """Stores versioned snapshots of a table, one per run."""

    TABLE = "snapshot.parquet"

    def __init__(self, root: Location, area: str):
        super().__init__(root, area)
        self._created = set()

    def write(self, run_id: str, df: DataFrame) -> None:
        """Write or overwrite one run's snapshot without affecting other runs."""
        run_dir = self.folder(run_id)
        if not run_dir.exists():
            self._created.add(run_id)
        df.write.mode("overwrite").parquet((run_dir / self.TABLE).path)

    def read(self, run_ids: Iterable[str]) -> DataFrame:
        """Read the given runs' snapshots into one DataFrame with an added ``run_id`` column."""
        df = self.location.spark.read.parquet(
            *((self.folder(run_id) / self.TABLE).path for run_id in run_ids)
        )
        return df.withColumn(
            "run_id",
            substring_index(substring_index("_metadata.file_path", "/", -3), "/", 1),
        )

    def retain(self, keep: int = MAX_RETAINED_RUNS) -> list[str]:
        """Delete runs created by this instance that are not among the latest ``keep`` runs.

        Expired runs from other writers are left in place; their IDs are recorded via ``expire`` and returned.
        """
        for run_id in self._created.intersection(self.expire(keep)):
            fs, path = self.folder(run_id).hadoop()
            fs.delete(path, True)
            self._created.remove(run_id)
        if remaining_expired_ids := self.expire(keep):
            log.warning(
                "expired runs of other writers are left in %s: %s",
                self.location,
                ", ".join(remaining_expired_ids),
            )
        return remaining_expired_ids


def find_incomplete_outputs(output_dir: Location, names: Iterable[str]) -> list[str]:
    """Return the names of outputs that are missing or empty."""
    return [name for name in names if not (output_dir / name).size()]


def require_outputs(output_dir: Location, names: Iterable[str]) -> None:
    if incomplete_outputs := find_incomplete_outputs(output_dir, names):
        raise RuntimeError(
            f"outputs are absent or empty in {output_dir}: {', '.join(incomplete_outputs)}"
        )


def list_objects(root: Location) -> DataFrame:
    """Return ``object_key``, ``size_bytes`` and ``modified_at`` for each non-empty data file under ``root``.

    Spark lists directories in parallel and does not read file contents.
    """
    fs, path = root.require().hadoop()
    prefix = fs.makeQualified(path).toString() + "/"
    files_df = (
        root.spark.read.format("binaryFile")
        .option("recursiveFileLookup", True)
        .load(root.path)
    )
    return files_df.select(
        substr("path", lit(len(prefix) + 1)).alias("object_key"),
        col("length").alias("size_bytes"),
        to_utc_ntz(col("modificationTime")).alias("modified_at"),
    )
