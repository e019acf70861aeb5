"""Scratch space on shared storage, so intermediate results survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from riskloom.session import is_local
from riskloom.sources.files import Location
from riskloom.sources.tables import observe_metrics, save_parquet

log = logging.getLogger(__name__)

_temp_locations: ContextVar[list[Location]] = ContextVar("temporary_intermediates")


class MaterializedResult(NamedTuple):
    rows: DataFrame
    row_count: int


def get_checkpoint_dir(spark: SparkSession) -> Location:
    """The folder that the session names in ``spark.checkpoint.dir``.

    Only a local session may leave it unset; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="riskloom-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return Location(spark, checkpoint_dir)


def new_workspace(spark: SparkSession, purpose: str) -> Location:
    """Return a unique workspace path under the shared checkpoint directory."""
    workspace_dir = (
        get_checkpoint_dir(spark) / "riskloom" / f"{purpose}-{uuid.uuid4().hex[:12]}"
    )
    log.info("%s writes to %s", purpose, workspace_dir)
    return workspace_dir


def create_intermediate_dir(spark: SparkSession, purpose: str) -> Location:
    """Return a new workspace, registered for cleanup by the enclosing ``temporary_intermediates`` block, if any."""
    workspace_dir = new_workspace(spark, purpose)
    _temp_locations.get([]).append(workspace_dir)
    return workspace_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared checkpoint directory."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, purpose: str, **options: Any) -> DataFrame:
    """Materialize ``df`` as Parquet. Unlike ``checkpoint``, this allows column pruning on later reads."""
    return save_parquet(
        df, create_intermediate_dir(df.sparkSession, purpose), **options
    )


def materialize_with_count(df: DataFrame, purpose: str) -> MaterializedResult:
    """Materialize ``df`` as Parquet and count its rows during the write."""
    observed_df, observation = observe_metrics(df, {"rows": count("*")})
    materialized_df = materialize(observed_df, purpose)
    return MaterializedResult(materialized_df, observation.get["rows"])


@contextmanager
def temporary_intermediates() -> Iterator[None]:
    """Delete tables created by ``materialize`` inside a block or decorated function when it exits, even on failure.

    Results needed afterwards must be saved elsewhere. Tables created before the block or by
    concurrent jobs are not affected.
    """
    temp_dirs: list[Location] = []
    token = _temp_locations.set(temp_dirs)
    try:
        yield
    finally:
        _temp_locations.reset(token)
        for temp_dir in temp_dirs:
            fs, path = temp_dir.hadoop()
            fs.delete(path, True)
