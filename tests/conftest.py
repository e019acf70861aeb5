import os
from pathlib import Path

import pytest

from riskloom.plans.preparation import PreparedRun
from riskloom.queries.preparation import prepared_run
from riskloom.session import get_or_create_session
from riskloom.sources.files import Location
from tests import awkward_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a Spark session that retries failed tasks, as a cluster would.

    The session time zone has a half-hour offset and daylight saving time, to expose results that wrongly depend on it.
    """
    session = get_or_create_session(
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run each plan once on a few rows, so the optimizing JIT compiler is not worth its overhead.
            "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
            # Lets a streaming query's session reuse the code generated for an earlier one.
            "spark.sql.artifact.isolation.enabled": "false",
            # The default manager spawns several processes for every file rename on a local filesystem.
            "spark.sql.streaming.checkpointFileManagerClass": (
                "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"
            ),
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.session.timeZone": "America/St_Johns",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return awkward_tables.write_all_tables(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return awkward_tables.write_all_tables(tmp_path_factory.mktemp("empty"), empty=True)


@pytest.fixture(scope="session")
def prepared(spark, data_dir, tmp_path_factory) -> PreparedRun:
    """Prepare the sample payments once, to be shared by all read-only tests."""
    return prepared_run(
        data_dir, Location(spark, str(tmp_path_factory.mktemp("prepared")))
    )


@pytest.fixture
def folder(spark, tmp_path) -> Location:
    return Location(spark, str(tmp_path))
