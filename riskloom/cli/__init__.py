"""The ``riskloom`` CLI. Pass ``@path`` to read arguments from a file, one per line."""

import argparse
import logging
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import SparkSession

from riskloom.cli import models, streams, tables
from riskloom.cli.arguments import resolve_paths
from riskloom.models.bundle import NoTrainedModel
from riskloom.session import get_or_create_session
from riskloom.sources.workspace import temporary_intermediates

log = logging.getLogger(__name__)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "riskloom", description="Card-fraud jobs on Spark.", fromfile_prefix_chars="@"
    )
    parser.add_argument(
        "--master", help="the Spark master; by default the one given to spark-submit"
    )
    subparsers = parser.add_subparsers(
        title="commands", required=True, metavar="COMMAND"
    )
    for module in (tables, models, streams):
        module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> int:
    """Run one command and return its exit code: 1 for invalid input or output or a missing model, 0 on success."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    spark = spark or get_or_create_session(arguments.master)
    try:
        with temporary_intermediates():
            arguments.handler(spark, resolve_paths(arguments, spark))
    except (AnalysisException, FileNotFoundError, NoTrainedModel, ValueError) as error:
        log.error("%s", error)
        return 1
    return 0
