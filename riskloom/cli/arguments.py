"""Argument parsing and output helpers shared by the CLI commands."""

import json
from argparse import Action, ArgumentParser, Namespace
from collections.abc import Callable
from typing import Any

from pyspark.sql import SparkSession

from riskloom.models.bundle import ScoringBundle
from riskloom.sources.files import Location
from riskloom.sources.tables import read_table

Handler = Callable[[SparkSession, Namespace], None]


class SparkPath(str):
    """A path argument that is resolved to a ``Location`` for the handler once a Spark session exists."""


def add_command(
    subparsers: Action, name: str, handler: Handler, **options: Any
) -> ArgumentParser:
    """Register a subcommand, using its handler's docstring as the help text."""
    parser = subparsers.add_parser(
        name, help=handler.__doc__, description=handler.__doc__, **options
    )
    parser.set_defaults(handler=handler)
    return parser


def add_store_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--store", type=SparkPath, required=True, help="the folder that holds all runs"
    )


def add_model_arguments(parser: ArgumentParser) -> None:
    add_store_argument(parser)
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--model-run",
        help="the store's training run to score with; by default the newest",
    )
    source_group.add_argument(
        "--artifacts",
        type=SparkPath,
        help="score with the newest JSON model in this table instead",
    )


def load_bundle(arguments: Namespace) -> ScoringBundle:
    if arguments.artifacts:
        return ScoringBundle.from_table(read_table(arguments.artifacts))
    return ScoringBundle.from_store(arguments.store, arguments.model_run)


def resolve_paths(arguments: Namespace, spark: SparkSession) -> Namespace:
    paths = {
        name: Location(spark, value)
        for name, value in vars(arguments).items()
        if isinstance(value, SparkPath)
    }
    return Namespace(**vars(arguments) | paths)


def print_json(document: Any) -> None:
    print(json.dumps(document, indent=2, ensure_ascii=False, default=str))
