"""Commands for running built-in jobs and for inspecting, ingesting and copying tables."""

from argparse import Action, ArgumentParser, Namespace, RawDescriptionHelpFormatter

from pyspark.sql import SparkSession

from riskloom.cli.arguments import (
    SparkPath,
    add_command,
    add_store_argument,
    print_json,
)
from riskloom.operators import inventory
from riskloom.operators.profiling import describe_table
from riskloom.plans.compaction import FileSizing, compact_table
from riskloom.queries.catalog import JOBS
from riskloom.sources.deliveries import ingest_deliveries
from riskloom.sources.run_store import MAX_RETAINED_RUNS, list_objects
from riskloom.sources.tables import (
    SAVE_MODES,
    read_table,
    rebalance_partitions,
    write_table,
)


def add_commands(subparsers: Action) -> None:
    jobs_help = "\n".join(
        f"  {name}\n      {job.__doc__}" for name, job in JOBS.items()
    )
    parser = add_command(
        subparsers,
        "run",
        run_job,
        epilog=f"jobs:\n{jobs_help}",
        formatter_class=RawDescriptionHelpFormatter,
    )
    parser.add_argument(
        "job", choices=JOBS, metavar="JOB", help="one of the jobs below"
    )
    parser.add_argument("data", help="the folder of input tables")
    parser.add_argument(
        "--output",
        type=SparkPath,
        help="write the result here, as .parquet, .csv or .json",
    )
    parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="error",
        help="what to do if the output exists",
    )
    parser.add_argument(
        "--show", type=int, default=20, help="the rows to print when there is no output"
    )

    parser = add_command(subparsers, "describe", describe)
    parser.add_argument("table", type=SparkPath)
    _add_multiline_argument(parser)

    parser = add_command(subparsers, "convert", convert)
    parser.add_argument("source", type=SparkPath)
    parser.add_argument("target", type=SparkPath)
    parser.add_argument(
        "--mode",
        choices=SAVE_MODES,
        default="error",
        help="what to do if the target exists",
    )
    _add_multiline_argument(parser)

    parser = add_command(subparsers, "resize", resize)
    parser.add_argument("source", type=SparkPath)
    parser.add_argument("target", type=SparkPath)
    parser.add_argument("--rows-per-file", type=int, default=FileSizing.rows_per_file)
    parser.add_argument("--most-files", type=int, default=FileSizing.most_files)

    parser = add_command(subparsers, "ingest", ingest)
    parser.add_argument(
        "deliveries", type=SparkPath, help="a CSV file or a folder of them"
    )
    parser.add_argument("output", type=SparkPath)

    parser = add_command(subparsers, "runs", review_runs)
    add_store_argument(parser)
    parser.add_argument(
        "--keep",
        type=int,
        default=MAX_RETAINED_RUNS,
        help="the runs per area that don't expire",
    )
    parser.add_argument(
        "--show", type=int, default=100, help="the rows to print of each list"
    )


def run_job(spark: SparkSession, arguments: Namespace) -> None:
    """Run a built-in job on a directory of tables."""
    result_df = JOBS[arguments.job](spark, arguments.data)
    if arguments.output:
        write_table(result_df, arguments.output, arguments.mode)
    else:
        result_df.show(arguments.show, truncate=60)


def describe(spark: SparkSession, arguments: Namespace) -> None:
    """Print a table's size, column types and numeric statistics."""
    print_json(
        describe_table(read_table(arguments.table, multiLine=arguments.multi_line))
    )


def convert(spark: SparkSession, arguments: Namespace) -> None:
    """Copy a table into evenly sized files, inferring the output format from the target's extension."""
    source_df = read_table(arguments.source, multiLine=arguments.multi_line)
    write_table(rebalance_partitions(source_df), arguments.target, arguments.mode)


def resize(spark: SparkSession, arguments: Namespace) -> None:
    """Write a repartitioned copy of a table if it has far too many or too few files; otherwise skip it."""
    sizing = FileSizing(arguments.rows_per_file, arguments.most_files)
    print_json(compact_table(arguments.source, arguments.target, sizing)._asdict())


def ingest(spark: SparkSession, arguments: Namespace) -> None:
    """Ingest CSV deliveries into a typed table and quarantine corrupt lines."""
    ingest_deliveries(arguments.deliveries, arguments.output)


def review_runs(spark: SparkSession, arguments: Namespace) -> None:
    """List a store's latest artifacts, missing run outputs and expired runs, without deleting anything."""
    objects_df = list_objects(arguments.store)
    reports = {
        "Newest artifacts": inventory.latest_artifacts(objects_df),
        "Absent or empty outputs": inventory.missing_outputs(objects_df),
        "Expired runs": inventory.expired_runs(
            inventory.with_expiry(objects_df, arguments.keep)
        ),
    }
    for title, report_df in reports.items():
        print(title)
        report_df.orderBy(*report_df.columns).show(arguments.show, truncate=False)


def _add_multiline_argument(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--multi-line",
        action="store_true",
        help="records may span lines, so files are not split",
    )
