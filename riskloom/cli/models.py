"""Commands for data preparation, model training and batch scoring."""

import json
import logging
from argparse import Action, ArgumentParser, Namespace

from pyspark.sql import SparkSession

from riskloom.cli.arguments import (
    SparkPath,
    add_command,
    add_model_arguments,
    add_store_argument,
    load_bundle,
    print_json,
)
from riskloom.functions.decisions import TARGET_PRECISION
from riskloom.functions.draws import DEFAULT_SEED
from riskloom.models.bundle import NoTrainedModel
from riskloom.models.families import FAMILIES, BoostedTrees, ModelSpec, model_spec
from riskloom.operators.splits import TEST_FRACTION
from riskloom.plans import scoring, training
from riskloom.plans.backtest import backtest
from riskloom.plans.configured import ConfiguredRun, FeatureSettings, prepare_configured
from riskloom.plans.preparation import (
    EXPORT_FORMATS,
    PreparedRun,
    find_latest_prepared_run,
    prepare_source,
    refresh,
)
from riskloom.sources.run_store import MAX_RETAINED_RUNS
from riskloom.sources.tables import read_table, write_table

log = logging.getLogger(__name__)


def add_commands(subparsers: Action) -> None:
    parser = add_command(subparsers, "prepare", prepare)
    parser.add_argument(
        "payments", type=SparkPath, help="a table of payments, or CSV deliveries"
    )
    add_store_argument(parser)
    parser.add_argument(
        "--format",
        nargs="*",
        choices=EXPORT_FORMATS,
        default=EXPORT_FORMATS,
        help="of the exports",
    )
    parser.add_argument("--test-share", type=float, default=TEST_FRACTION)
    parser.add_argument("--seed", type=int, default=DEFAULT_SEED)
    parser.add_argument(
        "--fit-on",
        choices=("all", "train"),
        default="all",
        help="the rows that statistics come from",
    )
    parser.add_argument(
        "--force",
        action="store_true",
        help="prepare anew even if the newest run is complete",
    )

    parser = add_command(subparsers, "refresh", refresh_runs)
    parser.add_argument(
        "payments", type=SparkPath, help="the folder that payments are delivered to"
    )
    add_store_argument(parser)
    parser.add_argument(
        "--keep", type=int, default=MAX_RETAINED_RUNS, help="the runs that don't expire"
    )
    parser.add_argument(
        "--force",
        action="store_true",
        help="prepare anew even if no payment has arrived",
    )

    parser = add_command(subparsers, "prepare-configured", prepare_by_settings)
    parser.add_argument("payments", type=SparkPath)
    parser.add_argument(
        "settings",
        type=SparkPath,
        help="a JSON file with the settings that differ from the defaults",
    )
    add_store_argument(parser)

    parser = add_command(subparsers, "serve-features", serve_features)
    parser.add_argument(
        "requests",
        type=SparkPath,
        help="a table of request_id and the struct input_data",
    )
    parser.add_argument("output", type=SparkPath)
    add_store_argument(parser)

    parser = add_command(subparsers, "backtest", backtest_models)
    parser.add_argument("payments", type=SparkPath)
    parser.add_argument(
        "artifacts", type=SparkPath, help="a table of the JSON files of saved runs"
    )
    parser.add_argument("output", type=SparkPath)

    parser = add_command(subparsers, "train", train)
    _add_training_arguments(parser)
    add_model_spec_arguments(parser)

    parser = add_command(subparsers, "search", search)
    _add_training_arguments(parser)
    parser.add_argument("--candidates", type=int, default=training.SEARCH_CANDIDATES)
    parser.add_argument("--folds", type=int, default=training.SEARCH_FOLDS)
    parser.add_argument("--trees", type=int, default=BoostedTrees.trees)

    parser = add_command(subparsers, "score-history", score_history)
    parser.add_argument("payments", type=SparkPath)
    add_model_arguments(parser)

    parser = add_command(subparsers, "score-requests", score_requests)
    parser.add_argument(
        "requests",
        type=SparkPath,
        help="a table of request_id and the struct input_data",
    )
    add_model_arguments(parser)

    parser = add_command(subparsers, "score-payment", score_payment)
    parser.add_argument(
        "payment",
        type=json.loads,
        help='a JSON object such as {"amt": 912.5, "category": "travel"}',
    )
    add_model_arguments(parser)


def add_model_spec_arguments(parser: ArgumentParser) -> None:
    parser.add_argument(
        "--family", choices=FAMILIES, help="by default the production model's"
    )
    parser.add_argument(
        "--settings",
        type=json.loads,
        default={},
        help='a JSON object such as {"max_depth": 6}',
    )


def model_spec_from_args(arguments: Namespace) -> ModelSpec:
    base_settings = (
        {"family": arguments.family}
        if arguments.family
        else training.PRODUCTION_MODEL.settings()
    )
    return model_spec(**base_settings | arguments.settings)


def prepare(spark: SparkSession, arguments: Namespace) -> None:
    """Build model features from raw payments and save them as a run."""
    run = prepare_source(
        arguments.payments,
        arguments.store,
        arguments.force,
        formats=tuple(arguments.format),
        test_share=arguments.test_share,
        seed=arguments.seed,
        fit_on=arguments.fit_on,
    )
    print(run.folder)


def refresh_runs(spark: SparkSession, arguments: Namespace) -> None:
    """Prepare a new run if payments have arrived since the last run, and list expired runs."""
    result = refresh(
        arguments.payments, arguments.store, arguments.keep, arguments.force
    )
    print_json(result._asdict() | {"run": result.run.run_id})


def prepare_by_settings(spark: SparkSession, arguments: Namespace) -> None:
    """Prepare payments using the imputation, outlier handling, binning, scaling and encoding in a settings file."""
    settings = FeatureSettings.from_document(arguments.settings.require().read_json())
    print(
        prepare_configured(
            read_table(arguments.payments), arguments.store, settings
        ).folder
    )


def serve_features(spark: SparkSession, arguments: Namespace) -> None:
    """Compute and write the features for each request using the latest configured run."""
    requests_df = read_table(arguments.requests).select("request_id", "input_data.*")
    write_table(
        ConfiguredRun.newest(arguments.store).serve(requests_df), arguments.output
    )


def backtest_models(spark: SparkSession, arguments: Namespace) -> None:
    """Score the payments with every saved model version and print a comparison."""
    comparison_df = backtest(
        read_table(arguments.payments),
        read_table(arguments.artifacts),
        arguments.output,
    )
    print_json([row.asDict() for row in comparison_df.collect()])


def train(spark: SparkSession, arguments: Namespace) -> None:
    """Fit a model on the latest prepared run, tune its thresholds and publish it for scoring."""
    spec = model_spec_from_args(arguments)
    print(
        training.train(
            _prepare_run_from_args(arguments),
            arguments.store,
            spec,
            arguments.target_precision,
        ).folder
    )


def search(spark: SparkSession, arguments: Namespace) -> None:
    """Train and publish a boosted-tree model, selecting its hyperparameters by random search."""
    candidates = training.sample_candidates(arguments.candidates, arguments.trees)
    run, _ = training.train_with_random_search(
        _prepare_run_from_args(arguments),
        arguments.store,
        candidates,
        arguments.folds,
        arguments.target_precision,
    )
    print(run.folder)


def score_history(spark: SparkSession, arguments: Namespace) -> None:
    """Score every stored payment, write the predictions under the model's run, and print counts by action."""
    predictions_df = scoring.score_history(
        read_table(arguments.payments), load_bundle(arguments), arguments.store
    )
    print_json(dict(predictions_df.groupBy("action").count().collect()))


def score_requests(spark: SparkSession, arguments: Namespace) -> None:
    """Score logged requests and track them in batches. Skip the run if there is no trained model."""
    try:
        bundle = load_bundle(arguments)
    except NoTrainedModel as error:
        log.warning("skipping the run: %s", error)
        return
    requests_df = read_table(arguments.requests).select("request_id", "input_data.*")
    decisions_df = scoring.score_and_track(requests_df, bundle, arguments.store)
    print_json(dict(decisions_df.groupBy("action").count().collect()))


def score_payment(spark: SparkSession, arguments: Namespace) -> None:
    """Score a single payment and print the decision."""
    print_json(scoring.score_payment(spark, load_bundle(arguments), arguments.payment))


def _add_training_arguments(parser: ArgumentParser) -> None:
    add_store_argument(parser)
    parser.add_argument(
        "--payments",
        type=SparkPath,
        help="prepared first if the store has no prepared run",
    )
    parser.add_argument("--target-precision", type=float, default=TARGET_PRECISION)


def _prepare_run_from_args(arguments: Namespace) -> PreparedRun:
    if run := find_latest_prepared_run(arguments.store):
        return run
    if not arguments.payments:
        raise FileNotFoundError(
            f"no prepared run in {arguments.store}; prepare one, or pass --payments"
        )
    return prepare_source(arguments.payments, arguments.store)
