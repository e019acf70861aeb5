"""End-to-end tests that chain CLI commands as a scheduled pipeline would."""

import json
import os
import signal
import threading
from functools import partial

import pandas as pd
import pytest

from riskloom.cli import main
from riskloom.queries.catalog import JOBS
from riskloom.queries.scoring_sql import HISTORY_DECISIONS
from riskloom.sources.run_store import (
    DATA_ARTIFACTS_DIR,
    INFERENCE_ARTIFACTS_DIR,
    MODEL_ARTIFACTS_DIR,
    RunStore,
    list_objects,
)
from riskloom.sources.tables import read_table, table_location
from tests import awkward_tables
from tests.support import f1, records, roc_auc, run_sql

SMALL_MODEL = ("--settings", '{"trees": 2, "max_depth": 3}')
COMPLETION_MARKERS = {
    DATA_ARTIFACTS_DIR: "settings.json",
    MODEL_ARTIFACTS_DIR: "thresholds.json",
}


@pytest.fixture
def riskloom(spark, capsys):
    """Return a function that runs a CLI command, checks its exit status and returns its stdout."""

    def run_command(*args, status: int = 0) -> str:
        assert main(list(map(str, args)), spark) == status
        return capsys.readouterr().out.strip()

    return run_command


@pytest.fixture
def table(spark, awkward_dir):
    return partial(table_location, spark, awkward_dir)


def test_end_to_end_pipeline_from_payments_to_streaming_analytics(
    spark, riskloom, data_root, folder
):
    payments = table_location(spark, str(data_root / "sf0.001"), "card_transactions")
    store_args = ("--store", folder)
    payment_count = read_table(payments).distinct().count()

    prepare_output = riskloom("prepare", payments, *store_args, "--format", "parquet")
    assert (
        riskloom("prepare", payments, *store_args, "--format", "parquet")
        == prepare_output
    )
    riskloom("train", *store_args, *SMALL_MODEL)
    assert json.loads(riskloom("publish", payments, folder / "topic")) == {
        "messages_sent": payment_count
    }
    riskloom("score-stream", folder / "topic", *store_args)
    riskloom("publish", payments, folder / "topic", "--replay", 7)
    totals = json.loads(
        riskloom("analytics", riskloom("score-stream", folder / "topic", *store_args))
    )

    dead_letter_count = read_table(
        folder / "streams" / "scoring" / "dead_letters.parquet"
    ).count()
    assert (totals["scored_count"], len(totals["riskiest"])) == (
        payment_count + 7 - dead_letter_count,
        5,
    )
    assert (
        sum(json.loads(riskloom("score-history", payments, *store_args)).values())
        == payment_count
    )
    assert (
        "X_train.csv"
        in riskloom("runs", *store_args).partition("Absent or empty outputs")[2]
    )


def test_search_prepares_payments_when_store_has_no_runs(riskloom, table, folder):
    riskloom("search", "--store", folder, status=1)
    riskloom(
        "search",
        "--store",
        folder,
        "--payments",
        table("card_transactions"),
        "--candidates",
        2,
        "--trees",
        2,
    )
    decision = json.loads(
        riskloom("score-payment", '{"amt": 912.5}', "--store", folder)
    )
    assert list(decision) == [
        "Prediction",
        "Status",
        "Action",
        "Probability",
        "Confidence",
    ]


def test_reused_run_id_resumes_stream_and_reruns_only_incomplete_stages(
    riskloom, table, folder, tmp_path
):
    run_id, store = "20240601000000", folder / "store"
    command = (
        "retrain-and-score",
        table("card_transactions"),
        folder / "topic",
        "--store",
        store,
        "--run-id",
        run_id,
    )
    listings = []
    for offset in range(2):
        message = awkward_tables.make_message(offset, awkward_tables.make_event(1))
        awkward_tables.write_messages(
            tmp_path / "topic" / f"{offset}.parquet", [message]
        )
        riskloom(*command, *SMALL_MODEL)
        listings.append(set(list_objects(store).collect()))

    assert listings[0] - listings[1] == {
        row for row in listings[0] if "messages_of_last_run" in row.object_key
    }
    assert [
        RunStore(store, subdir).runs()
        for subdir in (DATA_ARTIFACTS_DIR, MODEL_ARTIFACTS_DIR, INFERENCE_ARTIFACTS_DIR)
    ] == [[run_id]] * 3
    published = records(
        read_table(
            RunStore(store, INFERENCE_ARTIFACTS_DIR).folder(run_id)
            / "prediction_messages.parquet"
        )
    )
    first, second = (json.loads(row["payload"])["prediction"] for row in published)
    assert first == second

    marker_files = [
        store / "artifacts" / subdir / run_id / name
        for subdir, name in COMPLETION_MARKERS.items()
    ]
    for file in marker_files:
        file.write_text("")
    riskloom(*command, *SMALL_MODEL)
    assert all(file.read_json() for file in marker_files)


def test_score_history_rerun_overwrites_predictions(riskloom, table, folder):
    command = (
        "score-history",
        table("card_transactions"),
        "--store",
        folder,
        "--artifacts",
        table("saved_artifacts"),
    )
    assert json.loads(riskloom(*command)) == json.loads(riskloom(*command))


def test_requests_are_logged_in_numbered_batches_of_100(riskloom, table, folder):
    riskloom(
        "score-requests",
        table("inference_log"),
        "--store",
        folder,
        "--artifacts",
        table("saved_artifacts"),
    )
    run_store = RunStore(folder, INFERENCE_ARTIFACTS_DIR)
    run_dir = run_store.folder(run_store.latest())

    batches = records(read_table(run_dir / "batches.json").sort("batch_no"))
    request_ids = [
        [entry["request_id"] for entry in batch["records"]] for batch in batches
    ]
    assert request_ids == [list(range(100)), list(range(100, 200)), [200, 201]]
    stats_df = read_table(run_dir / "batch_statistics.parquet").where(
        "high_risk + medium_risk + low_risk = batch_size"
    )
    assert sorted(stats_df.select("batch_no", "batch_size").collect()) == [
        (1, 100),
        (2, 100),
        (3, 2),
    ]
    assert all(
        0 < row.min_ms < row.max_ms
        for row in stats_df.where("batch_size = 100").collect()
    )


def test_missing_model_skips_requests_and_fails_stream(riskloom, table, folder, caplog):
    riskloom("score-requests", table("inference_log"), "--store", folder)
    riskloom("score-stream", table("transaction_messages"), "--store", folder, status=1)
    assert caplog.text.count("train a model first") == 2
    assert not folder.children()


def test_polling_scorer_finishes_current_batch_on_sigterm(
    spark, riskloom, table, folder
):
    finished = threading.Event()

    def terminate_during_first_batch() -> None:
        while not finished.wait(0.05):
            if folder.glob("artifacts/*/*/checkpoint/offsets/0"):
                return os.kill(os.getpid(), signal.SIGTERM)

    threading.Thread(target=terminate_during_first_batch).start()
    model_args = ("--store", folder, "--artifacts", table("saved_artifacts"))
    try:
        riskloom(
            "score-as-group",
            table("transaction_messages"),
            *model_args,
            "--reset",
            "earliest",
        )
    finally:
        finished.set()
    assert (
        folder.glob("artifacts/*/*/checkpoint/commits/0") and not spark.streams.active
    )


def test_maintain_refreshes_live_table(riskloom, table, folder):
    riskloom("maintain", "action-totals", "--store", folder, status=1)
    assert "Auto-Block" in riskloom(
        "maintain",
        "action-totals",
        "--store",
        folder,
        "--predictions",
        table("prediction_messages"),
    )


def test_maintain_keeps_earliest_duplicate_regardless_of_file_order(
    riskloom, folder, tmp_path
):
    for name, offset in (("earlier_file", 9), ("later_file", 1)):
        message = awkward_tables.make_message(offset, awkward_tables.make_event(1))
        awkward_tables.write_messages(tmp_path / "topic" / f"{name}.parquet", [message])
    command = (
        "maintain",
        "unique-events",
        "--store",
        folder,
        "--payments",
        folder / "topic",
        "--batch-bytes",
        3000,
    )
    riskloom(*command)
    riskloom(*command, "--poll-seconds", 0.1, "--stop-after", 0.3)
    assert [
        row.msg_offset
        for row in read_table(folder / "streams/unique-events/events.parquet").collect()
    ] == [1]


def test_settings_file_configures_preparation_and_serving(riskloom, table, folder):
    (folder / "settings.json").write_json(
        {"scaling_type": "minmax", "encoded": {}, "capped": []}
    )
    riskloom(
        "prepare-configured",
        table("card_transactions"),
        folder / "settings.json",
        "--store",
        folder,
    )
    riskloom(
        "serve-features",
        table("inference_log"),
        folder / "served.parquet",
        "--store",
        folder,
    )
    assert (
        read_table(folder / "served.parquet").columns[-1]
        == "distance_to_merchant_binned"
    )


def test_backtest_metrics_match_standalone_scoring_of_each_model_version(
    spark, riskloom, data_root, folder
):
    data_dir = str(data_root / "sf0.001")
    payments, artifacts = (
        table_location(spark, data_dir, name)
        for name in ("card_transactions", "saved_artifacts")
    )
    runs = json.loads(riskloom("backtest", payments, artifacts, folder))

    assert (
        len(runs) > 1 and (folder / "backtest.json").read_json()["runs_without_model"]
    )
    assert [run for run in runs if run["is_best"]] == [
        max(runs, key=lambda run: (run["f1"], run["run_id"]))
    ]
    for run in runs:
        run_artifacts = (
            read_table(artifacts).where(f"run_id = '{run['run_id']}'").toArrow()
        )
        scores = pd.DataFrame(
            run_sql(HISTORY_DECISIONS, data_dir, saved_artifacts=run_artifacts)
        )
        labelled = scores.dropna(subset="is_fraud")
        assert run["review_count"] == (scores.action == "Manual Review").sum()
        assert run["blocked_count"] + run["review_count"] + run[
            "approved_count"
        ] == len(scores)
        assert run["f1"] == pytest.approx(
            f1(labelled.is_fraud == 1, labelled.action == "Auto-Block")
        )
        assert run["roc_auc"] == pytest.approx(
            roc_auc(labelled.is_fraud, labelled.probability)
        )
        assert (folder / f"run_{run['run_id']}.json").read_json()["confusion_matrix"][
            1
        ] == [run["fn"], run["tp"]]


def test_ingest_loads_csv_and_refuses_to_overwrite_existing_table(riskloom, folder):
    valid_line = ",".join(map(str, awkward_tables.payment(1).values()))
    (folder / "may.csv").write_text(f"header\n{valid_line}\n1,2,3\n")
    riskloom("ingest", folder / "may.csv", folder / "out")
    riskloom("ingest", folder / "may.csv", folder / "out", status=1)
    assert (folder / "out" / "ingestion.json").read_json() == {
        "sound_rows": 1,
        "quarantined_lines": 1,
    }


def test_catalog_job_output_is_written_converted_and_described(
    riskloom, awkward_dir, folder
):
    assert all(job.__doc__ for job in JOBS.values())
    riskloom(
        "run", "count_missing_values", awkward_dir, "--output", folder / "missing.json"
    )
    riskloom("convert", folder / "missing.json", folder / "missing.csv")
    description = json.loads(riskloom("describe", folder / "missing.csv"))
    assert (
        description["rows"],
        description["files"],
        description["columns"]["column_name"],
    ) == (23, 1, "string")
