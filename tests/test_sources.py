"""Tests for table I/O, CSV ingestion, snapshots, run listings and the shared checkpoint directory."""

import math
from datetime import UTC, datetime
from unittest.mock import Mock

import pytest

from riskloom.plans.compaction import FileSizing, compact_table
from riskloom.plans.preparation import prepare_source
from riskloom.plans.snapshots import SNAPSHOT_AREA, describe_snapshots, store_snapshots
from riskloom.schemas import TRANSACTION_SCHEMA
from riskloom.session import session_settings
from riskloom.sources import workspace
from riskloom.sources.deliveries import ingest_deliveries, read_deliveries
from riskloom.sources.run_store import SnapshotStore, list_objects
from riskloom.sources.tables import load_payments, read_table, write_table
from riskloom.sources.topics import from_kafka_records, to_kafka_records
from tests.awkward_tables import payment
from tests.support import assert_same_rows, make_table, records

HEADER = "," + ",".join(TRANSACTION_SCHEMA.names[1:])


def make_csv_line(number: int, **overrides) -> str:
    return ",".join(map(str, (payment(number) | overrides).values()))


def write_delivery(folder, filename: str, lines: list[str]) -> None:
    (folder / "deliveries" / filename).write_text("\n".join([HEADER, *lines]) + "\n")


@pytest.mark.parametrize("extension", ["csv", "json", "parquet"])
def test_save_modes(spark, folder, extension):
    def write_and_read_ids(mode: str, *ids: int) -> list[int]:
        write_table(make_table(spark, zip(ids), "id bigint"), target, mode)
        return sorted(row.id for row in read_table(target).collect())

    target = folder / f"two words.{extension}"
    assert write_and_read_ids("error", 1) == [1]
    assert write_and_read_ids("append", 2) == [1, 2]
    assert write_and_read_ids("ignore", 3) == [1, 2]
    assert write_and_read_ids("overwrite", 4) == [4]
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        write_and_read_ids("error", 5)
    with pytest.raises(ValueError, match="would destroy"):
        write_table(read_table(target), target, "overwrite")


def test_missing_empty_and_unsupported_inputs_are_rejected(folder):
    (folder / "payments.xlsx").write_text("x")
    (folder / "empty.csv").write_text("")
    for read in (read_table, read_deliveries):
        with pytest.raises(FileNotFoundError):
            read(folder / "absent.csv")
        with pytest.raises(ValueError, match="unknown file extension"):
            read(folder / "payments.xlsx")
    with pytest.raises(ValueError, match="empty"):
        read_deliveries(folder / "empty.csv")


def test_ingestion_applies_schema_and_quarantines_corrupt_lines_with_raw_text(folder):
    # All lines are synthetic test data; the corrupt ones are deliberately malformed.
    valid_rows_by_line = {
        make_csv_line(1, merchant='"Shop, ""Ltd"""', job='" kept "'): payment(
            1, merchant='Shop, "Ltd"', job=" kept "
        ),
        make_csv_line(2, city=" \tČesko ", amt=" 1e2\t", street="a\\b"): payment(
            2, city="Česko", amt=100.0, street="a\\b"
        ),
        make_csv_line(3, amt="NaN", gender="", zip=" ", first='""'): payment(
            3, amt=math.nan, gender=None, zip=None, first=None
        ),
        make_csv_line(4, dob="soon", job="x" * 30_000, is_fraud=""): payment(
            4, dob="soon", job="x" * 30_000, is_fraud=None
        ),
    }
    corrupt_rows_by_line = {
        make_csv_line(5, amt="12d", lat="1e999"): payment(5, amt=None, lat=None),
        make_csv_line(6, zip=2**31, cc_num=2**63): payment(6, zip=None, cc_num=None),
        make_csv_line(7, city_pop="1.0", long="Infinity"): payment(
            7, city_pop=None, long=None
        ),
        make_csv_line(8) + ",surplus": payment(8),
        make_csv_line(9).rsplit(",", 2)[0]: payment(9, merch_long=None, is_fraud=None),
        "# a remark": dict.fromkeys(TRANSACTION_SCHEMA.names),
        HEADER: {
            name: name if isinstance(value, str) else None
            for name, value in payment(0).items()
        },
    }
    write_delivery(folder, "a.csv", [*valid_rows_by_line, "", "  \t"])
    write_delivery(folder, "later/b.csv", list(corrupt_rows_by_line))

    valid_df, quarantined_df = ingest_deliveries(folder / "deliveries", folder / "out")
    assert_same_rows(records(valid_df), list(valid_rows_by_line.values()))
    expected = [row | {"line_text": text} for text, row in corrupt_rows_by_line.items()]
    assert_same_rows(
        records(quarantined_df.where("source_file LIKE '%/b.csv'").drop("source_file")),
        expected,
    )
    assert (folder / "out" / "ingestion.json").read_json() == {
        "sound_rows": 4,
        "quarantined_lines": 7,
    }


def test_prepare_source_deduplicates_trimmed_rows_and_keeps_distinct_rows_with_same_id(
    folder,
):
    later_time = payment(1)["unix_time"] + 60
    write_delivery(
        folder,
        "a.csv",
        [
            make_csv_line(1),
            make_csv_line(1, street="elsewhere"),
            make_csv_line(2, amt="oops"),
        ],
    )
    write_delivery(
        folder,
        "b.csv",
        [
            make_csv_line(1, category=" home "),
            make_csv_line(3, unix_time=later_time),
            make_csv_line(4, row_id="", cc_num=""),
        ],
    )

    run = prepare_source(folder / "deliveries", folder / "store", formats=("csv",))
    velocities_df = run.rows().select("row_id", "velocity_last_24h").sort("row_id")
    assert velocities_df.collect() == [(None, 0), (1, 0), (1, 0), (3, 2)]
    assert (
        prepare_source(folder / "deliveries", folder / "store", formats=("csv",)).run_id
        == run.run_id
    )


def test_store_snapshots_retains_latest_and_is_idempotent(spark, awkward_dir, folder):
    payments_df = load_payments(spark, awkward_dir).where("row_id BETWEEN 10 AND 17")
    snapshots = {
        f"2024010{day}000000": payments_df.where(f"row_id < {10 + day}")
        for day in (3, 1, 2)
    }
    for _ in range(2):
        store_snapshots(snapshots, folder, keep=2)
        summary_df = (
            describe_snapshots(folder)
            .select("run_id", "row_count", "is_latest")
            .sort("run_id")
        )
        assert summary_df.collect() == [
            ("20240102000000", 2, False),
            ("20240103000000", 3, True),
        ]


def test_separate_snapshot_calls_report_expired_runs(spark, folder):
    run_ids = [f"2024010{day}000000" for day in range(1, 9)]
    *_, expired = [
        store_snapshots({run_id: spark.range(1, numPartitions=1)}, folder)
        for run_id in run_ids
    ]
    assert expired == SnapshotStore(folder, SNAPSHOT_AREA).expired() == run_ids[:3]


@pytest.mark.parametrize(
    ("files", "action"), [(1, "split"), (2, "keep"), (8, "keep"), (9, "merge")]
)
def test_compaction_rewrites_only_tables_with_too_few_or_too_many_files(
    spark, folder, files, action
):
    write_table(spark.range(400, numPartitions=files), folder / "table.parquet")
    result = compact_table(
        folder / "table.parquet",
        folder / "resized.parquet",
        FileSizing(rows_per_file=100),
    )
    assert result[:3] == (files, 4, action) and (
        folder / "resized.parquet"
    ).exists() == (action != "keep")
    assert len(list(result.table.data_files())) == (files if action == "keep" else 4)
    assert sorted(row.id for row in read_table(result.table).collect()) == list(
        range(400)
    )


def test_large_csv_file_is_read_in_multiple_partitions(spark, folder):
    (folder / "numbers.csv").write_text("n\n" + "1\n" * 5000)
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "2k"}):
        assert (
            read_table(folder / "numbers.csv")
            .selectExpr("spark_partition_id()")
            .distinct()
            .count()
            > 1
        )


def test_store_does_not_delete_or_modify_runs_from_another_writer(spark, folder):
    SnapshotStore(folder, SNAPSHOT_AREA).write("20240101000000", spark.range(3))
    objects_before = records(list_objects(folder))

    store = SnapshotStore(folder, SNAPSHOT_AREA)
    store.write("20240102000000", spark.range(4))
    assert store.retain(keep=1) == ["20240101000000"]
    older_objects_df = list_objects(folder).where(
        f"object_key LIKE 'artifacts/{SNAPSHOT_AREA}/20240101000000/%'"
    )
    assert objects_before
    assert_same_rows(records(older_objects_df), objects_before)
    with pytest.raises(ValueError, match="14 digits"):
        store.write("../elsewhere", spark.range(1))


def test_kafka_records_map_to_messages_and_back(spark):
    schema = "topic string, key binary, value binary, partition int, offset bigint, timestamp timestamp"
    kafka_df = make_table(
        spark,
        [("t", b"7", "é".encode(), 2, 9, datetime(2024, 6, 1, 12, tzinfo=UTC))],
        schema,
    )
    assert from_kafka_records(kafka_df).collect() == [
        (9, 2, "t", datetime(2024, 6, 1, 12), "7", "é")
    ]
    assert records(to_kafka_records(from_kafka_records(kafka_df))) == [
        {"topic": "t", "key": "7", "value": "é"}
    ]


def test_intermediate_tables_are_written_to_session_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in workspace.materialize(spark.range(3), "numbers").inputFiles()
    )


def test_checkpoint_dir_is_required_outside_local_mode():
    def make_mock_session(master: str) -> Mock:
        return Mock(
            conf={}, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
        )

    assert (
        "riskloom-" in workspace.get_checkpoint_dir(make_mock_session("local[2]")).name
    )
    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
            workspace.get_checkpoint_dir(make_mock_session(master))
