"""Tests for strict JSON payload parsing and round-tripping of published messages."""

import json
import math
import random
import time
from collections import Counter
from datetime import UTC, datetime

import pytest

from riskloom.operators.messages import parse_requests
from riskloom.plans.analytics import summarize_predictions
from riskloom.plans.message_loop import run_message_loop
from riskloom.plans.publishing import replay_payments, make_topic_sender
from riskloom.queries import streams, streams_sql
from riskloom.queries.scoring import load_saved_bundle
from riskloom.schemas import MESSAGE_SCHEMA, TRANSACTION_SCHEMA
from riskloom.sources.tables import load_payments
from riskloom.sources.topics import read_topic
from tests import awkward_tables
from tests.awkward_tables import make_message, write_messages
from tests.support import collect_as_dict, make_table, records, run_sql


def is_json_object(text: str) -> bool:
    try:
        return isinstance(json.loads(text), dict)
    except ValueError:
        return False


def to_expected_payload(payment: dict) -> dict:
    payload = {
        name: None if isinstance(value, float) and math.isnan(value) else value
        for name, value in payment.items()
    }
    payload["true_fraud_label"] = payload.pop("is_fraud")
    return payload


def test_payload_is_malformed_iff_not_a_json_object(spark):
    # Synthetic payload, deliberately truncated or corrupted at every position.
    valid_payload = '{"x": [1, {}], "data": {"amt": 1.5, "gender": "F", "lat": {"a": [2]}, "y": "z"}, "cc_num": 7}'
    rng = random.Random(5)
    payloads = [valid_payload[:end] for end in range(len(valid_payload) + 1)]
    for pos in range(len(valid_payload) + 1):
        payloads.append(valid_payload[:pos] + valid_payload[pos + 1 :])
        payloads += [
            valid_payload[:pos] + char + valid_payload[pos + rng.randint(0, 1) :]
            for char in '{}[],:"\\x0\n'
        ]
    payloads += [
        '{"amt":1},null]} junk',
        '{"amt":1}, null], "x":[1',
        '{"data":5,"amt":7,"z":{"a":1,"a":2}}',
    ]
    payloads += [
        '{}], "values": [{}, {"amt": 1}',
        '{"amt": 1}, {}]} junk',
        '{"amt": 1}, {"amt": 2}',
    ]
    messages_df = make_table(
        spark,
        [
            make_message(*offset_and_payload)
            for offset_and_payload in enumerate(payloads)
        ],
        MESSAGE_SCHEMA,
    )

    status_by_offset = collect_as_dict(
        parse_requests(messages_df.repartition(4)), "msg_offset", "parse_status"
    )
    accepted = {
        payloads[offset]
        for offset in status_by_offset
        if status_by_offset[offset] != "malformed"
    }
    assert len(status_by_offset) == len(payloads)
    assert accepted == set(filter(is_json_object, payloads))


def test_published_envelopes_contain_each_distinct_payment_unchanged(
    spark, awkward_dir
):
    payments_by_id = {
        payment["row_id"]: payment for payment in awkward_tables.payments()
    }
    published = records(streams.publish_transaction_events(spark, awkward_dir))

    assert sorted(row["row_id"] for row in published) == sorted(payments_by_id)
    for row in published:
        envelope, payment = json.loads(row["payload"]), payments_by_id[row["row_id"]]
        sent_at = (
            datetime.fromisoformat(envelope["timestamp"])
            .replace(tzinfo=UTC)
            .timestamp()
        )
        event_metadata = {
            "event_timestamp": envelope["timestamp"],
            "event_id": f"evt_{row['row_id']}_{int(sent_at)}",
        }
        assert envelope["data"] == to_expected_payload(payment) | event_metadata
        assert abs(sent_at - time.time()) < 600
        assert row["msg_key"] == (
            None if payment["cc_num"] is None else str(payment["cc_num"])
        )
        assert all(
            row[name] == envelope["data"][name]
            for name in row.keys() - {"msg_key", "payload"}
        )


def test_replay_samples_with_replacement_and_assigns_unique_event_ids(
    spark, awkward_dir
):
    expected_by_id = {
        payment["row_id"]: to_expected_payload(payment)
        for payment in awkward_tables.payments()
    }
    replayed = records(streams.replay_sampled_events(spark, awkward_dir))

    assert (
        len({row["event_id"] for row in replayed})
        == len(replayed)
        == len(expected_by_id)
    )
    assert 0.5 < len({row["row_id"] for row in replayed}) / len(expected_by_id) < 0.8
    assert all(
        expected_by_id[row["row_id"]].items()
        <= json.loads(row["payload"])["data"].items()
        for row in replayed
    )


def test_replay_respects_rate_limit_and_does_not_reuse_offsets(spark, folder):
    payments_df = make_table(spark, awkward_tables.payments(), TRANSACTION_SCHEMA)
    send = make_topic_sender(folder / "topic")
    start_time = time.monotonic()

    assert replay_payments(payments_df, send, events=6, per_second=2) == 6
    assert time.monotonic() - start_time >= 3
    assert set(
        Counter(
            row.msg_offset for row in read_topic(folder / "topic").collect()
        ).values()
    ) == {1}
    with pytest.raises(ValueError, match="no payments"):
        replay_payments(payments_df.where("false"), send)


def test_message_loop_scores_published_payments_without_duplicates(
    spark, awkward_dir, folder
):
    payments_df = load_payments(spark, awkward_dir)
    bundle = load_saved_bundle(spark, awkward_dir)
    for _ in range(2):
        run_message_loop(payments_df, bundle, folder, datetime(2024, 6, 1))
    messages = read_topic(folder / "transaction_messages.parquet").toArrow()
    decisions = run_sql(
        streams_sql.BACKLOG_DECISIONS, awkward_dir, transaction_messages=messages
    )
    decisions_by_event_id = {row["event_id"]: row for row in decisions}

    rows = records(streams.publish_score_and_reconcile(spark, awkward_dir))
    assert {row["row_id"]: row["true_fraud_label"] for row in rows} == collect_as_dict(
        payments_df.distinct(), "row_id", "is_fraud"
    )
    assert 0 < len(decisions_by_event_id) < len(rows) == len(messages)
    for row in rows:
        decision = decisions_by_event_id.get(f"evt_{row['row_id']}_1717200000", {})
        assert (row["action"], row["prediction_count"]) == (
            decision.get("action"),
            len(decision) > 0,
        )
        assert row["probability"] == pytest.approx(decision.get("probability"))
    summary = (folder / "reconciliation.json").read_json()
    assert (
        Counter(row["outcome"] for row in rows).items() <= summary.items()
        and summary["orphan"] == 0
    )
    assert (folder / "analytics.json").read_json()["scored_count"] == len(
        decisions_by_event_id
    )


def test_analytics_warns_when_nothing_can_be_parsed(folder, tmp_path, caplog):
    write_messages(
        tmp_path / "topic" / "0.parquet",
        [make_message(0, "ping"), make_message(1, None)],
    )
    assert summarize_predictions(folder / "topic").first()["skipped_count"] == 2
    assert "none of the 2 messages" in caplog.text
