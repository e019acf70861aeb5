"""Small input tables covering edge cases. All names, card numbers and malformed payloads are synthetic."""

import itertools
import json
import math
import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom.schemas import (
    MESSAGE_SCHEMA,
    PAYMENT_TOPIC,
    PREDICTION_TOPIC,
    TRANSACTION_SCHEMA,
)

START = datetime(2024, 3, 10, 2, 15)
START_SECONDS = int(START.replace(tzinfo=UTC).timestamp())
# Two card numbers that collide when cast to double.
CARD = 9_100_000_000_000_001
TWIN_CARD = 9_100_000_000_000_000

_EDGE_CASE_VALUES = {
    "trans_date_trans_time": [
        None,
        "",
        "2024-02-30 10:15:00",
        "2024-03-10T02:30:00",
        "2024-03-10 02:30",
        "2024-3-1 1:2:3",
        "2024-03-10 24:00:00",
        " 2024-03-10 02:30:00",
        "2024-03-10 02:30:00\n",
        *(
            f"2024-03-{hour % 7 + 10} {hour:02}:30:00"
            for hour in (0, 5, 6, 7, 11, 12, 16, 17, 21, 22, 23)
        ),
    ],
    "dob": [
        None,
        "",
        "1987-02-29",
        "0000-01-01",
        "1900-01-01",
        "2061-07-19",
        "1994-03-18",
        "1994-03-19",
        "1990",
    ],
    "cc_num": [None, 0, -1, TWIN_CARD],
    "unix_time": [None, 0, -1, -86_400, 86_399],
    "amt": [None, math.nan, 0.0, -0.5, -1.0, -25.0, 1e12, 0.1 + 0.2],
    "city_pop": [None, 0, -1, 2**31 - 1],
    "category": [
        None,
        "",
        " ",
        "HOME",
        "\tKids & Pets\r",
        "gas/transport",
        "café",
        "café",
        "～",
        "😀",
    ],
    "gender": [None, "", " ", "f", " M", "X"],
    "lat": [None, math.nan, 90.0],
    "merch_lat": [None, math.nan, 40.5, 41.0, 41.3, 42.5],
    "merchant": [
        'say "hi", twice',
        " padded ",
        "two\nlines",
        "cr\r\nlf",
        "back\\slash",
        "#hash",
        '"',
        "x" * 9000,
    ],
    "first": [None, "", "ANA"],
    "is_fraud": [None, 1],
}


def payment(row_id: int, **overrides) -> dict:
    defaults = {
        "row_id": row_id,
        "trans_date_trans_time": f"{START:%Y-%m-%d %H:%M:%S}",
        "cc_num": CARD,
        "merchant": "Example Stall",
        "category": "home",
        "amt": 20.0 + row_id % 7,
        "first": "Ana",
        "last": "Example",
        "gender": "FM"[row_id % 2],
        "street": "1 Test Row",
        "city": "Testford",
        "state": "ZZ",
        "zip": 1,
        "lat": 40.5,
        "long": -80.25,
        "city_pop": 5000 + 100 * (row_id % 5),
        "job": "Tester",
        "dob": f"19{70 + row_id % 20}-06-15",
        "trans_num": f"t{row_id}",
        "unix_time": START_SECONDS,
        "merch_lat": 40.55 + row_id % 3 / 10,
        "merch_long": -80.25,
        "is_fraud": 0,
    }
    return defaults | overrides


def payments() -> list[dict]:
    edge_cases = [
        {column: value}
        for column, values in _EDGE_CASE_VALUES.items()
        for value in values
    ]
    edge_cases += [
        {"unix_time": START_SECONDS + delta}
        for delta in (1, 86_399, 86_400, 86_400, 86_401, 172_801)
    ]
    edge_cases += [
        {"merch_lat": -40.5, "merch_long": 99.75, "amt": 5000.0, "is_fraud": 1},
        {"cc_num": None, "unix_time": None},
        {"cc_num": 0, "unix_time": 0},
        {"cc_num": 0, "unix_time": 5},
        {"trans_num": "t3", "amt": None, "is_fraud": 1},
        {"trans_num": "T3"},
        {"first": None, "gender": None},
        {"first": "Bo", "gender": ""},
        *({"first": "Cy", "gender": gender} for gender in ("M", "F", None)),
        dict.fromkeys(set(TRANSACTION_SCHEMA.names) - {"row_id", "trans_num"}),
    ]
    rows = [payment(row_id, **overrides) for row_id, overrides in enumerate(edge_cases)]
    rows += [payment(row_id) for row_id in (-7, 2**18, 2**40)]
    return rows + rows[::9] + rows[3:4] * 5


def make_event(event_number: int, **overrides) -> dict:
    record = payment(
        event_number, event_id=f"evt_{event_number}", true_fraud_label=event_number % 2
    )
    del record["is_fraud"]
    return record | overrides


def make_message(
    offset: int,
    payload,
    seconds: float | None = None,
    partition: int = 0,
    topic: str = PAYMENT_TOPIC,
) -> dict:
    """Build a message with a broker time ``seconds`` after ``START``. ``seconds`` defaults to ``offset``."""
    return {
        "msg_offset": offset,
        "partition_id": partition,
        "topic": topic,
        "broker_time": START
        + timedelta(seconds=offset if seconds is None else seconds),
        "msg_key": None,
        "payload": json.dumps(payload) if isinstance(payload, dict) else payload,
    }


def make_prediction(
    event_id, prediction=1, probability=0.9, action="Auto-Block", **overrides
) -> dict:
    defaults = {
        "event_id": event_id,
        "cc_num": str(CARD),
        "original_data": {"amt": 12.5, "category": "home"},
        "prediction": {
            "Prediction": prediction,
            "Action": action,
            "Probability": probability,
        },
        "processed_at": "2024-03-10T02:59:59.999999",
    }
    return defaults | overrides


_INVALID_PAYLOADS = [
    None,
    "",
    "ping",
    "17",
    "[]",
    '"{}"',
    "null",
    '{"data": {"amt": 1',
    "{} {}",
    "{}, {}",
    "{'amt': 1}",
]


def make_payment_messages() -> list[dict]:
    edge_cases = [
        *({"cc_num": value} for value in (None, "9100", 1.5, 2**63, True, TWIN_CARD)),
        *({"amt": value} for value in (None, "12.5", 7, 1e3, True, [1], -3.0, 10**30)),
        *(
            {"category": value}
            for value in (None, "", 5, " Kids & Pets", {"name": "home"})
        ),
        *(
            {"trans_date_trans_time": value}
            for value in (None, "", "2024-02-30 10:15:00", 20240310)
        ),
        *({"dob": value} for value in (None, "1987-02-29")),
        *({"event_id": value} for value in (None, None, 17, "", "EVT_0")),
        *({"true_fraud_label": value} for value in (None, 2, "1", True)),
        *({"unix_time": value} for value in (None, "5", 1.5, -1, 0, 2**45)),
        *(
            {"unix_time": START_SECONDS + delta}
            for delta in (86_400, 86_401, 3601, 1800, 5401, -1, -86_400, 7202)
        ),
        {"velocity_last_24h": 40},
        {"gender": " m "},
    ]
    payloads = [
        {"timestamp": "x", "data": make_event(n, **overrides)}
        for n, overrides in enumerate(edge_cases)
    ]
    payloads += [
        make_event(100),
        {},
        {"data": None, "amt": 3},
        {"data": "{}", "amt": 4},
        {"data": {}, "amt": 5},
    ]
    payloads += [
        {"Data": make_event(101)},
        {"AMT": 900, "amt": 6},
        ' \n{"amt": 8}\t',
        *_INVALID_PAYLOADS,
    ]
    rows = [
        make_message(10 * n, payload, 10 * (n // 2) + 0.25, n % 3)
        for n, payload in enumerate(payloads)
    ]
    same_time_duplicates = [
        make_message(5000 + n, make_event(102), 700, partition)
        for n, partition in enumerate((2, 1, 1))
    ]
    return (
        rows + same_time_duplicates + [make_message(6000, make_event(100), 30 * 86_400)]
    )


def prediction_messages() -> list[dict]:
    payloads = [
        *(
            make_prediction(
                f"evt_{n}", n // 2 % 2, n / 10, ("Auto-Block", "Manual Review")[n % 2]
            )
            for n in range(11)
        ),
        *(make_prediction("evt_11", value) for value in (None, "1", 2, True)),
        *(make_prediction("evt_12", 0, value) for value in (None, "0.9", 1, 1.0, 1e-9)),
        *(
            make_prediction("evt_13", action=value)
            for value in (None, 5, "", "unknown")
        ),
        *(make_prediction(value) for value in (None, 17, "nobody")),
        *(
            make_prediction("evt_14", processed_at=value)
            for value in (None, "soon", 5, "2024-02-30T01:00:00")
        ),
        *(
            make_prediction("evt_15", processed_at=f"2024-03-09T23:00:00{tz_suffix}")
            for tz_suffix in ("", "Z", "+05:30")
        ),
        make_prediction(
            "evt_16",
            probability=1.0,
            cc_num=CARD,
            original_data={"amt": "x", "category": 3},
        ),
        make_prediction("evt_17", probability=1.0, original_data=None),
        *(
            {**make_prediction("evt_18"), "prediction": value}
            for value in (None, 1, [], {}, {"prediction": 1})
        ),
        *_INVALID_PAYLOADS,
    ]
    rows = [
        make_message(n, payload, 60 + 5 * n, n % 2, PREDICTION_TOPIC)
        for n, payload in enumerate(payloads)
    ]
    for n, delay in enumerate((-0.000001, 0, 600, 600.000001)):
        rows.append(
            make_message(
                900 + n,
                make_prediction("evt_102", n % 2),
                700 + delay,
                0,
                PREDICTION_TOPIC,
            )
        )
    return rows


def consumer_commits() -> list[tuple]:
    commits = [
        ("continuous_scorer", PAYMENT_TOPIC, 0, 500, 1),
        ("continuous_scorer", PAYMENT_TOPIC, 0, 90, 2),
        ("continuous_scorer", PAYMENT_TOPIC, 0, 30, 2),
        ("continuous_scorer", PAYMENT_TOPIC, 0, None, 2),
        ("continuous_scorer", PAYMENT_TOPIC, 1, 0, 1),
        ("continuous_scorer", PAYMENT_TOPIC, 1, None, 2),
        ("continuous_scorer", PREDICTION_TOPIC, 2, 0, 1),
        ("Continuous_Scorer", PAYMENT_TOPIC, 2, 0, 1),
        ("audit", PREDICTION_TOPIC, 0, 10_000, 1),
        ("audit", PREDICTION_TOPIC, 0, 10_000, 1),
    ]
    return [(*commit, START + timedelta(hours=hour)) for *commit, hour in commits]


def inference_log() -> list[tuple]:
    inputs = itertools.cycle(payments())
    velocities = (None, math.nan, -1.0, 0.0, 12.5)
    probabilities = (0.0, 0.5, 0.7, 0.71, 1.0, 0.51, 0.2)
    return [
        (
            request_id,
            "Run" if request_id == 0 else "run",
            START - timedelta(seconds=request_id % 4),
            next(inputs) | {"velocity_last_24h": velocities[request_id % 5]},
            float(request_id),
            probabilities[request_id % 7],
            request_id % 3 // 2,
        )
        for request_id in range(202)
    ]


def holdout_scores() -> list[tuple]:
    rng = random.Random(1)
    all_holdouts = ("validation", "test")
    models = {
        "on_the_grid": (
            all_holdouts,
            [(step / 100, int(rng.random() < step / 100)) for step in range(101)],
        ),
        "just_below": (
            all_holdouts,
            [(math.nextafter(step / 100, 0), step % 2) for step in range(1, 101)],
        ),
        "exactly_precise": (all_holdouts, [(0.9, 1)] * 7 + [(0.8, 0)] * 3 + [(0.1, 0)]),
        "constant": (all_holdouts, [(0.3, label) for label in (0, 0, 1, None)]),
        "no_frauds": (all_holdouts, [(0.2, 0), (0.6, 0)]),
        "only_frauds": (all_holdouts, [(0.001, 1), (0.0, 1)]),
        "unusable": (all_holdouts, [(None, 1), (math.nan, 0), (0.5, None)]),
        "test_only": (["test"], [(0.5, 1), (0.7, 0)]),
        "validation_only": (["validation"], [(0.5, 1), (0.7, 0)]),
    }
    return [
        (1000 * (holdout == "test") + n, model_name, holdout, *score)
        for model_name, (holdouts, scores) in models.items()
        for holdout in holdouts
        for n, score in enumerate(scores)
    ]


def name_genders() -> list[tuple]:
    lookup_results = [
        ("Ana", "X", 1),
        ("Ana", "M", 2),
        ("Ana", "F", 2),
        ("Ana", "", 3),
        ("Ana", None, 4),
        ("Ana", "F", 2),
    ]
    lookup_results += [(None, "M", 1), ("BO", "M", 1), ("Cy", " ", 1)]
    return [
        (first_name, "Example", gender, START + timedelta(days=day))
        for first_name, gender, day in lookup_results
    ]


def artifact_objects() -> list[tuple]:
    run_ids = [f"2024010{day}000000" for day in range(1, 9)]
    object_sizes = {
        f"artifacts/model_artifacts/{run_id}/model.json": n % 3
        for n, run_id in enumerate(run_ids)
    }
    object_sizes |= {
        f"artifacts/data_artifacts/{run_id}/X_train.csv": 5 for run_id in run_ids[:5]
    }
    object_sizes |= {
        f"artifacts/data_artifacts/{run_ids[0]}/X_test.parquet/_SUCCESS": 0,
        f"artifacts/data_artifacts/{run_ids[1]}/X_test.parquet/_SUCCESS": 0,
        f"artifacts/data_artifacts/{run_ids[1]}/X_test.parquet/day=1/part.parquet": 9,
        f"artifacts/data_artifacts/{run_ids[4]}/x_train.CSV": 1,
        f"artifacts/data_artifacts/{run_ids[4]}/csv": 1,
        f"artifacts/data_artifacts/{run_ids[6]}/": 0,
        f"artifacts/data_artifacts/{run_ids[7]}//X_train.csv": 2,
        f"artifacts/data_artifacts/{run_ids[5]}": 3,
        f"artifacts/data_artifacts/{run_ids[5]}7/X_train.csv": 3,
        f"artifacts//{run_ids[5]}/X_train.csv": 3,
        f"backup/artifacts/data_artifacts/{run_ids[5]}/X_train.csv": 3,
        f"artifacts/Data_Artifacts/{run_ids[5]}/X_train.csv": 3,
    }
    return [
        (key, size, START - timedelta(days=n))
        for n, (key, size) in enumerate(object_sizes.items())
    ]


def saved_artifacts() -> list[tuple]:
    """Build artifacts for three runs, oldest first: with thresholds, without thresholds, and without a model yet."""

    def make_stump(feature: str, threshold: float, leaf_value: float) -> list[dict]:
        return [
            {"feature": feature, "threshold": threshold, "left": 2, "right": 1},
            {"leaf": leaf_value},
            {"leaf": -0.01},
        ]

    one_hot_features = ["gender_M", "gender_m", "gender_F"]
    one_hot_features += [
        f"merchant_category_{category}" for category in ("home", "travel", "misc_pos")
    ]
    numeric_features = [
        "amount_log",
        "velocity_last_24h",
        "velocity_last_24h_log",
        "city_population_log",
        "is_weekend",
    ]
    binned_features = [
        "customer_age_binned",
        "transaction_hour_binned",
        "distance_to_merchant_binned",
        "location_mismatch",
    ]
    feature_names = [
        "unheard_of",
        *one_hot_features,
        "merchant_category_kids___pets",
        *numeric_features,
        *binned_features,
        "day_of_week",
        "amount",
    ]
    trees = [make_stump(name, 1, 0.1 + n / 50) for n, name in enumerate(feature_names)]
    files = {
        "features.json": feature_names,
        "scaler.json": {
            "columns_to_scale": [
                "city_population_log",
                "amount_log",
                "velocity_last_24h_log",
            ],
            "mean": [8.0, 2.0, 1.0],
            "std": [2.0, 1.1, 0.5],
        },
        "merchant_category_encoder.json": {
            "categories": ["travel", "misc_pos", "kids___pets", "unlisted"]
        },
        "gender_encoder.json": {"categories": ["F", "M"]},
    }
    model = {
        "model.json": {
            "base_margin": -2.5,
            "trees": [*trees, make_stump("velocity_last_24h", 30, 2), [{"leaf": 0}]],
        }
    }
    runs = {
        "20240101_000000": files
        | model
        | {"thresholds.json": {"decision_threshold": 0.9, "review_threshold": 0.8}},
        "20240201_000000": files | model,
        "20240301_000000": files | {"features.json": ["amount"]},
    }
    return [
        (f"{run_id}/{name}", run_id, name, json.dumps(content))
        for run_id in runs
        for name, content in runs[run_id].items()
    ]


def write_messages(path: Path, messages: list[dict]) -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(messages, to_arrow_schema(MESSAGE_SCHEMA)), path
    )


def write_all_tables(output_dir: Path, empty: bool = False) -> str:
    """Write every table as Parquet. If ``empty`` is set, only ``saved_artifacts`` has rows."""
    string = pa.string()
    int64 = pa.int64()
    int32 = pa.int32()
    float64 = pa.float64()
    timestamp = pa.timestamp("us")
    request_fields = {
        "trans_date_trans_time": string,
        "cc_num": int64,
        "amt": float64,
        "category": string,
        "gender": string,
    }
    request_fields |= {
        "lat": float64,
        "long": float64,
        "city_pop": float64,
        "dob": string,
    }
    request_fields |= {
        "merch_lat": float64,
        "merch_long": float64,
        "velocity_last_24h": float64,
    }
    inference_fields = {
        "request_id": int64,
        "tracker_run": string,
        "logged_at": timestamp,
        "input_data": pa.struct(request_fields),
    }
    inference_fields |= {
        "inference_time_ms": float64,
        "fraud_probability": float64,
        "predicted_class": int32,
    }
    commit_fields = {
        "group_name": string,
        "topic": string,
        "partition_id": int64,
        "next_offset": int64,
        "committed_at": timestamp,
    }
    score_fields = {
        "row_id": int64,
        "model_name": string,
        "holdout": string,
        "probability": float64,
        "is_fraud": int32,
    }
    artifact_fields = dict.fromkeys(
        ["artifact_path", "run_id", "file_name", "content"], string
    )
    tables = {
        "card_transactions": (payments(), to_arrow_schema(TRANSACTION_SCHEMA)),
        "transaction_messages": (
            make_payment_messages(),
            to_arrow_schema(MESSAGE_SCHEMA),
        ),
        "prediction_messages": (prediction_messages(), to_arrow_schema(MESSAGE_SCHEMA)),
        "consumer_commits": (consumer_commits(), commit_fields),
        "inference_log": (inference_log(), inference_fields),
        "holdout_scores": (holdout_scores(), score_fields),
        "name_genders": (
            name_genders(),
            {
                "first": string,
                "last": string,
                "gender": string,
                "looked_up_at": timestamp,
            },
        ),
        "artifact_objects": (
            artifact_objects(),
            {"object_key": string, "size_bytes": int64, "modified_at": timestamp},
        ),
        "saved_artifacts": (saved_artifacts(), artifact_fields),
    }
    for name, (rows, fields) in tables.items():
        schema = pa.schema(fields)
        rows = [
            row if isinstance(row, dict) else dict(zip(schema.names, row))
            for row in rows
        ]
        output_rows = [] if empty and name != "saved_artifacts" else rows
        pq.write_table(
            pa.Table.from_pylist(output_rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
