"""Parse and serialize the JSON payloads of the payment and prediction topics.

All transformations are projections, so they work on both streaming and batch DataFrames.
"""

import operator
from collections.abc import Collection
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    lit,
    md5,
    struct,
    to_json,
    unix_seconds,
    when,
)
from pyspark.sql.types import StructField

from riskloom.functions.json_values import (
    is_present,
    json_class,
    json_integer,
    json_number,
    json_string,
    object_schema,
)
from riskloom.functions.missing import is_floating, nan_to_null
from riskloom.functions.times import (
    format_iso_timestamp,
    parse_date,
    parse_iso_time,
    parse_time,
    format_timestamp,
    from_utc_ntz,
    utc_now,
)
from riskloom.operators.shaping import with_pushdown_barrier
from riskloom.schemas import (
    LABEL,
    MESSAGE_SCHEMA,
    PAYMENT_DEFAULTS,
    PREDICTION_TOPIC,
    TRANSACTION_SCHEMA,
)

# Scoring request fields, each mapped to the parser for its required JSON type.
REQUEST_FIELDS = {
    "trans_date_trans_time": json_string,
    "cc_num": json_integer,
    "amt": json_number,
    "category": json_string,
    "gender": json_string,
    "lat": json_number,
    "long": json_number,
    "city_pop": json_number,
    "dob": json_string,
    "merch_lat": json_number,
    "merch_long": json_number,
    "velocity_last_24h": json_number,
}

# The fields that identify a payment event.
EVENT_FIELDS = {
    "event_id": json_string,
    "trans_num": json_string,
    "cc_num": json_integer,
    "unix_time": json_integer,
    "amt": json_number,
    "true_fraud_label": json_class,
}

_PREDICTION_FIELDS = ("event_id", "cc_num", "processed_at")
_PREDICTION_OBJECTS = {
    "original_data": object_schema(
        ["category", "amt", "velocity_last_24h", "true_fraud_label"]
    ),
    "prediction": object_schema(
        ["Prediction", "Status", "Action", "Probability", "Confidence"]
    ),
}
_PAYLOAD_HASH_COLUMN = "_payload_hash"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "flawed_text",
}


def parse_payment_events(messages: DataFrame) -> DataFrame:
    """Keep messages whose payload is a JSON object and extract ``EVENT_FIELDS``; null if missing or of the wrong type."""
    records = _with_record(messages, EVENT_FIELDS).where(col("record").isNotNull())
    return records.withColumns(
        {name: parser(f"record.{name}") for name, parser in EVENT_FIELDS.items()}
    ).drop("record")


def parse_requests(messages: DataFrame) -> DataFrame:
    """Add ``parse_status`` and, where it is ``ok``, ``event_id`` and the ``REQUEST_FIELDS`` with defaults applied.

    The status is ``malformed`` if the payload is not a JSON object, and ``bad_field`` if a field has
    the wrong type or the timestamp or birth date is invalid. ``sent_cc_num``, ``unix_time`` and
    ``true_fraud_label`` are passed through without defaults.
    """
    defaults = {
        name: lit(value)
        for name, value in {
            **PAYMENT_DEFAULTS,
            "cc_num": 0,
            "velocity_last_24h": 0,
        }.items()
    }
    # Default to broker time rather than processing time so that a replayed message gets the same score.
    defaults["trans_date_trans_time"] = format_timestamp(col("broker_time"))

    parsers = REQUEST_FIELDS | {
        name: EVENT_FIELDS[name]
        for name in ("event_id", "unix_time", "true_fraud_label")
    }
    parsed_fields = struct(
        *(parser(f"record.{name}").alias(name) for name, parser in parsers.items())
    )
    parsed = with_pushdown_barrier(
        _with_record(messages, parsers), "sent", parsed_fields
    )
    validated = with_pushdown_barrier(parsed, "parse_status", _parse_status())

    fields_with_defaults = (
        coalesce(f"sent.{name}", defaults[name]).alias(name) for name in REQUEST_FIELDS
    )
    request = when(
        col("parse_status") == "ok", struct("sent.event_id", *fields_with_defaults)
    )
    return validated.withColumn("request", request).select(
        *messages.columns,
        "parse_status",
        "request.*",
        col("sent.cc_num").alias("sent_cc_num"),
        "sent.unix_time",
        "sent.true_fraud_label",
    )


def parse_predictions(messages: DataFrame) -> DataFrame:
    """Parse prediction messages into columns. ``has_prediction`` flags payloads that contain a prediction object.

    ``prediction`` is 0, 1 or null, and ``probability`` defaults to 0. Other fields are null if missing or of the wrong type.
    """
    request_path = "document.original_data"
    prediction_path = "document.prediction"
    return _with_document(messages, _PREDICTION_FIELDS, **_PREDICTION_OBJECTS).select(
        *messages.columns,
        col(prediction_path).isNotNull().alias("has_prediction"),
        json_string("document.event_id").alias("event_id"),
        json_string("document.cc_num").alias("cc_num"),
        parse_iso_time(json_string("document.processed_at")).alias("processed_at"),
        json_string(f"{request_path}.category").alias("category"),
        json_number(f"{request_path}.amt").alias("amount"),
        json_number(f"{request_path}.velocity_last_24h").alias("velocity_last_24h"),
        json_class(f"{request_path}.true_fraud_label").alias("true_fraud_label"),
        json_class(f"{prediction_path}.Prediction").alias("prediction"),
        json_string(f"{prediction_path}.Status").alias("status"),
        json_string(f"{prediction_path}.Action").alias("action"),
        coalesce(json_number(f"{prediction_path}.Probability"), lit(0.0)).alias(
            "probability"
        ),
        btrim(json_string(f"{prediction_path}.Confidence"), lit("%"))
        .try_cast("double")
        .alias("confidence"),
    )


def build_payment_envelopes(
    payments: DataFrame, event_key: Column, sent_at: datetime | None = None
) -> DataFrame:
    """Build ``broker_time``, ``msg_key`` and ``payload`` for each payment, timestamped ``sent_at`` (UTC, default: now).

    The label is serialized as ``true_fraud_label``. The event ID is ``evt_<event_key>_<epoch seconds>``.
    """
    broker_time = (
        utc_now() if sent_at is None else lit(sent_at.isoformat()).cast("timestamp_ntz")
    )
    iso_timestamp = format_iso_timestamp(broker_time)
    event_id = concat_ws(
        "_", lit("evt"), event_key, unix_seconds(from_utc_ntz(broker_time))
    )
    payment_fields = [
        _to_json_field(field)
        for field in payments.schema
        if field.name in TRANSACTION_SCHEMA.names
    ]
    data = struct(
        *payment_fields,
        iso_timestamp.alias("event_timestamp"),
        event_id.alias("event_id"),
    )
    return payments.select(
        broker_time.alias("broker_time"),
        col("cc_num").cast("string").alias("msg_key"),
        _to_json(iso_timestamp.alias("timestamp"), data.alias("data")).alias("payload"),
    )


def prediction_struct() -> Column:
    """Build a struct of a scored row's decision columns, using the field names that consumers expect."""
    return struct(
        col("prediction").alias("Prediction"),
        col("status").alias("Status"),
        col("action").alias("Action"),
        col("probability").alias("Probability"),
        concat(col("confidence").cast("string"), lit("%")).alias("Confidence"),
    )


def prediction_messages(scored: DataFrame, batch_id: int) -> DataFrame:
    """Build one message per scored request, keyed by card number and reusing the request's partition and offset."""
    card_number = col("cc_num").cast("string")
    payload = _to_json(
        col("event_id"),
        card_number.alias("cc_num"),
        struct(*REQUEST_FIELDS, "true_fraud_label").alias("original_data"),
        prediction_struct().alias("prediction"),
        format_iso_timestamp(utc_now()).alias("processed_at"),
        lit(f"batch_{batch_id}").alias("batch_id"),
    )
    message = {
        "topic": lit(PREDICTION_TOPIC),
        "broker_time": utc_now(),
        "msg_key": card_number,
        "payload": payload,
    }
    return scored.withColumns(message).select(*MESSAGE_SCHEMA.names)


def _with_document(
    messages: DataFrame, field_names: Collection[str], **nested_schemas: str
) -> DataFrame:
    """Parse the given fields and nested objects into ``document``; null unless the payload is a single JSON object."""
    # Spark ignores anything after the first JSON value, so wrap the payload in an array between two sentinels.
    # Both hold the payload's own hash, so a payload that closes the wrapper or opens another cannot forge them.
    payload_hash = md5("payload")
    sentinel = concat(lit(f'{{"{_PAYLOAD_HASH_COLUMN}": "'), payload_hash, lit('"}'))
    wrapped_json = concat(
        lit('{"values": ['),
        sentinel,
        lit(","),
        "payload",
        lit(","),
        sentinel,
        lit("]}"),
    )
    element_schema = object_schema(
        [*field_names, _PAYLOAD_HASH_COLUMN], **nested_schemas
    )
    parsed = from_json(
        wrapped_json,
        f"values array<{element_schema}>, flawed_text string",
        _STRICT_JSON_OPTIONS,
    )

    header, body, trailer = (get("frame.values", index) for index in range(3))
    sentinels_match = (
        header[_PAYLOAD_HASH_COLUMN].try_cast("string") == payload_hash
    ) & (trailer[_PAYLOAD_HASH_COLUMN].try_cast("string") == payload_hash)
    # The parser tolerates both syntax and type errors. Reparsing with no real fields detects only syntax errors.
    reparsed = from_json(
        "frame.flawed_text", "absent string, flawed_text string", _STRICT_JSON_OPTIONS
    )
    is_well_formed = col("frame.flawed_text").isNull() | (
        to_json(reparsed, {"ignoreNullFields": "true"}) == "{}"
    )
    document = when(
        sentinels_match & is_well_formed, body.dropFields(_PAYLOAD_HASH_COLUMN)
    )
    return with_pushdown_barrier(
        with_pushdown_barrier(messages, "frame", parsed), "document", document
    ).drop("frame")


def _with_record(messages: DataFrame, field_names: Collection[str]) -> DataFrame:
    """Add ``record`` from the payload's ``data`` object, falling back to the top-level object, or null if malformed."""
    parsed = _with_document(messages, field_names, data=object_schema(field_names))
    record = coalesce("document.data", col("document").dropFields("data"))
    return with_pushdown_barrier(parsed, "record", record).drop("document")


def _parse_status() -> Column:
    """Build the parse status. A field is bad if it is in ``record`` but its typed value in ``sent`` is null or invalid."""
    parsed_fields = {name: col(f"sent.{name}") for name in REQUEST_FIELDS}
    parsed_fields |= {
        "trans_date_trans_time": parse_time(parsed_fields["trans_date_trans_time"]),
        "dob": parse_date(parsed_fields["dob"]),
    }
    has_bad_field = reduce(
        operator.or_,
        (
            value.isNull() & is_present(f"record.{name}")
            for name, value in parsed_fields.items()
        ),
    )
    return (
        when(col("record").isNull(), "malformed")
        .when(has_bad_field, "bad_field")
        .otherwise("ok")
    )


def _to_json_field(field: StructField) -> Column:
    """Prepare a column for serialization: rename the label and convert NaN, which JSON does not support, to null."""
    value = (
        nan_to_null(col(field.name)) if is_floating(field.dataType) else col(field.name)
    )
    return value.alias("true_fraud_label" if field.name == LABEL else field.name)


def _to_json(*fields: Column) -> Column:
    return to_json(struct(*fields), {"ignoreNullFields": "false"})
