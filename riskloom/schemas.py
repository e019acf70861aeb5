"""Table schemas, column names and categorical values shared by all jobs."""

from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructType,
    TimestampNTZType,
)

LABEL = "is_fraud"

# Raw payment schema, in the column order of the input CSV files.
TRANSACTION_SCHEMA = (
    StructType()
    .add("row_id", LongType())
    .add("trans_date_trans_time", StringType())
    .add("cc_num", LongType())
    .add("merchant", StringType())
    .add("category", StringType())
    .add("amt", DoubleType())
    .add("first", StringType())
    .add("last", StringType())
    .add("gender", StringType())
    .add("street", StringType())
    .add("city", StringType())
    .add("state", StringType())
    .add("zip", IntegerType())
    .add("lat", DoubleType())
    .add("long", DoubleType())
    .add("city_pop", IntegerType())
    .add("job", StringType())
    .add("dob", StringType())
    .add("trans_num", StringType())
    .add("unix_time", LongType())
    .add("merch_lat", DoubleType())
    .add("merch_long", DoubleType())
    .add(LABEL, IntegerType())
)

# Message schema for the payment and prediction topics.
MESSAGE_SCHEMA = (
    StructType()
    .add("msg_offset", LongType())
    .add("partition_id", LongType())
    .add("topic", StringType())
    .add("broker_time", TimestampNTZType())
    .add("msg_key", StringType())
    .add("payload", StringType())
)
ARRIVAL_ORDER = ("broker_time", "partition_id", "msg_offset")
PAYMENT_TOPIC = "raw_transactions"
PREDICTION_TOPIC = "fraud_predictions"

# The fields of a scoring request.
REQUEST_SCHEMA = (
    "trans_date_trans_time string, cc_num bigint, amt double, category string, gender string, lat double,"
    " long double, city_pop double, dob string, merch_lat double, merch_long double, velocity_last_24h double"
)

COORDINATES = ("lat", "long", "merch_lat", "merch_long")
RAW_MEASURES = ("amt", "city_pop", *COORDINATES)

# Categorical values that are one-hot encoded.
MERCHANT_CATEGORIES = (
    "entertainment",
    "food_dining",
    "gas_transport",
    "grocery_net",
    "grocery_pos",
    "health_fitness",
    "home",
    "kids_pets",
    "misc_net",
    "misc_pos",
    "personal_care",
    "shopping_net",
    "shopping_pos",
    "travel",
)
GENDERS = ("F", "M")
VOCABULARY = {"merchant_category": MERCHANT_CATEGORIES, "gender": GENDERS}

# Default values for payment fields that are missing at scoring time.
PAYMENT_DEFAULTS = {
    "amt": 0.0,
    "category": "misc_pos",
    "gender": "F",
    "lat": 40.0,
    "long": -80.0,
    "city_pop": 1000,
    "dob": "1990-01-01",
    "merch_lat": 40.0,
    "merch_long": -80.0,
}

# The columns of the cleaned table.
CLEAN_COLUMNS = (
    "distance_to_merchant",
    "customer_age",
    "transaction_hour",
    "day_of_week",
    "is_weekend",
    "location_mismatch",
    "velocity_last_24h",
    "foreign_transaction",
    "amount",
    "merchant_category",
    "city_population",
    "gender",
    LABEL,
)

# Long-tailed numeric columns and their log transforms.
SKEWED_COLUMNS = ("amount", "velocity_last_24h", "city_population")
LOG_COLUMNS = tuple(f"{name}_log" for name in SKEWED_COLUMNS)

# The 29 model features in input order. Tables use the lowercased names as column names.
FEATURE_NAMES = (
    "day_of_week",
    "is_weekend",
    "location_mismatch",
    "velocity_last_24h",
    "foreign_transaction",
    "amount",
    "city_population",
    *LOG_COLUMNS,
    "customer_age_binned",
    "transaction_hour_binned",
    "distance_to_merchant_binned",
    *(
        f"{column}_{category}"
        for column, categories in VOCABULARY.items()
        for category in categories
    ),
)
FEATURE_COLUMNS = tuple(name.lower() for name in FEATURE_NAMES)
NOMINAL_COLUMNS = tuple(
    name for name in FEATURE_COLUMNS if name not in SKEWED_COLUMNS + LOG_COLUMNS
)
