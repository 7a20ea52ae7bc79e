"""Explicit schemas of the housing tables and the column orders they imply."""

from __future__ import annotations

from pyspark.sql import types as T

# The eight numeric model inputs, in table order.
NUMERIC_INPUTS = [
    "longitude",
    "latitude",
    "housing_median_age",
    "total_rooms",
    "total_bedrooms",
    "population",
    "households",
    "median_income",
]
LABEL = "median_house_value"
CATEGORY = "ocean_proximity"
DISTRICT_KEY = "district_id"

# The ten source columns of a district, longitude through ocean_proximity.
SOURCE_COLUMNS = NUMERIC_INPUTS + [LABEL, CATEGORY]
# The nine numeric measures of a district (the key is not a measure).
NUMERIC_MEASURES = NUMERIC_INPUTS + [LABEL]

# Derived features, in the order they are added.
RATIO_FEATURES = ["rooms_per_household", "bedrooms_per_room", "population_per_household"]
LOG_INCOME = "log_median_income"
DERIVED_FEATURES = RATIO_FEATURES + [LOG_INCOME]

# The 13 target-encoded model features, in training order.
ENCODED_FEATURES = NUMERIC_INPUTS + [CATEGORY] + RATIO_FEATURES + [LOG_INCOME]

DISTRICTS = T.StructType(
    [T.StructField(DISTRICT_KEY, T.LongType())]
    + [T.StructField(c, T.DoubleType()) for c in NUMERIC_MEASURES]
    + [T.StructField(CATEGORY, T.StringType())]
)

INPUT_PARAMETERS = T.StructType(
    [T.StructField(c, T.DoubleType()) for c in NUMERIC_INPUTS]
    + [T.StructField(CATEGORY, T.StringType())]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in NUMERIC_INPUTS]
    + [T.StructField(CATEGORY, T.StringType())]
)

REQUEST_FEED = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("received_at", T.TimestampNTZType()),
    ]
    + [T.StructField(c, T.StringType()) for c in NUMERIC_INPUTS]
    + [T.StructField(CATEGORY, T.StringType())]
)

PREDICTION_LOG = T.StructType(
    [
        T.StructField("prediction_id", T.StringType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("input_parameters", INPUT_PARAMETERS),
        T.StructField("predicted_price", T.DoubleType()),
        T.StructField("request_id", T.LongType()),
    ]
)

LOG_FILES = T.StructType(
    [
        T.StructField("file_name", T.StringType()),
        T.StructField("modified_at", T.TimestampNTZType()),
        T.StructField("body", T.StringType()),
    ]
)

# A logged prediction record, as the scorer writes it.
PREDICTION_RECORDS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("logged_at", T.TimestampNTZType()),
        T.StructField("input_parameters", INPUT_PARAMETERS),
        T.StructField("predicted_price", T.DoubleType()),
        T.StructField("prediction_id", T.StringType()),
    ]
)

# A request that could not be scored, with the fields that stopped it.
QUARANTINE = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("user_email", T.StringType()),
        T.StructField("requested_at", T.TimestampNTZType()),
        T.StructField("failed_fields", T.ArrayType(T.StringType())),
    ]
)

TABLE_SCHEMAS = {
    "districts": DISTRICTS,
    "score_requests": SCORE_REQUESTS,
    "prediction_log": PREDICTION_LOG,
    "log_files": LOG_FILES,
    "request_feed": REQUEST_FEED,
}
