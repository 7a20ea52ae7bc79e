"""Import of the legacy per-user JSON log files.

Each file body is one indented JSON array of records, newest first.  A file is
well formed only when its whole body parses as an array of objects; anything
else (empty, truncated, a bare object, an array of non-objects) is rejected
whole and named in the reject output.  Parsing is ``from_json`` with a
declared schema, one row per file, so the work spreads over files; the
records are then exploded with their 1-based position.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from estatelens import schemas as S

_RECORD = T.StructType(
    [
        T.StructField("user_email", T.StringType()),
        T.StructField("timestamp", T.StringType()),
        T.StructField("input_parameters", S.INPUT_PARAMETERS),
        T.StructField("predicted_price", T.DoubleType()),
        T.StructField("prediction_id", T.StringType()),
    ]
)
_BODY = T.ArrayType(_RECORD)
# A JSON array of objects: the body starts with '[' and, if it holds anything,
# its first element is an object.
_ARRAY_OF_OBJECTS = r"^\s*\[\s*(\]|\{)"
_ISO_TIMESTAMP = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
_WRAPPED = T.StructType([T.StructField("a", T.ArrayType(T.StringType())), T.StructField("_bad", T.StringType())])
_STRICT = {"mode": "PERMISSIVE", "allowSingleQuotes": "false", "columnNameOfCorruptRecord": "_bad"}


def parse_log_files(log_files: DataFrame) -> DataFrame:
    """file_name, modified_at, well_formed and the parsed records (null when malformed)."""
    body = F.col("body")
    records = F.from_json(body, _BODY, {"mode": "PERMISSIVE"})
    # from_json ignores what follows the first value.  As a member of an object
    # the body must be one value up to its end; as the content of an array, it
    # must be a single element.
    member = F.from_json(F.concat(F.lit('{"a":'), body, F.lit("}")), _WRAPPED, _STRICT)
    element = F.from_json(F.concat(F.lit('{"a":['), body, F.lit("]}")), _WRAPPED, _STRICT)
    elements = member["a"]
    every_object = F.forall(elements, lambda e: F.coalesce(e.startswith("{"), F.lit(False)))
    well_formed = (
        body.rlike(_ARRAY_OF_OBJECTS)
        & member["_bad"].isNull()
        & element["_bad"].isNull()
        & (F.size(element["a"]) == 1)
        & records.isNotNull()
        & elements.isNotNull()
        & every_object
        & (F.size(elements) == F.size(records))
    )
    return log_files.select(
        "file_name",
        "modified_at",
        F.coalesce(well_formed, F.lit(False)).alias("well_formed"),
        F.when(well_formed, records).alias("records"),
    )


def _timestamp(text):
    return F.when(text.rlike(_ISO_TIMESTAMP), text.try_cast("timestamp_ntz"))


def history_import(log_files: DataFrame) -> DataFrame:
    """One row per record of each well-formed file, in file order.

    Columns: file_name, position (1-based), user_email, logged_at,
    input_parameters, predicted_price, prediction_id.
    """
    parsed = parse_log_files(log_files).where(F.col("well_formed"))
    exploded = parsed.select("file_name", F.posexplode("records").alias("pos", "r"))
    return exploded.select(
        "file_name",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("r.user_email").alias("user_email"),
        _timestamp(F.col("r.timestamp")).alias("logged_at"),
        F.col("r.input_parameters").alias("input_parameters"),
        F.col("r.predicted_price").alias("predicted_price"),
        F.col("r.prediction_id").alias("prediction_id"),
    )


def rejected_log_files(log_files: DataFrame) -> DataFrame:
    """Names (and modification times) of the malformed files."""
    return parse_log_files(log_files).where(~F.col("well_formed")).select("file_name", "modified_at")
