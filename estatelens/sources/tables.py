"""Readers of the housing tables.

Every reader applies an explicit schema.  Parquet binds a declared schema by
column name, so a table whose columns are stored in another order still reads
correctly, and columns the job never touches are pruned at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens import schemas
from estatelens.functions.numeric import finite_or_null
from estatelens.session import fresh_location, stored


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one of the known tables from ``data_dir`` with its declared schema."""
    schema = schemas.TABLE_SCHEMAS[name]
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def read_districts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "districts")


def read_score_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def read_prediction_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "prediction_log")


def read_log_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "log_files")


def parse_housing_csv(spark: SparkSession, path: str) -> DataFrame:
    """Every record of a housing CSV with a header, in the districts schema, and the
    record's text in ``rejected`` if it can't be used.

    Columns are bound by header name: an explicit CSV schema alone would bind by
    position, and type inference turns a column holding ``NA`` into text.  A number that
    is missing or not finite becomes null, and so does an empty category; any other
    category stays exactly as it is.  A record is rejected if it has too few or too many
    fields, or no whole-number ``district_id``.  Files without that column get one from
    ``monotonically_increasing_id``.  Fails if there is no file, or if files differ in
    their header.
    """
    options = {"header": True, "multiLine": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    names = spark.read.options(**options, inferSchema=False).csv(path).columns
    fields = ", ".join(f"`{c.replace('`', '``')}` string" for c in [*names, "_record"])
    raw = spark.read.options(**options, enforceSchema=False, columnNameOfCorruptRecord="_record").schema(fields).csv(path)
    text = {c: F.col(f"`{c}`") if c in names else F.lit(None).cast("string") for c in schemas.DISTRICTS.names}
    key, unusable = F.monotonically_increasing_id(), F.col("_record").isNotNull()
    if schemas.DISTRICT_KEY in names:
        whole = F.trim(text[schemas.DISTRICT_KEY])
        key = F.when(whole.rlike(r"^[+-]?[0-9]+$"), whole).try_cast("bigint")
        unusable = unusable | key.isNull()
    # A trailing d or f is part of a number in Java only.
    number = lambda c: finite_or_null(F.when(~c.rlike(r"[dDfF]\s*$"), F.trim(c)).try_cast("double"))
    joined = F.concat_ws(",", *[F.coalesce(F.col(f"`{c}`"), F.lit("")) for c in names])
    return raw.select(
        key.alias(schemas.DISTRICT_KEY),
        *[number(text[c]).alias(c) for c in schemas.NUMERIC_MEASURES],
        F.nullif(text[schemas.CATEGORY], F.lit("")).alias(schemas.CATEGORY),
        F.when(unusable, F.coalesce("_record", joined)).alias("rejected"),
    )


def read_housing_csv(spark: SparkSession, path: str) -> DataFrame:
    """The usable records of a housing CSV, see :func:`parse_housing_csv`."""
    return parse_housing_csv(spark, path).where("rejected is null").drop("rejected")


def import_housing_csv(spark: SparkSession, path: str, data_dir: str | None = None, rejects_path: str | None = None) -> DataFrame:
    """Load a housing CSV into the ``districts`` table of ``data_dir``, which must not have
    one yet, and return that table.

    Every report can then read ``data_dir``.  The text of records that can't be used goes
    to ``rejects_path``.  Both default to new folders below the shared one.
    """
    run = fresh_location(spark, "housing_import")
    target = table_path(data_dir or run, "districts")
    # Parsed once, for both tables.
    records = stored(parse_housing_csv(spark, path))
    records.where("rejected is null").drop("rejected").write.parquet(target)
    records.where("rejected is not null").select(F.col("rejected").alias("record")).write.mode("append").parquet(rejects_path or f"{run}/rejected")
    return read_districts(spark, data_dir or run)
