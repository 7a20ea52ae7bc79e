"""Exports of the prediction history: CSV rows, a plain-text report and a JSON
document per user, behind one format switch.

Records are numbered newest first per user with the skew-safe
:func:`estatelens.operators.ordering.number_within_groups`.  The text and JSON
exports are produced as ordered lines (user, line_no, line), so no user's
history is ever gathered into one row; writing puts each user's lines, in
order, below a folder per user: one file, or ordered part files for a user
with more lines than one piece.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens import schemas as S
from estatelens.functions.numeric import currency_text, with_plain_decimal_texts
from estatelens.functions.text import iso_timestamp_text, report_timestamp_text
from estatelens.operators.history import newest_first_order
from estatelens.operators.ordering import number_within_groups
from estatelens.session import disk_folder, path_exists, shuffle_partitions, stored

EXPORT_FORMATS = ("csv", "json", "txt")

# CSV header titles, in column order.
CSV_TITLES = [
    "Prediction ID",
    "Timestamp",
    "Longitude",
    "Latitude",
    "Housing Median Age",
    "Total Rooms",
    "Total Bedrooms",
    "Population",
    "Households",
    "Median Income",
    "Ocean Proximity",
    "Predicted Price",
]
CSV_COLUMNS = ["prediction_id", "timestamp"] + S.NUMERIC_INPUTS + [S.CATEGORY, "predicted_price"]

REPORT_TITLE = "REAL ESTATE PRICE PREDICTION REPORT"
HEADER_RULE = "=" * 50
RECORD_RULE = "-" * 20
HEADER_LINES = 7
LINES_PER_RECORD = 14


def check_format(fmt: str) -> str:
    """The one format switch of all exports: csv, json or txt."""
    if fmt not in EXPORT_FORMATS:
        raise ValueError(f"unsupported export format {fmt!r}; choose one of {', '.join(EXPORT_FORMATS)}")
    return fmt


def numbered_history(log: DataFrame) -> DataFrame:
    """The log with each user's records numbered newest first (ordinal, total);
    one that is numbered already stays as it is."""
    if {"ordinal", "total"} <= set(log.columns):
        return log
    return number_within_groups(log, "user_email", newest_first_order(), "ordinal", "total")


def _totals(log: DataFrame, users: DataFrame | None) -> DataFrame:
    """Records per user; with ``users``, theirs alone, 0 for those without records.
    Users that are counted already (total) stay as they are."""
    if users is not None and "total" in users.columns:
        return users.select("user_email", "total")
    totals = log.groupBy("user_email").agg(F.count(F.lit(1)).alias("total"))
    if users is None:
        return totals
    return users.join(totals, "user_email", "left").select("user_email", F.coalesce("total", F.lit(0)).alias("total"))


def _param(name: str) -> Column:
    return F.col("input_parameters").getField(name)


def _with_number_texts(df: DataFrame) -> DataFrame:
    """Add ``_txt_<input>`` texts of the eight numeric inputs."""
    return with_plain_decimal_texts(df, {f"_txt_{c}": _param(c) for c in S.NUMERIC_INPUTS})


def csv_rows(log: DataFrame) -> DataFrame:
    """user_email, ordinal and the twelve export fields as text."""
    n = _with_number_texts(numbered_history(log))
    fields = {
        "prediction_id": F.coalesce(F.col("prediction_id"), F.lit("")),
        "timestamp": F.coalesce(iso_timestamp_text(F.col("logged_at")), F.lit("")),
    }
    for c in S.NUMERIC_INPUTS:
        fields[c] = F.coalesce(F.col(f"_txt_{c}"), F.lit(""))
    fields[S.CATEGORY] = F.coalesce(_param(S.CATEGORY), F.lit(""))
    fields["predicted_price"] = currency_text(F.col("predicted_price"))
    return n.select("user_email", "ordinal", *[v.alias(k) for k, v in fields.items()])


def _or_na(text: Column) -> Column:
    return F.coalesce(text, F.lit("N/A"))


def text_blocks(log: DataFrame, as_of: Column, users: DataFrame | None = None) -> DataFrame:
    """The plain-text report as (user_email, line_no, lines), where line_no is that of
    the first of ``lines``: a 7-line header per user (also for those of ``users``
    without records), then 14 lines per record."""
    n = _with_number_texts(numbered_history(log))

    def num(name: str) -> Column:
        return _or_na(F.col(f"_txt_{name}"))

    location = F.concat(num("latitude"), F.lit(", "), num("longitude"))
    income = currency_text(_param("median_income"), None)
    record = F.array(
        F.concat(F.lit("PREDICTION #"), F.col("ordinal").cast("string")),
        F.lit(RECORD_RULE),
        F.concat(F.lit("ID: "), _or_na(F.col("prediction_id"))),
        F.concat(F.lit("Date: "), _or_na(iso_timestamp_text(F.col("logged_at")))),
        F.concat(F.lit("Predicted Price: "), currency_text(F.col("predicted_price"))),
        F.concat(F.lit("Location: "), location),
        F.concat(F.lit("Housing Age: "), num("housing_median_age"), F.lit(" years")),
        F.concat(F.lit("Total Rooms: "), num("total_rooms")),
        F.concat(F.lit("Total Bedrooms: "), num("total_bedrooms")),
        F.concat(F.lit("Population: "), num("population")),
        F.concat(F.lit("Households: "), num("households")),
        F.concat(F.lit("Median Income: "), _or_na(income)),
        F.concat(F.lit("Ocean Proximity: "), _or_na(_param(S.CATEGORY))),
        F.lit(""),
    )
    first = F.lit(HEADER_LINES) + (F.col("ordinal") - 1) * LINES_PER_RECORD + 1
    body = n.select("user_email", first.cast("int").alias("line_no"), record.alias("lines"))
    return _header_blocks(_totals(log, users), as_of).unionByName(body)


def lines_of(blocks: DataFrame) -> DataFrame:
    """The single lines of :func:`text_blocks`: user_email, line_no, line."""
    lines = blocks.select("user_email", F.col("line_no").alias("_first"), F.posexplode("lines").alias("_k", "line"))
    return lines.select("user_email", (F.col("_first") + F.col("_k")).alias("line_no"), "line")


def text_lines(log: DataFrame, as_of: Column, users: DataFrame | None = None) -> DataFrame:
    """The plain-text report as (user_email, line_no, line)."""
    return lines_of(text_blocks(log, as_of, users))


def _header_blocks(totals: DataFrame, as_of: Column) -> DataFrame:
    lines = F.array(
        F.lit(REPORT_TITLE),
        F.lit(HEADER_RULE),
        F.concat(F.lit("User: "), F.col("user_email")),
        F.concat(F.lit("Generated: "), report_timestamp_text(as_of)),
        F.concat(F.lit("Total Predictions: "), F.col("total").cast("string")),
        F.lit(HEADER_RULE),
        F.lit(""),
    )
    return totals.select("user_email", F.lit(1).alias("line_no"), lines.alias("lines"))


def json_lines(log: DataFrame, as_of: Column, users: DataFrame | None = None) -> DataFrame:
    """One JSON document per user (also for those of ``users`` without records)
    as ordered lines: user_email, report_generated, total_predictions and the
    records newest first."""
    n = numbered_history(log)
    record = F.to_json(
        F.struct(
            F.col("user_email"),
            iso_timestamp_text(F.col("logged_at")).alias("timestamp"),
            F.col("input_parameters"),
            F.col("predicted_price"),
            F.col("prediction_id"),
        ),
        {"ignoreNullFields": "false"},
    )
    body = n.select(
        "user_email",
        (F.col("ordinal") + 1).cast("int").alias("line_no"),
        F.concat(F.lit("    "), record, F.when(F.col("ordinal") < F.col("total"), F.lit(",")).otherwise(F.lit(""))).alias(
            "line"
        ),
    )
    totals = _totals(log, users)
    opening = totals.select(
        "user_email",
        F.lit(1).alias("line_no"),
        F.concat(
            F.lit('{"user_email": '),
            F.to_json(F.array("user_email")).substr(F.lit(2), F.length(F.to_json(F.array("user_email"))) - 2),
            F.lit(', "report_generated": "'),
            iso_timestamp_text(as_of),
            F.lit('", "total_predictions": '),
            F.col("total").cast("string"),
            F.lit(', "predictions": ['),
        ).alias("line"),
    )
    closing = totals.select(
        "user_email", (F.col("total") + 2).cast("int").alias("line_no"), F.lit("]}").alias("line")
    )
    return opening.unionByName(body).unionByName(closing)


# How files are written as CSV: values stay as they are, also their spaces.
CSV_OPTIONS = {"escape": '"', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "emptyValue": ""}


def _folder_name(user: bytes) -> str:
    """The folder of a user, named as Spark names those of partitioned tables."""
    text = re.sub(r"""[\x00-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda m: f"%{ord(m[0]):02X}", user.decode("utf-8", "replace"))
    return f"user_email={text or '__HIVE_DEFAULT_PARTITION__'}"


def write_on_disk(lines: DataFrame, path: str, folder: str, ending: str, lines_per_piece: int, header: str = "") -> None:
    """Write (user_email, line_no, line) to ``folder``, the place of ``path`` on a disk.

    The layout is that of :func:`write_lines`.  Each task opens its users' files itself:
    on a disk, Spark's own writers start several processes for each file, which takes far
    longer than writing a short report.  A file appears when it is whole, and has the same
    name if its task runs again; ``_SUCCESS`` appears last.  Each file begins with
    ``header``; a user whose only line is null gets nothing else.
    """
    spark = lines.sparkSession
    if path_exists(spark, path):
        raise FileExistsError(f"{path} exists already")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, out, whole = None, None, ""

        def finish() -> None:
            if out is not None:
                out.close()
                os.replace(out.name, whole)

        for batch in batches:
            rows = zip(*[column.to_pylist() for column in batch.columns])
            for at, run in groupby(rows, itemgetter(0, 1)):
                if at != key:
                    finish()
                    place = f"{folder}/{_folder_name(at[0])}"
                    os.makedirs(place, exist_ok=True)
                    key, whole = at, f"{place}/part-{at[1]:05d}.{ending}"
                    out = open(f"{place}/.{uuid.uuid4().hex}", "wb")
                    out.write(header.encode())
                out.writelines(line + b"\n" for *_, line in run if line is not None)
        finish()
        yield from ()

    os.makedirs(folder)
    piece = F.floor((F.col("line_no") - 1) / F.lit(lines_per_piece)).cast("long")
    placed = lines.withColumns({"_user": F.coalesce("user_email", F.lit("")), "_piece": piece})
    placed = placed.repartitionByRange(shuffle_partitions(spark), "_user", "_piece").sortWithinPartitions("_user", "_piece", "user_email", "line_no")
    placed = placed.select(F.col("_user").cast("binary"), "_piece", F.col("line").cast("binary"))
    placed.mapInArrow(write, "done boolean").write.format("noop").mode("overwrite").save()
    open(f"{folder}/_SUCCESS", "wb").close()


# Lines per piece of a very large user's report; smaller reports are one piece.
LINES_PER_PIECE = 1_000_000


def write_lines(lines: DataFrame, path: str, lines_per_piece: int = LINES_PER_PIECE) -> None:
    """Write (user_email, line_no, line) under one folder per user, lines in order.

    Rows are range-partitioned on (user, piece), where a piece is a run of
    ``lines_per_piece`` consecutive lines.  A user with fewer lines has one
    key, so one task writes the user's single file; a larger user's pieces
    spread over several tasks, whose part files, in name order, hold the
    lines in order.  No task ever holds more than its share of one user.
    """
    spark = lines.sparkSession
    folder = disk_folder(spark, path)
    if folder is not None:
        return write_on_disk(lines, path, folder, "txt", lines_per_piece)
    piece = F.floor((F.col("line_no") - 1) / F.lit(lines_per_piece)).cast("long")
    (
        lines.withColumn("_piece", piece)
        .repartitionByRange(shuffle_partitions(spark), "user_email", "_piece")
        .sortWithinPartitions("user_email", "line_no")
        .select("user_email", "line")
        .write.mode("errorifexists")
        .partitionBy("user_email")
        .text(path)
    )


def write_csv(rows: DataFrame, path: str, rows_per_piece: int = 1_000_000, users: DataFrame | None = None) -> None:
    """Write each user's rows as CSV with the titled header row, newest first;
    those of ``users`` without rows get the header alone.

    A user with more than ``rows_per_piece`` rows gets several part files, each
    with the header, whose name order is the order of the rows.
    """
    spark = rows.sparkSession
    absent = None if users is None else _totals(rows, users).where("total = 0")
    folder = disk_folder(spark, path)
    if folder is not None:
        line = F.to_csv(F.struct(*CSV_COLUMNS), CSV_OPTIONS).alias("line")
        lines = rows.select("user_email", F.col("ordinal").alias("line_no"), line)
        if absent is not None:
            lines = lines.unionByName(absent.select("user_email", F.lit(1).alias("line_no"), F.lit(None).cast("string").alias("line")))
        return write_on_disk(lines, path, folder, "csv", rows_per_piece, ",".join(CSV_TITLES) + "\n")
    rows = rows.withColumn("_piece", F.floor((F.col("ordinal") - 1) / F.lit(rows_per_piece)).cast("long"))
    titled = rows.select("user_email", "ordinal", "_piece", *[F.col(c).alias(t) for c, t in zip(CSV_COLUMNS, CSV_TITLES)])
    titled = titled.repartitionByRange(shuffle_partitions(spark), "user_email", "_piece").sortWithinPartitions("user_email", "ordinal")
    _write_csv_files(titled.drop("ordinal", "_piece"), path, "errorifexists", header=True)
    if absent is not None:
        # The titles as the only row: Spark writes no header for a user without rows.
        _write_csv_files(absent.select("user_email", *[F.lit(t).alias(t) for t in CSV_TITLES]), path, "append", header=False)


def _write_csv_files(titled: DataFrame, path: str, mode: str, header: bool) -> None:
    (
        titled.write.mode(mode)
        .partitionBy("user_email")
        .options(header=header, **CSV_OPTIONS)
        .csv(path)
    )


def export_history(
    log: DataFrame, fmt: str, path: str, as_of: Column | None = None, users: DataFrame | None = None
) -> DataFrame:
    """Export the history in ``fmt`` (csv, json or txt) under ``path``; return
    what was written.

    ``users`` (a table with user_email) limits the export to these users.  Those
    without records get a file too: the header alone, with a count of 0 where
    the format has one.  If it also has each user's ``total`` of records, each user
    must be in it once and ``log`` must hold their records alone.
    """
    check_format(fmt)
    as_of = as_of if as_of is not None else F.localtimestamp()
    if users is not None and "total" not in users.columns:
        users = stored(users.select("user_email").where("user_email is not null").distinct())
        log = log.join(users, "user_email", "left_semi").select(log.columns)
    # Formatted once: the write and the returned frame share the stored rows.
    if fmt == "csv":
        rows = stored(csv_rows(log))
        write_csv(rows, path, users=users)
        return rows
    if fmt == "txt":
        # A record's lines stay together on their way to the file.
        blocks = stored(text_blocks(log, as_of, users))
        write_lines(blocks.select("user_email", "line_no", F.array_join("lines", "\n").alias("line")), path)
        return lines_of(blocks)
    lines = stored(json_lines(log, as_of, users))
    write_lines(lines, path)
    return lines
