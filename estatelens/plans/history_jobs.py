"""History jobs: the per-user prediction history, its exports, and the import
of the legacy per-user JSON log files."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import evaluation, exports, history
from estatelens.session import fresh_location, stored
from estatelens.sources import legacy_logs
from estatelens.sources.tables import read_log_files, read_prediction_log, read_score_requests


def busiest_user(log: DataFrame) -> str | None:
    """The address with the most records (ties: smallest address)."""
    top = (
        log.groupBy("user_email")
        .agg(F.count(F.lit(1)).alias("n"))
        .orderBy(F.desc("n"), F.asc("user_email"))
        .limit(1)
        .first()
    )
    return None if top is None else top["user_email"]


def history_for_user(spark: SparkSession, data_dir: str, user: str | None = None) -> DataFrame:
    """One user's records for the history page; by default the busiest user."""
    log = read_prediction_log(spark, data_dir)
    if user is None:
        user = busiest_user(log)
    return history.history_for_user(log, user if user is not None else "")


def history_ordinal(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.history_ordinal(read_prediction_log(spark, data_dir))


def user_history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.user_history_summary(read_prediction_log(spark, data_dir))


def prediction_id_collisions(spark: SparkSession, data_dir: str) -> DataFrame:
    return history.prediction_id_collisions(read_prediction_log(spark, data_dir))


def user_file_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every address of the log and the requests with its legacy file key."""
    return history.user_file_keys(read_prediction_log(spark, data_dir), read_score_requests(spark, data_dir))


def prediction_range(spark: SparkSession, data_dir: str) -> DataFrame:
    return evaluation.prediction_range(read_prediction_log(spark, data_dir))


def export(spark: SparkSession, data_dir: str, fmt: str, out_path: str | None = None, as_of: Column | None = None) -> DataFrame:
    """Export every user's history in ``fmt`` (csv, json or txt)."""
    exports.check_format(fmt)
    path = out_path or fresh_location(spark, "exports", fmt)
    return exports.export_history(read_prediction_log(spark, data_dir), fmt, path, as_of)


def history_export_csv(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """CSV export rows (user, ordinal and the twelve text fields), also written per user."""
    return export(spark, data_dir, "csv", out_path)


def history_export_text(
    spark: SparkSession, data_dir: str, out_path: str | None = None, as_of: Column | None = None
) -> DataFrame:
    """Text report lines (user, line_no, line), also written as one file per user."""
    return export(spark, data_dir, "txt", out_path, as_of)


def history_export_json(
    spark: SparkSession, data_dir: str, out_path: str | None = None, as_of: Column | None = None
) -> DataFrame:
    """JSON report lines (user, line_no, line), also written as one document per user."""
    return export(spark, data_dir, "json", out_path, as_of)


def history_report_delivery(
    spark: SparkSession,
    data_dir: str,
    out_path: str | None = None,
    report_types: tuple[str, ...] = exports.EXPORT_FORMATS,
    as_of: Column | None = None,
) -> DataFrame:
    """Write the history reports of everyone who has sent a scoring request, also of
    users without predictions, and list them: one row per user and report type.

    Each type has its own folder below ``out_path``.  Raises for a type other than
    csv, json and txt before anything is written.
    """
    for fmt in report_types:
        exports.check_format(fmt)
    path = out_path or fresh_location(spark, "reports")
    users = stored(read_score_requests(spark, data_dir).select("user_email").where("user_email is not null").distinct())
    log = read_prediction_log(spark, data_dir).join(users, "user_email", "left_semi")
    # Numbered once for all report types.
    log = stored(exports.numbered_history(log))
    totals = log.groupBy("user_email").agg(
        F.count(F.lit(1)).alias("n"), F.min("logged_at").alias("oldest_at"), F.max("logged_at").alias("newest_at")
    )
    # Counted once, for all report types and the list.
    total = F.coalesce("n", F.lit(0)).cast("long").alias("total")
    users = stored(users.join(totals, "user_email", "left").select("user_email", total, "oldest_at", "newest_at"))
    for fmt in report_types:
        exports.export_history(log, fmt, f"{path}/{fmt}", as_of, users)
    types = F.explode(F.lit(list(report_types))).alias("report_type")
    return users.select("user_email", types, F.col("total").alias("total_predictions"), "oldest_at", "newest_at")


def prediction_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predictions, users and mean price per month over logged and legacy records."""
    legacy = legacy_logs.history_import(read_log_files(spark, data_dir))
    return history.prediction_trend(history.history_union(read_prediction_log(spark, data_dir), legacy))


def history_import(
    spark: SparkSession, data_dir: str, history_path: str | None = None, reject_path: str | None = None
) -> DataFrame:
    """Import the legacy log files: records to the history table, malformed
    files to the reject table; return the records."""
    files = read_log_files(spark, data_dir)
    run = fresh_location(spark, "legacy-import")
    history_path = history_path or f"{run}/records"
    reject_path = reject_path or f"{run}/rejected_files"
    legacy_logs.rejected_log_files(files).write.mode("append").parquet(reject_path)
    legacy_logs.history_import(files).write.mode("append").parquet(history_path)
    return spark.read.parquet(history_path)


def history_union(spark: SparkSession, data_dir: str, history_path: str | None = None) -> DataFrame:
    """The logged records next to the imported legacy records, appended to
    the history table; return the merged history."""
    merged = history.history_union(
        read_prediction_log(spark, data_dir), legacy_logs.history_import(read_log_files(spark, data_dir))
    )
    path = history_path or fresh_location(spark, "history")
    merged.write.mode("append").parquet(path)
    return spark.read.parquet(path)
