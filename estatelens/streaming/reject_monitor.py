"""Counts of accepted, rejected and unscorable requests per delivered batch, kept
up to date as the request feed arrives.

The monitoring table is append-only: whenever a batch's counts change, its new
row is added.  Counts only ever grow, so a batch's latest row is the one with the
most requests, and rows that a restart writes again change nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens import schemas as S
from estatelens.operators import requests as R
from estatelens.plans.scoring import unscorable_reasons
from estatelens.session import fresh_location
from estatelens.sources.tables import table_path


def batch_outcomes(feed: DataFrame) -> DataFrame:
    """Per batch_no: requests by outcome, and how many failed in each field.

    A request is rejected if a field fails, unscorable if none does but no price
    can be computed from the numbers, and accepted otherwise.  Redelivered
    requests count once.
    """
    checked = R.validate_requests(R.distinct_requests(feed), dedupe=False)
    scorable = F.size(unscorable_reasons()) == 0
    return checked.groupBy("batch_no").agg(
        F.count(F.lit(1)).alias("n_requests"),
        F.count_if(F.col("accepted") & scorable).alias("n_accepted"),
        F.count_if(~F.col("accepted")).alias("n_rejected"),
        F.count_if(F.col("accepted") & ~scorable).alias("n_unscorable"),
        *[F.count_if(F.array_contains("failed_fields", c)).alias(f"failed_{c}") for c in R.REQUEST_FIELDS],
    )


def start_reject_monitor(
    spark: SparkSession, source: str, table: str, checkpoint: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Count what ``source`` holds and the checkpoint has not seen yet; returns the running query."""
    reader = spark.readStream.schema(S.REQUEST_FEED)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    append = lambda rows, _: rows.write.mode("append").parquet(table)
    counts = batch_outcomes(reader.parquet(source)).writeStream.outputMode("update").foreachBatch(append)
    return counts.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def latest_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current counts of every batch in a monitoring table."""
    rows = spark.read.parquet(table)
    latest = F.max_by(F.struct(*[c for c in rows.columns if c != "batch_no"]), "n_requests").alias("latest")
    return rows.groupBy("batch_no").agg(latest).select("batch_no", "latest.*")


def stream_reject_summary(
    spark: SparkSession, data_dir: str, table: str | None = None, checkpoint: str | None = None
) -> DataFrame:
    """Run the request feed through the monitor and return the counts per batch.

    With the ``table`` and ``checkpoint`` of an earlier run it resumes there.
    """
    run = fresh_location(spark, "monitor")
    table, checkpoint = table or f"{run}/counts", checkpoint or f"{run}/checkpoint"
    # A pattern also matches a feed that is one file, which a stream can't read by its plain path.
    start_reject_monitor(spark, f"{table_path(data_dir, 'request_feed')}*", table, checkpoint).awaitTermination()
    return latest_counts(spark, table)
