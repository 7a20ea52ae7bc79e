"""The visits of each user to the scoring form, kept up to date as requests arrive.

A visit is a run of one user's requests in which each follows the one before within a
gap.  Late requests can begin a visit, stretch one or join two.  The table of visits is
append-only: each batch adds the visits that it changed, with its number, and a row
without requests for each visit that was joined to an earlier one.  The latest row of a
(user, start) counts.  A batch reads what earlier ones wrote, so one that is repeated
after a failure writes the same rows again, which changes nothing.

Requests of one user within a slot as long as the gap are surely one visit.  They are
added up before visits are joined, so a user's rows are bounded by the time that
the batch covers, not by the number of requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from estatelens.operators import requests as R
from estatelens.session import fresh_location, path_exists
from estatelens.sources.tables import read_score_requests
from estatelens.streaming.scoring_stream import arriving_requests, files_per_trigger, replay_in_arrival_order

VISITS = "user_email string, started_at timestamp_ntz, ended_at timestamp_ntz, n_requests long, n_accepted long, batch long"
GAP_MINUTES = 30


def _micros(column: str) -> Column:
    return F.unix_micros(F.col(column).cast("timestamp"))


def request_slots(requests: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Distinct, validated requests with a user, added up by user and slot."""
    slot = F.floor(_micros("requested_at") / F.lit(int(gap_minutes * 60_000_000)))
    used = requests.where("user_email is not null and requested_at is not null")
    return used.groupBy("user_email", slot.alias("_slot")).agg(
        F.min("requested_at").alias("started_at"), F.max("requested_at").alias("ended_at"),
        F.count(F.lit(1)).alias("n_requests"), F.count_if("accepted").alias("n_accepted"),
    ).drop("_slot")


def joined_visits(parts: DataFrame, gap_minutes: float = GAP_MINUTES) -> DataFrame:
    """Visits from parts of visits (user_email, started_at, ended_at, counts and whether the
    part is fresh).  ``starts`` lists where parts that aren't fresh began."""
    by_user = Window.partitionBy("user_email").orderBy("started_at", "ended_at")
    reached = F.max("ended_at").over(by_user.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(_micros("started_at") - F.unix_micros(reached.cast("timestamp")) > int(gap_minutes * 60_000_000), F.lit(True))
    numbered = parts.withColumn("_new", apart.cast("int")).withColumn("_visit", F.sum("_new").over(by_user.rowsBetween(Window.unboundedPreceding, 0)))
    return numbered.groupBy("user_email", "_visit").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
        F.sum("n_requests").alias("n_requests"), F.sum("n_accepted").alias("n_accepted"), F.collect_set(F.when(~F.col("fresh"), F.col("started_at"))).alias("starts"),
        F.max("fresh").alias("fresh"),
    ).drop("_visit")


def read_visits(spark: SparkSession, table: str, before_batch: int | None = None, since: Column | None = None) -> DataFrame:
    """The current visits in a table, or those before a batch; with ``since``, only those that end then or later."""
    rows = spark.read.schema(VISITS).parquet(table)
    if before_batch is not None:
        rows = rows.where(F.col("batch") < before_batch)
    if since is not None:
        # No row of a visit ends before an earlier one does, so the latest stays if any does.
        rows = rows.where(F.col("ended_at") >= since)
    latest = F.max_by(F.struct("ended_at", "n_requests", "n_accepted"), "batch").alias("v")
    return rows.groupBy("user_email", "started_at").agg(latest).select("user_email", "started_at", "v.*").where("n_requests > 0")


def visit_rows(changed: DataFrame, batch: int) -> DataFrame:
    """What a batch adds to the table: a row for each changed visit, and one without
    requests for each earlier visit that now lies inside it."""
    rows = changed.withColumn("_start", F.explode(F.array_union("starts", F.array("started_at"))))
    counts = [F.when(F.col("_start") == F.col("started_at"), F.col(c)).otherwise(0).alias(c) for c in ("n_requests", "n_accepted")]
    return rows.select("user_email", F.col("_start").alias("started_at"), "ended_at", *counts, F.lit(batch).cast("long").alias("batch"))


def add_batch(requests: DataFrame, batch: int, table: str, gap_minutes: float = GAP_MINUTES) -> None:
    """Bring the table of visits up to date with requests that it hasn't seen."""
    spark = requests.sparkSession
    parts = request_slots(R.validate_requests(requests, dedupe=False), gap_minutes).withColumn("fresh", F.lit(True)).persist()
    try:
        first, last = parts.agg(F.min("started_at"), F.max("ended_at")).first()
        if first is None:
            return
        everything = parts
        if path_exists(spark, table):
            gap = F.expr(f"INTERVAL '{int(gap_minutes * 60)}' SECOND")
            at = lambda t: F.lit(t.isoformat()).cast("timestamp_ntz")
            near = read_visits(spark, table, batch, at(first) - gap).where(F.col("started_at") <= at(last) + gap)
            near = near.join(parts.select("user_email").distinct(), "user_email", "left_semi").withColumn("fresh", F.lit(False))
            everything = parts.unionByName(near)
        changed = joined_visits(everything, gap_minutes).where("fresh")
        visit_rows(changed, batch).write.mode("append").parquet(table)
    finally:
        parts.unpersist()


def start_visits(
    spark: SparkSession, source: str, table: str, checkpoint: str, gap_minutes: float = GAP_MINUTES, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Follow the requests that arrive in ``source`` and the checkpoint hasn't seen; returns the running query."""
    requests = R.distinct_requests(arriving_requests(spark, source, max_files_per_trigger))
    writer = requests.writeStream.foreachBatch(lambda rows, batch: add_batch(rows, batch, table, gap_minutes))
    return writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def user_sessions(spark: SparkSession, data_dir: str, gap_minutes: float = GAP_MINUTES, n_slices: int = 4) -> DataFrame:
    """Run the request table through the stream in order of arrival, and return the visits."""
    run = fresh_location(spark, "visits")
    replay_in_arrival_order(read_score_requests(spark, data_dir), f"{run}/arrivals", n_slices)
    at_once = files_per_trigger(spark, f"{run}/arrivals", n_slices)
    start_visits(spark, f"{run}/arrivals", f"{run}/visits", f"{run}/checkpoint", gap_minutes, at_once).awaitTermination()
    if not path_exists(spark, f"{run}/visits"):
        return spark.createDataFrame([], VISITS).drop("batch")
    return read_visits(spark, f"{run}/visits")
