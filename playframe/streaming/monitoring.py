"""Ingest monitoring from a stream: fetch counts per hour, and unbroken runs of fetching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.session import run_dir
from playframe.streaming.sources import read_stream
from playframe.streaming.store import VersionedTable

# Fetches ten minutes apart are no longer one session, and windows that touch are joined.
SESSION_GAP = "599999999 microseconds"


def hourly_stats(stream: DataFrame) -> DataFrame:
    """Fetches and body bytes per (hour, endpoint, status); late rows included, so no
    watermark.  The state is one row per hour and status, small at any scale."""
    size = F.octet_length("body")
    return stream.groupBy(
        F.date_trunc("hour", "fetched_at").alias("hour"), "endpoint", "status_code"
    ).agg(
        F.count(F.lit(1)).alias("fetches"),
        F.coalesce(F.sum(size), F.lit(0)).cast("bigint").alias("body_bytes"),
        F.coalesce(F.max(size), F.lit(0)).cast("bigint").alias("max_body_bytes"),
    )


def fetch_runs(stream: DataFrame, gap: str = SESSION_GAP) -> DataFrame:
    """Sessions of each endpoint's fetches, each less than ten minutes after the one before.

    There is no watermark, so a row that arrives late can still extend a session or join two.  The
    state is one small row per session.
    """
    session = F.session_window("fetched_at", gap)
    return stream.groupBy("endpoint", session).agg(
        F.min("fetched_at").alias("started_at"),
        F.max("fetched_at").alias("ended_at"),
        F.count(F.lit(1)).alias("fetches"),
        F.count(F.when(F.col("status_code") != 200, 1)).alias("failed"),
    ).drop("session_window")


def _run_to_end(summary: DataFrame, out_dir: str) -> DataFrame:
    """Runs a checkpointed stream over everything available and returns its whole result.

    Restarting with the same ``out_dir`` resumes from its checkpoint.  Each batch
    commits the complete result as a new version of the table.
    """
    table = VersionedTable(summary.sparkSession, f"{out_dir}/table")

    def write(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in table.done_batches():
            table.commit(batch, str(batch_id))

    query = (
        summary.writeStream.outputMode("complete")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return table.latest()


def run_hourly_fetch_stats(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Fetch counts over everything that has arrived; restarting with the same ``out_dir`` resumes."""
    return _run_to_end(hourly_stats(read_stream(spark, data_dir, "api_responses")), out_dir)


def hourly_fetch_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_hourly_fetch_stats(spark, data_dir, run_dir(spark, "hourly_fetch_stats"))


def run_fetch_sessions(spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Sessions over everything that has arrived; restarting with the same ``out_dir`` resumes."""
    return _run_to_end(fetch_runs(read_stream(spark, data_dir, "api_responses", max_files_per_trigger=max_files_per_trigger)), out_dir)


def fetch_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unbroken runs of fetching per endpoint, with their failures."""
    return run_fetch_sessions(spark, data_dir, run_dir(spark, "fetch_sessions"))
