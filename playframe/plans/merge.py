"""Upsert of the latest usable response per key into a stored current-response table.

Batches (for instance, months of ``fetched_at``) are merged one at a time into a
versioned table; the commit of a batch records it as done, so a restarted run
skips finished batches and rerunning one changes nothing.  A key's row is only
replaced by a later ``(fetched_at, response_id)``, so any batching or order ends
in the same table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.session import run_dir
from playframe.sources.responses import KEY, latest_ids, usable
from playframe.sources.tables import all_responses
from playframe.streaming.store import VersionedTable

CURRENT_SCHEMA = "endpoint string, request_key string, response_id bigint, fetched_at timestamp"


def merge_batch(table: VersionedTable, batch: DataFrame, batch_id: str) -> None:
    """Merges one batch of responses into the table, unless it is already done."""
    if batch_id in table.done_batches():
        return
    candidates = latest_ids(usable(batch).select(*KEY, "fetched_at", "response_id"))
    merged = latest_ids(table.latest().unionByName(candidates.select(*KEY, "response_id", "fetched_at")))
    table.commit(merged.select(*KEY, "response_id", "fetched_at"), batch_id)


def merge_by_month(spark: SparkSession, responses: DataFrame, root: str) -> DataFrame:
    """Merges ``responses`` month by month of ``fetched_at`` into the table at ``root``.

    A month is done only for the rows it held: its batch is named by their number and a
    sum over their ids, so a month that has grown since is merged again.
    """
    table = VersionedTable(spark, root, CURRENT_SCHEMA)
    month = F.date_format("fetched_at", "yyyy-MM")
    rows = F.concat_ws("-", F.count("*"), F.sum(F.xxhash64("response_id").cast("decimal(38,0)")))
    times = F.min("fetched_at").alias("first"), F.max("fetched_at").alias("last")
    months = responses.groupBy(month.alias("m")).agg(rows.alias("rows"), *times).orderBy("m").collect()
    for m in months:
        merge_batch(table, responses.where(F.col("fetched_at").between(m["first"], m["last"])), f"{m['m']} {m['rows']}")
    return table.latest()


def current_responses_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    return merge_by_month(spark, all_responses(spark, data_dir), run_dir(spark, "current_responses_merge"))
