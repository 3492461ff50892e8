"""One run from stored responses to the games, players and plays tables and the quarantine."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe import schemas
from playframe.plans.games import games_from_log
from playframe.plans.ingest import META
from playframe.plans.players import profiles_from_raw
from playframe.plans.plays import PLAY_FIELDS, plays_from_games
from playframe.session import checkpointed, run_dir
from playframe.sources.payloads import result_set_rows, v2_participants, v3_games
from playframe.sources.responses import is_usable, latest_ids, max_broadcast_keys_of, with_ids
from playframe.sources.tables import all_responses
from playframe.streaming.store import VersionedTable

SOURCES = {"games": schemas.GAME_FINDER, "players": schemas.PROFILE, "plays": schemas.PBP_V3}


def build_tables(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Builds all tables and returns ``table_name, row_count, responses, path``, one row per table.

    Every stored body is checked once.  The tables go to folders of their own and count
    only when the summary is committed at the end, so a stopped run changes nothing
    and a rerun replaces the tables.  ``VersionedTable(spark, out_dir).latest()`` is the
    summary of the last complete run.
    """
    responses = all_responses(spark, data_dir)
    checked = checkpointed(responses.select(*META, is_usable().alias("usable")))
    current = checkpointed(latest_ids(checked.where("usable")))
    counts = {r["endpoint"]: r["count"] for r in current.groupBy("endpoint").count().collect()}
    limit = max_broadcast_keys_of(responses)

    def latest(endpoint: str) -> DataFrame:
        ids = current.where(F.col("endpoint") == endpoint).select("response_id")
        return with_ids(responses.where(F.col("endpoint") == endpoint), ids, counts.get(endpoint, 0), limit)

    log = result_set_rows(latest(schemas.GAME_FINDER), schemas.GAME_LOG_HEADERS, keep=[], position=None)
    profiles = result_set_rows(latest(schemas.PROFILE), schemas.PROFILE_HEADERS, keep=[], position=None)
    v3 = v3_games(latest(schemas.PBP_V3), keep=[], fields=PLAY_FIELDS)
    broken = checked.where(~F.col("usable"))
    failures = broken.count()
    tables = {
        "games": games_from_log(log),
        "players": profiles_from_raw(profiles),
        "plays": plays_from_games(v3, v2_participants(latest(schemas.PBP_V2))),
        "quarantine": with_ids(responses, broken.select("response_id"), failures, limit),
    }
    folder, summary = f"{out_dir.rstrip('/')}/tables/{uuid.uuid4().hex}", []
    for name, table in tables.items():
        path = f"{folder}/{name}"
        table.write.parquet(path)
        used = failures if name == "quarantine" else counts.get(SOURCES[name], 0)
        summary.append((name, spark.read.parquet(path).count(), used, path))
    store = VersionedTable(spark, out_dir)
    store.commit(spark.createDataFrame(summary, "table_name string, row_count bigint, responses bigint, path string"), "whole")
    return store.latest()


def build_all_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Builds all tables in a new shared folder; rows and source responses of each."""
    return build_tables(spark, data_dir, run_dir(spark, "tables")).select("table_name", "row_count", "responses")
