"""Live game scores and the plays table, kept current as responses arrive."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe import schemas
from playframe.plans.summaries import last_score
from playframe.session import run_dir
from playframe.sources.payloads import v3_games
from playframe.sources.responses import is_usable, latest_ids
from playframe.streaming.sources import read_stream
from playframe.streaming.store import VersionedTable

SCORES_SCHEMA = "game_id string, home_score bigint, away_score bigint, actions bigint, as_of timestamp, response_id bigint"


def snapshot_scores(stream: DataFrame) -> DataFrame:
    """Latest known score per game, kept in streaming state as one row per game.

    ``max_by`` over ``(fetched_at, response_id)`` means a snapshot arriving late,
    with an older fetch time, never replaces a newer one.
    """
    games = v3_games(
        stream.where((F.col("endpoint") == schemas.PBP_V3) & is_usable()), fields=("scoreHome", "scoreAway")
    )
    home, away = last_score()
    rows = games.select(
        "game_id",
        F.struct(
            home.alias("home_score"),
            away.alias("away_score"),
            F.size("actions").cast("bigint").alias("actions"),
            F.col("fetched_at").alias("as_of"),
            F.col("response_id"),
        ).alias("s"),
        F.struct("fetched_at", "response_id").alias("o"),
    )
    return rows.groupBy("game_id").agg(F.max_by("s", "o").alias("s")).select("game_id", "s.*")


def upsert_by_key(table: VersionedTable, updates: DataFrame, key: str, batch: str) -> None:
    current = table.latest()
    kept = current.join(updates.select(key), key, "left_anti")
    table.commit(kept.unionByName(updates), batch)


def run_live_game_scores(
    spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    table = VersionedTable(spark, f"{out_dir}/scores", SCORES_SCHEMA)

    def write(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) not in table.done_batches():
            upsert_by_key(table, batch, "game_id", str(batch_id))

    q = (
        snapshot_scores(read_stream(spark, data_dir, "api_responses", max_files_per_trigger=max_files_per_trigger))
        .writeStream.outputMode("update")
        .option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return table.latest().select("game_id", "home_score", "away_score", "actions", "as_of")


def live_game_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_live_game_scores(spark, data_dir, run_dir(spark, "live_game_scores"))


POINTER_SCHEMA = "endpoint string, request_key string, response_id bigint, fetched_at timestamp"

# Snapshot bodies are stored in this many hash buckets of the game key, so that a
# batch reads back only the buckets of the games it rebuilds.
SNAPSHOT_BUCKETS = 64


SNAPSHOT_SCHEMA = "response_id bigint, endpoint string, request_key string, body string, bucket bigint"


def _bucket(key: str = "request_key"):
    return F.pmod(F.xxhash64(F.col(key)), F.lit(SNAPSHOT_BUCKETS))


def _plays_of(bodies: DataFrame) -> DataFrame:
    """Plays of the games whose snapshots are in ``bodies``, with the ids of these snapshots."""
    from playframe.plans.plays import PLAY_FIELDS, plays_from_games
    from playframe.sources.payloads import v2_participants

    bodies = bodies.withColumn("status_code", F.lit(200))
    v3 = bodies.where(F.col("endpoint") == schemas.PBP_V3)
    v2 = bodies.where(F.col("endpoint") == schemas.PBP_V2)
    games = v3_games(v3, keep=["response_id"], fields=PLAY_FIELDS).withColumnRenamed("response_id", "v3_response_id")
    v2_ids = v2.select(F.col("request_key").alias("game_id"), F.col("response_id").alias("v2_response_id"))
    plays = plays_from_games(games.drop("v3_response_id"), v2_participants(v2))
    return plays.join(games.select("game_id", "v3_response_id"), "game_id").join(v2_ids, "game_id", "left")


def run_plays_stream(
    spark: SparkSession, data_dir: str, out_dir: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Keeps the plays table current as play-by-play responses arrive.

    Each batch keeps the newest usable snapshot per feed and game.  New snapshot
    bodies are appended to a store bucketed by game key, and the pointer table
    (one small row per feed and game) is merged.  Only games whose v2 or v3
    pointer moved are rebuilt: their current bodies are read back from the
    snapshot store, where the join on the bucket lets Spark prune every other
    bucket.  A game's plays carry the snapshot ids they were built from, and the
    table shows only rows built from the current pointers, so a newer snapshot
    replaces a game's plays without deleting files.
    """
    pointers = VersionedTable(spark, f"{out_dir}/pointers", POINTER_SCHEMA)
    snapshots = f"{out_dir}/snapshots"
    plays_root = f"{out_dir}/plays"

    def write(batch: DataFrame, batch_id: int) -> None:
        if str(batch_id) in {b.partition(" ")[0] for b in pointers.done_batches()}:
            return
        ok = batch.where(is_usable())
        newest = latest_ids(ok.select("endpoint", "request_key", "fetched_at", "response_id"))
        old = pointers.latest()
        merged = latest_ids(old.unionByName(newest.select(*old.columns))).select(*old.columns)
        moved = merged.join(old, ["endpoint", "request_key", "response_id"], "left_anti")
        fresh = ok.join(moved.select("response_id"), "response_id", "left_semi")
        fresh.select("response_id", "endpoint", "request_key", "body", _bucket().alias("bucket")).write.mode(
            "append"
        ).partitionBy("bucket").parquet(snapshots)
        changed = moved.select("request_key").distinct()
        wanted = merged.join(changed, "request_key", "left_semi").withColumn("bucket", _bucket())
        # Nothing is stored yet while every fetch has failed.
        stored = spark.read.schema(SNAPSHOT_SCHEMA).parquet(snapshots)
        wanted = wanted.select("bucket", "response_id")
        plays = _plays_of(stored.join(wanted, ["bucket", "response_id"], "left_semi").dropDuplicates(["response_id"]))
        # The commit names the folder, so plays of a run that stopped before it are never read.
        folder = f"{batch_id}-{uuid.uuid4().hex}"
        plays.write.parquet(f"{plays_root}/{folder}")
        pointers.commit(merged, f"{batch_id} {folder}")

    q = (
        read_stream(spark, data_dir, "api_responses", max_files_per_trigger=max_files_per_trigger)
        .where(F.col("endpoint").isin(schemas.PBP_V2, schemas.PBP_V3))
        .writeStream.option("checkpointLocation", f"{out_dir}/checkpoint")
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    return current_plays(spark, out_dir)


def current_plays(spark: SparkSession, out_dir: str) -> DataFrame:
    """The plays table as of the latest commit: rows built from the current snapshots."""
    table = VersionedTable(spark, f"{out_dir}/pointers", POINTER_SCHEMA)
    pointers = table.latest()
    folders = [f"{out_dir}/plays/{b.partition(' ')[2]}" for b in table.done_batches()]
    schema = _plays_of(spark.createDataFrame([], SNAPSHOT_SCHEMA)).schema
    plays = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    v3 = pointers.where(F.col("endpoint") == schemas.PBP_V3).select(
        F.col("request_key").alias("game_id"), F.col("response_id").alias("v3_response_id")
    )
    v2 = pointers.where(F.col("endpoint") == schemas.PBP_V2).select(
        F.col("request_key").alias("game_id"), F.col("response_id").alias("v2_ptr")
    )
    current = plays.join(v3, ["game_id", "v3_response_id"], "left_semi").join(v2, "game_id", "left")
    current = current.where(F.col("v2_response_id").eqNullSafe(F.col("v2_ptr")))
    return current.drop("v2_ptr")


def plays_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_plays_stream(spark, data_dir, run_dir(spark, "plays_stream"))
