"""What a fetcher still has to ask for before all tables are complete."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe import schemas
from playframe.functions.values import matchup_part
from playframe.plans.games import FIRST_PBP_SEASON, game_log_rows
from playframe.plans.plays import raw_pbp_v2
from playframe.session import run_dir
from playframe.sources.keys import season_labels
from playframe.sources.responses import KEY, is_usable
from playframe.sources.tables import all_responses, player_index
from playframe.streaming.store import publish

FIRST_YEAR, LAST_YEAR = 1983, 2025


def needed_keys(spark: SparkSession, data_dir: str, first: int = FIRST_YEAR, last: int = LAST_YEAR) -> DataFrame:
    """All request keys that the three tables are made of, each once.

    These are the season labels of the given years, both feeds of every completed game since
    there is play-by-play, and the profile of every player that is listed or takes part.
    """

    def keys(rows: DataFrame, key: str | Column, *endpoints: str) -> DataFrame:
        name = F.explode(F.array(*map(F.lit, endpoints))).alias("endpoint")
        return rows.select(name, (F.col(key) if isinstance(key, str) else key).cast("string").alias("request_key"))

    labels = season_labels(spark.range(first, last + 1).toDF("year"))
    log = game_log_rows(spark, data_dir)
    season = F.right("season_id", F.lit(4)).try_cast("int")
    games = log.where((matchup_part("matchup", 1) == "vs.") & F.col("wl").isin("W", "L") & (season >= FIRST_PBP_SEASON))
    slots = F.array("player1_id", "player2_id", "player3_id")
    players = raw_pbp_v2(spark, data_dir).select(F.explode(slots).alias("player_id")).where("player_id <> 0")
    players = players.unionByName(player_index(spark, data_dir).select("player_id"))
    wanted = keys(labels, "label", schemas.GAME_FINDER).unionByName(keys(games, "game_id", schemas.PBP_V2, schemas.PBP_V3))
    return wanted.unionByName(keys(players, "player_id", schemas.PROFILE)).where("request_key is not null").distinct()


def missing_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Needed keys without a usable response, how often each was tried and how the last try ended.

    A task adds up its fetches of a key before they are exchanged, so a key with very many costs no more.
    """
    fetched = all_responses(spark, data_dir).select(*KEY, "status_code", F.struct("fetched_at", "response_id").alias("at"), is_usable().alias("ok"))
    tried = fetched.groupBy(*KEY).agg(F.count(F.lit(1)).alias("attempts"), F.max_by("status_code", "at").alias("last_status"), F.max("ok").alias("done"))
    open_keys = needed_keys(spark, data_dir).join(tried, KEY, "left").where("done is null or not done")
    return open_keys.select(*KEY, F.coalesce("attempts", F.lit(0)).cast("bigint").alias("attempts"), "last_status")


def write_fetch_plan(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Writes the missing keys for the fetcher; the plan is empty once everything needed is stored."""
    return publish(missing_keys(spark, data_dir), out_path)


def fetch_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Everything still to be fetched before the games, players and plays tables are complete."""
    return write_fetch_plan(spark, data_dir, run_dir(spark, "fetch_plan"))
