"""Play-by-play for readers: dates, sides and names in place of ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.functions.text import blank_to_null, strip
from playframe.functions.values import iso_date, matchup_part
from playframe.plans.games import game_log_rows
from playframe.plans.plays import actions_with_players
from playframe.sources.tables import player_index, teams

SLOTS = 3


def listed_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Date, home and away side of every game in the logs, played to the end or not, one row per game."""
    rows = game_log_rows(spark, data_dir).where(matchup_part("matchup", 1) == "vs.")
    game = F.struct(iso_date("game_date").alias("date"), matchup_part("matchup", 0).alias("home"), matchup_part("matchup", 2).alias("away"))
    return rows.groupBy("game_id").agg(F.max(game).alias("game")).select("game_id", "game.*")


def named_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every action with its game's date and sides, its team's name and the names of all involved.

    No action is dropped or doubled: what has no match is null.  Names are looked up once per
    game and player, so the actions meet a map of their own game's players.
    """
    actions = actions_with_players(spark, data_dir, ["actionNumber", "period", "teamId", "description"])
    seen = actions.select("game_id", F.explode("players").alias("player_id")).where("player_id is not null").distinct()
    named = seen.join(player_index(spark, data_dir).select("player_id", strip("full_name").alias("name")), "player_id")
    names = named.groupBy("game_id").agg(F.map_from_entries(F.collect_list(F.struct("player_id", "name"))).alias("names"))
    # The teams list is a fixed-size dimension.
    sides = F.broadcast(teams(spark, data_dir).select("team_id", strip("full_name").alias("team")))
    players = F.transform(F.coalesce("players", F.array_repeat(F.lit(None).cast("bigint"), SLOTS)), lambda p: F.when(p.isNotNull(), F.element_at("names", p)))
    full = actions.join(names, "game_id", "left").join(listed_games(spark, data_dir), "game_id", "left").join(sides, "team_id", "left")
    return full.select("game_id", "ordinal", "date", "home", "away", "period", "team", players.alias("players"), blank_to_null("description").alias("description"))
