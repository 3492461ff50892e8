"""How games unfold: possessions, rebound labels and chances of winning, action by action.

All three order a game's actions by position in windows over the game, so the
actions are shuffled once, by ``game_id``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe.functions.plays import description_marker
from playframe.functions.text import blank_to_null
from playframe.plans.plays import SCORE_FIELDS, SHOT_TYPES, scored_actions, v3_actions

WHOLE_CLOCK = r"^PT(\d+)M[\d.]+S$"
REGULAR_PERIODS = 4


def game_order():
    return Window.partitionBy("game_id").orderBy("ordinal")


def possession_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every game split into possessions: longest runs of actions of one period and one owner.

    An action without an owner belongs to the period's latest one; actions before the
    period's first owner belong to no possession, and neither do their points.
    """
    df = scored_actions(spark, data_dir, ["period", "possession", "actionType", *SCORE_FIELDS])
    in_period = Window.partitionBy("game_id", "period").orderBy("ordinal")
    owner = F.last(F.nullif("possession", F.lit(0)), ignorenulls=True).over(
        in_period.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    owned = df.withColumn("team_id", owner).where(F.col("team_id").isNotNull())
    holder = F.struct("period", "team_id")
    starts = owned.withColumn("starts", (~holder.eqNullSafe(F.lag(holder).over(game_order()))).cast("bigint"))
    numbered = starts.withColumn("possession_no", F.sum("starts").over(game_order()))
    kind = blank_to_null("action_type")
    return numbered.groupBy("game_id", "possession_no").agg(
        F.first("period").alias("period"),
        F.first("team_id").alias("team_id"),
        F.min("ordinal").alias("first_ordinal"),
        F.count(F.lit(1)).alias("actions"),
        F.sum("points").cast("bigint").alias("points"),
        F.max_by(kind, F.when(kind.isNotNull(), F.col("ordinal"))).alias("last_type"),
    )


def team_rebound_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Offensive or defensive label of every rebound.

    The label compares the rebounder's team with that of the latest shot, free throw or
    block before it; a blocker's team-mates defend.  Without such an action, or with
    either team unknown, the label is null.
    """
    df = v3_actions(spark, data_dir, ["teamId", "actionType", "description"])
    kind, team = blank_to_null("action_type"), F.nullif("team_id", F.lit(0))
    blocked = kind.isNull() & F.coalesce(description_marker("description") == "BLOCK", F.lit(False))
    missed = F.when(
        kind.isin(*SHOT_TYPES, "Free Throw") | blocked, F.struct(team.alias("team_id"), blocked.alias("blocked"))
    )
    cause = F.last(missed, ignorenulls=True).over(game_order().rowsBetween(Window.unboundedPreceding, -1))
    rebounds = df.select("game_id", "ordinal", team.alias("team_id"), kind.alias("kind"), cause.alias("cause"))
    own_shot = (F.col("team_id") == F.col("cause.team_id")) != F.col("cause.blocked")
    return rebounds.where(F.col("kind") == "Rebound").select(
        "game_id", "ordinal", "team_id", F.when(own_shot, "offensive").when(~own_shot, "defensive").alias("type")
    )


def win_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often the home side won, by period, whole minutes left and score margin.

    Each finished game counts once per period and minute, with the margin after the
    last action in it.  Actions without a readable clock or before both scores are
    known are passed over.
    """
    fields = ["period", "clock", "actionType", "subType", *SCORE_FIELDS]
    df = scored_actions(spark, data_dir, fields)
    end = F.last(
        F.struct(
            blank_to_null("action_type").alias("kind"), blank_to_null("sub_type").alias("subtype"),
            "period", (F.col("home_score") - F.col("away_score")).alias("margin"),
        )
    ).over(game_order().rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    minute = F.nullif(F.regexp_extract("clock", WHOLE_CLOCK, 1), F.lit("")).cast("bigint")
    margin = F.col("home_score") - F.col("away_score")
    timed = df.select("game_id", "ordinal", "period", minute.alias("minute"), margin.alias("margin"), end.alias("end"))
    finished = (
        (F.col("end.kind") == "period") & (F.col("end.subtype") == "end")
        & (F.col("end.period") >= REGULAR_PERIODS) & (F.col("end.margin") != 0)
    )
    per_game = (
        timed.where(finished & F.col("minute").isNotNull() & F.col("margin").isNotNull())
        .groupBy("game_id", "period", "minute")
        .agg(F.max_by("margin", "ordinal").alias("margin"), F.first(F.col("end.margin") > 0).alias("home_won"))
    )
    counted = per_game.groupBy("period", "minute", "margin").agg(
        F.count(F.lit(1)).alias("games"), F.count_if("home_won").alias("home_wins")
    )
    return counted.withColumn("home_share", F.col("home_wins") / F.col("games"))
