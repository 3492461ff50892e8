"""Players whose part in the plays is most alike."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playframe.plans.plays import current_v2
from playframe.session import checkpointed
from playframe.sources.payloads import result_set_rows

HEADERS = [(name, T.LongType()) for name in ("EVENTMSGTYPE", "PLAYER1_ID", "PLAYER2_ID", "PLAYER3_ID")]
BLOCK_PLAYERS = 16_384
ROWS_AT_ONCE = 512


def player_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """``player_id`` and ``profile``: how often a player is named per event type and slot, at length 1.

    The feed's event types are a short fixed list, so a profile has a few dozen numbers.
    """
    rows = result_set_rows(current_v2(spark, data_dir), HEADERS, keep=[], position=None)
    slots = F.posexplode(F.array("player1_id", "player2_id", "player3_id")).alias("slot", "player_id")
    named = rows.select("eventmsgtype", slots).where(F.col("player_id") != 0)
    part = F.concat_ws("-", F.coalesce(F.col("eventmsgtype").cast("string"), F.lit("none")), "slot")
    counts = checkpointed(named.groupBy("player_id", part.alias("part")).agg(F.count(F.lit(1)).alias("times")))
    parts = sorted(r["part"] for r in counts.select("part").distinct().collect())
    if not parts:
        return counts.select("player_id", F.array().cast("array<double>").alias("profile"))
    wide = counts.groupBy("player_id").pivot("part", parts).agg(F.sum("times")).fillna(0)
    length = F.sqrt(sum((F.col(f"`{p}`").cast("double") ** 2 for p in parts), F.lit(0.0)))
    return wide.select("player_id", F.array(*[F.col(f"`{p}`") / length for p in parts]).alias("profile"))


def most_similar(profiles: DataFrame, count: int, block_players: int = BLOCK_PLAYERS) -> DataFrame:
    """``player_id, rank, other_id, similarity`` of the ``count`` nearest others of every player, by cosine.

    Players are dealt into blocks of about ``block_players``, and every pair of blocks is
    one small matrix product that keeps only each player's best.  The result is exact.
    """
    profiles = checkpointed(profiles)
    blocks = max(1, math.ceil(profiles.count() / block_players))
    dealt = profiles.withColumn("block", F.pmod(F.xxhash64("player_id"), F.lit(blocks)).cast("int"))
    every = F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    mine = dealt.select(F.col("block").alias("own"), every.alias("facing"), "player_id", "profile")
    others = dealt.select(every.alias("own"), F.col("block").alias("facing"), "player_id", "profile")

    def nearest(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        found = [pd.DataFrame({"player_id": [], "other_id": [], "similarity": []})]
        if len(left) and len(right):
            matrix, ids = np.stack(right["profile"]).T, right["player_id"].to_numpy()
            keep = min(count + 1, len(ids))
            for low in range(0, len(left), ROWS_AT_ONCE):
                rows = left.iloc[low : low + ROWS_AT_ONCE]
                players = np.repeat(rows["player_id"].to_numpy(), keep)
                cosine = np.stack(rows["profile"]) @ matrix
                best = np.argpartition(-cosine, keep - 1, axis=1)[:, :keep]
                pairs = {"player_id": players, "other_id": ids[best].ravel(), "similarity": np.take_along_axis(cosine, best, 1).ravel()}
                found.append(pd.DataFrame(pairs).query("player_id != other_id"))
        return pd.concat(found).astype({"player_id": "int64", "other_id": "int64", "similarity": "float64"})

    keys = ["own", "facing"]
    pairs = mine.groupBy(*keys).cogroup(others.groupBy(*keys)).applyInPandas(nearest, "player_id long, other_id long, similarity double")
    order = Window.partitionBy("player_id").orderBy(F.desc("similarity"), "other_id")
    ranked = pairs.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
    return ranked.select("player_id", "rank", "other_id", F.least("similarity", F.lit(1.0)).alias("similarity"))


def similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten players most like each player, by what they do in the plays."""
    return most_similar(player_profiles(spark, data_dir), 10)
