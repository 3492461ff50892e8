"""Team records as they stood before each game."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe.plans.games import distinct_games


def record_at_tipoff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games that each side had won and lost in the season before every game.

    Only games of an earlier date count, so games of one day know nothing of each other, and a
    later result never changes an earlier row.  A game without a date has no record and
    counts for none.  A window holds one team's games of one season.
    """
    sides = distinct_games(spark, data_dir).select("*", F.explode(F.array("home", "away")).alias("team")).where("team is not null")
    day = F.unix_date("date")
    earlier = Window.partitionBy("season", "team").orderBy(day).rangeBetween(Window.unboundedPreceding, -1)

    def before(result: Column) -> Column:
        # Undated games sort first and must not count.
        count = F.sum(F.when(F.col("date").isNotNull() & result, 1).otherwise(0)).over(earlier)
        return F.when(F.col("date").isNotNull(), F.coalesce(count, F.lit(0)))

    won = F.col("winner").eqNullSafe(F.col("team"))
    return sides.select("game_id", "team", "season", "date", before(won).alias("wins"), before(~won).alias("losses"))
