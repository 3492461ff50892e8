"""Request keys derived from data: season labels for a range of years."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def season_labels(years: DataFrame, year: str = "year") -> DataFrame:
    """Two labels per start year: the regular season ``1999-00`` and the postseason ``1999``."""
    y = F.col(year)
    labels = F.array(F.format_string("%d-%02d", y, F.pmod(y + 1, F.lit(100))), y.cast("string"))
    return years.select(y, F.explode(labels).alias("label"))


def season_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels for every start year between the first and last season in the stored
    game logs, as a fetcher would request them."""
    from playframe.plans.games import raw_games

    seasons = raw_games(spark, data_dir).select(F.right("season_id", F.lit(4)).cast("int").alias("y"))
    bounds = seasons.agg(F.min("y").alias("lo"), F.max("y").alias("hi"))
    years = bounds.select(F.explode(F.sequence("lo", "hi")).alias("year"))
    return season_labels(years)
