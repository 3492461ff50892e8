"""Reading the stored tables with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playframe import schemas


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, schema=None) -> DataFrame:
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(table_path(data_dir, name))


def api_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile and play-by-play fetches."""
    return read_table(spark, data_dir, "api_responses", schemas.RESPONSES)


def season_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Game-finder fetches, one per season label and fetch."""
    return read_table(spark, data_dir, "season_responses", schemas.RESPONSES)


def all_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Both responses tables; response ids never collide between them."""
    return api_responses(spark, data_dir).unionByName(season_responses(spark, data_dir))


def fetch_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fetch_requests", schemas.FETCH_REQUESTS)


def teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "teams", schemas.TEAMS)


def player_index(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "player_index", schemas.PLAYER_INDEX)


def period_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players on court when a period starts, one row per game, period and team."""
    return read_table(spark, data_dir, "period_lineups", schemas.PERIOD_LINEUPS)
