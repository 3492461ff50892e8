"""Game catalogue jobs built from stored game-finder responses.

A game log has one row per team and game.  The catalogue keeps the home side's row
of every completed game, so a game is not counted twice.  Nothing is
deduplicated: a game listed under both labels of a year, or repeated in one
response, stays repeated, and the summaries that must count a game once say so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe import schemas
from playframe.functions.text import snake_case
from playframe.functions.values import iso_date, matchup_part, season_year
from playframe.sources.keys import season_labels
from playframe.sources.payloads import result_set_rows
from playframe.sources.responses import current_responses
from playframe.sources.tables import season_responses, teams
from playframe.streaming.store import publish

GAMES_COLUMNS = ["date", "home", "away", "winner", "game_id", "season"]

# Seasons with play-by-play data begin with the 1996 season.
FIRST_PBP_SEASON = 1996

LATEST_N = 30


def current_game_logs(spark: SparkSession, data_dir: str, labels: DataFrame | None = None) -> DataFrame:
    return current_responses(season_responses(spark, data_dir), schemas.GAME_FINDER, keys=labels)


def game_log_rows(
    spark: SparkSession, data_dir: str, keep=("request_key",), labels: DataFrame | None = None
) -> DataFrame:
    """All first-result-set rows of every season label's current response, typed.

    ``labels`` chooses season labels by its column ``request_key``.
    """
    return result_set_rows(
        current_game_logs(spark, data_dir, labels), schemas.GAME_LOG_HEADERS, keep=list(keep), position=None
    )


def raw_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union of the game-log rows of all current season responses, nothing filtered."""
    return game_log_rows(spark, data_dir, keep=())


def game_logs_for_years(spark: SparkSession, data_dir: str, first: int = 1985, last: int = 1999) -> DataFrame:
    """Game-log rows of the seasons that start in ``first`` to ``last``, regular season and postseason."""
    labels = season_labels(spark.range(first, last + 1).toDF("year")).select(F.col("label").alias("request_key"))
    return game_log_rows(spark, data_dir, keep=(), labels=labels)


def games_from_log(log: DataFrame, keep=()) -> DataFrame:
    """Completed home-side rows as games: date, home, away, winner, game_id, season.

    Dates and seasons are parsed after the filter, so a dropped row cannot fail the job.
    """
    vs_or_at = matchup_part("matchup", 1)
    home, away = matchup_part("matchup", 0), matchup_part("matchup", 2)
    kept = log.where((vs_or_at == "vs.") & F.col("wl").isin("W", "L"))
    return kept.select(
        *keep,
        iso_date("game_date").alias("date"),
        home.alias("home"),
        away.alias("away"),
        F.when(F.col("wl") == "W", home).when(F.col("wl") == "L", away).alias("winner"),
        F.col("game_id"),
        season_year("season_id").alias("season"),
    )


def games(spark: SparkSession, data_dir: str, keep=()) -> DataFrame:
    """Catalogue rows in no particular order."""
    return games_from_log(game_log_rows(spark, data_dir), keep=keep)


def newest_first(df: DataFrame) -> DataFrame:
    """Null dates first, then newest, ties by game id."""
    return df.orderBy(F.desc_nulls_first("date"), F.asc("game_id"))


def games_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The game catalogue, newest first.

    Sorting reads its input twice, once to find the ranges; dealing the small catalogue
    rows out first keeps the responses from being parsed both times.
    """
    return newest_first(games(spark, data_dir).repartition("game_id"))


def write_games_table(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Builds the catalogue and writes it; rerunning over the same responses gives
    the same table.  Returns the written table."""
    return newest_first(publish(games(spark, data_dir), out_path))


def games_since_1996(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in filter: games of seasons that have play-by-play."""
    return games(spark, data_dir).where(F.col("season") >= FIRST_PBP_SEASON)


def league_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team abbreviations of the league.  The teams list is a fixed-size dimension
    (the league's teams), so broadcasting it is safe at any data size."""
    return F.broadcast(teams(spark, data_dir).select(F.col("abbreviation").alias("code")))


def league_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opt-in filter: games whose two sides are both league teams (exact text match)."""
    codes = league_codes(spark, data_dir)
    g = games(spark, data_dir)
    g = g.join(codes, g["home"] == codes["code"], "left_semi")
    return g.join(codes, g["away"] == codes["code"], "left_semi")


def latest_game_ids(spark: SparkSession, data_dir: str, n: int = LATEST_N) -> DataFrame:
    """Ids of the ``n`` newest catalogue rows with their 1-based rank.

    ``orderBy(...).limit(n)`` is planned as a top-k (each task keeps ``n`` rows);
    the window that numbers the rows then sees at most ``n`` rows.
    """
    top = newest_first(games(spark, data_dir)).limit(n)
    order = Window.orderBy(F.desc_nulls_first("date"), F.asc("game_id"))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), "game_id", "date")


def distinct_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalogue rows with identical rows counted once."""
    return games(spark, data_dir).distinct()


def team_season_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Games, wins and losses per (season, team), each distinct game row counted once."""
    g = distinct_games(spark, data_dir)
    sides = g.select("season", "winner", F.explode(F.array("home", "away")).alias("team")).where(
        F.col("team").isNotNull()
    )
    agg = sides.groupBy("season", "team").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner") == F.col("team"), 1)).alias("wins"),
    )
    return agg.withColumn("losses", F.col("games") - F.col("wins"))


def home_win_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of games won by the home side, per season."""
    g = distinct_games(spark, data_dir)
    agg = g.groupBy("season").agg(
        F.count(F.lit(1)).alias("games"),
        F.count(F.when(F.col("winner") == F.col("home"), 1)).alias("home_wins"),
    )
    return agg.withColumn("share", F.col("home_wins").cast("double") / F.col("games"))


def duplicate_game_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: game ids occurring in more than one catalogue row."""
    g = games(spark, data_dir, keep=("request_key",))
    agg = g.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("request_key").alias("labels")
    )
    return agg.where(F.col("rows") > 1)


def non_league_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check: matchup team codes that are not league abbreviations."""
    log = game_log_rows(spark, data_dir, keep=())
    codes = F.array_distinct(
        F.filter(
            F.array(matchup_part("matchup", 0), matchup_part("matchup", 2)),
            lambda c: c.isNotNull() & (c != ""),
        )
    )
    named = log.select(F.explode(codes).alias("code"))
    unknown = named.join(league_codes(spark, data_dir), "code", "left_anti")
    return unknown.groupBy("code").agg(F.count(F.lit(1)).alias("rows"))


def season_game_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data check per season label: rows and distinct games of its current response,
    and how often the label was fetched.  Counted inside each response, no explode."""
    from playframe.sources.payloads import cells_at, header_index, with_result_set

    staged = with_result_set(current_game_logs(spark, data_dir), ["request_key"])
    ids = F.filter(
        F.transform(cells_at(F.col("rows"), header_index("GAME_ID")), lambda e: e["c0"]), lambda x: x.isNotNull()
    )
    per_label = staged.select(
        F.col("request_key").alias("label"),
        F.size("rows").cast("bigint").alias("rows"),
        F.size(F.array_distinct(ids)).cast("bigint").alias("games"),
    )
    fetches = (
        season_responses(spark, data_dir)
        .where(F.col("endpoint") == schemas.GAME_FINDER)
        .groupBy(F.col("request_key").alias("label"))
        .agg(F.count(F.lit(1)).alias("fetches"))
    )
    return per_label.join(fetches, "label", "left")


# ---------------------------------------------------------------- DuckDB statements
# Rows of each season label's current game-finder response, cells placed by that
# response's own headers.


def _cell_sql(header: str, sql_type: str | None) -> str:
    cell = f"json_extract_string(row, '$[' || (list_position(headers, '{header}') - 1) || ']')"
    return cell if sql_type is None else f"CAST({cell} AS {sql_type})"


_SQL_TYPES = {"bigint": "BIGINT", "double": "DOUBLE", "string": None}

GAME_LOG_ROWS_SQL = """
WITH usable AS (
  SELECT * FROM season_responses
  WHERE endpoint = 'leaguegamefinder' AND status_code = 200 AND body IS NOT NULL
    AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) <> 'NULL' END, false)
), cur AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
), rs AS (
  SELECT request_key, CAST(json_extract(body, '$.resultSets[0].headers') AS VARCHAR[]) AS headers,
         json_extract(body, '$.resultSets[0].rowSet') AS rows_json
  FROM cur
), r AS (
  SELECT request_key, headers, json_extract(rows_json, '$[' || i || ']') AS row
  FROM rs, range(CAST(json_array_length(rows_json) AS BIGINT)) t(i)
)
SELECT request_key, """ + ",\n       ".join(
    f"{_cell_sql(h, _SQL_TYPES[t.simpleString()])} AS {snake_case(h)}" for h, t in schemas.GAME_LOG_HEADERS
) + "\nFROM r"

RAW_GAMES_SQL = f"SELECT * EXCLUDE (request_key) FROM ({GAME_LOG_ROWS_SQL})"

GAMES_ROWS_SQL = f"""
SELECT CAST(game_date AS DATE) AS date, string_split(matchup, ' ')[1] AS home,
       string_split(matchup, ' ')[3] AS away,
       CASE wl WHEN 'W' THEN string_split(matchup, ' ')[1] WHEN 'L' THEN string_split(matchup, ' ')[3] END AS winner,
       game_id, CAST(right(season_id, 4) AS BIGINT) AS season
FROM ({GAME_LOG_ROWS_SQL})
WHERE string_split(matchup, ' ')[2] = 'vs.' AND wl IN ('W', 'L')
"""

GAMES_TABLE_SQL = f"SELECT * FROM ({GAMES_ROWS_SQL}) ORDER BY date DESC NULLS FIRST, game_id"

HOME_WIN_SHARE_SQL = f"""
SELECT season, count(*) AS games, count(*) FILTER (WHERE winner = home) AS home_wins,
       CAST(count(*) FILTER (WHERE winner = home) AS DOUBLE) / count(*) AS share
FROM (SELECT DISTINCT * FROM ({GAMES_ROWS_SQL})) GROUP BY season
"""

TEAM_SEASON_RECORDS_SQL = f"""
WITH g AS (SELECT DISTINCT * FROM ({GAMES_ROWS_SQL})),
sides AS (SELECT season, winner, unnest([home, away]) AS team FROM g)
SELECT season, team, count(*) AS games, count(*) FILTER (WHERE winner = team) AS wins,
       count(*) - count(*) FILTER (WHERE winner = team) AS losses
FROM sides WHERE team IS NOT NULL GROUP BY season, team
"""
