"""Who was on court together: lineup ratings and players' minutes.

A game's v2 rows and its stored period lineups meet in one row per game, which one
pass replays in order.  A game has a few hundred rows, so no task ever holds more.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.plans.plays import current_v2
from playframe.sources.payloads import cells_at, header_index, with_result_set
from playframe.sources.tables import period_lineups

HEADERS = [
    "EVENTMSGTYPE", "PERIOD", "PCTIMESTRING", "SCORE",
    "PLAYER1_ID", "PLAYER1_TEAM_ID", "PLAYER2_ID", "PLAYER2_TEAM_ID", "PLAYER3_ID", "PLAYER3_TEAM_ID",
]
SUBSTITUTION = "8"
STINTS = (
    "game_id string, period bigint, team_id bigint, players array<bigint>, "
    "seconds bigint, points_for bigint, points_against bigint"
)


def positive_number(text: str | None) -> int | None:
    """A positive id or period; 0, blank and null name nothing."""
    return int(text) or None if text and text.strip() else None


def clock_seconds(clock: str | None) -> int | None:
    minutes, colon, seconds = (clock or "").strip().partition(":")
    return 60 * int(minutes) + int(seconds) if colon else None


def _guessed_starters(rows: list[dict], known: set) -> dict:
    """Starters where no lineup is stored: players whose first mention in the period is not coming in."""
    first: dict[tuple, dict[int, bool]] = defaultdict(dict)
    length: dict[int | None, int] = {}
    for row in rows:
        kind, period = row["EVENTMSGTYPE"], positive_number(row["PERIOD"])
        length[period] = max(length.get(period, 0), clock_seconds(row["PCTIMESTRING"]) or 0)
        for slot in (1, 2, 3):
            player, team = positive_number(row[f"PLAYER{slot}_ID"]), positive_number(row[f"PLAYER{slot}_TEAM_ID"])
            if player and team and (period, team) not in known:
                first[period, team].setdefault(player, not (kind == SUBSTITUTION and slot == 2))
    return {place: ({p for p, started in seen.items() if started}, length[place[0]]) for place, seen in first.items()}


def replay(rows: list[dict], lineups: list[dict], guess: bool = False) -> dict[tuple, list[int]]:
    """``[seconds, points for, points against]`` of each ``(period, team, players)`` of one game.

    Of lineups stored twice the one with the smallest id counts.  A player who is
    already off or on court stays so.  Without a readable clock a substitution
    happens at the time of the one before.  Points of a team without a lineup count for nobody.
    """
    stored = sorted(lineups, key=lambda x: x["lineup_id"], reverse=True)
    start = {(x["period"], x["team_id"]): (set(x["starters"]), x["length_s"]) for x in stored}
    if guess:
        start |= _guessed_starters(rows, set(start))
    court = {place: players for place, (players, _) in start.items()}
    since = {place: length for place, (_, length) in start.items()}
    tally: dict[tuple, list[int]] = defaultdict(lambda: [0, 0, 0])
    latest: dict[int | None, int] = {}
    score = 0

    def group(place: tuple) -> list[int]:
        return tally[(*place, tuple(sorted(court[place])))]

    for row in rows:
        period, team, clock = positive_number(row["PERIOD"]), positive_number(row["PLAYER1_TEAM_ID"]), clock_seconds(row["PCTIMESTRING"])
        place = (period, team)
        if clock is not None:
            latest[period] = min(clock, latest.get(period, clock))
        if row["EVENTMSGTYPE"] == SUBSTITUTION and place in court:
            if clock is not None:
                group(place)[0] += since[place] - clock
                since[place] = clock
            court[place].discard(positive_number(row["PLAYER1_ID"]))
            court[place] |= {positive_number(row["PLAYER2_ID"])} - {None}
        if row["SCORE"] and row["SCORE"].strip():
            total = sum(map(int, row["SCORE"].split("-")))
            if place in court:
                for other in [p for p in court if p[0] == period]:
                    group(other)[1 if other == place else 2] += total - score
            score = total
    for place in court:
        if place[0] in latest:
            group(place)[0] += since[place] - latest[place[0]]
    return tally


def games_with_lineups(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per game: its v2 rows as ``rows``, cells under the names of ``HEADERS``, and its stored ``lineups``."""
    staged = with_result_set(current_v2(spark, data_dir), ["request_key"])
    cells = cells_at(F.col("rows"), *[header_index(h) for h in HEADERS])
    named = cells.cast("array<struct<" + ", ".join(f"{h}: string" for h in HEADERS) + ">>")
    games = staged.select(F.col("request_key").alias("game_id"), named.alias("rows"))
    lineup = F.struct("lineup_id", "period", "team_id", "length_s", "starters")
    lineups = period_lineups(spark, data_dir).groupBy("game_id").agg(F.collect_list(lineup).alias("lineups"))
    return games.join(lineups, "game_id", "left")


def stints(spark: SparkSession, data_dir: str, guess: bool = False) -> DataFrame:
    """Time and points of every group of players, per game, period and team.

    ``guess`` infers the starters of periods without a stored lineup, which are left out otherwise.
    """

    def replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = ["game_id", "period", "team_id", "players", "seconds", "points_for", "points_against"]
        types = [pa.string(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.int64(), pa.int64(), pa.int64()]
        schema = pa.schema(list(zip(fields, types)))
        for batch in batches:
            for k in range(batch.num_rows):
                game = batch.slice(k, 1).to_pylist()[0]
                tally = replay(game["rows"] or [], game["lineups"] or [], guess)
                found = [dict(zip(fields, (game["game_id"], *group, *sums))) for group, sums in tally.items()]
                yield pa.RecordBatch.from_pylist(found, schema=schema)

    return games_with_lineups(spark, data_dir).mapInArrow(replayed, STINTS)


def lineup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds together, points scored and points allowed of every group of players, over all games.

    Periods without a stored lineup are left out, and so are groups without time or points.
    """
    sums = ["seconds", "points_for", "points_against"]
    totals = stints(spark, data_dir).groupBy("team_id", "players").agg(*[F.sum(c).alias(c) for c in sums])
    return totals.where((F.col("seconds") != 0) | (F.col("points_for") != 0) | (F.col("points_against") != 0))


def player_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minutes on court and periods played, per player and game.

    Periods start with their stored lineup.  Where none is stored, the players first
    seen otherwise than coming in count as starters.
    """
    on_court = stints(spark, data_dir, guess=True).select(
        "game_id", "period", "seconds", F.explode("players").alias("player_id")
    )
    return on_court.where(F.col("seconds") > 0).groupBy("game_id", "player_id").agg(
        (F.sum("seconds") / 60).alias("minutes"), F.countDistinct("period").alias("periods")
    )
