"""What each player adds to the score, with team-mates and opponents accounted for.

Every stretch in which the same players of two teams are on court is one equation: the effects
of one side minus those of the other should give the margin.  The effects that fit all of
them best, held small by a penalty, solve a sparse system of linear equations with one
unknown per player.  Conjugate gradients need only products of that system with a vector, and
each product is one pass over the matchups.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.plans.lineups import SUBSTITUTION, clock_seconds, games_with_lineups, positive_number
from playframe.session import checkpointed

PENALTY = 1000.0
MINUTES = 48
MATCHUPS = "team bigint, players array<bigint>, other_team bigint, other_players array<bigint>, seconds bigint, margin bigint"


def matchups_of_game(rows: list[dict], lineups: list[dict]) -> dict[tuple, list[int]]:
    """``[seconds, margin]`` of each ``(team, players, other team, its players)`` of one game.

    The team with the smaller id stands first.  Of lineups stored twice the one with the smallest
    id counts, and periods without exactly two teams' lineups are left out.
    """
    court: dict[int, dict[int, set]] = defaultdict(dict)
    since, latest = {}, {}
    for lineup in sorted(lineups, key=lambda x: x["lineup_id"], reverse=True):
        court[lineup["period"]][lineup["team_id"]] = set(lineup["starters"])
        since[lineup["period"]] = lineup["length_s"]
    tally: dict[tuple, list[int]] = defaultdict(lambda: [0, 0])
    score = 0

    def now(period: int) -> list[int]:
        (a, own), (b, other) = sorted(court[period].items())
        return tally[a, tuple(sorted(own)), b, tuple(sorted(other))]

    for row in rows:
        period, team, clock = positive_number(row["PERIOD"]), positive_number(row["PLAYER1_TEAM_ID"]), clock_seconds(row["PCTIMESTRING"])
        known = len(court.get(period, ())) == 2
        if clock is not None:
            latest[period] = min(clock, latest.get(period, clock))
        if known and row["EVENTMSGTYPE"] == SUBSTITUTION and team in court[period]:
            if clock is not None:
                now(period)[0] += since[period] - clock
                since[period] = clock
            court[period][team].discard(positive_number(row["PLAYER1_ID"]))
            court[period][team] |= {positive_number(row["PLAYER2_ID"])} - {None}
        if row["SCORE"] and row["SCORE"].strip():
            total = sum(map(int, row["SCORE"].split("-")))
            if known and team in court[period]:
                now(period)[1] += (total - score) * (1 if team == min(court[period]) else -1)
            score = total
    for period, end in latest.items():
        if len(court.get(period, ())) == 2:
            now(period)[0] += since[period] - end
    return tally


def matchups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds and margin of the same players against the same players, over all games."""

    def replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = pa.list_(pa.int64())
        types = [pa.int64(), ids, pa.int64(), ids, pa.int64(), pa.int64()]
        names = [c.split()[0] for c in MATCHUPS.split(", ")]
        for batch in batches:
            for game in (batch.slice(k, 1).to_pylist()[0] for k in range(batch.num_rows)):
                tally = matchups_of_game(game["rows"] or [], game["lineups"] or [])
                columns = zip(*((*group, *sums) for group, sums in tally.items())) if tally else [[]] * len(types)
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=names)

    found = games_with_lineups(spark, data_dir).mapInArrow(replayed, MATCHUPS)
    totals = found.groupBy("team", "players", "other_team", "other_players").agg(F.sum("seconds").alias("seconds"), F.sum("margin").alias("margin"))
    return totals.where("seconds > 0")


def fitted_effects(matchups: DataFrame, penalty: float = PENALTY, tolerance: float = 1e-11, most_steps: int = 2000) -> DataFrame:
    """``player_id, effect``: effects per 48 minutes that fit all ``matchups`` best.

    They minimise ``minutes * (margin per 48 minutes - own effects + opponents' effects) ** 2`` over all
    matchups plus ``penalty`` times the squares of the effects.  The driver keeps a few
    numbers per player; matchups stay where they are.  Raises an error if ``most_steps`` passes do
    not reach the tolerance.
    """
    rows = checkpointed(
        matchups.select(
            F.concat("players", "other_players").alias("players"),
            F.concat(F.transform("players", lambda _: F.lit(1.0)), F.transform("other_players", lambda _: F.lit(-1.0))).alias("signs"),
            (F.col("seconds") / 60).alias("minutes"),
            (F.col("margin") * float(MINUTES)).alias("pull"),
        )
    )
    players = np.sort(rows.select(F.explode("players").alias("p")).distinct().toArrow()["p"].to_numpy())

    def summed(of_matchup) -> np.ndarray:
        """Adds a value of each matchup to its players, with the sign of their side."""

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = np.zeros(len(players))
            for batch in batches:
                lists, signs = batch.column(0), batch.column(1).flatten().to_numpy()
                at, sizes = np.searchsorted(players, lists.flatten().to_numpy()), lists.value_lengths().to_numpy()
                owner = np.repeat(np.arange(len(sizes)), sizes)
                values = of_matchup(at, signs, owner, batch.column(2).to_numpy(), batch.column(3).to_numpy())
                total += np.bincount(at, signs * values[owner], len(players))
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(players))), pa.array(total)], names=["at", "value"])

        sums = rows.mapInArrow(add_up, "at bigint, value double").groupBy("at").agg(F.sum("value").alias("value")).toArrow()
        out = np.zeros(len(players))
        out[sums["at"].to_numpy()] = sums["value"].to_numpy()
        return out

    def product(vector: np.ndarray) -> np.ndarray:
        def weighted(at, signs, owner, minutes, _):
            return minutes * np.bincount(owner, signs * vector[at], len(minutes))

        return summed(weighted) + penalty * vector

    effects = np.zeros(len(players))
    rest = summed(lambda at, signs, owner, minutes, pull: pull) if len(players) else effects
    step, size = rest.copy(), rest @ rest
    goal = size * tolerance**2
    for _ in range(most_steps):
        if size <= goal:
            break
        along = product(step)
        length = size / (step @ along)
        effects += length * step
        rest -= length * along
        size, before = rest @ rest, size
        step = rest + size / before * step
    else:
        raise RuntimeError(f"effects did not settle in {most_steps} steps")
    table = pa.table({"player_id": pa.array(players, pa.int64()), "effect": pa.array(effects)})
    return matchups.sparkSession.createDataFrame(table)


def adjusted_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points per 48 minutes that each player adds to the margin, given who else was on court.

    Periods without both teams' stored lineups are left out.
    """
    return fitted_effects(matchups(spark, data_dir))
