"""Iterative team ratings over the game catalogue: Elo and PageRank."""

from __future__ import annotations

import math

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.plans.games import distinct_games
from playframe.session import checkpoint_root, checkpointed

ELO_START = 1500.0
ELO_K = 20.0
# Games folded by one task in one step of the date-ordered Elo pass.
ELO_GAMES_PER_STEP = 500_000

DAMPING = 0.85
RANKS = "team string, rank double"


def elo_games(spark: SparkSession, data_dir: str) -> DataFrame:
    g = distinct_games(spark, data_dir).where(F.col("date").isNotNull())
    return g.select(
        "date", "game_id", "season", "home", "away", (F.col("winner") == F.col("home")).alias("home_won")
    )


def _fold(state: dict[str, list], k: float, start: float):
    """Folds one date-ordered chunk of games into ``{team: [rating, games]}``; yields
    the new state."""

    def run(batches):
        teams = {t: list(v) for t, v in state.items()}
        frames = list(batches)
        if not frames:
            return
        chunk = pd.concat(frames).sort_values(["date", "game_id", "season", "home", "away"], kind="stable")
        for home, away, won in zip(chunk["home"], chunk["away"], chunk["home_won"]):
            h = teams.setdefault(home, [start, 0])
            a = teams.setdefault(away, [start, 0])
            expected = 1.0 / (1.0 + 10.0 ** ((a[0] - h[0]) / 400.0))
            delta = k * ((1.0 if won else 0.0) - expected)
            h[0], a[0] = h[0] + delta, a[0] - delta
            h[1], a[1] = h[1] + 1, a[1] + 1
        yield pd.DataFrame(
            {
                "team": list(teams),
                "rating": [v[0] for v in teams.values()],
                "games": [v[1] for v in teams.values()],
            }
        )

    return run


STATE_SCHEMA = "team string, rating double, games bigint"


def team_elo(
    spark: SparkSession, data_dir: str, *, k: float = ELO_K, start: float = ELO_START,
    games_per_step: int = ELO_GAMES_PER_STEP,
) -> DataFrame:
    """Elo rating of every team after its last game, and games played.

    Ratings depend on every earlier game, so the pass is sequential by nature.
    Games are range-partitioned by date into chunks of at most ``games_per_step``
    and checkpointed; one step folds one chunk in one task, starting from the
    state the previous step returned.  Only that state (a rating and a game count
    per team) reaches the driver.
    """
    checkpoint_root(spark)
    # Counted and then folded: computed once into the shared checkpoint folder.
    games = elo_games(spark, data_dir).where(F.col("home").isNotNull() & F.col("away").isNotNull()).checkpoint()
    n = games.count()
    steps = max(1, math.ceil(n / games_per_step))
    if steps == 1:
        chunks = [games.coalesce(1)]
    else:
        ordered = (
            games.repartitionByRange(steps, "date", "game_id")
            .withColumn("_step", F.spark_partition_id())
            .checkpoint()
        )
        chunks = [ordered.where(F.col("_step") == i).drop("_step").coalesce(1) for i in range(steps)]
    state: dict[str, list] = {}
    for chunk in chunks:
        rows = chunk.mapInPandas(_fold(state, k, start), STATE_SCHEMA).collect()
        state.update({r["team"]: [r["rating"], r["games"]] for r in rows})
    frame = pd.DataFrame(
        {"team": list(state), "rating": [v[0] for v in state.values()], "games": [v[1] for v in state.values()]}
    )
    return spark.createDataFrame(frame, STATE_SCHEMA)


def beat_edges(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Nodes (teams as home or away) and weighted edges loser -> winner."""
    g = distinct_games(spark, data_dir)
    nodes = g.select(F.explode(F.array("home", "away")).alias("team")).where(F.col("team").isNotNull()).distinct()
    loser = F.when(F.col("winner") == F.col("home"), F.col("away")).otherwise(F.col("home"))
    edges = (
        g.where(F.col("home").isNotNull() & F.col("away").isNotNull())
        .select(loser.alias("src"), F.col("winner").alias("dst"))
        .groupBy("src", "dst")
        .agg(F.count(F.lit(1)).cast("double").alias("w"))
    )
    return nodes, edges


def team_pagerank(spark: SparkSession, data_dir: str, *, damping: float = DAMPING, tol: float = 1e-12, max_iter: int = 500) -> DataFrame:
    """PageRank of teams on the graph of who beat whom (edge loser -> winner).

    A team that never lost spreads its rank evenly over all teams.  The edges are stored once, and each
    round adds up what every team receives; only one number per team, of which a league has
    a fixed few, passes through the driver.  Raises an error if ``max_iter`` rounds do not settle.
    """
    nodes, edges = beat_edges(spark, data_dir)
    lost = edges.groupBy("src").agg(F.sum("w").alias("lost"))
    shares = checkpointed(edges.join(lost, "src").select("src", "dst", (F.col("w") / F.col("lost")).alias("share")))
    teams = sorted(r["team"] for r in nodes.collect())
    ranks = dict.fromkeys(teams, 1 / max(1, len(teams)))
    unbeaten = set(teams) - {r["src"] for r in shares.select("src").distinct().collect()}
    for _ in range(max_iter):
        now = F.broadcast(spark.createDataFrame(list(ranks.items()), RANKS).withColumnRenamed("team", "src"))
        received = shares.join(now, "src").groupBy("dst").agg(F.sum(F.col("share") * F.col("rank")).alias("rank")).collect()
        flow = {r["dst"]: r["rank"] for r in received}
        even = (1 - damping + damping * sum(ranks[t] for t in unbeaten)) / max(1, len(teams))
        new = {t: even + damping * flow.get(t, 0.0) for t in teams}
        moved, ranks = sum(abs(new[t] - ranks[t]) for t in teams), new
        if moved < tol:
            return spark.createDataFrame(list(ranks.items()), RANKS)
    raise RuntimeError(f"ranks did not settle in {max_iter} rounds")
