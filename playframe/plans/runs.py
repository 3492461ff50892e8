"""Stretches of a game: the most one-sided run, and what often leads up to a basket."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe.functions.text import blank_to_null
from playframe.plans.plays import games_v3, scored_actions

PATTERN_FIELDS = ("actionType", "description", "period", "teamId")
LONGEST_PATTERN = 3
COUNTED_AT_ONCE = 200_000


def scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The run of consecutive actions with the greatest margin in every game.

    A run's margin is the lead after it less the lead before it.  The best run that ends with an
    action so starts where the lead was lowest before (for the home side) or highest, and of
    equal leads at the latest.  Ties go to fewer actions, then to the earlier run.
    """
    df = scored_actions(spark, data_dir)
    game = Window.partitionBy("game_id").orderBy("ordinal")
    home, away = (F.sum(F.coalesce(f"{side}_score_change", F.lit(0))).over(game) for side in ("home", "away"))
    totals = df.select("game_id", "ordinal", home.alias("home"), away.alias("away")).withColumn("lead", F.col("home") - F.col("away"))
    earlier = game.rowsBetween(Window.unboundedPreceding, -1)
    at = [(-F.col("ordinal")).alias("at"), "home", "away"]
    # Before the first action nobody has a point.
    start = F.struct(F.lit(0).cast("bigint").alias("lead"), F.lit(1).alias("at"), F.lit(0).cast("bigint").alias("home"), F.lit(0).cast("bigint").alias("away"))

    def run(side: str, sign: int) -> Column:
        before = F.least(F.min(F.struct((sign * F.col("lead")).alias("lead"), *at)).over(earlier), start)
        scored = {"home": F.col("home") - before["home"], "away": F.col("away") - before["away"]}
        return F.struct(
            (sign * F.col("lead") - before["lead"]).alias("margin"),
            (-(F.col("ordinal") + before["at"])).alias("fewness"),
            (-F.col("ordinal")).alias("earliness"),
            F.lit(side).alias("side"),
            scored[side].alias("points_for"),
            scored["away" if side == "home" else "home"].alias("points_against"),
            (1 - before["at"]).cast("int").alias("first_ordinal"),
            F.col("ordinal").cast("int").alias("last_ordinal"),
        )

    best = totals.select("game_id", F.greatest(run("home", 1), run("away", -1)).alias("run")).groupBy("game_id").agg(F.max("run").alias("run"))
    return best.where("run.margin > 0").select("game_id", *(f"run.{c}" for c in ("side", "points_for", "points_against", "first_ordinal", "last_ordinal")))


def _label(action: dict, scorer: int | None) -> str | None:
    """Whose action it was, seen from the scorer, and its kind; None for actions of no known kind."""
    kind = action["kind"] or action["marker"]
    if kind is None:
        return None
    return kind if not action["team"] else ("own " if action["team"] == scorer else "other ") + kind


def patterns_before(labels: list[str]) -> set[tuple[str, ...]]:
    """All sequences of one to three labels that occur in this order, with others between them or not."""
    found: list[set[tuple[str, ...]]] = [{()}, *(set() for _ in range(LONGEST_PATTERN))]
    for label in labels:
        for size in range(LONGEST_PATTERN, 0, -1):
            found[size] |= {(*shorter, label) for shorter in found[size - 1]}
    return set().union(*found[1:])


def event_patterns(spark: SparkSession, data_dir: str, least_share: float = 0.01) -> DataFrame:
    """Sequences of events that come before at least ``least_share`` of all baskets.

    A basket's lead-up are the actions of its period since the basket before.  Each task adds up its
    own patterns first, so what is exchanged grows with the number of different patterns.
    """
    games = games_v3(spark, data_dir, fields=PATTERN_FIELDS)
    actions = F.transform(
        "actions",
        lambda a: F.struct(
            blank_to_null(a["actionType"]).alias("kind"),
            F.initcap(F.nullif(F.regexp_extract(a["description"], "STEAL|BLOCK", 0), F.lit(""))).alias("marker"),
            a["teamId"].alias("team"),
            a["period"].alias("period"),
        ),
    )

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: Counter = Counter()

        def told() -> pa.RecordBatch:
            columns = [pa.array(list(map(list, total)), pa.list_(pa.string())), pa.array(list(total.values()), pa.int64())]
            total.clear()
            return pa.RecordBatch.from_arrays(columns, names=["pattern", "baskets"])

        for batch in batches:
            for k in range(batch.num_rows):
                since: list[dict] = []
                for action in batch.column(0)[k].as_py() or ():
                    if action["kind"] != "Made Shot":
                        since.append(action)
                        continue
                    labels = [_label(a, action["team"]) for a in since if a["period"] == action["period"]]
                    # The empty pattern stands for the basket itself.
                    total.update({(), *patterns_before([x for x in labels if x])})
                    since = []
                if len(total) > COUNTED_AT_ONCE:
                    yield told()
        yield told()

    counted = games.select(actions.alias("actions")).mapInArrow(count, "pattern array<string>, baskets bigint")
    counts = counted.groupBy("pattern").agg(F.sum("baskets").alias("baskets"))
    everything = counts.where(F.size("pattern") == 0).select(F.col("baskets").alias("all_baskets"))
    shared = counts.where(F.size("pattern") > 0).join(F.broadcast(everything))
    return shared.where(F.col("baskets") >= least_share * F.col("all_baskets")).select("pattern", "baskets", (F.col("baskets") / F.col("all_baskets")).alias("share"))
