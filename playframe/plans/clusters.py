"""Where on the court each player shoots from most densely.

Shots are counted by place first: feeds give tenths of a foot, so a court has a bounded number of
places however many shots there are.  Neighbours are found through a grid, and dense places
that are close share an area.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe.operators.events import made, slot
from playframe.plans.plays import SHOT_TYPES, typed_base
from playframe.session import checkpointed

REACH = 20
LEAST_SHOTS = 10


def close_places(places: DataFrame, others: DataFrame, reach: int) -> DataFrame:
    """Pairs of one shooter's places at most ``reach`` apart, a place with itself included.

    Two such places lie in the same or in adjoining cells of a grid as wide as ``reach``.  What
    ``others`` adds to ``shooter``, ``x`` and ``y`` is kept; its place comes as ``other_x`` and ``other_y``.
    """
    cell = lambda c: F.floor(F.col(c) / reach)
    around = F.array(*(F.lit(k) for k in (-1, 0, 1)))
    spread = places.select("shooter", "x", "y", F.explode(around).alias("i"), cell("x").alias("cx"), cell("y").alias("cy"))
    spread = spread.select("shooter", "x", "y", (F.col("cx") + F.col("i")).alias("cx"), "cy", F.explode(around).alias("j"))
    spread = spread.select("shooter", "x", "y", "cx", (F.col("cy") + F.col("j")).alias("cy"))
    placed = others.withColumnsRenamed({"x": "other_x", "y": "other_y"}).withColumns({"cx": cell("other_x"), "cy": cell("other_y")})
    apart = F.pow(F.col("x") - F.col("other_x"), 2) + F.pow(F.col("y") - F.col("other_y"), 2)
    return spread.join(placed, ["shooter", "cx", "cy"]).where(apart <= reach * reach).drop("cx", "cy")


def _areas(links: pd.DataFrame) -> pd.DataFrame:
    """The smallest cell that each cell of one shooter reaches over links; a court bounds their number."""
    parent: dict[tuple, tuple] = {}

    def root(cell: tuple) -> tuple:
        while parent.setdefault(cell, cell) != cell:
            parent[cell] = cell = parent[parent[cell]]
        return cell

    for a, b, c, d in links[["cx", "cy", "other_cx", "other_cy"]].itertuples(index=False, name=None):
        one, two = root((a, b)), root((c, d))
        parent[max(one, two)] = min(one, two)
    rows = [(links["shooter"].iloc[0], *cell, *root(cell)) for cell in parent]
    return pd.DataFrame(rows, columns=["shooter", "cx", "cy", "area_x", "area_y"])


def dense_areas(shots: DataFrame, reach: int = REACH, least_shots: int = LEAST_SHOTS) -> DataFrame:
    """Areas of ``shots`` (``shooter, x, y, made``): ``shooter, area, shots, makes, x, y``.

    A shot is dense if ``least_shots`` of the shooter's shots, itself included, lie within
    ``reach``.  Dense shots within reach of each other share an area, also through others.
    """
    places = checkpointed(shots.groupBy("shooter", "x", "y").agg(F.count("*").alias("shots"), F.count(F.when(F.col("made"), 1)).alias("makes")))
    near = close_places(places, places.select("shooter", "x", "y", "shots"), reach).groupBy("shooter", "x", "y").agg(F.sum("shots").alias("near"))
    dense = checkpointed(places.join(near.where(F.col("near") >= least_shots), ["shooter", "x", "y"]))
    # Any two places in a cell of this width are within reach, so cells stand for their places.
    width = max(1, int(reach / 2**0.5))
    cell = lambda c: F.floor(F.col(c) / width)
    pairs = close_places(dense, dense.select("shooter", "x", "y"), reach)
    links = pairs.select("shooter", cell("x").alias("cx"), cell("y").alias("cy"), cell("other_x").alias("other_cx"), cell("other_y").alias("other_cy")).distinct()
    areas = links.groupBy("shooter").applyInPandas(_areas, "shooter bigint, cx bigint, cy bigint, area_x bigint, area_y bigint")
    mean = lambda c: (F.sum(F.col(c) * F.col("shots")) / F.sum("shots") / 10).alias(c)
    found = dense.withColumns({"cx": cell("x"), "cy": cell("y")}).join(areas, ["shooter", "cx", "cy"])
    found = found.groupBy("shooter", "area_x", "area_y").agg(F.sum("makes").alias("makes"), mean("x"), mean("y"), F.sum("shots").alias("shots"))
    rank = F.row_number().over(Window.partitionBy("shooter").orderBy(F.desc("shots"), "x", "y")).cast("bigint")
    return found.select("shooter", rank.alias("area"), "shots", "makes", "x", "y")


def shot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The areas from which each player shoots most densely: ten shots within two feet."""
    shots = typed_base(spark, data_dir).where(F.col("kind").isin(*SHOT_TYPES) & F.col("x_legacy").isNotNull() & F.col("y_legacy").isNotNull())
    named = shots.select(slot(0).alias("shooter"), F.col("x_legacy").alias("x"), F.col("y_legacy").alias("y"), made().alias("made"))
    return dense_areas(named.where("shooter is not null"))
