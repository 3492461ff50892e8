"""Learned models on play-by-play: shot make probability and player embeddings.

Both train with MLlib, whose optimisers aggregate over partitions, so neither
pulls the training data into one place.  Games are split into training and
held-out sets by a hash of the game id, so the split is stable across runs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe.functions.plays import feet, minutes_remaining, shot_distance
from playframe.operators.events import made
from playframe.plans.plays import SHOT_TYPES, raw_pbp_v2, typed_base

HOLDOUT_BUCKETS = 5  # one game in five is held out


def held_out(game_id: str = "game_id"):
    return F.pmod(F.xxhash64(game_id), F.lit(HOLDOUT_BUCKETS)) == 0


def shot_features(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir).where(F.col("kind").isin(*SHOT_TYPES))
    x, y = feet("x_legacy"), feet("y_legacy")
    return df.select(
        "game_id",
        "ordinal",
        made().cast("double").alias("label"),
        F.coalesce(x, F.lit(0.0)).alias("x"),
        F.coalesce(y, F.lit(0.0)).alias("y"),
        (x.isNull() | y.isNull()).cast("double").alias("no_location"),
        shot_distance(x, y).alias("distance"),
        minutes_remaining("clock").alias("mins_remaining"),
        F.coalesce(F.col("period"), F.lit(0)).cast("double").alias("period"),
        F.coalesce(F.col("shot_value"), F.lit(0)).cast("double").alias("shot_value"),
        F.coalesce(F.col("subtype"), F.lit("unknown")).alias("shot_type"),
    )


def shot_make_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probability that each shot is made, from a logistic regression on location,
    distance, shot kind and clock.  Shots of games marked ``held_out`` were not trained on."""
    shots = shot_features(spark, data_dir)
    train = shots.where(~held_out())
    pipeline = Pipeline(
        stages=[
            StringIndexer(inputCol="shot_type", outputCol="kind_ix", handleInvalid="keep"),
            OneHotEncoder(inputCols=["kind_ix"], outputCols=["kind_vec"], handleInvalid="keep"),
            VectorAssembler(
                inputCols=["x", "y", "no_location", "distance", "mins_remaining", "period", "shot_value", "kind_vec"],
                outputCol="features",
            ),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(train)
    scored = model.transform(shots)
    return scored.select(
        "game_id",
        "ordinal",
        "shot_type",
        (F.col("label") > 0).alias("made"),
        vector_to_array("probability")[1].alias("probability"),
        held_out().alias("held_out"),
    )


def co_occurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted pairs of players named together in one v2 event row (both directions).

    A row names at most three players, so it yields at most six ordered pairs.
    """
    v2 = raw_pbp_v2(spark, data_dir)
    ids = F.array_distinct(
        F.filter(F.array("player1_id", "player2_id", "player3_id"), lambda p: p.isNotNull() & (p != 0))
    )
    rows = v2.select("game_id", ids.alias("ids"))
    a = rows.select("game_id", "ids", F.posexplode("ids").alias("i", "a"))
    pairs = a.select("game_id", "a", F.explode(F.filter("ids", lambda b: b != F.col("a"))).alias("b"))
    return pairs


def _as_als_id(c) -> "F.Column":
    """ALS keys are 32-bit integers; a player id outside that range fails the job."""
    fits = c.between(-(2**31), 2**31 - 1)
    return F.when(fits, c.cast("int")).otherwise(F.raise_error(F.lit("player id does not fit ALS ids")))


def player_embeddings(spark: SparkSession, data_dir: str, rank: int = 16, hold_out: bool = False) -> DataFrame:
    """A vector per player from implicit-feedback factorisation (ALS) of how often
    two players appear in the same play.  ``hold_out`` leaves a fifth of the games for testing."""
    pairs = co_occurrence(spark, data_dir)
    if hold_out:
        pairs = pairs.where(~held_out())
    counts = pairs.groupBy("a", "b").agg(F.count(F.lit(1)).cast("float").alias("n"))
    als = ALS(
        rank=rank, implicitPrefs=True, userCol="a", itemCol="b", ratingCol="n",
        maxIter=10, regParam=0.05, seed=7, coldStartStrategy="drop",
    )
    model = als.fit(counts.select(_as_als_id(F.col("a")).alias("a"), _as_als_id(F.col("b")).alias("b"), "n"))
    return model.userFactors.select(F.col("id").cast("bigint").alias("player_id"), F.col("features").alias("vector"))
