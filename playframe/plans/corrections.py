"""How a game's actions changed between fetches of its play-by-play."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from playframe import schemas
from playframe.sources.payloads import outer_positions
from playframe.sources.responses import scoped, usable
from playframe.sources.tables import api_responses


def snapshot_actions(responses: DataFrame) -> DataFrame:
    """Every action of every usable play-by-play snapshot, with its snapshot's place in the game.

    ``content`` is a hash of all fields that are not null, in the order of their names, so it does
    not depend on how the feed wrote them.  Of an id that a snapshot repeats the last entry counts.
    """
    rows = usable(scoped(responses, schemas.PBP_V3))
    # Fetches are numbered over small rows; a game's bodies never meet in one task.
    order = Window.partitionBy("request_key").orderBy("fetched_at", "response_id")
    places = rows.select("response_id", "request_key", "fetched_at").select(
        "response_id",
        F.row_number().over(order).alias("snapshot"),
        F.lead("fetched_at").over(order).alias("next_fetch"),
    )
    actions = F.try_variant_get(F.try_parse_json("body"), "$.game.actions", "array<variant>")
    exploded = outer_positions(
        rows.select("response_id", F.col("request_key").alias("game_id"), "fetched_at", F.posexplode_outer(actions).alias("position", "action")), "position"
    )
    fields = F.expr("map_filter(try_cast(action AS map<string, variant>), (name, value) -> NOT is_variant_null(value))")
    text = F.to_json(F.array_sort(F.map_entries(F.transform_values(fields, lambda _, value: F.to_json(value)))))
    read = exploded.select(
        "response_id", "game_id", "fetched_at", "position",
        F.try_variant_get("action", "$.actionId", "bigint").alias("action_id"),
        F.try_variant_get("action", "$.description", "string").alias("description"),
        F.sha2(text, 256).alias("content"),
    ).where("action_id is not null")
    last = read.groupBy("response_id", "game_id", "fetched_at", "action_id").agg(F.max_by(F.struct("content", "description"), "position").alias("a"))
    return last.join(places, "response_id").select("game_id", "action_id", "snapshot", "fetched_at", "next_fetch", "a.*")


def corrected_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """All versions of actions that were corrected or withdrawn, and when each of them held.

    A version ends with the first snapshot that shows another one or lacks the action, and an
    action that returns starts a new version.
    """
    seen = snapshot_actions(api_responses(spark, data_dir))
    action = Window.partitionBy("game_id", "action_id")
    order = action.orderBy("snapshot")
    goes_on = (F.lag("snapshot").over(order) == F.col("snapshot") - 1) & (F.lag("content").over(order) == F.col("content"))
    numbered = seen.withColumn("starts", F.when(goes_on, 0).otherwise(1)).withColumn("version", F.sum("starts").over(order))
    versions = numbered.groupBy("game_id", "action_id", "version").agg(
        F.min("fetched_at").alias("valid_from"),
        F.max_by("next_fetch", "snapshot").alias("valid_to"),
        F.min_by("description", "snapshot").alias("description"),
    )
    changed = (F.max("version").over(action) > 1) | F.max(F.col("valid_to").isNotNull()).over(action)
    return versions.withColumn("changed", changed).where("changed").drop("changed")
