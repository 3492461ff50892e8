"""Play-by-play jobs: raw and clean actions, scores, participants and typed events.

Plan shape.  Every current v3 response is one game, so a game's actions come from
one row.  The v2 slots are turned into a per-game map (one row per game as well)
and joined to the games *before* the actions are exploded; the lookup then runs
inside the actions array.  The window that carries scores forward is partitioned
by ``game_id``, which is also the join key, so the exploded actions are never
shuffled again, and per-game aggregates after it reuse the same partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playframe import schemas
from playframe.functions.plays import (
    action_id,
    description_marker,
    feet,
    minutes_remaining,
    recoded_type,
    shot_angle,
    shot_distance,
)
from playframe.functions.text import blank_to_null
from playframe.functions.values import clean_score
from playframe.operators import events
from playframe.operators.cleaning import blank_to_null_strings, zero_ids_to_null
from playframe.operators.sequences import fill_and_change, row_sum
from playframe.sources.payloads import (
    V3_COLUMNS,
    explode_actions,
    outer_positions,
    result_set_rows,
    v2_participants,
    v3_games,
)
from playframe.sources.responses import current_responses
from playframe.sources.tables import api_responses, fetch_requests
from playframe.streaming.store import publish

RAW_V3_COLUMNS = ["game_id", "ordinal"] + [name for name, _ in V3_COLUMNS]
SHOT_TYPES = ("Made Shot", "Missed Shot")

# Raw action fields that the typed play-by-play needs; the rest are never parsed.
PLAY_FIELDS = (
    "actionNumber", "clock", "period", "teamId", "actionType", "subType", "description",
    "scoreHome", "scoreAway", "xLegacy", "yLegacy", "shotValue",
)
SCORE_FIELDS = ("scoreHome", "scoreAway")


# ---------------------------------------------------------------- inputs


def current_v3(spark: SparkSession, data_dir: str, keys: DataFrame | None = None) -> DataFrame:
    return current_responses(api_responses(spark, data_dir), schemas.PBP_V3, keys=keys)


def current_v2(spark: SparkSession, data_dir: str, keys: DataFrame | None = None) -> DataFrame:
    return current_responses(api_responses(spark, data_dir), schemas.PBP_V2, keys=keys)


def games_v3(spark: SparkSession, data_dir: str, keep=(), fields=None) -> DataFrame:
    """One row per current v3 response: ``game_id`` and its ``actions`` (all raw
    fields, or only ``fields``)."""
    return v3_games(current_v3(spark, data_dir), keep=list(keep), fields=fields)


def with_participants(games: DataFrame, participants: DataFrame) -> DataFrame:
    """Adds ``players`` (the v2 slots of the same action number) to every action in
    the array; no v2 row or no v2 response gives null."""
    joined = games.join(participants, games["game_id"] == participants["v2_game_id"], "left")
    looked_up = F.transform(
        "actions",
        lambda a: a.withField(
            "players",
            F.when(a["actionNumber"].isNotNull(), F.element_at(F.col("participants"), a["actionNumber"])),
        ),
    )
    others = [c for c in games.columns if c != "actions"]
    return joined.select(*others, looked_up.alias("actions"))


def _explode_with_players(games: DataFrame) -> DataFrame:
    others = [c for c in games.columns if c != "actions"]
    present = set(games.schema["actions"].dataType.elementType.fieldNames())
    exploded = outer_positions(games.select(*others, F.posexplode_outer("actions").alias("ordinal", "_a")), "ordinal")
    return exploded.select(
        *others,
        "ordinal",
        *[F.col("_a")[raw].alias(name) for name, raw in V3_COLUMNS if raw in present],
        F.col("_a")["players"].alias("players"),
    )


def actions_with_players(spark: SparkSession, data_dir: str, fields=PLAY_FIELDS) -> DataFrame:
    games = with_participants(
        games_v3(spark, data_dir, fields=fields), v2_participants(current_v2(spark, data_dir))
    )
    return _explode_with_players(games)


def with_scores(df: DataFrame) -> DataFrame:
    """Carries both stripped, strictly parsed scores forward per game by ordinal and
    adds ``points``: the sum of both sides' change, a null change counting 0."""
    filled = fill_and_change(
        df, {"home_score": clean_score("score_home"), "away_score": clean_score("score_away")}
    )
    return filled.withColumn("points", row_sum(F.col("home_score_change"), F.col("away_score_change")))


def scored_actions(spark: SparkSession, data_dir: str, fields=SCORE_FIELDS, *, keep_empty: bool = False) -> DataFrame:
    """v3 actions with carried-forward scores, in one shuffle: games are dealt by id while
    each is still one row, and the windows over their actions reuse that."""
    games = games_v3(spark, data_dir, fields=fields).repartition("game_id")
    return with_scores(explode_actions(games, keep_empty=keep_empty))


def typed_base(spark: SparkSession, data_dir: str, *, scores: bool = True) -> DataFrame:
    """Actions with participants and the derived columns the event records need."""
    df = actions_with_players(spark, data_dir)
    if scores:
        df = with_scores(df)
    return df.withColumns(
        {
            "kind": blank_to_null("action_type"),
            "subtype": blank_to_null("sub_type"),
            "marker": description_marker("description"),
        }
    )


# ---------------------------------------------------------------- raw and clean feeds


def raw_pbp_v3(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened v3 actions: one row per action with its 0-based position."""
    return explode_actions(games_v3(spark, data_dir)).select(*RAW_V3_COLUMNS)


def v3_actions(spark: SparkSession, data_dir: str, fields) -> DataFrame:
    """v3 actions with only the raw ``fields`` parsed (plus ``game_id`` and ``ordinal``)."""
    return explode_actions(games_v3(spark, data_dir, fields=fields))


def raw_pbp_v2(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flattened v2 events: one row per rowSet row, cells placed by each response's headers."""
    return result_set_rows(current_v2(spark, data_dir), schemas.V2_HEADERS, keep=[], position=None)


def clean_v3_actions(spark: SparkSession, data_dir: str) -> DataFrame:
    """v3 actions with text stripped, blanks as null and zero ids as null."""
    raw = raw_pbp_v3(spark, data_dir)
    return zero_ids_to_null(blank_to_null_strings(raw))


# ---------------------------------------------------------------- column-level queries


def action_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    df = v3_actions(spark, data_dir, ["actionNumber"])
    return df.select("game_id", "ordinal", action_id("game_id", "action_number").alias("action_id"))


def event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    df = v3_actions(spark, data_dir, ["actionType", "subType", "description"])
    return df.select(
        "game_id",
        "ordinal",
        recoded_type("action_type", "description").alias("type"),
        blank_to_null("sub_type").alias("subtype"),
    )


def clock_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    df = v3_actions(spark, data_dir, ["clock"]).withColumn("clock", blank_to_null("clock"))
    return df.select("game_id", "ordinal", "clock", minutes_remaining("clock").alias("mins_remaining"))


def shot_geometry(spark: SparkSession, data_dir: str) -> DataFrame:
    df = v3_actions(spark, data_dir, ["actionType", "xLegacy", "yLegacy"]).where(
        blank_to_null("action_type").isin(*SHOT_TYPES)
    )
    x, y = feet("x_legacy"), feet("y_legacy")
    return df.select(
        "game_id",
        "ordinal",
        x.alias("x"),
        y.alias("y"),
        shot_distance(x, y).alias("distance"),
        shot_angle(x, y).alias("angle"),
    )


def play_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    df = scored_actions(spark, data_dir, SCORE_FIELDS)
    return df.select(
        "game_id",
        "ordinal",
        F.col("home_score").alias("score_home"),
        F.col("away_score").alias("score_away"),
        "points",
    )


def typed_play_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each action's readable id, recoded type and points scored on it."""
    fields = ["actionNumber", "actionType", "description", *SCORE_FIELDS]
    df = scored_actions(spark, data_dir, fields)
    return df.select(
        "game_id",
        "ordinal",
        action_id("game_id", "action_number").alias("action_id"),
        recoded_type("action_type", "description").alias("type"),
        "points",
    )


def action_participants(spark: SparkSession, data_dir: str) -> DataFrame:
    df = actions_with_players(spark, data_dir, fields=["actionNumber"])
    return df.select("game_id", "ordinal", "action_number", "players")


# ---------------------------------------------------------------- typed event records


def shot_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir).where(F.col("kind").isin(*SHOT_TYPES))
    x, y = feet("x_legacy"), feet("y_legacy")
    return df.select(
        "game_id",
        "ordinal",
        F.col("shot_value").alias("points"),
        events.made().alias("made"),
        F.col("subtype").alias("shot_type"),
        x.alias("x"),
        y.alias("y"),
        shot_distance(x, y).alias("distance"),
        shot_angle(x, y).alias("angle"),
        events.slot(0).alias("by"),
        events.slot(1).alias("assisted_by"),
    )


def free_throw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir).where(F.col("kind") == "Free Throw")
    return df.select("game_id", "ordinal", events.free_throw().alias("e")).select(
        "game_id", "ordinal", "e.attempt", "e.of", "e.made"
    )


def _unlabelled(marker: str):
    return F.col("kind").isNull() & (F.col("marker") == marker)


def block_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir, scores=False).where(_unlabelled("BLOCK"))
    return df.select("game_id", "ordinal", events.slot(2).alias("by"), events.slot(0).alias("on"))


def steal_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir, scores=False).where(_unlabelled("STEAL"))
    return df.select("game_id", "ordinal", events.slot(1).alias("by"), events.slot(0).alias("stolen_from"))


def foul_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir, scores=False).where(F.col("kind").isin("Foul", "Violation"))
    return df.select(
        "game_id", "ordinal", events.slot(0).alias("by"), events.slot(1).alias("on"), "kind"
    )


def jump_ball_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir, scores=False).where(F.col("kind") == "Jump Ball")
    return df.select("game_id", "ordinal", events.jump_ball().alias("e")).select(
        "game_id", "ordinal", "e.players", "e.recovered_by"
    )


def rebound_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir, scores=False).where(F.col("kind") == "Rebound")
    return df.select("game_id", "ordinal", events.rebound().alias("e")).select(
        "game_id", "ordinal", "e.by", "e.type"
    )


def substitution_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir, scores=False).where(F.col("kind") == "Substitution")
    return df.select("game_id", "ordinal", events.slot(1).alias("in"), events.slot(0).alias("out"))


def turnover_events(spark: SparkSession, data_dir: str) -> DataFrame:
    df = typed_base(spark, data_dir, scores=False).where(F.col("kind") == "Turnover")
    return df.select(
        "game_id",
        "ordinal",
        events.slot(0).alias("by"),
        events.slot(1).alias("recovered_by"),
        F.col("subtype").alias("type"),
    )


# ---------------------------------------------------------------- the plays table


PLAYS_COLUMNS = [
    "game_id",
    "action_id",
    "team_id",
    "period",
    "mins_remaining",
    "type",
    "points",
    "description",
    *[name for name, _ in events.EVENTS.values()],
    "ordinal",
]


def plays_from_games(games: DataFrame, participants: DataFrame) -> DataFrame:
    """The typed play-by-play log from v3 games and v2 participant maps.

    One row per v3 action: readable id, team, period, minutes left in the period,
    recoded type, points scored, cleaned description and nine typed event structs
    (at most one set).  The key is ``(game_id, ordinal)``; ``action_id`` repeats
    where blocks and steals share their shot's or turnover's number.
    """
    df = _explode_with_players(with_participants(games, participants))
    df = zero_ids_to_null(blank_to_null_strings(df, exclude=("game_id",)))
    df = with_scores(df).withColumns(
        {
            "type": recoded_type("action_type", "description"),
            "subtype": F.col("sub_type"),
            "mins_remaining": minutes_remaining("clock"),
            "action_id": action_id("game_id", "action_number"),
        }
    )
    return df.select(*PLAYS_COLUMNS[:8], *events.dispatch("type"), "ordinal")


def plays_table(spark: SparkSession, data_dir: str, games: DataFrame | None = None) -> DataFrame:
    """The typed play-by-play log of every game's current responses.

    ``games`` chooses games by its column ``game_id``; the bodies of others are never parsed.
    """
    keys = None if games is None else games.select(F.col("game_id").alias("request_key"))
    v3 = v3_games(current_v3(spark, data_dir, keys), keep=[], fields=PLAY_FIELDS)
    return plays_from_games(v3, v2_participants(current_v2(spark, data_dir, keys)))


def plays_for_games(spark: SparkSession, data_dir: str, requested_by: str = "manual") -> DataFrame:
    """The plays of those games that someone requested by hand (or that another job requested)."""
    asked = fetch_requests(spark, data_dir).where(
        (F.col("endpoint") == schemas.PBP_V3) & (F.col("requested_by") == requested_by)
    )
    return plays_table(spark, data_dir, asked.select(F.col("request_key").alias("game_id")))


def dispatch_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per action with all nine typed event columns, null unless the type matches."""
    plays = plays_table(spark, data_dir)
    return plays.select("game_id", "ordinal", "type", *[name for name, _ in events.EVENTS.values()])


# ---------------------------------------------------------------- catalogue and plays


def recent_game_plays(spark: SparkSession, data_dir: str, n: int = 30) -> DataFrame:
    """Plays of the ``n`` newest catalogue games that have play-by-play.

    The chosen ids (at most ``n``) are broadcast and applied to the responses
    before any body is parsed, so only those games are flattened.
    """
    from playframe.plans.games import games, newest_first
    from playframe.sources.responses import latest_ids, usable

    responses = api_responses(spark, data_dir)
    with_pbp = latest_ids(usable(responses.where(F.col("endpoint") == schemas.PBP_V3)).select(
        "endpoint", "request_key", "fetched_at", "response_id")).select(F.col("request_key").alias("game_id"))
    catalogue = games(spark, data_dir).join(with_pbp, "game_id", "left_semi")
    chosen = newest_first(catalogue.dropDuplicates(["game_id"])).limit(n).select("game_id")
    wanted = F.broadcast(chosen.withColumnRenamed("game_id", "request_key"))
    scoped = responses.join(wanted, "request_key", "left_semi")
    v3 = v3_games(current_responses(scoped, schemas.PBP_V3), keep=[], fields=PLAY_FIELDS)
    v2 = v2_participants(current_responses(scoped, schemas.PBP_V2))
    return plays_from_games(v3, v2)


def game_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """One catalogue season per game id (the earliest, should rows disagree)."""
    from playframe.plans.games import games

    return games(spark, data_dir).groupBy("game_id").agg(F.min("season").alias("season"))


def plays_with_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return plays_table(spark, data_dir).join(game_seasons(spark, data_dir), "game_id", "left")


def write_plays_by_season(spark: SparkSession, data_dir: str, out_path: str) -> DataFrame:
    """Writes the plays table partitioned by catalogue season; games missing from the
    catalogue land in the null-season partition."""
    return publish(plays_with_season(spark, data_dir), out_path, partition_by=("season",))


def plays_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    from playframe.session import run_dir

    return write_plays_by_season(spark, data_dir, run_dir(spark, "plays_by_season"))


# ---------------------------------------------------------------- DuckDB statements
# v3 actions of each game's current response, flattened with their 0-based position.

V3_ACTIONS_SQL = """
WITH usable AS (
  SELECT * FROM api_responses
  WHERE endpoint = 'playbyplayv3' AND status_code = 200 AND body IS NOT NULL
    AND coalesce(CASE WHEN json_valid(body) THEN json_type(body) <> 'NULL' END, false)
), cur AS (
  SELECT * FROM usable
  QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1
), g AS (
  SELECT json_extract_string(body, '$.game.gameId') AS game_id,
         json_extract(body, '$.game.actions') AS actions FROM cur
)
SELECT game_id, CAST(i AS INTEGER) AS ordinal, json_extract(actions, '$[' || i || ']') AS a
FROM g, range(CAST(json_array_length(actions) AS BIGINT)) t(i)
"""

PLAY_SCORES_SQL = f"""
WITH acts AS ({V3_ACTIONS_SQL}),
s AS (
  SELECT game_id, ordinal,
    CAST(nullif(trim(json_extract_string(a, '$.scoreHome')), '') AS BIGINT) AS h,
    CAST(nullif(trim(json_extract_string(a, '$.scoreAway')), '') AS BIGINT) AS w
  FROM acts
), f AS (
  SELECT game_id, ordinal,
    last_value(h IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score_home,
    last_value(w IGNORE NULLS) OVER (PARTITION BY game_id ORDER BY ordinal ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score_away
  FROM s
)
SELECT game_id, ordinal, score_home, score_away,
  CAST(coalesce(score_home - lag(score_home) OVER (PARTITION BY game_id ORDER BY ordinal), 0)
     + coalesce(score_away - lag(score_away) OVER (PARTITION BY game_id ORDER BY ordinal), 0) AS BIGINT) AS points
FROM f
"""

ACTION_IDS_SQL = f"""
WITH acts AS ({V3_ACTIONS_SQL}),
n AS (SELECT game_id, ordinal, CAST(json_extract(a, '$.actionNumber') AS BIGINT)::VARCHAR AS num FROM acts)
SELECT game_id, ordinal, game_id || '-' || lpad(num, CAST(greatest(4, length(num)) AS INTEGER), '0') AS action_id FROM n
"""
