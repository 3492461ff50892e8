"""Typed event records of the play-by-play log.

Each event type has a struct of the players and details that matter to it.  The
players come from the v2 feed's three slots (``players[0..2]``), whose meaning
depends on the type: a shot's row also names its blocker in slot 2 and a
turnover's row its stealer in slot 1.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playframe.functions.plays import feet, shot_angle, shot_distance
from playframe.functions.values import free_throw_numbers


def slot(i: int, players: str = "players") -> Column:
    """Player slot ``i`` (0-based); null when the action has no v2 row."""
    return F.get(F.col(players), i)


def made(points: str = "points") -> Column:
    """An attempt counts as made when the score moved on it."""
    return F.col(points) > 0


def block() -> Column:
    return F.struct(slot(2).alias("by"), slot(0).alias("on"))


def free_throw(subtype: str = "subtype") -> Column:
    attempt, of = free_throw_numbers(F.col(subtype))
    return F.struct(attempt.alias("attempt"), of.alias("of"), made().alias("made"))


def foul() -> Column:
    return F.struct(slot(0).alias("by"), slot(1).alias("on"))


def jump_ball() -> Column:
    return F.struct(F.array(slot(0), slot(1)).alias("players"), slot(2).alias("recovered_by"))


def rebound() -> Column:
    # Offensive and defensive rebounds are not told apart.
    return F.struct(slot(0).alias("by"), F.lit(None).cast("string").alias("type"))


def shot(subtype: str = "subtype") -> Column:
    x, y = feet("x_legacy"), feet("y_legacy")
    return F.struct(
        F.col("shot_value").alias("points"),
        made().alias("made"),
        F.col(subtype).alias("type"),
        F.array(x, y).alias("location"),
        shot_distance(x, y).alias("distance"),
        shot_angle(x, y).alias("angle"),
        slot(0).alias("by"),
        slot(1).alias("assisted_by"),
    )


def steal() -> Column:
    return F.struct(slot(1).alias("by"), slot(0).alias("stolen_from"))


def substitution() -> Column:
    return F.struct(slot(1).alias("in"), slot(0).alias("out"))


def turnover(subtype: str = "subtype") -> Column:
    return F.struct(slot(0).alias("by"), slot(1).alias("recovered_by"), F.col(subtype).alias("type"))


# Event type label -> (output column, struct builder).
EVENTS = {
    "Block": ("block", block),
    "Free Throw": ("free_throw", free_throw),
    "Foul": ("foul", foul),
    "Jump Ball": ("jump_ball", jump_ball),
    "Rebound": ("rebound", rebound),
    "Shot": ("shot", shot),
    "Steal": ("steal", steal),
    "Substitution": ("substitution", substitution),
    "Turnover": ("turnover", turnover),
}


def dispatch(type_col: str = "type") -> list[Column]:
    """One column per event type, null unless the row's type matches; rows of other
    or null types keep all nine null."""
    return [F.when(F.col(type_col) == label, build()).alias(name) for label, (name, build) in EVENTS.items()]
