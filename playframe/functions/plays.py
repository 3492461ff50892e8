"""Play-level column rules: readable ids, event types, clock and shot geometry."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from playframe.functions.text import _col, blank_to_null


def action_id(game_id: str | Column, action_number: str | Column) -> Column:
    """``game_id-NNNN``: the number padded to at least four digits and never cut."""
    n = _col(action_number).cast("string")
    return F.concat(_col(game_id), F.lit("-"), F.lpad(n, F.greatest(F.lit(4), F.length(n)), "0"))


def recoded_type(action_type: str | Column, description: str | Column) -> Column:
    """Made and missed shots are ``Shot``, violations are ``Foul``; a blank type is
    recovered from the first ``STEAL`` or ``BLOCK`` in the description."""
    t = blank_to_null(action_type)
    recoded = (
        F.when(t.isin("Made Shot", "Missed Shot"), F.lit("Shot"))
        .when(t == "Violation", F.lit("Foul"))
        .otherwise(t)
    )
    recovered = F.initcap(F.regexp_substr(blank_to_null(description), F.lit("STEAL|BLOCK")))
    return F.coalesce(recoded, recovered)


def description_marker(description: str | Column) -> Column:
    """The first case-sensitive ``STEAL`` or ``BLOCK`` of the stripped description."""
    return F.regexp_substr(blank_to_null(description), F.lit("STEAL|BLOCK"))


CLOCK_PATTERN = r"PT(\d+)M([\d.].+)S"


def minutes_remaining(clock: str | Column) -> Column:
    """``PT11M30.00S`` -> 11.5; an unmatched or null clock gives 0.0."""
    c = _col(clock)
    minutes = F.nullif(F.regexp_extract(c, CLOCK_PATTERN, 1), F.lit("")).try_cast("double")
    seconds = F.nullif(F.regexp_extract(c, CLOCK_PATTERN, 2), F.lit("")).try_cast("double")
    return F.coalesce(minutes, F.lit(0.0)) + F.coalesce(seconds / 60.0, F.lit(0.0))


def feet(legacy: str | Column) -> Column:
    """Court coordinates arrive in tenths of a foot."""
    return _col(legacy).cast("double") / 10.0


def shot_distance(x: Column, y: Column) -> Column:
    """Distance from the basket; a missing coordinate counts as 0."""
    return F.sqrt(F.coalesce(x * x, F.lit(0.0)) + F.coalesce(y * y, F.lit(0.0)))


def shot_angle(x: Column, y: Column) -> Column:
    """``atan(x / y)`` with IEEE behaviour at ``y = 0``: +-pi/2 by the sign of x, NaN at the origin."""
    return (
        F.when(x.isNull() | y.isNull(), F.lit(None).cast("double"))
        .when(y != 0, F.atan(x / y))
        .when(x == 0, F.lit(float("nan")))
        .otherwise(F.signum(x) * F.lit(math.pi / 2))
    )
