"""Parsing of numbers, dates and small text formats found in the feeds."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from playframe.functions.text import _col, blank_to_null


def strict_bigint(c: str | Column) -> Column:
    """Integer parse that fails the job on text that is not an integer (ANSI cast)."""
    return _col(c).cast("bigint")


def lenient_bigint(c: str | Column) -> Column:
    """Integer parse where anything unparsable becomes null; surrounding spaces are allowed."""
    return _col(c).try_cast("bigint")


def clean_score(c: str | Column) -> Column:
    """A score cell: stripped, blank as null, then parsed strictly."""
    return strict_bigint(blank_to_null(c))


def iso_date(c: str | Column, fmt: str | None = None) -> Column:
    """Date from text, ISO by default; null stays null."""
    return F.to_date(_col(c)) if fmt is None else F.to_date(_col(c), fmt)


def matchup_part(matchup: str | Column, i: int) -> Column:
    """Part ``i`` (0-based) of a matchup split on single spaces, null if absent."""
    return F.get(F.split(_col(matchup), " "), i)


def season_year(season_id: str | Column) -> Column:
    """The last four characters of a season id as an integer."""
    return strict_bigint(F.right(_col(season_id), F.lit(4)))


def height_inches(height: str | Column) -> Column:
    """``6-9`` -> 81, ``6`` -> 78 (first and last part), ``""`` -> null."""
    parts = F.split(_col(height), "-")
    feet = F.element_at(parts, 1).try_cast("bigint")
    inches = F.element_at(parts, -1).try_cast("bigint")
    return feet * 12 + inches


def dash_list(c: str | Column) -> Column:
    """``Guard-Forward`` -> [Guard, Forward]; empty or null gives null."""
    return F.split(F.nullif(_col(c), F.lit("")), "-")


def free_throw_numbers(subtype: str | Column) -> tuple[Column, Column]:
    """Attempt and trip size from the first single-digit ``N of M``; no match gives nulls."""
    pattern = r"(\d) of (\d)"
    attempt = F.nullif(F.regexp_extract(_col(subtype), pattern, 1), F.lit("")).cast("bigint")
    of = F.nullif(F.regexp_extract(_col(subtype), pattern, 2), F.lit("")).cast("bigint")
    return attempt, of
