"""Text cleaning and naming rules."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# The Unicode White_Space characters: tab to carriage return, space, next line,
# no-break space, ogham space, en quad to hair space, line and paragraph
# separators, narrow no-break space, medium mathematical space, ideographic space.
UNICODE_WHITESPACE = (
    "\t\n\u000b\u000c\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: str | Column) -> Column:
    """Remove leading and trailing Unicode whitespace (``trim`` only removes spaces)."""
    return F.btrim(_col(c), F.lit(UNICODE_WHITESPACE))


def blank_to_null(c: str | Column) -> Column:
    """Strip the text; an empty result becomes null."""
    return F.nullif(strip(c), F.lit(""))


def zero_to_null(c: str | Column) -> Column:
    return F.nullif(_col(c), F.lit(0))


_RUN_OF_CAPITALS = re.compile(r"([A-Z]+)([A-Z][a-z])")
_LOWER_THEN_CAPITAL = re.compile(r"([a-z\d])([A-Z])")


def snake_case(name: str) -> str:
    """``actionNumber`` -> ``action_number``, ``PLAYER1_ID`` -> ``player1_id``, ``FG3M`` -> ``fg3_m``."""
    s = _RUN_OF_CAPITALS.sub(r"\1_\2", name)
    s = _LOWER_THEN_CAPITAL.sub(r"\1_\2", s)
    return s.replace("-", "_").lower()


def snake_case_col(c: str | Column) -> Column:
    """The same rule as :func:`snake_case`, evaluated on a text column."""
    s = F.regexp_replace(_col(c), r"([A-Z]+)([A-Z][a-z])", "$1_$2")
    s = F.regexp_replace(s, r"([a-z\d])([A-Z])", "$1_$2")
    return F.lower(F.translate(s, "-", "_"))
