"""Ordered operations within an event log: carry values forward and take changes.

Every operation is a window partitioned by the log's key (a game) and ordered by
its explicit position, so nothing leaks between logs and one log bounds the work
of a task.  All windows here share one partitioning and one sort order, so Spark
plans a single exchange and sort for them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _window(by: str | Sequence[str], order: str):
    by = [by] if isinstance(by, str) else list(by)
    return Window.partitionBy(*by).orderBy(order)


def carry_forward(c: Column, by: str | Sequence[str], order: str) -> Column:
    """The last non-null value up to this row; leading nulls stay null."""
    w = _window(by, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return F.last(c, ignorenulls=True).over(w)


def change(c: Column, by: str | Sequence[str], order: str) -> Column:
    """This row's value minus the previous row's; null on the first row."""
    return c - F.lag(c).over(_window(by, order))


def fill_and_change(
    df: DataFrame,
    columns: dict[str, Column],
    *,
    by: str | Sequence[str] = "game_id",
    order: str = "ordinal",
    change_suffix: str = "_change",
) -> DataFrame:
    """Adds each column carried forward under its name and its change under ``name + suffix``."""
    filled = df.withColumns({name: carry_forward(expr, by, order) for name, expr in columns.items()})
    return filled.withColumns(
        {name + change_suffix: change(F.col(name), by, order) for name in columns}
    )


def row_sum(*cols: Column) -> Column:
    """Sum across columns where a null term counts as 0."""
    total = F.lit(0)
    for c in cols:
        total = total + F.coalesce(c, F.lit(0))
    return total
