"""Frame-wide cleaning driven by the schema: names, blanks, zero ids, unions."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playframe.functions.text import blank_to_null, snake_case

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def snake_case_columns(df: DataFrame, renames: dict[str, str] | None = None) -> DataFrame:
    """Renames every column to snake case, then applies ``renames``; a collision is an error."""
    names = [snake_case(c) for c in df.columns]
    names = [(renames or {}).get(n, n) for n in names]
    if len(set(names)) != len(names):
        raise ValueError(f"snake-cased column names collide: {names}")
    return df.toDF(*names)


def blank_to_null_strings(df: DataFrame, exclude: tuple[str, ...] = ()) -> DataFrame:
    """Every string column stripped of Unicode whitespace, with "" as null."""
    cols = {
        f.name: blank_to_null(f.name)
        for f in df.schema.fields
        if isinstance(f.dataType, T.StringType) and f.name not in exclude
    }
    return df.withColumns(cols) if cols else df


def zero_ids_to_null(df: DataFrame) -> DataFrame:
    """In numeric columns whose name ends in ``_id``, 0 becomes null."""
    cols = {
        f.name: F.nullif(F.col(f.name), F.lit(0))
        for f in df.schema.fields
        if isinstance(f.dataType, _NUMERIC) and f.name.endswith("_id")
    }
    return df.withColumns(cols) if cols else df


def _common_type(a: T.DataType, b: T.DataType) -> T.DataType:
    if a == b:
        return a
    if isinstance(a, T.NullType):
        return b
    if isinstance(b, T.NullType):
        return a
    if isinstance(a, _NUMERIC) and isinstance(b, _NUMERIC):
        integral = (T.ByteType, T.ShortType, T.IntegerType, T.LongType)
        if isinstance(a, integral) and isinstance(b, integral):
            return T.LongType()
        return T.DoubleType()
    return T.StringType()


def union_relaxed(*frames: DataFrame) -> DataFrame:
    """Union by name: missing columns become null, integer with float widens to double
    and anything with text to text.  Casting first avoids ANSI failures that
    ``unionByName`` would hit resolving bigint against string."""
    if not frames:
        raise ValueError("union_relaxed needs at least one frame")
    types: dict[str, T.DataType] = {}
    for df in frames:
        for f in df.schema.fields:
            types[f.name] = _common_type(types.get(f.name, T.NullType()), f.dataType)

    def align(df: DataFrame) -> DataFrame:
        present = set(df.columns)
        return df.select(
            *[
                (F.col(n) if n in present else F.lit(None)).cast(t).alias(n)
                for n, t in types.items()
            ]
        )

    return reduce(lambda x, y: x.unionByName(y), [align(df) for df in frames])
