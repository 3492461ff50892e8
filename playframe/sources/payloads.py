"""Flattening JSON payloads of current responses into rows.

Tabular payloads carry ``headers`` and positional ``rowSet`` rows; each response is
read by its own header order.  Record payloads carry ``game.actions``; an action's
array position is its order in the game and is kept as ``ordinal``, since nothing
else in the feed orders actions reliably.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from playframe import schemas
from playframe.functions.text import snake_case
from playframe.sources.responses import parses_as_json

META = ["response_id", "endpoint", "request_key", "fetched_at"]


def _guard(missing: Column, endpoints: Sequence[str], what: str, value: Column) -> Column:
    """``value``, or a job failure when a usable body of ``endpoints`` lacks it.

    The condition names the endpoint and usability itself, so it stays correct
    wherever the optimizer chooses to evaluate it (for instance in a filter that
    it infers from an explode and pushes towards the scan).
    """
    fail = (
        missing
        & F.col("endpoint").isin(*endpoints)
        & (F.col("status_code") == 200)
        & parses_as_json("body")
    )
    message = F.concat(F.lit("response "), F.col("response_id").cast("string"), F.lit(f" has no {what}"))
    return F.when(fail, F.raise_error(message)).otherwise(value)


def first_result_set(body: str = "body") -> Column:
    return F.get(F.from_json(F.col(body), schemas.TABULAR)["resultSets"], 0)


def with_result_set(current: DataFrame, keep: Sequence[str] = META) -> DataFrame:
    """Keeps ``keep`` plus the first result set's ``headers`` and ``rows``.

    A usable body without that shape fails the job rather than silently giving no
    rows.  Later result sets are ignored.
    """
    rs = first_result_set()
    missing = rs["headers"].isNull() | rs["rowSet"].isNull()
    rows = _guard(missing, schemas.TABULAR_ENDPOINTS, "result set with headers and rowSet", rs["rowSet"])
    return current.select(*keep, rs["headers"].alias("headers"), rows.alias("rows"))


def header_index(name: str) -> Column:
    """0-based position of a header in this response, -1 when absent.

    Never null: a filter on a cell would otherwise let the optimizer infer that the
    position is not null and push that test, which parses the body, towards the scan.
    """
    return F.coalesce((F.array_position(F.col("headers"), F.lit(name)) - 1).cast("int"), F.lit(-1))


def cell_text(cell: Column) -> Column:
    """A cell as text: JSON strings unquoted, numbers as their JSON text, null as null."""
    return cell.cast("string")


def cells_at(rows: Column, *indexes: Column) -> Column:
    """For every row, the cells at the given (per-response) positions as text, in a
    struct with fields ``c0``, ``c1``, ...

    The positions are repeated into arrays beside the rows before the lambda runs.
    Referring to them from inside the lambda instead would let the optimizer inline
    their definition, which parses the whole body, into every element's evaluation.
    """
    n = F.size(rows)
    zipped = F.arrays_zip(
        rows.alias("r"), *[F.array_repeat(ix, n).alias(f"i{k}") for k, ix in enumerate(indexes)]
    )
    return F.transform(
        zipped,
        lambda e: F.struct(*[cell_text(F.get(e["r"], e[f"i{k}"])).alias(f"c{k}") for k in range(len(indexes))]),
    )


def result_set_rows(
    current: DataFrame,
    headers: Sequence[tuple[str, T.DataType]],
    *,
    keep: Sequence[str] = META,
    position: str | None = "row_index",
) -> DataFrame:
    """One row per ``rowSet`` row, cells placed by each response's own headers.

    Output columns are ``keep``, the snake-cased header names cast to their declared
    types (a header the response lacks gives null) and, if asked, the row's position.
    """
    staged = with_result_set(current, keep).select(
        *keep, *[header_index(h).alias(f"_at_{i}") for i, (h, _) in enumerate(headers)], "rows"
    )
    pos = [position] if position else []
    exploded = staged.select(
        *keep,
        *[f"_at_{i}" for i in range(len(headers))],
        F.posexplode_outer("rows").alias("_pos", "_row"),
    ).where(F.col("_pos").isNotNull())
    cells = [
        cell_text(F.get(F.col("_row"), F.col(f"_at_{i}"))).cast(t).alias(snake_case(h))
        for i, (h, t) in enumerate(headers)
    ]
    return exploded.select(*keep, *[F.col("_pos").alias(p) for p in pos], *cells)


def v3_games(current_v3: DataFrame, keep: Sequence[str] = META, fields: Sequence[str] | None = None) -> DataFrame:
    """One row per current v3 response: ``game_id`` and the ``actions`` array, with
    all action fields or only the raw ``fields`` named."""
    game = F.from_json(F.col("body"), schemas.records(fields))["game"]
    missing = game.isNull() | game["actions"].isNull() | game["gameId"].isNull()
    actions = _guard(missing, [schemas.PBP_V3], "game.gameId and game.actions", game["actions"])
    # A usable body without a game id fails through the guard, so the fallback
    # never reaches results.  It makes the column non-nullable, so the null test
    # that a join on game_id implies is folded away instead of being pushed towards
    # the scan, where it would parse every stored body.
    game_id = F.coalesce(game["gameId"], F.lit(""))
    return current_v3.select(*keep, game_id.alias("game_id"), actions.alias("actions"))


V3_COLUMNS = [(snake_case(n), n) for n, _ in schemas.V3_ACTION_FIELDS]


def outer_positions(df: DataFrame, position: str) -> DataFrame:
    """Drops the single null row an outer explode gives for an empty or null array.

    Outer generators are used on purpose: for a plain explode the optimizer infers
    a ``size(array) > 0`` filter and pushes it towards the scan, where it would
    parse every stored body, current or not, before the current ones are chosen.
    A filter on the generated position cannot move below the explode.
    """
    return df.where(F.col(position).isNotNull())


def explode_actions(games: DataFrame, *, keep_empty: bool = False) -> DataFrame:
    """One row per action: the game's other columns, ``ordinal`` (0-based array
    position) and every action field under its snake-cased name.  With ``keep_empty``, a
    game without actions has one row of nulls."""
    others = [c for c in games.columns if c != "actions"]
    present = set(games.schema["actions"].dataType.elementType.fieldNames())
    exploded = games.select(*others, F.posexplode_outer("actions").alias("ordinal", "_a"))
    if not keep_empty:
        exploded = outer_positions(exploded, "ordinal")
    return exploded.select(
        *others, "ordinal", *[F.col("_a")[raw].alias(name) for name, raw in V3_COLUMNS if raw in present]
    )


def v2_participants(current_v2: DataFrame) -> DataFrame:
    """Per current v2 response, a map from ``EVENTNUM`` to its three player slots.

    Slots keep their place and 0 becomes null.  A response that repeats an
    ``EVENTNUM`` fails the job (duplicate map key), as a lookup by action number
    would otherwise be ambiguous.
    """
    staged = with_result_set(current_v2, ["response_id", "request_key"])
    picked = cells_at(
        F.col("rows"), *[header_index(h) for h in ("EVENTNUM", "PLAYER1_ID", "PLAYER2_ID", "PLAYER3_ID")]
    )

    def slot(c: Column) -> Column:
        return F.nullif(c.cast("bigint"), F.lit(0))

    entries = F.transform(
        picked,
        lambda e: F.struct(
            e["c0"].cast("bigint").alias("k"), F.array(slot(e["c1"]), slot(e["c2"]), slot(e["c3"])).alias("v")
        ),
    )
    keyed = F.filter(entries, lambda e: e["k"].isNotNull())
    return staged.select(
        F.col("request_key").alias("v2_game_id"), F.map_from_entries(keyed).alias("participants")
    )
