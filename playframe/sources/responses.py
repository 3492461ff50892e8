"""Usable and current stored responses.

A stored response is *usable* when its fetch returned status 200 and its body
parses as JSON other than ``null``.  The *current* response of an
``(endpoint, request_key)`` is its usable row with the latest ``fetched_at``,
ties going to the highest ``response_id``.

Finding the current rows must not move every body across the network: one live
game is fetched again every few seconds and can hold a large share of all rows.
The winner per key is therefore chosen over small metadata rows, with partial
aggregation collapsing repeated fetches before the shuffle, and only then are
the winning bodies picked out of the scan.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

KEY = ["endpoint", "request_key"]

# Above this many candidate keys the current ids are shuffled, not broadcast.
BROADCAST_KEYS_CONF = "playframe.current.maxBroadcastKeys"
DEFAULT_MAX_BROADCAST_KEYS = 2_000_000


JSON_WHITESPACE = " \t\n\r"
END_MARK = "end of body 7d0c5be1"


def parses_as_json(body: str | Column = "body") -> Column:
    """True when the body is JSON other than ``null``; null, empty and HTML bodies are false.

    The strict parser rejects single quotes and raw control characters, but stops after the
    first value.  The body is therefore read as the first of two array elements: only if
    nothing else follows its value does the mark stand second.
    """
    b = F.col(body) if isinstance(body, str) else body
    v = F.try_parse_json(F.concat(F.lit("["), b, F.lit(f',"{END_MARK}"]')))
    whole = F.try_variant_get(v, "$[1]", "string") == END_MARK
    return F.coalesce(whole & ~F.is_variant_null(F.try_variant_get(v, "$[0]", "variant")), F.lit(False))


def is_usable() -> Column:
    return (F.col("status_code") == 200) & F.col("body").isNotNull() & parses_as_json("body")


def json_kind(body: str | Column = "body") -> Column:
    """Kind of a parsed top-level JSON value, read from its first significant character."""
    first = F.substring(F.ltrim(F.col(body) if isinstance(body, str) else body, F.lit(JSON_WHITESPACE)), 1, 1)
    return (
        F.when(first == "{", "object")
        .when(first == "[", "array")
        .when(first == '"', "string")
        .when(first.isin("t", "f"), "boolean")
        .otherwise("number")
    )


def usable(responses: DataFrame) -> DataFrame:
    return responses.where(is_usable())


def scoped(responses: DataFrame, endpoints: str | Iterable[str] | None) -> DataFrame:
    if endpoints is None:
        return responses
    if isinstance(endpoints, str):
        endpoints = [endpoints]
    return responses.where(F.col("endpoint").isin(list(endpoints)))


def latest_ids(candidates: DataFrame, key: list[str] = KEY) -> DataFrame:
    """Per key, the row with the latest ``fetched_at``, ties to the highest ``response_id``.

    Only the key and two fixed-width columns travel; partial aggregation keeps a
    single candidate per key and task before the shuffle, so a key with very many
    fetches costs no more than one with a few.
    """
    order = F.struct("fetched_at", "response_id")
    return candidates.groupBy(*key).agg(
        F.max_by("response_id", order).alias("response_id"),
        F.max("fetched_at").alias("fetched_at"),
    )


def max_broadcast_keys_of(df: DataFrame) -> int:
    value = df.sparkSession.conf.get(BROADCAST_KEYS_CONF, None)
    return DEFAULT_MAX_BROADCAST_KEYS if value is None else int(value)


def current_responses(
    responses: DataFrame,
    endpoints: str | Iterable[str] | None = None,
    *,
    keys: DataFrame | None = None,
    max_broadcast_keys: int | None = None,
) -> DataFrame:
    """The current response of every key, or of every ``request_key`` in ``keys``; all columns kept.

    The number of keys with a status-200 row bounds the number of current rows.
    Counting it reads three small columns and no body.  Under the bound the
    current ids are broadcast and the bodies are filtered where they are read,
    with no body shuffle.  Over it, the same ids are joined by a shuffled hash
    join, so bodies move once and are never sorted.

    ``keys`` act as a set.  Under the same bound they are broadcast, and only the
    bodies of matching rows are checked or parsed.
    """
    rows = scoped(responses, endpoints)
    limit = max_broadcast_keys_of(rows) if max_broadcast_keys is None else max_broadcast_keys
    fetched = rows.where(F.col("status_code") == 200)
    candidates = rows if keys is None else _asked_for(fetched, keys, limit)
    bound = fetched.select(*KEY).distinct().count()
    ok = candidates.where(is_usable() if keys is None else F.when(F.col("_asked") > 0, is_usable()))
    ids = latest_ids(ok.select(*KEY, "fetched_at", "response_id")).select("response_id")
    return with_ids(fetched, ids, bound, limit)


def _asked_for(fetched: DataFrame, keys: DataFrame, limit: int) -> DataFrame:
    """Rows of the wanted keys with ``_asked``, how often each was asked for.

    A check of the body that also reads ``_asked`` cannot be moved below the join,
    so it never runs on a row that nobody asked for.
    """
    asked = keys.groupBy("request_key").agg(F.count(F.lit(1)).alias("_asked"))
    return fetched.join(F.broadcast(asked) if asked.count() <= limit else asked, "request_key")


def with_ids(rows: DataFrame, ids: DataFrame, count: int, limit: int) -> DataFrame:
    """Rows whose ``response_id`` is among at most ``count`` ids, broadcast up to ``limit`` of them."""
    ids = F.broadcast(ids) if count <= limit else ids.hint("shuffle_hash")
    return rows.join(ids, "response_id", "left_semi")


def pending_keys(keys: DataFrame, responses: DataFrame) -> DataFrame:
    """Keys with no usable stored response, matched exactly on endpoint and key."""
    done = usable(responses).select(*KEY).distinct()
    return keys.join(done, KEY, "left_anti")
