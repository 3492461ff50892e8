"""Plain-Python versions of the jobs, computed straight from the stored JSON.

They follow the written rules of each job row by row, with no Spark, so that the
Spark plans can be compared with an independent reading of the same rules.
"""

from __future__ import annotations

import json
import math
import re
from functools import lru_cache

import pyarrow.parquet as pq


def strip(s):
    return s.strip() if isinstance(s, str) else s


def blank(s):
    s = strip(s)
    return None if s == "" else s


def table(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def parsed(body):
    if body is None:
        return None
    try:
        v = json.loads(body)
    except ValueError:
        return None
    return v


def usable_rows(data_dir, tables=("api_responses", "season_responses")):
    out = []
    for t in tables:
        for r in table(data_dir, t):
            if r["status_code"] == 200 and r["body"] is not None:
                v = parsed(r["body"])
                if v is not None:
                    out.append((r, v))
    return out


@lru_cache(maxsize=None)
def current(data_dir, endpoint):
    t = "season_responses" if endpoint == "leaguegamefinder" else "api_responses"
    best = {}
    for r, v in usable_rows(data_dir, (t,)):
        if r["endpoint"] != endpoint:
            continue
        k = r["request_key"]
        if k not in best or (r["fetched_at"], r["response_id"]) > (best[k][0]["fetched_at"], best[k][0]["response_id"]):
            best[k] = (r, v)
    return best


def text(v):
    """A cell as text, as JSON numbers print."""
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    return json.dumps(v)


def rows_of(v, names):
    rs = v["resultSets"][0]
    ix = {h: i for i, h in enumerate(rs["headers"])}
    for row in rs["rowSet"]:
        yield {n: (text(row[ix[n]]) if n in ix and ix[n] < len(row) else None) for n in names}


def to_int(s):
    return None if s is None else int(s)


def lenient_int(s):
    try:
        return int(s.strip()) if s is not None else None
    except ValueError:
        return None


@lru_cache(maxsize=None)
def actions(data_dir):
    out = []
    for key, (r, v) in current(data_dir, "playbyplayv3").items():
        gid = v["game"]["gameId"]
        for i, a in enumerate(v["game"]["actions"]):
            out.append((gid, i, a))
    return out


@lru_cache(maxsize=None)
def v2_slots(data_dir):
    slots = {}
    for key, (r, v) in current(data_dir, "playbyplayv2").items():
        m = {}
        for row in rows_of(v, ["EVENTNUM", "PLAYER1_ID", "PLAYER2_ID", "PLAYER3_ID"]):
            n = to_int(row["EVENTNUM"])
            if n is None:
                continue
            assert n not in m
            m[n] = [None if to_int(row[c]) in (None, 0) else to_int(row[c]) for c in ("PLAYER1_ID", "PLAYER2_ID", "PLAYER3_ID")]
        slots[key] = m
    return slots


def players_of(data_dir, gid, a):
    m = v2_slots(data_dir).get(gid)
    if m is None or a.get("actionNumber") is None:
        return None
    return m.get(a["actionNumber"])


def p(players, i):
    return None if players is None else players[i]


@lru_cache(maxsize=None)
def play_points(data_dir):
    pts, prev = {}, {}
    for gid, i, a in sorted(actions(data_dir), key=lambda x: (x[0], x[1])):
        h, w = prev.get(gid, (None, None))
        nh, nw = blank(a.get("scoreHome")), blank(a.get("scoreAway"))
        nh = int(nh) if nh is not None else h
        nw = int(nw) if nw is not None else w
        d = 0
        if i > 0 or gid in prev:
            d = (nh - h if nh is not None and h is not None else 0) + (nw - w if nw is not None and w is not None else 0)
        pts[(gid, i)] = d
        prev[gid] = (nh, nw)
    return pts


@lru_cache(maxsize=None)
def games(data_dir):
    out = []
    for label, (r, v) in current(data_dir, "leaguegamefinder").items():
        for row in rows_of(v, ["SEASON_ID", "GAME_ID", "GAME_DATE", "MATCHUP", "WL", "PTS"]):
            parts = row["MATCHUP"].split(" ") if row["MATCHUP"] is not None else []
            if len(parts) > 1 and parts[1] == "vs." and row["WL"] in ("W", "L"):
                home = parts[0]
                away = parts[2] if len(parts) > 2 else None
                winner = home if row["WL"] == "W" else away
                out.append((label, row["GAME_DATE"], home, away, winner, row["GAME_ID"], int(row["SEASON_ID"][-4:])))
    return out


def feet(v):
    return None if v is None else v / 10.0


def distance(x, y):
    return math.sqrt((x * x if x is not None else 0.0) + (y * y if y is not None else 0.0))


def angle(x, y):
    if x is None or y is None:
        return None
    if y != 0:
        return math.atan(x / y)
    if x == 0:
        return math.nan
    return math.copysign(math.pi / 2, x)


def snake(name):
    s = re.sub(r"([A-Z]+)([A-Z][a-z])", r"\1_\2", name)
    s = re.sub(r"([a-z\d])([A-Z])", r"\1_\2", s)
    return s.replace("-", "_").lower()
