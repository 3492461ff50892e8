"""Readable plays, fetch plans and shot areas against plain versions."""

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from playframe.plans import clusters, fetching, reading
from tests import plain as P
from tests.test_game_flow import games
from tests.test_plain_versions import same


@pytest.fixture(params=["sf0.01", "odd"])
def d(request, data_root):
    return f"{data_root}/{request.param}"


def test_named_plays(spark, d):
    listed = defaultdict(list)
    for _, v in P.current(d, "leaguegamefinder").values():
        for row in P.rows_of(v, ["GAME_ID", "GAME_DATE", "MATCHUP"]):
            parts = (row["MATCHUP"] or "").split(" ")
            if parts[1:2] == ["vs."]:
                date = dt.date.fromisoformat(row["GAME_DATE"]) if row["GAME_DATE"] else None
                listed[row["GAME_ID"]].append((date, parts[0], parts[2] if len(parts) > 2 else None))
    teams = {t["team_id"]: t["full_name"].strip() for t in P.table(d, "teams")}
    names = {p["player_id"]: p["full_name"].strip() for p in P.table(d, "player_index")}
    want = []
    for game, i, a in P.actions(d):
        players = P.players_of(d, game, a) or [None] * 3
        sides = max(listed.get(game, [(None, None, None)]), key=lambda g: tuple((x is not None, x) for x in g))
        want.append((game, i, *sides, a.get("period"), teams.get(a.get("teamId")), [names.get(p) for p in players], P.blank(a.get("description"))))
    same(reading.named_plays(spark, d), want)


def test_fetch_plan(spark, d):
    needed = {("leaguegamefinder", key) for y in range(1983, 2026) for key in (str(y), f"{y}-{(y + 1) % 100:02d}")}
    needed |= {(f"playbyplay{v}", g[5]) for g in P.games(d) if g[6] >= 1996 for v in ("v2", "v3")}
    players = {p["player_id"] for p in P.table(d, "player_index")}
    players |= {p for slots in P.v2_slots(d).values() for row in slots.values() for p in row if p}
    needed |= {("commonplayerinfo", str(p)) for p in players}
    done = {(r["endpoint"], r["request_key"]) for r, _ in P.usable_rows(d)}
    tried = defaultdict(list)
    for r in P.table(d, "api_responses") + P.table(d, "season_responses"):
        tried[r["endpoint"], r["request_key"]].append((r["fetched_at"], r["response_id"], r["status_code"]))
    want = [(*key, len(tried[key]), max(tried[key])[2] if tried[key] else None) for key in needed - done]
    same(fetching.fetch_plan(spark, d), want)


def plain_areas(shots, reach, least):
    of = defaultdict(list)
    for shooter, x, y, made in shots:
        of[shooter].append((x, y, made))
    out = []
    for shooter, own in of.items():
        near = lambda a, b: (a[0] - b[0]) ** 2 + (a[1] - b[1]) ** 2 <= reach * reach
        dense = [s for s in own if sum(near(s, o) for o in own) >= least]
        areas = []
        while dense:
            area, todo = [], [dense.pop()]
            while todo:
                shot = todo.pop()
                area.append(shot)
                todo += [o for o in dense if near(shot, o)]
                dense = [o for o in dense if not near(shot, o)]
            x, y = (sum(s[k] for s in area) / len(area) / 10 for k in (0, 1))
            areas.append((-len(area), x, y, sum(s[2] for s in area)))
        out += [(shooter, k, -n, made, x, y) for k, (n, x, y, made) in enumerate(sorted(areas), 1)]
    return out


def test_shot_clusters(spark, d):
    shots = []
    for game, actions in games(d):
        for _, a, _, _, points in actions:
            shooter = P.p(P.players_of(d, game, a), 0)
            if P.blank(a.get("actionType")) in ("Made Shot", "Missed Shot") and None not in (shooter, a.get("xLegacy"), a.get("yLegacy")):
                shots.append((shooter, a["xLegacy"], a["yLegacy"], points > 0))
    same(clusters.shot_clusters(spark, d), plain_areas(shots, 20, 10))


def test_areas_of_made_up_shots(spark):
    draw = random.Random(5)
    centres = [(draw.randint(-200, 200), draw.randint(-40, 300)) for _ in range(9)]
    shots = [(k % 3, round(draw.gauss(x, 12)), round(draw.gauss(y, 12)), draw.random() < 0.5) for x, y in centres for k in range(90)]
    shots += [(7, 0, 0, True)] * 9 + [(8, 0, 0, True)] * 10 + [(8, 20, 0, False)]
    found = clusters.dense_areas(spark.createDataFrame(shots, "shooter bigint, x bigint, y bigint, made boolean"))
    want = plain_areas(shots, 20, 10)
    assert len(want) > 8 and Counter(w[0] for w in want)[7] == 0
    same(found, want)
