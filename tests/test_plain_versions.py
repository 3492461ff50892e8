"""Each job against its plain-Python version, on the sf0.01 and odd tables."""

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playframe.plans import games as G
from playframe.plans import  plays
from tests import plain as P

FOLDERS = ["sf0.01", "odd"]


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def same(got_df, expected):
    got = Counter(norm(tuple(r)) for r in got_df.collect())
    want = Counter(norm(tuple(r)) for r in expected)
    assert got == want, (sorted(got - want, key=repr)[:5], sorted(want - got, key=repr)[:5])


@pytest.fixture(params=FOLDERS)
def d(request, data_root):
    return f"{data_root}/{request.param}"


def test_raw_games(spark, d):
    names = [h for h, _ in __import__("playframe.schemas", fromlist=["x"]).GAME_LOG_HEADERS]
    ints = {"TEAM_ID", "PTS", "FGM", "FGA", "FG3M", "FG3A", "FTM", "FTA", "REB", "AST", "STL", "BLK", "TOV", "PF", "PLUS_MINUS"}
    want = []
    for label, (r, v) in P.current(d, "leaguegamefinder").items():
        for row in P.rows_of(v, names):
            want.append(tuple(
                P.to_int(row[n]) if n in ints else (float(row[n]) if n == "FG_PCT" and row[n] is not None else row[n])
                for n in names
            ))
    same(G.raw_games(spark, d), want)


def test_games_table_order_and_rows(spark, d):
    rows = [(None if g[1] is None else dt.date.fromisoformat(g[1]),) + g[2:] for g in P.games(d)]
    rows.sort(key=lambda r: (r[0] is not None, -(r[0].toordinal() if r[0] else 0), r[4]))
    got = [tuple(r) for r in G.games_table(spark, d).collect()]
    assert [(r[0], r[4]) for r in got] == [(r[0], r[4]) for r in rows]
    same(G.games_table(spark, d), rows)


def test_latest_game_ids(spark, d):
    got = [tuple(r) for r in G.latest_game_ids(spark, d).collect()]
    rows = [((None if g[1] is None else dt.date.fromisoformat(g[1])), g[5]) for g in P.games(d)]
    rows.sort(key=lambda r: (r[0] is not None, -(r[0].toordinal() if r[0] else 0), r[1]))
    assert [r[0] for r in got] == list(range(1, min(30, len(rows)) + 1))
    assert [(r[1], r[2]) for r in got] == [(g, dte) for dte, g in rows[:30]]


def test_team_season_records_and_checks(spark, d):
    distinct = {g[1:] for g in P.games(d)}
    rec = defaultdict(lambda: [0, 0])
    for date, home, away, winner, gid, season in distinct:
        for t in (home, away):
            if t is not None:
                rec[(season, t)][0] += 1
                rec[(season, t)][1] += winner == t
    same(G.team_season_records(spark, d), [(s, t, n, w, n - w) for (s, t), (n, w) in rec.items()])
    by_game = defaultdict(list)
    for g in P.games(d):
        by_game[g[5]].append(g[0])
    same(G.duplicate_game_rows(spark, d), [(k, len(v), len(set(v))) for k, v in by_game.items() if len(v) > 1])
    same(G.games_since_1996(spark, d), [(None if g[1] is None else dt.date.fromisoformat(g[1]),) + g[2:] for g in P.games(d) if g[6] >= 1996])


def test_non_league_teams_and_season_counts(spark, d):
    codes = {r["abbreviation"] for r in P.table(d, "teams")}
    c = Counter()
    counts = []
    fetches = Counter(r["request_key"] for r in P.table(d, "season_responses") if r["endpoint"] == "leaguegamefinder")
    for label, (r, v) in P.current(d, "leaguegamefinder").items():
        rows = list(P.rows_of(v, ["MATCHUP", "GAME_ID"]))
        counts.append((label, len(rows), len({x["GAME_ID"] for x in rows if x["GAME_ID"] is not None}), fetches[label]))
        for row in rows:
            parts = row["MATCHUP"].split(" ") if row["MATCHUP"] is not None else []
            named = {x for x in (parts[0] if parts else None, parts[2] if len(parts) > 2 else None) if x}
            for x in named:
                if x not in codes:
                    c[x] += 1
    same(G.non_league_teams(spark, d), list(c.items()))
    same(G.season_game_counts(spark, d), counts)


def test_raw_v3_columns_and_cleaning(spark, d):
    from playframe.schemas import V3_ACTION_FIELDS

    want_raw, want_clean = [], []
    for gid, i, a in P.actions(d):
        vals = [a.get(n) for n, _ in V3_ACTION_FIELDS]
        want_raw.append(tuple([gid, i] + vals))
        clean = []
        for (n, t), v in zip(V3_ACTION_FIELDS, vals):
            if isinstance(v, str):
                v = P.blank(v)
            elif n in ("teamId", "personId", "actionId") and v == 0:
                v = None
            clean.append(v)
        want_clean.append(tuple([P.blank(gid), i] + clean))
    same(plays.raw_pbp_v3(spark, d), want_raw)
    same(plays.clean_v3_actions(spark, d), want_clean)


def _type(a):
    t = P.blank(a.get("actionType"))
    t = {"Made Shot": "Shot", "Missed Shot": "Shot", "Violation": "Foul"}.get(t, t)
    if t is None:
        m = __import__("re").search("STEAL|BLOCK", P.blank(a.get("description")) or "")
        t = m.group(0).title() if m else None
    return t


def test_column_level_queries(spark, d):
    pts = P.play_points(d)
    ids, types, clocks, geo, typed = [], [], [], [], []
    for gid, i, a in P.actions(d):
        n = a.get("actionNumber")
        aid = None if n is None else f"{gid}-{str(n).zfill(4)}"
        ids.append((gid, i, aid))
        types.append((gid, i, _type(a), P.blank(a.get("subType"))))
        c = P.blank(a.get("clock"))
        m = __import__("re").search(r"PT(\d+)M([\d.].+)S", c or "")
        mins = float(m.group(1)) + float(m.group(2)) / 60 if m else 0.0
        clocks.append((gid, i, c, mins))
        if P.blank(a.get("actionType")) in ("Made Shot", "Missed Shot"):
            x, y = P.feet(a.get("xLegacy")), P.feet(a.get("yLegacy"))
            geo.append((gid, i, x, y, P.distance(x, y), P.angle(x, y)))
        typed.append((gid, i, aid, _type(a), pts[(gid, i)]))
    same(plays.action_ids(spark, d), ids)
    same(plays.event_types(spark, d), types)
    same(plays.clock_minutes(spark, d), clocks)
    same(plays.shot_geometry(spark, d), geo)
    same(plays.typed_play_points(spark, d), typed)


def test_event_records(spark, d):
    pts = P.play_points(d)
    want = defaultdict(list)
    for gid, i, a in P.actions(d):
        pl = P.players_of(d, gid, a)
        kind = P.blank(a.get("actionType"))
        sub = P.blank(a.get("subType"))
        made = pts[(gid, i)] > 0
        m = __import__("re").search("STEAL|BLOCK", P.blank(a.get("description")) or "")
        marker = m.group(0) if m else None
        want["participants"].append((gid, i, a.get("actionNumber"), pl))
        if kind in ("Made Shot", "Missed Shot"):
            x, y = P.feet(a.get("xLegacy")), P.feet(a.get("yLegacy"))
            want["shot"].append((gid, i, a.get("shotValue"), made, sub, x, y, P.distance(x, y), P.angle(x, y), P.p(pl, 0), P.p(pl, 1)))
        if kind == "Free Throw":
            f = __import__("re").search(r"(\d) of (\d)", sub or "")
            want["ft"].append((gid, i, int(f.group(1)) if f else None, int(f.group(2)) if f else None, made))
        if kind is None and marker == "BLOCK":
            want["block"].append((gid, i, P.p(pl, 2), P.p(pl, 0)))
        if kind is None and marker == "STEAL":
            want["steal"].append((gid, i, P.p(pl, 1), P.p(pl, 0)))
        if kind in ("Foul", "Violation"):
            want["foul"].append((gid, i, P.p(pl, 0), P.p(pl, 1), kind))
        if kind == "Jump Ball":
            want["jump"].append((gid, i, (P.p(pl, 0), P.p(pl, 1)), P.p(pl, 2)))
        if kind == "Rebound":
            want["rebound"].append((gid, i, P.p(pl, 0), None))
        if kind == "Substitution":
            want["sub"].append((gid, i, P.p(pl, 1), P.p(pl, 0)))
        if kind == "Turnover":
            want["turnover"].append((gid, i, P.p(pl, 0), P.p(pl, 1), sub))
    same(plays.action_participants(spark, d), want["participants"])
    same(plays.shot_events(spark, d), want["shot"])
    same(plays.free_throw_events(spark, d), want["ft"])
    same(plays.block_events(spark, d), want["block"])
    same(plays.steal_events(spark, d), want["steal"])
    same(plays.foul_events(spark, d), want["foul"])
    same(plays.jump_ball_events(spark, d), want["jump"])
    same(plays.rebound_events(spark, d), want["rebound"])
    same(plays.substitution_events(spark, d), want["sub"])
    same(plays.turnover_events(spark, d), want["turnover"])


def test_recent_game_plays_picks_newest_games_with_play_by_play(spark, d):
    with_pbp = {v["game"]["gameId"] for _, (r, v) in P.current(d, "playbyplayv3").items()}
    rows = [((None if g[1] is None else dt.date.fromisoformat(g[1])), g[5]) for g in P.games(d) if g[5] in with_pbp]
    rows = sorted(set(rows), key=lambda r: (r[0] is not None, -(r[0].toordinal() if r[0] else 0), r[1]))
    chosen = {gid for _, gid in rows[:30]}
    got = plays.recent_game_plays(spark, d)
    assert {r["game_id"] for r in got.select("game_id").distinct().collect()} == chosen
    want_rows = sum(1 for gid, _, _ in P.actions(d) if gid in chosen)
    assert got.count() == want_rows


def test_plays_by_season_partitions_by_catalogue_season(spark, data_root, scratch):
    d = f"{data_root}/sf0.01"
    seasons = {}
    for g in P.games(d):
        seasons[g[5]] = min(seasons.get(g[5], g[6]), g[6])
    written = plays.write_plays_by_season(spark, d, f"{scratch}/plays")
    got = {(r["game_id"], r["season"]) for r in written.select("game_id", "season").distinct().collect()}
    games_with_plays = {gid for gid, _, _ in P.actions(d)}
    assert got == {(gid, seasons.get(gid)) for gid in games_with_plays}
    assert written.count() == len(P.actions(d))


def test_hourly_fetch_stats(spark, data_root, scratch):
    from playframe.streaming import monitoring

    d = f"{data_root}/sf0.01"
    stats = defaultdict(lambda: [0, 0, 0])
    for r in P.table(d, "api_responses"):
        hour = r["fetched_at"].replace(minute=0, second=0, microsecond=0, tzinfo=None)
        s = stats[(hour, r["endpoint"], r["status_code"])]
        s[0] += 1
        if r["body"] is not None:
            n = len(r["body"].encode("utf-8"))
            s[1] += n
            s[2] = max(s[2], n)
    got = monitoring.run_hourly_fetch_stats(spark, d, scratch)
    got = got.select(F.col("hour").cast("string").alias("hour"), "endpoint", "status_code", "fetches", "body_bytes", "max_body_bytes")
    same(got, [(str(h), e, c, *v) for (h, e, c), v in stats.items()])
