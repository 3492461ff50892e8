"""Records, runs, patterns, corrections, rolled-up box scores, sessions and player effects against plain versions."""

import datetime as dt
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from playframe import schemas
from playframe.plans import corrections, impact, runs, standings
from playframe.streaming import monitoring
from tests import plain as P
from tests.test_game_flow import games
from tests.test_plain_versions import same


@pytest.fixture(params=["sf0.01", "odd"])
def d(request, data_root):
    return f"{data_root}/{request.param}"


def test_record_at_tipoff(spark, d):
    rows = {g[1:] for g in P.games(d)}
    played = defaultdict(list)
    for date, home, away, winner, _, season in rows:
        for team in (home, away):
            played[season, team].append((date, winner == team))
    want = []
    for date, home, away, winner, game_id, season in rows:
        for team in (home, away):
            before = [won for day, won in played[season, team] if date and day and day < date]
            record = (sum(before), len(before) - sum(before)) if date else (None, None)
            if team is not None:
                want.append((game_id, team, season, dt.date.fromisoformat(date) if date else None, *record))
    same(standings.record_at_tipoff(spark, d), want)


def test_scoring_runs(spark, d):
    want = []
    for game, actions in games(d):
        steps, last = [], (None, None)
        for _, _, home, away, _ in actions:
            steps.append([n - o if n is not None and o is not None else 0 for n, o in zip((home, away), last)])
            last = (home, away)
        best = (0,)
        for low in range(len(steps)):
            scored = [0, 0]
            for high in range(low, len(steps)):
                scored = [s + x for s, x in zip(scored, steps[high])]
                margin = abs(scored[0] - scored[1])
                if margin:
                    best = max(best, (margin, low - high, -low, *scored))
        if best[0]:
            _, shortness, start, home, away = best
            row = ("home", home, away) if home > away else ("away", away, home)
            want.append((game, *row, -start, -start - shortness))
    same(runs.scoring_runs(spark, d), want)


def test_event_patterns(spark, d):
    found, baskets = Counter(), 0
    for _, actions in games(d):
        since = []
        for _, a, *_ in actions:
            kind = P.blank(a.get("actionType"))
            marker = re.search("STEAL|BLOCK", a.get("description") or "")
            kind = kind or (marker and marker[0].title())
            since.append((a.get("period"), kind, a.get("teamId")))
            if kind != "Made Shot":
                continue
            lead = [(k, t) for p, k, t in since[:-1] if p == a.get("period") and k]
            names = [(("own " if t == a.get("teamId") else "other ") if t else "") + k for k, t in lead]
            n = len(names)
            own = {(x,) for x in names} | {(names[i], names[j]) for i in range(n) for j in range(i + 1, n)}
            own |= {(names[i], names[j], names[k]) for i in range(n) for j in range(i + 1, n) for k in range(j + 1, n)}
            found.update(own)
            baskets += 1
            since = []
    same(runs.event_patterns(spark, d), [(p, n, n / baskets) for p, n in found.items() if 100 * n >= baskets])


def plain_versions(snapshots):
    """``snapshots``: per game, (time, actions) in order."""
    out = []
    for game, fetched in snapshots.items():
        shown = [{a["actionId"]: {k: v for k, v in a.items() if v is not None} for a in actions if a.get("actionId") is not None} for _, actions in fetched]
        for action in {i for s in shown for i in s}:
            versions, before = [], None
            for k, s in enumerate(shown):
                now = s.get(action)
                if now != before:
                    if before is not None:
                        versions[-1][1] = fetched[k][0]
                    if now is not None:
                        versions.append([fetched[k][0], None, now.get("description")])
                before = now
            if len(versions) > 1 or versions[-1][1]:
                out += [(game, action, n, *v) for n, v in enumerate(versions, 1)]
    return out


def test_corrected_actions(spark, d):
    snapshots = defaultdict(list)
    for r, v in sorted(P.usable_rows(d, ("api_responses",)), key=lambda x: (x[0]["fetched_at"], x[0]["response_id"])):
        if r["endpoint"] == "playbyplayv3":
            snapshots[r["request_key"]].append((r["fetched_at"].replace(tzinfo=None), v["game"]["actions"]))
    same(corrections.corrected_actions(spark, d), plain_versions(snapshots))


def test_versions_of_made_up_snapshots(spark, store):
    # Made-up snapshots: a field that changes its place, one that turns null, text in place of a number, an action that leaves and returns.
    fetched = [
        [{"actionId": 1, "x": 5, "description": "a"}, {"actionId": 2, "y": None}, {"actionId": 3, "x": 5}, {"actionId": None}],
        [{"description": "a", "x": 5, "actionId": 1}, {"actionId": 3, "x": "5"}, {"actionId": 4, "q": ["b", {"c": 1}]}],
        [{"actionId": 2}, {"actionId": 1, "x": 6}, {"actionId": 1, "x": 5, "description": "a"}, {"actionId": 3, "x": "5"}, {"actionId": 4, "q": ["b", {"c": 1}]}],
    ]
    for actions in fetched:
        store.add("playbyplayv3", "7", {"game": {"gameId": "7", "actions": actions}})
    store.add("playbyplayv3", "7", "{'game': 1}")
    times = [row[3] for row in store.api]
    got = corrections.corrected_actions(spark, store.write())
    same(got, plain_versions({"7": list(zip(times, fetched))}))
    assert {(r["action_id"], r["version"]) for r in got.collect()} == {(2, 1), (2, 2), (3, 1), (3, 2)}


def plain_sessions(rows):
    out = []
    for endpoint, at, status in sorted(rows):
        if not out or out[-1][0] != endpoint or at - out[-1][2] >= dt.timedelta(minutes=10):
            out.append([endpoint, at, at, 0, 0])
        out[-1][2:] = [at, out[-1][3] + 1, out[-1][4] + (status != 200)]
    return out


def test_fetch_sessions(spark, d):
    rows = [(r["endpoint"], r["fetched_at"].replace(tzinfo=None), r["status_code"]) for r in P.table(d, "api_responses")]
    same(monitoring.fetch_sessions(spark, d), plain_sessions(rows))


def test_late_fetches_join_sessions(spark, scratch):
    start = dt.datetime(2026, 6, 19, 20)
    seconds = [[0, 600, 1199.999999, 3000, 3000], [3900, 5000], [3450, 90]]
    rows, data = [], f"{scratch}/data"
    for batch in seconds:
        own = [(len(rows) + k, "made-up", "1", start + dt.timedelta(seconds=s), 200 if k else 500, None) for k, s in enumerate(batch)]
        rows += own
        spark.createDataFrame(own, schemas.RESPONSES).coalesce(1).write.mode("append").parquet(f"{data}/api_responses.parquet")
        # Each run resumes where the one before stopped.
        got = monitoring.run_fetch_sessions(spark, data, f"{scratch}/out", max_files_per_trigger=1)
        same(got, plain_sessions([(r[1], r[3], r[4]) for r in rows]))


def plain_matchups(d):
    lineups = defaultdict(dict)
    for r in sorted(P.table(d, "period_lineups"), key=lambda r: -r["lineup_id"]):
        lineups[r["game_id"], r["period"]][r["team_id"]] = r
    total = defaultdict(lambda: [0, 0])
    for game, (_, v) in P.current(d, "playbyplayv2").items():
        names = ["EVENTMSGTYPE", "PERIOD", "PCTIMESTRING", "SCORE", "PLAYER1_ID", "PLAYER1_TEAM_ID", "PLAYER2_ID"]
        score, periods = 0, defaultdict(list)
        for row in P.rows_of(v, names):
            team, gain = P.to_int(row["PLAYER1_TEAM_ID"]), 0
            if P.blank(row["SCORE"]):
                now = sum(int(x) for x in row["SCORE"].split("-"))
                score, gain = now, now - score
            minutes, _, seconds = (row["PCTIMESTRING"] or "").partition(":")
            periods[P.to_int(row["PERIOD"])].append((row, team, gain, int(minutes) * 60 + int(seconds) if seconds else None))
        for period, rows in periods.items():
            start = lineups.get((game, period), {})
            if len(start) != 2:
                continue
            court = {t: set(r["starters"]) for t, r in start.items()}
            clock, (a, b) = next(iter(start.values()))["length_s"], sorted(court)
            key = lambda: (a, frozenset(court[a]), b, frozenset(court[b]))
            for row, team, gain, at in rows:
                if row["EVENTMSGTYPE"] == "8" and team in court:
                    if at is not None:
                        total[key()][0] += clock - at
                        clock = at
                    court[team] -= {P.to_int(row["PLAYER1_ID"])}
                    court[team] |= {P.to_int(row["PLAYER2_ID"]) or 0} - {0}
                if team in court:
                    total[key()][1] += gain if team == a else -gain
            total[key()][0] += clock - min(at for *_, at in rows if at is not None)
    return {k: v for k, v in total.items() if v[0] > 0}


def test_adjusted_plus_minus(spark, d):
    found = plain_matchups(d)
    players = sorted({p for _, a, _, b in found for p in a | b})
    rows = np.array([[(p in a) - (p in b) for p in players] for _, a, _, b in found], float)
    minutes, margin = (np.array([v[k] for v in found.values()], float) for k in (0, 1))
    minutes /= 60
    system = rows.T @ (rows * minutes[:, None]) + 1000 * np.eye(len(players))
    effects = np.linalg.solve(system, rows.T @ (48 * margin))
    got = {r["player_id"]: r["effect"] for r in impact.adjusted_plus_minus(spark, d).collect()}
    assert sorted(got) == players
    assert np.allclose([got[p] for p in players], effects, atol=1e-8)


def test_effects_without_matchups(spark):
    assert impact.fitted_effects(spark.createDataFrame([], impact.MATCHUPS)).count() == 0
