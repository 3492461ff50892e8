"""Possessions, rebounds, winning chances, lineups and likeness against plain versions of their rules."""

import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from playframe.plans import flow, lineups, similarity
from tests import plain as P
from tests.test_plain_versions import same


@pytest.fixture(params=["sf0.01", "odd"])
def d(request, data_root):
    return f"{data_root}/{request.param}"


def games(d):
    """Each game's actions with both scores carried forward and the points of every action."""
    for _, v in P.current(d, "playbyplayv3").values():
        home = away = before = None
        out = []
        for i, a in enumerate(v["game"]["actions"]):
            old = (home, away)
            home = int(P.blank(a.get("scoreHome")) or -1) if P.blank(a.get("scoreHome")) else home
            away = int(P.blank(a.get("scoreAway")) or -1) if P.blank(a.get("scoreAway")) else away
            points = sum(n - o for n, o in zip((home, away), old) if n is not None and o is not None)
            out.append((i, a, home, away, points))
        yield v["game"]["gameId"], out


def test_possessions(spark, d):
    want = []
    for game, actions in games(d):
        runs, owners = [], {}
        for i, a, _, _, points in actions:
            period = a.get("period")
            owners[period] = a.get("possession") or owners.get(period)
            if owners[period] is None:
                continue
            if not runs or runs[-1][:2] != [period, owners[period]]:
                runs.append([period, owners[period], i, 0, 0, None])
            run = runs[-1]
            run[3] += 1
            run[4] += points
            run[5] = P.blank(a.get("actionType")) or run[5]
        want += [(game, n, *run) for n, run in enumerate(runs, 1)]
    same(flow.possession_log(spark, d), want)


def test_rebound_labels(spark, d):
    want = []
    for game, actions in games(d):
        cause = None
        for i, a, *_ in actions:
            kind, team = P.blank(a.get("actionType")), a.get("teamId") or None
            marker = re.search("STEAL|BLOCK", a.get("description") or "")
            if kind == "Rebound":
                label = None
                if cause and team and cause[0]:
                    label = "offensive" if (team == cause[0]) != cause[1] else "defensive"
                want.append((game, i, team, label))
            if kind in ("Made Shot", "Missed Shot", "Free Throw"):
                cause = (team, False)
            elif kind is None and marker and marker[0] == "BLOCK":
                cause = (team, True)
    assert {w[3] for w in want} >= {"offensive", "defensive"}
    same(flow.team_rebound_labels(spark, d), want)


def test_win_shares(spark, d):
    tally = defaultdict(lambda: [0, 0])
    for _, actions in games(d):
        if not actions:
            continue
        _, last, home, away, _ = actions[-1]
        over = last.get("actionType") == "period" and last.get("subType") == "end" and last["period"] >= 4
        if not over or home == away:
            continue
        margins = {}
        for _, a, h, w, _ in actions:
            clock = re.fullmatch(r"PT(\d+)M[\d.]+S", a.get("clock") or "")
            if clock and h is not None and w is not None:
                margins[a["period"], int(clock[1])] = h - w
        for (period, minute), margin in margins.items():
            tally[period, minute, margin][0] += 1
            tally[period, minute, margin][1] += home > away
    same(flow.win_probability(spark, d), [(*k, n, won, won / n) for k, (n, won) in tally.items()])


def test_lineup_ratings_second_by_second(spark, d):
    """Walks every second of every period, unlike the job, which adds up whole stretches."""
    stored = defaultdict(dict)
    for x in P.table(d, "period_lineups"):
        stored[x["game_id"]][x["period"], x["team_id"]] = x
    tally = defaultdict(lambda: [0, 0, 0])
    names = ["EVENTMSGTYPE", "PERIOD", "PCTIMESTRING", "SCORE", "PLAYER1_ID", "PLAYER1_TEAM_ID", "PLAYER2_ID"]
    for game, (_, v) in P.current(d, "playbyplayv2").items():
        rows, before = defaultdict(list), 0
        for r in P.rows_of(v, names):
            minutes, seconds = r["PCTIMESTRING"].split(":")
            rise = 0
            if r["SCORE"]:
                total = sum(int(x) for x in r["SCORE"].split("-"))
                rise, before = total - before, total
            rows[int(r["PERIOD"])].append((60 * int(minutes) + int(seconds), rise, r))
        for (period, team), lineup in stored[game].items():
            todo, court = list(rows[period]), set(lineup["starters"])
            if not todo:
                continue
            for clock in range(lineup["length_s"], min(t for t, *_ in todo) - 1, -1):
                while todo and todo[0][0] >= clock:
                    _, rise, r = todo.pop(0)
                    own = int(r["PLAYER1_TEAM_ID"] or 0) == team
                    tally[team, tuple(sorted(court))][1 if own else 2] += rise
                    if r["EVENTMSGTYPE"] == "8" and own:
                        court = court - {int(r["PLAYER1_ID"])} | {int(r["PLAYER2_ID"])}
                if todo:
                    tally[team, tuple(sorted(court))][0] += 1
    got = lineups.lineup_ratings(spark, d)
    same(got, [(*k, *v) for k, v in tally.items() if any(v)])
    totals = got.agg(F.sum("points_for"), F.sum("points_against")).first()
    assert totals[0] == totals[1] > 0


@pytest.mark.parametrize("block", [16_384, 7])
def test_similar_players_are_the_nearest(spark, d, block):
    profiles = defaultdict(Counter)
    for _, v in P.current(d, "playbyplayv2").values():
        for r in P.rows_of(v, ["EVENTMSGTYPE", "PLAYER1_ID", "PLAYER2_ID", "PLAYER3_ID"]):
            for k in (1, 2, 3):
                if int(r[f"PLAYER{k}_ID"] or 0):
                    profiles[int(r[f"PLAYER{k}_ID"])][r["EVENTMSGTYPE"], k] += 1

    def cosine(a, b):
        return sum(n * b[k] for k, n in a.items()) / (sum(n * n for n in a.values()) * sum(n * n for n in b.values())) ** 0.5

    got = defaultdict(list)
    for r in similarity.most_similar(similarity.player_profiles(spark, d), 10, block).orderBy("rank").collect():
        got[r["player_id"]].append((r["other_id"], r["similarity"]))
    assert set(got) == set(profiles)
    for player, near in got.items():
        best = sorted((cosine(profiles[player], p) for q, p in profiles.items() if q != player), reverse=True)[:10]
        assert player not in dict(near) and len(dict(near)) == len(best)
        assert [s for _, s in near] == pytest.approx(best, abs=1e-9)
        assert all(s == pytest.approx(cosine(profiles[player], profiles[q]), abs=1e-9) for q, s in near)
