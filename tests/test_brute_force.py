"""Jobs compared with plain-Python versions computed from the same stored tables."""

import json

import numpy as np
import pytest

from playframe.plans import games, ratings


def _current(spark, data_dir, table, endpoint):
    rows = spark.read.parquet(f"{data_dir}/{table}.parquet").where(f"endpoint = '{endpoint}'").collect()
    best = {}
    for r in rows:
        if r["status_code"] != 200 or r["body"] is None:
            continue
        try:
            body = json.loads(r["body"])
        except ValueError:
            continue
        if body is None:
            continue
        k = r["request_key"]
        if k not in best or (r["fetched_at"], r["response_id"]) > best[k][0]:
            best[k] = ((r["fetched_at"], r["response_id"]), body)
    return {k: v[1] for k, v in best.items()}


def _games(spark, data_dir):
    out = set()
    for body in _current(spark, data_dir, "season_responses", "leaguegamefinder").values():
        rs = body["resultSets"][0]
        h = {n: i for i, n in enumerate(rs["headers"])}
        for row in rs["rowSet"]:
            parts = (row[h["MATCHUP"]] or "").split(" ")
            wl = row[h["WL"]]
            if len(parts) > 1 and parts[1] == "vs." and wl in ("W", "L"):
                home, away = parts[0], parts[2] if len(parts) > 2 else None
                winner = home if wl == "W" else away
                out.add((row[h["GAME_DATE"]], home, away, winner, row[h["GAME_ID"]], int(row[h["SEASON_ID"]][-4:])))
    return out


def test_elo_matches_sequential_fold(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    rows = sorted((g for g in _games(spark, data_dir) if g[0] is not None and g[2] is not None),
                  key=lambda g: (g[0], g[4]))
    r, n = {}, {}
    for date, home, away, winner, gid, season in rows:
        rh, ra = r.get(home, 1500.0), r.get(away, 1500.0)
        e = 1 / (1 + 10 ** ((ra - rh) / 400))
        d = 20 * ((1.0 if winner == home else 0.0) - e)
        r[home], r[away] = rh + d, ra - d
        n[home], n[away] = n.get(home, 0) + 1, n.get(away, 0) + 1
    got = {x["team"]: (x["rating"], x["games"]) for x in ratings.team_elo(spark, data_dir).collect()}
    assert set(got) == set(r)
    for t in r:
        assert abs(got[t][0] - r[t]) < 1e-6 and got[t][1] == n[t]


def test_elo_in_several_steps_equals_one(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    one = {x["team"]: x["rating"] for x in ratings.team_elo(spark, data_dir).collect()}
    many = {x["team"]: x["rating"] for x in ratings.team_elo(spark, data_dir, games_per_step=500).collect()}
    assert one.keys() == many.keys() and all(abs(one[t] - many[t]) < 1e-9 for t in one)


def test_pagerank_power_iteration(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    g = _games(spark, data_dir)
    teams = sorted({t for x in g for t in (x[1], x[2]) if t is not None})
    ix = {t: i for i, t in enumerate(teams)}
    n = len(teams)
    m = np.zeros((n, n))
    for _, home, away, winner, _, _ in g:
        if home is None or away is None:
            continue
        loser = away if winner == home else home
        m[ix[winner], ix[loser]] += 1
    out = m.sum(axis=0)
    m[:, out > 0] /= out[out > 0]
    m[:, out == 0] = 1 / n
    r = np.full(n, 1 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * m @ r
    got = {x["team"]: x["rank"] for x in ratings.team_pagerank(spark, data_dir).collect()}
    assert abs(sum(got.values()) - 1) < 1e-9
    for t in teams:
        assert abs(got[t] - r[ix[t]]) < 1e-9
    with pytest.raises(RuntimeError, match="did not settle"):
        ratings.team_pagerank(spark, data_dir, max_iter=2)


def test_home_win_share_counts_distinct_rows(spark, data_root):
    data_dir = f"{data_root}/sf0.01"
    g = _games(spark, data_dir)
    per = {}
    for _, home, _, winner, _, season in g:
        n, w = per.get(season, (0, 0))
        per[season] = (n + 1, w + (winner == home))
    got = {r["season"]: (r["games"], r["home_wins"]) for r in games.home_win_share(spark, data_dir).collect()}
    assert got == per
