"""Tables of chosen games, players and years, and the run that builds and stores every table."""

import pytest
from pyspark.sql import functions as F

from playframe.plans import games, plays
from playframe.sources.keys import season_labels
from tests import plain as P
from tests.test_plain_versions import same


@pytest.fixture(params=["2000000", "0"], ids=["few keys", "many keys"])
def limit(spark, request):
    spark.conf.set("playframe.current.maxBroadcastKeys", request.param)
    yield
    spark.conf.unset("playframe.current.maxBroadcastKeys")


@pytest.fixture()
def d(data_root):
    return f"{data_root}/sf0.01"


def test_plays_of_games_requested_by_hand(spark, d, limit):
    asked = {r["request_key"] for r in P.table(d, "fetch_requests")
             if r["endpoint"] == "playbyplayv3" and r["requested_by"] == "manual"}
    whole = plays.plays_table(spark, d)
    want = whole.where(F.col("game_id").isin(*asked)).collect()
    assert 0 < len(want) < whole.count()
    same(plays.plays_for_games(spark, d), want)


def test_game_logs_of_chosen_years(spark, d, limit):
    labels = {f"{y}-{(y + 1) % 100:02d}" for y in range(1985, 2000)} | {str(y) for y in range(1985, 2000)}
    want = games.game_log_rows(spark, d).where(F.col("request_key").isin(*labels)).drop("request_key").collect()
    assert want
    same(games.game_logs_for_years(spark, d), want)


def test_season_labels(spark):
    years = spark.createDataFrame([(1983,), (1999,), (2009,)], "year int")
    same(season_labels(years), [(1983, "1983-84"), (1983, "1983"), (1999, "1999-00"), (1999, "1999"), (2009, "2009-10"), (2009, "2009")])
