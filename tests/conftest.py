import json
import os
import tempfile
from datetime import datetime, timedelta

import pytest
from pyspark.sql import SparkSession

from playframe import schemas


@pytest.fixture(scope="session")
def spark():
    builder = (
        SparkSession.builder.master("local[4]")
        .appName("playframe-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.ui.enabled", "false")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        session.conf.set("spark.checkpoint.dir", tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


T0 = datetime(2025, 7, 1, 12, 0, 0)


class Store:
    """Builds a folder of stored tables from rows made up for a test."""

    def __init__(self, spark, root):
        self.spark, self.root = spark, root
        self.api, self.season, self.requests = [], [], []
        self.next_id = 1

    def add(self, endpoint, key, body, status=200, minutes=0, table="api"):
        if body is not None and not isinstance(body, str):
            body = json.dumps(body)
        row = (self.next_id, endpoint, key, T0 + timedelta(minutes=minutes + self.next_id), status, body)
        self.next_id += 1
        (self.season if table == "season" else self.api).append(row)
        return row[0]

    def request(self, endpoint, key, minutes=0, by="backfill"):
        self.requests.append((endpoint, key, T0 + timedelta(minutes=minutes), by))

    def write(self, teams=(), players=(), lineups=()):
        s = self.spark
        s.createDataFrame(self.api, schemas.RESPONSES).write.parquet(f"{self.root}/api_responses.parquet")
        s.createDataFrame(self.season, schemas.RESPONSES).write.parquet(f"{self.root}/season_responses.parquet")
        s.createDataFrame(self.requests, schemas.FETCH_REQUESTS).write.parquet(f"{self.root}/fetch_requests.parquet")
        s.createDataFrame(list(teams), schemas.TEAMS).write.parquet(f"{self.root}/teams.parquet")
        s.createDataFrame(list(players), schemas.PLAYER_INDEX).write.parquet(f"{self.root}/player_index.parquet")
        s.createDataFrame(list(lineups), schemas.PERIOD_LINEUPS).write.parquet(f"{self.root}/period_lineups.parquet")
        return self.root


def tabular(headers, rows):
    return {"resultSets": [{"name": "R", "headers": headers, "rowSet": rows}]}


def records(game_id, actions):
    return {"game": {"gameId": game_id, "actions": actions}}


@pytest.fixture()
def store(spark, scratch):
    return Store(spark, scratch)
