"""Ingestion and error cases (all bodies made up for the test)."""

import pytest
from pyspark.errors import PySparkException

from playframe.plans import games, plays
from tests.conftest import records, tabular

HEAD = ["PERSON_ID", "FIRST_NAME", "WEIGHT"]


def test_missing_envelope_fails_the_job(spark, store):
    store.add("playbyplayv3", "G1", {"error": "x"})
    root = store.write()
    with pytest.raises(PySparkException):
        plays.raw_pbp_v3(spark, root).collect()


def test_repeated_v2_event_number_fails(spark, store):
    store.add("playbyplayv3", "G1", records("G1", [{"actionNumber": 1, "actionType": "Rebound"}]))
    store.add("playbyplayv2", "G1", tabular(["GAME_ID", "EVENTNUM", "PLAYER1_ID", "PLAYER2_ID", "PLAYER3_ID"],
                                            [["G1", 1, 5, 0, 0], ["G1", 1, 6, 0, 0]]))
    root = store.write()
    with pytest.raises(PySparkException):
        plays.action_participants(spark, root).collect()


def test_junk_score_fails(spark, store):
    store.add("playbyplayv3", "G1", records("G1", [{"actionNumber": 1, "scoreHome": "abc", "scoreAway": "0"}]))
    root = store.write()
    with pytest.raises(PySparkException):
        plays.play_scores(spark, root).collect()


def test_latest_usable_fetch_wins_ties_to_highest_id(spark, store):
    a = store.add("playbyplayv3", "G1", records("G1", [{"actionNumber": 1}]), minutes=10)
    b = store.add("playbyplayv3", "G1", records("G1", [{"actionNumber": 1}, {"actionNumber": 2}]), minutes=9)
    store.add("playbyplayv3", "G1", "<html>", minutes=100)
    root = store.write()
    # b was added second, so its fetch time (minutes + id) equals a's; the higher id wins.
    assert b > a
    assert plays.raw_pbp_v3(spark, root).count() == 2
