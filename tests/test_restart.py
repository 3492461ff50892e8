"""Jobs that write must give the same table when rerun or resumed after a stop."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from playframe.plans import merge, plays
from playframe.sources.tables import all_responses
from playframe.streaming import live, monitoring
from playframe.streaming.store import VersionedTable


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_merge_any_batching_and_rerun(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    responses = all_responses(spark, data_dir)
    by_month = merge.merge_by_month(spark, responses, f"{scratch}/a")
    whole = VersionedTable(spark, f"{scratch}/b", merge.CURRENT_SCHEMA)
    merge.merge_batch(whole, responses, "all")
    assert _rows(by_month) == _rows(whole.latest())
    # Rerunning every batch, or one again, commits nothing new.
    commits = VersionedTable(spark, f"{scratch}/a").commits().count()
    merge.merge_by_month(spark, responses, f"{scratch}/a")
    table = VersionedTable(spark, f"{scratch}/a", merge.CURRENT_SCHEMA)
    merge.merge_batch(table, responses, min(table.done_batches()))
    assert VersionedTable(spark, f"{scratch}/a").commits().count() == commits
    # Matches the current-response selection of the batch jobs.
    from playframe.sources.responses import current_responses

    expected = current_responses(responses).select("endpoint", "request_key", "response_id", "fetched_at")
    assert _rows(by_month) == _rows(expected)


def test_merge_takes_newer_rows_of_a_month_it_has_merged(spark, data_root, scratch):
    responses = all_responses(spark, f"{data_root}/sf0.01")
    middle = responses.agg(F.percentile("response_id", 0.5)).first()[0]
    merge.merge_by_month(spark, responses.where(F.col("response_id") <= middle), scratch)
    merged = merge.merge_by_month(spark, responses, scratch)
    from playframe.sources.responses import current_responses

    assert _rows(merged) == _rows(current_responses(responses).select("endpoint", "request_key", "response_id", "fetched_at"))


def test_plays_stream_stopped_before_its_commit_repeats_nothing(spark, data_root, scratch, monkeypatch):
    data_dir = f"{data_root}/sf0.001"

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(VersionedTable, "commit", stop)
        with pytest.raises(StreamingQueryException):
            live.run_plays_stream(spark, data_dir, scratch)
    again = live.run_plays_stream(spark, data_dir, scratch)
    key = ["game_id", "ordinal", "action_id", "type", "points"]
    assert _rows(again.select(*key)) == _rows(plays.plays_table(spark, data_dir).select(*key))


def test_hourly_stats_resume(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    first = _rows(monitoring.run_hourly_fetch_stats(spark, data_dir, scratch))
    again = _rows(monitoring.run_hourly_fetch_stats(spark, data_dir, scratch))
    assert first == again
    raw = spark.read.parquet(f"{data_dir}/api_responses.parquet")
    assert sum(r[3] for r in first) == raw.count()


def test_plays_stream_matches_plays_table(spark, data_root, scratch):
    data_dir = f"{data_root}/sf0.01"
    streamed = live.run_plays_stream(spark, data_dir, scratch).drop("v3_response_id", "v2_response_id")
    batch = plays.plays_table(spark, data_dir)
    key = [F.col("game_id"), F.col("ordinal")]
    assert streamed.count() == batch.count()
    cols = ["game_id", "ordinal", "action_id", "type", "points"]
    assert _rows(streamed.select(*cols).orderBy(*key)) == _rows(batch.select(*cols))


def test_newer_snapshot_replaces_a_games_plays(spark, scratch):
    import json
    from datetime import datetime

    from playframe import schemas

    def v3(gid, n, home):
        acts = [{"actionNumber": i + 1, "actionType": "Made Shot", "scoreHome": str(home * (i + 1)), "scoreAway": "0",
                 "shotValue": 2, "clock": "PT10M00.00S", "period": 1} for i in range(n)]
        return json.dumps({"game": {"gameId": gid, "actions": acts}})

    # Made-up fetches: G1 first with two actions, then again with three; G2 arrives late
    # with an older fetch time than G1's newer snapshot, and must still be kept.
    first = [(1, "playbyplayv3", "G1", datetime(2026, 6, 19, 20, 0), 200, v3("G1", 2, 2))]
    second = [
        (2, "playbyplayv3", "G1", datetime(2026, 6, 19, 20, 5), 200, v3("G1", 3, 2)),
        (3, "playbyplayv3", "G2", datetime(2026, 6, 19, 19, 0), 200, v3("G2", 1, 3)),
        (4, "playbyplayv3", "G1", datetime(2026, 6, 19, 19, 59), 200, v3("G1", 5, 2)),
    ]
    data = f"{scratch}/data"
    spark.createDataFrame(first, schemas.RESPONSES).coalesce(1).write.parquet(f"{data}/api_responses.parquet")
    spark.createDataFrame(second, schemas.RESPONSES).coalesce(1).write.mode("append").parquet(f"{data}/api_responses.parquet")
    out = f"{scratch}/out"
    got = live.run_plays_stream(spark, data, out, max_files_per_trigger=1)
    counts = {r["game_id"]: r["count"] for r in got.groupBy("game_id").count().collect()}
    assert counts == {"G1": 3, "G2": 1}
    assert {r["v3_response_id"] for r in got.collect()} == {2, 3}
    again = live.run_plays_stream(spark, data, out, max_files_per_trigger=1)
    assert _rows(again) == _rows(got)
    scores = live.run_live_game_scores(spark, data, f"{scratch}/scores", max_files_per_trigger=1)
    assert {(r["game_id"], r["actions"]) for r in scores.collect()} == {("G1", 3), ("G2", 1)}


def test_plays_stream_starts_with_failed_fetches(spark, scratch):
    from datetime import datetime

    from playframe import schemas

    # Made-up fetches: two failures, then a game.
    failed = [(1, "playbyplayv3", "G1", datetime(2026, 6, 19, 20, 0), 500, None), (2, "playbyplayv3", "G1", datetime(2026, 6, 19, 20, 1), 200, "<html>")]
    game = '{"game": {"gameId": "G1", "actions": [{"actionNumber": 1, "period": 1}]}}'
    data, out = f"{scratch}/data/api_responses.parquet", f"{scratch}/out"
    spark.createDataFrame(failed, schemas.RESPONSES).coalesce(1).write.parquet(data)
    assert live.run_plays_stream(spark, f"{scratch}/data", out).count() == 0
    spark.createDataFrame([(3, "playbyplayv3", "G1", datetime(2026, 6, 19, 20, 2), 200, game)], schemas.RESPONSES).coalesce(1).write.mode("append").parquet(data)
    assert [r["game_id"] for r in live.run_plays_stream(spark, f"{scratch}/data", out).collect()] == ["G1"]
