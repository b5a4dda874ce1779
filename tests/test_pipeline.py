"""The extraction run and the scheduled day on small captured tables made up for the tests."""

import datetime as dt
import json
import os

import pytest

from clipstats.plans import pipeline
from clipstats.sources import landing


def video(vid, channel, views):
    return {"id": vid, "snippet": {"channelId": channel, "title": f"T {vid}", "channelTitle": "C",
                                   "publishedAt": "2026-09-01T00:00:00Z"},
            "statistics": {"viewCount": str(views), "likeCount": "1", "commentCount": "0"}}


def write_tables(spark, folder, channels, run_id=7, with_videos=True):
    day = dt.date(2026, 9, 6)
    at = dt.datetime(2026, 9, 6, 1)
    spark.createDataFrame([(c, f"name {c}", None) for c, _ in channels],
                          "channel_id string, name string, topic string").write.parquet(f"{folder}/channel_registry.parquet")
    responses = []
    for c, ok in channels:
        items = [{"id": c, "contentDetails": {"relatedPlaylists": {"uploads": "UU" + c[2:]}}}] if ok else []
        responses.append((c, at, json.dumps({"items": items})))
    spark.createDataFrame(responses, "channel_id string, fetched_at timestamp, response string").write.parquet(
        f"{folder}/channel_responses.parquet")
    pages = [(run_id, day, "UU" + c[2:], 1, at, json.dumps({"items": [{"contentDetails": {"videoId": f"{c}-v"}}]}))
             for c, _ in channels]
    spark.createDataFrame(
        pages, "run_id bigint, run_date date, playlist_id string, page_no int, fetched_at timestamp, response string"
    ).write.parquet(f"{folder}/playlist_pages.parquet")
    vids = [(run_id, day, c, 1, at, json.dumps({"items": [video(f"{c}-v", c, 10)] if with_videos else []}))
            for c, _ in channels]
    spark.createDataFrame(
        vids, "run_id bigint, run_date date, channel_id string, batch_no int, fetched_at timestamp, response string"
    ).write.parquet(f"{folder}/video_responses.parquet")


def test_non_strict_skips_unresolved_channel(spark, scratch):
    folder = f"{scratch}/tables"
    write_tables(spark, folder, [("UCaaa", True), ("UCbbb", False)])
    landed, summary, key = pipeline.extract_and_land_run(spark, folder, f"{scratch}/landing")
    assert [r["video_id"] for r in landed.collect()] == ["UCaaa-v"]
    assert key.endswith("raw/entity=videos/date=2026-09-06/payload_1788055200.json.gz")
    assert {r["channel_id"]: r["ids_discovered"] for r in summary.collect()} == {"UCaaa": 1}
    with pytest.raises(landing.LandingKeyExists):
        pipeline.extract_and_land_run(spark, folder, f"{scratch}/landing")


def test_strict_mode_fails_and_lands_nothing(spark, scratch):
    folder = f"{scratch}/tables"
    write_tables(spark, folder, [("UCaaa", True), ("UCbbb", False)])
    with pytest.raises(Exception):
        pipeline.extract_and_land_run(spark, folder, f"{scratch}/landing", strict=True)
    assert not os.path.exists(f"{scratch}/landing/raw")


def test_empty_run_lands_nothing(spark, scratch):
    folder = f"{scratch}/tables"
    write_tables(spark, folder, [("UCaaa", True)], with_videos=False)
    landed, _, key = pipeline.extract_and_land_run(spark, folder, f"{scratch}/landing")
    assert key is None and landed.count() == 0
    assert not os.path.exists(f"{scratch}/landing/raw")


def test_a_day_without_captured_pages_lands_and_fails_nothing(spark, scratch):
    folder = f"{scratch}/tables"
    write_tables(spark, folder, [("UCaaa", True)])
    none = f"{scratch}/none"
    for name in ("channel_registry", "channel_responses", "playlist_pages", "video_responses"):
        table = spark.read.parquet(f"{folder}/{name}.parquet")
        (table.limit(0) if name == "playlist_pages" else table).write.parquet(f"{none}/{name}.parquet")
    landed, summary, key = pipeline.extract_and_land_run(spark, none, f"{scratch}/landing")
    assert key is None and landed.isEmpty() and summary.isEmpty()
    assert pipeline.extract_and_land_run(spark, folder, f"{scratch}/landing", run_id=99)[2] is None
    report = pipeline.run_daily(spark, none, f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/marts").collect()
    assert [(r["stage"], r["status"], r["rows"]) for r in report] == [(name, "SUCCESS", 0) for name in ("extract_and_land", "refresh", "test")]
    assert not os.path.exists(f"{scratch}/landing/raw") and not os.path.exists(f"{scratch}/raw")


def test_run_daily_end_to_end_and_stop_at_first_failure(spark, scratch):
    folder = f"{scratch}/tables"
    write_tables(spark, folder, [("UCaaa", True), ("UCbbb", True)])
    report = pipeline.run_daily(spark, folder, f"{scratch}/landing", f"{scratch}/raw", f"{scratch}/marts",
                                today="2026-09-10")
    stages = {r["stage"]: (r["status"], r["rows"]) for r in report.collect()}
    assert stages["extract_and_land"] == ("SUCCESS", 2)
    assert stages["load"] == ("SUCCESS", 2)
    assert stages["refresh"] == ("SUCCESS", 2)
    assert stages["test"][0] == "SUCCESS"
    dated_early = pipeline.run_daily(spark, folder, f"{scratch}/landing3", f"{scratch}/raw3", f"{scratch}/marts3",
                                     today="2026-09-01")
    assert {r["stage"]: r["detail"] for r in dated_early.collect()}["test"] == "assert_snapshot_date_not_future"
    strict_folder = f"{scratch}/strict"
    write_tables(spark, strict_folder, [("UCaaa", True), ("UCbbb", False)])
    with pytest.raises(pipeline.StageFailed) as failed:
        pipeline.run_daily(spark, strict_folder, f"{scratch}/landing2", f"{scratch}/raw2", f"{scratch}/marts2",
                           strict=True)
    assert failed.value.stage == "extract_and_land"
    assert not os.path.exists(f"{scratch}/raw2")
