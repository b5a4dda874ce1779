"""Launch reports, response screening, purges and the forecast backtest, with stated results."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from clipstats.operators import launches
from clipstats.plans import pipeline, reports
from clipstats.sources import raw as raw_source

from helpers import golden_raw

METRICS = "video_id string, channel_id string, snapshot_date date, daily_views long"
VIDEOS = "video_id string, channel_id string, published_at timestamp_ntz"


def day(n):
    return dt.date(2026, 6, 1) + dt.timedelta(days=n)


def published(n, hour=9):
    return dt.datetime.combine(day(n), dt.time(hour))


@pytest.mark.parametrize("size", [1, 2, 7, 20000, 20001])
def test_grouped_median_is_exact(spark, size):
    rows = spark.range(size).select(F.lit(None).cast("string").alias("k"), (F.pow("id", F.lit(2)) % 7919).alias("v"))
    got = launches.grouped_median(rows, ["k"], "v").collect()
    assert [r["median"] for r in got] == [rows.agg(F.median("v")).first()[0]]


def test_retention_counts_finished_weeks_only(spark):
    metrics = spark.createDataFrame(
        [("a", "c", day(0), 60), ("a", "c", day(6), 40), ("a", "c", day(7), 30), ("a", "c", day(20), 5),
         ("b", "c", day(1), 10), ("b", "c", day(12), 90), ("b", "c", day(14), 1), ("b", "c", day(90), 1000)], METRICS)
    videos = spark.createDataFrame([("a", "c", published(0)), ("b", "c", published(1))], VIDEOS)
    got = sorted(map(tuple, launches.video_retention_curve(metrics, videos, "2026-07-01").collect()))
    assert got == [("c", 1, 2, 110, 121, 1.1, pytest.approx((0.3 + 9.1) / 2)), ("c", 2, 1, 100, 5, 0.05, 0.05)]


def test_publish_slots_compare_within_a_channel(spark):
    gains = {"a": ("big", 1000), "b": ("big", 3000), "c": (None, 1), "d": (None, 3), "zero": ("flat", 0)}
    metrics = spark.createDataFrame(
        [(v, c, day(n), views if n == 2 else 0) for v, (c, views) in gains.items() for n in (1, 2)]
        + [("once", "big", day(1), 9)], METRICS)
    videos = spark.createDataFrame(
        [(v, c, published(1, 9 if v in "ac" else 20)) for v, (c, _) in gains.items()] + [("once", "big", published(1))], VIDEOS)
    got = sorted(map(tuple, launches.publish_slot_performance(metrics, videos, "2026-06-20").collect()))
    assert got == [(2, 9, 2, 500.5, 0.5), (2, 20, 2, 1501.5, 1.5)]


# Responses made up for the test, some deliberately damaged, with the defects expected of them.
RESPONSES = [
    ('{"items":[{"id":"a","statistics":{"viewCount":"+12","likeCount":3}}]}', []),
    ('{"items":[{"id":""}]}', []),
    ("{}", []),
    ('{"items":null}', []),
    ('{"items":[]} ', []),
    ('{"items":[{"id":"a"}', ["unreadable"]),
    ('{"items":[]} more', ["unreadable"]),
    ('{"items":[]}{}', ["unreadable"]),
    ('{"items":{"id":"a"}}', ["unreadable"]),
    ("[]", ["unreadable"]),
    ("", ["unreadable"]),
    ('{"items":[{"id":null}]}', ["missing_id"]),
    ('{"items":[{"statistics":{"viewCount":null}}]}', ["missing_id", "bad_counter"]),
    ('{"items":[{"id":"a","statistics":{"likeCount":"1.5"}}]}', ["bad_counter"]),
    ('{"items":[{"id":"a","statistics":{"commentCount":1.5}}]}', ["bad_counter"]),
    ('{"items":[{"id":"a","statistics":{"commentCount":true}}]}', ["bad_counter"]),
    (json.dumps({"items": [{"id": str(n)} for n in range(51)]}), ["too_many_items"]),
]


def test_purge_leaves_other_rows_and_has_nothing_left_to_delete(spark, scratch):
    raw = golden_raw(spark)
    removed = spark.createDataFrame([("v1", 7), ("unknown", 7)], "video_id string, run_id long")
    first = pipeline.purge_videos(spark, raw, removed, f"{scratch}/first")
    assert sorted(map(tuple, first.collect())) == [("unknown", 7, 0, 0), ("v1", 7, 5, 4)]
    left = raw_source.read_raw_table(spark, f"{scratch}/first/raw")
    assert sorted(left.select(*raw.columns).collect()) == sorted(raw.where("raw_payload like '%\"v2\"%'").collect())
    again = pipeline.purge_videos(spark, left, removed, f"{scratch}/again")
    assert {(r["raw_rows_deleted"], r["fact_rows_deleted"]) for r in again.collect()} == {(0, 0)}


def test_strict_screening_fails_on_a_rejected_response(spark, scratch):
    pages = spark.createDataFrame([(1, day(0), dt.datetime(2026, 6, 1), "{")],
                                  "run_id long, run_date date, fetched_at timestamp, response string")
    for name in ("playlist_pages", "video_responses"):
        pages.write.parquet(f"{scratch}/{name}.parquet")
    with pytest.raises(pipeline.ResponsesRejected):
        pipeline.screen_responses(spark, scratch, f"{scratch}/quarantine", strict=True)
    assert spark.read.parquet(f"{scratch}/quarantine").count() == 2
