"""Golden history: staging, deltas, rates, marts, reports and incremental merge."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clipstats.operators import analytics, marts, quality, staging
from clipstats.plans import refresh
from clipstats.plans.layers import layers_from_raw

from helpers import GOLDEN, GOLDEN_LATER, golden_raw, payload, raw_rows


def by_key(df, *cols):
    return {(r["video_id"], r["snapshot_date"].isoformat()): tuple(r[c] for c in cols) for r in df.collect()}


def test_deltas_and_rates(spark):
    lay = layers_from_raw(golden_raw(spark))
    got = by_key(lay.metrics, "daily_views", "daily_likes", "daily_comments", "engagement_rate_pct")
    assert got == {
        ("v1", "2026-09-01"): (0, 0, 0, Decimal("12.0000")),
        ("v1", "2026-09-02"): (50, 2, 1, Decimal("10.0000")),
        ("v1", "2026-09-03"): (0, 0, 1, Decimal("13.3333")),
        ("v1", "2026-09-06"): (520, 8, 0, Decimal("3.5938")),
        ("v2", "2026-09-05"): (0, 0, 0, None),
        ("v2", "2026-09-06"): (128, 0, 0, Decimal("0.7813")),
    }


def test_marts_and_key(spark):
    lay = layers_from_raw(golden_raw(spark))
    fact = lay.fact("2026-09-07 06:00:00")
    assert fact.count() == 6
    assert lay.dim_videos.count() == 2
    titles = sorted((r["channel_id"], r["channel_title"]) for r in lay.dim_channels.collect())
    assert titles == [("c1", "Alpha"), ("c1", "Alpha HD"), ("c2", "Beta")]
    key = fact.filter((F.col("video_id") == "v1") & (F.col("snapshot_date") == "2026-09-06")).first()
    assert key["performance_pk"] == "a1583c38736242447179ea959ba78143"
    videos = {r["video_id"]: (r["video_title"], r["metadata_last_updated_date"]) for r in lay.dim_videos.collect()}
    assert videos["v1"][1] == dt.date(2026, 9, 6)


def test_channel_engagement_fans_out_renamed_channel(spark):
    lay = layers_from_raw(golden_raw(spark))
    rows = analytics.channel_engagement(lay.fact(), lay.dim_channels).collect()
    got = {r["channel_title"]: (r["active_videos"], r["total_daily_views"], r["avg_engagement_rate_pct"],
                                r["total_channel_views"]) for r in rows}
    assert got == {
        "Alpha": (1, 520, Decimal("3.594"), 640),
        "Alpha HD": (1, 520, Decimal("3.594"), 640),
        "Beta": (1, 128, Decimal("0.781"), 128),
    }
    assert [r["channel_title"] for r in rows][-1] == "Beta"


def test_top_videos_tie_break(spark):
    lay = layers_from_raw(golden_raw(spark))
    top = analytics.top_videos_by_velocity(lay.fact(), lay.dim_videos, lay.dim_channels).collect()
    assert [(r["rank"], r["video_id"], r["channel_title"]) for r in top] == [
        (1, "v1", "Alpha"), (2, "v1", "Alpha HD"), (3, "v2", "Beta"),
    ]


def test_incremental_merge_keeps_old_rows_and_converges(spark, scratch):
    root = f"{scratch}/marts"
    raw = golden_raw(spark)
    refresh.refresh_marts(spark, raw, root, "2026-09-07 05:00:00", full_refresh=True)
    later = golden_raw(spark, GOLDEN_LATER, start=dt.datetime(2026, 9, 11, 3, 0))
    all_raw = raw.unionByName(later)
    fact = refresh.refresh_marts(spark, all_raw, root, "2026-09-07 06:00:00")
    got = by_key(fact, "daily_views", "cumulative_views", "engagement_rate_pct")
    assert len(got) == 8
    assert got[("v1", "2026-09-03")][1] == 120  # before the cutoff: kept as it was
    assert got[("v1", "2026-09-06")][0] == 440
    assert got[("v2", "2026-09-04")] == (0, 50, Decimal("2.0000"))
    assert got[("v2", "2026-09-07")] == (2, 130, Decimal("0.7692"))
    cols = ["video_id", "snapshot_date", "daily_views", "cumulative_views", "engagement_rate_pct"]
    before = sorted(fact.select(*cols).collect())
    again = refresh.refresh_marts(spark, all_raw, root, "2026-09-07 07:00:00")
    assert sorted(again.select(*cols).collect()) == before


def test_merge_upsert_is_idempotent_and_null_safe(spark):
    target = spark.createDataFrame([("a", 1), ("b", 2), (None, 3)], "video_id string, v int")
    source = spark.createDataFrame([("b", 20), (None, 30), ("c", 40)], "video_id string, v int")
    once = marts.merge_upsert(target, source, ["video_id"])
    twice = marts.merge_upsert(once, source, ["video_id"])
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)
    assert sorted((r[0] or "", r[1]) for r in once.collect()) == [("", 30), ("a", 1), ("b", 20), ("c", 40)]


def test_reappending_rows_never_changes_staging(spark):
    raw = golden_raw(spark)
    once = layers_from_raw(raw).staged
    twice = layers_from_raw(raw.unionByName(raw)).staged
    assert sorted(once.collect(), key=str) == sorted(twice.collect(), key=str)


def test_tie_on_ingested_at_goes_to_later_extraction(spark):
    at = dt.datetime(2026, 9, 10, 3, 0)
    first = payload("v9", "c9", "T", "2026-09-01", 10, 0, 0, extracted_at="2026-09-01T02:00:00+00:00")
    second = payload("v9", "c9", "T", "2026-09-01", 20, 0, 0, extracted_at="2026-09-01T05:00:00+00:00")
    raw = spark.createDataFrame(
        [(first, dt.date(2026, 9, 1), at, "f"), (second, dt.date(2026, 9, 1), at, "f")],
        "raw_payload string, execution_date date, ingested_at timestamp_ntz, source_file string",
    )
    assert layers_from_raw(raw).staged.first()["view_count"] == 20


def test_parsing_edge_cases(spark):
    big = payload("v1", "c1", "T", "2026-09-01", 3_000_000_000, "7", None, published_at="2026-05-03T14:22:10+05:00")
    parsed = staging.parse_snapshots(raw_rows(spark, [(big, "2026-09-01")])).first()
    assert parsed["view_count"] == 3_000_000_000
    assert parsed["like_count"] == 7 and parsed["comment_count"] == 0
    assert parsed["published_at"] == dt.datetime(2026, 5, 3, 14, 22, 10)
    repeated = '{"video_id":"v1","view_count":1,"view_count":5,"snapshot_date":"2026-09-01"}'
    assert staging.parse_snapshots(raw_rows(spark, [(repeated, "2026-09-01")])).first()["view_count"] == 5


def test_non_integer_counter_fails(spark):
    bad = payload("v1", "c1", "T", "2026-09-01", "abc", 1, 1)
    with pytest.raises(Exception):
        staging.parse_snapshots(raw_rows(spark, [(bad, "2026-09-01")])).collect()


def test_quality_checks_fire_on_corrupted_fact(spark):
    lay = layers_from_raw(golden_raw(spark))
    fact = lay.fact()
    dup = fact.limit(1)
    orphan = fact.limit(1).withColumn("video_id", F.lit("zz")).withColumn("channel_id", F.lit("cz"))
    negative = fact.limit(1).withColumn("daily_views", F.lit(-1).cast("bigint"))
    future = fact.limit(1).withColumn("snapshot_date", F.lit("2030-01-01").cast("date"))
    nulls = fact.limit(1).withColumn("channel_id", F.lit(None).cast("string"))
    bad = fact.unionByName(dup).unionByName(orphan).unionByName(negative).unionByName(future).unionByName(nulls)
    report = {r["test_name"]: r["failures"] for r in
              quality.quality_report(bad, lay.dim_videos, lay.dim_channels, "2026-09-30").collect()}
    assert len(report) == 9
    for name in ["unique_performance_pk", "not_null_channel_id", "relationships_video_id",
                 "relationships_channel_id", "assert_positive_views", "assert_snapshot_date_not_future"]:
        assert report[name] > 0, name
    assert report["not_null_video_id"] == 0
    clean = quality.quality_report(fact, lay.dim_videos, lay.dim_channels, "2026-09-30").collect()
    assert all(r["status"] == "pass" for r in clean)
    with pytest.raises(quality.QualityGateFailed):
        quality.enforce(quality.quality_report(bad, lay.dim_videos, lay.dim_channels, "2026-09-30"))


def test_freshness_limits_are_exclusive(spark):
    raw = golden_raw(spark)
    newest = max(r["ingested_at"] for r in raw.collect())
    for hours, status in [(24, "pass"), (25, "warn"), (48, "warn"), (49, "error")]:
        now = (newest + dt.timedelta(hours=hours)).strftime("%Y-%m-%d %H:%M:%S")
        assert quality.source_freshness(raw, now).first()["status"] == status
    empty = raw.limit(0)
    assert quality.source_freshness(empty, "2026-09-10 00:00:00").first()["status"] == "error"


def test_golden_rows_are_the_documented_ones():
    assert len(GOLDEN) == 7 and len(GOLDEN_LATER) == 3


def test_empty_target_is_a_first_build(spark, scratch):
    root = f"{scratch}/marts"
    raw = golden_raw(spark)
    empty = refresh.refresh_marts(spark, raw.limit(0), root, "2026-09-07 05:00:00", full_refresh=True)
    assert empty.count() == 0
    built = refresh.refresh_marts(spark, raw, root, "2026-09-07 06:00:00")
    assert business_rows(built) == business_rows(layers_from_raw(raw).fact())


def business_rows(df):
    return sorted(tuple(r) for r in df.select("video_id", "snapshot_date", "daily_views", "cumulative_views").collect())


def test_current_title_only_avoids_the_fan_out(spark):
    lay = layers_from_raw(golden_raw(spark))
    rows = analytics.channel_engagement(lay.fact(), lay.dim_channels, current_title_only=True).collect()
    assert {r["channel_title"]: r["total_daily_views"] for r in rows} == {"Alpha HD": 520, "Beta": 128}
    top = analytics.top_videos_by_velocity(lay.fact(), lay.dim_videos, lay.dim_channels, current_title_only=True)
    assert [(r["video_id"], r["channel_title"]) for r in top.collect()] == [("v1", "Alpha HD"), ("v2", "Beta")]
    assert analytics.star_join(lay.fact(), lay.dim_videos, lay.dim_channels, current_title_only=True).count() == 6


def test_reports_on_stored_marts_match_rebuilt_ones(spark, scratch):
    root = f"{scratch}/marts"
    raw = golden_raw(spark)
    refresh.refresh_marts(spark, raw, root, "2026-09-07 06:00:00", full_refresh=True)
    stored = analytics.top_videos_by_velocity(*refresh.stored_marts(spark, root)).collect()
    lay = layers_from_raw(raw)
    rebuilt = analytics.top_videos_by_velocity(lay.fact(), lay.dim_videos, lay.dim_channels).collect()
    assert stored == rebuilt
