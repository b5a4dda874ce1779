"""Reports over stored marts and gapless series, on small tables with stated results."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from clipstats.operators import analytics, monitoring
from clipstats.plans import reports, streams
from clipstats.sources import landing
from clipstats.streaming import ingest

from helpers import data_dir, raw_rows


def day(n):
    return dt.date(2026, 9, n)


def test_stored_channel_report(spark):
    fact = spark.createDataFrame(
        [("a", "c1", day(2), 5, 50, "1.0000"), ("b", "c1", day(2), 9, 90, "2.0005"), ("x", "c1", day(2), 99, 100, None),
         ("a", "c1", day(1), 500, 45, "9.0000"), ("d", "c2", day(2), 7, 70, None)],
        "video_id string, channel_id string, snapshot_date date, daily_views long, cumulative_views long, rate string",
    ).withColumn("engagement_rate_pct", F.col("rate").cast("decimal(29,4)"))
    channels = spark.createDataFrame([("c1", "One"), ("c1", "Uno"), ("c3", "Three")], "channel_id string, channel_title string")
    videos = spark.createDataFrame([("a", "A"), ("b", "B2"), ("b", "B1")], "video_id string, video_title string")
    rows = {r["channel_title"]: r for r in analytics.stored_channel_report(fact, channels, videos).collect()}
    assert set(rows) == {"One", "Uno"}
    one = rows["One"]
    assert (one["active_videos"], one["total_daily_views"], one["total_channel_views"]) == (3, 113, 240)
    assert str(one["avg_engagement_rate_pct"]) == "1.500"
    assert (one["top_video_id"], one["top_video_title"], one["top_daily_views"]) == ("b", "B1", 9)


def test_calendar_spreads_gains_over_missed_days(spark):
    metrics = spark.createDataFrame(
        [("v", "c", day(1), 10), ("v", "c", day(4), 30), ("v", "c", day(20), 7), (None, "c", day(1), 3)],
        "video_id string, channel_id string, snapshot_date date, daily_views long",
    )
    got = sorted((r["calendar_date"].day, r["observed"], r["estimated_daily_views"])
                 for r in analytics.calendar_daily_views(metrics, "2026-09-10").collect())
    assert got == [(1, True, 10.0), (2, False, 10.0), (3, False, 10.0), (4, True, 10.0)]


def test_momentum_waits_for_two_tracked_weeks(spark):
    rollup = spark.createDataFrame([("c", day(n), 10 if n <= 7 else 20) for n in range(1, 16)],
                                   "channel_id string, snapshot_date date, daily_views long")
    growth = {r["snapshot_date"].day: r["growth"] for r in analytics.channel_momentum(rollup).collect()}
    assert all(growth[n] is None for n in range(1, 14))
    assert growth[14] == 1.0 and growth[15] == pytest.approx(140 / 80 - 1)


def test_manifest_counts_the_first_load(spark):
    raw = raw_rows(spark, [("{}", "2026-09-01"), ('{"a":1}', "2026-09-01")])
    name, early = raw.first()["source_file"], raw.first()["ingested_at"]
    again = raw.withColumn("source_file", F.lit(name)).withColumn("ingested_at", F.lit(early + dt.timedelta(hours=1)))
    row = monitoring.landing_manifest(raw.where(F.col("source_file") == name).union(again)).first()
    assert (row["records_count"], row["loads"], row["first_loaded_at"]) == (1, 2, early)


@pytest.mark.parametrize("name", ["streaming_dedupe_snapshots", "streaming_hourly_loads", "streaming_load_sessions"])
def test_streams_read_a_raw_table_of_many_files(spark, scratch, name):
    whole = data_dir("sf0.001")
    spark.read.parquet(os.path.join(whole, "raw_video_snapshots.parquet")).repartition(4).write.parquet(
        os.path.join(scratch, "raw_video_snapshots.parquet")
    )
    job = getattr(streams, name)
    assert sorted(map(str, job(spark, scratch).collect())) == sorted(map(str, job(spark, whole).collect()))


def test_first_loads_survive_restarts_and_late_order(spark, scratch):
    table, early = os.path.join(scratch, "raw_video_snapshots.parquet"), dt.datetime(2026, 9, 2)
    schema = "raw_payload string, execution_date date, ingested_at timestamp_ntz, source_file string"

    def arrive(*rows):
        spark.createDataFrame([(p, day(1), early + dt.timedelta(hours=h), f) for p, h, f in rows], schema).coalesce(1).write.mode("append").parquet(table)

    def load():
        stream = ingest.raw_stream(spark, scratch, max_files_per_trigger=1)
        loaded = ingest.load_first_loads_once(spark, stream, f"{scratch}/out", f"{scratch}/checkpoint")
        return sorted((r["source_file"], r["raw_payload"], r["first_ingested_at"].hour) for r in loaded.collect())

    arrive(("a", 5, "f"), ("a", 5, "f"), ("b", 6, "f"))
    assert load() == load() == [("f", "a", 5)]
    arrive(("a", 5, "f"), ("c", 5, "f"), ("d", 7, "f"), ("x", 8, "g"))
    assert load() == [("f", "a", 5), ("f", "c", 5), ("g", "x", 8)]
    arrive(("y", 2, "g"))
    assert load() == [("f", "a", 5), ("f", "c", 5), ("g", "y", 2)]


def test_landed_records_keep_their_text(spark, scratch):
    records = ['{"a": 1.10, "t": "},{"}', '{"a":1e3}']
    assert landing.array_elements(f" [ {records[0]} , {records[1]} ] ") == records
    assert landing.array_elements("[ ]") == []
    lines = spark.createDataFrame([(f"[{','.join(records)}]", "f"), (f"[{records[0]}]", "f")], "value string, _file string")
    assert sorted(r["raw_payload"] for r in landing.parse_arrays(lines).collect()) == sorted([*records, records[0]])
    for damaged in ('{"a":1}', '[{"a":1}', '[{"a":1},]', '[{"a":1}] x'):
        with pytest.raises(ValueError):
            landing.array_elements(damaged)


def test_reports_write_nothing(spark):
    before = spark.sparkContext.getCheckpointDir()
    files = sum(len(f) for _, _, f in os.walk(before.replace("file:", "", 1)))
    reports.dedupe_latest(spark, data_dir("sf0.001")).count()
    assert files == sum(len(f) for _, _, f in os.walk(before.replace("file:", "", 1)))
