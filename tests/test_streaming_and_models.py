"""Streaming jobs against their batch equivalents, and the per-video models."""

import os

import numpy as np
import pytest
from clipstats.plans.layers import layers_from_raw
from clipstats.sources import landing
from clipstats.streaming import ingest

from helpers import data_dir


def test_streaming_dedupe_equals_batch_across_restarts(spark, scratch):
    raw = spark.read.parquet(os.path.join(data_dir("odd"), "raw_video_snapshots.parquet"))
    # Split the table into several arriving files, then stream them in two sessions.
    src = f"{scratch}/arriving"
    raw.repartition(6).write.parquet(src)
    files = sorted(f for f in os.listdir(src) if f.endswith(".parquet"))
    out, ckpt = f"{scratch}/staged", f"{scratch}/ckpt"
    stream = spark.readStream.schema(raw.schema).option("maxFilesPerTrigger", 2).parquet(src)
    staged = ingest.streaming_dedupe_snapshots(spark, stream, out, ckpt, f"{scratch}/scratch")
    again = ingest.streaming_dedupe_snapshots(spark, stream, out, ckpt, f"{scratch}/scratch2")
    cols = ["video_id", "snapshot_date", "view_count", "like_count", "comment_count", "ingested_at"]
    want = sorted(map(tuple, layers_from_raw(raw).staged.select(*cols).collect()), key=str)
    assert sorted(map(tuple, again.collect()), key=str) == want
    assert len(files) > 1 and staged is not None


def test_load_new_files_once_is_exactly_once(spark, scratch):
    root = f"{scratch}/landing"
    rows = spark.createDataFrame([("v1", 1), ("v2", 2)], "video_id string, views bigint")
    landing.write_landing(rows, root, "2026-09-06", 100)
    out, ckpt = f"{scratch}/raw", f"{scratch}/ckpt"
    first = ingest.load_new_files_once(spark, root, out, ckpt).count()
    assert first == 2
    assert ingest.load_new_files_once(spark, root, out, ckpt).count() == 2
    landing.write_landing(rows, root, "2026-09-07", 200)
    assert ingest.load_new_files_once(spark, root, out, ckpt).count() == 4


def brute_force_isotonic(values):
    # Exhaustive search over block partitions: each block takes its mean.
    n = len(values)
    best, best_cost = None, float("inf")
    for mask in range(1 << (n - 1)):
        blocks, start = [], 0
        for i in range(n - 1):
            if mask >> i & 1:
                blocks.append(values[start:i + 1])
                start = i + 1
        blocks.append(values[start:])
        fit = np.concatenate([np.full(len(b), np.mean(b)) for b in blocks])
        if np.all(np.diff(fit) >= -1e-12):
            cost = float(np.sum((fit - values) ** 2))
            if cost < best_cost:
                best, best_cost = fit, cost
    return best


def test_hourly_loads_and_sessions_match_batch(spark):
    import datetime as dt

    from pyspark.sql import functions as F

    from clipstats.plans import streams

    folder = data_dir("odd")
    raw = spark.read.parquet(os.path.join(folder, "raw_video_snapshots.parquet"))
    hourly = {r["window_start"]: (r["rows"], r["files"], r["dates"])
              for r in streams.streaming_hourly_loads(spark, folder).collect()}
    want = {r["s"]: (r["rows"], r["files"], r["dates"]) for r in raw.groupBy(
        F.date_trunc("hour", F.col("ingested_at")).cast("timestamp_ntz").alias("s")
    ).agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("source_file").alias("files"),
          F.count_distinct("execution_date").alias("dates")).collect()}
    assert hourly == want

    # Sessions by brute force: sorted load times chain while closer than six hours.
    rows = raw.select("ingested_at", "source_file").collect()
    times = sorted({r["ingested_at"] for r in rows})
    gap = dt.timedelta(hours=6)
    sessions, start, last = [], times[0], times[0]
    for t in times[1:]:
        if t - last < gap:
            last = t
        else:
            sessions.append((start, last))
            start = last = t
    sessions.append((start, last))
    expected = {}
    for s0, s1 in sessions:
        members = [r for r in rows if s0 <= r["ingested_at"] <= s1]
        expected[s0] = (s1 + gap, len(members), len({r["source_file"] for r in members}))
    got = {r["session_start"]: (r["session_end"], r["rows"], r["files"])
           for r in streams.streaming_load_sessions(spark, folder).collect()}
    assert got == expected
