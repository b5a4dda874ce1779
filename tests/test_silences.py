"""Alerts for silent videos, from streams that arrive in any order.  All rows are made up for the tests."""

import datetime as dt
import random

import pytest

from clipstats import schemas
from clipstats.streaming.silences import read_alerts, watch_silences

from helpers import payload, raw_rows

SEEN = {"a": [1, 2, 3, 10], "b": [1, 4, 5, 8, 20], "c": [19], "d": [17, 18], "e": [2]}


def wanted(seen):
    day = lambda number: dt.date(2026, 8, number)
    newest = max(max(days) for days in seen.values())
    found = set()
    for video, days in seen.items():
        for last in days:
            if not {last + 1, last + 2} & set(days) and newest >= last + 3:
                later = [d for d in days if d > last]
                found.add((video, day(last), day(last + 3), day(min(later)) if later else None))
    return found


def stream(spark, folder):
    return spark.readStream.schema(schemas.RAW_TABLE).option("maxFilesPerTrigger", 1).parquet(folder)


@pytest.mark.parametrize("seed", [0, 1])
def test_alerts_don_t_depend_on_order_batches_or_restarts(spark, scratch, seed):
    rows = [(payload(video, "c", "C", "2026-08-01", 1, 1, 1, extracted_at=f"2026-08-{day:02}T23:30:00+00:00"), "2026-08-01")
            for video, days in SEEN.items() for day in days]
    rows += [(payload(None, "c", "C", "2026-08-01", 1, 1, 1), "2026-08-01"), (payload("z", "c", "C", "2026-08-01", 1, 1, 1, extracted_at=None), "2026-08-01")]
    rows += rows[:5]
    random.Random(seed).shuffle(rows)
    half = len(rows) // 2
    for part in (rows[:half], rows[half:]):
        # Each part arrives after a stop, in several micro-batches.
        raw_rows(spark, part).repartition(3).write.mode("append").parquet(f"{scratch}/raw")
        got = watch_silences(spark, stream(spark, f"{scratch}/raw"), f"{scratch}/out", f"{scratch}/checkpoint").collect()
    assert {tuple(r) for r in got} == wanted(SEEN) and len(got) == len(wanted(SEEN))


def test_alerts_while_the_stream_runs(spark, scratch):
    def arrive(video, day):
        raw_rows(spark, [(payload(video, "c", "C", "2026-08-01", 1, 1, 1, extracted_at=f"2026-08-{day:02}T01:00:00+00:00"), "2026-08-01")]).write.mode(
            "append").parquet(f"{scratch}/raw")
        watch_silences(spark, stream(spark, f"{scratch}/raw"), f"{scratch}/out", f"{scratch}/checkpoint")
        return {tuple(r) for r in read_alerts(spark, f"{scratch}/out/seen").collect()}

    assert arrive("a", 1) == set() and arrive("b", 3) == set()
    # A row of another video raises the alert, and a late one withdraws it.
    assert arrive("b", 4) == {("a", dt.date(2026, 8, 1), dt.date(2026, 8, 4), None)}
    assert arrive("a", 3) == set()
    published = spark.read.parquet(f"{scratch}/out/alerts").collect()
    assert [(r["video_id"], r["resumed_on"]) for r in published] == [("a", None)]
