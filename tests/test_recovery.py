"""Missed loads, replay previews and stored marts carried on.  All records are made up for the tests."""

import datetime as dt
import json
import os
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from clipstats.operators import reconcile
from clipstats.plans import recovery, refresh
from clipstats.plans.layers import layers_from_raw

from helpers import RAW_SCHEMA, payload

FILES = "source_file string, landed_at timestamp, content string"
LOADED = dt.datetime(2026, 8, 10, 3)


def key(day, number=1):
    return f"s3://bucket/raw/entity=videos/date={day}/payload_{number}.json.gz"


def raw_of(spark, rows):
    return spark.createDataFrame([(text, dt.date.fromisoformat(day), LOADED, key(day, n)) for text, day, n in rows], RAW_SCHEMA)


def files_of(spark, files):
    return spark.createDataFrame([(key(day, n), LOADED, content) for day, n, content in files], FILES)


def array(*records):
    return "[" + ", ".join(records) + "]"


def record(video, day, views, **more):
    return payload(video, "c1", "Alpha", day, views, 1, 1, **more)


def test_differences_between_landed_and_stored_records(spark):
    one, two = record("v1", "2026-08-01", 10), record("v2", "2026-08-01", 20)
    shuffled = json.dumps(dict(reversed(json.loads(one).items())), indent=1)
    repeated = '{"view_count": 5, ' + one[1:]
    changed = record("v2", "2026-08-01", 21)
    day = "2026-08-01"
    files = files_of(spark, [
        (day, 1, array(one, two)), (day, 2, array(shuffled, one, repeated)), (day, 3, array(one, two)), (day, 4, array(one)),
        (day, 5, '{"no": "array"}'), (day, 6, array(one)[:-9]), (day, 7, "[]"), (day, 8, " [ ] "), (day, 9, array(one, two)),
    ])
    raw = raw_of(spark, [
        (one, day, 1), (changed, day, 1), (changed, day, 1), (one, day, 2), (two, day, 3), (one, day, 3), (one, day, 3),
        (two, day, 6), (one, day, 8), (one, day, 10),
    ])
    found = reconcile.raw_table_differences(files, raw)
    assert {tuple(r) for r in found.collect()} == {
        (key(day, 1), 2, 2, 1, 1, "different"), (key(day, 4), 1, 0, 1, 0, "not_loaded"), (key(day, 5), 0, 0, 0, 0, "unreadable"),
        (key(day, 6), 0, 1, 0, 1, "unreadable"), (key(day, 8), 0, 1, 0, 1, "different"), (key(day, 9), 2, 0, 2, 0, "not_loaded"),
        (key(day, 10), 0, 1, 0, 1, "not_landed"),
    }
    records = reconcile.differing_records(files, raw, found).collect()
    assert Counter(map(tuple, records)) == Counter([
        (key(day, 1), "landed", two), (key(day, 1), "stored", changed), (key(day, 4), "landed", one), (key(day, 6), "stored", two),
        (key(day, 8), "stored", one), (key(day, 9), "landed", one), (key(day, 9), "landed", two), (key(day, 10), "stored", one),
    ])


def test_long_arrays_are_read_in_parts():
    records = [json.dumps({"id": n, "text": "é🎮 },{" * (n % 7)}, ensure_ascii=n % 2 == 0) for n in range(3000)]
    content, taken = f" [ {' , '.join(records)} ] ".encode(), []

    def batches():
        for place, start in enumerate(range(0, len(content), 50)):
            taken.append(place)
            yield pa.RecordBatch.from_pydict({"source_file": ["f"], "place": [place], "piece": [content[start:start + 50]]})

    got = reconcile._file_records(batches())
    assert next(got) == ("f", False, records[0]) and len(taken) < 5
    assert [record for _, _, record in got] == records[1:] and len(taken) > 1000


def test_python_gets_long_files_in_small_batches(spark):
    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"bytes": [batch.nbytes], "text": [sum(map(len, batch["piece"].to_pylist()))]})

    files = spark.range(1).select(F.lit("f").alias("source_file"), F.repeat(F.lit("é"), F.lit(10_000_000)).alias("content"))
    got = reconcile.file_pieces(files).mapInArrow(sizes, "bytes long, text long").collect()
    assert sum(r["text"] for r in got) == 20_000_000 and max(r["bytes"] for r in got) < 6_000_000


def test_differences_of_files_longer_than_a_piece(spark):
    day = "2026-08-01"
    records = [record(f"v{n}", day, n, description="é🎮" * (n % 5)) for n in range(60)] + [record("long", day, 1, description="日本" * 9000)]
    whole = array(*records)
    assert len(whole) > 9 * reconcile.PIECE_BYTES
    files = files_of(spark, [(day, 1, whole), (day, 2, whole[:-1]), (day, 3, whole + " x"), (day, 4, whole)])
    raw = raw_of(spark, [(text, day, n) for n in (1, 2, 4) for text in records[n // 4:]])
    found = reconcile.raw_table_differences(files, raw)
    # What stands before the damage of an unreadable file is no record.
    assert {tuple(r) for r in found.collect()} == {
        (key(day, 2), 0, 61, 0, 61, "unreadable"), (key(day, 3), 0, 0, 0, 0, "unreadable"), (key(day, 4), 61, 60, 1, 0, "different"),
    }
    assert Counter(map(tuple, reconcile.differing_records(files, raw, found).collect())) == Counter(
        [(key(day, 2), "stored", text) for text in records] + [(key(day, 4), "landed", records[0])]
    )


def test_catch_up_appends_what_is_missing_once(spark, scratch):
    days = ["2026-08-01", "2026-08-02", "2026-08-03"]
    views = dict(zip(days, (100, 150, 190)))
    files = files_of(spark, [(day, 1, array(record("v1", day, views[day]), record("v2", day, 7))) for day in days])
    # The second day never reached the raw table, and v2 is missing on the third.
    raw = raw_of(spark, [(record("v1", days[0], 100), days[0], 1), (record("v2", days[0], 7), days[0], 1), (record("v1", days[2], 190), days[2], 1)])
    got = {tuple(r) for r in recovery.catch_up(spark, files, raw, f"{scratch}/one").collect()}
    two, three = map(dt.date.fromisoformat, days[1:])
    assert got == {
        ("v1", two, "new", None, 50, None, 150), ("v2", two, "new", None, 0, None, 7), ("v1", three, "corrected", 90, 40, 190, 190),
        ("v2", three, "new", None, 0, None, 7),
    }
    added = spark.read.schema(RAW_SCHEMA).parquet(f"{scratch}/one/added").select(*raw.columns)
    assert {(r["execution_date"], r["source_file"], str(r["ingested_at"])) for r in added.collect()} == {
        (day, key(str(day)), "2026-09-02 03:00:00") for day in (two, three)
    }
    assert added.count() == 3 and refresh.stored_marts(spark, f"{scratch}/one/marts")[0].count() == 6
    assert recovery.catch_up(spark, files, raw.union(added), f"{scratch}/two").isEmpty()
    with pytest.raises(recovery.UnreadableLanding):
        recovery.catch_up(spark, files.union(files_of(spark, [(days[0], 9, "{}")])), raw, f"{scratch}/three")
    assert not os.path.exists(f"{scratch}/three")


def test_extended_marts_equal_marts_built_in_one_go(spark, scratch):
    days = [f"2026-08-{d:02}" for d in range(1, 9)]
    rows = [(record(v, day, 100 * n + i * (9 if v == "v2" else 25), published_at=f"2026-07-0{n}T08:00:00Z"), day, 1)
            for n, v in enumerate(("v1", "v2", "v3", "v4"), 1) for i, day in enumerate(days)
            if not (v == "v1" and day in days[3:6]) and not (v == "v3" and i > 2) and not (v == "v4" and i < 6)]
    rows += [(record("v2", "2026-12-01", 10**6), days[7], 1), (record(None, days[7], 3), days[7], 1)]
    raw = raw_of(spark, rows)
    clock = "2026-08-30 06:00:00"
    early = layers_from_raw(raw.where("execution_date <= '2026-08-04'"))
    old = (early.fact(clock), early.dim_videos, early.dim_channels)
    # A repeated row stays; of several rows on a video's last date the greatest counts.
    fact = old[0].union(old[0].where("video_id = 'v1' and snapshot_date = '2026-08-02'"))
    lower = old[0].where("video_id = 'v2' and snapshot_date = '2026-08-04'").withColumn("cumulative_views", F.lit(1).cast("long"))
    fact = fact.union(lower)
    got = recovery.extend_marts(spark, fact, old[1], old[2], raw, f"{scratch}/more", until="2026-08-30", updated_at=clock)
    sound = layers_from_raw(raw.where("get_json_object(raw_payload, '$.snapshot_date') < '2026-12-01' and get_json_object(raw_payload, '$.video_id') is not null"))
    extra = Counter(fact.collect()) - Counter(old[0].collect())
    assert Counter(got.collect()) == Counter(sound.fact(clock).collect()) + extra
    assert Counter(refresh.read_dim(spark, f"{scratch}/more", "dim_videos").collect()) == Counter(sound.dim_videos.collect())
    assert Counter(refresh.read_dim(spark, f"{scratch}/more", "dim_channels").collect()) == Counter(sound.dim_channels.collect())
    again = recovery.extend_marts(spark, got, *refresh.stored_marts(spark, f"{scratch}/more")[1:], raw, f"{scratch}/again", updated_at=clock)
    assert Counter(again.collect()) == Counter(got.collect())
    from_nothing = recovery.extend_marts(spark, fact.limit(0), old[1].limit(0), old[2].limit(0), raw, f"{scratch}/new", updated_at=clock)
    assert Counter(from_nothing.collect()) == Counter(sound.fact(clock).collect())
