"""Small raw tables built inside the tests.  All values are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import os

RAW_SCHEMA = "raw_payload string, execution_date date, ingested_at timestamp_ntz, source_file string"


def data_dir(scale: str) -> str:
    """Folder of one scale of the stored tables, under ``$TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def payload(video, channel, title, date, views, likes, comments, channel_title=None, **extra):
    rec = {
        "video_id": video,
        "channel_id": channel,
        "channel_title": channel_title if channel_title is not None else title,
        "title": f"Video {video}",
        "description": None,
        "published_at": "2026-08-20T10:00:00Z",
        "snapshot_date": date,
        "extracted_at": f"{date}T02:00:00+00:00",
        "topic_categories": [],
    }
    for key, value in (("view_count", views), ("like_count", likes), ("comment_count", comments)):
        if value is not None:
            rec[key] = value
    rec.update(extra)
    return json.dumps(rec)


def raw_rows(spark, rows, start=dt.datetime(2026, 9, 10, 3, 0)):
    """Raw rows from ``(payload, execution_date)`` pairs; load times increase by row."""
    data = []
    for i, (text, day) in enumerate(rows):
        d = dt.date.fromisoformat(day)
        data.append((text, d, start + dt.timedelta(minutes=i),
                     f"s3://bucket/raw/entity=videos/date={day}/payload_{1788000000 + i}.json.gz"))
    return spark.createDataFrame(data, RAW_SCHEMA)


# The seven-row history: a duplicate, a decrease, a gap, a rename, a missing
# counter and two rounding cases (dates in September 2026).
GOLDEN = [
    ("v1", "c1", "Alpha", "2026-09-01", 100, 10, 2),
    ("v1", "c1", "Alpha", "2026-09-02", 140, 11, 2),
    ("v1", "c1", "Alpha", "2026-09-02", 150, 12, 3),
    ("v1", "c1", "Alpha", "2026-09-03", 120, 12, 4),
    ("v1", "c1", "Alpha HD", "2026-09-06", 640, 20, 3),
    ("v2", "c2", "Beta", "2026-09-05", None, 1, 0),
    ("v2", "c2", "Beta", "2026-09-06", 128, 1, 0),
]

GOLDEN_LATER = [
    ("v1", "c1", "Alpha", "2026-09-03", 200, 12, 4),
    ("v2", "c2", "Beta", "2026-09-04", 50, 1, 0),
    ("v2", "c2", "Beta", "2026-09-07", 130, 1, 0),
]


def golden_raw(spark, rows=GOLDEN, start=dt.datetime(2026, 9, 10, 3, 0)):
    return raw_rows(spark, [(payload(v, c, t, d, a, b, e), d) for v, c, t, d, a, b, e in rows], start)
