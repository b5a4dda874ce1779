"""Properties of staging, metrics and incremental maintenance on generated histories."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clipstats.plans import refresh
from clipstats.plans.layers import layers_from_raw

from helpers import RAW_SCHEMA, payload

BASE = dt.date(2026, 9, 1)
START = dt.datetime(2026, 9, 20, 3, 0)

# One generated observation: video, day offset, views, likes, comments (None = counter absent).
observation = st.tuples(
    st.sampled_from(["v1", "v2", "v3"]),
    st.integers(0, 9),
    st.one_of(st.none(), st.integers(0, 5_000)),
    st.integers(0, 300),
    st.integers(0, 50),
)


def to_raw(spark, obs, start=START):
    rows = []
    for i, (video, day, views, likes, comments) in enumerate(obs):
        d = (BASE + dt.timedelta(days=day)).isoformat()
        rows.append((payload(video, "c" + video[-1], "T", d, views, likes, comments), BASE + dt.timedelta(days=day),
                     start + dt.timedelta(minutes=i), f"s3://bucket/raw/entity=videos/date={d}/payload_{i}.json.gz"))
    return spark.createDataFrame(rows, RAW_SCHEMA)


def business(df):
    cols = ["video_id", "snapshot_date", "daily_views", "daily_likes", "daily_comments", "cumulative_views",
            "engagement_rate_pct"]
    return sorted(tuple(r) for r in df.select(*cols).collect())


SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SETTINGS
@given(st.lists(observation, min_size=1, max_size=25))
def test_deltas_never_negative_and_order_free(spark, obs):
    raw = to_raw(spark, obs)
    fact = layers_from_raw(raw).fact()
    assert fact.filter((F.col("daily_views") < 0) | (F.col("daily_likes") < 0) | (F.col("daily_comments") < 0)).count() == 0
    shuffled = layers_from_raw(raw.orderBy(F.rand(7)).repartition(3)).fact()
    assert business(fact) == business(shuffled)
    keys = fact.select("video_id", "snapshot_date").distinct().count()
    assert fact.count() == keys


@SETTINGS
@given(st.lists(observation, min_size=1, max_size=20), st.lists(observation, min_size=1, max_size=8))
def test_incremental_equals_full_inside_lookback(spark, tmp_path_factory, first, later):
    root = str(tmp_path_factory.mktemp("marts"))
    raw = to_raw(spark, first)
    latest = max(day for _, day, *_ in first)
    cutoff = max(latest - 2, 0)
    # Later loads only touch dates inside the lookback window.
    inside = [(v, max(day, cutoff), a, b, c) for v, day, a, b, c in later]
    more = to_raw(spark, inside, start=START + dt.timedelta(days=1))
    refresh.refresh_marts(spark, raw, root, "2026-09-20 05:00:00", full_refresh=True)
    merged = business(refresh.refresh_marts(spark, raw.unionByName(more), root, "2026-09-20 06:00:00"))
    full = business(layers_from_raw(raw.unionByName(more)).fact())
    assert merged == full
