"""Level changes, fading, launches and weekdays against brute force.  All series are made up for the tests."""

import datetime as dt
import math
import random
import statistics
from itertools import combinations

import numpy as np
import pytest

from clipstats.operators import trends

DAY = dt.date(2026, 6, 1)
CALENDAR = "video_id string, calendar_date date, channel_id string, observed boolean, estimated_daily_views double"


def calendar(spark, series):
    """``series``: (video, channel, first day, views)."""
    rows = [(v, DAY + dt.timedelta(days=first + i), c, True, float(x)) for v, c, first, views in series for i, x in enumerate(views)]
    random.Random(0).shuffle(rows)
    return spark.createDataFrame(rows, CALENDAR)


def all_cuts(x, shortest):
    """The best cuts by trying all."""
    n = len(x)
    charge = 3 * sum((b - a) ** 2 for a, b in zip(x, x[1:])) / (n - 1) / 2 * math.log(n)
    best = None
    for count in range(n // shortest):
        for cuts in combinations(range(shortest, n - shortest + 1), count):
            edges = [0, *cuts, n]
            parts = [x[a:b] for a, b in zip(edges, edges[1:])]
            if all(len(part) >= shortest for part in parts):
                total = sum((v - statistics.fmean(part)) ** 2 for part in parts for v in part) + charge * count
                if best is None or total < best[0] - 1e-9:
                    best = total, list(cuts)
    return best[1]


@pytest.mark.parametrize("seed", range(12))
def test_cuts_equal_trying_all(seed):
    rng = np.random.default_rng(seed)
    levels = rng.choice([1.0, 3.0, 6.0], 4).repeat(rng.integers(3, 9, 4))
    x = levels + rng.normal(0, 0.3, len(levels))
    assert trends.best_cuts(x, 3) == all_cuts(x.tolist(), 3)


def test_cuts_of_equal_totals_and_short_series():
    assert trends.best_cuts(np.ones(50)) == [] and trends.best_cuts(np.arange(13.0)) == []
    x = np.array([0.0] * 10 + [5.0] * 10)
    assert trends.best_cuts(x) == [10]


def test_trend_breaks_of_videos(spark):
    revival = [9] + [10, 12, 11, 9, 10, 11, 10, 9] + [400, 420, 390, 410, 405, 400, 395]
    got = trends.view_trend_breaks(calendar(spark, [("up", "c", 0, revival), ("flat", "c", 3, [7] * 40), ("short", "c", 0, revival[:12])])).collect()
    assert [(r["video_id"], r["break_date"]) for r in got] == [("up", DAY + dt.timedelta(days=9))]
    assert got[0]["level_before"] == pytest.approx(82 / 8) and got[0]["level_after"] == pytest.approx(2820 / 7)


def test_time_to_fade_by_hand(spark):
    week = [10] * 7
    series = [
        ("a", "c", 0, week + [0] * 7),          # the week up to day 13 gains nothing: below a tenth on day 13
        ("b", "c", 0, week + [1] * 6 + [0] * 9),  # 0.1 * 70 = 7 isn't reached before day 13: 6
        ("c", "c", 0, week + [9] * 3),          # still gaining on day 9
        ("d", "c", 0, week + [10] * 20),        # still gaining on day 26
        ("e", "c", 0, [0] * 30),                # never gained
        ("f", "c", 0, [50] * 6),                # no whole week
        ("g", None, 5, [30] * 7 + [0] * 7),
    ]
    launched = spark.createDataFrame([(v, c, DAY + dt.timedelta(days=first)) for v, c, first, _ in series], "video_id string, channel_id string, publish_date date")
    got = trends.time_to_fade(calendar(spark, series).drop("channel_id", "observed"), launched).collect()
    assert {r["channel_id"]: tuple(r)[1:] for r in got} == {"c": (13, 3, 2, pytest.approx(1 / 3)), None: (13, 1, 1, 0.0)} and len(got) == 2


def test_launch_interference_equals_a_plain_search(spark):
    rng = random.Random(2)
    series = [(f"v{i}", rng.choice("cd"), rng.randrange(25), [rng.randrange(100) for _ in range(rng.randint(5, 60))]) for i in range(40)]
    published = {v: rng.choice([None, 0, 20, 30, 31, 40]) for v, *_ in series}
    when = lambda day: None if day is None else dt.datetime.combine(DAY, dt.time(9)) + dt.timedelta(days=day)
    videos = spark.createDataFrame([(v, c, when(published[v])) for v, c, *_ in series], "video_id string, channel_id string, published_at timestamp_ntz")
    launches = {(c, published[v]) for v, c, *_ in series if published[v]} | {(None, 30)}
    launched = spark.createDataFrame([("x", c, DAY + dt.timedelta(days=day)) for c, day in launches] * 2, "video_id string, channel_id string, publish_date date")
    wanted = {}
    for channel, day in launches:
        others = [(first, x) for v, c, first, x in series if c == channel and published[v] != day and first <= day - 15 and first + len(x) > day + 6]
        if others:
            sums = [sum(x[d - first] for first, x in others for d in range(day + a, day + b + 1)) for a, b in ((-14, -8), (-7, -1), (0, 6))]
            wanted[channel, DAY + dt.timedelta(days=day)] = (len(others), *sums, sums[2] / sums[1] / (sums[1] / sums[0]))
    got = trends.launch_interference(calendar(spark, series), launched, videos).collect()
    assert {(r["channel_id"], r["launch_date"]): tuple(r)[2:] for r in got} == {key: pytest.approx(row) for key, row in wanted.items()} and wanted


def test_weekday_effects_equal_plain_median_polish(spark):
    rng = random.Random(4)
    size = {f"c{i}": 10 ** rng.uniform(1, 5) for i in range(8)}
    series = [(f"{c}-{n}", c, n, [s * (3 if (n + i) % 7 == 5 else 1) * rng.uniform(0.7, 1.4) for i in range(30)]) for c, s in size.items() for n in range(2)]
    series += [("short", "short", 0, [5] * 5), ("none", None, 0, [5] * 20)]
    table = []
    for channel in size:
        daily = {}
        for _, _, first, views in (s for s in series if s[1] == channel):
            for i, x in enumerate(views):
                daily[first + i] = daily.get(first + i, 0) + x
        table.append([math.log1p(statistics.fmean(x for day, x in daily.items() if day % 7 == weekday)) for weekday in range(7)])
    cells, effects, before = np.array(table), np.zeros(7), None
    for _ in range(10):
        cells = cells - np.median(cells, axis=1, keepdims=True)
        effects, cells = effects + np.median(cells, axis=0), cells - np.median(cells, axis=0)
        left = np.abs(cells).sum()
        if left == 0 or before is not None and abs(before - left) <= 0.01 * before:
            break
        before = left
    effects -= np.median(effects)
    got = sorted(trends.weekday_effects(calendar(spark, series)).collect())
    assert [(r["weekday"], r["channels"]) for r in got] == [(i, 8) for i in range(1, 8)]
    assert [r["effect"] for r in got] == pytest.approx(effects.tolist()) and [r["factor"] for r in got] == pytest.approx(np.exp(effects).tolist())
    assert trends.weekday_effects(calendar(spark, [("v", None, 0, [1] * 9)])).isEmpty()
