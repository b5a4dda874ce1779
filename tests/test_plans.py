"""Plan shape of the report jobs: no pairing of all rows, no row-at-a-time Python."""

import re

import pytest

from clipstats.plans import reports

from helpers import data_dir

JOBS = [name for name in dir(reports) if not name.startswith("_") and callable(getattr(reports, name))
        and name not in {"layers", "shared_layers", "F", "DataFrame", "SparkSession", "LOG", "logging"}
        and getattr(getattr(reports, name), "__module__", "") == reports.__name__]

# Windows over a whole (unpartitioned) result are allowed only where the input is bounded:
# the ranked top-k rows.  Global aggregates end in one partition after partial
# aggregation, which is fine.
UNPARTITIONED_WINDOW_OK = {"top_videos_by_velocity"}


def unpartitioned_windows(plan: str) -> list[str]:
    # A window node prints its expressions, then its partition keys and its
    # ordering, leaving out an empty list; a single trailing list holding sort
    # directions is therefore an ordering without partition keys.
    found = []
    for line in plan.splitlines():
        tail = re.search(r" AS [^\s\]]+\], (\[[^\[\]]*\])$", line)
        if re.search(r"\bWindow \[", line) and tail and re.search(r" (ASC|DESC) ", tail.group(1) + " "):
            found.append(line)
    return found


def test_detects_unpartitioned_window(spark):
    plan = reports.top_videos_by_velocity(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert unpartitioned_windows(plan)


@pytest.mark.parametrize("name", JOBS)
def test_plan_shape(spark, name):
    df = getattr(reports, name)(spark, data_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"CartesianProduct|BroadcastNestedLoopJoin", plan), name
    assert not re.search(r"BatchEvalPython", plan), name
    if name not in UNPARTITIONED_WINDOW_OK:
        assert not unpartitioned_windows(plan), name


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_staging_reduces_copies_before_the_shuffle(spark):
    from clipstats.operators import staging
    from clipstats.sources import tables

    plan = _plan(staging.staged_snapshots(tables.read_raw(spark, data_dir("sf0.001"))))
    assert re.search(r"WindowGroupLimit .*Partial", plan)
    assert plan.count("Exchange hashpartitioning") == 1


def test_daily_metrics_from_raw_use_two_shuffles(spark):
    from clipstats.plans.layers import layers_from_raw
    from clipstats.sources import tables

    plan = _plan(layers_from_raw(tables.read_raw(spark, data_dir("sf0.001"))).metrics)
    assert plan.count("Exchange hashpartitioning") == 2
    assert "Exchange hashpartitioning(video_id" in plan


def test_top_k_per_channel_limits_before_the_shuffle(spark):
    from clipstats.operators import analytics
    from clipstats.plans.layers import layers

    plan = _plan(analytics.top_videos_per_channel(layers(spark, data_dir("sf0.001")).metrics))
    assert re.search(r"WindowGroupLimit .*Partial", plan)


def scans_run(df) -> int:
    """How many file scans the finished plan ran, reused shuffles aside."""
    df.collect()
    scans, skipped = 0, None
    for line in _plan(df).splitlines():
        depth = len(line) - len(line.lstrip(" :|+-*"))
        if skipped is not None and depth >= skipped:
            continue
        skipped = depth if "== Initial Plan ==" in line else None
        scans += "FileScan" in line
    return scans


@pytest.mark.parametrize("name, most", [("latest_snapshot", 1), ("channel_engagement", 1), ("top_videos_by_velocity", 2), ("layer_counts", 2)])
def test_joined_layers_share_the_raw_scan(spark, name, most):
    assert scans_run(getattr(reports, name)(spark, data_dir("sf0.01"))) <= most
