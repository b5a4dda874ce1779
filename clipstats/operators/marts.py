"""Star schema: channel and video dimensions and the daily performance fact."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstats import schemas
from clipstats.functions.columns import surrogate_key

KEY = ("video_id", "snapshot_date")


def dim_channels(metrics: DataFrame) -> DataFrame:
    """One row per ``(channel_id, channel_title)`` as reported, titles compared exactly.

    A renamed channel therefore has several rows.  The aggregation is partial
    on the map side, so a channel holding a large share of rows costs one
    partial row per task before the shuffle.
    """
    return metrics.groupBy("channel_id", "channel_title").agg(
        F.min("published_at").alias("first_video_published_at"),
        F.max("published_at").alias("latest_video_published_at"),
        F.count_distinct("video_id").alias("total_tracked_videos"),
        F.max("snapshot_date").alias("last_telemetry_date"),
    )


def dim_videos(metrics: DataFrame) -> DataFrame:
    """Type 1 video dimension: attributes of each video's latest snapshot.

    ``metrics`` is already hash-partitioned by ``video_id`` (its lag window), so
    this window reuses that partitioning and adds no shuffle.
    """
    w = Window.partitionBy("video_id").orderBy(F.col("snapshot_date").desc_nulls_last())
    return (
        metrics.select("video_id", "channel_id", "video_title", "published_at", "snapshot_date")
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select(
            "video_id", "channel_id", "video_title", "published_at",
            F.col("snapshot_date").alias("metadata_last_updated_date"),
        )
    )


def performance_key(staged: DataFrame) -> DataFrame:
    """Deterministic surrogate key of each ``(video_id, snapshot_date)``."""
    return staged.select(
        "video_id", "snapshot_date",
        surrogate_key(F.col("video_id"), F.col("snapshot_date")).alias("performance_pk"),
    )


def _as_timestamp(value) -> F.Column:
    if isinstance(value, F.Column):
        return value.cast("timestamp")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp")


def fact_daily_performance(metrics: DataFrame, updated_at) -> DataFrame:
    """The 12-column fact, one row per metrics row.  ``updated_at`` is the run clock."""
    return metrics.select(
        surrogate_key(F.col("video_id"), F.col("snapshot_date")).alias("performance_pk"),
        "video_id", "channel_id", "snapshot_date",
        "daily_views", "daily_likes", "daily_comments",
        F.col("view_count").alias("cumulative_views"),
        F.col("like_count").alias("cumulative_likes"),
        F.col("comment_count").alias("cumulative_comments"),
        "engagement_rate_pct",
        _as_timestamp(updated_at).alias("updated_at"),
    ).select(*schemas.FACT_COLUMNS)


def lookback_cutoff(target: DataFrame, days: int = 2):
    """The target's latest ``snapshot_date`` minus ``days``; None for an empty target.

    Only one scalar reaches the driver, so later scans can prune on a literal.
    """
    latest = target.agg(F.max("snapshot_date")).first()[0]
    return None if latest is None else latest - dt.timedelta(days=days)


def lookback_filter(metrics: DataFrame, cutoff) -> DataFrame:
    """Rows an incremental run recomputes: ``snapshot_date >= cutoff``.

    Deltas must already be computed over the full history (the filter sits
    above the lag window).  A None cutoff (empty target) selects every row.
    """
    if cutoff is None:
        return metrics
    return metrics.filter(F.col("snapshot_date") >= F.lit(cutoff))


def unmatched(target: DataFrame, source: DataFrame, keys=KEY) -> DataFrame:
    """Rows of ``target`` whose keys ``source`` doesn't hold; null keys match each other."""
    source_keys = source.select(*[F.col(k).alias(f"_merge_key_{i}") for i, k in enumerate(keys)])
    cond = None
    for i, k in enumerate(keys):
        c = F.col(k).eqNullSafe(F.col(f"_merge_key_{i}"))
        cond = c if cond is None else cond & c
    return target.join(source_keys, cond, "left_anti")


def merge_upsert(target: DataFrame, source: DataFrame, keys=KEY) -> DataFrame:
    """Replace matching rows, insert new keys and keep target-only rows.

    Keys compare null-safely, so a null key is matched rather than inserted
    again on every run.  Merging the same source twice equals merging once.
    """
    return unmatched(target, source, keys).unionByName(source.select(*target.columns))
