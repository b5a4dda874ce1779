"""Jobs that repair or carry on stored data: missed loads, replay previews and marts without their raw rows."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats import schemas, session
from clipstats.operators import marts, metrics, reconcile, staging
from clipstats.operators.components import stored
from clipstats.plans import refresh
from clipstats.plans.layers import DEFAULT_UPDATED_AT, layers_from_raw
from clipstats.sources import landing, raw as raw_source, tables

LOG = logging.getLogger("clipstats")

DEFAULT_CATCH_UP_TIME = "2026-09-02 03:00:00"
DEFAULT_TODAY = "2026-08-30"


class UnreadableLanding(RuntimeError):
    """A landing file's content is no JSON array."""


def raw_table_differences(spark: SparkSession, folder: str) -> DataFrame:
    """Files whose landed records differ from the raw table; the records themselves go to a fresh table."""
    files, raw = tables.read_table(spark, folder, tables.LANDING_FILES), tables.read_raw(spark, folder)
    found = stored(reconcile.raw_table_differences(files, raw))
    path = f"{session.new_work_dir(spark, 'differences')}/records"
    reconcile.differing_records(files, raw, found).write.parquet(path)
    LOG.info("records that only one side holds: %s", path)
    return found


def catch_up(spark: SparkSession, files: DataFrame, raw: DataFrame, root: str, load_time=DEFAULT_CATCH_UP_TIME,
             updated_at=DEFAULT_UPDATED_AT) -> DataFrame:
    """Load the landed records that ``raw`` lacks and rebuild the marts; return the fact rows that this adds or corrects.

    The missing records are written under ``root/added``, as raw rows with
    their lineage, and ``raw`` stays as it is: both together are the raw table
    from then on.  Marts go to ``root/marts``.  An unreadable landing file
    fails the job before anything is written.
    """
    found = stored(reconcile.raw_table_differences(files, raw))
    unreadable = found.where("status = 'unreadable'").select("source_file").first()
    if unreadable:
        raise UnreadableLanding(unreadable["source_file"])
    missing = reconcile.differing_records(files, raw, found.where("missing_records > 0")).where("side = 'landed'")
    landing.with_lineage(missing.withColumnRenamed("record", "raw_payload"), load_time).write.partitionBy(
        "execution_date"
    ).parquet(f"{root}/added")
    added = raw_source.read_raw_table(spark, f"{root}/added")
    counts = added.agg(F.count(F.lit(1)).alias("records"), F.count_distinct("source_file").alias("files")).first()
    LOG.info("appended %d records of %d files", counts["records"], counts["files"])
    fact = refresh.refresh_marts(spark, raw.union(added), f"{root}/marts", updated_at, full_refresh=True)

    # Only the videos of added records can have changed.
    touched = stored(added.select(staging.payload_video_id(F.col("raw_payload")).alias("_touched")).distinct())
    before = raw.withColumn("_id", staging.payload_video_id(F.col("raw_payload"))).join(
        touched, F.col("_id").eqNullSafe(F.col("_touched")), "left_semi"
    ).select(*raw.columns)
    old = layers_from_raw(before).fact(updated_at)
    new = fact.join(touched, F.col("video_id").eqNullSafe(F.col("_touched")), "left_semi")
    return fact_changes(old, new)


def fact_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Rows of ``new`` that ``old`` lacks or holds with other values, ``updated_at`` aside."""
    held = old.select(F.struct("*").alias("_old"))
    before = F.col("_old")
    same = before["video_id"].eqNullSafe(F.col("video_id")) & before["snapshot_date"].eqNullSafe(F.col("snapshot_date"))
    equal = F.lit(True)
    for name in refresh.BUSINESS_COLUMNS:
        equal = equal & before[name].eqNullSafe(F.col(name))
    return new.join(held, same, "left").where(before.isNull() | ~equal).select(
        "video_id", "snapshot_date", F.when(before.isNull(), "new").otherwise("corrected").alias("change"),
        before["daily_views"].alias("old_daily_views"), "daily_views",
        before["cumulative_views"].alias("old_cumulative_views"), "cumulative_views",
    )


def catch_up_missed_loads(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows added or corrected by landed records that were never loaded, written under a fresh root."""
    files = tables.read_table(spark, folder, tables.LANDING_FILES)
    return catch_up(spark, files, tables.read_raw(spark, folder), session.new_work_dir(spark, "catch-up"))


# --- marts that outlive their raw rows ----------------------------------------------

def extend_marts(spark: SparkSession, fact: DataFrame, videos: DataFrame, channels: DataFrame, raw: DataFrame, root: str,
                 until=DEFAULT_TODAY, updated_at=DEFAULT_UPDATED_AT) -> DataFrame:
    """Carry a stored star schema on with the snapshots that ``raw`` holds of later dates.

    A video's first new snapshot is measured against its last stored row, so
    that views gained in between count.  Snapshots after ``until`` are left for
    a later run.  New dates are written under ``root/fact`` and both dimensions,
    with earlier and new rows, beside it; the tables given stay as they are.
    Returns the whole fact.  Running again on the result adds nothing.
    """
    staged = layers_from_raw(raw).staged.where(F.col("video_id").isNotNull() & (F.col("snapshot_date") <= F.lit(until).cast("date")))
    last = fact.agg(F.max("snapshot_date")).first()[0]
    if last is not None:
        staged = staged.where(F.col("snapshot_date") > F.lit(last))
    counters = {"view_count": "cumulative_views", "like_count": "cumulative_likes", "comment_count": "cumulative_comments"}
    latest = fact.groupBy("video_id").agg(
        F.max(F.struct("snapshot_date", *[F.col(old).alias(new) for new, old in counters.items()])).alias("_last")
    ).select("video_id", "_last.*")
    rows = staged.unionByName(latest, allowMissingColumns=True)
    daily = metrics.daily_metrics(rows)
    if last is not None:
        daily = daily.where(F.col("snapshot_date") > F.lit(last))
    daily = stored(daily)
    marts.fact_daily_performance(daily, updated_at).write.partitionBy("snapshot_date").parquet(refresh.fact_path(root))
    _extended_videos(videos, daily).write.parquet(f"{root}/dim_videos")
    _extended_channels(channels, videos, daily).write.parquet(f"{root}/dim_channels")
    return fact.select(*schemas.FACT_COLUMNS).unionByName(refresh.read_fact(spark, root))


def _extended_videos(videos: DataFrame, daily: DataFrame) -> DataFrame:
    new = marts.dim_videos(daily)
    return videos.join(new.select("video_id"), "video_id", "left_anti").unionByName(new)


def _extended_channels(channels: DataFrame, videos: DataFrame, daily: DataFrame) -> DataFrame:
    """Stored titles without new snapshots as they are, the others brought up to date.

    A stored title's tracked videos grow by those that no stored video row names.
    """
    title = ["channel_id", "channel_title"]
    known = videos.select("video_id", F.lit(True).alias("_known")).distinct()
    fresh = daily.join(known, "video_id", "left").groupBy(*title).agg(
        F.count_distinct(F.when(F.col("_known").isNull(), F.col("video_id"))).alias("_fresh")
    )
    new = marts.dim_channels(daily).join(fresh.select(F.struct("*").alias("_f")), F.col("channel_id").eqNullSafe(F.col("_f.channel_id"))
                                         & F.col("channel_title").eqNullSafe(F.col("_f.channel_title")))
    old = channels.select(F.struct("*").alias("_old"))
    same = F.col("channel_id").eqNullSafe(F.col("_old.channel_id")) & F.col("channel_title").eqNullSafe(F.col("_old.channel_title"))
    updated = new.join(old, same, "left").select(
        *title,
        F.least("first_video_published_at", "_old.first_video_published_at").alias("first_video_published_at"),
        F.greatest("latest_video_published_at", "_old.latest_video_published_at").alias("latest_video_published_at"),
        F.coalesce(F.col("_old.total_tracked_videos") + F.col("_f._fresh"), "total_tracked_videos").alias("total_tracked_videos"),
        "last_telemetry_date",
    )
    keys = new.select(F.struct(*title).alias("_new"))
    kept = channels.join(
        keys, F.col("channel_id").eqNullSafe(F.col("_new.channel_id")) & F.col("channel_title").eqNullSafe(F.col("_new.channel_title")), "left_anti"
    )
    return kept.unionByName(updated)


def extend_stored_marts(spark: SparkSession, folder: str) -> DataFrame:
    """The stored fact, carried on with the raw table's newer dates under a fresh root."""
    stored_tables = (tables.STORED_FACT, tables.STORED_DIM_VIDEOS, tables.STORED_DIM_CHANNELS)
    return extend_marts(
        spark, *(tables.read_table(spark, folder, name) for name in stored_tables), tables.read_raw(spark, folder),
        session.new_work_dir(spark, "extended-marts"),
    )
