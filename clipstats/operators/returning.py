"""Which videos a channel keeps tracking from week to week, from small daily summaries.

A summary is a theta sketch of the videos seen on one date in one channel.
Sketches merge, so new rows only add summaries of their own, and no earlier
raw row is read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats.functions.columns import week_start

# 2**14 entries a sketch: counts are exact up to there, and off by some 0.8 % beyond.
ENTRIES = 14
SUMMARIES = "channel_id string, snapshot_date date, videos binary"


def add_daily_summaries(snapshots: DataFrame, path: str, until: str) -> None:
    """Add the parsed ``snapshots`` to the summaries stored under ``path``.

    A date may be added in parts and more than once; repeated rows don't
    matter.  Rows without a video or date, or dated after ``until``, are left
    out.
    """
    seen = snapshots.where(F.col("video_id").isNotNull() & (F.col("snapshot_date") <= F.lit(until).cast("date")))
    seen.groupBy("channel_id", "snapshot_date").agg(
        F.theta_sketch_agg("video_id", ENTRIES).alias("videos")
    ).write.mode("append").parquet(path)


def read_daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(SUMMARIES).parquet(path)


def returning_videos(summaries: DataFrame) -> DataFrame:
    """Per channel and Monday-to-Sunday week: videos seen, and how many of them return, are new or were lost.

    ``returning_videos`` were seen in the week before too, ``new_videos``
    weren't, and ``lost_videos`` were seen in the week before only.
    """
    weeks = summaries.groupBy("channel_id", week_start(F.col("snapshot_date")).alias("week_start")).agg(
        F.theta_union_agg("videos", ENTRIES).alias("seen")
    )
    before = weeks.select(
        F.col("channel_id").alias("_channel"), F.date_add("week_start", 7).alias("_week"), F.col("seen").alias("seen_before")
    )
    pairs = weeks.join(before, F.col("channel_id").eqNullSafe(F.col("_channel")) & (F.col("week_start") == F.col("_week")), "left")
    none = F.lit(0).cast("long")
    count = {
        "videos": F.theta_sketch_estimate("seen"),
        "_before": F.coalesce(F.theta_sketch_estimate("seen_before"), none),
        "returning_videos": F.coalesce(F.theta_sketch_estimate(F.theta_intersection("seen", "seen_before")), none),
    }
    return pairs.withColumns(count).select(
        "channel_id", "week_start", "videos", "returning_videos",
        F.greatest(F.col("videos") - F.col("returning_videos"), none).alias("new_videos"),
        F.greatest(F.col("_before") - F.col("returning_videos"), none).alias("lost_videos"),
    )
