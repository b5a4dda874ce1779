"""Comparing a playlist's listings from run to run."""

from __future__ import annotations

from bisect import bisect_left

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType


def longest_rise(places) -> int:
    """Length of the longest rising subsequence of different numbers."""
    ends = []
    for place in places:
        at = bisect_left(ends, place)
        ends[at:at + 1] = [place]
    return len(ends)


@F.pandas_udf(LongType())
def _out_of_order(places: pd.Series) -> pd.Series:
    return places.map(lambda own: len(own) - longest_rise(own))


def listing_moves(items: DataFrame, runs: DataFrame) -> DataFrame:
    """What changed in each playlist listing since the one before: videos added, removed and moved.

    ``items`` are the listed ids (``playlist_video_ids``) and ``runs`` holds
    ``run_id, run_date``.  A video listed twice counts at its first place;
    items without an id don't count.  The listing before is the latest of an
    earlier date that shares a video with this one, as runs may cover different
    videos; a listing without one has no row.  ``moved`` is the least number of
    shared videos to take out so that the rest stand in the same order in both.
    """
    dates = runs.groupBy("run_id").agg(F.max("run_date").alias("run_date"))
    listed = items.where("video_id is not null").groupBy("run_id", "playlist_id", "video_id").agg(
        F.min("position").alias("place")
    ).join(dates, "run_id").withColumn("_day", F.unix_date("run_date"))
    # The latest earlier run that lists the video; the latest over all videos is the listing before.
    earlier = Window.partitionBy("playlist_id", "video_id").orderBy("_day").rangeBetween(Window.unboundedPreceding, -1)
    listed = listed.withColumn("_seen", F.max(F.struct("_day", "run_id")).over(earlier))
    whole = Window.partitionBy("run_id", "playlist_id")
    new = listed.withColumn("previous_run_id", F.max("_seen").over(whole)["run_id"]).where("previous_run_id is not null")
    old = listed.select(
        F.col("run_id").alias("previous_run_id"), "playlist_id", "video_id", F.col("place").alias("old_place")
    )
    both = new.join(old, ["previous_run_id", "playlist_id", "video_id"], "left").groupBy(
        "run_id", "playlist_id", "previous_run_id"
    ).agg(
        F.count_if(F.col("old_place").isNull()).alias("added"), F.count("old_place").alias("shared"),
        F.sort_array(F.collect_list(F.when(F.col("old_place").isNotNull(), F.struct("place", "old_place"))))["old_place"].alias("places"),
    )
    sizes = old.groupBy("previous_run_id", "playlist_id").agg(F.count(F.lit(1)).alias("size"))
    return both.join(sizes, ["previous_run_id", "playlist_id"]).select(
        "run_id", "playlist_id", "previous_run_id", "added", (F.col("size") - F.col("shared")).alias("removed"),
        _out_of_order("places").alias("moved"),
    )
