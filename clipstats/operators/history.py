"""Type 2 title histories and the as-of join against them."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def versions(per_day: DataFrame, key: str, value: str) -> DataFrame:
    """Collapse one value per key and date into validity intervals.

    Consecutive observed dates with an equal value (null-safe) form one
    version; a value that returns after a change starts a new version.  The
    windows are partitioned by the key and hold one row per observed date, so
    their size is bounded by the date span, not by the data volume.
    """
    w = Window.partitionBy(key).orderBy("snapshot_date")
    marked = per_day.withColumn(
        "_new",
        F.when(F.lag(value).over(w).eqNullSafe(F.col(value)) & F.lag("snapshot_date").over(w).isNotNull(), 0)
        .otherwise(1),
    ).withColumn("_version", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    spans = marked.groupBy(key, "_version").agg(
        F.first(value, ignorenulls=False).alias(value),
        F.min("snapshot_date").alias("valid_from"),
    )
    nxt = F.lead("valid_from").over(Window.partitionBy(key).orderBy("valid_from"))
    return spans.select(
        key, value, "valid_from",
        F.date_sub(nxt, 1).alias("valid_to"),
        nxt.isNull().alias("is_current"),
    )


def channel_title_history(staged: DataFrame) -> DataFrame:
    """Type 2 history of each channel's reported title.

    The title of a channel on a date is the greatest non-null title reported
    that day (null when all are null).  Rows without a date are not placed in
    the history.
    """
    per_day = (
        staged.filter(F.col("snapshot_date").isNotNull())
        .groupBy("channel_id", "snapshot_date")
        .agg(F.max("channel_title").alias("channel_title"))
    )
    return versions(per_day, "channel_id", "channel_title").select(
        "channel_id", "channel_title", "valid_from", "valid_to", "is_current"
    )


def video_title_history(staged: DataFrame) -> DataFrame:
    """Type 2 history of each video's title (one title per video and date after staging)."""
    per_day = staged.filter(F.col("snapshot_date").isNotNull()).select(
        "video_id", "snapshot_date", "video_title"
    )
    return versions(per_day, "video_id", "video_title").select(
        "video_id", "video_title", "valid_from", "valid_to", "is_current"
    )


def fact_with_title_as_of(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Attach to each fact row the channel title valid on its date.

    An as-of join without pairing every fact row with every version: the
    range condition is resolved on the distinct ``(channel_id, snapshot_date)``
    pairs of the fact, whose number is bounded by channels x dates, and the
    result is joined back to the fact on both columns, an equi-join that
    spreads a large channel over its dates.
    """
    keys = fact.select("channel_id", "snapshot_date").distinct()
    h = history.select(
        F.col("channel_id").alias("_cid"), "channel_title", "valid_from", "valid_to"
    )
    matched = keys.join(
        h,
        (F.col("channel_id") == F.col("_cid"))
        & (F.col("valid_from") <= F.col("snapshot_date"))
        & (F.col("valid_to").isNull() | (F.col("snapshot_date") <= F.col("valid_to"))),
        "inner",
    ).select(
        F.col("channel_id").alias("_mcid"),
        F.col("snapshot_date").alias("_mdate"),
        F.col("channel_title").alias("channel_title_as_of"),
    )
    joined = fact.join(
        matched,
        (F.col("channel_id") == F.col("_mcid")) & (F.col("snapshot_date") == F.col("_mdate")),
        "left",
    )
    return joined.select("video_id", "snapshot_date", "channel_id", "channel_title_as_of", "daily_views")


def channel_title_conflicts(channels: DataFrame) -> DataFrame:
    """Titles held by several channel ids, and ids reported under several titles.

    ``channels`` is the channel dimension, with one row per distinct
    ``(channel_id, channel_title)``, so counting rows per id counts its titles,
    a null title included.
    """
    shared = (
        channels.filter(F.col("channel_title").isNotNull())
        .groupBy("channel_title")
        .agg(F.count_distinct("channel_id").alias("count"))
        .filter(F.col("count") > 1)
        .select(F.lit("title_shared").alias("kind"), F.col("channel_title").alias("name"), "count")
    )
    renamed = (
        channels.groupBy("channel_id")
        .agg(F.count(F.lit(1)).alias("count"))
        .filter(F.col("count") > 1)
        .select(F.lit("id_renamed").alias("kind"), F.col("channel_id").alias("name"), "count")
    )
    return shared.unionByName(renamed)
