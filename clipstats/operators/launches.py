"""How videos do after publishing: weekly retention and publishing slots."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstats.operators.analytics import first_week_views


def _same(keys, prefix: str):
    return reduce(lambda a, b: a & b, [F.col(k).eqNullSafe(F.col(f"{prefix}{k}")) for k in keys])


def grouped_median(rows: DataFrame, keys: list[str], value: str) -> DataFrame:
    """Exact median of ``value`` per group (mean of the middle two): ``keys``, ``median``.

    An exact median holds every distinct value of its group in one task.  Here
    a mergeable sketch first finds values just below and above the middle, and
    all others are moved to the nearer of the two.  That leaves the median as
    it is and one group with few distinct values, however large it is.
    """
    near = rows.groupBy(*[F.col(k).alias(f"_m_{k}") for k in keys]).agg(
        F.percentile_approx(value, [0.499, 0.501], 10000).alias("_near")
    )
    moved = F.greatest(F.least(F.col(value), F.col("_near")[1]), F.col("_near")[0])
    return rows.join(near, _same(keys, "_m_")).groupBy(*keys).agg(F.median(moved).alias("median"))


def video_retention_curve(metrics: DataFrame, videos: DataFrame, as_of: str) -> DataFrame:
    """What a channel's videos still gain in each later week, against their first week.

    Week ``w`` starts ``7w`` days after publishing.  A video counts in a week
    only if it was observed on or after the week's last day, so a week that is
    unfinished or no longer tracked isn't taken for a loss.  Rows dated after
    ``as_of`` are ignored.
    """
    launched = first_week_views(metrics, videos).where("first_week_views > 0")
    seen = metrics.where(F.col("snapshot_date") <= F.lit(as_of).cast("date")).select(
        F.col("video_id").alias("_video"), "snapshot_date", "daily_views"
    )
    age = F.datediff("snapshot_date", "publish_date")
    # A video's gains are bounded by the tracked days.
    tracked = launched.join(seen, F.col("video_id").eqNullSafe(F.col("_video"))).groupBy(
        "video_id", "channel_id", "first_week_views"
    ).agg(
        F.max(age).alias("_last_age"),
        F.collect_list(F.struct(F.floor(age / 7).alias("week"), F.col("daily_views").alias("views"))).alias("_gains"),
    ).where("_last_age >= 13")
    weekly = tracked.select(
        "channel_id", "first_week_views", "_gains",
        F.explode(F.sequence(F.lit(1), F.floor((F.col("_last_age") - 6) / 7).cast("int"))).alias("week_no"),
    ).select(
        "channel_id", "week_no", "first_week_views",
        F.expr("aggregate(_gains, 0L, (s, g) -> s + if(g.week = week_no, g.views, 0L))").alias("week_views"),
    ).withColumn("_share", F.col("week_views") / F.col("first_week_views"))
    totals = weekly.groupBy("channel_id", "week_no").agg(
        F.count(F.lit(1)).alias("videos"),
        F.sum("first_week_views").alias("first_week_views"),
        F.sum("week_views").alias("week_views"),
    )
    medians = grouped_median(weekly, ["channel_id", "week_no"], "_share").withColumnsRenamed(
        {"channel_id": "_c_channel_id", "week_no": "_c_week_no"}
    )
    return totals.join(medians, _same(["channel_id", "week_no"], "_c_")).select(
        "channel_id", "week_no", "videos", "first_week_views", "week_views",
        (F.col("week_views") / F.col("first_week_views")).alias("retained_share"),
        F.col("median").alias("median_video_share"),
    )


def publish_slot_performance(metrics: DataFrame, videos: DataFrame, published_until: str) -> DataFrame:
    """First-week views by weekday and hour of publishing, also relative to the channel's usual.

    A video's lift is its first week over the median first week of its
    channel, so slots that large channels favour don't look better for it.
    Videos need two observations in their first week, which must be over by
    the end of the data: ``published_until`` is the last publishing date taken.
    Channels whose median is 0 are left out.
    """
    launched = first_week_views(metrics, videos).where(
        (F.col("publish_date") <= F.lit(published_until).cast("date")) & (F.col("first_week_observations") > 1)
    )
    usual = grouped_median(launched, ["channel_id"], "first_week_views").where("median > 0").select(
        F.col("channel_id").alias("_c_channel_id"), F.col("median").alias("_usual")
    )
    times = videos.select(F.col("video_id").alias("_t_video_id"), "published_at")
    slots = launched.join(times, _same(["video_id"], "_t_")).join(usual, _same(["channel_id"], "_c_")).select(
        (F.weekday("published_at") + 1).alias("weekday"), F.hour("published_at").alias("hour"),
        F.col("first_week_views").cast("double").alias("first_week_views"),
        (F.col("first_week_views") / F.col("_usual")).alias("_lift"),
    )
    slot = ["weekday", "hour"]
    return (
        slots.groupBy(*slot).agg(F.count(F.lit(1)).alias("videos"))
        .join(grouped_median(slots, slot, "first_week_views").withColumnRenamed("median", "median_first_week_views"), slot)
        .join(grouped_median(slots, slot, "_lift").withColumnRenamed("median", "median_lift"), slot)
    )
