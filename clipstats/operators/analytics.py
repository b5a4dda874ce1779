"""Reports over the daily metrics and the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstats.functions.columns import (
    days_between, mean_rate_half_up, rate_units, week_start,
)

MILESTONES = (1_000, 10_000, 100_000, 1_000_000, 10_000_000)


def latest_snapshot(fact: DataFrame) -> DataFrame:
    """Fact rows on the globally latest ``snapshot_date`` (not each video's latest).

    The latest date is an uncorrelated scalar subquery, evaluated once.
    """
    latest = fact.agg(F.max("snapshot_date")).scalar()
    return fact.filter(F.col("snapshot_date") == latest)


def star_join(fact: DataFrame, videos: DataFrame, channels: DataFrame,
              current_title_only: bool = False) -> DataFrame:
    """Fact joined inner to both dimensions on ``video_id`` and ``channel_id``.

    A channel with several titles fans out, one row per title, unless
    ``current_title_only`` keeps just its current title; orphan facts drop
    out.  The channel dimension is small (channels x titles), so adaptive
    execution broadcasts it once its measured size is under the broadcast
    threshold; otherwise the join shuffles.
    """
    v = videos.select("video_id", "video_title")
    c = current_channel_titles(channels) if current_title_only else channels.select("channel_id", "channel_title")
    return fact.join(v, "video_id").join(c, "channel_id")


def current_channel_titles(channels: DataFrame) -> DataFrame:
    """One title per channel: the dimension row with the latest telemetry date.

    Ties go to the greatest title (exact text, nulls last).
    """
    w = Window.partitionBy("channel_id").orderBy(
        F.col("last_telemetry_date").desc_nulls_last(), F.col("channel_title").desc_nulls_last()
    )
    return (
        channels.select("channel_id", "channel_title", "last_telemetry_date")
        .withColumn("_rn", F.row_number().over(w))
        .filter("_rn = 1")
        .select("channel_id", "channel_title")
    )


def star_join_current_titles(fact: DataFrame, videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Star join that gives each fact row exactly one, current, channel title."""
    v = videos.select("video_id", "video_title")
    return fact.join(v, "video_id").join(current_channel_titles(channels), "channel_id")


def top_videos_by_velocity(fact: DataFrame, videos: DataFrame, channels: DataFrame,
                           k: int = 5, current_title_only: bool = False) -> DataFrame:
    """The ``k`` largest daily view gains on the latest date, with titles and reach.

    Ties go to ``video_id`` then ``channel_title`` (nulls last).  Planned as a
    take-ordered top-k: each task keeps only its best ``k`` rows.
    """
    rows = star_join(latest_snapshot(fact), videos, channels, current_title_only)
    order = [
        F.col("daily_views").desc_nulls_last(),
        F.col("video_id").asc_nulls_last(),
        F.col("channel_title").asc_nulls_last(),
    ]
    top = rows.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"),
        "video_id", "video_title", "channel_title", "daily_views",
        "cumulative_views", "engagement_rate_pct",
    )


def channel_engagement(fact: DataFrame, channels: DataFrame, current_title_only: bool = False) -> DataFrame:
    """Per channel title on the latest date: videos, daily views, mean rate, reach.

    Channels sharing a title merge, and a renamed channel counts under each of
    its titles, as the title-level report has always done; with
    ``current_title_only`` it counts once, under its current title.
    """
    titles = current_channel_titles(channels) if current_title_only else channels.select("channel_id", "channel_title")
    rows = latest_snapshot(fact).join(titles, "channel_id")
    return (
        rows.groupBy("channel_title")
        .agg(
            F.count_distinct("video_id").alias("active_videos"),
            F.sum("daily_views").alias("total_daily_views"),
            F.sum(rate_units(F.col("engagement_rate_pct"))).alias("_rate_units"),
            F.count("engagement_rate_pct").alias("_rates"),
            F.sum("cumulative_views").alias("total_channel_views"),
        )
        .select(
            "channel_title", "active_videos", "total_daily_views",
            mean_rate_half_up(F.col("_rate_units"), F.col("_rates")).alias("avg_engagement_rate_pct"),
            "total_channel_views",
        )
        .orderBy(F.col("total_daily_views").desc_nulls_last(), F.col("channel_title").asc_nulls_last())
    )


def stored_channel_report(fact: DataFrame, channels: DataFrame, videos: DataFrame) -> DataFrame:
    """Per channel title on the latest date: engagement, reach and the fastest-growing video.

    For marts as stored, where a video may lack its dimension row or have
    several: such a video counts in the sums, but only one that is there can
    be the top video.  Ties go to the least video id, then the least title.
    """
    known = videos.groupBy("video_id").agg(F.min("video_title").alias("video_title"), F.lit(True).alias("_known"))
    rows = latest_snapshot(fact).join(channels.select("channel_id", "channel_title"), "channel_id")
    best = F.when(F.col("_known"), F.struct(
        (-F.col("daily_views")).alias("less"), "video_id", F.col("video_title").isNull().alias("untitled"), "video_title", "daily_views",
    ))
    return rows.join(known, "video_id", "left").groupBy("channel_title").agg(
        F.count_distinct("video_id").alias("active_videos"),
        F.sum("daily_views").alias("total_daily_views"),
        F.sum(rate_units(F.col("engagement_rate_pct"))).alias("_rate_units"),
        F.count("engagement_rate_pct").alias("_rates"),
        F.sum("cumulative_views").alias("total_channel_views"),
        F.min(best).alias("_top"),
    ).select(
        "channel_title", "active_videos", "total_daily_views",
        mean_rate_half_up(F.col("_rate_units"), F.col("_rates")).cast("decimal(29,3)").alias("avg_engagement_rate_pct"),
        "total_channel_views", F.col("_top.video_id").alias("top_video_id"),
        F.col("_top.video_title").alias("top_video_title"), F.col("_top.daily_views").alias("top_daily_views"),
    )


def calendar_daily_views(metrics: DataFrame, until: str) -> DataFrame:
    """A gapless daily view series per video, from its first observation to its last.

    A gain measured across missed days is shared equally among the dates after
    the previous observation up to its own.  Rows without a video or date, or
    dated after ``until``, are left out.
    """
    by_date = Window.partitionBy("video_id").orderBy("snapshot_date")
    rows = metrics.where(F.col("video_id").isNotNull() & (F.col("snapshot_date") <= F.lit(until).cast("date"))).select(
        "video_id", "channel_id", "snapshot_date", "daily_views",
        F.coalesce(F.date_add(F.lag("snapshot_date").over(by_date), 1), "snapshot_date").alias("_from"),
    )
    return rows.select("*", F.explode(F.sequence("_from", "snapshot_date")).alias("calendar_date")).select(
        "video_id", "calendar_date", "channel_id",
        (F.col("calendar_date") == F.col("snapshot_date")).alias("observed"),
        (F.col("daily_views") / (F.datediff("snapshot_date", "_from") + 1)).cast("double").alias("estimated_daily_views"),
    )


def layer_counts(raw: DataFrame, channels: DataFrame, videos: DataFrame,
                 fact: DataFrame) -> DataFrame:
    """Row counts of the raw table, both dimensions and the fact."""
    parts = [("raw", raw), ("dim_channels", channels), ("dim_videos", videos), ("fact", fact)]
    out = None
    for name, df in parts:
        row = df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("layer"), "row_count"
        )
        out = row if out is None else out.unionByName(row)
    return out


def channel_daily_rollup(metrics: DataFrame) -> DataFrame:
    """Per channel id and date: videos, summed daily increases and total reach."""
    return metrics.groupBy("channel_id", "snapshot_date").agg(
        F.count_distinct("video_id").alias("videos"),
        F.sum("daily_views").alias("daily_views"),
        F.sum("daily_likes").alias("daily_likes"),
        F.sum("daily_comments").alias("daily_comments"),
        F.sum("view_count").alias("cumulative_views"),
    )


def channel_weekly_rollup(metrics: DataFrame) -> DataFrame:
    """Per channel id and Monday-to-Sunday week: videos, observations and gains."""
    return metrics.groupBy("channel_id", week_start(F.col("snapshot_date")).alias("week_start")).agg(
        F.count_distinct("video_id").alias("videos"),
        F.count(F.lit(1)).alias("observations"),
        F.sum("daily_views").alias("daily_views"),
        F.sum("daily_likes").alias("daily_likes"),
        F.sum("daily_comments").alias("daily_comments"),
    )


def channel_share_of_views(rollup: DataFrame) -> DataFrame:
    """Each channel's share of the date's daily views, with its dense rank.

    The input is the channel-by-date rollup, whose size is channels x dates
    and does not grow with the number of videos.
    """
    by_date = Window.partitionBy("snapshot_date")
    total = F.sum("daily_views").over(by_date)
    return rollup.select(
        "channel_id", "snapshot_date", "daily_views",
        F.when(total != 0, F.col("daily_views") / total).alias("share"),
        F.dense_rank().over(by_date.orderBy(F.col("daily_views").desc_nulls_last()))
        .cast("int").alias("rank"),
    )


def channel_momentum(rollup: DataFrame, days: int = 7) -> DataFrame:
    """Week-over-week growth of each channel's daily views.

    From the channel-by-date rollup: views in the trailing ``days`` calendar
    days up to each date, the same over the ``days`` before that, and their
    ratio minus one: null when the earlier window has no views, or before the
    channel has been tracked for both weeks.  Windows are per channel over its
    dates, bounded by the date span.
    """
    by_day = Window.partitionBy("channel_id").orderBy(F.unix_date(F.col("snapshot_date")))
    current = F.sum("daily_views").over(by_day.rangeBetween(-(days - 1), 0))
    previous = F.sum("daily_views").over(by_day.rangeBetween(-(2 * days - 1), -days))
    out = rollup.select(
        "channel_id", "snapshot_date",
        current.alias("views_this_week"),
        F.coalesce(previous, F.lit(0)).cast("bigint").alias("views_prior_week"),
        F.datediff("snapshot_date", F.min("snapshot_date").over(Window.partitionBy("channel_id"))).alias("_tracked"),
    )
    return out.withColumn(
        "growth",
        F.when((F.col("views_prior_week") > 0) & (F.col("_tracked") >= 2 * days - 1),
               F.col("views_this_week") / F.col("views_prior_week") - 1),
    ).drop("_tracked")


def engagement_rollup(metrics: DataFrame) -> DataFrame:
    """Daily views by channel and date with subtotals per channel, per date and overall."""
    level = (
        F.when(F.col("_g") == 0, "channel_date")
        .when(F.col("_g") == 1, "channel")
        .when(F.col("_g") == 2, "date")
        .otherwise("all")
    )
    return (
        metrics.cube("channel_id", "snapshot_date")
        .agg(
            F.grouping_id().alias("_g"),
            F.sum("daily_views").alias("daily_views"),
            F.count_distinct("video_id").alias("videos"),
        )
        .select(level.alias("level"), "channel_id", "snapshot_date", "daily_views", "videos")
    )


def rolling_7day_views(metrics: DataFrame, days: int = 7) -> DataFrame:
    """Trailing calendar window of ``days`` days per video: view gain and observations."""
    w = (
        Window.partitionBy("video_id")
        .orderBy(F.unix_date(F.col("snapshot_date")))
        .rangeBetween(-(days - 1), 0)
    )
    return metrics.select(
        "video_id", "snapshot_date",
        F.sum("daily_views").over(w).alias("views_7d"),
        F.count(F.lit(1)).over(w).cast("int").alias("obs_7d"),
    )


def top_videos_per_channel(metrics: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` videos with most daily views per channel and date.

    ``row_number`` with a bound becomes a window group limit, applied before
    the shuffle as well, so a channel with a large share of rows sends only its
    top ``k`` rows per task.
    """
    w = Window.partitionBy("channel_id", "snapshot_date").orderBy(
        F.col("daily_views").desc_nulls_last(), F.col("video_id").asc_nulls_last()
    )
    return (
        metrics.select("channel_id", "snapshot_date", "video_id", "daily_views")
        .withColumn("rank", F.row_number().over(w))
        .filter(F.col("rank") <= k)
        .select("channel_id", "snapshot_date", F.col("rank").cast("int"), "video_id", "daily_views")
    )


def topic_engagement(metrics_with_topics: DataFrame) -> DataFrame:
    """Daily views and mean engagement per topic and date.

    A row counts once under each distinct topic it carries; rows without
    topics count under ``(none)``.
    """
    topics = F.array_distinct(F.col("topic_categories"))
    exploded = metrics_with_topics.select(
        F.explode(
            F.when(F.coalesce(F.size(topics), F.lit(0)) > 0, topics).otherwise(F.array(F.lit("(none)")))
        ).alias("topic"),
        "snapshot_date", "video_id", "daily_views", "engagement_rate_pct",
    )
    return (
        exploded.groupBy("topic", "snapshot_date")
        .agg(
            F.count_distinct("video_id").alias("videos"),
            F.sum("daily_views").alias("daily_views"),
            F.sum(rate_units(F.col("engagement_rate_pct"))).alias("_rate_units"),
            F.count("engagement_rate_pct").alias("_rates"),
        )
        .select(
            "topic", "snapshot_date", "videos", "daily_views",
            mean_rate_half_up(F.col("_rate_units"), F.col("_rates")).alias("avg_engagement_rate_pct"),
        )
    )


def publish_age_curve(metrics: DataFrame) -> DataFrame:
    """View gain by age in days since publishing, over all videos."""
    age = days_between(F.col("snapshot_date"), F.to_date(F.col("published_at")))
    return (
        metrics.filter(F.col("published_at").isNotNull())
        .select(age.alias("age_days"), "daily_views")
        .filter(F.col("age_days") >= 0)
        .groupBy("age_days")
        .agg(F.count(F.lit(1)).alias("observations"), F.sum("daily_views").alias("total_daily_views"))
        .withColumn("mean_daily_views", F.col("total_daily_views") / F.col("observations"))
    )


def view_milestones(metrics: DataFrame, milestones=MILESTONES) -> DataFrame:
    """First date at which each video's cumulative views reached each milestone.

    One aggregation per video computes all milestones at once, then the
    columns are unpivoted; videos never reaching a milestone get no row.
    """
    firsts = metrics.groupBy("video_id").agg(
        *[
            F.min(F.when(F.col("view_count") >= m, F.col("snapshot_date"))).alias(f"m{m}")
            for m in milestones
        ]
    )
    pairs = ", ".join(f"cast({m} as bigint), m{m}" for m in milestones)
    return (
        firsts.select("video_id", F.expr(f"stack({len(milestones)}, {pairs}) as (milestone, first_reached_date)"))
        .filter(F.col("first_reached_date").isNotNull())
    )


def stale_videos(videos: DataFrame, as_of, threshold_days: int = 7) -> DataFrame:
    """Videos whose latest snapshot is more than ``threshold_days`` before ``as_of``."""
    as_of = F.lit(as_of).cast("date")
    return videos.filter(
        F.col("metadata_last_updated_date") < F.date_sub(as_of, threshold_days)
    ).select(
        "video_id", "channel_id",
        F.col("metadata_last_updated_date").alias("last_seen"),
        days_between(as_of, F.col("metadata_last_updated_date")).alias("days_since"),
    )


def observation_gaps(metrics_with_previous: DataFrame) -> DataFrame:
    """Rows more than one day after the video's previous observation."""
    return metrics_with_previous.filter(F.col("gap_days") > 1).select(
        "video_id", "snapshot_date", "prev_snapshot_date", "gap_days", "daily_views"
    )


def video_lifetime_summary(metrics: DataFrame) -> DataFrame:
    """One line per video over its tracked history.

    ``peak_date`` is the earliest date holding the peak gain: the maximum of
    ``(daily_views, -day)`` picks the greatest gain and, among equals, the
    earliest day.
    """
    day = F.unix_date(F.col("snapshot_date"))
    return metrics.groupBy("video_id").agg(
        F.min("snapshot_date").alias("first_seen"),
        F.max("snapshot_date").alias("last_seen"),
        F.count(F.lit(1)).alias("observations"),
        F.sum("daily_views").alias("total_daily_views"),
        F.max("daily_views").alias("peak_daily_views"),
        F.max_by(F.col("snapshot_date"), F.struct(F.col("daily_views"), -day)).alias("peak_date"),
        F.max_by(F.col("view_count"), F.col("snapshot_date")).alias("latest_views"),
    )


def launched_videos(metrics: DataFrame, videos: DataFrame) -> DataFrame:
    """``video_id, channel_id, publish_date`` of videos published on or after the first tracked date."""
    first_tracked = metrics.agg(F.min("snapshot_date")).scalar()
    return videos.select(
        "video_id", "channel_id", F.to_date(F.col("published_at")).alias("publish_date")
    ).filter(F.col("publish_date") >= first_tracked)


def first_week_views(metrics: DataFrame, videos: DataFrame, days: int = 7) -> DataFrame:
    """Views gained in the first ``days`` days after publishing.

    Only videos published on or after the first tracked date qualify, so their
    launch window is observable.
    """
    launched = launched_videos(metrics, videos)
    rows = metrics.select(
        F.col("video_id").alias("_vid"), "snapshot_date", "daily_views"
    )
    joined = launched.join(
        rows,
        F.col("video_id").eqNullSafe(F.col("_vid"))
        & F.col("snapshot_date").between(F.col("publish_date"), F.date_add(F.col("publish_date"), days - 1)),
        "left",
    )
    return joined.groupBy("video_id", "channel_id", "publish_date").agg(
        F.coalesce(F.sum("daily_views"), F.lit(0).cast("bigint")).alias("first_week_views"),
        F.count("_vid").alias("first_week_observations"),
    )


def counter_changes_unpivoted(metrics_with_previous: DataFrame) -> DataFrame:
    """One row per video, date and counter with the current and previous value."""
    return metrics_with_previous.select(
        "video_id", "snapshot_date",
        F.expr(
            "stack(3, 'views', view_count, prev_view_count, "
            "'likes', like_count, prev_like_count, "
            "'comments', comment_count, prev_comment_count) as (counter, current, previous)"
        ),
    )


def counter_restatements(metrics_with_previous: DataFrame) -> DataFrame:
    """Snapshots where a cumulative counter fell since the previous observation."""
    return (
        counter_changes_unpivoted(metrics_with_previous)
        .filter(F.col("previous").isNotNull() & (F.col("current") < F.col("previous")))
        .select(
            "video_id", "snapshot_date", "counter", "previous", "current",
            (F.col("previous") - F.col("current")).alias("drop"),
        )
    )

