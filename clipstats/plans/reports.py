"""Ready-to-run jobs over a folder of stored tables.

Each function takes a session and the folder holding the tables and returns
the result as a lazy DataFrame.  Clocks and thresholds default to fixed values
so repeated runs give identical results; pass other values to change them.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats import session
from clipstats.operators import (
    analytics, approx, extract, history, identities, launches, listings, marts, metrics, modeling, monitoring, quality, returning,
    staging, trends,
)
from clipstats.plans.layers import DEFAULT_UPDATED_AT, layers, shared_layers
from clipstats.sources import tables

LOG = logging.getLogger("clipstats")

DEFAULT_TODAY = "2026-08-30"
LAST_FULL_WEEK_START = "2026-08-23"
BACKTEST_FIRST, BACKTEST_LAST = "2026-08-23", "2026-08-29"
DEFAULT_STALE_AS_OF = "2026-08-29"
DEFAULT_FRESHNESS_NOW = "2026-09-02 06:00:00"


# --- staging and metrics ---------------------------------------------------

def parse_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Typed snapshot columns and lineage, one row per raw row."""
    return staging.parse_snapshots(tables.read_raw(spark, folder))


def dedupe_latest(spark: SparkSession, folder: str) -> DataFrame:
    """Staging: one snapshot per video and date, the most recently loaded."""
    return layers(spark, folder).staged


def drop_invalid_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Kept keys of the opt-in validity filter; the number of dropped rows is logged."""
    kept, report = staging.drop_invalid_snapshots(layers(spark, folder).staged)
    counts = report.first()
    LOG.warning("drop_invalid_snapshots: dropped %d of %d staged rows",
                counts["dropped_rows"], counts["input_rows"])
    return kept.select("video_id", "channel_id", "snapshot_date")


def previous_observation(spark: SparkSession, folder: str) -> DataFrame:
    """Each staged snapshot with the video's counters at its previous observation."""
    return metrics.previous_observation(layers(spark, folder).staged)


def daily_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Daily counter increases and engagement rate per video and date."""
    return layers(spark, folder).metrics


def engagement_rate(spark: SparkSession, folder: str) -> DataFrame:
    """Engagement rate of every staged snapshot, exactly rounded."""
    return metrics.engagement_rates(layers(spark, folder).staged)


def performance_key(spark: SparkSession, folder: str) -> DataFrame:
    """Surrogate key of each staged video and date."""
    return marts.performance_key(layers(spark, folder).staged)


# --- marts -----------------------------------------------------------------

def dim_channels(spark: SparkSession, folder: str) -> DataFrame:
    """Channel dimension: one row per channel id and reported title."""
    return layers(spark, folder).dim_channels


def dim_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Video dimension: attributes from each video's latest snapshot."""
    return layers(spark, folder).dim_videos


def fact_daily_performance(spark: SparkSession, folder: str, updated_at=DEFAULT_UPDATED_AT) -> DataFrame:
    """The daily performance fact, one row per video and date."""
    return layers(spark, folder).fact(updated_at)


# --- analytics over the star schema ----------------------------------------

def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows on the globally latest snapshot date."""
    fact = shared_layers(spark, folder).fact()
    return analytics.latest_snapshot(fact).select("video_id", "snapshot_date", "daily_views")


def star_join(spark: SparkSession, folder: str) -> DataFrame:
    """Fact joined to both dimensions; renamed channels fan out."""
    lay = shared_layers(spark, folder)
    return analytics.star_join(lay.fact(), lay.dim_videos, lay.dim_channels).select(
        "video_id", "snapshot_date", "video_title", "channel_title", "daily_views"
    )


def star_join_current_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Fact joined to both dimensions with one current title per channel."""
    lay = shared_layers(spark, folder)
    return analytics.star_join_current_titles(lay.fact(), lay.dim_videos, lay.dim_channels).select(
        "video_id", "snapshot_date", "video_title", "channel_title", "daily_views"
    )


def top_videos_by_velocity(spark: SparkSession, folder: str, k: int = 5) -> DataFrame:
    """The fastest-growing videos on the latest date, with titles and reach."""
    lay = shared_layers(spark, folder)
    return analytics.top_videos_by_velocity(lay.fact(), lay.dim_videos, lay.dim_channels, k)


def channel_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel title on the latest date: videos, views, mean rate, reach."""
    lay = shared_layers(spark, folder)
    return analytics.channel_engagement(lay.fact(), lay.dim_channels)


def marts_from_storage(spark: SparkSession, folder: str) -> DataFrame:
    """Channel report over the stored star schema; raw data plays no part."""
    stored = (tables.STORED_FACT, tables.STORED_DIM_CHANNELS, tables.STORED_DIM_VIDEOS)
    return analytics.stored_channel_report(*(tables.read_table(spark, folder, name) for name in stored))


def calendar_daily_views(spark: SparkSession, folder: str, until: str = DEFAULT_TODAY) -> DataFrame:
    """Daily views of every video without holes; gains over missed days are spread."""
    return analytics.calendar_daily_views(layers(spark, folder).metrics, until)


def layer_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw table, both dimensions and the fact."""
    lay = shared_layers(spark, folder)
    return analytics.layer_counts(lay.raw, lay.dim_channels, lay.dim_videos, lay.fact())


# --- analytics over daily metrics ------------------------------------------

def channel_daily_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and date: videos, summed increases and reach."""
    return analytics.channel_daily_rollup(layers(spark, folder).metrics)


def channel_weekly_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Per channel and Monday-to-Sunday week: videos, observations, gains."""
    return analytics.channel_weekly_rollup(layers(spark, folder).metrics)


def channel_share_of_views(spark: SparkSession, folder: str) -> DataFrame:
    """Each channel's share of the date's daily views, with its rank."""
    return analytics.channel_share_of_views(analytics.channel_daily_rollup(layers(spark, folder).metrics))


def channel_momentum(spark: SparkSession, folder: str) -> DataFrame:
    """Week-over-week growth of each channel's daily views, per date."""
    return analytics.channel_momentum(analytics.channel_daily_rollup(layers(spark, folder).metrics))


def engagement_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Daily views with subtotals per channel, per date and overall."""
    return analytics.engagement_rollup(layers(spark, folder).metrics)


def rolling_7day_views(spark: SparkSession, folder: str) -> DataFrame:
    """Trailing seven-day view gain per video and date."""
    return analytics.rolling_7day_views(layers(spark, folder).metrics)


def top_videos_per_channel(spark: SparkSession, folder: str, k: int = 3) -> DataFrame:
    """The top videos by daily views per channel and date."""
    return analytics.top_videos_per_channel(layers(spark, folder).metrics, k)


def topic_engagement(spark: SparkSession, folder: str) -> DataFrame:
    """Daily views and mean engagement per topic and date."""
    return analytics.topic_engagement(_metrics_with_topics(layers(spark, folder).staged))


def _metrics_with_topics(staged: DataFrame) -> DataFrame:
    # Topics ride along the metrics window instead of a join back on the key.
    prev = metrics.with_previous(staged)
    return prev.select(
        "video_id", "snapshot_date", "topic_categories",
        metrics.counter_delta(F.col("view_count"), F.col("prev_view_count")).alias("daily_views"),
        metrics.engagement_rate(F.col("like_count"), F.col("comment_count"), F.col("view_count"))
        .alias("engagement_rate_pct"),
    )


def publish_age_curve(spark: SparkSession, folder: str) -> DataFrame:
    """View gain by video age in days since publishing."""
    return analytics.publish_age_curve(layers(spark, folder).metrics)


def view_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """First date each video reached each cumulative-view milestone."""
    return analytics.view_milestones(layers(spark, folder).metrics)


def stale_videos(spark: SparkSession, folder: str, as_of=DEFAULT_STALE_AS_OF, threshold_days: int = 7) -> DataFrame:
    """Videos not observed for more than the threshold before the as-of date."""
    return analytics.stale_videos(layers(spark, folder).dim_videos, as_of, threshold_days)


def observation_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Observations more than one day after the video's previous one."""
    staged = layers(spark, folder).staged
    return analytics.observation_gaps(metrics.daily_metrics(staged, keep_previous=True))


def video_lifetime_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One line per video over its tracked history."""
    return analytics.video_lifetime_summary(layers(spark, folder).metrics)


def first_week_views(spark: SparkSession, folder: str) -> DataFrame:
    """Views gained in the first week after publishing, for launches in the span."""
    lay = layers(spark, folder)
    return analytics.first_week_views(lay.metrics, lay.dim_videos)


def video_retention_curve(spark: SparkSession, folder: str, as_of=DEFAULT_TODAY) -> DataFrame:
    """Views gained in each later week after publishing, against the first, per channel."""
    lay = layers(spark, folder)
    return launches.video_retention_curve(lay.metrics, lay.dim_videos, as_of)


def publish_slot_performance(spark: SparkSession, folder: str, published_until=LAST_FULL_WEEK_START) -> DataFrame:
    """First-week views by weekday and hour of publishing, relative to the channel's usual."""
    lay = layers(spark, folder)
    return launches.publish_slot_performance(lay.metrics, lay.dim_videos, published_until)


def counter_restatements(spark: SparkSession, folder: str) -> DataFrame:
    """Snapshots where a cumulative counter fell."""
    staged = layers(spark, folder).staged
    return analytics.counter_restatements(metrics.with_previous(staged))


# --- how views develop -------------------------------------------------------

def _calendar(daily: DataFrame) -> DataFrame:
    return analytics.calendar_daily_views(daily, DEFAULT_TODAY)


def view_trend_breaks(spark: SparkSession, folder: str) -> DataFrame:
    """Dates on which a video's daily views settle at a new level."""
    return trends.view_trend_breaks(_calendar(layers(spark, folder).metrics))


def time_to_fade(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each channel's videos that still gain views, by age."""
    lay = layers(spark, folder)
    return trends.time_to_fade(_calendar(lay.metrics), analytics.launched_videos(lay.metrics, lay.dim_videos))


def launch_interference(spark: SparkSession, folder: str) -> DataFrame:
    """Views of a channel's other videos around each launch."""
    lay = layers(spark, folder)
    launched = analytics.launched_videos(lay.metrics, lay.dim_videos)
    return trends.launch_interference(_calendar(lay.metrics), launched, lay.dim_videos)


def weekday_effects(spark: SparkSession, folder: str) -> DataFrame:
    """How much each weekday lifts or lowers views across channels."""
    return trends.weekday_effects(_calendar(layers(spark, folder).metrics))


def returning_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos tracked again, new or lost per channel and week, from daily summaries written under a fresh folder."""
    path = f"{session.new_work_dir(spark, 'summaries')}/videos"
    returning.add_daily_summaries(staging.parse_snapshots(tables.read_raw(spark, folder)), path, DEFAULT_TODAY)
    return returning.returning_videos(returning.read_daily_summaries(spark, path))


# --- what belongs together -----------------------------------------------------

def channel_identities(spark: SparkSession, folder: str) -> DataFrame:
    """One lasting identity per channel id, from all titles in the raw table and the stored dimension."""
    reported = layers(spark, folder).staged.select("channel_id", "channel_title")
    earlier = tables.read_table(spark, folder, tables.STORED_DIM_CHANNELS)
    return identities.channel_identities(reported.union(earlier.select("channel_id", "channel_title")))


def reuploaded_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos that their channel uploaded again under nearly the same title."""
    return identities.reuploaded_videos(layers(spark, folder).dim_videos)


# --- title histories -------------------------------------------------------

def channel_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of each channel's reported title."""
    return history.channel_title_history(layers(spark, folder).staged)


def video_title_history(spark: SparkSession, folder: str) -> DataFrame:
    """Type 2 history of each video's title."""
    return history.video_title_history(layers(spark, folder).staged)


def fact_with_title_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Fact rows with the channel title valid on their date."""
    lay = layers(spark, folder)
    return history.fact_with_title_as_of(lay.fact(), history.channel_title_history(lay.staged))


def channel_title_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Titles shared by several ids and ids reported under several titles."""
    return history.channel_title_conflicts(layers(spark, folder).dim_channels)


# --- data tests ------------------------------------------------------------

def check_unique_key(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: surrogate keys occurring more than once."""
    return quality.check_unique(layers(spark, folder).fact(), ["performance_pk"])


def check_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: fact rows with a null required column."""
    return quality.check_not_null(layers(spark, folder).fact())


def check_relationships(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: fact ids missing from their dimension."""
    lay = layers(spark, folder)
    return quality.check_relationships(lay.fact(), lay.dim_videos, lay.dim_channels)


def check_non_negative_views(spark: SparkSession, folder: str) -> DataFrame:
    """Data test: fact rows with negative views."""
    return quality.check_non_negative(layers(spark, folder).fact())


def check_not_future(spark: SparkSession, folder: str, today=DEFAULT_TODAY) -> DataFrame:
    """Data test: fact rows dated after today."""
    return quality.check_not_future(layers(spark, folder).fact(), today)


def source_freshness(spark: SparkSession, folder: str, now=DEFAULT_FRESHNESS_NOW) -> DataFrame:
    """Age of the newest load against warn and error limits."""
    return quality.source_freshness(tables.read_raw(spark, folder), now)


# --- load and data monitoring ----------------------------------------------

def late_arrival_report(spark: SparkSession, folder: str) -> DataFrame:
    """How late snapshot data reaches the raw table, per snapshot date."""
    return monitoring.late_arrival_report(staging.parse_snapshots(tables.read_raw(spark, folder)))


def duplicate_load_report(spark: SparkSession, folder: str) -> DataFrame:
    """Reloaded files, exact repeats and extra snapshots per execution date."""
    raw = tables.read_raw(spark, folder)
    return monitoring.duplicate_load_report(raw, staging.parse_snapshots(raw))


def payload_field_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Presence and JSON type of each top-level payload key."""
    session.configure(spark)
    return monitoring.payload_field_profile(tables.read_raw(spark, folder))


def registry_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Registry, captured responses and data reconciled per channel id."""
    registry = extract.read_channel_registry(spark, tables.table_path(folder, tables.CHANNEL_REGISTRY))
    responses = tables.read_table(spark, folder, tables.CHANNEL_RESPONSES)
    parsed = staging.parse_snapshots(tables.read_raw(spark, folder))
    return monitoring.registry_coverage(registry, responses, parsed)


def snapshot_date_mismatch(spark: SparkSession, folder: str) -> DataFrame:
    """Records whose snapshot date differs from their landing path date."""
    return monitoring.snapshot_date_mismatch(staging.parse_snapshots(tables.read_raw(spark, folder)))


def with_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Landing-path parts of each file and whether stored dates agree."""
    return monitoring.lineage_report(tables.read_raw(spark, folder))


def load_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Files and rows appended per execution date and load."""
    return monitoring.load_summary(tables.read_raw(spark, folder))


def landing_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """Landing files with record counts and load history."""
    return monitoring.landing_manifest(tables.read_raw(spark, folder))


# --- approximate aggregates and models --------------------------------------

def approx_distinct_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct videos per channel and date."""
    return approx.approx_distinct_videos(staging.parse_snapshots(tables.read_raw(spark, folder)))


def approx_view_gain_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate median and 95th percentile of daily gains per channel."""
    return approx.approx_view_gain_quantiles(layers(spark, folder).metrics)


def view_spike_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    """Daily gains far above the video's recent history."""
    return modeling.view_spike_anomalies(layers(spark, folder).metrics)


def monotone_counter_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Closest non-decreasing view counts per video and their deltas."""
    return modeling.monotone_counter_repair(layers(spark, folder).staged)


def forecast_next_day_views(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast of each video's gain on the day after the latest date."""
    return modeling.forecast_next_day_views(layers(spark, folder).metrics, DEFAULT_TODAY)


def forecast_backtest(spark: SparkSession, folder: str, first=BACKTEST_FIRST, last=BACKTEST_LAST) -> DataFrame:
    """Errors of next-day forecasts over the last week, beside those of repeating the last gain."""
    return modeling.forecast_backtest(layers(spark, folder).metrics, first, last)


def video_growth_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Videos clustered by the shape of their view curve."""
    return modeling.video_growth_segments(layers(spark, folder).metrics)


# --- extraction over captured responses --------------------------------------

def _registry(spark: SparkSession, folder: str) -> DataFrame:
    return extract.read_channel_registry(spark, tables.table_path(folder, tables.CHANNEL_REGISTRY))


def _listing(spark: SparkSession, folder: str) -> DataFrame:
    return extract.playlist_video_ids(tables.read_table(spark, folder, tables.PLAYLIST_PAGES))


def _records(spark: SparkSession, folder: str, extracted_at=extract.DEFAULT_EXTRACTED_AT,
             keep_batch_channel: bool = False) -> DataFrame:
    return extract.flatten_video_items(
        tables.read_table(spark, folder, tables.VIDEO_RESPONSES), extracted_at, keep_batch_channel
    )


def read_channel_registry(spark: SparkSession, folder: str) -> DataFrame:
    """The configured channel list with defaults applied."""
    return _registry(spark, folder)


def resolve_uploads_playlists(spark: SparkSession, folder: str, strict: bool = False) -> DataFrame:
    """Each registered channel's uploads playlist, or not_found."""
    return extract.resolve_uploads_playlists(
        _registry(spark, folder), tables.read_table(spark, folder, tables.CHANNEL_RESPONSES), strict
    )


def playlist_video_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Ordered video ids each run listed per playlist."""
    return _listing(spark, folder)


def listing_moves(spark: SparkSession, folder: str) -> DataFrame:
    """Videos added, removed and moved in each playlist listing since the one before."""
    return listings.listing_moves(_listing(spark, folder), tables.read_table(spark, folder, tables.PLAYLIST_PAGES))


def take_until_published_before(spark: SparkSession, folder: str,
                                cutoff: str = "2026-08-01T00:00:00Z") -> DataFrame:
    """Listings cut at the first video published before the cutoff."""
    return extract.take_until_published_before(_listing(spark, folder), cutoff)


def batch_video_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Listed ids in request batches of at most fifty."""
    return extract.batch_video_ids(_listing(spark, folder))


def flatten_video_items(spark: SparkSession, folder: str) -> DataFrame:
    """Flat snapshot records from captured video-detail responses."""
    return _records(spark, folder)


def hydrate_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Records of the videos each run listed."""
    return extract.hydrate_videos(_listing(spark, folder), _records(spark, folder))


def extraction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Per run and channel: ids discovered, records extracted, ids missing."""
    listing = _listing(spark, folder)
    hydrated = extract.hydrate_videos(listing, _records(spark, folder, keep_batch_channel=True))
    return extract.extraction_summary(listing, hydrated)


def listing_vs_details_gap(spark: SparkSession, folder: str) -> DataFrame:
    """Ids listed but not returned, or returned but not listed."""
    return extract.listing_vs_details_gap(_listing(spark, folder), _records(spark, folder))
