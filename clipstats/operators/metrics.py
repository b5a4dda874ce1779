"""Daily metrics: counters at the previous observation, daily increases, rates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstats import schemas
from clipstats.functions.columns import days_between, engagement_rate

COUNTERS = ("view_count", "like_count", "comment_count")
DELTAS = {"view_count": "daily_views", "like_count": "daily_likes", "comment_count": "daily_comments"}


def _history_window():
    # A video's own history, oldest first, undated rows (at most one per video
    # after staging) ahead of the dated ones.  Partitioning on the plain column
    # lets every per-video window share one shuffle.
    return Window.partitionBy("video_id").orderBy(F.col("snapshot_date").asc_nulls_first())


def with_previous(staged: DataFrame) -> DataFrame:
    """Adds ``prev_snapshot_date``, ``gap_days`` and ``prev_<counter>`` columns.

    The previous observation is the same video's row with the greatest earlier
    date, however many days back.  Rows without a date have no previous
    observation and are no one's previous observation.  All lags are computed
    in one projection over one window, so a single shuffle on ``video_id``
    serves them (and later per-video windows reuse it).
    """
    w = _history_window()
    dated = F.col("snapshot_date").isNotNull()
    prev_date = F.lag("snapshot_date").over(w)
    has_prev = dated & prev_date.isNotNull()
    out = staged.select(
        "*",
        F.when(has_prev, prev_date).alias("prev_snapshot_date"),
        *[F.when(has_prev, F.lag(c).over(w)).alias(f"prev_{c}") for c in COUNTERS],
    )
    return out.withColumn("gap_days", days_between(F.col("snapshot_date"), F.col("prev_snapshot_date")))


def previous_observation(staged: DataFrame) -> DataFrame:
    """Key, previous date, gap and the three counters at the previous observation."""
    return with_previous(staged).select(
        "video_id", "snapshot_date", "prev_snapshot_date", "gap_days",
        F.col("prev_view_count"), F.col("prev_like_count"), F.col("prev_comment_count"),
    )


def counter_delta(current, previous):
    """Increase since the previous observation; 0 on the first one and on a decrease."""
    return F.greatest(current - previous, F.lit(0).cast("bigint"))


def daily_metrics(staged: DataFrame, keep_previous: bool = False) -> DataFrame:
    """Daily increases and engagement rate per video and date.

    A decrease yields 0 and the lower value becomes the next baseline.  The
    rate uses the cumulative counters (see ``engagement_rate``).
    """
    prev = with_previous(staged)
    out = prev.select(
        *[c for c in schemas.METRICS_COLUMNS if c not in DELTAS.values() and c != "engagement_rate_pct"],
        *[counter_delta(F.col(c), F.col(f"prev_{c}")).alias(d) for c, d in DELTAS.items()],
        engagement_rate(F.col("like_count"), F.col("comment_count"), F.col("view_count"))
        .alias("engagement_rate_pct"),
        *(["prev_snapshot_date", "gap_days", "prev_view_count", "prev_like_count",
           "prev_comment_count"] if keep_previous else []),
    )
    cols = schemas.METRICS_COLUMNS + (
        ["prev_snapshot_date", "gap_days", "prev_view_count", "prev_like_count", "prev_comment_count"]
        if keep_previous else []
    )
    return out.select(*cols)


def engagement_rates(staged: DataFrame) -> DataFrame:
    """Engagement rate of every staged snapshot (no window needed)."""
    return staged.select(
        "video_id", "snapshot_date",
        engagement_rate(F.col("like_count"), F.col("comment_count"), F.col("view_count"))
        .alias("engagement_rate_pct"),
    )
