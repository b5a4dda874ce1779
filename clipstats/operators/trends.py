"""How views develop: level changes, fading, launches next to each other, and weekdays.

All functions build on the gapless daily series of
:func:`clipstats.operators.analytics.calendar_daily_views`.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType

from clipstats.operators.components import stored


# --- level changes ---------------------------------------------------------------

def best_cuts(values: np.ndarray, shortest: int = 7) -> list[int]:
    """Where to cut a series so that squared distances to the stretches' means, plus a charge per cut, are least.

    A cut costs three times the series' noise, half the mean squared step
    between neighbours, times the logarithm of its length.  Of equal totals
    the one with the fewest cuts wins, then that with the earliest.  The best
    cuts of every tail of the series are found from its end backwards.
    """
    n = len(values)
    if n < 2 * shortest or np.ptp(values) == 0:
        return []
    charge = 3 * np.mean(np.diff(values) ** 2) / 2 * math.log(n)
    centred = values - values.mean()
    sums, squares = (np.concatenate(([0.0], np.cumsum(part))) for part in (centred, centred**2))
    cost, cuts, following = np.full(n + 1, np.inf), np.zeros(n + 1, int), np.full(n + 1, n)
    cost[n], cuts[n] = -charge, -1
    for start in range(n - shortest, -1, -1):
        ends = np.arange(start + shortest, n + 1)
        spread = squares[ends] - squares[start] - (sums[ends] - sums[start]) ** 2 / (ends - start)
        total = spread + charge + cost[ends]
        ties = ends[total <= total.min() + 1e-10 * squares[n]]
        end = ties[np.argmin(cuts[ties])]
        cost[start], cuts[start], following[start] = total[end - ends[0]], cuts[end] + 1, end
    found, at = [], following[0]
    while at < n:
        found.append(int(at))
        at = following[at]
    return found


@F.pandas_udf(ArrayType(IntegerType()))
def _breaks(series: pd.Series) -> pd.Series:
    return series.map(lambda views: best_cuts(np.log1p(views)))


def view_trend_breaks(calendar: DataFrame) -> DataFrame:
    """The dates on which a video's daily views settle at a new level, with the mean views on either side.

    Levels last seven dates or more and are compared on a logarithmic scale.
    The first observed date has no measured gain and is left out.  A video's
    series, bounded by the tracked days, is handled as one array.
    """
    # The first date sorts first and is cut off.
    series = F.sort_array(F.collect_list(F.struct("calendar_date", "estimated_daily_views")))
    rows = calendar.groupBy("video_id").agg(series.alias("_all")).select(
        "video_id", F.slice("_all", F.lit(2), F.size("_all")).alias("_days")
    ).where(F.size("_days") >= 14)
    cut = rows.withColumn("_cuts", _breaks(F.col("_days.estimated_daily_views"))).where(F.size("_cuts") > 0)
    edges = F.concat(F.array(F.lit(0)), "_cuts", F.array(F.size("_days")))
    placed = cut.withColumn("_edges", edges).select("video_id", "_days", "_edges", F.posexplode("_cuts").alias("_no", "_at"))

    def level(first, end):
        views = F.slice("_days", first + 1, end - first)["estimated_daily_views"]
        return F.aggregate(views, F.lit(0.0), lambda total, own: total + own) / (end - first)

    return placed.select(
        "video_id", F.get("_days", F.col("_at"))["calendar_date"].alias("break_date"),
        level(F.get("_edges", F.col("_no")), F.col("_at")).alias("level_before"),
        level(F.col("_at"), F.get("_edges", F.col("_no") + 2)).alias("level_after"),
    )


# --- fading -----------------------------------------------------------------------

def time_to_fade(calendar: DataFrame, launched: DataFrame) -> DataFrame:
    """Per channel, the share of videos that still gain views at each age at which one fades.

    ``launched`` comes from ``launched_videos``.  A video fades when a week's
    gain falls below a tenth of its best week so far; videos that never gained
    in a week are left out.  Those that still gain when tracking ends count up
    to that age and as unknown afterwards (a product-limit estimate).
    """
    days = calendar.select("video_id", "calendar_date", "estimated_daily_views").join(
        launched, "video_id"
    ).where("calendar_date >= publish_date")
    by_date = Window.partitionBy("video_id").orderBy("calendar_date")
    week, so_far = by_date.rowsBetween(-6, 0), by_date.rowsBetween(Window.unboundedPreceding, 0)
    gain = F.when(F.count(F.lit(1)).over(week) == 7, F.sum("estimated_daily_views").over(week))
    days = days.withColumn("_gain", gain).withColumn("_best", F.max("_gain").over(so_far))
    age = F.datediff("calendar_date", "publish_date")
    videos = days.groupBy("video_id", "channel_id").agg(
        F.max("_best").alias("_best"), F.max(age).alias("_last"), F.min(F.when(F.col("_gain") < F.col("_best") / 10, age)).alias("_faded"),
    ).where("_best > 0")
    ages = videos.groupBy("channel_id", F.coalesce("_faded", "_last").alias("age_days")).agg(
        F.count(F.lit(1)).alias("_ended"), F.count("_faded").alias("faded")
    )
    by_age = Window.partitionBy("channel_id").orderBy("age_days")
    onward = by_age.rowsBetween(0, Window.unboundedFollowing)
    return ages.withColumn("at_risk", F.sum("_ended").over(onward)).where("faded > 0").select(
        "channel_id", "age_days", "at_risk", "faded",
        F.product(1 - F.col("faded") / F.col("at_risk")).over(by_age.rowsBetween(Window.unboundedPreceding, 0)).alias("gaining_share"),
    )


# --- launches next to each other ------------------------------------------------------

def launch_interference(calendar: DataFrame, launched: DataFrame, videos: DataFrame) -> DataFrame:
    """What a channel's other videos gain in the week of a launch and in the two weeks before.

    A ``trend_ratio`` below 1 says that their decline got steeper.  Only videos
    tracked throughout count, from the day before the earlier week on.  Series
    have no holes, so weekly sums are taken along each video's own series, and
    launches meet them by channel and date.
    """
    by_date = Window.partitionBy("video_id").orderBy("calendar_date")
    span = {"earlier_views": (-14, -8), "before_views": (-7, -1), "after_views": (0, 6)}
    sums = {name: F.sum("estimated_daily_views").over(by_date.rowsBetween(*days)) for name, days in span.items()}
    weeks = calendar.select("video_id", "calendar_date", "estimated_daily_views").withColumns(
        {**sums, "_days": F.count(F.lit(1)).over(by_date.rowsBetween(-15, 6))}
    ).where("_days = 22")
    own = videos.select("video_id", "channel_id", F.to_date("published_at").alias("_published"))
    launches = launched.where("channel_id is not null").select("channel_id", F.col("publish_date").alias("launch_date")).distinct()
    others = weeks.join(own, "video_id").withColumn("launch_date", F.col("calendar_date")).join(
        launches, ["channel_id", "launch_date"]
    ).where(~F.col("_published").eqNullSafe(F.col("launch_date")))
    totals = others.groupBy("channel_id", "launch_date").agg(
        F.count(F.lit(1)).alias("other_videos"), *[F.sum(name).alias(name) for name in span]
    )
    before, earlier = F.col("before_views"), F.col("earlier_views")
    ratio = F.col("after_views") / before / (before / earlier)
    return totals.withColumn("trend_ratio", F.when((before != 0) & (earlier != 0), ratio))


# --- weekdays ------------------------------------------------------------------------------

def weekday_effects(calendar: DataFrame, rounds: int = 10) -> DataFrame:
    """How much each weekday (1 is Monday) lifts or lowers a channel's views, whatever the channel's size.

    The table of channels and weekdays, on a logarithmic scale, is swept by
    medians of rows and columns in turn, which outliers don't move, until the
    rest shrinks by less than 1 % a round.  Channels without views on some
    weekday's dates are left out; without channels there are no rows.
    """
    spark = calendar.sparkSession
    daily = calendar.where("channel_id is not null").groupBy("channel_id", "calendar_date").agg(
        F.sum("estimated_daily_views").alias("views")
    )
    day = F.weekday("calendar_date")
    means = [F.log1p(F.avg(F.when(day == number, F.col("views")))) for number in range(7)]
    table = stored(daily.groupBy("channel_id").agg(F.array(*means).alias("cells")).where("not exists(cells, c -> c is null)"))
    channels = table.count()
    swept = []
    if channels:
        left = None
        for _ in range(rounds):
            rest = _less_row_median(_swept(swept))
            swept.append(list(table.select(rest.alias("c")).agg(*[F.median(F.col("c")[i]) for i in range(7)]).first()))
            total = F.aggregate(_swept(swept), F.lit(0.0), lambda s, cell: s + F.abs(cell))
            before, left = left, table.agg(F.sum(total)).first()[0]
            if left == 0 or (before is not None and abs(before - left) <= 0.01 * before):
                break
    sums = [sum(column) for column in zip(*swept)]
    effects = [own - sorted(sums)[3] for own in sums]
    return spark.createDataFrame(
        [(number, channels, effect, math.exp(effect)) for number, effect in enumerate(effects, 1)],
        "weekday int, channels long, effect double, factor double",
    )


def _less_row_median(cells):
    return F.transform(cells, lambda cell: cell - F.sort_array(cells)[3])


def _swept(columns: list[list[float]]):
    """The cells after the rounds so far, each given by the medians taken from its columns."""
    taken = F.array(*[F.array(*map(F.lit, own)) for own in columns]).cast("array<array<double>>")
    return F.aggregate(
        taken, F.col("cells"), lambda cells, own: F.zip_with(_less_row_median(cells), own, lambda cell, median: cell - median)
    )
