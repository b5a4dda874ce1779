"""Column expressions shared by the operators.  All are built-in Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WHOLE = "decimal(38,0)"


def exact_ratio_half_up(numerator: Column, denominator: Column, scale: int,
                        precision: int = 29) -> Column:
    """``numerator / denominator`` rounded half up (away from zero) to ``scale`` places.

    Both inputs are whole numbers.  The quotient is formed with integer
    arithmetic on 38-digit decimals, so there is no intermediate rounding and
    no floating point: ``(2 * |n| * 10^scale + |d|) div (2 * |d|)`` is the
    rounded magnitude in units of ``10^-scale``.  A zero or null denominator
    gives null.
    """
    n = numerator.cast(_WHOLE)
    d = F.nullif(denominator.cast(_WHOLE), F.lit(0).cast(_WHOLE))
    two = F.lit(2).cast(_WHOLE)
    magnitude = two * F.abs(n) * F.lit(10 ** scale).cast(_WHOLE) + F.abs(d)
    units = F.call_function("div", magnitude.cast(_WHOLE), (two * F.abs(d)).cast(_WHOLE))
    signed = F.when((n < 0) != (d < 0), -units).otherwise(units).cast("decimal(20,0)")
    step = F.lit(f"{1 / 10 ** scale:.{scale}f}" if scale else "1").cast(f"decimal({scale + 1},{scale})")
    return (signed * step).cast(f"decimal({precision},{scale})")


def engagement_rate(likes: Column, comments: Column, views: Column) -> Column:
    """100 x (likes + comments) / views on cumulative counters, to 4 places.

    Null likes or comments count as 0; a view count of 0 gives null.  Values
    above 100 are kept.  Rounding is exact and half up.
    """
    engaged = F.coalesce(likes, F.lit(0)).cast(_WHOLE) + F.coalesce(comments, F.lit(0)).cast(_WHOLE)
    return exact_ratio_half_up(engaged * F.lit(100).cast(_WHOLE), views, 4)


def mean_rate_half_up(rates_sum_units: Column, rates_count: Column, in_scale: int = 4,
                      out_scale: int = 3) -> Column:
    """Mean of decimal rates, rounded half up to ``out_scale`` places, exactly.

    ``rates_sum_units`` is the sum of the rates in units of ``10^-in_scale``
    (a whole number) and ``rates_count`` the number of non-null rates.
    """
    return exact_ratio_half_up(rates_sum_units, rates_count * F.lit(10 ** in_scale), out_scale)


def rate_units(rate: Column, scale: int = 4) -> Column:
    """A decimal rate as a whole number of ``10^-scale`` units."""
    return (rate * F.lit(10 ** scale)).cast(_WHOLE)


def surrogate_key(video_id: Column, snapshot_date: Column) -> Column:
    """Lower-case hex MD5 of ``video_id || '|' || yyyy-MM-dd``; null parts become ''."""
    return F.md5(
        F.concat(
            F.coalesce(video_id.cast("string"), F.lit("")),
            F.lit("|"),
            F.coalesce(F.date_format(snapshot_date, "yyyy-MM-dd"), F.lit("")),
        )
    )


def landing_key(execution_date: Column, epoch_seconds: Column, entity: str = "videos") -> Column:
    """``raw/entity=E/date=yyyy-MM-dd/payload_T.json.gz`` for a date and an epoch."""
    return F.format_string(
        "raw/entity=%s/date=%s/payload_%d.json.gz",
        F.lit(entity),
        F.date_format(execution_date, "yyyy-MM-dd"),
        epoch_seconds.cast("bigint"),
    )


def path_date(path: Column) -> Column:
    """Date of the first ``date=yyyy-MM-dd`` part of a path, null when there is none."""
    text = F.regexp_extract(path, r"(?:^|/)date=(\d{4}-\d{2}-\d{2})(?:/|$)", 1)
    return F.when(text != "", F.to_date(text, "yyyy-MM-dd"))


def path_entity(path: Column) -> Column:
    """Value of the ``entity=`` part of a path, null when there is none."""
    text = F.regexp_extract(path, r"(?:^|/)entity=([^/]*)(?:/|$)", 1)
    return F.when(F.regexp_like(path, F.lit(r"(^|/)entity=[^/]*(/|$)")), text)


def payload_epoch(path: Column) -> Column:
    """The integer T of a final ``payload_T.json.gz`` part, null when absent."""
    text = F.regexp_extract(path, r"(?:^|/)payload_(\d+)\.json\.gz$", 1)
    return F.when(text != "", text.cast("bigint"))


def week_start(day: Column) -> Column:
    """The Monday on or before ``day``."""
    return F.date_trunc("week", day).cast("date")


def days_between(later: Column, earlier: Column) -> Column:
    """Whole days from ``earlier`` to ``later`` as an int."""
    return F.datediff(later, earlier).cast("int")
