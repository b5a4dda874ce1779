"""Data tests over the marts.  Each check returns its violations; none means pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

NOT_NULL_COLUMNS = ("performance_pk", "video_id", "channel_id", "snapshot_date")


def check_unique(df: DataFrame, cols=("performance_pk",)) -> DataFrame:
    """Non-null key values that occur more than once, with their count."""
    cols = list(cols)
    present = None
    for c in cols:
        p = F.col(c).isNotNull()
        present = p if present is None else present & p
    return (
        df.filter(present)
        .groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("occurrences"))
        .filter(F.col("occurrences") > 1)
    )


def check_not_null(df: DataFrame, columns=NOT_NULL_COLUMNS) -> DataFrame:
    """One row per row and required column holding a null: the column name and the key.

    A single scan serves all columns: each row is expanded into the names of
    its null columns.
    """
    names = F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in columns])
    return df.select(
        F.explode(F.filter(names, lambda x: x.isNotNull())).alias("column_name"),
        "video_id", "snapshot_date",
    )


def check_relationship(child: DataFrame, column: str, parent: DataFrame, field: str) -> DataFrame:
    """Child rows whose non-null ``column`` has no ``field`` in the parent (anti-join)."""
    parent_keys = parent.select(F.col(field).alias("_parent_key")).filter(F.col("_parent_key").isNotNull())
    return child.filter(F.col(column).isNotNull()).join(
        parent_keys, F.col(column) == F.col("_parent_key"), "left_anti"
    )


def check_relationships(fact: DataFrame, videos: DataFrame, channels: DataFrame) -> DataFrame:
    """Fact rows with a video or channel id missing from its dimension."""
    cols = ["video_id", "channel_id", "snapshot_date"]
    video = check_relationship(fact, "video_id", videos, "video_id").select(
        F.lit("video").alias("relation"), *cols
    )
    channel = check_relationship(fact, "channel_id", channels, "channel_id").select(
        F.lit("channel").alias("relation"), *cols
    )
    return video.unionByName(channel)


def negative_views(fact: DataFrame):
    return (F.col("cumulative_views") < 0) | (F.col("daily_views") < 0)


def check_non_negative(fact: DataFrame) -> DataFrame:
    """Rows with negative cumulative or daily views; zero passes."""
    return fact.filter(negative_views(fact)).select(
        "performance_pk", "video_id", "snapshot_date", "cumulative_views", "daily_views"
    )


def check_not_future(fact: DataFrame, today) -> DataFrame:
    """Rows dated strictly after ``today``."""
    return fact.filter(F.col("snapshot_date") > F.lit(today).cast("date")).select(
        "performance_pk", "video_id", "snapshot_date"
    )


def quality_report(fact: DataFrame, videos: DataFrame, channels: DataFrame, today) -> DataFrame:
    """The nine data tests as ``test_name, failures, status``.

    The row-level tests share one conditional aggregation over the fact; the
    uniqueness and relationship tests add one aggregation each.
    """
    today = F.lit(today).cast("date")
    row_tests = fact.agg(
        *[F.count(F.when(F.col(c).isNull(), 1)).alias(f"not_null_{c}") for c in NOT_NULL_COLUMNS],
        F.count(F.when(negative_views(fact), 1)).alias("assert_positive_views"),
        F.count(F.when(F.col("snapshot_date") > today, 1)).alias("assert_snapshot_date_not_future"),
    )
    names = [f"not_null_{c}" for c in NOT_NULL_COLUMNS] + [
        "assert_positive_views", "assert_snapshot_date_not_future"
    ]
    stacked = row_tests.select(
        F.explode(F.array(*[F.struct(F.lit(n).alias("test_name"), F.col(n).alias("failures")) for n in names]))
        .alias("t")
    ).select("t.test_name", "t.failures")
    unique = check_unique(fact).agg(F.count(F.lit(1)).alias("failures")).select(
        F.lit("unique_performance_pk").alias("test_name"), "failures"
    )
    rel_video = check_relationship(fact, "video_id", videos, "video_id").agg(
        F.count(F.lit(1)).alias("failures")
    ).select(F.lit("relationships_video_id").alias("test_name"), "failures")
    rel_channel = check_relationship(fact, "channel_id", channels, "channel_id").agg(
        F.count(F.lit(1)).alias("failures")
    ).select(F.lit("relationships_channel_id").alias("test_name"), "failures")
    all_tests = unique.unionByName(stacked).unionByName(rel_video).unionByName(rel_channel)
    return all_tests.withColumn("status", F.when(F.col("failures") == 0, "pass").otherwise("fail"))


class QualityGateFailed(RuntimeError):
    """Raised by ``enforce`` when a data test fails and the caller asked to stop."""


def enforce(report: DataFrame) -> DataFrame:
    """Fail the job when any test of a (small, nine-row) report failed."""
    failed = [r["test_name"] for r in report.filter(F.col("status") == "fail").select("test_name").collect()]
    if failed:
        raise QualityGateFailed(f"data tests failed: {', '.join(sorted(failed))}")
    return report


def source_freshness(raw: DataFrame, now, warn_hours: int = 24, error_hours: int = 48) -> DataFrame:
    """Age of the newest load against warn and error limits.

    ``now`` is a wall-clock time on the same clock as ``ingested_at``.  Exactly
    at a limit does not cross it.  An empty table is an error.
    """
    now = F.lit(str(now)).cast("timestamp_ntz")
    newest = raw.agg(F.max("ingested_at").alias("max_ingested_at"))
    age_micros = F.unix_micros(now.cast("timestamp")) - F.unix_micros(F.col("max_ingested_at").cast("timestamp"))
    return newest.select(
        "max_ingested_at",
        F.floor(age_micros / 1_000_000).cast("bigint").alias("age_seconds"),
        F.when(F.col("max_ingested_at").isNull(), "error")
        .when(age_micros > error_hours * 3_600_000_000, "error")
        .when(age_micros > warn_hours * 3_600_000_000, "warn")
        .otherwise("pass")
        .alias("status"),
    )
