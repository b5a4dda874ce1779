"""Maintaining the star schema on storage: full rebuilds and incremental merges.

Layout under a marts root: ``dim_channels/`` and ``dim_videos/`` (rebuilt each
run) and ``fact/`` (Parquet partitioned by ``snapshot_date``).  The fact is
built once, then maintained by recomputing the dates inside the lookback and
merging them in: only those ``snapshot_date`` partitions are rewritten, rows of
the target that the source does not replace are kept, and nothing is deleted.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats import schemas, session
from clipstats.functions.layout import clustered_for_write
from clipstats.operators import marts
from clipstats.plans.layers import layers_from_raw
from clipstats.sources import landing

LOOKBACK_DAYS = 2


def fact_path(root: str) -> str:
    return f"{root.rstrip('/')}/fact"


def read_fact(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.schema(schemas.FACT_TABLE).parquet(fact_path(root)).select(*schemas.FACT_COLUMNS)


def read_dim(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = schemas.DIM_CHANNELS_TABLE if name == "dim_channels" else schemas.DIM_VIDEOS_TABLE
    return spark.read.schema(schema).parquet(f"{root.rstrip('/')}/{name}")


def stored_marts(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The stored ``(fact, dim_videos, dim_channels)`` under a marts root.

    The star-schema reports take these directly, e.g.
    ``analytics.top_videos_by_velocity(*stored_marts(spark, root))``, so they read
    the written tables instead of rebuilding them from the raw table.
    """
    session.configure(spark)
    return read_fact(spark, root), read_dim(spark, root, "dim_videos"), read_dim(spark, root, "dim_channels")


def _has_fact(spark: SparkSession, root: str) -> bool:
    return landing.path_exists(spark, fact_path(root)) and bool(
        landing.list_dirs(spark, f"{fact_path(root)}/snapshot_date=*")
    )


def clustered_by_date(fact: DataFrame) -> DataFrame:
    """Fact rows shuffled so each date is written as a few files of bounded size."""
    return clustered_for_write(fact, ["snapshot_date"])


def _write_fact_full(fact: DataFrame, root: str) -> None:
    (
        clustered_by_date(fact).write.mode("overwrite")
        .option("partitionOverwriteMode", "static")
        .partitionBy("snapshot_date")
        .parquet(fact_path(root))
    )


def merge_into_fact(spark: SparkSession, root: str, source: DataFrame, cutoff) -> None:
    """Merge ``source`` fact rows dated on or after ``cutoff`` into the stored fact.

    Rows of the target's affected partitions (pruned on the literal cutoff)
    that the source doesn't replace are set aside under the shared folder,
    since a partition can't be read while it is overwritten; there are few of
    them.  They and the source then replace exactly the partitions they belong
    to.  Partitions before the cutoff are not touched.  One writer at a time is
    assumed; a rerun converges.
    """
    source = source.select(*schemas.FACT_COLUMNS)
    target = read_fact(spark, root).filter(F.col("snapshot_date") >= F.lit(cutoff))
    aside = f"{session.new_work_dir(spark, 'merge')}/kept"
    marts.unmatched(target, source).write.parquet(aside)
    kept = spark.read.schema(schemas.FACT_TABLE).parquet(aside)
    (
        clustered_by_date(kept.unionByName(source)).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("snapshot_date")
        .parquet(fact_path(root))
    )


def refresh_marts_from_metrics(spark: SparkSession, daily: DataFrame, root: str, updated_at,
                               full_refresh: bool = False, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Rebuild both dimensions and build or merge the fact from daily metrics.

    The metrics feed three writes, so they are persisted for the length of the
    refresh (recomputed from lineage if an executor is lost).  An absent or
    empty fact is built in full, as is any ``full_refresh``.  Returns the
    stored fact.
    """
    session.configure(spark)
    daily = daily.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        marts.dim_channels(daily).write.mode("overwrite").parquet(f"{root.rstrip('/')}/dim_channels")
        marts.dim_videos(daily).write.mode("overwrite").parquet(f"{root.rstrip('/')}/dim_videos")
        fact = marts.fact_daily_performance(daily, updated_at)
        cutoff = None
        if not full_refresh and _has_fact(spark, root):
            cutoff = marts.lookback_cutoff(read_fact(spark, root), lookback_days)
        if cutoff is None:
            _write_fact_full(fact, root)
        else:
            merge_into_fact(spark, root, marts.lookback_filter(fact, cutoff), cutoff)
    finally:
        daily.unpersist()
    return read_fact(spark, root)


def refresh_marts(spark: SparkSession, raw: DataFrame, root: str, updated_at,
                  full_refresh: bool = False, lookback_days: int = LOOKBACK_DAYS) -> DataFrame:
    """Stage the raw rows, compute daily metrics and refresh the marts from them."""
    return refresh_marts_from_metrics(
        spark, layers_from_raw(raw).metrics, root, updated_at, full_refresh, lookback_days
    )


BUSINESS_COLUMNS = [
    "channel_id", "daily_views", "daily_likes", "daily_comments",
    "cumulative_views", "cumulative_likes", "cumulative_comments", "engagement_rate_pct",
]


def fact_drift(incremental: DataFrame, full: DataFrame) -> DataFrame:
    """Rows where an incrementally maintained fact disagrees with a full rebuild.

    A full outer join on the key, null-safe; ``updated_at`` and the surrogate
    key are ignored.  Identical rows do not appear.
    """
    inc = incremental.select(
        F.col("video_id").alias("_iv"), F.col("snapshot_date").alias("_id"),
        *[F.col(c).alias(f"i_{c}") for c in BUSINESS_COLUMNS], F.lit(True).alias("_in_inc"),
    )
    ful = full.select(
        "video_id", "snapshot_date",
        *[F.col(c).alias(f"f_{c}") for c in BUSINESS_COLUMNS], F.lit(True).alias("_in_full"),
    )
    joined = inc.join(
        ful, F.col("_iv").eqNullSafe(F.col("video_id")) & F.col("_id").eqNullSafe(F.col("snapshot_date")), "full_outer"
    )
    same = None
    for c in BUSINESS_COLUMNS:
        eq = F.col(f"i_{c}").eqNullSafe(F.col(f"f_{c}"))
        same = eq if same is None else same & eq
    kind = (
        F.when(F.col("_in_full").isNull(), "only_incremental")
        .when(F.col("_in_inc").isNull(), "only_full")
        .when(~same, "different")
    )
    return joined.select(
        F.coalesce(F.col("_iv"), F.col("video_id")).alias("video_id"),
        F.coalesce(F.col("_id"), F.col("snapshot_date")).alias("snapshot_date"),
        kind.alias("kind"),
        F.col("i_daily_views").alias("incremental_daily_views"),
        F.col("f_daily_views").alias("full_daily_views"),
        F.col("i_cumulative_views").alias("incremental_cumulative_views"),
        F.col("f_cumulative_views").alias("full_cumulative_views"),
    ).filter(F.col("kind").isNotNull())
