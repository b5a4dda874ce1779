"""The layered tables every report builds on, derived from the raw table.

``raw -> staged -> metrics -> dim_channels, dim_videos, fact``.

Nothing is computed or written until a report's result is asked for.  Jobs
that store marts are in :mod:`clipstats.plans.refresh`.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats.operators import marts, metrics, staging
from clipstats.sources import tables

# Clock used when a job is run without one, so results are reproducible.
DEFAULT_UPDATED_AT = "2026-08-30 06:00:00"


@dataclass
class Layers:
    raw: DataFrame
    staged: DataFrame
    metrics: DataFrame

    @property
    def dim_channels(self) -> DataFrame:
        return marts.dim_channels(self.metrics)

    @property
    def dim_videos(self) -> DataFrame:
        return marts.dim_videos(self.metrics)

    def fact(self, updated_at=DEFAULT_UPDATED_AT) -> DataFrame:
        return marts.fact_daily_performance(self.metrics, updated_at)


def layers_from_raw(raw: DataFrame) -> Layers:
    """Lazy layers over any raw DataFrame (nothing is written)."""
    staged = staging.staged_snapshots(raw)
    return Layers(raw=raw, staged=staged, metrics=metrics.daily_metrics(staged))


def layers(spark: SparkSession, folder: str) -> Layers:
    """Lazy layers over the raw table stored in ``folder``."""
    return layers_from_raw(tables.read_raw(spark, folder))


def shared_layers(spark: SparkSession, folder: str) -> Layers:
    """Lazy layers for reports that join several of them: most share one read and shuffle of the raw table.

    Spark reuses a shuffle only for equal plans, and each layer would take
    other columns out of it.  A condition that always holds, on a hash of all
    columns, makes every layer ask for the same ones.  A layer that a join
    filters by key before the shuffle still reads for itself.
    """
    lay = layers(spark, folder)
    least = F.lit(-(2**63)).cast("long")
    lay.metrics = lay.metrics.where(F.xxhash64(*lay.metrics.columns) >= least)
    return lay
