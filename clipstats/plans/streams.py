"""Streaming jobs over a folder's raw table, read as a stream of arriving files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipstats import session
from clipstats.streaming import ingest, silences


def load_new_files_once(spark: SparkSession, folder: str) -> DataFrame:
    """The records of each landing file's first load; later loads of a file add nothing."""
    session.configure(spark)
    work = session.new_work_dir(spark, "stream-files")
    return ingest.load_first_loads_once(spark, ingest.raw_stream(spark, folder), f"{work}/raw", f"{work}/checkpoint")


def streaming_dedupe_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    work = session.new_work_dir(spark, "stream-staging")
    return ingest.streaming_dedupe_snapshots(
        spark, ingest.raw_stream(spark, folder), f"{work}/staged", f"{work}/checkpoint", f"{work}/scratch"
    )


def _load_counts(spark: SparkSession, folder: str) -> DataFrame:
    session.configure(spark)
    work = session.new_work_dir(spark, "stream-loads")
    return ingest.stream_load_counts(spark, ingest.raw_stream(spark, folder), f"{work}/counts", f"{work}/checkpoint")


def streaming_hourly_loads(spark: SparkSession, folder: str) -> DataFrame:
    return ingest.hourly_loads(_load_counts(spark, folder))


def streaming_load_sessions(spark: SparkSession, folder: str, gap_hours: int = 6) -> DataFrame:
    return ingest.load_sessions(_load_counts(spark, folder), gap_hours)


def video_silence_alerts(spark: SparkSession, folder: str) -> DataFrame:
    """Silences of videos in the raw stream, with the date on which each one returned."""
    session.configure(spark)
    work = session.new_work_dir(spark, "stream-silences")
    return silences.watch_silences(spark, ingest.raw_stream(spark, folder), work, f"{work}/checkpoint")
