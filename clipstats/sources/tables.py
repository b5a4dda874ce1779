"""Reading the stored tables: captured responses, the registry and the raw table.

Each table is a Parquet dataset named ``<name>.parquet`` inside a folder.  Only
the columns a job selects are read, and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clipstats import session

RAW_SNAPSHOTS = "raw_video_snapshots"
CHANNEL_REGISTRY = "channel_registry"
CHANNEL_RESPONSES = "channel_responses"
PLAYLIST_PAGES = "playlist_pages"
VIDEO_RESPONSES = "video_responses"
LANDING_FILES = "landing_files"
STORED_FACT = "stored_fact"
STORED_DIM_CHANNELS = "stored_dim_channels"
STORED_DIM_VIDEOS = "stored_dim_videos"


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of ``folder`` by name.

    The session is first given the settings the operators rely on (UTC
    clocks, ANSI casts), so jobs behave the same on a session they are handed.
    """
    session.configure(spark)
    return spark.read.parquet(table_path(folder, name))


def read_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The append-only raw table: ``raw_payload, execution_date, ingested_at, source_file``."""
    return read_table(spark, folder, RAW_SNAPSHOTS).select(
        "raw_payload", "execution_date", "ingested_at", "source_file"
    )
