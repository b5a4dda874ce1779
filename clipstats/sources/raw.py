"""The append-only raw table, loaded from landing files."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from clipstats import schemas
from clipstats.sources import landing


def load_landed_date(spark: SparkSession, landing_root: str, raw_path: str, execution_date: str,
                     ingested_at, entity: str = "videos") -> DataFrame:
    """Append every record of one date's landing files to the raw table.

    Only the date's prefix is scanned.  The load is forced: running it twice
    appends everything twice (staging keeps the latest copy).  The append is
    one Spark job, so a malformed file or an undated path fails the whole load
    and the job commit leaves nothing behind.  Returns one summary row:
    ``execution_date, files_loaded, rows_loaded, status``.
    """
    paths = landing.date_paths(spark, landing_root, [execution_date], entity)
    files = 0
    rows = 0
    if paths:
        files = len(landing.list_dirs(spark, f"{paths[0]}/payload_*"))
        obs = Observation("load")
        loaded = landing.with_lineage(landing.read_landing(spark, paths), ingested_at).observe(
            obs, F.count(F.lit(1)).alias("rows")
        )
        loaded.write.mode("append").partitionBy("execution_date").parquet(raw_path)
        rows = int(obs.get["rows"])
    return spark.createDataFrame(
        [(execution_date, files, rows, "SUCCESS")],
        "execution_date string, files_loaded bigint, rows_loaded bigint, status string",
    ).select(F.col("execution_date").cast("date"), "files_loaded", "rows_loaded", "status")


def replace_raw_from_landing(spark: SparkSession, landing_root: str, raw_path: str, dates,
                             ingested_at, entity: str = "videos") -> DataFrame:
    """Rebuild the raw table from the landed files of ``dates`` in one scan.

    Every file of those dates is loaded once with load time ``ingested_at`` and
    the result replaces the raw table.  Returns the new raw table.
    """
    paths = landing.date_paths(spark, landing_root, dates, entity)
    if not paths:
        raise FileNotFoundError(f"no landing files for the requested dates under {landing_root}")
    rows = landing.with_lineage(landing.read_landing(spark, paths), ingested_at)
    rows.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(
        "execution_date"
    ).parquet(raw_path)
    return read_raw_table(spark, raw_path)


def read_raw_table(spark: SparkSession, raw_path: str) -> DataFrame:
    """A raw table written by the loaders (partitioned by ``execution_date``)."""
    return spark.read.schema(schemas.RAW_TABLE).parquet(raw_path).select(
        "raw_payload", "execution_date", "ingested_at", "source_file"
    )
