"""Load and data monitoring reports over the raw table and staging."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstats.functions.columns import days_between, path_date, path_entity, payload_epoch


def late_arrival_report(parsed: DataFrame, lookback_days: int = 2) -> DataFrame:
    """Per snapshot date: rows, rows loaded late, rows later than the lookback, worst lag."""
    lag = days_between(F.to_date(F.col("ingested_at")), F.col("snapshot_date"))
    return (
        parsed.select("snapshot_date", lag.alias("lag_days"))
        .groupBy("snapshot_date")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count(F.when(F.col("lag_days") > 0, 1)).alias("rows_late"),
            F.count(F.when(F.col("lag_days") > lookback_days, 1)).alias("rows_beyond_lookback"),
            F.max("lag_days").cast("int").alias("max_lag_days"),
        )
    )


def duplicate_load_report(raw: DataFrame, parsed: DataFrame) -> DataFrame:
    """Per execution date: rows, files loaded more than once, exact repeats, extra snapshots.

    Every count comes from grouped aggregations with map-side combining, so a
    file loaded many times is reduced before any shuffle.
    """
    copies = raw.groupBy("execution_date", "ingested_at", "source_file", F.sha2("raw_payload", 256).alias("_digest")).agg(
        F.count(F.lit(1)).alias("_copies")
    )
    rows = copies.groupBy("execution_date").agg(
        F.sum("_copies").alias("raw_rows"),
        F.sum(F.col("_copies") - 1).alias("exact_repeat_rows"),
    )
    reloaded = (
        raw.groupBy("execution_date", "source_file")
        .agg(F.count_distinct("ingested_at").alias("_loads"))
        .groupBy("execution_date")
        .agg(F.count(F.when(F.col("_loads") > 1, 1)).alias("reloaded_files"))
    )
    extra = (
        parsed.groupBy("execution_date", "video_id", "snapshot_date")
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy("execution_date")
        .agg(F.sum(F.col("_n") - 1).alias("extra_snapshots"))
    )
    return rows.join(reloaded, "execution_date", "left").join(extra, "execution_date", "left").select(
        "execution_date",
        F.col("raw_rows").cast("bigint"),
        F.coalesce("reloaded_files", F.lit(0)).cast("bigint").alias("reloaded_files"),
        F.col("exact_repeat_rows").cast("bigint"),
        F.coalesce("extra_snapshots", F.lit(0)).cast("bigint").alias("extra_snapshots"),
    )


def _json_type(value):
    schema = F.schema_of_variant(value)
    return (
        F.when(F.is_variant_null(value), "null")
        .when(schema.startswith("ARRAY"), "array")
        .when(schema.startswith("OBJECT"), "object")
        .when(schema == "STRING", "string")
        .when(schema == "BOOLEAN", "boolean")
        .otherwise("number")
    )


def payload_field_profile(raw: DataFrame) -> DataFrame:
    """How often each top-level payload key is present, and with which JSON type.

    Payloads are parsed to VARIANT (a repeated key keeps its last value) and
    their top-level object is exploded into ``(key, value)`` pairs.
    ``absent_rows`` is the number of raw rows lacking the key.
    """
    pairs = raw.select(
        F.explode(F.expr("cast(parse_json(raw_payload) as map<string, variant>)")).alias("field", "_v")
    ).select("field", _json_type(F.col("_v")).alias("json_type"))
    total = raw.agg(F.count(F.lit(1))).scalar()
    by_type = pairs.groupBy("field", "json_type").agg(F.count(F.lit(1)).alias("rows"))
    return by_type.withColumn(
        "absent_rows", total - F.sum("rows").over(Window.partitionBy("field"))
    ).select("field", "json_type", "rows", F.col("absent_rows").cast("bigint"))


def registry_coverage(registry: DataFrame, responses: DataFrame, parsed: DataFrame) -> DataFrame:
    """Reconcile the channel registry with captured responses and with the data."""
    reg = registry.groupBy("channel_id").agg(F.count(F.lit(1)).alias("registry_entries"))
    resp = responses.select("channel_id").distinct().withColumn("has_response", F.lit(True))
    data = (
        parsed.filter(F.col("channel_id").isNotNull())
        .groupBy("channel_id")
        .agg(F.count_distinct("video_id").alias("data_videos"), F.max("snapshot_date").alias("latest_data_date"))
    )
    ids = (
        reg.select("channel_id").unionByName(resp.select("channel_id")).unionByName(data.select("channel_id"))
        .filter(F.col("channel_id").isNotNull()).distinct()
    )
    return (
        ids.join(reg, "channel_id", "left").join(resp, "channel_id", "left").join(data, "channel_id", "left")
        .select(
            "channel_id",
            F.col("registry_entries").isNotNull().alias("in_registry"),
            F.coalesce("has_response", F.lit(False)).alias("has_response"),
            F.col("data_videos").isNotNull().alias("in_data"),
            F.coalesce("registry_entries", F.lit(0)).cast("bigint").alias("registry_entries"),
            F.coalesce("data_videos", F.lit(0)).cast("bigint").alias("data_videos"),
            "latest_data_date",
        )
    )


def snapshot_date_mismatch(parsed: DataFrame) -> DataFrame:
    """Records whose labelled snapshot date differs from their landing path's date."""
    return (
        parsed.filter(F.col("snapshot_date") != F.col("execution_date"))
        .groupBy("source_file", "snapshot_date", "execution_date")
        .agg(F.count(F.lit(1)).alias("records"))
        .withColumn("days_off", days_between(F.col("snapshot_date"), F.col("execution_date")))
    )


def lineage_report(raw: DataFrame) -> DataFrame:
    """Per landing file: entity, date and epoch parsed from its path, and whether
    the stored execution dates agree with the path's date."""
    files = raw.groupBy("source_file").agg(
        F.count_distinct("execution_date").alias("stored_dates"),
        F.min("execution_date").alias("_lo"),
        F.max("execution_date").alias("_hi"),
        F.count(F.when(F.col("execution_date").isNull(), 1)).alias("_null_dates"),
    )
    pdate = path_date(F.col("source_file"))
    agrees = (
        pdate.isNotNull() & (F.col("_null_dates") == 0)
        & (F.col("_lo") == pdate) & (F.col("_hi") == pdate)
    )
    return files.select(
        "source_file",
        path_entity(F.col("source_file")).alias("entity"),
        pdate.alias("path_date"),
        payload_epoch(F.col("source_file")).alias("payload_epoch"),
        "stored_dates",
        F.coalesce(agrees, F.lit(False)).alias("agrees"),
    )


def load_summary(raw: DataFrame) -> DataFrame:
    """Per execution date and load (its ``ingested_at``): files and rows appended."""
    return raw.groupBy("execution_date", "ingested_at").agg(
        F.count_distinct("source_file").alias("files_loaded"),
        F.count(F.lit(1)).alias("rows_loaded"),
    ).withColumn("status", F.lit("SUCCESS"))


def first_loads(raw: DataFrame) -> DataFrame:
    """The rows of each file's first load (its least ``ingested_at``)."""
    first = raw.groupBy("source_file").agg(F.min("ingested_at").alias("_first"))
    return raw.join(first, "source_file").filter(F.col("ingested_at") == F.col("_first")).drop("_first")


def landing_manifest(raw: DataFrame) -> DataFrame:
    """Inventory of landing files: date, records of the first load, load history."""
    records = raw.select("source_file", "ingested_at", F.sha2("raw_payload", 256).alias("_digest")).distinct()
    per_load = records.groupBy("source_file", "ingested_at").agg(F.count("_digest").alias("_records"))
    return per_load.groupBy("source_file").agg(
        F.count("ingested_at").alias("loads"),
        F.min("ingested_at").alias("first_loaded_at"),
        F.max("ingested_at").alias("last_loaded_at"),
        F.min_by("_records", "ingested_at").alias("records_count"),
    ).select(
        "source_file",
        path_date(F.col("source_file")).alias("landing_date"),
        F.coalesce("records_count", F.lit(0)).cast("bigint").alias("records_count"),
        "loads", "first_loaded_at", "last_loaded_at",
    )
