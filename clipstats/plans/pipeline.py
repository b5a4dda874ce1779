"""End-to-end jobs: extract and land a run, load a date, refresh and test the marts.

Paths are arguments.  Jobs that need somewhere to write take a root folder;
the ``(spark, folder)`` wrappers use a fresh folder under the shared folder
named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats import schemas, session
from clipstats.operators import extract, marts, quality, screening, staging
from clipstats.plans import refresh
from clipstats.plans.layers import DEFAULT_UPDATED_AT, layers, layers_from_raw
from clipstats.sources import landing, raw as raw_source, tables

LOG = logging.getLogger("clipstats")

DEFAULT_BOUNDARY = "2026-08-01 00:00:00"
DEFAULT_TARGET_CLOCK = "2026-08-30 05:00:00"
DEFAULT_TODAY = "2026-08-30"

RECORD_COLUMNS = [
    "video_id", "channel_id", "channel_title", "title", "description", "published_at",
    "view_count", "like_count", "comment_count", "topic_categories", "snapshot_date", "extracted_at",
]


# --- extraction run ----------------------------------------------------------

def latest_run(pages: DataFrame):
    """``(run_id, run_date)`` of the most recent captured run."""
    row = pages.select("run_id", "run_date").orderBy(
        F.col("run_date").desc_nulls_last(), F.col("run_id").desc_nulls_last()
    ).first()
    return (row["run_id"], row["run_date"]) if row else (None, None)


def extract_run(spark: SparkSession, folder: str, run_id, extracted_at: str = extract.DEFAULT_EXTRACTED_AT,
                strict: bool = False):
    """Snapshot records of one run, plus the per-channel extraction summary.

    Channels come from the registry (declared schema); those whose uploads
    playlist does not resolve are skipped, or fail the run in strict mode.
    """
    registry = extract.read_channel_registry(spark, tables.table_path(folder, tables.CHANNEL_REGISTRY))
    resolved = extract.resolve_uploads_playlists(
        registry, tables.read_table(spark, folder, tables.CHANNEL_RESPONSES), strict
    ).filter(F.col("status") == "ok")
    if strict:
        resolved.count()  # raises on an unresolved channel before anything is listed or landed
    pages = tables.read_table(spark, folder, tables.PLAYLIST_PAGES).filter(F.col("run_id") == F.lit(run_id))
    playlists = resolved.select(F.col("uploads_playlist_id").alias("playlist_id"), "channel_id")
    items = extract.playlist_video_ids(pages).join(playlists.select("playlist_id"), "playlist_id", "left_semi")
    responses = (
        tables.read_table(spark, folder, tables.VIDEO_RESPONSES)
        .filter(F.col("run_id") == F.lit(run_id))
        .join(resolved.select("channel_id"), "channel_id", "left_semi")
    )
    records = extract.hydrate_videos(items, extract.flatten_video_items(responses, extracted_at, True))
    summary = extract.extraction_summary(items, records)
    return records, summary


def extract_and_land_run(spark: SparkSession, folder: str, landing_root: str, run_id=None,
                         extracted_at: str = extract.DEFAULT_EXTRACTED_AT, strict: bool = False):
    """Extract one run and land its records under the run date's landing key.

    Returns ``(landed_records, summary, key)``: the records read back from the
    landing files (one row per landed record), the per-channel summary, and the
    key's URI (None when the run had no records and nothing was written).
    """
    pages = tables.read_table(spark, folder, tables.PLAYLIST_PAGES)
    if run_id is None:
        run_id, run_date = latest_run(pages)
    else:
        run_date = pages.filter(F.col("run_id") == F.lit(run_id)).agg(F.max("run_date")).first()[0]
    records, summary = extract_run(spark, folder, run_id, extracted_at, strict)
    epoch = int(dt.datetime.fromisoformat(extracted_at).timestamp())
    key = None
    if run_date is not None:  # else no page of the run was captured, so it has no records
        key = landing.write_landing(records.select(*RECORD_COLUMNS), landing_root, run_date.isoformat(), epoch)
    if key is None:
        empty = spark.createDataFrame([], schemas.SNAPSHOT_RECORD)
        return empty, summary, None
    landed = landing.read_records(spark, [key], schemas.SNAPSHOT_RECORD).select(*RECORD_COLUMNS)
    return landed, summary, key


def extract_and_land_run_job(spark: SparkSession, folder: str) -> DataFrame:
    """The latest captured run, extracted non-strictly and landed under a fresh root."""
    session.configure(spark)
    landed, summary, key = extract_and_land_run(spark, folder, session.new_work_dir(spark, "landing"))
    for row in summary.orderBy("channel_id").collect():  # one row per channel of the run
        LOG.info("run %s channel %s: %d ids discovered, %d records extracted, %d ids missing",
                 row["run_id"], row["channel_id"], row["ids_discovered"], row["records_extracted"],
                 row["missing_ids"])
    LOG.info("landed %s", key or "nothing (no records)")
    return landed


class ResponsesRejected(RuntimeError):
    """Some captured responses can't be extracted."""


def screen_responses(spark: SparkSession, folder: str, quarantine: str, strict: bool = False) -> DataFrame:
    """Check captured responses, write the unusable ones to ``quarantine`` and report on each run.

    In strict mode the job fails, after that write, if any response is rejected.
    """
    pages = tables.read_table(spark, folder, tables.PLAYLIST_PAGES)
    details = tables.read_table(spark, folder, tables.VIDEO_RESPONSES)
    screening.rejected_responses(pages, tables.PLAYLIST_PAGES, "$.contentDetails.videoId", False).union(
        screening.rejected_responses(details, tables.VIDEO_RESPONSES, "$.id", True)
    ).write.parquet(quarantine)
    rejected = spark.read.parquet(quarantine)
    if strict and not rejected.isEmpty():
        raise ResponsesRejected(f"rejected responses are in {quarantine}")
    sources = pages.select("run_id", F.lit(tables.PLAYLIST_PAGES).alias("source")).union(
        details.select("run_id", F.lit(tables.VIDEO_RESPONSES).alias("source"))
    )
    return screening.screening_report(sources, rejected)


def screen_captured_responses(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each captured run may be extracted; unusable responses go to a fresh quarantine table."""
    return screen_responses(spark, folder, f"{session.new_work_dir(spark, 'screening')}/quarantine")


def purge_videos(spark: SparkSession, raw: DataFrame, removed: DataFrame, root: str,
                 updated_at=DEFAULT_UPDATED_AT) -> DataFrame:
    """Write ``raw`` and its marts under ``root`` without the ``removed`` videos; report what went.

    ``root`` gets ``removed/``, ``raw/`` and ``marts/``; ``raw`` itself stays
    as it is.  All other rows, those without a video id too, are unchanged.
    """
    removed.write.parquet(f"{root}/removed")
    removed = spark.read.parquet(f"{root}/removed")
    gone = removed.select(F.col("video_id").alias("_video"))
    named = raw.withColumn("_id", staging.payload_video_id(F.col("raw_payload")))
    same = F.col("_id") == F.col("_video")
    named.join(gone, same, "left_anti").select(*raw.columns).write.partitionBy("execution_date").parquet(f"{root}/raw")
    refresh.refresh_marts(spark, raw_source.read_raw_table(spark, f"{root}/raw"), f"{root}/marts", updated_at, True)
    deleted = named.join(gone, same, "left_semi")
    raw_rows = deleted.groupBy(F.col("_id").alias("video_id")).agg(F.count(F.lit(1)).alias("_raw"))
    fact_rows = layers_from_raw(deleted.select(*raw.columns)).staged.groupBy("video_id").agg(
        F.count(F.lit(1)).alias("_fact")
    )
    zero = F.lit(0).cast("bigint")
    return removed.join(raw_rows, "video_id", "left").join(fact_rows, "video_id", "left").select(
        "video_id", "run_id",
        F.coalesce("_raw", zero).alias("raw_rows_deleted"), F.coalesce("_fact", zero).alias("fact_rows_deleted"),
    )


def purge_removed_videos(spark: SparkSession, folder: str) -> DataFrame:
    """Videos the platform no longer returns, deleted from a new copy of the raw table and its marts."""
    removed = screening.removed_videos(
        tables.read_table(spark, folder, tables.PLAYLIST_PAGES), tables.read_table(spark, folder, tables.VIDEO_RESPONSES)
    )
    return purge_videos(spark, tables.read_raw(spark, folder), removed, session.new_work_dir(spark, "purge"))


# --- marts -------------------------------------------------------------------

def refresh_marts_full(spark: SparkSession, folder: str, updated_at=DEFAULT_UPDATED_AT) -> DataFrame:
    """Full rebuild of both dimensions and the fact from the whole raw table."""
    root = session.new_work_dir(spark, "marts")
    return refresh.refresh_marts_from_metrics(spark, layers(spark, folder).metrics, root, updated_at, True)


def incremental_scenario(spark: SparkSession, raw: DataFrame, root: str, boundary=DEFAULT_BOUNDARY,
                         target_clock=DEFAULT_TARGET_CLOCK, updated_at=DEFAULT_UPDATED_AT,
                         daily: DataFrame | None = None) -> DataFrame:
    """Marts as built from the loads before ``boundary``, then maintained incrementally.

    The first refresh sees only rows loaded before ``boundary`` (clock
    ``target_clock``); the second sees every row (``daily``, the metrics of the
    whole raw table, when already at hand) and merges within the lookback.
    """
    before = raw.filter(F.col("ingested_at") < F.lit(str(boundary)).cast("timestamp_ntz"))
    refresh.refresh_marts(spark, before, root, target_clock, full_refresh=True)
    if daily is None:
        daily = layers_from_raw(raw).metrics
    return refresh.refresh_marts_from_metrics(spark, daily, root, updated_at)


def refresh_marts_incremental(spark: SparkSession, folder: str, boundary=DEFAULT_BOUNDARY) -> DataFrame:
    root = session.new_work_dir(spark, "marts")
    lay = layers(spark, folder)
    return incremental_scenario(spark, lay.raw, root, boundary, daily=lay.metrics)


def incremental_vs_full_drift(spark: SparkSession, folder: str, boundary=DEFAULT_BOUNDARY) -> DataFrame:
    """Fact rows where incremental maintenance and a full rebuild disagree."""
    lay = layers(spark, folder)
    inc = incremental_scenario(spark, lay.raw, session.new_work_dir(spark, "marts"), boundary, daily=lay.metrics)
    full = refresh.refresh_marts_from_metrics(
        spark, lay.metrics, session.new_work_dir(spark, "marts"), DEFAULT_UPDATED_AT, True
    )
    return refresh.fact_drift(inc, full)


def quality_gate(spark: SparkSession, folder: str, today=DEFAULT_TODAY, fail: bool = False) -> DataFrame:
    """Build the marts in full, then run the nine data tests over what was written.

    The tests run after the write and never roll it back; with ``fail`` the
    job raises when any test fails.
    """
    root = session.new_work_dir(spark, "marts")
    fact = refresh.refresh_marts_from_metrics(spark, layers(spark, folder).metrics, root, DEFAULT_UPDATED_AT, True)
    report = quality.quality_report(
        fact, refresh.read_dim(spark, root, "dim_videos"), refresh.read_dim(spark, root, "dim_channels"), today
    )
    return quality.enforce(report) if fail else report


def lookback_filter(spark: SparkSession, folder: str, boundary=DEFAULT_BOUNDARY,
                    days: int = refresh.LOOKBACK_DAYS) -> DataFrame:
    """Daily metrics an incremental run recomputes, against the fact as of ``boundary``."""
    lay = layers(spark, folder)
    before = lay.raw.filter(F.col("ingested_at") < F.lit(str(boundary)).cast("timestamp_ntz"))
    # The target's dates are those of its staged rows: parse only the date field.
    target = staging.parse_snapshots(before).select("snapshot_date")
    cutoff = marts.lookback_cutoff(target, days)
    return marts.lookback_filter(lay.metrics, cutoff).select(
        "video_id", "snapshot_date", "daily_views"
    )


def merge_upsert(spark: SparkSession, folder: str, target_until="2026-07-31",
                 source_from="2026-07-25") -> DataFrame:
    """Upsert of staging rows loaded from ``source_from`` into staging loaded until ``target_until``."""
    session.configure(spark)
    raw = tables.read_raw(spark, folder)
    target = layers_from_raw(raw.filter(F.col("execution_date") <= F.lit(target_until).cast("date"))).staged
    source = layers_from_raw(raw.filter(F.col("execution_date") >= F.lit(source_from).cast("date"))).staged
    cols = ["video_id", "snapshot_date", "view_count"]
    return marts.merge_upsert(
        target.select(*cols, F.lit("target").alias("origin")),
        source.select(*cols, F.lit("source").alias("origin")),
    )


# --- a scheduled day -----------------------------------------------------------

STAGE_REPORT = "stage string, status string, rows bigint, detail string"


class StageFailed(RuntimeError):
    def __init__(self, stage: str, cause: Exception):
        super().__init__(f"stage {stage} failed: {cause}")
        self.stage = stage


def run_daily(spark: SparkSession, folder: str, landing_root: str, raw_path: str, marts_root: str,
              run_id=None, extracted_at: str = extract.DEFAULT_EXTRACTED_AT, load_time=None,
              updated_at=DEFAULT_UPDATED_AT, today=DEFAULT_TODAY, strict: bool = False,
              fail_on_tests: bool = False) -> DataFrame:
    """One scheduled day: extract and land, load the date, refresh marts incrementally, test.

    Stages run in order and the first failure stops the day (``StageFailed``).
    Returns one row per stage: ``stage, status, rows, detail``.
    """
    session.configure(spark)
    report = []

    def stage(name, fn):
        try:
            return fn()
        except Exception as exc:
            raise StageFailed(name, exc) from exc

    landed, summary, key = stage(
        "extract_and_land", lambda: extract_and_land_run(spark, folder, landing_root, run_id, extracted_at, strict)
    )
    landed_rows = landed.count() if key else 0
    report.append(("extract_and_land", "SUCCESS", landed_rows, key or "no records, nothing landed"))
    run_date = None
    if key:
        run_date = landing.path_date_text(key)
        loaded = stage(
            "load", lambda: raw_source.load_landed_date(
                spark, landing_root, raw_path, run_date, load_time or extracted_at.replace("T", " ")[:19]
            ).first()
        )
        report.append(("load", loaded["status"], int(loaded["rows_loaded"]),
                       f"{loaded['files_loaded']} file(s) for {run_date}"))
    if not landing.path_exists(spark, raw_path):
        report += [(name, "SUCCESS", 0, "no raw table yet") for name in ("refresh", "test")]
        return spark.createDataFrame(report, STAGE_REPORT)
    fact = stage("refresh", lambda: refresh.refresh_marts(
        spark, raw_source.read_raw_table(spark, raw_path), marts_root, updated_at))
    report.append(("refresh", "SUCCESS", fact.count(), marts_root))
    tests = quality.quality_report(
        fact, refresh.read_dim(spark, marts_root, "dim_videos"),
        refresh.read_dim(spark, marts_root, "dim_channels"), today,
    ).collect()
    failed = [t["test_name"] for t in tests if t["status"] == "fail"]
    report.append(("test", "FAILED" if failed else "SUCCESS", len(tests), ", ".join(failed) or "all passed"))
    if failed and fail_on_tests:
        raise StageFailed("test", quality.QualityGateFailed(", ".join(failed)))
    return spark.createDataFrame(report, STAGE_REPORT)


def replay(spark: SparkSession, landing_root: str, raw_path: str, marts_root: str, dates, load_time,
           updated_at=DEFAULT_UPDATED_AT) -> DataFrame:
    """Rebuild the raw table and all marts from landed files, without the API.

    One scan covers every requested date prefix; the raw table is replaced
    and the marts are rebuilt in full.  Returns the rebuilt fact.
    """
    raw = raw_source.replace_raw_from_landing(spark, landing_root, raw_path, dates, load_time)
    return refresh.refresh_marts(spark, raw, marts_root, updated_at, full_refresh=True)


def date_range(first: str, last: str) -> list[str]:
    d0, d1 = dt.date.fromisoformat(first), dt.date.fromisoformat(last)
    return [(d0 + dt.timedelta(days=i)).isoformat() for i in range((d1 - d0).days + 1)]
