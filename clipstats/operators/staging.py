"""Staging: type the raw JSON payloads and keep one snapshot per video and date."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstats import schemas

_COUNTERS = ("view_count", "like_count", "comment_count")
# Fields of any length, and their names in a payload.
_LONG = {"video_description": "description", "topic_categories": "topic_categories"}


def _payload_fields(payload):
    # FAILFAST: a payload that is not a JSON object fails the job instead of
    # silently becoming a row of nulls.  A repeated key keeps its last value.
    return F.from_json(payload, schemas.PAYLOAD_AS_TEXT, {"mode": "FAILFAST"})


def payload_video_id(payload):
    """The video id of a raw payload, as staging reads it."""
    return F.from_json(payload, "video_id string", {"mode": "FAILFAST"})["video_id"]


def parse_snapshots(raw: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Typed snapshot columns plus lineage, one output row per raw row.

    Fields are taken by exact, case-sensitive key.  Text fields are kept as
    they are (null when absent).  Counters accept JSON integers and quoted
    integers and become 0 when absent or null; anything else fails the job
    (ANSI cast).  ``published_at`` keeps the wall-clock time and drops any
    zone suffix; ``extracted_at`` is the instant, with its offset applied.
    """
    p = F.col("_p")
    parsed = raw.select(
        _payload_fields(F.col("raw_payload")).alias("_p"),
        "raw_payload", "execution_date", "ingested_at", "source_file",
    )
    columns = [
        p["video_id"].alias("video_id"),
        p["channel_id"].alias("channel_id"),
        p["title"].alias("video_title"),
        p["channel_title"].alias("channel_title"),
        p["description"].alias("video_description"),
        p["published_at"].cast("timestamp_ntz").alias("published_at"),
        *[F.coalesce(p[c].cast("bigint"), F.lit(0).cast("bigint")).alias(c) for c in _COUNTERS],
        p["topic_categories"].alias("topic_categories"),
        p["snapshot_date"].cast("date").alias("snapshot_date"),
        p["extracted_at"].cast("timestamp").alias("extracted_at"),
        F.col("execution_date"),
        F.col("ingested_at"),
        F.col("source_file"),
    ]
    if keep_payload:
        columns.append(F.col("raw_payload"))
    return parsed.select(*columns)


def latest_per_key(df: DataFrame, keys, order) -> DataFrame:
    """Top row per key under ``order`` (a list of sort columns), via ``row_number``.

    Catalyst plans this as a window group limit on both sides of the shuffle,
    so each map task ships at most one row per key: repeated loads and other
    copies of one key are reduced before they are exchanged.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    return df.withColumn("_rn", F.row_number().over(w)).filter(F.col("_rn") == 1).drop("_rn")


def dedupe_latest(parsed_with_payload: DataFrame) -> DataFrame:
    """One row per ``(video_id, snapshot_date)`` (nulls group together).

    The kept row has the greatest ``ingested_at``; ties go to the greatest
    ``extracted_at``, then ``source_file``, then the raw payload text, so rows
    still tied are identical and the result is deterministic.  Re-appending rows
    already present never changes the result.  Input is ``parse_snapshots(raw,
    keep_payload=True)``; the payload is dropped from the output.

    The long fields, description and topics, are read from the payloads that
    are kept, so that the shuffle doesn't carry them twice.
    """
    order = [
        F.col("ingested_at").desc_nulls_last(),
        F.col("extracted_at").desc_nulls_last(),
        F.col("source_file").desc_nulls_last(),
        F.col("raw_payload").desc_nulls_last(),
    ]
    kept = latest_per_key(parsed_with_payload.drop(*_LONG), ["video_id", "snapshot_date"], order)
    payload = _payload_fields(F.col("raw_payload"))
    return kept.withColumns({name: payload[field] for name, field in _LONG.items()}).select(*schemas.STAGING_COLUMNS)


def staged_snapshots(raw: DataFrame) -> DataFrame:
    """Staging over a raw table: parse, then keep the latest snapshot per key."""
    return dedupe_latest(parse_snapshots(raw, keep_payload=True))


def drop_invalid_snapshots(staged: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Opt-in filter: keep rows with a video, channel and date (empty text counts).

    Returns ``(kept, report)`` where ``report`` is a one-row DataFrame holding
    ``input_rows``, ``kept_rows`` and ``dropped_rows``, computed in one pass.
    """
    valid = (
        F.col("video_id").isNotNull()
        & F.col("channel_id").isNotNull()
        & F.col("snapshot_date").isNotNull()
    )
    kept = staged.filter(valid)
    report = staged.agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count(F.when(valid, 1)).alias("kept_rows"),
    ).withColumn("dropped_rows", F.col("input_rows") - F.col("kept_rows"))
    return kept, report
