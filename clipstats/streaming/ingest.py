"""Structured Streaming jobs over landing files and the raw table.

All queries run with ``trigger(availableNow=True)``: they process whatever has
arrived, in bounded micro-batches, record progress in their checkpoint and
stop.  Rerunning picks up only what is new; restarting after a failure resumes
from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clipstats import schemas, session
from clipstats.functions.layout import clustered_for_write
from clipstats.operators import marts
from clipstats.operators.staging import parse_snapshots
from clipstats.sources import landing, tables


def landing_glob(root: str, entity: str = "videos") -> str:
    return f"{root.rstrip('/')}/raw/entity={entity}/date=*/payload_*"


def load_new_files_once(spark: SparkSession, landing_root: str, raw_out: str, checkpoint: str,
                        entity: str = "videos", max_files_per_trigger: int = 1000,
                        load_time=None) -> DataFrame:
    """Load each landing file into ``raw_out`` exactly once, across retries and restarts.

    The file source keeps the files it has seen in its checkpoint, and the
    Parquet sink commits through its own log, so a rerun with no new files
    appends nothing and a restart never reloads a file.  ``ingested_at`` is
    ``load_time`` when given, else the file's modification time (when it
    landed).  ``raw_out`` must be this loader's own folder: readers of a
    streaming sink see exactly the committed files.  Returns the raw table.
    """
    session.configure(spark)
    lines = (
        spark.readStream.format("text")
        .option("pathGlobFilter", "*.gz")
        .option("maxFilesPerTrigger", max_files_per_trigger)
        .load(landing_glob(landing_root, entity))
        .select(
            "value",
            F.col("_metadata.file_path").alias("_file"),
            F.col("_metadata.file_modification_time").alias("_file_time"),
        )
    )
    records = landing.parse_arrays(lines)
    clock = F.col("_file_time").cast("timestamp_ntz") if load_time is None else load_time
    rows = landing.with_lineage(records, clock)
    query = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("execution_date")
        .trigger(availableNow=True)
        .start(raw_out)
    )
    query.awaitTermination()
    return spark.read.schema(schemas.RAW_TABLE).parquet(raw_out).select(
        "raw_payload", "execution_date", "ingested_at", "source_file"
    )


ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (off-heap, spills to local disk, checkpointed
    incrementally) unless the session already names a state store."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB_PROVIDER)


def raw_stream(spark: SparkSession, folder: str, max_files_per_trigger: int = 1000) -> DataFrame:
    """The raw table stored in ``folder``, one Parquet file or a folder of many, as a stream of arriving rows."""
    session.configure(spark)
    return (
        spark.readStream.schema(schemas.RAW_TABLE)
        .option("maxFilesPerTrigger", max_files_per_trigger)
        # As a pattern the path may name a single file, which a plain path may not.
        .parquet(tables.table_path(folder, f"{{{tables.RAW_SNAPSHOTS}}}"))
    )


# --- each file's first load -----------------------------------------------------

FIRST_LOADS_TABLE = (
    "source_file string, raw_payload string, execution_date date, first_ingested_at timestamp_ntz, batch bigint"
)

SEEN_FILES_TABLE = "source_file string, first_ingested_at timestamp_ntz, batch bigint"


def _first_loads(rows: DataFrame, times: DataFrame) -> DataFrame:
    # ``times`` says when files were seen; rows of a file's earliest time stay, each payload once.
    first = times.groupBy("source_file").agg(F.min("first_ingested_at").alias("_first"))
    return (
        rows.join(first, "source_file").where(F.col("first_ingested_at") == F.col("_first")).drop("_first")
        .dropDuplicates(["source_file", "raw_payload"])
    )


def load_first_loads_once(spark: SparkSession, source: DataFrame, raw_out: str, checkpoint: str) -> DataFrame:
    """Keep the records of each landing file's first load, from a stream of raw rows.

    Name and load time of a file are data of the stream, so storage and its
    clocks play no part.  Every micro-batch writes a folder of its own, which
    a retry replaces, and leaves out loads later than one already seen.  What
    was seen is kept beside ``raw_out`` in a table of one row per file and
    batch, so that no batch reads earlier records.  Should an earlier load
    arrive after a later one, reading settles it, so the order of arrival and
    restarts don't change the result.
    """
    files = f"{raw_out.rstrip('/')}-files"

    def read_files() -> DataFrame:
        return spark.read.schema(SEEN_FILES_TABLE).parquet(files)

    def append(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumnRenamed("ingested_at", "first_ingested_at")
        rows.groupBy("source_file").agg(F.min("first_ingested_at").alias("first_ingested_at")).write.mode(
            "overwrite"
        ).parquet(f"{files}/batch={batch_id}")
        _first_loads(rows, read_files().where(F.col("batch") <= batch_id)).write.mode("overwrite").parquet(
            f"{raw_out}/batch={batch_id}"
        )

    query = (
        source.writeStream.option("checkpointLocation", checkpoint)
        .foreachBatch(append).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    loaded = spark.read.schema(FIRST_LOADS_TABLE).parquet(raw_out)
    return _first_loads(loaded, read_files()).select(
        "source_file", "raw_payload", "execution_date", "first_ingested_at"
    )


# --- staging kept current -----------------------------------------------------

_ORDER = ["ingested_at", "extracted_at", "source_file", "raw_payload"]
STAGED_STREAM_COLUMNS = ["video_id", "snapshot_date", "view_count", "like_count", "comment_count", "ingested_at"]
STAGED_STREAM_TABLE = (
    "video_id string, snapshot_date date, view_count bigint, like_count bigint, comment_count bigint, "
    "ingested_at timestamp_ntz"
)


def merge_into_partitioned(spark: SparkSession, path: str, updates: DataFrame, keys, partition: str,
                           schema: str, scratch: str) -> None:
    """Upsert ``updates`` into the Parquet table at ``path`` partitioned by ``partition``.

    Only the partitions the updates touch are read and rewritten (dynamic
    partition overwrite).  Their rows that no update replaces are set aside in
    ``scratch`` before, since a partition can't be read while it is overwritten.
    """
    merged = updates
    if landing.path_exists(spark, path):
        touched = [r[0] for r in updates.select(partition).distinct().collect()]  # bounded by the date span
        current = spark.read.schema(schema).parquet(path)
        wanted = [v for v in touched if v is not None]
        cond = F.col(partition).isin(wanted) if wanted else F.lit(False)
        if any(v is None for v in touched):
            cond = cond | F.col(partition).isNull()
        marts.unmatched(current.filter(cond), updates, keys).write.mode("overwrite").parquet(scratch)
        merged = updates.unionByName(spark.read.schema(schema).parquet(scratch))
    clustered_for_write(merged, [partition]).write.mode("overwrite").option(
        "partitionOverwriteMode", "dynamic"
    ).partitionBy(partition).parquet(path)


def streaming_dedupe_snapshots(spark: SparkSession, source: DataFrame, staged_out: str, checkpoint: str,
                               scratch_root: str) -> DataFrame:
    """Keep one latest snapshot per ``(video_id, snapshot_date)`` as raw rows stream in.

    The keyed state is a streaming aggregation holding, per key, the maximum
    of ``(ingested_at, extracted_at, source_file, raw_payload, counters)``:
    the same ordering as batch staging, so late rows and ties resolve exactly
    as they would in a full rebuild, and no watermark drops anything.  Each
    micro-batch emits the keys it changed, which are upserted into the staged
    table.  Returns the staged table.
    """
    use_rocksdb_state(spark)
    parsed = parse_snapshots(source, keep_payload=True)
    best = parsed.groupBy("video_id", "snapshot_date").agg(
        F.max(F.struct(*[F.col(c) for c in _ORDER], "view_count", "like_count", "comment_count")).alias("_b")
    ).select(
        "video_id", "snapshot_date",
        F.col("_b.view_count").alias("view_count"),
        F.col("_b.like_count").alias("like_count"),
        F.col("_b.comment_count").alias("comment_count"),
        F.col("_b.ingested_at").alias("ingested_at"),
    )

    def upsert(batch: DataFrame, batch_id: int) -> None:
        # The micro-batch feeds several actions; keep it rather than recompute it.
        batch = batch.persist()
        try:
            merge_into_partitioned(
                spark, staged_out, batch, ["video_id", "snapshot_date"], "snapshot_date",
                STAGED_STREAM_TABLE, f"{scratch_root.rstrip('/')}/batch-{batch_id}",
            )
        finally:
            batch.unpersist()

    query = (
        best.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(upsert)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(STAGED_STREAM_TABLE).parquet(staged_out).select(*STAGED_STREAM_COLUMNS)


# --- load monitoring ------------------------------------------------------------

LOAD_COUNTS_TABLE = "ingested_at timestamp_ntz, source_file string, execution_date date, rows bigint"


def stream_load_counts(spark: SparkSession, source: DataFrame, out: str, checkpoint: str) -> DataFrame:
    """Rows per ``(ingested_at, source_file, execution_date)``, kept current from a raw stream.

    A keyed streaming aggregation (no watermark, so late rows still count);
    each micro-batch's full result replaces the small counts table, whose size
    is the number of distinct loads and files, not the number of rows.
    """
    use_rocksdb_state(spark)
    counts = source.groupBy("ingested_at", "source_file", "execution_date").agg(
        F.count(F.lit(1)).alias("rows")
    )

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(out)

    query = (
        counts.writeStream.outputMode("complete")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(replace)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    return spark.read.schema(LOAD_COUNTS_TABLE).parquet(out)


def hourly_loads(load_counts: DataFrame) -> DataFrame:
    """One-hour tumbling windows on ``ingested_at``: rows, distinct files and dates."""
    return (
        load_counts.groupBy(F.window("ingested_at", "1 hour").alias("w"))
        .agg(
            F.sum("rows").alias("rows"),
            F.count_distinct("source_file").alias("files"),
            F.count_distinct("execution_date").alias("dates"),
        )
        .select(F.col("w.start").cast("timestamp_ntz").alias("window_start"), F.col("rows").cast("bigint"),
                "files", "dates")
    )


def load_sessions(load_counts: DataFrame, gap_hours: int = 6) -> DataFrame:
    """Sessions of load activity separated by quiet periods of ``gap_hours``.

    Load times closer than the gap (strictly) chain into one session.  The
    session boundaries are found over the distinct load times only (one row
    per load, not per record), then rows and files are attributed to their
    session by an equi-join on the load time.
    """
    from pyspark.sql import Window

    loads = load_counts.select("ingested_at").distinct()
    w = Window.orderBy("ingested_at")
    gap = F.expr(f"INTERVAL {int(gap_hours)} HOURS")
    starts = (
        loads.withColumn("_prev", F.lag("ingested_at").over(w))
        .withColumn("_new", (F.col("_prev").isNull() | (F.col("ingested_at") >= F.col("_prev") + gap)).cast("int"))
        .withColumn("_session", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
        .select("ingested_at", "_session")
    )
    sessions = starts.groupBy("_session").agg(
        F.min("ingested_at").alias("session_start"), F.max("ingested_at").alias("_last")
    )
    labelled = load_counts.join(starts, "ingested_at")
    totals = labelled.groupBy("_session").agg(
        F.sum("rows").alias("rows"), F.count_distinct("source_file").alias("files")
    )
    return sessions.join(totals, "_session").select(
        "session_start", (F.col("_last") + gap).alias("session_end"),
        F.col("rows").cast("bigint"), "files",
    )
