"""Alerts for videos that stop being observed, kept current while raw rows stream in."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clipstats.operators.staging import parse_snapshots
from clipstats.streaming.ingest import use_rocksdb_state

QUIET_DAYS = 2
SEEN_TABLE = "video_id string, days array<date>, batch bigint"


def read_alerts(spark: SparkSession, seen: str) -> DataFrame:
    """``video_id, last_seen, alert_date, resumed_on`` of every silence, as far as the rows so far tell.

    A video falls silent when it isn't seen on the two days after one on which
    it was, once any video is seen later than that.  Each video's latest
    version in the table ``seen`` counts.
    """
    latest = Window.partitionBy("video_id").orderBy(F.desc("batch"))
    videos = spark.read.schema(SEEN_TABLE).parquet(seen).withColumn("_version", F.row_number().over(latest)).where("_version = 1")
    newest = videos.agg(F.max(F.element_at("days", -1)).alias("newest"))
    resumed = F.get("days", F.col("_at") + 1)
    silences = videos.select("video_id", "days", F.posexplode("days").alias("_at", "last_seen")).select(
        "video_id", "last_seen", F.date_add("last_seen", QUIET_DAYS + 1).alias("alert_date"), resumed.alias("resumed_on")
    )
    return silences.where(F.coalesce("resumed_on", newest.scalar()) >= F.col("alert_date"))


def watch_silences(spark: SparkSession, source: DataFrame, root: str, checkpoint: str) -> DataFrame:
    """Follow a stream of raw rows and write the alerts after every micro-batch; return the last ones.

    The keyed state holds the dates on which each video was seen, so a late
    row corrects or withdraws an alert, and neither order, repeats nor restarts
    change the outcome.  A micro-batch writes the videos that it changed under
    ``root/seen`` and all alerts, also of videos without new rows, to
    ``root/alerts/batch=N``; one that changed no video, as from an empty file,
    doesn't publish the same alerts again.  Rows without a video or extraction
    time are ignored.
    """
    use_rocksdb_state(spark)
    seen = f"{root}/seen"
    rows = parse_snapshots(source).where("video_id is not null and extracted_at is not null")
    days = rows.groupBy("video_id").agg(F.sort_array(F.collect_set(F.to_date("extracted_at"))).alias("days"))

    def publish(changed: DataFrame, batch: int) -> None:
        changed.write.mode("overwrite").parquet(f"{seen}/batch={batch}")
        if spark.read.schema(SEEN_TABLE).parquet(f"{seen}/batch={batch}").isEmpty():
            return
        read_alerts(spark, seen).write.mode("overwrite").parquet(f"{root}/alerts/batch={batch}")

    query = (
        days.writeStream.outputMode("update").option("checkpointLocation", checkpoint)
        .foreachBatch(publish).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_alerts(spark, seen)
