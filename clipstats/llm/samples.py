"""Telling rows apart, and choosing bounded samples of labelled documents to learn from."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Parts of a label's rows that are narrowed down on their own.
PARTS = 64


def row_key(docs: DataFrame) -> Column:
    """A 64-bit hash of all columns of a row, never null; only equal rows share it."""
    return F.xxhash64(*[part for name in docs.columns for part in (F.col(name), F.col(name).isNull())])


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept for testing: a quarter of all, by the CRC-32 of its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % 4 == 2, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, per_label: int) -> DataFrame:
    """``doc_id, text, label`` of up to ``per_label`` documents of each label, none of them held out.

    The choice depends on ids alone.  The chosen ids, at most ``per_label`` for
    each of a few labels, are broadcast, so that no text is shuffled.  Each
    label is first narrowed down in parts, so that no task reads all its rows.
    """
    chosen = labels.select("doc_id", label).where(F.col(label).isNotNull() & F.col("doc_id").isNotNull() & ~held_out()).select(
        "doc_id", F.col(label).alias("label"), F.pmod(F.crc32(F.col("doc_id").cast("string")), F.lit(PARTS)).alias("part")
    )
    for keys in (["label", "part"], ["label"]):
        order = Window.partitionBy(*keys).orderBy(F.xxhash64("doc_id"), "doc_id")
        chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= per_label).drop("place")
    chosen = chosen.select("doc_id", "label")
    return docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
