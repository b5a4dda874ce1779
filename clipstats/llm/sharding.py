"""Dealing a corpus into shards that all hold the same mixture of sources.

The rows of every source are put in a seeded random order and spread evenly
over the interval from 0 to 1: a row's place there is its fractional rank.
Sorted by it, the sources interleave in proportion to their sizes, so that
equal cuts of the order match the mixture of the whole corpus.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstats.operators.components import stored

# Rows that one task orders at a time.
ORDERED_ROWS = 10_000


def ranked(rows: DataFrame, group: str, part: str, order: list[str]) -> DataFrame:
    """Add ``rank``, from 0, of each row in its ``group`` and ``total``, the group's rows.

    ``part`` numbers consecutive stretches of the order.  Stretches are counted
    first and ordered on their own, so that a large group is never in one task.
    """
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    counts = rows.groupBy(group, part).agg(F.count("*").alias("n")).select(
        group, part, F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"),
        F.sum("n").over(Window.partitionBy(group)).alias("total"),
    )
    inside = F.row_number().over(Window.partitionBy(group, part).orderBy(*order)) - 1
    return rows.withColumn("inside", inside).join(counts.hint("merge"), [group, part]).withColumn(
        "rank", F.col("before") + F.col("inside")
    ).drop("before", "inside", part)


def _stretch(place: Column, parts: int) -> Column:
    """The stretch, of ``parts``, in which a place between 0 and 1 lies."""
    return F.least(F.floor(place * parts), F.lit(parts - 1))


def _unit(*seeds) -> Column:
    """A number from 0 to below 1, by a hash."""
    return F.shiftrightunsigned(F.xxhash64(*seeds), 11) / F.lit(2.0**53)


def assign(docs: DataFrame, shards: int = 16, seed: int = 0) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row of ``docs``.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.
    Shards are numbered from 0 and differ by one row at most; each holds its
    part of every source, give or take a few rows.  ``slot`` counts a shard's
    rows from 0 in mixed order.  ``size`` is the text's length in UTF-8 plus
    one; a null text counts as empty.  A null source is a source of its own.
    The order depends on the seed, ids and texts alone, so reruns agree; equal
    rows may trade places.  An empty table gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    rows = stored(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("stratum"),
    ))
    count = rows.count()
    parts = max(1, count // ORDERED_ROWS)
    shuffled = ["shuffle", "doc_id", "text_crc32"]
    rows = rows.withColumn("shuffle", _unit(F.lit(seed), "doc_id", "text_crc32"))
    rows = ranked(rows.withColumn("part", _stretch(F.col("shuffle"), parts)), "stratum", "part", shuffled)
    # Each source starts at a point of its own; else small sources would all meet in the middle.
    place = (F.col("rank") + _unit(F.lit(seed), "stratum")) / F.col("total")
    rows = rows.withColumn("place", place).drop("rank", "total").withColumns(
        {"whole": F.lit(0), "part": _stretch(F.col("place"), parts)}
    )
    rows = ranked(rows, "whole", "part", ["place", "stratum", *shuffled])
    shard = F.expr(f"rank * {shards} div total")
    first = F.expr(f"(shard * total + {shards - 1}) div {shards}")
    return rows.withColumn("shard", shard).select(
        "doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"), (F.col("rank") - first).alias("slot")
    )


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0) -> None:
    """Write ``docs`` to ``path`` as Parquet, a folder ``shard=N`` for each shard, every file in mixed order.

    A column ``slot`` gives the order over a shard's files.  ``docs`` must have
    no columns ``shard`` and ``slot`` of its own.  Equal rows are all kept.
    """
    parts = [part for name in docs.columns for part in (F.col(name), F.col(name).isNull())]
    # Two differently seeded hashes: 128 bits, which only equal rows share.
    keyed = docs.withColumn("_row", F.concat_ws(" ", F.xxhash64(*parts), F.xxhash64(F.lit(seed + 1), *parts)))
    places = assign(keyed.select(F.col("_row").alias("doc_id"), "source", "text"), shards, seed)
    places = places.select(F.col("doc_id").alias("_row"), "shard", "slot")
    rows = keyed.dropDuplicates(["_row"]).join(places, "_row").drop("_row")
    rows.hint("rebalance", F.col("shard")).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
