"""Comparing landed records with the raw table they should have been loaded into."""

from __future__ import annotations

import codecs
from collections.abc import Iterator
from itertools import chain, groupby

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clipstats.sources.landing import read_elements

# Bytes of a landing file that are handed on at once; Spark puts up to 10,000 such pieces, 5 MB, in a batch.
PIECE_BYTES = 512
# Characters of records that are returned at once; a longer record comes alone.
BATCH_CHARS = 2_000_000


def _numbered_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, str, bytes | None]]:
    """Each piece with its file's number; a file's first piece has the place 0, and content that is null none."""
    number = 0
    for batch in batches:
        for file, place, piece in zip(*(column.to_pylist() for column in batch.columns)):
            number += not place
            yield number, file, piece


def _file_records(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, bool, str | None]]:
    for _, pieces in groupby(_numbered_pieces(batches), key=lambda row: row[0]):
        _, file, first = next(pieces)
        records, unreadable = 0, first is None
        if not unreadable:
            try:
                for record in read_elements(codecs.iterdecode(chain([first], (piece for _, _, piece in pieces)), "utf-8")):
                    records += 1
                    yield file, False, record
            except ValueError:
                unreadable = True
        if unreadable or not records:
            yield file, unreadable, None


def _record_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names, rows, size = ["source_file", "unreadable", "record"], [], 0
    kinds = [pa.string(), pa.bool_(), pa.string()]
    for row in _file_records(batches):
        rows.append(row)
        size += len(row[2] or "")
        if size >= BATCH_CHARS:
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)
            rows, size = [], 0
    if rows:
        yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def file_pieces(landing_files: DataFrame) -> DataFrame:
    """``source_file, place, piece``: each file's content as bytes, cut into short pieces that follow each other."""
    # As a lambda's argument, the bytes aren't copied again for each piece.
    pieces = F.transform(F.array(F.col("content").cast("binary")), lambda content: F.transform(
        F.sequence(F.lit(0), F.floor(F.length(content) / PIECE_BYTES).cast("int")),
        lambda place: F.substring(content, place * PIECE_BYTES + 1, F.lit(PIECE_BYTES)),
    ))[0]
    return landing_files.select("source_file", F.posexplode_outer(pieces).alias("place", "piece"))


def landed_records(landing_files: DataFrame) -> DataFrame:
    """``source_file, unreadable, record``: the records in each landing file's JSON array.

    A file without records gives one row without a record.  So does content
    that is no JSON array, after the records before its damage; only that row
    is marked ``unreadable``.  Python gets files in small pieces and holds a
    few records at a time, however large files are.
    """
    return file_pieces(landing_files).mapInArrow(_record_batches, "source_file string, unreadable boolean, record string")


def record_key(record: Column) -> Column:
    """The same for all texts of one JSON value: white space and key order don't matter, and the last of repeated keys counts."""
    return F.md5(F.coalesce(F.try_parse_json(record).cast("string"), record))


def _both_sides(landing_files: DataFrame, raw: DataFrame) -> DataFrame:
    landed = landed_records(landing_files).select("source_file", "unreadable", F.lit(True).alias("landed"), "record")
    stored = raw.select("source_file", F.lit(False).alias("unreadable"), F.lit(False).alias("landed"), F.col("raw_payload").alias("record"))
    return landed.union(stored).withColumn("key", F.when(F.col("record").isNotNull(), record_key(F.col("record"))))


def raw_table_differences(landing_files: DataFrame, raw: DataFrame) -> DataFrame:
    """Files whose landed records differ from what the raw table holds of them.

    Records are compared as JSON values; how often and when one was loaded
    doesn't matter.  Only short digests are shuffled, each once per task.
    ``status`` is ``unreadable`` for content that is no JSON array,
    ``not_landed`` without a landing file, ``not_loaded`` without raw rows, and
    else ``different``.
    """
    landed, stored = F.col("landed"), ~F.col("landed")
    records = _both_sides(landing_files, raw).groupBy("source_file", "key").agg(
        F.bool_or(landed).alias("landed"), F.bool_or(stored).alias("stored"), F.bool_or("unreadable").alias("unreadable")
    )
    held = F.col("key").isNotNull()
    files = records.groupBy("source_file").agg(
        F.count_if(held & F.col("landed")).alias("landed_records"), F.count_if(held & F.col("stored")).alias("stored_records"),
        F.count_if(held & ~F.col("stored")).alias("missing_records"), F.count_if(held & ~F.col("landed")).alias("unlanded_records"),
        F.bool_or("landed").alias("_landed"), F.bool_or("unreadable").alias("_unreadable"),
    )
    status = (
        F.when(F.col("_unreadable"), "unreadable").when(~F.col("_landed"), "not_landed")
        .when(F.col("stored_records") == 0, "not_loaded").otherwise("different")
    )
    # Unreadable content has no records, whatever stands before its damage.
    none = F.lit(0).cast("long")
    return files.where("_unreadable or missing_records > 0 or unlanded_records > 0").select(
        "source_file", F.when(F.col("_unreadable"), none).otherwise(F.col("landed_records")).alias("landed_records"), "stored_records",
        F.when(F.col("_unreadable"), none).otherwise(F.col("missing_records")).alias("missing_records"),
        F.when(F.col("_unreadable"), F.col("stored_records")).otherwise(F.col("unlanded_records")).alias("unlanded_records"),
        status.alias("status"),
    )


def differing_records(landing_files: DataFrame, raw: DataFrame, differences: DataFrame) -> DataFrame:
    """``source_file, side, record``: each record that only one ``side`` (``landed`` or ``stored``) holds.

    Only the files named in ``differences``, as :func:`raw_table_differences`
    returns them, are compared record by record.
    """
    readable = differences.where("status <> 'unreadable'")
    rows = _both_sides(landing_files.join(readable, "source_file", "left_semi"), raw.join(differences, "source_file", "left_semi"))
    return rows.where("key is not null").groupBy("source_file", "key").agg(
        F.min("record").alias("record"), F.bool_or("landed").alias("_landed"), F.bool_and("landed").alias("_only_landed")
    ).where("_only_landed or not _landed").select(
        "source_file", F.when(F.col("_landed"), "landed").otherwise("stored").alias("side"), "record"
    )
