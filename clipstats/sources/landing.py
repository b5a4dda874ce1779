"""Landing files: immutable gzip JSON arrays under date-partitioned keys.

A landing key is ``raw/entity=E/date=yyyy-MM-dd/payload_T.json.gz``, with T the
extraction time in epoch seconds.  Spark writes a key as a folder of gzip text
parts, each line a JSON array holding one record, so a run of any size is
written in parallel by plain expressions and a record's text is kept exactly as
written.  The reader also accepts a key that is a single gzip file and lines
holding arrays of many records.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from clipstats.functions.columns import path_date
from clipstats.functions.layout import clustered_for_write

_PART_IN_KEY = r"(/payload_\d+\.json\.gz)/[^/]+$"


class LandingKeyExists(FileExistsError):
    """A landing key is immutable: writing it twice is an error."""


def landing_key_text(execution_date: str, epoch: int, entity: str = "videos") -> str:
    return f"raw/entity={entity}/date={execution_date}/payload_{int(epoch)}.json.gz"


def _hadoop_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def path_exists(spark: SparkSession, path: str) -> bool:
    p, fs = _hadoop_path(spark, path)
    return fs.exists(p)


def qualify(spark: SparkSession, path: str) -> str:
    """The fully qualified URI of a path, as file listings and ``_metadata`` report it."""
    p, fs = _hadoop_path(spark, path)
    return str(fs.makeQualified(p).toString())


def list_dirs(spark: SparkSession, pattern: str) -> list[str]:
    """Paths matching a glob pattern (directory metadata only, on the driver)."""
    p, fs = _hadoop_path(spark, pattern)
    found = fs.globStatus(p)
    return [] if found is None else sorted(str(s.getPath().toString()) for s in found)


def json_records(records: DataFrame) -> DataFrame:
    """Each row as one JSON object, null fields written as ``null``."""
    return records.select(
        F.to_json(F.struct(*[F.col(c) for c in records.columns]), {"ignoreNullFields": "false"}).alias("record")
    )


def write_json_arrays(lines: DataFrame, target: str) -> None:
    """Write JSON text records (column ``record``) as gzip array lines; fails if ``target`` exists."""
    arrays = lines.select(F.concat(F.lit("["), F.col("record"), F.lit("]")).alias("value"))
    arrays.write.mode("errorifexists").option("compression", "gzip").text(target)


def write_landing(records: DataFrame, root: str, execution_date: str, epoch: int,
                  entity: str = "videos", as_json: bool = False) -> str | None:
    """Land ``records`` under one key.  Returns the key's URI, or None when empty.

    With ``as_json`` the input already holds JSON text in ``record``.  Empty
    input writes nothing.  An existing key raises ``LandingKeyExists``.
    """
    target = qualify(records.sparkSession, f"{root.rstrip('/')}/{landing_key_text(execution_date, epoch, entity)}")
    if path_exists(records.sparkSession, target):
        raise LandingKeyExists(target)
    if records.isEmpty():
        return None
    write_json_arrays(records if as_json else json_records(records), target)
    return target


def write_landing_groups(records: DataFrame, root: str, scratch: str, entity: str = "videos") -> list[str]:
    """Land JSON records grouped by ``(execution_date, epoch)``, one key per group.

    ``records`` has columns ``execution_date`` (date), ``epoch`` (bigint) and
    ``record`` (JSON text).  One Spark job writes every group, partitioned by
    date and epoch, under ``scratch`` (a new folder on the same file system);
    each group's folder is then renamed into its landing key, a metadata
    operation per key.  Every key is checked first, so an existing key fails
    before anything is written.  Returns the keys written.
    """
    spark = records.sparkSession
    groups = sorted(
        (r["execution_date"].isoformat(), int(r["epoch"]))
        for r in records.select("execution_date", "epoch").distinct().collect()
    )
    targets = {g: qualify(spark, f"{root.rstrip('/')}/{landing_key_text(g[0], g[1], entity)}") for g in groups}
    for target in targets.values():
        if path_exists(spark, target):
            raise LandingKeyExists(target)
    lines = records.select(
        "execution_date", "epoch", F.concat(F.lit("["), F.col("record"), F.lit("]")).alias("value")
    )
    (
        clustered_for_write(lines, ["execution_date", "epoch"])
        .write.mode("errorifexists")
        .option("compression", "gzip")
        .partitionBy("execution_date", "epoch")
        .text(scratch)
    )
    jvm = spark.sparkContext._jvm
    for (day, epoch), target in targets.items():
        src, fs = _hadoop_path(spark, f"{scratch.rstrip('/')}/execution_date={day}/epoch={epoch}")
        dst = jvm.org.apache.hadoop.fs.Path(target)
        fs.mkdirs(dst.getParent())
        if not fs.rename(src, dst):
            raise OSError(f"could not place landing key {target}")
    return [targets[g] for g in groups]


def landing_uri(file_path: Column) -> Column:
    """The landing key a physical file belongs to (the key itself or the key's folder)."""
    return F.regexp_replace(file_path, _PART_IN_KEY, "$1")


def date_paths(spark: SparkSession, root: str, dates=None, entity: str = "videos") -> list[str]:
    """Folders of the requested landing dates that exist (all dates when ``dates`` is None)."""
    base = f"{root.rstrip('/')}/raw/entity={entity}"
    if dates is None:
        return list_dirs(spark, f"{base}/date=*")
    wanted = {str(d) for d in dates}
    return [p for p in list_dirs(spark, f"{base}/date=*") if p.rsplit("date=", 1)[-1] in wanted]


_SPACE = re.compile(r"[ \t\r\n]*")


# So close to the end of a text that goes on, a number, a word or an escape may be cut off.
_CUT_OFF = 16


def read_elements(parts: Iterable[str]) -> Iterator[str]:
    """The elements of a JSON array, each with the text it has there; anything else is an error.

    The array's text comes in parts.  Only the element being read and the part
    it ends in are held, so arrays may be of any length.
    """
    decoder, parts, text, at = json.JSONDecoder(), iter(parts), "", 0

    def read_on() -> bool:
        """Add at least as much text as is left, so that the time for a long element grows with its length."""
        nonlocal text, at
        held, size = [text[at:]], 0
        for part in parts:
            held.append(part)
            size += len(part)
            if size > len(held[0]):
                break
        if size:
            text, at = "".join(held), 0
        return size > 0

    def following() -> str:
        """The next character that is no white space; empty at the end."""
        nonlocal at
        at = _SPACE.match(text, at).end()
        while at == len(text) and read_on():
            at = _SPACE.match(text, at).end()
        return text[at:at + 1]

    if following() != "[":
        raise ValueError(f"not a JSON array: {text[:80]}")
    at += 1
    mark = following()
    while mark != "]":
        damage = None
        try:
            _, stop = decoder.raw_decode(text, at)
            known = stop
        except json.JSONDecodeError as error:
            damage, known = error, len(text) if error.msg.startswith("Unterminated string") else error.pos
        if known + _CUT_OFF > len(text) and read_on():
            continue
        if damage:
            raise damage
        yield text[at:stop]
        at = stop
        mark = following()
        if mark not in ("]", ","):
            raise ValueError(f"damaged JSON array near: {text[at:at + 80]}")
        if mark == ",":
            at += 1
            following()
    at += 1
    while not text[at:].strip():
        at = len(text)
        if not read_on():
            return
    raise ValueError(f"text after a JSON array: {text[at:at + 80]}")


def array_elements(text: str) -> list[str]:
    """The elements of a JSON array, each with the text it has there; anything else is an error."""
    return list(read_elements([text]))


@F.pandas_udf(ArrayType(StringType()))
def record_texts(lines: pd.Series) -> pd.Series:
    """Each line's records as they were landed, however many share the line."""
    return lines.map(array_elements, na_action="ignore")


def parse_arrays(lines: DataFrame) -> DataFrame:
    """Text lines (``value``, ``_file``, optional ``_file_time``) to one row per record."""
    extra = [F.col("_file_time")] if "_file_time" in lines.columns else []
    return lines.select(
        F.explode(record_texts("value")).alias("raw_payload"),
        landing_uri(F.col("_file")).alias("source_file"),
        *extra,
    )


def read_landing(spark: SparkSession, paths: list[str]) -> DataFrame:
    """One row per landed record: ``raw_payload`` (the record's JSON) and ``source_file``.

    Only the given date folders are scanned.  Each line must be a JSON array;
    anything else fails the read (FAILFAST), so a corrupt file aborts a load.
    """
    lines = (
        spark.read.option("recursiveFileLookup", "true")
        .option("pathGlobFilter", "*.gz")
        .text(paths)
        .select("value", F.col("_metadata.file_path").alias("_file"))
    )
    return parse_arrays(lines)


def with_lineage(records: DataFrame, ingested_at) -> DataFrame:
    """Adds ``execution_date`` from the path's ``date=`` part and the load time.

    ``ingested_at`` is a wall-clock value or a column of ``records``.

    A path without a date fails the job rather than loading undated rows.
    """
    pdate = path_date(F.col("source_file"))
    if not isinstance(ingested_at, Column):
        ingested_at = F.lit(str(ingested_at)).cast("timestamp_ntz")
    return records.select(
        "raw_payload",
        F.when(pdate.isNull(), F.raise_error(F.concat(F.lit("landing path without a date: "), F.col("source_file"))))
        .otherwise(pdate).cast("date").alias("execution_date"),
        ingested_at.cast("timestamp_ntz").alias("ingested_at"),
        "source_file",
    )


def read_records(spark: SparkSession, paths: list[str], schema: str) -> DataFrame:
    """Landed records parsed with a declared schema, plus their landing key."""
    return read_landing(spark, paths).select(
        F.from_json("raw_payload", schema, {"mode": "FAILFAST"}).alias("r"), "source_file"
    ).select("r.*", "source_file")


def path_date_text(key: str) -> str:
    """The ``yyyy-MM-dd`` of a landing key's ``date=`` part."""
    found = re.search(r"(?:^|/)date=(\d{4}-\d{2}-\d{2})(?:/|$)", key)
    if not found:
        raise ValueError(f"landing key without a date: {key}")
    return found.group(1)


def relative_key(uri: Column) -> Column:
    """The ``raw/entity=...`` part of a landing URI, without the storage root."""
    return F.regexp_extract(uri, r"(?:^|/)(raw/entity=[^/]*/date=[^/]*/[^/]+)$", 1)


def files_manifest(spark: SparkSession, root: str, dates=None, entity: str = "videos") -> DataFrame:
    """Per landing key under ``root``: date, records, compressed bytes and landing time.

    Built from the files themselves (``_metadata``), so it also covers keys
    that were never loaded.  Each file's size counts once.
    """
    paths = date_paths(spark, root, dates, entity)
    if not paths:
        return spark.createDataFrame(
            [], "landing_key string, landing_date date, records_count bigint, compressed_bytes bigint, "
                "landed_at timestamp"
        )
    lines = (
        spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.gz").text(paths)
        .select(
            F.size(F.from_json("value", "array<string>", {"mode": "FAILFAST"})).alias("n"),
            F.col("_metadata.file_path").alias("file"),
            F.col("_metadata.file_size").alias("bytes"),
            F.col("_metadata.file_modification_time").alias("mtime"),
        )
    )
    per_file = lines.groupBy("file").agg(
        F.sum("n").alias("n"), F.max("bytes").alias("bytes"), F.max("mtime").alias("mtime")
    )
    return per_file.groupBy(landing_uri(F.col("file")).alias("landing_key")).agg(
        F.sum("n").cast("bigint").alias("records_count"),
        F.sum("bytes").cast("bigint").alias("compressed_bytes"),
        F.max("mtime").alias("landed_at"),
    ).select("landing_key", path_date(F.col("landing_key")).alias("landing_date"), "records_count",
             "compressed_bytes", "landed_at")
