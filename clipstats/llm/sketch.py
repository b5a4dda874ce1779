"""Document fingerprints: the k least hashes of a text's word shingles.

Such a bottom-k sketch estimates how much two texts resemble each other, how
much of one the other contains, and how many distinct shingles a text has.
The sketch of several parts is the merge of their sketches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clipstats.operators.components import stored

SIZE = 128
SHINGLE_WORDS = 5


def bottom(hashes: Column, size: int = SIZE) -> Column:
    """The ``size`` least distinct values, in order."""
    return F.slice(F.sort_array(F.array_distinct(hashes)), 1, size)


def with_shingles(df: DataFrame, text: str, name: str, width: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``name``: the hashes of all runs of ``width`` words of the column ``text``.

    A text with fewer words is one shingle; one without words has none.
    """
    hashed = F.transform(
        F.filter(F.split(F.translate(F.coalesce(text, F.lit("")), "\t\n\x0b\f\r", " " * 5), " "), lambda w: w != ""),
        lambda w: F.xxhash64(w),
    )
    df = df.withColumn("_words", hashed)
    words = F.col("_words")
    several = F.transform(
        F.sequence(F.lit(0), F.size(words) - width), lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(width)])
    )
    shingles = F.when(F.size(words) >= width, several).when(F.size(words) > 0, F.array(F.xxhash64(words))).otherwise(
        F.array().cast("array<bigint>")
    )
    return df.withColumn(name, shingles).drop("_words")


def merge(a: Column, b: Column, size: int = SIZE) -> Column:
    """The sketch of two parts taken together."""
    return bottom(F.concat(a, b), size)


def resemblance(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of the distinct shingles of either text that both have; 1 for two empty sketches."""
    union = merge(a, b, size)
    both = F.size(F.array_intersect(F.array_intersect(union, a), b))
    return F.when(F.size(union) == 0, 1.0).otherwise(both / F.size(union))


def distinct_shingles(sketch: Column, size: int = SIZE) -> Column:
    """Estimated number of distinct shingles: exact while the sketch isn't full."""
    # The share of the range of hashes that lies below the largest one kept.
    covered = (F.element_at(sketch, -1).cast("double") + F.lit(2.0**63)) / F.lit(2.0**64)
    return F.when(F.size(sketch) < size, F.size(sketch).cast("double")).otherwise((size - 1) / covered)


def containment(a: Column, b: Column, size: int = SIZE) -> Column:
    """Estimated share of a's distinct shingles that b has too; 1 if a has none."""
    shared = resemblance(a, b, size) * distinct_shingles(merge(a, b, size), size)
    return F.when(F.size(a) == 0, 1.0).otherwise(F.least(F.lit(1.0), shared / distinct_shingles(a, size)))


def fingerprint(sketch: Column) -> Column:
    """A sketch as text: 16 hexadecimal digits for each hash."""
    return F.lower(F.array_join(F.transform(sketch, lambda h: F.lpad(F.hex(h), 16, "0")), ""))


def sketches(docs: DataFrame, text: str = "text", size: int = SIZE) -> DataFrame:
    """``doc_id`` and ``sketch`` of each row's whole text.

    Takes ``doc_id`` and the text column; other columns are ignored.  Equal
    texts have equal sketches; a null, empty or blank text has an empty one.
    """
    return with_shingles(docs.select("doc_id", text), text, "_shingles").select("doc_id", bottom("_shingles", size).alias("sketch"))


def next_ids(docs: DataFrame) -> DataFrame:
    """``doc_id, next_id, longest``: the next larger id of each, the least after the largest.

    Ids are dealt into ranges and each range is ordered on its own; only the
    first id of every range is ordered as a whole.  ``longest`` is the
    characters of the longest text with that id.
    """
    lengths = docs.groupBy("doc_id").agg(F.max(F.coalesce(F.length("text"), F.lit(0))).alias("longest"))
    ranged = stored(lengths.repartitionByRange("doc_id").withColumn("part", F.spark_partition_id()))
    firsts = ranged.groupBy("part").agg(F.min(F.struct("doc_id")).alias("first"))
    by_part = Window.partitionBy(F.lit(0)).orderBy("part")
    whole = Window.partitionBy(F.lit(0)).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    after = firsts.select("part", F.coalesce(F.lead("first").over(by_part), F.first("first").over(whole)).alias("after"))
    inside = F.lead(F.struct("doc_id")).over(Window.partitionBy("part").orderBy("doc_id"))
    return ranged.withColumn("inside", inside).join(after, "part").select(
        "doc_id", F.coalesce("inside", "after")["doc_id"].alias("next_id"), "longest"
    )


def compare_with_next(docs: DataFrame, size: int = SIZE) -> DataFrame:
    """Fingerprints of each text and of an edited copy, and how near both and the next document are.

    Takes ``doc_id`` and ``text``; other columns are ignored.  In the edited
    copy the last quarter of the characters gives way to as many from the
    start of the next document by id (the first after the last; all, if it is
    shorter).  Rows that share an id are each compared with the next id; of
    several texts under that id the least counts.  A null text is empty, two
    texts without words resemble each other fully, and a single document is
    its own next.
    """
    order = next_ids(docs.select("doc_id", "text"))
    # Within a struct a null id equals another; one key serves joins and grouping without further shuffles.
    docs = docs.select(F.struct("doc_id").alias("key"), "text")
    asked = order.select(F.struct("doc_id").alias("of"), F.struct(F.col("next_id").alias("doc_id")).alias("key"),
                         F.floor(F.col("longest") / 4).cast("int").alias("longest"))
    # Both joins read the same shuffled texts.
    found = docs.join(asked, "key")
    found = with_shingles(found, "text", "_shingles").select(
        "of", F.substring(F.coalesce("text", F.lit("")), F.lit(1), F.col("longest")).alias("head"), bottom("_shingles", size).alias("next_sketch")
    )
    heads = found.groupBy("of").agg(F.min(F.struct("head", "next_sketch")).alias("next"))
    whole = F.coalesce("text", F.lit(""))
    quarter = F.floor(F.length(whole) / 4).cast("int")
    edited = docs.join(heads, docs["key"] == heads["of"]).select(
        F.col("key")["doc_id"].alias("doc_id"), "text", F.length(whole).cast("long").alias("n_chars"), F.col("next")["next_sketch"].alias("next_sketch"),
        F.concat(F.substring(whole, F.lit(1), F.length(whole) - quarter), F.substring(F.col("next")["head"], F.lit(1), quarter)).alias("edited"),
    )
    edited = with_shingles(edited, "text", "_own").withColumn("sketch", bottom("_own", size)).drop("_own")
    edited = with_shingles(edited, "edited", "_own").withColumn("edited_sketch", bottom("_own", size)).drop("_own")
    return edited.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("sketch")).alias("fingerprint"), fingerprint(F.col("edited_sketch")).alias("edited_fingerprint"),
        resemblance(F.col("sketch"), F.col("edited_sketch"), size).alias("near_edited"),
        resemblance(F.col("sketch"), F.col("next_sketch"), size).alias("near_next"),
        distinct_shingles(F.col("sketch"), size).alias("n_shingles"),
    )
