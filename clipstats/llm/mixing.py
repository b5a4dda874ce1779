"""Mixing sources to target weights by a low-discrepancy schedule.

Every source's documents are shuffled, laid end to end, repeated as often as
its target asks, and cut into blocks of equal length.  The schedule's slots
are the points of a van der Corput sequence; cumulative weights give each
source an interval of them, so that any stretch of the schedule holds the
sources close to their weights.  A source's slots, ranked in schedule order,
take its blocks in turn.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstats.operators.components import stored
from clipstats.llm.samples import row_key

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 1024
# Rows that one task orders at a time.
ORDERED_ROWS = 10_000


def running_total(rows: DataFrame, group: str, part: str, order: list, value, name: str) -> DataFrame:
    """Add ``name``: the sum of ``value`` over the rows before, in each ``group``.

    ``part`` numbers consecutive stretches of the order.  Stretches are summed
    first and ordered on their own, so that a large group is never in one task.
    """
    sums = rows.groupBy(group, part).agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy(group).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(group, part, F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy(group, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return rows.withColumn("_inside", F.coalesce(F.sum(value).over(inside), F.lit(0))).join(
        before.hint("merge"), [group, part]
    ).withColumn(
        name, F.col("_before") + F.col("_inside")
    ).drop("_before", "_inside")


def targets(sized: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``source, number, source_size, target``: the words that the mix takes from each source.

    Sources in code-point order, null last, get ``weights`` in turn and share
    ``share`` of all words.  No target exceeds ``most`` times its source's
    size; what it leaves goes to the others by weight.  Sources are reached in
    order of size over weight: those before the first that stays below its
    limit are at theirs.
    """
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    whole = Window.partitionBy(F.lit(0))
    by_name = Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())
    number = F.row_number().over(by_name)
    cycle = F.element_at(F.array(*map(F.lit, weights)), F.pmod(number - 1, F.lit(len(weights))) + 1)
    by_limit = Window.partitionBy(F.lit(0)).orderBy(F.col("limit") / F.col("weight"), "number")
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = share * F.sum("source_size").over(whole) - F.coalesce(F.sum("limit").over(before), F.lit(0.0))
    return (
        sources.withColumns({"number": number, "weight": cycle, "limit": most * F.col("source_size")})
        .withColumn("level", left / F.sum("weight").over(onward))
        .withColumn("free", F.col("limit") > F.col("level") * F.col("weight"))
        .withColumn("shared", F.min(F.when(F.col("free"), F.struct(F.col("limit") / F.col("weight"), "number", "level"))).over(whole)["level"])
        .select("source", "number", "source_size",
                F.when(F.col("free"), F.col("shared") * F.col("weight")).otherwise(F.col("limit")).alias("target"))
    )


def schedule(planned: DataFrame, slots: int) -> DataFrame:
    """``number, rank, slot``: the order in which sources take their blocks.

    With 2**bits slots, slot i has the point of i's bits mirrored behind the
    binary point.  A source's interval of points is walked here and mirrored
    back, in stretches so that a large source is split over tasks.
    """
    bits = max(1, math.ceil(math.log2(max(slots, 2))))
    points = planned.select("number", "first", "blocks", F.explode(F.sequence(F.lit(0), F.floor((F.col("blocks") - 1) / ORDERED_ROWS))).alias("stretch"))
    start = F.col("first") + F.col("stretch") * ORDERED_ROWS
    end = F.least(start + ORDERED_ROWS, F.col("first") + F.col("blocks")) - 1
    points = points.repartition("number", "stretch").select("number", F.explode(F.sequence(start, end)).alias("point"))
    mirrored = F.conv(F.reverse(F.lpad(F.bin("point"), bits, "0")), 2, 10).cast("long")
    part = F.floor(F.col("slot") / 2**bits * max(1, slots // ORDERED_ROWS))
    placed = points.select("number", mirrored.alias("slot")).withColumn("part", part)
    return running_total(placed, "number", "part", ["slot"], F.lit(1), "rank").select("number", "rank", "slot")


def mix(docs: DataFrame, planned: DataFrame, total_docs: int) -> DataFrame:
    """The mix: ``slot, source, doc_id, size, epoch, offset, first_word, n_words``.

    ``docs`` has ``doc_id, source, size``; ``planned`` comes from
    :func:`targets`.  Each row is a run of a document's words that one slot
    takes; ``epoch`` counts the source's repeats from 0 and ``offset`` the
    source's words before the document.  The order depends on
    ids alone, so that reruns agree.
    """
    planned = stored(planned.where("target >= 0.5").withColumn("wanted", F.round("target").cast("long")).withColumn(
        "blocks", F.ceil(F.col("wanted") / BLOCK_WORDS)
    ).withColumn("first", F.sum("blocks").over(Window.partitionBy(F.lit(0)).orderBy("number")) - F.col("blocks")))
    slots = planned.agg(F.coalesce(F.sum("blocks"), F.lit(0))).first()[0]
    shuffled = F.xxhash64("doc_id")
    parts = max(1, total_docs // ORDERED_ROWS)
    part = F.shiftright(F.shiftrightunsigned(shuffled, 32) * parts, 32)
    chosen = planned.select(F.col("source").alias("of"), "number", "source_size", "wanted")
    laid = docs.where("size > 0").join(chosen, docs["source"].eqNullSafe(chosen["of"])).drop("of").withColumns(
        {"part": part, "order": shuffled}
    )
    laid = running_total(laid, "number", "part", ["order", "doc_id", "size"], F.col("size"), "offset")
    epochs = F.sequence(F.lit(0), F.floor((F.col("wanted") - 1) / F.col("source_size")))
    pieces = laid.withColumn("epoch", F.explode(epochs)).withColumn("start", F.col("epoch") * F.col("source_size") + F.col("offset"))
    pieces = pieces.withColumn("end", F.least(F.col("start") + F.col("size"), "wanted")).where("start < end")
    block = F.sequence(F.floor(F.col("start") / BLOCK_WORDS), F.floor((F.col("end") - 1) / BLOCK_WORDS))
    blocks = pieces.withColumn("rank", F.explode(block))
    begin = F.greatest("start", F.col("rank") * BLOCK_WORDS)
    stop = F.least("end", (F.col("rank") + 1) * BLOCK_WORDS)
    # Exploded rows are many more than the planner expects, so neither side may be broadcast.
    return blocks.join(schedule(planned, slots).hint("merge"), ["number", "rank"]).select(
        "slot", "source", "doc_id", "size", "epoch", "offset", (begin - F.col("start")).alias("first_word"), (stop - begin).alias("n_words")
    )


def word_counts(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: words of each text; null and blank texts have none."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))


def taken_words(docs: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for each document of the mix.

    Takes ``doc_id``, ``source`` and ``text``; other columns are ignored.
    ``taken`` counts the words that the mix holds of a document, repeats
    included; a document it leaves out, or one without words, has 0.  Rows
    that share an id share what is taken of them.  A null source is a source
    of its own.  An empty table gives an empty result.
    """
    sized = stored(word_counts(docs))
    planned = stored(targets(sized, weights, share, most))
    taken = mix(sized, planned, sized.count()).groupBy(F.col("doc_id").alias("of_doc")).agg(F.sum("n_words").alias("taken"))
    sources = planned.select(F.col("source").alias("of"), "source_size", "target")
    return sized.join(sources, sized["source"].eqNullSafe(sources["of"])).join(
        taken, sized["doc_id"].eqNullSafe(taken["of_doc"]), "left"
    ).select("doc_id", "size", "source_size", "target", F.coalesce("taken", F.lit(0)).cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple = (3, 1, 2), share: float = 1.5, most: float = 2.0) -> DataFrame:
    """The mix as documents: a row for each time that a document is taken, with the columns of ``docs``.

    A document cut off by its source's target keeps the words taken of it,
    joined by single spaces; ``n_chars``, if there, is counted anew.  Rows are
    told apart by their whole content, so that ids may be null or shared; equal
    rows are taken one by one.
    """
    # Documents and runs are one column each, so that no names can clash.
    rows = docs.select(row_key(docs).alias("row"), F.struct("*").alias("doc"))
    sized = stored(word_counts(rows.select(F.col("row").alias("doc_id"), "doc.source", "doc.text")))
    planned = stored(targets(sized, weights, share, most))
    runs = mix(sized, planned, sized.count()).groupBy(F.col("doc_id").alias("of_row"), "epoch", "offset", "size").agg(
        F.min("first_word").alias("from_word"), F.sum("n_words").alias("n_taken")
    )
    runs = runs.select(F.struct("*").alias("run"))
    run, doc = F.col("run"), F.col("doc")
    start, taken = (run["from_word"] + 1).cast("int"), run["n_taken"].cast("int")
    words = F.slice(F.regexp_extract_all(doc["text"], F.lit(WORD), F.lit(0)), start, taken)
    text = F.when(taken == run["size"], doc["text"]).otherwise(F.array_join(words, " "))
    made = {"text": text}
    if "n_chars" in docs.columns:
        made["n_chars"] = F.length(text).cast(docs.schema["n_chars"].dataType)
    return rows.dropDuplicates(["row"]).join(runs, F.col("row") == run["of_row"]).select(
        *[made.get(name, doc[name]).alias(name) for name in docs.columns]
    )
