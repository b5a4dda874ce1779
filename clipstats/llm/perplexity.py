"""Quality rules: text statistics and language-specific perplexity bands.

Spark counts the n-grams of bytes of the whole corpus and builds a modified
Kneser-Ney model from them, table by table.  The model grows with the corpus
and is never in one place: texts lie in blocks, and each block gets the sorted
array of those n-grams that occur in it.  Ordinary prose of a language has much
the same perplexity; boilerplate and repetition fall below that band, garbled
text rises above it.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstats import session
from clipstats.llm.batches import map_texts, utf8
from clipstats.llm.windows import runs
from clipstats.operators.components import released_shuffles, stored

# Bytes of an n-gram; as many fit one number.
ORDER = 5
# Bytes of packed texts read at a time.
PACKED_BYTES = 500_000
# Parts of the corpus that are counted and scored one after the other, and about how many bytes of text share a block.
PARTS = 4
BLOCK_BYTES = 64_000_000
AS_DIFFERENCES = {"parquet.writer.version": "PARQUET_2_0", "parquet.enable.dictionary": "false"}
SYMBOL_MARKS = b"#*$%&|<>"
MIN_WORDS = 50
# Accepted distance from the quartiles, in interquartile ranges, and at least this share of the median.
BAND_RANGES = 2.0
BAND_SHARE = 0.02


def ngrams(lines: list[bytes], order: int = ORDER) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram that ends at each byte of all texts, as a number, and how many each text has.

    A text's first bytes follow on spaces.
    """
    lines = [b" " * (order - 1) + line for line in lines]
    sizes = np.fromiter(map(len, lines), np.int64, len(lines))
    symbols = np.frombuffer(b"".join(lines), np.uint8)
    numbers = np.zeros(max(len(symbols) - order + 1, 0), np.int64)
    for i in range(order):
        numbers = numbers << 8 | symbols[i:i + len(numbers)]
    keep = np.ones(len(symbols), bool)
    ends = np.cumsum(sizes)
    for i in range(1, order):
        keep[ends - i] = False
    return numbers[keep[:len(numbers)]], sizes - order + 1


def distinct_texts(docs: DataFrame, part: int, blocks: int) -> DataFrame:
    """``text_hash, packed, size, block``: each text of one part that isn't empty once, compressed, and the block it lies in.

    Part and block depend on the text and the number of blocks alone, so they
    are the same whenever the texts are read again.
    """
    def prepare():
        def apply(rows: dict) -> dict:
            lines = [utf8(text) for text in rows["text"]]
            return {"packed": [pa.compress(line, "zstd", asbytes=True) for line in lines], "size": [len(line) for line in lines]}
        return apply

    texts = docs.where("text <> ''").select("text", F.xxhash64("text").alias("text_hash")).where(F.pmod("text_hash", F.lit(PARTS)) == part)
    packed = map_texts(texts, prepare, "packed binary, size int", carried=("text_hash",)).dropDuplicates(["text_hash"])
    return packed.withColumn("block", F.pmod("text_hash", F.lit(blocks)).cast("int"))


def unpacked(packed: list[bytes], sizes: list[int]) -> list[bytes]:
    return [pa.decompress(own, size, "zstd", asbytes=True) for own, size in zip(packed, sizes)]


def count_ngrams(texts: DataFrame) -> DataFrame:
    """``block, ngram, n``: how often each n-gram occurs in the texts of each block."""
    def prepare():
        def apply(rows: dict) -> dict:
            lines, blocks = unpacked(rows["packed"], rows["size"]), np.array(rows["block"])
            made = {"block": [], "ngram": [], "n": []}
            for block in np.unique(blocks):
                found, counts = np.unique(ngrams([lines[i] for i in np.flatnonzero(blocks == block)])[0], return_counts=True)
                for name, values in zip(made, (np.full(len(found), block), found, counts)):
                    made[name].append(values)
            return {name: np.concatenate(values) for name, values in made.items()}
        return apply

    found = map_texts(texts.select("packed", "size", "block").repartition("block"), prepare, "block int, ngram long, n long", text="packed", limit=PACKED_BYTES)
    return found.groupBy("block", "ngram").agg(F.sum("n").alias("n"))


def kept_sorted(ngrams: DataFrame, path: str) -> DataFrame:
    """``ngrams`` written to the shared folder and read again.

    Sorted numbers are stored as differences, in a fraction of the room that
    a checkpoint's rows take.
    """
    with released_shuffles(ngrams.sparkSession):
        ngrams.sortWithinPartitions("ngram").write.options(**AS_DIFFERENCES).parquet(path)
    return ngrams.sparkSession.read.parquet(path)


def discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """What modified Kneser-Ney takes off counts of 1, 2 and 3 or more, from how many n-grams have counts of 1 to 4."""
    n1, n2, n3, n4 = (max(n, 1) for n in (n1, n2, n3, n4))
    share = n1 / (n1 + 2 * n2)
    raw = 1 - 2 * share * n2 / n1, 2 - 3 * share * n3 / n2, 3 - 4 * share * n4 / n3
    return [min(max(value, 0.1), most) for value, most in zip(raw, (0.9, 1.9, 2.9))]


def kneser_ney(counted: DataFrame, folder: str, order: int = ORDER) -> DataFrame:
    """``ngram, n, p, p_without, p_unseen`` from ``ngram, n``: the probability of each n-gram's last byte after the others.

    The tables of all orders are kept in ``folder``.

    ``p_without`` leaves one occurrence of the n-gram out and ``p_unseen`` all
    of them, also in the shorter ones that it alone accounts for.  So a text
    isn't judged by what only itself has taught the model.  Below the top level
    an n-gram counts once for each byte seen before it.
    """
    if order > 1:
        shorter = F.col("ngram").bitwiseAND(F.lit((1 << 8 * (order - 1)) - 1).cast("long"))
        fewer = counted.groupBy(shorter.alias("ngram")).agg(F.count("*").alias("n"))
        below = kneser_ney(kept_sorted(fewer, f"{folder}/counts{order - 1}"), folder, order - 1)
    taken = discounts(*counted.agg(*[F.count_if(F.col("n") == i) for i in range(1, 5)]).first())

    def off(n):
        return F.when(n <= 0, 0.0).when(n == 1, taken[0]).when(n == 2, taken[1]).otherwise(taken[2])

    n = F.col("n")
    context = F.shiftright("ngram", 8)
    after = counted.groupBy(context.alias("context")).agg(F.sum("n").alias("total"), F.sum(off(n)).alias("left"))
    rows = counted.withColumn("context", context).join(after, "context")
    if order > 1:
        lower = below.select(F.col("ngram").alias("shorter"), F.col("p").alias("lower"), F.col("p_without").alias("lower_without"))
        rows = rows.withColumn("shorter", shorter).join(lower, "shorter")
    else:
        rows = rows.withColumns({"lower": F.lit(1 / 256), "lower_without": F.lit(1 / 256)})
    p = (n - off(n) + F.col("left") * F.col("lower")) / F.col("total")
    rest = F.when(n == 1, F.col("lower_without")).otherwise(F.col("lower"))
    without = (n - 1 - off(n - 1) + (F.col("left") - off(n) + off(n - 1)) * rest) / (F.col("total") - 1)
    return kept_sorted(rows.select("ngram", "n", *[value.cast("float").alias(name) for name, value in {
        "p": p, "p_without": F.when(F.col("total") > 1, without).otherwise(rest), "p_unseen": F.col("lower_without"),
    }.items()]), f"{folder}/model{order}")


def _surprise(texts: pa.Table, known: pa.Table) -> pa.Table:
    """How surprising each text is by what other texts have taught, from the n-grams known in its block."""
    known = known.sort_by("ngram")
    grams, n, without, unseen = (known.column(name).to_numpy() for name in ("ngram", "n", "p_without", "p_unseen"))
    sums = []
    for packed, size in zip(texts.column("packed"), texts.column("size")):
        own, counts = np.unique(ngrams(unpacked([packed.as_py()], [size.as_py()]))[0], return_counts=True)
        at = np.searchsorted(grams, own)
        sums.append(-np.log(np.where(counts < n[at], without[at], unseen[at])) @ counts)
    return pa.table({"text_hash": texts.column("text_hash"), "surprise": pa.array(sums, pa.float64())})


def surprises(docs: DataFrame) -> DataFrame:
    """``text_hash, surprise`` of each different text: the negative logarithm of its probability by a model of them all.

    Texts are read anew for each part of them, to count and to score, so that
    only a part is ever shuffled at a time and no copy of the corpus is kept.
    """
    folder = session.new_work_dir(docs.sparkSession, "ngrams")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = PARTS * (size // (PARTS * BLOCK_BYTES) + 1)
    in_block = [kept_sorted(count_ngrams(distinct_texts(docs, part, blocks)), f"{folder}/part{part}") for part in range(PARTS)]
    counted = reduce(DataFrame.union, in_block).groupBy("ngram").agg(F.sum("n").alias("n"))
    model = kneser_ney(kept_sorted(counted, f"{folder}/counts{ORDER}"), folder).drop("p")
    scored = []
    for part, own in enumerate(in_block):
        known = own.select("block", "ngram").join(model, "ngram")
        texts = distinct_texts(docs, part, blocks)
        scored.append(stored(texts.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_surprise, "text_hash long, surprise double")))
    return reduce(DataFrame.union, scored)


def repeated_words(texts: list[str | None], width: int = 3) -> np.ndarray:
    """How many words of each text lie in a window of ``width`` words found twice or more in it.

    A text longer than one run is judged as a whole.
    """
    keys, places = [], []
    for run in runs(texts, width):
        at = np.flatnonzero(run.left >= width)
        keys.append(np.stack((run.row[at].astype(np.uint64), run.hashes(width)[at])))
        places.append(run.place[at])
    out = np.zeros(len(texts), np.int64)
    if not keys:
        return out
    (row, key), place = np.concatenate(keys, axis=1), np.concatenate(places)
    # Overlapping runs bring some windows twice; each place counts once.
    order = np.lexsort((place, key, row))
    row, key, place = row[order], key[order], place[order]
    once = np.concatenate(([True], (np.diff(row) != 0) | (np.diff(key) != 0) | (np.diff(place) != 0)))[:len(row)]
    row, key, place = row[once], key[once], place[once]
    same = (row[1:] == row[:-1]) & (key[1:] == key[:-1])
    again = np.flatnonzero(np.concatenate((same, [False])) | np.concatenate(([False], same)))[:len(row)]
    covered = np.unique(np.concatenate([(row[again] << np.uint64(40)) + place[again].astype(np.uint64) + np.uint64(i)
                                        for i in range(width)]))
    np.add.at(out, (covered >> np.uint64(40)).astype(np.int64), 1)
    return out


def statistics(docs: DataFrame) -> DataFrame:
    """Text statistics and ``text_hash`` of each row of ``docs``."""
    def prepare():
        def apply(rows: dict) -> dict:
            texts = rows["text"]
            made = {name: [] for name in ("n_words", "word_chars", "n_symbols", "n_dup_lines")}
            for text in texts:
                raw = utf8(text)
                words = raw.split()
                letters = b"".join(words)
                lines = [line for line in raw.split(b"\n") if line.strip()]
                made["n_words"].append(len(words))
                # Every character has one byte that doesn't continue another.
                made["word_chars"].append(len(letters.decode("utf-8", "surrogatepass")))
                made["n_symbols"].append(len(raw) - len(raw.translate(None, SYMBOL_MARKS)))
                made["n_dup_lines"].append(len(lines) - len(set(lines)))
            return made | {"n_repeat_words": repeated_words(texts)}
        return apply

    schema = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"
    return map_texts(docs.withColumn("text_hash", F.xxhash64("text")), prepare, schema, carried=("doc_id", "lang", "text_hash"))


def judge(docs: DataFrame) -> DataFrame:
    """Text statistics, perplexity and verdict for each row of ``docs``.

    Takes ``doc_id``, ``text`` and ``lang``; other columns are ignored.  A
    document fails the basic rules (``base_failed``) with fewer than 50 words
    or when over half of its words lie in repeated three-word windows.  It is
    ``kept`` if it passes them and its perplexity per word lies in its
    language's band: the quartiles of all texts of 50 words or more, widened by
    two interquartile ranges and by 2 % of the median at least.  Copies of a
    text count once in the model and the quartiles, so that a text found often
    doesn't set the band; each of them is judged.  Documents without a language
    form a group of their own.  Null, empty and blank texts have no words, fail
    and have no perplexity; every input row gives one row.
    """
    docs = docs.select("doc_id", "text", "lang")
    judged = stored(statistics(docs).join(surprises(docs), "text_hash", "left").withColumn(
        "log_perplexity", F.when(F.col("n_words") > 0, F.col("surprise") / F.col("n_words"))
    ))
    value = F.percentile_approx("log_perplexity", F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10_000).alias("q")
    margin = F.greatest(BAND_RANGES * (F.col("q")[2] - F.col("q")[0]), BAND_SHARE * F.col("q")[1])
    texts = judged.where(F.col("n_words") >= MIN_WORDS).groupBy("lang", "text_hash").agg(
        F.min("log_perplexity").alias("log_perplexity")
    )
    bands = texts.groupBy("lang").agg(value).select(
        F.col("lang").alias("of"), (F.col("q")[0] - margin).alias("low"), (F.col("q")[2] + margin).alias("high")
    )
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    inside = F.coalesce(F.col("log_perplexity").between(F.col("low"), F.col("high")), F.lit(False))
    return judged.join(bands, judged["lang"].eqNullSafe(bands["of"]), "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        failed.alias("base_failed"), (~failed & inside).alias("kept"), F.exp("log_perplexity").alias("perplexity"),
    )
