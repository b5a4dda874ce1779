"""Ranking a corpus for each of a set of query texts, by the words they share.

Most words of a document occur in no query.  Restricted to the queries' words,
many documents are the same bag of words: all of them get the same scores.
Documents are therefore grouped into classes of equal bags and equal length
factor, found by hash and verified by comparing the bags.  Each class is
scored once for all queries and stands for its members in order of their ids.
"""

from __future__ import annotations

import math
from collections import Counter
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstats.llm.batches import map_texts, utf8
from clipstats.operators.components import stored

# Queries ranked in one pass over the corpus.
BLOCK_ITEMS = 256
# Bytes of one text split into words at a time.
PIECE_BYTES = 4_000_000
# Classes scored at a time.
SCORED = 1024
NO_ID = np.iinfo(np.int64).max

# Terms are runs of ASCII letters and digits and of all other characters beyond ASCII; A-Z count as a-z.
_FOLD = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None):
    """Lists of a text's terms in UTF-8, piece by piece."""
    line, start = utf8(text).translate(_FOLD), 0
    while start < len(line):
        end = line.find(b" ", start + PIECE_BYTES)
        end = len(line) if end < 0 else end
        yield line[start:end].split()
        start = end


def bags(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n, terms, counts``: all terms of each text, counted, and how often those of ``vocabulary`` occur."""

    def prepare():
        def apply(rows: dict) -> dict:
            sizes, found, offsets = [], [], [0]
            for text in rows["text"]:
                held, size = np.zeros(0, np.int64), 0
                for piece in terms(text):
                    size += len(piece)
                    held = np.append(held, np.fromiter(map(vocabulary.get, piece, repeat(-1)), np.int64, len(piece)))
                sizes.append(size)
                found.append(np.unique(held[held >= 0], return_counts=True))
                offsets.append(offsets[-1] + len(found[-1][0]))
            ids, counts = (np.concatenate(own).astype(np.int32) for own in zip(*found))
            lists = [pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), own) for own in (ids, counts)]
            return {"doc_id": rows["doc_id"], "n": sizes, "terms": lists[0], "counts": lists[1]}
        return apply

    return map_texts(docs.select("doc_id", "text"), prepare, "doc_id long, n long, terms array<int>, counts array<int>")


class Best:
    """The highest-scoring documents of every query so far."""

    def __init__(self, queries: int, most: int):
        self.most, self.queries = most, queries
        self.least = np.ones(queries, np.int64)
        self.query = self.doc = self.score = np.zeros(0, np.int64)

    def add(self, scores: np.ndarray, members: pa.ListArray) -> None:
        """Take classes' scores, a column for each query, and the ids of their members."""
        if len(scores) > self.most:
            self.least = np.maximum(self.least, np.partition(scores, -self.most, axis=0)[-self.most])
        row, query = np.nonzero(scores >= self.least)
        starts, sizes = members.offsets.to_numpy()[:-1][row], np.diff(members.offsets.to_numpy())[row]
        inside = np.arange(int(sizes.sum())) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        docs = members.values.fill_null(NO_ID).to_numpy()[np.repeat(starts, sizes) + inside]
        query = np.concatenate((self.query, np.repeat(query, sizes)))
        doc, score = np.concatenate((self.doc, docs)), np.concatenate((self.score, np.repeat(scores[scores >= self.least], sizes)))
        order = np.lexsort((doc, -score, query))
        first = np.searchsorted(query[order], np.arange(self.queries))
        rank = np.arange(len(order)) - first[query[order]]
        kept = order[rank < self.most]
        self.query, self.doc, self.score = query[kept], doc[kept], score[kept]
        last = order[rank == self.most - 1]
        self.least[query[last]] = score[last]


def score_classes(classes: DataFrame, weights: dict[tuple[int, int], int], n_terms: int, n_queries: int, most: int) -> DataFrame:
    """``query, doc_id, score``: each task's best documents for every query.

    ``classes`` has ``m, terms, counts, members``; ``weights`` holds a term's
    weight in a query, times its occurrences there.
    """
    at, values = np.array([*weights], np.int64).reshape(-1, 2), np.array([*weights.values()], np.int64)

    def run(batches):
        matrix = np.zeros((n_terms, n_queries), np.int64)
        matrix[at[:, 0], at[:, 1]] = values
        # Sums of whole numbers below 2**53 are exact in floating point, and much faster.
        if matrix.sum(axis=0).max() * 1e6 < 2**53:
            matrix = matrix.astype(np.float64)
        best = Best(n_queries, most)
        for batch in batches:
            for start in range(0, len(batch), SCORED):
                part = batch.slice(start, SCORED)
                held, counts = part.column("terms"), part.column("counts").flatten().to_numpy().astype(np.int64)
                row = np.repeat(np.arange(len(part)), held.value_lengths().to_numpy())
                share = np.zeros((len(part), n_terms), matrix.dtype)
                m = part.column("m").to_numpy()[row]
                share[row, held.flatten().to_numpy()] = 1_000_000_000 * counts // (1000 * counts + 12 * m)
                members = part.column("members")
                best.add((share @ matrix).astype(np.int64), pa.array(members.to_pylist(), pa.list_(pa.int64())))
        docs = pa.array(best.doc, mask=best.doc == NO_ID)
        yield pa.RecordBatch.from_arrays([pa.array(best.query), docs, pa.array(best.score)], ["query", "doc_id", "score"])

    return classes.select("m", "terms", "counts", "members").mapInArrow(run, "query long, doc_id long, score long")


def _search(docs: DataFrame, queries: list[tuple[int, Counter]], most: int) -> DataFrame:
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*(own for _, own in queries))))}
    held = stored(bags(docs, vocabulary))
    documents, length = held.where("n > 0").agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    found_in = dict(held.select(F.explode("terms").alias("term")).groupBy("term").count().collect())  # one row per query term
    weights = {
        (vocabulary[term], number): times * math.floor(1000 * math.log((2 * documents + 2) / (2 * found_in.get(vocabulary[term], 0) + 1)))
        for number, (_, own) in enumerate(queries) for term, times in own.items()
    }
    m = F.expr(f"75 + cast(cast(25 * n as decimal(20, 0)) * {documents} div {max(length, 1)} as bigint)")
    bag = ["digest", "m", "terms", "counts"]
    sized = held.where("size(terms) > 0").withColumn("m", m).withColumn("digest", F.xxhash64("m", "terms", "counts"))
    # Members of a class score alike, so only its first ids can be among the best.
    order = Window.partitionBy(*bag).orderBy(F.col("doc_id").asc_nulls_last())
    first = sized.withColumn("place", F.row_number().over(order)).where(F.col("place") <= most)
    classes = first.groupBy(*bag).agg(F.collect_list(F.struct("doc_id")).alias("ids"))
    classes = classes.withColumn("members", F.col("ids.doc_id"))
    scored = score_classes(classes, weights, len(vocabulary), len(queries), most)
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.col("doc_id").asc_nulls_last()))
    item = F.element_at(F.array(*[F.lit(i).cast("long") for i, _ in queries]), F.col("query").cast("int") + 1)
    return scored.withColumn("rank", rank).where(F.col("rank") <= most).select(item.alias("item_id"), "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, most: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``most`` documents that score highest for each item.

    Takes ``doc_id, text`` and ``item_id, text``; other columns are ignored.
    A rare term weighs more than a frequent one, and repeats of a term in a
    document count less and less, the less so the longer the document.  Equal
    scores are ranked by id, a null id last.  Documents that share no term
    with an item don't appear, so null and empty texts on either side give no
    rows.  Equal items count once; items that share an id but not their text
    are ranked on their own.  All items see all documents, in passes over the
    corpus of some 256 items each.
    """
    items = stored(items.select("item_id", "text").distinct())
    blocks, found = -(-items.count() // BLOCK_ITEMS), None
    for block in range(blocks):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).collect()  # some BLOCK_ITEMS rows
        if not own:
            continue
        queries = [(row["item_id"], sum(map(Counter, terms(row["text"])), Counter())) for row in own]
        best = stored(_search(docs, queries, most))
        found = best if found is None else found.union(best)
    if found is None:
        return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    return found
