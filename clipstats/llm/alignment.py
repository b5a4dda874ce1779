"""Aligning the tokens that two tokenizers make of the same text.

The tokens of both lie as intervals over the text's bytes.  Sorted by start,
with the running maximum of their ends, a group breaks where a token starts at
that maximum: there tokens of both end.  Inside a group every token of one is
linked with every token of the other.  How many documents hold a pair of ids
linked tells which tokens of the two vocabularies stand for each other.
"""

from __future__ import annotations

import hashlib
import os
from functools import lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clipstats import session
from clipstats.llm.batches import map_texts, utf8
from clipstats.llm.bpe import SPLIT, ByteBpe, gather, vocabulary_path
from clipstats.operators.components import stored

# Text bytes whose documents look up their pairs together.
BLOCK_BYTES = 16_000_000
# A pair of ids is kept as one number: the first times this plus the second.
PAIR = 1 << 32


class PlainByteBpe(ByteBpe):
    """Byte-level BPE that reads the strings of special tokens as plain text."""

    def split(self, text: str | None) -> list[str]:
        return SPLIT.findall(text or "")


class Pieces:
    """A SentencePiece vocabulary with the bytes of its pieces."""

    def __init__(self, path: str):
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self._bytes(i) for i in range(self.model.get_piece_size())]
        self.token_bytes = np.frombuffer(b"".join(pieces), np.uint8)
        self.token_sizes = np.array([len(piece) for piece in pieces])
        self.token_starts = np.cumsum(self.token_sizes) - self.token_sizes

    def _bytes(self, i: int) -> bytes:
        piece = self.model.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if self.model.is_byte(i) else piece.replace("▁", " ").encode()

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        own = [np.array(self.model.encode(text), np.int64) for text in texts]
        return np.concatenate([np.zeros(0, np.int64), *own]), np.array([len(ids) for ids in own], np.int64)


def _spelled(vocabulary, ids: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """The bytes that each text's tokens join to."""
    sizes = vocabulary.token_sizes[ids]
    flat = gather(vocabulary.token_bytes, vocabulary.token_starts[ids], sizes).tobytes()
    ends = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
    return [flat[start:end] for start, end in zip(ends[:-1], ends[1:])]


def coalesce(starts: np.ndarray, ends: np.ndarray, side: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The order of all intervals by start, then side, and in that order the group of each, from 0."""
    order = np.lexsort((side, starts))
    reach = np.maximum.accumulate(ends[order])
    breaks = np.concatenate(([False], starts[order][1:] >= reach[:-1]))[:len(order)]
    return order, np.cumsum(breaks)


class Aligner:
    """Aligns texts by a byte-level BPE vocabulary A and a SentencePiece vocabulary B."""

    def __init__(self, a_path: str, b_path: str):
        self.a, self.b = PlainByteBpe(a_path), Pieces(b_path)
        numbers = range(max(len(self.a.token_sizes), len(self.b.token_sizes)))
        written = [f"{i}{mark}".encode() for mark in ",|;" for i in numbers]
        self.written = np.frombuffer(b"".join(written), np.uint8)
        self.written_sizes = np.array([len(w) for w in written])
        self.written_starts = np.cumsum(self.written_sizes) - self.written_sizes
        self.numbers = len(numbers)

    def tokens(self, texts: list[str | None]) -> dict[str, np.ndarray]:
        """All tokens of ``texts`` by group, A before B: ``row, side, id, group``.

        B puts a space before a text, so A gets one too.  Texts that a
        vocabulary can't spell back, and empty ones, have no tokens.
        """
        rows = np.array([row for row, text in enumerate(texts) if text], np.int64)
        whole = [utf8(" " + texts[row]) for row in rows]
        found = [self.a.encode([" " + texts[row] for row in rows]), self.b.encode([texts[row] for row in rows])]
        spelled = [_spelled(vocabulary, *own) for vocabulary, own in zip((self.a, self.b), found)]
        sound = np.array([a == text == b for text, a, b in zip(whole, *spelled)], bool)
        sides = []
        for side, (vocabulary, (ids, counts)) in enumerate(zip((self.a, self.b), found)):
            kept = np.repeat(sound, counts)
            ids, row = ids[kept], np.repeat(rows, counts)[kept]
            ends = np.cumsum(vocabulary.token_sizes[ids])
            sides.append((row, np.full(len(ids), side), ids, ends - vocabulary.token_sizes[ids], ends))
        row, side, ids, starts, ends = (np.concatenate(both) for both in zip(*sides))
        order, group = coalesce(starts, ends, side)
        # Within a group, tokens stay in text order on each side.
        order = order[np.lexsort((side[order], group))]
        return {"row": row[order], "side": side[order], "id": ids[order], "group": group}

    def written_groups(self, tokens: dict[str, np.ndarray], texts: int) -> list[str]:
        """Each text's groups as ``a1,a2|b1;a3|b2,b3``; empty without tokens."""
        row, side, group = tokens["row"], tokens["side"], tokens["group"]
        # After a token comes a comma, a bar before the other side or a semicolon before the next group.
        mark = np.where(np.append(group[1:] != group[:-1], True)[:len(group)], 2, np.append(side[1:] != side[:-1], False)[:len(side)])
        at = tokens["id"] + self.numbers * mark
        sizes = self.written_sizes[at]
        flat = gather(self.written, self.written_starts[at], sizes).tobytes()
        ends = np.concatenate(([0], np.cumsum(np.bincount(row, sizes, texts).astype(np.int64))))
        return [flat[start:max(start, end - 1)].decode() for start, end in zip(ends[:-1], ends[1:])]


def links(tokens: dict[str, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``row, pair, times``: the different pairs of ids linked in each text and how often, in order."""
    group, side = tokens["group"], tokens["side"]
    keys, first, counts = np.unique(
        (group * 2 + side) * PAIR + tokens["id"], return_index=True, return_counts=True
    )
    ids, row = keys % PAIR, tokens["row"][first]
    in_a = keys // PAIR % 2 == 0
    # Every A id of a group meets the group's run of B ids, which follows.
    runs = keys // PAIR // 2
    begins, ends = np.searchsorted(runs[~in_a], runs[in_a]), np.searchsorted(runs[~in_a], runs[in_a], "right")
    width = ends - begins
    a, b = np.repeat(np.flatnonzero(in_a), width), gather(np.flatnonzero(~in_a), begins, width)
    row, pair, times = row[a], ids[a] * PAIR + ids[b], counts[a] * counts[b]
    order = np.lexsort((pair, row))
    row, pair, times = row[order], pair[order], times[order]
    new = np.flatnonzero(np.concatenate(([True], (row[1:] != row[:-1]) | (pair[1:] != pair[:-1])))[:len(row)])
    return row[new], pair[new], np.add.reduceat(times, new) if len(new) else times


@lru_cache(maxsize=1)
def loaded(a_path: str, b_path: str) -> Aligner:
    """The aligner, kept for the tasks that follow in this process."""
    return Aligner(a_path, b_path)


def piece_path(path: str | None) -> str:
    """The given file, or ``piece_bpe_32k.model`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _lists(values: np.ndarray, row: np.ndarray, rows: int) -> pa.Array:
    """``values`` as one list for each of ``rows`` rows."""
    offsets = np.concatenate(([0], np.cumsum(np.bincount(row, minlength=rows))))
    return pa.LargeListArray.from_arrays(offsets, values).cast(pa.list_(pa.from_numpy_dtype(values.dtype)))


def align(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """``doc_id, a_ids, a_groups, b_ids, b_groups``: each text's tokens and the group, from 0, of each.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Null and empty
    texts, and those that a vocabulary can't spell back with a space before
    them, have no tokens.  Every executor must be able to read both files.
    """
    paths = vocabulary_path(a_path), piece_path(b_path)

    def prepare():
        aligner = loaded(*paths)

        def apply(rows: dict) -> dict:
            texts = rows["text"]
            tokens = aligner.tokens(texts)
            row, group = tokens["row"], tokens["group"]
            first = np.concatenate(([0], np.cumsum(np.bincount(row[np.unique(group, return_index=True)[1]], minlength=len(texts)))))
            made = {"doc_id": rows["doc_id"]}
            for side, name in enumerate("ab"):
                own = tokens["side"] == side
                made[f"{name}_ids"] = _lists(tokens["id"][own].astype(np.int32), row[own], len(texts))
                made[f"{name}_groups"] = _lists((group - first[row])[own].astype(np.int32), row[own], len(texts))
            return made
        return apply

    schema = "doc_id long, a_ids array<int>, a_groups array<int>, b_ids array<int>, b_groups array<int>"
    return map_texts(docs.select("doc_id", "text"), prepare, schema)


COUNTS = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string"


def _linked(docs: DataFrame, paths: tuple[str, str]) -> DataFrame:
    """Counts of each text's tokens, groups and links, its pairs of ids, and its block of neighbouring texts."""

    def prepare():
        aligner, read = loaded(*paths), 0
        task = TaskContext.get().partitionId() * PAIR

        def apply(rows: dict) -> dict:
            nonlocal read
            texts = rows["text"]
            tokens = aligner.tokens(texts)
            row, pair, times = links(tokens)
            starts = np.unique(tokens["group"], return_index=True)[1]
            digests = [hashlib.sha256(g.encode()).hexdigest() if g else "" for g in aligner.written_groups(tokens, len(texts))]
            block = task + read // BLOCK_BYTES
            read += sum(map(len, filter(None, texts)))
            a, b = (np.bincount(tokens["row"][tokens["side"] == side], minlength=len(texts)) for side in (0, 1))
            return {
                "doc_id": rows["doc_id"], "n_a": a, "n_b": b,
                "n_groups": np.bincount(tokens["row"][starts], minlength=len(texts)),
                "n_links": np.bincount(row, times, len(texts)).astype(np.int64), "groups_sha256": digests,
                "block": np.full(len(texts), block), "pairs": _lists(pair, row, len(texts)), "times": _lists(times, row, len(texts)),
            }
        return apply

    return map_texts(docs.select("doc_id", "text"), prepare, f"{COUNTS}, block long, pairs array<long>, times array<long>")


def _weighed(linked: pa.Table, known: pa.Table) -> pa.Table:
    """Each text's links weighed by what its block knows of their pairs."""
    known = known.sort_by("pair")
    pairs, times = (linked.column(name).combine_chunks() for name in ("pairs", "times"))
    row = np.repeat(np.arange(len(linked)), np.diff(pairs.offsets.to_numpy()))
    at = np.searchsorted(known.column("pair").to_numpy(), pairs.flatten().to_numpy())
    times = times.flatten().to_numpy()
    best, held = (known.column(name).to_numpy()[at] for name in ("best", "held"))
    out = linked.drop_columns(["block", "pairs", "times"])
    for name, weight in (("n_best", best), ("count_sum", held)):
        sums = np.zeros(len(linked), np.int64)
        np.add.at(sums, row, times * weight)
        out = out.append_column(name, pa.array(sums))
    return out


def agreement(docs: DataFrame, a_path: str | None = None, b_path: str | None = None) -> DataFrame:
    """How well two vocabularies agree on each text, by what they link throughout the corpus.

    Returns ``doc_id, n_a, n_b, n_groups, n_links, groups_sha256, n_best,
    count_sum`` for each row.  Links are all pairs of an A and a B token of one
    group; a pair's count is the number of rows that hold its two ids linked.
    ``n_best`` counts the links whose pair has the highest count of its A id,
    ties included, and ``count_sum`` adds the counts of all links.  The digest
    is over the groups as ``a1,a2|b1;a3|b2,b3``.  Texts without tokens, as told
    at :func:`align`, have zeros and an empty digest; equal rows are counted
    one by one.

    Texts are linked once and stored.  Neighbouring texts form blocks of
    bounded size, which look up each of their pairs once.
    """
    path = f"{session.new_work_dir(docs.sparkSession, 'alignment')}/linked"
    _linked(docs, (vocabulary_path(a_path), piece_path(b_path))).write.parquet(path)
    linked = docs.sparkSession.read.parquet(path)
    in_block = stored(linked.select("block", F.explode("pairs").alias("pair")).groupBy("block", "pair").agg(F.count("*").alias("n")))
    held = in_block.groupBy("pair").agg(F.sum("n").alias("held"))
    highest = F.max("held").over(Window.partitionBy(F.shiftright("pair", 32)))
    held = held.withColumn("best", (F.col("held") == highest).cast("long"))
    known = in_block.select("block", "pair").join(held, "pair")
    return linked.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_weighed, f"{COUNTS}, n_best long, count_sum long")
