"""Byte-level BPE encoding and decoding in batched numpy merge rounds.

The symbols of many words lie in one flat array.  A round looks up all
neighbouring pairs by binary search in the sorted merge table and merges the
lowest-ranked pair of every word at once.  A very long word takes thousands of
rounds, so there the places of each pair are kept from round to round.  Texts
repeat most of their words, so each worker process keeps the ids of words it
has seen.
"""

from __future__ import annotations

import hashlib
import heapq
import json
import os
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from clipstats.llm.batches import map_texts

# How byte-level vocabularies split a text into words.
SPLIT = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
UNRANKED = np.iinfo(np.int64).max
# Marks a place whose symbol was merged into the one before it.
NO_SYMBOL = (1 << 31) - 1
# Words whose ids a worker process keeps; beyond, it starts anew.
KEPT_WORDS = 1_000_000
# Bytes from which a word is merged on its own.
LONG_WORD = 2_000


def byte_letters() -> list[str]:
    """The letter that stands for each byte in a vocabulary file.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, are the letters from U+0100 on.
    """
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


def gather(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` that begin at ``starts``, one behind the other."""
    before = np.cumsum(sizes) - sizes
    return flat[np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))]


class ByteBpe:
    """Encoder and decoder for one vocabulary file in the tokenizers JSON format."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        vocabulary, letters = spec["model"]["vocab"], byte_letters()
        byte_of = {letter: byte for byte, letter in enumerate(letters)}
        self.byte_ids = np.array([vocabulary[letter] for letter in letters], np.int64)
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in spec["model"]["merges"]]
        pairs = np.array([(vocabulary[a] << 32) | vocabulary[b] for a, b in merges], np.int64)
        self.ranks = np.argsort(pairs, kind="stable")
        self.pairs = pairs[self.ranks]
        self.merged = np.array([vocabulary[a + b] for a, b in merges], np.int64)[self.ranks]
        self.added = {t["content"]: t["id"] for t in spec.get("added_tokens", ())}
        self.split_added = regex.compile("|".join(map(regex.escape, sorted(self.added, key=len, reverse=True)))) if self.added else None
        pieces = {i: bytes(byte_of[c] for c in token) for token, i in vocabulary.items() if i not in self.added.values()}
        pieces |= {i: token.encode() for token, i in self.added.items()}
        self.token_bytes = np.frombuffer(b"".join(pieces[i] for i in sorted(pieces)), np.uint8)
        sizes = np.zeros(max(pieces) + 1, np.int64)
        sizes[sorted(pieces)] = [len(pieces[i]) for i in sorted(pieces)]
        self.token_sizes, self.token_starts = sizes, np.cumsum(sizes) - sizes
        self._forget()

    def _forget(self) -> None:
        self.words = {token: i for i, token in enumerate(self.added)}
        self.ids = np.array(list(self.added.values()), np.int64)
        self.sizes = np.ones(len(self.added), np.int64)
        self.starts = np.arange(len(self.added))

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each pair of symbols stands in the merge table, and whether it does."""
        pairs = (left << 32) | right
        at = np.minimum(np.searchsorted(self.pairs, pairs), len(self.pairs) - 1)
        return at, self.pairs[at] == pairs

    def merge_long(self, word: bytes) -> np.ndarray:
        """The ids of one word; a round touches only the pairs that it merges and their neighbours."""
        size = len(word)
        # Place ``size`` stands for what lies before and after the word; no pair holds its symbol.
        symbols = np.append(self.byte_ids[np.frombuffer(word, np.uint8)], NO_SYMBOL)
        after, before = np.append(np.arange(1, size + 1), size), np.append(np.arange(-1, size - 1), size)
        before[0] = size
        waiting, places = [], {}

        def note(begins: np.ndarray) -> None:
            at, known = self.find(symbols[begins], symbols[after[begins]])
            order = np.argsort(self.ranks[at[known]], kind="stable")
            begins, at = begins[known][order], at[known][order]
            cuts = np.flatnonzero(np.diff(at)) + 1
            for entry, own in zip(at[np.append(0, cuts)].tolist() if len(at) else (), np.split(begins, cuts)):
                if entry not in places:
                    heapq.heappush(waiting, (int(self.ranks[entry]), entry))
                places.setdefault(entry, []).append(own)

        note(np.arange(size))
        while waiting:
            _, entry = heapq.heappop(waiting)
            begins = np.unique(np.concatenate(places.pop(entry)))
            # Earlier rounds may have changed a noted pair.
            begins = begins[(symbols[begins] << 32) | symbols[after[begins]] == self.pairs[entry]]
            if not len(begins):
                continue
            # In a row of equal symbols pairs overlap; every other one is merged.
            index = np.arange(len(begins))
            fresh = np.append(True, after[begins[:-1]] != begins[1:])
            begins = begins[(index - np.maximum.accumulate(np.where(fresh, index, 0))) % 2 == 0]
            gone = after[begins]
            symbols[begins], symbols[gone] = self.merged[entry], NO_SYMBOL
            after[begins] = after[gone]
            before[after[begins]] = begins
            before[size] = size
            note(np.unique(np.concatenate((begins, before[begins]))))
        return symbols[symbols != NO_SYMBOL]

    def merge(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and how many each word has."""
        long = {i: self.merge_long(word) for i, word in enumerate(words) if len(word) >= LONG_WORD}
        ended = [(np.full(len(ids), i), ids) for i, ids in long.items()]
        words = [b"" if i in long else word for i, word in enumerate(words)]
        sizes = np.fromiter(map(len, words), np.int64, len(words))
        symbols = self.byte_ids[np.frombuffer(b"".join(words), np.uint8)]
        word = np.repeat(np.arange(len(words)), sizes)
        while len(symbols):
            at, known = self.find(symbols[:-1], symbols[1:])
            known &= word[1:] == word[:-1]
            rank = np.append(np.where(known, self.ranks[at], UNRANKED), UNRANKED)
            first = np.flatnonzero(np.concatenate(([True], word[1:] != word[:-1])))
            lowest = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            over = lowest == UNRANKED
            ended.append((word[over], symbols[over]))
            chosen = (rank == lowest) & ~over
            # In a row of equal symbols pairs overlap; every other one is merged.
            index = np.arange(len(chosen))
            begins = chosen & ~np.concatenate(([False], chosen[:-1]))
            chosen &= (index - np.maximum.accumulate(np.where(begins, index, 0))) % 2 == 0
            picked = np.flatnonzero(chosen)
            symbols[picked] = self.merged[at[picked]]
            over[picked + 1] = True
            symbols, word = symbols[~over], word[~over]
        if not ended:
            return np.zeros(0, np.int64), sizes
        word, symbols = (np.concatenate(x) for x in zip(*ended))
        return symbols[np.argsort(word, kind="stable")], np.bincount(word, minlength=len(words))

    def split(self, text: str | None) -> list[str]:
        """A text's words; added tokens stand alone."""
        if not text:
            return []
        if not self.split_added or not self.split_added.search(text):
            return SPLIT.findall(text)
        words, at = [], 0
        for match in self.split_added.finditer(text):
            words += [*SPLIT.findall(text[at:match.start()]), match.group()]
            at = match.end()
        return words + SPLIT.findall(text[at:])

    def encode(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts in one array, and how many each text has."""
        split = [self.split(text) for text in texts]
        if len(self.words) > KEPT_WORDS:
            self._forget()
        fresh = [*set(chain.from_iterable(split)).difference(self.words)]
        if fresh:
            ids, sizes = self.merge([word.encode("utf-8", "surrogatepass") for word in fresh])
            self.words.update(zip(fresh, range(len(self.words), len(self.words) + len(fresh))))
            self.ids, self.sizes = np.concatenate((self.ids, ids)), np.concatenate((self.sizes, sizes))
            self.starts = np.cumsum(self.sizes) - self.sizes
        counts = np.array([len(words) for words in split], np.int64)
        codes = np.fromiter(map(self.words.__getitem__, chain.from_iterable(split)), np.int64, int(counts.sum()))
        sizes = self.sizes[codes]
        upto = np.concatenate(([0], np.cumsum(sizes)))[np.concatenate(([0], np.cumsum(counts)))]
        return gather(self.ids, self.starts[codes], sizes), np.diff(upto)

    def decode(self, ids: np.ndarray) -> bytes:
        """The text of ``ids`` in UTF-8; bytes that form no character become U+FFFD."""
        raw = gather(self.token_bytes, self.token_starts[ids], self.token_sizes[ids]).tobytes()
        return raw.decode("utf-8", "replace").encode()


@lru_cache(maxsize=1)
def loaded(path: str) -> ByteBpe:
    """The vocabulary's encoder, kept for the tasks that follow in this process."""
    return ByteBpe(path)


def vocabulary_path(path: str | None) -> str:
    """The given file, or ``byte_bpe_50k.json`` in the folder that TOKENIZER_DIR names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def encode(docs: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``ids``, the tokens of each row's whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  The ids equal
    those of the tokenizers library without added special tokens; an added
    token's own text in a document becomes that token.  A null or empty text
    has no tokens.  Every executor must be able to read the vocabulary file.
    """
    path = vocabulary_path(path)

    def prepare():
        bpe = loaded(path)

        def apply(rows: dict) -> dict:
            ids, counts = bpe.encode(rows["text"])
            offsets = np.concatenate(([0], np.cumsum(counts))).astype(np.int32)
            return {"doc_id": rows["doc_id"], "ids": pa.ListArray.from_arrays(offsets, ids.astype(np.int32))}
        return apply

    return map_texts(docs.select("doc_id", "text"), prepare, "doc_id long, ids array<int>")


def decode(tokens: DataFrame, path: str | None = None) -> DataFrame:
    """``doc_id`` and ``text`` from ``doc_id`` and ``ids``; null ids give an empty text."""
    path = vocabulary_path(path)

    def run(batches):
        bpe = loaded(path)
        for batch in batches:
            texts = [bpe.decode(np.array(ids or [], np.int64)).decode() for ids in batch.column("ids").to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(texts, pa.string())], ["doc_id", "text"])

    return tokens.select("doc_id", "ids").mapInArrow(run, "doc_id long, text string")


def round_trip(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode every text in one pass, to check a corpus against another encoder.

    Returns ``doc_id, n_tokens, ids_sha256`` (over the ids as little-endian
    unsigned 32-bit integers) and ``decoded_sha256`` (over the decoded text in
    UTF-8).  Rows and odd texts are treated as in :func:`encode`.
    """
    path = vocabulary_path(path)

    def prepare():
        bpe = loaded(path)

        def apply(rows: dict) -> dict:
            ids, counts = bpe.encode(rows["text"])
            made = {"doc_id": rows["doc_id"], "n_tokens": counts, "ids_sha256": [], "decoded_sha256": []}
            for own in np.split(ids, np.cumsum(counts)[:-1]):
                made["ids_sha256"].append(hashlib.sha256(own.astype("<u4").tobytes()).hexdigest())
                made["decoded_sha256"].append(hashlib.sha256(bpe.decode(own)).hexdigest())
            return made
        return apply

    schema = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return map_texts(docs.select("doc_id", "text"), prepare, schema)
