"""Removing passages that earlier documents already hold.

Windows of words are compared level by level.  At the first, short level only
the window with the least hash within each longer window is kept, a quarter of
all.  Windows found in one document alone are dropped there; what is left is
extended to at most twice the length and compared again, until the asked
length is reached or no candidate survives.  Only text around short repeats is
ever compared at full length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstats.llm.batches import map_texts, utf8
from clipstats.operators.components import stored
from clipstats.llm.windows import runs, sliding_min

# Levels stop halving below this length, where chance repeats abound.
SHORTEST = 6


def lengths(window: int) -> list[int]:
    """The window lengths to compare, each at most twice the one before."""
    out = [window]
    while out[0] >= 2 * SHORTEST:
        out.insert(0, -(-out[0] // 2))
    return out


def level_keys(texts: list, known: list | None, length: int, shorter: int | None, wider: int | None):
    """Rows and hashes of the windows to compare at one level.

    ``known`` holds each text's repeated hashes of the ``shorter`` level: a
    window can only repeat if the least of the shorter windows in it does.
    With a ``wider`` level to come, one window stands for each wider one.
    """
    rows, keys = [], []
    for run in runs(texts, wider or length):
        own = run.hashes(length)
        use = run.left >= length
        if known is not None:
            repeated = [known[row] for row in np.unique(run.row) if known[row] is not None]
            held = np.array([k for some in repeated for k in some], np.int64).view(np.uint64)
            use &= np.isin(sliding_min(run.hashes(shorter), length - shorter + 1), held)
        if wider:
            candidates = own[use]
            own = sliding_min(own, wider - length + 1)
            use = (run.left >= wider) if known is None else (run.left >= wider) & np.isin(own, candidates)
        at = np.flatnonzero(use)
        at = at[np.concatenate(([True], (np.diff(run.row[at]) != 0) | (own[at][1:] != own[at][:-1])))[:len(at)]]
        rows.append(run.row[at])
        keys.append(own[at].view(np.int64))
    if not rows:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    return np.concatenate(rows), np.concatenate(keys)


def windows_to_compare(docs: DataFrame, length: int, shorter: int | None, wider: int | None) -> DataFrame:
    """``doc_id, key`` of one level; ``docs`` brings ``keys`` from the level before, if any."""
    def prepare():
        def apply(batch: dict) -> dict:
            ids, texts, known = batch["doc_id"], batch["text"], batch.get("keys")
            if known is not None:
                kept = [i for i, keys in enumerate(known) if keys is not None]
                ids, texts, known = ([column[i] for i in kept] for column in (ids, texts, known))
            rows, keys = level_keys(texts, known, length, shorter, wider)
            return {"doc_id": [ids[row] for row in rows.tolist()], "key": keys}
        return apply

    return map_texts(docs, prepare, "doc_id long, key long")


def earlier_windows(docs: DataFrame, window: int) -> DataFrame:
    """``doc_id, keys``: hashes of a document's windows that also start in one with a smaller id."""
    docs = docs.select("doc_id", "text")
    levels, repeated, shorter = lengths(window), None, None
    for length, wider in zip(levels, [*levels[1:], None]):
        source = docs if repeated is None else docs.join(repeated, "doc_id", "left")
        found = windows_to_compare(source, length, shorter, wider)
        spread = found.groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"))
        again = found.join(spread.where("first < last").select("key", "first"), "key")
        if not wider:
            again = again.where("doc_id > first")
        repeated = stored(again.groupBy("doc_id").agg(F.collect_set("key").alias("keys")))
        shorter = length
    return repeated


def drop_earlier_passages(docs: DataFrame, window: int = 13, carried: tuple[str, ...] = (), spaced: bool = True) -> DataFrame:
    """``doc_id, n_words, n_removed, text``: each text without passages of earlier documents.

    Takes ``doc_id`` and ``text``; of the other columns the ``carried`` ones
    follow, the rest are ignored.  A word goes if
    it lies in a run of ``window`` words that also starts in a document with
    a smaller ``doc_id``; all windows are judged on the texts as given.  Words
    are what stands between ASCII white space, compared as they are; the
    words left are joined by single spaces.  A repeat within one document, or
    between rows that share an id, removes nothing.  A null text gives an
    empty one; a row with a null id is returned whole and removes nothing.
    Unless ``spaced``, a text that loses nothing stays as it is, null too.
    Windows are told apart by 64-bit hashes.
    """
    docs = docs.select("doc_id", "text", *carried)

    def prepare():
        def apply(batch: dict) -> dict:
            texts, keys = batch["text"], batch["keys"]
            with_repeats = [i for i, own in enumerate(keys) if own]
            covered = {i: [] for i in with_repeats}
            for run in runs([texts[i] for i in with_repeats], window):
                hashes = run.hashes(window).view(np.int64)
                edges = [0, *(np.flatnonzero(np.diff(run.row)) + 1).tolist(), len(run.row)]
                for start, end in zip(edges, edges[1:]):
                    row = with_repeats[run.row[start]]
                    hit = np.isin(hashes[start:end], np.array(keys[row], np.int64)) & (run.left[start:end] >= window)
                    covered[row].append(run.place[start:end][hit])
            made = {"doc_id": batch["doc_id"], "n_words": [], "n_removed": [], "text": []}
            for row, text in enumerate(texts):
                words = utf8(text).split()
                total = len(words)
                if covered.get(row):
                    change = np.zeros(total + 1, np.int64)
                    starts = np.unique(np.concatenate(covered[row]))
                    change[starts] += 1
                    change[starts + window] -= 1
                    words = [words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()]
                made["n_words"].append(total)
                made["n_removed"].append(total - len(words))
                whole = not spaced and len(words) == total
                made["text"].append(text if whole else b" ".join(words).decode("utf-8", "replace"))
            return made
        return apply

    joined = docs.join(earlier_windows(docs, window), "doc_id", "left")
    return map_texts(joined, prepare, "doc_id long, n_words long, n_removed long, text string", carried=carried)
