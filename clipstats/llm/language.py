"""Language identification by hyperdimensional letter profiles.

Every letter has a random vector of plus and minus ones.  A run of three
letters is bound into one vector by multiplying theirs, each shifted by its
place; a text is the sum of its runs' vectors.  Texts of a language point the
same way, so a text is compared with each language's prototype by cosine.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstats.llm.batches import map_texts
from clipstats.llm.samples import held_out, labelled_sample

DIMENSIONS = 512
# Letters with a vector of their own; code points beyond share them.
LETTERS = 4096
SAMPLE_PER_LANGUAGE = 1000
# Texts and letters whose runs are counted in one matrix.
TEXTS_AT_ONCE = 64
LETTERS_AT_ONCE = 1_000_000
# Different runs whose vectors are bound at a time.
RUNS_AT_ONCE = 8192


def letter_vectors(seed: int = 11) -> np.ndarray:
    vectors = np.random.default_rng(seed).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
    vectors[0] = 1
    return vectors


def letter_numbers(text: str | None) -> np.ndarray:
    """A text's lower-case letters as numbers, 0 between words; empty without a letter."""
    points = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    seen = np.unique(points)
    isletter = np.array([chr(p).isalpha() for p in seen.tolist()], bool)
    letters = np.isin(points, seen[isletter])
    if not letters.any():
        return np.zeros(0, np.int64)
    numbers = np.where(letters, points % (LETTERS - 1) + 1, 0).astype(np.int64)
    between = np.concatenate(([True], letters[1:] | letters[:-1]))
    return np.concatenate(([0], numbers[between], [0]))


def bundle(letters: list[np.ndarray], vectors: np.ndarray) -> np.ndarray:
    """One vector for each text: the sum over its runs of three letters."""
    sizes = np.array([max(len(x) - 2, 0) for x in letters])
    runs = np.concatenate([(x[:-2] * LETTERS + x[1:-1]) * LETTERS + x[2:] for x in letters if len(x) > 2] or [np.zeros(0, np.int64)])
    if not len(runs):
        return np.zeros((len(letters), DIMENSIONS), np.float32)
    row = np.repeat(np.arange(len(letters)), sizes)
    pairs, counts = np.unique(runs * len(letters) + row, return_counts=True)
    runs, row = pairs // len(letters), pairs % len(letters)
    distinct, first = np.unique(runs, return_index=True)
    ends = np.append(first[1:], len(runs))
    shifted, out = (np.roll(vectors, 2, axis=1), np.roll(vectors, 1, axis=1)), np.zeros((len(letters), DIMENSIONS), np.float32)
    for at in range(0, len(distinct), RUNS_AT_ONCE):
        own = distinct[at:at + RUNS_AT_ONCE]
        bound = shifted[0][own // LETTERS**2] * shifted[1][own // LETTERS % LETTERS] * vectors[own % LETTERS]
        inside = slice(first[at], ends[min(at + RUNS_AT_ONCE, len(distinct)) - 1])
        held = np.zeros((len(letters), len(own)), np.float32)
        held[row[inside], np.searchsorted(own, runs[inside])] = counts[inside]
        out += held @ bound.astype(np.float32)
    return out


def profiles(texts: list[str | None], vectors: np.ndarray) -> np.ndarray:
    """The vectors of many texts, a few at a time; a very long text is summed part by part."""
    out = np.zeros((len(texts), DIMENSIONS), np.float32)
    for i in range(0, len(texts), TEXTS_AT_ONCE):
        letters = [letter_numbers(text) for text in texts[i:i + TEXTS_AT_ONCE]]
        for j in range(0, max(map(len, letters)), LETTERS_AT_ONCE):
            out[i:i + TEXTS_AT_ONCE] += bundle([x[j:j + LETTERS_AT_ONCE + 2] for x in letters], vectors)
    return out


def learn(docs: DataFrame, per_language: int = SAMPLE_PER_LANGUAGE) -> dict[str, np.ndarray]:
    """Each language's prototype, from up to ``per_language`` documents that aren't held out.

    Takes ``doc_id``, ``text`` and ``lang``; rows without a language are left out.
    """
    def prepare():
        vectors = letter_vectors()

        def apply(rows: dict) -> dict:
            sums: dict[str, np.ndarray] = {}
            for lang, profile in zip(rows["label"], profiles(rows["text"], vectors)):
                length = np.linalg.norm(profile)
                if length:
                    sums[lang] = sums.get(lang, 0) + profile / length
            return {"lang": list(sums), "profile": [v.tolist() for v in sums.values()]}
        return apply

    sample = map_texts(labelled_sample(docs, docs, "lang", per_language), prepare, "lang string, profile array<double>")
    prototypes: dict[str, np.ndarray] = {}
    for row in sorted(sample.collect()):
        prototypes[row["lang"]] = prototypes.get(row["lang"], 0) + np.array(row["profile"])
    return {lang: (total / (np.linalg.norm(total) or 1)).astype(np.float32) for lang, total in prototypes.items()}


def identify(docs: DataFrame, prototypes: dict[str, np.ndarray]) -> DataFrame:
    """``doc_id, held_out, lang_pred, score`` for each row of ``docs``.

    Takes ``doc_id`` and ``text``; other columns are ignored and no part of
    the prediction.  The score is the cosine with the nearest prototype, 0 if
    it is negative.  A text that is null or has no letter, or any text when
    nothing was learned, is ``und`` with score 0.  Of languages equally near
    the first in order wins.
    """
    shared = docs.sparkSession.sparkContext.broadcast(prototypes)

    def prepare():
        names, vectors = sorted(shared.value), letter_vectors()
        matrix = np.array([shared.value[name] for name in names], np.float32).reshape(-1, DIMENSIONS)

        def apply(rows: dict) -> dict:
            profile = profiles(rows["text"], vectors)
            length = np.linalg.norm(profile, axis=1)
            known = (length > 0) & bool(names)
            near = profile @ matrix.T / np.maximum(length, 1e-9)[:, None] if names else np.zeros((len(profile), 1))
            best = near.argmax(axis=1)
            return {
                "doc_id": rows["doc_id"],
                "lang_pred": [names[i] if k else "und" for i, k in zip(best.tolist(), known.tolist())],
                "score": np.where(known, np.clip(near[np.arange(len(best)), best], 0, 1), 0).astype(np.float64),
            }
        return apply

    found = map_texts(docs.select("doc_id", "text"), prepare, "doc_id long, lang_pred string, score double")
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
