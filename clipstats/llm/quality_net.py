"""Quality classifier: a small convolutional network over bytes, in numpy.

A filter's response to a few neighbouring bytes is a sum of learned values,
one for each byte and place, so a convolution is a handful of table lookups.
A text is cut into overlapping chunks that cover it wholly; each filter's
greatest response in a chunk is kept, the chunks' responses are averaged, and
a logistic unit turns them into one probability.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstats.llm.batches import map_texts, utf8
from clipstats.llm.samples import held_out, labelled_sample

FILTERS = 16
WIDTH = 5
CHUNK = 256
# Documents of each label to learn from.
SAMPLE_PER_LABEL = 800
EPOCHS = 12
BATCH = 64
RATE = 0.02


@dataclass
class Network:
    filters: np.ndarray  # (WIDTH, 256, FILTERS)
    bias: np.ndarray
    weights: np.ndarray
    offset: float


def chunks(raw: bytes) -> np.ndarray:
    """Chunks of a text's bytes, each overlapping the next by a filter's width less one.

    The last is filled up with zero bytes; an empty text has none.
    """
    step = CHUNK - WIDTH + 1
    count = -(-max(len(raw) - WIDTH + 1, min(len(raw), 1)) // step)
    if not count:
        return np.zeros((0, CHUNK), np.uint8)
    padded = np.zeros((count - 1) * step + CHUNK, np.uint8)
    padded[:len(raw)] = np.frombuffer(raw, np.uint8)
    return np.lib.stride_tricks.sliding_window_view(padded, CHUNK)[::step]


def pooled(network: Network, pieces: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each filter's greatest response in every chunk, and where it is."""
    reach = CHUNK - WIDTH + 1
    response = network.filters[0][pieces[:, :reach]]
    for place in range(1, WIDTH):
        response += network.filters[place][pieces[:, place:place + reach]]
    where = response.argmax(axis=1)
    return np.take_along_axis(response, where[:, None], axis=1)[:, 0], where


def greatest(network: Network, pieces: np.ndarray) -> np.ndarray:
    """As :func:`pooled`, without the places."""
    reach = CHUNK - WIDTH + 1
    response = network.filters[0][pieces[:, :reach]]
    for place in range(1, WIDTH):
        response += network.filters[place][pieces[:, place:place + reach]]
    return response.max(axis=1)


def probabilities(network: Network, texts: list[str | None], at_once: int = 2048) -> list[float]:
    """The probability that each whole text is of good quality."""
    out = []
    for text in texts:
        pieces = chunks(utf8(text))
        total = np.zeros(FILTERS)
        for i in range(0, len(pieces), at_once):
            total += np.maximum(greatest(network, pieces[i:i + at_once]) + network.bias, 0).sum(axis=0)
        score = total / max(len(pieces), 1) @ network.weights + network.offset
        out.append(float(1 / (1 + np.exp(-np.clip(score, -30, 30)))))
    return out


def fit(pieces: np.ndarray, owner: np.ndarray, labels: np.ndarray, seed: int = 7) -> Network:
    """Learn from chunks; ``owner`` names each chunk's document, ``labels`` each document's 0 or 1.

    Both labels weigh the same.  Steps follow Adam.
    """
    rng = np.random.default_rng(seed)
    values = {
        "filters": rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        "bias": np.zeros(FILTERS, np.float32),
        "weights": rng.normal(0, 0.1, FILTERS).astype(np.float32), "offset": np.zeros(1, np.float32),
    }
    mean = {k: np.zeros_like(v) for k, v in values.items()}
    spread = {k: np.zeros_like(v) for k, v in values.items()}
    share = np.clip(np.bincount(labels, minlength=2) / max(len(labels), 1), 1e-3, 1)
    order, first, step = np.argsort(owner, kind="stable"), None, 0
    pieces, owner = pieces[order], owner[order]
    first = np.searchsorted(owner, np.arange(len(labels) + 1))
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(labels)), max(1, len(labels) // BATCH)):
            rows = np.concatenate([np.arange(first[d], first[d + 1]) for d in batch]).astype(int)
            if not len(rows):
                continue
            sizes = first[batch + 1] - first[batch]
            document = np.repeat(np.arange(len(batch)), sizes)
            part = 1 / np.maximum(sizes, 1)[document]
            network = Network(values["filters"], values["bias"], values["weights"], float(values["offset"][0]))
            best, where = pooled(network, pieces[rows])
            active = np.maximum(best + network.bias, 0)
            features = np.zeros((len(batch), FILTERS), np.float32)
            np.add.at(features, document, active * part[:, None])
            guess = 1 / (1 + np.exp(-np.clip(features @ network.weights + network.offset, -30, 30)))
            error = (guess - labels[batch]) * (0.5 / share[labels[batch]]) / len(batch)
            back = error[document, None] * network.weights * part[:, None] * (active > 0)
            slope = {"weights": features.T @ error + 1e-4 * values["weights"], "offset": np.array([error.sum()]),
                     "bias": back.sum(axis=0), "filters": 1e-5 * values["filters"]}
            column = np.arange(FILTERS)
            for place in range(WIDTH):
                hit = pieces[rows[:, None], where + place]
                np.add.at(slope["filters"][place], (hit, column), back)
            step += 1
            for k in values:
                mean[k] += 0.1 * (slope[k] - mean[k])
                spread[k] += 0.01 * (slope[k] ** 2 - spread[k])
                moved = mean[k] / (1 - 0.9**step) / (np.sqrt(spread[k] / (1 - 0.99**step)) + 1e-8)
                values[k] = (values[k] - RATE * moved).astype(np.float32)
    return Network(values["filters"], values["bias"], values["weights"], float(values["offset"][0]))


def learn(docs: DataFrame, labels: DataFrame, label: str = "quality", per_label: int = SAMPLE_PER_LABEL) -> Network:
    """Fit the network to up to ``per_label`` documents of each label that aren't held out.

    All chunks of these documents reach Spark's driver.  Without any labelled
    text the network gives every text the score 0.5.
    """
    def prepare():
        def apply(rows: dict) -> dict:
            made = {"doc_id": [], "label": [], "chunk": []}
            for doc_id, text, mark in zip(rows["doc_id"], rows["text"], rows["label"]):
                for piece in chunks(utf8(text)):
                    made["doc_id"].append(doc_id)
                    made["label"].append(mark)
                    made["chunk"].append(piece.tobytes())
            return made
        return apply

    sample = map_texts(labelled_sample(docs, labels, label, per_label), prepare, "doc_id long, label int, chunk binary")
    rows = sample.orderBy("doc_id", "chunk").toArrow().to_pydict()
    if not rows["doc_id"]:
        return Network(np.zeros((WIDTH, 256, FILTERS), np.float32), np.zeros(FILTERS, np.float32), np.zeros(FILTERS, np.float32), 0.0)
    ids, owner = np.unique(np.array(rows["doc_id"], np.int64), return_inverse=True)
    marks = np.zeros(len(ids), np.int64)
    marks[owner] = rows["label"]
    pieces = np.frombuffer(b"".join(rows["chunk"]), np.uint8).reshape(-1, CHUNK)
    return fit(pieces, owner, marks)


def score(docs: DataFrame, network: Network, threshold: float = 0.7) -> DataFrame:
    """``doc_id, held_out, score, predicted`` for each row of ``docs``.

    Takes ``doc_id`` and ``text``; other columns are ignored and no part of
    the score.  Null and empty texts get the score of a text in which no
    filter responds.
    """
    shared = docs.sparkSession.sparkContext.broadcast(network)

    def prepare():
        def apply(rows: dict) -> dict:
            return {"doc_id": rows["doc_id"], "score": probabilities(shared.value, rows["text"])}
        return apply

    scored = map_texts(docs.select("doc_id", "text"), prepare, "doc_id long, score double")
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted"))
