"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has a bit set if more than half of the document's shingle
hashes have it set, so similar texts differ in few bits.  Fingerprints within
a small Hamming distance are found by multi-index hashing: of two 32-bit
halves, one differs in at most half of the distance.  Each fingerprint looks
up the small Hamming ball around each of its halves in a table of halves, and
the whole distance is then checked.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstats.llm.batches import map_texts, utf8
from clipstats.operators.components import connected_components, stored

HASH_SEED = 42
HALF = 32
LOW = (1 << HALF) - 1
# Shingles hashed at once, which bounds the memory a very long text needs.
BLOCK = 100_000
LOWER = bytes(b + 32 if 0x41 <= b <= 0x5A else b for b in range(256))


def fingerprint(text: str | None, width: int) -> int:
    """The text's fingerprint as a signed 64-bit integer; zero without words."""
    words = utf8(text).translate(LOWER).split()
    if not words:
        return 0
    width = min(width, len(words))
    line = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1)).tolist()
    ends = ends[width - 1:].tolist()
    digest, counts = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for i in range(0, len(ends), BLOCK):
        hashes = [digest(line[a:b], HASH_SEED) for a, b in zip(starts[i:i + BLOCK], ends[i:i + BLOCK])]
        octets = np.array(hashes, "<u8").view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * counts > len(ends)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprints(docs: DataFrame, width: int = 3) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of each row's whole text."""
    def prepare():
        def apply(rows: dict) -> dict:
            return {"doc_id": rows["doc_id"], "fingerprint": [fingerprint(t, width) for t in rows["text"]]}
        return apply

    return map_texts(docs.select("doc_id", "text"), prepare, "doc_id long, fingerprint long")


def ball(radius: int, bits: int = HALF) -> list[int]:
    """The masks that flip at most ``radius`` of ``bits`` bits."""
    return [sum(1 << i for i in flipped) for r in range(radius + 1) for flipped in combinations(range(bits), r)]


def links(distinct: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)``, a < b, of distinct fingerprints that differ in at most ``distance`` bits.

    Two halves can't both differ in more than ``distance // 2`` bits, so the
    ball around one of a's halves contains b's.  The lookup is an equality
    join on half and value; no group is paired with itself as a whole.
    """
    low = F.col("fingerprint").bitwiseAND(F.lit(LOW))
    high = F.shiftrightunsigned("fingerprint", HALF)
    # The half's number goes into the sign bit, so that one integer is the key.
    halves = F.array(low, high.bitwiseOR(F.lit(-(1 << 63))))
    table = distinct.select(F.col("fingerprint").alias("b"), F.explode(halves).alias("half"))
    masks = F.array(*[F.lit(m).cast("long") for m in ball(distance // 2)])
    looked_up = distinct.select(F.col("fingerprint").alias("a"), F.explode(halves).alias("own")).select(
        "a", F.explode(F.transform(masks, lambda m: F.col("own").bitwiseXOR(m))).alias("half")
    )
    differing = F.bit_count(F.col("a").bitwiseXOR(F.col("b")))
    # Exploded rows are many more than the planner expects, so neither side may be broadcast.
    return looked_up.join(table.hint("merge"), "half").where((F.col("a") < F.col("b")) & (differing <= distance)).select("a", "b")


def near_duplicates(docs: DataFrame, width: int = 3, distance: int = 3) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id``, the group of near duplicates.

    Takes ``doc_id`` and ``text``; other columns are ignored.  Documents are
    in one group if a chain of fingerprints that differ in at most
    ``distance`` bits joins them; the group is named by its smallest
    ``doc_id``.  A text with fewer words than ``width`` is one shingle; null,
    empty and blank texts have fingerprint zero and are linked like others.
    Every input row gives one row; rows with a null id belong to a group but
    never name it.  A fingerprint has at most 43,744 others within 3 bits, so
    links stay proportional to the distinct fingerprints.
    """
    marked = stored(fingerprints(docs, width))
    distinct = marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least"))
    groups = connected_components(links(distinct, distance))
    named = distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
        "fingerprint", "least", F.coalesce("component", "fingerprint").alias("component")
    )
    least = named.groupBy("component").agg(F.min("least").alias("component_id"))
    by_print = named.join(least, "component").select("fingerprint", "component_id")
    return marked.join(by_print, "fingerprint").select("doc_id", "fingerprint", "component_id")
