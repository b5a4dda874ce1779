"""Shards, token alignment and lexical search against brute force, on small tables with odd rows."""

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from clipstats.llm import alignment, lexical, sharding

from corpus_rows import documents, odd_documents, prose, words


# --- shards -------------------------------------------------------------------

@pytest.mark.parametrize("stretch", [10_000, 7])
def test_shards_match_the_mixture(spark, monkeypatch, stretch):
    monkeypatch.setattr(sharding, "ORDERED_ROWS", stretch)
    # One source holds a third of all rows, 40 hold one row each.
    names = ["hot"] * 200 + ["b"] * 150 + [None] * 150 + ["c"] * 60 + [f"only{i}" for i in range(40)]
    rows = [(i, None if i % 50 == 0 else "é" * (i % 7), name, "x") for i, name in enumerate(names)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, shard string")
    got = sharding.assign(docs, shards=16).collect()
    assert sorted(r["doc_id"] for r in got) == list(range(600))
    for row in got:
        data = (rows[row["doc_id"]][1] or "").encode()
        assert (row["size"], row["text_crc32"]) == (len(data) + 1, zlib.crc32(data))
    slots = {shard: sorted(r["slot"] for r in got if r["shard"] == shard) for shard in range(16)}
    assert all(own == list(range(len(own))) and len(own) in (37, 38) for own in slots.values())
    for source in ("hot", "b", None, "c"):
        held = Counter(r["shard"] for r in got if names[r["doc_id"]] == source)
        share = names.count(source) / 16
        assert all(abs(held[shard] - share) < 4 for shard in range(16))
    singles = Counter(r["shard"] for r in got if (names[r["doc_id"]] or "").startswith("only"))
    assert max(singles.values()) <= 10
    assert sorted(sharding.assign(docs.repartition(5), shards=16).collect()) == sorted(got)
    assert sorted(sharding.assign(docs, shards=16, seed=1).collect()) != sorted(got)


def test_shards_of_odd_and_no_rows(spark):
    docs = documents(spark)
    got = sharding.assign(docs.union(docs), shards=3).collect()
    assert Counter(r["doc_id"] for r in got) == Counter([i for i, _ in odd_documents()] * 2)
    assert sharding.assign(docs.limit(0)).isEmpty()


def test_written_shards_hold_all_rows_in_mixed_order(spark, scratch):
    docs = documents(spark)
    docs = docs.union(docs.limit(3))
    sharding.write_shards(docs, f"{scratch}/shards", shards=4)
    stored = spark.read.parquet(f"{scratch}/shards")
    assert Counter(stored.select(docs.columns).collect()) == Counter(docs.collect())
    places = stored.groupBy("shard").agg(F.sort_array(F.collect_list("slot")).alias("slots")).collect()
    assert sorted(r["shard"] for r in places) == [0, 1, 2, 3]
    assert all(r["slots"] == list(range(len(r["slots"]))) for r in places)


# --- token alignment -----------------------------------------------------------

def brute_alignment(texts):
    """Groups and summary of every text, from the two libraries' tokens and sets of their ends."""
    folder = os.environ["TOKENIZER_DIR"]
    bpe = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    bpe.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    letters = {chr(b): b for b in printable}
    letters |= {chr(0x100 + i): b for i, b in enumerate(b for b in range(256) if b not in printable)}
    found, held = [], Counter()
    for text in texts:
        groups = []
        if text:
            a = [(i, bytes(letters[c] for c in bpe.id_to_token(i))) for i in bpe.encode(" " + text, add_special_tokens=False).ids]
            b = [(i, re.fullmatch("<0x(..)>", pieces.id_to_piece(i))) for i in pieces.encode(text)]
            b = [(i, bytes.fromhex(m[1]) if m else pieces.id_to_piece(i).replace("▁", " ").encode()) for i, m in b]
            if b"".join(t for _, t in a) == b"".join(t for _, t in b) == (" " + text).encode():
                ends = [set(np.cumsum([len(t) for _, t in side]).tolist()) for side in (a, b)]
                cuts = sorted(ends[0] & ends[1])
                groups = [([], []) for _ in cuts]
                for side, tokens in enumerate((a, b)):
                    at = 0
                    for i, token in tokens:
                        at += len(token)
                        groups[np.searchsorted(cuts, at)][side].append(i)
        links = Counter((i, j) for a, b in groups for i in a for j in b)
        held.update(set(links))
        found.append((groups, links))
    highest = {}
    for (i, _), count in held.items():
        highest[i] = max(highest.get(i, 0), count)
    summary = []
    for groups, links in found:
        written = ";".join(",".join(map(str, a)) + "|" + ",".join(map(str, b)) for a, b in groups)
        summary.append((
            sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups), len(groups), links.total(),
            hashlib.sha256(written.encode()).hexdigest() if written else "",
            sum(n for pair, n in links.items() if held[pair] == highest[pair[0]]), sum(n * held[pair] for pair, n in links.items()),
        ))
    return [groups for groups, _ in found], summary


def odd_token_rows():
    texts = ["<|endoftext|> and <s> </s> <0x41>", "a▁b", "  two  spaces\n\n\t end ", "Zażółć gęślą jaźń", "1234567 === ++++++ " * 9,
             "ab" * 500, "日本語のテキスト" * 20, "\x00\x01 x", "ﬁ ligature ½ ①"]
    return [*odd_documents(), *enumerate(texts, 100)]


def test_alignment_equals_brute_force(spark, monkeypatch):
    monkeypatch.setattr(alignment, "BLOCK_BYTES", 3_000)
    rows = odd_token_rows()
    groups, summary = brute_alignment([text for _, text in rows])
    got = alignment.agreement(documents(spark, rows)).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256", "n_best", "count_sum"
    ).collect()
    assert Counter(map(tuple, got)) == Counter((i, *own) for (i, _), own in zip(rows, summary))
    for row in alignment.align(documents(spark, rows[1:]).where("doc_id is not null")).collect():
        own = groups[[i for i, _ in rows].index(row["doc_id"])]
        for side, name in enumerate("ab"):
            pairs = [(group, i) for group, both in enumerate(own) for i in both[side]]
            assert list(zip(row[f"{name}_groups"], row[f"{name}_ids"])) == pairs
    assert alignment.agreement(documents(spark).limit(0)).isEmpty()


def test_intervals_coalesce_where_a_start_reaches_all_ends_before():
    starts, ends = np.array([0, 2, 5, 0, 5, 6]), np.array([2, 5, 7, 5, 6, 7])
    order, group = alignment.coalesce(starts, ends, np.array([0, 0, 0, 1, 1, 1]))
    assert order.tolist() == [0, 3, 1, 2, 4, 5] and group.tolist() == [0, 0, 0, 1, 1, 1]


# --- lexical search ---------------------------------------------------------------

def brute_search(docs, items, most):
    def terms(text):
        lower = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)

    bags = [(i, Counter(terms(text))) for i, text in docs]
    full = [bag for _, bag in bags if bag]
    length = sum(bag.total() for bag in full)
    found = []
    for item, text in items:
        scores = []
        for i, bag in bags:
            score = 0
            for term in terms(text):
                if bag[term]:
                    weight = math.floor(1000 * math.log((2 * len(full) + 2) / (2 * sum(term in b for b in full) + 1)))
                    m = 75 + 25 * bag.total() * len(full) // length
                    score += weight * (1_000_000_000 * bag[term] // (1000 * bag[term] + 12 * m))
            if score > 0:
                scores.append((-score, i is None, i))
        found += [(item, rank, i, -score) for rank, (score, _, i) in enumerate(sorted(scores)[:most], 1)]
    return Counter(found)


@pytest.mark.parametrize("block, scored, piece", [(256, 1024, 4_000_000), (3, 5, 10)])
def test_search_equals_scoring_all(spark, monkeypatch, block, scored, piece):
    monkeypatch.setattr(lexical, "BLOCK_ITEMS", block)
    monkeypatch.setattr(lexical, "SCORED", scored)
    monkeypatch.setattr(lexical, "PIECE_BYTES", piece)
    # Copies beyond the number of places, and near copies that differ in no query term.
    rows = [*odd_documents(), *[(200 + i, prose(3, 30)) for i in range(9)], *[(300 + i, f"{prose(3, 30)} zz{i}") for i in range(9)],
            *[(400 + i, prose(40 + i, 30 + i)) for i in range(30)]]
    items = [(0, prose(3, 30)), (1, prose(1, 40).upper()), (2, None), (3, ""), (4, "!? --"), (5, "tie tie TIE one"), (6, "unheard-of 漢字"),
             (7, " ".join(words(44, 20) + words(3, 5))), (None, "ün Ünï one")]
    table = spark.createDataFrame([(*item, 1) for item in [*items, items[0]]], "item_id long, text string, rank int")
    got = lexical.search(documents(spark, rows), table, most=5)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, got.collect())) == brute_search(rows, items, 5)


def test_search_in_empty_tables(spark):
    items = spark.createDataFrame([(1, "one two")], "item_id long, text string")
    assert lexical.search(documents(spark).limit(0), items).isEmpty()
    assert lexical.search(documents(spark), items.limit(0)).isEmpty()
