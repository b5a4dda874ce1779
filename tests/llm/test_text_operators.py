"""Operators that judge each text on its own, against plain restatements and exact round trips."""

import os
import time
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from clipstats.llm import bpe, language, licenses, page_text, quality_net
from clipstats.llm.labelled_pages import PAGES

from corpus_rows import documents, odd_documents, prose


def test_licence_places_and_labels(spark):
    texts = [
        (1, "Released UNDER the MIT-License. under the mit license"), (2, "CC BY-NC by nc"), (3, None), (4, "submit license"),
        (5, "// SPDX-License-Identifier: (MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause */"),
        (6, "SPDX-License-Identifier: AND OR"), (7, "apache license, version 2.0, under the mit license"), (7, "cc by nc"),
    ]
    rows = licenses.summary(licenses.scan(documents(spark, texts))).collect()
    got = {r["doc_id"]: r for r in rows if r["doc_id"] != 7}
    assert (got[1]["n_core"], got[1]["first_word"], got[1]["last_word"], got[1]["core_labels"]) == (2, 1, 5, "mit")
    assert (got[2]["n_core"], got[2]["first_word"], got[2]["labels"]) == (1, 0, "cc-by-nc")
    assert (got[3]["n_words"], got[3]["n_core"], got[3]["first_word"], got[3]["labels"], got[3]["score"]) == (0, 0, None, "", 0.0)
    assert got[4]["n_core"] == 0 and got[6]["labels"] == ""
    assert got[5]["labels"] == "bsd-3-clause,gpl-2.0-only,mit" and got[5]["permissive"] and got[5]["score"] == 1.0
    assert sorted(r["core_labels"] for r in rows if r["doc_id"] == 7) == ["apache-2,mit", "cc-by-nc"]


@pytest.mark.parametrize("expression, free", [
    ("MIT", True), ("GPL-3.0-only", False), ("MIT AND GPL-3.0-only", False), ("GPL-3.0-only OR MIT AND ISC", True),
    ("(GPL-3.0-only OR MIT) AND LGPL-2.1-only", False),
])
def test_licence_expressions(expression, free):
    assert licenses.evaluate(expression)[1] is free


def test_malformed_licence_expressions():
    assert [licenses.evaluate(e) for e in ("", "(MIT", "OR MIT", "MIT AND")] == [None] * 4


def test_tokens_equal_the_tokenizers_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    library = Tokenizer.from_file(path)
    rows = [*odd_documents(), (20, "<|endoftext|>a <|endoftext|>"), (21, "aaaaaaa" * 40 + "  \n\n  don't I'LL 12345 ..!?")]
    # Words far longer than any real one, made up of few and of many different pairs.
    rows += [(22, "one " + "aab" * 3_000 + " two " + "=-" * 2_500 + "="), (23, "".join(chr(97 + i * i * 7 % 1009 % 26) for i in range(100_000)))]
    wanted = {i: library.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    encoded = bpe.encode(documents(spark, rows), path)
    assert {r["doc_id"]: r["ids"] for r in encoded.collect()} == wanted
    assert {r["doc_id"]: r["text"] for r in bpe.decode(encoded, path).collect()} == {i: t or "" for i, t in rows}


def test_languages_of_held_out_texts(spark):
    tongues = {"xx": "abcdefgh", "yy": "efghijkl", "zz": "стуфхцчш"}
    rows = []
    for i in range(240):
        lang, letters = list(tongues.items())[i % 3]
        text = "".join(letters[ord(c) % 8] if c != " " else c for c in prose(i, 40))
        rows.append((i, text, lang))
    docs = spark.createDataFrame([*rows, (900, None, "xx"), (901, "12 34 !?", "xx"), (902, "", None)], "doc_id long, text string, lang string")
    found = {r["doc_id"]: r for r in language.identify(docs, language.learn(docs)).collect()}
    assert all(found[i]["lang_pred"] == lang and 0 < found[i]["score"] <= 1 for i, _, lang in rows)
    assert {found[i]["lang_pred"] for i in (900, 901, 902)} == {"und"}
    assert 30 < sum(r["held_out"] for r in found.values()) < 90
    assert language.identify(docs, {}).where("lang_pred <> 'und'").isEmpty()
    assert language.learn(docs.limit(0)) == {}


def test_quality_of_held_out_texts(spark):
    # Garbled texts, made up for the test, are the poor ones.
    rows = [(i, prose(i, 80) if i % 3 else "%%% ".join(prose(i, 80).split()), int(i % 3 > 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    network = quality_net.learn(table, table.select("doc_id", "quality"))
    found = {r["doc_id"]: r for r in quality_net.score(table, network).collect()}
    tested = [(i, good) for i, _, good in rows if found[i]["held_out"]]
    assert len(tested) > 40 and sum(found[i]["predicted"] == good for i, good in tested) >= 0.95 * len(tested)
    odd = quality_net.score(documents(spark), network).collect()
    assert len(odd) == len(odd_documents()) and all(0 <= r["score"] <= 1 for r in odd)


def test_quality_without_labels_is_undecided(spark):
    docs = documents(spark)
    none = spark.createDataFrame([], "doc_id long, quality int")
    held = spark.createDataFrame([(i, 1) for i in range(40) if zlib.crc32(str(i).encode()) % 4 == 2], "doc_id long, quality int")
    for labels in (none, held):
        got = quality_net.score(docs, quality_net.learn(docs, labels)).collect()
        assert len(got) == len(odd_documents()) and {(r["score"], r["predicted"]) for r in got} == {(0.5, 0)}


def test_quality_score_equals_plain_loops():
    rng = np.random.default_rng(3)
    network = quality_net.Network(rng.normal(size=(quality_net.WIDTH, 256, quality_net.FILTERS)).astype(np.float32), rng.normal(size=quality_net.FILTERS) - 8,
                                  rng.normal(size=quality_net.FILTERS), 0.3)
    for text in (prose(1, 90), "ab", "né", prose(2, 30)):
        raw, reach = text.encode(), quality_net.CHUNK - quality_net.WIDTH + 1
        starts = range(0, max(len(raw) - quality_net.WIDTH + 1, 1), reach)
        total = np.zeros(quality_net.FILTERS)
        for start in starts:
            chunk = raw[start:start + quality_net.CHUNK].ljust(quality_net.CHUNK, b"\0")
            responses = [sum(network.filters[i][chunk[at + i]] for i in range(quality_net.WIDTH)) for at in range(reach)]
            total += np.maximum(np.max(responses, axis=0) + network.bias, 0)
        wanted = 1 / (1 + np.exp(-(total / len(starts) @ network.weights + 0.3)))
        assert quality_net.probabilities(network, [text]) == pytest.approx([wanted], rel=1e-4)


def test_language_profile_equals_plain_loops(monkeypatch):
    monkeypatch.setattr(language, "RUNS_AT_ONCE", 7)
    vectors, texts = language.letter_vectors(), [prose(1, 30), "漢字 かな Ünï", None, "a1b"]
    wanted = np.zeros((len(texts), language.DIMENSIONS))
    for row, text in enumerate(texts):
        words = "".join(c if c.isalpha() else " " for c in (text or "").lower()).split()
        numbers = [0, *(n for word in words for n in [*(ord(c) % (language.LETTERS - 1) + 1 for c in word), 0])]
        for a, b, c in zip(numbers, numbers[1:], numbers[2:]):
            wanted[row] += np.roll(vectors[a], 2) * np.roll(vectors[b], 1) * vectors[c]
    assert np.array_equal(language.profiles(texts, vectors), wanted)


def test_chunks_cover_the_whole_text():
    for size in (0, 1, 4, 5, 256, 257, 508, 509, 1000):
        raw = bytes(range(1, 251)) * 5
        pieces = quality_net.chunks(raw[:size])
        seen = b"".join(p[:quality_net.CHUNK - quality_net.WIDTH + 1].tobytes() for p in pieces[:-1]) + (pieces[-1].tobytes() if len(pieces) else b"")
        assert seen.rstrip(b"\0") == raw[:size]


def test_main_text_of_pages(spark):
    nav = '<nav><ul><li><a href="/a">Home</a></li></ul></nav>'
    pages = [
        (1, f"<html><script>var a = '</p>';</script><body>{nav}<div class=ad>Buy now for less money than ever before</div>"
            "<article><h1>T</h1><p><b>One<br>two &amp; three<p>Four</p></article><footer>Imprint</footer>"),
        (2, None), (3, ""), (4, nav), (5, f"<body>{nav}<article><p>cut &am"), (6, "<article><p>cut <a hre"),
        (7, "<article><p>Before it all.</p><form><label>Mail</label></form><aside>Other</aside><p>After.</p>"
            '<div class="comments"><p>First!</p></div></article>'),
    ]
    table = spark.createDataFrame([(i, None, h, "x") for i, h in pages], "page_id long, url string, html string, text string")
    got = {r["page_id"]: r["text"] for r in page_text.extract(table).collect()}
    assert got == {1: "T\nOne two & three\nFour", 2: "", 3: "", 4: "", 5: "cut &am", 6: "cut", 7: "Before it all.\nAfter."}


def test_text_after_a_self_closed_icon_stays():
    page = '<article><p>Before it.</p><svg class="icon" width="9"/><p>After it.</p><svg><text>no</text></svg><p>End.</p></article>'
    assert page_text.main_text(page, page_text.learn(PAGES)) == "Before it.\nAfter it.\nEnd."


@pytest.mark.parametrize("before, after", [
    ('<body><div id="page" class="site">', "</div>"), ('<body class="has-sidebar">', ""), ('<body class="fixed-header">', ""),
    ('<body><div class="with-sidebar"><article>', "</article></div>"),
])
def test_wrappers_do_not_hide_the_article(before, after):
    page = f'{before}<nav><a href="/">Home</a></nav><h1>Title</h1><p>All of it.</p><aside><p>More</p></aside><p>End.</p>{after}</body>'
    assert page_text.main_text(page, page_text.learn(PAGES)) == "Title\nAll of it.\nEnd."


ARTICLE = "<{0}><h1>Rivers</h1><p>They run downhill.</p><p>Most reach the sea.</p>{1}<p>Some of them dry up in summer, when no rain falls.</p></{0}>"
RIVERS = "Rivers\nThey run downhill.\nMost reach the sea.{}\nSome of them dry up in summer, when no rain falls."


@pytest.mark.parametrize("holder", ["article", "main", "div"])
@pytest.mark.parametrize("before, after", [
    ('<div class="top-strip"><p>Free delivery on all orders</p></div>', ""), ('<a href="#text">Skip to content</a>', ""),
    ('<div><label>Name</label><input><a href="/in">Log in</a></div>', ""), ('<ul><li><a href="/a">News</a></li><li><a href="/b">Sport</a></li></ul>', ""),
    ("", "<div>News Sport Culture</div>"), ("", '<p><a href="/a">News</a> | <a href="/b">Sport</a></p><p>About us</p>'),
])
def test_furniture_without_a_telling_name_goes(holder, before, after):
    page = f"<body>{before}{ARTICLE.format(holder, '')}{after}</body>"
    assert page_text.main_text(page, page_text.learn(PAGES)) == RIVERS.format("")


@pytest.mark.parametrize("name", ["share-prices", "popular-science", "notice"])
def test_parts_of_the_article_stay_whatever_their_name(name):
    part = f'<div class="{name}"><p>This part belongs here.</p><p>It really does.</p></div>'
    page = f"<body>{ARTICLE.format('article', part)}</body>"
    assert page_text.main_text(page, page_text.learn(PAGES)) == RIVERS.format("\nThis part belongs here.\nIt really does.")


@pytest.mark.parametrize("part", ['<div class="ad">Buy a boat today. It floats on every river.</div>', '<div class="comments"><p>I have seen this river.</p></div>'])
def test_furniture_within_the_article_goes_and_does_not_end_it(part):
    assert page_text.main_text(f"<body>{ARTICLE.format('article', part)}", page_text.learn(PAGES)) == RIVERS.format("")


@pytest.mark.parametrize("page", ["<div>", "<b><p>a.", "<li>a", "<b>x</i>", "<p><b>"])
def test_unclosed_tags_take_linear_time(page):
    weights, start = page_text.learn(PAGES), time.process_time()
    page_text.main_text(page * 100_000, weights)
    assert time.process_time() - start < 30


def test_best_stretch_equals_trying_all():
    for scores in ([], [-1.0], [2, -1, 3, -5, 4], [1, -1, 1], [-2, 3, 3, -1, -1, 2.5]):
        pairs = [(i, j) for i in range(len(scores)) for j in range(i + 1, len(scores) + 1)]
        best = max((sum(scores[i:j]) for i, j in pairs), default=0)
        start, end = page_text.best_stretch(scores)
        assert sum(scores[start:end]) == max(best, 0)


def test_labelled_pages_are_read_as_labelled():
    weights = page_text.learn(PAGES)
    for page in PAGES:
        main = [block.text for block in page_text.blocks(page) if page_text.labelled(block)[1]]
        assert page_text.main_text(page, weights).split("\n") == main


@pytest.mark.parametrize("apply", [
    lambda d: licenses.summary(licenses.scan(d)), bpe.encode, bpe.round_trip,
])
def test_odd_and_empty_tables(spark, apply):
    assert apply(documents(spark)).count() == len(odd_documents())
    assert apply(documents(spark).limit(0)).isEmpty()
