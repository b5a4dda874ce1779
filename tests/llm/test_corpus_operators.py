"""Operators that compare documents, against brute force on small tables with odd rows."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from clipstats.llm import mixing, passages, perplexity, simhash, sketch
from clipstats.operators.components import connected_components

import corpus_pipeline
from corpus_rows import documents, odd_documents, prose, words

SPACE = " \t\n\x0b\f\r"


def split(text):
    for mark in SPACE[1:]:
        text = (text or "").replace(mark, " ")
    return [w for w in text.split(" ") if w]


def groups(links, nodes):
    least = {n: n for n in nodes}
    changed = True
    while changed:
        changed = False
        for a, b in links:
            low = min(least[a], least[b])
            changed |= least[a] != low or least[b] != low
            least[a] = least[b] = low
    return least


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, i) for i in range(101, 140)] + [(200, 201), (201, 202), (202, 200), (5, 5)]
    got = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    wanted = groups(links, {n for link in links for n in link})
    assert {r["node"]: r["component"] for r in got} == wanted and len(got) == len(wanted)
    assert connected_components(spark.createDataFrame([], "a long, b long")).isEmpty()


def test_near_duplicates_equal_comparing_all(spark):
    rows = [*odd_documents(), *[(100 + i, " ".join(words(9, 200)[:i] + ["new"] + words(9, 200)[i:])) for i in range(0, 200, 9)]]
    prints = []
    for _, text in rows:
        own = split("".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or ""))
        shingles = [" ".join(own[i:i + 3]) for i in range(max(len(own) - 2, min(len(own), 1)))]
        hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
        prints.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    links = [(i, j) for i in range(len(rows)) for j in range(i) if (prints[i] ^ prints[j]).bit_count() <= 3]
    group = groups(links, range(len(rows)))
    least = {g: min(rows[i][0] for i in group if group[i] == g and rows[i][0] is not None) for g in set(group.values())}
    wanted = Counter((rows[i][0], prints[i], least[group[i]]) for i in group)
    got = simhash.near_duplicates(documents(spark, rows)).collect()
    assert Counter((r["doc_id"], r["fingerprint"] % 2**64, r["component_id"]) for r in got) == wanted
    assert simhash.near_duplicates(documents(spark).limit(0)).isEmpty()


@pytest.mark.parametrize("window", [4, 13, 30])
def test_earlier_passages_equal_comparing_all(spark, window):
    rows = [*odd_documents(), (1, prose(1, 120)), (1, None), (1, " "), (50, prose(5, 5000)[100:9000]), (51, "tie " * 40)]
    first = defaultdict(list)
    for i, text in rows:
        own = split(text)
        for at in range(len(own) - window + 1):
            first[tuple(own[at:at + window])].append(i)
    wanted = Counter()
    for i, text in rows:
        own, gone = split(text), set()
        for at in range(len(own) - window + 1):
            if i is not None and any(j is not None and j < i for j in first[tuple(own[at:at + window])]):
                gone.update(range(at, at + window))
        wanted[(i, len(own), len(gone), " ".join(w for k, w in enumerate(own) if k not in gone))] += 1
    got = passages.drop_earlier_passages(documents(spark, rows), window).collect()
    assert Counter(map(tuple, got)) == wanted
    assert passages.drop_earlier_passages(documents(spark).limit(0), window).isEmpty()


def test_level_lengths_at_most_double():
    for window in range(1, 200):
        levels = passages.lengths(window)
        assert levels[-1] == window and all(a < b <= 2 * a for a, b in zip(levels, levels[1:]))


def test_long_texts_are_cut_without_loss(spark, monkeypatch):
    monkeypatch.setattr("clipstats.llm.windows.RUN_WORDS", 50)
    text = prose(8, 300) + " " + prose(8, 300)
    whole = perplexity.repeated_words([text, None, "a b c a b c"])
    assert whole.tolist() == [600, 0, 6]


def test_quality_rules(spark):
    rows = [(i, prose(i, 150)) for i in range(60)] + [
        (100, "%$# ".join(words(7, 150))), (101, "same line here\n" * 40), (102, None), (103, "short"), (104, "x\n\n \nx\ny\nx"),
    ]
    got = {r["doc_id"]: r for r in perplexity.judge(documents(spark, rows)).collect()}
    assert len(got) == len(rows)
    assert sum(got[i]["kept"] for i in range(60)) >= 55
    assert not any(got[i]["kept"] for i in (100, 101, 102, 103, 104))
    assert not got[100]["base_failed"] and got[101]["base_failed"] and got[102]["n_words"] == 0
    assert (got[101]["n_dup_lines"], got[101]["n_repeat_words"], got[104]["n_dup_lines"]) == (39, 120, 2)
    assert perplexity.judge(documents(spark).limit(0)).isEmpty()
    assert perplexity.judge(documents(spark)).count() == len(odd_documents())


def test_copies_do_not_set_the_quality_band(spark):
    # Half of the words are drawn from ten, so that the copied text is easier to foresee than the others.
    easy = " ".join(words(500 + i % 10, 1)[0] + " " + words(900 + i, 1)[0] for i in range(100))
    rows = [(i, prose(i, 150)) for i in range(60)]
    alone = perplexity.judge(documents(spark, [*rows, (100, easy)]).withColumn("lang", F.lit("en"))).collect()
    copied = perplexity.judge(documents(spark, [*rows, *((100 + i, easy) for i in range(200))]).withColumn("lang", F.lit("en"))).collect()
    wanted = {r["doc_id"]: (r["kept"], round(r["perplexity"], 9)) for r in alone}
    assert sum(wanted[i][0] for i in range(60)) >= 55 and len(copied) == 260
    assert all((r["kept"], round(r["perplexity"], 9)) == wanted[min(r["doc_id"], 100)] for r in copied)


def plain_model(counts, order):
    """Probability of each n-gram's last byte, with, without one and without any occurrence of it, by the definition."""
    if order > 1:
        shorter = plain_model(Counter(gram[1:] for gram in counts), order - 1)
    taken = [0, *perplexity.discounts(*(sum(n == i for n in counts.values()) for i in range(1, 5)))]
    off = lambda n: taken[min(n, 3)]
    found = {}
    for gram, n in counts.items():
        nexts = [m for other, m in counts.items() if other[:-1] == gram[:-1]]
        total, left = sum(nexts), sum(map(off, nexts))
        lower, rest = (1 / 256, 1 / 256) if order == 1 else (shorter[gram[1:]][0], shorter[gram[1:]][n == 1])
        without = (n - 1 - off(n - 1) + (left - off(n) + off(n - 1)) * rest) / (total - 1) if total > 1 else rest
        found[gram] = ((n - off(n) + left * lower) / total, without, 1 / 256 if order == 1 else shorter[gram[1:]][1])
    return found


def test_perplexity_equals_the_definition(spark):
    rows = [(0, prose(1, 30)), (1, "Привет, мир"), (2, "aaaa a"), (3, None), (4, ""), (5, prose(1, 30)), (6, prose(2, 25)), (7, "z")]
    grams = {text: [(b"    " + text.encode())[i:i + 5] for i in range(len(text.encode()))] for _, text in rows if text}
    counts = Counter(gram for own in grams.values() for gram in own)
    model = plain_model(counts, 5)
    wanted = {text: np.exp(-sum(np.log(model[gram][2 if own.count(gram) == counts[gram] else 1]) for gram in own) / len(split(text))) for text, own in grams.items()}
    got = {r["doc_id"]: r["perplexity"] for r in perplexity.judge(documents(spark, rows)).collect()}
    assert got == {i: pytest.approx(wanted[text]) if text else None for i, text in rows}


def test_garbled_letters_of_any_script_are_rejected(spark):
    def russian(text):
        return "".join(chr(0x430 + ord(c) - 97) if c != " " else c for c in text)

    rows = [(i, russian(prose(i, 150))) for i in range(60)]
    rng = random.Random(5)
    rows += [(100 + i, " ".join("".join(rng.sample(word, len(word))) for word in rows[i][1].split())) for i in range(3)]
    got = {r["doc_id"]: r["kept"] for r in perplexity.judge(documents(spark, rows).withColumn("lang", F.lit("ru"))).collect()}
    assert sum(got[i] for i in range(60)) >= 55 and not any(got[100 + i] for i in range(3))


def test_quality_columns_equal_a_plain_restatement(spark):
    rows = [*odd_documents()[:-1], (50, "a b c a b c a b"), (51, "# $x$ \n\n# $x$\n \n<é> é\n<é> é"), (52, "one\x0btwo\nthree\r\nthree\r\nthree\r")]
    for row in perplexity.judge(documents(spark, rows)).collect():
        text = dict(rows)[row["doc_id"]] or ""
        own = split(text)
        windows = [tuple(own[i:i + 3]) for i in range(len(own) - 2)]
        repeated = {i + j for i, window in enumerate(windows) if windows.count(window) > 1 for j in range(3)} if len(own) < 1000 else None
        lines = [line for line in text.split("\n") if split(line)]
        assert (row["n_words"], row["word_chars"]) == (len(own), sum(map(len, own)))
        assert (row["n_symbols"], row["n_dup_lines"]) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        if repeated is not None:
            assert row["n_repeat_words"] == len(repeated)
            assert row["base_failed"] == (len(own) < 50 or 100 * len(repeated) > 50 * len(own))


def test_quality_rules_without_any_text(spark):
    for text in (None, ""):
        got = perplexity.judge(documents(spark, [(1, text), (2, text), (2, text)])).collect()
        assert len(got) == 3 and all(r["base_failed"] and not r["kept"] and r["perplexity"] is None for r in got)


def test_targets_reshare_what_small_sources_leave(spark):
    sized = spark.createDataFrame([("a", 10), ("b", 1000), ("c", 1000), (None, 500), ("d", 0)], "source string, size long")
    got = {r["source"]: r["target"] for r in mixing.targets(sized).collect()}
    limits, weight = {"a": 20, "b": 2000, "c": 2000, "d": 0, None: 1000}, {"a": 3, "b": 1, "c": 2, "d": 3, None: 1}
    total, free, wanted = 1.5 * 2510, set(limits), {}
    while free:
        level = (total - sum(wanted.values())) / sum(weight[s] for s in free)
        over = {s for s in free if level * weight[s] > limits[s]}
        wanted |= {s: limits[s] for s in over} if over else {s: level * weight[s] for s in free}
        free = free - over if over else set()
    assert got == pytest.approx(wanted)


def test_mix_takes_the_targets(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ORDERED_ROWS", 20)
    monkeypatch.setattr(mixing, "BLOCK_WORDS", 50)
    docs = documents(spark, [(i, prose(i, i % 90)) for i in range(300)] + [(900, None), (None, "x y")])
    rows = mixing.taken_words(docs).collect()
    assert len(rows) == 302 and all(0 <= r["taken"] <= 2 * r["size"] for r in rows)
    taken, target = Counter(), {}
    for r in rows:
        taken[r["source_size"]] += r["taken"]
        target[r["source_size"]] = r["target"]
    assert all(abs(taken[s] - target[s]) <= 1 for s in target)
    assert sorted(map(str, rows)) == sorted(map(str, mixing.taken_words(docs.repartition(7)).collect()))
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == docs.columns
    assert sum(len(split(r["text"])) for r in mixed.collect()) == sum(r["taken"] for r in rows)
    assert mixing.taken_words(docs.limit(0)).isEmpty() and mixing.mixed_documents(docs.limit(0)).isEmpty()


def test_schedule_keeps_weights_in_every_stretch(spark, monkeypatch):
    monkeypatch.setattr(mixing, "ORDERED_ROWS", 64)
    planned = spark.createDataFrame([(1, 0, 512), (2, 512, 256), (3, 768, 256)], "number int, first long, blocks long")
    rows = sorted(mixing.schedule(planned, 1024).collect(), key=lambda r: r["slot"])
    assert [r["slot"] for r in rows] == list(range(1024))
    for start in range(0, 1024, 64):
        counts = Counter(r["number"] for r in rows[start:start + 64])
        assert counts == {1: 32, 2: 16, 3: 16}
    assert all([r["rank"] for r in rows if r["number"] == n] == list(range(c)) for n, c in ((1, 512), (2, 256), (3, 256)))


def test_fingerprints_and_edited_texts(spark):
    rows = sorted((r for r in odd_documents() if r[0] is not None), key=lambda r: r[0])
    got = {r["doc_id"]: r for r in sketch.compare_with_next(documents(spark, rows)).collect()}
    assert len(got) == len(rows) and got[0]["fingerprint"] == got[1]["fingerprint"] and got[0]["near_next"] == 1.0
    import hashlib
    shingles = lambda t: {tuple(split(t)[i:i + 5]) for i in range(max(1, len(split(t)) - 4))}
    for (i, text), (_, after) in zip(rows, [*rows[1:], rows[0]]):
        text, after = text or "", after or ""
        edited = text[:len(text) - len(text) // 4] + after[:len(text) // 4]
        assert got[i]["edited_sha256"] == hashlib.sha256(edited.encode()).hexdigest()
        a, b = shingles(text), shingles(edited)
        assert got[i]["near_edited"] == pytest.approx(len(a & b) / len(a | b), abs=0.16)
    one = sketch.compare_with_next(documents(spark, [(1, "a b c d e f g h")])).first()
    assert one["near_next"] == 1.0 and one["n_shingles"] == 4
    assert sketch.compare_with_next(documents(spark, [*rows, rows[0], (None, "x")])).count() == len(rows) + 2
    assert sketch.compare_with_next(documents(spark).limit(0)).isEmpty()


def test_sketches_merge_and_contain(spark):
    texts = documents(spark, [(1, prose(1, 2000)), (2, prose(1, 2000) + " " + prose(2, 2000)), (3, prose(2, 2000))])
    one, both, two = (r["sketch"] for r in sketch.sketches(texts).orderBy("doc_id").collect())
    row = spark.createDataFrame([(one, both, two)], "a array<long>, b array<long>, c array<long>").select(
        sketch.containment(F.col("a"), F.col("b")).alias("inside"), sketch.resemblance(F.col("a"), F.col("b")).alias("alike"),
        sketch.resemblance(sketch.merge(F.col("a"), F.col("c")), F.col("b")).alias("merged"),
        sketch.distinct_shingles(F.col("b")).alias("distinct"),
    ).first()
    assert row["inside"] > 0.8 and 0.35 < row["alike"] < 0.65 and row["merged"] > 0.95 and 3000 < row["distinct"] < 5200


def test_pipeline_applies_every_decision(spark, scratch):
    rows = [(i, prose(i, 150)) for i in range(60)] + [(100, prose(3, 150)), (101, prose(70, 100) + " " + prose(4, 60)), (102, "short"), (103, None)]
    docs = documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars")
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{name.replace(' ', '_')}")
        docs = spark.read.parquet(f"{scratch}/{name.replace(' ', '_')}")
        seen[name] = docs
    kept = {r["doc_id"] for r in seen["quality rules"].collect()}
    assert len(kept) >= 55 and not kept & {102, 103}
    assert 100 not in {r["doc_id"] for r in seen["SimHash near duplicates"].collect()}
    rest = {r["doc_id"]: r["text"] for r in seen["repeated passages"].collect()}
    assert 101 not in kept or rest[101] == prose(70, 100)
    assert all(seen[name].columns == ["doc_id", "text", "lang", "source", "n_chars"] for name in list(seen)[:-1])
    assert seen["token ids"].columns == ["doc_id", "ids"] and seen["token ids"].count() == seen["source mix"].count()


def test_pipeline_stages_tell_rows_with_null_or_shared_ids_apart(spark, scratch):
    shared = prose(80, 40)
    rows = [(i, prose(i, 150)) for i in range(60)] + [(None, prose(200, 150)), (None, prose(201, 150)), (None, prose(201, 150))]
    rows += [(70, prose(202, 150)), (70, prose(202, 150)), (70, "short"), (71, shared + " " + prose(203, 150))]
    rows += [(72, shared + " " + prose(204, 150)), (72, shared + " " + prose(205, 150)), (72, prose(206, 150))]
    docs = documents(spark, rows).select("doc_id", "text", F.lit("en").alias("lang"), "source", "n_chars")
    good = Counter((r["doc_id"], r["text"]) for r in corpus_pipeline.good_quality(spark, docs, scratch).collect())
    judged = perplexity.judge(docs).where("kept").groupBy("doc_id").count().collect()
    assert Counter({r["doc_id"]: r["count"] for r in judged}) == sum((Counter({i: n}) for (i, _), n in good.items()), Counter())
    assert good[(None, prose(201, 150))] == 2 and (70, "short") not in good
    one = corpus_pipeline.one_of_near_duplicates(spark, docs, scratch)
    assert Counter((r["doc_id"], r["text"]) for r in one.collect()) == Counter(set(rows))
    rest = corpus_pipeline.without_repeated_passages(spark, one, scratch)
    wanted = Counter((i, text.removeprefix(shared + " ") if i == 72 else text) for i, text in set(rows))
    assert Counter((r["doc_id"], r["text"]) for r in rest.collect()) == wanted
    taken = sum(r["taken"] for r in mixing.taken_words(docs.withColumn("doc_id", F.monotonically_increasing_id())).collect())
    assert sum(len(split(r["text"])) for r in corpus_pipeline.mixed_sources(spark, docs, scratch).collect()) == taken


@pytest.mark.parametrize("rows", [[], [(i % 9, prose(i % 9, 150)) for i in range(12)] + [(20, None), (21, "")]], ids=["none", "some"])
def test_pipeline_keeps_further_columns_of_any_name(spark, scratch, rows):
    clashing = ["_row", "row", "doc", "group", "others", "taken", "size", "n_words", "keys"]
    docs = documents(spark, rows).select("doc_id", "text", "lang", "source", "n_chars", *[F.lit(name).alias(name) for name in clashing])
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES[:-1]):
        before = docs.columns
        stage(spark, docs, scratch).write.parquet(f"{scratch}/{number}")
        docs = spark.read.schema(docs.schema).parquet(f"{scratch}/{number}")
        assert spark.read.parquet(f"{scratch}/{number}").columns == before
        assert all(r[c] == c for r in docs.collect() for c in clashing)
