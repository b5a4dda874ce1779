"""Small tables of documents for the corpus tests.  All texts are made up for the tests."""

import random

SYLLABLES = "ka lo mi ter an sun de ri vo pel ash tor".split()


def words(seed, count):
    rng = random.Random(seed)
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def prose(seed, count):
    return " ".join(words(seed, count))


def odd_documents():
    """Texts with every oddity: null, empty, blank, copies, near copies, shared passages, a long one."""
    base, shared = prose(1, 120), prose(2, 40)
    return [
        (0, base), (1, base), (2, base.replace(" ", "\n", 3) + " more"), (3, None), (4, ""), (5, " \t\n "),
        (6, prose(3, 60) + " " + shared), (7, shared + " " + prose(4, 60)), (8, "one"), (9, "one two"),
        (10, "tie tie tie tie " * 30), (11, prose(5, 5000)), (12, "Ünï çödé   ß 漢字 🙂 " * 5), (13, prose(1, 12)),
        (14, "a\x0bb\x0cc\rd\te  f"), (None, base),
    ]


def documents(spark, rows=None, **more):
    """``rows`` as a table, with columns whose names clash with those that operators use inside."""
    rows = odd_documents() if rows is None else rows
    clash = {"key": "k", "keys": "k", "label": "l", "of": "o", "fingerprint": "f", "size": "s", "part": "p", "component": "c", **more}
    data = [(i, text, ("en", "de", None)[(i or 0) % 3], ("b", None, "a")[(i or 0) % 3], len(text or ""), *clash.values()) for i, text in rows]
    names = ", ".join(f"{name} string" for name in clash)
    return spark.createDataFrame(data, f"doc_id long, text string, lang string, source string, n_chars long, {names}")
