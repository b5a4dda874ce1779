"""Licence scan: notice phrases and identifier tags found in one pass over each text.

An Aho-Corasick automaton holds all phrases as sequences of words, so every
text is read once however many phrases are looked for.  Behind an identifier
tag stands an expression such as ``(MIT OR Apache-2.0) AND BSD-3-Clause``; a
shunting-yard parser turns it into postfix order and evaluates it.
"""

from __future__ import annotations

import re

import ahocorasick
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clipstats.llm.batches import map_texts, utf8

# Notice phrases and their labels.
CORE_PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}
MORE_PHRASES = {
    "gnu general public license version 2": "gpl-2",
    "gnu general public license version 3": "gpl-3",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge to any person": "mit",
    "creative commons attribution sharealike": "cc-by-sa",
    "creative commons attribution noncommercial": "cc-by-nc",
    "cc by sa": "cc-by-sa",
    "cc0 1 0 universal": "cc0",
    "all rights reserved": "all-rights-reserved",
}
TAG_PHRASE = "spdx license identifier"
TAG = re.compile(r"spdx-license-identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
TOKEN = re.compile(r"[()]|[A-Za-z0-9][A-Za-z0-9.+-]*")

# Licence families that ask for no more than attribution.
PERMISSIVE = re.compile(r"(mit|apache|bsd|isc|zlib|cc0|unlicense|0bsd|cc-by-\d)", re.IGNORECASE)
PRECEDENCE = {"OR": 1, "AND": 2, "WITH": 3}

# Every byte outside words becomes a space; A-Z become lower case.
WORD_BYTES = bytes(
    b + 32 if 0x41 <= b <= 0x5A else b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20
    for b in range(256)
)

MATCHES = (
    "doc_id long, n_words long, "
    "matches array<struct<phrase string, label string, start long>>, "
    "expressions array<struct<text string, licences array<string>, permissive boolean>>"
)


def words_of(text: str | None) -> list[bytes]:
    """Lower-cased words of ASCII letters, digits and non-ASCII characters."""
    return utf8(text).translate(WORD_BYTES).split()


def postfix(expression: str) -> list[str] | None:
    """An and/or/with expression in postfix order, or None if it is malformed.

    Reading stops at the first token that can't continue the expression, so
    a comment's closing mark or further prose behind it does no harm.
    """
    output, stack, operand_next = [], [], True
    for token in TOKEN.findall(expression):
        operator = token.upper()
        if token == "(" and operand_next:
            stack.append(token)
        elif operator in PRECEDENCE and not operand_next:
            while stack and PRECEDENCE.get(stack[-1], 0) >= PRECEDENCE[operator]:
                output.append(stack.pop())
            stack.append(operator)
            operand_next = True
        elif token == ")" and not operand_next:
            while stack and stack[-1] != "(":
                output.append(stack.pop())
            if not stack:
                break
            stack.pop()
        elif operand_next and token not in "()" and operator not in PRECEDENCE:
            output.append(token)
            operand_next = False
        else:
            break
    if operand_next or "(" in stack:
        return None
    return output + stack[::-1]


def evaluate(expression: str) -> tuple[list[str], bool] | None:
    """The licences an expression names, and whether permissive ones suffice to use the work.

    AND needs both sides, OR either; WITH adds an exception to the licence on
    its left and leaves its terms as they are.
    """
    order = postfix(expression)
    if order is None:
        return None
    licences, stack = [], []
    for token in order:
        if token in PRECEDENCE:
            right, left = stack.pop(), stack.pop()
            if token == "WITH":
                licences.remove(right[1])
                stack.append(left)
            else:
                free = left[0] and right[0] if token == "AND" else left[0] or right[0]
                stack.append((free, left[1]))
        else:
            licences.append(token.lower())
            stack.append((bool(PERMISSIVE.match(token)), token.lower()))
    return sorted(set(licences)), stack[0][0]


def build_automaton(phrases: dict[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase, label in phrases.items():
        automaton.add_word(f" {phrase} ", (phrase, label))
    automaton.make_automaton()
    return automaton


def scan(docs: DataFrame, phrases: dict[str, str] | None = None) -> DataFrame:
    """Licence notices and expressions in each document's whole text.

    Takes ``doc_id`` and ``text``; other columns are ignored.  One row per
    input row (repeated rows and null ids included): the number of words,
    every place where a phrase's words stand in a row (``start`` counts words
    from 0), and every identifier tag with its licences.  A null or empty text
    has no words and no matches; a malformed expression is left out.
    """
    looked_for = {**CORE_PHRASES, **MORE_PHRASES} if phrases is None else phrases

    def prepare():
        automaton = build_automaton({**looked_for, TAG_PHRASE: ""})

        def apply(rows: dict) -> dict:
            made = {"doc_id": rows["doc_id"], "n_words": [], "matches": [], "expressions": []}
            for text in rows["text"]:
                words = words_of(text)
                line = f" {b' '.join(words).decode('latin-1')} "
                found, tagged, seen, at = [], False, 0, 0
                for end, (phrase, label) in automaton.iter(line):
                    start = end - len(phrase) - 1
                    # Ends grow but starts may not, so count spaces from the last end.
                    seen, at = seen + line.count(" ", at, end), end
                    if phrase == TAG_PHRASE:
                        tagged = True
                    else:
                        found.append({"phrase": phrase, "label": label, "start": seen - 1 - phrase.count(" ")})
                    assert line[start] == " "
                expressions = []
                for expression in TAG.findall(text) if tagged else ():
                    if value := evaluate(expression):
                        expressions.append({"text": expression.strip(), "licences": value[0], "permissive": value[1]})
                made["n_words"].append(len(words))
                made["matches"].append(found)
                made["expressions"].append(expressions)
            return made

        return apply

    return map_texts(docs.select("doc_id", "text"), prepare, MATCHES)


def summary(matches: DataFrame) -> DataFrame:
    """One line of figures per document from :func:`scan`'s places and expressions.

    ``core_*`` and the word positions cover :data:`CORE_PHRASES`; ``labels``
    covers all phrases and the licences of valid expressions.  ``score`` is 1
    for an expression, and for phrases grows with the words of the longest.
    """
    core = F.filter("matches", lambda m: m["phrase"].isin(*CORE_PHRASES))
    starts = F.transform(core, lambda m: m["start"])
    tagged = F.flatten(F.transform("expressions", lambda e: e["licences"]))
    labels = F.concat(F.transform("matches", lambda m: m["label"]), tagged)
    longest = F.array_max(F.transform("matches", lambda m: F.size(F.split(m["phrase"], " "))))

    def joined(values):
        return F.array_join(F.array_sort(F.array_distinct(values)), ",")

    return matches.select(
        "doc_id",
        "n_words",
        F.size(core).cast("long").alias("n_core"),
        F.array_min(starts).alias("first_word"),
        F.array_max(starts).alias("last_word"),
        joined(F.transform(core, lambda m: m["label"])).alias("core_labels"),
        joined(labels).alias("labels"),
        F.when(F.size("expressions") > 0, 1.0)
        .when(F.size("matches") > 0, 1.0 - F.pow(F.lit(0.5), longest))
        .otherwise(0.0).alias("score"),
        F.when(F.size("expressions") > 0, F.forall("expressions", lambda e: e["permissive"])).alias("permissive"),
    )
