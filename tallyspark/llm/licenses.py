"""Licences named in texts.

An Aho-Corasick automaton finds notice phrases and identifier tags in one pass
over the words of a text.  The expression that follows an identifier tag, such
as ``(MIT OR Apache-2.0) AND BSD-3-Clause``, is evaluated by a shunting-yard
parser.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyspark.plans.tables import table

# Notice phrases as words, with the label each stands for.
BASE = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}
MORE = {
    "cc by nc": "cc-by-nc", "cc by sa": "cc-by-sa", "cc by 4": "cc-by", "cc0 1": "cc0",
    "bsd license": "bsd", "redistribution and use in source and binary forms": "bsd",
    "mozilla public license": "mpl", "lesser general public license": "lgpl",
    "affero general public license": "agpl", "all rights reserved": "proprietary",
}
TAG = "spdx license identifier"
# How freely each licence lets a text be reused; 0 is kept for no licence.
FREEDOM = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "cc0": 1.0, "cc-by": 0.9, "mpl": 0.7, "lgpl": 0.6, "cc-by-sa": 0.6,
           "gpl": 0.5, "agpl": 0.4, "cc-by-nc": 0.2, "proprietary": 0.1}
UNKNOWN = 0.3

# ASCII letters and digits and all bytes of other characters make words.
WORDS = bytes(b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)).lower()
WORD = re.compile(rb"[^ ]+")
COLON = re.compile(r"[ \t]*:")  # between an identifier tag and its expression
TOKEN = re.compile(r"[()\r\n]|[A-Za-z0-9][A-Za-z0-9.+-]*")


def label_of(identifier: str) -> str:
    """The label of a licence identifier: its longest known family name."""
    name = identifier.lower()
    return max((k for k in FREEDOM if name == k or name.startswith(k + "-")), key=len, default=name)


def evaluate(text: str, at: int = 0) -> tuple[list[str], float] | None:
    """The labels that the licence expression from ``at`` on names, and how
    freely it allows reuse: the least free part of an AND, the freest of an OR.
    WITH binds tightest and its exception changes nothing.  A line break ends
    the expression except inside brackets, and text after a complete one, such
    as a closing comment mark, is ignored.  None if no expression starts there."""
    rank = {"or": 1, "and": 2, "with": 3}
    labels, values, waiting, operand = [], [], [], True

    def reduce_while(least: int) -> None:
        while waiting and waiting[-1] != "(" and rank[waiting[-1]] >= least:
            right, left = values.pop(), values.pop()
            values.append({"or": max(left, right), "and": min(left, right), "with": left}[waiting.pop()])

    for match in TOKEN.finditer(text, at):
        token = match[0]
        word = token.lower()
        if word in "\r\n":
            if "(" not in waiting:
                break
        elif operand and word == "(":
            waiting.append("(")
        elif operand and word not in rank and word != ")":
            if waiting[-1:] != ["with"]:
                labels.append(label_of(token))
            values.append(FREEDOM.get(label_of(token), UNKNOWN))
            operand = False
        elif not operand and word == ")" and "(" in waiting:
            reduce_while(1)
            waiting.pop()
        elif not operand and word in rank:
            reduce_while(rank[word])
            waiting.append(word)
            operand = True
        else:
            break
    if operand or "(" in waiting:
        return None
    reduce_while(1)
    return labels, values[0]


def automaton() -> ahocorasick.Automaton:
    """Finds every phrase as whole words in words joined by single spaces."""
    found = ahocorasick.Automaton()
    for phrase in (*BASE, *MORE, TAG):
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(text: str | None, phrases: ahocorasick.Automaton) -> tuple:
    """``(n_words, n_base, first_word, last_word, base_labels, labels, score)``
    of one text."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.translate(WORDS).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base, labels, values, tags = [], set(), set(), [], []
    at = seen = tag_end = tag_words = 0
    for end, phrase in phrases.iter(line):
        start = end - len(phrase) - 1
        if phrase in BASE:
            if start >= at:
                seen, at = seen + line.count(" ", at, start), start
                places.append(seen)
            else:  # an overlapping phrase that began earlier
                places.append(seen - line.count(" ", start, at))
            base.add(BASE[phrase])
        elif phrase == TAG:
            tag_words += line.count(" ", tag_end, end)
            tag_end = end
            tags.append(tag_words - 1)  # the number of its last word
            continue
        label = BASE.get(phrase) or MORE[phrase]
        labels.add(label)
        values.append(FREEDOM[label])
    if tags:  # the parser starts where the automaton found a tag
        ends = [word.end() for word in WORD.finditer(raw.translate(WORDS))]
        letters = raw.decode("latin-1")  # one character a byte; expressions are ASCII
        colons = filter(None, (COLON.match(letters, ends[i]) for i in tags))
        for names, value in filter(None, (evaluate(letters, colon.end()) for colon in colons)):
            labels.update(names)
            values.append(value)
    return (len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted(base)),
            ",".join(sorted(labels)), min(values, default=0.0))


def license_labels(docs: DataFrame, doc: str = "doc_id", text: str = "text") -> DataFrame:
    """Per document: ``n_words``; ``n_base``, the places of the base notice
    phrases, with the ``first_word`` and ``last_word`` where one starts (NULL
    without any); ``base_labels`` and all ``labels``, sorted and joined by
    commas; ``score``, how freely the strictest licence found allows reuse.

    A text without a licence scores 0 and has empty labels, as do NULL and
    empty texts.  Texts are scanned whole, one at a time.
    """
    names = ["n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]

    def rows(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        phrases = automaton()
        for batch in batches:
            out = pd.DataFrame([scan(t, phrases) for t in batch["text"]], columns=names)
            out[["first_word", "last_word"]] = out[["first_word", "last_word"]].astype("Int64")
            yield out.assign(doc_id=batch["doc"])[["doc_id", *names]]

    kind = docs.schema[doc].dataType.simpleString()
    return docs.select(F.col(doc).alias("doc"), F.col(text).alias("text")).mapInPandas(
        rows, f"doc_id {kind}, n_words long, n_base long, first_word long, last_word long, base_labels string, "
              "labels string, score double")


def document_licenses_table(spark: SparkSession, base: str) -> DataFrame:
    """Licences named in every document."""
    return license_labels(table(spark, base, "documents"))
