"""Licences that texts name, and how far they restrict reuse.

Notice phrases and the tags that announce a licence expression are found by one
Aho-Corasick automaton over the words of a block of texts. What follows a tag, such
as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``, is evaluated by a
shunting-yard parser: of alternatives the most open one counts, of joint terms the
strictest.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache
from itertools import groupby
from operator import itemgetter

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paysift.llm.tables import add_columns
from paysift.llm.words import NOT_ALPHANUMERIC, Words, split_words, text_blocks

#: Label of each licence family, and how far it restricts reuse: 0 not at all, 1 fully.
RESTRICTION = {
    "public-domain": 0.0, "mit": 0.1, "bsd": 0.1, "isc": 0.1, "apache": 0.1, "cc-by": 0.2, "mpl": 0.5, "lgpl": 0.5,
    "cc-by-sa": 0.6, "gpl": 0.8, "agpl": 0.9, "cc-by-nd": 1.0, "cc-by-nc": 1.0, "proprietary": 1.0, "other": 1.0,
}
#: Words that stand in notices, and the label of each phrase.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "apache license": "apache",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl",
    "general public license": "gpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "cc by 4 0": "cc-by",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution noncommercial": "cc-by-nc",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "proprietary",
}
#: Words before a licence expression.
TAGS = ["spdx license identifier", "license expression", "licensed under", "released under"]
#: How identifiers begin, where that isn't their label.
_IDENTIFIERS = {"cc0": "public-domain", "unlicense": "public-domain", "0bsd": "bsd"}
_BINDING = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t:]*([()]|[a-z0-9][a-z0-9.+-]*)")

_NOTICE = pa.struct([("word", pa.int64()), ("phrase", pa.string()), ("label", pa.string())])
_COLUMNS = pa.schema([("n_words", pa.int64()), ("notices", pa.list_(_NOTICE)), ("expressions", pa.list_(pa.string())),
                      ("labels", pa.list_(pa.string())), ("restriction", pa.float64())])


def family(identifier: str) -> str:
    """The label of a licence identifier such as gpl-3.0-only; other, if it is unknown."""
    known = {label: label for label in RESTRICTION} | _IDENTIFIERS
    fits = [start for start in known if re.fullmatch(rf"{re.escape(start)}(?:[-+0-9.].*)?", identifier)]
    return known[max(fits, key=len)] if fits else "other"


def evaluate(text: str, start: int = 0, end: int | None = None) -> tuple[str, set[str], float] | None:
    """The licence expression that stands at ``start`` of a lower-case text, its labels and its restriction.

    It ends before the first token that can't go on. None if no known identifier
    stands first, a parenthesis remains open or an operator lacks a side.
    """
    values: list[tuple[set[str], float]] = []
    waiting: list[str] = []
    names: list[str] = []
    operand, at, end = True, start, len(text) if end is None else end

    def apply() -> None:
        operator, (labels, right), (others, left) = waiting.pop(), values.pop(), values.pop()
        if operator == "with":  # an exception loosens the terms before it
            values.append((others, left / 2))
        else:
            values.append((others | labels, (min if operator == "or" else max)(left, right)))

    while token := _TOKEN.match(text, at, end):
        word = token[1].rstrip(".")
        if operand and word == "(":
            waiting.append(word)
        elif operand and word not in _BINDING and word != ")":
            label = family(word)
            names.append(label)
            values.append(({label}, RESTRICTION[label]))
            operand = False
        elif not operand and word in _BINDING:
            while waiting and waiting[-1] != "(" and _BINDING[waiting[-1]] >= _BINDING[word]:
                apply()
            waiting.append(word)
            operand = True
        elif not operand and word == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        else:
            break
        at = token.end()
    if operand or "(" in waiting or names[0] == "other":
        return None
    while waiting:
        apply()
    return text[start:at].strip(" \t:."), *values[0]


@cache
def _automaton() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for phrase in [*NOTICES, *TAGS]:
        automaton.add_word(phrase, phrase)
    automaton.make_automaton()
    return automaton


def _places(words: Words) -> list[tuple[int, int, int, str]]:
    """Text, first word in the block, minus the number of words, and phrase of each place of a phrase."""
    sizes = words.ends - words.starts
    starts = np.cumsum(sizes + 1) - sizes - 1
    edges = np.zeros(len(words.data) + 1, np.int8)
    edges[words.starts] += 1
    edges[words.ends] -= 1
    spaced = np.full(int((sizes + 1).sum()), 0x20, np.uint8)
    spaced[np.arange(int(sizes.sum())) + np.repeat(np.arange(len(sizes)), sizes)] = words.data[np.cumsum(edges[:-1], dtype=np.int8) > 0]
    found = []
    for last, phrase in _automaton().iter(spaced.tobytes().decode("latin-1")):
        first, count = last - len(phrase) + 1, phrase.count(" ") + 1
        word = int(np.searchsorted(starts, first, "right")) - 1
        final = word + count - 1
        text = int(np.searchsorted(words.bounds, word, "right")) - 1
        if starts[word] == first and starts[final] + sizes[final] == last + 1 and final < words.bounds[text + 1]:
            found.append((text, word, -count, phrase))
    return sorted(found)


def _judge(places: list[tuple[int, int, int, str]], words: Words, block: str, bounds: np.ndarray) -> tuple[list, list, list, float]:
    """Notices, expressions, labels and restriction of one text, given its phrases; a longer one comes before those in it."""
    notices, expressions, labels, restriction, reach = [], [], set(), 0.0, 0
    for text, word, count, phrase in places:
        after = word - count
        if phrase in NOTICES:
            label = NOTICES[phrase]
            notices.append({"word": word - int(words.bounds[text]), "phrase": phrase, "label": label})
            labels.add(label)
            if after > reach:
                restriction, reach = max(restriction, RESTRICTION[label]), after
        elif result := evaluate(block, int(words.ends[after - 1]), int(bounds[text + 1])):
            expressions.append(result[0])
            labels |= result[1]
            restriction = max(restriction, result[2])
    return notices, expressions, sorted(labels), restriction


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    for batch in batches:
        texts = batch.column("text").cast(pa.string())
        sizes, rows = [np.zeros(0, np.int64)], []
        for first, last in text_blocks(texts):
            block = texts.slice(first, last - first)
            words = split_words(block, NOT_ALPHANUMERIC)
            sizes.append(np.diff(words.bounds))
            bounds = np.append(0, np.cumsum(pc.binary_length(block).fill_null(0).to_numpy(zero_copy_only=False)))
            found = [([], [], [], 0.0)] * (last - first)
            places = groupby(_places(words), key=itemgetter(0))
            data = words.data.tobytes().decode("latin-1")
            for text, own in places:
                found[text] = _judge(list(own), words, data, bounds)
            rows += found
        columns = zip(*rows) if rows else [[]] * 4
        yield [pa.array(np.concatenate(sizes)), *(pa.array(list(x), field.type) for x, field in zip(columns, list(_COLUMNS)[1:]))]


def scan_licenses(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (with a column text) and the licences that each text names.

    New columns: n_words; ``notices``, each place of a phrase of ``NOTICES`` (first
    word from 0, phrase, label), in order; ``expressions``, the licence expressions
    after a tag; ``labels`` of both, sorted; ``restriction``, from 0 (none, or free to
    use) to 1, that of the strictest. A phrase inside a longer one, such as the
    general in the lesser general public licence, keeps its label but doesn't count
    for the restriction. A null text has no words. ``keep`` names the columns to
    return, by default all; old columns with the new names are replaced.
    """
    return add_columns(docs, _COLUMNS, _scan, keep)
