"""Licences, repeated runs and fill-in-the-middle examples of small made-up texts, against brute force."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from paysift.llm.infilling import fill_in_middle, original_text
from paysift.llm.labels import fit_sigmoid
from paysift.llm.licenses import NOTICES, evaluate, scan_licenses
from paysift.llm.repetition import collapse_repetition, find_runs
from tests.llm.test_text_operators import DOCS, odd_texts


def runs_by_definition(words: list[str]) -> list[tuple[int, int, int]]:
    shortest: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 2 + 1):
        at = 0
        while at + period < len(words):
            end = at
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end > at and end + period - at >= max(12, 2 * period):
                shortest.setdefault((at, end + period), period)
            at = end + 1
    return sorted((start, period, end) for (start, end), period in shortest.items())


@pytest.mark.parametrize("alphabet", [1, 2, 3, 6, 60])
def test_runs_equal_their_definition(alphabet):
    rng = random.Random(alphabet)
    for _ in range(60):
        texts = []
        for _ in range(rng.randrange(5)):
            words = [rng.randrange(alphabet) for _ in range(rng.randrange(90))]
            if words and rng.random() < 0.6:
                start = rng.randrange(len(words))
                period = rng.randrange(1, len(words) - start + 1)
                words = [words[i if i < start else start + (i - start) % period] for i in range(len(words))]
            texts += [words] * rng.randrange(1, 3)
        bounds = np.cumsum([0, *map(len, texts)])
        found = list(zip(*(x.tolist() for x in find_runs(np.array(sum(texts, []), np.uint64), bounds))))
        assert found == [(s + a, e + a, p) for text, a in zip(texts, bounds.tolist())
                         for s, p, e in runs_by_definition(text)]


def test_collapsed_texts_keep_the_first_period(spark):
    line = "buy  now\tand save"
    rows = odd_texts()[:60] + [(None, None), (1, "start " + f"{line} " * 9 + "end"), (2, "a " * 5000), (2, "a " * 5000)]
    table = spark.createDataFrame([(a, b, 7) for a, b in rows], DOCS + ", Runs int")
    got = collapse_repetition(table)
    assert got.columns == ["doc_id", "text", "n_words", "runs", "collapsed"]
    for row in got.collect():
        words = re.findall("[^\x20\x09-\x0D]+", row.text or "")
        runs = [(0, 1, 5000)] if len(words) == 5000 else runs_by_definition(words)
        repeated = {i for start, period, end in runs for i in range(start + period, end)}
        assert [(r.start, r.period, r.start + r.length) for r in row.runs] == runs
        assert (row.n_words, row.collapsed) == (len(words), " ".join(w for i, w in enumerate(words) if i not in repeated))
    assert collapse_repetition(table.where("false")).count() == 0


@pytest.mark.parametrize("expression, labels, restriction", [
    ("mit", {"mit"}, 0.1),
    (": mit or gpl-3.0-only and cc-by-nc-4.0", {"mit", "gpl", "cc-by-nc"}, 0.1),
    ("(mit or gpl-2.0+) and cc-by-nc-4.0", {"mit", "gpl", "cc-by-nc"}, 1.0),
    ("gpl-2.0 with classpath-exception-2.0 or agpl-3.0. see below", {"gpl", "agpl"}, 0.4),
    ("apache-2.0 and something-of-ours */", {"apache", "other"}, 1.0),
    ("((mpl-2.0)))", {"mpl"}, 0.5),
])
def test_license_expressions(expression, labels, restriction):
    assert evaluate(expression)[1:] == (labels, restriction)


@pytest.mark.parametrize("expression", ["", "the mit license", "mit or", "(mit", "or mit", ")", "mit or (gpl and", "\nmit"])
def test_what_is_no_license_expression(expression):
    assert evaluate(expression) is None


def test_license_notices_equal_brute_force(spark):
    rng = random.Random(4)
    parts = [*NOTICES, "MIT", "license", "licenses", "permit", "the lesser", "general", "public", "é", "x9"]
    rows = odd_texts()[:60] + [(None, None), (3, "mit license"), (4, "mit"), (5, "license " * 3000), (6, "MIT license " * 3000)]
    rows += [(i, "".join(rng.choice(parts) + rng.choice([" ", "\n", ", ", "-", ""]) for _ in range(rng.randrange(20)))) for i in range(300)]
    for row in scan_licenses(spark.createDataFrame(rows, DOCS)).collect():
        text = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in row.text or "")
        words = re.findall("[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", text)
        places = {(i, phrase) for i in range(len(words)) for phrase in NOTICES
                  if words[i:i + phrase.count(" ") + 1] == phrase.split()}
        assert row.n_words == len(words)
        assert len(row.notices) == len(places) and {(n.word, n.phrase) for n in row.notices} == places
        assert {NOTICES[p] for _, p in places} <= set(row.labels) and 0 <= row.restriction <= 1


def test_tagged_and_nested_licenses(spark):
    rows = [(1, "# SPDX-License-Identifier: (MIT OR GPL-2.0-only)"), (2, "GNU Lesser General Public License"),
            (3, "(LICENSED UNDER MIT)\nall rights reserved"), (4, "licensed under the sun"), (5, "licensed under")]
    found = {r.doc_id: (r.expressions, r.labels, r.restriction) for r in scan_licenses(spark.createDataFrame(rows, DOCS)).collect()}
    assert found == {1: (["(mit or gpl-2.0-only)"], ["gpl", "mit"], 0.1), 2: ([], ["gpl", "lgpl"], 0.5),
                     3: (["mit"], ["mit", "proprietary"], 1.0), 4: ([], [], 0.0), 5: ([], [], 0.0)}


@pytest.mark.parametrize("unit", ["characters", "words"])
def test_infilling_examples_give_the_text_back(spark, unit):
    rows = odd_texts() + [(1, "has a <S> in it"), (2, "<" * 500), (3, "<P"), (4, "\U0001f600" * 700)]
    table = spark.createDataFrame([(a, b, "x", "y") for a, b in rows], DOCS + ", form string, Example string")
    made = fill_in_middle(table, epoch=3, unit=unit).withColumn("restored", original_text(F.col("example"), F.col("form")))
    forms = set()
    for row in made.collect():
        text = row.text or ""
        units = [m.end() for m in re.finditer("." if unit == "characters" else "[^\x20\x09-\x0D]+", text, re.DOTALL)]
        digest = hashlib.sha256(f"3:{'' if row.doc_id is None else row.doc_id}".encode()).hexdigest()
        draws = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = ([0, *units][k] for k in sorted(d % (len(units) + 1) for d in draws[:2]))
        prefix, middle, suffix = "<P>" + text[:a], "<M>" + text[a:b], "<S>" + text[b:]
        if not text or re.search("<[PSM]>", text) or draws[2] % 100 >= 90:
            expected = "plain", None, None, text
        elif draws[3] % 100 < 20:
            expected = "spm", a, b - a, suffix + prefix + middle
        else:
            expected = "psm", a, b - a, prefix + suffix + middle
        assert (row.form, row.prefix_chars, row.middle_chars, row.example) == expected
        assert (row.n_units, row.restored) == (len(units), text)
        forms.add(row.form)
    assert forms == {"plain", "spm", "psm"} and fill_in_middle(table.where("false")).count() == 0


def test_markers_must_be_told_apart(spark):
    with pytest.raises(ValueError):
        fill_in_middle(spark.createDataFrame([], DOCS), markers=("aba", "c", "d"))


@pytest.mark.parametrize("rows", [60, 600, 2400])
def test_scores_rise_with_margins_when_few_texts_are_labelled_one(rows):
    for seed in range(40):
        rng = np.random.default_rng(seed)
        y = (rng.random(rows) < 0.05).astype(int)
        y[0] = 1
        margins = np.where(y == 1, rng.normal(5, 0.5, rows), rng.normal(-3, 0.5, rows))
        slope, intercept = fit_sigmoid(margins, y)
        scores = 1 / (1 + np.exp(-(slope * margins + intercept)))
        assert slope > 0 and scores[y == 1].min() > 0.3 > scores[y == 0].max()
