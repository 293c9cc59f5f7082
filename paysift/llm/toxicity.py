"""Toxic texts by a factorization machine over hashed terms.

Terms are a text's words and their beginnings of a few lengths, so inflected
forms share terms. Each term has a weight and a short vector; the product of two
terms' vectors is the weight of their meeting in one text, such as an insult
with the mention of a group, which weights of single terms can't express. All
pairs of a text are summed in time linear in its terms.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysift.llm.labels import fit_sigmoid, labelled_sample, train
from paysift.llm.tables import add_columns
from paysift.llm.words import NOT_ALPHANUMERIC, split_words, text_blocks

BUCKETS = 1 << 18
BEGINNINGS = (6, 7, 8)  #: bytes of a word's beginnings that are terms too
FACTORS = 4
DEVIATIONS = 3.0  #: a term takes part if its rates in both kinds of texts differ by so many standard errors
ROUNDS = 8
RATE = 0.1
DECAY = 1e-4

_SCORE = pa.schema([("score", pa.float64())])


@dataclass
class ToxicityModel:
    bias: float
    weights: np.ndarray  #: of each bucket
    vectors: np.ndarray  #: of each bucket, a row
    slope: float
    intercept: float

    def margins(self, rows: Iterator[np.ndarray]) -> np.ndarray:
        out = []
        for x in rows:
            own = self.vectors[x]
            out.append(self.bias + self.weights[x].sum() + (np.square(own.sum(axis=0)).sum() - np.square(own).sum()) / 2)
        return np.array(out, np.float64)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct term buckets of each text of a block."""
    words = split_words(texts, NOT_ALPHANUMERIC)
    long = words.ends - words.starts
    terms = [words.hashes() >> np.uint64(46)]
    for n in BEGINNINGS:
        terms.append(np.where(long >= n, words.hashes(n) + np.uint64(n) >> np.uint64(46), terms[0]))
    terms = np.stack(terms, axis=1).astype(np.int64)
    stamp = np.zeros(BUCKETS, np.int64)
    for i in range(len(texts)):
        found = terms[words.bounds[i]:words.bounds[i + 1]].ravel()
        place = np.arange(len(found))
        stamp[found] = place
        yield found[stamp[found] == place].astype(np.uint32)


def _telling(y: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """Which buckets differ between toxic and other texts by ``DEVIATIONS`` standard errors."""
    seen = np.zeros((2, BUCKETS))
    for label, x in zip(y, sets):
        seen[label, x] += 1
    rows = np.bincount(y, minlength=2)[:, None] + 1e-9
    share = seen.sum(axis=0) / rows.sum()
    error = np.sqrt(share * (1 - share) * (1 / rows).sum() + 1e-12)
    return (np.abs(seen[1] / rows[1] - seen[0] / rows[0]) >= DEVIATIONS * error) & (seen.sum(axis=0) >= 3)


def fit(y: np.ndarray, rows: list[bytes]) -> ToxicityModel:
    """Train by adaptive gradient steps; the last fifth of the rows sets the scale of scores."""
    sets = [np.frombuffer(x, np.uint32) for x in rows]
    learned = len(sets) * 4 // 5
    telling = _telling(y[:learned], sets[:learned])
    sets = [x[telling[x]] for x in sets]
    random = np.random.default_rng(5)
    weights, vectors = np.zeros(BUCKETS), random.normal(0, 0.01, (BUCKETS, FACTORS))
    vectors[~telling] = 0
    weight_steps, vector_steps = np.full(BUCKETS, 1.0), np.full((BUCKETS, FACTORS), 1.0)
    share = (y[:learned].sum() + 1) / (learned + 2)
    bias = float(np.log(share / (1 - share)))
    for _ in range(ROUNDS):
        for i in random.permutation(learned):
            x = sets[i]
            own = vectors[x]
            total = own.sum(axis=0)
            margin = bias + weights[x].sum() + (total @ total - np.square(own).sum()) / 2
            error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - y[i]
            step = error + DECAY * weights[x]
            weight_steps[x] += step * step
            weights[x] -= RATE * step / np.sqrt(weight_steps[x])
            step = error * (total - own) + DECAY * own
            vector_steps[x] += step * step
            vectors[x] -= RATE * step / np.sqrt(vector_steps[x])
    model = ToxicityModel(bias, weights.astype(np.float32), vectors.astype(np.float32), 1.0, 0.0)
    check = slice(learned, None) if len(set(y[learned:].tolist())) == 2 else slice(None)
    model.slope, model.intercept = fit_sigmoid(model.margins(sets[check]), y[check])
    return model


def _score(batches: Iterator[pa.RecordBatch], model: ToxicityModel) -> Iterator[list[pa.Array]]:
    for batch in batches:
        texts = batch.column("text")
        margins = [model.margins(features(texts.slice(first, last - first))) for first, last in text_blocks(texts)]
        margins = np.concatenate([np.zeros(0), *margins]) * model.slope + model.intercept
        yield [pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))]


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """A model of ``labels`` (doc_id, toxic), learned from the texts of ``docs`` with those ids.

    ``labels.SAMPLE`` bounds the labelled texts used. Without labels of both
    kinds, every text scores the smoothed share of toxic ones.
    """
    return train(docs, labelled_sample(labels, "toxic"), features, fit)


def score_toxicity(docs: DataFrame, model: ToxicityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (with a column text) and the probability ``score`` that each text is toxic.

    A null text scores like an empty one. ``keep`` names the columns to return,
    by default all; an old column score is replaced.
    """
    return add_columns(docs, _SCORE, partial(_score, model=model), keep)
