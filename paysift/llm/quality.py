"""Text quality by a linear model on n-gram indicators weighted by naive Bayes.

A text's features are the byte trigrams it holds and the patterns in which its
words repeat: a word equal to the one ``k`` places before it (k up to 8) has the
sign k, others 0, and each run of three signs is a pattern. Each indicator is
scaled by the log ratio of its smoothed counts in good and poor texts; the
weights minimize the hinge loss with a squared penalty, by dual coordinate descent.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from paysift.llm.labels import fit_sigmoid, labelled_sample, train
from paysift.llm.tables import add_columns
from paysift.llm.words import split_words, text_blocks

BUCKETS = 1 << 18
LAGS = 8
PENALTY = 1.0  #: upper bound of the dual variables
ROUNDS = 10

_SCORE = pa.schema([("score", pa.float64())])


@dataclass
class QualityModel:
    weights: np.ndarray  #: ratio times weight, of each bucket
    ratios: np.ndarray
    slope: float
    intercept: float

    def margins(self, rows: Iterator[np.ndarray]) -> np.ndarray:
        out = []
        for x in rows:
            ratios = self.ratios[x]
            out.append(self.weights[x].sum() / np.sqrt(ratios @ ratios + 1e-9))
        return np.array(out, np.float64)


def features(texts: pa.Array) -> Iterator[np.ndarray]:
    """The distinct feature buckets of each text of a block."""
    words = split_words(texts, lower=False)
    data = words.data.astype(np.uint32)
    grams = (data[:-2] << 16 | data[1:-1] << 8 | data[2:]) * np.uint32(0x9E3779B1) >> np.uint32(14)
    sizes = pc.binary_length(texts.cast(pa.large_binary()).fill_null(b"")).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes)
    hashes = words.hashes()
    stamp = np.zeros(BUCKETS, np.int64)
    for i, (end, size) in enumerate(zip(ends.tolist(), sizes.tolist())):
        own = hashes[words.bounds[i]:words.bounds[i + 1]]
        sign = np.zeros(len(own), np.uint32)
        for lag in range(min(LAGS, len(own) - 1), 0, -1):
            sign[lag:][own[lag:] == own[:-lag]] = lag
        patterns = (sign[:-2] * 81 + sign[1:-1] * 9 + sign[2:] + 1) * np.uint32(0x85EBCA6B) >> np.uint32(14)
        found = np.concatenate([grams[end - size:max(end - 2, end - size)], patterns]).astype(np.int64)
        place = np.arange(len(found))
        stamp[found] = place
        yield found[stamp[found] == place].astype(np.uint32)


def fit(y: np.ndarray, rows: list[bytes]) -> QualityModel:
    """Train on feature buckets; the last fifth of the rows sets the scale of scores."""
    sets = [np.frombuffer(x, np.uint32) for x in rows]
    learned = len(sets) * 4 // 5
    counts = np.ones((2, BUCKETS))
    for label, x in zip(y[:learned], sets[:learned]):
        counts[label, x] += 1
    totals = np.bincount(y[:learned], minlength=2)[:, None] + 2
    ratios = np.log(counts[1] / totals[1]) - np.log(counts[0] / totals[0])
    ratios[counts.sum(axis=0) <= 4] = 0  # seen in two texts at most
    weights = np.zeros(BUCKETS)
    dual = np.zeros(learned)
    scaled = [ratios[x] / np.sqrt(ratios[x] @ ratios[x] + 1e-9) for x in sets[:learned]]
    order = np.random.default_rng(5)
    for _ in range(ROUNDS):
        for i in order.permutation(learned):
            side = 1 if y[i] else -1
            gradient = side * (weights[sets[i]] @ scaled[i]) - 1
            new = min(max(dual[i] - gradient, 0.0), PENALTY)
            if new != dual[i]:
                weights[sets[i]] += (new - dual[i]) * side * scaled[i]
                dual[i] = new
    model = QualityModel((weights * ratios).astype(np.float32), ratios.astype(np.float32), 1.0, 0.0)
    check = slice(learned, None) if len(set(y[learned:].tolist())) == 2 else slice(None)
    model.slope, model.intercept = fit_sigmoid(model.margins(sets[check]), y[check])
    return model


def _score(batches: Iterator[pa.RecordBatch], model: QualityModel) -> Iterator[list[pa.Array]]:
    for batch in batches:
        texts = batch.column("text")
        margins = [model.margins(features(texts.slice(first, last - first))) for first, last in text_blocks(texts)]
        margins = np.concatenate([np.zeros(0), *margins]) * model.slope + model.intercept
        yield [pa.array(1 / (1 + np.exp(-np.clip(margins, -30, 30))))]


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """A model of ``labels`` (doc_id, quality), learned from the texts of ``docs`` with those ids.

    ``labels.SAMPLE`` bounds the labelled texts used. Without labels of both
    kinds, every text scores the smoothed share of good ones.
    """
    return train(docs, labelled_sample(labels, "quality"), features, fit)


def score_quality(docs: DataFrame, model: QualityModel, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (with a column text) and the probability ``score`` that each text is good.

    A null text scores like an empty one. ``keep`` names the columns to return,
    by default all; an old column score is replaced.
    """
    return add_columns(docs, _SCORE, partial(_score, model=model), keep)
