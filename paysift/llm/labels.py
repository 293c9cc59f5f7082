"""Labelled documents for training a text classifier, and the scoring of a whole table with it.

Labels are few next to documents, so the ids of a bounded sample of them are
sent to the documents' tasks; texts are neither shuffled nor sent to the driver.
The features of the sample meet in one task, which trains the model.
"""

from __future__ import annotations

import pickle
import zlib
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.words import text_blocks

SAMPLE = 12_000  #: labelled documents that a classifier learns from at most, about

Features = Callable[[pa.Array], Iterator[np.ndarray]]


def labelled_sample(labels: DataFrame, label: str, rows: int = SAMPLE) -> DataFrame:
    """About ``rows`` of the labelled ids (doc_id, y), the same ones each time.

    An id with several labels gets the one that most of its rows have, and 0 if
    they tie. Rows without an id or a label are left out.
    """
    known = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
             .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
             .agg((F.avg(F.col(label).cast("double")) > 0.5).cast("int").alias("y")))
    share = min(1.0, rows / max(1, known.count()))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    return known.where(place < round(share * 1_000_000))


def _extract(batches: Iterator[pa.RecordBatch], features: Features) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [x.tobytes() for first, last in text_blocks(batch.column(1))
                for x in features(batch.column(1).slice(first, last - first))]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(rows, pa.binary())], names=["y", "features"])


def _train(batches: Iterator[pa.RecordBatch], fit: Callable[[np.ndarray, list[bytes]], object]) -> Iterator[pa.RecordBatch]:
    rows = sorted(((y, x) for b in batches for y, x in zip(b.column(0).to_pylist(), b.column(1).to_pylist())),
                  key=lambda row: (zlib.crc32(row[1]), row))  # an order that depends on neither tasks nor labels
    model = fit(np.array([y for y, _ in rows], np.int64), [x for _, x in rows])
    yield pa.RecordBatch.from_pydict({"model": pa.array([pickle.dumps(model)], pa.binary())})


def train(docs: DataFrame, sample: DataFrame, features: Features, fit: Callable) -> object:
    """The model that ``fit`` makes of the features of the sampled documents.

    ``sample`` (doc_id, y) is broadcast: ``labelled_sample`` bounds it.
    """
    chosen = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(sample), "doc_id")
    rows = chosen.select("y", "text").mapInArrow(partial(_extract, features=features), "y int, features binary")
    return pickle.loads(rows.repartition(1).mapInArrow(partial(_train, fit=fit), "model binary").first().model)


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether the CRC-32 of an id's decimal text leaves ``fold`` modulo ``folds``; false without an id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


def fit_sigmoid(margins: np.ndarray, y: np.ndarray) -> tuple[float, float]:
    """Slope and intercept that turn margins into probabilities (Platt's method, by Newton steps).

    A step is halved until it lowers the loss, so the fit can't jump past its
    goal where margins tell the labels apart.
    """
    hits, misses = int(y.sum()), int(len(y) - y.sum())
    if not hits or not misses:
        return 0.0, float(np.log((hits + 1) / (misses + 1)))
    goal = np.where(y == 1, (hits + 1) / (hits + 2), 1 / (misses + 2))
    x = np.stack([margins / (margins.std() + 1e-9), np.ones(len(margins))])

    def loss(at: np.ndarray) -> float:
        return float((np.logaddexp(0, at @ x) - goal * (at @ x)).sum() + 5e-4 * (at @ at))

    at = np.array([0.0, np.log((hits + 1) / (misses + 1))])
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        slope = x @ (p - goal) + 1e-3 * at
        curve = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        step = np.linalg.solve(curve, slope)
        while loss(at - step) >= loss(at) and np.abs(step).max() > 1e-9:
            step /= 2
        if np.abs(step).max() <= 1e-9:
            break
        at = at - step
    return float(at[0] / (margins.std() + 1e-9)), float(at[1])
