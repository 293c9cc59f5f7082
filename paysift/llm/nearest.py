"""Nearest vectors by inner product, from one-bit codes and exact reranking.

Every vector is turned by one random rotation and kept as the signs of its
components, packed into bits, with two scalars: its length and the inner product
of its direction with its code. These give an estimate of the inner product with
any query and a bound on the estimate's error. The vectors with the best
estimates are compared exactly first; of the others, only those whose upper
bound reaches the k-th best of these, so nearly all are ruled out by their codes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUERY_BLOCK = 8192  #: queries that one pass over the vectors answers
TOGETHER = 256  #: queries compared at a time
CERTAINTY = 3.0  #: standard deviations that the error bound covers
FIRST = 4  #: times k vectors are compared exactly before the others
PAIRS = 1 << 18  #: exact comparisons made at a time

_INDEX = "vec_id long, embedding array<double>, code binary, length double, match double"
_FOUND = "query_id long, found array<struct<score:double,vec_id:bigint>>"


def rotation(width: int) -> np.ndarray:
    """A random orthogonal matrix, the same one each time."""
    q, r = np.linalg.qr(np.random.default_rng(11).normal(size=(width, width)))
    return q * np.sign(np.diag(r))


def _rows(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if not len(batch):
            continue
        vectors = _rows(batch.column(1))
        length = np.sqrt(np.square(vectors).sum(axis=1))
        turned = vectors / length[:, None] @ rotation(vectors.shape[1])
        codes = np.packbits(turned > 0, axis=1)
        match = np.abs(turned).sum(axis=1) / np.sqrt(vectors.shape[1])
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array([row.tobytes() for row in codes], pa.binary()), pa.array(length), pa.array(match)],
            names=["vec_id", "embedding", "code", "length", "match"])


def encode_vectors(vectors: DataFrame) -> DataFrame:
    """The index of ``vectors`` (vec_id, embedding): each usable vector with its code and scalars.

    Vectors that are null or zero, hold null or non-finite components, or have
    another number of components than most take no part, nor do rows without vec_id.
    """
    values = F.col("embedding").cast("array<double>")
    finite = F.forall(values, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = (vectors.select(F.col("vec_id").cast("long"), values.alias("embedding"))
              .where(F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)))
    widths = usable.groupBy(F.size("embedding").alias("width")).count().orderBy(F.desc("count"), "width").first()
    return usable.where(F.size("embedding") == (widths.width if widths else 0)).mapInArrow(_encode, _INDEX)


def _search(batches: Iterator[pa.RecordBatch], ids: np.ndarray, queries: np.ndarray, k: int) -> Iterator[pa.RecordBatch]:
    width = queries.shape[1]
    turned = (queries @ rotation(width)).astype(np.float32)
    lengths = np.sqrt(np.square(queries).sum(axis=1)).astype(np.float32)
    best = np.full((len(ids), k), -np.inf)
    best_id = np.full((len(ids), k), np.iinfo(np.int64).max)
    for batch in batches:
        vec_id, vectors = batch.column(0).to_numpy(), _rows(batch.column(1))
        codes = np.frombuffer(b"".join(batch.column(2).to_pylist()), np.uint8).reshape(len(vec_id), -1)
        signs = np.unpackbits(codes, axis=1, count=width).astype(np.float32) * 2 - 1
        length, match = batch.column(3).to_numpy(), batch.column(4).to_numpy()
        scale = (length / match / np.sqrt(width)).astype(np.float32)
        spread = length * np.sqrt(np.maximum(0, 1 - match * match)) / match * CERTAINTY / np.sqrt(max(1, width - 1))
        spread = spread.astype(np.float32)
        exact = lambda query, row: np.einsum("ij,ij->i", vectors[row], queries[query])
        for at in range(0, len(ids), TOGETHER):
            own = np.arange(at, min(at + TOGETHER, len(ids)))
            guess = turned[own] @ signs.T * scale
            m = min(FIRST * k, len(vec_id))
            first = np.argpartition(guess, len(vec_id) - m, axis=1)[:, len(vec_id) - m:]
            score = exact(np.repeat(own, m), first.ravel()).reshape(first.shape)
            score[vec_id[first] == ids[own, None]] = -np.inf
            least = best[own, -1]
            if m >= k:
                least = np.maximum(least, np.partition(score, m - k, axis=1)[:, m - k])
            guess += spread * lengths[own, None]
            query, row = np.nonzero(guess >= least[:, None].astype(np.float32))
            cuts = [*range(0, len(query), PAIRS), len(query)]
            score = np.concatenate([np.zeros(0), *(exact(own[query[a:b]], row[a:b]) for a, b in zip(cuts, cuts[1:]))])
            other = (vec_id[row] != ids[own[query]]) & (score >= least[query])
            query = np.concatenate([query[other], np.repeat(np.arange(len(own)), k)])
            score = np.concatenate([score[other], best[own].ravel()])
            found = np.concatenate([vec_id[row[other]], best_id[own].ravel()])
            order = np.lexsort((found, -score, query))
            start = np.searchsorted(query[order], np.arange(len(own)))
            top = order[start[:, None] + np.arange(k)]
            best[own], best_id[own] = score[top], found[top]
    rows = [[{"score": s, "vec_id": v} for s, v in zip(scores, found) if s > -np.inf]
            for scores, found in zip(best.tolist(), best_id.tolist())]
    yield pa.RecordBatch.from_arrays(
        [pa.array(ids), pa.array(rows, pa.list_(pa.struct([("score", pa.float64()), ("vec_id", pa.int64())])))],
        names=["query_id", "found"])


def nearest(index: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each row of ``index`` that ``is_query`` selects.

    Columns: query_id, rank (from 1), vec_id, score, the inner product of the
    original vectors in double precision; ties go to the smaller vec_id. A query
    is not its own neighbour; of several queries with one id, the smallest
    vector counts. Queries are taken in blocks of ``QUERY_BLOCK``, so a task
    holds no more of them, and each block is compared with every vector.
    """
    queries = index.where(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    found, block = [], []

    def answer() -> None:
        ids = np.array([row.vec_id for row in block], np.int64)
        vectors = np.array([row.embedding for row in block], np.float64)
        found.append(index.mapInArrow(partial(_search, ids=ids, queries=vectors, k=k), _FOUND))
        block.clear()

    for row in queries.toLocalIterator():
        block.append(row)
        if len(block) == QUERY_BLOCK:
            answer()
    if block:
        answer()
    if not found:
        return index.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    every = found[0]
    for more in found[1:]:
        every = every.union(more)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (every.select("query_id", F.inline("found")).withColumn("rank", F.row_number().over(order))
            .where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score"))
