"""Token counts of whole texts from a two-tier table of piece lengths.

The lengths of the corpus's most frequent pieces are counted once and sent to
every task. A piece outside that table is encoded by the worker that meets it
and kept in the worker's own cache. No piece is ever shuffled by text: the
frequent ones are chosen from a short list that each task makes of its own.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.pieces import WITH_SPACES, PieceCache, worker_cache
from paysift.llm.tables import add_columns
from paysift.llm.words import text_blocks

FREQUENT = 20_000  #: pieces in the broadcast table, about 2 MB
PER_TASK = 2_000  #: pieces each task proposes for it
COUNTED = 300_000  #: distinct pieces a task counts at a time

_COUNTS = pa.schema([("n_bytes", pa.int64()), ("n_tokens", pa.int64())])


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    find, counts = re.compile(WITH_SPACES).findall, Counter()
    for batch in batches:
        for text in batch.column(0).to_pylist():
            counts.update(find(text or ""))
            if len(counts) > COUNTED:
                counts = Counter(dict(counts.most_common(COUNTED // 2)))
    top = counts.most_common(PER_TASK)
    yield pa.RecordBatch.from_arrays([pa.array([p for p, _ in top], pa.string()),
                                      pa.array([n for _, n in top], pa.int64())], names=["piece", "n"])


def frequent_pieces(texts: DataFrame) -> list[str]:
    """The ``FREQUENT`` pieces that lead the counts of all tasks over a text column."""
    common = texts.mapInArrow(_common, "piece string, n long").groupBy("piece").agg(F.sum("n").alias("n"))
    return [row.piece for row in common.orderBy(F.desc("n"), "piece").limit(FREQUENT).collect()]


def _count(batches: Iterator[pa.RecordBatch], path: str, frequent: dict[str, int]) -> Iterator[list[pa.Array]]:
    cache = worker_cache(path, WITH_SPACES, len)
    cache.known.update(frequent)
    for batch in batches:
        texts, counts = batch.column("text"), []
        for first, last in text_blocks(texts):
            counts += [sum(lengths) for lengths in cache.look_up(texts.slice(first, last - first))]
        yield [pc.binary_length(texts).fill_null(0).cast(pa.int64()), pa.array(counts, pa.int64())]


def token_counts(docs: DataFrame, tokenizer: str, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (with a column text) and each text's n_bytes (UTF-8) and n_tokens.

    ``tokenizer`` is the path of a byte-level BPE file, readable on every
    machine. Counts are those of the tokenizer on the whole text, without added
    special tokens. A null text counts as empty: 0 and 0. ``keep`` names the
    columns of ``docs`` to return, by default all; old columns n_bytes and
    n_tokens are replaced.
    """
    frequent = frequent_pieces(docs.select(F.col("text").cast("string")))
    lengths = PieceCache(tokenizer, WITH_SPACES, len).encode(frequent)
    return add_columns(docs, _COUNTS, partial(_count, path=tokenizer, frequent=dict(zip(frequent, lengths))), keep)
