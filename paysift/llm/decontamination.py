"""Benchmark passages in training documents, found with suffix arrays.

A shard is a run of documents with about 4 MB of text. Its suffix array lists, in word order,
the positions at which a benchmark passage could begin; every suffix of every
benchmark item is then looked up by binary search, which gives the range of
positions where it stands verbatim. Positions that cannot begin a passage are
left out of the array: their next words must follow each other somewhere in the
benchmark for as long as the shortest passage that starts with their first word.

A benchmark larger than ``BLOCK_BYTES`` is searched in blocks. The documents and
what was found so far are stored between two blocks, so the driver and each task
hold one block's passages, however large the benchmark is.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import add_columns
from paysift.llm.words import NOT_ALPHANUMERIC, split_words, text_blocks
from paysift.session import shared_dir

WINDOW = 13  #: consecutive words that make a passage
BLOCK_BYTES = 16 << 20
SHARD_BYTES = 4 << 20

_SPAN = pa.struct([("first", pa.int64()), ("words", pa.int64())])
_FOUND = pa.schema([("n_words", pa.int64()), ("n_hit", pa.int64()),
                    ("items", pa.list_(pa.string())), ("spans", pa.list_(_SPAN))])


@dataclass
class Passages:
    """The distinct passages of a block of benchmark items."""

    vocabulary: np.ndarray  #: sorted word hashes; word k + 1 is the k-th
    sieve: np.ndarray  #: which leading bits a known word's hash may have
    pairs: np.ndarray  #: sorted codes of the word pairs that occur
    shortest: np.ndarray  #: length of the shortest passage that begins with a word
    low: np.ndarray  #: search key of each passage: its words, then zeros
    high: np.ndarray  #: its words, then the largest values
    lengths: np.ndarray
    first_item: np.ndarray  #: passage p is in items[first_item[p]:first_item[p + 1]]
    items: np.ndarray
    names: list[str | None]

    def words(self, hashes: np.ndarray) -> np.ndarray:
        """Numbers of the words; 0 for those that no item has."""
        out = np.zeros(len(hashes), np.int32)
        likely = np.flatnonzero(self.sieve[hashes >> np.uint64(44)])
        at = np.searchsorted(self.vocabulary, hashes[likely])
        at[at == len(self.vocabulary)] = 0
        known = self.vocabulary[at] == hashes[likely]
        out[likely[known]] = at[known] + 1
        return out


def _keys(words: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    return np.ascontiguousarray(words.astype(">u4")).view(f"S{4 * words.shape[1]}").ravel()


def passages(names: list[str | None], texts: list[str | None], window: int) -> Passages | None:
    """Index of all runs of ``window`` words, and of whole items that are shorter."""
    found = split_words(pa.array(texts, pa.large_string()), NOT_ALPHANUMERIC)
    hashes = found.hashes()
    if not len(hashes):
        return None
    vocabulary, words = np.unique(hashes, return_inverse=True)
    words = words.astype(np.int64) + 1
    sieve = np.zeros(1 << 20, bool)
    sieve[vocabulary >> np.uint64(44)] = True
    rows, owner, pairs = [], [], [np.zeros(0, np.int64)]
    for i in range(len(texts)):
        own = words[found.bounds[i]:found.bounds[i + 1]]
        pairs.append(own[:-1] << 32 | own[1:])
        if len(own) >= window:
            rows.append(np.lib.stride_tricks.sliding_window_view(own, window))
        elif len(own):
            rows.append(np.pad(own, (0, window - len(own)))[None])
        owner += [i] * (len(rows[-1]) if len(own) else 0)
    rows = np.concatenate(rows)
    low, first, which = np.unique(_keys(rows), return_index=True, return_inverse=True)
    distinct = rows[first]
    lengths = (distinct > 0).sum(axis=1)
    shortest = np.full(len(vocabulary) + 1, 1 << 30)
    np.minimum.at(shortest, distinct[:, 0], lengths)
    held = np.unique(which.astype(np.int64) << 32 | np.array(owner))
    return Passages(vocabulary, sieve, np.unique(np.concatenate(pairs)), shortest, low,
                    _keys(np.where(distinct > 0, distinct, 0xFFFFFFFF)), lengths,
                    np.searchsorted(held >> 32, np.arange(len(low) + 1)), held & 0xFFFFFFFF, names)


def _occurrences(words: np.ndarray, known: Passages, window: int) -> tuple[np.ndarray, np.ndarray]:
    """All (position, passage) at which a passage of ``known`` stands in ``words``."""
    linked = np.zeros(len(words), bool)
    both = np.flatnonzero((words[:-1] > 0) & (words[1:] > 0))
    codes = words[both].astype(np.int64) << 32 | words[both + 1]
    at = np.minimum(np.searchsorted(known.pairs, codes), max(0, len(known.pairs) - 1))
    linked[both] = known.pairs[at] == codes if len(known.pairs) else False
    gap = np.where(linked, len(words), np.arange(len(words)))
    run = np.minimum.accumulate(gap[::-1])[::-1] - np.arange(len(words)) + 1
    starts = np.flatnonzero((words > 0) & (run >= known.shortest[words]))
    if not len(starts):
        return starts, starts
    padded = np.concatenate([words, np.zeros(window, words.dtype)])
    suffixes = _keys(padded[starts[:, None] + np.arange(window)])
    order = np.argsort(suffixes, kind="stable")
    suffixes = suffixes[order]
    left = np.searchsorted(suffixes, known.low, "left")
    right = np.searchsorted(suffixes, known.high, "right")
    size = np.maximum(right - left, 0)
    passage = np.repeat(np.arange(len(size)), size)
    within = np.arange(len(passage)) - np.repeat(np.cumsum(size) - size, size)
    return starts[order[left[passage] + within]], passage


def _search_shard(texts: pa.Array, old_items: list, old_spans: list, known: Passages | None, window: int) -> list[pa.Array]:
    parts, counts = [], []
    for first, last in text_blocks(texts):
        found = split_words(texts.slice(first, last - first), NOT_ALPHANUMERIC)
        counts.append(np.diff(found.bounds))
        numbers = known.words(found.hashes()) if known else np.zeros(len(found.starts), np.int32)
        parts.append(np.insert(numbers, found.bounds[1:], 0))  # no passage spans two documents
    n_words = np.concatenate([np.zeros(0, np.int64), *counts]).astype(np.int64)
    words = np.concatenate([np.zeros(0, np.int32), *parts])
    begin = np.concatenate([[0], np.cumsum(n_words + 1)])
    change = np.zeros(len(words) + 1, np.int64)
    items = [set(x or ()) for x in old_items]
    for i, spans in enumerate(old_spans):
        for span in spans or ():
            change[begin[i] + span["first"]] += 1
            change[begin[i] + span["first"] + span["words"]] -= 1
    if known and len(words):
        position, passage = _occurrences(words, known, window)
        np.add.at(change, position, 1)
        np.add.at(change, position + known.lengths[passage], -1)
        doc = np.searchsorted(begin, position, "right") - 1
        for pair in np.unique(doc.astype(np.int64) << 32 | passage).tolist():
            p = pair & 0xFFFFFFFF
            items[pair >> 32].update(known.names[k] for k in known.items[known.first_item[p]:known.first_item[p + 1]])
    hit = np.cumsum(change)[:-1] > 0
    edges = np.diff(np.concatenate([[False], hit, [False]]).astype(np.int8))
    starts, ends = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    owner = np.searchsorted(begin, starts, "right") - 1
    spans: list[list[dict]] = [[] for _ in range(len(texts))]
    for i, first, end in zip(owner.tolist(), starts.tolist(), ends.tolist()):
        spans[i].append({"first": first - int(begin[i]), "words": end - first})
    total = np.concatenate([[0], np.cumsum(hit)])
    return [pa.array(n_words), pa.array(total[begin[1:]] - total[begin[:-1]]),
           pa.array([sorted(x - {None}) for x in items], _FOUND.field("items").type),
           pa.array(spans, _FOUND.field("spans").type)]


def _search(batches: Iterator[pa.RecordBatch], known: Passages | None, window: int) -> Iterator[list[pa.Array]]:
    for batch in batches:
        texts, items, spans = (batch.column(name) for name in ("text", "items", "spans"))
        shards = [_search_shard(texts.slice(first, last - first), items.slice(first, last - first).to_pylist(),
                                spans.slice(first, last - first).to_pylist(), known, window)
                  for first, last in text_blocks(texts, SHARD_BYTES)]
        yield ([pa.concat_arrays(column) for column in zip(*shards)] if shards
               else [pa.array([], field.type) for field in _FOUND])


def _blocks(benchmark: DataFrame, block_bytes: int) -> Iterator[tuple[list[str | None], list[str | None]]]:
    names, texts, size = [], [], 0
    rows = benchmark.select(F.col("item_id").cast("string"), F.col("text").cast("string")).distinct()
    for name, text in rows.toLocalIterator():
        names.append(name)
        texts.append(text)
        size += len(text or "")
        if size >= block_bytes:
            yield names, texts
            names, texts, size = [], [], 0
    yield names, texts


def benchmark_matches(docs: DataFrame, benchmark: DataFrame, keep: list[str] | None = None,
                      window: int = WINDOW, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``docs`` (with a column text) and what each row shares with ``benchmark`` (item_id, text).

    Words are runs of digits, letters and bytes beyond ASCII, with A-Z in lower
    case. A passage is ``window`` consecutive words of an item, or a whole item
    that has fewer. New columns: n_words; n_hit, the words inside any passage;
    items, the sorted ids of the items whose passages occur; spans, the
    stretches of hit words (first, words), in order.

    A null text has no words. Items without text match nothing; an item without
    id marks words but is not listed. Items with one id count as one. ``keep``
    names the columns of ``docs`` to return, by default all; columns with the
    names of the new ones are replaced.
    """
    old = [c for c in docs.columns if c.lower() in _FOUND.names]
    found = docs.drop(*old).withColumns({
        "items": F.lit(None).cast("array<string>"),
        "spans": F.lit(None).cast("array<struct<first:bigint,words:bigint>>")})
    shared_dir(docs.sparkSession)
    blocks = _blocks(benchmark, block_bytes)
    block = next(blocks)
    for following in blocks:
        known = passages(*block, window)
        found = add_columns(found, _FOUND, partial(_search, known=known, window=window)).checkpoint()
        block = following
    return add_columns(found, _FOUND, partial(_search, known=passages(*block, window), window=window), keep)


def is_contaminated(share: float = 0.05):
    """Whether at least ``share`` of a row's words are in passages, as a column over ``benchmark_matches``."""
    return (F.col("n_hit") > 0) & (F.col("n_hit") * round(1 / share) >= F.col("n_words"))
