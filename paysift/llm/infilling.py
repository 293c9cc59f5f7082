"""Fill-in-the-middle examples: texts cut in three, with the middle moved to the end.

A block of texts is one row of bytes, divided into fixed blocks. A Fenwick tree
over these blocks holds how many units (characters or words) and how many
characters end in each. All cuts of the texts walk down the tree together, which
gives the block of every cut, and only that block is then searched. So the place
of a cut is found in logarithmic time, however long the text is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from paysift.llm.tables import add_columns
from paysift.llm.words import SPACES, split_words, text_blocks

MARKERS = "<P>", "<S>", "<M>"  #: stand before the prefix, the suffix and the middle
PLAIN, PREFIX_FIRST, SUFFIX_FIRST = "plain", "psm", "spm"
BLOCK = 256  #: bytes of a block of the tree

_COLUMNS = pa.schema([("n_units", pa.int64()), ("form", pa.string()), ("prefix_chars", pa.int64()),
                      ("middle_chars", pa.int64()), ("example", pa.string())])


class BlockTree:
    """Fenwick tree over the fixed blocks of a row of bytes.

    ``marks`` has a row for each kind of thing that is counted, and is true at
    the last byte of each. The first kind are the units to find.
    """

    def __init__(self, marks: np.ndarray):
        blocks = -(-marks.shape[1] // BLOCK)
        self.marks = np.pad(marks, ((0, 0), (0, blocks * BLOCK - marks.shape[1]))).reshape(len(marks), blocks, BLOCK)
        self.size = 1 << max(blocks - 1, 0).bit_length()
        self.sums = np.zeros((len(marks), self.size + 1), np.int64)
        self.sums[:, 1:blocks + 1] = self.marks.sum(axis=2)
        step = 1
        while step < self.size:
            self.sums[:, 2 * step::2 * step] += self.sums[:, step:-step:2 * step]
            step *= 2

    def before(self, byte: np.ndarray) -> np.ndarray:
        """How many things of each kind end before each given byte."""
        node, inside = byte // BLOCK, byte % BLOCK
        here = np.minimum(node, self.marks.shape[1] - 1)
        total = (self.marks[:, here] & (np.arange(BLOCK) < inside[:, None])).sum(axis=2)
        while node.any():
            total += self.sums[:, node]
            node = node & (node - 1)
        return total

    def find(self, rank: np.ndarray) -> np.ndarray:
        """The byte after the unit of each rank, counted from 1."""
        block, rest, step = np.zeros(len(rank), np.int64), rank.copy(), self.size
        while step:
            further = np.minimum(block + step, self.size)
            skip = (block + step <= self.size) & (self.sums[0, further] < rest)
            rest -= np.where(skip, self.sums[0, further], 0)
            block = np.where(skip, further, block)
            step //= 2
        return block * BLOCK + np.argmax(np.cumsum(self.marks[0, block], axis=1) == rest[:, None], axis=1) + 1


def _last_bytes(texts: pa.Array, unit: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The texts' bytes, where each text begins and ends, and the last bytes of units and characters."""
    data = b"".join(texts.cast(pa.binary()).to_pylist())
    raw = np.frombuffer(data, np.uint8)
    bounds = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False))]).astype(np.int64)
    characters = np.append(raw[1:] & 0xC0 != 0x80, np.ones(min(len(raw), 1), bool))
    if unit == "characters":
        return raw, bounds, np.stack([characters, characters])
    words = np.zeros(len(raw), bool)
    words[split_words(texts, SPACES).ends - 1] = True
    return raw, bounds, np.stack([words, characters])


def _draws(doc_ids: list[object], epoch: int) -> np.ndarray:
    """Four numbers below 2**32 for each document, fixed by its id and the epoch."""
    digests = (hashlib.sha256(f"{epoch}:{'' if x is None else x}".encode()).digest()[:16] for x in doc_ids)
    return np.frombuffer(b"".join(digests), ">u4").reshape(-1, 4).astype(np.int64)


def _rearrange(batches: Iterator[pa.RecordBatch], epoch: int, plain: int, suffix_first: int, unit: str,
               markers: tuple[str, str, str]) -> Iterator[list[pa.Array]]:
    prefix_mark, suffix_mark, middle_mark = (m.encode() for m in markers)
    for batch in batches:
        texts = batch.column("text").cast(pa.string()).fill_null("")
        draws = _draws(batch.column("doc_id").to_pylist(), epoch)
        marked = pc.match_substring_regex(texts, "|".join(map(re.escape, markers))).to_numpy(zero_copy_only=False)
        parts: list[list[pa.Array]] = []
        for first, last in text_blocks(texts):
            block, draw = texts.slice(first, last - first), draws[first:last]
            raw, bounds, marks = _last_bytes(block, unit)
            tree = BlockTree(marks) if len(raw) else None
            before = tree.before(bounds) if tree else np.zeros((2, len(bounds)), np.int64)
            units = np.diff(before[0])
            whole = marked[first:last] | (np.diff(bounds) == 0) | (draw[:, 2] % 100 >= 100 - plain)
            cuts = np.sort(draw[:, :2] % (units + 1)[:, None], axis=1).T
            at = np.repeat(bounds[None, :-1], 2, axis=0)
            inner = (cuts > 0) & ~whole
            if inner.any():
                at[inner] = tree.find((before[0, :-1] + cuts)[inner])
                chars = tree.before(at.ravel())[1].reshape(2, -1)
            else:
                chars = np.repeat(before[1:, :-1], 2, axis=0)
            swap = draw[:, 3] % 100 < suffix_first
            data, out = raw.tobytes(), []
            for a, b, c, d, as_is, spm in zip(bounds[:-1].tolist(), *at.tolist(), bounds[1:].tolist(), whole, swap):
                pieces = [prefix_mark, data[a:b], suffix_mark, data[c:d], middle_mark, data[b:c]]
                out.append(data[a:d] if as_is else b"".join(pieces[2:4] + pieces[:2] + pieces[4:] if spm else pieces))
            parts.append([pa.array(units), pa.array(np.where(whole, PLAIN, np.where(swap, SUFFIX_FIRST, PREFIX_FIRST)).tolist(), pa.string()),
                          pa.array(chars[0] - before[1, :-1], mask=whole), pa.array(chars[1] - chars[0], mask=whole),
                          pa.array(out, pa.binary()).cast(pa.string())])
        yield [pa.concat_arrays([part[i] for part in parts]) if parts else pa.array([], field.type)
               for i, field in enumerate(_COLUMNS)]


def fill_in_middle(docs: DataFrame, epoch: int = 1, plain: int = 10, suffix_first: int = 20, unit: str = "characters",
                   markers: tuple[str, str, str] = MARKERS, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (doc_id, text) and a fill-in-the-middle example of each text.

    Two cuts between units (``characters`` or ``words``), drawn from doc_id and
    ``epoch``, divide a text. ``plain`` percent of the texts stay as they are, as do
    empty ones and those that hold a marker; of the others, ``suffix_first``
    percent have the suffix before the prefix (form spm, else psm).
    New columns: n_units, form, prefix_chars and middle_chars (null if plain) and
    ``example``, from which ``original_text`` restores the text. A null text is
    empty; rows with one doc_id are cut at the same shares. ``keep`` names the
    columns to return, by default all; old columns with the new names are replaced.
    """
    if any(m[:1] in other[1:] for m in markers for other in markers):
        raise ValueError("a marker's first character must occur nowhere else in a marker")
    return add_columns(docs, _COLUMNS, partial(_rearrange, epoch=epoch, plain=plain, suffix_first=suffix_first,
                                               unit=unit, markers=markers), keep)


def original_text(example: Column, form: Column, markers: tuple[str, str, str] = MARKERS) -> Column:
    """The text that an example was made of."""
    parts = F.split(example, "|".join(rf"\Q{m}\E" for m in markers))
    return (F.when(form == PLAIN, example)
            .when(form == PREFIX_FIRST, F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
