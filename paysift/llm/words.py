"""Words of whole texts as NumPy arrays, for use inside Spark tasks.

A block of Arrow strings is read as one byte buffer. Word borders come from a
256-entry table of separator bytes, and every word gets a 64-bit hash from
prefix sums of a polynomial over its bytes, so no Python object is made per
word. A-Z count as a-z. Blocks are bounded in bytes, not rows, so a batch of
very long texts needs no more memory than a batch of short ones; a single text
is never split.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: White space bytes: tab to carriage return, and the space.
SPACES = bytes([*range(0x09, 0x0E), 0x20])
#: Every ASCII byte that is neither a digit nor a letter.
NOT_ALPHANUMERIC = bytes(b for b in range(0x80) if not chr(b).isalnum())

BLOCK_BYTES = 1 << 20

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64), np.ones(1, np.uint64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all their bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers_up_to(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers 0..n of the polynomial's base and of its inverse, modulo 2**64."""
    global _powers
    if len(_powers[0]) <= n:
        size = max(n + 1, BLOCK_BYTES + 1)
        made = []
        for base in (_BASE, pow(_BASE, -1, 1 << 64)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            made.append(np.multiply.accumulate(steps))
        _powers = made[0], made[1]
    return _powers


def text_blocks(texts: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int]]:
    """Row ranges of at most ``block_bytes`` of text each; a longer text stands alone."""
    ends = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy(zero_copy_only=False))
    first, done = 0, 0
    while first < len(ends):
        last = max(first + 1, int(np.searchsorted(ends, done + block_bytes, "right")))
        yield first, last
        first, done = last, int(ends[last - 1])


@dataclass
class Words:
    """The words of a block of texts, in order."""

    data: np.ndarray  #: the block's bytes, A-Z lower-cased
    starts: np.ndarray  #: first byte of each word
    ends: np.ndarray  #: byte after each word
    bounds: np.ndarray  #: text i has the words bounds[i] to bounds[i + 1]
    sums: np.ndarray | None = None

    def hashes(self, longest: int | None = None, every: bool = False) -> np.ndarray:
        """A 64-bit hash of each word, or of its first ``longest`` bytes.

        With ``every``, of the ``longest`` bytes from each byte of the block on.
        """
        powers, inverses = _powers_up_to(len(self.data))
        if self.sums is None:
            self.sums = np.zeros(len(self.data) + 1, np.uint64)
            np.cumsum((self.data.astype(np.uint64) + np.uint64(1)) * powers[:len(self.data)],
                      out=self.sums[1:])
        starts = np.arange(len(self.data)) if every else self.starts
        ends = self.ends if longest is None else np.minimum(len(self.data) if every else self.ends, starts + longest)
        return mix((self.sums[ends] - self.sums[starts]) * inverses[starts])


def split_words(texts: pa.Array, separators: bytes = SPACES, lower: bool = True) -> Words:
    """Words of each text: the longest runs of bytes that are not ``separators``.

    A null text has no words, like an empty one. The caller bounds the block,
    see ``text_blocks``.
    """
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    low, high = (int(offsets[0]), int(offsets[-1])) if len(offsets) else (0, 0)
    raw = np.frombuffer(data, np.uint8)[low:high] if high > low else np.zeros(0, np.uint8)
    table = np.ones(256, bool)
    table[np.frombuffer(separators, np.uint8)] = False
    inside = table[raw]
    cuts = offsets - low
    border = np.zeros(len(raw) + 1, bool)
    border[cuts] = True
    after_gap = np.ones(len(raw), bool)
    np.logical_not(inside[:-1], out=after_gap[1:])
    starts = np.flatnonzero(inside & (after_gap | border[:-1]))
    before_gap = np.ones(len(raw), bool)
    np.logical_not(inside[1:], out=before_gap[:-1])
    ends = np.flatnonzero(inside & (before_gap | border[1:])) + 1
    return Words(_LOWER[raw] if lower else raw, starts, ends, np.searchsorted(starts, cuts))
