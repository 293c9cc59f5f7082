"""Periodic runs of words in texts, and the texts without the repetitions.

A run is a stretch of words that repeats itself at least once, such as a line
pasted twenty times. The words of a block of texts are compressed by a Re-Pair
grammar: pairs of neighbouring symbols that occur more than once become a new
symbol each, in rounds, until no pair repeats; what is left of each text is
paired up too, so every border between two words is the middle of one symbol.
A run crosses the middle of the smallest symbol that holds it. So the runs across
a symbol's middle are searched once, at its first place, and moved to all its
other places; a run that a symbol's end cuts off is part of a longer one that a
larger symbol gives.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from paysift.llm.tables import add_columns
from paysift.llm.words import SPACES, Words, mix, split_words, text_blocks

LEAST_WORDS = 12
_PRIME = (1 << 31) - 1
_BASES = 1_103_515_245, 1_664_525_013
_CANDIDATES = 1 << 21  #: compared at a time

_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_COLUMNS = pa.schema([("n_words", pa.int64()), ("runs", pa.list_(_RUN)), ("collapsed", pa.string())])


@dataclass
class Symbols:
    """Places of symbols made of two: words ``start`` to ``end``, the second symbol from ``middle`` on."""

    rule: np.ndarray
    start: np.ndarray
    middle: np.ndarray
    end: np.ndarray


def _peaks(at: np.ndarray, rank: np.ndarray) -> np.ndarray:
    """Which of the positions ``at`` outrank the positions next to them; every other one of equal neighbours."""
    beside = np.diff(at, prepend=-2) == 1
    first = np.flatnonzero(~beside | (np.diff(rank, prepend=-1) != 0))
    value, beside = rank[first], np.append(beside[first], False)
    before, after = np.append(0, value[:-1]) * beside[:-1], np.append(value[1:], 0) * beside[1:]
    sizes = np.diff(first, append=len(at))
    peak = np.repeat((value > before) & (value > after), sizes)
    return np.flatnonzero(peak & ((np.arange(len(at)) - np.repeat(first, sizes)) % 2 == 0))


def grammar(words: np.ndarray, bounds: np.ndarray) -> Symbols:
    """The symbols of a Re-Pair grammar of texts; text i has the words bounds[i] to bounds[i + 1].

    Pairs never cross texts. In a round, a pair is replaced wherever it is more
    frequent than the pairs that overlap it.
    """
    seq = words.copy()
    start, text = np.arange(len(seq)), np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    may_repeat = np.ones(len(seq), bool)
    symbols, rules = int(seq.max(initial=0)) + 1, 0
    made: list[Symbols] = []

    def join(left: np.ndarray, rule: np.ndarray) -> np.ndarray:
        """Note the symbols made of ``left`` and what follows each; mark the places that stay."""
        end = np.append(start, len(words))[left + 2]
        long = end - start[left] >= LEAST_WORDS
        made.append(Symbols(rule[long], start[left][long], start[left + 1][long], end[long]))
        stay = np.ones(len(start), bool)
        stay[left + 1] = False
        return stay

    while True:
        at = np.flatnonzero(may_repeat[:-1] & (text[1:] == text[:-1]))
        _, pair, count = np.unique(seq[at] * symbols + seq[at + 1], return_inverse=True, return_counts=True)
        often = count[pair] > 1
        at, pair = at[often], pair[often]
        if not len(at):
            break
        rank = (count[pair] << 32) + (mix(pair.astype(np.uint64)) >> np.uint64(32)).astype(np.int64)
        best = _peaks(at, rank)
        twice = np.bincount(pair[best], minlength=len(count))[pair[best]] > 1
        may_repeat[:] = False
        may_repeat[at] = True
        may_repeat[at[best[~twice]]] = False
        left, pair = at[best[twice]], pair[best[twice]]
        if not len(left):
            continue
        stay = join(left, rules + pair)
        seq[left] = symbols + pair
        may_repeat[left] = True
        may_repeat[left[left > 0] - 1] = True
        symbols, rules = symbols + len(count), rules + len(count)
        seq, start, text, may_repeat = seq[stay], start[stay], text[stay], may_repeat[stay]
        symbols, seq = _renumbered(symbols, seq)
    while True:
        place = np.arange(len(text)) - np.searchsorted(text, text)
        left = np.flatnonzero((place[:-1] % 2 == 0) & (text[1:] == text[:-1]))
        if not len(left):
            break
        stay = join(left, rules + np.arange(len(left)))
        rules += len(left)
        start, text = start[stay], text[stay]
    return Symbols(*(np.concatenate([getattr(x, name) for x in made] or [np.zeros(0, np.int64)])
                     for name in ("rule", "start", "middle", "end")))


def _renumbered(symbols: int, seq: np.ndarray) -> tuple[int, np.ndarray]:
    """Small numbers for the symbols in use, once a pair of them might not fit into 63 bits."""
    if symbols < 1 << 31:
        return symbols, seq
    used, seq = np.unique(seq, return_inverse=True)
    return len(used), seq


class Extensions:
    """How far two places of a sequence of words agree, by sums of powers modulo a prime."""

    def __init__(self, words: np.ndarray):
        n = len(words)
        self.powers, self.sums = [], []
        for base in _BASES:
            powers = np.ones(n + 1, np.int64)
            done, factor = 1, base % _PRIME
            while done <= n:
                powers[done:2 * done] = powers[:min(done, n + 1 - done)] * factor % _PRIME
                done, factor = 2 * done, factor * factor % _PRIME
            self.powers.append(powers)
            self.sums.append(np.concatenate([[0], np.cumsum((words + 1) * powers[:n] % _PRIME)]))

    def equal(self, a: np.ndarray, b: np.ndarray, length: int) -> np.ndarray:
        """Whether ``length`` words from each ``a`` on equal those from ``b`` (not before ``a``) on."""
        same = np.ones(len(a), bool)
        for powers, sums in zip(self.powers, self.sums):
            one, other = (sums[a + length] - sums[a]) % _PRIME, (sums[b + length] - sums[b]) % _PRIME
            same &= one * powers[b - a] % _PRIME == other
        return same

    def forward(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words from ``a`` and ``b`` on are equal, ``most`` at most."""
        return self._lengths(a, b, most, 1)

    def backward(self, a: np.ndarray, b: np.ndarray, most: np.ndarray) -> np.ndarray:
        """How many words before ``a`` and ``b`` are equal, ``most`` at most."""
        return self._lengths(a, b, most, -1)

    def _lengths(self, a: np.ndarray, b: np.ndarray, most: np.ndarray, way: int) -> np.ndarray:
        found = np.zeros(len(a), np.int64)
        step = 1 << int(most.max(initial=0)).bit_length()
        while step := step >> 1:
            fits = np.flatnonzero(found + step <= most)
            move = found[fits] if way > 0 else -found[fits] - step
            found[fits] += step * self.equal(a[fits] + move, b[fits] + move, step)
        return found


def _near(words: np.ndarray, a: np.ndarray, b: np.ndarray, low: np.ndarray, high: np.ndarray) -> np.ndarray:
    """Whether at least half of ``LEAST_WORDS`` words in a row are equal around ``a`` and ``b``."""
    total = np.zeros(len(a), np.int64)
    for way in (1, -1):
        going = np.ones(len(a), bool)
        for step in range(LEAST_WORDS // 2):
            move = step if way > 0 else -step - 1
            going &= (b + move < high) & (a + move >= low)
            going[going] = words[a[going] + move] == words[b[going] + move]
            total += going
    return total >= LEAST_WORDS // 2


def _across(words: np.ndarray, bounds: np.ndarray, symbols: Symbols) -> tuple[np.ndarray, ...]:
    """Runs that cross the middles of the given symbols: symbol, start, end, period.

    Two places a period apart agree in at least 6 words around the middle, and so
    in the 3 words before or after it. Such places come from the sorted word triples.
    """
    n = len(words)
    triples = np.arange(n, dtype=np.uint64)  # what no three words start is unlike all else
    whole = np.arange(n) + 3 <= np.repeat(bounds[1:], np.diff(bounds))
    at = np.flatnonzero(whole)
    first, second, third = (words[at + i].astype(np.uint64) for i in range(3))
    triples[at] = mix(first + mix(second + mix(third + np.uint64(1))))
    order = np.argsort(triples, kind="stable")
    new = np.diff(triples[order], prepend=triples[order[:1]]) != 0
    group = np.empty(n, np.int64)
    group[order] = np.cumsum(new)
    keys = group[order] * n + order
    often = np.bincount(group)[group] > 1
    extensions = None
    found = []
    for shift in (0, -3):
        anchor = symbols.middle + shift
        ok = np.flatnonzero((anchor >= symbols.start) & (anchor + 3 <= symbols.end))
        ok = ok[often[anchor[ok]]]
        anchor = anchor[ok]
        first = np.searchsorted(keys, group[anchor] * n + symbols.start[ok])
        count = np.searchsorted(keys, group[anchor] * n + symbols.end[ok] - 2) - first
        ok, anchor, first, count = (x[count > 1] for x in (ok, anchor, first, count))
        total = np.cumsum(count)
        done = 0
        while done < len(ok):
            before = total[done - 1] if done else 0
            last = max(done + 1, int(np.searchsorted(total, before + _CANDIDATES, "right")))
            sizes = count[done:last]
            of = np.repeat(np.arange(done, last), sizes)
            other = order[first[of] + np.arange(len(of)) - np.repeat(np.cumsum(sizes) - sizes, sizes)]
            a, b = np.minimum(anchor[of], other), np.maximum(anchor[of], other)
            of = ok[of]
            keep = np.flatnonzero(a < b)
            keep = keep[_near(words, a[keep], b[keep], symbols.start[of[keep]], symbols.end[of[keep]])]
            a, b, of, done = a[keep], b[keep], of[keep], last
            if not len(of):
                continue
            extensions = extensions or Extensions(words)
            after = extensions.forward(a, b, symbols.end[of] - b)
            prior = extensions.backward(a, b, a - symbols.start[of])
            period = b - a
            run = after + prior >= np.maximum(period, LEAST_WORDS - period)
            found.append(_shortest(of[run], (a - prior)[run], (b + after)[run], period[run]))
    if not found:
        return (np.zeros(0, np.int64),) * 4
    return _shortest(*(np.concatenate(x) for x in zip(*found)))


def _shortest(of: np.ndarray, start: np.ndarray, end: np.ndarray, period: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each stretch once, with its smallest period."""
    order = np.lexsort((period, end, start, of))
    of, start, end, period = (x[order] for x in (of, start, end, period))
    new = np.ones(len(of), bool)
    new[1:] = (np.diff(of) != 0) | (np.diff(start) != 0) | (np.diff(end) != 0)
    return of[new], start[new], end[new], period[new]


def find_runs(words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and smallest period of every run of at least ``LEAST_WORDS`` words and two periods.

    ``words`` holds a hash of each word of several texts. Runs come in order of
    start, then period, and are as long as their text allows.
    """
    words = np.unique(words, return_inverse=True)[1].astype(np.int64)
    symbols = grammar(words, bounds)
    rules, first, places = np.unique(symbols.rule, return_index=True, return_counts=True)
    of, start, end, period = _across(words, bounds, Symbols(
        rules, symbols.start[first], symbols.middle[first], symbols.end[first]))
    # The places of a rule stand in a row once sorted; a run moves to each of them.
    order = np.argsort(symbols.rule, kind="stable")
    copies = places[of]
    run = np.repeat(np.arange(len(of)), copies)
    place = order[(np.cumsum(places) - places)[of[run]] + np.arange(len(run)) - np.repeat(np.cumsum(copies) - copies, copies)]
    move = symbols.start[place] - symbols.start[first[of[run]]]
    _, start, end, period = _shortest(np.zeros(len(run), np.int64), start[run] + move, end[run] + move, period[run])
    # Of stretches with one period, those inside another were cut off by a symbol's end.
    order = np.lexsort((-end, start, period))
    start, end, period = start[order], end[order], period[order]
    reach = end + np.cumsum(np.diff(period, prepend=0) != 0) * (len(words) + 1)
    longest = np.ones(len(reach), bool)
    longest[1:] = reach[1:] > np.maximum.accumulate(reach)[:-1]
    start, end, period = start[longest], end[longest], period[longest]
    order = np.lexsort((period, start))
    return start[order], end[order], period[order]


def _kept_text(words: Words, kept: np.ndarray) -> pa.Array:
    """The kept words of each text, joined by one space."""
    data = words.data.copy()
    starts, ends = words.starts[kept], words.ends[kept]
    text = np.searchsorted(words.bounds, np.flatnonzero(kept), "right")
    later = starts[1:][text[1:] == text[:-1]] - 1  # a separator of the same text
    data[later] = 0x20
    edges = np.zeros(len(data) + 1, np.int8)
    edges[starts] += 1
    edges[ends] -= 1
    inside = np.cumsum(edges[:-1], dtype=np.int8).astype(bool)
    inside[later] = True
    sizes = np.bincount(text - 1, weights=ends - starts, minlength=len(words.bounds) - 1).astype(np.int64)
    sizes += np.maximum(np.bincount(text - 1, minlength=len(sizes)) - 1, 0)
    offsets = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data[inside])]
    return pa.Array.from_buffers(pa.large_string(), len(sizes), buffers).cast(pa.string())


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.Array]]:
    for batch in batches:
        texts = batch.column("text").cast(pa.string())
        parts: list[list[pa.Array]] = []
        for first, last in text_blocks(texts):
            words = split_words(texts.slice(first, last - first), SPACES, lower=False)
            start, end, period = find_runs(words.hashes(), words.bounds)
            n = len(words.starts) + 1
            repeated = np.cumsum(np.bincount(start + period, minlength=n) - np.bincount(end, minlength=n))[:-1] > 0
            text = np.searchsorted(words.bounds, start, "right") - 1
            runs = pa.StructArray.from_arrays([pa.array(start - words.bounds[text]), pa.array(end - start), pa.array(period)],
                                              fields=list(_RUN))
            offsets = np.searchsorted(start, words.bounds).astype(np.int32)
            parts.append([pa.array(np.diff(words.bounds)), pa.ListArray.from_arrays(pa.array(offsets), runs),
                          _kept_text(words, ~repeated)])
        yield [pa.concat_arrays([part[i] for part in parts]) if parts else pa.array([], field.type)
               for i, field in enumerate(_COLUMNS)]


def collapse_repetition(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` (with a column text) and the periodic runs of each text.

    New columns: n_words; ``runs``, an array of start (in words, from 0), length
    and period, by start and period; ``collapsed``, the text without the words that
    repeat the first period of a run, its other words joined by one space. Words
    are separated by white space, and case counts. A null text has no words, no
    runs and an empty ``collapsed``. ``keep`` names the columns to return, by
    default all; old columns with the new names are replaced.
    """
    return add_columns(docs, _COLUMNS, _collapse, keep)
