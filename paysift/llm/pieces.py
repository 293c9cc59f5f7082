"""Exact tokenization of whole texts from pieces that are encoded once.

The tokenizers split a text at white space before they merge anything, so a text
has the tokens of its pieces in a row. Pieces repeat, so each worker encodes a
piece once and looks it up afterwards. Texts that hold a special token's string
are given to the tokenizer as a whole, since such a string also splits a text.
"""

from __future__ import annotations

import os
import re
from collections.abc import Callable, Iterable
from functools import cache

import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Encoding, Token, Tokenizer

#: Unicode's white space, which Python's own \s exceeds by four control characters.
SPACE = "\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Latin letters up to another ASCII character than an apostrophe, where all tokenizers split.
#: (Not U+0130, whose lower case ends in a combining mark.)
_LETTERS = rf"[A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u012f\u0131-\u024f]++(?=[!-&(-@\[-`{{-~{SPACE}]|\Z)"
#: For byte-level vocabularies, whose tokens hold the space before a word: a word with
#: one space before it; white space up to the last character before a word; the rest.
WITH_SPACES = rf" ?{_LETTERS}| ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+"
#: For vocabularies that drop white space.
WITHOUT_SPACES = rf"{_LETTERS}|[^{SPACE}]+"

CACHE_PIECES = 250_000  #: a worker remembers up to twice as many pieces, about 100 MB


def load_tokenizer(path: str) -> Tokenizer:
    """The tokenizer of a file, without truncation or padding."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCache:
    """What ``value`` gives for each piece of a text, and for whole texts.

    Once ``CACHE_PIECES`` are known, they become the older generation and a new
    one begins; pieces still in use move over, and the rest is forgotten at the
    next change. With ``fold``, for vocabularies without upper case, pieces that
    differ in the case of A-Z are one, and pieces of a-z alone go straight to the
    model, since such a tokenizer neither changes nor divides them.
    """

    def __init__(self, path: str, pattern: str, value: Callable[[Encoding | list[Token]], object], fold: bool = False):
        self.tokenizer = load_tokenizer(path)
        self.find = re.compile(pattern).findall
        self.value = value
        self.fold = fold
        self.known: dict[str, object] = {}
        self.older: dict[str, object] = {}
        special = [re.escape(t.content) for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.special = re.compile("|".join(special)).search if special else lambda text: None

    def encode(self, texts: list[str]) -> list[object]:
        encoded = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [self.value(x) for x in encoded]

    def look_up(self, texts: pa.Array) -> list[Iterable[object]]:
        """The values of each text's pieces, in order; a null text is empty."""
        if len(self.known) > CACHE_PIECES:
            self.known, self.older = {}, self.known
        texts = texts.fill_null("")
        plain = pc.ascii_lower(texts) if self.fold else texts
        pieces = [None if self.special(text) else self.find(text) for text in plain.to_pylist()]
        missing = set().union(*filter(None, pieces)).difference(self.known)
        again = missing & self.older.keys()
        self.known.update((piece, self.older[piece]) for piece in again)
        missing -= again
        if self.fold:
            words = [piece for piece in missing if piece.isascii() and piece.isalpha()]
            self.known.update(zip(words, map(self.value, map(self.tokenizer.model.tokenize, words))))
            missing.difference_update(words)
        missing = list(missing)
        self.known.update(zip(missing, self.encode(missing)))
        get = self.known.__getitem__
        return [self.encode([text.as_py()]) if own is None else map(get, own) for text, own in zip(texts, pieces)]


@cache
def worker_cache(path: str, pattern: str, value: Callable[[Encoding | list[Token]], object], fold: bool = False) -> PieceCache:
    """The cache of this Python worker, which serves one task after another."""
    return PieceCache(path, pattern, value, fold)
