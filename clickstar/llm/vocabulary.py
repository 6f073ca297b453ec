"""Encodings of words remembered from a tokenizer library, so that each is computed once per worker.

Subword tokenizers cut a text into pieces before they look up tokens, and no
token crosses such a cut.  Encoding piece by piece therefore gives the same ids
as encoding the text, while common words are looked up instead of encoded.
"""

from __future__ import annotations

import re
from codecs import charmap_decode
from collections.abc import Callable, Iterable
from typing import Any

from tokenizers import Tokenizer

# Bounds a worker's memory: pieces of a generation, two of which are kept, and the longest piece worth keeping.
MAX_PIECES = 300_000
MAX_PIECE = 64


class Remembered(dict):
    """A dictionary that fills itself from ``encode``.

    A full one starts a new generation and looks in the one before as well, so
    pieces in use are never forgotten.
    """

    def __init__(self, encode: Callable):
        super().__init__()
        self.encode = encode
        self.older: dict = {}

    def __missing__(self, piece):
        value = self.older.get(piece)
        if value is None:
            value = self.encode(piece)
        if len(piece) <= MAX_PIECE:
            if len(self) >= MAX_PIECES:
                self.older = dict(self)
                self.clear()
            self[piece] = value
        return value


class RememberedBatches:
    """Values of the pieces of whole batches, in two generations like ``Remembered``.

    ``encode`` maps a list of new pieces to their values, none of them None.
    A generation holds about ``size`` pieces, by default ``MAX_PIECES``.
    """

    def __init__(self, encode: Callable[[list[str]], Iterable], size: int | None = None):
        self.encode, self.size = encode, size
        self.recent: dict[str, Any] = {}
        self.older: dict[str, Any] = {}

    def of(self, pieces: set[str]) -> dict[str, Any]:
        """The values of all ``pieces``, in a dictionary of the caller's own."""
        recent, older = self.recent.get, self.older.get
        found = {p: recent(p) or older(p) for p in pieces}
        fresh = [p for p, value in found.items() if value is None]
        found.update(zip(fresh, self.encode(fresh)))
        if len(self.recent) >= (self.size or MAX_PIECES):
            self.older, self.recent = self.recent, {}
        self.recent.update((p, value) for p, value in found.items() if len(p) <= MAX_PIECE)
        return found


# Marks that byte-level tokenizers cut off behind a word; an apostrophe may begin a contraction.
MARKS = "".join(chr(c) for c in range(33, 127) if not chr(c).isalnum() and chr(c) != "'")
_LATIN = re.compile("[A-Za-zÀ-ÖØ-öø-ÿ]+")


def byte_letters() -> str:
    """How byte-level vocabularies write bytes: visible ones as themselves, the others from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = iter(range(256, 512))
    return "".join(chr(b if b in visible else next(hidden)) for b in range(256))


class WordPieces:
    """What a byte-level BPE tokenizer makes of one piece of text.

    Plain words and the marks behind them are looked up apart, so a word is
    tokenized once whatever follows it; all else goes through the whole tokenizer.
    """

    def __init__(self, tokenizer: Tokenizer, whole: Callable, part: Callable, lowered: bool = False):
        """``whole`` maps a text and ``part`` the model's tokens to a value; values of parts add up."""
        letters, model = byte_letters(), tokenizer.model
        self.whole, self.lowered = whole, lowered
        self.parts = Remembered(lambda p: part(model.tokenize(charmap_decode(p.encode(), "strict", letters)[0])))

    def __call__(self, piece: str):
        word = piece.rstrip(MARKS)
        letters = word[1:] if word[:1] == " " else word
        if not letters.isalpha() or not (letters.isascii() or _LATIN.fullmatch(letters)):
            return self.whole(piece)
        value = self.parts[word.lower() if self.lowered else word]
        return value + self.parts[piece[len(word) :]] if len(word) < len(piece) else value
