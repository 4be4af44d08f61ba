"""Encoding with public tokenizer files, word by word and with the words' codes kept.

Encoding a text costs far more than looking up its words, and most words of a
corpus recur. Both encoders here therefore cut texts only where the tokenizer
itself always ends a token, encode each distinct piece once with the
``tokenizers`` library and keep the result in the Python worker. The kept
pieces are bounded in number; texts where no safe cut is known go to the
library whole, so results always equal its results.
"""

from __future__ import annotations

import os
import re
from array import array
from functools import lru_cache

import regex

# Pieces kept per Python worker, in each of two generations.
KEPT_PIECES = 400_000

# Blanks in a row are one token, but the last one goes with the word after it.
_BLANK_RUN = re.compile(r"([ \t\n\r]+(?=[ \t\n\r]\S)|[ \t\n\r]+\Z)")
_BLANK_PAIRS = ["  ", "\n\n", " \n", "\n ", "\t", "\r"]
# Rare kinds of white space, and where they stand next to other white space.
_RARE_BLANKS = [chr(c) for c in range(0x3001) if chr(c).isspace() and chr(c) not in " \t\n\r"]
_MIXED_RUN = re.compile(r"[^\S \t\n\r]\s|\s[^\S \t\n\r]")
# Characters that every Unicode version classes alike and that normalisation leaves as they are.
_PLAIN = re.compile("[\n\x20-\x7e\u00a1-\u00ac\u00ae-\u012f\u0131-\u024f]*")
_CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"


def _load(path: str):
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _byte_letters() -> list[str]:
    """The letter that stands for each byte in byte-level vocabularies: printable Latin-1 as it is, the others from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_LETTERS = dict(enumerate(_byte_letters()))
# A word of Latin letters, perhaps after a blank, then ASCII signs.
_WORD = re.compile("( ?[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff]+)([!-/:-@[-`{-~]*)")


class _Kept(dict):
    """Results by piece. A missing one is computed; when the newer generation is full it becomes the older one."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute
        self.older: dict = {}

    def __missing__(self, piece: str):
        if len(self) >= KEPT_PIECES:
            self.older = dict(self)
            self.clear()
        value = self.older.get(piece)
        if value is None:
            value = self.compute(piece)
        self[piece] = value
        return value


class _Encoder:
    """Runs a file's own model on the tokens' stretches; anything unusual goes through the whole tokenizer."""

    pattern: str

    def __init__(self, path: str):
        self.tokenizer = _load(path)
        self.model = self.tokenizer.model
        self.added = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.stretches = regex.compile(self.pattern).findall
        self.signs = _Kept(self.stretch)

    def whole(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def stretch(self, text: str) -> list[int]:
        """Ids of a stretch that the pattern keeps whole."""
        text = text.replace(" ", _LETTERS[32]).replace("\n", _LETTERS[10]) if text.isascii() else text.encode().decode("latin-1").translate(_LETTERS)
        return [t.id for t in self.model.tokenize(text)]

    def piece(self, text: str) -> list[int]:
        if word := _WORD.fullmatch(text):
            letters, signs = word.groups()
            return self.stretch(letters) + self.signs[signs] if signs else self.stretch(letters)
        if not _PLAIN.fullmatch(text) or any(t in text for t in self.added):
            return self.whole(text)
        return [i for s in self.stretches(text) for i in self.stretch(s)]


class BytePairEncoder(_Encoder):
    """Ids of a byte-level BPE file whose pattern puts a single blank in front of its word."""

    pattern = _CONTRACTIONS + r"| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, path: str):
        super().__init__(path)
        self.after_blank = _Kept(lambda piece: array("I", self.piece(piece if piece[:1] == "\n" else " " + piece)).tobytes())
        self.blanks = _Kept(lambda run: array("I", self.whole(run)).tobytes())

    def encode(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit integers."""
        if (any(b in text for b in _RARE_BLANKS) and _MIXED_RUN.search(text)) or any(t in text for t in self.added):
            return array("I", self.whole(text)).tobytes()
        out = []
        for i, part in enumerate(_BLANK_RUN.split(text) if any(b in text for b in _BLANK_PAIRS) else [text]):
            if i % 2:
                out.append(self.blanks[part])
                continue
            # A single line break between words is a token of its own; it stays with the word after it.
            first, *rest = part.replace("\n", " \n").split(" ")
            if first:
                out.append(array("I", self.whole(first)).tobytes())
            out += map(self.after_blank.__getitem__, rest)
        return b"".join(out)


class WordTokenCounter(_Encoder):
    """Token counts of a lower-casing BPE file whose tokens never hold white space."""

    pattern = _CONTRACTIONS + r"|\p{L}+|\p{N}|[^\s\p{L}\p{N}]+"

    def __init__(self, path: str):
        super().__init__(path)
        self.counts = _Kept(lambda piece: len(self.piece(piece)))

    def piece(self, text: str) -> list[int]:
        return super().piece(text.lower() if _PLAIN.fullmatch(text) and not any(t in text for t in self.added) else text)

    def count(self, text: str) -> int:
        return sum(map(self.counts.__getitem__, text.replace("\n", " ").split(" ")))


@lru_cache(maxsize=2)
def byte_pair_encoder(path: str) -> BytePairEncoder:
    """The worker's encoder for a file, with what it has kept."""
    return BytePairEncoder(path)


@lru_cache(maxsize=2)
def word_token_counter(path: str) -> WordTokenCounter:
    """The worker's counter for a file, with what it has kept."""
    return WordTokenCounter(path)
