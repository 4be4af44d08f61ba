"""Kept pieces give the library's ids however words are spaced."""

from __future__ import annotations

import random
from array import array

from ledgerline.llm.queries import tokenizer_file
from ledgerline.llm.tokenizing import BytePairEncoder


def test_ids_equal_the_library():
    encoder = BytePairEncoder(tokenizer_file("byte_bpe_50k.json"))
    rng = random.Random(8)
    parts = [" ", " ", " ", "\n", "\n", "\t", "\r\n", " ", " ", "\x1c", "\x0b", "\x85", "word", "it's", "don", "'t", "é", "😀", "12", "...", "!", "<|endoftext|>", "_", "İ"]
    for size in (1, 2, 3, 5, 9, 40):
        for _ in range(1500):
            text = "".join(rng.choice(parts[: rng.choice([6, 7, 24])] + parts[12:16]) for _ in range(size))
            assert encoder.encode(text) == array("I", encoder.whole(text)).tobytes(), repr(text)
