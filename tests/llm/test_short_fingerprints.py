"""Fingerprints of short texts follow an edit."""

from __future__ import annotations

import random

from ledgerline.llm.winnowing import likeness, winnow


def test_short_texts_share_hashes_with_their_edited_form():
    rng = random.Random(5)
    letters = "abcdefghijklmnopqrstuvwxyz "
    for size in range(36, 150):
        text, other = ("".join(rng.choice(letters) for _ in range(size)) for _ in range(2))
        edited = text[: size - size // 3] + other[: size // 3]
        assert likeness(winnow(text.encode()), winnow(edited.encode())) > 0
