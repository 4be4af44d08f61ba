"""The n-gram join where families are wider than a block and hang together by shared passages."""

from __future__ import annotations

import random

import pytest

from ledgerline.llm import ngram_join
from tests.llm import brute_force


@pytest.mark.parametrize("width,percent", [(3, 80), (5, 80), (3, 90)])
def test_equals_brute_force(spark, monkeypatch, width, percent):
    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 6)
    rng = random.Random(width * percent)
    passages = [[f"p{i}w{k}" for k in range(40)] for i in range(3)]
    texts = [None, "", "one two"]
    for i in range(60):
        own = [f"d{i}w{k}" for k in range(rng.choice([4, 9, 20, 60]))]
        texts.append(" ".join(own + rng.choice(passages) + rng.choice(passages)))
    for i in range(12):
        words = texts[10].split()
        for _ in range(rng.randrange(6)):
            words[rng.randrange(len(words))] = f"new{i}"
        texts.append(" ".join(words))
    rows = [(i + 1, t) for i, t in enumerate(texts)]
    found = ngram_join.ngram_jaccard_components(spark.createDataFrame(rows + [rows[5], rows[66]], "doc_id long, text string"), width=width, percent=percent)
    got = {r[0]: tuple(r[1:]) for r in found.collect()}
    assert {k: v[:2] for k, v in got.items()} == {k: v[:2] for k, v in brute_force.near_duplicates(rows, width, percent).items()}
