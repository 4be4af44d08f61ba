"""Unlike texts that share passages aren't compared with each other."""

from __future__ import annotations

import random

from ledgerline.llm import ngram_join
from tests.llm import brute_force


def test_families_stay_small(spark, monkeypatch):
    def unexpected(*_):
        raise AssertionError("unlike texts form a family of several blocks")

    monkeypatch.setattr(ngram_join, "BLOCK_DOCUMENTS", 20)
    monkeypatch.setattr(ngram_join, "split_by_rare_grams", unexpected)
    rng = random.Random(5)
    passages = [" ".join(f"p{i}w{k}" for k in range(25)) for i in range(12)]
    texts = [" ".join([*rng.sample(passages, 2), *(f"d{i}w{k}" for k in range(150))]) for i in range(150)]
    texts += [t.replace("w70 ", "w70 changed ") for t in texts[:10]]
    rows = list(enumerate(texts))
    found = ngram_join.ngram_jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), width=5, percent=80)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == brute_force.near_duplicates(rows, 5, 80)
