"""Matches of several automata belong to rows, whatever their ids are."""

from __future__ import annotations

import pytest

from ledgerline.llm import decontamination


@pytest.mark.parametrize("automaton_words", [500_000, 10])
def test_null_and_repeated_ids(spark, monkeypatch, automaton_words):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", automaton_words)
    first, second = (" ".join(f"{name}{i}" for i in range(15)) for name in ("first", "second"))
    docs = [(None, first), (None, f"a {second}"), (None, "a b"), (4, first), (4, f"a b c {second}"), (4, None), (5, f"{first} {second}")]
    items = spark.createDataFrame([(1, first), (2, second)], "item_id long, text string")
    found = decontamination.match_benchmark(spark.createDataFrame(docs, "doc_id long, text string"), items).collect()
    expected = [(None, 15, ["1"], 15), (None, 16, ["2"], 15), (None, 2, [], 0), (4, 15, ["1"], 15), (4, 18, ["2"], 15), (4, 0, [], 0), (5, 30, ["1", "2"], 30)]
    assert sorted(((r.doc_id, r.n_words, r.items, r.n_hit) for r in found), key=str) == sorted(expected, key=str)
