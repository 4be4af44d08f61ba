"""Benchmark text is cut out of documents that stay."""

from __future__ import annotations

from ledgerline.llm import decontamination

ITEM = " ".join(f"é{i}" for i in range(20))
OTHER = " ".join(f"other{i}" for i in range(15))
PLAIN = " ".join(f"plain{i}" for i in range(900))


def _removed(spark, texts):
    docs = spark.createDataFrame([(None, t, 5) for t in texts], "doc_id long, text string, n_chars int")
    items = spark.createDataFrame([(1, ITEM), (2, OTHER)], "item_id long, text string")
    rows = decontamination.remove_benchmark_text(docs, items, length_col="n_chars").collect()
    return sorted(((r.text, r.n_chars) for r in rows), key=str)


def test_spans_are_cut_and_other_rows_stay(spark):
    cut = f"{PLAIN} ().\n{PLAIN}"
    assert _removed(spark, [f"{PLAIN} ({ITEM}).\n{PLAIN}", PLAIN, None, "", f"{ITEM} x"]) == sorted([(cut, len(cut)), (PLAIN, 5), (None, 5), ("", 5)], key=str)


def test_text_that_a_cut_joins_is_cut_too(spark):
    words = ITEM.split()
    split = f"{PLAIN} {' '.join(words[:10])} {OTHER} {' '.join(words[10:])} {PLAIN}"
    assert _removed(spark, [split]) == [(f"{PLAIN}  {PLAIN}", len(PLAIN) * 2 + 2)]


def test_spans_of_several_automata(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "AUTOMATON_WORDS", 10)
    assert _removed(spark, [f"{PLAIN} {ITEM} {OTHER}", PLAIN]) == sorted([(f"{PLAIN} ", len(PLAIN) + 1), (PLAIN, 5)], key=str)
