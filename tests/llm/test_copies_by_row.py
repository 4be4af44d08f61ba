"""Copies that a mix takes of rows that repeat an id or have none."""

from __future__ import annotations

from collections import Counter

from ledgerline.llm import mixing


def test_each_row_has_its_own_copies(spark):
    docs = [(1, "web", "same text here")] * 40 + [(None, "web", f"text number {i}") for i in range(30)] + [(2, None, "a b"), (2, "book", "c d"), (2, "book", "e f g"), (3, "book", "h"), (4, "web", None), (4, "web", None)]
    frame = spark.createDataFrame(docs, "doc_id long, source string, text string")
    mix = mixing.mix_sources(frame, [3.0, 1.0, 2.0])
    wanted = Counter()
    for r in mix.collect():
        wanted[r.doc_id, r.source, r["size"]] += r.copies
    rows = mixing.repeat_documents(frame, mix).collect()
    got = Counter((r.doc_id, r.source, len((r.text or "").split())) for r in rows)
    assert got == +wanted
    most = Counter(docs)
    assert all(n <= 2 * most[row] for row, n in Counter(map(tuple, rows)).items())
