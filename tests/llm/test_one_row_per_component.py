"""Near-duplicate removal with rows that repeat an id or have none."""

from __future__ import annotations

import tempfile

import corpus_pipeline


def test_null_and_repeated_ids(spark):
    a, b, c = (" ".join(f"{name}{i}" for i in range(40)) for name in "abc")
    docs = [(None, a), (None, b), (1, a), (1, a), (1, a), (2, a), (3, c), (5, b), (5, b)]
    rest = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(docs, "doc_id long, text string"), "")
    assert rest.columns == ["doc_id", "text"]
    assert sorted(map(tuple, rest.collect()), key=str) == sorted([(None, a), (None, b), (1, a), (3, c), (5, b)], key=str)


def test_rows_without_an_id_reach_the_token_store(spark):
    folder = tempfile.mkdtemp(prefix="corpus-ids-")
    texts = [" ".join(f"word{i}x{k}" for k in range(60)) for i in range(30)]
    docs = [(None if i % 3 == 0 else i, t, "web", len(t)) for i, t in enumerate(texts)]
    docs += [docs[1]] * 5
    spark.createDataFrame(docs, "doc_id long, text string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    stored = [r.doc_id for r in corpus_pipeline.run(spark, folder).collect()]
    # A source of its own gets one and a half times its words, at most two copies of a text.
    assert len(stored) == 45
    assert 10 <= stored.count(None) <= 20 and 1 <= stored.count(1) <= 2
