"""Rows with a key of their own are told apart from rows that may share it."""

from __future__ import annotations

from ledgerline.operators.repeats import split_repeated, with_listed_keys


def test_only_repeated_keys_are_compared(spark):
    keys = [f"T{i}" for i in range(500)] + ["T7", "T7", "T499", None, None]
    rows = spark.createDataFrame(list(enumerate(keys)), "n int, id string")
    once, others = ([tuple(r) for r in part.collect()] for part in split_repeated(rows, "id"))
    assert sorted(once + others) == list(enumerate(keys))
    assert {k for _, k in others} == {"T7", "T499", None}


def test_single_missing_key_is_kept(spark):
    once, others = split_repeated(spark.createDataFrame([(None,), ("a",)], "id string"), "id")
    assert {r["id"] for r in once.collect()} == {None, "a"} and others.count() == 0


def test_rows_with_listed_keys(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None), (3, "b"), (4, "a")], "n int, id string")
    for wanted, found in ((["a", "a", None], {1, 2, 4}), (["c"], set())):
        keys = spark.createDataFrame([(k,) for k in wanted], "id string")
        assert sorted(r["n"] for r in with_listed_keys(rows, keys, "id").collect()) == sorted(found)
