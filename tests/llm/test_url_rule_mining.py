"""Rules mined from labelled URL tokens, against all combinations, and with long paths."""

from __future__ import annotations

import random
from itertools import combinations

from ledgerline.llm.url_rules import mine_rules

SCHEMA = "tokens array<string>, bad boolean"


def every_rule(rows, min_pages, min_confidence):
    found = {}
    for size in range(1, 6):
        for parts in combinations("abcdef", size):
            labels = [bad for tokens, bad in rows if set(parts) <= set(tokens)]
            if sum(labels) >= min_pages and sum(labels) / len(labels) >= min_confidence:
                found[parts] = sum(labels) / len(labels)
    surer = lambda rule: any(found.get(part, 0) >= found[rule] for part in combinations(rule, len(rule) - 1))
    return {rule: round(sure, 9) for rule, sure in found.items() if not surer(rule)}


def test_mined_rules_equal_all_combinations(spark):
    rng, rows = random.Random(3), []
    for _ in range(80):
        tokens = {t for t in "abde" if rng.random() < 0.5}
        # "c" goes with "b" and "f" with "e" in every row.
        tokens |= {twin for twin, of in (("c", "b"), ("f", "e")) if of in tokens}
        rows.append((sorted(tokens), rng.random() < (0.9 if {"a", "b"} <= tokens else 0.4)))
    got = mine_rules(spark.createDataFrame(rows, SCHEMA), min_pages=5, min_support=1.0, min_confidence=0.6).collect()
    want = every_rule(rows, 5, 0.6)
    assert len(got) == len(want) and any(len(rule) > 1 for rule in want)
    assert {tuple(r["antecedent"]): round(r["confidence"], 9) for r in got} == want


def test_long_paths_in_common_end_soon(spark):
    path = [f"path=word{i:02d}" for i in range(40)]
    rows = [(path, True)] * 12 + [([f"path=other{i}"], False) for i in range(50)] + [([], True), ([], False)]
    got = mine_rules(spark.createDataFrame(rows, SCHEMA)).collect()
    assert sorted(r["antecedent"] for r in got) == [[word] for word in path]


def test_no_labelled_urls_give_no_rules(spark):
    assert mine_rules(spark.createDataFrame([], SCHEMA)).isEmpty()
