"""Random strings of one case, and allowed strings inside random ones. All keys here are made up for the test."""

from __future__ import annotations

import random

from ledgerline.llm.secret_scan import scan_secrets

LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz0123456789", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567"


def _spans(spark, texts):
    rows = scan_secrets(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    return [[(s.start, s.end, s.kind) for s in r.spans] for r in sorted(rows)]


def test_keys_of_one_case_are_found(spark):
    rng = random.Random(4)
    keys = ["".join(rng.choice(letters) for _ in range(size)) for letters in (LOWER, UPPER) for size in (32, 40) for _ in range(50)]
    found = _spans(spark, [f"key={k} end" for k in keys])
    assert sum(bool(f) for f in found) >= 0.98 * len(keys)
    assert all(len(f) <= 1 for f in found)


def test_only_whole_paths_are_allowed(spark):
    key = "q7Rz2LmX9vKp4TsW8bNc3HdY6fGj1QaE"
    path = "usr/local/share/Documents/python3/site-packages/numpy/2024"
    key_found, path_found = _spans(spark, [f"{key}ab_cd-ef_{key}", path])
    assert key_found and not path_found
