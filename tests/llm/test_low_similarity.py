"""Links between sets of very different sizes."""

from __future__ import annotations

import pytest

from ledgerline.llm.ngram_join import ngram_jaccard_components
from tests.llm import brute_force


@pytest.mark.parametrize("percent", [50, 70, 80])
def test_every_link_is_found(spark, percent):
    rows = []
    for family, size in enumerate((4, 9, 30, 100, 101, 137)):
        for part in (percent - 2, percent, percent + 3, 100):
            rows.append((len(rows), " ".join(f"w{family}x{i}" for i in range(-(-size * part // 100)))))
    found = ngram_jaccard_components(spark.createDataFrame(rows, "doc_id long, text string"), width=1, percent=percent)
    assert {r[0]: tuple(r[1:]) for r in found.collect()} == brute_force.near_duplicates(rows, 1, percent)
