"""Reading a token store leaves its codes where they are."""

from __future__ import annotations

import numpy as np

from ledgerline.llm import token_store


def test_codes_are_not_shuffled(spark, scratch):
    rng = np.random.default_rng(3)
    ids = [rng.integers(0, 50_000, 20_000, np.uint32) for _ in range(6)]
    blocks = [(i // 3, i % 3, [i], [len(x)], token_store.pack_codes(x)) for i, x in enumerate(ids)]
    spark.createDataFrame(blocks, token_store.BLOCK_COLUMNS).write.parquet(f"{scratch}/store")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "30000")
    try:
        read = token_store.read_token_store(spark, f"{scratch}/store")
        plan = read._jdf.queryExecution().executedPlan().toString()
        rows = sorted(map(tuple, read.select("doc_id", "start", "n_tokens").collect()))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "Exchange hashpartitioning" not in plan
    assert rows == [(i, 20_000 * i, 20_000) for i in range(6)]
