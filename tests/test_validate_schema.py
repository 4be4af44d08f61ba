"""Feed schema validation on a copy of the small tables with a dropped and a retyped column."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.plans import loading

COPIED = ["feed_specs", "feed_columns", "retail_sales", "wholesale_invoices"]


def test_missing_and_retyped_columns_fail(spark, data_dir, scratch):
    src = os.path.join(data_dir, "sf0.001")
    for t in COPIED:
        spark.read.parquet(f"{src}/{t}.parquet").write.parquet(f"{scratch}/{t}.parquet")
    online = spark.read.parquet(f"{src}/online_orders.parquet")
    broken = online.drop("payment_method").withColumn("quantity", F.col("quantity").cast("string")).withColumn("note", F.lit("x"))
    broken.write.parquet(f"{scratch}/online_orders.parquet")
    rows = {(r["feed"], r["source_column"]): r for r in loading.validate_feed_schema(spark, scratch).collect()}
    pay = rows[("online_orders", "payment_method")]
    assert (pay["present"], pay["type_ok"], pay["passed"]) == (False, False, False)
    qty = rows[("online_orders", "quantity")]
    assert (qty["present"], qty["type_ok"], qty["passed"]) == (True, False, False)
    assert all(r["extra_columns"] == 1 for (feed, _), r in rows.items() if feed == "online_orders")
    assert all(r["passed"] and r["extra_columns"] == 0 for (feed, _), r in rows.items() if feed != "online_orders")
