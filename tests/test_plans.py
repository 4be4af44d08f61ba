"""Physical plan shapes that the jobs rely on at scale."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from ledgerline.operators import kpi as K
from ledgerline.plans.mart import SalesMart


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_dedup_limits_each_id_before_the_shuffle(spark, sf_small):
    text = plan(SalesMart(spark, sf_small).clean.deduped)
    assert "WindowGroupLimit" in text and "Partial" in text


def test_median_lookup_is_broadcast(spark, sf_small):
    text = plan(SalesMart(spark, sf_small).clean.imputed)
    assert "BroadcastHashJoin" in text


def test_kpis_read_only_their_columns_from_the_stored_table(spark, sf_small):
    df = K.quarter_monthly_revenue(SalesMart(spark, sf_small).master)
    text = plan(df)
    schema = [line for line in text.splitlines() if "ReadSchema" in line or "FileScan" in line]
    joined = " ".join(schema)
    assert "product_name" not in joined and "customer_id" not in joined
    assert "PushedFilters" in joined and "quarter" in joined


def test_grouped_kpis_combine_map_side(spark, sf_small):
    text = plan(K.category_performance(SalesMart(spark, sf_small).master))
    assert "HashAggregate" in text and "partial_" in text


def test_partitioned_store_prunes_partitions(spark, sf_small, scratch):
    path = os.path.join(scratch, "by_quarter")
    SalesMart(spark, sf_small).master.write.partitionBy("year", "quarter").parquet(path)
    text = plan(spark.read.parquet(path).where((F.col("year") == 2023) & (F.col("quarter") == 4)))
    assert "PartitionFilters" in text and "quarter" in text
