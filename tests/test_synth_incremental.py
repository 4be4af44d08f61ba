"""Synthetic feeds (deterministic, in range, with the right shares) and incremental loads."""

from __future__ import annotations

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.cleaning import clean_sales
from ledgerline.operators.conform import conform_feed
from ledgerline.operators.report import kpi_report
from ledgerline.operators.synth import Catalogue, generate_feed, split_budget, text_date_format
from ledgerline.plans.mart import SalesMart
from tests.helpers import conformed


def test_text_date_format():
    assert text_date_format("d/M/yyyy") == "dd/MM/yyyy"
    assert text_date_format("yyyy-M-d") == "yyyy-MM-dd"


def test_split_budget(spark, sf_small):
    specs = sorted(SalesMart(spark, sf_small).specs.values(), key=lambda s: s.feed_rank)
    assert list(split_budget(15000, specs).values()) == [6750, 5250, 3000]


def test_generated_feed_is_stable_in_range_and_conforms(spark, sf_small):
    mart = SalesMart(spark, sf_small)
    cat = Catalogue.read(mart.table("category_catalog"), mart.table("product_catalog"), mart.table("month_factors"))
    spec = mart.spec("retail_sales")
    a = generate_feed(spark, spec, cat, 4000, seed=7, partitions=1)
    b = generate_feed(spark, spec, cat, 4000, seed=7, partitions=7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    rows = a.collect()
    n = len(rows)
    prices = {c: (lo, hi) for c, _, lo, hi in cat.categories}
    missing = lower = returned = 0
    for r in rows:
        lo, hi = prices[r["product_cat"]]
        assert lo * spec.price_factor - 0.005 <= r["price_each"] <= hi * spec.price_factor + 0.005
        assert spec.qty_min <= r["qty_sold"] <= spec.qty_max
        assert r["item_name"] in cat.products[r["product_cat"]]
        assert r["sales_channel"] in spec.channels and r["payment"] in spec.payments
        assert spec.discount_min <= r["discount"] <= spec.discount_max
        missing += r["total_revenue"] is None
        lower += r["store_region"] == r["store_region"].lower()
        returned += r["returned"]
        if r["total_revenue"] is not None:
            d, m, y = map(int, r["sale_date"].split("/"))
            expected = round(r["price_each"] * r["qty_sold"] * cat.month_factors[m], 2)
            assert abs(r["total_revenue"] - expected) <= 0.0100001
    for count, p in ((missing, 0.02), (lower, 0.03), (returned, spec.return_rate)):
        assert abs(count / n - p) <= 4 * math.sqrt(p * (1 - p) / n)
    conformed = conform_feed(a.select("*", F.lit(1).cast("long").alias("batch_id"), F.lit(1).alias("line_no"),
                                      F.lit(None).cast("timestamp_ntz").alias("loaded_at")), spec)
    assert conformed.where(F.col("date").isNull()).count() == 0


def test_generate_feeds_round_trip(spark, sf_small):
    from ledgerline.plans import synthetic

    rows = {r["feed"]: r for r in synthetic.generate_feeds(spark, sf_small, total=1001, seed=3).collect()}
    assert {f: r["rows"] for f, r in rows.items()} == {"online_orders": 450, "retail_sales": 350, "wholesale_invoices": 201}
    assert rows["online_orders"]["first_id"].endswith("10000") and rows["online_orders"]["last_id"].endswith("10449")
    assert rows["wholesale_invoices"]["last_id"].endswith("30200")
