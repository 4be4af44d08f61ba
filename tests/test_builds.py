"""Jobs over stored builds: dashboards and gate on what an earlier run published, and sums that stand for sales."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import dashboard as D
from ledgerline.operators.cleaning import impute_group_median
from ledgerline.operators.stats import q4_tests
from ledgerline.operators.sums import SUMS_SCHEMA, fill_sums, sales_sums, summed_q4_tests
from ledgerline.plans import builds, dashboards, quality, synthetic
from ledgerline.plans.mart import SalesMart
from tests.helpers import master


def test_dashboards_and_gate_read_the_published_build(spark, sf_small, scratch, monkeypatch):
    built = builds.store_master(spark, sf_small, scratch)

    def build_again(*_):
        raise AssertionError("a published build is read, not built")

    monkeypatch.setattr(builds, "write_mart", build_again)
    monkeypatch.setattr(dashboards, "work_dir", lambda *_: f"{scratch}/out")
    rows = {r["table"]: r["rows"] for r in dashboards.dashboard_refresh(spark, "/no/feeds", scratch).collect()}
    assert len(rows) == 8 and rows["kpi_cards"] == 8 and rows["quarterly"] == 4
    sales = built.master(spark)
    for name, table in dashboards.DASHBOARDS.items():
        assert spark.read.parquet(f"{scratch}/out/{name}").collect() == table(sales).collect(), name
    gate = quality.quality_gate_report(spark, "/no/feeds", scratch).collect()
    assert len(gate) == 7 and gate[0]["observed"] == sales.count()


def test_a_folder_without_a_build_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        dashboards.dashboard_refresh(spark, "/no/feeds", scratch)


def test_sums_have_their_schema_and_give_the_same_tests(spark, sf_small):
    sums = sales_sums(SalesMart(spark, sf_small).master)
    assert [(f.name, f.dataType) for f in sums.schema] == [(f.name, f.dataType) for f in SUMS_SCHEMA]
    assert summed_q4_tests(sums).first() == q4_tests(SalesMart(spark, sf_small).master).first()


@pytest.mark.parametrize("revenues", [[0.1] * 7, [0.1, None, None, 0.1], [5.0], [None], [0.1, 0.1, 0.3, 0.7]])
def test_sums_of_few_or_equal_revenues(spark, revenues):
    rows = [{"revenue": r, "date": dt.date(2023, 1 + 3 * (i % 4), 1), "region": f"R{i % 3}"} for i, r in enumerate(revenues)]
    sales = master(spark, rows)
    assert summed_q4_tests(sales_sums(sales)).first() == q4_tests(sales).first()


def test_filled_sums_equal_sums_of_filled_sales(spark):
    rows = [{"category": c, "revenue": r, "region": g} for c in ("A", "B", "C", None) for g, r in (("N", 1.5), ("N", None), ("N", 4.25), ("N", None), ("S", None), ("W", 3.0))]
    sales = master(spark, rows)
    medians = spark.createDataFrame([("A", 2.875), ("B", 100.0), ("C", None)], "category string, median_revenue double")
    key = lambda r: str((r["category"], r["region"]))
    got = sorted(fill_sums(sales_sums(sales), medians).collect(), key=key)
    want = sorted(sales_sums(impute_group_median(sales, medians)).collect(), key=key)
    assert len(got) == 12
    for a, b in zip(got, want, strict=True):
        assert tuple(a[:9]) == tuple(b[:9]) and tuple(a[11:]) == tuple(b[11:])
        assert a[9:11] == pytest.approx(b[9:11])


def test_dashboards_of_channels_and_order_values(spark):
    sales = master(spark, [
        {"channel": "Online", "category": "A", "revenue": 2_500_000.0}, {"channel": "Shop", "category": "A", "revenue": None},
        {"channel": "Shop", "category": "B", "revenue": 1_000_000.0}, {"channel": None, "category": None, "revenue": 9.0},
        {"channel": "Shop", "category": "B", "revenue": 2_000_000.0},
    ])
    for given in (sales, sales_sums(sales)):
        channels = D.dash_channels(given).select("channel", "revenue_millions", "value_label", "position").collect()
        assert [tuple(r) for r in channels] == [("Shop", 3.0, "$3.00M", 1), ("Online", 2.5, "$2.50M", 2)]
        values = D.dash_avg_order_value(given).select("category", "avg_revenue", "position").collect()
        assert [tuple(r) for r in values] == [("A", 2_500_000.0, 1), ("B", 1_500_000.0, 2)]


def test_full_run_counts_each_output(spark, sf_small):
    rows = {r["stage"]: r["rows"] for r in synthetic.end_to_end_run(spark, sf_small, total=2000).collect()}
    assert len(rows) == 10 and rows["generated_rows"] == 2000 and 1500 < rows["master_rows"] < 2000
    assert rows["dashboard_monthly"] == 12 and rows["dashboard_kpi_cards"] == 8
