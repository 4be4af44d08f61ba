"""KPIs, statistics and their edge cases."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import kpi as K
from ledgerline.operators import stats as S
from tests.helpers import master

D = dt.date


def test_return_rates_count_null_flags_as_rows(spark):
    m = master(spark, [{"is_returned": f} for f in (1, 0, 0, None)])
    overall = K.return_rate_overall(m).first()
    assert (overall["returns"], overall["total_rows"], overall["overall_return_rate_pct"]) == (1, 4, 25.0)
    cat = K.return_rate_by(m, "category").first()
    assert (cat["returns"], cat["total"], cat["return_rate_pct"]) == (1, 3, 33.33)


def test_shares_exclude_null_groups(spark):
    m = master(spark, [{"category": "X", "revenue": 30.0}, {"category": "Y", "revenue": 10.0},
                       {"category": None, "revenue": 60.0}])
    assert K.revenue_summary(m).first()["total_revenue"] == 100.0
    shares = {r["category"]: r["revenue_share_pct"] for r in K.category_performance(m).collect()}
    assert shares == {"X": 75.0, "Y": 25.0}
    sot = {(r["dimension"], r["value"]): r["share_pct"] for r in K.share_of_total(m).collect()}
    assert sot[("category", "X")] == 75.0 and sot[("region", "North")] == 100.0


def test_monthly_growth_across_gaps(spark):
    m = master(spark, [{"date": D(2023, 1, 5), "revenue": 100.0}, {"date": D(2023, 3, 5), "revenue": 150.0}])
    rows = K.monthly_trend(m).collect()
    assert [(r["month"], r["mom_growth_pct"]) for r in rows] == [(1, None), (3, 50.0)]


def test_quarter_growth(spark):
    m = master(spark, [{"date": D(2023, 8, 1), "revenue": 1_000_000.0}, {"date": D(2023, 11, 1), "revenue": 1_230_000.0}])
    g = K.quarter_growth(m).first()
    assert g["q4_vs_q3_growth_pct"] == pytest.approx(23.0, abs=0.01)
    no_q3 = master(spark, [{"date": D(2023, 11, 1), "revenue": 5.0}])
    assert K.quarter_growth(no_q3).first()["q4_vs_q3_growth_pct"] is None


def test_ttest_and_effect_size(spark):
    rows = [{"date": D(2023, 11, 1), "revenue": v} for v in (10.0, 12.0, 14.0)]
    rows += [{"date": D(2023, 2, 1), "revenue": v} for v in (5.0, 7.0, 9.0)]
    m = master(spark, rows)
    t = S.two_sample_ttest(m).first()
    assert t["t_statistic"] == 3.0619 and t["p_value"] == pytest.approx(0.037590, abs=1e-6) and t["significant"]
    d = S.effect_size(m).first()
    assert d["cohens_d"] == 3.0619 and d["effect_label"] == "significant"
    assert S.effect_size(m, ddof=1).first()["cohens_d"] == 2.5


def test_student_t_p_values(spark):
    from pyspark.sql import functions as F

    from ledgerline.functions.stats import student_t_two_sided_p

    df = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0), (0.0, 10.0), (3.0, 2e8)], "t double, df double")
    got = [r[0] for r in df.select(student_t_two_sided_p(F.col("t"), F.col("df"))).collect()]
    assert got[0] == pytest.approx(0.5, abs=1e-9)
    assert got[1] == pytest.approx(0.183503, abs=1e-6)
    assert got[2] == pytest.approx(1.0)
    assert got[3] == pytest.approx(0.0026998, abs=1e-6)


def test_degenerate_ttest_is_null(spark):
    m = master(spark, [{"date": D(2023, 11, 1), "revenue": 5.0}])
    t = S.two_sample_ttest(m).first()
    assert t["t_statistic"] is None and t["p_value"] is None and t["significant"] is False


def test_top_categories_and_positions(spark):
    rows = [{"category": c, "revenue": r} for c, r in [("A", 5.0), ("B", 9.0), ("C", 9.0), ("D", 1.0)]]
    top = K.top_categories(master(spark, rows)).collect()
    assert [(r["position"], r["category"]) for r in top] == [(1, "B"), (2, "C"), (3, "A")]


def test_pivot_empty_cells_are_null(spark):
    m = master(spark, [{"category": "X", "date": D(2023, 1, 2)}, {"category": "Y", "date": D(2023, 5, 2)}])
    rows = {r["category"]: (r["q1"], r["q2"]) for r in K.category_quarter_pivot(m).collect()}
    assert rows == {"X": (10.0, None), "Y": (None, 10.0)}


def test_product_variants_match_catalogue(spark):
    m = master(spark, [{"product_name": "Nimbus Phone"}, {"product_name": "Nimbus Phone - long description"},
                       {"product_name": "Nimbus Phones"}, {"product_name": "Other"}])
    cat = spark.createDataFrame([("Nimbus Phone", "Electronics", 1), ("Idle", "Electronics", 2)],
                                "product_name string, category string, popularity_rank int")
    got = {r["product_name"]: (r["revenue"], r["orders"], r["rank_in_category"]) for r in K.product_performance(m, cat).collect()}
    assert got == {"Nimbus Phone": (20.0, 2, 1), "Idle": (0.0, 0, 2)}


def test_top_customers(spark):
    m = master(spark, [{"customer_id": c, "revenue": r} for c, r in [("a", 5.0), ("b", 3.0), ("a", 1.0), (None, 9.0)]])
    rows = K.top_customers(m, k=1).collect()
    assert [(r["position"], r["customer_id"], r["revenue"], r["orders"], r["share_pct"]) for r in rows] == [(1, "a", 6.0, 2, 66.67)]


def test_correlation_nulls_when_constant(spark):
    m = master(spark, [{"quantity": q, "revenue": float(2 * q)} for q in (1, 2, 3)])
    got = {r["variable"]: (r["pairs"], r["pearson_r"]) for r in S.revenue_correlation(m).collect()}
    assert got["quantity"] == (3, 1.0)
    assert got["unit_price"] == (3, None)
