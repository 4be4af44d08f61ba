"""Dashboard tables and quality checks on built master rows."""

from __future__ import annotations

import datetime as dt

import pytest

from ledgerline.operators import dashboard as D
from ledgerline.operators import quality as Q
from ledgerline.operators.report import kpi_report, report_headline
from tests.helpers import master

D_ = dt.date


def sample(spark):
    rows = []
    for cat, q3, q4 in [("A", 1_000_000.0, 1_230_000.0), ("B", 500_000.0, None), ("C", 200_000.0, 100_000.0)]:
        rows.append({"category": cat, "date": D_(2023, 8, 1), "revenue": q3, "channel": "Online"})
        if q4 is not None:
            rows.append({"category": cat, "date": D_(2023, 11, 1), "revenue": q4, "channel": "Retail Store"})
    return master(spark, rows)


def test_quarterly_caption_and_labels(spark):
    rows = {r["quarter"]: r for r in D.dash_quarterly(sample(spark)).collect()}
    assert rows[4]["is_q4"] and not rows[3]["is_q4"]
    assert rows[3]["quarter_label"] == "Q3" and rows[3]["value_label"] == "$1.70M"
    assert rows[3]["growth_label"] == "-22% Q4 Growth"  # 1.33M against 1.70M


def test_heatmap_empty_cell_never_clears_flags(spark):
    cells = {(r["category"], r["quarter"]): r for r in D.dash_heatmap(sample(spark)).collect()}
    assert cells[("B", 4)]["revenue_millions"] is None and cells[("B", 4)]["label"] is None
    assert cells[("B", 4)]["highlight"] is False
    assert cells[("A", 4)]["highlight"] and cells[("A", 3)]["highlight"]
    assert not cells[("B", 3)]["highlight"]
    assert cells[("A", 4)]["label"] == "$1.2M"


def test_categories_bar_order_reverses_ranking(spark):
    rows = D.dash_categories(sample(spark)).collect()
    assert [r["category"] for r in rows] == ["C", "B", "A"]
    assert [r["bar_order"] for r in rows] == [1, 2, 3]
    assert all(r["is_top3"] for r in rows)


def test_kpi_cards(spark):
    m = sample(spark)
    cards = {r["label"]: r["value"] for r in D.dash_kpi_cards(kpi_report(m)).collect()}
    assert cards["Total Revenue"] == "$3.03M"
    assert cards["Total Orders"] == "5"
    assert cards["Q4 Growth vs Q3"] == "-21.8%"
    assert cards["Top Category"] == "A"
    assert cards["Online Share"] == "56.1%"
    assert cards["Return Rate"] == "0.0%"


def test_report_headline(spark):
    m = sample(spark)
    h = report_headline(kpi_report(m)).first()
    assert h["top_category"] == "A" and h["total_orders"] == 5


def test_checks_pass_and_fail(spark):
    good = master(spark, [{"transaction_id": f"t{i}", "revenue": 5.0} for i in range(3)])
    bad = master(spark, [{"transaction_id": "x", "revenue": 0.0, "category": None}, {"transaction_id": "x", "revenue": None}])
    assert Q.check_min_rows(good, 3).first()["passed"] and not Q.check_min_rows(good, 4).first()["passed"]
    assert all(r["passed"] for r in Q.check_not_null(good).collect())
    nn = {r["subject"]: r["observed"] for r in Q.check_not_null(bad).collect()}
    assert nn == {"date": 0.0, "revenue": 1.0, "category": 1.0, "region": 0.0}
    assert Q.check_positive(bad).first()["observed"] == 2.0
    assert Q.check_unique_key(bad).first()["observed"] == 1.0 and Q.check_unique_key(good).first()["passed"]
    assert Q.check_allowed_values(good).first()["passed"]
    req = {r["subject"]: r["passed"] for r in Q.check_required_columns(good.drop("quarter")).collect()}
    assert req["quarter"] is False and req["revenue"] is True
    rec = {r["subject"]: r["passed"] for r in Q.check_reconciliation(good).collect()}
    assert rec == {"category_share_sum": True, "channel_total": True}
    assert Q.check_growth(good).first()["passed"] is False


def test_gate_reports_all_then_fails(spark):
    m = master(spark, [{"revenue": 5.0}])
    rows = Q.quality_gate(m, fail_on_error=False).collect()
    assert len(rows) == 7
    with pytest.raises(Q.QualityGateError, match="min_rows"):
        Q.quality_gate(m, fail_on_error=True)


def test_cube_report_equals_direct_report(spark, data_dir):
    import os

    from ledgerline.operators.report import kpi_report_by_section
    from ledgerline.plans.mart import SalesMart

    for folder in ("sf0.001", "odd"):
        mart = SalesMart(spark, os.path.join(data_dir, folder))
        direct = kpi_report_by_section(mart.master, mart.deduped).first().asDict(recursive=True)
        cube = kpi_report(mart.deduped).first().asDict(recursive=True)
        assert cube == direct
