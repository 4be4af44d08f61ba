"""Customer figures, payment shares, transaction versions and restated revenue on small built rows."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import customers as C
from ledgerline.operators import history as H
from ledgerline.plans import kpis
from ledgerline.plans.mart import SalesMart
from tests.helpers import conformed, master

D = dt.date


def tuples(df):
    return [tuple(r) for r in df.collect()]


def test_customer_lifetime(spark):
    m = master(spark, [
        {"customer_id": "A", "date": D(2022, 12, 30), "revenue": 5.0}, {"customer_id": "A", "date": D(2023, 1, 9), "revenue": -1.0, "transaction_id": None},
        {"customer_id": " A", "revenue": 2.0}, {"customer_id": None}])
    assert sorted(tuples(C.customer_lifetime(m))) == [
        (" A", D(2023, 1, 1), D(2023, 1, 1), 1, 2.0, 0), ("A", D(2022, 12, 30), D(2023, 1, 9), 2, 4.0, 10)]


def test_cohorts_cross_the_year_end(spark):
    m = master(spark, [
        {"customer_id": "A", "date": D(2022, 12, 31), "revenue": 1.0}, {"customer_id": "A", "date": D(2023, 1, 1), "revenue": 2.0},
        {"customer_id": "A", "date": D(2023, 1, 30), "revenue": 4.0}, {"customer_id": "B", "date": D(2022, 12, 1), "revenue": 8.0},
        {"customer_id": "C", "date": D(2023, 1, 2), "revenue": 16.0}, {"customer_id": None, "revenue": 32.0}])
    assert tuples(C.customer_cohort_retention(m)) == [
        (D(2022, 12, 1), 0, 2, 2, 100.0, 9.0), (D(2022, 12, 1), 1, 2, 1, 50.0, 6.0), (D(2023, 1, 1), 0, 1, 1, 100.0, 16.0)]


def test_product_affinity_counts_customers_once(spark):
    catalog = spark.createDataFrame([("Lamp", "X"), ("Desk", "X"), ("Chair", "Y")], "product_name string, category string")
    bought = [("A", "Lamp"), ("A", "Lamp - a long variant"), ("A", "Desk"), ("B", "Lamp"), ("C", "Desk - oak"), ("D", "Chair"), ("E", "Lampshade"), (None, "Desk")]
    m = master(spark, [{"customer_id": c, "product_name": p} for c, p in bought])
    assert tuples(C.product_affinity(m, catalog)) == [("Desk", "Lamp", 2, 2, 1, 1.0)]


def test_payment_shares_fill_missing_methods(spark):
    rows = [(D(2023, 1, 1), "Cash", 20.0), (D(2023, 1, 1), "Wallet", 80.0), (D(2022, 3, 1), "Cash", 30.0), (D(2023, 3, 1), "Wallet", 70.0), (D(2023, 4, 1), "Cash", 5.0), (D(2023, 4, 1), None, 9.0)]
    m = master(spark, [{"date": d, "payment_method": p, "revenue": r} for d, p, r in rows])
    assert tuples(C.payment_method_trend(m)) == [
        (1, "Jan", "Cash", 20.0, 20.0, None), (1, "Jan", "Wallet", 80.0, 80.0, None), (3, "Mar", "Cash", 30.0, 30.0, 10.0),
        (3, "Mar", "Wallet", 70.0, 70.0, -10.0), (4, "Apr", "Cash", 5.0, 100.0, 70.0), (4, "Apr", "Wallet", 0.0, 0.0, -70.0)]


def at(month: int, day: int = 5) -> dt.datetime:
    return dt.datetime(2023, month, day, 2)


def test_versions_follow_changes_back_and_forth(spark):
    rows = [{"transaction_id": "T", "revenue": r, "loaded_at": at(m), "batch_id": m, "line_no": 1} for m, r in ((1, 1.0), (2, 1.0), (3, 2.0), (3, 2.0), (4, 1.0))]
    got = H.transaction_versions(conformed(spark, rows + [{"transaction_id": None}])).select("revenue", "version", "valid_from", "valid_to", "is_current")
    assert sorted(tuples(got), key=lambda r: r[1]) == [(1.0, 1, at(1), at(3), False), (2.0, 2, at(3), at(4), False), (1.0, 3, at(4), None, True)]


def test_a_return_restates_its_sale_month(spark):
    sale = {"transaction_id": "T", "date": D(2023, 5, 2), "revenue": 100.0, "line_no": 1}
    rows = [{**sale, "loaded_at": at(5), "batch_id": 5}, {**sale, "loaded_at": at(7), "batch_id": 7, "is_returned": 1}, {"transaction_id": "U", "date": None, "loaded_at": at(6)}]
    assert tuples(H.revenue_restatement(conformed(spark, rows))) == [
        (D(2023, 5, 1), D(2023, 5, 31), 100.0, 1, 100.0), (D(2023, 5, 1), D(2023, 6, 30), 100.0, 1, 0.0), (D(2023, 5, 1), D(2023, 7, 31), 0.0, 0, -100.0)]


def test_best_lifetimes_are_the_top_customers(spark, sf_small):
    best = C.customer_lifetime(SalesMart(spark, sf_small).master).orderBy("revenue", ascending=False).limit(10)
    assert [r["revenue"] for r in best.collect()] == [r["revenue"] for r in kpis.top_customers(spark, sf_small).collect()]
