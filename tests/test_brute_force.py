"""Jobs without reference SQL, checked against brute-force computations in pandas and NumPy."""

from __future__ import annotations

import math
import os

import numpy as np
import pandas as pd
import pytest

from ledgerline.plans import analytics, kpis, loading
from ledgerline.plans.mart import SalesMart
from ledgerline.schema import NULL_TOKENS


@pytest.fixture(scope="module")
def frames(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    mart = SalesMart(spark, root)
    return root, mart.master.toPandas(), mart.union().toPandas()


def test_approx_distinct_customers_within_bound(spark, frames):
    root, m, _ = frames
    got = {r["channel"]: (r["rows"], r["approx_customers"]) for r in analytics.approx_distinct_customers(spark, root).collect()}
    exact = {None: (len(m), m["customer_id"].dropna().nunique())}
    for ch, g in m.dropna(subset=["channel"]).groupby("channel"):
        exact[ch] = (len(g), g["customer_id"].dropna().nunique())
    assert got.keys() == exact.keys()
    for k, (rows, n) in exact.items():
        assert got[k][0] == rows
        assert abs(got[k][1] - n) <= (2 if n < 40 else 0.05 * n)


def test_heavy_hitters(spark, frames):
    root, m, _ = frames
    got = {r["customer_id"]: r["approx_orders"] for r in analytics.approx_top_customers(spark, root).collect()}
    counts = m["customer_id"].value_counts()
    n = len(m)
    for c, k in counts.items():
        if k >= 0.01 * n:
            assert c in got and abs(got[c] - k) <= 0.001 * n
        if k < 0.009 * n:
            assert c not in got


def test_correlation_matches_numpy(spark, frames):
    root, m, _ = frames
    got = {r["variable"]: (r["pairs"], r["pearson_r"]) for r in kpis.revenue_correlation(spark, root).collect()}
    for v in ("quantity", "unit_price", "discount_pct"):
        pair = m[["revenue", v]].dropna()
        assert got[v][0] == len(pair)
        assert got[v][1] == pytest.approx(np.corrcoef(pair["revenue"], pair[v].astype(float))[0, 1], abs=1e-4)


def _t_and_d(x, y):
    n1, n2 = len(x), len(y)
    v1, v2 = x.var(ddof=0), y.var(ddof=0)
    df = n1 + n2 - 2
    t = (x.mean() - y.mean()) / math.sqrt((n1 * v1 + n2 * v2) / df * (1 / n1 + 1 / n2))
    d = (x.mean() - y.mean()) / math.sqrt(((n1 - 1) * v1 + (n2 - 1) * v2) / df)
    return t, d


def test_ttest_by_category(spark, frames):
    root, m, _ = frames
    rows = {r["category"]: r for r in kpis.ttest_by_category(spark, root).collect()}
    for cat, g in m.dropna(subset=["category"]).groupby("category"):
        x = g.loc[g["quarter"] == 4, "revenue"].to_numpy()
        y = g.loc[g["quarter"] != 4, "revenue"].to_numpy()
        r = rows[cat]
        assert (r["n_q4"], r["n_rest"]) == (len(x), len(y))
        if len(x) > 1 and len(y) > 1:
            t, d = _t_and_d(x, y)
            assert r["t_statistic"] == pytest.approx(t, abs=1e-4)
            assert r["cohens_d"] == pytest.approx(d, abs=1e-4)
            assert 0.0 <= r["p_value"] <= 1.0


def test_implied_month_factors(spark, frames):
    root, _, u = frames
    got = {r["month"]: (r["rows"], r["implied_factor"]) for r in analytics.implied_month_factors(spark, root).collect()}
    ok = u.dropna(subset=["date", "revenue", "unit_price", "quantity"])
    ok = ok[ok["unit_price"] * ok["quantity"] > 0]
    ratio = ok["revenue"] / (ok["unit_price"] * ok["quantity"])
    months = pd.to_datetime(ok["date"]).dt.month
    for mth, vals in ratio.groupby(months):
        assert got[mth][0] == len(vals)
        assert got[mth][1] == pytest.approx(float(np.median(vals)), rel=1e-12)


def test_seasonal_decomposition_adds_up(spark, frames):
    root, m, _ = frames
    rows = analytics.seasonal_decomposition(spark, root).toPandas()
    daily = m.groupby("date")["revenue"].sum().sort_index()
    assert len(rows) == len(daily)
    trend = daily.rolling(7, center=True).mean()
    assert np.allclose(rows["trend"].to_numpy(dtype=float), trend.to_numpy(), equal_nan=True, rtol=1e-9)
    full = rows.dropna(subset=["trend"])
    assert np.allclose(full["trend"] + full["seasonal"] + full["residual"], full["revenue"], rtol=1e-9)
    per_position = rows.groupby("position")["seasonal"].first()
    assert abs(per_position.mean()) < 1e-6 * max(1.0, abs(daily.mean()))


def test_late_arrivals(spark, frames):
    root, _, u = frames
    got = {(r["feed"], r["year"], r["month"]): r for r in loading.late_arrivals(spark, root).collect()}
    names = {0: "online_orders", 1: "retail_sales", 2: "wholesale_invoices"}
    d = u.dropna(subset=["date"]).copy()
    d["delay"] = (pd.to_datetime(d["loaded_at"]).dt.normalize() - pd.to_datetime(d["date"])).dt.days
    for (rank, y, mth), g in d.groupby([d["source_rank"], pd.to_datetime(d["date"]).dt.year, pd.to_datetime(d["date"]).dt.month]):
        r = got[(names[rank], y, mth)]
        assert r["rows"] == len(g) and r["late_rows"] == int((g["delay"] > 30).sum()) and r["max_delay_days"] == g["delay"].max()


def test_null_token_profile(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {(r["feed"], r["source_column"]): r for r in loading.null_token_profile(spark, root).collect()}
    for feed in ("online_orders", "retail_sales", "wholesale_invoices"):
        raw = pd.read_parquet(os.path.join(root, f"{feed}.parquet"))
        for col in raw.columns:
            if raw[col].dtype != object:
                continue
            s = raw[col]
            known = s.dropna()
            tokens = known.isin(NULL_TOKENS)
            padded = known[~tokens].map(lambda v: v != v.strip() if isinstance(v, str) else False)
            r = got[(feed, col)]
            assert r["rows"] == len(s) and r["null_values"] == int(s.isna().sum())
            assert r["token_values"] == int(tokens.sum()) and r["distinct_values"] == known.nunique()
            assert r["padded_values"] == int(padded.sum())


def test_normalize_labels_like_str_title(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    for r in loading.normalize_labels(spark, root).collect():
        v = r["store_region"]
        if v is None or v in NULL_TOKENS:
            assert r["label"] is None
        else:
            assert r["label"] == v.title()


def test_batch_quality_monitor(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    got = {r["batch_id"]: r for r in loading.batch_quality_monitor(spark, root).collect()}
    id_cols = {"online_orders": "order_id", "retail_sales": "transaction_id", "wholesale_invoices": "ref_number"}
    seen = 0
    for feed, id_col in id_cols.items():
        raw = pd.read_parquet(os.path.join(root, f"{feed}.parquet"))
        for batch, g in raw.groupby("batch_id"):
            r = got[batch]
            seen += 1
            assert r["feed"] == feed and r["rows"] == len(g)
            assert r["repeated_rows"] == len(g) - g["line_no"].nunique()
            ids = g[id_col]
            assert r["null_ids"] == int((ids.isna() | ids.isin(NULL_TOKENS)).sum())
            assert r["loaded_at"] == g["loaded_at"].min().to_pydatetime()
            limit = 0.05 * len(g)
            ok = r["null_dates"] <= limit and r["missing_revenue"] <= limit and r["repeated_rows"] <= limit
            if feed != "retail_sales":
                ok = ok and r["bad_dates"] == 0
            assert r["passed"] == ok
    assert seen == len(got)
