"""Exact quantiles by bracket narrowing, checked against brute force."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import approx_quantiles, count_values, counted_quantiles, exact_quantile_value, exact_quantiles


def brute(values, q):
    xs = sorted(values)
    if not xs:
        return None
    h = q * (len(xs) - 1)
    lo = int(np.floor(h))
    hi = min(lo + 1, len(xs) - 1)
    return xs[lo] + (h - lo) * (xs[hi] - xs[lo])


def test_reference_outlier_case(spark):
    df = spark.createDataFrame([(float(v),) for v in list(range(1, 1001)) + [9_999_999]], "revenue double")
    n, cap = exact_quantile_value(df, "revenue", 0.999)
    assert n == 1001
    assert cap == pytest.approx(brute(list(range(1, 1001)) + [9_999_999], 0.999))
    assert cap < 9_999_999


def test_interpolation_small(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (80.0,)], "v double")
    assert exact_quantile_value(df, "v", 0.999)[1] == pytest.approx(79.772)
    assert exact_quantile_value(df, "v", 0.5)[1] == pytest.approx(3.0)


@pytest.mark.parametrize("max_candidates", [1_000_000, 50, 7])
def test_grouped_matches_brute_force_with_refinement(spark, max_candidates):
    rng = np.random.default_rng(7)
    rows = []
    groups = {"a": 3000, "b": 1, "c": 2, "d": 500, None: 40}
    for g, n in groups.items():
        vals = np.round(rng.lognormal(5, 2, n), 2)
        vals[: n // 10] = vals[0]  # heavy repeats
        rows += [(g, float(v)) for v in vals]
    rows += [("a", None), ("a", float("nan"))]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    for q in (0.5, 0.999, 0.0, 1.0):
        got = {r["g"]: (r["n"], r["quantile"]) for r in exact_quantiles(
            df, "v", q, by=["g"], accuracy=200, max_candidates=max_candidates, buckets=8).collect()}
        for g, n in groups.items():
            vals = [v for gg, v in rows if gg == g and v is not None and v == v]
            assert got[g][0] == len(vals)
            assert got[g][1] == pytest.approx(brute(vals, q), rel=1e-12), (g, q)


def test_empty_and_all_null(spark):
    df = spark.createDataFrame([(None,), (None,)], "v double")
    assert exact_quantile_value(df, "v", 0.5) == (0, None)
    assert exact_quantiles(df, "v", 0.5, by=[]).count() == 0


def test_partitioning_does_not_change_answer(spark):
    rng = np.random.default_rng(3)
    vals = [float(x) for x in np.round(rng.normal(100, 30, 5000), 2)]
    base = spark.createDataFrame([(v,) for v in vals], "v double")
    answers = {exact_quantile_value(base.repartition(p), "v", 0.999, max_candidates=100)[1] for p in (1, 3, 11)}
    assert len(answers) == 1
    assert answers.pop() == pytest.approx(brute(vals, 0.999))


def test_approx_rank_error(spark):
    rng = np.random.default_rng(11)
    vals = np.round(rng.exponential(50, 20000), 2)
    df = spark.createDataFrame([(float(v),) for v in vals], "v double")
    eps = 1e-3
    row = approx_quantiles(df, "v", 0.999, eps=eps).first()
    below = int((vals < row["approx"]).sum())
    at_or_below = int((vals <= row["approx"]).sum())
    target = 0.999 * len(vals)
    assert below - eps * len(vals) <= target <= at_or_below + eps * len(vals)


def test_quantiles_from_added_counts(spark):
    rng = np.random.default_rng(11)
    rows = [(g, float(v)) for g, n in {"a": 2000, "b": 1, "c": 2, None: 40}.items() for v in np.round(rng.lognormal(4, 2, n) - 20, 1)]
    df = spark.createDataFrame(rows + [("a", None), ("d", None), ("a", float("nan"))], "g string, v double").repartition(4)
    parts = df.randomSplit([0.1, 0.6, 0.3], seed=5)
    counts = count_values(parts[0], "v", ["g"]).unionByName(count_values(parts[1], "v", ["g"])).unionByName(count_values(parts[2], "v", ["g"]))
    for q in (0.0, 0.5, 0.999, 1.0):
        for width in (1e-3, 64.0, 1e9):
            got = sorted(map(tuple, counted_quantiles(counts, "v", q, ["g"], width).collect()), key=str)
            assert got == sorted(map(tuple, exact_quantiles(df, "v", q, by=["g"]).collect()), key=str)
        assert [tuple(r) for r in counted_quantiles(counts, "v", q).collect()] == [tuple(r) for r in exact_quantiles(df, "v", q).collect()]
    assert counted_quantiles(counts.limit(0), "v", 0.5).collect() == []
