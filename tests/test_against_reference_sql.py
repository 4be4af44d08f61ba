"""The Spark master against the independent DuckDB SQL of the same cleaning rules."""

from __future__ import annotations

import math
import os

import duckdb
import pytest

from ledgerline.plans.mart import SalesMart
from ledgerline.plans.sql import master_sql, trim_upper_quantile_sql
from ledgerline.schema import FEEDS, MASTER_COLUMNS


def duck_master(root: str) -> list[tuple]:
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con.execute(f"SELECT * FROM ({master_sql()}) ORDER BY transaction_id NULLS FIRST").fetchall()


def norm(v):
    if isinstance(v, float):
        return round(v, 6)
    return v


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_master_equals_reference_sql(spark, data_dir, folder):
    root = os.path.join(data_dir, folder)
    if not os.path.isdir(root):
        pytest.skip(f"{root} missing")
    spark_rows = sorted(
        (tuple(norm(r[c]) for c in MASTER_COLUMNS) for r in SalesMart(spark, root).master.collect()),
        key=lambda r: (r[0] is not None, r[0] or ""),
    )
    duck_rows = [tuple(norm(v) for v in r) for r in duck_master(root)]
    assert len(spark_rows) == len(duck_rows)
    assert spark_rows == duck_rows


def test_cap_matches_reference(spark, data_dir):
    root = os.path.join(data_dir, "sf0.001")
    con = duckdb.connect()
    for t in FEEDS:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cap = con.execute(f"SELECT max(revenue_cap) FROM ({trim_upper_quantile_sql()})").fetchone()[0]
    assert math.isclose(SalesMart(spark, root).clean.cap, cap, rel_tol=1e-12)
