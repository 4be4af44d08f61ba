"""Outputs that later runs replace, the release job, and feeds delivered as CSV files."""

from __future__ import annotations

import datetime as dt

from ledgerline.operators import kpi as K
from ledgerline.operators import quality as Q
from ledgerline.plans import exports, synthetic
from ledgerline.schema import MASTER_SCHEMA
from ledgerline.sources import stores, versions
from ledgerline.sources.feed_files import read_feed_files
from ledgerline.sources.tables import FeedSpec
from tests.helpers import master


def test_versions_follow_each_other(spark, scratch):
    assert versions.published(spark, scratch) is None
    first, unpublished = versions.new_version(spark, scratch), None
    spark.range(1).write.parquet(first)
    versions.publish(spark, first)
    unpublished = versions.new_version(spark, scratch)
    spark.range(2).write.parquet(unpublished)
    assert versions.published(spark, scratch) == first
    last = versions.new_version(spark, scratch)
    spark.range(3).write.parquet(last)
    versions.publish(spark, last)
    assert versions.published(spark, scratch) == last
    assert spark.read.parquet(first).count() == 1


def test_a_second_run_replaces_the_first(spark, sf_small, scratch):
    rows = exports.build_master(spark, sf_small, f"{scratch}/mart").count()
    before = versions.published(spark, f"{scratch}/mart")
    exports.build_master(spark, sf_small, f"{scratch}/mart")
    after = versions.published(spark, f"{scratch}/mart")
    assert after != before and spark.read.parquet(f"{after}/master").count() == rows
    for job, name in ((exports.master_csv_export, "csv"), (exports.master_partitioned_store, "parts")):
        first = job(spark, sf_small, folder=f"{scratch}/{name}").collect()
        assert sorted(job(spark, sf_small, folder=f"{scratch}/{name}").collect(), key=str) == sorted(first, key=str)
    synthetic.generate_feeds(spark, sf_small, 100, folder=f"{scratch}/feeds").collect()
    got = synthetic.generate_feeds(spark, sf_small, 40, folder=f"{scratch}/feeds").collect()
    assert [r["rows"] for r in got] == [18, 14, 8]


def test_release_only_when_blocking_checks_pass(spark, sf_small, scratch):
    held = exports.publish_master(spark, sf_small, scratch, min_rows=10**9).first()
    assert not held["published"] and "min_rows:rows" in held["failed_checks"] and versions.published(spark, scratch) is None
    out = exports.publish_master(spark, sf_small, scratch, blocking=("min_rows",), min_rows=1).first()
    current = versions.published(spark, scratch)
    assert out["published"] and spark.read.parquet(f"{current}/master").count() == out["rows"]
    exports.publish_master(spark, sf_small, scratch, min_rows=10**9)
    assert versions.published(spark, scratch) == current


def test_gate_on_a_stored_master(spark, scratch):
    stores.write_parquet(master(spark, [{"revenue": 5.0}, {"region": None}]), f"{scratch}/master")
    checks = {(r["check"], r["subject"]): r["observed"] for r in Q.quality_gate(spark.read.schema(MASTER_SCHEMA).parquet(f"{scratch}/master"), fail_on_error=False).collect()}
    assert checks[("min_rows", "rows")] == 2 and checks[("not_null", "region")] == 1 and len(checks) == 7


def test_reconciliation_fails_on_rows_without_channel(spark):
    m = master(spark, [{"category": "A", "revenue": 30.0}, {"category": None, "revenue": 10.0}, {"category": "B", "channel": None, "revenue": 60.0}])
    got = {r["subject"]: (round(r["observed"], 6), r["passed"]) for r in Q.check_reconciliation(m).collect()}
    assert got == {"category_share_sum": (100.0, True), "channel_total": (0.6, False)}


def test_shares_leave_out_nulls(spark):
    m = master(spark, [{"category": "X", "revenue": 30.0}, {"category": "Y", "revenue": 10.0}, {"category": None, "revenue": 60.0}])
    got = [(r["value"], r["revenue"], r["share_pct"]) for r in K.share_of_total(m, ("category", "region")).collect()]
    assert got == [("X", 30.0, 75.0), ("Y", 10.0, 25.0), ("North", 100.0, 100.0)]


def test_feed_files_bind_columns_by_each_header(spark, scratch):
    spec = FeedSpec("shop", 0, "yyyy-MM-dd", False, (), (("Order", "transaction_id"), ("Amount", "revenue"), ("Item", "product_name")))
    # Invented deliveries: two column orders, a line break, quotes and missing values.
    with open(f"{scratch}/a.csv", "w", newline="") as file:
        file.write('Order,Amount,Item,batch_id,loaded_at\nT1,1.5," two\nlines, ""quoted"" ",7,2023-01-01T02:00:00.123456\nT2,N/A,,7,\n')
    with open(f"{scratch}/b.csv", "w", newline="") as file:
        file.write("Item,Extra,Order,Amount,batch_id\nPen,x,T3,2,8\n")
    got = sorted(tuple(r) for r in read_feed_files(spark, scratch, spec).select("Order", "Amount", "Item", "batch_id", "line_no", "loaded_at").collect())
    assert got == [
        ("T1", 1.5, ' two\nlines, "quoted" ', 7, None, dt.datetime(2023, 1, 1, 2, 0, 0, 123456)),
        ("T2", None, None, 7, None, None),
        ("T3", 2.0, "Pen", 8, None, None),
    ]
