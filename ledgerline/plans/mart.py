"""The sales mart over one folder of landing tables.

``SalesMart`` wires the sources and operators together: it reads the feed
specs, conforms the feeds, stacks them and cleans them. The cleaning
statistics (category medians and the revenue cap) and the deduplicated table
are computed once per Spark application and input (identified by the files'
sizes and modification times): the table is written under the session's
checkpoint folder and every KPI job reads it, with the master being its rows
whose return flag is 0. The cleaning steps themselves stay lazy.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from ledgerline.operators.cleaning import (
    CleanResult,
    clean_sales,
    counted_cap,
    counted_medians,
    drop_null_dates,
    exclude_returns,
    revenue_counts,
)
from ledgerline.operators.conform import conform_feed, union_feeds
from ledgerline.schema import FEEDS, MASTER_SCHEMA
from ledgerline.sources.shared import fresh_folder, stored
from ledgerline.sources.stores import write_parquet
from ledgerline.sources.tables import FeedSpec, ordered_specs, read_feed, read_feed_specs, read_table, table_path

# (application id, input fingerprint) -> (medians DataFrame, (n, cap)).
_STATS_CACHE: dict[tuple, tuple[DataFrame, tuple[int, float | None]]] = {}
# (application id, lookup fingerprint) -> feed specs.
_SPEC_CACHE: dict[tuple, dict[str, FeedSpec]] = {}
# (application id, input fingerprint) -> folder of the stored deduplicated table.
_TABLE_CACHE: dict[tuple, str] = {}


def clear_cache() -> None:
    """Forget feed specs and cleaning statistics kept from earlier jobs."""
    _STATS_CACHE.clear()
    _SPEC_CACHE.clear()
    _TABLE_CACHE.clear()


def _fingerprint(spark: SparkSession, root: str, names: list[str]) -> tuple:
    """Size and modification time of every file of the named tables (any Hadoop file system)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    out = []
    for n in names:
        p = jvm.org.apache.hadoop.fs.Path(table_path(root, n))
        fs = p.getFileSystem(conf)
        if not fs.exists(p):
            out.append((n, None))
            continue
        files = fs.listFiles(p, True)
        stamp = []
        while files.hasNext():
            f = files.next()
            stamp.append((f.getPath().toString(), f.getLen(), f.getModificationTime()))
        out.append((n, tuple(sorted(stamp))))
    return tuple(out)


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a job's stored tables, under the session's checkpoint folder."""
    return fresh_folder(spark, name)


class SalesMart:
    """Landing tables in ``root`` and the cleaned views derived from them."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @cached_property
    def specs(self) -> dict[str, FeedSpec]:
        key = (self.spark.sparkContext.applicationId, _fingerprint(self.spark, self.root, ["feed_specs", "feed_columns"]))
        if key not in _SPEC_CACHE:
            _SPEC_CACHE[key] = read_feed_specs(self.spark, self.root)
        return _SPEC_CACHE[key]

    def spec(self, feed: str) -> FeedSpec:
        return self.specs[feed]

    def feed_ranks(self) -> dict[str, int]:
        return {s.feed: s.feed_rank for s in self.specs.values()}

    def raw(self, feed: str, with_row_identity: bool = False) -> DataFrame:
        return read_feed(self.spark, self.root, self.spec(feed), with_row_identity)

    def conformed(self, feed: str, with_row_identity: bool = False) -> DataFrame:
        return conform_feed(self.raw(feed, with_row_identity), self.spec(feed))

    def union(self, with_row_identity: bool = False) -> DataFrame:
        return union_feeds([self.conformed(s.feed, with_row_identity) for s in ordered_specs(self.specs)])

    def _stats(self) -> tuple[DataFrame, tuple[int, float | None]]:
        hit = _STATS_CACHE.get(self._input_key())
        if hit is None:
            counts = stored(revenue_counts(drop_null_dates(self.union())), "revenue-counts")
            medians = stored(counted_medians(counts), "category-medians")
            hit = (medians, counted_cap(counts, medians))
            _STATS_CACHE[self._input_key()] = hit
        return hit

    def _input_key(self) -> tuple:
        return (self.spark.sparkContext.applicationId,
                _fingerprint(self.spark, self.root, FEEDS + ["feed_specs", "feed_columns"]))

    @cached_property
    def clean(self) -> CleanResult:
        medians, cap = self._stats()
        return clean_sales(self.union(), medians=medians, cap=cap)

    def stored_deduped_path(self) -> str:
        """The deduplicated table (returns present, calendar columns), written once per input and session."""
        key = self._input_key()
        path = _TABLE_CACHE.get(key)
        if path is None:
            path = work_dir(self.spark, "mart") + "/deduped"
            write_parquet(self.clean.deduped_master_columns, path)
            _TABLE_CACHE[key] = path
        return path

    @property
    def deduped(self) -> DataFrame:
        """Rows after deduplication, returns still present, with calendar columns (stored table)."""
        return self.spark.read.schema(MASTER_SCHEMA).parquet(self.stored_deduped_path())

    @property
    def master(self) -> DataFrame:
        """The master: the stored deduplicated rows whose return flag is 0."""
        return exclude_returns(self.deduped)
