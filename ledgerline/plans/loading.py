"""Jobs that load, conform and profile the raw feeds."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import parse_date_lenient, parse_date_strict
from ledgerline.functions.numeric import pct, round_half_even
from ledgerline.functions.text import is_null_token, is_padded, title_case
from ledgerline.operators import conform
from ledgerline.operators.conform import conform_feed
from ledgerline.plans.mart import SalesMart, work_dir
from ledgerline.schema import LANDING_COLUMNS, RAW_TYPES
from ledgerline.sources import stores, versions
from ledgerline.sources.feed_files import read_feed_files
from ledgerline.sources.tables import FeedSpec, ordered_specs, read_table


def conform_schema(spark: SparkSession, root: str, feed: str = "online_orders") -> DataFrame:
    """One feed conformed to canonical columns, as its feed spec says."""
    return SalesMart(spark, root).conformed(feed)


def load_online(spark: SparkSession, root: str) -> DataFrame:
    """The online feed with strict year-month-day dates."""
    return SalesMart(spark, root).conformed("online_orders")


def load_retail(spark: SparkSession, root: str) -> DataFrame:
    """The retail feed with lenient day-first dates and title-cased regions."""
    return SalesMart(spark, root).conformed("retail_sales")


def load_wholesale(spark: SparkSession, root: str) -> DataFrame:
    """The wholesale feed with strict year/month/day dates."""
    return SalesMart(spark, root).conformed("wholesale_invoices")


def union_feeds(spark: SparkSession, root: str) -> DataFrame:
    """All three conformed feeds stacked, online first, then retail, then wholesale."""
    return SalesMart(spark, root).union()


def _date_text(mart: SalesMart, feed: str) -> tuple[DataFrame, str]:
    spec = mart.spec(feed)
    src = spec.source_of["date"]
    return mart.raw(feed), src


def import_feed_files(spark: SparkSession, folder: str, specs: dict[str, FeedSpec]) -> DataFrame:
    """All feeds conformed and stacked from their CSV files in ``<folder>/<feed>``."""
    return conform.union_feeds([conform_feed(read_feed_files(spark, f"{folder}/{s.feed}", s), s) for s in ordered_specs(specs)])


def parse_date_strict_job(spark: SparkSession, root: str) -> DataFrame:
    """Line identity and the strictly parsed date of every strict feed's rows; a malformed date fails the job."""
    mart = SalesMart(spark, root)
    parsed = []
    for spec in mart.specs.values():
        if not spec.lenient_dates:
            raw, src = _date_text(mart, spec.feed)
            parsed.append(raw.select("batch_id", "line_no", parse_date_strict(src, spec.date_pattern, f"{spec.feed}.{src}").alias("date")))
    return reduce(DataFrame.unionByName, parsed)


def parse_date_lenient_job(spark: SparkSession, root: str, feed: str = "retail_sales") -> DataFrame:
    """Line identity, the raw date text and its lenient parse (NULL when it does not parse)."""
    mart = SalesMart(spark, root)
    raw, src = _date_text(mart, feed)
    spec = mart.spec(feed)
    return raw.select(
        "batch_id", "line_no", F.col(src).alias(src), parse_date_lenient(src, spec.date_pattern).alias("date")
    )


def normalize_labels(spark: SparkSession, root: str, feed: str = "retail_sales", column: str = "region") -> DataFrame:
    """Each distinct raw label with its title-cased form and its row count."""
    mart = SalesMart(spark, root)
    src = mart.spec(feed).source_of[column]
    raw = mart.raw(feed)
    label = F.when(F.col(src).isNull() | is_null_token(F.col(src)), F.lit(None).cast("string")).otherwise(title_case(src))
    return raw.groupBy(src).agg(F.count(F.lit(1)).alias("rows")).select(src, label.alias("label"), "rows").orderBy(src)


def validate_feed_schema(spark: SparkSession, root: str) -> DataFrame:
    """Per mapped feed column: present, of the expected type, and the count of unmapped extra columns.

    Reads only the schemas of the feeds (no data).
    """
    mart = SalesMart(spark, root)
    rows = []
    for spec in ordered_specs(mart.specs):
        actual = {f.name: f.dataType for f in read_table(spark, root, spec.feed).schema.fields}
        mapped = {src for src, _ in spec.column_map}
        extra = len([c for c in actual if c not in mapped and c not in LANDING_COLUMNS])
        for src, canon in spec.column_map:
            present = src in actual
            type_ok = present and actual[src] == RAW_TYPES[canon]
            rows.append((spec.feed, src, present, type_ok, extra, present and type_ok))
    schema = T.StructType(
        [
            T.StructField("feed", T.StringType()),
            T.StructField("source_column", T.StringType()),
            T.StructField("present", T.BooleanType()),
            T.StructField("type_ok", T.BooleanType()),
            T.StructField("extra_columns", T.IntegerType()),
            T.StructField("passed", T.BooleanType()),
        ]
    )
    return spark.createDataFrame(rows, schema)


def null_token_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per text column of each feed: rows, NULLs, missing-value tokens, padded values, distinct values.

    Two aggregations per feed: rows become (column, value) pairs counted per
    distinct value (combined map-side), then each column's figures are sums
    over its distinct values, so the token and padding tests run once per
    distinct value and distinct counts are exact.
    """
    mart = SalesMart(spark, root)
    frames = []
    for spec in ordered_specs(mart.specs):
        raw = read_table(spark, root, spec.feed)
        text_cols = [f.name for f in raw.schema.fields if isinstance(f.dataType, T.StringType)]
        pairs = raw.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("source_column"), F.col(f"`{c}`").alias("value")) for c in text_cols
        ])))
        per_value = pairs.groupBy("source_column", "value").agg(F.count(F.lit(1)).alias("_c"))
        v, c = F.col("value"), F.col("_c")
        token = is_null_token(v)
        per_column = per_value.groupBy("source_column").agg(
            F.sum(c).alias("rows"),
            F.coalesce(F.sum(F.when(v.isNull(), c)), F.lit(0)).alias("null_values"),
            F.coalesce(F.sum(F.when(token, c)), F.lit(0)).alias("token_values"),
            F.coalesce(F.sum(F.when(v.isNotNull() & ~token & is_padded(v), c)), F.lit(0)).alias("padded_values"),
            F.count(v).alias("distinct_values"),
        )
        frames.append(per_column.select(F.lit(spec.feed).alias("feed"), "*"))
    out = reduce(lambda a, b: a.unionByName(b), frames)
    return out.select(
        "feed", "source_column", F.col("rows").cast("long"), F.col("null_values").cast("long"),
        F.col("token_values").cast("long"), F.col("padded_values").cast("long"), F.col("distinct_values").cast("long"),
    ).orderBy("feed", "source_column")


def late_arrivals(spark: SparkSession, root: str, late_days: int = 30) -> DataFrame:
    """Per feed and sale month: rows, rows landing more than ``late_days`` after the sale, the worst delay."""
    mart = SalesMart(spark, root)
    names = F.create_map(*[x for s in mart.specs.values() for x in (F.lit(s.feed_rank), F.lit(s.feed))])
    u = mart.union().where(F.col("date").isNotNull())
    delay = F.datediff(F.to_date(F.col("loaded_at")), F.col("date"))
    g = (
        u.select(names[F.col("source_rank")].alias("feed"), F.year("date").alias("year"), F.month("date").alias("month"), delay.alias("_d"))
        .groupBy("feed", "year", "month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_if(F.col("_d") > late_days).alias("late_rows"), F.max("_d").alias("max_delay_days"))
    )
    return g.select(
        "feed", "year", "month", "rows", "late_rows",
        round_half_even(pct(F.col("late_rows").cast("double"), F.col("rows")), 2).alias("late_share_pct"),
        F.col("max_delay_days").cast("int"),
    ).orderBy("feed", "year", "month")


def batch_checks(raw: DataFrame, conformed: DataFrame, feed: str, date_src: str, pattern: str, strict: bool,
                 max_share: float = 0.05) -> DataFrame:
    """One check row per load batch of one feed.

    ``raw`` and ``conformed`` are the same rows before and after conforming
    (lenient date parsing, so a bad strict date is counted, not raised).
    """
    text = F.col(date_src)
    bad = text.isNotNull() & ~is_null_token(text) & parse_date_lenient(date_src, pattern).isNull()
    g = raw.groupBy("batch_id").agg(
        F.min("loaded_at").alias("loaded_at"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("line_no").alias("_lines"),
        F.count_if(bad).alias("bad_dates"),
    )
    c = conformed.groupBy("batch_id").agg(
        F.count_if(F.col("date").isNull()).alias("null_dates"),
        F.count_if(F.col("revenue").isNull()).alias("missing_revenue"),
        F.count_if(F.col("transaction_id").isNull()).alias("null_ids"),
    )
    j = g.join(c, on="batch_id", how="inner")
    limit = F.col("rows") * F.lit(max_share)
    passed = (
        ((F.col("bad_dates") == 0) if strict else F.lit(True))
        & (F.col("null_dates") <= limit)
        & (F.col("missing_revenue") <= limit)
        & ((F.col("rows") - F.col("_lines")) <= limit)
    )
    return j.select(
        "batch_id", F.lit(feed).alias("feed"), "loaded_at", "rows",
        (F.col("rows") - F.col("_lines")).alias("repeated_rows"),
        "null_dates", "bad_dates", "missing_revenue", "null_ids", passed.alias("passed"),
    )


def batch_quality_monitor(spark: SparkSession, root: str, folder: str | None = None) -> DataFrame:
    """Stores one check row for every landed batch of the three feeds and returns the stored rows.

    A later run into the same ``folder`` replaces the rows that readers get, so no batch counts twice.
    """
    mart = SalesMart(spark, root)
    frames = []
    for spec in ordered_specs(mart.specs):
        lenient = replace(spec, lenient_dates=True)
        raw = mart.raw(spec.feed)
        frames.append(
            batch_checks(raw, conform_feed(raw, lenient), spec.feed, spec.source_of["date"], spec.date_pattern,
                         not spec.lenient_dates)
        )
    checks = reduce(lambda a, b: a.unionByName(b), frames)
    version = versions.new_version(spark, folder or work_dir(spark, "batch_checks"))
    stores.write_parquet(checks, version)
    versions.publish(spark, version)
    return spark.read.schema(checks.schema).parquet(version).orderBy("batch_id")
