"""Jobs that generate load-test feeds and run the whole mart on them.

The registered forms size the generated feeds like the landing tables they
read (same row count per feed), so their work grows with the input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.cleaning import clean_sales, exclude_returns
from ledgerline.operators.conform import conform_feed, union_feeds
from ledgerline.operators.synth import Catalogue, generate_feed, split_budget
from ledgerline.plans.builds import StoredMart, write_summaries
from ledgerline.plans.dashboards import write_dashboards
from ledgerline.plans.mart import SalesMart, work_dir
from ledgerline.schema import CONFORMED_SCHEMA, LANDING_TYPES, RAW_TYPES
from ledgerline.sources import stores, versions
from ledgerline.sources.tables import FeedSpec, ordered_specs

DEFAULT_SEED = 42


def catalogue(mart: SalesMart) -> Catalogue:
    return Catalogue.read(mart.table("category_catalog"), mart.table("product_catalog"), mart.table("month_factors"))


def _generate(spark: SparkSession, root: str, feed: str, n: int | None, seed: int) -> DataFrame:
    mart = SalesMart(spark, root)
    rows = mart.table(feed).count() if n is None else n
    return generate_feed(spark, mart.spec(feed), catalogue(mart), rows, seed)


def generate_online(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """An online feed of ``n`` rows (default: as many as the landed online feed)."""
    return _generate(spark, root, "online_orders", n, seed)


def generate_retail(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """A retail feed with its defects: lower-case regions and missing revenue."""
    return _generate(spark, root, "retail_sales", n, seed)


def generate_wholesale(spark: SparkSession, root: str, n: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """A wholesale feed: discounted unit cost, large quantities, few returns."""
    return _generate(spark, root, "wholesale_invoices", n, seed)


def write_feeds(spark: SparkSession, root: str, total: int, out_dir: str, seed: int = DEFAULT_SEED) -> dict[str, str]:
    """Generate and write the three feeds as headed CSV folders (replacing earlier files)."""
    mart = SalesMart(spark, root)
    specs = ordered_specs(mart.specs)
    cat = catalogue(mart)
    paths = {}
    for spec in specs:
        path = f"{out_dir.rstrip('/')}/{spec.feed}"
        df = generate_feed(spark, spec, cat, split_budget(total, specs)[spec.feed], seed)
        stores.write_csv(df, path)
        paths[spec.feed] = path
    return paths


def read_feed_csv(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """A generated CSV feed read by header with its declared schema; landing columns for one delivery."""
    schema = T.StructType([T.StructField(src, RAW_TYPES[canon]) for src, canon in spec.column_map])
    df = stores.read_csv_by_header(spark, path, schema, [f.name for f in schema.fields])
    return df.select(
        "*",
        F.lit(spec.feed_rank).cast(LANDING_TYPES["batch_id"]).alias("batch_id"),
        F.lit(None).cast(LANDING_TYPES["line_no"]).alias("line_no"),
        F.lit(None).cast(LANDING_TYPES["loaded_at"]).alias("loaded_at"),
    )


def generate_feeds(spark: SparkSession, root: str, total: int = 15_000, seed: int = DEFAULT_SEED, folder: str | None = None) -> DataFrame:
    """Split a row budget across the feeds, write them as CSV and report rows and first and last ids.

    A later run into the same ``folder`` replaces the files that readers get.
    """
    mart = SalesMart(spark, root)
    specs = ordered_specs(mart.specs)
    version = versions.new_version(spark, folder or work_dir(spark, "generated_feeds"))
    paths = write_feeds(spark, root, total, version, seed)
    versions.publish(spark, version)
    counts = split_budget(total, specs)
    frames = []
    for spec in specs:
        back = read_feed_csv(spark, paths[spec.feed], spec)
        id_col = spec.source_of["transaction_id"]
        k = counts[spec.feed]
        agg = back.agg(F.count(F.lit(1)).alias("rows"),
                       F.min_by(id_col, F.regexp_extract(id_col, r"(\d+)$", 1).cast("long")).alias("first_id"),
                       F.max_by(id_col, F.regexp_extract(id_col, r"(\d+)$", 1).cast("long")).alias("last_id"))
        frames.append(agg.select(F.lit(spec.feed).alias("feed"), "rows",
                                 F.when(F.lit(k) > 0, F.col("first_id")).alias("first_id"),
                                 F.when(F.lit(k) > 0, F.col("last_id")).alias("last_id")))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def end_to_end_run(spark: SparkSession, root: str, total: int | None = None, seed: int = DEFAULT_SEED) -> DataFrame:
    """Generate feeds, build and store the master, compute the report and refresh the dashboards.

    The generated CSV feeds are parsed once into a conformed Parquet table,
    which the cleaning passes then read column-pruned; the deduplicated table
    is stored once and the master is its return-free rows. Returns one row
    per stage output with its row count.
    """
    mart = SalesMart(spark, root)
    specs = ordered_specs(mart.specs)
    if total is None:
        total = sum(mart.table(s.feed).count() for s in specs)
    out = work_dir(spark, "end_to_end")
    paths = write_feeds(spark, root, total, f"{out}/feeds", seed)
    union = union_feeds([conform_feed(read_feed_csv(spark, paths[s.feed], s), s) for s in specs])
    stores.write_parquet(union, f"{out}/conformed")
    conformed = spark.read.schema(CONFORMED_SCHEMA).parquet(f"{out}/conformed")
    clean = clean_sales(conformed)
    build = StoredMart(out)
    stores.write_parquet(clean.deduped_master_columns, build.path("deduped"))
    stores.write_parquet(exclude_returns(build.deduped(spark)), build.path("master"))
    write_summaries(build, build.deduped(spark))
    counts = write_dashboards(spark, build, build.path("dashboards")).select(F.concat(F.lit("dashboard_"), "table").alias("stage"), "rows")
    generated = spark.range(1).select(F.lit("generated_rows").alias("stage"), F.lit(total).cast("long").alias("rows"))
    return generated.unionByName(build.master(spark).agg(F.lit("master_rows").alias("stage"), F.count(F.lit(1)).alias("rows"))).unionByName(counts)
