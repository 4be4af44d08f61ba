"""Landing tables and lookups.

Each table is a Parquet dataset ``<root>/<name>.parquet``. Feeds are read with a
schema declared from their column map, never inferred. The lookups are tiny
configuration tables (one row per feed, category, month or product), so the
feed specs are read into Python objects; fact rows never are.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from ledgerline.schema import FEEDS, LANDING_TYPES, RAW_TYPES


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str, schema: T.StructType | None = None) -> DataFrame:
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


@dataclass(frozen=True)
class FeedSpec:
    """How one raw feed maps to the canonical table, and how to synthesise it."""

    feed: str
    feed_rank: int
    date_pattern: str
    lenient_dates: bool
    title_case_columns: tuple[str, ...]
    column_map: tuple[tuple[str, str], ...]  # (source column, canonical column) by position
    row_share: float = 0.0
    id_prefix: str = ""
    channels: tuple[str, ...] = ()
    payments: tuple[str, ...] = ()
    qty_min: int = 1
    qty_max: int = 1
    price_factor: float = 1.0
    discount_min: float = 0.0
    discount_max: float = 0.0
    return_rate: float = 0.0
    customer_prefix: str = ""
    extra: dict = field(default_factory=dict, compare=False, hash=False)

    @property
    def source_of(self) -> dict[str, str]:
        """canonical column -> source column."""
        return {canon: src for src, canon in self.column_map}

    @property
    def raw_schema(self) -> T.StructType:
        """Declared schema of the raw feed: business columns in their stored types, then landing columns."""
        fields = [T.StructField(src, RAW_TYPES[canon]) for src, canon in self.column_map]
        fields += [T.StructField(c, t) for c, t in LANDING_TYPES.items()]
        return T.StructType(fields)


def read_feed_specs(spark: SparkSession, root: str) -> dict[str, FeedSpec]:
    """All feed specs keyed by feed table name (a few rows of configuration)."""
    cols = read_table(spark, root, "feed_columns").select("feed", "position", "source_column", "canonical_column")
    by_feed: dict[str, list[tuple[int, str, str]]] = {}
    for r in cols.distinct().collect():
        by_feed.setdefault(r["feed"], []).append((r["position"], r["source_column"], r["canonical_column"]))
    specs = {}
    for r in read_table(spark, root, "feed_specs").collect():
        d = r.asDict()
        mapping = tuple((s, c) for _, s, c in sorted(by_feed.get(d["feed"], [])))
        specs[d["feed"]] = FeedSpec(
            feed=d["feed"],
            feed_rank=int(d["feed_rank"]),
            date_pattern=d["date_pattern"],
            lenient_dates=bool(d["lenient_dates"]),
            title_case_columns=tuple(d.get("title_case_columns") or ()),
            column_map=mapping,
            row_share=float(d.get("row_share") or 0.0),
            id_prefix=d.get("id_prefix") or "",
            channels=tuple(d.get("channels") or ()),
            payments=tuple(d.get("payments") or ()),
            qty_min=int(d.get("qty_min") or 1),
            qty_max=int(d.get("qty_max") or 1),
            price_factor=float(d.get("price_factor") or 1.0),
            discount_min=float(d.get("discount_min") or 0.0),
            discount_max=float(d.get("discount_max") or 0.0),
            return_rate=float(d.get("return_rate") or 0.0),
            customer_prefix=d.get("customer_prefix") or "",
        )
    return specs


def ordered_specs(specs: dict[str, FeedSpec]) -> list[FeedSpec]:
    """Feed specs in the order the feeds are combined."""
    return sorted(specs.values(), key=lambda s: (s.feed_rank, s.feed))


def read_feed(spark: SparkSession, root: str, spec: FeedSpec, with_row_identity: bool = False) -> DataFrame:
    """A raw feed read with its declared schema.

    ``with_row_identity`` adds ``_file`` and ``_row`` (file path and row position
    from the Parquet metadata), which tell apart verbatim copies of a line.
    """
    df = read_table(spark, root, spec.feed, spec.raw_schema)
    if with_row_identity:
        df = df.selectExpr("*", "_metadata.file_path AS _file", "_metadata.row_index AS _row")
    return df


def feed_names() -> list[str]:
    return list(FEEDS)
