"""Synthetic feeds of any size, for load tests.

Each row is built from ``spark.range(n)``: every random draw is a hash of
(seed, feed, field, row id) scaled to [0, 1), so the same n and seed give the
same rows however the range is partitioned, and generation is fully
parallel. Distributions follow the feed specs, the category and product
catalogues and the month factors.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.functions.numeric import round_scaled
from ledgerline.schema import RAW_TYPES, REGIONS
from ledgerline.sources.tables import FeedSpec

# First transaction number of each feed (row i gets offset + i).
ID_OFFSETS = {"online_orders": 10000, "retail_sales": 20000, "wholesale_invoices": 30000}
# Inclusive range of customer numbers of each feed.
CUSTOMER_RANGES = {"online_orders": (1000, 9999), "retail_sales": (1000, 9999), "wholesale_invoices": (100, 999)}
# Injected defects of the retail feed: share of lower-cased regions, share of missing revenue.
RETAIL_LOWER_REGION = 0.03
RETAIL_MISSING_REVENUE = 0.02
YEAR_START = "2023-01-01"
DAYS_IN_YEAR = 365


@dataclass(frozen=True)
class Catalogue:
    """Category weights and price ranges, products per category, month factors."""

    categories: list[tuple[str, float, float, float]]  # (category, weight, price_min, price_max)
    products: dict[str, list[str]]
    month_factors: dict[int, float]

    @staticmethod
    def read(category_catalog: DataFrame, product_catalog: DataFrame, month_factors: DataFrame) -> "Catalogue":
        cats = sorted((r["category"], float(r["weight"]), float(r["price_min"]), float(r["price_max"]))
                      for r in category_catalog.collect())
        prods: dict[str, list[tuple[int, str]]] = {}
        for r in product_catalog.collect():
            prods.setdefault(r["category"], []).append((int(r["popularity_rank"]), r["product_name"]))
        products = {c: [p for _, p in sorted(v)] for c, v in prods.items()}
        factors = {int(r["month"]): float(r["factor"]) for r in month_factors.collect()}
        return Catalogue(cats, products, factors)


def uniform(seed: int, feed: str, field: str) -> Column:
    """A uniform draw in [0, 1) from the row id, stable under any partitioning."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(f"{feed}.{field}"), F.col("id"))
    return F.shiftrightunsigned(h, 11).cast("double") / F.lit(float(1 << 53))


def _pick(values: list[str], u: Column) -> Column:
    arr = F.array(*[F.lit(v) for v in values])
    return F.element_at(arr, (F.floor(u * len(values)) + 1).cast("int"))


def _weighted(choices: list[tuple[str, float]], u: Column) -> Column:
    total = sum(w for _, w in choices)
    acc, expr = 0.0, None
    for name, w in choices[:-1]:
        acc += w / total
        expr = (F.when(u < acc, F.lit(name)) if expr is None else expr.when(u < acc, F.lit(name)))
    last = F.lit(choices[-1][0])
    return last if expr is None else expr.otherwise(last)


def text_date_format(pattern: str) -> str:
    """Zero-padded output layout of a parse pattern ('d/M/yyyy' -> 'dd/MM/yyyy')."""
    out, i = [], 0
    while i < len(pattern):
        if pattern.startswith("yyyy", i):
            out.append("yyyy")
            i += 4
        elif pattern[i] in "Md":
            letter = pattern[i]
            while i < len(pattern) and pattern[i] == letter:
                i += 1
            out.append(letter * 2)
        else:
            out.append(pattern[i])
            i += 1
    return "".join(out)


def generate_feed(spark: SparkSession, spec: FeedSpec, catalogue: Catalogue, n: int, seed: int = 42,
                  partitions: int | None = None) -> DataFrame:
    """``n`` rows of one feed in its own column names and stored types."""
    feed = spec.feed

    def u(field: str) -> Column:
        return uniform(seed, feed, field)

    base = spark.range(0, int(n), numPartitions=partitions) if partitions else spark.range(0, int(n))
    cat = _weighted([(c, w) for c, w, _, _ in catalogue.categories], u("category"))
    lo = F.element_at(F.create_map(*[x for c, _, a, _ in catalogue.categories for x in (F.lit(c), F.lit(a))]), cat)
    hi = F.element_at(F.create_map(*[x for c, _, _, b in catalogue.categories for x in (F.lit(c), F.lit(b))]), cat)
    product_map = F.create_map(*[x for c, ps in sorted(catalogue.products.items())
                                 for x in (F.lit(c), F.array(*[F.lit(p) for p in ps]))])
    products = F.element_at(product_map, cat)
    product = F.element_at(products, (F.floor(u("product") * F.size(products)) + 1).cast("int"))
    day = F.date_add(F.lit(YEAR_START).cast("date"), F.floor(u("date") * DAYS_IN_YEAR).cast("int"))
    price = round_scaled((lo + u("price") * (hi - lo)) * F.lit(spec.price_factor), 2)
    qty = (F.lit(spec.qty_min) + F.floor(u("quantity") * (spec.qty_max - spec.qty_min + 1))).cast("long")
    factor = F.coalesce(
        F.element_at(F.create_map(*[x for m, f in sorted(catalogue.month_factors.items()) for x in (F.lit(m), F.lit(f))]),
                     F.month(day)),
        F.lit(1.0),
    )
    revenue = round_scaled(price * qty * factor, 2)
    region = _pick(REGIONS, u("region"))
    if feed == "retail_sales":
        region = F.when(u("region_case") < RETAIL_LOWER_REGION, F.lower(region)).otherwise(region)
        revenue = F.when(u("revenue_missing") >= RETAIL_MISSING_REVENUE, revenue)
    c_lo, c_hi = CUSTOMER_RANGES.get(feed, (1000, 9999))
    customer = F.concat(F.lit(spec.customer_prefix),
                        (F.lit(c_lo) + F.floor(u("customer") * (c_hi - c_lo + 1))).cast("long").cast("string"))
    canonical = {
        "transaction_id": F.concat(F.lit(spec.id_prefix), (F.col("id") + ID_OFFSETS.get(feed, 0)).cast("string")),
        "date": F.date_format(day, text_date_format(spec.date_pattern)),
        "product_name": product,
        "category": cat,
        "region": region,
        "channel": _pick(list(spec.channels), u("channel")) if spec.channels else F.lit(None).cast("string"),
        "quantity": qty,
        "unit_price": price,
        "revenue": revenue,
        "payment_method": _pick(list(spec.payments), u("payment")) if spec.payments else F.lit(None).cast("string"),
        "customer_id": customer,
        "discount_pct": round_scaled(F.lit(spec.discount_min) + u("discount") * (spec.discount_max - spec.discount_min), 2),
        "is_returned": F.when(u("returned") < spec.return_rate, 1).otherwise(0),
    }
    cols = [canonical[canon].cast(RAW_TYPES[canon]).alias(src) for src, canon in spec.column_map]
    return base.select(*cols)


def split_budget(total: int, specs: list[FeedSpec]) -> dict[str, int]:
    """Row counts per feed: floor(total * share) for each but the last feed, which takes the rest."""
    out, used = {}, 0
    for s in specs[:-1]:
        k = int(total * s.row_share)
        out[s.feed] = k
        used += k
    out[specs[-1].feed] = total - used
    return out
