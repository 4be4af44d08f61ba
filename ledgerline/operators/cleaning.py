"""Cleaning the conformed union into the master table.

The steps run in a fixed order, because the order changes the answer:

1. drop rows without a sale date;
2. fill missing revenue with the exact median of known revenue in the same
   category (medians include outliers, duplicates and returns);
3. drop rows whose revenue is missing or above the global exact 99.9th
   percentile (computed after imputation);
4. keep the first row of each transaction id by feed, landing time, file and
   line (if that first row is an outlier, the next one survives);
5. keep rows whose return flag is 0 (if the first row is a return, the id
   disappears);
6. add calendar columns.

Medians and the cap come from ``exact_quantiles`` and reach the rows as a
broadcast lookup and a literal. Deduplication leaves rows whose id occurs once
where they are. Of the others it keeps ``row_number() = 1`` per id, which Spark
plans with a partial group limit before the shuffle, so a hot id (such as the
missing one) is cut to one row per map task instead of landing whole in one
partition.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.operators.quantiles import count_values, counted_quantiles, exact_quantile_value, exact_quantiles
from ledgerline.operators.repeats import split_repeated
from ledgerline.schema import MASTER_COLUMNS, ORDER_KEYS

MEDIAN_Q = 0.5
CAP_Q = 0.999


def drop_null_dates(df: DataFrame, date: str = "date") -> DataFrame:
    """Rows whose date is not NULL, unchanged."""
    return df.where(F.col(date).isNotNull())


def category_medians(dated: DataFrame, key: str = "category", value: str = "revenue") -> DataFrame:
    """Exact median of known ``value`` per non-null ``key``: columns key, known_rows, median_revenue."""
    med = exact_quantiles(dated.where(F.col(key).isNotNull()), value, MEDIAN_Q, by=[key])
    return med.select(key, F.col("n").alias("known_rows"), F.col("quantile").alias("median_revenue"))


def _lookup(df: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Left join of a stored per-key table; Spark broadcasts it by its real size."""
    return df.join(table, on=key, how="left")


def impute_group_median(dated: DataFrame, medians: DataFrame | None = None, key: str = "category",
                        value: str = "revenue", keep_median: bool = False) -> DataFrame:
    """Fill NULL ``value`` with its key's median; known values and NULL keys stay as they are."""
    if medians is None:
        medians = category_medians(dated, key, value)
    table = medians.select(key, F.col("median_revenue").alias("_median"))
    out = _lookup(dated, table, key).withColumn(value, F.coalesce(F.col(value), F.col("_median")))
    cols = list(dated.columns) + (["_median"] if keep_median else [])
    return out.select(*cols)


def revenue_cap(imputed: DataFrame, value: str = "revenue", q: float = CAP_Q) -> tuple[int, float | None]:
    """(n, cap): count of non-null values and their exact interpolated ``q`` quantile."""
    return exact_quantile_value(imputed, value, q)


def revenue_counts(dated: DataFrame) -> DataFrame:
    """How often each revenue occurs per category, missing ones included: all that medians and cap depend on."""
    return count_values(dated, "revenue", ["category"])


def counted_medians(counts: DataFrame) -> DataFrame:
    """``category_medians`` from ``revenue_counts``."""
    medians = counted_quantiles(counts.where(F.col("category").isNotNull()), "revenue", MEDIAN_Q, ["category"])
    return medians.select("category", F.col("n").alias("known_rows"), F.col("quantile").alias("median_revenue"))


def counted_cap(counts: DataFrame, medians: DataFrame) -> tuple[int, float | None]:
    """``revenue_cap`` from ``revenue_counts``: missing revenue counts as its category's median."""
    row = counted_quantiles(impute_group_median(counts, medians), "revenue", CAP_Q).first()
    return (0, None) if row is None else (row["n"], row["quantile"])


def trim_upper_quantile(imputed: DataFrame, cap: float | None, value: str = "revenue") -> DataFrame:
    """Rows with ``value <= cap``; NULL values (and everything, when there is no cap) are dropped."""
    if cap is None:
        return imputed.where(F.lit(False))
    return imputed.where(F.col(value) <= F.lit(float(cap)))


def dedup_keep_first(df: DataFrame, key: str = "transaction_id", order: list[str] | None = None) -> DataFrame:
    """One row per ``key`` (NULL keys form one group): the smallest by ``order``.

    Rows tied on every order key must be identical copies, so any of them is
    the answer. Only rows whose key may be repeated are sorted and moved. For
    them, filtering ``row_number() = 1`` lets Spark insert a partial group limit
    before the shuffle: each map task keeps only its first row per key, so a
    hot key (such as the missing id) never moves whole.
    """
    order = list(order or ORDER_KEYS)
    w = Window.partitionBy(key).orderBy(*[F.col(c).asc_nulls_first() for c in order])
    once, others = split_repeated(df, key)
    return once.unionByName(others.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn"))


def exclude_returns(df: DataFrame, flag: str = "is_returned") -> DataFrame:
    """Rows whose return flag is 0; returned and unknown rows leave revenue analysis."""
    return df.where(F.col(flag) == 0)


def calendar_columns(df: DataFrame, date: str = "date") -> DataFrame:
    """Adds year, month, quarter, short English month name and ISO week of ``date``."""
    d = F.col(date)
    return df.withColumns(
        {
            "year": F.year(d),
            "month": F.month(d),
            "quarter": F.quarter(d),
            "month_name": F.date_format(d, "MMM"),
            "week": F.weekofyear(d),
        }
    )


@dataclass
class CleanResult:
    """The master and every intermediate of one cleaning run (all lazy but medians and cap)."""

    dated: DataFrame
    medians: DataFrame
    imputed: DataFrame
    cap_n: int
    cap: float | None
    trimmed: DataFrame
    deduped: DataFrame
    master: DataFrame

    @property
    def deduped_master_columns(self) -> DataFrame:
        """Step-4 rows (returns still present) with calendar columns, in master layout."""
        return calendar_columns(self.deduped).select(*MASTER_COLUMNS)


def clean_sales(union: DataFrame, medians: DataFrame | None = None, cap: tuple[int, float | None] | None = None) -> CleanResult:
    """Run the six cleaning steps on conformed rows; ``master`` has the 18 master columns.

    ``medians`` and ``cap`` may be passed in when already known (for example
    from a previous run over the same input).
    """
    base = union.select(*[c for c in union.columns if not c.startswith("_")])
    dated = drop_null_dates(base)
    if medians is None:
        medians = category_medians(dated)
    imputed = impute_group_median(dated, medians)
    cap_n, cap_v = cap if cap is not None else revenue_cap(imputed)
    trimmed = trim_upper_quantile(imputed, cap_v)
    deduped = dedup_keep_first(trimmed)
    master = calendar_columns(exclude_returns(deduped)).select(*MASTER_COLUMNS)
    return CleanResult(dated, medians, imputed, cap_n, cap_v, trimmed, deduped, master)


def removal_reason(cap: float | None) -> Column:
    """Reason a row leaves in steps 1-3, given the imputed revenue in ``revenue``."""
    over = F.lit(False) if cap is None else F.col("revenue") > F.lit(float(cap))
    return (
        F.when(F.col("date").isNull(), F.lit("no_date"))
        .when(F.col("revenue").isNull(), F.lit("no_revenue"))
        .when(over, F.lit("above_cap"))
    )


def annotate_removals(union: DataFrame, medians: DataFrame, cap: float | None) -> DataFrame:
    """Every union row with ``_missing`` (no revenue before imputation) and ``reason`` of steps 1-3.

    ``reason`` is NULL for rows that reach deduplication. Revenue is the imputed one.
    """
    table = medians.select("category", F.col("median_revenue").alias("_median"))
    looked = _lookup(union, table, "category")
    dated = F.col("date").isNotNull()
    imputed = F.when(dated, F.coalesce(F.col("revenue"), F.col("_median"))).otherwise(F.col("revenue"))
    return (
        looked.withColumn("_missing", dated & F.col("revenue").isNull())
        .withColumn("revenue", imputed)
        .withColumn("reason", removal_reason(cap))
        .drop("_median")
    )


def cleaning_rejects(union_with_identity: DataFrame, medians: DataFrame, cap: float | None) -> DataFrame:
    """Every union row that cleaning removes, with the first step that removed it.

    ``union_with_identity`` must carry ``_file`` and ``_row``, which with
    ``source_rank`` identify a row and tell verbatim copies apart. The kept
    row of each id is found by aggregation. Only ids that occur more than once
    are joined back to the rows, to tell the kept row from its duplicates.
    """
    out = ["source_rank", "batch_id", "line_no", "transaction_id", "reason"]
    rows = annotate_removals(union_with_identity, medians, cap)
    early = rows.where(F.col("reason").isNotNull()).select(*out)
    survivors = rows.where(F.col("reason").isNull())
    ids = survivors.groupBy("transaction_id").agg(
        F.min(F.struct(*ORDER_KEYS, "_file", "_row", "is_returned")).alias("_w"), F.count(F.lit(1)).alias("_n")
    )
    returned = ids.where(F.coalesce(F.col("_w.is_returned") != 0, F.lit(True))).select(
        "_w.source_rank", "_w.batch_id", "_w.line_no", "transaction_id", F.lit("returned").alias("reason")
    )
    repeated = ids.where("_n > 1").select(F.col("transaction_id").alias("_id"), F.struct("_w.source_rank", "_w._file", "_w._row").alias("_kept"))
    duplicates = (
        survivors.join(repeated, F.col("transaction_id").eqNullSafe(F.col("_id")))
        .where(F.struct("source_rank", "_file", "_row") != F.col("_kept"))
        .withColumn("reason", F.lit("duplicate"))
        .select(*out)
    )
    return early.unionByName(duplicates).unionByName(returned)


def cleaning_audit(union: DataFrame, medians: DataFrame, cap: float | None, feed_ranks: dict[str, int]) -> DataFrame:
    """One row of counts per cleaning step (see ``CleanResult``), lazily, in two aggregations.

    Row counts come from one pass over the annotated union; duplicates and
    returns from deduplicating the ids with their order and return flag.
    """
    rows = annotate_removals(union.select(*[c for c in union.columns if not c.startswith("_")]), medians, cap)
    reason = F.col("reason")
    rank = F.col("source_rank")
    feeds = [
        F.count_if(rank == F.lit(feed_ranks.get(name, -1))).alias(f"{label}_rows")
        for label, name in (("online", "online_orders"), ("retail", "retail_sales"), ("wholesale", "wholesale_invoices"))
    ]
    counts = rows.agg(
        *feeds,
        F.count(F.lit(1)).alias("combined_rows"),
        F.count_if(F.col("date").isNotNull()).alias("dated_rows"),
        F.count_if(F.col("_missing")).alias("missing_revenue"),
        F.count_if(F.col("_missing") & F.col("revenue").isNotNull()).alias("filled_revenue"),
        F.count_if(reason == "no_revenue").alias("unimputable_revenue"),
        F.count_if(reason == "above_cap").alias("above_cap"),
        F.count_if(reason.isNull()).alias("_survivors"),
    )
    ids = (
        dedup_keep_first(rows.where(reason.isNull()).select("transaction_id", *ORDER_KEYS, "is_returned"), order=[*ORDER_KEYS, "is_returned"])
        .agg(
            F.count(F.lit(1)).alias("_ids"),
            F.count_if(F.coalesce(F.col("is_returned") != 0, F.lit(True))).alias("returns"),
        )
    )
    out = counts.crossJoin(ids)
    return out.select(
        "online_rows", "retail_rows", "wholesale_rows", "combined_rows", "dated_rows", "missing_revenue",
        "filled_revenue", "unimputable_revenue",
        F.lit(cap).cast("double").alias("revenue_cap"),
        "above_cap",
        (F.col("_survivors") - F.col("_ids")).alias("duplicates"),
        "returns",
        (F.col("_ids") - F.col("returns")).alias("kept_rows"),
        (F.col("combined_rows") - (F.col("_ids") - F.col("returns"))).alias("removed_rows"),
    )
