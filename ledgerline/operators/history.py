"""What deliveries changed over time: the versions of each transaction, and restated revenue.

Both operators read conformed rows and order the deliveries of a transaction by
(loaded_at, batch_id, line_no). Rows that agree in all three are copies, so a
batch that is read twice changes nothing. Rows without an id are left out.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.numeric import MONEY_TYPE, round_half_even
from ledgerline.operators.repeats import split_repeated
from ledgerline.operators.upsert import LATEST_KEYS
from ledgerline.schema import CANONICAL_COLUMNS


def transaction_versions(rows: DataFrame) -> DataFrame:
    """One row per version of each transaction, with the time from which and until which it held.

    A version is an unbroken run of deliveries that agree in all canonical
    columns; ``valid_to`` is null for the last one. A transaction delivered once
    has one version; only the deliveries of the others are compared.
    """
    by_id = Window.partitionBy("transaction_id").orderBy(*LATEST_KEYS)
    once, others = split_repeated(rows.where(F.col("transaction_id").isNotNull()), "transaction_id")
    known = others.dropDuplicates(["transaction_id", *LATEST_KEYS])
    same = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.lag(c).over(by_id)) for c in CANONICAL_COLUMNS])
    starts = known.withColumn("_place", F.row_number().over(by_id)).withColumn("_same", same).where("_place = 1 or not _same")
    valid_to = F.lead("loaded_at").over(by_id)
    versions = starts.withColumn("version", F.row_number().over(by_id)).withColumn("valid_to", valid_to).withColumn(
        "is_current", F.lead("version").over(by_id).isNull())
    only = once.withColumn("version", F.lit(1)).withColumn("valid_to", F.lit(None).cast("timestamp_ntz")).withColumn("is_current", F.lit(True))
    columns = [*CANONICAL_COLUMNS, "version", F.col("loaded_at").alias("valid_from"), "valid_to", "is_current"]
    return only.select(*columns).unionByName(versions.select(*columns))


def revenue_restatement(rows: DataFrame) -> DataFrame:
    """Revenue of each sale month as known at the end of every month in which rows landed.

    A transaction counts by its latest delivery so far, if that has a date, a
    revenue and no return. Only changes are added up: a month-end state adds its
    amount to its sale month and takes away what the state before it had added.
    """
    by_id = Window.partitionBy("transaction_id").orderBy(*LATEST_KEYS)
    counts = F.col("date").isNotNull() & F.col("revenue").isNotNull() & (F.col("is_returned") == 0)
    states = (
        rows.where(F.col("transaction_id").isNotNull())
        .select(
            "transaction_id", *LATEST_KEYS, F.trunc(F.col("loaded_at").cast("date"), "MM").alias("landed"),
            F.when(counts, F.trunc("date", "MM")).alias("sale_month"), F.when(counts, F.col("revenue").cast(MONEY_TYPE)).alias("amount"),
        )
        .withColumn("_next", F.lead("landed").over(by_id))
        .where("_next is null or _next <> landed")
        .withColumn("_month_before", F.lag("sale_month").over(by_id))
        .withColumn("_amount_before", F.lag("amount").over(by_id))
    )
    added = F.struct("sale_month", "amount", F.lit(1).alias("orders"))
    taken = F.struct(F.col("_month_before").alias("sale_month"), (-F.col("_amount_before")).cast(MONEY_TYPE).alias("amount"), F.lit(-1).alias("orders"))
    changes = states.select("landed", F.inline(F.array(added, taken))).groupBy("sale_month", "landed").agg(
        F.sum("amount").alias("amount"), F.sum("orders").alias("orders"))

    # From here on there is a row per sale month and landing month. Rows without a sale month only tell when rows landed.
    months = changes.withColumn("_landings", F.collect_set("landed").over(Window.partitionBy())).where("sale_month is not null")
    months = months.groupBy("sale_month").agg(
        F.min("landed").alias("_first"), F.first("_landings").alias("_landings"),
        F.map_from_entries(F.collect_list(F.struct("landed", F.struct("amount", "orders")))).alias("_changes"),
    )
    cells = months.select("sale_month", "_changes", F.explode(F.filter("_landings", lambda m: m >= F.col("_first"))).alias("landed"))
    change = F.try_element_at("_changes", F.col("landed"))
    cells = cells.withColumn("_amount", F.coalesce(change["amount"], F.lit(0).cast(MONEY_TYPE))).withColumn("_orders", F.coalesce(change["orders"], F.lit(0)))
    so_far = Window.partitionBy("sale_month").orderBy("landed")
    return cells.select(
        "sale_month", F.last_day("landed").alias("as_of"),
        round_half_even(F.sum("_amount").over(so_far), 2).alias("revenue"),
        F.sum("_orders").over(so_far).alias("orders"),
        round_half_even(F.col("_amount"), 2).alias("revenue_change"),
    ).orderBy("sale_month", "as_of")
