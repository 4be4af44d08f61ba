"""Mixing sources to target weights by entropy balancing.

Each document gets a rate: how often the mix takes it on average. Of all rates
that give every source its target number of words, the ones closest to taking
each document once, in relative entropy weighted by words, are wanted. They are
exponentially tilted, ``exp(lambda of the source)``, where the lambdas minimise
the convex dual; Newton's iterations find them from per-source sums.

Rates become whole copies by systematic rounding along each source's documents
in order of size, so the words taken miss a target by at most about the
source's largest document. What is missing or over then goes to smaller ones.

Everything here is DataFrame operations. Rows are grouped by source, size and a
hash before any ordering, so a source of any share is spread over many groups.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.sources.shared import stored

NEWTON_STEPS = 40
# Groups that the documents of one source and size are dealt into.
SPREAD = 64
# Times that what a source's copies miss of its target is evened out; each leaves a fraction of it.
CORRECTIONS = 4


def count_words(text: Column) -> Column:
    """Runs of characters other than ASCII white space; null has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, ceiling: float) -> DataFrame:
    """Target words by source from rows (source, source_size).

    Sources in code point order, null last, get ``weights`` in turn, repeating.
    They split ``share`` times all words by weight; none gets more than
    ``ceiling`` times its own, and what is over is split among the others again.
    That ends where every uncapped source gets the same words per weight: the
    sources are sorted by the level at which they fill up, and the level is the
    first one at which the next source isn't full yet.
    """
    everything = Window.partitionBy()
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    by_level = Window.orderBy("fills_at", F.col("source").asc_nulls_last())
    w = F.element_at(F.array(*map(F.lit, map(float, weights))), F.pmod(F.row_number().over(in_order) - 1, F.lit(len(weights))) + 1)
    rows = sizes.withColumn("weight", w).withColumn("most", F.col("source_size") * ceiling).withColumn("fills_at", F.col("most") / F.col("weight"))
    rows = rows.withColumn("filled", F.coalesce(F.sum("most").over(by_level.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0)))
    rows = rows.withColumn("open", F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)))
    rows = rows.withColumn("level", (F.sum("source_size").over(everything) * share - F.col("filled")) / F.col("open"))
    level = F.max(F.when(F.col("level") <= F.col("fills_at"), F.col("level"))).over(everything)
    return rows.withColumn("water", level).select("source", "source_size", F.least("most", F.coalesce(F.col("weight") * F.col("water"), F.col("most"))).alias("target"))


def tilt(size: Column, target: Column) -> Column:
    """The rate ``exp(lambda)`` at the minimum of ``size * exp(lambda) - target * lambda``, by Newton's iterations.

    The first step starts at lambda = 0; steps towards smaller values are
    limited to 1 by the function's own shape, and larger ones are cut to 1.
    """
    step = lambda x, _: x - F.greatest(F.lit(-1.0), (size * F.exp(x) - target) / (size * F.exp(x)))
    rate = F.exp(F.aggregate(F.sequence(F.lit(1), F.lit(NEWTON_STEPS)), F.lit(0.0), step))
    return F.when((size > 0) & (target > 0), rate).otherwise(0.0)


def mix_sources(
    docs: DataFrame,
    weights: list[float],
    share: float = 1.5,
    ceiling: int = 2,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """How many copies of each document the mix takes.

    Returns a row per row of ``docs``: ``id_col``, ``source``, ``size`` (words),
    ``source_size``, ``target`` (words wanted from its source), ``copies`` (0 to
    ``ceiling``) and ``taken`` (copies times size). The choice depends on ids,
    sizes and sources alone, so reruns agree. A null source is a source of its
    own; a null or empty text has size 0 and is taken once. Other columns are
    ignored.
    """
    key = F.xxhash64(F.col(id_col))
    sized = stored(docs.select(F.col(id_col).alias("id"), F.col(source_col).alias("source"), count_words(F.col(text_col)).alias("size"), key.alias("key")), "document-sizes")
    placed = sized.where("size > 0").withColumn("lot", F.pmod("key", F.lit(SPREAD)))
    sources = source_targets(sized.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, ceiling)
    sources = stored(sources.withColumn("rate", F.least(F.lit(float(ceiling)), tilt(F.col("source_size"), F.col("target")))), "source-rates")

    # One row per source, size and lot: how many copies its n documents get together.
    groups = placed.groupBy("source", "size", "lot").agg(F.count("*").alias("n"))
    same_source = F.col("source").eqNullSafe(F.col("of"))
    groups = groups.join(sources.select(F.col("source").alias("of"), "rate", "target"), same_source).drop("of")
    up_to = F.sum("n").over(Window.partitionBy("source").orderBy(F.desc("size"), "lot"))
    due = lambda n: F.floor(n * F.col("rate") + 0.5)
    groups = groups.withColumn("up_to", up_to).withColumn("given", due(F.col("up_to")) - due(F.col("up_to") - F.col("n")))
    for _ in range(CORRECTIONS):
        gap = F.col("target") - F.sum(F.col("given") * F.col("size")).over(Window.partitionBy("source"))
        groups = groups.withColumn("gap", gap)
        room = F.when(F.col("gap") > 0, F.col("n") * ceiling - F.col("given")).otherwise(F.col("given"))
        groups = groups.withColumn("change", F.least(room, F.floor(F.abs("gap") / F.col("size"))))
        # Largest documents first, as many as fit into the gap together.
        so_far = F.sum(F.col("change") * F.col("size")).over(Window.partitionBy("source").orderBy(F.desc(F.col("change") > 0), F.desc("size"), "lot"))
        groups = groups.withColumn("change", F.when(so_far <= F.abs("gap"), F.col("change")).otherwise(0))
        groups = groups.withColumn("given", F.col("given") + F.signum("gap").cast("long") * F.col("change"))
    groups = stored(groups.select(F.col("source").alias("of"), F.col("size").alias("of_size"), F.col("lot").alias("of_lot"), "n", "given"), "copies-by-size")

    nth = F.row_number().over(Window.partitionBy("source", "size", "lot").orderBy("key", "id"))
    share_of = lambda k: F.floor(F.col("given") * k / F.col("n"))
    in_group = same_source & (F.col("size") == F.col("of_size")) & (F.col("lot") == F.col("of_lot"))
    chosen = placed.withColumn("nth", nth).join(groups, in_group).withColumn("copies", share_of(F.col("nth")) - share_of(F.col("nth") - 1))
    empty = sized.where("size = 0").withColumn("copies", F.lit(1).cast("long"))
    every = chosen.select("id", "source", "size", "copies").unionByName(empty.select("id", "source", "size", "copies"))
    return every.join(sources.withColumnRenamed("source", "of"), same_source).select(
        F.col("id").alias(id_col), F.col("of").alias("source"), "size", "source_size", "target", F.col("copies").cast("int").alias("copies"), (F.col("copies") * F.col("size")).alias("taken")
    )


def repeat_documents(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text") -> DataFrame:
    """Each row of ``docs`` as often as ``mix``, made from the same rows, takes it.

    Rows that repeat an id or have none are told apart by source, size and
    their place among the rows that share these, so each has its own copies.
    """
    mix = mix.select(F.col(id_col).alias("mix id"), F.col("source").alias("mix source"), F.col("size").alias("mix size"), F.col("copies").alias("mix copies"))
    mix = stored(mix, "copies-by-row")
    ids = mix.groupBy("mix id").agg(F.count("*").alias("n_rows"), F.max("mix copies").alias("mix copies"))
    same_id = F.col(id_col) == F.col("mix id")
    single = ids.where("n_rows = 1 and `mix id` is not null and `mix copies` > 0").drop("n_rows")
    taken = docs.join(single, same_id).select(*docs.columns, "mix copies")
    if not ids.where("n_rows > 1 or `mix id` is null").isEmpty():
        repeated = ids.where("n_rows > 1 and `mix id` is not null").select("mix id")
        rows = docs.join(repeated, same_id, "left_semi").unionByName(docs.where(F.col(id_col).isNull()))
        rows = rows.withColumn("own size", count_words(F.col(text_col)))
        rows = rows.withColumn("own place", F.row_number().over(Window.partitionBy(id_col, source_col, "own size").orderBy(F.xxhash64(text_col))))
        counts = mix.join(repeated, "mix id", "left_semi").unionByName(mix.where("`mix id` is null"))
        counts = counts.withColumn("mix place", F.row_number().over(Window.partitionBy("mix id", "mix source", "mix size").orderBy(F.desc("mix copies"))))
        same_row = F.col(id_col).eqNullSafe(F.col("mix id")) & F.col(source_col).eqNullSafe(F.col("mix source")) & (F.col("own size") == F.col("mix size")) & (F.col("own place") == F.col("mix place"))
        taken = taken.unionByName(rows.join(counts.where("`mix copies` > 0"), same_row).select(*docs.columns, "mix copies"))
    return taken.withColumn("mix copy", F.explode(F.sequence(F.lit(1), F.col("mix copies")))).select(*docs.columns)
