"""What each document filter removes, for every order in which the filters can run.

A document's outcome depends only on the set of filters that it fails, its
mask. So the corpus is reduced to counts per mask, and everything else follows
from those: a walk in Gray-code order visits every subset of filters, switching
one filter on or off at a time, and keeps the number of survivors current. The
survivors of two subsets that differ in one filter tell what that filter removes
after the others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import permutations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WORD_GAP = r"[\x20\x09-\x0D]+"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
# Counted per mask: all documents, those labelled good and those labelled toxic.
COUNTS = ["n", "good", "toxic"]
STEP_COLUMNS = "part string, filter_order string, step int, kept long, removed long, redundant long, unique_fails long, good_lost long, toxic_lost long, shapley long"


def text_filters(text: Column, words: Column, distinct_words: Column) -> dict[str, Column]:
    """True where a text fails: too short, repetitive, shouting, or full of symbols."""
    return {
        "A": words < 50,
        "B": 100 * distinct_words < 65 * words,
        "C": 100 * (F.length(text) - F.length(F.translate(text, UPPER, ""))) > 5 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """Rows (id, part, mask, content): bit i of ``mask`` is set if the text fails the i-th of ``text_filters``.

    ``content`` is a digest of the text. A null text counts as empty, a null part as the empty string.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(part_col).cast("string"), F.lit("")).alias("part"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    rows = rows.withColumn("words", F.array_remove(F.split("text", WORD_GAP), ""))
    counted = rows.select("id", "part", "text", F.size("words").alias("words"), F.size(F.array_distinct("words")).alias("distinct_words"))
    fails = text_filters(F.col("text"), F.col("words"), F.col("distinct_words"))
    mask = reduce(lambda a, b: a + b, [F.when(f, 1 << i).otherwise(0) for i, f in enumerate(fails.values())])
    return counted.select("id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("content"))


def mask_counts(masks: DataFrame, labels: DataFrame, copy_bit: int) -> DataFrame:
    """Documents per part and mask, after marking copies: rows (part, mask, n, good, toxic).

    A row is a copy, and gets ``copy_bit``, if a smaller id has the same
    content anywhere. ``labels`` has (id, good, toxic) with a row per id. Rows are
    added up per content before they meet, so one content in very many rows
    is one row per task and part. Rows without an id are never copies.
    """
    per_id = masks.join(labels, "id", "left").groupBy("content", "part", "mask", "id").agg(
        F.count("*").alias("n"), F.count_if("good").alias("good"), F.count_if("toxic").alias("toxic")
    )
    sums = [F.sum(c).alias(c) for c in COUNTS]
    first = F.min(F.when(F.col("id").isNotNull(), F.struct("id", *COUNTS))).alias("first")
    unnamed = [F.sum(F.when(F.col("id").isNull(), F.col(c)).otherwise(0)).alias(f"unnamed_{c}") for c in COUNTS]
    per_part = per_id.groupBy("content", "part", "mask").agg(*sums, first, *unnamed)
    least = per_part.groupBy("content").agg(F.min("first.id").alias("least"), F.collect_list(F.struct("part", "mask", *COUNTS, "first", *[f"unnamed_{c}" for c in COUNTS])).alias("parts"))
    parts = least.select("least", F.explode("parts").alias("p")).select("least", "p.*")
    originals = [F.when(F.col("first.id") == F.col("least"), F.col(f"first.{c}")).otherwise(0) + F.col(f"unnamed_{c}") for c in COUNTS]
    split = parts.select(
        "part",
        F.explode(
            F.array(
                F.struct("mask", *[o.alias(c) for o, c in zip(originals, COUNTS, strict=True)]),
                F.struct((F.col("mask") + copy_bit).alias("mask"), *[(F.col(c) - o).alias(c) for o, c in zip(originals, COUNTS, strict=True)]),
            )
        ).alias("cell"),
    )
    return split.select("part", "cell.*").groupBy("part", "mask").agg(*sums)


def survivors_by_subset(cells: np.ndarray, n_filters: int) -> np.ndarray:
    """Counts that pass every subset of filters: ``[subset, ...]`` from ``cells[mask, ...]``.

    The walk switches one filter at a time. Each cell knows how many active
    filters it fails; it leaves the running total when that number rises from 0
    and comes back when it falls to 0.
    """
    masks = np.arange(1 << n_filters)
    failing = np.zeros(1 << n_filters, np.int64)
    running = cells.sum(axis=0)
    states = np.empty_like(cells)
    states[0] = running
    active = 0
    for step in range(1, 1 << n_filters):
        switched = step & -step
        touched = (masks & switched) > 0
        active ^= switched
        if active & switched:
            running = running - cells[touched & (failing == 0)].sum(axis=0)
            failing[touched] += 1
        else:
            failing[touched] -= 1
            running = running + cells[touched & (failing == 0)].sum(axis=0)
        states[active] = running
    return states


def _steps(names: str):
    """Turns rows (part, cells) into a row per order and step."""
    orders = list(permutations(range(len(names))))
    every = (1 << len(names)) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                cells = np.zeros((every + 1, len(COUNTS)), np.int64)
                for cell in row:
                    cells[cell["mask"]] = [cell[c] for c in COUNTS]
                states = survivors_by_subset(cells, len(names))
                # Removed by filter i after the filters of a subset.
                removed = lambda i, before: states[before] - states[before | 1 << i]
                shapley = [0] * len(names)
                out = []
                for order in orders:
                    before = 0
                    for step, i in enumerate(order, 1):
                        lost = removed(i, before)
                        fails, unique = removed(i, 0)[0], removed(i, every ^ 1 << i)[0]
                        shapley[i] += lost[0]
                        before |= 1 << i
                        out.append(("".join(names[k] for k in order), step, states[before][0], lost[0], fails - lost[0], unique, lost[1], lost[2], i))
                columns = list(zip(*out, strict=True))
                total = [shapley[i] for i in columns.pop()]
                arrays = [pa.array([part] * len(out)), pa.array(columns[0]), pa.array(columns[1], pa.int32()), *[pa.array(c, pa.int64()) for c in columns[2:]], pa.array(total, pa.int64())]
                yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in STEP_COLUMNS.split(", ")])

    return run


def audit_filters(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", part_col: str = "source") -> DataFrame:
    """What every filter removes at each step of every order, per part of the corpus.

    The filters are those of ``text_filters``, named A to D, and E, which removes
    texts that a smaller id has as well. Each part gives a row per order of the
    filters (``filter_order``, applied left to right) and ``step``, with the documents

    - ``kept`` after the step, and ``removed`` by it;
    - ``redundant``: failing its filter but removed before;
    - ``unique_fails``: failing no other filter;
    - ``good_lost``, ``toxic_lost``: removed here and labelled so (quality 1, toxic 1);
    - ``shapley``: removed by its filter, added up over all orders.

    ``labels`` has ``id_col``, quality and toxic; of an id with several rows, any
    one that says so counts. A null text is empty, a null part is the empty
    string, and no documents give no rows. Rows that repeat an id with
    the same text are no copies of each other. Other columns are ignored.
    """
    marks = labels.groupBy(F.col(id_col).alias("id")).agg(F.coalesce(F.max(F.col("quality") == 1), F.lit(False)).alias("good"), F.coalesce(F.max(F.col("toxic") == 1), F.lit(False)).alias("toxic"))
    masks = failure_masks(docs, id_col, text_col, part_col)
    cells = mask_counts(masks, marks, copy_bit=16)
    per_part = cells.groupBy("part").agg(F.collect_list(F.struct("mask", *COUNTS)).alias("cells"))
    return per_part.mapInArrow(_steps("ABCDE"), STEP_COLUMNS)
