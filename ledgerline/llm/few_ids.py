"""Joining a large table of texts with the few ids that are wanted from it."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import U64

# Bits of the filter: 2 MB, whatever the number of ids.
FILTER_BITS = 1 << 24


def _pass(bits):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = bits.value
        for batch in batches:
            slot = batch.column(batch.num_columns - 1).to_numpy()
            wanted = words[slot >> 6] >> (slot & 63).astype(U64) & U64(1)
            yield batch.filter(pa.array(wanted.view(np.int64) == 1)).select(range(batch.num_columns - 1))

    return run


def likely_few(texts: DataFrame, few: DataFrame, then: Callable | None = None, schema=None) -> DataFrame:
    """Rows of ``texts`` whose ``id`` is in ``few``, and a few others, without a shuffle.

    The ids of ``few`` set bits in a filter of fixed size, by hash; a text whose
    bit isn't set has no partner. With very many ids more texts pass the filter.
    ``then`` may turn the batches into others with ``schema`` in the same Python process.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bits = few.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word")).agg(F.expr("bit_or(shiftleft(1L, cast(slot % 64 as int)))").alias("bits")).toPandas()
    words = np.zeros(FILTER_BITS // 64, U64)
    words[bits["word"].to_numpy(np.int64)] = bits["bits"].to_numpy(np.int64).view(U64)
    wanted = _pass(texts.sparkSession.sparkContext.broadcast(words))
    return texts.withColumn("slot", slot).mapInArrow((lambda batches: then(wanted(batches))) if then else wanted, schema or texts.schema)


def join_few(texts: DataFrame, few: DataFrame) -> DataFrame:
    """``texts`` joined with ``few`` on their columns ``id``, with most other texts removed before the shuffle."""
    return likely_few(texts, few).join(few, "id")
