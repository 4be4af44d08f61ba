"""Token counts of documents through a cache of counts by content digest."""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import CHUNK_BYTES
from ledgerline.llm.tokenizing import word_token_counter
from ledgerline.sources.fs import complete
from ledgerline.sources.shared import fresh_folder

CACHE_COLUMNS = "content string, tokenizer string, n_tokens long"


def outer_blanks_removed(text: Column) -> Column:
    """Content that decides the count of tokenizers for which white space only separates: no outer blanks, null as empty."""
    return F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\r"))


def _encode(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = word_token_counter(path).count
        for batch in batches:
            step = max(1, int(len(batch) * 8 * CHUNK_BYTES / max(1, batch.nbytes)))
            for at in range(0, len(batch), step):
                part = batch.slice(at, step)
                counts = [count(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(counts, pa.int64())], names=["content", "n_tokens"])

    return run


def count_tokens(
    docs: DataFrame,
    tokenizer_path: str,
    cache_path: str | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalise: Callable[[Column], Column] = outer_blanks_removed,
) -> DataFrame:
    """Tokens of every text: rows (``id_col``, ``n_bytes``, ``n_tokens``), one per row of ``docs``.

    Contents and the tokenizer file are known by their SHA-256 digests. Counts
    already in the Parquet table at ``cache_path`` are joined; each distinct
    content without one is encoded once and appended to it. Without a path the
    cache starts empty in the shared folder. ``tokenizer_path`` must be
    readable on the executors. A null text counts as empty (0 bytes, 0 tokens);
    repeated rows each get their row; other columns are ignored.
    """
    spark = docs.sparkSession
    with open(tokenizer_path, "rb") as file:
        version = hashlib.sha256(file.read()).hexdigest()
    cache_path = cache_path or fresh_folder(spark, "token-counts")
    content = normalise(F.col(text_col))
    rows = docs.select(F.col(id_col), F.coalesce(F.octet_length(text_col), F.lit(0)).cast("long").alias("n_bytes"), F.sha2(content, 256).alias("content"))
    texts = docs.select(F.sha2(content, 256).alias("content"), content.alias("text"))
    cached = spark.read.schema(CACHE_COLUMNS).parquet(cache_path) if complete(spark, cache_path) else None
    if cached is not None:
        texts = texts.join(cached.where(F.col("tokenizer") == version), "content", "left_anti")
    misses = texts.dropDuplicates(["content"]).mapInArrow(_encode(os.path.abspath(tokenizer_path)), "content string, n_tokens long")
    misses.select("content", F.lit(version).alias("tokenizer"), "n_tokens").write.mode("append").parquet(cache_path)
    # Two runs at a time may both have appended a content; either row will do.
    counts = spark.read.schema(CACHE_COLUMNS).parquet(cache_path).where(F.col("tokenizer") == version).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "content").select(id_col, "n_bytes", "n_tokens")
