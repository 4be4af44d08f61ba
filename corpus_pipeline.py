"""From raw documents to a training set: filter, deduplicate, decontaminate, mix, and store as token ids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, mixing, ngram_join, quality, queries, token_store
from ledgerline.sources.shared import fresh_folder, stored
from ledgerline.sources.tables import table_path


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = quality.train_quality(docs, spark.read.parquet(table_path(tables, "labels")))
    return quality.keep_good(docs, model, queries.GOOD_SCORE)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group whose 5-word sets are 80 % alike."""
    return ngram_join.keep_one_of_each_component(docs, ngram_join.ngram_jaccard_components(docs, width=5, percent=80))


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents of which less than 5 % is benchmark text, with that text cut out."""
    return decontamination.remove_benchmark_text(docs, spark.read.parquet(table_path(tables, "benchmark")), length_col="n_chars")


def mix_sources(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents as often as the mix of sources takes them."""
    return mixing.repeat_documents(docs, mixing.mix_sources(docs, queries.SOURCE_WEIGHTS))


def store_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The token store's contents: place, length and checksum of each document's ids."""
    path = fresh_folder(spark, "training-tokens")
    token_store.write_token_store(docs, queries.tokenizer_file("byte_bpe_50k.json"), path, end_id=0)
    return token_store.read_token_store(spark, path)


STAGES = [
    ("quality", keep_good),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_text),
    ("mixing", mix_sources),
    ("token store", store_tokens),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """Applies all stages to the documents in ``tables``; each stage's result is stored before the next one reads it."""
    docs = spark.read.parquet(table_path(tables, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables), name.replace(" ", "-"))
    return docs
