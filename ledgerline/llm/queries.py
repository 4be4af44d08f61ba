"""Jobs over a folder of corpus tables; each reads ``<folder>/<table>.parquet``."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import decontamination, filter_audit, manifest, mixing, ngram_join, quality, secret_scan, substring_dedup, token_counts, token_store, url_rules, warc, winnowing
from ledgerline.sources.shared import fresh_folder
from ledgerline.sources.tables import table_path

# Host and path rules that go before mined ones.
URL_RULES = [("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/")]
# Source weights in a mix, by source in code point order, repeating.
SOURCE_WEIGHTS = [3.0, 1.0, 2.0]
TOKEN_LIMIT = 2048
GOOD_SCORE = 0.3


def _read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables, name))


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def find_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Secrets in each document: matches per pattern, a digest of them, and all spans."""
    found = secret_scan.scan_secrets(_read(spark, tables, "documents"))
    count = lambda kind: F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *[count(p.kind) for p in secret_scan.PATTERNS], F.sha2(secret_scan.span_list(F.col("base")), 256).alias("base_sha256"), secret_scan.span_list(F.col("spans")).alias("spans"))


def near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents linked by a Jaccard similarity of 90 % of their 3-word sets, as components."""
    found = ngram_join.ngram_jaccard_components(_read(spark, tables, "documents"), width=3, percent=90)
    return found.withColumnRenamed("n_ngrams", "n_shingles")


def document_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Tokens per document, and whether they are more than a context of 2048 holds."""
    counts = token_counts.count_tokens(_read(spark, tables, "documents"), tokenizer_file("word_bpe_49k.json"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def page_verdicts(spark: SparkSession, tables: str) -> DataFrame:
    """Allow or block each page's URL. A page's label is its document's: of low quality, or toxic."""
    labels = _read(spark, tables, "labels").select(F.col("doc_id").alias("id"), ((F.col("quality") == 0) | (F.col("toxic") == 1)).alias("bad"))
    return url_rules.judge_urls(_read(spark, tables, "pages"), labels, URL_RULES)


def repeated_text_removed(spark: SparkSession, tables: str) -> DataFrame:
    """Words that each document loses because they repeat 20 words or more of earlier text."""
    every, cut = substring_dedup.repeated_passages(_read(spark, tables, "documents"), window=20)
    cut = cut.select("id", "n_removed", F.sha2("kept_text", 256).alias("cut_sha256")).dropDuplicates(["id"])
    return every.join(cut, "id", "left").select(
        F.col("id").alias("doc_id"), "n_words", F.coalesce("n_removed", F.lit(0)).cast("long").alias("n_removed"), F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256")
    )


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all documents' token ids to a store and returns what the store holds."""
    path = fresh_folder(spark, "token-store")
    file = tokenizer_file("byte_bpe_50k.json")
    token_store.write_token_store(_read(spark, tables, "documents"), file, path, end_id=0)
    return token_store.read_token_store(spark, path)


def edit_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of each document and of its text with the last third replaced."""
    return winnowing.fingerprint_edits(_read(spark, tables, "documents"))


def benchmark_hits(spark: SparkSession, tables: str) -> DataFrame:
    """Benchmark text in each document: words hit, items found, and whether it counts as contaminated."""
    found = decontamination.match_benchmark(_read(spark, tables, "documents"), _read(spark, tables, "benchmark"), window=13)
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        decontamination.is_contaminated(F.col("n_hit"), F.col("n_words")).alias("contaminated"),
    )


def source_mix(spark: SparkSession, tables: str) -> DataFrame:
    """A mix of one and a half times the corpus, by source weights; no source or document more than twice."""
    mix = mixing.mix_sources(_read(spark, tables, "documents"), SOURCE_WEIGHTS, share=1.5, ceiling=2)
    return mix.select("doc_id", "size", "source_size", "target", "taken")


def quality_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Quality of each document, learned from the labelled ones outside a held-out fifth."""
    docs, labels = _read(spark, tables, "documents"), _read(spark, tables, "labels")
    held = lambda c: F.pmod(F.crc32(F.col(c).cast("string").cast("binary")), F.lit(5)) == 0
    model = quality.train_quality(docs, labels.where(~held("doc_id")))
    scores = quality.score_quality(docs, model)
    return scores.select("doc_id", held("doc_id").alias("held_out"), "score", (F.col("score") >= GOOD_SCORE).cast("int").alias("predicted"))


def filter_removals(spark: SparkSession, tables: str) -> DataFrame:
    """What each text filter removes per source, for every order of the filters."""
    return filter_audit.audit_filters(_read(spark, tables, "documents"), _read(spark, tables, "labels"))


def document_proofs(spark: SparkSession, tables: str) -> DataFrame:
    """A Merkle proof per document, checked with one character too many in the ``n_chars`` of every seventh."""
    seventh = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 0
    changed = {"n_chars": F.when(seventh, F.col("n_chars") + 1).otherwise(F.col("n_chars"))}
    return manifest.prove_rows(_read(spark, tables, "documents"), ["doc_id", "source", "lang", "n_chars", "text"], "lang", presented=changed)


def archived_pages(spark: SparkSession, tables: str) -> DataFrame:
    """Writes all pages to WARC archives, repeated ones as revisits, and returns what the archives hold."""
    path = fresh_folder(spark, "web-archive")
    warc.write_warc(_read(spark, tables, "pages"), path)
    return warc.read_warc(spark, path).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
