"""Document fingerprints by winnowing.

Every run of ``gram`` bytes is hashed. From each window of ``window``
consecutive runs the smallest hash is chosen, the rightmost one on ties, and
kept with its position. Two texts that share ``gram + window - 1`` bytes or
more in a row therefore always share a chosen hash.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.text_arrays import U64, byte_values, least_in_window, rolling_hashes, span_hashes

# Short enough that texts of a line or two get several hashes.
GRAM = 8
WINDOW = 16
# Texts longer than this are winnowed in overlapping pieces, to bound the memory.
_PIECE = 1 << 19


@dataclass
class Fingerprint:
    hashes: np.ndarray
    positions: np.ndarray

    def text(self) -> str:
        """The hashes in text order, 8 hexadecimal digits each."""
        return self.hashes.astype(">u4").tobytes().hex()


def winnow(text: bytes, gram: int = GRAM, window: int = WINDOW) -> Fingerprint:
    """The fingerprint of a text. A text of fewer than ``gram`` bytes is one run; an empty one has no hashes."""
    if not text:
        return Fingerprint(np.zeros(0, np.uint32), np.zeros(0, np.int64))
    data = np.frombuffer(text, np.uint8)
    chosen = []
    for at in range(0, max(1, len(data) - gram + 1), _PIECE):
        values = byte_values(data[at : at + _PIECE + window + gram - 2])
        hashes = rolling_hashes(values, gram) if len(values) >= gram else span_hashes(values, np.array([0]), np.array([len(values)]))
        place = np.arange(len(hashes), dtype=U64)
        keys = (hashes >> U64(32) << U64(32)) | (U64(0xFFFFFFFF) - place)
        least = least_in_window(keys, min(window, len(keys)))
        least = least[np.r_[True, least[1:] != least[:-1]]]
        chosen.append(((least >> U64(32)).astype(np.uint32), (U64(0xFFFFFFFF) - (least & U64(0xFFFFFFFF))).astype(np.int64) + at))
    hashes, positions = (np.concatenate(x) for x in zip(*chosen, strict=True))
    first = np.r_[True, positions[1:] != positions[:-1]]
    return Fingerprint(hashes[first], positions[first])


def likeness(a: Fingerprint, b: Fingerprint) -> float:
    """Shared distinct hashes over the mean of both numbers of distinct hashes: 1 for equal texts, also empty ones."""
    x, y = set(a.hashes.tolist()), set(b.hashes.tolist())
    return 2 * len(x & y) / (len(x) + len(y)) if x or y else 1.0


def _fingerprints(gram: int, window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [winnow((t.as_py() or "").encode(), gram, window) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array([f.hashes.astype(np.int64) for f in found], pa.list_(pa.int64())), pa.array([f.positions for f in found], pa.list_(pa.int64()))], names=["id", "hashes", "positions"])

    return run


def fingerprint_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """Rows (``id_col``, ``hashes``, ``positions``): the chosen hashes of each text and their byte positions. Null counts as empty."""
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(_fingerprints(gram, window), "id long, hashes array<long>, positions array<long>").withColumnRenamed("id", id_col)


def _edits(gram: int, window: int):
    def rows(batches):
        for batch in batches:
            for row in zip(*(batch.column(i) for i in range(3)), strict=True):
                doc_id, text, extra = (x.as_py() for x in row)
                text = text or ""
                yield doc_id, text, extra, winnow(text.encode(), gram, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        out, size, held = [], 0, None
        for following in rows(batches):
            if held and not held[2]:
                doc_id, text, _, own = held
                _, next_text, _, next_own = following
                cut = len(text) // 3
                edited = (text[: len(text) - cut] + next_text[:cut]).encode()
                changed = winnow(edited, gram, window)
                out.append((doc_id, len(text), hashlib.sha256(edited).hexdigest(), own.text(), changed.text(), likeness(own, changed), likeness(own, next_own)))
                size += len(out[-1][3]) + len(out[-1][4])
                if size > 1 << 22:
                    yield pa.RecordBatch.from_pylist([dict(zip(_EDIT_SCHEMA.names, r, strict=True)) for r in out], _EDIT_SCHEMA)
                    out, size = [], 0
            held = following
        if out:
            yield pa.RecordBatch.from_pylist([dict(zip(_EDIT_SCHEMA.names, r, strict=True)) for r in out], _EDIT_SCHEMA)

    return run


_EDIT_SCHEMA = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()), ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()), ("near_edited", pa.float64()), ("near_next", pa.float64())])


def fingerprint_edits(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", gram: int = GRAM, window: int = WINDOW) -> DataFrame:
    """How fingerprints follow an edit: each text against itself with its last third replaced, and against the next text.

    The next document is the one with the next lower id, and the first again
    after the last. The last ``floor(n_chars / 3)`` characters give way to as
    many from the start of the next text, or all of them. Returns a row per
    row: doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited, near_next. A null text counts as empty; rows that repeat an id
    follow each other by text; rows without an id come last.

    Documents go to ranges of ids, each sorted in its task. The first document
    of each range is also sent to the range before, to follow that one's last.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    ranges = int(spark.conf.get("spark.sql.shuffle.partitions"))
    cuts = rows.agg(F.percentile_approx("id", [i / ranges for i in range(1, ranges)] or [0.5], 10_000)).first()[0] or []
    cuts = sorted(set(cuts), reverse=True)
    place = F.lit(len(cuts)) if not cuts else F.when(F.col("id").isNull(), len(cuts)).otherwise(F.size(F.filter(F.lit(cuts), lambda c: c > F.col("id"))))
    placed = rows.withColumn("range", place.cast("int"))
    # At most one document per range, hence no more than there are partitions.
    heads = placed.groupBy("range").agg(F.max("id").alias("id")).collect()
    heads = sorted((r["range"], r["id"]) for r in heads)
    before = {doc_id: heads[i - 1][0] for i, (_, doc_id) in enumerate(heads)}
    lookup = spark.createDataFrame([(k, v) for k, v in before.items()], "head long, before int")
    first_text = placed.join(F.broadcast(lookup), F.col("id").eqNullSafe(F.col("head"))).groupBy("id", "before").agg(F.min("text").alias("text"))
    extra = first_text.select("id", "text", F.col("before").alias("range"), F.lit(True).alias("extra"))
    dealt = placed.select("id", "text", "range", F.lit(False).alias("extra")).unionByName(extra).repartitionById(len(cuts) + 1, F.col("range"))
    ordered = dealt.sortWithinPartitions("extra", F.col("id").desc_nulls_last(), "text")
    return ordered.select("id", "text", "extra").mapInArrow(_edits(gram, window), "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double").withColumnRenamed("doc_id", id_col)
