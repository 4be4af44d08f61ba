"""Token ids stored as directly addressable codes.

Every id is cut into chunks of 8 bits. The first chunks of all ids form the
first level; a bitmap marks the ids that go on, and their next chunks form the
next level, and so on. A directory holds the bitmap's count of ones at regular
steps, so the place of an id's next chunk, and with it any single id, is found
without decoding its neighbours.

A store is a Parquet table of blocks in document order. A block holds the codes
of a run of documents; a document is never split.
"""

from __future__ import annotations

import os
import struct
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.tokenizing import byte_pair_encoder
from ledgerline.sources.shared import stored

# Ids per block; a longer document is a block of its own.
BLOCK_IDS = 1_000_000
# Bytes of the bitmap per directory entry.
_STEP = 64
_HEADER = struct.Struct("<QI")
BLOCK_COLUMNS = "part int, block int, doc_ids array<long>, ends array<long>, codes binary"


def pack_codes(ids: np.ndarray) -> bytes:
    """``ids`` (unsigned 32-bit) as levels: per level its length, the chunks, the bitmap and its directory."""
    levels = []
    rest = ids.astype(np.uint32)
    while True:
        more = rest > 0xFF
        bitmap = np.packbits(more, bitorder="little")
        ones = np.bitwise_count(np.pad(bitmap, (0, -len(bitmap) % _STEP))).reshape(-1, _STEP).sum(axis=1, dtype=np.uint64)
        directory = np.r_[np.uint64(0), np.cumsum(ones)].astype("<u4")
        levels.append(_HEADER.pack(len(rest), len(directory)) + (rest & 0xFF).astype(np.uint8).tobytes() + bitmap.tobytes() + directory.tobytes())
        rest = rest[more] >> 8
        if not len(rest):
            return b"".join(levels)


class CodeReader:
    """Reads single ids or all of them from packed codes, without copying."""

    def __init__(self, codes: bytes):
        self.levels = []
        at = 0
        while at < len(codes):
            n, entries = _HEADER.unpack_from(codes, at)
            chunks = np.frombuffer(codes, np.uint8, n, at + _HEADER.size)
            at += _HEADER.size + n
            bitmap = np.frombuffer(codes, np.uint8, (n + 7) // 8, at)
            at += len(bitmap)
            directory = np.frombuffer(codes, "<u4", entries, at)
            at += 4 * entries
            self.levels.append((chunks, bitmap, directory))

    def __len__(self) -> int:
        return len(self.levels[0][0]) if self.levels else 0

    def __getitem__(self, place: int) -> int:
        """The id at ``place``: one chunk, one bit and at most one directory step a level."""
        if not 0 <= place < len(self):
            raise IndexError(place)
        value = 0
        for level, (chunks, bitmap, directory) in enumerate(self.levels):
            value |= int(chunks[place]) << (8 * level)
            byte, bit = divmod(place, 8)
            if not bitmap[byte] >> bit & 1:
                break
            step = byte // _STEP
            before = int(np.bitwise_count(bitmap[step * _STEP : byte]).sum()) + (int(bitmap[byte]) & ((1 << bit) - 1)).bit_count()
            place = int(directory[step]) + before
        return value

    def all(self) -> np.ndarray:
        """Every id, in order."""
        value = np.zeros(0, np.uint32)
        for chunks, bitmap, _ in reversed(self.levels):
            out = chunks.astype(np.uint32)
            if len(value):
                out[np.unpackbits(bitmap, count=len(chunks), bitorder="little").view(bool)] |= value << np.uint32(8)
            value = out
        return value


def _write_blocks(path: str, end_id: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = byte_pair_encoder(path).encode
        closing = b"" if end_id is None else struct.pack("<I", end_id)
        part, block = TaskContext.get().partitionId(), 0
        doc_ids, ends, held, size = [], [], [], 0

        def flush() -> pa.RecordBatch:
            codes = pack_codes(np.frombuffer(b"".join(held), np.uint32))
            return pa.RecordBatch.from_arrays(
                [pa.array([part], pa.int32()), pa.array([block], pa.int32()), pa.array([doc_ids], pa.list_(pa.int64())), pa.array([ends], pa.list_(pa.int64())), pa.array([codes], pa.binary())],
                names=["part", "block", "doc_ids", "ends", "codes"],
            )

        for batch in batches:
            for doc_id, text in zip(batch.column(0), batch.column(1), strict=True):
                ids = encode(text.as_py() or "") + closing
                if size and size + len(ids) // 4 > BLOCK_IDS:
                    yield flush()
                    doc_ids, ends, held, size, block = [], [], [], 0, block + 1
                size += len(ids) // 4
                doc_ids.append(doc_id.as_py())
                ends.append(size)
                held.append(ids)
        if doc_ids:
            yield flush()

    return run


def write_token_store(docs: DataFrame, tokenizer_path: str, path: str, end_id: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encodes every text and writes the ids to a new store at ``path``, in ascending ``id_col`` order.

    ``end_id`` is appended to each document. A null text counts as empty. Rows
    without an id come first; rows with the same id stay next to each other.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    ordered = rows.repartitionByRange("id").sortWithinPartitions("id")
    ordered.mapInArrow(_write_blocks(os.path.abspath(tokenizer_path), end_id), BLOCK_COLUMNS).write.parquet(path)


def _read_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            before, doc_ids, ends, codes = (batch.column(i)[row].as_py() for i in range(4))
            ids = CodeReader(codes).all().astype("<u4")
            starts = [0, *ends[:-1]]
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(doc_ids, pa.int64()),
                    pa.array([before + s for s in starts], pa.int64()),
                    pa.array([e - s for s, e in zip(starts, ends, strict=True)], pa.int64()),
                    pa.array([zlib.crc32(ids[s:e]) for s, e in zip(starts, ends, strict=True)], pa.int64()),
                ],
                names=["doc_id", "start", "n_tokens", "ids_crc32"],
            )


def read_token_store(spark: SparkSession, path: str) -> DataFrame:
    """What the store at ``path`` holds: a row (doc_id, start, n_tokens, ids_crc32) per document.

    ``start`` counts the ids of all documents before it; the CRC-32 is taken of
    the ids as little-endian unsigned 32-bit integers, read back from the codes.
    """
    blocks = spark.read.schema(BLOCK_COLUMNS).parquet(path)
    sizes = blocks.select("part", "block", F.element_at("ends", -1).alias("n"))
    up_to = Window.partitionBy("part").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    parts = sizes.groupBy("part").agg(F.sum("n").alias("n"))
    # One row per part here, however many documents there are.
    parts = parts.select("part", F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("earlier"))
    starts = sizes.withColumn("within", F.coalesce(F.sum("n").over(up_to), F.lit(0))).join(parts, "part").select("part", "block", (F.col("earlier") + F.col("within")).alias("before"))
    # One small row per block, stored so that Spark knows its size and leaves the codes where they are.
    starts = stored(starts, "block-starts")
    return blocks.join(starts, ["part", "block"]).select("before", "doc_ids", "ends", "codes").mapInArrow(_read_blocks, "doc_id long, start long, n_tokens long, ids_crc32 long")
