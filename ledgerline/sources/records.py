"""Records of CSV files whose quoted fields may hold line breaks, read by many tasks per file.

Spark splits a text file at line breaks, and a line alone doesn't tell whether it
starts inside a quoted field. The number of quotes before it does: it is odd
there, since a quote inside a field is doubled. So one pass counts the quotes of
each split, which gives the state that every split starts in, and a second one
joins the lines of each record. A record that crosses splits is put together from
its pieces.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.sources.shared import stored

# A piece holds the end of a record, its middle or its beginning; a record that lies in one split is whole.
PIECE_COLUMNS = "file string, start long, place int, record string, is_first boolean, opens boolean, closes boolean"
PIECE_NAMES = [c.split()[0] for c in PIECE_COLUMNS.split(", ")]
PIECE_TYPES = [pa.string(), pa.int64(), pa.int32(), pa.string(), pa.bool_(), pa.bool_(), pa.bool_()]


def _join_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Joins lines (file, start, inside, line) of a task, split after split; one unfinished record is kept between batches.

    Lines that are a record each, nearly all of them, pass through as columns.
    """
    split, inside, held, opened, fresh, place = None, False, [], True, False, 0

    def piece(closes: bool) -> tuple:
        nonlocal place
        place += 1
        return (*split, place - 1, "\n".join(held), fresh, opened, closes)

    def pack(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), PIECE_TYPES, strict=True)], names=PIECE_NAMES)

    def whole(lines: pa.RecordBatch, is_first: bool) -> pa.RecordBatch:
        n = lines.num_rows
        yes = pa.array(np.ones(n, bool))
        columns = [lines.column(0), lines.column(1), pa.array(np.zeros(n, np.int32)), lines.column(3), pa.array(np.arange(n) < int(is_first)), yes, yes]
        return pa.RecordBatch.from_arrays([c.cast(t) for c, t in zip(columns, PIECE_TYPES, strict=True)], names=PIECE_NAMES)

    for batch in batches:
        if not batch.num_rows:
            continue
        odds = pc.count_substring(batch.column(3), '"').to_numpy(zero_copy_only=False).astype(np.int64) & 1
        changes = [pc.not_equal(c.slice(1), c.slice(0, len(c) - 1)).to_numpy(zero_copy_only=False) for c in batch.columns[:2]]
        edges = [0, *(np.flatnonzero(changes[0] | changes[1]) + 1).tolist(), batch.num_rows]
        for begin, end in zip(edges[:-1], edges[1:], strict=True):
            part, odd = batch.slice(begin, end - begin), odds[begin:end]
            file, start, state = (part.column(i)[0].as_py() for i in range(3))
            rows = []
            if (file, start) != split:
                if held:
                    rows.append(piece(closes=False))
                split, inside, held, opened, fresh, place = (file, start), state, [], not state, start == 0, 0
            # Whether each line starts inside a quoted field.
            within = (np.cumsum(odd) - odd + int(inside)) & 1
            alone = (within | odd) == 0
            if alone.any():
                yield whole(part.filter(pa.array(alone)), fresh and bool(alone[0]))
            fresh = fresh and not alone[0]
            others = np.flatnonzero(~alone)
            for line, is_odd in zip(part.column(3).take(pa.array(others)).to_pylist(), odd[others].tolist(), strict=True):
                held.append(line)
                inside ^= bool(is_odd)
                if not inside:
                    rows.append(piece(closes=True))
                    held, opened, fresh = [], True, False
            if rows:
                yield pack(rows)
    if held:
        yield pack([piece(closes=False)])


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Rows (file, record, is_first) for every record of the CSV files in ``path``; ``is_first`` marks a file's first one.

    A record has no line break at its end. Quotes within quoted fields must be doubled. Empty lines between records are left out.
    """
    text = spark.read.option("lineSep", "\n").text(path)
    lines = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"), F.col("value").alias("line"))
    quotes = F.length("line") - F.length(F.replace("line", F.lit('"'), F.lit("")))
    # One row per split from here on.
    splits = lines.groupBy("file", "start").agg(F.sum(quotes).alias("quotes"))
    before = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    inside = splits.withColumn("inside", F.sum("quotes").over(before) % 2 == 1).where("inside").select("file", "start", "inside")
    known = lines.join(F.broadcast(inside), ["file", "start"], "left").select("file", "start", F.coalesce("inside", F.lit(False)).alias("inside"), "line")
    pieces = stored(known.mapInArrow(_join_lines, PIECE_COLUMNS), "csv-records")
    whole = pieces.where("opens and closes").select("file", "record", "is_first")
    # At most two pieces per split: a number is the same for those between an opening and its closing.
    up_to = Window.partitionBy("file").orderBy("start", "place").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    cut = pieces.where("not (opens and closes)").withColumn("number", F.sum(F.col("opens").cast("int")).over(up_to))
    joined = cut.groupBy("file", "number").agg(F.array_sort(F.collect_list(F.struct("start", "place", "record"))).alias("parts"), F.max("is_first").alias("is_first"))
    mended = joined.select("file", F.array_join("parts.record", "\n").alias("record"), "is_first")
    return whole.unionByName(mended).withColumn("record", F.rtrim("record", F.lit("\r"))).where("record <> ''")
