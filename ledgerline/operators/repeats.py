"""Setting rows with a key of their own apart from rows that may share it.

Most transactions are delivered once. Steps that compare the deliveries of a
transaction need to sort and move only the others, which these functions find
from key hashes alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The marks of repeated keys: at most this many bitmaps of 4 KB, however many keys there are.
BITMAPS = 2048
BITS = 32768


def _marked(rows: DataFrame, key: str, codes: DataFrame) -> tuple[DataFrame, Column]:
    """``rows`` with the bitmaps of the key hashes in ``codes(_code)`` at hand, and whether a row's own hash is marked."""
    code = F.xxhash64(key)
    bitmap, bit = F.pmod(code, F.lit(BITMAPS)), F.pmod(F.shiftright(code, 24), F.lit(BITS))
    marks = codes.groupBy(F.pmod("_code", F.lit(BITMAPS)).alias("_bitmap")).agg(
        F.bitmap_construct_agg(F.pmod(F.shiftright("_code", 24), F.lit(BITS))).alias("_marks"))
    byte = F.conv(F.hex(F.substring("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    return rows.join(F.broadcast(marks), bitmap == F.col("_bitmap"), "left"), F.coalesce(F.getbit(byte, (bit % 8).cast("int")) == 1, F.lit(False))


def split_repeated(rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """``rows`` in two parts: those whose ``key`` surely occurs once, and all others (NULL equals NULL).

    Hashes that occur more than once are marked in bitmaps, which are broadcast.
    A key that shares its mark with a repeated one goes to the second part, so
    with very many repeated keys that part holds nearly all rows.
    """
    codes = rows.select(F.xxhash64(key).alias("_code")).groupBy("_code").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1")
    marked, shared = _marked(rows, key, codes)
    return marked.where(~shared).select(*rows.columns), marked.where(shared).select(*rows.columns)


def with_listed_keys(rows: DataFrame, keys: DataFrame, key: str) -> DataFrame:
    """The ``rows`` whose ``key`` is in ``keys`` (NULL equals NULL); most others are left out before any row moves."""
    marked, listed = _marked(rows, key, keys.select(F.xxhash64(key).alias("_code")))
    wanted = keys.select(F.col(key).alias("_key"))
    return marked.where(listed).select(*rows.columns).join(wanted, F.col(key).eqNullSafe(F.col("_key")), "left_semi")
