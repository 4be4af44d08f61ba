"""Feeds as headed CSV files, the form in which they are delivered."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.text import null_if_token_sql, sql_ident
from ledgerline.sources.records import read_records
from ledgerline.sources.shared import stored
from ledgerline.sources.tables import FeedSpec

# Quotes inside a field are doubled, text stays as it is, and a field may hold line breaks.
FEED_CSV = {"escape": '"', "multiLine": "true", "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def read_feed_files(spark: SparkSession, path: str, spec: FeedSpec) -> DataFrame:
    """The rows of one feed's CSV files in ``path``, with the feed's declared columns and types.

    Each file's own first record names its columns, so files may differ in column
    order and width. A file without one of the feed's business columns fails the
    read; columns the feed doesn't declare are ignored and missing landing columns
    are null. An empty field or a missing-value token is null in a number column;
    other text that isn't a number fails the read. Large files are read by many tasks.
    """
    records = read_records(spark, path)
    first = records.where("is_first")
    # As many fields as a header has commas and one are enough.
    width = 1 + (first.agg(F.max(F.length("record") - F.length(F.replace("record", F.lit(","), F.lit(""))))).first()[0] or 0)
    split = lambda rows: rows.select("file", _fields("record", width).alias("fields"))
    headers = stored(split(first.withColumn("record", F.ltrim("record", F.lit("\ufeff")))).withColumnRenamed("fields", "header"), "feed-headers")
    names = F.array(*[F.lit(source) for source, _ in spec.column_map])
    missing = headers.select("file", F.array_except(names, "header").alias("missing")).where(F.size("missing") > 0).first()
    if missing:
        raise ValueError(f"{missing['file']} has no column {', '.join(missing['missing'])}")
    # Where each declared column stands is worked out once per file.
    order = headers.select("file", F.array(*[F.array_position("header", f.name).cast("int") - 1 for f in spec.raw_schema]).alias("order"))
    rows = split(records.where("not is_first")).join(stored(order, "feed-columns"), "file")
    return rows.select(*[F.get("fields", F.get("order", F.lit(i))).alias(f.name) for i, f in enumerate(spec.raw_schema)]).selectExpr(
        *[_typed(f) for f in spec.raw_schema]
    )


def _fields(record: str, width: int) -> Column:
    """The fields of a CSV record, NULL for empty ones. Only records with quotes or carriage returns need a CSV parser."""
    text = F.col(record)
    plain = F.contains(text, F.lit(",")) & ~F.contains(text, F.lit('"')) & ~F.contains(text, F.lit("\r"))
    names = [f"c{i}" for i in range(width)]
    parsed = F.array(F.from_csv(text, ", ".join(f"{n} string" for n in names), FEED_CSV))
    # Inside ``transform`` the record is parsed once, not once per field.
    by_parser = F.transform(parsed, lambda row: F.array(*[row[n] for n in names]))[0]
    return F.when(plain, F.transform(F.split(text, ","), lambda field: F.nullif(field, F.lit("")))).otherwise(by_parser)


def _typed(field: T.StructField) -> str:
    name = sql_ident(field.name)
    if isinstance(field.dataType, T.StringType):
        return name
    return f"CAST({null_if_token_sql(name)} AS {field.dataType.simpleString()}) AS {name}"
