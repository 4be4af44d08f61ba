"""Writers and readers for stored tables: master CSV exports, JSON reports, Parquet stores.

Writers replace a folder only when this process wrote it earlier (an export
refreshed in the same run); an existing folder that something else made is
never removed: the write stops with ``FileExistsError`` instead.
"""

from __future__ import annotations

import threading
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schema import MASTER_COLUMNS, MASTER_SCHEMA

# Text is written and read exactly as stored: no trimming of leading or trailing blanks.
_CSV_OPTIONS = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "dateFormat": "yyyy-MM-dd",
}


_MADE: set[str] = set()
_LOCK = threading.Lock()


def _qualified(spark: SparkSession, path: str) -> tuple[object, object]:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, fs.makeQualified(p)


def claim(spark: SparkSession, path: str) -> str:
    """Write mode for ``path``: a fresh path or one this process wrote is (re)written; others are refused."""
    fs, q = _qualified(spark, path)
    key = q.toString()
    with _LOCK:
        if fs.exists(q) and key not in _MADE:
            raise FileExistsError(f"{path} exists and was not written by this run; choose a new folder")
        _MADE.add(key)
    return "overwrite"


def _writer(df: DataFrame, path: str):
    return df.write.mode(claim(df.sparkSession, path))


def _texts(df: DataFrame, change: Callable[[Column], Column]) -> DataFrame:
    """``df`` with ``change`` applied to its text columns."""
    return df.select(*[change(F.col(f.name)).alias(f.name) if isinstance(f.dataType, T.StringType) else F.col(f.name) for f in df.schema])


def escape_breaks(text: Column) -> Column:
    r"""Line breaks as ``\n`` and ``\r``, backslashes doubled, so a record is a line and files can be split anywhere."""
    for raw, escaped in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(raw), F.lit(escaped))
    return text


def unescape_breaks(text: Column) -> Column:
    """The text that ``escape_breaks`` was given."""
    parts = F.transform(F.split(text, r"\\\\"), lambda p: F.replace(F.replace(p, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r")))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(parts, "\\")).otherwise(text)


def write_master_csv(master: DataFrame, path: str) -> None:
    """Headed CSV in master column order, replacing an earlier export of this run; NULL is an empty field.

    Line breaks and backslashes in texts are escaped, see ``escape_breaks``.
    """
    _writer(_texts(master.select(*MASTER_COLUMNS), escape_breaks), path).options(**_CSV_OPTIONS).csv(path)


def csv_header(spark: SparkSession, path: str) -> list[str]:
    """Column names from the header line (reads one line, infers nothing)."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns


def read_csv_by_header(spark: SparkSession, path: str, schema: T.StructType, columns: list[str]) -> DataFrame:
    """Headed CSV read with a declared schema, columns bound by header name, not position.

    The declared schema is reordered to the file's header, Spark checks the
    header against it (``enforceSchema=false``), and a malformed value fails
    the read instead of becoming NULL.
    """
    header = csv_header(spark, path)
    by_name = {f.name: f for f in schema.fields}
    unknown = [c for c in header if c not in by_name]
    if unknown:
        raise ValueError(f"unexpected columns in {path}: {unknown}")
    file_schema = T.StructType([by_name[c] for c in header])
    df = (
        spark.read.schema(file_schema)
        .options(**_CSV_OPTIONS)
        .option("enforceSchema", "false")
        .option("mode", "FAILFAST")
        .csv(path)
    )
    return df.select(*[F.col(c) if c in header else F.lit(None).cast(by_name[c].dataType).alias(c) for c in columns])


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """A master CSV export with the master schema, texts as they were before the export."""
    return _texts(read_csv_by_header(spark, path, MASTER_SCHEMA, MASTER_COLUMNS), unescape_breaks)


def write_report_json(report: DataFrame, path: str) -> None:
    """The one-row report as JSON, NULL fields written as null (one small file)."""
    _writer(report.coalesce(1), path).option("ignoreNullFields", "false").json(path)


def read_report_json(spark: SparkSession, path: str, schema: T.StructType, multi_line: bool = False) -> DataFrame:
    return spark.read.schema(schema).option("multiLine", str(multi_line).lower()).json(path)


def write_partitioned(df: DataFrame, path: str, by: list[str]) -> None:
    """Parquet table partitioned by ``by``, replacing content this run wrote earlier.

    Rows are gathered by partition first, small ones into one file and large
    ones over several tasks.
    """
    _writer(df.hint("rebalance", *by), path).partitionBy(*by).parquet(path)


def write_partitioned_in_place(df: DataFrame, path: str, by: list[str], tasks: int) -> None:
    """As ``write_partitioned``, but without moving rows: each of at most ``tasks`` tasks writes a file per partition it meets."""
    _writer(df.coalesce(tasks), path).partitionBy(*by).parquet(path)


def write_parquet(df: DataFrame, path: str) -> None:
    _writer(df, path).parquet(path)


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV with text kept exactly as stored."""
    _writer(df, path).options(**_CSV_OPTIONS).csv(path)
