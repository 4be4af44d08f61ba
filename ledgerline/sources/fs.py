"""Listing folders through Hadoop's FileSystem, so paths may be local, HDFS or object stores."""

from __future__ import annotations

from pyspark.sql import SparkSession


def _children(spark: SparkSession, path: str) -> list:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return list(fs.listStatus(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders of ``path`` (empty when it does not exist)."""
    return sorted(s.getPath().getName() for s in _children(spark, path) if s.isDirectory())


def list_files(spark: SparkSession, path: str) -> list[str]:
    """Names of the files in ``path`` (empty when it does not exist)."""
    return sorted(s.getPath().getName() for s in _children(spark, path) if s.isFile())


def exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return bool(p.getFileSystem(conf).exists(p))


def complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write to ``path`` finished (its ``_SUCCESS`` marker exists)."""
    return exists(spark, f"{path.rstrip('/')}/_SUCCESS")


def run_key(name: str) -> str:
    """What a run's folder stands for: its epoch in names like ``run=e<epoch>-<attempt>``, else the run itself.

    A replayed micro-batch holds the same rows as the attempt it replays.
    """
    body = name.split("=", 1)[-1]
    return body.split("-", 1)[0] if body.startswith("e") and "-" in body else name


def one_per_epoch(names: list[str]) -> list[str]:
    """Folder names, keeping one attempt per epoch: any finished one will do, so the smallest name is taken."""
    keep: dict[str, str] = {}
    for n in sorted(names):
        keep.setdefault(run_key(n), n)
    return sorted(keep.values())
