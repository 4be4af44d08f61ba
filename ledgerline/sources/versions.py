"""Outputs that a later run replaces, without touching the files of earlier runs.

A folder holds one sub-folder per version, and in ``published`` an empty file
named after each version that may be read; the newest one counts. Publishing
creates that one file, so tables stored in one version are replaced together,
and a run that stops before leaves the former version in place. Old versions
stay until the folder's owner deletes them.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

from ledgerline.sources.fs import list_dirs, list_files


def new_version(spark: SparkSession, path: str) -> str:
    """The folder for the next version under ``path``; nothing is in it yet."""
    numbers = [int(n[2:10]) for n in list_dirs(spark, path) if n.startswith("v=")]
    return f"{path.rstrip('/')}/v={max(numbers, default=0) + 1:08d}-{uuid.uuid4().hex[:12]}"


def publish(spark: SparkSession, version: str) -> None:
    """Makes ``version`` the one that readers of its parent folder get."""
    path, _, name = version.rpartition("/")
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/published/{name}")
    marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(marker, False).close()


def published(spark: SparkSession, path: str) -> str | None:
    """The folder of the newest published version under ``path``, if there is one."""
    names = list_files(spark, f"{path.rstrip('/')}/published")
    return f"{path.rstrip('/')}/{names[-1]}" if names else None
