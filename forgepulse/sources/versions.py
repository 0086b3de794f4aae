"""Versioned tables: whole-table rewrites that readers see atomically.

A versioned table is a folder of versions ``v=<n>``. A new version is
written next to the old ones, and Spark's job commit writes its
``_SUCCESS`` marker only after every data file is in place. Readers take the
highest version that has the marker, so they see either the old files or
the new ones, never a mix, and a failed rewrite is simply ignored.

Listing uses the Hadoop FileSystem of the session, the same storage layer
Spark reads and writes through.
"""

from __future__ import annotations

import math
from urllib.parse import unquote, urlparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from forgepulse.sources.shared import hadoop_fs, write_once

DEFAULT_FILE_BYTES = 512 * 1024 * 1024


def _fs(spark: SparkSession, path: str):
    return hadoop_fs(spark, path)


def committed_versions(spark: SparkSession, table: str) -> list[int]:
    """Versions of ``table`` whose write has committed, ascending."""
    fs, root = _fs(spark, table)
    if not fs.exists(root):
        return []
    out = []
    for st in fs.listStatus(root):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("v="):
            if fs.exists(st.getPath().suffix("/_SUCCESS")):
                out.append(int(name[2:]))
    return sorted(out)


def read_current(spark: SparkSession, table: str, schema: T.StructType) -> DataFrame:
    """The rows of the latest committed version (no version means no rows)."""
    versions = committed_versions(spark, table)
    if not versions:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{table}/v={versions[-1]}")


def input_bytes(spark: SparkSession, df: DataFrame) -> int:
    """Bytes of the files a DataFrame scans, from one listing per folder."""
    files = {unquote(urlparse(f).path) for f in df.inputFiles()}
    total = 0
    for folder in {f.rsplit("/", 1)[0] for f in df.inputFiles()}:
        fs, p = _fs(spark, unquote(folder))
        total += sum(st.getLen() for st in fs.listStatus(p) if st.getPath().toUri().getPath() in files)
    return total


def write_version(spark: SparkSession, rows: DataFrame, table: str) -> int:
    """Write ``rows`` as the next version of ``table``, in as many files as they
    have partitions; returns the version number.

    The next version has no committed write yet; a failed earlier attempt at it left
    only uncommitted files, which this write replaces.
    """
    versions = committed_versions(spark, table)
    version = versions[-1] + 1 if versions else 0
    write_once(rows, f"{table}/v={version}")
    return version


def compact(
    spark: SparkSession, source: DataFrame, table: str, target_file_bytes: int = DEFAULT_FILE_BYTES
) -> int:
    """Rewrite ``source`` as the next version of ``table`` in files of about
    ``target_file_bytes``; returns the new version number.

    ``coalesce`` merges input splits into fewer tasks without a shuffle: each
    output file is written by one task that reads its share of the input.
    Rows and values are unchanged.
    """
    files = max(1, math.ceil(input_bytes(spark, source) / target_file_bytes))
    return write_version(spark, source.coalesce(files), table)
