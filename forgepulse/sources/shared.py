"""The shared folder jobs write intermediate and output tables to.

Sink tables, checkpoints and lineage-cutting tables go under the folder the
cluster names in ``spark.checkpoint.dir`` (the session's checkpoint folder),
which must be shared storage that every executor and the driver can reach.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder.

    A session in local mode (one machine, no cluster) without one gets a new
    scratch folder, since every task runs on that machine. Any other session
    must name shared storage in ``spark.checkpoint.dir``: a machine-local
    folder would break when executors on other hosts write to it.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d and sc.master.startswith("local"):
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-"))
        d = sc.getCheckpointDir()
    if not d:
        raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
    return d.rstrip("/")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop FileSystem Spark uses for ``path``, and the path itself."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def is_directory(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists and is a folder."""
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p) and fs.getFileStatus(p).isDirectory())


def committed(spark: SparkSession, path: str) -> bool:
    """Whether a Spark write to ``path`` completed: its job commit leaves a
    ``_SUCCESS`` marker after all data files are in place."""
    fs, p = hadoop_fs(spark, path)
    return bool(fs.exists(p.suffix("/_SUCCESS")))


def write_once(df, path: str) -> bool:
    """Write ``df`` to ``path`` unless an earlier write there committed.

    A folder left by a failed attempt (no ``_SUCCESS``) holds no committed
    rows and is replaced; a committed one is kept as it is, so retrying a
    write never duplicates or deletes committed data. Returns whether it wrote.
    """
    if committed(df.sparkSession, path):
        return False
    df.write.mode("overwrite").parquet(path)
    return True
