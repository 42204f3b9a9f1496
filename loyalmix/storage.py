"""Where jobs keep intermediate and scratch tables.

Everything lands under the shared folder the cluster names in ``spark.checkpoint.dir``;
lineage is cut with reliable ``checkpoint()`` there, never on executor-local disk.
A local-mode session without that setting uses a folder in its warehouse instead.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class MissingCheckpointDir(RuntimeError):
    pass


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder, configured from ``spark.checkpoint.dir`` if needed."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise MissingCheckpointDir(
                "spark.checkpoint.dir must name a folder shared by all executors"
            )
        configured = f"{spark.conf.get('spark.sql.warehouse.dir')}/loyalmix-scratch"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def scratch_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not yet created)."""
    return f"{checkpoint_root(spark).rstrip('/')}/{label}-{uuid.uuid4().hex[:12]}"


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under ``path``, as a table's writer left them; empty if it is missing.

    One call to the file system, however many files the folders below hold. What an
    unfinished write left behind doesn't count.
    """
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return []
    names = [status.getPath().getName() for status in files.listStatus(folder)]
    return [name for name in names if not name.startswith(("_temporary", "."))]
