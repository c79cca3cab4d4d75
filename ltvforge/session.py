"""Session-level locations: where jobs write tables and checkpoints.

On a cluster both come from the session so that every executor sees the
same shared folder.  ``spark.ltvforge.workspace`` names the folder for
written tables (falling back to the SQL warehouse directory); the
checkpoint folder is the one the cluster sets in ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os

from pyspark.sql import SparkSession

WORKSPACE_CONF = "spark.ltvforge.workspace"


def workspace(spark: SparkSession) -> str:
    """Root folder for tables written by jobs."""
    root = spark.conf.get(WORKSPACE_CONF, None)
    if not root:
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(spark: SparkSession, name: str) -> str:
    """Folder of a named table inside the workspace."""
    return f"{workspace(spark)}/{name}"


def checkpoint_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder.

    Read from the session; when it is unset (local runs) it is placed inside
    the workspace so that it is still a shared, non-temporary location.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    target = configured or os.path.join(workspace(spark), "_checkpoints")
    sc.setCheckpointDir(target)
    return sc.getCheckpointDir()


def file_system(spark: SparkSession, path: str):
    """The file system that holds a path, and the path as it wants it."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), place
