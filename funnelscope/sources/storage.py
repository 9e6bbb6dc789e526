"""Where jobs keep the tables they write when the caller names no folder.

Intermediate and default outputs go under the shared folder the session names
in ``spark.checkpoint.dir``, so every executor can read them and they survive
the loss of any one machine.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder; an error names the setting if there is none."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def folder_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in ``path``, in order; none if it isn't a folder."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(hadoop_path) or files.getFileStatus(hadoop_path).isFile():
        return []
    return sorted(f.getPath().getName() for f in files.listStatus(hadoop_path))


def new_output_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, uniquely named folder under the shared folder."""
    base = shared_dir(spark)
    return base.rstrip("/") + f"/{purpose}-{uuid.uuid4().hex}"


def join(folder: str, name: str) -> str:
    if "://" in folder:
        return folder.rstrip("/") + "/" + name
    return os.path.join(folder, name)
