"""Where jobs write when the caller gives no output location.

Written tables and streaming checkpoints must live on storage every
executor can reach. The session's ``spark.checkpoint.dir`` names that shared
folder on a cluster, so it is read from the session; ``zonalyst.output.dir``
may override it. Only a local-mode session with neither setting gets a
fresh private folder of its own (as in tests and single-machine runs).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

OUTPUT_CONF = "zonalyst.output.dir"


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written tables and checkpoints of this session."""
    explicit = spark.conf.get(OUTPUT_CONF, None)
    sc = spark.sparkContext
    if explicit:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(sc.getConf().get("spark.checkpoint.dir", None) or os.path.join(explicit, "checkpoints"))
        return explicit
    configured = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(configured)
        return configured
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir (or zonalyst.output.dir) to a folder on shared storage"
        )
    local = tempfile.mkdtemp(prefix="zonalyst-")
    sc.setCheckpointDir(local)
    spark.conf.set(OUTPUT_CONF, local)
    return local


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on the storage it names (local, HDFS, an object store)."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop)


def run_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared root for one run of job ``name``."""
    return os.path.join(shared_root(spark), "runs", f"{name}-{uuid.uuid4().hex[:12]}")
