"""Session-level settings shared by the jobs."""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import SparkSession

# Hours per bucket of the point-in-time scan.  An account's history is split
# into buckets of this width so that one very active account spreads over many
# tasks instead of landing in one (see operators.pit).
DEFAULT_BUCKET_WIDTH = 1.0


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and cut lineage under this folder, so every
    executor sees the same files.  The setting must be made by whoever starts
    the session.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder shared by "
                "all executors before running jobs that write tables"
            )
        # Local mode runs every task on this machine, so a fresh folder here
        # is shared by all of them.
        root = tempfile.mkdtemp(prefix="offerlens-")
        spark.conf.set("spark.checkpoint.dir", root)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def table_root(spark: SparkSession, source_dir: str) -> str:
    """Folder for the tables derived from the raw tables in ``source_dir``.

    One sub-folder per source keeps the outputs of different inputs apart.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(source_dir)
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    tag = hashlib.sha1(files.makeQualified(path).toString().encode()).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/offerlens/{tag}"


def run_root(table_root_dir: str) -> str:
    """A fresh folder under ``table_root_dir`` for the tables of one run."""
    return f"{table_root_dir}/runs/{uuid.uuid4().hex[:16]}"
