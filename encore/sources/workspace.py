"""Shared folders for job outputs and lineage cuts.

Outputs go under the folder the cluster names in ``spark.checkpoint.dir``,
which every executor can reach. Only in local mode, when the setting is
absent, is a local temporary folder taken instead.
"""

from __future__ import annotations

import hashlib
import tempfile
from functools import cache

from pyspark.sql import SparkSession


@cache
def _local_root(application: str) -> str:
    """One folder for a local session, so that its jobs find their outputs again."""
    return tempfile.mkdtemp(prefix="encore-")


def shared_root(spark: SparkSession) -> str:
    root = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = _local_root(spark.sparkContext.applicationId)
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: the session's checkpoint folder."""
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(shared_root(spark))


def folder_names(spark: SparkSession, pattern: str) -> list[str]:
    """Names of the folders or files that ``pattern`` matches."""
    path = spark._jvm.org.apache.hadoop.fs.Path(pattern)
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return [f.getPath().getName() for f in found]


def finished_parts(spark: SparkSession, folder: str, key: str) -> list[str]:
    """The values of ``key`` whose folders ``key=value`` under ``folder`` are completely written, sorted as text."""
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/{key}=*/_SUCCESS")
    found = path.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(path) or []
    return sorted(f.getPath().getParent().getName().removeprefix(f"{key}=") for f in found)


def finished_batches(spark: SparkSession, folder: str) -> list[int]:
    """Ids of the micro-batches whose output under ``folder`` is complete."""
    return sorted(map(int, finished_parts(spark, folder, "batch_id")))


def is_written(spark: SparkSession, folder: str) -> bool:
    """Whether a job has completely written ``folder``."""
    done = spark._jvm.org.apache.hadoop.fs.Path(f"{folder}/_SUCCESS")
    return done.getFileSystem(spark._jsc.hadoopConfiguration()).exists(done)


def job_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    """A stable folder for ``job`` run over ``inputs``; a rerun over the same
    inputs reuses (and replaces) it."""
    tag = hashlib.sha1("|".join(inputs).encode()).hexdigest()[:12]
    return f"{shared_root(spark)}/encore/{job}/{tag}"
