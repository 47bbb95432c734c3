"""Intermediate tables of one run, written to the cluster's shared folder so
that lost executors cost no recomputation and plans stay short."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from encore.sources.workspace import shared_root


_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class Scratch:
    """A fresh folder under the shared root; every table in it is written once."""

    def __init__(self, spark: SparkSession, job: str) -> None:
        self.spark = spark
        self.root = f"{shared_root(spark)}/encore/{job}/{uuid.uuid4().hex}"

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def save(self, df: DataFrame, name: str) -> DataFrame:
        """Write a table and read it from there. Nothing needs its shuffle
        files any more then, so Spark removes them at once."""
        before = self.spark.conf.get(_CLEANUP, "false")
        self.spark.conf.set(_CLEANUP, "true")
        try:
            df.write.parquet(self.path(name))
        finally:
            self.spark.conf.set(_CLEANUP, before)
        return self.spark.read.schema(df.schema).parquet(self.path(name))

    def drop(self, name: str) -> None:
        """Remove a table that this object saved and nothing reads any more."""
        path = self.spark._jvm.org.apache.hadoop.fs.Path(self.path(name))
        path.getFileSystem(self.spark._jsc.hadoopConfiguration()).delete(path, True)


def without(docs: DataFrame, rejected: DataFrame, job: str) -> DataFrame:
    """The rows of ``docs`` whose ``doc_id`` is not among those of ``rejected``.
    Rejecting one row drops all with its id; rows without an id always stay, since nothing can name them.
    Empty tables, on either side, are fine. The ids are written first: Spark then plans the join by their measured
    size, and moves no texts for a set that fits in a broadcast."""
    ids = Scratch(docs.sparkSession, job).save(rejected.select("doc_id").distinct(), "rejected")
    return docs.join(ids, "doc_id", "left_anti")
