"""A table of which every micro-batch changes a little, merged when it is read.

Keys are dealt into parts by hash. A batch only writes its own rows, as a delta for
the parts that they belong to. Reading takes the first row of each key over the
merged parts and the deltas since. A part is merged anew when its deltas have grown to a share of
it, so what is written in the long run stays in proportion to the updates.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.operators.dedup import keep_first
from encore.sources.workspace import finished_batches, finished_parts, folder_names

#: Batch number of what was there before the first batch.
START = -1


@dataclass(frozen=True)
class MergedStore:
    """``schema`` (DDL) has all columns, ``key`` is one of them, and ``order`` says which row of a key counts: the first.
    ``parts`` can't change once something is stored."""

    root: str
    schema: str
    key: str
    order: Callable[[], list[Column]]
    parts: int = 16
    #: Deltas may hold this share of a part's merged rows.
    slack: float = 0.25

    def _dealt(self, rows: DataFrame) -> DataFrame:
        first = keep_first(rows, [self.key], order_by=self.order())
        return first.withColumn("part", F.pmod(F.xxhash64(self.key), F.lit(self.parts)).cast("int"))

    def _write(self, dealt: DataFrame, folder: str) -> None:
        dealt.hint("rebalance", "part").write.mode("overwrite").partitionBy("part").parquet(f"{self.root}/{folder}")

    def _merged_upto(self, spark: SparkSession, before: int | None = None) -> dict[int, int]:
        """For each part that was merged, the last batch in it; of merges earlier than batch ``before``."""
        found: dict[int, int] = {}
        for upto in sorted(map(int, finished_parts(spark, f"{self.root}/merged", "upto"))):
            if before is None or upto < before:
                found |= {int(name.removeprefix("part=")): upto for name in folder_names(spark, f"{self.root}/merged/upto={upto}/part=*")}
        return found

    def _rows(self, spark: SparkSession, upto: dict[int, int]) -> tuple[DataFrame, DataFrame]:
        """The merged rows and those of the deltas since, with ``part``."""
        def read(folder: str, number: str, paths: list[str]) -> DataFrame:
            schema = f"{self.schema}, {number} int, part int"
            base = f"{self.root}/{folder}"
            return (spark.read.schema(schema).option("basePath", base).parquet(*[f"{base}/{p}" for p in paths]) if paths else spark.createDataFrame([], schema))

        merged = read("merged", "upto", [f"upto={batch}/part={part}" for part, batch in upto.items()]).drop("upto")
        since = reduce(lambda last, part: F.when(F.col("part") == part, upto[part]).otherwise(last), upto, F.lit(START))  # prunes folders
        oldest = min(upto.values()) if len(upto) == self.parts else START
        deltas = read("deltas", "batch_id", [f"batch_id={b}" for b in finished_batches(spark, f"{self.root}/deltas") if b > oldest])
        return merged, deltas.where(F.col("batch_id") > since).drop("batch_id")

    def begin(self, rows: DataFrame) -> None:
        """Store ``rows`` as what was there before the first batch, unless that was done."""
        if str(START) not in finished_parts(rows.sparkSession, f"{self.root}/merged", "upto"):
            self._write(self._dealt(rows), f"merged/upto={START}")

    def holds(self, spark: SparkSession, batch_id: int) -> bool:
        """Whether a batch was completely stored. Rows made from what the store holds must not replace it then."""
        return batch_id in finished_batches(spark, f"{self.root}/deltas")

    def add(self, rows: DataFrame, batch_id: int) -> None:
        """Store a batch. Doing it again, after a failure, replaces what it wrote."""
        self._write(self._dealt(rows), f"deltas/batch_id={batch_id}")
        self.merge(rows.sparkSession, batch_id)

    def merge(self, spark: SparkSession, batch_id: int) -> list[int]:
        """Merge the parts whose deltas, up to ``batch_id``, have outgrown their share; returns their numbers."""
        if str(batch_id) in finished_parts(spark, f"{self.root}/merged", "upto"):
            return []
        merged, deltas = self._rows(spark, self._merged_upto(spark, batch_id))
        counted = merged.select("part", F.lit(0).alias("new")).union(deltas.select("part", F.lit(1).alias("new"))).groupBy("part")
        grown = [row.part for row in counted.agg(F.sum("new").alias("new"), F.count("*").alias("n")).where(F.col("new") > self.slack * (F.col("n") - F.col("new"))).collect()]
        if grown:
            chosen = F.col("part").isin(grown)
            self._write(self._dealt(merged.union(deltas).where(chosen).drop("part")), f"merged/upto={batch_id}")
        return sorted(grown)

    def current(self, spark: SparkSession) -> DataFrame:
        """The row that counts of every key."""
        merged, deltas = self._rows(spark, self._merged_upto(spark))
        return keep_first(merged.union(deltas).drop("part"), [self.key], order_by=self.order())
