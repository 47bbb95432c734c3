"""Turn raw documents into packed training sequences.

Each stage reads what the one before it kept, from Parquet in the cluster's
shared folder. A stage is a function of the session, the documents and the
folder with the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from encore.llm.decontaminate import without_leaks
from encore.llm.language import with_language
from encore.llm.ngram_join import one_of_each_group
from encore.llm.packing import pack_corpus
from encore.llm.scratch import Scratch
from encore.llm.toxicity import without_toxic
from encore.sources.tables import load

STAGES = [
    ("language", with_language),
    ("toxicity", without_toxic),
    ("near_duplicates", one_of_each_group),
    ("benchmark_leaks", without_leaks),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the landed documents; returns the packed pieces."""
    scratch = Scratch(spark, "corpus_pipeline")
    docs = load(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = scratch.save(stage(spark, docs, data_dir), name)
    return docs
