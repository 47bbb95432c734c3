"""Find licence names and notices in texts by diagonal voting.

Every pair of consecutive words is joined by hash to the word pairs of the
known phrases. A match votes for the diagonal "position in the text minus
position in the phrase". A diagonal with all votes is an exact occurrence. Votes
on neighbouring diagonals belong to one notice with words added or left out,
whose span is then compared with the notice itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.sources.tables import load

#: Names that count where their words stand consecutively.
NAMES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Opening words of common notices, found with small changes too.
NOTICES = {
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "licensed under the apache license version 2 0": "apache",
    "this program is free software you can redistribute it and or modify it": "gpl",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "this source code form is subject to the terms of the mozilla public license": "mpl",
    "licensed under cc by 4 0": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "this work is licensed under a creative commons attribution": "cc-by",
}

_GAP = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Stands after the last word of a text, so that its place is the number of words.
_END = 0


def _pairs(words: str):
    following = F.expr(f"slice({words}, 2, size({words}))")
    return F.array_append(F.zip_with(words, following, lambda a, b: F.xxhash64(a, b)), F.lit(_END).cast("long"))


def _templates(spark: SparkSession) -> DataFrame:
    """One row per word pair of every name and notice, and one for the end of a text: a fixed, small table."""
    rows = [(phrase, label, exact) for known, exact in ((NAMES, True), (NOTICES, False)) for phrase, label in known.items()]
    words = spark.createDataFrame(rows, "phrase string, label string, exact boolean").withColumn("known", F.split("phrase", " "))
    pairs = (words.select("phrase", "label", "exact", F.size("known").alias("length"), F.posexplode(_pairs("known")).alias("at", "pair"))
             .where(F.col("at") < F.col("length") - 1))
    end = spark.range(1).select(F.lit("").alias("phrase"), F.lit(None).cast("string").alias("label"), F.lit(True).alias("exact"),
                                F.lit(0).alias("length"), F.lit(0).alias("at"), F.lit(_END).cast("long").alias("pair"))
    return pairs.union(end)


def scan_licenses(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", *,
                  shift: int = 2, votes: float = 0.6, alike: float = 0.93) -> DataFrame:
    """Report the licences that each document names or quotes.

    Words are runs of ASCII letters and digits and of all other non-ASCII
    characters, compared without case. A notice counts when the diagonals
    within ``shift`` words of each other hold the share ``votes`` of its word
    pairs and the span differs in at most ``1 - alike`` of its characters.

    Returns one row per id: ``doc_id``, ``n_words``, ``n_base`` (exact places
    of names), ``first_word`` and ``last_word`` (their smallest and largest
    start, else null), ``base_labels``, ``labels`` (with the notices'; both
    sorted and joined by commas) and ``score``, the likeness of the best find
    (0 without any). A null text counts as empty. Rows that repeat an id are
    added up as one document. Other columns are ignored, whatever their names.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    words = texts.select("doc_id", F.array_remove(F.split(F.lower("text"), _GAP), "").alias("words"))
    # Outer, because the other kind makes Spark split every text once more to see whether it has pairs.
    pairs = words.select("doc_id", "words", _pairs("words").alias("pairs")).select("doc_id", "words", F.posexplode_outer("pairs").alias("place", "pair"))
    start = F.col("place") - F.col("at")
    voted = (pairs.join(F.broadcast(_templates(docs.sparkSession)), "pair")
             .select("doc_id", "phrase", "label", "exact", "length", start.alias("start"),
                     F.expr(f"slice(words, greatest(place - at, 0) + 1, length + {shift})").alias("span")))
    diagonals = (voted.groupBy("doc_id", "phrase", "label", "exact", "length", "start")
                 .agg(F.count("*").alias("votes"), F.max("span").alias("span")))

    same = Window.partitionBy("doc_id", "phrase").orderBy("start")
    apart = F.col("exact") | F.coalesce(F.col("start") - F.lag("start").over(same) > shift, F.lit(True))
    merged = diagonals.withColumn("apart", apart.cast("int")).withColumn("group", F.sum("apart").over(same))
    # From the group's first diagonal on, as many words as the notice has and its diagonals shift.
    span = F.array_join(F.slice(F.min_by("span", "start"), 1, F.first("length") + F.least(F.max("start") - F.min("start"), F.lit(shift))), " ")
    likeness = 1 - F.levenshtein("span", "phrase") / F.greatest(F.length("span"), F.length("phrase"), F.lit(1))
    found = (merged.groupBy("doc_id", "phrase", "label", "exact", "length", "group")
             .agg(F.sum("votes").alias("votes"), span.alias("span"), F.min("start").alias("start"))
             .where(F.col("votes") >= F.when(F.col("exact"), 1.0).otherwise(votes) * (F.col("length") - 1))
             .withColumn("likeness", likeness)
             .where(F.col("likeness") >= F.when(F.col("exact"), 1.0).otherwise(alike)))

    end = F.col("length") == 0
    base = F.when(F.col("exact") & ~end, F.col("start"))
    listed = lambda labels: F.array_join(F.sort_array(F.collect_set(labels)), ",")
    return found.groupBy("doc_id").agg(
        F.sum(F.when(end, F.col("start") * F.col("votes"))).alias("n_words"), F.count(base).alias("n_base"),
        F.min(base).cast("long").alias("first_word"), F.max(base).cast("long").alias("last_word"),
        listed(F.when(base.isNotNull(), F.col("label"))).alias("base_labels"), listed("label").alias("labels"),
        F.coalesce(F.max(F.when(~end, F.col("likeness"))), F.lit(0.0)).alias("score"))


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    return scan_licenses(load(spark, data_dir, "documents"))
