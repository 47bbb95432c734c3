"""A Merkle tree over a dataset, with a proof for every row.

Rows are the leaves. Every group of rows has a tree of its own, in which up to
eight neighbours share a parent, and the groups' roots are the leaves of one
more tree. A proof holds the siblings on the way from a leaf to the root, so one
row can be checked against the root without the others. The ways are found by
pointer jumping: each node knows the siblings up to some ancestor, and a join of
the nodes with themselves doubles that distance until all reach the root.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch
from encore.sources.tables import load

#: Neighbours that share a parent.
FAN_OUT = 8

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_RESULT = ("subroot", "root", "path")


def row_digest(*values: str | Column) -> Column:
    """SHA-256 of the values as text, each after its length in bytes, so that different rows never read the same. A null is ``-``."""
    texts = [(F.col(v) if isinstance(v, str) else v).cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def folded(leaf: Column, path: str | Column = "path") -> Column:
    """The root that a leaf and the siblings on its path lead to."""
    return F.aggregate(path, leaf, lambda digest, step: F.sha2(F.concat(step["before"], digest, step["after"]), 256))


def siblings(path: str | Column = "path") -> Column:
    """All digests of a proof in one text, from the leaf up and from left to right."""
    return F.array_join(F.transform(path, lambda step: F.concat(step["before"], step["after"])), "")


def _placed(rows: DataFrame, order: list[str], scratch: Scratch, name: str) -> tuple[DataFrame, int]:
    """Each row's ``place`` in its ``tree`` from 0, the tree's ``size`` and a unique number ``row``; and the largest size.
    Only counts for each tree and sorted partition meet, so a tree with most of the rows is spread like any other."""
    ordered = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    # Written with the rows, the numbers stay the same however the table is read. Their upper bits name the partition.
    saved = scratch.save(ordered.withColumn("row", F.monotonically_increasing_id()), name).withColumn("part", F.shiftright("row", 33))
    tree = Window.partitionBy("tree")
    parts = saved.groupBy("tree", "part").agg(F.min("row").alias("first"), F.count("*").alias("n")).select(
        "tree", "part", (F.col("first") - F.sum("n").over(tree.orderBy("part")) + F.col("n")).alias("origin"), F.sum("n").over(tree).alias("size"))
    largest = parts.agg(F.max("size")).first()[0] or 0
    return saved.join(parts, ["tree", "part"]).withColumn("place", F.col("row") - F.col("origin")).drop("part", "origin"), largest


def _parents(nodes: DataFrame, *more: str) -> DataFrame:
    """The next level of every tree, with the nodes below as ``kids``. The only node of a tree stays as it is."""
    kids = F.array_sort(F.collect_list(F.struct("place", "node", "digest", *more)), lambda a, b: (a["place"] - b["place"]).cast("int"))
    runs = nodes.groupBy("tree", "size", F.expr(f"place div {FAN_OUT}").alias("place")).agg(kids.alias("kids"))
    alone, first = F.col("size") == 1, F.col("kids")[0]
    return runs.select("tree", "place", F.ceil(F.col("size") / FAN_OUT).alias("size"), "kids",
                       (first["node"] + F.when(alone, 0).otherwise(1)).alias("node"),
                       F.when(alone, first["digest"]).otherwise(F.sha2(F.array_join("kids.digest", ""), 256)).alias("digest"))


def _step(at: str = "at") -> Column:
    """The siblings before and after the kid at this place."""
    join = lambda kids: F.array_join(F.transform(kids, lambda kid: kid["digest"]), "")
    return F.struct(join(F.slice("kids", F.lit(1), F.col(at))).alias("before"), join(F.slice("kids", F.col(at) + 2, F.lit(FAN_OUT))).alias("after"))


def _links(runs: DataFrame, subroot: Column) -> DataFrame:
    """Every kid's way to its parent."""
    return (runs.select("node", "kids", F.posexplode("kids").alias("at", "kid")).where("kid.node <> node")
            .select(F.col("kid.node").alias("node"), F.col("node").alias("up"), F.array(_step()).alias("path"), subroot.alias("subroot")))


def _levels(nodes: DataFrame, largest: int, scratch: Scratch, name: str) -> list[DataFrame]:
    """All levels above ``nodes``; the last holds one node for each tree."""
    levels = []
    while largest > 1:
        nodes, largest = scratch.save(_parents(nodes), f"{name}-{len(levels)}"), -(-largest // FAN_OUT)
        levels.append(nodes)
    return levels


def prove_rows(rows: DataFrame, id_col: str = "doc_id", group_col: str = "lang", leaf_col: str = "leaf") -> DataFrame:
    """Build the tree over ``leaf_col``, the digest of each row, and prove every row.

    Returns all columns of ``rows`` and ``subroot`` (the root of its group),
    ``root`` and ``path``: for each level from the leaf up, the joined digests of
    the siblings ``before`` and ``after``. Columns that already have these names are replaced.

    In a group, leaves ascend by id, then by digest; a null id comes first. Rows that
    repeat an id are leaves of their own. Groups ascend by their bytes, and null is the first group. A group of
    one row has that leaf as its root. An empty table gives an empty result.
    """
    scratch = Scratch(rows.sparkSession, "prove_rows")
    kept = [c for c in rows.columns if c not in _RESULT]
    group = F.coalesce(F.concat(F.lit("="), F.col(group_col).cast("string")), F.lit("-"))  # "-" sorts before "="
    leaves, largest = _placed(rows.select(group.alias("tree"), F.col(id_col).alias("id"), F.col(leaf_col).alias("digest"), F.struct(*kept).alias("item")),
                              ["id", "digest"], scratch, "leaves")
    # A parent's number is that of its first kid plus one, so the lowest bits count levels.
    first = scratch.save(_parents(leaves.withColumn("node", F.shiftleft("row", 6)), "item"), "runs")
    groups = _levels(first.drop("kids"), -(-largest // FAN_OUT), scratch, "groups")
    roots = (groups or [first])[-1].select(F.lit("").alias("tree"), F.col("tree").alias("group"), "node", "digest")
    tops, number = _placed(roots, ["group"], scratch, "roots")
    above = _levels(tops, number, scratch, "above")
    root = (above[-1] if above else roots).select("node", "digest").first()
    top, digest = root or (None, None)

    none = F.lit(None).cast("string")
    links = [_links(level, none) for level in groups] + [_links(level, none if i else F.col("kid.digest")) for i, level in enumerate(above)]
    ways = rows.sparkSession.createDataFrame([], "node long, up long, path array<struct<before string, after string>>, subroot string")
    for more in links:
        ways = ways.union(more)
    distance = 1
    ways = scratch.save(ways, f"ways-{distance}")
    while distance < len(links):
        further = ways.select(F.col("node").alias("up"), F.col("up").alias("far"), F.col("path").alias("rest"), F.col("subroot").alias("higher"))
        jumped = (ways.where(F.col("up") != top).join(further, "up")
                  .select("node", F.col("far").alias("up"), F.concat("path", "rest").alias("path"), F.coalesce("subroot", "higher").alias("subroot")))
        distance *= 2
        ways = scratch.save(ways.where(F.col("up") == top).union(jumped), f"ways-{distance}")

    rest = F.coalesce("rest", F.array().cast("array<struct<before string, after string>>"))
    return (first.select("node", "kids").join(ways.select("node", F.col("path").alias("rest"), "subroot"), "node", "left")
            .select("node", "kids", rest.alias("rest"), "subroot", F.posexplode("kids").alias("at", "kid"))
            .select("kid.item.*", F.coalesce("subroot", F.lit(digest)).alias("subroot"), F.lit(digest).cast("string").alias("root"),
                    F.when(F.col("kid.node") == F.col("node"), F.col("rest")).otherwise(F.concat(F.array(_step()), "rest")).alias("path")))


def proven_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove every document, and check the proofs against a copy in which the
    capital letters of every third document, by the CRC-32 of its id, were lost."""
    fields = ["doc_id", "source", "lang", "n_chars"]
    changed = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(3)) == 0
    docs = load(spark, data_dir, "documents").select("*", row_digest(*fields, "text").alias("leaf"))
    received = F.when(changed, row_digest(*fields, F.translate("text", _UPPER, _LOWER))).otherwise(F.col("leaf"))
    proven = prove_rows(docs.select("doc_id", "lang", "leaf", received.alias("received")))
    return (proven.select("doc_id", "leaf", "subroot", "root", F.sha2(siblings(), 256).alias("proof_sha256"), folded(F.col("received")).alias("folded_root"))
            .withColumn("verified", F.col("folded_root") == F.col("root")))
