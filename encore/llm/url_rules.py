"""Allow and block rules for URLs, joined as ranges.

A host written backwards with a dot after each label (``net.example.www.``)
turns "this host and all its subdomains" into one interval of keys. Rules and
URLs are sorted together by key; a sweep over each partition keeps the rules
around the current key on a stack. Intervals are nested or apart, never crossing.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.sources.tables import load
from encore.sources.workspace import ensure_checkpoint_dir

RULES = (("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow"))

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _key(host):
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


class _Stack:
    """The rules whose interval holds the current key, outermost first."""

    def __init__(self, known: list[tuple[str, str, str, str]]) -> None:
        self.known, self.rules = known, None

    def move(self, key: str) -> None:
        if self.rules is None:
            self.rules = sorted({r for r in self.known if key.startswith(r[0])}, key=lambda r: len(r[0]))
        while self.rules and not key.startswith(self.rules[-1][0]):
            self.rules.pop()

    def judge(self, path: str) -> tuple[str | None, str | None]:
        fits = [(len(rule), verdict, rule) for _, start, rule, verdict in self.rules or () if path.startswith(start)]
        return max(fits)[:0:-1] if fits else (None, None)


def judge_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url", *,
               default: str = "allow") -> DataFrame:
    """Apply the longest fitting rule to every URL.

    ``rules`` has the columns ``rule`` (``host/path``, lower-case host) and
    ``verdict`` (``allow`` or ``block``). A rule fits its host and all
    subdomains when the URL's path starts with the rule's path. Of equal
    rules, ``block`` wins. Rules that are null or have no slash fit nothing.

    Returns ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``, one row
    per row of ``pages``. ``rule`` is null and ``verdict`` is ``default`` where
    no rule fits. A URL that is null or has no ``://`` has an empty host and path.
    Other columns are ignored, whatever their names.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    url = F.col(url_col)
    rest = F.when(F.instr(url, "://") > 0, F.expr(f"substring(`{url_col}`, instr(`{url_col}`, '://') + 3)")).otherwise("")
    parts = pages.select(F.col(id_col).alias("page_id"), F.coalesce(rest, F.lit("")).alias("rest"))
    parts = parts.select("page_id", F.regexp_extract("rest", "^[^/?#]*", 0).alias("site"), "rest")
    host = F.translate("site", _UPPER, _LOWER)
    urls = parts.select(_key(host).alias("key"), F.lit(1).alias("kind"), "page_id", host.alias("host"),
                        F.expr("regexp_extract(substring(rest, length(site) + 1), '^[^?#]*', 0)").alias("path"),
                        F.lit(None).cast("string").alias("rule"), F.lit(None).cast("string").alias("verdict"))
    site = F.substring_index("rule", "/", 1)
    starts = rules.where("instr(rule, '/') > 0 and verdict is not null").select(
        _key(site).alias("key"), F.lit(0).alias("kind"), F.lit(None).cast(pages.schema[id_col].dataType).alias("page_id"),
        site.alias("host"), F.expr("substring(rule, instr(rule, '/'))").alias("path"), "rule", "verdict")
    order = ["key", "kind", F.xxhash64("page_id", "path")]  # the hash parts the pages of a large site
    swept = urls.union(starts).repartitionByRange(*order).sortWithinPartitions(*order).checkpoint()

    def left_open(batches: Iterator[pa.RecordBatch]):
        stack = _Stack([])
        for batch in batches:
            for key, kind, path, rule, verdict in zip(*(batch[c].to_pylist() for c in ("key", "kind", "path", "rule", "verdict"))):
                stack.move(key)
                if kind == 0:
                    stack.rules.append((key, path, rule, verdict))
        yield pa.RecordBatch.from_pylist([dict(zip(("key", "path", "rule", "verdict"), r)) for r in stack.rules or ()],
                                         schema=pa.schema([(c, pa.string()) for c in ("key", "path", "rule", "verdict")]))

    # Rules around the edge between two partitions: as many as are nested there.
    known = [tuple(r) for r in swept.select("key", "kind", "path", "rule", "verdict")
             .mapInArrow(left_open, "key string, path string, rule string, verdict string").collect()]

    def sweep(batches: Iterator[pa.RecordBatch]):
        stack = _Stack(known)
        for batch in batches:
            found, keep = [], []
            for i, (key, kind, path, rule, verdict) in enumerate(zip(*(batch[c].to_pylist() for c in ("key", "kind", "path", "rule", "verdict")))):
                stack.move(key)
                if kind == 0:
                    stack.rules.append((key, path, rule, verdict))
                else:
                    keep.append(i)
                    found.append(stack.judge(path))
            kept = batch.take(pa.array(keep, pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [kept["page_id"], kept["host"], kept["path"], pa.array([f[0] for f in found], pa.string()),
                 pa.array([f[1] or default for f in found], pa.string())], ["page_id", "host", "path", "rule", "verdict"])

    kind = pages.schema[id_col].dataType.simpleString()
    return swept.mapInArrow(sweep, f"page_id {kind}, host string, path string, rule string, verdict string")


def page_url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Judge every crawled page's URL by the library's standard rules."""
    return judge_urls(load(spark, data_dir, "pages"), spark.createDataFrame(RULES, "rule string, verdict string"))
