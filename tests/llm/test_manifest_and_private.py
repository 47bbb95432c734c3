"""Merkle proofs and personal data, held against plain computations. All texts are made up."""

from __future__ import annotations

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from encore.llm.dataset_manifest import folded, prove_rows, row_digest, siblings
from encore.llm.personal_data import find_personal_data, personal_spans


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def plain_tree(leaves):
    """The root over a list of leaves, and the siblings of every leaf."""
    ways, nodes = [""] * len(leaves), [(leaf, [i]) for i, leaf in enumerate(leaves)]
    while len(nodes) > 1:
        runs = [nodes[i:i + 8] for i in range(0, len(nodes), 8)]
        for run in runs:
            for k, (_, below) in enumerate(run):
                for i in below:
                    ways[i] += "".join(digest for j, (digest, _) in enumerate(run) if j != k)
        nodes = [(sha("".join(d for d, _ in run)), [i for _, below in run for i in below]) for run in runs]
    return nodes[0][0], ways


@pytest.mark.parametrize("sizes", [{"en": 700, None: 1, "de": 9, "é": 8}, {"en": 65}, {"en": 1}, {str(i): 1 + i % 3 for i in range(70)}])
def test_proofs_equal_a_plain_tree(spark, sizes):
    rows = [(lang, n) for lang, count in sizes.items() for n in range(count)]
    rows = [(i * 7 % len(rows), lang, f"text {i}" if i % 5 else None, i) for i, (lang, _) in enumerate(rows)]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, text string, root int")
    found = prove_rows(docs.repartition(5).withColumn("leaf", row_digest("doc_id", "text")))
    found = {r.doc_id: r for r in found.select("*", folded(F.col("leaf")).alias("folded"), siblings().alias("siblings")).collect()}
    leaf = {i: sha(f"{len(str(i))}:{i}" + ("-" if text is None else f"{len(text)}:{text}")) for i, _, text, _ in rows}
    groups = [(lang, sorted(i for i, of, _, _ in rows if of == lang)) for lang in sorted(sizes, key=lambda x: (x is not None, (x or "").encode()))]
    trees = [plain_tree([leaf[i] for i in ids]) for _, ids in groups]
    root, above = plain_tree([subroot for subroot, _ in trees])
    assert len(found) == len(rows)
    for (_, ids), (subroot, ways), higher in zip(groups, trees, above):
        for i, way in zip(ids, ways):
            r = found[i]
            assert (r.leaf, r.subroot, r.root, r.siblings, r.folded) == (leaf[i], subroot, root, way + higher, root)


def test_changed_rows_and_odd_tables(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", None), (2, "a", "x" * 100_000), (3, None, "")]
    docs = spark.createDataFrame(rows, "doc_id long, lang string, path string").withColumn("leaf", row_digest("doc_id", "lang", "path"))
    assert docs.where("doc_id = 3").first().leaf == sha("1:3-0:")
    found = prove_rows(docs.withColumn("received", F.when(F.col("doc_id") == 2, F.sha2(F.lit("other"), 256)).otherwise(F.col("leaf"))))
    good = found.select("doc_id", (folded(F.col("received")) == F.col("root")).alias("good")).collect()
    assert sorted((r.doc_id or 0, r.good) for r in good) == [(0, True), (1, True), (1, True), (2, False), (3, True)]
    assert prove_rows(docs.limit(0)).collect() == []


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        total += d if i % 2 == 0 else sum(map(int, str(2 * d)))
    return total % 10 == 0


def by_regex(text):
    """The exact forms by full regular expressions over the text."""
    digits = lambda m: [int(c) for c in m[0] if c.isdigit()]
    forms = [("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
             ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(p) <= 255 for p in m[0].split("."))),
             ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 14 <= len(digits(m)) <= 19 and luhn(digits(m))),
             ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 10 <= len(digits(m)) <= 15)]
    found = [(m.start(), k, kind, m.end()) for k, (kind, pattern, good) in enumerate(forms) for m in re.finditer(pattern, text) if good(m)]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_exact_forms_equal_full_regular_expressions():
    draw = random.Random(11)
    parts = ["@", ".", "+", "-", " ", "a", "b.c", "x@y.z", "1", "25", "256", "10.0.0.1", "4111 1111 1111 1111", "378282246310005", "(", ")", "+49 (30) 1234567", "é", "_", "\n", "٣", "://", "0"]
    for _ in range(20_000):
        text = "".join(draw.choices(parts, k=draw.randint(1, 14)))
        assert [s for s in personal_spans(text) if s[0] in ("email", "ip", "card", "phone")] == by_regex(text), text


def test_announced_values_and_odd_texts(spark):
    text = ("see ftp://ann:pass@host/x, IBAN: GB82 WEST 1234 5698 7654 32 NOW, IBAN GB83 WEST 1234 5698 7654 32; account no. 12-345-678, "
            'token = "f3ef4d6b2755", password: unguessable')
    found = [(kind, text[a:b]) for kind, a, b in personal_spans(text)]
    assert found == [("login", "ftp://ann:pass@"), ("iban", "GB82 WEST 1234 5698 7654 32"), ("account", "12-345-678"), ("secret", "f3ef4d6b2755")]
    rows = [(1, None), (2, ""), (3, "1" * 2_000_000), (4, "a@" * 200_000), (5, "é" * 100_000 + " me@x.org"), (5, "é" * 100_000 + " me@x.org"), (6, "1.2.3" * 100_000), (7, "+1" + " " * 300_000)]
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, spans string")
    found = sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in find_personal_data(docs).collect())
    assert [spans for i, spans in found if i < 5] == [[], [], [], []]
    assert [spans for i, spans in found if i == 5] == [[("email", 100_001, 100_009)]] * 2
    assert find_personal_data(docs.limit(0)).collect() == []
