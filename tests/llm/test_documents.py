"""Similarity groups, licences and benchmark leaks on small invented texts."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

from encore.llm.decontaminate import build_index, find_leaks, leaks
from encore.llm.license_scan import scan_licenses
from encore.llm.ngram_join import HELD, _sets, similar_documents

DOCS = "doc_id long, text string, id string, token string, n int"


def docs(spark, rows):
    """Documents with extra columns whose names the jobs use themselves."""
    return spark.createDataFrame([(i, t, "x", "y", 0) for i, t in rows], DOCS)


def corpus():
    """Invented texts: groups of near copies around a passage that all share."""
    draw = random.Random(3)
    words = [f"w{i}" for i in range(4000)]
    passage = " ".join(draw.sample(words, 40))
    rows = []
    for _ in range(25):
        base = draw.sample(words, draw.choice([3, 8, 60, 150]))
        for _ in range(draw.choice([1, 2, 6])):
            copy = list(base)
            for _ in range(draw.choice([0, 0, 1, 2, 5])):
                copy[draw.randrange(len(copy))] = draw.choice(words)
            rows.append((len(rows) * 3 + 1, " ".join(copy) + (f"\n{passage}" if len(rows) % 2 else "")))
    return rows + [(1000, None), (1001, ""), (1002, " \t "), (1003, "Same Words"), (1004, "same\u000bwords"), (1005, "same"), (1003, "Same Words")]


def brute_force(rows, size, percent):
    sets = {}
    for i, text in rows:
        words = (text or "").encode().lower().split()
        sets[i] = {tuple(words[k:k + size]) for k in range(max(1, len(words) - size + 1))} if words else set()
    group = {i: i for i in sets}
    for i in sets:
        for j in sets:
            if i < j and sets[i] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                a, b = sorted((group[i], group[j]))
                group = {k: a if g == b else g for k, g in group.items()}
    return sorted((i, len(sets[i]), group[i]) for i, _ in rows)


@pytest.mark.parametrize(("words", "percent"), [(3, 90), (5, 80), (1, 50)])
def test_groups_equal_brute_force(spark, words, percent):
    rows = corpus()
    found = similar_documents(docs(spark, rows), words=words, percent=percent)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, words, percent)


def test_shingles_of_a_large_batch_are_held_in_parts():
    texts = [f"text number {i}" for i in range(2 * HELD + 7)]
    parts = list(_sets([pa.RecordBatch.from_pydict({"text": texts})], 3))
    assert [len(sets) for _, sets in parts] == [HELD, HELD, 7]
    assert [t for batch, _ in parts for t in batch["text"].to_pylist()] == texts


def test_no_documents_have_no_groups(spark):
    assert similar_documents(docs(spark, [])).collect() == []


def test_licences_by_name_and_by_notice(spark):
    rows = [(1, "MIT License and again the mit-license; Apache  License"), (2, None), (3, ""), (4, "license mit"),
            (5, "Permission is hereby granted, free of all charge, to any person obtaining a copy"),
            (6, "GNU General Public License v3"), (7, "é " * 5000 + "General Public License")]
    found = {r.doc_id: tuple(r)[1:7] for r in scan_licenses(docs(spark, rows), alike=0.85).collect()}
    assert found[1] == (9, 3, 0, 7, "apache,mit", "apache,mit")
    assert found[2] == found[3] == (0, 0, None, None, "", "")
    assert found[4] == (2, 0, None, None, "", "")
    assert found[5] == (14, 0, None, None, "", "mit")
    assert found[6] == (5, 1, 1, 1, "gpl", "gpl")
    assert found[7] == (5003, 1, 5000, 5000, "gpl", "gpl")
    assert scan_licenses(docs(spark, [])).collect() == []


def test_leaks_survive_small_changes(spark):
    draw = random.Random(5)
    word = lambda: "".join(draw.choice("abcdefghiklmnoprstuvé") for _ in range(7))
    items = [" ".join(word() for _ in range(40)) for _ in range(4)]
    noise = lambda: " ".join(word() for _ in range(200))
    changed = items[1].split()
    changed[5], changed[20] = "zz", "qq" + changed[20]
    rows = [(1, f"{noise()} {items[0]} {noise()}"), (2, noise()), (3, noise() + items[0].upper().replace(" ", "!! ")),
            (4, noise() + " ".join(changed)), (5, " ".join(items[2].split()[10:30]) + noise()), (6, None), (7, ""), (8, "of of " * 3000)]
    benchmark = spark.createDataFrame([*enumerate(items), (8, None), (9, ""), (10, "too short")], "item_id int, text string")
    found = {(r.doc_id, r.item_id): r for r in find_leaks(docs(spark, rows), benchmark).collect()}
    assert set(found) == {(1, 0), (3, 0), (4, 1), (5, 2)}
    exact = found[1, 0]
    assert rows[0][1][exact.start:exact.end] == items[0] and exact.edits == 0
    assert find_leaks(docs(spark, rows), benchmark.limit(0)).collect() == []
    assert find_leaks(docs(spark, []), benchmark).collect() == []


def test_leak_search_plans_only_the_search(spark):
    """Rows made on the driver would start further Python workers beside those that search."""
    texts = spark.range(3).selectExpr("id as doc_id", "id as item_id", "concat('the old ferry waits for nobody ', id) as text")
    found = find_leaks(texts, texts)
    plan = found._jdf.queryExecution().toString()
    assert "MapInArrow" in plan and "RDD" not in plan
    assert found.count() == 3


def test_leaks_in_other_scripts_and_marks(spark):
    items = ["“It’s late”, said the old keeper — “and the ferry won’t wait for anybody who’s still packing.”",
             "Какая река впадает в Каспийское море и как называется самый большой город на её берегу?", "Name the old ferry", "Too short"]
    ascii_marks = items[0].translate(str.maketrans("“”’—", "\"\"'-"))
    rows = [(1, f"Intro. {ascii_marks} End."), (2, f"İ ß {items[1].upper()}"), (3, "xx NAME the Old, ferry!"), (4, "name an old ferry, too short"), (4, "Too short")]
    found = {(r.doc_id, r.item_id): rows[r.doc_id - 1][1][r.start:r.end] for r in
             find_leaks(docs(spark, rows), spark.createDataFrame([*enumerate(items)], "item_id int, text string")).collect()}
    assert found == {(1, 0): ascii_marks[1:-2], (2, 1): items[1].upper()[:-1], (3, 2): "NAME the Old, ferry"}


def whole_alignment(segment, text):
    """Fewest edits between the segment and any part of the text, by the full table."""
    row = [0] * (len(text) + 1)
    for i, a in enumerate(segment, 1):
        last, row = row, [i]
        for j, b in enumerate(text, 1):
            row.append(min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (a != b)))
    return min(row)


def test_found_segments_equal_a_full_alignment():
    draw = random.Random(12)
    some = lambda n: "".join(draw.choices("abcdefghiklmnoprstuv", k=n))
    item = some(48)  # one segment, with up to four edits
    index, hits = build_index([(1, item)]), 0
    for _ in range(150):
        copy = list(item)
        for _ in range(draw.randrange(9)):
            at = draw.randrange(len(copy))
            copy[at:at + draw.randrange(2)] = some(draw.randrange(2))
        text = some(60) + "".join(copy) + some(60)
        found, fewest = leaks(text.encode(), index), whole_alignment(item, text)
        assert bool(found) == (fewest <= index.edits[0]) and all(edits == fewest for *_, edits in found[:1])
        hits += bool(found)
    assert 20 < hits < 150


@pytest.mark.parametrize("size", [60, 80, 110])
def test_passages_cut_anywhere_in_an_item_are_found(size):
    draw = random.Random(size)
    some = lambda n: bytes(draw.choices(b"abcdefghiklmnoprstuv", k=n))
    item = some(250)
    index = build_index([(1, item.decode())])
    for start in range(len(item) - size + 1):
        before = some(300)
        found = leaks(before + item[start:start + size] + some(300), index)
        assert found and all(i == 1 and 285 <= a < b <= 315 + size for i, a, b, _ in found)
    assert leaks(some(20_000), index) == []


def test_corpus_keeps_one_of_each_group_and_rows_without_id(spark):
    from encore.llm.ngram_join import one_of_each_group

    text = " ".join(f"word{i}" for i in range(60))
    rows = [(3, text, "a"), (5, text + " more", "b"), (7, "another text of its own", "c"), (7, "another text of its own", "c"),
            (None, text, "d"), (None, None, "e"), (9, None, "f"), (10, "", "g")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = one_of_each_group(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0, r.component_id) for r in kept.collect()) == [(0, "d"), (0, "e"), (3, "a"), (7, "c"), (9, "f"), (10, "g")]
    assert one_of_each_group(spark, docs.limit(0), "").count() == 0
