"""The corpus pipeline over small tables of made-up texts, odd rows included."""

from __future__ import annotations

import random

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


def written(spark, folder, rows, item):
    tables = {"documents": (rows, DOCS), "labels": ([(r[0], 0, int("blorp" in (r[1] or ""))) for r in rows if r[0] is not None], "doc_id long, quality int, toxic int"),
              "benchmark": ([(1, item), (2, None), (3, "")], "item_id long, text string")}
    for name, (found, schema) in tables.items():
        spark.createDataFrame(found, schema).write.parquet(str(folder / f"{name}.parquet"))
    return str(folder)


def test_stages_drop_what_they_should_and_keep_the_rest(spark, tmp_path):
    draw = random.Random(21)
    syllables = {"aa": "ka lo mi tu ne".split(), "bb": "sch ung ein ber olk".split()}
    text = lambda lang, n=80: " ".join("".join(draw.choices(syllables[lang], k=4)) for _ in range(n))
    rows = [(i, text(lang), lang, "web", 5) for i in range(300) for lang in [draw.choice(["aa", "bb"])]]
    item = text("aa", 30)
    for i in range(0, 60, 2):  # insults, made up
        rows[i] = (i, f"{rows[i][1]} blorp {text('aa', 3)} snarg blorp vexo snarg", *rows[i][2:])
    rows += [(400, f"{text('aa')} {item} {text('aa')}", "aa", None, None), (401, rows[101][1], "aa", "web", 1), (402, rows[101][1] + " more", "aa", "web", 1),
             (403, None, None, None, None), (404, "", "aa", "web", 0), (405, "12 34", "aa", "web", 5), (406, text("bb", 3000), "bb", "web", 9), (None, text("aa"), "aa", "web", 9), rows[103], rows[103]]
    packed = corpus_pipeline.run(spark, written(spark, tmp_path, rows, item)).collect()
    kept = [r.doc_id for r in packed if r.piece == 0]
    clean = {i for i in range(300) if i >= 60 or i % 2} | {406}
    assert len(clean - set(kept)) <= 5  # a few texts may look mixed or toxic to models this small
    assert set(kept) & {400, 401, 402, 403, 404, 405} == set() and len(set(kept) & set(range(0, 60, 2))) <= 3
    assert kept.count(103) == 1 and kept.count(None) == 1
    assert all(r.offset + r.length <= 1024 for r in packed)


def test_stages_take_empty_tables(spark, tmp_path):
    assert corpus_pipeline.run(spark, written(spark, tmp_path, [], None)).collect() == []
