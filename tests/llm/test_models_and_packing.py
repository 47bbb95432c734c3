"""Toxicity, languages, vectors and packing on small invented rows."""

from __future__ import annotations

import os
import random
import zlib

import numpy as np
import pytest

from encore.llm.language import codewords, identify_languages
from encore.llm.packing import END_ID, best_fit, fewest_sequences, pack, tokenized_pieces
from encore.llm.toxicity import score_toxicity
from encore.llm.vector_dedup import link_vectors


def test_toxic_words_are_learned_from_labels(spark):
    draw = random.Random(1)
    plain = [f"word{i}" for i in range(300)]
    rude = ["blorp", "snarg", "vexo", "drubble"]  # made up for this test
    rows = []
    for i in range(900):
        toxic = i % 5 == 0
        words = draw.choices(plain, k=60) + (draw.choices(rude, k=6) if toxic else [])
        draw.shuffle(words)
        rows.append((i, " ".join(words), int(toxic)))
    docs = spark.createDataFrame([(i, t, "x") for i, t, _ in rows] + [(9001, None, "x"), (9002, "", "x")], "doc_id long, text string, toxic string")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows], "doc_id long, toxic int")
    found = {r.doc_id: r for r in score_toxicity(docs, labels).collect()}
    assert len(found) == 902 and all(0 <= r.score <= 1 for r in found.values())
    assert all(r.held_out == (zlib.crc32(str(i).encode()) % 3 == 1) for i, r in found.items())
    held = [(found[i].predicted, y) for i, _, y in rows if found[i].held_out]
    assert np.mean([p == y for p, y in held]) > 0.97
    assert found[9001].predicted == found[9002].predicted == 0
    assert {r.predicted for r in score_toxicity(docs, labels.limit(0)).collect()} == {0}
    assert score_toxicity(docs.limit(0), labels).collect() == []


def test_one_repeated_insult_is_toxic(spark):
    draw = random.Random(7)
    plain, rude = [f"word{i}" for i in range(300)], ["blorp", "snarg", "vexo", "drubble"]  # made up for this test
    insults = lambda i: [rude[i % 4]] * 5 if i >= 900 else draw.sample(rude, 3) if i % 5 == 0 else []
    rows = []
    for i in range(940):
        words = draw.choices(plain, k=150) + insults(i)
        draw.shuffle(words)
        rows.append((i, " ".join(words)))
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(900)], "doc_id long, toxic int")
    found = score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), labels).where("doc_id >= 900").collect()
    assert [r.predicted for r in found] == [1] * 40


def test_languages_are_told_apart(spark):
    draw = random.Random(2)
    syllables = {"aa": "ka lo mi tu", "bb": "sch ung ein ber", "cc": "eau oui ent que", "dd": "ción los ado ez", "ee": "tion the ing and"}
    text = lambda lang: " ".join("".join(draw.choices(syllables[lang].split(), k=3)) for _ in range(30))
    rows = [(i, text(lang).upper() if i % 7 == 0 else text(lang), lang) for i in range(400) for lang in [draw.choice(list(syllables))]]
    docs = spark.createDataFrame([*rows, (901, None, "aa"), (902, "", None), (903, "12 + 3!", "aa"), (904, text("bb"), None)], "doc_id long, text string, lang string")
    found = {r.doc_id: r for r in identify_languages(docs).collect()}
    assert np.mean([found[i].lang_pred == lang for i, _, lang in rows if found[i].held_out]) > 0.98
    assert [found[i].lang_pred for i in (901, 902, 903, 904)] == ["und", "und", "und", "bb"]
    assert {r.lang_pred for r in identify_languages(docs.where("lang is null")).collect()} == {"und"}
    assert identify_languages(docs.limit(0)).collect() == []


@pytest.mark.parametrize("languages", [2, 3, 4])
def test_texts_split_between_two_languages_are_ambiguous(spark, languages):
    draw = random.Random(languages)
    syllables = dict(list({"aa": "ka lo mi tu", "bb": "be ro si du", "cc": "fe go ni pu", "dd": "ha jo ti zu"}.items())[:languages])
    words = lambda lang, n: [" ".join("".join(draw.choices(syllables[lang].split(), k=3)) for _ in range(n))]
    rows = [(i, *words(lang, 60), lang) for i in range(200) for lang in [draw.choice(list(syllables))]]
    rows += [(i, " ".join(words("aa", 100) + words("bb", 100)), None) for i in range(500, 520)]
    found = identify_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r.ambiguous for r in found if r.doc_id < 500)
    assert sum(r.ambiguous for r in found if r.doc_id >= 500) >= 18


@pytest.mark.parametrize("languages", [2, 3, 4, 6, 12, 40])
def test_codewords_differ_in_several_bits(languages):
    codes = codewords(languages)
    distance = (codes[:, None] != codes[None]).sum(2)[~np.eye(languages, dtype=bool)]
    assert distance.min() >= {2: 1, 3: 2, 4: 4}.get(languages, 5)


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(4)
    rows = []
    for _ in range(60):
        centre = draw.normal(size=16)
        for _ in range(draw.integers(1, 12)):
            rows.append((len(rows), [float(x) for x in centre + draw.normal(size=16) * 0.03], int(draw.integers(0, 2))))
    rows += [(5000 + i, rows[0][1], rows[0][2]) for i in range(5)]
    odd = [(6000, None, 1), (6001, [0.0] * 16, 1), (6002, [float("nan")] * 16, 1), (6003, [float("inf")] + [1.0] * 15, 1), (6004, rows[0][1], None), (6005, [], 1), (6006, [None] * 16, 1)]
    found = {r.vec_id: r for r in link_vectors(spark.createDataFrame([(*r, 1) for r in rows + odd], "vec_id long, embedding array<double>, label int, id int")).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([y for _, _, y in rows])
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(len(rows), dtype=bool)
    got = np.array([found[i].n_links for i, _, _ in rows])
    assert (got <= linked.sum(1)).all() and got.sum() >= 0.9 * linked.sum() > 0
    assert found[5004].component_id == 0 and not found[5004].kept
    assert all((found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True) for i, _, _ in odd)


@pytest.mark.parametrize("size", [1500, 6000])
def test_links_in_a_large_dense_group_are_found(spark, size):
    draw = np.random.default_rng(size)
    unit = lambda x: x / np.linalg.norm(x, axis=-1, keepdims=True)
    vectors = unit(draw.normal(size=(size, 64)))
    group = size // 3
    vectors[:group] = unit(vectors[0] + 0.07 * unit(draw.normal(size=(group, 64))))
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>, label int")
    links = (vectors @ vectors.T >= 0.98).sum() - size
    assert links > 0.9 * group * (group - 1)
    assert 0.9 * links <= sum(r.n_links for r in link_vectors(rows).collect()) <= links


def test_packing_is_gapless_and_tight(spark):
    draw = random.Random(6)
    rows = [(i, draw.choice([1, 3, 7, 50, 64, 100]) if i % 2 else draw.randint(1, 100)) for i in range(3000)]
    packed = pack(spark.createDataFrame(rows, "doc_id long, length long"), capacity=100).toPandas().sort_values(["sequence_id", "offset"])
    assert sorted(packed.doc_id) == list(range(3000))
    sizes = packed.groupby("sequence_id").length
    assert (sizes.cumsum() - packed.length == packed.offset).all() and sizes.sum().max() <= 100
    assert packed.sequence_id.nunique() <= 1.01 * fewest_sequences(packed.length.to_numpy(), 100)
    assert pack(spark.createDataFrame([], "doc_id long, length long")).collect() == []


def test_packing_keeps_columns_of_any_name(spark):
    rows = [(i, 1 + i % 9, "a", True, 5) for i in range(50)]
    pieces = spark.createDataFrame(rows + rows[:7], "`open` long, length int, `group` string, `a.b` boolean, offset int")
    packed = pack(pieces, capacity=10)
    assert packed.columns == ["open", "length", "group", "a.b", "sequence_id", "offset"]
    assert sorted(tuple(r)[:4] for r in packed.collect()) == sorted(r[:4] for r in rows + rows[:7])


def test_lower_bound_holds():
    assert fewest_sequences(np.array([60, 60, 60]), 100) == 3
    assert fewest_sequences(np.array([50, 50, 50]), 100) == 2
    draw = np.random.default_rng(0)
    for _ in range(50):
        lengths = draw.integers(1, 101, 40)
        assert fewest_sequences(lengths, 100) <= len(best_fit(lengths, 100)[2])


def test_pieces_hold_the_tokenizers_ids(spark):
    from tokenizers import Tokenizer

    folder = os.environ["TOKENIZER_DIR"]
    reference = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    texts = [None, "", "It's  two   spaces\n\n and\ttabs ", "Ünï çödé 漢字 🙂 1234", "word " * 700, "a b" * 20,
             "one<|endoftext|> two<|endoftext|", "a" + " " * 2_000_000 + "b", "word " * 700]
    docs = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string")
    found = sorted(map(tuple, tokenized_pieces(docs, os.path.join(folder, "byte_bpe_50k.json"), capacity=32).collect()))
    want = []
    for i, text in enumerate(texts):
        ids = np.array([*reference.encode(text or "", add_special_tokens=False).ids, END_ID], "<u4")
        first = len(ids) % 32 or 32
        cuts = [0, *range(first, len(ids) + 1, 32)]
        want += [(i, k, a, b - a, zlib.crc32(ids[a:b].tobytes())) for k, (a, b) in enumerate(zip(cuts, cuts[1:]))]
    assert found == want
    twice = tokenized_pieces(docs.where("doc_id = 4").union(docs.where("doc_id = 4")), os.path.join(folder, "byte_bpe_50k.json"), capacity=32)
    assert sorted(map(tuple, twice.collect())) == sorted(2 * [r for r in want if r[0] == 4])
    assert tokenized_pieces(docs.limit(0), os.path.join(folder, "byte_bpe_50k.json")).collect() == []
