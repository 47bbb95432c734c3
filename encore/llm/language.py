"""Language identification with error-correcting output codes.

Every language has a codeword of bits. One binary classifier per bit, on
three-byte sequences, tells the languages with a 1 from those with a 0. A text gets
the language whose codeword costs least against the classifiers' answers,
each bit weighted by how well its classifier parts the languages. Some wrong
bits leave the nearest codeword the same.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.scratch import without
from encore.sources.tables import load

UNDETERMINED = "und"
#: Counters that three-byte sequences share by hash.
SLOT_BITS = 16
#: Longest codeword; up to six languages have all different splits in two.
MOST_BITS = 31
#: The nearest language has to lead the second by this, from 0 for a tie to 1. Most texts
#: evenly split between two languages stay below, and nearly all texts in one language above.
LEAD = 0.7

#: Folds the case of ASCII and accented Latin letters; what is no letter becomes a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 or 128 <= b <= 158 else b if b > 127 or 97 <= b <= 122 else 32 for b in range(256))


def _slots(text: str | None) -> np.ndarray:
    data = np.frombuffer((text or "").encode("utf-8", "replace").translate(_FOLD), np.uint8).astype(np.uint32)
    code = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    code = code[code != 0x202020]
    return (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - SLOT_BITS)


def codewords(languages: int) -> np.ndarray:
    """A row of -1 and 1 per language; every column parts the languages in a different way."""
    if languages < 2:
        return np.ones((languages, 1))
    if 2 ** (languages - 1) - 1 <= MOST_BITS:
        splits = range(1, 2 ** (languages - 1))
        return np.array([[1 if s >> i & 1 else -1 for s in splits] for i in range(languages)])
    draw = np.random.default_rng(languages)
    tried = [np.stack([draw.permutation(np.arange(languages) % 2) for _ in range(MOST_BITS)], 1) * 2 - 1 for _ in range(200)]
    return max(tried, key=lambda c: -(c @ c.T - 2 * MOST_BITS * np.eye(languages)).max())


class Model(NamedTuple):
    languages: list[str]
    codes: np.ndarray
    weights: np.ndarray
    usual: np.ndarray
    trust: np.ndarray


def learn(counts: pa.Table) -> Model:
    """The bits' classifiers from counts per language (``lang``, ``slot``, ``n``)."""
    languages = sorted(set(counts["lang"].to_pylist()))
    codes = codewords(len(languages))
    if not languages:
        return Model(languages, codes, *[np.empty(0)] * 3)
    seen = np.full((len(languages), 1 << SLOT_BITS), 0.5)
    np.add.at(seen, (np.searchsorted(languages, counts["lang"].to_pylist()), counts["slot"].to_numpy()), counts["n"].to_numpy())
    share = seen / seen.sum(1, keepdims=True)
    side = lambda bit: ((codes == bit).T / np.maximum(1, (codes == bit).sum(0))[:, None]) @ share + 1e-12
    weights = (np.log(side(1)) - np.log(side(-1))).T
    answers = (share @ weights) * codes
    usual = np.maximum(np.abs(answers).mean(0), 1e-9)
    trust = np.maximum(answers.min(0) / usual, 0.01)
    return Model(languages, codes, weights.astype(np.float32), usual, trust / trust.sum())


def identify(model: Model, text: str | None) -> tuple[str, float, float]:
    """The language of a text, its share among all languages and its lead over the second, both from 0 to 1."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return UNDETERMINED, 0.0, 0.0
    slots = _slots(text)
    answers = model.weights[slots].mean(0) / model.usual if len(slots) else np.zeros(len(model.usual))
    costs = np.logaddexp(0, -4 * model.codes * answers) @ model.trust
    odds = np.exp(4 * (costs.min() - costs))
    second = np.sort(odds)[-2] if len(odds) > 1 else 0.0
    return model.languages[int(costs.argmin())], float(1 / odds.sum()), float((1 - second) / (1 + second))


def identify_languages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang", *, folds: int = 4, held: int = 2) -> DataFrame:
    """Predict the language of every document, learning from the documents whose language is known.

    Documents whose id, as text, has the CRC-32 remainder ``held`` by
    ``folds`` are held out: their language is not used. Only texts enter a prediction.

    Returns ``doc_id``, ``held_out``, ``lang_pred``, ``score`` (0 to 1) and
    ``ambiguous`` (no language leads the second by ``LEAD``), one row per row of ``docs``. Null
    texts and texts without a letter are ``und`` with a score of 0, as are all
    texts if no language is known. Other columns are ignored.
    """
    spark = docs.sparkSession
    out = F.coalesce(F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(folds)) == held, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"), F.col(lang_col).alias("lang"), out.alias("held_out"))

    def count(batches):
        seen: dict[str, np.ndarray] = {}
        for batch in batches:
            for text, lang in zip(batch["text"], batch["lang"].to_pylist()):
                seen[lang] = seen.get(lang, 0) + np.bincount(_slots(text.as_py()), minlength=1 << SLOT_BITS)
        for lang, n in seen.items():
            slot = np.flatnonzero(n)
            yield pa.RecordBatch.from_arrays([pa.array([lang] * len(slot), pa.string()), pa.array(slot), pa.array(n[slot])], ["lang", "slot", "n"])

    counts = (rows.where("not held_out and lang is not null and text is not null").select("text", "lang")
              .mapInArrow(count, "lang string, slot long, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n")).toArrow())
    model = spark.sparkContext.broadcast(learn(counts))

    def predict(batches):
        for batch in batches:
            found = [identify(model.value, t.as_py()) for t in batch["text"]]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array([p for p, _, _ in found], pa.string()),
                                              pa.array([s for _, s, _ in found], pa.float64()), pa.array([lead < LEAD for _, _, lead in found], pa.bool_())], ["doc_id", "held_out", "lang_pred", "score", "ambiguous"])

    return (rows.select("doc_id", "held_out", "text")
            .mapInArrow(predict, f"doc_id {rows.dtypes[0][1]}, held_out boolean, lang_pred string, score double, ambiguous boolean"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predicted language of every document."""
    return identify_languages(load(spark, data_dir, "documents"))


def with_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that have no letters or in which no language stands out, null texts among them. See ``without`` for repeated and missing ids."""
    return without(docs, identify_languages(docs).where("ambiguous"), "with_language")
