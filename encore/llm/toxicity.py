"""Toxicity of documents from class-conditional Kneser-Ney models.

One model is learned from texts marked toxic and one from ordinary texts. As
in Kneser-Ney smoothing, a word counts once for each different word it
follows, a fixed discount is taken off, and what that frees goes to a
distribution shared by both classes, which all documents enter, marked or not. So words that are rare, or repeated only
by copies of a text, say nothing about either class. Every word that is clearly
likelier in toxic texts adds to a text's score, each time it occurs; the sum is divided by the text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from encore.llm.scratch import Scratch, without
from encore.llm.shingles import WordHasher
from encore.sources.tables import load

#: Taken off every count.
DISCOUNT = 3.0
#: Log-likelihood ratio up to which a word is ordinary. Without it, the many ordinary words of a text would hide a few insults.
ORDINARY = 1.0
#: Evidence is given per so many words; shorter texts count as that long.
STRETCH = 200
#: Documents whose score is at least this are toxic.
TOXIC = 0.7
#: Bins of the score's calibration, over evidence from 0 to ``HIGHEST``.
BINS, HIGHEST = 400, 20
#: Labels to learn from, about. Of more, an even sample by id is taken, so that they always fit in a broadcast.
LABELS = 1_000_000
#: Besides 0 and 1: texts without a label.
UNMARKED = 2
#: Words that a task counts before it sends the counts on.
COUNTED = 500_000

_WORD = np.array([b > 127 or chr(b).isalnum() for b in range(256)])


def _different(bits: Column) -> Column:
    """How many different words set these bits, by linear counting."""
    return -64 * F.log1p(-F.least(F.bit_count(bits), F.lit(63.5)) / 64)


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per class and word, how often it occurs and, as a bit for each of 64 groups of words, which words it follows."""
    hasher, size = WordHasher(), 0
    held: dict[int, list[np.ndarray]] = {}

    def counts() -> Iterator[pa.RecordBatch]:
        for toxic, texts in held.items():
            words = np.concatenate(texts)
            before = np.uint64(1) << np.concatenate([np.append(np.uint64(0), t[:-1] >> np.uint64(58))[:len(t)] for t in texts])
            order = np.argsort(words)
            words = words[order]
            first = np.flatnonzero(np.append(True, words[1:] != words[:-1])[:len(words)])
            if len(first):
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(first), toxic, np.int32)), pa.array(words[first].view(np.int64)), pa.array(np.diff(np.append(first, len(words)))),
                     pa.array(np.bitwise_or.reduceat(before[order], first).view(np.int64))], ["toxic", "word", "n", "after"])

    for batch in batches:
        for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
            words = hasher.words(text.as_py(), _WORD)
            held.setdefault(toxic, []).append(words)
            size += len(words)
            if size >= COUNTED:
                yield from counts()
                held, size = {}, 0
    yield from counts()


def _counts(texts: DataFrame) -> DataFrame:
    """Per word, its counts in the ordinary, the toxic and the shared model: the number of different words that it follows."""
    of = lambda toxic, value: F.when(F.col("toxic") == toxic, F.col(value)).otherwise(0)
    sums = texts.mapInArrow(_word_counts, "toxic int, word long, n long, after long").groupBy("word").agg(
        *[F.sum(of(c, "n")).alias(f"n_{c}") for c in (0, 1)], *[F.bit_or(of(c, "after")).alias(f"after_{c}") for c in (0, 1)],
        F.sum("n").alias("n"), F.bit_or("after").alias("after"))
    # 64 groups can't tell more than about 100 preceding words apart; such words count as often as they occur.
    followed = lambda bits, n: F.when(_different(bits) < 100, F.least(_different(bits), n)).otherwise(F.col(n))
    return sums.select("word", followed("after_0", "n_0").alias("ordinary"), followed("after_1", "n_1").alias("toxic"), (followed("after", "n") + 0.5).alias("shared"))


def telling_words(counts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The words clearly likelier in toxic texts, sorted, and by how much. Each follows more
    than ``DISCOUNT`` words in the labelled toxic texts, whose number is bounded."""
    classes = ("ordinary", "toxic")
    sums = counts.agg(F.sum("shared").alias("shared"), *[F.sum(c).alias(c) for c in classes], *[F.sum(F.least(c, F.lit(DISCOUNT))).alias(f"freed_{c}") for c in classes]).first()
    total = {c: (sums[c] or 0) + 1 for c in classes}
    freed = {c: ((sums[f"freed_{c}"] or 0) + 1) / total[c] for c in classes}
    ordinary, toxic = (F.log(F.greatest(F.col(c) - DISCOUNT, F.lit(0.0)) / total[c] + F.col("shared") * (freed[c] / (sums["shared"] or 1))) for c in classes)
    found = counts.where(F.col("toxic") > DISCOUNT).select("word", (toxic - ordinary - ORDINARY).alias("excess")).where("excess > 0").orderBy("word").toArrow()
    words = found["word"].to_numpy().view(np.uint64)
    order = np.argsort(words)
    return words[order], found["excess"].to_numpy()[order]


def _evidence(model: tuple[np.ndarray, np.ndarray], words: np.ndarray) -> float:
    """How much likelier the text's telling words are under the toxic model, per ``STRETCH`` words."""
    known, excess = model
    if not len(known):
        return 0.0
    at = np.minimum(np.searchsorted(known, words), len(known) - 1)
    return float(excess[at[known[at] == words]].sum() / max(1, len(words) / STRETCH))


def _calibrated(evidence: np.ndarray, toxic: np.ndarray, ordinary: np.ndarray) -> tuple[float, float]:
    """Slope and offset of the logistic curve through the classes' numbers at each evidence."""
    if not toxic.sum() or not ordinary.sum():
        return 0.0, -1e3 if ordinary.sum() or not toxic.sum() else 1e3
    number = toxic + ordinary
    mean = (evidence * number).sum() / number.sum()
    x = np.stack([evidence - mean, np.ones_like(evidence)], 1)
    loss = lambda w: (np.logaddexp(0, -x @ w) * toxic + np.logaddexp(0, x @ w) * ordinary).sum() + 0.01 * w[0] ** 2
    w = np.zeros(2)
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ w))
        slope = x.T @ (number * p - toxic) + (0.02 * w[0], 0)
        step = np.linalg.solve((x * (number * p * (1 - p))[:, None]).T @ x + np.diag((0.02, 1e-9)), slope)
        while loss(w - step) > loss(w) and abs(step).max() > 1e-9:
            step /= 2
        w = w - step
        if abs(step).max() < 1e-6:
            break
    return float(w[0]), float(w[1] - w[0] * mean)


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", *, folds: int = 3, held: int = 1) -> DataFrame:
    """Score every document of ``docs`` from 0 to 1, learning from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    Documents whose id, as text, has the CRC-32 remainder ``held`` by ``folds`` are held
    out: their labels are not used. The others are learned from, up to about
    ``LABELS`` of them; labels other than 0 and 1 are ignored. An id with both labels counts
    as toxic. Counts shared by the classes cover all texts. Only texts enter a score.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted`` (1 from a
    score of ``TOXIC``), one row per row of ``docs``. Null and empty texts have
    the score of a text without evidence. If one class has no examples, all
    documents score as the other; without any examples, as ordinary. Rows that repeat an id are scored, and learned from, one by one. Other columns are ignored.
    """
    spark = docs.sparkSession
    out = F.coalesce(F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(folds)) == held, F.lit(False))
    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    marked = labels.where("toxic in (0, 1) and doc_id is not null").where(~out).groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    shares = max(1, -(-marked.count() // LABELS))
    marked = F.broadcast(marked.where(F.pmod(F.xxhash64("doc_id"), F.lit(shares)) == 0))
    texts = rows.where("text is not null")
    every = texts.join(marked, "doc_id", "left").select(F.coalesce("toxic", F.lit(UNMARKED)).alias("toxic"), "text")
    labelled = texts.join(marked, "doc_id").select("toxic", "text")
    model = spark.sparkContext.broadcast(telling_words(Scratch(spark, "score_toxicity").save(_counts(every), "counts")))

    def bins(batches):
        hasher, found = WordHasher(), np.zeros((2, BINS), np.int64)
        for batch in batches:
            for text, toxic in zip(batch["text"], batch["toxic"].to_pylist()):
                found[toxic, _bin(_evidence(model.value, hasher.words(text.as_py(), _WORD)))] += 1
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BINS)), pa.array(found[0]), pa.array(found[1])], ["bin", "ordinary", "toxic"])

    spread = (labelled.mapInArrow(bins, "bin long, ordinary long, toxic long").groupBy("bin")
              .agg(F.sum("ordinary").alias("ordinary"), F.sum("toxic").alias("toxic")).toArrow())
    slope, offset = _calibrated(_middle(spread["bin"].to_numpy()), spread["toxic"].to_numpy(), spread["ordinary"].to_numpy())

    def score(batches):
        hasher = WordHasher()
        for batch in batches:
            evidence = np.array([_evidence(model.value, hasher.words(t.as_py(), _WORD)) for t in batch["text"]], float)
            scores = 1 / (1 + np.exp(np.clip(-slope * evidence - offset, -700, 700)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["held_out"], pa.array(scores), pa.array((scores >= TOXIC).astype(np.int32))],
                                             ["doc_id", "held_out", "score", "predicted"])

    return (rows.select("doc_id", "text", out.alias("held_out"))
            .mapInArrow(score, f"doc_id {rows.dtypes[0][1]}, held_out boolean, score double, predicted int"))


def _bin(evidence: float) -> int:
    """Evidence in equal bins; the last one takes the rest."""
    return int(min(evidence / HIGHEST * BINS, BINS - 1))


def _middle(bins: np.ndarray) -> np.ndarray:
    return (bins + 0.5) / BINS * HIGHEST


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document."""
    return score_toxicity(load(spark, data_dir, "documents"), load(spark, data_dir, "labels"))


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents predicted to be toxic; null and empty texts are not. See ``without`` for repeated and missing ids."""
    return without(docs, score_toxicity(docs, load(spark, data_dir, "labels")).where("predicted = 1"), "without_toxic")
