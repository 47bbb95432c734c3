"""Pack tokenized documents into as few fixed-length sequences as possible.

Groups of documents are packed by best-fit decreasing. Dual feasible functions
give a lower bound on the number of sequences that any packing of a group
needs; a group that meets its bound is done. The others pool the documents of
their sequences with gaps, deal them into new groups and pack them again,
as long as that saves sequences.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StructType

from encore.llm.scratch import Scratch
from encore.sources.tables import load

CAPACITY = 1024
#: Ends every document.
END_ID = 2
#: Pieces that one task packs at once.
GROUP = 50_000
#: White space in a row that the fast tokenizer takes in, and far fewer than make it fail.
LONG_SPACE = 100_000
#: How the vocabulary's ranks split text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@cache
def byte_bpe(path: str) -> Callable[[str], np.ndarray]:
    """Token ids of a text by the tokenizer file ``path``. Its ranks, one token in base64 and its id per line, are
    read from the ``.tiktoken`` file beside it: they give the same ids several times faster. Only for texts with
    a huge run of white space, which that splitting can't take in, is the tokenizer itself asked."""
    import tiktoken
    from tokenizers import Tokenizer

    with open(path, encoding="utf-8") as file:
        added = {token["content"]: token["id"] for token in json.load(file)["added_tokens"]}
    with open(f"{path.removesuffix('.json')}.tiktoken", "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    fast = tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT, mergeable_ranks={t: i for t, i in ranks.items() if t.decode("latin-1") not in added}, special_tokens=added)
    exact = cache(lambda: Tokenizer.from_file(path))

    def encode(text: str) -> np.ndarray:
        if len(text) > LONG_SPACE and any(m.end() - m.start() > LONG_SPACE for m in re.finditer(r"\s+", text)):
            return np.array(exact().encode(text, add_special_tokens=False).ids)
        return fast.encode_to_numpy(text, allowed_special="all", disallowed_special=())

    return encode


def tokenized_pieces(docs: DataFrame, tokenizer_path: str, id_col: str = "doc_id", text_col: str = "text", *,
                     capacity: int = CAPACITY) -> DataFrame:
    """Every document's token ids and ``END_ID``, cut into pieces of at most
    ``capacity``: ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and
    ``ids_crc32`` (of the ids as little-endian 32-bit numbers). Only longer
    documents are cut; their first piece takes what is over. A null text
    counts as empty. Repeated rows give repeated pieces. Special tokens that a text spells out, such as
    ``<|endoftext|>``, are one id. ``tokenizer_path`` and the ranks beside it (see ``byte_bpe``) must exist on every executor."""
    def cut(batches):
        encode = byte_bpe(tokenizer_path)
        for batch in batches:
            rows = []
            for doc, text in enumerate(batch["text"]):
                ids = np.append(encode(text.as_py() or ""), END_ID).astype("<u4")
                ends = range(len(ids) % capacity or capacity, len(ids) + 1, capacity) if len(ids) > capacity else (len(ids),)
                start = 0
                for piece, end in enumerate(ends):
                    rows.append((doc, piece, start, end - start, zlib.crc32(ids[start:end])))
                    start = end
            doc, piece, start, length, crc = np.array(rows, np.int64).reshape(-1, 5).T
            yield pa.RecordBatch.from_arrays([batch["doc_id"].take(pa.array(doc)), pa.array(piece.astype(np.int32)), pa.array(start),
                                              pa.array(length), pa.array(crc)], ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(cut, f"doc_id {rows.dtypes[0][1]}, piece int, start long, length long, ids_crc32 long")


def fewest_sequences(lengths: np.ndarray, capacity: int) -> int:
    """A lower bound for any packing: for each limit k up to half the capacity,
    lengths over ``capacity - k`` count as whole sequences, those under k as nothing, the rest by their share."""
    count = np.bincount(lengths, minlength=capacity + 1)
    number, total = np.append(0, np.cumsum(count)), np.append(0, np.cumsum(count * np.arange(capacity + 1)))
    k = np.arange(capacity // 2 + 1)
    whole = number[-1] - number[capacity - k + 1]
    share = total[capacity - k + 1] - total[k]
    return int((whole + -(-share // capacity)).max())


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of every length, and the free room of every sequence."""
    sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, opened = 0, 0  # bit r of rooms: a sequence has r free places
    for i in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[i])
        fitting = rooms >> size
        if fitting:
            room = size + (fitting & -fitting).bit_length() - 1
            target = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, target, opened = capacity, opened, opened + 1
        sequence[i], offset[i] = target, capacity - room
        if room > size:
            by_room[room - size].append(target)
            rooms |= 1 << (room - size)
    free = np.zeros(opened, np.int64)
    for room, targets in enumerate(by_room):
        free[targets] = room
    return sequence, offset, free


def _fit(step: int, capacity: int):
    def fit(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        lengths = table["length"].to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        gaps = (free > 0) & (len(free) > fewest_sequences(lengths, capacity))
        ids = (step << 56) + (key[0].as_py() << 24) + sequence
        return (table.drop_columns("group").append_column("sequence_id", pa.array(ids))
                .append_column("offset", pa.array(offset)).append_column("open", pa.array(gaps[sequence])))
    return fit


def pack(pieces: DataFrame, *, capacity: int = CAPACITY, rounds: int = 8) -> DataFrame:
    """Place every row of ``pieces`` (with a ``length`` from 1 to ``capacity``)
    in a sequence. Adds ``sequence_id`` (any numbers) and ``offset``; a sequence's
    pieces follow each other from 0 without gaps. All rows and columns are kept.

    A round deals the pieces into groups of about ``GROUP``, so no task grows
    with the data. It stops when all groups meet their bound, when a round
    saves nothing, or after ``rounds``.
    """
    scratch = Scratch(pieces.sparkSession, "pack")
    kept = [f"`{c}`" for c in pieces.columns if c not in ("sequence_id", "offset")]
    columns = ["length", "item"]  # the rows travel whole, so that their columns can have any name
    waiting = pieces.select(F.col("length").cast("long").alias("length"), F.struct(*kept).alias("item"))
    schema = StructType([*waiting.schema]).add("sequence_id", LongType()).add("offset", LongType()).add("open", BooleanType())
    done, before = [], None
    for step in range(rounds):
        groups = -(-waiting.count() // GROUP)
        if not groups:
            break

        dealt = waiting.withColumn("group", F.pmod(F.xxhash64(F.lit(step), *columns), F.lit(groups)))
        packed = scratch.save(dealt.groupBy("group").applyInArrow(_fit(step, capacity), schema), f"round-{step}")
        used = packed.where("offset = 0").count()
        if before is not None and used >= before:
            break
        if before is not None:
            done[-1] = done[-1].where("not open")
        done.append(packed)
        before = packed.where("open and offset = 0").count()
        waiting = packed.where("open").select(columns)
        if not before or groups == 1:
            break
    placed = done[0] if done else scratch.save(pieces.sparkSession.createDataFrame([], schema), "none")
    for more in done[1:]:
        placed = placed.union(more)
    return placed.select("item.*", "sequence_id", "offset")


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as pieces of 1024-token training sequences. The
    vocabulary is in the folder that ``TOKENIZER_DIR`` names."""
    return _packed(load(spark, data_dir, "documents"))


def pack_corpus(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The given documents as pieces of 1024-token training sequences. Null and empty texts become one
    piece with only the end token, repeated rows are packed as often as they occur, and an empty table gives none."""
    return _packed(docs)


def _packed(docs: DataFrame) -> DataFrame:
    pieces = tokenized_pieces(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    saved = Scratch(docs.sparkSession, "pieces").save(pieces, "pieces")
    return pack(saved).select("doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
