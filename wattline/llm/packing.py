"""Packs documents into as few token sequences of fixed length as it can (minimum bin slack).

Pieces of equal length are interchangeable, so the packing is planned on the number of pieces
of each length, which is at most as many numbers as a sequence has tokens.  For each sequence,
subset sums over the lengths left (a bit set of reachable totals) give the fullest one that
starts with the longest piece; it is repeated while its lengths last.  Pieces then find their
place by their rank among the pieces of their length.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.bpe import WORDS, read_vocabulary, token_labels
from wattline.llm.frames import join_by_size, read_table

SEQUENCE_TOKENS = 1024
END_OF_TEXT = 2
PIECE = "doc_id long, piece int, start long, length long, ids_crc32 long"


def _encoder(vocabulary: str) -> tiktoken.Encoding:
    """A fast encoder of the vocabulary, whose ids follow the order of its merges.

    Each task makes its own: workers live on after a task, and would keep it through all later jobs.
    """
    labels, special = token_labels(vocabulary)
    return tiktoken.Encoding("documents", pat_str=WORDS, special_tokens=special,
                             mergeable_ranks={label: i for i, label in labels.items()})


def _pieces(vocabulary, size: int):
    """Tokenize, cut what is longer than a sequence, and number the pieces of each length in the task."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(vocabulary.value)
        task, seen = TaskContext.get().partitionId(), np.zeros(size + 1, np.int64)
        for batch in batches:
            rows = []
            for doc, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = np.append(encoder.encode_to_numpy(text.as_py() or "", allowed_special="all"), END_OF_TEXT).astype("<u4")
                start, end = 0, (len(ids) - 1) % size + 1
                while start < len(ids):
                    rows.append((doc, start and (start - 1) // size + 1, start, end - start, crc32(ids[start:end]), task, seen[end - start]))
                    seen[end - start] += 1
                    start, end = end, end + size
            columns = zip(*rows) if rows else [[]] * 7
            kinds = [pa.int64(), pa.int32(), *[pa.int64()] * 5]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                             ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth"])
    return run


def fullest(counts: np.ndarray, room: int) -> dict[int, int]:
    """Lengths (and how often each) whose sum is the largest that fits into ``room``."""
    reach, steps = 1, []
    for length in (int(x) for x in np.flatnonzero(counts[:room + 1])[::-1]):
        before, left, batch = reach, min(int(counts[length]), room // length), 1
        while left:
            batch = min(batch, left)
            reach |= reach << (length * batch)
            left, batch = left - batch, batch * 2
        reach &= (2 << room) - 1
        steps.append((length, before))
        if reach >> room:
            break
    total, chosen = reach.bit_length() - 1, {}
    for length, before in reversed(steps):
        while not before >> total & 1:
            total -= length
            chosen[length] = chosen.get(length, 0) + 1
    return chosen


def plan(counts: np.ndarray) -> list[tuple[int, int, int, int]]:
    """Slots (length, first rank, first sequence, offset): consecutive ranks go to consecutive sequences."""
    counts, size = counts.copy(), len(counts) - 1
    rank, slots, sequence = np.zeros(size + 1, np.int64), [], 0
    while counts.any():
        longest = int(np.flatnonzero(counts)[-1])
        counts[longest] -= 1
        chosen = fullest(counts, size - longest)
        counts[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        repeats, offset = min(int(counts[k]) // n for k, n in chosen.items()), 0
        for length, n in chosen.items():
            for _ in range(n):
                slots.append((length, int(rank[length]), sequence, offset))
                rank[length] += repeats
                offset += length
            counts[length] -= n * repeats
        sequence += repeats
    return slots


def _place(slots: list[tuple[int, int, int, int]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.array(sorted(slots), np.int64).reshape(-1, 4)
        for batch in batches:
            length, rank = batch["length"].to_numpy(), batch["rank"].to_numpy()
            slot = np.zeros(len(rank), np.int64)
            for one in np.unique(length):
                low, high = np.searchsorted(table[:, 0], [one, one + 1])
                mine = length == one
                slot[mine] = low + np.searchsorted(table[low:high, 1], rank[mine], "right") - 1
            found = table[slot]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in ("doc_id", "piece", "start", "length", "ids_crc32")),
                 pa.array(found[:, 2] + rank - found[:, 1]), pa.array(found[:, 3])],
                ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"])
    return run


def pack(docs: DataFrame, size: int = SEQUENCE_TOKENS, path: str | None = None) -> DataFrame:
    """One row per piece: where its tokens come from and where they go.

    A document's tokens end with an end-of-text id.  Only documents longer than ``size`` are cut,
    into pieces of ``size`` tokens, the first of which may be shorter.  A null text counts as
    empty; repeated rows are packed each; other columns are ignored.
    """
    vocabulary = read_vocabulary(docs.sparkSession, path)
    pieces = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        _pieces(vocabulary, size), PIECE + ", task long, nth long").checkpoint()
    before = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = (pieces.groupBy("length", "task").agg(F.count("*").alias("n"))
             .withColumn("base", F.coalesce(F.sum("n").over(before), F.lit(0))).checkpoint())
    counts = np.zeros(size + 1, np.int64)
    for row in tasks.groupBy("length").agg(F.sum("n").alias("n")).collect():
        counts[row.length] = row.n
    ranked = join_by_size(pieces, tasks.drop("n"), ["length", "task"], "inner")
    ranked = ranked.select("doc_id", "piece", "start", "length", "ids_crc32", (F.col("base") + F.col("nth")).alias("rank"))
    return ranked.mapInArrow(_place(plan(counts)), PIECE + ", sequence_id long, offset long")


def pack_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Training sequences of 1024 tokens from all documents."""
    return pack(read_table(spark, sf_dir, "documents"))
