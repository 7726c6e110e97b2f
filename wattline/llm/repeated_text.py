"""Removes text that stands earlier in the corpus, by prefix-free parsing.

Texts are cut into phrases where a rolling hash of 32 bytes is smallest in its neighbourhood
(the triggers), so equal passages are parsed alike wherever they stand.  Each 100-byte string
belongs to one trigger, and the strings of one trigger form a context of at most 200 bytes.
The dictionary of different contexts is far smaller than a repetitive corpus: of each context only
the first place has to be looked into, as the strings of later places all stood there before.

What two different contexts of the same trigger share is found in the order of their suffixes:
every string that starts in a context is ranked among the suffixes of the dictionary (cut at 100
bytes), and equal ranks are reduced to their first place in the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.frames import join_by_size, key_filter, may_contain, read_table
from wattline.llm.text import chunks, mix, powers_down, running_hash, span_hash

REPEATED_BYTES = 100
TRIGGER_BYTES = 32
COMMON_TRIGGER = 100_000     # contexts; strings of triggers with more are shuffled one by one
PLACE = "doc_id long, start long, strings int"


def _contexts(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(text, start, number of strings, trigger hash, context hash) of every trigger.

    A context's strings are the 100-byte strings that start at ``start`` and the positions after it.
    """
    sums = running_hash(data)
    grams = len(data) - TRIGGER_BYTES + 1
    choices = REPEATED_BYTES - TRIGGER_BYTES + 1
    if grams < choices:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    hashes = (sums[TRIGGER_BYTES:] - sums[:grams]) * powers_down(grams)
    bits = np.uint64(int(grams).bit_length())
    places = (np.uint64(1) << bits) - np.uint64(1)
    low = (hashes & ~places) | np.arange(grams, dtype=np.uint64)
    width = 1
    while 2 * width <= choices:                       # smallest of 2, 4, ... neighbours
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    low = np.minimum(low[:len(low) - (choices - width)], low[choices - width:])
    end = np.repeat(offsets[1:], np.diff(offsets))[:len(low)]       # of the text that a position is in
    whole = np.arange(REPEATED_BYTES, len(low) + REPEATED_BYTES) <= end
    new = whole.copy()
    new[1:] &= (low[1:] != low[:-1]) | ~whole[:-1]
    first = np.flatnonzero(new)
    if not len(first):
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),) * 2
    trigger = (low[first] & places).astype(np.int64)
    strings = np.add.reduceat(whole.astype(np.int32), first).astype(np.int64)
    text = np.searchsorted(offsets, first, "right") - 1
    context = span_hash(sums, first, first + strings - 1 + REPEATED_BYTES) + (trigger - first).astype(np.uint64)
    return text, first - offsets[text], strings, mix(hashes[trigger]), context


def _triggers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in chunks(batch["text"]):
            yield pa.RecordBatch.from_arrays([pa.array(_contexts(data, offsets)[3].view(np.int64))], ["trigger"])


def _parse(met):
    """The contexts of triggers that occur more than once."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"]
            for row, data, offsets in chunks(batch["text"]):
                columns = _contexts(data, offsets)
                again = may_contain(met.value, columns[3])
                text, start, strings, trigger, context = (c[again] for c in columns)
                yield pa.RecordBatch.from_arrays(
                    [ids.take(pa.array(text + row)), pa.array(start), pa.array(strings.astype(np.int32)),
                     pa.array(trigger.view(np.int64)), pa.array(context.view(np.int64))],
                    ["doc_id", "start", "strings", "trigger", "context"])
    return run


def _suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every 100-byte string that starts in the given contexts of a text, by its hash."""
    for batch in batches:
        for i, (doc, text) in enumerate(zip(batch["doc_id"].to_pylist(), batch["text"])):
            places = batch["places"][i].as_py()
            data = np.frombuffer((text.as_py() or "").encode(), np.uint8)
            sums = running_hash(data)
            at = np.concatenate([np.arange(p["start"], p["start"] + p["strings"]) for p in places])
            suffix = span_hash(sums, at, at + REPEATED_BYTES)
            yield pa.RecordBatch.from_arrays([pa.array(suffix.view(np.int64)), pa.array(np.full(len(at), doc)), pa.array(at)],
                                             ["suffix", "doc_id", "start"])


def _place_hash(doc: np.ndarray, start: np.ndarray) -> np.ndarray:
    return mix(mix(doc.astype(np.uint64)) + start.astype(np.uint64))


def _hashed_places(batch: pa.RecordBatch) -> np.ndarray:
    return _place_hash(batch["doc_id"].to_numpy(), batch["start"].to_numpy())


def _entries(wanted):
    """Dictionary entries: the bytes of the contexts at the wanted places."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch["doc_id"].to_numpy()
            for row, data, offsets in chunks(batch["text"]):
                text, start, strings, trigger, _ = _contexts(data, offsets)
                mine = may_contain(wanted.value, _place_hash(ids[text + row], start))
                text, start, strings, trigger = (c[mine] for c in (text, start, strings, trigger))
                length = strings - 1 + REPEATED_BYTES
                ends = np.concatenate([[0], np.cumsum(length)])
                at = np.repeat(offsets[text] + start - ends[:-1], length) + np.arange(ends[-1])
                entries = pa.BinaryArray.from_buffers(pa.binary(), len(text), [None, pa.py_buffer(ends.astype(np.int32)), pa.py_buffer(data[at])])
                yield pa.RecordBatch.from_arrays([pa.array(ids[text + row]), pa.array(start), pa.array(trigger.view(np.int64)), entries],
                                                 ["doc_id", "start", "trigger", "bytes"])
    return run


def _later_strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Order the suffixes of the dictionary entries of each trigger; all but the first place of a string repeat it."""
    kept = None
    for batch in chain(batches, [None]):
        table = pa.Table.from_batches([b for b in (kept, batch) if b is not None]).combine_chunks() if kept or batch else None
        if table is None or not len(table):
            continue
        trigger = table["trigger"].to_numpy()
        done = len(table) if batch is None else int(np.flatnonzero(trigger != trigger[-1])[-1]) + 1 if (trigger != trigger[-1]).any() else 0
        kept = table.slice(done).combine_chunks().to_batches()[0] if done < len(table) else None
        if not done:
            continue
        part = table.slice(0, done)
        length = pc.binary_length(part["bytes"]).to_numpy()
        data = np.frombuffer(b"".join(part["bytes"].to_pylist()), np.uint8)
        strings = length - REPEATED_BYTES + 1
        entry = np.repeat(np.arange(done), strings)
        offset = np.arange(len(entry)) - np.repeat(np.cumsum(strings) - strings, strings)
        at = np.repeat(np.cumsum(length) - length, strings) + offset
        suffix = span_hash(running_hash(data), at, at + REPEATED_BYTES) ^ trigger[:done].view(np.uint64)[entry]
        doc, start = part["doc_id"].to_numpy()[entry], part["start"].to_numpy()[entry] + offset
        order = np.lexsort((start, doc, suffix))
        again = np.zeros(len(entry), bool)
        again[order[1:]] = suffix[order[1:]] == suffix[order[:-1]]
        again = np.flatnonzero(again)
        new = np.flatnonzero(np.concatenate([[True], (np.diff(again) > 1) | (np.diff(entry[again]) > 0)])[:len(again)])
        runs = np.diff(np.append(new, len(again)))
        yield pa.RecordBatch.from_arrays([pa.array(doc[again[new]]), pa.array(start[again[new]]), pa.array(runs.astype(np.int32))],
                                         ["doc_id", "start", "strings"])


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join places that touch or overlap into runs of bytes [start, end)."""
    for batch in batches:
        out = []
        for places in batch["places"]:
            place = np.array([(p["start"], p["strings"]) for p in places.as_py()], np.int64)
            place = place[np.argsort(place[:, 0])]
            ends = np.maximum.accumulate(place.sum(1) - 1 + REPEATED_BYTES)
            new = np.concatenate([[True], place[1:, 0] > ends[:-1]])
            out.append(np.stack([place[new, 0], ends[np.append(np.flatnonzero(new)[1:] - 1, len(ends) - 1)]], 1).ravel())
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(out, pa.list_(pa.int64()))], ["doc_id", "runs"])


def _kept(data: bytes, runs: list[int]) -> bytes:
    edges = [0, *runs, len(data)]
    return b"".join(data[s:e] for s, e in zip(edges[::2], edges[1::2]))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the runs from each text."""
    for batch in batches:
        out = []
        for text, runs in zip(batch["text"], batch["runs"].to_pylist()):
            data = (text.as_py() or "").encode()
            kept = _kept(data, runs or ())
            out.append((len(data), len(data) - len(kept), len(runs or ()) // 2, sha256(kept).hexdigest(), kept.decode("utf-8", "ignore")))
        columns = zip(*out) if out else [[]] * 5
        kinds = [pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))],
                                         ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def _gather(places: DataFrame) -> DataFrame:
    return places.groupBy("doc_id").agg(F.collect_list(F.struct("start", "strings")).alias("places"))


def _common_triggers(texts: DataFrame, firsts: DataFrame) -> DataFrame:
    """As ``_later_strings``, for triggers with so many contexts that no task should hold one's."""
    place = F.struct("doc_id", "start")
    suffixes = (texts.join(_gather(firsts), "doc_id").select("doc_id", "text", "places")
                .mapInArrow(_suffixes, "suffix long, doc_id long, start long"))
    first = suffixes.groupBy("suffix").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    return suffixes.join(first, "suffix").where(place > F.col("first")).select("doc_id", "start", F.lit(1).alias("strings"))


def repeated_runs(texts: DataFrame) -> DataFrame:
    """(doc_id, runs): bytes covered by a string that starts earlier in the corpus too, as start, end, start, ..."""
    texts = texts.where("doc_id is not null")
    triggers = texts.select("text").mapInArrow(_triggers, "trigger long")
    met = key_filter(triggers.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").select("trigger"))
    contexts = texts.mapInArrow(_parse(met), PLACE + ", trigger long, context long").checkpoint()
    key, place = ["trigger", "context", "strings"], F.struct("doc_id", "start")
    dictionary = contexts.groupBy(key).agg(F.min(place).alias("first"), F.count("*").alias("n")).checkpoint()
    later = (contexts.join(dictionary.where("n > 1").drop("n"), key).where(place > F.col("first"))
             .select("doc_id", "start", "strings"))

    several = dictionary.groupBy("trigger").agg(F.count("*").alias("n")).where("n > 1").checkpoint()
    firsts = (dictionary.join(several.where(F.col("n") <= COMMON_TRIGGER).select("trigger"), "trigger", "left_semi")
              .select("first.doc_id", "first.start"))
    wanted = key_filter(firsts, _hashed_places)
    later = later.union(texts.mapInArrow(_entries(wanted), "doc_id long, start long, trigger long, bytes binary")
                        .repartition("trigger").sortWithinPartitions("trigger").mapInArrow(_later_strings, PLACE))
    common = several.where(F.col("n") > COMMON_TRIGGER).select("trigger")
    if common.limit(1).count():
        later = later.union(_common_triggers(texts, dictionary.join(common, "trigger", "left_semi").select("first.*", "strings")))
    return _gather(later).mapInArrow(_runs, "doc_id long, runs array<long>").checkpoint()


def drop_repeats(docs: DataFrame) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256, kept_text) of every document.

    Every byte covered by a 100-byte string that also starts earlier (in a document with a smaller
    doc_id, or earlier in the same one) is removed; strings are judged on the input.  ``kept_text``
    leaves out what the cuts left of a split character.  A null text counts as empty.  Rows that
    share a doc_id count as one document; rows without one are returned whole.  Other columns
    are ignored.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    cut = join_by_size(texts, repeated_runs(texts), "doc_id", "left").select("doc_id", "text", "runs")
    return cut.mapInArrow(_cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept_text string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with ``text`` cut down to what ``drop_repeats`` keeps; other columns stay as they are."""
    @F.pandas_udf("string")
    def keep(texts: pd.Series, runs: pd.Series) -> pd.Series:
        return pd.Series([t if r is None or t is None else _kept(t.encode(), r).decode("utf-8", "ignore") for t, r in zip(texts, runs)], dtype=object)

    runs = repeated_runs(docs.select(F.col("doc_id").cast("long"), "text")).select("doc_id", F.col("runs").alias("_runs"))
    return join_by_size(docs, runs, "doc_id", "left").withColumn("text", keep("text", "_runs")).select(*docs.columns)


def remove_repeated_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How much of each document stands earlier in the corpus, and a digest of what is left."""
    return drop_repeats(read_table(spark, sf_dir, "documents")).drop("kept_text")
