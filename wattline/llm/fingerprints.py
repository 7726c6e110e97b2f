"""Document fingerprints from a randomised edit embedding.

A walk copies a text character by character; after each step, a coin shared by all texts, which
depends on the step and the character, says whether to go on to the next character or to copy this
one again.  Walks over two texts that differ by few edits soon fall into step again, so their edit
distance shows as Hamming distance.  A fingerprint samples 128 steps of the walk.  Which steps
depends only on the length, and changes little with it, so texts of similar length stay comparable.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.components import connected_components, forest
from wattline.llm.frames import brief_shuffles, join_by_size, read_table, small_batches
from wattline.llm.text import mix

SAMPLES = 128
BANDS, BAND = 64, 8          # bands, and the sampled steps that each of them draws
LIKE = 0.4                   # share of equal samples that makes near copies
PERIOD = 1 << 14             # steps after which the coins repeat
SHARE_ROWS = 400_000         # fingerprints, about, that are compared in one place
PAIRS_AT_ONCE = 1 << 14

_rng = np.random.default_rng(20240611)
COINS = _rng.integers(0, 2, (PERIOD, 256), dtype=np.int64)
COINS[:, 0] = 0              # beyond its end a walk stands still


def _records() -> np.ndarray:
    """Per sample, the steps it can take: for any length, the last one below it is a uniform choice."""
    out = np.zeros((SAMPLES, 64), np.int64)
    for k in range(1, 64):
        out[:, k] = np.minimum(out[:, k - 1] + 1, 2**40) / _rng.random(SAMPLES).clip(1e-9)
        out[:, k] = np.maximum(out[:, k], out[:, k - 1] + 1)
    return out


RECORDS = _records()
DRAWN = np.stack([_rng.choice(SAMPLES, BAND, replace=False) for _ in range(BANDS)])


def characters(text: str) -> np.ndarray:
    """One byte from 1 to 255 per character."""
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    return (np.where(points < 128, points, points * np.uint32(2654435761) >> np.uint32(24)) % 255 + 1).astype(np.uint8)


def embed(texts: list[np.ndarray]) -> np.ndarray:
    """Sampled characters of all texts' walks, which go on side by side."""
    order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
    length = np.array([2 * len(texts[i]) for i in order], np.int64)
    flat = np.concatenate([x for i in order for x in (texts[i], np.zeros(1, np.uint8))] or [np.zeros(0, np.uint8)])
    place = np.concatenate([[0], np.cumsum(length // 2 + 1)])[:-1]
    out = np.zeros((len(texts), SAMPLES), np.uint8)
    most = int(length.max(initial=0))
    taken = np.unique(RECORDS[RECORDS < most])
    seen = np.zeros((len(taken), len(texts)), np.uint8)
    active = np.searchsorted(-length, -np.arange(most), "left")      # texts whose walk is longer than each step
    row, due = 0, taken[0] if len(taken) else -1
    for step in range(most):
        now = place[:active[step]]
        here = flat[now]
        if step == due:
            seen[row, :len(here)] = here
            row += 1
            due = taken[row] if row < len(taken) else -1
        now += COINS[step % PERIOD][here]
    if most:
        for k in range(SAMPLES):
            choice = RECORDS[k][np.maximum(np.searchsorted(RECORDS[k], length, "left") - 1, 0)]
            rows = np.minimum(np.searchsorted(taken, choice), len(taken) - 1)
            out[:, k] = np.where(length > 0, seen[rows, np.arange(len(texts))], 0)
    back = np.empty(len(order), np.int64)
    back[order] = np.arange(len(order))
    return out[back]


def _with_next(heads: np.ndarray):
    """Deal rows into ranges of doc_id; the first of each range is also lent to the range before it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy()
            part = np.searchsorted(heads, key, "right") - 1
            lent = np.flatnonzero(heads[part] == key)
            rows = np.concatenate([np.arange(len(key)), lent])
            part = np.concatenate([part, (part[lent] - 1) % len(heads)])
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(np.arange(len(rows)) >= len(key)), *(batch[c].take(pa.array(rows)) for c in ("key", "doc_id", "text"))],
                ["part", "lent", "key", "doc_id", "text"])
    return run


def _fingerprint(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kept: list[dict] = []
    for batch in batches:
        rows = kept + batch.select(["part", "lent", "doc_id", "text"]).to_pylist()
        texts = [r["text"] or "" for r in rows]
        own = [i for i in range(len(rows) - 1) if not rows[i]["lent"]]
        edited = [texts[i][:len(texts[i]) - len(texts[i]) // 4] + texts[i + 1][:len(texts[i]) // 4] for i in own]
        prints = embed([characters(t) for t in texts + edited])
        out = []
        for k, i in enumerate(own):
            mine, changed, following = prints[i], prints[len(texts) + k], prints[i + 1]
            out.append((rows[i]["doc_id"], len(texts[i]), sha256(edited[k].encode()).hexdigest(), mine.tobytes().hex(), changed.tobytes().hex(),
                        float((mine == changed).mean()), float((mine == following).mean())))
        kept = rows[-1:]
        columns = zip(*out) if out else [[]] * 7
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                         ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, and how it stands up to an edit.

    The edited text has its last quarter replaced by the beginning of the next document in the order
    of doc_id (after the last comes the first).  ``near_edited`` and ``near_next`` are the shares of
    equal samples with the edited text and with the next document.  A null text counts as empty; rows
    without a doc_id come first in the order; repeated ids follow each other.  Other columns are ignored.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), "text").withColumn("key", F.coalesce("doc_id", F.lit(-2**63)))
    parts = 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    bounds = sorted(set(texts.approxQuantile("key", [i / parts for i in range(parts)], 0.1 / parts)))
    heads = np.array(bounds or [0]).astype(np.int64)
    ranged = texts.select("key").mapInArrow(_ranges(heads), "part long, key long").groupBy("part").agg(F.min("key").alias("key"))
    heads = np.array(sorted(r.key for r in ranged.collect()) or [0], np.int64)
    dealt = texts.mapInArrow(_with_next(heads), "part long, lent boolean, key long, doc_id long, text string")
    return (dealt.repartition("part").sortWithinPartitions("part", "lent", "key")
            .mapInArrow(_fingerprint, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                                      "edited_fingerprint string, near_edited double, near_next double"))


def _ranges(heads: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            key = batch["key"].to_numpy()
            yield pa.RecordBatch.from_arrays([pa.array(np.searchsorted(heads, key, "right")), pa.array(key)], ["part", "key"])
    return run


def _values(prints: np.ndarray, band: int) -> np.ndarray:
    """Each fingerprint's value of a band, 63 bits long; different bands have different values."""
    drawn = np.ascontiguousarray(prints[:, DRAWN[band]]).view(np.uint64)[:, 0]
    return mix(drawn ^ mix(np.full(1, band + 1, np.uint64))) >> np.uint64(1)


def _prints(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.concatenate([np.zeros((0, SAMPLES), np.uint8), *(
        np.frombuffer(c.buffers()[1], np.uint8)[:(c.offset + len(c)) * SAMPLES].reshape(-1, SAMPLES)[c.offset:]
        for c in (x.cast(pa.binary(SAMPLES)) for x in getattr(column, "chunks", [column])) if len(c))])


def _list_bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        prints = _prints(batch["print"])
        for band in range(BANDS):
            yield pa.RecordBatch.from_arrays([pa.array(_values(prints, band).view(np.int64)), batch["id"]], ["value", "id"])


def _near(prints: np.ndarray, a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which of the pairs have at least so many equal samples."""
    out = np.zeros(len(a), bool)
    for i in range(0, len(a), PAIRS_AT_ONCE):
        part = slice(i, i + PAIRS_AT_ONCE)
        equal = (prints[a[part]] == prints[b[part]]).view(np.uint64).sum(1)      # eight sums of up to 16, one in each byte
        out[part] = equal * np.uint64(0x0101010101010101) >> np.uint64(56) >= least
    return out


def _link(shares: int, least: float):
    """(u, v) joins each fingerprint to the smallest one that near copies within this share lead to.

    Members of a band value are compared with the next one, then with the one after it, and so on;
    those that are already joined need no comparison, so a large group of near copies takes few.
    """
    def run(key: tuple, rows: pa.Table) -> pa.Table:
        ids, prints = rows["id"].to_numpy(), _prints(rows["print"])
        label = ids.copy()
        for band in range(BANDS):
            value = _values(prints, band)
            mine = np.flatnonzero(value % np.uint64(shares) == key[0].as_py())
            value = value[mine]
            order = np.lexsort((label[mine], value))
            mine, value = mine[order], value[order]
            at, step = np.arange(len(mine)), 1
            while len(at := at[:np.searchsorted(at, len(mine) - step)]) and len(at := at[value[at] == value[at + step]]):
                a, b = mine[at], mine[at + step]
                apart = label[a] != label[b]
                a, b = a[apart], b[apart]
                near = _near(prints, a, b, least)
                if near.any():
                    old, new = forest(label[a[near]], label[b[near]])
                    place = np.minimum(np.searchsorted(old, label), len(old) - 1)
                    label = np.where(old[place] == label, new[place], label)
                step += 1
        joined = label != ids
        return pa.table({"u": ids[joined], "v": label[joined]})
    return run


def _linked(prints: DataFrame, like: float) -> DataFrame:
    """(node, component) of near copies, by the hash of their fingerprint; the smallest has no row.

    Only fingerprints that have a band value in common with another one are moved.
    """
    spark = prints.sparkSession
    different = prints.select("fingerprint").distinct().select(F.xxhash64("fingerprint").alias("id"), F.unhex("fingerprint").alias("print")).checkpoint()
    company = F.count("*").over(Window.partitionBy("value"))
    shared = (different.mapInArrow(_list_bands, "value long, id long")
              .withColumn("company", company).where("company > 1").select("value", "id").checkpoint())
    shares = max(int(spark.conf.get("spark.sql.shuffle.partitions")), shared.count() // SHARE_ROWS)
    dealt = shared.select((F.col("value") % shares).alias("share"), "id").distinct().join(different, "id")
    return connected_components(dealt.groupBy("share").applyInArrow(_link(shares, like * SAMPLES), "u long, v long"))


def with_components(prints: DataFrame, like: float = LIKE) -> DataFrame:
    """``prints`` with a further column ``component``, which near copies share.

    Fingerprints are linked when they share a band of samples and at least ``like`` of all samples
    are equal; links join components.  ``prints`` is read twice and should be stored.
    """
    parts = _linked(prints, like).select(F.col("node").alias("id"), "component")
    return (join_by_size(prints.withColumn("id", F.xxhash64("fingerprint")), parts, "id", "left")
            .select(*prints.columns, F.coalesce("component", "id").alias("component")))


def near_copies(prints: DataFrame, like: float = LIKE) -> DataFrame:
    """(fingerprint, component) of different fingerprints; near copies share a component."""
    return with_components(prints.select("fingerprint").distinct().checkpoint(), like)


def fingerprint_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Fingerprints of all documents and of their edited texts, and which documents are near copies."""
    with brief_shuffles(spark), small_batches(spark, 4000):
        prints = fingerprints(read_table(spark, sf_dir, "documents")).checkpoint()
    return with_components(prints)
