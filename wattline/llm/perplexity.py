"""Quality filter: perplexity under an n-gram model of trusted text, judged within each language.

The model is an interpolated modified Kneser-Ney model of bytes, five long, counted over all trusted
documents.  Its tables grow with the corpus and lie in shards.  All that an n-gram may back off to, down
to three bytes, has the same two bytes before the last, and these name the shard; only the table of
single bytes and pairs, which has a fixed size, goes to every task.

Documents are scored in groups.  A group asks each shard once for every different n-gram in its texts
and gets back what the last byte of each costs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.frames import join_by_size, read_table, small_batches
from wattline.llm.text import chunks

ORDER = 5
QUANTILES = (0.01, 0.99)     # of a language's trusted documents, by the logarithm of perplexity
MARGIN = 0.25                # the limits lie this share of the quantiles' distance beyond them
PRIOR_BYTES = 100            # short texts count as if so many average bytes were added
LOG_STEP = 0.06              # costs, -log p, are passed on in such steps, up to 15.3
GROUP_BYTES = 4 << 20
COUNT_BYTES = 512 << 10      # of text counted at once; n-grams that repeat in it make one row
SHARD_BYTES = 64 << 20       # of text for each shard
MODEL = -1                   # stands for the group in rows that hold a shard's counts


def _codes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Each byte with the four before it as one number; before a text stand zeros."""
    padded = np.zeros(len(data) + 7, np.uint8)
    padded[7:] = data
    codes = np.ndarray(len(data), ">i8", padded.data, 0, (1,)).astype(np.int64) & (256 ** ORDER - 1)
    for k in range(ORDER - 1):
        at = offsets[:-1] + k
        codes[at[at < offsets[1:]]] &= 256 ** (k + 1) - 1
    return codes


def _shard(code, shards: int):
    """The shard of n-grams, in a column or an array."""
    return (code % 256 ** 3 - code % 256) % 65521 % shards


def _pack(codes: np.ndarray) -> bytes:
    """Ascending numbers as gaps; equal places of all gaps stand together, so that zeros compress."""
    return np.diff(codes, prepend=0).view(np.uint8).reshape(-1, 8).T.tobytes()


def _unpack(packed: pa.Scalar) -> np.ndarray:
    return np.cumsum(np.frombuffer(packed.as_buffer(), np.uint8).reshape(8, -1).T.copy().view(np.int64).ravel())


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in chunks(batch["text"], COUNT_BYTES):
            codes = np.sort(_codes(data, offsets))
            first = np.flatnonzero(np.diff(codes, prepend=-1))
            yield pa.RecordBatch.from_arrays([pa.array(codes[first]), pa.array(np.diff(np.append(first, len(codes))))], ["code", "n"])


def _discounts(seen: np.ndarray) -> np.ndarray:
    """What modified Kneser-Ney takes off n-grams seen 0, 1, 2, and 3 or more times.

    ``seen`` says how many n-grams were seen once, twice, three and four times.
    """
    n1, n2, n3, n4 = np.maximum(seen, 1)
    y = n1 / (n1 + 2 * n2)
    return np.clip([0, 1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], [0, 0.1, 0.1, 0.1], [0, 1, 2, 3])


def _seen(counts: np.ndarray) -> np.ndarray:
    return np.bincount(np.minimum(counts, 5).astype(np.int64).ravel(), minlength=6)[1:5]


def interpolate(counts: np.ndarray, lower: np.ndarray) -> np.ndarray:
    """Probabilities of one order from its counts [context, symbol] and those of the order below."""
    total = np.maximum(counts.sum(1, keepdims=True), 1)
    off = _discounts(_seen(counts))[np.minimum(counts, 3).astype(np.int64)]
    spare = np.where(counts.sum(1, keepdims=True) > 0, off.sum(1, keepdims=True) / total, 1)
    return (counts - off) / total + spare * lower


def _pairs(grams: DataFrame) -> np.ndarray:
    """Probability of each byte after each other one; orders below the longest count the different bytes before."""
    triples = grams.select((F.col("code") % 256 ** 3).alias("code")).distinct()
    seen = triples.groupBy((F.col("code") % 256 ** 2).alias("code")).agg(F.count("*").alias("n")).toPandas()   # at most 256^2 rows
    counts = np.zeros(256 ** 2)
    counts[seen.code] = seen.n
    counts = counts.reshape(256, 256)
    single = (counts > 0).sum(0, keepdims=True)
    return interpolate(counts, interpolate(single, np.full((1, 256), 1 / 256)))


def _levels(codes: np.ndarray, n: np.ndarray) -> list[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """(n-grams, counts, whether they stand in one place only) of three bytes and of each longer order."""
    out, once = [], n == 1
    for order in range(ORDER, 2, -1):
        out.append((codes, n, once))
        codes, place = np.unique(codes % 256 ** (order - 1), return_inverse=True)
        n, once = np.bincount(place), np.bincount(place, 2 - once) == 1
    return out[::-1]


def _store_shard(key, rows):
    codes, n = rows["code"].to_numpy(), rows["n"].to_numpy()
    order = np.argsort(codes)
    seen = np.concatenate([_seen(counts) for _, counts, _ in _levels(codes[order], n[order])])
    return pa.table({"shard": pa.array([key[0].as_py()], pa.int64()), "codes": [_pack(codes[order])], "n": [n[order].tobytes()],
                     "seen": pa.array([seen], pa.list_(pa.int64()))})


def _costs(codes: np.ndarray, n: np.ndarray, pairs: np.ndarray, discounts: np.ndarray) -> list[tuple[np.ndarray, ...]]:
    """Of each order from three bytes on: n-grams, their cost, and whether they stand in one place only;
    contexts, the cost of backing off from them, and whether they stand in one place only."""
    out, below, lower = [], np.arange(256 ** 2), pairs.ravel()
    for order, ((codes, n, once), discount) in enumerate(zip(_levels(codes, n), discounts), 3):
        first = np.flatnonzero(np.diff(codes >> 8, prepend=-1))
        context = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(codes))))
        off, total = discount[np.minimum(n, 3)], np.add.reduceat(n, first)
        spare = np.add.reduceat(off, first) / total
        lower = (n - off) / total[context] + spare[context] * lower[np.searchsorted(below, codes % 256 ** (order - 1))]
        below = codes
        out.append((codes, -np.log(lower), once, codes[first] >> 8, -np.log(spare), np.add.reduceat(2 - once, first) == 1))
    return out


def _look_up(wanted: np.ndarray, tables: list[tuple[np.ndarray, ...]], pairs: np.ndarray) -> bytes:
    """Cost of each n-gram, then the same for documents that were counted themselves.

    For those, what stands in one place only counts as unseen: it would be new if they were.
    """
    cost = own = -np.log(pairs.ravel()[wanted % 256 ** 2])
    for order, (codes, price, once, contexts, spare, alone) in enumerate(tables, 3):
        part = wanted % 256 ** order
        at = np.minimum(np.searchsorted(codes, part), len(codes) - 1)
        back = np.minimum(np.searchsorted(contexts, part >> 8), len(contexts) - 1)
        seen, known = codes[at] == part, contexts[back] == part >> 8
        cost = np.where(seen, price[at], cost + known * spare[back])
        own = np.where(seen & ~once[at], price[at], own + (known & ~alone[back]) * spare[back])
    return np.clip(np.concatenate([cost, own]) / LOG_STEP, 0, 255).round().astype(np.uint8).tobytes()


def _answer(pairs: np.ndarray, discounts: np.ndarray):
    """Answers what groups ask; a shard's counts come before its questions."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, tables = None, []
        for batch in batches:
            groups, shards, costs = [], [], []
            for shard, group, codes, n in zip(batch["shard"].to_pylist(), batch["group"].to_pylist(), batch["codes"], batch["n"]):
                if shard != current:
                    current, tables = shard, []
                if group == MODEL:
                    tables = _costs(_unpack(codes), np.frombuffer(n.as_buffer(), np.int64), pairs, discounts)
                else:
                    groups.append(group)
                    shards.append(shard)
                    costs.append(_look_up(_unpack(codes), tables, pairs))
            yield pa.RecordBatch.from_arrays([pa.array(groups, pa.int64()), pa.array(shards, pa.int64()), pa.array(costs, pa.binary())],
                                             ["group", "shard", "costs"])
    return run


def _different(texts: pa.ChunkedArray, shards: int) -> Iterator[tuple[int, np.ndarray]]:
    """(shard, n-grams) of all different n-grams in the texts, ascending."""
    found = np.zeros(0, np.int64)
    for _, data, offsets in chunks(texts, COUNT_BYTES):
        codes = np.sort(np.concatenate([found, np.unique(_codes(data, offsets), sorted=False)]))
        found = codes[np.flatnonzero(np.diff(codes, prepend=-1))]
    home = _shard(found, shards)
    order = np.argsort(home, kind="stable")
    ends = np.searchsorted(home[order], np.arange(shards + 1))
    return ((i, found[order[ends[i]:ends[i + 1]]]) for i in np.flatnonzero(np.diff(ends)).tolist())


def _ask(shards: int):
    def run(key, rows):
        asked = [(i, _pack(codes)) for i, codes in _different(rows["text"], shards)]
        return pa.table({"shard": pa.array([i for i, _ in asked], pa.int64()), "group": pa.array([key[0].as_py()] * len(asked), pa.int64()),
                         "codes": pa.array([c for _, c in asked], pa.binary()), "n": pa.nulls(len(asked), pa.binary())})
    return run


def _score(shards: int):
    """Sum up the costs of each text; the same texts have the same n-grams in each shard as when they asked."""
    def run(rows, answers):
        costs = {i: np.frombuffer(c.as_buffer(), np.uint8).reshape(2, -1) for i, c in zip(answers["shard"].to_pylist(), answers["costs"])}
        asked = list(_different(rows["text"], shards))
        loss, length = [np.zeros(0)], [np.zeros(0, np.int64)]
        if asked:
            place = pd.Index(np.concatenate([codes for _, codes in asked]))
            cost = np.concatenate([costs[i] for i, _ in asked], 1)
            trusted = rows["trusted"].to_numpy().astype(np.int64)
        for row, data, offsets in chunks(rows["text"], COUNT_BYTES):
            size = np.diff(offsets)
            steps = cost[np.repeat(trusted[row:row + len(size)], size), place.get_indexer(_codes(data, offsets))] if len(data) else []
            sums = np.concatenate([[0], np.cumsum(steps, dtype=np.int64)])
            loss.append(LOG_STEP * np.diff(sums[offsets]))
            length.append(size)
        return rows.select(["doc_id", "lang", "trusted"]).append_column("loss", pa.array(np.concatenate(loss))).append_column(
            "length", pa.array(np.concatenate(length)))
    return run


def losses(texts: DataFrame) -> DataFrame:
    """(doc_id, lang, trusted, loss, length): -log p and bytes of every text under the model of the trusted ones."""
    size = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups, shards = size // GROUP_BYTES + 1, size // SHARD_BYTES + 1
    grams = (texts.where("trusted").select("text").mapInArrow(_count, "code long, n long")
             .groupBy("code").agg(F.sum("n").alias("n")).checkpoint())
    pairs = _pairs(grams)
    model = (grams.groupBy(_shard(F.col("code"), shards).alias("shard"))
             .applyInArrow(_store_shard, "shard long, codes binary, n binary, seen array<long>").checkpoint())
    seen = np.zeros((ORDER - 2, 4), np.int64)
    for row in model.select(F.posexplode("seen")).groupBy("pos").agg(F.sum("col").alias("n")).collect():
        seen.flat[row.pos] = row.n
    discounts = np.array([_discounts(s) for s in seen])

    texts = texts.select(F.pmod(F.xxhash64("doc_id", F.octet_length("text")), F.lit(groups)).alias("group"), "*")
    asked = texts.groupBy("group").applyInArrow(_ask(shards), "shard long, group long, codes binary, n binary")
    answers = (model.select("shard", F.lit(MODEL).cast("long").alias("group"), "codes", "n").union(asked)
               .repartition("shard").sortWithinPartitions("shard", "group")
               .mapInArrow(_answer(pairs, discounts), "group long, shard long, costs binary"))
    return texts.groupBy("group").cogroup(answers.groupBy("group")).applyInArrow(
        _score(shards), "doc_id long, lang string, trusted boolean, loss double, length long")


def judge_quality(docs: DataFrame, labels: DataFrame, margin: float = MARGIN) -> DataFrame:
    """(doc_id, lang, perplexity, threshold, keep, lower_threshold) of every document.

    Trusted are the documents labelled quality 1 and not toxic.  A document is kept when its perplexity
    lies between two thresholds, as repeated words are as easy to predict as noise is hard.  They follow
    from two quantiles of its language's trusted documents; languages without any, null included, take
    those of all trusted documents.  A null or empty text has no perplexity and is kept, and so is
    everything where nothing is trusted.  Repeated rows are judged each; other columns are ignored.
    """
    trusted = (labels.where("quality = 1 and coalesce(toxic, 0) = 0").select(F.col("doc_id").cast("long"))
               .where("doc_id is not null").distinct().checkpoint())
    texts = join_by_size(docs.select(F.col("doc_id").cast("long"), "lang", "text"), trusted.withColumn("trusted", F.lit(True)),
                         "doc_id", "left").withColumn("trusted", F.coalesce("trusted", F.lit(False)))
    with small_batches(docs.sparkSession):
        scored = losses(texts).checkpoint()
    usual = scored.where("trusted").agg(F.sum("loss") / F.nullif(F.sum("length"), F.lit(0))).first()[0] or 0.0
    mean = (F.col("loss") + usual * PRIOR_BYTES) / (F.col("length") + PRIOR_BYTES)
    scored = scored.select("doc_id", "lang", "trusted", F.when(F.col("length") > 0, mean).alias("mean"))
    known = scored.where("trusted and mean is not null")
    q = F.percentile_approx("mean", list(QUANTILES), 10_000)
    beyond = margin * (q[1] - q[0])
    limits = [F.exp(q[0] - beyond).alias("low"), F.exp(q[1] + beyond).alias("high")]
    overall = known.agg(*limits).first()
    by_lang = known.where("lang is not null").groupBy("lang").agg(*limits).checkpoint()
    low, high = (F.coalesce(c, F.lit(overall[c]).cast("double")) for c in ("low", "high"))
    perplexity = F.exp("mean")
    return join_by_size(scored, by_lang, "lang", "left").select(
        "doc_id", "lang", perplexity.alias("perplexity"), high.alias("threshold"),
        F.coalesce(perplexity.between(low, high), F.lit(True)).alias("keep"), low.alias("lower_threshold"))


def classify_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Perplexity of every document and whether it is good enough to keep."""
    return judge_quality(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels"))
