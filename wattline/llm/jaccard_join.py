"""Exact similarity join of documents on word shingles, in Jaccard space.

Jaccard distance is a metric in which unrelated documents all lie at distance 1, so
the space is first cut into regions around single shingles.  All shingles stand in one
order, rare ones first.  A document's home region is that of its first shingle; a document
at distance r or less has lost at most a known number of its shingles, so the document is
also copied into the regions of as many following shingles (its window).  Two linked
documents thus always meet in a region.

Regions are then joined recursively.  Each gets a pivot document, and the distances to it are
computed exactly.  Documents near the pivot join its component and need no comparison with
each other; a region whose documents are all in one component is done.  The others get new
pivots.  What remains is compared pair by pair, save for pairs that the triangle inequality
rules out: distances to a common pivot that differ by more than r.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.components import connected_components
from wattline.llm.frames import join_by_size, key_filter, may_contain, read_table, small_batches
from wattline.llm.text import chunks, mix, shingles

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 80
COMMON_SHINGLE = 2          # from this many occurrences on, shingles stand behind all others
SLOT_BITS = 25              # fixes the size of the table of common shingles that all tasks get
BLOCK_BITS = 12             # shingles are counted in 2^12 groups of equal size
KEY_BITS = 28               # further bits that tell the shingles of a group apart
LISTED_AT_ONCE = 500_000
PIVOT_ROUNDS = 2
DOCUMENT = "doc_id long, n_shingles long, set_a long, set_b long, window array<long>"


def _list_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The first 40 bits of all shingles, as sorted gaps per block: about three bytes for each shingle."""
    def blocks(found: list[np.ndarray]) -> pa.RecordBatch:
        keys = np.sort(np.concatenate(found) >> np.uint64(24))
        ends = np.searchsorted(keys, np.arange((1 << BLOCK_BITS) + 1, dtype=np.uint64) << np.uint64(KEY_BITS))
        keys = (keys & np.uint64((1 << KEY_BITS) - 1)).astype(np.uint32)
        used = np.flatnonzero(np.diff(ends))
        gaps = [np.diff(keys[ends[i]:ends[i + 1]], prepend=np.uint32(0)) for i in used]
        return pa.RecordBatch.from_arrays(      # equal places of all gaps stand together, so that zeros compress
            [pa.array(used, pa.int32()), pa.array([g.view(np.uint8).reshape(-1, 4).T.tobytes() for g in gaps], pa.binary())], ["block", "gaps"])

    held, size = [], 0
    for batch in batches:
        for _, data, offsets in chunks(batch["text"]):
            held.append(shingles(data, offsets, SHINGLE_WORDS)[1])
            size += len(held[-1])
            if size >= LISTED_AT_ONCE:
                yield blocks(held)
                held, size = [], 0
    if size:
        yield blocks(held)


def _rank_common(rows: pa.Table) -> pa.Table:
    """Slots of one block: 0, or how common the most common shingle of the slot is, in half powers of two."""
    keys = [np.cumsum(np.frombuffer(g.as_buffer(), np.uint8).reshape(4, -1).T.copy().view(np.uint32).ravel(), dtype=np.uint32)
            for g in rows["gaps"]]
    keys = np.sort(np.concatenate(keys))
    first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
    count = np.diff(np.append(first, len(keys)))
    common = count >= COMMON_SHINGLE
    ranks = np.zeros(1 << (SLOT_BITS - BLOCK_BITS), np.uint8)
    np.maximum.at(ranks, keys[first[common]] >> np.uint32(KEY_BITS + BLOCK_BITS - SLOT_BITS), (2 * np.log2(count[common])).astype(np.uint8))
    return pa.table({"block": rows["block"][:1], "ranks": pa.array([ranks.tobytes()] if common.any() else [None], pa.binary())})


def common_shingles(texts: DataFrame) -> np.ndarray:
    """Ranks of common shingles by exact frequency over all documents, in a table of fixed size (32 MB).

    Shingles met only once take no room in it, however many there are.
    """
    table = np.zeros((1 << BLOCK_BITS, 1 << (SLOT_BITS - BLOCK_BITS)), np.uint8)
    found = (texts.mapInArrow(_list_shingles, "block int, gaps binary")
             .groupBy("block").applyInArrow(_rank_common, "block int, ranks binary").where("ranks is not null"))
    for row in found.collect():
        table[row.block] = np.frombuffer(row.ranks, np.uint8)
    return table.ravel()


def _windows(ranks):
    """Per document: size and identity of its shingle set, and the regions that it belongs to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = ranks.value
        for batch in batches:
            ids = batch["doc_id"]
            for row, data, offsets in chunks(batch["text"]):
                bounds, found = shingles(data, offsets, SHINGLE_WORDS)
                texts = len(offsets) - 1
                size, a, b = np.zeros(texts, np.int64), np.zeros(texts, np.uint64), np.zeros(texts, np.uint64)
                regions = []
                for i in range(texts):
                    own = np.unique(found[bounds[i]:bounds[i + 1]])
                    n = size[i] = len(own)
                    if n:
                        a[i], b[i] = mix(own).sum(), mix(own ^ np.uint64(SIMILAR_PERCENT)).sum()
                        lost = n - (n * SIMILAR_PERCENT + 99) // 100
                        order = table[own >> np.uint64(64 - SLOT_BITS)].astype(np.uint64) << np.uint64(56)
                        order |= own >> np.uint64(8)
                        own = np.sort(np.partition(order, lost)[:lost + 1])
                    regions.append(own.view(np.int64))
                ends = np.concatenate([[0], np.cumsum([len(r) for r in regions])]).astype(np.int32)
                yield pa.RecordBatch.from_arrays(
                    [ids.slice(row, texts), pa.array(size), pa.array(a.view(np.int64)), pa.array(b.view(np.int64)),
                     pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(regions)))],
                    ["doc_id", "n_shingles", "set_a", "set_b", "window"])
    return run


def _spread(region: str):
    """Regions as evenly spread hashes."""
    return F.col(region).bitwiseXOR(F.shiftleft(region, 40))


def _shared_regions(shared):
    """(doc, n, region) of regions that several documents may belong to."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            region = batch["window"].flatten().to_numpy(zero_copy_only=False)
            ends = batch["window"].offsets.to_numpy()
            row = np.repeat(np.arange(len(batch)), np.diff(ends))
            place = np.arange(len(region)) - (ends[:-1] - ends[0])[row] + 1
            mine = may_contain(shared.value, region ^ (region << 40))
            met = 1000 * np.bincount(row[mine], minlength=len(batch)) // np.maximum(np.diff(ends), 1)
            central = pa.array(met[row[mine]])
            row = pa.array(row[mine])
            yield pa.RecordBatch.from_arrays([batch["doc"].take(row), batch["n"].take(row), pa.array(place[mine]), central, pa.array(region[mine])],
                                             ["doc", "n", "place", "central", "region"])
    return run


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row, data, offsets in chunks(batch["text"]):
            bounds, found = shingles(data, offsets, SHINGLE_WORDS)
            sets = [np.unique(found[s:e]).tobytes() for s, e in zip(bounds, bounds[1:])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"].slice(row, len(sets)), pa.array(sets, pa.binary())], ["doc", "shingles"])


def _common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of shingles that both documents of each pair have."""
    for batch in batches:
        both = [len(np.intersect1d(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64), True))
                for a, b in zip(batch["set_x"], batch["set_y"])]
        yield pa.RecordBatch.from_arrays([batch[c] for c in ("x", "y", "nx", "ny")] + [pa.array(both, pa.int64())],
                                         ["x", "y", "nx", "ny", "common"])


def _measure(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Exact Jaccard distance of pairs (x, y, nx, ny); only the sets of x are moved, and each different y once."""
    pairs = pairs.checkpoint()
    left = join_by_size(sets.toDF("x", "set_x"), pairs, "x", "inner")
    right = join_by_size(sets.toDF("y", "set_y"), pairs.select("y").distinct(), "y", "left_semi")
    return (left.join(right, "y").select("x", "y", "nx", "ny", "set_x", "set_y")
            .mapInArrow(_common, "x long, y long, nx long, ny long, common long")
            .withColumn("union", F.col("nx") + F.col("ny") - F.col("common"))
            .select("x", "y", (1 - F.col("common") / F.col("union")).alias("distance"),
                    (F.col("common") * 100 >= F.col("union") * SIMILAR_PERCENT).alias("linked")))


def _sizes_allow(a: str, b: str):
    return F.least(a, b) * 100 >= F.greatest(a, b) * SIMILAR_PERCENT


def _label(rows: DataFrame, links: DataFrame) -> DataFrame:
    """Component of every document under the links found so far."""
    found = connected_components(links.select(F.col("x").alias("u"), F.col("y").alias("v")))
    return (join_by_size(rows, found.withColumnRenamed("node", "doc"), "doc", "left")
            .withColumn("label", F.coalesce("component", "doc")).drop("component"))


def _open_regions(rows: DataFrame) -> DataFrame:
    """Rows of regions whose documents are not all in one component yet."""
    still = rows.groupBy("region").agg(F.min("label").alias("a"), F.max("label").alias("b")).where("a != b")
    return rows.join(still.select("region"), "region", "left_semi")


def similarity_links(sets: DataFrame, regions: DataFrame) -> DataFrame:
    """Links (x, y) that join the same documents as all links would.

    ``regions`` has a row (region, doc, n, place, central) for each region that a document belongs to:
    the place of the region among the document's own, and how many of those it shares with others.
    """
    rows = regions.withColumn("label", F.col("doc")).withColumn("distance", F.lit(None).cast("double"))
    links = None
    for turn in range(PIVOT_ROUNDS):
        # first the document with most of its window in company: edits make copies lonelier than their original
        first = F.xxhash64("doc", F.lit(turn)) if turn else -F.col("central")
        order = F.struct(first.alias("first"), F.col("doc"), F.col("n"), F.col("label"))
        pivots = (rows.groupBy("region").agg(F.min(order).alias("p"))
                  .select("region", F.col("p.doc").alias("pivot"), F.col("p.n").alias("np"), F.col("p.label").alias("lp")))
        rows = rows.join(pivots, "region")
        pairs = (rows.where((F.col("label") != F.col("lp")) & _sizes_allow("n", "np"))
                 .groupBy(F.col("doc").alias("x"), F.col("pivot").alias("y"), F.col("n").alias("nx"), F.col("np").alias("ny"))
                 .agg(F.count("*").alias("shared")))
        if turn < PIVOT_ROUNDS - 1:      # the pivot that a document shares most regions with
            pairs = (pairs.groupBy("x", "nx").agg(F.max(F.struct("shared", "y", "ny")).alias("best"))
                     .select("x", F.col("best.y").alias("y"), "nx", F.col("best.ny").alias("ny")))
        else:
            pairs = pairs.drop("shared")
        measured = _measure(pairs, sets).checkpoint()
        new = measured.where("linked").select("x", "y")
        links = new if links is None else links.union(new)
        rows = rows.drop("np", "lp", "label", "distance")
        if turn == PIVOT_ROUNDS - 1:
            near = measured.select(F.col("x").alias("doc"), F.col("y").alias("pivot"), "distance")
            rows = rows.join(near, ["doc", "pivot"], "left").withColumn(
                "distance", F.when(F.col("doc") == F.col("pivot"), 0.0).otherwise(F.col("distance")))
        rows = _open_regions(_label(rows.drop("pivot"), links)).checkpoint()
        if "distance" not in rows.columns:
            rows = rows.withColumn("distance", F.lit(None).cast("double"))
    left, right = (rows.select("region", *(F.col(c).alias(c + s) for c in ("doc", "n", "place", "label", "distance"))) for s in "xy")
    window = 1 - SIMILAR_PERCENT / 100 + 1e-9
    common = F.ceil((F.col("nx") + F.col("ny")) * SIMILAR_PERCENT / (100 + SIMILAR_PERCENT) - 1e-9)    # shingles that linked sets share
    # the first shingle that both have stands no further back than this, so no other region needs to name the pair
    first = (F.col("placex") <= F.col("nx") - common + 1) & (F.col("placey") <= F.col("ny") - common + 1)
    rest = (left.join(right, "region")
            .where((F.col("docx") < F.col("docy")) & (F.col("labelx") != F.col("labely")) & _sizes_allow("nx", "ny") & first)
            .where(F.coalesce(F.abs(F.col("distancex") - F.col("distancey")) <= window, F.lit(True)))
            .select(F.col("docx").alias("x"), F.col("docy").alias("y"), "nx", "ny").distinct())
    return links.union(_measure(rest, sets).where("linked").select("x", "y"))


def similar_documents(docs: DataFrame) -> DataFrame:
    """(doc_id, n_shingles, component_id) of every document.

    Documents link when their sets of five-word shingles have a Jaccard similarity of 0.8 or
    more; component_id is the smallest doc_id reachable by links.  A null or blank text has no
    shingles and links with nothing.  Rows without a doc_id keep a null component; a repeated
    doc_id gives one row per input row.  Other columns of ``docs`` are ignored.
    """
    with small_batches(docs.sparkSession):
        return _join(docs.select(F.col("doc_id").cast("long"), "text"))


def _join(texts: DataFrame) -> DataFrame:
    spark = texts.sparkSession
    ranks = spark.sparkContext.broadcast(common_shingles(texts))
    known = texts.mapInArrow(_windows(ranks), DOCUMENT).checkpoint()
    ranks.unpersist()
    same = ["set_a", "set_b", "n_shingles"]
    classes = (known.where("n_shingles > 0").groupBy(same)
               .agg(F.min("doc_id").alias("doc"), F.count("*").alias("copies")).checkpoint())
    first = join_by_size(known.select(F.col("doc_id").alias("doc"), F.col("n_shingles").alias("n"), "window"),
                         classes.select("doc"), "doc", "left_semi")
    shared = (first.select(F.explode("window").alias("region")).groupBy("region").agg(F.count("*").alias("docs"))
              .where("docs > 1").select(_spread("region").alias("region")))
    regions = (first.mapInArrow(_shared_regions(key_filter(shared)), "doc long, n long, place long, central long, region long"))
    regions = _open_regions(regions.withColumn("label", F.col("doc"))).select("region", "doc", "n", "place", "central").checkpoint()
    members = regions.select(F.col("doc").alias("doc_id")).distinct().checkpoint()
    sets = join_by_size(texts, members, "doc_id", "left_semi")
    sets = sets.mapInArrow(_shingle_sets, "doc long, shingles binary").checkpoint()
    links = similarity_links(sets, regions)
    found = connected_components(links.select(F.col("x").alias("u"), F.col("y").alias("v")))
    labelled = (classes.join(found.withColumnRenamed("node", "doc"), "doc", "left")
                .select(*same, F.coalesce("component", "doc").alias("class_component")))
    return (known.join(labelled, same, "left")
            .select("doc_id", "n_shingles", F.coalesce("class_component", "doc_id").alias("component_id")))


def jaccard_join(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that are near copies of each other, over all documents."""
    return similar_documents(read_table(spark, sf_dir, "documents"))
