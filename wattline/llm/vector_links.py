"""Near-duplicate vectors by hierarchical navigable small-world graphs, one graph per shard.

Equal vectors are first counted as one.  Every vector is then sought in every shard's graph.  A
search keeps a beam of the nearest vectors met; beams widen until some of what they hold is beyond
the threshold, and the width to start from doubles until audited searches find what a full scan
of the shard finds.  Links are verified by cosine in double precision, and each pair of shards
reports counts and a forest of links, whose union gives the components.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattline.llm.components import connected_components, forest
from wattline.llm.frames import read_table

COSINE = 0.9
SHARDS = 8
SHARD_ROWS = 50_000          # beyond SHARDS times this, there are more shards
NEIGHBOURS = 16              # links of a vector in a graph's upper layers; twice as many in the lowest
BEAM = 48
AUDITED = 64                 # searches compared with a full scan, in each pair of shards
RECALL = 0.995
BLOCK = 1024                 # vectors that move through a graph together


class Graph:
    """Layers of links between unit vectors; each layer holds a random part of the one below."""

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = vectors
        n = len(vectors)
        if links is None:
            level = np.floor(-np.log(np.random.default_rng(7).random(n)) / np.log(NEIGHBOURS)).astype(int)
            level[:1] = max(level.max(initial=0), 1)     # the first vector is where searches enter
            links = [np.full((n, NEIGHBOURS * (1 if k else 2)), -1, np.int32) for k in range(level.max(initial=0) + 1)]
            self.links = links
            done = 1
            while done < n:
                new = np.arange(done, min(n, done + min(BLOCK, done)))
                self._insert(new, level[new])
                done = new[-1] + 1
        self.links = links

    def _insert(self, new: np.ndarray, level: np.ndarray) -> None:
        entry = np.zeros(len(new), np.int32)
        near = self.vectors[new] @ self.vectors[new].T
        near[np.triu_indices(len(new))] = -2              # only vectors before it in the block
        for k in range(len(self.links) - 1, -1, -1):
            found, score = self.search(self.vectors[new], BEAM if (level >= k).any() else 1, k, entry)
            entry = found[:, 0]
            mine = level >= k
            if not mine.any():
                continue
            block = np.where(mine[None, :], near, -2)[mine]
            top = np.argsort(-block, 1)[:, :BEAM]
            ids = np.concatenate([found[mine], np.where(np.take_along_axis(block, top, 1) > -2, new[top], -1)], 1)
            values = np.concatenate([score[mine], np.take_along_axis(block, top, 1)], 1)
            chosen = self._spread(ids, values, self.links[k].shape[1] // 2)
            self.links[k][new[mine], :chosen.shape[1]] = chosen
            self._link_back(k, np.repeat(new[mine], chosen.shape[1]), chosen.ravel())

    def _spread(self, ids: np.ndarray, values: np.ndarray, keep: int) -> np.ndarray:
        """The nearest candidates that are nearer to the vector than to one another, then the nearest others."""
        order = np.argsort(-np.where(ids >= 0, values, -3), 1)[:, :2 * keep + BEAM // 2]
        ids, values = np.take_along_axis(ids, order, 1), np.take_along_axis(values, order, 1)
        own = self.vectors[ids]
        between = own @ own.transpose(0, 2, 1)
        good = np.zeros(ids.shape, bool)
        for j in range(ids.shape[1]):
            good[:, j] = (ids[:, j] >= 0) & ~(good & (between[:, j] > values[:, j:j + 1])).any(1)
        rank = np.where(ids < 0, 2, np.where(good, 0, 1))
        return np.take_along_axis(np.where(ids >= 0, ids, -1), np.argsort(rank, 1, kind="stable"), 1)[:, :keep]

    def _link_back(self, k: int, source: np.ndarray, target: np.ndarray) -> None:
        source, target = source[target >= 0], target[target >= 0]
        order = np.argsort(target, kind="stable")
        source, target = source[order], target[order]
        nodes, first, counts = np.unique(target, return_index=True, return_counts=True)
        width = self.links[k].shape[1]
        added = np.full((len(nodes), min(counts.max(initial=0), 4 * width)), -1, np.int32)
        place = np.arange(len(target)) - np.repeat(first, counts)
        fits = place < added.shape[1]
        added[np.repeat(np.arange(len(nodes)), counts)[fits], place[fits]] = source[fits]
        for i in range(0, len(nodes), BLOCK):
            part = nodes[i:i + BLOCK]
            ids = np.concatenate([self.links[k][part], added[i:i + BLOCK]], 1)
            values = np.einsum("nkd,nd->nk", self.vectors[ids], self.vectors[part])
            self.links[k][part] = self._spread(ids, values, width)

    def search(self, queries: np.ndarray, beam: int, layer: int, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ``beam`` nearest vectors met from ``entry`` on, nearest first (-1: fewer were met)."""
        n, rows = len(queries), np.arange(len(queries))
        ids, values = np.full((n, beam), -1, np.int32), np.full((n, beam), -2, np.float32)
        ids[:, 0], values[:, 0] = entry, np.einsum("nd,nd->n", self.vectors[entry], queries)
        opened, met = np.zeros((n, beam), bool), np.zeros((n, len(self.vectors)), bool)
        met[rows, entry] = True
        while len(rows):
            waiting = np.where(opened[rows] | (ids[rows] < 0), -2, values[rows])
            best = waiting.argmax(1)
            rows, best = rows[(going := waiting.max(1) > -2)], best[going]
            if not len(rows):
                break
            opened[rows, best] = True
            near = self.links[layer][ids[rows, best]]
            fresh = (near >= 0) & ~met[rows[:, None], near]
            at, column = np.nonzero(fresh)
            met[rows[at], near[at, column]] = True
            score = np.full(near.shape, -2, np.float32)
            score[at, column] = np.einsum("nd,nd->n", self.vectors[near[at, column]], queries[rows[at]])
            all_ids = np.concatenate([ids[rows], np.where(fresh, near, -1)], 1)
            all_values = np.concatenate([values[rows], score], 1)
            all_opened = np.concatenate([opened[rows], np.zeros(near.shape, bool)], 1)
            top = np.argsort(-all_values, 1)[:, :beam]
            ids[rows], values[rows], opened[rows] = (np.take_along_axis(x, top, 1) for x in (all_ids, all_values, all_opened))
        return ids, values

    def within(self, queries: np.ndarray, limit: float, beam: int) -> tuple[np.ndarray, np.ndarray]:
        """(query, vector) of all vectors found at ``limit`` or nearer."""
        entry = np.zeros(len(queries), np.int32)
        for k in range(len(self.links) - 1, 0, -1):
            entry = self.search(queries, 1, k, entry)[0][:, 0]
        out, rows = [], np.arange(len(queries))
        while len(rows):
            ids, values = self.search(queries[rows], min(beam, len(self.vectors)), 0, entry[rows])
            full = (values[:, -1] >= limit) & (ids.shape[1] < len(self.vectors))
            at, column = np.nonzero((values >= limit) & ~full[:, None])
            out.append((rows[at], ids[at, column]))
            rows, beam = rows[full], beam * 4
        return np.concatenate([a for a, _ in out]), np.concatenate([b for _, b in out])


def audited_links(graph: Graph, queries: np.ndarray, limit: float) -> tuple[np.ndarray, np.ndarray]:
    """Search all queries, from the beam width at which audited searches reach the recall asked for."""
    beam, low = BEAM, limit - 1e-5            # single precision; the caller verifies
    sample = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
    wanted = int((sample @ graph.vectors.T >= low).sum())
    while beam < len(graph.vectors) and len(graph.within(sample, low, beam)[0]) < RECALL * wanted:
        beam *= 2
    block = max(64, min(BLOCK, (64 << 20) // len(graph.vectors)))
    parts = [graph.within(queries[i:i + block], low, beam) for i in range(0, len(queries), block)]
    return (np.concatenate([a + i * block for i, (a, _) in enumerate(parts)]), np.concatenate([b for _, b in parts]))


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    vectors = flat.reshape(len(column), -1)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(rows):
    """One row per shard: its vectors' ids, how many vectors each stands for, and its graph."""
    vectors = _matrix(rows["vector"])
    graph = Graph(vectors.astype(np.float32))
    return pa.table({"shard": rows["shard"][:1], "ids": [rows["id"].to_numpy().tobytes()], "copies": [rows["copies"].to_numpy().tobytes()],
                     "vectors": [vectors.tobytes()], "links": pa.array([[x.tobytes() for x in graph.links]], pa.list_(pa.binary()))})


def _linked(limit: float):
    """Count links from one shard's vectors to another's, and join them in a forest."""
    def run(left, right):
        if not len(left) or not len(right):
            return pa.table({"u": pa.array([], pa.int64()), "v": pa.array([], pa.int64()), "n": pa.array([], pa.int64())})
        a, b = left.to_pylist()[0], right.to_pylist()[0]
        ids, found_ids = np.frombuffer(a["ids"], np.int64), np.frombuffer(b["ids"], np.int64)
        mine, theirs = (np.frombuffer(x["vectors"]).reshape(len(i), -1) for x, i in ((a, ids), (b, found_ids)))
        links = [np.frombuffer(x, np.int32).reshape(len(found_ids), -1) for x in b["links"]]
        query, found = audited_links(Graph(theirs.astype(np.float32), links), mine.astype(np.float32), limit)
        true = np.concatenate([np.einsum("nd,nd->n", mine[query[i:i + 65536]], theirs[found[i:i + 65536]]) >= limit
                               for i in range(0, len(query), 65536)] or [np.zeros(0, bool)])
        true &= ids[query] != found_ids[found]
        query, found = query[true], found[true]
        counts = np.bincount(query, np.frombuffer(b["copies"], np.int64)[found], len(ids)).astype(np.int64)
        some = np.flatnonzero(counts)
        u, v = forest(ids[query], found_ids[found])
        return pa.table({"u": np.concatenate([ids[some], u]), "v": np.concatenate([ids[some], v]),
                         "n": np.concatenate([counts[some], np.zeros(len(u), np.int64)])})
    return run


def link_vectors(table: DataFrame, limit: float = COSINE, shards: int = SHARDS, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """(vec_id, n_links, component_id, kept) of every vector.

    Vectors link when their cosine is ``limit`` or more.  A vector that is null, zero or has null or
    non-finite components links with nothing.  Vectors of different lengths never link.  Repeated
    rows count as copies of each other.  ``kept`` marks one vector of each component, the smallest
    vec_id.  Other columns, labels among them, are ignored.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"))
    sound = F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = rows.withColumn("vector", F.when(sound & F.col("vec_id").isNotNull(), F.col("vector")))
    rows = rows.withColumn("key", F.sha2(F.to_binary(F.concat_ws(",", F.col("vector").cast("array<string>")), F.lit("utf-8")), 256))
    groups = (rows.where("vector is not null").groupBy("key")
              .agg(F.min("vec_id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")).checkpoint())
    sizes = [(r.d, max(shards, -(-r.n // shard_rows))) for r in groups.groupBy(F.size("vector").alias("d")).agg(F.count("*").alias("n")).collect()]
    spark, links = table.sparkSession, None
    for width, parts in sizes:
        own = groups.where(F.size("vector") == width).withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(parts)))
        graphs = own.groupBy("shard").applyInArrow(_build, "shard long, ids binary, copies binary, vectors binary, links array<binary>").checkpoint()
        other = spark.range(parts).select(F.col("id").alias("other"))
        left = graphs.drop("links").join(F.broadcast(other))
        right = graphs.select(F.col("shard").alias("other"), *(F.col(c).alias(c) for c in graphs.columns[1:])).join(F.broadcast(other.withColumnRenamed("other", "shard")))
        found = (left.groupBy("shard", "other").cogroup(right.groupBy("shard", "other"))
                 .applyInArrow(_linked(limit), "u long, v long, n long"))
        links = found if links is None else links.union(found)
    if links is None:
        links = spark.createDataFrame([], "u long, v long, n long")
    links = links.checkpoint()
    counts = links.where("n > 0").groupBy(F.col("u").alias("id")).agg(F.sum("n").alias("n"))
    parts = connected_components(links).withColumnRenamed("node", "id")
    known = (groups.drop("vector").join(counts, "id", "left").join(parts, "id", "left")
             .select("key", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"), F.coalesce("component", "id").alias("component_id")))
    return (rows.drop("vector").join(known, "key", "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id") == F.col("component_id")))


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among all vectors."""
    return link_vectors(read_table(spark, sf_dir, "embeddings"))
