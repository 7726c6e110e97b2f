"""Nearest neighbours by cosine from a forest of hash prefixes.

Each tree of a forest gives every vector a long hash string, whose letters tell on which side of
random planes the vector lies, and keeps the strings as a sorted array.  Vectors that share a prefix
with a query stand together in it.  A search first descends in all trees to the longest prefix that
any string shares with the query's, then ascends in all trees at once, a letter at a time, until the
vectors that share the remaining prefix are enough.  How many are enough is measured: audited
queries are compared with a full scan, and the number doubles until the recall asked for is reached.

Vectors are dealt into shards that fit a task, each with its own forest over all of its vectors.
Every query is searched in every shard, and the best of all shards are its neighbours.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from wattline.llm.frames import join_by_size, read_table

NEAREST = 5
QUERY_STEP = 50
TREES = 64
LETTERS = 64                 # of a hash string, one bit each
SHARD_VECTORS = 20_000
SHARD_QUERIES = 100_000      # more queries are searched in several tasks a shard
AUDITED = 64                 # queries of a task compared with a full scan
RECALL = 0.98
FIRST_WANTED = 256
FOUND = "key string, score double, ids array<long>"


class Forest:
    """Sorted arrays of hash strings over unit vectors."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES):
        self.vectors = vectors
        self.planes = np.random.default_rng(11).normal(size=(trees, vectors.shape[1], LETTERS))
        self.order, self.strings = [], []
        for planes in self.planes:
            strings = self._strings(vectors, planes)
            order = np.argsort(strings, kind="stable")
            self.order.append(order.astype(np.int32))
            self.strings.append(strings[order])

    @staticmethod
    def _strings(vectors: np.ndarray, planes: np.ndarray) -> np.ndarray:
        return np.packbits(vectors @ planes > 0, axis=1).view(">u8").ravel().astype(np.uint64)

    def descend(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The queries' strings in each tree, and the longest prefix found of each query."""
        strings = np.array([self._strings(queries, planes) for planes in self.planes])
        longest = np.zeros(len(queries), np.int64)
        for own, tree in zip(strings, self.strings):
            at = np.searchsorted(tree, own)
            for beside in (np.maximum(at - 1, 0), np.minimum(at, len(tree) - 1)):
                differ = own ^ tree[beside]
                high = differ >> np.uint64(32)
                # frexp gives the place of the highest bit; halves of 32 bits are exact in double precision
                bits = np.where(high > 0, np.frexp(high.astype(float))[1] + 32, np.frexp((differ & np.uint64(0xFFFFFFFF)).astype(float))[1])
                longest = np.maximum(longest, LETTERS - bits)
        return strings, longest

    def runs(self, strings: np.ndarray, depth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Per tree and query, where the strings begin and end that share the first ``depth`` letters."""
        rest = np.where(depth > 0, (np.uint64(1) << (LETTERS - np.maximum(depth, 1)).astype(np.uint64)) - np.uint64(1), ~np.uint64(0))
        low = [np.searchsorted(tree, own & ~rest) for own, tree in zip(strings, self.strings)]
        high = [np.searchsorted(tree, own | rest, "right") for own, tree in zip(strings, self.strings)]
        return np.array(low), np.array(high)

    def ascend(self, strings: np.ndarray, depth: np.ndarray, wanted: int, count: int) -> tuple[np.ndarray, np.ndarray]:
        """Shorten all prefixes of a query together until they lead to enough vectors."""
        depth, low, high = depth.copy(), np.zeros(strings.shape, np.int64), np.zeros(strings.shape, np.int64)
        rows = np.arange(len(depth))
        while len(rows):
            low[:, rows], high[:, rows] = self.runs(strings[:, rows], depth[rows])
            width = (high - low)[:, rows]
            few = (width.sum(0) < wanted) | (width.max(0) < count)      # a tree's run holds different vectors
            rows = rows[few & (depth[rows] > 0)]
            depth[rows] -= 1
        return low, high

    def nearest(self, queries: np.ndarray, count: int, wanted: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Per query, (vectors, cosines) of the ``count`` nearest candidates and all that tie with the last."""
        strings, depth = self.descend(queries)
        low, high = self.ascend(strings, depth, wanted, count)
        out, met = [], np.zeros(len(self.vectors), bool)
        for i, query in enumerate(queries):
            for order, a, b in zip(self.order, low[:, i], high[:, i]):
                met[order[a:b]] = True
            found = np.flatnonzero(met)
            met[found] = False
            out.append(_best(found, self.vectors[found] @ query, count))
        return out

    def audited(self, queries: np.ndarray, count: int) -> list[tuple[np.ndarray, np.ndarray]]:
        """Search all queries with as many candidates as audited ones need for the recall asked for."""
        sample = queries[np.linspace(0, len(queries) - 1, min(AUDITED, len(queries))).astype(int)]
        exact = [set(_best(np.arange(len(self.vectors)), self.vectors @ q, count)[0]) for q in sample]
        wanted, most = FIRST_WANTED, len(self.vectors) * len(self.order)
        while wanted < most:
            found = self.nearest(sample, count, wanted)
            if sum(len(e & set(f)) for e, (f, _) in zip(exact, found)) >= RECALL * sum(map(len, exact)):
                break
            wanted *= 2
        return self.nearest(queries, count, wanted)


def _best(found: np.ndarray, score: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    if len(found) > count:
        kept = score >= np.partition(score, -count)[-count]
        found, score = found[kept], score[kept]
    return found, score


def _unit(column: pa.ChunkedArray) -> np.ndarray:
    """Rows of length 1; a row is scaled by its largest part first, so that squares neither overflow nor vanish."""
    flat = column.combine_chunks().flatten().to_numpy(zero_copy_only=False)
    rows = flat.reshape(len(column), -1)
    rows = rows / np.abs(rows).max(1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _search(count: int):
    def run(vectors: pa.Table, queries: pa.Table) -> pa.Table:
        keys, scores, ids = [], [], []
        if len(vectors) and len(queries):
            own = vectors["ids"].to_pylist()
            found = Forest(_unit(vectors["vector"])).audited(_unit(queries["vector"]), count)
            for key, (rows, cosines) in zip(queries["key"].to_pylist(), found):
                keys += [key] * len(rows)
                scores += cosines.tolist()
                ids += [own[r] for r in rows]
        return pa.table({"key": pa.array(keys, pa.string()), "score": pa.array(scores, pa.float64()),
                         "ids": pa.array(ids, pa.list_(pa.int64()))})
    return run


def _first(rows: DataFrame, by: list, most: int, *key: str) -> DataFrame:
    """The rows with the ``most`` first different values of ``by`` in each key; Spark cuts them before it shuffles."""
    return rows.withColumn("_place", F.dense_rank().over(Window.partitionBy(*key).orderBy(*by))).where(F.col("_place") <= most).drop("_place")


def nearest_vectors(table: DataFrame, is_query: Column, count: int = NEAREST, shard_vectors: int = SHARD_VECTORS) -> DataFrame:
    """(query_id, rank, vec_id, score) of each query's nearest vectors, nearest first.

    ``is_query`` picks the queries among the rows of ``table`` (vec_id, embedding); every other row is
    a candidate.  Equal scores go by smaller vec_id.  A query has fewer rows only if there are fewer
    candidates.  Vectors that are null, empty, zero or hold null or non-finite components take no part, nor
    do rows without vec_id; vectors are compared with those of their own length.  Rows that repeat an
    id and its vector count once.  Other columns are ignored.
    """
    rows = table.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                        F.coalesce(is_query, F.lit(False)).alias("asked")).where("vec_id is not null")
    rows = rows.where(F.exists("vector", lambda x: x != 0) & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    rows = rows.withColumn("key", F.sha2(F.to_binary(F.concat_ws(",", F.col("vector").cast("array<string>")), F.lit("utf-8")), 256))
    asked = rows.where("asked").select("vec_id", "key").distinct().checkpoint()

    # Of equal vectors, only the smallest ids can be among the nearest of any query.
    groups = (_first(rows.drop("asked"), ["vec_id"], count + 1, "key").groupBy("key")
              .agg(F.sort_array(F.collect_set("vec_id")).alias("ids"), F.first("vector").alias("vector"))
              .withColumn("width", F.size("vector")).checkpoint())
    queries = groups.select("key", "vector", "width").join(asked.select("key").distinct(), "key", "left_semi").toDF("key", "vector", "width")
    sizes = groups.groupBy("width").agg(F.ceil(F.count("*") / shard_vectors).alias("shards"))
    parts = queries.groupBy("width").agg(F.ceil(F.count("*") / SHARD_QUERIES).alias("parts"))
    sizes = F.broadcast(sizes.join(parts, "width").checkpoint())      # one row per length of vectors

    def dealt(side: DataFrame, shard: Column, part: Column) -> DataFrame:
        return side.join(sizes, "width").withColumn("shard", shard).withColumn("part", part).drop("shards", "parts")

    def share(of: str) -> Column:
        return F.pmod(F.xxhash64("key"), of)

    def every(of: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(of) - 1))

    by = ["width", "shard", "part"]
    found = (dealt(groups, share("shards"), every("parts")).groupBy(*by)
             .cogroup(dealt(queries, every("shards"), share("parts")).groupBy(*by)).applyInArrow(_search(count + 1), FOUND))
    found = found.select("key", (-F.col("score")).alias("far"), F.explode("ids").alias("vec_id"))
    near = (_first(found, ["far", "vec_id"], count + 1, "key").groupBy("key")
            .agg(F.sort_array(F.collect_list(F.struct("far", "vec_id"))).alias("near")).checkpoint())
    others = F.slice(F.filter("near", lambda x: x["vec_id"] != F.col("query_id")), 1, count)
    return (join_by_size(asked.withColumnRenamed("vec_id", "query_id"), near, "key", "inner")
            .select("query_id", F.posexplode(others).alias("rank", "one"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("one.vec_id").alias("vec_id"), (-F.col("one.far")).alias("score")))


def search_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five nearest vectors of every fiftieth vector, among all."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % QUERY_STEP == 0)
