"""Exact top-k inner products by KD-trees, one per shard of vectors.

A shard's vectors are split at the median of their widest dimension down to
small leaves, and every node keeps the tight box around its vectors. The
largest product a box allows bounds all vectors in it, so a search opens boxes
from the most to the least promising and ends when none can beat the kth score.
Each query first searches its own shard; the kth score found there goes with it
to the other shards.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import stored

SHARD_VECTORS, LEAF_VECTORS, BLOCK_QUERIES = 8192, 128, 512


class BoxTree:
    """A KD-tree over integer vectors, kept in plain arrays."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order, self.spans, self.children = np.argsort(ids, kind="stable"), [], []
        todo = [(0, len(ids), -1)]
        while todo:
            start, stop, parent = todo.pop()
            node = len(self.spans)
            self.spans.append((start, stop))
            self.children.append([])
            if parent >= 0:
                self.children[parent].append(node)
            if stop - start > LEAF_VECTORS:
                part = order[start:stop]
                widest = int(np.argmax(np.ptp(vectors[part], axis=0)))
                middle = (stop - start) // 2
                order[start:stop] = part[np.argsort(vectors[part, widest], kind="stable")]
                todo += [(start, start + middle, node), (start + middle, stop, node)]
        self.ids, self.vectors = ids[order], vectors[order]
        self.low = np.array([self.vectors[a:b].min(axis=0) for a, b in self.spans])
        self.high = np.array([self.vectors[a:b].max(axis=0) for a, b in self.spans])
        self.least_id = [int(self.ids[a:b].min()) for a, b in self.spans]

    def search(self, own: np.ndarray, queries: np.ndarray, k: int, beat: list) -> list[list[tuple[int, int]]]:
        """Per query its best ``(-score, id)``, in order, of those before ``beat`` (None: all)."""
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        return [self._best(*x, k) for x in zip(own, queries, bounds, beat)]

    def _best(self, own, query, bounds, beat, k) -> list[tuple[int, int]]:
        best: list[tuple[int, int]] = []
        heap = [(-bounds[0], self.least_id[0], 0)]
        while heap:
            nearest, least_id, node = heapq.heappop(heap)
            last = best[-1] if len(best) == k else beat
            if last is not None and (int(nearest), least_id) > last:
                if nearest > last[0]:
                    break
                continue
            for child in self.children[node]:
                heapq.heappush(heap, (-bounds[child], self.least_id[child], child))
            if not self.children[node]:
                a, b = self.spans[node]
                scores = self.vectors[a:b] @ query
                near = np.flatnonzero((self.ids[a:b] != own) & (scores >= (-np.inf if last is None else -last[0])))
                found = [(-int(s), int(i)) for s, i in zip(scores[near], self.ids[a:b][near])]
                best = sorted(best + [x for x in found if beat is None or x < beat])[:k]
        return best


def _matrix(vectors: pd.Series) -> np.ndarray:
    """Vectors as rows; doubles hold every product exactly unless components are huge."""
    whole = np.stack(vectors.to_numpy()).astype(np.int64)
    largest = float(np.abs(whole.astype(np.float64)).max(initial=0))
    return whole.astype(np.float64) if largest**2 * whole.shape[1] < 2**50 else whole.astype(object)


def _search(queries: pd.DataFrame, shard: pd.DataFrame, k: int) -> pd.DataFrame:
    names = ["query_id", "vec_id", "score"]
    if not len(queries) or not len(shard):
        return pd.DataFrame({name: pd.Series(dtype="int64") for name in names})
    shard = shard.drop_duplicates("vec_id")
    tree = BoxTree(shard["vec_id"].to_numpy(), _matrix(shard["vector"]))
    beat = [None if pd.isna(s) else (-int(s), int(i)) for s, i in zip(queries["kth_score"], queries["kth_id"])]
    own = queries["query_id"].to_numpy()
    best = tree.search(own, _matrix(queries["vector"]), k, beat)
    return pd.DataFrame([(int(q), i, -s) for q, found in zip(own, best) for s, i in found], columns=names).astype("int64")


def top_products(vectors: DataFrame, queries: DataFrame, k: int = 10, scale: int = 1024) -> DataFrame:
    """The ``k`` largest inner products of every query with the other vectors.

    Both tables have ``vec_id`` and ``embedding``. Components count as
    ``floor(scale * x)``. Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and
    ``score``; ties go to the smaller vec_id. A query never finds its own vec_id.
    Rows without an id, without components, or with a null or non-finite component
    take no part; of rows that repeat a vec_id one takes part. Vectors of another
    length than the query's aren't compared with it.
    """

    def whole(df: DataFrame) -> DataFrame:
        x = F.col("embedding").cast("array<double>")
        finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
        return df.where(F.col("vec_id").isNotNull() & (F.size(x) > 0) & finite).select(
            F.col("vec_id").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector"), F.size(x).alias("dims")
        )

    vectors, queries = whole(vectors), whole(queries)
    shards = vectors.count() // SHARD_VECTORS + 1
    blocks = queries.count() // BLOCK_QUERIES + 1
    home = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    vectors = stored(vectors.withColumn("shard", home), "vectors")
    queries = (
        queries.groupBy(F.col("vec_id").alias("query_id"), "dims").agg(F.min("vector").alias("vector"))
        .withColumn("home", F.pmod(F.xxhash64("query_id"), F.lit(shards)).cast("int"))
        .withColumn("block", F.pmod(F.xxhash64("query_id", F.lit("block")), F.lit(blocks)).cast("int"))
    )
    result = "query_id long, vec_id long, score long"
    unknown = F.lit(None).cast("long")
    key = ["dims", "shard"]
    first = queries.select("*", F.col("home").alias("shard"), unknown.alias("kth_score"), unknown.alias("kth_id"))
    near = first.groupBy(*key).cogroup(vectors.groupBy(*key)).applyInPandas(lambda q, v: _search(q, v, k), result)
    near = stored(near, "nearest-at-home")

    # The last of k found at home is what vectors elsewhere must beat.
    last = near.groupBy("query_id").agg(F.count("*").alias("n"), F.max(F.struct(-F.col("score"), "vec_id")).alias("last"))
    last = last.where(F.col("n") == k).select("query_id", (-F.col("last.col1")).alias("kth_score"), F.col("last.vec_id").alias("kth_id"))
    away = (
        queries.join(last, "query_id", "left")
        .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)))).where("shard != home")
    )
    key = ["dims", "shard", "block"]
    spread = vectors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    far = away.groupBy(*key).cogroup(spread.groupBy(*key)).applyInPandas(lambda q, v: _search(q, v, k), result)
    return near.unionByName(far).selectExpr(
        "query_id", "row_number() over (partition by query_id order by score desc, vec_id) as rank", "vec_id", "score"
    ).where(F.col("rank") <= k)
