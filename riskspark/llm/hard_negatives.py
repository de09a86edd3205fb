"""Hard negatives: rows of another label that score almost as high as an anchor's positives.

Anchors and candidates are dealt into tiles, and each pair of tiles is one
group: its matrix of scores is an integer product by Strassen's method, seven
half-size products in place of eight, with odd sides padded with zeros. From
each tile an anchor keeps a short heap of its best positives; merged, they fix
the window of scores that its negatives must lie in, and a second pass keeps a
short heap for each window. No task holds more than two tiles, whatever the
size of a label.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import small_batches, stored

#: Rows of a tile, and anchors of it that are scored together.
TILE_ROWS, STRIP_ROWS = 16384, 512

#: Matrices with a side of this length or less are multiplied directly.
DIRECT_SIDE = 32


def _direct(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """An exact product; doubles give it while every sum stays below 2**53."""
    largest = [float(np.abs(x.astype(np.float64)).max(initial=0)) for x in (a, b)]
    if largest[0] * largest[1] * a.shape[1] < 2.0**52:
        return (a.astype(np.float64) @ b.astype(np.float64)).astype(np.int64)
    return a @ b


def _even(x: np.ndarray) -> np.ndarray:
    return np.pad(x, [(0, side % 2) for side in x.shape]) if any(side % 2 for side in x.shape) else x


def strassen(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The product of two int64 matrices by Strassen's recursion.

    Sums wrap at 64 bits like all int64 arithmetic, so the result is exact
    whenever it fits, whatever the sums on the way.
    """
    rows, columns = a.shape[0], b.shape[1]
    if min(rows, columns, a.shape[1]) <= DIRECT_SIDE:
        return _direct(a, b)
    a, b = _even(a), _even(b)
    m, k, n = a.shape[0] // 2, a.shape[1] // 2, b.shape[1] // 2
    a11, a12, a21, a22 = a[:m, :k], a[:m, k:], a[m:, :k], a[m:, k:]
    b11, b12, b21, b22 = b[:k, :n], b[:k, n:], b[k:, :n], b[k:, n:]
    out = np.zeros((2 * m, 2 * n), np.int64)
    c11, c12, c21, c22 = out[:m, :n], out[:m, n:], out[m:, :n], out[m:, n:]
    p = strassen(a11 + a22, b11 + b22)
    c11 += p
    c22 += p
    p = strassen(a21 + a22, b11)
    c21 += p
    c22 -= p
    p = strassen(a11, b12 - b22)
    c12 += p
    c22 += p
    p = strassen(a22, b21 - b11)
    c11 += p
    c21 += p
    p = strassen(a11 + a12, b22)
    c11 -= p
    c12 += p
    c22 += strassen(a21 - a11, b11 + b12)
    c11 += strassen(a12 - a22, b21 + b22)
    return out[:rows, :columns]


def _best(scores: np.ndarray, allowed: np.ndarray, k: int) -> np.ndarray:
    """Where the ``k`` highest allowed scores lie, highest first, ties in order of place."""
    at = np.flatnonzero(allowed)
    if len(at) > k:
        last = np.partition(scores[at], len(at) - k)[len(at) - k]
        above = at[scores[at] > last]
        at = np.concatenate([above, at[scores[at] == last][: k - len(above)]])
    return at[np.lexsort((at, -scores[at]))]


def _strips(anchors: pd.DataFrame, tile: pd.DataFrame) -> Iterator[tuple]:
    """Every anchor, its scores with the tile, and the tile's ids and labels, by id."""
    if not len(anchors) or not len(tile):
        return
    tile = tile.sort_values("vec_id")
    ids, labels = tile["vec_id"].to_numpy(), tile["label"].to_numpy()
    vectors = np.stack(tile["vector"].to_numpy()).astype(np.int64).T
    for at in range(0, len(anchors), STRIP_ROWS):
        strip = anchors.iloc[at : at + STRIP_ROWS]
        scores = strassen(np.stack(strip["vector"].to_numpy()).astype(np.int64), vectors)
        for anchor, row in zip(strip.itertuples(), scores):
            yield anchor, row, ids, labels


def _table(rows: list[tuple], names: list[str]) -> pd.DataFrame:
    return pd.DataFrame(rows, columns=names, dtype="int64")


def _positives(anchors: pd.DataFrame, tile: pd.DataFrame, k: int) -> pd.DataFrame:
    rows = []
    for anchor, scores, ids, labels in _strips(anchors, tile):
        best = _best(scores, (labels == anchor.label) & (ids != anchor.vec_id), k)
        rows += [(anchor.vec_id, ids[i], scores[i]) for i in best]
    return _table(rows, ["anchor_id", "positive_id", "positive_score"])


def _negatives(anchors: pd.DataFrame, tile: pd.DataFrame, k: int, window: tuple[int, int]) -> pd.DataFrame:
    rows = []
    for anchor, scores, ids, labels in _strips(anchors, tile):
        other = labels != anchor.label
        for positive in {int(x) for x in anchor.positive_scores}:
            # Whole numbers of any size: 100 times a score may not fit 64 bits.
            low, high = -(-window[0] * positive // 100), window[1] * positive // 100
            if low <= high:
                best = _best(scores, other & (scores >= low) & (scores <= high), k)
                rows += [(anchor.vec_id, positive, ids[i], scores[i]) for i in best]
    return _table(rows, ["anchor_id", "positive_score", "negative_id", "negative_score"])


def _tile_of(column: str, tiles: int) -> Column:
    return F.pmod(F.xxhash64(column), F.lit(tiles)).cast("int")


def _tiles(df: DataFrame) -> int:
    return df.count() // TILE_ROWS + 1


def _every(tiles: int) -> Column:
    return F.explode(F.sequence(F.lit(0), F.lit(tiles - 1)))


def hard_negatives(
    vectors: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window: tuple[int, int] = (50, 95),
    scale: int = 256,
) -> DataFrame:
    """For each anchor and each of its best positives, the best negatives in the positive's window.

    ``vectors`` has ``vec_id``, ``label`` and ``embedding``; ``anchors`` has the
    ``vec_id`` of the rows that are anchors. Components count as
    ``floor(scale * x)`` and a score is the inner product; the highest come first,
    ties by the smaller vec_id. Positives are an anchor's ``positives`` best other
    rows of its label. Negatives have another label and a score from ``window[0]``
    to ``window[1]`` percent of the positive's, so a positive that scores below 0
    has none. Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1),
    ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows without an id, a label or components, or with a null or non-finite
    component, take no part; of rows that repeat a vec_id one takes part, that of
    the lowest label and vector. Vectors of different lengths aren't compared.
    Scores beyond 64 bits are not supported.
    """
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = small_batches(vectors).where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (F.size(x) > 0) & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), F.transform(x, lambda v: F.floor(v * scale)).alias("vector")
    )
    rows = rows.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row"))
    rows = stored(rows.select("vec_id", "row.label", "row.vector", F.size("row.vector").alias("dims")), "vectors")
    chosen = anchors.select(F.col("vec_id").cast("long")).distinct()
    anchored = stored(rows.join(chosen, "vec_id", "left_semi"), "anchors")
    tiles, blocks = _tiles(rows), _tiles(anchored)
    key = ["dims", "block", "tile"]
    candidates = rows.withColumn("tile", _tile_of("vec_id", tiles)).withColumn("block", _every(blocks)).groupBy(*key)

    def against_all(frame: DataFrame):
        return frame.withColumn("block", _tile_of("vec_id", blocks)).withColumn("tile", _every(tiles)).groupBy(*key)

    near = against_all(anchored).cogroup(candidates).applyInPandas(
        lambda a, tile: _positives(a, tile, positives), "anchor_id long, positive_id long, positive_score long"
    )
    near = stored(
        near.selectExpr("*", "row_number() over (partition by anchor_id order by positive_score desc, positive_id) as place")
        .where(F.col("place") <= positives).drop("place"),
        "positives",
    )
    scores = near.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_set("positive_score").alias("positive_scores"))
    far = against_all(anchored.join(scores, "vec_id")).cogroup(candidates).applyInPandas(
        lambda a, tile: _negatives(a, tile, negatives, window),
        "anchor_id long, positive_score long, negative_id long, negative_score long",
    )
    order = "partition by anchor_id, positive_score order by negative_score desc, negative_id"
    far = far.selectExpr("*", f"row_number() over ({order}) as rank").where(F.col("rank") <= negatives)
    return near.join(far, ["anchor_id", "positive_score"]).select(
        "anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"
    )
