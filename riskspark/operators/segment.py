"""Standardisation and k-means segmentation of customers as DataFrame jobs.

K-means is Lloyd's algorithm written with the DataFrame API:

* points stay distributed; each round is one ``groupBy(nearest centre)``
  aggregate whose k result rows (sums and counts) are the only data that
  reaches the driver;
* centres travel back into the plan as literals, so the nearest-centre
  expression is a plain projection inside whole-stage code generation and the
  plan does not grow round after round;
* standardised points are first counted on a grid of bounded size, and fitted
  there; the rounds over all points only finish that fit. Other points start with
  k-means++ (Arthur and Vassilvitskii, 2007) with a keyed hash in place of a
  random generator: each pick is a weighted sample taken as the minimum of
  ``-ln(u) / w`` (Efraimidis and Spirakis), a distributed top-1. So the result
  does not depend on partitioning.

Rounds run until the centres stop moving, so the result is a converged
partition: every point is nearest its own cluster's mean.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import zscore
from riskspark.session import checkpoint_dir


@dataclass(frozen=True)
class Standardizer:
    """Population mean and deviation of each feature, fitted on a DataFrame."""

    columns: tuple[str, ...]
    means: tuple[float, ...]
    stds: tuple[float, ...]
    count: int

    def transform(self, df: DataFrame, names: list[str] | None = None) -> DataFrame:
        names = names or [f"z_{c}" for c in self.columns]
        return df.withColumns(
            {n: zscore(c, m, s) for n, c, m, s in zip(names, self.columns, self.means, self.stds)}
        )


def fit_standardizer(df: DataFrame, columns: list[str]) -> Standardizer:
    """Population mean and deviation of each column in one aggregate."""
    aggs = [F.count(F.lit(1)).alias("_n")]
    for c in columns:
        aggs += [F.avg(c).alias(f"_m_{c}"), F.stddev_pop(c).alias(f"_s_{c}")]
    row = df.agg(*aggs).collect()[0]
    means = tuple(float(row[f"_m_{c}"]) if row[f"_m_{c}"] is not None else 0.0 for c in columns)
    stds = tuple(float(row[f"_s_{c}"]) if row[f"_s_{c}"] is not None else 0.0 for c in columns)
    return Standardizer(tuple(columns), means, stds, int(row["_n"]))


def _double(x: float) -> str:
    """An exact SQL double literal (Python's repr round-trips every double)."""
    return f"{float(x)!r}D"


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _distance_sql(features: list[str], centre) -> str:
    terms = [f"({_quote(f)} - {_double(c)}) * ({_quote(f)} - {_double(c)})" for f, c in zip(features, centre)]
    return "(" + " + ".join(terms) + ")"


def _min_distance_sql(features: list[str], centres) -> str:
    dists = [_distance_sql(features, c) for c in centres]
    return dists[0] if len(dists) == 1 else "least(" + ", ".join(dists) + ")"


def _nearest_sql(features: list[str], centres) -> str:
    if len(centres) == 1:
        return "0"
    best = _min_distance_sql(features, centres)
    dists = [_distance_sql(features, c) for c in centres]
    cases = " ".join(f"WHEN {d} = {best} THEN {j}" for j, d in enumerate(dists[:-1]))
    return f"CAST(CASE {cases} ELSE {len(dists) - 1} END AS INT)"


# Expressions are built as SQL text: one parse instead of one remote call per
# operator node, which matters because a fit builds new ones every round.
def squared_distance(features: list[str], centre) -> Column:
    return F.expr(_distance_sql(features, centre))


def min_distance(features: list[str], centres) -> Column:
    """Squared distance to the nearest of the centres."""
    return F.expr(_min_distance_sql(features, centres))


def nearest_centre(features: list[str], centres) -> Column:
    """Index of the nearest centre, the lowest index winning a tie."""
    return F.expr(_nearest_sql(features, centres))


def hashed_uniform(seed: int, draw: int, id_col: str) -> Column:
    """A uniform number in (0, 1) from the seed, the draw number and the row id."""
    digest = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(str(draw)), F.col(id_col).cast("string")))
    as_int = F.conv(F.substring(digest, 1, 8), 16, 10).cast("double")
    return (as_int + F.lit(0.5)) / F.lit(float(2**32))


@dataclass(frozen=True)
class KMeansModel:
    features: tuple[str, ...]
    centres: tuple[tuple[float, ...], ...]
    rounds: int

    def assign(self, df: DataFrame, name: str = "Cluster") -> DataFrame:
        return df.withColumn(name, nearest_centre(list(self.features), self.centres))


def _seed_centres(points: DataFrame, features: list[str], id_col: str, k: int, seed: int):
    centres: list[tuple[float, ...]] = []
    for j in range(k):
        if centres:
            weight = min_distance(features, centres)
        else:
            weight = F.lit(1.0)
        key = -F.log(hashed_uniform(seed, j, id_col)) / weight
        pick = (
            points.select(id_col, *features, weight.alias("_w"), key.alias("_key"))
            .where(F.col("_w") > 0)
            .orderBy(F.col("_key").asc(), F.col(id_col).asc())
            .limit(1)
            .collect()
        )
        if not pick:
            break
        centres.append(tuple(float(pick[0][f]) for f in features))
    return centres


def _farthest_point(points: DataFrame, features: list[str], id_col: str, centres, taken):
    """The point farthest from its nearest centre, for re-seeding an empty cluster."""
    dist = min_distance(features, centres)
    rows = (
        points.select(id_col, *features, dist.alias("_d"))
        .where(F.col("_d") > 0)
        .orderBy(F.col("_d").desc(), F.col(id_col).asc())
        .limit(len(taken) + 1)
        .collect()
    )
    for r in rows:
        cand = tuple(float(r[f]) for f in features)
        if cand not in taken:
            return cand
    return None


def _cluster_sums(points: DataFrame, features: list[str], centres) -> list[tuple[int, tuple[float, ...]]]:
    """Members and per-feature sums of each cluster, from one global aggregate.

    The nearest centre is computed once per row; the k x (d + 1) conditional
    sums need no shuffle by cluster, only one partial row per partition.
    """
    k = len(centres)
    tagged = points.selectExpr(f"{_nearest_sql(features, centres)} AS _c", *[_quote(f) for f in features])
    aggs = []
    for j in range(k):
        aggs.append(f"count(CASE WHEN _c = {j} THEN 1 END) AS _n{j}")
        aggs += [f"sum(CASE WHEN _c = {j} THEN {_quote(f)} END) AS _s{j}_{i}" for i, f in enumerate(features)]
    row = tagged.selectExpr(*aggs).collect()[0]
    return [
        (int(row[f"_n{j}"]), tuple(float(row[f"_s{j}_{i}"] or 0.0) for i in range(len(features))))
        for j in range(k)
    ]


def fit_kmeans(
    points: DataFrame,
    features: list[str],
    k: int,
    seed: int = 42,
    id_col: str = "CustomerId",
    max_rounds: int = 1000,
    tolerance: float = 1e-14,
    n: int | None = None,
    start: list[tuple[float, ...]] | None = None,
) -> KMeansModel:
    """Fit k-means on the given feature columns (already scaled as wanted).

    ``points`` should be materialised (it is scanned once per round); rows with
    a null feature must be filtered out by the caller. Fails with fewer than
    ``k`` points. The start is k-means++ over all points, or the centres in
    ``start``. Rounds run until the partition is stable; if it still moves after
    ``max_rounds`` the fit fails. ``n`` is the number of points when the caller
    already knows it (saves a count).
    """
    if n is None:
        n = points.count()
    if n < k:
        raise ValueError(f"k-means needs at least k={k} points, got {n}")
    centres = start or _seed_centres(points, features, id_col, k, seed)
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        sums = _cluster_sums(points, features, centres)
        new_centres = [
            None if n == 0 else tuple(total / n for total in totals) for n, totals in sums
        ]
        if any(c is None for c in new_centres):
            kept = [c if c is not None else centres[j] for j, c in enumerate(new_centres)]
            for j, c in enumerate(new_centres):
                if c is None:
                    far = _farthest_point(points, features, id_col, kept, set(kept))
                    if far is not None:
                        kept[j] = far
            centres = kept
            continue
        shift = sum(sum((a - b) ** 2 for a, b in zip(o, c)) for o, c in zip(centres, new_centres))
        centres = new_centres
        if shift <= tolerance:
            return KMeansModel(tuple(features), tuple(tuple(c) for c in centres), rounds)
    raise RuntimeError(f"k-means still moves after {max_rounds} rounds")


#: Cells of the grid that standardised points are counted on; points beyond REACH count as lying there.
CELL, REACH = 0.125, 6.0


def grid_counts(points: DataFrame, features: list[str]) -> np.ndarray:
    """Mean point and number of points of each grid cell, a row each, in a fixed order.

    Three features have at most 97 cells each, whatever the number of points.
    """
    held = {f: F.greatest(F.lit(-REACH), F.least(F.lit(REACH), F.col(f))) for f in features}
    cells = [F.round(c / CELL).cast("int").alias(f"_cell_{f}") for f, c in held.items()]
    # Rounded, since a mean's last digits depend on the order of its sum.
    means = [F.round(F.avg(c), 6).alias(f) for f, c in held.items()]
    rows = points.groupBy(*cells).agg(*means, F.count(F.lit(1)).cast("double").alias("_n")).drop(*(f"_cell_{f}" for f in features))
    found = np.array([tuple(r) for r in rows.collect()]).reshape(-1, len(features) + 1)
    return found[np.lexsort(found.T)]


def fit_grid(grid: np.ndarray, k: int, seed: int = 42, tries: int = 12) -> list[tuple[float, ...]] | None:
    """Centres of the best of several weighted k-means fits to :func:`grid_counts`; None with fewer than ``k`` cells."""
    places, weights = grid[:, :-1], grid[:, -1]
    if len(places) < k:
        return None
    rng, best = np.random.default_rng(seed), (math.inf, [])
    for _ in range(tries):
        centres = places[rng.choice(len(places), p=weights / weights.sum())][None]
        while len(centres) < k:
            far = weights * ((places[:, None] - centres) ** 2).sum(axis=2).min(axis=1)
            centres = np.vstack([centres, places[rng.choice(len(places), p=far / far.sum())]])
        for _ in range(300):
            distances = ((places[:, None] - centres) ** 2).sum(axis=2)
            member = np.eye(k)[distances.argmin(axis=1)] * weights[:, None]
            if not member.sum(axis=0).all():
                break
            moved = member.T @ places / member.sum(axis=0)[:, None]
            still = np.allclose(moved, centres, rtol=0, atol=1e-9)
            centres = moved
            if still:
                break
        # Tries often end in the same clusters: rounded and in order, these also get the same numbers.
        best = min(best, (round(float(weights @ distances.min(axis=1)), 6), sorted(tuple(c) for c in centres.round(6).tolist())))
    return best[1]


def fit_kmeans_mllib(
    points: DataFrame, features: list[str], k: int, seed: int = 42, id_col: str = "CustomerId"
) -> KMeansModel:
    """Fit with Spark MLlib's ``KMeans`` (k-means|| start), for large k or many features.

    MLlib's start is random and its result can depend on partitioning, so this
    engine trades the reproducible partition of :func:`fit_kmeans` for MLlib's
    scalable start. The rounds of :func:`fit_kmeans` finish its centres, so the
    partition is converged here too.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler

    n = points.count()
    if n < k:
        raise ValueError(f"k-means needs at least k={k} points, got {n}")
    vectors = VectorAssembler(inputCols=list(features), outputCol="_v").transform(points.select(*features))
    fitted = KMeans(
        featuresCol="_v", k=k, seed=seed, initMode="k-means||"
    ).fit(vectors)
    centres = [tuple(float(v) for v in c) for c in fitted.clusterCenters()]
    return fit_kmeans(points, features, k, seed, id_col, n=n, start=centres if len(centres) == k else None)


ENGINES = ("lloyd", "mllib")
RFM_FEATURES = ["Recency", "LogFrequency", "LogMonetary"]
Z_FEATURES = ["z_recency", "z_log_frequency", "z_log_monetary"]


def rfm_standardized(rfm: DataFrame) -> tuple[DataFrame, Standardizer]:
    """Customers with a Recency, their log features and population z-scores."""
    fitted = rfm.where(F.col("Recency").isNotNull()).withColumns(
        {
            "LogFrequency": F.log1p(F.col("Frequency").cast("double")),
            "LogMonetary": F.log1p(F.col("Monetary")),
        }
    )
    scaler = fit_standardizer(fitted, RFM_FEATURES)
    return scaler.transform(fitted, Z_FEATURES), scaler


@dataclass(frozen=True)
class Segmentation:
    model: KMeansModel
    scaler: Standardizer

    def assign(self, rfm: DataFrame, name: str = "Cluster") -> DataFrame:
        """Cluster of every customer with a Recency; null for the others."""
        logs = rfm.withColumns(
            {
                "LogFrequency": F.log1p(F.col("Frequency").cast("double")),
                "LogMonetary": F.log1p(F.col("Monetary")),
            }
        )
        scored = self.scaler.transform(logs, Z_FEATURES)
        cluster = nearest_centre(Z_FEATURES, self.model.centres)
        return scored.withColumn(
            name, F.when(F.col("Recency").isNotNull(), cluster)
        ).drop("LogFrequency", "LogMonetary", *Z_FEATURES)


def segment_rfm(
    rfm: DataFrame, k: int = 3, seed: int = 42, id_col: str = "CustomerId", engine: str = "lloyd"
) -> Segmentation:
    """Fit the RFM segmentation: z-scored Recency, ln(1+F), ln(1+M), then k-means.

    ``rfm`` should be materialised by the caller; the fitted points are
    checkpointed here because every round scans them. ``engine="lloyd"`` (the
    default) is the reproducible fit of :func:`fit_kmeans`; ``engine="mllib"``
    uses :func:`fit_kmeans_mllib`.
    """
    if engine not in ENGINES:
        raise ValueError(f"unknown k-means engine {engine!r}; choose one of {ENGINES}")
    z, scaler = rfm_standardized(rfm)
    if scaler.count < k:
        raise ValueError(
            f"{scaler.count} customers have a Recency; at least k={k} are needed to form {k} clusters"
        )
    checkpoint_dir(rfm.sparkSession)
    # Every round scans the points, in the partitions that the customers came in.
    points = z.select(id_col, *Z_FEATURES).checkpoint(eager=True)
    if engine == "mllib":
        model = fit_kmeans_mllib(points, Z_FEATURES, k, seed, id_col)
    else:
        start = fit_grid(grid_counts(points, Z_FEATURES), k, seed)
        model = fit_kmeans(points, Z_FEATURES, k, seed, id_col, n=scaler.count, start=start)
    return Segmentation(model, scaler)


SEGMENT_COUNT_SCHEMA = (
    "clusters int, Cluster int, customers long, z_recency double, z_log_frequency double, z_log_monetary double, "
    "within_ss double, silhouette double, chosen boolean"
)


def compare_segment_counts(rfm: DataFrame, counts=range(2, 11), seed: int = 42, id_col: str = "CustomerId") -> DataFrame:
    """Segmentations of the same customers into each number of clusters in ``counts``.

    Returns a row per number and cluster: its size and mean point and, for the
    whole segmentation, ``within_ss`` (sum of squared distances to the cluster
    means), ``silhouette`` (over squared distances, from sums per cluster) and
    ``chosen`` for the number with the greatest silhouette, the lowest of equals.
    Numbers above that of distinct points are left out.
    """
    from pyspark.ml.evaluation import ClusteringEvaluator
    from pyspark.ml.feature import VectorAssembler

    z, scaler = rfm_standardized(rfm)
    checkpoint_dir(rfm.sparkSession)
    points = VectorAssembler(inputCols=Z_FEATURES, outputCol="point").transform(z.select(id_col, *Z_FEATURES)).checkpoint()
    distinct = points.select(*Z_FEATURES).distinct().limit(max(counts)).count()
    grid = grid_counts(points, Z_FEATURES)
    silhouette = ClusteringEvaluator(featuresCol="point", predictionCol="Cluster", distanceMeasure="squaredEuclidean")
    found = []
    for k in (k for k in counts if k <= distinct):
        model = fit_kmeans(points, Z_FEATURES, k, seed, id_col, n=scaler.count, start=fit_grid(grid, k, seed))
        clustered = model.assign(points)
        spread = sum((F.var_pop(f) for f in Z_FEATURES), F.lit(0.0)) * F.count(F.lit(1))
        clusters = clustered.groupBy("Cluster").agg(F.count(F.lit(1)), *[F.avg(f) for f in Z_FEATURES], spread).collect()
        found.append((k, clusters, sum(c[-1] for c in clusters), float(silhouette.evaluate(clustered))))
    best = max(found, key=lambda f: (f[3], -f[0]), default=(None,))[0]
    rows = [(k, *tuple(c)[:-1], within, score, k == best) for k, clusters, within, score in found for c in clusters]
    return rfm.sparkSession.createDataFrame(rows, SEGMENT_COUNT_SCHEMA)
