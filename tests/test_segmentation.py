"""Scaling, k-means and the cluster risk score."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from riskspark.operators.risk import pick_high_risk_cluster, score_clusters
from riskspark.operators.segment import (
    compare_segment_counts,
    fit_grid,
    fit_kmeans,
    fit_kmeans_mllib,
    fit_standardizer,
    nearest_centre,
    segment_rfm,
)
from riskspark.plans.jobs import _rfm_table
from riskspark.plans.risk_table import label_customers


def test_standardizer_population_deviation(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,)], "x double")
    s = fit_standardizer(df, ["x"])
    got = [r["z_x"] for r in s.transform(df).orderBy("x").collect()]
    assert got == pytest.approx([-1.224745, 0.0, 1.224745], abs=1e-6)


def test_standardizer_constant_column_is_zero(spark):
    df = spark.createDataFrame([(7.0,), (7.0,), (7.0,)], "x double")
    s = fit_standardizer(df, ["x"])
    assert [r["z_x"] for r in s.transform(df).collect()] == [0.0, 0.0, 0.0]


@pytest.mark.parametrize("partitions", [1, 7])
def test_kmeans_finds_tight_groups(spark, partitions):
    pts = []
    for g, (cx, cy) in enumerate([(0, 0), (100, 0), (0, 100)]):
        for i in range(10):
            pts.append((f"g{g}-{i}", cx + (i % 3) * 0.1, cy + (i % 2) * 0.1, g))
    df = spark.createDataFrame(pts, "id string, x double, y double, g int").repartition(partitions)
    model = fit_kmeans(df, ["x", "y"], 3, seed=42, id_col="id")
    together = fit_kmeans(df.coalesce(1), ["x", "y"], 3, seed=42, id_col="id")
    assert sum(model.centres, ()) == pytest.approx(sum(together.centres, ()))
    got = model.assign(df).groupBy("g").agg(F.countDistinct("Cluster").alias("n"), F.min("Cluster").alias("c"))
    rows = got.collect()
    assert all(r["n"] == 1 for r in rows)
    assert len({r["c"] for r in rows}) == 3


def test_kmeans_fails_if_it_has_not_converged(spark):
    df = spark.range(500).selectExpr("cast(id AS string) id", "cast(hash(id) % 1000 AS double) x", "cast(hash(id, 1) % 1000 AS double) y")
    with pytest.raises(RuntimeError, match="still moves after 2 rounds"):
        fit_kmeans(df, ["x", "y"], 5, id_col="id", max_rounds=2)


def test_kmeans_needs_k_points(spark):
    df = spark.createDataFrame([("a", 1.0), ("b", 2.0)], "id string, x double")
    with pytest.raises(ValueError, match="at least k=3"):
        fit_kmeans(df, ["x"], 3, id_col="id")


def test_nearest_centre_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([(1.0,)], "x double")
    row = df.select(nearest_centre(["x"], [(0.0,), (2.0,)]).alias("c")).collect()[0]
    assert row["c"] == 0


CASES = [
    ([(60, 2, 100), (20, 10, 1000), (2, 50, 9000)], [-1, -2, -3], 0, [1, -2, -5], 0),
    ([(60, 2, 500), (20, 50, 9000), (2, 10, 100)], [-2, -4, 0], 2, [0, -4, -2], 0),
    ([(2, 10, 1000), (60, 2, 100), (20, 50, 9000)], [-1, -1, -4], 0, [-3, 1, -4], 1),
    ([(10, 5, 100), (10, 5, 200), (1, 9, 300)], [-1, -2, -3], 0, [0, -1, -5], 0),
]


@pytest.mark.parametrize("means,written,pick_w,diseng,pick_d", CASES)
def test_cluster_scores(spark, means, written, pick_w, diseng, pick_d):
    prof = spark.createDataFrame(
        [(i, float(r), float(f), float(m)) for i, (r, f, m) in enumerate(means)],
        "Cluster int, Recency double, Frequency double, Monetary double",
    )
    rows = score_clusters(prof).orderBy("Cluster").collect()
    assert [r["score_as_written"] for r in rows] == written
    assert [r["score_disengaged"] for r in rows] == diseng
    assert [r["high_risk_as_written"] for r in rows] == [i == pick_w for i in range(3)]
    assert pick_high_risk_cluster(prof, "as_written") == pick_w
    assert pick_high_risk_cluster(prof, "disengaged") == pick_d


def test_average_rank_ties(spark):
    prof = spark.createDataFrame(
        [(0, 1.0, 1.0, 1.0), (1, 1.0, 2.0, 2.0), (2, 5.0, 3.0, 3.0)],
        "Cluster int, Recency double, Frequency double, Monetary double",
    )
    rows = score_clusters(prof).orderBy("Cluster").collect()
    assert [r["rank_recency_asc"] for r in rows] == [1.5, 1.5, 3.0]


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    rfm = _rfm_table(spark, sf001)
    return rfm, label_customers(rfm, k=3, seed=42)


def test_segmentation_is_converged_and_complete(spark, labelled):
    rfm, lab = labelled
    seg = lab.segmentation
    pts = seg.scaler.transform(
        rfm.where(F.col("Recency").isNotNull()).withColumns(
            {"LogFrequency": F.log1p(F.col("Frequency").cast("double")), "LogMonetary": F.log1p("Monetary")}
        ),
        ["a", "b", "c"],
    )
    clustered = pts.withColumn("Cluster", nearest_centre(["a", "b", "c"], seg.model.centres))
    means = {
        r["Cluster"]: (r["a"], r["b"], r["c"])
        for r in clustered.groupBy("Cluster").agg(F.avg("a").alias("a"), F.avg("b").alias("b"), F.avg("c").alias("c")).collect()
    }
    assert len(means) == 3
    dists = [
        sum(((F.col(f) - F.lit(m[i])) ** 2 for i, f in enumerate(["a", "b", "c"])), F.lit(0.0)).alias(f"d{j}")
        for j, m in sorted(means.items())
    ]
    rows = clustered.select("Cluster", *dists).collect()
    for r in rows:
        own = r[f"d{r['Cluster']}"]
        assert all(own <= r[f"d{j}"] + 1e-6 for j in range(3))


def test_labels_follow_the_clusters(spark, labelled):
    _, lab = labelled
    rows = lab.customers.select("Recency", "Cluster", "is_high_risk").collect()
    for r in rows:
        if r["Recency"] is None:
            assert r["is_high_risk"] is None and r["Cluster"] is None
        else:
            assert r["is_high_risk"] == int(r["Cluster"] == lab.high_risk_cluster)
    assert sum(1 for r in rows if r["is_high_risk"] == 1) > 0


def test_segmentation_does_not_depend_on_partitioning(spark, sf001, labelled):
    rfm, lab = labelled
    again = label_customers(rfm.repartition(3), k=3, seed=42)
    a = {r["CustomerId"]: r["Cluster"] for r in lab.customers.select("CustomerId", "Cluster").collect()}
    b = {r["CustomerId"]: r["Cluster"] for r in again.customers.select("CustomerId", "Cluster").collect()}
    assert a == b


def test_mllib_engine_finds_tight_groups(spark):
    pts = []
    for g, (cx, cy) in enumerate([(0, 0), (100, 0), (0, 100)]):
        for i in range(10):
            pts.append((f"g{g}-{i}", cx + (i % 3) * 0.1, cy + (i % 2) * 0.1, g))
    df = spark.createDataFrame(pts, "id string, x double, y double, g int")
    model = fit_kmeans_mllib(df, ["x", "y"], 3, seed=42)
    assert len(model.centres) == 3
    rows = model.assign(df).groupBy("g").agg(F.countDistinct("Cluster").alias("n"), F.min("Cluster").alias("c")).collect()
    assert all(r["n"] == 1 for r in rows)
    assert len({r["c"] for r in rows}) == 3


def test_mllib_engine_labels_every_customer_with_a_recency(spark, labelled):
    rfm, _ = labelled
    lab = label_customers(rfm, k=3, seed=42, engine="mllib")
    rows = lab.customers.select("Recency", "Cluster", "is_high_risk").collect()
    assert {r["Cluster"] for r in rows if r["Recency"] is not None} == {0, 1, 2}
    for r in rows:
        if r["Recency"] is None:
            assert r["Cluster"] is None and r["is_high_risk"] is None
        else:
            assert r["is_high_risk"] == int(r["Cluster"] == lab.high_risk_cluster)


def test_unknown_engine_is_refused(spark, labelled):
    rfm, _ = labelled
    with pytest.raises(ValueError, match="unknown k-means engine"):
        segment_rfm(rfm, engine="other")


def test_segment_counts_equal_all_pairs(spark):
    rng = np.random.default_rng(5)
    rows = [(f"c{i}", int(rng.integers(0, 200)), int(rng.integers(1, 40)), float(rng.gamma(1.0, 900.0))) for i in range(150)]
    rfm = spark.createDataFrame(rows + [("none", None, 3, 5.0)], "CustomerId string, Recency long, Frequency long, Monetary double")
    got = compare_segment_counts(rfm, counts=range(2, 6)).collect()
    raw = np.array([(r, np.log1p(f), np.log1p(m)) for _, r, f, m in rows])
    z = (raw - raw.mean(axis=0)) / raw.std(axis=0)
    silhouettes = {}
    for k in range(2, 6):
        found = sorted((r for r in got if r.clusters == k), key=lambda r: r.Cluster)
        means = np.array([r[3:6] for r in found])
        own = ((z[:, None] - means) ** 2).sum(axis=2).argmin(axis=1)
        assert [r.customers for r in found] == np.bincount(own, minlength=k).tolist()
        assert means == pytest.approx(np.array([z[own == c].mean(axis=0) for c in range(k)]))
        assert found[0].within_ss == pytest.approx(((z - means[own]) ** 2).sum())
        pairs = ((z[:, None] - z) ** 2).sum(axis=2)
        score = []
        for i, c in enumerate(own):
            others = [pairs[i][own == d].mean() for d in range(k) if d != c]
            size = (own == c).sum()
            a, b = pairs[i][own == c].sum() / max(size - 1, 1), min(others)
            score.append((b - a) / max(a, b) if size > 1 else 0.0)
        silhouettes[k] = np.mean(score)
        assert len({r.silhouette for r in found}) == 1 and found[0].silhouette == pytest.approx(silhouettes[k])
    assert {r.clusters for r in got if r.chosen} == {max(silhouettes, key=silhouettes.get)}


def test_fewer_distinct_points_than_segments(spark):
    rfm = spark.createDataFrame([(f"c{i}", i % 3, 1, 1.0) for i in range(30)], "CustomerId string, Recency long, Frequency long, Monetary double")
    assert {r.clusters for r in compare_segment_counts(rfm).collect()} == {2, 3}


def test_the_grid_start_leaves_few_rounds(spark, labelled):
    _, lab = labelled
    assert lab.segmentation.model.rounds <= 15


def test_grid_fits_number_their_clusters_alike():
    rng = np.random.default_rng(1)
    grid = np.column_stack([np.vstack([rng.normal(m, 0.1, (40, 2)) for m in (-2, 0, 2)]), np.ones(120)])
    starts = [fit_grid(grid, 3, seed) for seed in range(5)]
    assert all(start == starts[0] == sorted(start) for start in starts)
    assert fit_grid(grid[:2], 3) is None
