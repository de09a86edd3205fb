"""Population stability index: against a brute-force numpy version, and laws of the job."""

import math

import numpy as np
import pytest

from riskspark.operators.stability import bin_index, quantile_edges, stability_index
from riskspark.plans import jobs


def brute_psi(base, other, bins):
    base = np.array([v for v in base if v is not None], dtype=float)
    other = np.array([v for v in other if v is not None], dtype=float)
    edges = sorted(set(np.quantile(base, [j / bins for j in range(1, bins)]).tolist()))

    def shares(values):
        idx = np.array([sum(v > e for e in edges) for v in values])
        counts = np.array([(idx == b).sum() for b in range(len(edges) + 1)], dtype=float)
        return (counts + 0.5) / (counts + 0.5).sum()

    e, a = shares(base), shares(other)
    return float(((a - e) * np.log(a / e)).sum())


def scores_frame(spark, groups):
    rows = [(g, v) for g, values in groups.items() for v in values]
    return spark.createDataFrame(rows, "grp long, score double")


def test_matches_brute_force_with_ties_nulls_and_empty_bins(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(0.3, 0.1, 400).round(2).tolist() + [None, None]
    groups = {
        1: base,
        2: rng.normal(0.35, 0.12, 300).round(2).tolist(),
        3: [0.9] * 50 + [None],  # every row in the top bin: most bins empty
        4: rng.choice(base[:-2], 200).tolist(),
    }
    got = {r["grp"]: r for r in stability_index(scores_frame(spark, groups), "grp", 1, "score").collect()}
    assert set(got) == {1, 2, 3, 4}
    for g, values in groups.items():
        assert got[g]["rows"] == sum(v is not None for v in values)
        assert math.isclose(got[g]["psi"], brute_psi(groups[1], values, 10), rel_tol=1e-9, abs_tol=1e-12)
    assert got[1]["psi"] == 0.0


def test_heavily_tied_baseline_merges_edges(spark):
    groups = {1: [0.0] * 90 + [1.0] * 10, 2: [0.0] * 50 + [1.0] * 50}
    df = scores_frame(spark, groups)
    edges = quantile_edges(df.where("grp = 1"), "score", 10)
    # Quantiles 0.1..0.8 are all 0.0; the 0.9 quantile interpolates to 0.1.
    assert len(edges) == 2 and edges[0] == 0.0 and math.isclose(edges[1], 0.1)
    binned = {r["score"]: r["b"] for r in df.select("score", bin_index("score", edges).alias("b")).collect()}
    assert binned[0.0] == 0 and binned[1.0] == len(edges)
    got = {r["grp"]: r["psi"] for r in stability_index(df, "grp", 1, "score").collect()}
    assert math.isclose(got[2], brute_psi(groups[1], groups[2], 10), rel_tol=1e-9)


def test_empty_baseline_is_an_error(spark):
    df = scores_frame(spark, {2: [0.1, 0.2]})
    with pytest.raises(ValueError):
        stability_index(df, "grp", 1, "score")


def test_job_laws(spark, sf0001):
    rows = jobs.risk_score_stability_job(spark, sf0001).collect()
    runs = spark.read.parquet(f"{sf0001}/risk_runs.parquet").collect()
    assert sorted(r["run_id"] for r in rows) == sorted(r["run_id"] for r in runs)
    base = min(runs, key=lambda r: (r["snapshot_at"], r["run_id"]))["run_id"]
    assert {r["base_run_id"] for r in rows} == {base}
    by_run = {r["run_id"]: r for r in rows}
    assert by_run[base]["psi"] == 0.0 and by_run[base]["stability"] == "stable"
    assert len({r["customers"] for r in rows}) == 1 and rows[0]["customers"] > 0
    for r in rows:
        assert r["psi"] >= 0.0
    same_snapshot = {}
    for r in rows:
        same_snapshot.setdefault(r["snapshot_at"], set()).add(round(r["psi"], 12))
    assert all(len(v) == 1 for v in same_snapshot.values())


def test_status_cut_offs_and_missing_index(spark):
    from riskspark.operators.stability import stability_status

    df = spark.createDataFrame([(0.05,), (0.1,), (0.25,), (0.3,), (None,)], "psi double")
    got = [r["s"] for r in df.select(stability_status("psi").alias("s")).collect()]
    assert got == ["stable", "watch", "watch", "shifted", None]
