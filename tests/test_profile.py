"""Profile operators on small hand-made columns."""

import math

import pytest

from riskspark.operators import profile as prof
from tests.helpers import amounts, transactions


def test_describe_quartiles(spark):
    d = prof.describe_values(amounts(spark, [1.0, 2.0, 3.0, 10.0, None, float("nan")]), "Amount")
    assert d["count"] == 4 and d["mean"] == 4
    assert d["std"] == pytest.approx(4.082483, abs=1e-6)
    assert (d["q25"], d["q50"], d["q75"]) == (1.75, 2.5, 4.75)


def test_describe_empty_and_single(spark):
    assert prof.describe_values(amounts(spark, [None]), "Amount")["q50"] is None
    one = prof.describe_values(amounts(spark, [5.0]), "Amount")
    assert one["std"] is None and one["q25"] == 5.0


def test_exact_quartiles_match_numpy_on_repeated_values(spark):
    import numpy as np

    vals = [float(x % 17) * (1 if x % 3 else -1) for x in range(500)]
    df = amounts(spark, vals).repartition(7)
    d = prof.describe_values(df, "Amount")
    for p, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        assert d[key] == pytest.approx(float(np.quantile(vals, p)), abs=1e-12)


def test_histogram_bins(spark):
    rows = prof.histogram(amounts(spark, [1.0, 2.0, 3.0, 10.0]), "Amount", bins=3).collect()
    assert [r["count"] for r in rows] == [3, 0, 1]
    assert [r["lower"] for r in rows] == [1.0, 4.0, 7.0]
    assert rows[-1]["upper"] == 10.0


def test_histogram_constant_and_empty(spark):
    rows = prof.histogram(amounts(spark, [7.0, 7.0]), "Amount", bins=2).collect()
    assert [r["count"] for r in rows] == [1, 1] or sum(r["count"] for r in rows) == 2
    assert rows[0]["lower"] == 6.5
    assert prof.histogram(amounts(spark, [None]), "Amount").count() == 0


def test_density_constant_has_no_rows(spark):
    assert prof.kde_curve(amounts(spark, [7.0, 7.0, 7.0]), "Amount").count() == 0


def test_density_matches_direct_sum(spark):
    vals = [1.0, 2.0, 2.0, 3.0, 10.0, -4.0]
    rows = prof.kde_curve(amounts(spark, vals), "Amount", points=20).collect()
    n = len(vals)
    mean = sum(vals) / n
    s = math.sqrt(sum((v - mean) ** 2 for v in vals) / (n - 1))
    h = s * n ** -0.2
    for r in rows:
        direct = sum(math.exp(-(((r["x"] - v) / h) ** 2) / 2) for v in vals) / (n * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(direct, rel=1e-12, abs=1e-15)
    assert rows[0]["x"] == -4.0 and rows[-1]["x"] == 10.0


def test_prebinned_density_within_one_percent(spark, sf001):
    from riskspark.sources.tables import read_transactions

    raw = read_transactions(spark, sf001)
    exact = [r["density"] for r in prof.kde_curve(raw, "Amount").orderBy("point").collect()]
    approx = [r["density"] for r in prof.kde_curve_prebinned(raw, "Amount").orderBy("point").collect()]
    peak = max(exact)
    assert all(abs(a - b) <= 0.01 * peak for a, b in zip(exact, approx))


def test_box_stats(spark):
    row = prof.box_stats(amounts(spark, [1.0, 2.0, 3.0, 10.0]), "Amount").collect()[0]
    assert (row["lower_fence"], row["upper_fence"]) == (-2.75, 9.25)
    assert (row["lower_whisker"], row["upper_whisker"]) == (1.0, 4.75)
    assert row["outlier_count"] == 1
    out = prof.box_outliers(amounts(spark, [1.0, 2.0, 3.0, 10.0]), "Amount").collect()
    assert [(r["Amount"], r["side"]) for r in out] == [(10.0, "high")]


def test_fraud_share(spark):
    rows = [{"TransactionId": f"T{i}", "FraudResult": v} for i, v in enumerate([0, 0, 0, 1, None])]
    got = {r["FraudResult"]: r["share"] for r in prof.value_shares(transactions(spark, rows), "FraudResult").collect()}
    assert got == {0: 0.75, 1: 0.25}


def test_top_values_keeps_ten_lowest_on_ties(spark):
    rows = [{"TransactionId": f"T{i}", "ProductCategory": f"v{i:02d}"} for i in range(12)]
    got = prof.top_values(transactions(spark, rows), ["ProductCategory"], 10).orderBy("rank").collect()
    assert [r["value"] for r in got] == [f"v{i:02d}" for i in range(10)]
    assert [r["rank"] for r in got] == list(range(1, 11))


def test_value_counts_positions(spark):
    rows = [{"TransactionId": f"T{i}", "ProductId": p} for i, p in enumerate(["b", "a", "b", "c", None, "a", "b"])]
    got = prof.value_counts(transactions(spark, rows).repartition(3), "ProductId").orderBy("position").collect()
    assert [(r["ProductId"], r["count"], r["position"]) for r in got] == [("b", 3, 1), ("a", 2, 2), ("c", 1, 3)]


def test_skewness_null_cases(spark):
    row = prof.skewness(amounts(spark, [5.0, 5.0]), "Amount").collect()[0]
    assert row["n"] == 2 and row["skewness_population"] is None and row["skewness_sample"] is None


def test_approx_quartiles_rank_error(spark, sf001):
    from riskspark.sources.tables import read_transactions

    raw = read_transactions(spark, sf001)
    row = prof.approx_quartiles(raw, "Amount").collect()[0]
    vals = sorted(r["v"] for r in raw.selectExpr("nanvl(Amount, null) as v").where("v is not null").collect())
    n = len(vals)
    assert row["count"] == n
    for p, key in [(0.25, "q25"), (0.5, "q50"), (0.75, "q75")]:
        q = row[key]
        below = sum(1 for v in vals if v < q)
        at_or_below = sum(1 for v in vals if v <= q)
        assert q in set(vals)
        assert below <= p * n + 0.01 * n and at_or_below >= p * n - 0.01 * n


def test_column_profile_counts_nan_as_missing(spark):
    rows = [{"TransactionId": "T1", "Amount": float("nan")}, {"TransactionId": "", "Amount": 1.0}]
    got = {r["column_name"]: r for r in prof.column_profile(transactions(spark, rows)).collect()}
    assert got["Amount"]["null_count"] == 1 and got["TransactionId"]["null_count"] == 0
    assert got["TransactionId"]["position"] == 1 and got["Amount"]["data_type"] == "double"


def test_box_statistics_without_values_are_one_row(spark):
    row = prof.box_stats(amounts(spark, [None, float("nan")]), "Amount").collect()
    assert [tuple(r) for r in row] == [(None,) * 8 + (0,)]
