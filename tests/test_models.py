"""Risk models: held-out quality, reproducibility, split proportions and WoE."""

import math

import pytest
from pyspark.sql import functions as F

from riskspark.operators import models
from riskspark.plans.jobs import customer_train_test_split_job, woe_logistic_scorecard_job
from riskspark.plans.risk_table import customer_risk_table, materialise
from riskspark.sources.tables import read_transactions


@pytest.fixture(scope="module")
def labelled(spark, sf001):
    table = customer_risk_table(read_transactions(spark, sf001))
    return materialise(models.train_test_split(table.where(F.col("is_high_risk").isNotNull())))


def test_split_share_and_stability(spark, sf001):
    split = customer_train_test_split_job(spark, sf001)
    rows = split.collect()
    n = len(rows)
    test = sum(1 for r in rows if r["split"] == "test")
    assert abs(test - 0.25 * n) <= 3 * math.sqrt(0.25 * 0.75 * n) + 1
    again = {r["CustomerId"]: r["split"] for r in split.repartition(5).collect()}
    assert again == {r["CustomerId"]: r["split"] for r in rows}


def test_logistic_quality_and_reproducibility(spark, labelled):
    data, feats = models.model_features(labelled)
    m1 = models.fit_logistic(data.where(F.col("split") == "train"), feats)
    s1 = models.score(m1, data)
    assert models.roc_auc(s1) >= 0.90
    m2 = models.fit_logistic(data.where(F.col("split") == "train"), feats)
    p1 = {r["CustomerId"]: r["risk_probability"] for r in s1.collect()}
    p2 = {r["CustomerId"]: r["risk_probability"] for r in models.score(m2, data).collect()}
    assert p1.keys() == p2.keys()
    assert all(abs(p1[k] - p2[k]) <= 1e-9 for k in p1)
    assert all(0.0 <= v <= 1.0 for v in p1.values())
    cm = models.confusion_matrix(s1).collect()
    assert len(cm) == 4
    assert sum(r["customers"] for r in cm) == s1.where("split = 'test'").count()
    assert sum(r["share"] for r in cm if r["actual"] == r["predicted"]) >= 0.85


def test_gradient_boosting_quality(spark, labelled):
    data, feats = models.model_features(labelled, log_rfm=False)
    model = models.fit_gbt(data.where(F.col("split") == "train"), feats)
    assert models.roc_auc(models.score(model, data)) >= 0.95


def test_woe_table(spark, labelled):
    woe = models.woe_table(labelled)
    rows = woe.collect()
    features = {r["feature"] for r in rows}
    assert features == set(models.LATEST_ATTRIBUTES)
    n = labelled.count()
    for f in features:
        assert sum(r["customers"] for r in rows if r["feature"] == f) == n
        ivs = {r["information_value"] for r in rows if r["feature"] == f}
        assert len(ivs) == 1 and next(iter(ivs)) >= 0


def test_scorecard_points_follow_the_odds(spark, sf0001):
    rows = woe_logistic_scorecard_job(spark, sf0001).collect()
    assert rows and all(math.isfinite(r["score"]) for r in rows)
    for r in rows:
        p = r["risk_probability"]
        if 1e-6 < p < 1 - 1e-6:
            assert math.isclose(r["score"], 600 + 20 * math.log2((1 - p) / p / 50), abs_tol=1e-6)
    ordered = sorted(rows, key=lambda r: r["score"])
    assert all(a["risk_probability"] >= b["risk_probability"] for a, b in zip(ordered, ordered[1:]))


def test_model_explanation_round_trips_fitted_weights(spark):
    # Made-up customers: the label follows x1 only; x2 is noise.
    rows = [(float(i % 7), float((i * 3) % 5), int(i % 7 >= 4)) for i in range(80)]
    df = spark.createDataFrame(rows, "x1 double, x2 double, is_high_risk int")
    logistic = models.fit_logistic(df, ["x1", "x2"])
    got = models.model_explanation(logistic, ["x1", "x2"], "logistic_regression")
    coefs = logistic.stages[-1].coefficients.toArray().tolist()
    assert [(m, f, w) for m, f, w, _ in got] == [("logistic_regression", "x1", coefs[0]), ("logistic_regression", "x2", coefs[1])]
    assert {f: r for _, f, _, r in got} == ({"x1": 1, "x2": 2} if abs(coefs[0]) >= abs(coefs[1]) else {"x1": 2, "x2": 1})
    trees = models.fit_gbt(df, ["x1", "x2"])
    got = models.model_explanation(trees, ["x1", "x2"], "gradient_boosting")
    importances = trees.stages[-1].featureImportances.toArray().tolist()
    assert [w for _, _, w, _ in got] == importances
    assert got[0][3] == 1 and got[0][2] > got[1][2]


def test_model_explanations_job_laws(spark, sf0001):
    from riskspark.plans.jobs import risk_model_explanations_job

    rows = risk_model_explanations_job(spark, sf0001).collect()
    by_model = {}
    for r in rows:
        by_model.setdefault(r["model"], []).append(r)
    assert set(by_model) == {"logistic_regression", "gradient_boosting"}
    for model, part in by_model.items():
        assert sorted(r["rank"] for r in part) == list(range(1, len(part) + 1))
        ordered = sorted(part, key=lambda r: r["rank"])
        assert all(abs(a["weight"]) >= abs(b["weight"]) for a, b in zip(ordered, ordered[1:]))
    trees = by_model["gradient_boosting"]
    assert all(r["weight"] >= 0 for r in trees)
    assert math.isclose(sum(r["weight"] for r in trees), 1.0, rel_tol=1e-9)
