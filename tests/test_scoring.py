"""Saved models, backtests, fraud scores and model measures against plain versions."""

import datetime as dt
import random

import pytest

from riskspark.operators.backtest import histories_at, outcome_shares
from riskspark.operators.evaluation import binary_metrics
from riskspark.operators.ingest import load_transactions
from riskspark.plans import jobs
from riskspark.plans.risk_table import customer_risk_labelling
from riskspark.plans.saved_model import fit_risk_model, load_risk_model, save_risk_model
from riskspark.session import scratch_path
from riskspark.sources.tables import read_transactions
from tests.helpers import transactions


def test_measures_equal_all_pairs(spark):
    rng = random.Random(2)
    rows = [(m, rng.randrange(2), rng.choice([0.1, 0.25, 0.5, rng.random()])) for m in "ab" for _ in range(150)]
    rows += [("one outcome", 1, 0.3), ("one outcome", 1, 0.7), ("a", None, 0.9), ("b", 1, None)]
    got = {r.m: r for r in binary_metrics(spark.createDataFrame(rows, "m string, y int, p double").repartition(7), "m", "y", "p").collect()}
    assert (got["one outcome"].roc_auc, got["one outcome"].ks, got["one outcome"].false_negatives) == (None, None, 1)
    for m in "ab":
        known = [(y, p) for g, y, p in rows if g == m and None not in (y, p)]
        ones, zeros = ([p for y, p in known if y == side] for side in (1, 0))
        auc = sum((a > b) + (a == b) / 2 for a in ones for b in zeros) / len(ones) / len(zeros)
        ks = max(abs(sum(p <= t for p in ones) / len(ones) - sum(p <= t for p in zeros) / len(zeros)) for _, t in known)
        assert (got[m].rows, got[m].ones) == (300 // 2, len(ones))
        assert got[m].roc_auc == pytest.approx(auc) and got[m].ks == pytest.approx(ks)
        assert got[m].brier == pytest.approx(sum((p - y) ** 2 for y, p in known) / len(known))
        assert (got[m].false_positives, got[m].false_negatives) == (sum(p >= 0.5 for p in zeros), sum(p < 0.5 for p in ones))


def test_past_histories_never_see_later_rows(spark):
    rng = random.Random(3)
    start, rows = dt.datetime(2024, 8, 1), []
    for i in range(300):
        time = start + dt.timedelta(hours=rng.randrange(90 * 24))
        rows.append(
            {
                "TransactionId": rng.choice([f"T{i}", f"T{i}", None]), "CustomerId": rng.choice(["a", "b", "c", "d", None]),
                "Amount": rng.choice([3.0, -2.0, None]), "TransactionStartTime": rng.choice([time.isoformat() + "Z"] * 9 + [None]),
            }
        )
    rows.append({"TransactionId": "T", "CustomerId": "late", "Amount": 1.0, "TransactionStartTime": "2024-10-29T00:00:00Z"})
    snapshots = {7: dt.datetime(2024, 8, 20), 8: dt.datetime(2024, 9, 29), 9: dt.datetime(2024, 9, 30)}
    loaded = load_transactions(transactions(spark, rows))
    got = {(r.run_id, r.CustomerId): tuple(r)[2:] for r in histories_at(loaded, snapshots).collect()}
    timed = [(dt.datetime.fromisoformat(r["TransactionStartTime"][:-1]), r) for r in rows if r["CustomerId"] and r["TransactionStartTime"]]
    expected = {}
    for run, at in snapshots.items():
        for customer in {r["CustomerId"] for t, r in timed if t < at}:
            before = [(t, r) for t, r in timed if r["CustomerId"] == customer and t < at]
            later = [r for t, r in timed if r["CustomerId"] == customer and at <= t < at + dt.timedelta(days=30) and r["TransactionId"]]
            expected[run, customer] = (
                (at - max(t for t, _ in before)).days, sum(r["TransactionId"] is not None for _, r in before),
                float(sum(abs(r["Amount"] or 0) for _, r in before)),
                len(later) if run != 9 else None,  # its 30 days end a day after the last row
            )
    assert got == expected
    early = histories_at(loaded.where("TransactionStartTime < '2024-08-20'"), {7: snapshots[7]}).drop("later_transactions")
    assert {(7, r.CustomerId): tuple(r)[2:] for r in early.collect()} == {k: v[:3] for k, v in got.items() if k[0] == 7}


def test_backtest_reports_who_stopped(spark, sf0001):
    backtest = jobs.proxy_label_backtest_job(spark, sf0001)
    rows = backtest.collect()
    assert len({(r.run_id, r.CustomerId) for r in rows}) == len(rows)
    assert all((r.disengaged is None) == (r.later_transactions is None) for r in rows)
    shares = outcome_shares(backtest).where("disengaged_share is not null").collect()
    assert shares and all(0 <= r.disengaged_share <= 1 for r in shares) and {r.is_high_risk for r in shares} == {0, 1}


def test_saved_model_scores_as_the_fitted_one(spark, sf0001):
    labelling = customer_risk_labelling(read_transactions(spark, sf0001))
    fitted, root = fit_risk_model(labelling), scratch_path(spark, "saved-model")
    assert load_risk_model(spark, root) is None
    save_risk_model(spark, fitted, root)
    fitted.classifier.save(f"{root}/classifier-cut-short")  # a later save that never came to its end
    columns = ["CustomerId", "is_high_risk", "risk_probability"]
    features = labelling.customers.drop("Cluster", "is_high_risk")
    loaded = load_risk_model(spark, root).score(features).select(*columns).collect()
    assert sorted(loaded) == sorted(fitted.score(features).select(*columns).collect())
    labels = {r.CustomerId: r.is_high_risk for r in labelling.customers.collect()}
    assert all(r.is_high_risk == labels[r.CustomerId] for r in loaded)


def test_new_rows_change_only_their_own_customers(spark, sf0001):
    got = {r.CustomerId: r for r in jobs.rescore_with_new_exports_job(spark, sf0001).collect()}
    before = {r.CustomerId: r for r in jobs.risk_logistic_regression_job(spark, sf0001).collect()}
    exported = {r.CustomerId for r in jobs.csv_scan_job(spark, sf0001).select("CustomerId").distinct().collect()}
    untouched = [c for c in before if c not in exported]
    assert untouched and exported & set(got)
    for c in untouched:
        assert got[c].is_high_risk == before[c].is_high_risk
        assert got[c].risk_probability == pytest.approx(before[c].risk_probability, abs=1e-9)


def test_models_are_compared_on_the_same_customers(spark, sf0001):
    rows = jobs.risk_model_comparison_job(spark, sf0001).collect()
    assert {r.model for r in rows} == {"logistic_regression", "gradient_boosting", "woe_scorecard"}
    assert len({(r.customers, r.high_risk) for r in rows}) == 1
    assert all(0 <= r.ks <= 1 and r.false_positives + r.false_negatives <= r.customers for r in rows)
