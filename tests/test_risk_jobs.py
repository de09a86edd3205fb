"""Jobs built on the labelled customer table: fixed columns match SQL, label-dependent ones obey their laws."""

import pytest
from pyspark.sql import functions as F

from riskspark.plans import jobs, reference_sql
from tests.compare import compare, duck_result

FEATURES = [
    "CustomerId", "total_amount", "avg_amount", "std_amount", "transaction_count", "Recency", "Frequency",
    "Monetary", "CurrencyCode", "CountryCode", "ProviderId", "ProductId", "ProductCategory", "ChannelId",
    "PricingStrategy",
]


@pytest.fixture(scope="module")
def table(spark, sf0001):
    return jobs.customer_risk_table_job(spark, sf0001).toPandas()


def test_fixed_columns_match_sql(spark, sf0001, table):
    expected = duck_result(sf0001, reference_sql.load("customer_features_unlabelled"))
    assert compare(table[FEATURES], expected[FEATURES]) is None


def test_label_laws(table):
    labelled = table[table["Recency"].notna()]
    assert table.loc[table["Recency"].isna(), "is_high_risk"].isna().all()
    assert set(labelled["is_high_risk"].astype(int)) == {0, 1}


def test_rerun_replaces_output(spark, sf0001, table):
    again = jobs.customer_risk_table_job(spark, sf0001).toPandas()
    assert len(again) == len(table)
    assert compare(again, table) is None


def test_target_distribution_laws(spark, sf0001, table):
    rows = jobs.target_distribution_job(spark, sf0001).collect()
    assert abs(sum(r["share"] for r in rows) - 1) < 1e-12
    assert sum(r["customers"] for r in rows) == table["Recency"].notna().sum()
    assert any(r["is_high_risk"] == 1 and r["customers"] >= 1 for r in rows)


def test_segment_sizes_laws(spark, sf0001):
    rows = jobs.segment_sizes_job(spark, sf0001).collect()
    assert len(rows) == 3
    assert abs(sum(r["share"] for r in rows) - 1) < 1e-12
    assert sum(r["is_high_risk"] for r in rows) == 1


def test_country_and_fraud_laws(spark, sf0001, table):
    labelled = table[table["is_high_risk"].notna()]
    by_country = jobs.risk_share_by_country_job(spark, sf0001).collect()
    assert sum(r["customers"] for r in by_country) == len(labelled)
    assert sum(r["high_risk"] for r in by_country) == int((labelled["is_high_risk"] == 1).sum())
    fraud = jobs.fraud_rate_by_risk_label_job(spark, sf0001).collect()
    raw = spark.read.parquet(f"{sf0001}/payment_tx.parquet")
    ids = spark.createDataFrame(labelled[["CustomerId"]])
    tx = raw.join(ids, "CustomerId").agg(
        F.count("FraudResult").alias("t"), F.count(F.when(F.col("FraudResult") == 1, 1)).alias("f")
    ).collect()[0]
    assert sum(r["transactions"] for r in fraud) == tx["t"]
    assert sum(r["frauds"] for r in fraud) == tx["f"]


def test_backfill_matches_rfm_by_run(spark, sf0001):
    got = jobs.risk_table_backfill_job(spark, sf0001).toPandas()
    rfm = duck_result(sf0001, reference_sql.load("rfm_by_run"))
    cols = ["run_id", "CustomerId", "Recency", "Frequency", "Monetary"]
    assert compare(got[cols], rfm[cols]) is None
    assert got.loc[got["Recency"].isna(), "is_high_risk"].isna().all()
    for run_id, part in got[got["Recency"].notna()].groupby("run_id"):
        assert set(part["is_high_risk"].astype(int)) == {0, 1}, run_id


def test_cluster_score_follows_profile(spark, sf0001):
    rows = jobs.cluster_risk_score_job(spark, sf0001).collect()
    assert sum(r["high_risk_as_written"] for r in rows) == 1
    assert sum(r["high_risk_disengaged"] for r in rows) == 1
    for r in rows:
        assert r["score_as_written"] == r["rank_recency_desc"] - r["rank_frequency"] - r["rank_monetary"]


def test_segment_transitions_match_backfill(spark, sf0001):
    import pandas as pd

    got = jobs.segment_transitions_job(spark, sf0001).toPandas()
    labels = jobs.risk_table_backfill_job(spark, sf0001).toPandas()
    runs = spark.read.parquet(f"{sf0001}/risk_runs.parquet").orderBy("snapshot_at", "run_id").toPandas()
    order = list(runs["run_id"])
    rows = []
    for before, after in zip(order, order[1:]):
        a = labels[labels.run_id == before][["CustomerId", "is_high_risk"]].rename(columns={"is_high_risk": "from_label"})
        b = labels[labels.run_id == after][["CustomerId", "is_high_risk"]].rename(columns={"is_high_risk": "to_label"})
        m = a.merge(b, on="CustomerId", how="outer")
        for (f, t), n in m.fillna(-1).groupby(["from_label", "to_label"]).size().items():
            rows.append((before, after, None if f == -1 else int(f), None if t == -1 else int(t), int(n)))
    expected = pd.DataFrame(rows, columns=["from_run_id", "to_run_id", "from_label", "to_label", "customers"])
    assert compare(got, expected) is None
    assert got.groupby(["from_run_id", "to_run_id"])["customers"].sum().nunique() == 1
