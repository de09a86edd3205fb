"""Customer features on hand-made rows covering nulls, refunds, ties and bad times."""

import math

import pytest

from riskspark.operators import customers as cust
from riskspark.operators.ingest import load_transactions
from tests.helpers import transactions

SNAPSHOT = "2019-02-05 00:00:00"


@pytest.fixture(scope="module")
def edge_rows(spark):
    rows = [
        {"TransactionId": "T1", "CustomerId": "C1", "TransactionStartTime": "2019-02-01T10:00:00Z", "Amount": 100.0, "ProductCategory": "a"},
        {"TransactionId": "T2", "CustomerId": "C1", "TransactionStartTime": "2019-02-04T23:00:00Z", "Amount": -40.0, "ProductCategory": "b"},
        {"TransactionId": "T3", "CustomerId": "C2", "TransactionStartTime": "2019-01-06T00:00:00Z", "Amount": 50.0, "ProductCategory": "a"},
        {"TransactionId": "T4", "CustomerId": "C3", "TransactionStartTime": "2019-02-05T01:00:00Z", "Amount": 10.0, "ProductCategory": "a"},
        {"TransactionId": "T5", "CustomerId": "C3", "TransactionStartTime": "2019-02-05T01:00:00Z", "Amount": 30.0, "ProductCategory": "b"},
        {"TransactionId": "T6", "CustomerId": "C4", "TransactionStartTime": "junk", "Amount": 20.0, "ProductCategory": "a"},
        {"TransactionId": "T7", "CustomerId": "C4", "TransactionStartTime": "2019-02-03T12:00:00Z", "Amount": None, "ProductCategory": "b"},
        {"TransactionId": "T8", "CustomerId": None, "TransactionStartTime": "2019-02-01T00:00:00Z", "Amount": 999.0, "ProductCategory": "a"},
        {"TransactionId": None, "CustomerId": "C5", "TransactionStartTime": "2019-01-31T00:00:00Z", "Amount": None, "ProductCategory": "c"},
        {"TransactionId": "T9", "CustomerId": "C6", "TransactionStartTime": "junk", "Amount": 7.0, "ProductCategory": "d"},
        {"TransactionId": "T10", "CustomerId": "C7", "TransactionStartTime": "2019-01-01T00:00:00Z", "Amount": float("nan")},
    ]
    return load_transactions(transactions(spark, rows))


def by_id(df):
    return {r["CustomerId"]: r.asDict() for r in df.collect()}


def test_aggregates(spark, edge_rows):
    got = by_id(cust.customer_aggregates(edge_rows))
    assert set(got) == {"C1", "C2", "C3", "C4", "C5", "C6", "C7"}
    assert got["C1"]["total_amount"] == 60 and got["C1"]["avg_amount"] == 30
    assert got["C1"]["std_amount"] == pytest.approx(98.994949, abs=1e-6)
    assert got["C2"]["std_amount"] == 0 and got["C2"]["transaction_count"] == 1
    assert got["C3"]["std_amount"] == pytest.approx(14.142136, abs=1e-6)
    assert got["C4"]["total_amount"] == 20 and got["C4"]["transaction_count"] == 2
    assert got["C5"]["total_amount"] == 0 and got["C5"]["avg_amount"] is None
    assert got["C5"]["std_amount"] == 0 and got["C5"]["transaction_count"] == 0
    # NaN counts as missing, never as a number.
    assert got["C7"]["total_amount"] == 0 and got["C7"]["avg_amount"] is None


def test_rfm(spark, edge_rows):
    got = by_id(cust.customer_rfm(edge_rows, SNAPSHOT))
    assert got["C1"]["Recency"] == 0 and got["C1"]["Monetary"] == 140
    assert got["C2"]["Recency"] == 30
    assert got["C3"]["Recency"] == -1
    assert got["C4"]["Recency"] == 1 and got["C4"]["Monetary"] == 20
    assert got["C5"]["Recency"] == 5 and got["C5"]["Frequency"] == 0 and got["C5"]["Monetary"] == 0
    assert got["C6"]["Recency"] is None and got["C6"]["Monetary"] == 7


def test_latest_attributes(spark, edge_rows):
    got = by_id(cust.latest_customer_attributes(edge_rows))
    assert got["C1"]["ProductCategory"] == "b"
    assert got["C3"]["TransactionId"] == "T4" and got["C3"]["ProductCategory"] == "a"
    assert got["C4"]["ProductCategory"] == "b"
    assert got["C6"]["latest_time"] is None and got["C6"]["ProductCategory"] == "d"


def test_feature_laws(spark, edge_rows):
    feats = cust.customer_features(edge_rows, SNAPSHOT).collect()
    assert len(feats) == len({r["CustomerId"] for r in feats})
    for r in feats:
        assert r["Frequency"] == r["transaction_count"]
        assert r["Monetary"] + 1e-9 >= abs(r["total_amount"])


def test_credit_debit_laws(spark, edge_rows):
    cd = by_id(cust.credit_debit_totals(edge_rows))
    agg = by_id(cust.customer_aggregates(edge_rows))
    for k, r in cd.items():
        assert math.isclose(r["debit_total"] - r["credit_total"], agg[k]["total_amount"], abs_tol=1e-9)
    assert cd["C1"] == {"CustomerId": "C1", "debit_total": 100.0, "debit_count": 1, "credit_total": 40.0, "credit_count": 1}


def test_recency_ignores_session_zone_at_daylight_saving(spark):
    rows = [{"TransactionId": "T1", "CustomerId": "C", "TransactionStartTime": "2019-03-10T02:30:00", "Amount": 1.0}]
    previous = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        loaded = load_transactions(transactions(spark, rows))
        got = cust.customer_rfm(loaded, "2019-03-11 02:30:00").collect()[0]
        assert got["Recency"] == 1
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_currency_totals_keep_currencies_apart(spark):
    rows = [
        {"TransactionId": "T1", "CustomerId": "C1", "CurrencyCode": "KES", "Amount": 100.0},
        {"TransactionId": "T2", "CustomerId": "C1", "CurrencyCode": "KES", "Amount": -30.0},
        {"TransactionId": "T3", "CustomerId": "C1", "CurrencyCode": "USD", "Amount": 5.0},
        {"TransactionId": "T4", "CustomerId": "C1", "CurrencyCode": None, "Amount": 2.0},
        {"TransactionId": None, "CustomerId": "C1", "CurrencyCode": "USD", "Amount": float("nan")},
        {"TransactionId": "T5", "CustomerId": None, "CurrencyCode": "KES", "Amount": 9.0},
        {"TransactionId": "T6", "CustomerId": "C2", "CurrencyCode": "KES", "Amount": None},
    ]
    loaded = load_transactions(transactions(spark, rows))
    got = {(r["CustomerId"], r["CurrencyCode"]): r.asDict() for r in cust.customer_currency_totals(loaded).collect()}
    assert set(got) == {("C1", "KES"), ("C1", "USD"), ("C1", None), ("C2", "KES")}
    kes = got[("C1", "KES")]
    assert (kes["transaction_count"], kes["total_amount"], kes["monetary"]) == (2, 70.0, 130.0)
    assert (kes["debit_total"], kes["credit_total"]) == (100.0, 30.0)
    usd = got[("C1", "USD")]
    assert (usd["transaction_count"], usd["total_amount"]) == (1, 5.0)
    assert got[("C2", "KES")]["total_amount"] == 0.0
    agg = by_id(cust.customer_aggregates(loaded))
    for customer, row in agg.items():
        parts = [r for (c, _), r in got.items() if c == customer]
        assert math.isclose(sum(r["total_amount"] for r in parts), row["total_amount"], abs_tol=1e-9)
        assert sum(r["transaction_count"] for r in parts) == row["transaction_count"]


def test_customer_tenure(spark, edge_rows):
    got = by_id(cust.customer_tenure(edge_rows))
    # 2019-02-01 10:00 to 2019-02-04 23:00 is 3 days 13 hours: 3 whole days, on 2 dates.
    assert (got["C1"]["tenure_days"], got["C1"]["active_days"], got["C1"]["transaction_count"]) == (3, 2, 2)
    assert (got["C3"]["tenure_days"], got["C3"]["active_days"]) == (0, 1)
    # The junk time is skipped: one parsed time, counted rows still 2.
    assert (got["C4"]["tenure_days"], got["C4"]["active_days"], got["C4"]["transaction_count"]) == (0, 1, 2)
    assert got["C6"]["first_transaction_time"] is None and got["C6"]["tenure_days"] is None
    assert got["C6"]["active_days"] == 0
    assert (got["C5"]["active_days"], got["C5"]["transaction_count"]) == (1, 0)
    assert None not in got
