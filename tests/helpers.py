"""Small input tables built inside the tests."""

from __future__ import annotations

from riskspark.schema import TRANSACTION_SCHEMA


def transactions(spark, rows: list[dict]):
    """A raw transaction table; unspecified columns are null or a constant."""
    defaults = {
        "BatchId": "B1",
        "AccountId": "A1",
        "CurrencyCode": "UGX",
        "CountryCode": 256,
        "ProviderId": "P1",
        "ProductId": "I1",
        "ProductCategory": "a",
        "ChannelId": "C1",
        "PricingStrategy": 2,
        "FraudResult": 0,
    }
    full = []
    for r in rows:
        row = {f.name: None for f in TRANSACTION_SCHEMA.fields}
        row.update(defaults)
        row.update(r)
        if row.get("Value") is None and row.get("Amount") is not None:
            row["Value"] = abs(row["Amount"])
        full.append(tuple(row[f.name] for f in TRANSACTION_SCHEMA.fields))
    return spark.createDataFrame(full, TRANSACTION_SCHEMA)


def amounts(spark, values):
    return transactions(
        spark, [{"TransactionId": f"T{i}", "CustomerId": "C", "Amount": v} for i, v in enumerate(values)]
    )
