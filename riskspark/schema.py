"""Column names and schemas of the transaction data and the derived tables."""

from __future__ import annotations

from pyspark.sql import types as T

TRANSACTION_ID = "TransactionId"
CUSTOMER_ID = "CustomerId"
START_TIME = "TransactionStartTime"
AMOUNT = "Amount"
VALUE = "Value"
FRAUD = "FraudResult"

# Stored columns of a transaction export, in stored order.
TRANSACTION_SCHEMA = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.LongType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.LongType()),
        T.StructField("FraudResult", T.LongType()),
    ]
)
TRANSACTION_COLUMNS = [f.name for f in TRANSACTION_SCHEMA.fields]

# The attributes copied from a customer's latest transaction, in output order.
LATEST_ATTRIBUTES = [
    "CurrencyCode",
    "CountryCode",
    "ProviderId",
    "ProductId",
    "ProductCategory",
    "ChannelId",
    "PricingStrategy",
]

# Integer-coded and decimal columns of a transaction row.
INTEGER_COLUMNS = ("CountryCode", "PricingStrategy", "FraudResult")
NUMBER_COLUMNS = ("Amount", "Value")

# The categorical columns profiled for imbalance.
PROFILED_CATEGORIES = ["ProductCategory", "ChannelId", "ProviderId"]

# Raw features that the clustering ranks clusters by.
RFM_COLUMNS = ["Recency", "Frequency", "Monetary"]

# Columns of the labelled customer table, in output order.
CUSTOMER_TABLE_COLUMNS = [
    "CustomerId",
    "total_amount",
    "avg_amount",
    "std_amount",
    "transaction_count",
    "Recency",
    "Frequency",
    "Monetary",
    "is_high_risk",
    *LATEST_ATTRIBUTES,
]

# Numeric features of the customer table used to describe and model it.
CUSTOMER_NUMERIC_FEATURES = [
    "total_amount",
    "avg_amount",
    "std_amount",
    "transaction_count",
    "Recency",
    "Frequency",
    "Monetary",
]
