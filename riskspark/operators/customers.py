"""Per-customer features: spending statistics, RFM and latest attributes.

All features of a customer come from **one** ``groupBy(CustomerId).agg``: one
shuffle of partially aggregated rows, whatever the number of features. The hot
customer that holds a large share of all rows is absorbed by the map-side
partial aggregate, so no task ever holds one customer's rows.

Inputs are *loaded* transactions: ``TransactionStartTime`` already parsed to a
wall-clock ``timestamp_ntz`` (see :func:`riskspark.operators.ingest.load_transactions`).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import clean_amount
from riskspark.functions.time import wallclock_epoch_micros, wallclock_literal, whole_days_between
from riskspark.schema import CUSTOMER_ID, LATEST_ATTRIBUTES, START_TIME, TRANSACTION_ID


def _amount() -> Column:
    return clean_amount("Amount")


def aggregate_columns() -> dict[str, Column]:
    """Spending statistics of a customer's amounts (NaN counts as missing)."""
    amount = _amount()
    return {
        "total_amount": F.coalesce(F.sum(amount), F.lit(0.0)),
        "avg_amount": F.avg(amount),
        "std_amount": F.coalesce(F.stddev_samp(amount), F.lit(0.0)),
        "transaction_count": F.count(TRANSACTION_ID),
    }


def rfm_columns() -> dict[str, Column]:
    """Inputs of recency, frequency and monetary value: latest time, id count, sum of |amount|."""
    return {
        "last_transaction_time": F.max(START_TIME),
        "Frequency": F.count(TRANSACTION_ID),
        "Monetary": F.coalesce(F.sum(F.abs(_amount())), F.lit(0.0)),
    }


def latest_row_column(attributes=LATEST_ATTRIBUTES) -> Column:
    """One aggregate picking the customer's latest row.

    ``min`` over a struct ordered by: rows with a time first, later time first
    (negated epoch microseconds), rows with an id first, lower id first, then
    the attributes themselves so that exact copies are interchangeable.
    """
    t = F.col(START_TIME)
    key = F.struct(
        t.isNull().alias("no_time"),
        (-wallclock_epoch_micros(t)).alias("neg_time"),
        F.col(TRANSACTION_ID).isNull().alias("no_id"),
        F.col(TRANSACTION_ID).alias("id"),
        t.alias("time"),
        *[F.col(a).alias(a) for a in attributes],
    )
    return F.min(key)


def customer_aggregates(loaded: DataFrame) -> DataFrame:
    """Signed total, mean, sample deviation (0 when undefined) and id count per customer."""
    return (
        loaded.where(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(*[c.alias(n) for n, c in aggregate_columns().items()])
    )


def customer_rfm(loaded: DataFrame, snapshot) -> DataFrame:
    """Recency (whole days to ``snapshot``, rounded down), Frequency and Monetary per customer."""
    base = (
        loaded.where(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(*[c.alias(n) for n, c in rfm_columns().items()])
    )
    return base.select(
        CUSTOMER_ID,
        whole_days_between("last_transaction_time", wallclock_literal(snapshot)).alias("Recency"),
        "Frequency",
        "Monetary",
    )


def customer_activity(loaded: DataFrame, with_latest: bool = True) -> DataFrame:
    """Every snapshot-independent customer feature from one aggregate.

    Columns: the spending statistics, ``last_transaction_time``, ``Frequency``,
    ``Monetary`` and (with ``with_latest``) the latest row's id, time and
    attributes. Recency is left out because it depends on a snapshot; add it
    with :func:`with_recency`.
    """
    cols = {**aggregate_columns(), **rfm_columns()}
    if with_latest:
        cols["_latest"] = latest_row_column()
    agg = loaded.where(F.col(CUSTOMER_ID).isNotNull()).groupBy(CUSTOMER_ID).agg(
        *[c.alias(n) for n, c in cols.items()]
    )
    if not with_latest:
        return agg
    return agg.select(
        "*",
        F.col("_latest.id").alias("latest_transaction_id"),
        F.col("_latest.time").alias("latest_time"),
        *[F.col(f"_latest.{a}").alias(a) for a in LATEST_ATTRIBUTES],
    ).drop("_latest")


def with_recency(activity: DataFrame, snapshot, time_col: str = "last_transaction_time") -> DataFrame:
    return activity.withColumn(
        "Recency", whole_days_between(time_col, wallclock_literal(snapshot))
    )


def customer_features(loaded: DataFrame, snapshot) -> DataFrame:
    """The model-input customer table without a label (15 columns, deterministic)."""
    act = with_recency(customer_activity(loaded), snapshot)
    return act.select(
        CUSTOMER_ID,
        "total_amount",
        "avg_amount",
        "std_amount",
        "transaction_count",
        "Recency",
        "Frequency",
        "Monetary",
        *LATEST_ATTRIBUTES,
    )


def latest_customer_attributes(loaded: DataFrame) -> DataFrame:
    """The latest row of each customer: its id, time and seven attributes."""
    agg = loaded.where(F.col(CUSTOMER_ID).isNotNull()).groupBy(CUSTOMER_ID).agg(
        latest_row_column().alias("_latest")
    )
    return agg.select(
        CUSTOMER_ID,
        F.col("_latest.id").alias(TRANSACTION_ID),
        F.col("_latest.time").alias("latest_time"),
        *[F.col(f"_latest.{a}").alias(a) for a in LATEST_ATTRIBUTES],
    )


def credit_debit_totals(loaded: DataFrame) -> DataFrame:
    """Per customer, totals and counts of debits (amount > 0) and credits (amount < 0)."""
    amount = _amount()
    return (
        loaded.where(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("debit_total"),
            F.count(F.when(amount > 0, F.lit(1))).alias("debit_count"),
            F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0.0)).alias("credit_total"),
            F.count(F.when(amount < 0, F.lit(1))).alias("credit_count"),
        )
    )


def customer_monthly_activity(loaded: DataFrame) -> DataFrame:
    """Per customer and calendar month of the start time: count, signed and absolute totals."""
    amount = _amount()
    t = F.col(START_TIME)
    return (
        loaded.where(F.col(CUSTOMER_ID).isNotNull() & t.isNotNull())
        .groupBy(
            CUSTOMER_ID,
            F.year(t).cast("int").alias("TransactionYear"),
            F.month(t).cast("int").alias("TransactionMonth"),
        )
        .agg(
            F.count(TRANSACTION_ID).alias("transaction_count"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
            F.coalesce(F.sum(F.abs(amount)), F.lit(0.0)).alias("monetary"),
        )
    )


def customer_currency_totals(loaded: DataFrame) -> DataFrame:
    """Per customer and currency: count, signed and absolute totals, debits and credits.

    Amounts are in the transaction's own currency, so the per-customer totals
    add unlike units whenever a customer pays in more than one. Here each
    currency is kept apart; rows without a currency form their own (null)
    group, so a customer's groups still add up to the customer's totals.
    """
    amount = _amount()
    return (
        loaded.where(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID, "CurrencyCode")
        .agg(
            F.count(TRANSACTION_ID).alias("transaction_count"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
            F.coalesce(F.sum(F.abs(amount)), F.lit(0.0)).alias("monetary"),
            F.coalesce(F.sum(F.when(amount > 0, amount)), F.lit(0.0)).alias("debit_total"),
            F.coalesce(F.sum(F.when(amount < 0, -amount)), F.lit(0.0)).alias("credit_total"),
        )
    )


def customer_tenure(loaded: DataFrame) -> DataFrame:
    """Per customer: first and latest start time, whole days between them, active days, id count.

    Tenure on the platform and the number of distinct days with activity are
    standard credit features that recency and frequency do not capture. Rows
    without a parsed time count towards ``transaction_count`` only; a customer
    with no time at all has null times, tenure and 0 active days. The distinct
    day count is pre-aggregated per (customer, day) before it is shuffled.
    """
    t = F.col(START_TIME)
    agg = (
        loaded.where(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(
            F.min(t).alias("first_transaction_time"),
            F.max(t).alias("last_transaction_time"),
            F.count_distinct(F.to_date(t)).alias("active_days"),
            F.count(TRANSACTION_ID).alias("transaction_count"),
        )
    )
    return agg.select(
        CUSTOMER_ID,
        "first_transaction_time",
        "last_transaction_time",
        whole_days_between("first_transaction_time", "last_transaction_time").alias("tenure_days"),
        "active_days",
        "transaction_count",
    )


def rfm_for_snapshots(activity: DataFrame, runs: list[tuple[int, object]]) -> DataFrame:
    """RFM of every customer as of each ``(run_id, snapshot)``.

    The aggregate does not depend on the snapshot, so it is computed once and
    each run only adds its Recency expression; the runs' projections are
    unioned (the run list is configuration, a handful of rows).
    """
    parts = [
        activity.select(
            F.lit(run_id).cast("long").alias("run_id"),
            CUSTOMER_ID,
            whole_days_between("last_transaction_time", wallclock_literal(snap)).alias("Recency"),
            "Frequency",
            "Monetary",
        )
        for run_id, snap in runs
    ]
    if not parts:
        raise ValueError("no scoring runs given")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
