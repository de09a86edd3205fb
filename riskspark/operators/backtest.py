"""Customers as they stood at past instants, and what they did afterwards."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.functions.columns import clean_amount
from riskspark.functions.time import whole_days_between, wallclock_literal
from riskspark.schema import AMOUNT, CUSTOMER_ID, START_TIME, TRANSACTION_ID


def histories_at(loaded: DataFrame, snapshots: Mapping[int, object], outcome_days: int = 30) -> DataFrame:
    """Recency, frequency and monetary value at each snapshot, and the transactions that followed.

    ``snapshots`` maps run ids to instants; they are configuration, a handful. One
    aggregate over the rows covers them all. Returns one row per run and customer
    with a row before the run's snapshot: ``run_id``, ``CustomerId``, ``Recency``,
    ``Frequency``, ``Monetary``, from rows before the snapshot alone, and
    ``later_transactions``: rows with an id from the snapshot up to, but not
    including, ``outcome_days`` later; null in runs where those days end after the
    latest row, since more may come.
    """
    t, amount = F.col(START_TIME), F.abs(clean_amount(AMOUNT))
    length = F.expr(f"interval {int(outcome_days)} days")
    instants = {run: wallclock_literal(at) for run, at in snapshots.items()}
    per_run = []
    for run, at in instants.items():
        before, after = t < at, (t >= at) & (t < at + length)
        per_run.append(
            F.struct(
                F.lit(int(run)).cast("long").alias("run_id"),
                at.alias("at"),
                F.max(F.when(before, t)).alias("last_time"),
                F.count(F.when(before, F.col(TRANSACTION_ID))).alias("Frequency"),
                F.coalesce(F.sum(F.when(before, amount)), F.lit(0.0)).alias("Monetary"),
                F.count(F.when(after, F.col(TRANSACTION_ID))).alias("later"),
            )
        )
    latest = loaded.agg(F.max(t)).first()[0]
    known = F.col("run.at") + length <= wallclock_literal(latest) if latest is not None else F.lit(False)
    customers = loaded.where(F.col(CUSTOMER_ID).isNotNull() & t.isNotNull()).groupBy(CUSTOMER_ID).agg(F.array(*per_run).alias("runs"))
    return (
        customers.select(CUSTOMER_ID, F.explode("runs").alias("run"))
        .where("run.last_time is not null")
        .select(
            "run.run_id",
            CUSTOMER_ID,
            whole_days_between("run.last_time", "run.at").alias("Recency"),
            "run.Frequency",
            "run.Monetary",
            F.when(known, F.col("run.later")).alias("later_transactions"),
        )
    )


def outcome_shares(backtest: DataFrame) -> DataFrame:
    """Per run and risk label: customers, and the share that did nothing afterwards (null if not known yet)."""
    return backtest.groupBy("run_id", "is_high_risk").agg(
        F.count(F.lit(1)).alias("customers"), F.avg("disengaged").alias("disengaged_share")
    )
