"""Customer aggregates kept up to date batch by batch, restartable without double counting.

The persisted customer table holds mergeable statistics per customer: count,
sum, mean and sum of squared deviations of the amounts (merged with the
parallel formula of Chan, Golub and LeVeque), id count, sum of |amount| and
latest start time::

    state/version=<v>/        the customer table after run v
    ledger/version=<v>/       the BatchIds that run v applied

A run aggregates all batches that no ledger entry lists, whatever their order,
merges them into the previous version with a full outer join on the customer
(both sides are one row per customer), writes the next version and only then
its ledger entry. A run that died before its entry was complete is simply
redone, overwriting its half-written version.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskspark.functions.columns import clean_amount
from riskspark.functions.time import parse_wallclock
from riskspark.schema import CUSTOMER_ID, START_TIME, TRANSACTION_ID
from riskspark.session import finished_folders

STATE_COLUMNS = ["CustomerId", "n", "total", "mean", "m2", "transaction_count", "Monetary", "last_transaction_time"]


def batch_statistics(rows: DataFrame) -> DataFrame:
    """Mergeable per-customer statistics of a set of raw transaction rows."""
    a = clean_amount("Amount")
    return (
        rows.where(F.col(CUSTOMER_ID).isNotNull())
        .groupBy(CUSTOMER_ID)
        .agg(
            F.count(a).alias("n"),
            F.sum(a).alias("total"),
            F.avg(a).alias("mean"),
            (F.var_pop(a) * F.count(a)).alias("m2"),
            F.count(TRANSACTION_ID).alias("transaction_count"),
            F.sum(F.abs(a)).alias("Monetary"),
            F.max(parse_wallclock(START_TIME)).alias("last_transaction_time"),
        )
    )


def _sum_nullable(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), b).when(b.isNull(), a).otherwise(a + b)


def merge_statistics(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two per-customer statistic tables (full outer join on the customer)."""
    o = old.select([F.col(c).alias(f"o_{c}") if c != CUSTOMER_ID else F.col(c) for c in STATE_COLUMNS])
    n = new.select([F.col(c).alias(f"n_{c}") if c != CUSTOMER_ID else F.col(c) for c in STATE_COLUMNS])
    j = o.join(n, CUSTOMER_ID, "full_outer")
    on = F.coalesce(F.col("o_n"), F.lit(0))
    nn = F.coalesce(F.col("n_n"), F.lit(0))
    count = on + nn
    om = F.col("o_mean")
    nm = F.col("n_mean")
    delta = nm - om
    mean = (
        F.when(on == 0, nm)
        .when(nn == 0, om)
        .otherwise(om + delta * nn.cast("double") / count.cast("double"))
    )
    m2 = (
        F.when(on == 0, F.col("n_m2"))
        .when(nn == 0, F.col("o_m2"))
        .otherwise(F.col("o_m2") + F.col("n_m2") + delta * delta * on.cast("double") * nn.cast("double") / count.cast("double"))
    )
    return j.select(
        CUSTOMER_ID,
        count.cast("long").alias("n"),
        _sum_nullable(F.col("o_total"), F.col("n_total")).alias("total"),
        mean.alias("mean"),
        m2.alias("m2"),
        (F.coalesce(F.col("o_transaction_count"), F.lit(0)) + F.coalesce(F.col("n_transaction_count"), F.lit(0)))
        .cast("long")
        .alias("transaction_count"),
        _sum_nullable(F.col("o_Monetary"), F.col("n_Monetary")).alias("Monetary"),
        F.greatest(F.col("o_last_transaction_time"), F.col("n_last_transaction_time")).alias("last_transaction_time"),
    )


def customer_table(state: DataFrame) -> DataFrame:
    """The published aggregates from the mergeable statistics."""
    n = F.col("n")
    return state.select(
        CUSTOMER_ID,
        F.coalesce(F.col("total"), F.lit(0.0)).alias("total_amount"),
        F.when(n > 0, F.col("mean")).alias("avg_amount"),
        F.when(n >= 2, F.sqrt(F.greatest(F.col("m2"), F.lit(0.0)) / (n - 1))).otherwise(F.lit(0.0)).alias("std_amount"),
        "transaction_count",
        F.coalesce(F.col("Monetary"), F.lit(0.0)).alias("Monetary"),
        "last_transaction_time",
    )


def applied_versions(spark: SparkSession, root: str) -> list[int]:
    """The runs whose batches are recorded in the ledger under ``root``, in order."""
    return sorted(int(path.rpartition("version=")[2]) for path in finished_folders(spark, f"{root}/ledger"))


def pending_batches(raw: DataFrame, root: str) -> DataFrame:
    """The rows of batches that no run has recorded yet."""
    spark = raw.sparkSession
    entries = [f"{root}/ledger/version={version}" for version in applied_versions(spark, root)]
    return raw.join(spark.read.parquet(*entries).select("BatchId"), "BatchId", "left_anti") if entries else raw


def record_batches(rows: DataFrame, root: str, version: int) -> None:
    """Note the batches of ``rows`` as applied by run ``version``; comes last in a run."""
    rows.select("BatchId").distinct().write.mode("overwrite").parquet(f"{root}/ledger/version={version}")


def apply_batches(raw: DataFrame, root: str) -> int:
    """Apply every batch that no earlier run recorded, in one merge; returns the newest version."""
    spark = raw.sparkSession
    version = max(applied_versions(spark, root), default=0)
    pending = pending_batches(raw, root)
    if version and pending.isEmpty():
        return version
    stats = batch_statistics(pending)
    if version:
        stats = merge_statistics(spark.read.parquet(f"{root}/state/version={version}"), stats)
    version += 1
    stats.write.mode("overwrite").parquet(f"{root}/state/version={version}")
    record_batches(pending, root, version)
    return version


def current_aggregates(spark: SparkSession, root: str, version: int) -> DataFrame:
    return customer_table(spark.read.parquet(f"{root}/state/version={version}"))
