"""How long customers stay active, with those still active at the end counted as such."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.time import whole_days_between, wallclock_literal
from riskspark.schema import CUSTOMER_ID, START_TIME


def survival_curve(loaded: DataFrame, snapshot, lapse_days: int = 30, group: str = "ChannelId") -> DataFrame:
    """Kaplan-Meier estimate of the share of customers still active after a number of days.

    A customer's duration runs from the first to the last start time, in whole
    days. It ended in a lapse if the last one lies ``lapse_days`` or more before
    ``snapshot``; otherwise the customer may go on and is censored. Customers are
    grouped by the lowest value of ``group`` among their first rows (null if none).
    Returns ``group``, ``day``, ``at_risk``, ``lapsed``, ``censored`` and
    ``survival``, a row for each duration that occurs. Rows without a customer or a
    start time are left out.
    """
    t = F.col(START_TIME)
    first = F.min(F.struct(t.alias("time"), F.col(group).isNull().alias("missing"), F.col(group).alias("value")))
    customers = loaded.where(F.col(CUSTOMER_ID).isNotNull() & t.isNotNull()).groupBy(CUSTOMER_ID).agg(first.alias("first"), F.max(t).alias("last"))
    lapsed = whole_days_between("last", wallclock_literal(snapshot)) >= lapse_days
    # From here on there is one row per group and day, few whatever the number of customers.
    days = customers.groupBy(F.col("first.value").alias(group), whole_days_between("first.time", "last").alias("day")).agg(
        F.count(F.when(lapsed, 1)).alias("lapsed"), F.count(F.when(~lapsed, 1)).alias("censored")
    )
    order = Window.partitionBy(group).orderBy("day")
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = days.withColumn("at_risk", F.sum(F.col("lapsed") + F.col("censored")).over(onwards))
    survival = F.product(1 - F.col("lapsed") / F.col("at_risk")).over(upto)
    return at_risk.select(group, "day", "at_risk", "lapsed", "censored", survival.alias("survival"))
