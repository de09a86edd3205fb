"""Quantiles over any range of days, from one small stored summary per day.

A summary holds a day's number of values and POINTS of them, evenly spaced by
rank, so each point stands for an equal part of the day. The points of several
days, weighted by those parts, give the quantiles of all their values to within
one hundredth of their number. Summaries never change once stored: a day that gets
late values simply has another one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import clean_amount
from riskspark.schema import AMOUNT, START_TIME

#: Values kept of a day, and the accuracy that they are picked with (one part in so many).
POINTS, ACCURACY = 400, 2000


def daily_summaries(loaded: DataFrame) -> DataFrame:
    """``day``, ``count`` and ``points`` for each date of the start times; null and NaN amounts are left out."""
    middles = [(i + 0.5) / POINTS for i in range(POINTS)]
    amount = clean_amount(AMOUNT)
    return (
        loaded.where(F.col(START_TIME).isNotNull())
        .groupBy(F.to_date(START_TIME).alias("day"))
        .agg(F.count(amount).alias("count"), F.percentile_approx(amount, middles, ACCURACY).alias("points"))
    )


def quantiles_of_periods(summaries: DataFrame, windows: Sequence[int] = (1, 7, 30)) -> DataFrame:
    """Quartiles of the values of the last days, for every day with a summary and each number of days.

    Returns ``day``, ``window_days``, ``count`` and ``q25``, ``q50``, ``q75``, which
    are values that occurred; null without any.
    """
    days = summaries.select("day").distinct()
    spread = summaries.select("count", "points", F.col("day").alias("of"), F.explode(F.array(*map(F.lit, windows))).alias("window_days"))
    spread = spread.withColumn("day", F.explode(F.sequence("of", F.expr("date_add(of, window_days - 1)")))).join(days, "day", "left_semi")
    keys = ["day", "window_days"]
    counts = spread.groupBy(*keys).agg(F.sum("count").alias("count"))
    # A point weighs as much as its day has values: POINTS times what it stands for, in whole numbers.
    points = spread.select(*keys, F.col("count").alias("weight"), F.explode("points").alias("value"))
    upto = Window.partitionBy(*keys).orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = points.withColumn("reached", F.sum("weight").over(upto)).join(counts, keys)
    quantiles = [
        F.min(F.when(F.col("reached") >= share * POINTS * F.col("count"), F.col("value"))).alias(name)
        for name, share in (("q25", 0.25), ("q50", 0.5), ("q75", 0.75))
    ]
    return counts.join(ranked.groupBy(*keys).agg(*quantiles), keys, "left").select(*keys, "count", "q25", "q50", "q75")
