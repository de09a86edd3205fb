"""Exact measures of probabilities against known outcomes, at any number of rows.

Areas and distances under a ROC curve need, for every score, the rows of each
outcome below it. Rows are first counted per distinct score. The scores are then
sorted in ranges and counted along each range; what lies before a range comes
from one row per range. So no task sorts or adds up more than its own range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.functions.columns import safe_ratio
from riskspark.session import checkpoint_dir


def counts_below(scored: DataFrame, group: str, label: str, score: str) -> DataFrame:
    """Per group and distinct score: rows of each outcome there (``ones``, ``zeros``) and below it."""
    counts = scored.groupBy(group, F.col(score).alias("score")).agg(
        F.count(F.when(F.col(label) == 1, 1)).alias("ones"), F.count(F.when(F.col(label) == 0, 1)).alias("zeros")
    )
    checkpoint_dir(scored.sparkSession)
    ordered = counts.orderBy(group, "score").checkpoint(eager=True).withColumn("range", F.spark_partition_id())
    ranges = ordered.groupBy(group, "range").agg(F.sum("ones").alias("ones"), F.sum("zeros").alias("zeros"))
    before = Window.partitionBy(group).orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranges.select(
        group, "range", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(f"{c}_before") for c in ("ones", "zeros")]
    )
    inside = Window.partitionBy(group, "range").orderBy("score").rowsBetween(Window.unboundedPreceding, -1)
    along = ordered.withColumns({f"{c}_inside": F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in ("ones", "zeros")})
    return along.join(ranges, [group, "range"]).select(
        group, "score", "ones", "zeros", *[(F.col(f"{c}_before") + F.col(f"{c}_inside")).alias(f"{c}_below") for c in ("ones", "zeros")]
    )


def binary_metrics(scored: DataFrame, group: str, label: str, score: str, threshold: float = 0.5) -> DataFrame:
    """One row per ``group`` value with the measures of ``score`` as the probability that ``label`` is 1.

    Columns: ``rows``, ``ones`` (label 1), ``roc_auc`` (share of pairs of one row
    of each outcome in which the 1 scores higher, equal scores counting half),
    ``ks`` (greatest difference between the outcomes' shares at or below a score),
    ``brier`` (mean squared error), ``false_positives`` and ``false_negatives`` at
    ``threshold``. Rows without a label or score are left out. ``roc_auc`` and
    ``ks`` are null for a group that lacks one of the outcomes.
    """
    known = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    wrong = F.col(score) >= threshold
    totals = known.groupBy(group).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(F.when(F.col(label) == 1, 1)).alias("ones"),
        F.avg(F.pow(F.col(score) - F.col(label), 2)).alias("brier"),
        F.count(F.when((F.col(label) == 0) & wrong, 1)).alias("false_positives"),
        F.count(F.when((F.col(label) == 1) & ~wrong, 1)).alias("false_negatives"),
    )
    below = counts_below(known, group, label, score)
    all_ones, all_zeros = F.col("all_ones").cast("double"), F.col("all_zeros").cast("double")
    curve = below.join(totals.select(group, F.col("ones").alias("all_ones"), (F.col("rows") - F.col("ones")).alias("all_zeros")), group)
    gap = safe_ratio(F.col("ones_below") + F.col("ones"), all_ones) - safe_ratio(F.col("zeros_below") + F.col("zeros"), all_zeros)
    won = F.col("ones") * (F.col("zeros_below") + F.col("zeros") / 2)
    ranked = curve.groupBy(group).agg(F.sum(safe_ratio(won, all_ones * all_zeros)).alias("roc_auc"), F.max(F.abs(gap)).alias("ks"))
    return totals.join(ranked, group).select(
        group, "rows", "ones", "roc_auc", "ks", "brier", "false_positives", "false_negatives"
    )
