"""Exact, linearly interpolated quantiles computed without a single-task merge.

Spark's ``percentile`` aggregate merges a map of every distinct value into one
task for a global quantile. Here the work stays distributed and JVM-side:

1. count rows per distinct value (a partial aggregate and one shuffle);
2. sort the distinct values globally (range partitioning) and checkpoint them,
   so every later pass sees the same partitions;
3. total the counts per partition (one number per partition) to find which
   partition holds each wanted rank;
4. a running sum over only those partitions (each bounded by a partition's
   size) picks the values at the wanted ranks.

The position of quantile p among n sorted values is p(n-1) (0-based); the
result interpolates between the values at its floor and ceiling.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.session import checkpoint_dir


def _sorted_counts(values: DataFrame, column: str) -> DataFrame:
    counts = (
        values.where(F.col(column).isNotNull())
        .groupBy(F.col(column).cast("double").alias("v"))
        .agg(F.count(F.lit(1)).alias("c"))
    )
    checkpoint_dir(values.sparkSession)
    return counts.orderBy("v").checkpoint(eager=True).withColumn("pid", F.spark_partition_id())


class RankedValues:
    """Distinct values of a column, globally sorted and checkpointed, with per-partition counts."""

    def __init__(self, values: DataFrame, column: str):
        self.ordered = _sorted_counts(values, column)
        rows = self.ordered.groupBy("pid").agg(F.sum("c").alias("t")).collect()
        self.totals = sorted((r["pid"], int(r["t"])) for r in rows)
        self.n = sum(t for _, t in self.totals)

    def values_at(self, ranks: Sequence[int]) -> dict[int, float]:
        """The value at each 1-based rank of the sorted values."""
        wanted: dict[int, list[tuple[int, int]]] = {}
        offset = 0
        for pid, t in self.totals:
            for r in ranks:
                if offset < r <= offset + t:
                    wanted.setdefault(pid, []).append((r, r - offset))
            offset += t
        if not wanted:
            return {}
        # Only the partitions holding a wanted rank are scanned in order; each
        # is one range of the sort, so no task sees more than one partition.
        frame = Window.partitionBy("pid").orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        running = self.ordered.where(F.col("pid").isin(list(wanted))).withColumn("cum", F.sum("c").over(frame))
        cond = None
        for pid, pairs in wanted.items():
            for _, local in pairs:
                c = (F.col("pid") == pid) & (F.col("cum") - F.col("c") < local) & (F.col("cum") >= local)
                cond = c if cond is None else cond | c
        found = running.where(cond).select("pid", "v", "c", "cum").collect()
        out = {}
        for pid, pairs in wanted.items():
            for rank, local in pairs:
                for row in found:
                    if row["pid"] == pid and row["cum"] - row["c"] < local <= row["cum"]:
                        out[rank] = float(row["v"])
        return out


def exact_quantiles(values: DataFrame, column: str, probs: Sequence[float]) -> tuple[list, int]:
    """Exact quantiles of a column for each probability; ``None`` when there are no values."""
    ranked = RankedValues(values, column)
    n = ranked.n
    if n == 0:
        return [None for _ in probs], 0
    positions = []
    ranks = set()
    for p in probs:
        pos = p * (n - 1)
        lo, hi = math.floor(pos), math.ceil(pos)
        positions.append((pos, lo, hi))
        ranks.update({lo + 1, hi + 1})
    at = ranked.values_at(sorted(ranks))
    out = []
    for pos, lo, hi in positions:
        a, b = at[lo + 1], at[hi + 1]
        out.append(a + (pos - lo) * (b - a))
    return out, n
