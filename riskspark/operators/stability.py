"""Population stability index (PSI): how far a score's distribution has moved.

The baseline population's scores are cut into ``bins`` groups of equal size at
its exact quantiles; every other population is bucketed with the same edges,
and

    PSI = sum over bins of (actual share - baseline share) * ln(actual / baseline)

with half a row added to every bin so that an empty one stays finite. The
usual reading: below 0.1 stable, 0.1 to 0.25 worth watching, above 0.25 shifted.

All of it runs as Spark jobs: the edges come from the distributed exact
quantiles, bucketing is a projection with the edges as literals, and one
partial aggregate counts rows per (population, bin), so only populations x bins
numbers are ever shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.quantiles import exact_quantiles

STABLE_BELOW = 0.1
SHIFTED_ABOVE = 0.25


def quantile_edges(values: DataFrame, column: str, bins: int = 10) -> list[float]:
    """Inner bin edges at the baseline's exact quantiles 1/bins .. (bins-1)/bins, ties merged."""
    if bins < 2:
        raise ValueError("at least two bins are needed")
    probs = [j / bins for j in range(1, bins)]
    edges, n = exact_quantiles(values, column, probs)
    if n == 0:
        raise ValueError(f"the baseline has no {column} values to cut into bins")
    return sorted(set(edges))


def bin_index(column: str, edges: list[float]) -> Column:
    """0-based bin of a value: the number of edges strictly below it (an edge value falls low)."""
    c = F.col(column)
    index = F.lit(0)
    for e in edges:
        index = index + (c > F.lit(float(e))).cast("int")
    return index


def stability_index(
    scores: DataFrame,
    group: str,
    baseline,
    column: str,
    bins: int = 10,
    smoothing: float = 0.5,
) -> DataFrame:
    """PSI of every group's ``column`` against the group whose key equals ``baseline``.

    Rows with a null score are left out. ``smoothing`` is added to each bin's count. Returns the group key, the scored rows
    and the index; the baseline's own index is 0.
    """
    present = scores.where(F.col(column).isNotNull() & F.col(group).isNotNull())
    edges = quantile_edges(present.where(F.col(group) == F.lit(baseline)), column, bins)
    counts = (
        present.groupBy(F.col(group).alias("g"), bin_index(column, edges).alias("bin"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    cells = counts.select("g").distinct().select(
        "g", F.explode(F.sequence(F.lit(0), F.lit(len(edges)))).alias("bin")
    )
    # The frames below hold populations x bins cells, never the scored rows.
    filled = cells.join(counts, ["g", "bin"], "left").withColumn("n", F.coalesce("n", F.lit(0)))
    per_group = Window.partitionBy("g")
    shares = filled.withColumns(
        {
            "rows": F.sum("n").over(per_group),
            "share": (F.col("n") + smoothing) / F.sum(F.col("n") + smoothing).over(per_group),
        }
    )
    base = shares.where(F.col("g") == F.lit(baseline)).select("bin", F.col("share").alias("base_share"))
    terms = shares.join(base, "bin", "left").withColumn(
        "term", (F.col("share") - F.col("base_share")) * F.log(F.col("share") / F.col("base_share"))
    )
    return terms.groupBy("g").agg(F.max("rows").alias("rows"), F.sum("term").alias("psi")).select(
        F.col("g").alias(group), F.col("rows").cast("long"), "psi"
    )


def stability_status(psi) -> Column:
    """'stable', 'watch' or 'shifted' by the usual PSI cut-offs; null when there is no index."""
    p = psi if isinstance(psi, Column) else F.col(psi)
    return (
        F.when(p.isNull(), F.lit(None).cast("string"))
        .when(p < F.lit(STABLE_BELOW), F.lit("stable"))
        .when(p <= F.lit(SHIFTED_ABOVE), F.lit("watch"))
        .otherwise(F.lit("shifted"))
    )
