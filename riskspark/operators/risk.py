"""Cluster profiles, the cluster risk score and the proxy high-risk label.

The score works on the k cluster rows only (k is a small configured number),
so its windows see k rows; it never touches customer rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RULES = ("as_written", "disengaged")


def cluster_profile(labelled: DataFrame, cluster_col: str = "Cluster") -> DataFrame:
    """Members and mean raw Recency, Frequency and Monetary of each cluster."""
    return (
        labelled.where(F.col(cluster_col).isNotNull())
        .groupBy(F.col(cluster_col).cast("int").alias("Cluster"))
        .agg(
            F.count(F.lit(1)).alias("customers"),
            F.avg(F.col("Recency").cast("double")).alias("Recency"),
            F.avg(F.col("Frequency").cast("double")).alias("Frequency"),
            F.avg(F.col("Monetary").cast("double")).alias("Monetary"),
        )
    )


def average_rank(col: str, ascending: bool = True) -> Column:
    """Rank over all rows, tied values sharing the mean of their ranks; null stays null.

    Meant for small tables (the k cluster rows): the window is unpartitioned.
    """
    order = F.col(col).asc() if ascending else F.col(col).desc()
    first = F.rank().over(Window.orderBy(order))
    ties = F.count(F.lit(1)).over(Window.partitionBy(col))
    return F.when(F.col(col).isNotNull(), first + (ties - 1) / F.lit(2.0)).cast("double")


def score_clusters(profile: DataFrame) -> DataFrame:
    """Ranks, both rule scores and the pick of each rule, one row per cluster.

    as_written = rank(Recency desc) - rank(Frequency) - rank(Monetary);
    disengaged = rank(Recency asc) - rank(Frequency) - rank(Monetary). The
    highest score wins; a tie goes to the lowest cluster id.
    """
    ranked = profile.select(
        F.col("Cluster").cast("int").alias("Cluster"),
        F.col("Recency").cast("double").alias("Recency"),
        F.col("Frequency").cast("double").alias("Frequency"),
        F.col("Monetary").cast("double").alias("Monetary"),
    ).withColumns(
        {
            "rank_recency_desc": average_rank("Recency", ascending=False),
            "rank_recency_asc": average_rank("Recency", ascending=True),
            "rank_frequency": average_rank("Frequency"),
            "rank_monetary": average_rank("Monetary"),
        }
    )
    scored = ranked.withColumns(
        {
            "score_as_written": F.col("rank_recency_desc") - F.col("rank_frequency") - F.col("rank_monetary"),
            "score_disengaged": F.col("rank_recency_asc") - F.col("rank_frequency") - F.col("rank_monetary"),
        }
    )
    for rule in RULES:
        order = Window.orderBy(F.col(f"score_{rule}").desc_nulls_last(), F.col("Cluster").asc())
        scored = scored.withColumn(f"high_risk_{rule}", F.row_number().over(order) == 1)
    return scored.orderBy("Cluster")


def pick_high_risk_cluster(profile: DataFrame, rule: str = "as_written") -> int:
    """The id of the high-risk cluster under a rule (one value to the driver)."""
    if rule not in RULES:
        raise ValueError(f"unknown rule {rule!r}; expected one of {RULES}")
    row = score_clusters(profile).where(F.col(f"high_risk_{rule}")).select("Cluster").collect()
    if not row:
        raise ValueError("no clusters to score")
    return int(row[0]["Cluster"])


def risk_label(cluster: Column, high_risk_cluster: int) -> Column:
    """1 for members of the high-risk cluster, 0 for other clustered rows, null when unclustered."""
    return F.when(cluster.isNotNull(), (cluster == F.lit(high_risk_cluster)).cast("int")).cast("int")


def label_shares(labelled: DataFrame, label_col: str = "is_high_risk") -> DataFrame:
    """Customers and share per non-null label value."""
    counts = labelled.where(F.col(label_col).isNotNull()).groupBy(label_col).agg(
        F.count(F.lit(1)).alias("customers")
    )
    total = F.sum("customers").over(Window.partitionBy(F.lit(1)))
    return counts.select(
        F.col(label_col).cast("int").alias(label_col),
        "customers",
        (F.col("customers") / total).alias("share"),
    )
