"""Late arrivals: rows much older than the newest row seen before them in their file.

The newest earlier time is a running maximum in line order, computed as a
two-level prefix scan so that no task ever holds a whole file: lines are cut
into fixed-size chunks, each chunk's maximum is taken, a running maximum over
the (few) chunk maxima gives every chunk the newest time before it, and a
window inside each chunk (at most ``chunk_lines`` rows) finishes the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskspark.operators.joins import join_checked


def running_max_before(
    rows: DataFrame, group: str, order: str, value: str, name: str = "watermark_time", chunk_lines: int = 100_000
) -> DataFrame:
    """Add ``name``: the greatest ``value`` of earlier rows (by ``order``) in the same ``group``."""
    chunk = F.floor(F.col(order) / F.lit(chunk_lines)).cast("long")
    chunked = rows.withColumn("_chunk", chunk)
    maxima = chunked.groupBy(group, "_chunk").agg(F.max(value).alias("_chunk_max"))
    before = Window.partitionBy(group).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    prior = maxima.select(group, "_chunk", F.max("_chunk_max").over(before).alias("_prior"))
    joined = join_checked(chunked, prior, [group, "_chunk"], "left", row_bytes=128)
    inside = Window.partitionBy(group, "_chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    running = F.max(value).over(inside)
    return joined.withColumn(name, F.greatest(F.col("_prior"), running)).drop("_chunk", "_prior")


def late_rows(
    rows: DataFrame, group: str, order: str, time_col: str, id_col: str, threshold_seconds: int = 86400
) -> DataFrame:
    """Rows more than ``threshold_seconds`` older than the newest earlier row of their group."""
    with_wm = running_max_before(rows.where(F.col(time_col).isNotNull()), group, order, time_col)
    delay = F.floor(
        (F.col("watermark_time") - F.col(time_col)).cast("interval second").cast("decimal(20,6)")
    ).cast("long")
    late = with_wm.where(
        F.col("watermark_time").isNotNull()
        & (F.col(time_col) < F.col("watermark_time") - F.expr(f"INTERVAL {threshold_seconds} SECONDS"))
    )
    return late.select(
        group,
        order,
        id_col,
        F.col(time_col).alias("start_time"),
        "watermark_time",
        delay.alias("delay_seconds"),
    )
