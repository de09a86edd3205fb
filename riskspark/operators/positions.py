"""Row positions over a globally sorted DataFrame without a single-task window.

``row_number()`` over an unpartitioned window moves every row into one task.
Instead the sorted result is materialised once (a reliable checkpoint), each
partition's row count is gathered (one small row per partition), and a row's
position is its partition's offset plus its index inside the partition, which
``monotonically_increasing_id`` already encodes in its low 33 bits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import checkpoint_dir

_ROW_BITS = 33


def with_sorted_position(ordered: DataFrame, name: str = "position") -> DataFrame:
    """Add a 1-based ``name`` column following the order of a sorted DataFrame."""
    checkpoint_dir(ordered.sparkSession)
    frozen = ordered.checkpoint(eager=True)
    tagged = frozen.withColumn("_pid", F.spark_partition_id()).withColumn(
        "_mid", F.monotonically_increasing_id()
    )
    counts = sorted(
        (r["_pid"], r["n"]) for r in tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("n")).collect()
    )
    offsets = {}
    running = 0
    for pid, n in counts:
        offsets[pid] = running
        running += n
    if offsets:
        offset_map = F.create_map(*[x for pid, off in offsets.items() for x in (F.lit(pid), F.lit(off))])
        offset = F.element_at(offset_map, F.col("_pid"))
    else:
        offset = F.lit(0)
    local_index = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return tagged.withColumn(name, (offset + local_index + 1).cast("long")).drop("_pid", "_mid")
