"""Join helpers that broadcast a side only after checking its size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rough width of a small-side row when estimating the broadcast size.
DEFAULT_ROW_BYTES = 512


def broadcast_limit_bytes(df: DataFrame) -> int:
    """The session's broadcast threshold; -1 disables broadcasting."""
    raw = df.sparkSession.conf.get("spark.sql.autoBroadcastJoinThreshold", "10485760")
    raw = raw.strip().lower()
    units = {"b": 1, "k": 1 << 10, "kb": 1 << 10, "m": 1 << 20, "mb": 1 << 20, "g": 1 << 30, "gb": 1 << 30}
    for suffix in sorted(units, key=len, reverse=True):
        if raw.endswith(suffix) and raw[: -len(suffix)].strip().lstrip("-").isdigit():
            return int(raw[: -len(suffix)]) * units[suffix]
    return int(raw)


def join_checked(
    large: DataFrame,
    small: DataFrame,
    on,
    how: str = "inner",
    row_bytes: int = DEFAULT_ROW_BYTES,
) -> DataFrame:
    """Join ``large`` with ``small``, broadcasting ``small`` only if it is proven small.

    The small side is counted first (one cheap job over a pruned scan); it is
    broadcast when ``rows * row_bytes`` fits the session's broadcast threshold,
    and otherwise joined with an ordinary shuffle join.
    """
    limit = broadcast_limit_bytes(large)
    if limit > 0:
        rows = small.count()
        if rows * row_bytes <= limit:
            return large.join(F.broadcast(small), on, how)
    return large.join(small, on, how)
