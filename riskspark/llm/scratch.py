"""Intermediate tables in the shared checkpoint folder.

A written table cuts lineage like a checkpoint, survives lost executors, can be
read column by column, and gives the joins after it plain exchanges on both
sides, which adaptive execution can split when a key is hot.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.session import scratch_path


#: Arrow batches of texts, in bytes. A task holds several copies of a batch, in the JVM and in Python, and both keep
#: the memory for later tasks. Texts are hashed in smaller slices anyway, so larger batches would save no time.
BATCH_BYTES = 2 << 20


def small_batches(df: DataFrame) -> DataFrame:
    """``df``, with its session's Arrow batches held at BATCH_BYTES or less from now on."""
    name, conf = "spark.sql.execution.arrow.maxBytesPerBatch", df.sparkSession.conf
    size = conf.get(name)
    if not size.rstrip("b").isdigit() or not 0 < int(size.rstrip("b")) <= BATCH_BYTES:
        conf.set(name, f"{BATCH_BYTES}b")
    return df


def stored(df: DataFrame, name: str, **options: str) -> DataFrame:
    """Write ``df`` to a fresh folder in shared storage, with the Parquet writer's ``options``, and read it back."""
    spark = df.sparkSession
    path = scratch_path(spark, name)
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


#: Bits of a membership bitmap, and of the pieces Spark builds it from.
BITMAP_BITS = 1 << 25
PIECE_BITS = 1 << 15


def membership_bitmap(keys: DataFrame, column: str) -> bytes:
    """A bitmap of fixed size (4 MB) with a bit set for every 64-bit key in ``column``.

    Its size does not depend on the number of keys. More keys only let more
    other keys pass, so it may thin out rows before an exact join, never decide.
    """
    slot = F.pmod(F.col(column), F.lit(BITMAP_BITS)) + 1
    pieces = (
        keys.where(F.col(column).isNotNull())
        .groupBy(F.bitmap_bucket_number(slot).alias("piece"))
        .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits"))
    )
    bitmap = bytearray(BITMAP_BITS // 8)
    for row in pieces.collect():
        at = (row["piece"] - 1) * (PIECE_BITS // 8)
        bitmap[at : at + PIECE_BITS // 8] = row["bits"]
    return bytes(bitmap)


def in_bitmap(keys: np.ndarray, bitmap: bytes) -> np.ndarray:
    """Which of the 64-bit ``keys`` may be in the set."""
    slots = keys.view(np.uint64) & np.uint64(BITMAP_BITS - 1)
    bits = np.frombuffer(bitmap, np.uint8)
    return (bits[slots >> np.uint64(3)] >> (slots & np.uint64(7)).astype(np.uint8)) & 1 == 1
