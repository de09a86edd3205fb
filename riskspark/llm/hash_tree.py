"""Sharding by a weighted hash tree: region, rack, shard.

Every shard gets a hash of the row's key and its own number, turned into an
exponential waiting time with the shard's weight as its rate. A rack's time is
the shortest among its shards, a region's the shortest among its racks, and the
row goes down the tree along the shortest times. So subtrees win rows in
proportion to their weights, and a new or heavier shard only takes rows into
itself, wherever in the tree it stands.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Region -> rack -> shard -> weight.
Tree = Mapping[str, Mapping[str, Mapping[int, float]]]

#: Pieces that each shard is numbered in.
SLOT_BLOCKS = 1024


def even_tree(shards: int, per_rack: int = 2, racks_per_region: int = 2) -> dict:
    """Shards 0 to ``shards - 1`` of equal weight, in racks and regions of equal size."""
    tree: dict = {}
    for shard in range(shards):
        rack = shard // per_rack
        tree.setdefault(f"region{rack // racks_per_region}", {}).setdefault(f"rack{rack}", {})[shard] = 1.0
    return tree


def _draw(key: Column, node, name: str = "") -> Column | None:
    """The shortest waiting time below ``node`` and its shard; None if nothing there has any weight."""
    if isinstance(node, Mapping):
        drawn = [x for x in (_draw(key, child, child_name) for child_name, child in node.items()) if x is not None]
        return F.least(*drawn) if len(drawn) > 1 else next(iter(drawn), None)
    if node <= 0:
        return None
    # The upper 52 bits of a hash, as a number that is never 0 or 1.
    hashed = F.shiftrightunsigned(F.xxhash64(key, F.lit(int(name))), 12)
    wait = -F.log((hashed + F.lit(0.5)) / F.lit(2.0**52)) / F.lit(float(node))
    return F.struct(wait.alias("wait"), F.lit(int(name)).alias("shard"))


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard that ``key`` draws in ``tree``; a null key draws like any other value."""
    return _draw(key, tree)["shard"].cast("int")


def placed(docs: DataFrame, tree: Tree, grown: Tree) -> DataFrame:
    """Place every row of ``docs (doc_id, text)`` in a shard by its doc_id alone.

    Returns ``doc_id``, ``size`` (UTF-8 bytes of the text plus 1; a null text has
    none), ``text_crc32``, ``shard``, ``slot`` (its place in the shard, without
    gaps from 0) and ``grown_shard`` (the shard in the tree ``grown``). Repeated
    rows are placed in the same shard, each in a slot of its own.

    A shard is numbered in blocks: the blocks' sizes give each block its first
    slot, so no task orders a whole shard.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    rows = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        shard_of(F.col("doc_id").cast("long"), tree).alias("shard"),
        shard_of(F.col("doc_id").cast("long"), grown).alias("grown_shard"),
        F.pmod(F.xxhash64(F.col("doc_id").cast("long"), F.lit("slot")), F.lit(SLOT_BLOCKS)).alias("block"),
    )
    counts = rows.groupBy("shard", "block").agg(F.count("*").alias("n"))
    firsts = counts.selectExpr(
        "shard", "block", "sum(n) over (partition by shard order by block) - n as first_slot"
    )
    numbered = rows.selectExpr(
        "*", "row_number() over (partition by shard, block order by doc_id, text_crc32, size) - 1 as place"
    )
    # At most SLOT_BLOCKS rows for each shard of the tree, whatever the input.
    return numbered.join(F.broadcast(firsts), ["shard", "block"]).select(
        "doc_id", "size", "text_crc32", "shard", (F.col("first_slot") + F.col("place")).alias("slot"), "grown_shard"
    )
