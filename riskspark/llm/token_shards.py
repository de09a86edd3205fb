"""Token ids in training order, as binary shards of fixed stride.

Texts are packed one after another into sequences of equal length. A keyed
permutation gives every sequence its slot in the training order: a Feistel
network permutes the next even power of two, and slots beyond the last sequence
are permuted again until they fall inside. A shard holds a range of slots, one
after another, so a reader finds sequence ``i`` by arithmetic and can resume
anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import small_batches, stored
from riskspark.llm.sentence_pieces import codec, read_model, text_slices
from riskspark.llm.words import mix

SEQUENCE_TOKENS, SHARD_SEQUENCES = 1024, 8192
#: Each record is followed by one line feed.
STRIDE = 2 * SEQUENCE_TOKENS + 1


def training_slots(sequences: np.ndarray, count: int, key: int) -> np.ndarray:
    """A permutation of ``0..count - 1``, for any of its members."""
    half = max((max(count - 1, 1).bit_length() + 1) // 2, 1)
    low, shift = np.uint64((1 << half) - 1), np.uint64(half)
    slots = sequences.astype(np.uint64)
    out = np.arange(len(slots))
    while len(out):
        left, right = slots[out] >> shift, slots[out] & low
        for turn in range(4):
            left, right = right, left ^ (mix(right + mix(np.array([key * 4 + turn + 1], np.uint64))) & low)
        slots[out] = (left << shift) | right
        out = out[slots[out] >= count]
    return slots.astype(np.int64)


def _token_runs(batches: Iterator[pa.RecordBatch], model: bytes) -> Iterator[tuple[pa.Array, list[np.ndarray]]]:
    own = codec(model)
    if own.library.vocab_size() > 1 << 16:
        raise ValueError("ids of this model don't fit in 16 bits")
    for batch in batches:
        at = 0
        for texts in text_slices(batch["text"]):
            ids = [np.frombuffer(x, "<u4").astype("<u2") for x in own.encode(texts)]
            yield batch["doc_id"].slice(at, len(texts)), ids
            at += len(texts)


def write_token_shards(docs: DataFrame, model_file: str, path: str, key: int = 1) -> DataFrame:
    """Write all texts' ids under ``path`` and return where each document starts.

    ``path/shard=N`` holds one file of records: SEQUENCE_TOKENS little-endian
    unsigned 16-bit ids, then a line feed. The last sequence of each input
    partition is filled up with the end id. Returns ``doc_id``, ``n_tokens``,
    ``shard``, ``record`` (within the shard) and ``token`` (within the record) of
    the first id; a longer document goes on in the slot of the next sequence. Null
    texts have the begin and end ids alone.

    Texts are encoded once. The packed sequences wait in shared storage until
    their number is known, which the permutation needs, and travel to their shards
    compressed.
    """
    model = read_model(model_file)
    rows = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A row for each text, without ids, and one for each sequence, without a size."""
        part, before, left, end = TaskContext.get().partitionId(), 0, np.empty(0, "<u2"), None

        def packed(doc_ids: pa.Array, sizes: pa.Array, starts: np.ndarray, ids: pa.Array) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(np.full(len(starts), part)), pa.array(starts), doc_ids, sizes, ids], ["part", "start", "doc_id", "n_tokens", "ids"])

        def sequences(tokens: np.ndarray, start: int) -> pa.RecordBatch:
            bodies = [x.tobytes() for x in tokens.reshape(-1, SEQUENCE_TOKENS)]
            none = pa.nulls(len(bodies), pa.int64())
            return packed(none, none, start + np.arange(len(bodies)) * SEQUENCE_TOKENS, pa.array(bodies, pa.binary()))

        for doc_ids, ids in _token_runs(batches, model):
            sizes = np.array([len(x) for x in ids])
            yield packed(doc_ids, pa.array(sizes), before + np.cumsum(sizes) - sizes, pa.nulls(len(ids), pa.binary()))
            tokens = np.concatenate([left, *ids])
            whole = len(tokens) // SEQUENCE_TOKENS * SEQUENCE_TOKENS
            yield sequences(tokens[:whole], before - len(left))
            before += int(sizes.sum())
            left, end = tokens[whole:], ids[-1][-1]
        if len(left):
            yield sequences(np.concatenate([left, np.full(SEQUENCE_TOKENS - len(left), end)]), before - len(left))

    encoded = rows.mapInArrow(pack, "part long, start long, doc_id long, n_tokens long, ids binary")
    # Ids compress better in large pages.
    encoded = stored(encoded, "token-sequences", compression="zstd", **{"parquet.page.size": str(8 << 20)})
    places = encoded.where("n_tokens is not null").drop("ids")
    sequences = encoded.where("n_tokens is null")
    # One number for each input partition.
    counts = {row["part"]: row["n"] for row in sequences.groupBy("part").agg(F.count("*").alias("n")).orderBy("part").collect()}
    firsts = dict(zip(counts, np.cumsum([0, *counts.values()]).tolist()))
    total = sum(counts.values())

    def slots(parts: np.ndarray, starts: np.ndarray) -> np.ndarray:
        return training_slots(np.array([firsts[part] for part in parts], np.int64) + starts // SEQUENCE_TOKENS, total, key)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compress = zstandard.ZstdCompressor(level=3).compress
        for batch in batches:
            own = slots(batch["part"].to_numpy(), batch["start"].to_numpy())
            yield pa.RecordBatch.from_arrays([pa.array(own), pa.array((compress(x) for x in batch["ids"].to_pylist()), pa.binary())], ["slot", "ids"])

    @F.pandas_udf("binary")
    def plain(ids: pd.Series) -> pd.Series:
        return ids.map(zstandard.ZstdDecompressor().decompress)

    shard = (F.col("slot") / SHARD_SEQUENCES).cast("int")
    (
        sequences.select("part", "start", "ids").mapInArrow(place, "slot long, ids binary").withColumn("shard", shard)
        .repartitionById(max(-(-total // SHARD_SEQUENCES), 1), F.col("shard")).sortWithinPartitions("shard", "slot")
        # The text writer puts a string's bytes out as they are.
        .select("shard", plain("ids").cast("string").alias("record"))
        .write.partitionBy("shard").text(path)
    )

    @F.pandas_udf("long")
    def slot(parts: pd.Series, starts: pd.Series) -> pd.Series:
        return pd.Series(slots(parts.to_numpy(), starts.to_numpy()))

    return places.withColumn("slot", slot("part", "start")).select(
        "doc_id", "n_tokens", shard.alias("shard"),
        (F.col("slot") % SHARD_SEQUENCES).cast("int").alias("record"),
        (F.col("start") % SEQUENCE_TOKENS).cast("int").alias("token"),
    )
