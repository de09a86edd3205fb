"""Removal of lines that repeat across documents, by sharded minimal perfect hashes.

Keys of repeated lines are spread over shards. A shard's keys get consecutive
numbers from a minimal perfect hash, which index three plain arrays: a
fingerprint, the number of uses, and the first document. Documents send
only the hashes of their lines to the shards and probe the arrays there; the
lines themselves are never joined.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import small_batches, stored
from riskspark.llm.words import mix

#: Keys in a shard's arrays, and probes that one task handles at a time, on average.
SHARD_KEYS, LOT_PROBES = 5_000, 20_000
#: Shards there can be at most; beyond that, shards grow instead.
MOST_SHARDS = 1 << 15
SPACES = " \t\n\v\f\r"
_UPPER = {upper: upper + 32 for upper in range(ord("A"), ord("Z") + 1)}


def line_key(line: str) -> str:
    """What makes lines equal: ASCII white space at the ends and ASCII case don't count."""
    return line.strip(SPACES).translate(_UPPER)


class PerfectHash:
    """A minimal perfect hash of distinct 64-bit keys, in levels of bits (as in BBHash).

    At each level a key that is alone in its place is done; the others go on to
    the next level. A key's number is the count of set bits before its place.
    """

    def __init__(self, keys: np.ndarray | None = None, levels: list[np.ndarray] | None = None):
        self.levels = levels or []
        while keys is not None and len(keys):
            places = self._places(keys, len(self.levels), 2 * len(keys))
            alone = np.bincount(places, minlength=2 * len(keys)) == 1
            self.levels.append(alone)
            keys = keys[~alone[places]]
        self.ranks, before = [], 0
        for bits in self.levels:
            self.ranks.append(np.cumsum(bits) - 1 + before)
            before += int(bits.sum())

    @staticmethod
    def _places(keys: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = mix(np.array([level + 1], np.uint64))
        return (mix(keys ^ seed) % np.uint64(size)).astype(np.int64)

    def number(self, keys: np.ndarray) -> np.ndarray:
        """Each key's number; for a key outside the set any number, or -1."""
        found = np.full(len(keys), -1, np.int64)
        left = np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.levels, self.ranks)):
            places = self._places(keys[left], level, len(bits))
            hit = bits[places]
            found[left[hit]] = ranks[places[hit]]
            left = left[~hit]
        return found


def _line_rows(docs: DataFrame, least_chars: int) -> DataFrame:
    """One row per line long enough to repeat: document, hash of its text, line number and 128 bits of its key."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, numbers, digests = [], [], []
            for row, text in enumerate(batch["text"]):
                for number, line in enumerate((text.as_py() or "").split("\n")):
                    key = line_key(line)
                    if len(key) >= least_chars:
                        rows.append(row)
                        numbers.append(number)
                        digests.append(hashlib.blake2b(key.encode(), digest_size=16).digest())
            halves = np.frombuffer(b"".join(digests), np.int64).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays(
                [
                    *(batch[c].take(pa.array(rows, pa.int64())) for c in ("doc_id", "version")),
                    pa.array(numbers, pa.int32()), *(pa.array(halves[:, i]) for i in (0, 1)),
                ],
                ["doc_id", "version", "line", "key", "check"],
            )

    text = F.col("text").cast("string")
    rows = small_batches(docs).where("doc_id is not null").select(F.col("doc_id").cast("long"), F.xxhash64(text).alias("version"), text.alias("text"))
    return rows.mapInArrow(run, "doc_id long, version long, line int, key long, check long")


def _arrays(repeated: DataFrame) -> DataFrame:
    """One row per shard: the hash's levels and the arrays it indexes.

    Lines that differ only in ``check`` can't share a hash; each further one goes to a further row.
    """

    def arrays(rows: pd.DataFrame) -> list:
        keys = rows["key"].to_numpy().view(np.uint64)
        table = PerfectHash(keys)
        order = np.argsort(table.number(keys))
        values = [rows[c].to_numpy(np.int64)[order].tobytes() for c in ("check", "uses", "first_doc")]
        return [rows["shard"].iloc[0], [np.packbits(x).tobytes() for x in table.levels], [len(x) for x in table.levels], *values]

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame([arrays(part) for _, part in rows.groupby(rows.groupby("key").cumcount())])

    schema = "shard int, levels array<binary>, sizes array<long>, checks binary, uses binary, first_docs binary"
    return repeated.groupBy("shard").applyInPandas(build, schema)


def repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``(doc_id, version, lines)``: the numbers of each text's lines to drop, as 32-bit integers.

    ``version`` is a hash of the text, since rows of one doc_id may have different texts.
    A line goes if its key has at least ``least_chars`` characters and also occurs
    in a document with a smaller doc_id.
    """
    lines = stored(_line_rows(docs, least_chars), "lines")
    each = lines.groupBy("key", "check").agg(F.min("doc_id").alias("first_doc"), F.max("doc_id").alias("last_doc"), F.count("*").alias("uses"))
    repeated = stored(each.where("first_doc < last_doc").drop("last_doc"), "repeated-lines")
    shards = min(repeated.count() // SHARD_KEYS + 1, MOST_SHARDS)
    shard = F.pmod(F.xxhash64("key"), F.lit(shards)).cast("int").alias("shard")
    # A shard with a very common line gets more lots, so no task probes for a whole shard.
    lots = lines.groupBy(shard).agg((F.count("*") / LOT_PROBES + 1).cast("int").alias("lots"))
    arrays = _arrays(repeated.withColumn("shard", shard)).join(F.broadcast(lots), "shard").withColumn("lot", F.explode(F.expr("sequence(0, lots - 1)")))
    probes = (
        lines.select("*", shard).join(F.broadcast(lots), "shard")
        .withColumn("lot", F.pmod(F.xxhash64("doc_id", "line"), F.col("lots")).cast("int")).drop("lots")
    )

    def probe(lines: pd.DataFrame, arrays: pd.DataFrame) -> pd.DataFrame:
        if not len(lines) or not len(arrays):
            return pd.DataFrame({"doc_id": [], "version": [], "line": []})
        repeats = np.zeros(len(lines), bool)
        for found in arrays.to_dict("records"):
            levels = [np.unpackbits(np.frombuffer(x, np.uint8), count=n).astype(bool) for x, n in zip(found["levels"], found["sizes"])]
            number = PerfectHash(levels=levels).number(lines["key"].to_numpy().view(np.uint64))
            checks, first_docs = (np.frombuffer(found[c], np.int64) for c in ("checks", "first_docs"))
            known = (number >= 0) & (checks[number] == lines["check"].to_numpy())
            repeats |= known & (first_docs[number] != lines["doc_id"].to_numpy())
        return lines.loc[repeats, ["doc_id", "version", "line"]]

    key = ["shard", "lot"]
    dropped = probes.groupBy(*key).cogroup(arrays.groupBy(*key)).applyInPandas(probe, "doc_id long, version long, line int")
    return dropped.groupBy("doc_id", "version").agg(F.sort_array(F.collect_set("line")).alias("lines"))


def without_repeated_lines(docs: DataFrame, least_chars: int = 10) -> DataFrame:
    """``docs`` with ``text`` rid of lines that a document with a smaller doc_id holds.

    All columns stay, and ``n_lines`` and ``n_dropped`` are added (replacing columns
    of that name). Texts are split at line feeds; a null text has one empty line
    and stays null. Repeats within one document stay. Rows that repeat a doc_id
    count as one document, whose texts don't take lines from each other; rows
    without a doc_id are left alone.
    """
    dropped = stored(repeated_lines(docs, least_chars), "dropped-lines").withColumnsRenamed({"doc_id": "dropped_from", "version": "dropped_version"})

    @F.pandas_udf("string")
    def kept(texts: pd.Series, lines: pd.Series) -> pd.Series:
        def one(text, gone):
            gone = set(gone)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

        return pd.Series([None if gone is None else one(text, gone) for text, gone in zip(texts, lines)], dtype=object)

    # A filter on the new text would else be moved below this step with a copy of it, in a second Python worker per task.
    kept = kept.asNondeterministic()
    text = F.col("doc.text").cast("string")
    touched = F.col("lines").isNotNull()
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    columns = [c for c in docs.columns if c.lower() not in ("n_lines", "n_dropped")]
    return (
        docs.select(F.struct(*columns).alias("doc"))
        # The same join at every size, so that disk use grows in proportion to the texts.
        .join(
            dropped.hint("merge"),
            (F.col("doc.doc_id").cast("long") == F.col("dropped_from")) & (F.xxhash64(text) == F.col("dropped_version")),
            "left",
        )
        # Only texts that lose a line travel to Python.
        .withColumn("shorter", kept(F.when(touched, text), "lines"))
        .select(
            *(F.when(touched, F.col("shorter")).otherwise(text).alias(c) if c.lower() == "text" else F.col("doc")[c].alias(c) for c in columns),
            (F.coalesce(breaks, F.lit(0)) + 1).cast("long").alias("n_lines"),
            F.when(touched, F.size("lines")).otherwise(0).cast("long").alias("n_dropped"),
        )
    )
