"""Near-duplicate documents by HyperMinHash sketches and exact confirmation.

A document is the set of its distinct word shingles. Its sketch has one
register per hash bucket: the leading-zero count of the smallest hash in the
bucket and the bits after them. Documents whose registers agree on a whole band
are compared: first by the Jaccard similarity their sketches suggest, then on
the full sets. Confirmed links are joined into groups.

Equal sets are folded into one representative first, so any number of copies
costs one row. The buckets of a few bands are compared first and give the groups
of close copies. Then every bucket that still holds members of different groups
is compared in full, in blocks that fit a task. Pairs are formed inside a block
only: what leaves it are the links that join its members, fewer than there are
members. So no bucket is capped, and no table of pairs is written.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.components import connected_components
from riskspark.llm.scratch import in_bitmap, membership_bitmap, small_batches, stored
from riskspark.llm.words import SPACED, hashed_words, mix, shingles

REGISTERS = 512
#: A pair at a similarity of 0.8 shares no band once in 100,000 times; one at 0.3, which a
#: long quotation makes, shares one less than once in 200 times.
BANDS, BAND_SIZE = 64, 8
MANTISSA = 10
#: How likely registers of unlike minima agree by chance, from the HyperMinHash paper.
CHANCE = 0.17 / 2**MANTISSA
#: Registers that estimates are made from, and the least estimate that is followed by a
#: comparison in full. At a true similarity of 0.8 it lies eight standard deviations away.
COMPARED, LEAST_ESTIMATE = 128, 0.5
#: Bands whose buckets are compared first, to find the groups that the others needn't compare within.
FIRST_BANDS = 8
#: Members and shingle hashes of a bucket that one task compares at a time.
BLOCK_MEMBERS, BLOCK_HASHES = 512, 1 << 19
#: Cells of the matrices that shared hashes are counted with.
MATRIX_CELLS = 1 << 21

_BUCKETS = np.arange(REGISTERS, dtype=np.uint64) << np.uint64(55)
#: How late each register looks into each bucket when its own is empty.
_TURNS = mix(np.arange(1, REGISTERS**2 + 1, dtype=np.uint64)).reshape(REGISTERS, -1)
_BAND_FACTORS = mix(np.arange(1, BAND_SIZE + 1, dtype=np.uint64)) | np.uint64(1)
_BAND_OFFSETS = mix(np.arange(101, 101 + BANDS, dtype=np.uint64))


def sketch(hashes: np.ndarray) -> np.ndarray:
    """The registers of a sorted set of hashes; empty buckets borrow from a filled one.

    Each empty register looks through the buckets in an order of its own, so
    registers of small sets agree as often as those of large ones.
    """
    first = np.searchsorted(hashes, _BUCKETS)
    filled = first < np.append(first[1:], len(hashes))
    least = hashes[np.minimum(first, len(hashes) - 1)] << np.uint64(9)
    body = (least >> np.uint64(11)) | np.uint64(1)  # 53 bits, exact as a double
    zeros = (53 - np.frexp(body.astype(np.float64))[1]).astype(np.uint64)
    registers = (zeros << np.uint64(MANTISSA)) | ((least << (zeros + np.uint64(1))) >> np.uint64(64 - MANTISSA))
    empty = np.flatnonzero(~filled)
    if len(empty):
        full = np.flatnonzero(filled)
        registers[empty] = registers[full[_TURNS[np.ix_(empty, full)].argmin(axis=1)]]
    return registers.astype(np.uint16)


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard similarity from registers, along the last axis, less the agreement due to chance."""
    return (np.mean(a == b, axis=-1) - CHANCE) / (1 - CHANCE)


def _shingle_sets(column: pa.Array, size: int) -> Iterator[tuple[int, np.ndarray]]:
    for words in hashed_words(column, SPACED):
        hashes, bounds = shingles(words, size)
        for i in range(len(bounds) - 1):
            yield words.first + i, np.unique(hashes[bounds[i] : bounds[i + 1]])


def _band_keys(registers: np.ndarray) -> np.ndarray:
    rows = registers[: BANDS * BAND_SIZE].reshape(BANDS, BAND_SIZE).astype(np.uint64)
    return mix((rows * _BAND_FACTORS).sum(axis=1, dtype=np.uint64) + _BAND_OFFSETS)


def _summaries(docs: DataFrame, size: int) -> DataFrame:
    """Per document: set size, two hashes that identify the set, and its band keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            n = batch.num_rows
            counts, ids = np.zeros(n, np.int64), np.zeros((2, n), np.uint64)
            keys = np.zeros((n, BANDS), np.uint64)
            for i, found in _shingle_sets(batch["text"], size):
                counts[i] = len(found)
                if len(found):
                    ids[:, i] = found.sum(dtype=np.uint64), mix(found).sum(dtype=np.uint64)
                    keys[i] = _band_keys(sketch(found))
            bands = pa.ListArray.from_arrays(
                np.arange(0, n * BANDS + 1, BANDS, dtype=np.int32), pa.array(keys.view(np.int64).ravel())
            )
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(counts), *(pa.array(x.view(np.int64)) for x in ids), bands],
                ["doc_id", "n_shingles", "set_a", "set_b", "bands"],
            )

    schema = "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>"
    return small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(run, schema)


def _full_sets(docs: DataFrame, wanted: bytes, size: int) -> DataFrame:
    """Leading registers and sorted shingle hashes of the documents whose key may be in ``wanted``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.array(in_bitmap(batch["key"].to_numpy(), wanted)))
            found = [(i, x) for i, x in _shingle_sets(batch["text"], size) if len(x)]
            yield pa.RecordBatch.from_arrays(
                [
                    batch["doc_id"].take(pa.array([i for i, _ in found], pa.int64())),
                    pa.array([sketch(x)[:COMPARED].tobytes() for _, x in found], pa.binary()),
                    pa.array([x.tobytes() for _, x in found], pa.binary()),
                ],
                ["node", "registers", "shingles"],
            )

    doc_id = F.col("doc_id").cast("long")
    rows = docs.where("doc_id is not null").select(doc_id.alias("doc_id"), F.col("text").cast("string"), F.xxhash64(doc_id).alias("key"))
    return rows.mapInArrow(run, "node long, registers binary, shingles binary")


def _shared_counts(rows: np.ndarray, sets: list[np.ndarray]) -> np.ndarray:
    """How many hashes each set of ``rows`` shares with every set, as products of 0/1 matrices."""
    n = len(sets)
    _, column, seen = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), [len(x) for x in sets])
    common = seen > 1
    owner, column = owner[common[column]], (np.cumsum(common) - 1)[column[common[column]]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    total, width = np.zeros((len(rows), n)), max(MATRIX_CELLS // n, 1)
    for first in range(0, int(common.sum()), width):
        low, high = np.searchsorted(column, [first, first + width])
        matrix = np.zeros((n, min(width, int(common.sum()) - first)), np.float32)
        matrix[owner[low:high], column[low:high] - first] = 1
        total += matrix[rows] @ matrix.T
    return total


def _bucket_links(nodes: np.ndarray, groups: np.ndarray, registers: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that join the groups of one bucket's members wherever two members are similar enough.

    Members of the largest group are only compared with the others. Of all the
    links found, as many are returned as it takes to join the same members.
    """
    names, group = np.unique(groups, return_inverse=True)
    others = np.flatnonzero(group != np.bincount(group).argmax())
    likely = np.zeros((len(others), len(nodes)), bool)
    for row, i in enumerate(others):
        likely[row] = (group != group[i]) & (estimated_similarity(registers, registers[i]) >= LEAST_ESTIMATE)
    used = likely.any(axis=0)
    used[others[likely.any(axis=1)]] = True
    used = np.flatnonzero(used)
    if not len(used):
        return []
    rows = np.flatnonzero(likely.any(axis=1))
    likely, others = likely[np.ix_(rows, used)], others[rows]
    sizes = np.array([len(sets[i]) for i in used])
    both = _shared_counts(np.searchsorted(used, others), [sets[i] for i in used])
    similar = likely & (100 * both >= percent * (sizes[np.searchsorted(used, others), None] + sizes - both))
    root = np.arange(len(names))
    links = []
    for row, i in enumerate(others):
        partners = used[similar[row]]
        fresh, first = np.unique(root[group[partners]], return_index=True)
        for target, k in zip(fresh, first):
            if target != root[group[i]]:
                links.append((int(nodes[i]), int(nodes[partners[k]])))
                root[root == target] = root[group[i]]
    return links


def _confirmed(members: DataFrame, sets: DataFrame, percent: int, complete: bool) -> DataFrame:
    """Links ``(u, v)`` between members ``(band, node, component, n_shingles)`` of one bucket but different components.

    A bucket too large for a task is dealt into blocks. Each block is compared
    within itself; if ``complete``, members outside the bucket's largest
    component also visit all the other blocks, so no pair is left out.
    """
    parts = int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sizes = members.groupBy("band", "component").agg(F.count("*").alias("n"), F.sum("n_shingles").alias("hashes"))
    buckets = sizes.groupBy("band").agg(
        F.sum("n").alias("n"), F.sum("hashes").alias("hashes"), F.max(F.struct("n", "component")).alias("main")
    ).where("n > main.n")
    blocks = F.ceil(F.greatest(F.col("n") / BLOCK_MEMBERS, F.col("hashes") / BLOCK_HASHES)).cast("int")
    visiting = F.ceil(F.col("blocks") * (F.col("n") - F.col("main.n")) / F.col("n")).cast("int")
    buckets = buckets.withColumn("blocks", blocks).select(
        "band", "blocks", visiting.alias("visiting"), F.col("main.component").alias("main")
    )
    placed = members.drop("n_shingles").join(buckets.repartition(parts), "band")
    home, guest = (F.pmod(F.xxhash64("node", "band"), F.col(c)).cast("int") for c in ("blocks", "visiting"))
    every = lambda count: F.sequence(F.lit(0), F.col(count) - 1)
    stay = F.transform(every("visiting"), lambda j: F.struct(home.alias("block"), j.alias("guests")))
    visit = F.transform(every("blocks"), lambda i: F.struct(i.alias("block"), guest.alias("guests")))
    alone = F.array(F.struct(home.alias("block"), F.lit(0).alias("guests")))
    if complete:
        places = F.when(F.col("blocks") == 1, alone).when(F.col("component") == F.col("main"), stay).otherwise(
            F.array_distinct(F.concat(stay, visit))
        )
    else:
        places = alone
    key = ["band", "block", "guests"]
    rows = (
        placed.select("band", "node", "component", F.inline(places)).join(sets, "node")
        .select(*key, "node", "component", "registers", "shingles")
        .repartition(parts, *key).sortWithinPartitions(*key)
    )

    def links_of(table: pa.Table, bounds: np.ndarray) -> pa.RecordBatch:
        nodes, groups = table["node"].to_numpy(), table["component"].to_numpy()
        registers = np.frombuffer(b"".join(table["registers"].to_pylist()), np.uint16).reshape(-1, COMPARED)
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        found = []
        for a, b in zip(bounds[:-1], bounds[1:]):
            if b - a > 1:
                found += _bucket_links(nodes[a:b], groups[a:b], registers[a:b], sets[a:b], percent)
        u, v = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(u, pa.int64()), pa.array(v, pa.int64())], ["u", "v"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = []  # the last block seen, which may go on in the next batch
        for batch in batches:
            if not batch.num_rows:
                continue
            table = pa.Table.from_batches([*waiting, batch])
            keys = np.stack([table[c].to_numpy() for c in key])
            starts = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)))
            if len(starts) > 1:
                yield links_of(table.slice(0, starts[-1]), starts)
            waiting = table.slice(starts[-1]).to_batches()
        if waiting:
            table = pa.Table.from_batches(waiting)
            yield links_of(table, np.array([0, table.num_rows]))

    return rows.mapInArrow(run, "u long, v long")


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose shingle sets have a Jaccard similarity of ``percent`` or more.

    Returns one row per row of ``docs (doc_id, text)``: ``doc_id``, ``n_shingles``,
    ``component_id`` (the smallest doc_id that a chain of links reaches) and
    ``kept`` (whether that is the document itself). A text of fewer words than a
    shingle has its whole sequence as one; a null text, or one without words, is
    linked with nothing. Rows that repeat a doc_id count as one document. A row
    without a doc_id is always kept and has no component.
    """
    rows = stored(_summaries(docs, shingle_words), "sketches")
    known = rows.where("n_shingles > 0 and doc_id is not null")
    folded = stored(
        known.groupBy("set_a", "set_b").agg(F.min(F.struct("doc_id", "n_shingles", "bands")).alias("least"))
        .select("set_a", "set_b", F.col("least.doc_id").alias("node"), "least.n_shingles", "least.bands"),
        "distinct-sets",
    )
    groups = _linked(folded, docs, shingle_words, percent)
    of_set = stored(
        folded.drop("bands", "n_shingles").join(groups, "node", "left")
        .select("set_a", "set_b", F.coalesce("component", "node").alias("component")),
        "set-groups",
    )
    own = F.coalesce("component", "doc_id")
    return (
        rows.drop("bands").join(of_set, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", own.alias("component_id"), F.coalesce(own == F.col("doc_id"), F.lit(True)).alias("kept"))
    )


def _linked(folded: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """``(node, component)`` of all nodes that have a confirmed link."""
    members = folded.select("node", "n_shingles", F.posexplode("bands").alias("turn", "band"))
    shared = members.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").select("band")
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    members = stored(members.join(shared.repartition(parts), "band"), "candidates")
    wanted = membership_bitmap(members.select(F.xxhash64("node").alias("key")), "key")
    sets = stored(_full_sets(docs, wanted, size), "shingle-sets")
    first = members.where(F.col("turn") < FIRST_BANDS).withColumn("component", F.col("node")).drop("turn")
    links = stored(_confirmed(first, sets, percent, complete=False), "confirmed")
    groups = stored(connected_components(links), "groups")
    placed = stored(
        members.drop("turn").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node")), "candidates"
    )
    rest = stored(_confirmed(placed, sets, percent, complete=True), "confirmed")
    return stored(connected_components(links.unionByName(rest)), "groups")
