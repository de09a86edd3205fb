"""Periodic runs of words: stretches that repeat one passage four times or more.

A run of period q holds four equal words q apart, the first of them within its
first q words. So for every q it is enough to look at the multiples of q: the
grids of all periods together have about n ln n points. Where four words agree,
the lengths of the common prefix and suffix of the text at two points q apart
give the run's exact ends.

Common prefixes come from a difference cover: of every 13 positions 4 are
sampled, chosen so that any two positions reach a sampled pair within 12 steps.
Only the sampled suffixes are sorted. A query compares the few words up to that
pair, takes the least common prefix between the two in sorted order from a
sparse table, and compares the few words that remain.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import small_batches
from riskspark.llm.words import CASED, Words, hashed_words, mix

#: A run repeats its period this often, and has this many words at least.
REPEATS, LEAST_WORDS = 4, 6

#: Every difference modulo CYCLE is one of two members of COVER.
CYCLE, COVER = 13, np.array([0, 1, 3, 9])
_PLACE = np.full(CYCLE, -1)
_PLACE[COVER] = np.arange(len(COVER))
#: Steps from positions i and j (modulo CYCLE) to the next pair that is sampled.
_STEPS = np.array(
    [[next(d for d in range(CYCLE) if min(_PLACE[(i + d) % CYCLE], _PLACE[(j + d) % CYCLE]) >= 0) for j in range(CYCLE)] for i in range(CYCLE)]
)

#: Grid points looked at together.
GRID_POINTS = 1 << 19


class CommonPrefixes:
    """How far the words from any two positions on are the same.

    The last word must occur nowhere else, so that no comparison passes the end.
    """

    def __init__(self, words: np.ndarray):
        self.words = np.concatenate([words, np.full(CYCLE, -1)])
        cycles = -(-len(words) // CYCLE)
        sampled = (np.arange(cycles)[:, None] * CYCLE + COVER).ravel()
        sampled = sampled[sampled < len(words)]
        block = np.zeros(len(sampled), np.uint64)
        for k in range(CYCLE):
            block = mix(block + self.words[sampled + k].astype(np.uint64) + np.uint64(k + 1))
        # Ranks of 1, 2, 4, ... blocks from each sampled position on, until all of them differ.
        count = len(sampled)
        levels = [np.unique(block, return_inverse=True)[1]]
        while levels[-1].max(initial=0) + 1 < count:
            shift = min(len(COVER) << (len(levels) - 1), count)
            later = np.concatenate([levels[-1][shift:] + 1, np.zeros(shift, np.int64)])
            levels.append(np.unique(levels[-1] * (count + 1) + later, return_inverse=True)[1])
        self.rank = levels[-1]
        order = np.empty(count, np.int64)
        order[self.rank] = np.arange(count)
        self.least = [self._neighbours(levels, order)]
        while 2 << (len(self.least) - 1) < count:
            half = 1 << (len(self.least) - 1)
            self.least.append(np.minimum(self.least[-1][:-half], self.least[-1][half:]))

    @staticmethod
    def _neighbours(levels: list[np.ndarray], order: np.ndarray) -> np.ndarray:
        """Whole blocks that neighbours in sorted order have in common."""
        a, b = order[:-1].copy(), order[1:].copy()
        shared = np.zeros(len(a), np.int32)
        for k in range(len(levels) - 1, -1, -1):
            inside = np.flatnonzero(np.maximum(a, b) < len(order))
            same = inside[levels[k][a[inside]] == levels[k][b[inside]]]
            shared[same] += 1 << k
            a[same] += len(COVER) << k
            b[same] += len(COVER) << k
        return shared

    def _compare(self, i: np.ndarray, j: np.ndarray, most: np.ndarray) -> np.ndarray:
        """Equal words from i and j on, up to ``most`` (under CYCLE)."""
        length = np.zeros(len(i), np.int64)
        going = np.flatnonzero(most > 0)
        while len(going):
            going = going[self.words[i[going] + length[going]] == self.words[j[going] + length[going]]]
            length[going] += 1
            going = going[length[going] < most[going]]
        return length

    def __call__(self, i: np.ndarray, j: np.ndarray) -> np.ndarray:
        steps = _STEPS[i % CYCLE, j % CYCLE]
        length = self._compare(i, j, steps)
        on = np.flatnonzero(length == steps)
        if len(on):
            a, b = i[on] + steps[on], j[on] + steps[on]
            a = self.rank[a // CYCLE * len(COVER) + _PLACE[a % CYCLE]]
            b = self.rank[b // CYCLE * len(COVER) + _PLACE[b % CYCLE]]
            low, high = np.minimum(a, b), np.maximum(a, b)
            level = np.frexp((high - low).astype(float))[1] - 1
            blocks = np.empty(len(on), np.int64)
            for k in np.unique(level):
                at = np.flatnonzero(level == k)
                table = self.least[k]
                blocks[at] = np.minimum(table[low[at]], table[high[at] - (1 << k)])
            length[on] += blocks * CYCLE
            length[on] += self._compare(i[on] + length[on], j[on] + length[on], np.full(len(on), CYCLE))
        return length


def _grid(hashes: np.ndarray, first: np.ndarray, count: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions and periods at which REPEATS words, a period apart, are the same.

    Text i has ``count[i]`` words from ``first[i]`` on; its grids start at its first word.
    """
    periods = np.where(count >= LEAST_WORDS, count // REPEATS, 0)
    start, words = np.repeat(first, periods), np.repeat(count, periods)
    period = np.arange(len(start)) - np.repeat(np.cumsum(periods) - periods, periods) + 1
    points = (words - 1) // period - (REPEATS - 2)
    ends = np.cumsum(points)
    at = 0
    while at < len(period):
        done = ends[at - 1] if at else 0
        stop = max(int(np.searchsorted(ends, done + GRID_POINTS, side="right")), at + 1)
        here = slice(at, stop)
        q = np.repeat(period[here], points[here])
        nth = np.arange(len(q)) - np.repeat(ends[here] - points[here] - done, points[here])
        g = np.repeat(start[here], points[here]) + nth * q
        for k in range(1, REPEATS):
            same = hashes[g] == hashes[g + k * q]
            g, q = g[same], q[same]
        if len(g):
            yield g, q
        at = stop


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and period of all runs in texts of hashed words, by start, then period.

    Text i has the words ``bounds[i]:bounds[i + 1]``; no run goes beyond its text.
    """
    first, count = bounds[:-1], np.diff(bounds)
    none = np.empty(0, np.int64)
    points = list(_grid(hashes, first, count))
    if not points:
        return none, none, none
    # Number the words of the texts that have such points, with a word of its own after each text.
    text = np.unique(np.concatenate([np.searchsorted(bounds, g, side="right") - 1 for g, _ in points]))
    size = count[text] + 1
    begin = np.cumsum(size) - size
    source = np.arange(size.sum()) - np.repeat(begin - first[text], size)
    ends = begin + size - 1
    source[ends] = first[text]
    numbers = np.unique(hashes[source], return_inverse=True)[1] + len(text)
    numbers[ends] = np.arange(len(text))
    moved = np.zeros(len(count), np.int64)
    moved[text] = begin - first[text]
    ahead = CommonPrefixes(numbers)
    # Backwards, the word that ends a text comes before it; one more ends the first text.
    total = len(numbers)
    back = CommonPrefixes(np.append(numbers[::-1], len(numbers) + len(text)))

    def stretch(i: np.ndarray, q: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and last end of the stretch around i in which words q apart are the same."""
        return i - back(total - i, total - i - q), i + q + ahead(i, i + q)

    found = []
    for g, q in points:
        shift = moved[np.searchsorted(bounds, g, side="right") - 1]
        i = g + shift
        # Of neighbours on a grid the first is looked up, and the others only if its stretch ends before them.
        head = np.ones(len(i), bool)
        head[1:] = (q[1:] != q[:-1]) | (i[1:] - i[:-1] != q[1:])
        start, end = (x[np.cumsum(head) - 1] for x in stretch(i[head], q[head]))
        beyond = np.flatnonzero(i >= end - q)
        start[beyond], end[beyond] = stretch(i[beyond], q[beyond])
        whole = (end - start >= np.maximum(LEAST_WORDS, REPEATS * q))
        rows = np.stack([start - shift, end - shift, q], axis=1)[whole]
        found.append(rows[np.append(True, (rows[1:] != rows[:-1]).any(axis=1))[: len(rows)]])
    found = np.unique(np.concatenate(found), axis=0)
    # A run also has every multiple of its period; the smallest counts.
    smallest = np.ones(len(found), bool)
    smallest[1:] = (found[1:, :2] != found[:-1, :2]).any(axis=1)
    found = found[smallest]
    return tuple(found[np.lexsort((found[:, 2], found[:, 0]))].T)


def _collapsed(words: Words, dropped: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of every text's other words, one space apart, and where each text ends."""
    inside = CASED.inside[words.data]
    length = np.add.reduceat(inside, words.starts, dtype=np.int64) if len(words.starts) else words.starts
    kept = np.flatnonzero(~dropped)
    size = length[kept] + 1
    ends = np.cumsum(size)
    source = np.arange(size.sum()) + np.repeat(words.starts[kept] - (ends - size), size)
    out = words.data[np.minimum(source, len(words.data) - 1)] if len(source) else np.empty(0, np.uint8)
    out[ends - 1] = ord(" ")
    # No space after the last word of a text.
    upto = np.searchsorted(kept, words.bounds[1:])
    last = np.unique(upto[upto > np.searchsorted(kept, words.bounds[:-1])]) - 1
    written = np.concatenate([[0], ends])[upto] - np.searchsorted(last, upto, side="left")
    return np.delete(out, ends[last] - 1), written


_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


def _slice_result(ids: pa.Array, words: Words) -> pa.RecordBatch:
    start, end, period = find_runs(words.hashes, words.bounds)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    np.add.at(change, start + period, 1)
    np.add.at(change, end, -1)
    data, written = _collapsed(words, np.cumsum(change[:-1]) > 0)
    text = np.searchsorted(words.bounds, start, side="right") - 1
    runs = pa.StructArray.from_arrays([pa.array(x) for x in (start - words.bounds[text], end - start, period)], fields=list(_RUN))
    offsets = np.searchsorted(text, np.arange(len(words.bounds))).astype(np.int32)
    ends = np.concatenate([[0], written]).astype(np.int32)
    return pa.RecordBatch.from_arrays(
        [
            ids.slice(words.first, len(written)),
            pa.array(np.diff(words.bounds)),
            pa.ListArray.from_arrays(pa.array(offsets), runs),
            pa.StringArray.from_buffers(len(written), pa.py_buffer(ends), pa.py_buffer(data)),
        ],
        ["doc_id", "n_words", "runs", "collapsed"],
    )


def periodic_runs(docs: DataFrame) -> DataFrame:
    """All periodic runs in every text of ``docs (doc_id, text)``, and the text without their repeats.

    Words lie between white space, and capitals differ from small letters. A run
    is a stretch of at least 6 words, and at least 4 times its smallest period,
    that no neighbouring word extends. Returns ``doc_id``, ``n_words``, ``runs``
    (``start``, ``length`` and ``period`` in words, by start, then period) and
    ``collapsed``: the words that no run holds beyond its first period, one space
    apart. A null or empty text has no words and no runs, and collapses to an
    empty text. Repeated rows give repeated results; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"], CASED):
                yield _slice_result(batch["doc_id"], words)

    rows = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    runs = "array<struct<start: long, length: long, period: long>>"
    return rows.mapInArrow(run, f"doc_id long, n_words long, runs {runs}, collapsed string")
