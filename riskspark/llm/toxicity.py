"""Toxicity scores by a factorization machine over hashed terms.

Terms are words and word beginnings, so inflected forms of an insult count
together. The machine gives each term a weight and a short vector; the product
of two terms' vectors is the weight of their meeting in one text, which a sum of
single weights can't express.

The model is fitted on a bounded sample of labelled texts. Near copies in the
sample are folded, so that a text repeated many times doesn't make its chance
words look toxic. Only terms with a clear association enter the model, so long
texts gather no noise from the thousands of words that mean nothing. The
association may be that of a pair: where single terms leave toxic texts
unexplained, terms also enter whose meeting is toxic though neither is alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import small_batches, stored
from riskspark.llm.words import LETTERED, Words, hashed_words, mix, prefixes, shingles

#: Labelled texts to fit on, and terms in the model for themselves and as many for their pairs, at most.
SAMPLE_ROWS, MODEL_TERMS = 20_000, 1024
#: Texts that must have a term, and standard deviations its toxic share must lie off.
LEAST_TEXTS, LEAST_DEVIATION = 5, 6.0
PREFIX_BYTES = (4, 5)
#: Terms whose pairs one task counts against as many others.
PAIR_BLOCK = 512
FACTORS, STEPS, RATE, DECAY = 4, 300, 0.05, 1e-4


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """All terms of some texts and the text each belongs to."""
    text = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    parts = [words.hashes, *(prefixes(words, LETTERED, size) for size in PREFIX_BYTES)]
    return np.concatenate(parts), np.tile(text, len(parts))


@dataclass
class FactorizationMachine:
    """Scores sets of terms; ``terms`` are sorted hashes, one per row of the weights."""

    terms: np.ndarray
    bias: float
    weights: np.ndarray
    factors: np.ndarray

    def present(self, terms: np.ndarray, texts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The model's terms in each text, each once: their numbers and the texts."""
        if not len(self.terms):
            return np.empty(0, np.int64), np.empty(0, np.int64)
        low = np.uint64(0xFFFF)
        maybe = np.zeros(1 << 16, bool)
        maybe[self.terms & low] = True
        near = np.flatnonzero(maybe[terms & low])
        number = np.minimum(np.searchsorted(self.terms, terms[near]), len(self.terms) - 1)
        same = self.terms[number] == terms[near]
        both = np.unique(texts[near][same] * len(self.terms) + number[same])
        return both % len(self.terms), both // len(self.terms)

    def scores(self, numbers: np.ndarray, texts: np.ndarray, count: int) -> np.ndarray:
        """The probability of each of ``count`` texts being toxic."""
        margin = self.bias + np.bincount(texts, self.weights[numbers], count)
        for factor in self.factors.T:
            one, square = (np.bincount(texts, x[numbers], count) for x in (factor, factor**2))
            margin += (one**2 - square) / 2
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def fit(terms: np.ndarray, rows: np.ndarray, toxic: np.ndarray, repeats: np.ndarray) -> FactorizationMachine:
    """Fit by full-batch Adam. ``rows``: which terms each text has; ``repeats``: how many such texts."""
    share = (np.sum(repeats * toxic) + 0.5) / (np.sum(repeats) + 1)
    x, seeds = rows.astype(np.float32), mix(np.arange(1, len(terms) * FACTORS + 1, dtype=np.uint64))
    factors = 0.02 * (seeds.reshape(-1, FACTORS) / 2.0**64 - 0.5)
    values = [np.array([np.log(share / (1 - share))]), np.zeros(len(terms)), factors]
    first, second = [np.zeros_like(v) for v in values], [np.zeros_like(v) for v in values]
    for step in range(1, STEPS + 1):
        bias, weights, factors = values
        sums = x @ factors.astype(np.float32)
        margin = bias + x @ weights.astype(np.float32) + (sums**2 - x @ (factors**2).astype(np.float32)).sum(axis=1) / 2
        error = (repeats * (1 / (1 + np.exp(-np.clip(margin, -30, 30))) - toxic) / repeats.sum()).astype(np.float32)
        by_term = error @ x
        slopes = [np.array([error.sum()]), by_term + DECAY * weights, x.T @ (error[:, None] * sums) - by_term[:, None] * factors + DECAY * factors]
        for i, slope in enumerate(slopes):
            first[i] = 0.9 * first[i] + 0.1 * slope
            second[i] = 0.999 * second[i] + 0.001 * slope**2
            change = first[i] / (1 - 0.9**step) / (np.sqrt(second[i] / (1 - 0.999**step)) + 1e-8)
            values[i] = values[i] - RATE * change
    return FactorizationMachine(terms, float(values[0][0]), values[1], values[2])


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept out of training: one in three, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def _sample(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(text, toxic)`` of at most SAMPLE_ROWS labelled documents, one of each group of near copies."""
    known = labels.where(F.col("toxic").isin(0, 1) & F.col("doc_id").isNotNull() & ~held_out(F.col("doc_id")))
    chosen = (
        known.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(SAMPLE_ROWS)
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            copies = np.zeros(batch.num_rows, np.uint64)
            for words in hashed_words(batch["text"], LETTERED):
                runs, bounds = shingles(words, 5)
                for i in np.flatnonzero(np.diff(bounds)):
                    copies[words.first + i] = runs[bounds[i] : bounds[i + 1]].min()
            yield batch.append_column("copies", pa.array(copies.view(np.int64)))

    # At most SAMPLE_ROWS pairs of an id and a label.
    rows = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string")).join(F.broadcast(chosen), "doc_id")
    rows = rows.mapInArrow(run, "doc_id long, text string, toxic int, copies long")
    order = F.struct("doc_id", "text")
    return rows.groupBy("copies").agg(F.min_by("text", order).alias("text"), F.min_by("toxic", order).alias("toxic"))


def _packed(rows: np.ndarray, toxic: pa.Array) -> pa.RecordBatch:
    packed = pa.array([x.tobytes() for x in np.packbits(rows, axis=1)], pa.binary())
    return pa.RecordBatch.from_arrays([packed, toxic], ["terms", "toxic"])


def _distinct(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each term of each text once, by term, and the texts."""
    terms, texts = _terms(words)
    order = np.lexsort((texts, terms))
    terms, texts = terms[order], texts[order]
    new = np.ones(len(terms), bool)
    new[1:] = (terms[1:] != terms[:-1]) | (texts[1:] != texts[:-1])
    return terms[new], texts[new]


def _term_counts(sample: DataFrame) -> DataFrame:
    """``(term, n, bad)``: how many texts have a term, and how many of them are toxic."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy()
            for words in hashed_words(batch["text"], LETTERED):
                terms, texts = _distinct(words)
                found, at, uses = np.unique(terms, return_index=True, return_counts=True)
                bad = np.add.reduceat(toxic[words.first + texts], at) if len(at) else at
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array(uses), pa.array(bad.astype(np.int64))], ["term", "n", "bad"])

    return sample.mapInArrow(count, "term long, n long, bad long").groupBy("term").agg(F.sum("n").alias("n"), F.sum("bad").alias("bad"))


def _pair_terms(sample: DataFrame, model: FactorizationMachine) -> np.ndarray:
    """Terms of pairs that are far more toxic than either term, in the texts that ``model`` takes for harmless."""
    left = stored(without_toxic(sample, model, 0.5).withColumn("row", F.monotonically_increasing_id()), "unexplained-texts")
    totals = left.agg(F.count("*").alias("n"), F.coalesce(F.sum("toxic"), F.lit(0)).alias("bad")).first()
    if totals["bad"] < LEAST_TEXTS:
        return np.empty(0, np.uint64)
    # A pair is in no more toxic texts than each of its terms, which bounds how far it can deviate from them.
    most = F.col("bad") * F.ln(F.col("n") / F.col("bad"))
    counts = stored(_term_counts(left).where((F.col("bad") >= LEAST_TEXTS) & (most >= LEAST_DEVIATION**2 / 2)), "pair-candidates")
    blocks = counts.count() // PAIR_BLOCK + 1

    def uses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in hashed_words(batch["text"], LETTERED):
                terms, texts = _distinct(words)
                at = pa.array(words.first + texts)
                yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), batch["row"].take(at), batch["toxic"].take(at)], ["term", "row", "toxic"])

    block = F.pmod(F.xxhash64("term"), F.lit(blocks)).cast("int")
    found = left.mapInArrow(uses, "term long, row long, toxic int").join(counts, "term").withColumn("block", block)
    # Every two blocks meet once, in one task.
    found = found.withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    found = found.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def pairs(rows: pd.DataFrame) -> pd.DataFrame:
        names, term = np.unique(rows["term"].to_numpy(), return_inverse=True)
        texts, text = np.unique(rows["row"].to_numpy(), return_inverse=True)
        toxic, share, first = (np.zeros(n, kind) for n, kind in ((len(texts), bool), (len(names), float), (len(names), bool)))
        toxic[text], share[term] = rows["toxic"] == 1, rows["bad"] / rows["n"]
        first[term] = rows["block"] == rows["low"]
        one, two = np.flatnonzero(first), np.flatnonzero(~first if not first.all() else first)
        n, bad = np.zeros((2, len(one), len(two)), np.float32)
        order = np.argsort(text, kind="stable")
        ends = np.searchsorted(text[order], np.arange(0, len(texts) + 1024, 1024))
        for i, (start, end) in enumerate(zip(ends[:-1], ends[1:])):
            has = np.zeros((1024, len(names)), np.float32)
            has[text[order[start:end]] - 1024 * i, term[order[start:end]]] = 1
            n += has[:, one].T @ has[:, two]
            has = has[: len(texts) - 1024 * i][toxic[1024 * i : 1024 * (i + 1)]]
            bad += has[:, one].T @ has[:, two]
        a, b = np.nonzero(bad >= LEAST_TEXTS)
        n, bad = n[a, b].astype(float), bad[a, b].astype(float)
        alone = np.clip(np.maximum(share[one[a]], share[two[b]]), 1e-9, 1 - 1e-9)
        good = n - bad
        # The log likelihood ratio; for large counts it is half the squared number of deviations.
        ratio = bad * np.log(bad / n / alone) + good * np.log(np.maximum(good, 1e-9) / n / (1 - alone))
        off = np.where(bad > n * alone, np.sqrt(2 * np.maximum(ratio, 0)), 0)
        clear = off >= LEAST_DEVIATION
        both = pd.DataFrame({"term": np.concatenate([names[one[a[clear]]], names[two[b[clear]]]]), "off": np.tile(off[clear], 2)})
        return both.groupby("term", as_index=False).max()

    clear = found.groupBy("low", "high").applyInPandas(pairs, "term long, off double").groupBy("term").agg(F.max("off").alias("off"))
    return np.array([row["term"] for row in clear.orderBy(F.desc("off"), "term").limit(MODEL_TERMS).collect()], np.int64).view(np.uint64)


def train(docs: DataFrame, labels: DataFrame) -> FactorizationMachine:
    """Learn from ``labels (doc_id, toxic)`` of the documents that aren't held out."""
    sample = stored(_sample(docs, labels), "labelled-sample")
    totals = sample.agg(F.count("*").alias("n"), F.coalesce(F.avg("toxic"), F.lit(0.0)).alias("share")).first()
    spread = F.sqrt(F.col("n") * max(totals["share"] * (1 - totals["share"]), 1e-9))
    clear = (
        _term_counts(sample).where(F.col("n") >= LEAST_TEXTS)
        .withColumn("off", F.abs(F.col("bad") - F.col("n") * totals["share"]) / spread)
        .where(F.col("off") >= LEAST_DEVIATION)
        .orderBy(F.desc("off"), "term").limit(MODEL_TERMS)
    )
    terms = np.sort(np.array([row["term"] for row in clear.collect()], np.int64).view(np.uint64))
    model = _fitted(sample, terms)
    more = np.setdiff1d(_pair_terms(sample, model), terms)
    return _fitted(sample, np.union1d(terms, more)) if len(more) else model


def _fitted(sample: DataFrame, terms: np.ndarray) -> FactorizationMachine:
    """A machine of the sorted ``terms``, fitted on ``sample (text, toxic)``."""
    empty = FactorizationMachine(terms, 0.0, np.zeros(len(terms)), np.zeros((len(terms), FACTORS)))

    kinds = len(PREFIX_BYTES) + 1

    def pattern(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = np.zeros((kinds, batch.num_rows, len(terms)), bool)
            for words in hashed_words(batch["text"], LETTERED):
                for kind, (found, texts) in enumerate(zip(*(np.split(x, kinds) for x in _terms(words)))):
                    numbers, texts = empty.present(found, texts)
                    rows[kind, words.first + texts, numbers] = True
            yield _packed(rows.any(axis=0), batch["toxic"])
            # Words alone and beginnings alone must do as well: a new form of a word has just its beginning.
            for part in rows:
                yield _packed(part, batch["toxic"]).filter(pa.array(part.any(axis=1)))

    # At most SAMPLE_ROWS rows of each kind, of twice MODEL_TERMS bits.
    patterns = sample.mapInArrow(pattern, "terms binary, toxic int").groupBy("terms", "toxic").count().orderBy("terms", "toxic").collect()
    if not patterns:
        return empty
    bits = np.frombuffer(b"".join(row["terms"] for row in patterns), np.uint8).reshape(len(patterns), -1)
    rows = np.unpackbits(bits, axis=1, count=len(terms)) if len(terms) else np.zeros((len(patterns), 0))
    return fit(terms, rows, np.array([row["toxic"] for row in patterns]), np.array([row["count"] for row in patterns], float))


def toxicity_scores(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """``(doc_id, score, predicted)`` of every row of ``docs (doc_id, text)``.

    ``score`` is a probability and ``predicted`` is 1 from ``threshold`` on. A null
    or empty text, or one without a term of the model, gets the model's base rate.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for words in hashed_words(batch["text"], LETTERED):
                count = len(words.bounds) - 1
                scores[words.first : words.first + count] = model.scores(*model.present(*_terms(words)), count)
            predicted = pa.array((scores >= threshold).astype(np.int32))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(scores), predicted], ["doc_id", "score", "predicted"])

    rows = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "doc_id long, score double, predicted int")


def without_toxic(docs: DataFrame, model: FactorizationMachine, threshold: float = 0.7) -> DataFrame:
    """The rows of ``docs`` whose text scores below ``threshold``, all columns as they are."""
    place = [c.lower() for c in docs.columns].index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept = np.zeros(batch.num_rows, bool)
            for words in hashed_words(batch.column(place), LETTERED):
                count = len(words.bounds) - 1
                kept[words.first : words.first + count] = model.scores(*model.present(*_terms(words)), count) < threshold
            yield batch.filter(pa.array(kept))

    return small_batches(docs).mapInArrow(run, docs.schema)
