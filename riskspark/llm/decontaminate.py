"""Benchmark passages in documents, by a prefix-filtered join of word windows.

An item's passages are windows of consecutive words. A document holds a window
only if it holds each of the window's tokens (runs of a few words), so one
token, the rarest in the corpus, is enough to find all candidates. Documents
send only the places where such a token stands. A candidate must then fit in
the document by position and length, and all its words must agree.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import in_bitmap, membership_bitmap, small_batches, stored
from riskspark.llm.words import LETTERED, Words, hashed_words, mix, shingles

#: Words in a token; shorter windows use their first word.
TOKEN_WORDS = 3


def _tokens(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Every token of the texts and the word it starts at: runs of words, then single words."""
    counts = np.diff(words.bounds)
    here = np.arange(len(words.hashes))
    runs, _ = shingles(words, TOKEN_WORDS)
    ends = np.repeat(words.bounds[1:], counts)
    whole = here + TOKEN_WORDS <= ends
    whole[words.bounds[:-1][counts > 0]] = True
    return np.concatenate([runs, mix(words.hashes)]), np.concatenate([here[whole], here])


def _windows(items: DataFrame, size: int) -> DataFrame:
    """``(item_id, n, words, tokens)``: each window's word hashes and its tokens in order."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, lengths, contents, tokens = [], [], [], []
            for words in hashed_words(batch["text"], LETTERED):
                for i in range(len(words.bounds) - 1):
                    own = words.hashes[words.bounds[i] : words.bounds[i + 1]]
                    n = min(size, len(own))
                    if not n:
                        continue
                    alone = Words(0, own, np.array([0, len(own)]), own[:0], own[:0], own[:0])
                    runs = shingles(alone, TOKEN_WORDS)[0] if n >= TOKEN_WORDS else mix(own[:1])
                    width = max(n - TOKEN_WORDS + 1, 1)
                    for start in range(len(own) - n + 1):
                        rows.append(words.first + i)
                        lengths.append(n)
                        contents.append(own[start : start + n].tobytes())
                        tokens.append(runs[start : start + width].view(np.int64).tolist())
            yield pa.RecordBatch.from_arrays(
                [batch["item_id"].take(pa.array(rows, pa.int64())), pa.array(lengths, pa.int32()), pa.array(contents, pa.binary()), pa.array(tokens, pa.list_(pa.int64()))],
                ["item_id", "n", "words", "tokens"],
            )

    rows = items.select(F.col("item_id").cast("string"), F.col("text").cast("string"))
    return rows.mapInArrow(run, "item_id string, n int, words binary, tokens array<long>")


def _token_counts(docs: DataFrame, wanted: bytes) -> DataFrame:
    """How often each token that may be ``wanted`` occurs in the documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [np.empty(0, np.uint64)]
            for words in hashed_words(batch["text"], LETTERED):
                tokens, _ = _tokens(words)
                found.append(tokens[in_bitmap(tokens, wanted)])
            tokens, uses = np.unique(np.concatenate(found), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(tokens.view(np.int64)), pa.array(uses)], ["token", "uses"])

    counted = small_batches(docs).select(F.col("text").cast("string")).mapInArrow(run, "token long, uses long")
    return counted.groupBy("token").agg(F.sum("uses").alias("uses"))


def _places(docs: DataFrame, wanted: bytes, size: int) -> DataFrame:
    """Per document its word count and the places of tokens that may be ``wanted``.

    A place has the hashes of the words that a window around it could cover.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = np.zeros(batch.num_rows, np.int64)
            rows, places, tokens, firsts, around = [], [], [], [], []
            for words in hashed_words(batch["text"], LETTERED):
                own = np.diff(words.bounds)
                counts[words.first : words.first + len(own)] = own
                every, starts = _tokens(words)
                hits = np.flatnonzero(in_bitmap(every, wanted))
                for token, place in zip(every[hits].view(np.int64).tolist(), starts[hits].tolist()):
                    i = int(np.searchsorted(words.bounds, place, side="right")) - 1
                    low = max(place - size + 1, int(words.bounds[i]))
                    rows.append(words.first + i)
                    places.append(place - int(words.bounds[i]))
                    firsts.append(low - int(words.bounds[i]))
                    tokens.append(token)
                    around.append(words.hashes[low : min(place + size, int(words.bounds[i + 1]))].tobytes())
            order = np.argsort(np.array(rows, np.int64), kind="stable")
            found = pa.StructArray.from_arrays(
                [pa.array(places, pa.int32()), pa.array(tokens, pa.int64()), pa.array(firsts, pa.int32()), pa.array(around, pa.binary())],
                ["place", "token", "first", "around"],
            ).take(pa.array(order))
            bounds = np.searchsorted(np.array(rows, np.int64)[order], np.arange(batch.num_rows + 1))
            lists = pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), found)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(counts), lists], ["doc_id", "n_words", "places"])

    rows = small_batches(docs).select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
    return rows.mapInArrow(
        run, "doc_id long, n_words long, places array<struct<place: int, token: long, first: int, around: binary>>"
    )


def contamination(docs: DataFrame, items: DataFrame, window_words: int = 10) -> DataFrame:
    """Words of ``docs (doc_id, text)`` that lie in a passage of ``items (item_id, text)``.

    A word is a run of ASCII letters, digits and non-ASCII characters; A-Z count
    as a-z. An item's windows have ``window_words`` consecutive words; an item of
    fewer words, but not none, is one window. Returns one row per row of ``docs``:
    ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurrence of a window)
    and ``items`` (ids, as sorted strings, of items with a window in the text).
    Null texts have no words. An item without an id marks words but isn't listed.
    """
    windows = stored(_windows(items, window_words), "windows")
    tokens = windows.select(F.explode("tokens").alias("token"))
    uses = stored(_token_counts(docs, membership_bitmap(tokens, "token")), "token-uses")
    # A window with a token that no document has gets no rarest token, and goes.
    rarest = (
        windows.select("item_id", "n", "words", F.posexplode("tokens").alias("offset", "token"))
        .join(uses, "token", "left")
        .groupBy("item_id", "n", "words")
        .agg(F.min(F.struct(F.coalesce("uses", F.lit(0)).alias("uses"), "token", "offset")).alias("rarest"))
        .where("rarest.uses > 0")
        .select("item_id", "n", "words", "rarest.token", "rarest.offset")
    )
    rarest = stored(rarest, "window-keys")
    rows = _places(docs, membership_bitmap(rarest, "token"), window_words)
    rows = stored(rows.withColumn("row", F.monotonically_increasing_id()), "token-places")
    start = F.col("place") - F.col("offset")
    hits = (
        rows.select("row", "n_words", F.inline("places"))
        .join(rarest, "token")
        .where((start >= 0) & (start + F.col("n") <= F.col("n_words")))
        .where(F.expr("substring(around, (place - offset - first) * 8 + 1, n * 8) = words"))
        .select("row", "item_id", start.alias("start"), (start + F.col("n")).alias("stop"))
    )
    covered = F.aggregate(
        F.array_sort(F.collect_set(F.struct("start", "stop"))),
        F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).alias("upto")),
        lambda s, x: F.struct(
            (s["n"] + F.greatest(x["stop"] - F.greatest(x["start"], s["upto"]), F.lit(0))).cast("long").alias("n"),
            F.greatest(s["upto"], x["stop"]).alias("upto"),
        ),
        lambda s: s["n"],
    )
    by_row = hits.groupBy("row").agg(covered.alias("n_hit"), F.array_sort(F.collect_set("item_id")).alias("items"))
    return rows.select("row", "doc_id", "n_words").join(by_row, "row", "left").select(
        "doc_id",
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("items", F.array().cast("array<string>")).alias("items"),
    )
