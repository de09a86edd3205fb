"""The language of web pages, from several kinds of evidence by Bayes' rule.

The words of the visible text give each language a likelihood. What the markup
declares and the address suffix multiply it, each as reliable as it proves over
all pages. The prior is the mix of languages on the page's host, smoothed
towards that of its domain, which is smoothed towards that of all pages; the
page itself is left out of its host's mix.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskspark.llm.scratch import small_batches, stored
from riskspark.llm.words import LETTERED, Words, hashed_words, mix

#: Labelled texts to learn words from, and words of each language in the model, at most.
SAMPLE_ROWS, MODEL_WORDS = 20_000, 4096
#: Parts that each language's words are ranked in.
WORD_PARTS = 64
#: Words that the mix of all languages counts for in each.
PARENT_WORDS = 100.0
#: Pages that a host's or domain's parent counts for, and the most a text may say (in nats).
PARENT_PAGES, TEXT_LIMIT = 5.0, 12.0
_HIDDEN = r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->|<[^>]*>|&#?\w+;"


def _terms(words: Words) -> tuple[np.ndarray, np.ndarray]:
    """The words of some texts, and for scripts that may lack spaces each character and pair; and the text of each.

    Such characters have three bytes in UTF-8. Those from 0xE2 on are typographic signs of all languages.
    """
    data = words.data
    starts = np.flatnonzero((data >= 0xE0) & (data < 0xF0) & (data != 0xE2))
    text = np.searchsorted(words.ends, starts, side="right") - 1
    signs = sum(data[starts + i].astype(np.uint64) << np.uint64(16 - 8 * i) for i in range(3)) if len(starts) else np.empty(0, np.uint64)
    near = np.flatnonzero((np.diff(starts) == 3) & (np.diff(text) == 0))
    pairs = signs[near] << np.uint64(24) | signs[near + 1]
    spaced = np.repeat(np.arange(len(words.bounds) - 1), np.diff(words.bounds))
    return np.concatenate([words.hashes, mix(signs), mix(pairs)]), np.concatenate([spaced, text, text[near]])


def word_model(docs: DataFrame) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Languages, sorted word hashes, and each word's log likelihoods, from ``docs (text, lang)``."""
    sample = docs.where("text is not null and lang is not null").select(F.col("text").cast("string"), F.col("lang").cast("string"))
    # Hashes alone are sorted; then the chosen texts are joined, each once however many copies it has.
    hashed = small_batches(sample).withColumn("hash", F.xxhash64("text"))
    chosen = hashed.select("hash").distinct().orderBy("hash").limit(SAMPLE_ROWS)
    sample = hashed.join(F.broadcast(chosen), "hash").groupBy("hash").agg(F.min("text").alias("text"), F.min("lang").alias("lang")).drop("hash")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch["lang"].dictionary_encode()
            codes = langs.indices.to_numpy()
            for words in hashed_words(batch["text"], LETTERED):
                terms, texts = _terms(words)
                own = codes[words.first + texts]
                for code in np.unique(own):
                    found, uses = np.unique(terms[own == code], return_counts=True)
                    lang = langs.dictionary.take(pa.array(np.full(len(found), code)))
                    yield pa.RecordBatch.from_arrays([lang, pa.array(found.view(np.int64)), pa.array(uses)], ["lang", "word", "n"])

    counts = stored(sample.mapInArrow(count, "lang string, word long, n long").groupBy("lang", "word").agg(F.sum("n").alias("n")), "language-words")
    totals = {row["lang"]: row["n"] for row in counts.groupBy("lang").agg(F.sum("n").alias("n")).orderBy("lang").collect()}
    # The commonest of each language, or a large language would leave no room for the words of a small one.
    # The first of each part of a language's words are found first, so no task ranks a whole language.
    common = counts.withColumn("part", F.pmod("word", F.lit(WORD_PARTS)))
    for key in (["lang", "part"], ["lang"]):
        place = F.row_number().over(Window.partitionBy(*key).orderBy(F.desc("n"), "word"))
        common = common.withColumn("place", place).where(F.col("place") <= MODEL_WORDS)
    common = common.select("word").distinct()
    rows = counts.join(F.broadcast(common), "word").collect()  # a row for each model word and language at most
    words = np.unique(np.array([row["word"] for row in rows], np.int64).view(np.uint64))
    uses = np.zeros((len(words), len(totals)))
    order = {lang: i for i, lang in enumerate(totals)}
    for row in rows:
        uses[np.searchsorted(words, np.uint64(row["word"] % 2**64)), order[row["lang"]]] += row["n"]
    # Unseen words count by their overall share: an even share would favour languages with little text.
    size = np.array(list(totals.values()))
    overall = uses.sum(axis=1, keepdims=True) / max(size.sum(), 1)
    return list(totals), words, np.log((uses + PARENT_WORDS * overall) / (size + PARENT_WORDS))


def _best(values: Column) -> Column:
    return F.array_position(values, F.array_max(values)).cast("int") - 1


def page_languages(pages: DataFrame, docs: DataFrame) -> DataFrame:
    """The language of every row of ``pages (page_id, url, html)``, learned from ``docs (text, lang)``.

    Returns ``page_id``, ``lang``, ``probability``, ``text_lang`` (by the words
    alone; null without a known word) and ``declared_lang``. Missing evidence counts
    for nothing: a page without text, markup and address gets the commonest
    language. Without any labelled text ``lang`` is null.
    """
    languages, known, logs = word_model(docs)
    size = len(languages)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros((batch.num_rows, size))
            for words in hashed_words(batch["text"], LETTERED):
                if not len(known):
                    break
                terms, texts = _terms(words)
                number = np.minimum(np.searchsorted(known, terms), len(known) - 1)
                same = known[number] == terms
                row = texts[same]
                for i in range(size):
                    scores[words.first : words.first + len(words.bounds) - 1, i] = np.bincount(row, logs[number[same], i], len(words.bounds) - 1)
            scores = np.maximum(scores - scores.max(axis=1, keepdims=True, initial=-np.inf), -TEXT_LIMIT) if size else scores
            bounds = (np.arange(len(scores) + 1) * size).astype(np.int32)
            lists = pa.ListArray.from_arrays(bounds, pa.array(scores.ravel()))
            yield pa.RecordBatch.from_arrays([batch["page_id"], batch["host"], batch["declared"], lists], ["page_id", "host", "declared", "text"])

    html = F.col("html").cast("string")
    declared = F.lower(F.regexp_extract(html, r"(?i)<html\b[^>]*?\blang\s*=\s*[\"']?([a-z]+)", 1))
    host = F.lower(F.regexp_extract(F.col("url").cast("string"), r"^(?:\w+:)?//(?:[^/?#@]*@)?([^/?#:]+)", 1))
    rows = small_batches(pages).select(
        F.col("page_id").cast("long"), F.coalesce(host, F.lit("")).alias("host"), F.coalesce(declared, F.lit("")).alias("declared"),
        F.regexp_replace(html, _HIDDEN, " ").alias("text"),
    )
    rows = stored(rows.mapInArrow(read, "page_id long, host string, declared string, text array<double>"), "page-evidence")
    if not languages:
        nothing = F.lit(None).cast("string")
        return rows.select("page_id", nothing.alias("lang"), F.lit(None).cast("double").alias("probability"), nothing.alias("text_lang"), F.nullif("declared", F.lit("")).alias("declared_lang"))
    names = F.array(*map(F.lit, languages))
    rows = rows.withColumn("vote", F.when(F.array_min("text") < 0, _best(F.col("text"))))
    votes = [F.sum(F.when(F.col("vote") == i, 1.0).otherwise(0.0)) for i in range(size)]

    total = rows.agg(*votes).first()
    total = [(x or 0.0) + 1 for x in total]
    overall = F.array(*(F.lit(x / sum(total)) for x in total))
    # The markup declares one of the languages, another one, or none.
    stated = F.coalesce(F.array_position(names, F.col("declared")), F.lit(0))
    told = {row[0]: row[1:] for row in rows.where("declared != ''").groupBy(stated).agg(*votes).collect()}
    said = [[((told.get(k) or [0.0] * size)[i] + 1) / (total[i] + size) for i in range(size)] for k in range(size + 1)]
    declares = F.element_at(F.array(*(F.array(*map(F.lit, x)) for x in said)), (stated + 1).cast("int"))

    def smoothed(counts: Column, parent: Column) -> Column:
        n = F.aggregate(counts, F.lit(0.0), lambda a, x: a + x)
        return F.zip_with(counts, parent, lambda x, p: (x + PARENT_PAGES * p) / (n + PARENT_PAGES))

    hosts = rows.groupBy("host").agg(F.array(*votes).alias("votes"))
    hosts = stored(hosts.select("*", F.substring_index("host", ".", -2).alias("domain"), F.substring_index("host", ".", -1).alias("suffix")), "host-votes")
    summed = [F.sum(F.element_at("votes", i + 1)) for i in range(size)]
    domains = hosts.groupBy("domain").agg(F.array(*summed).alias("domain_votes"))
    suffixes = hosts.groupBy("suffix").agg(F.array(*summed).alias("suffix_votes"))
    hosts = stored(hosts.join(domains, "domain").join(suffixes, "suffix").drop("domain", "suffix"), "host-priors")

    own = [F.when(F.col("vote") == i, 1.0).otherwise(0.0) for i in range(size)]

    def less(counts: Column) -> Column:
        return F.zip_with(counts, F.array(*own), lambda x, y: x - y)

    prior = smoothed(less(F.col("votes")), smoothed(less(F.col("domain_votes")), overall))
    suffix = F.zip_with(less(F.col("suffix_votes")), F.array(*map(F.lit, total)), lambda x, n: (x + 1) / (n + 1))
    parts = [F.col("text"), F.transform(prior, F.ln), F.transform(suffix, F.ln), F.when(F.col("declared") != "", F.transform(declares, F.ln)).otherwise(F.array(*[F.lit(0.0)] * size))]
    joint = reduce(lambda a, b: F.zip_with(a, b, lambda x, y: x + y), parts)
    scored = rows.join(hosts, "host").select("page_id", "declared", "vote", joint.alias("joint"))
    mass = F.aggregate("joint", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("joint")))
    return scored.select(
        "page_id",
        F.element_at(names, _best(F.col("joint")) + 1).alias("lang"),
        (1 / mass).alias("probability"),
        F.when(F.col("vote").isNotNull(), F.element_at(names, F.col("vote") + 1)).alias("text_lang"),
        F.nullif("declared", F.lit("")).alias("declared_lang"),
    )
