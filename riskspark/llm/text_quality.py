"""Which documents read like trusted text: plain counts, and a hashed n-gram likelihood ratio.

Words, and the last two characters of words, are hashed into a fixed number of
bins. Endings also tell texts apart whose words are new: they show the language,
punctuation and signs. Two multinomials over the bins are counted, one
from the trusted documents and one from all. A document's score is the mean,
over all it has in the bins, of the log of the two probabilities' ratio: near 0
for text like the corpus, well below for text that trusted documents don't hold.
Everything runs as SQL functions, on whole texts.

An array that a function steps through by index must be a column of an earlier
select: written in place, it would be built again for every step.
"""

from __future__ import annotations

import json
import math
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import stored

#: Bins of the hashed n-grams, and what is added to each bin's counts.
BINS, SMOOTHING = 1 << 13, 1.0

#: Documents that score less than this differ from trusted text.
LEAST_SCORE = -0.25

#: White space besides the blank, and signs that are rare in prose.
_SPACES, _SYMBOLS = "\t\n\x0b\x0c\r", "#*$%&|<>"

_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]


def _replaced(text, signs: str, by: str):
    """``text`` with each of ``signs`` replaced; faster than ``translate`` where most are absent."""
    return reduce(lambda done, sign: F.replace(done, F.lit(sign), F.lit(by)), signs, text)


def _joined(a: str, b: str, shift: int) -> str:
    """Hashes of each value of ``a`` with the value of ``b`` that lies ``shift`` places later."""
    size = f"greatest(size({b}) - {shift}, 0)"
    return f"zip_with(slice({a}, 1, {size}), slice({b}, {shift + 1}, {size}), (x, y) -> xxhash64(x, y))"


def _hashed(docs: DataFrame, *kept: str) -> DataFrame:
    """``kept`` columns and hashes of the text's ``words`` and of their ``endings``, the last two characters."""
    spaced = docs.withColumn("spaced", _replaced(F.coalesce(F.col("text"), F.lit("")), _SPACES, " "))
    # Only two blanks in a row, or one at an end, split off empty words.
    words = "if(contains(concat(' ', spaced, ' '), '  '), array_remove(split(spaced, ' '), ''), split(spaced, ' '))"
    return spaced.selectExpr(*kept, f"{words} as words").selectExpr(
        *kept, "transform(words, w -> xxhash64(w)) as words", "transform(words, w -> xxhash64(right(w, 2))) as endings"
    )


#: The n-grams of a text.
_GRAMS = "concat(words, endings)"


def likelihood_ratios(docs: DataFrame, trusted: DataFrame) -> list[float]:
    """For each bin the log of its probability in trusted documents over that in all.

    ``docs`` has ``doc_id`` and ``text``, ``trusted`` the ``doc_id`` of trusted ones.
    """
    ids = trusted.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long").alias("trusted_id")).distinct()
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # One way to join at every size, so that a small corpus shows what a large one takes: texts move once.
    flagged = texts.join(ids.hint("shuffle_hash"), F.col("doc_id") == F.col("trusted_id"), "left")
    hashed = _hashed(flagged, "trusted_id")
    # A plain explode would first filter by the array's size, and build the array anew for that.
    counts = (
        hashed.select("trusted_id", F.explode_outer(F.expr(_GRAMS)).alias("gram"))
        .groupBy(F.pmod("gram", F.lit(BINS)).alias("bin")).agg(F.count("*").alias("all"), F.count("trusted_id").alias("trusted"))
    )
    counts = counts.where("bin is not null").collect()
    if counts and not any(row["trusted"] for row in counts):
        raise ValueError("no trusted document has any text; there is nothing to compare with")
    every, target = [SMOOTHING] * BINS, [SMOOTHING] * BINS
    for row in counts:
        every[row["bin"]] += row["all"]
        target[row["bin"]] += row["trusted"]
    shift = math.log(sum(every)) - math.log(sum(target))
    return [math.log(t / a) + shift for t, a in zip(target, every)]


def _counted(docs: DataFrame, ratios: list[float]) -> DataFrame:
    """``doc_id``, the columns of _COUNTS, and ``score``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" " + _SPACES)) != "")
    symbols = F.length(text) - F.length(_replaced(text, _SYMBOLS, ""))
    plain = docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        text.alias("text"),
        F.length(_replaced(text, " " + _SPACES, "")).cast("long").alias("word_chars"),
        F.when(text.rlike(f"[{_SYMBOLS}]"), symbols).otherwise(0).cast("long").alias("n_symbols"),
        lines.alias("lines"),
    ).withColumn("n_dup_lines", (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long"))
    kept = ["doc_id", "word_chars", "n_symbols", "n_dup_lines"]
    # A table of fixed size, as a constant of the query.
    ratio = F.from_json(F.lit(json.dumps([round(x, 4) for x in ratios])), "array<double>")
    total = F.aggregate(F.expr(_GRAMS), F.lit(0.0), lambda done, gram: done + F.get(ratio, F.pmod(gram, F.lit(BINS)).cast("int")))
    paired = _hashed(plain, *kept).select(
        *kept,
        F.size("words").cast("long").alias("n_words"),
        (total / F.greatest(2 * F.size("words"), F.lit(1))).alias("score"),
        "words",
        F.expr(_joined("words", "words", 1)).alias("pairs"),
    )
    kept += ["n_words", "score"]
    windows = paired.selectExpr(*kept, f"{_joined('pairs', 'words', 2)} as windows")
    # Sorted, equal windows are neighbours; only texts that repeat one need that.
    numbered = "sort_array(transform(windows, (x, i) -> struct(x, i)))"
    ordered = windows.selectExpr(*kept, f"if(size(array_distinct(windows)) < size(windows), {numbered}, array()) as windows")
    same = "i > 0 and w.x = windows[greatest(i - 1, 0)].x or i < size(windows) - 1 and w.x = windows[least(i + 1, size(windows) - 1)].x"
    places = ordered.selectExpr(*kept, f"sort_array(transform(filter(windows, (w, i) -> {same}), w -> w.i)) as places")
    # Windows less than three words apart share words.
    new = "if(i = 0, 3, least(3, p - places[greatest(i - 1, 0)]))"
    return places.selectExpr(*kept, f"aggregate(transform(places, (p, i) -> {new}), 0L, (sum, n) -> sum + n) as n_repeat_words")


def judged_documents(docs: DataFrame, trusted: DataFrame, least_score: float = LEAST_SCORE) -> DataFrame:
    """Counts, a score and a verdict for every row of ``docs (doc_id, text)``.

    ``trusted (doc_id)`` names documents of the kind that is wanted. Words lie
    between white space. Returns ``doc_id``, ``n_words``, ``word_chars``
    (characters in words), ``n_symbols`` (of ``#*$%&|<>``), ``n_dup_lines`` (lines
    with a word, equal to an earlier line), ``n_repeat_words`` (words in a window
    of three that the text holds again), ``base_failed`` (fewer than 50 words, or
    over half of them in such windows), ``score``, and ``kept``: not failed, and
    a score of ``least_score`` or more.

    A null text counts as empty, which fails and scores 0. Repeated rows each get
    a result. Fails when no document is trusted, since there is nothing to compare with.
    """
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    judged = _counted(docs, likelihood_ratios(docs, trusted)).select("doc_id", *_COUNTS, failed.alias("base_failed"), "score")
    judged = judged.withColumn("kept", ~F.col("base_failed") & (F.col("score") >= least_score))
    # Written, since a filter on the verdict would move below the steps that build the arrays and repeat them.
    return stored(judged, "text-quality")
