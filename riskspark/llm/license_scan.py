"""Licences of source files: from their own text, or from the nearest directory that has one.

Every run of words in a file, across line breaks, is compared with templates of
about the same length by the cosine of their TF-IDF vectors. The vectors are sparse: only
words of the templates count, and their weights come from all scanned lines. Names
and versions tell licences apart, so a run that lacks those of a template is no
match, and so is one with a word that marks a relative of the licence, or that is
denied. A licence file is what its heading says, since its text may name other
licences. A file without a licence of its own takes that of the nearest directory
above it that holds a licence file.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import small_batches, stored

#: SPDX identifiers and the statements that mark them, without names and years.
TEMPLATES = [
    ("Apache-2.0", "licensed under the apache license version 2.0"),
    ("Apache-2.0", "apache license version 2.0 january 2004"),
    ("MIT", "released under the mit license"),
    ("MIT", "permission is hereby granted free of charge to any person obtaining a copy of this software"),
    ("GPL-2.0", "licensed under the gnu general public license version 2"),
    ("GPL-3.0", "licensed under the gnu general public license version 3"),
    ("LGPL-3.0", "licensed under the gnu lesser general public license version 3"),
    ("GPL-2.0", "gnu general public license as published by the free software foundation either version 2 of the license"),
    ("GPL-3.0", "gnu general public license as published by the free software foundation either version 3 of the license"),
    ("LGPL-3.0", "gnu lesser general public license as published by the free software foundation either version 3 of the license"),
    ("LGPL-2.1", "licensed under the gnu lesser general public license version 2.1"),
    ("LGPL-2.1", "gnu lesser general public license as published by the free software foundation either version 2.1 of the license"),
    ("AGPL-3.0", "licensed under the gnu affero general public license version 3"),
    ("AGPL-3.0", "gnu affero general public license as published by the free software foundation either version 3 of the license"),
    ("MPL-2.0", "subject to the terms of the mozilla public license version 2.0"),
    ("BSD-2-Clause", "redistribution and use in source and binary forms with or without modification are permitted"),
    ("BSD-3-Clause", "names of its contributors may be used to endorse or promote products derived from this software"),
    ("BSD-3-Clause", "released under the bsd license"),
    ("ISC", "released under the isc license"),
    ("ISC", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted"),
    ("Unlicense", "free and unencumbered software released into the public domain"),
]
#: Creative Commons licences: the parts of their short and long names.
for parts in ("by", "by nc", "by sa", "by nd", "by nc sa", "by nc nd"):
    long = [{"by": "attribution", "nc": "noncommercial", "sa": "sharealike", "nd": "noderivatives"}[part] for part in parts.split()]
    name = f"CC-{parts.upper().replace(' ', '-')}-4.0"
    TEMPLATES += [(name, f"licensed under cc {parts} 4.0"), (name, f"creative commons {' '.join(long)} 4.0 international license")]
TEMPLATES += [(name, f"spdx license identifier {name.lower()}") for name in dict.fromkeys(name for name, _ in TEMPLATES)]
LICENSE_FILES = r"(?i)^(licen[cs]e|copying|unlicense)([.-].*)?$"
#: Words that a match must share with its template, as it must all numbers.
TELLING = set(
    "license spdx apache mit gnu lesser affero gpl lgpl agpl mozilla mpl bsd isc cc by nc sa nd attribution noncommercial sharealike noderivatives "
    "unlicense hereby charge fee redistribution endorse unencumbered".split()
)
#: Words that a match must not have unless its template has them: they mark a relative of the licence, or deny it.
PARTING = set("lesser library affero nc sa nd noncommercial sharealike noderivatives not".split())
#: Words of a denied statement, from "not" on.
DENIED_WORDS = 10
#: Licences whose whole text is also part of a longer one, which counts if its own part is there.
LONGER, LONGER_SCORE = {"BSD-2-Clause": "BSD-3-Clause"}, 0.7
#: Words that a statement may have besides those of its template, and words at the start of a licence file that name it.
MORE_WORDS, HEADING_WORDS = 4, 24
#: Characters of a text that are split into words at a time.
SLICE_CHARS = 1 << 16
#: Versions count without their final zeros: 2.0 is 2.
_WORD = re.compile(r"(\d+(?:\.\d*[1-9]\d*)*|[a-z]+)(?:\.0+(?!\d))*")
_BREAK = re.compile(r"[^0-9a-z.]")
_WORDS = sorted(PARTING | {word for _, text in TEMPLATES for word in _WORD.findall(text)})


def _word_lines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many lines each template word stands; the null word counts all lines."""
    known, found, lines = set(_WORDS), Counter(), 0
    for batch in batches:
        for text in batch["text"]:
            for line in (text.as_py() or "").lower().split("\n"):
                lines += 1
                found.update(known.intersection(_WORD.findall(line)))
    yield pa.RecordBatch.from_arrays([pa.array([None, *found], pa.string()), pa.array([lines, *found.values()], pa.int64())], ["word", "n"])


def _highest(scores: dict[str, float]) -> tuple[float, str | None]:
    return max(((score, name) for name, score in sorted(scores.items())), key=lambda x: x[0], default=(0.0, None))


class TemplateMatcher:
    """Finds the template nearest to any run of a text's words by TF-IDF cosine."""

    def __init__(self, weights: dict[str, float]):
        # Number 0 is a word of no template, which only adds to the length, and the last one no word at all.
        self.numbers = {word: i for i, word in enumerate(_WORDS, 1)}
        self.weights = np.array([1.0, *(weights[word] for word in _WORDS), 0.0])
        self.templates = []
        for name, text in TEMPLATES:
            words = _WORD.findall(text)
            counts = np.bincount([self.numbers[word] for word in words], minlength=len(self.weights))
            vector = counts * self.weights
            telling = {self.numbers[word] for word in words if word in TELLING or word[0].isdigit()}
            # A statement may have a few words more than its template; the form of an identifier line is fixed.
            for more in (0,) if "spdx" in words else (0, MORE_WORDS):
                parting = [self.numbers[word] for word in PARTING.difference(words)]
                self.templates.append((name, len(words) + more, telling, parting, vector / np.linalg.norm(vector) * self.weights))
        self.shared = max(size for _, size, *_ in self.templates) - 1

    def _slices(self, text: str) -> Iterator[np.ndarray]:
        """The numbers of a text's words, in slices that share enough words for no run to be cut."""
        shared = blank = np.full(self.shared, len(self.weights) - 1)
        start = 0
        while start < len(text):
            end = _BREAK.search(text, start + SLICE_CHARS)
            end = end.start() if end else len(text)
            words = [self.numbers.get(word, 0) for word in _WORD.findall(text, start, end)]
            words = np.concatenate([shared, np.array(words, np.int64), blank[: len(blank) * (end == len(text))]])
            yield self._without_denied(words)
            shared, start = words[len(words) - len(blank) :], end

    def _without_denied(self, words: np.ndarray) -> np.ndarray:
        """``words`` with "not" in place of each statement that follows it, as in "not licensed under"."""
        verbs = np.isin(words, [self.numbers[word] for word in ("licensed", "released", "subject", "under")])
        starts = np.flatnonzero(words == self.numbers["not"])
        starts = starts[[verbs[i + 1 : i + 3].any() for i in starts]] if len(starts) else starts
        spans = (starts[:, None] + np.arange(DENIED_WORDS)).ravel()
        words[spans[spans < len(words)]] = self.numbers["not"]
        return words

    def _scores(self, words: np.ndarray) -> dict[str, float]:
        """The highest cosine of each licence that has a match."""
        best, present = {}, set(np.unique(words).tolist())
        for name, size, telling, parting, values in self.templates:
            if not telling <= present:
                continue
            whole = np.ones(len(words) - size + 1, bool)
            for word in present.intersection(parting):
                seen = np.concatenate([[0], np.cumsum(words == word)])
                whole &= seen[size:] == seen[:-size]
            for word in telling:
                seen = np.concatenate([[0], np.cumsum(words == word)])
                whole &= seen[size:] > seen[:-size]
            runs = np.lib.stride_tricks.sliding_window_view(words, size)[whole]
            if not len(runs):
                continue
            repeats = np.where(runs > 0, sum(runs == runs[:, i : i + 1] for i in range(size)), 1)
            score = float((values[runs].sum(axis=1) / np.sqrt((self.weights[runs] ** 2 * repeats).sum(axis=1))).max())
            best[name] = max(best.get(name, 0.0), round(score, 9))
        return best

    def best(self, text: str, least_heading: float | None = None) -> tuple[float, str | None]:
        """The highest cosine and its licence; ties go to the first by name.

        With ``least_heading``, a heading that scores as much decides alone, unless
        a longer licence begins in the same way.
        """
        scores: dict[str, float] = {}
        for i, words in enumerate(self._slices(text.lower())):
            if i == 0 and least_heading is not None:
                blank = words[: self.shared]
                heading = _highest(self._scores(np.concatenate([words[: len(blank) + HEADING_WORDS], blank])))
                if heading[0] >= least_heading and heading[1] not in LONGER:
                    return heading
            for name, score in self._scores(words).items():
                scores[name] = max(scores.get(name, 0.0), score)
        return _highest({name: score for name, score in scores.items() if scores.get(LONGER.get(name), 0.0) < LONGER_SCORE})


def file_licenses(files: DataFrame, least_score: float = 0.7) -> DataFrame:
    """The licence of every row of ``files (path, text)``.

    Returns ``path``, ``license`` (null: none found), ``score`` (the best cosine in
    the file's own text, 0 if nothing there names a licence) and ``inherited_from`` (the directory it was taken from, or
    null). Paths use ``/``. A null path has no directories to inherit from; a null
    text has no lines. Of several licences in a directory the best match counts,
    then the first by name. Rows that repeat a path are judged each by its text.
    """
    rows = small_batches(files).select(F.col("path").cast("string"), F.col("text").cast("string"))
    uses = {row["word"]: row["n"] for row in rows.select("text").mapInArrow(_word_lines, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).collect()}
    lines = uses.get(None) or 0
    weights = {word: float(np.log((lines + 1) / (uses.get(word, 0) + 1)) + 1) for word in _WORDS}

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = TemplateMatcher(weights)
        for batch in batches:
            best = []
            for path, text in zip(batch["path"].to_pylist(), batch["text"]):
                titled = re.match(LICENSE_FILES, (path or "").rsplit("/", 1)[-1])
                best.append(matcher.best(text.as_py() or "", least_score if titled else None))
            scores, names = [x for x, _ in best], [name if x >= least_score else None for x, name in best]
            yield pa.RecordBatch.from_arrays([batch["path"], pa.array(names, pa.string()), pa.array(scores, pa.float64())], ["path", "license", "score"])

    found = stored(rows.mapInArrow(match, "path string, license string, score double"), "own-licenses")
    folder = F.when(F.instr("path", "/") > 0, F.regexp_replace("path", "/[^/]*$", "")).otherwise("")
    found = found.withColumn("folder", F.when(F.col("path").isNotNull(), folder))
    holders = (
        found.where(F.col("license").isNotNull() & F.element_at(F.split("path", "/"), -1).rlike(LICENSE_FILES))
        .groupBy(F.col("folder").alias("above")).agg(F.min(F.struct(-F.col("score"), "license")).alias("best"))
        .select("above", F.col("best.license").alias("inherited"))
    )
    # Directories, not files, look for their nearest ancestor: each once, however many files it has.
    folders = found.where("folder is not null").select("folder").distinct()
    parts = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda n: F.array_join(F.slice(parts, 1, n), "/"))
    nearest = stored(
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above")).join(holders, "above")
        .groupBy("folder").agg(F.max(F.struct(F.length("above").alias("length"), "above", "inherited")).alias("near")),
        "folder-licenses",
    )
    took = F.col("license").isNull() & F.col("near").isNotNull()
    return found.join(nearest, "folder", "left").select(
        "path", F.coalesce("license", "near.inherited").alias("license"), "score", F.when(took, F.col("near.above")).alias("inherited_from")
    )
