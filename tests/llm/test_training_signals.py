"""Text quality, periodic runs and hard negatives against plain versions, over small made-up rows."""

import random
import re

import numpy as np
import pytest

from riskspark.llm import hard_negatives as negatives
from riskspark.llm import periodic_runs as periodic
from riskspark.llm.hard_negatives import hard_negatives, strassen
from riskspark.llm.periodic_runs import periodic_runs
from riskspark.llm.text_quality import judged_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id long, text string, runs string, score string, words int"


def documents(spark, texts):
    """Rows with columns beyond those that the operators know, some of clashing names."""
    return spark.createDataFrame([(i, t, "x", "y", 1) for i, t in enumerate(texts)], SCHEMA)


def runs_of(words):
    """All runs by comparing the whole text with itself, shifted by every period."""
    numbers, found = np.unique(np.array(words or [""]), return_inverse=True)[1], {}
    for q in range(1, len(words) // 4 + 1):
        same = np.concatenate([[False], numbers[:-q] == numbers[q:], [False]])
        starts, ends = np.flatnonzero(np.diff(same.astype(int))).reshape(-1, 2).T
        for start, length in zip(starts.tolist(), (ends - starts + q).tolist()):
            if length >= max(6, 4 * q):
                found.setdefault((start, length), q)  # the smallest period comes first
    return sorted(((start, length, q) for (start, length), q in found.items()), key=lambda run: (run[0], run[2]))


@pytest.fixture(scope="module")
def repetitive():
    rng = random.Random(4)
    texts = [None, "", " \n", "one", "a a a a a", "a a a a a a", "A a A a A a A a", "é é\té\né é é", "x " * 30_000, "w" * 100_000]
    for size in [1, 2, 3, 40] * 60:
        words = [f"{rng.choice('abCDé')}{rng.randrange(size)}" for _ in range(rng.choice([4, 7, 30, 150]))]
        for _ in range(rng.randint(0, 2)):
            at, p = rng.randrange(len(words)), rng.randint(1, 9)
            words[at:at] = words[at : at + p] * rng.randint(2, 7)
        texts.append(rng.choice([" ", "\n", "  "]).join(words) + rng.choice(["", " "]))
    return texts + texts[20:23]


@pytest.mark.parametrize("points", [50, 1 << 19])
def test_runs_equal_a_walk_over_every_period(spark, repetitive, monkeypatch, points):
    monkeypatch.setattr(periodic, "GRID_POINTS", points)
    got = {r.doc_id: r for r in periodic_runs(documents(spark, repetitive).coalesce(1)).collect()}
    assert len(got) == len(repetitive)
    for i, text in enumerate(repetitive):
        words = WORD.findall(text or "")
        expected = [(0, len(words), 1)] if len(words) == 30_000 else runs_of(words)
        assert (got[i].n_words, [tuple(r) for r in got[i].runs]) == (len(words), expected)
        dropped = {k for start, length, q in expected for k in range(start + q, start + length)}
        assert got[i].collapsed == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_counts_of_words_and_lines(spark, repetitive):
    texts = repetitive + ["#tag|a\n \n#tag|a\n\t\n \nb", "a\r\na\r\na", "x y z x y z y z x"]
    docs = documents(spark, texts)
    got = {r.doc_id: r for r in judged_documents(docs, docs.where("doc_id % 2 = 0")).collect()}
    for i, text in enumerate(texts):
        text = text or ""
        words = WORD.findall(text)
        windows, lines = {}, [line for line in text.split("\n") if WORD.search(line)]
        for k in range(len(words) - 2):
            windows.setdefault(tuple(words[k : k + 3]), []).append(k)
        repeated = {k + j for places in windows.values() if len(places) > 1 for k in places for j in range(3)}
        r = got[i]
        assert (r.n_words, r.word_chars) == (len(words), sum(map(len, words)))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in text)
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(repeated))
        assert r.base_failed == (len(words) < 50 or 2 * len(repeated) > len(words)) and not (r.base_failed and r.kept)


def test_texts_unlike_the_trusted_ones_go(spark):
    rng = random.Random(8)

    def prose():
        return ["".join(rng.choices("abcdefghij", k=rng.randint(2, 6))) for _ in range(rng.randint(60, 200))]

    # Every fifth text has signs after its words, made up for this test.
    texts = [" ".join(w + rng.choice(["&&", "$$"]) * (i % 5 == 0) for w in prose()) for i in range(600)]
    docs = documents(spark, texts)
    judged = judged_documents(docs, docs.where("doc_id % 5 > 0 and doc_id < 300").union(docs.where("doc_id = 1")))
    assert {r.doc_id for r in judged.where("not kept").collect()} == set(range(0, 600, 5))
    with pytest.raises(ValueError, match="no trusted document"):
        judged_documents(docs, docs.where("doc_id < 0"))


def test_products_equal_plain_ones():
    rng = np.random.default_rng(1)
    for rows, shared, columns, largest in [(1, 1, 1, 9), (33, 65, 71, 300), (70, 64, 130, 2**28), (0, 40, 50, 9)]:
        a, b = rng.integers(-largest, largest, (rows, shared)), rng.integers(-largest, largest, (shared, columns))
        assert (strassen(a, b) == a @ b).all()


def test_negatives_equal_all_scores(spark, monkeypatch):
    monkeypatch.setattr(negatives, "TILE_ROWS", 90)
    monkeypatch.setattr(negatives, "STRIP_ROWS", 7)
    rng = np.random.default_rng(3)
    rows = [(i, int(rng.integers(4)), (rng.normal(size=5) / 2 + 0.4).tolist()) for i in range(500)]
    rows += [(600 + i, i % 2, [0.5] * 5) for i in range(120)]  # one vector many times
    usable = {i: (label, np.floor(256 * np.float32(v).astype(float)).astype(int)) for i, label, v in rows}
    rows += [(900, None, [1.0] * 5), (950, 1, None), (1000, 1, [None] * 5), (1050, 1, [float("inf")] * 5), (None, 1, [1.0] * 5), (1100, 1, []), rows[50]]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").selectExpr("*", "'x' as tile", "1 as dims")
    expected = set()
    for anchor in (i for i in usable if i % 50 == 0):
        label, vector = usable[anchor]
        ranked = sorted((-int(vector @ v), i, other) for i, (other, v) in usable.items() if i != anchor)
        for positive, positive_id, _ in [r for r in ranked if r[2] == label][:5]:
            fits = [r for r in ranked if r[2] != label and 50 * -positive <= 100 * -r[0] <= 95 * -positive][:3]
            expected |= {(anchor, positive_id, rank, i, -positive, -score) for rank, (score, i, _) in enumerate(fits, 1)}
    got = hard_negatives(table, table.where("vec_id % 50 = 0")).collect()
    assert {tuple(r) for r in got} == expected and len(got) == len(expected) > 100


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert [df.count() for df in (periodic_runs(docs), judged_documents(docs, docs), hard_negatives(vectors, vectors))] == [0] * 3
