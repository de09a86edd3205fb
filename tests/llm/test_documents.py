"""Operators on documents against plain brute-force versions, over small rows with odd cases."""

import os
import random
import re
import sys
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

from riskspark.llm import hash_tree, line_dedup, near_duplicates, toxicity
from riskspark.llm.components import connected_components
from riskspark.llm.decontaminate import contamination
from riskspark.llm.line_dedup import PerfectHash, line_key, without_repeated_lines
from riskspark.llm.near_duplicates import near_duplicate_groups
from riskspark.llm.sentence_pieces import PieceCodec, encoded_texts
from riskspark.llm.words import mix

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
SCHEMA = "doc_id long, text string, lines string, n_chars long"


def documents(spark, texts):
    """Rows with columns beyond those that the operators know, some of clashing names."""
    return spark.createDataFrame([(i, t, "x", None) for i, t in enumerate(texts)], SCHEMA)


def words(text, pattern):
    return re.findall(pattern, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


@pytest.fixture(scope="module")
def prose():
    """Made-up sentences with copies, edited copies and odd rows."""
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeé", k=rng.randint(1, 7))) for _ in range(400)]
    texts = [None, "", " ", "One", "one", "\n\n", "A b c", "  x  y ", "▁ ▁", "w" * 200_000, "a " * 50_000]
    for _ in range(40):
        base = rng.choices(vocabulary, k=rng.randint(3, 120))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 4])):
            edited = list(base)
            for _ in range(rng.randint(0, 3)):
                edited[rng.randrange(len(edited))] = rng.choice(vocabulary)
            texts.append("\n".join([" ".join(edited), "A line that many texts share. "]))
    return texts


def test_ids_equal_the_library(spark, prose):
    library = sentencepiece.SentencePieceProcessor(model_file=MODEL)
    texts = prose + ["<s> </s>", "a　b\xa0c", "tab\tand\r\nbreak", "🙂 é", "\x00", "a  ▁b ", "trailing "]
    got = {r.doc_id: r for r in encoded_texts(documents(spark, texts), MODEL).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids
        assert got[i].n_tokens == len(ids) and got[i].decoded == library.decode(ids)


def assert_groups_of_all_pairs(spark, texts):
    def shingle_set(text):
        found = words(text, r"[^\x20\x09-\x0D]+")
        return {tuple(found[i : i + 4]) for i in range(max(len(found) - 3, 1))} if found else set()

    sets = [shingle_set(t) for t in texts]
    group = list(range(len(sets)))
    for i in range(len(sets)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    rows = near_duplicate_groups(documents(spark, texts), shingle_words=4).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in rows} == {
        i: (len(s), group[i], group[i] == i) for i, s in enumerate(sets)
    }
    return group


def test_near_duplicates_equal_all_pairs(spark, prose):
    assert_groups_of_all_pairs(spark, prose)


def test_large_bucket_is_compared_in_blocks(spark, monkeypatch):
    """Versions of one text, some just similar enough to others and some not, over many blocks."""
    monkeypatch.setattr(near_duplicates, "BLOCK_MEMBERS", 7)
    rng = random.Random(3)
    base = [f"w{i}" for i in range(150)]
    texts = []
    for i in range(120):
        edited = list(base)
        for at in rng.sample(range(150), rng.choice([3, 5, 7, 9, 11])):
            edited[at] = f"x{i}-{at}"
        texts.append(" ".join(edited))
    assert 1 < len(set(assert_groups_of_all_pairs(spark, texts))) < 120


def test_chains_are_one_component(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 102), (101, 102), (7, 7), (200, 200)]
    found = connected_components(spark.createDataFrame(links, "u long, v long")).collect()
    assert {r.node: r.component for r in found} == {**dict.fromkeys(range(41), 0), **dict.fromkeys((100, 101, 102), 100)}


def test_repeated_lines_leave_later_documents(spark, prose):
    texts = prose + ["KEEP this line\nshort\n\tkeep THIS line ", "keep this line\r\nshort\nnew words here", "\n".join(map(str, range(10**9, 10**9 + 500)))] * 2
    first = {}
    for i, text in enumerate(texts):
        for line in (text or "").split("\n"):
            first.setdefault(line_key(line), i)
    got = {r.doc_id: r for r in without_repeated_lines(documents(spark, texts)).collect()}
    for i, text in enumerate(texts):
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(line_key(x)) < 10 or first[line_key(x)] == i]
        assert (got[i].n_lines, got[i].n_dropped) == (len(lines), len(lines) - len(kept))
        assert got[i].text == (None if text is None else "\n".join(kept)) and got[i].lines == "x"


def test_rows_of_one_id_lose_only_their_own_repeated_lines(spark):
    rows = [(1, "a line that is shared\nfirst"), (2, "a line that is shared\nsecond"), (2, "only this row has it\nthird"), (2, None)]
    left = without_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {(r.doc_id, r.text, r.n_dropped) for r in left} == {
        (1, "a line that is shared\nfirst", 0), (2, "second", 1), (2, "only this row has it\nthird", 0), (2, None, 0)
    }


def test_lines_whose_hashes_begin_alike_are_told_apart(spark):
    repeated = spark.createDataFrame([(0, 5, 1, 2, 7), (0, 5, 2, 3, 8), (0, 6, 3, 2, 9)], "shard int, key long, check long, uses long, first_doc long")
    rows = line_dedup._arrays(repeated).collect()
    assert sorted(sorted(np.frombuffer(r.first_docs, np.int64).tolist()) for r in rows) == [[7, 9], [8]]


def test_perfect_hash_numbers_every_key_once():
    keys = mix(np.arange(1, 5001, dtype=np.uint64))
    assert sorted(PerfectHash(keys).number(keys)) == list(range(5000))
    assert PerfectHash(keys[:0]).number(keys[:3]).tolist() == [-1, -1, -1]


def test_passages_equal_a_scan(spark, prose):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    items = [("10", prose[12]), ("9", prose[30]), ("c", "One"), ("d", "a b"), ("e", None), ("f", "--"), ("9", prose[12]), (None, prose[40])]
    windows = {}
    for item, text in items:
        found = words(text, pattern)
        size = min(10, len(found))
        for i in range(len(found) - size + 1 if size else 0):
            windows.setdefault(tuple(found[i : i + size]), set()).add(item)
    texts = prose[:9] + prose[11:] + ["intro " + prose[12] + " " + prose[12], "A,B a b"]
    got = {r.doc_id: r for r in contamination(documents(spark, texts), spark.createDataFrame(items, "item_id string, text string")).collect()}
    for i, text in enumerate(texts):
        found, hit, ids = words(text, pattern), set(), set()
        for size in {len(w) for w in windows}:
            for at in range(len(found) - size + 1):
                if holders := windows.get(tuple(found[at : at + size])):
                    hit |= set(range(at, at + size))
                    ids |= holders
        assert (got[i].n_words, got[i].n_hit, got[i]["items"]) == (len(found), len(hit), sorted(ids - {None}))


def test_shards_are_even_gapless_and_grow_only_into_the_new_one(spark):
    texts = [None, "", "é"] + [str(i) for i in range(4000)]
    docs = documents(spark, texts).union(spark.createDataFrame([(None, "n", "", 0)] * 3, SCHEMA))
    rows = hash_tree.placed(docs, hash_tree.even_tree(16), hash_tree.even_tree(17)).collect()
    shards = {s: sorted(r.slot for r in rows if r.shard == s) for s in range(16)}
    assert all(slots == list(range(len(slots))) and 180 < len(slots) < 330 for slots in shards.values())
    assert {r.grown_shard for r in rows if r.grown_shard != r.shard} == {16}
    for r in rows:
        if r.doc_id is not None:
            data = (texts[r.doc_id] or "").encode()
            assert (r.size, r.text_crc32) == (len(data) + 1, zlib.crc32(data))


def test_every_new_shard_takes_rows_only_into_itself(spark):
    shards = [hash_tree.shard_of(F.col("id"), hash_tree.even_tree(n)).alias(f"of_{n}") for n in range(1, 21)]
    rows = spark.range(3000).select(*shards).collect()
    for n in range(1, 20):
        moved = [r[n] for r in rows if r[n] != r[n - 1]]
        assert set(moved) == {n} and 0.6 < len(moved) * (n + 1) / len(rows) < 1.4


def test_heavier_shards_get_more(spark):
    tree = {"a": {"r": {0: 3.0}}, "b": {"s": {1: 1.0, 2: 0.0}}}
    counts = spark.range(8000).groupBy(hash_tree.shard_of(F.col("id"), tree)).count().collect()
    assert {r[0] for r in counts} == {0, 1} and 5800 < {r[0]: r[1] for r in counts}[0] < 6200


def test_toxicity_learns_words_and_their_forms(spark):
    rng = random.Random(3)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(1500):
        found, toxic = rng.choices(vocabulary, k=rng.randint(1, 60)), i % 5 == 0
        if toxic:  # stand-ins for insults, made up for this test
            found.insert(rng.randrange(len(found) + 1), rng.choice(["Zorkun", "zorkish", "zorkly", "quumpf"]))
        rows.append(" ".join(found))
        labels.append((i, int(toxic)))
    docs = documents(spark, rows + [None, "", "zorkhood " + "abc " * 3000])
    model = toxicity.train(docs, spark.createDataFrame(labels + [(None, 1), (3, None)], "doc_id long, toxic int"))
    got = {r.doc_id: r for r in toxicity.toxicity_scores(docs, model).collect()}
    assert all(got[i].predicted == toxic for i, toxic in labels)
    assert (got[1500].predicted, got[1501].predicted, got[1502].predicted) == (0, 0, 1)
    left = toxicity.without_toxic(docs, model)
    assert left.columns == docs.columns and left.count() == sum(r.predicted == 0 for r in got.values())


def test_toxicity_learns_pairs_of_harmless_words(spark):
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(300)]
    rows, labels = [], []
    for i in range(6000):  # stand-ins for an insult, a mild word and a group, made up for this test
        found = rng.choices(vocabulary, k=20)
        kind = "both" if i % 150 == 0 else "insult" if i % 10 == 1 else "plain"
        found += {"both": ["mildor", "groupan"], "insult": ["zorkun"], "plain": []}[kind]
        if kind != "both" and rng.random() < 0.3:
            found.append(rng.choice(["mildor", "groupan"]))
        rng.shuffle(found)
        rows.append(" ".join(found))
        labels.append((i, int(kind != "plain")))
    docs = documents(spark, rows)
    model = toxicity.train(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    got = {r.doc_id: r.predicted for r in toxicity.toxicity_scores(docs, model).collect()}
    assert [i for i, toxic in labels if got[i] != toxic] == []


def test_empty_tables(spark):
    docs = spark.createDataFrame([], SCHEMA)
    items, labels = (spark.createDataFrame([], s) for s in ("item_id long, text string", "doc_id long, toxic int"))
    tree = hash_tree.even_tree(16)
    model = toxicity.train(docs, labels)
    results = [
        encoded_texts(docs, MODEL), near_duplicate_groups(docs), without_repeated_lines(docs), contamination(docs, items),
        hash_tree.placed(docs, tree, tree), toxicity.toxicity_scores(docs, model),
    ]
    assert [df.count() for df in results] == [0] * 6


def test_words_that_never_come_again_take_little_of_a_workers_memory():
    """Made-up words, each met once; workers keep their table from task to task."""
    with open(MODEL, "rb") as file:
        own = PieceCodec(file.read())
    for first in range(0, 480_000, 20_000):
        own.encode([" ".join(f"w{n}" for n in range(first, first + 20_000))])
    held = sys.getsizeof(own.table) + sum(sys.getsizeof(word) + sys.getsizeof(ids) for word, ids in own.table.items())
    assert held < 50_000_000
