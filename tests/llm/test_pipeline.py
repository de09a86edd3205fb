"""The pipeline's stages over small made-up documents with copies and odd rows."""

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, n_lines string, rejected_id long"


def documents(spark, texts):
    """Documents with columns that clash with names inside the stages."""
    return spark.createDataFrame([(i, t, "en", "web", len(t or ""), "own", 7) for i, t in texts], SCHEMA)


@pytest.fixture(scope="module")
def made(spark, tmp_path_factory):
    """Made-up texts: clean ones, an exact and a near copy, a benchmark passage, and rows without text."""
    rng, folder = random.Random(2), str(tmp_path_factory.mktemp("tables"))
    clean = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(12)]
    passage = " ".join(clean[11].split()[20:35])
    near = clean[1].rsplit(" ", 1)[0] + " changed"
    texts = list(enumerate(clean[:10])) + [(10, clean[0]), (11, near), (12, "intro " + passage + " end"), (13, None), (14, ""), (15, clean[2] + "\nnew words at the end"), (3, clean[3])]
    documents(spark, texts).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([("long", passage), ("short", clean[4].split()[0]), (None, None)], "item_id string, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([(i, 1, 0) for i in range(10)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_repeated_lines_leave_no_empty_remains(spark, made):
    docs = spark.read.parquet(f"{made}/documents.parquet")
    left = corpus_pipeline.drop_repeated_lines(spark, docs, made)
    rows = {r.doc_id: r for r in left.collect()}
    assert left.columns == docs.columns and set(rows) == set(range(16)) - {10}
    assert (rows[15].text, rows[15].n_chars, rows[15].n_lines, rows[15].rejected_id) == ("new words at the end", 20, "own", 7)
    assert (rows[13].text, rows[14].text) == (None, "")


def test_lines_are_cut_once_and_texts_shuffled_once(spark, made):
    left = corpus_pipeline.drop_repeated_lines(spark, spark.read.parquet(f"{made}/documents.parquet"), made)
    plan = left._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("ArrowEvalPython") == 1 and plan.count("text, text") == 1


def test_only_whole_passages_count_as_contamination(spark, made):
    docs = spark.read.parquet(f"{made}/documents.parquet")
    left = corpus_pipeline.drop_contaminated(spark, docs, made)
    assert left.columns == docs.columns and {r.doc_id for r in left.collect()} == set(range(16)) - {12}


def test_one_of_each_group_of_copies_is_left(spark, made):
    assert sorted(r.doc_id for r in corpus_pipeline.run(spark, made).collect()) == [*range(4), 3, *range(4, 10), 13, 14, 15]


def test_stages_take_empty_tables(spark, made):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, made).count() == 0
