"""Exact search against all products, with ties, repeated and unusable vectors."""

import numpy as np

from riskspark.llm import vector_search
from riskspark.llm.vector_search import top_products


def test_top_products_equal_all_products(spark, monkeypatch):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=6) / 3).tolist()) for i in range(600)]
    rows += [(1000 + i, [0.5] * 6) for i in range(300)]  # one vector many times
    usable = {i: np.floor(1024 * np.float32(v).astype(float)) for i, v in rows}
    rows += [(2000, None), (2100, [None] * 6), (2200, [float("nan")] * 6), (2300, []), (None, [1.0] * 6), rows[0]]
    for name, value in (("SHARD_VECTORS", 150), ("BLOCK_QUERIES", 4), ("LEAF_VECTORS", 16)):
        monkeypatch.setattr(vector_search, name, value)
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    got = top_products(table, table.where("vec_id % 100 = 0"), k=7).collect()
    expected = set()
    for q in (i for i in usable if i % 100 == 0):
        best = sorted((-int(usable[q] @ v), i) for i, v in usable.items() if i != q)[:7]
        expected |= {(q, rank, i, -score) for rank, (score, i) in enumerate(best, 1)}
    assert {tuple(r) for r in got} == expected and len(got) == len(expected)


def test_fewer_vectors_than_asked_for(spark):
    table = spark.createDataFrame([(0, [1.0]), (1, [2.0]), (2, [1.0, 1.0])], "vec_id long, embedding array<float>")
    assert [tuple(r) for r in top_products(table, table, k=5).orderBy("query_id").collect()] == [
        (0, 1, 1, 2 * 1024**2), (1, 1, 0, 2 * 1024**2),
    ]
    assert top_products(table.limit(0), table.limit(0)).count() == 0
