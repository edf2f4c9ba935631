"""Neighbours against scores of all pairs."""

import math
import random

from pyspark.sql import functions as F

from ledgerstream.llm import vector_search


def plain(vectors, queries, k):
    out = {}
    for q in queries:
        scores = [(-sum(a * b for a, b in zip(vectors[q], v, strict=True)), i) for i, v in vectors.items() if i != q and len(v) == len(vectors[q])]
        out |= {(q, rank): (i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)}
    return out


def test_equals_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(vector_search, "BLOCK_VECTORS", 60)
    monkeypatch.setattr(vector_search, "BLOCK_QUERIES", 7)
    monkeypatch.setattr(vector_search, "TILE", (3, 16))
    draw = random.Random(1)
    nan = float("nan")
    rows = {i: [draw.gauss(0, 0.3) for _ in range(8)] for i in range(200)}
    rows |= {200 + i: rows[20] for i in range(40)}  # ties
    rows |= {300: [1e6] * 8, 301: [-1e6, 3.0] * 4, 302: [0.0] * 8, 360: [0.0] * 8, 305: [3e6, -2.9e6] * 4, 306: [2.0 ** 50, 0.3] * 4, 340: [-(2.0 ** 50), 7.0] * 4,
              303: [1.0, 2.0, 3.0], 304: [0.5, 2.0, 3.0], 320: [5.0] * 8}
    odd = {400: None, 401: [nan] * 8, 402: [None] * 8, 403: [float("inf")] * 8, 420: [], None: [1.0] * 8}
    table = spark.createDataFrame([(i, v, "clash") for i, v in [*rows.items(), *odd.items(), (7, rows[7])]],
                                  "vec_id long, embedding array<double>, score string")
    found = vector_search.nearest(table.select("vec_id", vector_search.quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0, 20)
    limits = -2 ** 63, 2 ** 63 - 1
    expected = plain({i: [math.floor(64 * x) for x in v] for i, v in rows.items()}, [i for i in rows if i % 20 == 0], 20)
    expected = {at: (i, max(limits[0], min(limits[1], s))) for at, (i, s) in expected.items()}
    assert {(r.query_id, r.rank): (r.vec_id, r.score) for r in found.collect()} == expected
    assert found.count() == len(expected)


def test_no_vectors_and_a_single_one(spark):
    for rows in ([], [(0, [1, 2])]):
        table = spark.createDataFrame(rows, "vec_id long, vector array<int>")
        assert vector_search.nearest(table, F.lit(True)).count() == 0


def test_few_exact_vectors_are_read(spark):
    draw = random.Random(3)
    vectors = [(i, [float(draw.gauss(0, 30) // 1) for _ in range(32)]) for i in range(3000)]
    vectors += [(3000 + i, vectors[0][1]) for i in range(2000)] + [(5000 + i, [0.0] * 32) for i in range(300)]
    rows = spark.createDataFrame(vectors, "vec_id long, vector array<double>").selectExpr("*", "32 as width", "vec_id % 100 = 0 as is_query")
    left = vector_search.candidates(rows, 10)
    assert left.groupBy("query_id").count().agg({"count": "max"}).first()[0] < 60
