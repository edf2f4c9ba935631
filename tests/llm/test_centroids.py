"""Clusters against plain Lloyd rounds in Python integers."""

import hashlib
import math
import random

from pyspark.sql import functions as F

from ledgerstream.llm import centroids


def plain(rows, k, rounds, scale):
    cells = {i: [math.floor(x * scale) if abs(x) < 2**52 else int(x) * scale for x in v] for i, v in rows.items()}
    centres = [cells[i] for i in sorted(cells, key=lambda i: hashlib.sha256(str(i).encode()).hexdigest())[:k]]

    def assign():
        out = {}
        for i, v in cells.items():
            out[i] = min((sum((a - b) ** 2 for a, b in zip(v, c, strict=True)), n) for n, c in enumerate(centres))
        return out

    for _ in range(rounds):
        near = assign()
        for n in range(len(centres)):
            own = [cells[i] for i, (_, c) in near.items() if c == n]
            if own:
                centres[n] = [sum(x) // len(own) for x in zip(*own, strict=True)]
    near = assign()

    def short(x):
        return x if x < 2**63 else None

    total = {n: [d for d, c in near.values() if c == n] for n in range(len(centres))}
    total = {n: None if any(d >= 2**63 for d in ds) else short(sum(ds)) for n, ds in total.items()}
    inertia = None if any(d >= 2**63 for d, _ in near.values()) else short(sum(d for d, _ in near.values()))
    return {i: (c, short(d), total[c], inertia, ",".join(map(str, centres[c]))) for i, (d, c) in near.items()}


def check(spark, rows, odd=(), k=5, rounds=3, scale=256, columns=6):
    table = spark.createDataFrame([(i, v, "clash", 1) for i, v in [*rows.items(), *odd]], "vec_id long, vector array<double>, `group` string, cluster int")
    found = centroids.cluster_vectors(table, F.sha2(F.col("vec_id").cast("string"), 256), k, rounds, scale, columns)
    assert found.count() == len(rows)
    assert {r.vec_id: tuple(r)[1:] for r in found.collect()} == plain(rows, k, rounds, scale)


def test_equals_plain_rounds(spark, monkeypatch):
    monkeypatch.setattr(centroids, "GROUP_VECTORS", 7)
    monkeypatch.setattr(centroids, "SHARD_COLUMNS", 4)
    draw = random.Random(3)
    rows = {i: [draw.gauss(i % 4, 0.4) for _ in range(6)] for i in range(150)}
    rows |= {200 + i: rows[1] for i in range(30)}
    nan, inf = float("nan"), float("inf")
    check(spark, rows, [(900, None), (901, []), (902, [1.0] * 5), (903, [nan] * 6), (904, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (905, [inf] * 6)])


def test_values_beyond_a_long_decide_exactly(spark, monkeypatch):
    monkeypatch.setattr(centroids, "SHARD_COLUMNS", 4)
    rows = {i: [float(i)] * 6 for i in range(12)} | {50: [3e6] * 6, 51: [3e6 + 1] * 6, 52: [1e30] * 6, 53: [-1e30] * 6, 54: [4e9] * 6}
    check(spark, rows, k=3)


def test_fewer_vectors_than_clusters_and_none(spark):
    check(spark, {1: [1.0] * 6, 2: [2.0] * 6})
    check(spark, {})
