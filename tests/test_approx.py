"""Approximate jobs keep their stated error bounds against exact answers."""

from __future__ import annotations

from collections import Counter

from ledgerstream.operators.sketches import heavy_hitters


def test_misra_gries_with_few_counters_underestimates_within_bound(spark):
    rows = [(1,)] * 300 + [(2,)] * 200 + [(i,) for i in range(3, 503)]
    df = spark.createDataFrame(rows, "k long").repartition(3)
    k = 9
    got = {r["k"]: (r["estimate"], r["total"]) for r in heavy_hitters(df, "k", k).collect()}
    n = len(rows)
    exact = Counter(r[0] for r in rows)
    assert got[1][1] == n
    for key, (est, _) in got.items():
        assert exact[key] - n / (k + 1) <= est <= exact[key]
    assert 1 in got and 2 in got
