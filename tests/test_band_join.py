"""The band join against all pairs, with values on and near the borders of cells."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerstream.operators.joins import Band, band_join


def _values(draw: random.Random) -> list[float]:
    near_borders = [k * 0.04 + d for k in range(-6, 7) for d in (-0.01, -1e-12, 0.0, 1e-12, 0.01)]
    huge = [s * (10.0 ** e + d) for s in (1, -1) for e in (6, 9, 12, 13, 14, 15, 17, 300) for d in (0.0, 0.01, 0.02)]
    return [*near_borders, *huge, -0.0, *[round(draw.uniform(99, 101), 2) for _ in range(300)]]


@pytest.mark.parametrize("seed", [1, 2])
def test_equals_all_pairs(spark, seed):
    draw = random.Random(seed)
    left = [(i, v, draw.randrange(0, 600)) for i, v in enumerate(_values(draw))]
    right = [(i, v, draw.randrange(0, 600)) for i, v in enumerate(_values(draw))]
    a = spark.createDataFrame(left, "a long, x double, s long")
    b = spark.createDataFrame(right, "b long, y double, t long")
    found = band_join(a, b, [Band("s", "t", 30), Band("x", "y", 0.01)], F.col("a") != F.col("b"))
    expected = {(i, j) for i, x, s in left for j, y, t in right if abs(y - x) <= 0.01 and abs(t - s) <= 30 and i != j}
    rows = [(r.a, r.b) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert found.columns == ["a", "x", "s", "b", "y", "t"]


def test_no_nested_loop_and_no_whole_window_in_one_group(spark):
    a = spark.range(20_000).select(F.col("id").alias("a"), (F.col("id") % 5000 / 7).alias("x"), F.lit(5).alias("s"))
    b = a.toDF("b", "y", "t")
    found = band_join(a, b, [Band("s", "t", 30), Band("x", "y", 0.01)])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan
    assert found.count() == 20_000 * 4
    groups = a.select(F.explode(Band("x", "y", 0.01).cells(F.col("x"))).alias("cell")).groupBy("cell").count()
    assert groups.agg(F.max("count")).first()[0] <= 8
