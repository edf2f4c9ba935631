"""Exact top-k search by inner product over a vector-approximation file.

The approximation file holds one byte for each component: its cell on a grid
between the vector's own smallest and largest component. A scan over it gives
bounds for the score of every query with every vector. Exact vectors are then
read in the order of their bounds: first the k best of each query, then only
those whose bound still reaches the kth best score found. Vectors without a
chance are never read.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.llm.staging import staged

#: Vectors in a block of the approximation file, and queries that scan a block at once.
BLOCK_VECTORS = 32_768
BLOCK_QUERIES = 4096
#: Vectors and queries whose bounds are in memory together.
TILE = (256, 8192)
#: Cells to either side of the middle of a vector's range.
CELLS = 127
#: Components from this size on could not be multiplied in floating point.
LARGEST = 2.0 ** 1000


def quantised(embedding: Column, scale: int = 64) -> Column:
    """floor(scale * x) for every component x, as double; null where a component is null or not finite."""
    def whole(x: Column) -> Column:
        # From 2^53 on a double has no fraction, and floor would leave the 64-bit range.
        return F.when(F.abs(x) < 2.0 ** 53, F.floor(x).cast("double")).otherwise(x)

    scaled = F.transform(embedding, lambda x: x.cast("double") * scale)
    usable = F.forall(scaled, lambda x: F.coalesce(F.abs(x) < LARGEST, F.lit(False)))
    return F.when(usable & (F.size(embedding) > 0), F.transform(scaled, whole))


def approximate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The approximation of every vector: middle + step * cell is at most ``radius`` from each component."""
    for batch in batches:
        for width, part in batch.groupby("width"):
            vectors = np.stack(part["vector"])
            low, high = vectors.min(axis=1), vectors.max(axis=1)
            middle, step = low / 2 + high / 2, (high - low) / (2 * CELLS)
            cells = np.rint((vectors - middle[:, None]) / np.where(step > 0, step, 1)[:, None]).astype(np.int8)
            radius = np.abs(vectors - (middle[:, None] + step[:, None] * cells)).max(axis=1)
            # What the scan can lose by rounding: its products have 32 bits, the rest 64.
            radius += step * CELLS * (width + 2) * 2.0 ** -23 + np.abs(middle) * (width + 2) * 2.0 ** -50
            yield pd.DataFrame({"vec_id": part["vec_id"], "width": width, "cells": [c.tobytes() for c in cells],
                                "middle": middle, "step": step, "radius": radius})


def _unit(queries: np.ndarray) -> np.ndarray:
    """What scores are divided by, so that bounds of large vectors stay finite."""
    return np.maximum(np.abs(queries).max(axis=1), 1)


def scan(asked: pd.DataFrame, given: pd.DataFrame, k: int) -> pd.DataFrame:
    """(query_id, vec_id, bound) of the vectors in a block that can be among a query's ``k`` best there."""
    found = [pd.DataFrame({"query_id": np.empty(0, np.int64), "vec_id": np.empty(0, np.int64), "bound": np.empty(0)})]
    if not len(asked) or not len(given):
        return found[0]
    given = given.sort_values("vec_id")
    ids, middle, step, radius = (given[c].to_numpy() for c in ("vec_id", "middle", "step", "radius"))
    cells = np.frombuffer(b"".join(given["cells"]), np.int8).reshape(len(given), -1)
    for start in range(0, len(asked), TILE[0]):
        part = asked.iloc[start:start + TILE[0]]
        query_ids, queries = part["vec_id"].to_numpy(), np.stack(part["vector"])
        queries = queries / _unit(queries)[:, None]
        total, spread = queries.sum(axis=1)[:, None], np.abs(queries).sum(axis=1)[:, None]
        sure = np.full((len(part), k), -np.inf)
        tiles = []
        for at in range(0, len(ids), TILE[1]):
            tile = slice(at, at + TILE[1])
            near = (queries.astype(np.float32) @ cells[tile].astype(np.float32).T) * step[tile] + total * middle[tile]
            own = np.searchsorted(ids[tile], query_ids)
            mine = np.flatnonzero(ids[tile][np.minimum(own, len(ids[tile]) - 1)] == query_ids)
            near[mine, own[mine]] = -np.inf
            slack = spread * radius[tile]
            # The k best lower bounds so far: whatever cannot reach the last of them is out.
            sure = np.partition(np.hstack([sure, near - slack]), -k, axis=1)[:, -k:]
            near += slack
            reach = (near >= sure.min(axis=1)[:, None]) & (near > -np.inf)
            # A query of zeros scores the same with all vectors, so the smallest ids win.
            reach[spread[:, 0] == 0] &= np.arange(at, at + reach.shape[1]) <= k
            query, vector = np.nonzero(reach)
            tiles.append((query, vector + at, near[query, vector]))
        query, vector, bound = (np.concatenate(c) for c in zip(*tiles, strict=True))
        left = bound >= sure.min(axis=1)[query]
        found.append(pd.DataFrame({"query_id": query_ids[query[left]], "vec_id": ids[vector[left]], "bound": bound[left]}))
    return pd.concat(found)


def products(one: np.ndarray, two: np.ndarray) -> list[int]:
    """Exact inner products of matching rows of whole numbers, in wider numbers where 64 bits may not do."""
    with np.errstate(over="ignore"):
        fits = np.abs(one).max(axis=1) * np.abs(two).max(axis=1) * one.shape[1] < 2.0 ** 62
    found = np.empty(len(one), object)
    found[fits] = np.einsum("nd,nd->n", one[fits].astype(np.int64), two[fits].astype(np.int64))
    found[~fits] = [sum(int(x) * int(y) for x, y in zip(a, b, strict=True)) for a, b in zip(one[~fits], two[~fits], strict=True)]
    return found.tolist()


def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Exact scores: ``score`` as far as 64 bits hold it, ``upper`` and ``lower`` its parts, ``reach`` in the unit of bounds."""
    def long(n: int) -> int:
        return max(-2 ** 63, min(2 ** 63 - 1, n))

    for batch in batches:
        for _, part in batch.groupby(batch["vector"].str.len()):
            queries = np.stack(part["query"])
            exact = products(queries, np.stack(part["vector"]))
            reach = np.array([s / int(u) for s, u in zip(exact, _unit(queries), strict=True)])
            yield pd.DataFrame({"query_id": part["query_id"], "vec_id": part["vec_id"], "score": [long(s) for s in exact],
                                "upper": [long(s >> 63) for s in exact], "lower": [s & (2 ** 63 - 1) for s in exact],
                                "reach": np.nextafter(reach, -np.inf)})


def candidates(rows: DataFrame, k: int) -> DataFrame:
    """(query_id, vec_id, bound, place) of the vectors that a scan of the approximation file leaves to each query.

    ``rows`` has vec_id, vector, width and is_query; ``place`` counts from the
    best bound. Of equal vectors only the k + 1 with the smallest ids can be
    among the k best of any query, so the file holds no others.
    """
    equal = Window.partitionBy("vector").orderBy("vec_id")
    file = staged(rows.withColumn("copy", F.row_number().over(equal)).where(F.col("copy") <= k + 1).select("vec_id", "width", "vector")
                  .mapInPandas(approximate, "vec_id long, width int, cells binary, middle double, step double, radius double"), "cells")
    blocks = -(-file.count() // BLOCK_VECTORS) or 1
    query_blocks = -(-rows.where("is_query").count() // BLOCK_QUERIES) or 1

    def one(n: int) -> Column:
        return F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")

    def every(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    given = file.select("*", one(blocks).alias("block"), every(query_blocks).alias("query_block"))
    asked = rows.where("is_query").select("width", every(blocks).alias("block"), one(query_blocks).alias("query_block"), "vec_id", "vector")
    key = ["width", "block", "query_block"]
    found = asked.groupBy(*key).cogroup(given.groupBy(*key)).applyInPandas(
        lambda asked, given: scan(asked, given, k), "query_id long, vec_id long, bound double")
    return staged(found.withColumn("place", F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("bound"), "vec_id"))), "bounds")


def nearest(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """The ``k`` highest scores of every query among all other rows of ``vectors(vec_id, vector)``.

    Returns query_id, rank, vec_id and score; ties go to the smaller vec_id.
    ``vector`` holds whole numbers of any numeric type. Rows with a null vec_id
    or vector take no part, vectors of another length than the query's are no
    candidates, and of rows that repeat a vec_id the smallest vector counts. A
    score beyond 64 bits is given as the nearest 64-bit number but ranked by its
    true value, up to 126 bits.
    """
    rows = staged(vectors.where("vec_id is not null and vector is not null").groupBy("vec_id")
                  .agg(F.min(F.col("vector").cast("array<double>")).alias("vector"))
                  .withColumns({"width": F.size("vector"), "is_query": F.coalesce(is_query, F.lit(False))}), "vectors")
    left = candidates(rows, k)

    def read(pairs: DataFrame) -> DataFrame:
        queries = rows.where("is_query").select(F.col("vec_id").alias("query_id"), F.col("vector").alias("query"))
        return (pairs.select("query_id", "vec_id").join(rows.select("vec_id", "vector"), "vec_id").join(queries, "query_id")
                .mapInPandas(score, "query_id long, vec_id long, score long, upper long, lower long, reach double"))

    first = staged(read(left.where(F.col("place") <= k)), "first_scores")
    certain = first.groupBy("query_id").agg(F.min("reach").alias("certain"))
    rest = read(left.where(F.col("place") > k).join(certain, "query_id").where("bound >= certain"))
    best_first = Window.partitionBy("query_id").orderBy(F.desc("upper"), F.desc("lower"), "vec_id")
    return (first.unionByName(rest).withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark, sf_dir: str) -> DataFrame:
    """The 20 best neighbours among all embeddings of every twentieth one."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest(rows.select("vec_id", quantised(F.col("embedding")).alias("vector")), F.col("vec_id") % 20 == 0)
