"""Centroid clustering by Lloyd's rounds, with the dimensions dealt to shards.

Vectors and centroids are cut into blocks of columns. A task holds one block
of one group of vectors and meets only its shard's slice of the centroids, so
neither long vectors nor many centroids have to fit a task. It works out exact
partial distances; added over the shards they give every vector's nearest
centroid, and each shard then updates its own slice from its own columns.

All is in whole numbers. Values too large for 64 bits are computed as Python
integers, so no sum ever overflows or rounds.
"""

from __future__ import annotations

import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.staging import staged

#: Vectors in a group and columns of a shard.
GROUP_VECTORS = 1024
SHARD_COLUMNS = 16

SLICE = "shard int, slice binary"


def whole_numbers(vector: np.ndarray | None, scale: int, columns: int) -> np.ndarray | None:
    """floor(scale * x) of every component, or None unless there are ``columns`` finite ones."""
    if vector is None or len(vector) != columns:
        return None
    x = np.asarray(vector, np.float64)
    if not np.isfinite(x).all():
        return None
    if np.abs(x).max(initial=0) * scale < 1 << 52:
        return np.floor(x * scale).astype(np.int64)
    # Beyond that size a double is a whole number already.
    return np.array([int(v) * scale if abs(v) >= 1 << 52 else int(np.floor(v * scale)) for v in x], object)


def _blocks(vectors: DataFrame, scale: int, columns: int) -> DataFrame:
    """(group, shard, ids, cells) of all usable rows of ``vectors(vec_id, vector)``; shard 0 holds the ids."""
    def run(parts: Iterator[tuple[pd.Series, pd.DataFrame]]) -> Iterator[pd.DataFrame]:
        for batch in parts:
            rows = [whole_numbers(v, scale, columns) for v in batch["vector"]]
            used = [i for i, row in enumerate(rows) if row is not None]
            for at in range(0, len(used), GROUP_VECTORS):
                take = used[at:at + GROUP_VECTORS]
                cells, ids = np.stack([rows[i] for i in take]), batch["vec_id"].iloc[take].astype("Int64").tolist()
                group = f"{batch['part'].iloc[0]}:{batch['row'].iloc[take[0]]}"
                for shard, first in enumerate(range(0, columns, SHARD_COLUMNS)):
                    yield pd.DataFrame({"group": [group], "shard": [shard], "ids": [None if shard else [None if i is pd.NA else i for i in ids]],
                                        "cells": [pickle.dumps(cells[:, first:first + SHARD_COLUMNS])]})

    numbered = vectors.select("vec_id", "vector", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("row"))
    return staged(numbered.mapInPandas(run, "group string, shard int, ids array<long>, cells binary"), "vector_blocks")


def partial_distances(cells: np.ndarray, centroids: np.ndarray, columns: int) -> np.ndarray:
    """Exact squared distances over a block of columns, of vectors that have ``columns`` in all."""
    reach = columns * (2 * max(int(abs(cells).max()), int(abs(centroids).max()))) ** 2
    # Products of doubles are exact, and much faster, while every sum stays below 2^53.
    kind = np.float64 if reach < 1 << 53 else np.int64 if reach < 1 << 63 else object
    a, b = cells.astype(kind), centroids.astype(kind)
    found = (a * a).sum(axis=1)[:, None] + (b * b).sum(axis=1) - 2 * (a @ b.T)
    return found if kind is object else found.astype(np.int64)


def _nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of the nearest centroid, the smallest of equals, and the distance to it."""
    cluster = np.array([min(range(len(row)), key=row.__getitem__) for row in distances]) if distances.dtype == object else distances.argmin(axis=1)
    return cluster, np.take_along_axis(distances, cluster[:, None], 1)[:, 0]


def _assigned(blocks: DataFrame, slices: DataFrame, columns: int) -> DataFrame:
    """(group, nearest) with the pickled nearest centroids and distances of each group's vectors."""
    near = (blocks.select("group", "shard", "cells").join(slices, "shard").rdd
            .map(lambda r: (r["group"], partial_distances(pickle.loads(r.cells), pickle.loads(r.slice), columns)))
            .reduceByKey(np.add)
            .map(lambda g: (g[0], pickle.dumps(_nearest(g[1])))))
    return staged(blocks.sparkSession.createDataFrame(near, "group string, nearest binary"), "nearest_centroids")


def _sums(cells: np.ndarray, cluster: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """For each cluster the sum of its vectors' cells and their number, as Python integers."""
    total = np.zeros((k, cells.shape[1]), cells.dtype)
    if cells.dtype != object and int(abs(cells).max()) * len(cells) >= 1 << 63:
        total, cells = total.astype(object), cells.astype(object)
    np.add.at(total, cluster, cells)
    return total.astype(object), np.bincount(cluster, minlength=k).astype(object)


def _updated(blocks: DataFrame, assigned: DataFrame, slices: DataFrame, k: int) -> DataFrame:
    """Every shard's new slice: the floor of the mean over each cluster, or the old one where it is empty."""
    def moved(pair) -> bytes:
        (total, count), old = pair
        new = np.array([[s // n for s in row] if n else list(before) for row, n, before in zip(total, count, pickle.loads(old), strict=True)], object)
        return pickle.dumps(new.astype(np.int64) if int(abs(new).max()) < 1 << 62 else new)

    sums = (blocks.select("group", "shard", "cells").join(assigned, "group").rdd
            .map(lambda r: (r.shard, _sums(pickle.loads(r.cells), pickle.loads(r.nearest)[0], k)))
            .reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1])))
    new = sums.join(slices.rdd.map(lambda r: (r.shard, r.slice))).mapValues(moved)
    return staged(blocks.sparkSession.createDataFrame(new, SLICE), "centroid_slices")


def cluster_vectors(vectors: DataFrame, start: Column, k: int, rounds: int, scale: int = 1, columns: int = 64) -> DataFrame:
    """The cluster of every row of ``vectors(vec_id, vector)`` with ``columns`` finite components.

    Components count as floor(scale * x). Centroids 0, 1, ... start as the
    ``k`` rows that come first by ``start``, or as all rows if there are fewer;
    rows where it is null never start one. In each of ``rounds`` rounds every vector goes to the
    nearest centroid, the smaller number of equals, and each centroid with
    vectors moves to the floor of their mean. A last assignment follows.

    Returns vec_id, cluster, distance (squared), cluster_inertia and inertia
    (sums of distance over the cluster and over all), and the centroid as
    comma-separated whole numbers. Distances and sums that exceed a long are
    null, though exact while they decide. Repeated rows count each; no usable
    row gives no rows. Other columns are ignored.
    """
    def first_slices(rows: pd.DataFrame) -> pd.DataFrame:
        cells = np.stack([whole_numbers(v, scale, columns) for v in rows.sort_values("number")["vector"]])
        return pd.DataFrame([(shard, pickle.dumps(cells[:, at:at + SHARD_COLUMNS])) for shard, at in enumerate(range(0, columns, SHARD_COLUMNS))], columns=["shard", "slice"])

    spark = vectors.sparkSession
    blocks = _blocks(vectors, scale, columns)
    usable = (F.size("vector") == columns) & F.forall("vector", lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)))
    chosen = vectors.where(usable).select(start.alias("start"), "vector").where("start is not null").orderBy("start", "vector").limit(k)
    chosen = staged(chosen.withColumn("number", F.monotonically_increasing_id()).groupBy().applyInPandas(first_slices, SLICE), "centroid_slices")
    some = chosen.first()
    if some is None:
        return spark.createDataFrame([], "vec_id long, cluster int, distance long, cluster_inertia long, inertia long, centroid string")
    k, slices = len(pickle.loads(some.slice)), chosen
    for _ in range(rounds):
        slices = _updated(blocks, _assigned(blocks, slices, columns), slices, k)

    def opened(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for ids, nearest in zip(batch["ids"], batch["nearest"], strict=True):
                cluster, distance = pickle.loads(nearest)
                yield pd.DataFrame({"vec_id": pd.array([None if pd.isna(i) else int(i) for i in ids], "Int64"), "cluster": cluster,
                                    "distance": pd.array([int(d) if d < 1 << 63 else None for d in distance], "Int64")})

    def named(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard, part in zip(batch["shard"], batch["slice"], strict=True):
                yield pd.DataFrame([(i, shard, ",".join(map(str, row))) for i, row in enumerate(pickle.loads(part))], columns=["cluster", "shard", "part"])

    found = staged(blocks.where("shard = 0").select("group", "ids").join(_assigned(blocks, slices, columns), "group").select("ids", "nearest")
                   .mapInPandas(opened, "vec_id long, cluster int, distance long"), "clustered_vectors")
    centroids = (slices.mapInPandas(named, "cluster int, shard int, part string").groupBy("cluster")
                 .agg(F.array_join(F.transform(F.sort_array(F.collect_list(F.struct("shard", "part"))), lambda x: x.part), ",").alias("centroid")))
    # A sum with a distance beyond a long in it is unknown, not smaller.
    total = F.when(F.count("*") == F.count("distance"), F.expr("try_sum(cast(distance as decimal(20,0)))"))
    clusters = found.groupBy("cluster").agg(total.alias("cluster_inertia"))
    everything = found.agg(total.alias("inertia"))
    return (found.join(clusters, "cluster").join(centroids, "cluster").join(F.broadcast(everything))
            .select("vec_id", "cluster", "distance", *[F.expr(f"try_cast({c} as bigint)").alias(c) for c in ("cluster_inertia", "inertia")], "centroid"))


def embedding_clusters(spark, sf_dir: str, k: int = 40, rounds: int = 5) -> DataFrame:
    """All embeddings in ``k`` clusters, each with a digest of its centroid."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", F.col("embedding").alias("vector"))
    start = F.sha2(F.concat(F.lit("2:"), F.col("vec_id").cast("string")), 256)
    return cluster_vectors(rows, start, k, rounds, scale=256).withColumn("centroid_sha256", F.sha2("centroid", 256)).drop("centroid")
