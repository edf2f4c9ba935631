"""Near-duplicate documents by SimHash fingerprints, compared in bit-sliced form.

A fingerprint sums up a document's word shingles in 64 bits. Documents whose
fingerprints differ in few bits are linked, and linked documents form groups.

Fingerprints within ``radius`` bits agree on at least two of ``radius + 2``
blocks of bits, so only those that share two whole blocks are compared. The
comparison holds up to 64 fingerprints in a column: word ``p`` of the column
has bit ``p`` of each. One exclusive-or with a query bit then updates 64
distances, kept in carry-save counters, and a column is given up as soon as
all its distances exceed the radius.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.llm.components import connected_components
from ledgerstream.llm.staging import staged, unused_name

#: Members of a bucket that are compared in one group; larger buckets are cut.
CHUNK = 1024
#: (query, column) items compared at once.
SLAB = 32_768
_BITS = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.int64)
_U = np.uint64


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The 64-bit SimHash of a whole text, as a signed number.

    Words are split at ASCII white space and A-Z is lowered. A text with fewer
    words than a shingle is one shingle; one without words has fingerprint 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate(([0], ends[:-1]))
    k = min(shingle_words, len(words))
    digest = xxhash.xxh64_intdigest
    spans = zip(starts[: len(words) - k + 1].tolist(), (ends[k - 1:] - 1).tolist(), strict=True)
    hashes = np.fromiter((digest(joined[a:b], 42) for a, b in spans), _U, len(words) - k + 1)
    lanes = hashes.view(np.uint8).reshape(-1, 8) + np.arange(8) * 256
    ones = (np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BITS).ravel()
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """(doc_id, fingerprint) of every row of ``docs(doc_id, text)``."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"doc_id": batch["doc_id"],
                                "fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(run, "doc_id long, fingerprint long")


def near_pairs(prints: np.ndarray, groups: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions (i, j), i < j, of fingerprints in the same group within ``radius`` bits.

    ``groups`` is ascending. Yields the pairs slab by slab, so memory stays
    bounded however many pairs a group has.
    """
    n = len(prints)
    first = np.flatnonzero(np.r_[True, groups[1:] != groups[:-1]])
    size = np.diff(np.r_[first, n])
    place = np.arange(n) - np.repeat(first, size)
    lane = (place % 64).astype(_U)
    column_start = np.flatnonzero(lane == 0)
    column = np.cumsum(lane == 0) - 1
    planes = np.stack([np.bitwise_or.reduceat((prints >> _U(p) & _U(1)) << lane, column_start) for p in range(64)])
    full = np.bitwise_or.reduceat(_U(1) << lane, column_start)
    last_column = np.repeat(column[first + size - 1], size)
    # Each fingerprint meets its own column and the later ones of its group.
    meets = last_column - column + 1
    cuts = np.searchsorted(np.cumsum(meets), np.arange(SLAB, meets.sum() + SLAB, SLAB), side="left") + 1
    begin = 0
    for end in np.unique(np.minimum(cuts, n)):
        rows = np.repeat(np.arange(begin, end), meets[begin:end])
        step = np.arange(len(rows)) - np.repeat(np.cumsum(meets[begin:end]) - meets[begin:end], meets[begin:end])
        begin = end
        cols = column[rows] + step
        later = ~((_U(2) << lane[rows]) - _U(1))
        open_lanes = np.where(step == 0, full[cols] & later, full[cols])
        yield from _compare(prints, planes, column_start, rows, cols, open_lanes, radius)


def _compare(prints, planes, column_start, rows, cols, open_lanes, radius):
    keep = open_lanes != 0
    rows, cols, open_lanes = rows[keep], cols[keep], open_lanes[keep]
    # Counters start so that they overflow at radius + 1.
    width = max(1, radius.bit_length())
    spare = (1 << width) - 1 - radius
    counters = [np.full(len(rows), ~_U(0) if spare >> b & 1 else _U(0)) for b in range(width)]
    for p in range(0, 64, 2):
        query = prints[rows]
        one = planes[p, cols] ^ (_U(0) - (query >> _U(p) & _U(1)))
        two = planes[p + 1, cols] ^ (_U(0) - (query >> _U(p + 1) & _U(1)))
        half = counters[0] ^ one
        carry = counters[0] & one | half & two
        counters[0] = half ^ two
        for b in range(1, width):
            counters[b], carry = counters[b] ^ carry, counters[b] & carry
        open_lanes = open_lanes & ~carry
        if p % 8 == 6:
            keep = open_lanes != 0
            if not keep.all():
                rows, cols, open_lanes = rows[keep], cols[keep], open_lanes[keep]
                counters = [c[keep] for c in counters]
            if not len(rows):
                return
    bits = np.unpackbits(open_lanes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    item, lane = np.nonzero(bits)
    yield rows[item], column_start[cols[item]] + lane


def _spanning_links(prints: np.ndarray, groups: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect what the near pairs connect, at most one for each fingerprint."""
    root = np.arange(len(prints))
    for a, b in near_pairs(prints, groups, radius):
        while (differ := root[a] != root[b]).any():
            a, b = a[differ], b[differ]
            low, high = np.minimum(root[a], root[b]), np.maximum(root[a], root[b])
            np.minimum.at(root, high, low)
            while ((up := root[root]) != root).any():
                root = up
    moved = np.flatnonzero(root != np.arange(len(root)))
    return prints[moved], prints[root[moved]]


def _links(batches: Iterator[pd.DataFrame], radius: int) -> Iterator[pd.DataFrame]:
    """Links among sorted rows (bucket, low, high, fingerprint); a group may run over several batches."""
    def found(part: pd.DataFrame) -> pd.DataFrame:
        keys = part[["bucket", "low", "high"]].to_numpy()
        groups = np.cumsum(np.r_[False, (keys[1:] != keys[:-1]).any(axis=1)])
        a, b = _spanning_links(part["fingerprint"].to_numpy().view(_U), groups, radius)
        return pd.DataFrame({"a": a.view(np.int64), "b": b.view(np.int64)})

    rest = None
    for batch in batches:
        batch = batch if rest is None else pd.concat([rest, batch], ignore_index=True)
        if not len(batch):
            continue
        keys = batch[["bucket", "low", "high"]].to_numpy()
        whole = len(keys) - int(np.argmax((keys[::-1] != keys[-1]).any(axis=1))) if (keys[0] != keys[-1]).any() else 0
        if whole:
            yield found(batch.iloc[:whole])
        rest = batch.iloc[whole:]
    if rest is not None and len(rest):
        yield found(rest)


def _buckets(fingerprint: Column, radius: int) -> Column:
    """One bucket key for each choice of two blocks of bits."""
    cuts = [round(64 * i / (radius + 2)) for i in range(radius + 3)]
    blocks = [(1 << hi) - (1 << lo) for lo, hi in zip(cuts, cuts[1:], strict=False)]
    masks = [a | b for a, b in combinations(blocks, 2)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    return F.array(*[F.xxhash64(F.lit(i), fingerprint.bitwiseAND(F.lit(m))) for i, m in enumerate(signed)])


def fingerprint_links(distinct: DataFrame, radius: int = 3) -> DataFrame:
    """Links (a, b) that connect all fingerprints of ``distinct(fingerprint)`` within ``radius`` bits.

    A bucket with more than ``CHUNK`` members is cut by hash, and every two of
    its cuts form one group, so no task gets a whole large bucket and no pair
    of its members is missed.
    """
    index = distinct.select(F.explode(_buckets(F.col("fingerprint"), radius)).alias("bucket"), "fingerprint")
    sizes = index.groupBy("bucket").count().where("count > 1")
    cut = F.pmod(F.xxhash64("fingerprint"), F.col("cuts"))
    grouped = (
        index.join(sizes.select("bucket", F.ceil(F.col("count") / CHUNK).alias("cuts")), "bucket")
        .select("bucket", "fingerprint", "cuts", cut.alias("cut"))
        .select("bucket", "fingerprint", "cut", F.explode(F.sequence(F.lit(0).cast("long"), F.col("cuts") - 1)).alias("other"), "cuts")
        .where("cuts = 1 or cut <> other")
        .select("bucket", F.least("cut", "other").alias("low"), F.greatest("cut", "other").alias("high"), "fingerprint"))
    return (grouped.repartition("bucket", "low", "high").sortWithinPartitions("bucket", "low", "high")
            .mapInPandas(lambda batches: _links(batches, radius), "a long, b long"))


def near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``docs(doc_id, text)``.

    ``component_id`` is the smallest doc_id that the row reaches over links of
    at most ``radius`` differing bits, itself included. Null and blank texts
    have fingerprint 0 and are linked like any other. Rows that repeat a doc_id
    count as documents of their own; a row with a null doc_id joins its group
    but never names it. Other columns are ignored; no rows give no rows.
    """
    prints = staged(fingerprints(docs, shingle_words), "fingerprints")
    distinct = staged(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first")), "distinct_fingerprints")
    groups = connected_components(fingerprint_links(distinct, radius))
    placed = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("component", "fingerprint").alias("component"))
    least = placed.groupBy("component").agg(F.min("first").alias("component_id"))
    placed = staged(placed.join(least, "component").select("fingerprint", "component_id"), "fingerprint_groups")
    return prints.join(placed, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def simhash_groups(spark, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents in the folder ``sf_dir``."""
    return near_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"))


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """``docs`` with one row left of each group, the one with the smallest doc_id.

    Rows count on their own, also if they repeat a doc_id: of equal ones in a
    group one stays, and each group keeps a row. One without a doc_id only
    stays if its whole group has none.
    """
    row = unused_name(docs, "row")
    rows = staged(docs.withColumn(row, F.monotonically_increasing_id()), "numbered_documents")
    groups = near_duplicates(rows.select(F.col(row).alias("doc_id"), "text"), shingle_words, radius)
    order = F.struct(F.col("doc_id").isNull(), "doc_id", row)
    kept = (groups.select(F.col("doc_id").alias(row), F.col("component_id").alias("group")).join(rows.select(row, "doc_id"), row)
            .groupBy("group").agg(F.min(order).alias("first")).select(f"first.{row}"))
    return rows.join(kept, row, "left_semi").select(*docs.columns)
