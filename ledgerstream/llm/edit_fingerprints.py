"""Document fingerprints that few edits change little, and groups of near copies by them.

A random walk over a text turns edits into substitutions. It reads the
characters in order and stays on each for a random number of steps, which
depends on the character and the step alone. Walks over two texts share those
random choices, so behind an insertion or deletion they soon fall into step
again, and the characters that they read at equal steps are equal again.

The fingerprint keeps one bit of the character at each of 512 steps. Steps are
drawn evenly from the whole walk, and so that texts of about the same length
use mostly the same steps. The share of equal bits estimates the share of
steps on which two walks agree. Near copies are sought in buckets of equal
sampled bits, and every candidate is verified on the whole fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import cache
from itertools import accumulate

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from ledgerstream.llm.components import connected_components
from ledgerstream.llm.staging import staged

BITS = 512
#: The random choices of a walk repeat after so many steps.
PERIOD = 4096
#: Characters that are walked over side by side, and the texts that make this worth while.
PIECE, LANES = 8_000_000, 48
#: Bands of a fingerprint and the bits sampled for each.
BANDS, BAND_BITS = 96, 32
#: Members of a bucket that are compared in one task.
CHUNK = 1024


@cache
def _choices() -> tuple[np.ndarray, list[bytes], np.ndarray, np.ndarray]:
    """What all walks share: steps until a kind of character is left, sampled steps, and the bit of a character."""
    draw = np.random.default_rng(20_240_501)
    leaves = draw.integers(0, 2, (256, PERIOD), np.uint8)
    leaves[:, -1] = 1
    wait = np.empty((256, PERIOD), np.uint8)
    left = np.zeros(256, np.uint8)
    for step in range(PERIOD - 1, -1, -1):
        left = np.where(leaves[:, step] == 1, 1, np.minimum(left, 254) + 1).astype(np.uint8)
        wait[:, step] = left
    # Each bit samples the step with the smallest random number so far: one more text length seldom changes it.
    steps = np.zeros((BITS, 64), np.float64)
    lowest = draw.random(BITS)
    for i in range(1, 64):
        steps[:, i] = steps[:, i - 1] + np.ceil(np.log(draw.random(BITS)) / np.log1p(-lowest))
        lowest *= draw.random(BITS)
    return wait, [row.tobytes() for row in wait], steps, draw.integers(0, 2, (256, BITS), np.uint8)


def _walks(kinds: np.ndarray, begins: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The step at which each character is left, for texts in order of falling length."""
    wait, rows, _, _ = _choices()
    left = np.empty(len(kinds), np.int64)
    at = np.zeros(len(begins), np.int64)
    flat = wait.ravel()
    done = int(lengths[LANES - 1]) if len(lengths) >= LANES else 0
    reading = np.searchsorted(-lengths, -np.arange(done), "left")
    for i in range(done):
        n = reading[i]
        place = begins[:n] + i
        now = at[:n]
        now += flat[kinds[place].astype(np.int64) * PERIOD + now % PERIOD]
        left[place] = now
    # The few longest texts are finished one by one.
    for text in np.flatnonzero(lengths > done).tolist():
        a, b = int(begins[text]) + done, int(begins[text] + lengths[text])
        left[a:b] = list(accumulate(kinds[a:b].tobytes(), lambda step, kind: step + rows[kind][step % PERIOD], initial=int(at[text])))[1:]
    return left


def fingerprints(texts: Sequence[str | None]) -> np.ndarray:
    """One row of eight 64-bit words for each whole text; null counts as empty, whose words are 0."""
    texts = [t or "" for t in texts]
    size = np.array([len(t) for t in texts], np.int64)
    found = np.zeros((len(texts), BITS // 8), np.uint8)
    _, _, steps, bits = _choices()
    for piece in np.split(np.arange(len(texts)), np.flatnonzero(np.diff(np.cumsum(size) // PIECE)) + 1):
        order = piece[np.argsort(-size[piece], kind="stable")]
        order = order[size[order] > 0]
        if not len(order):
            continue
        codes = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le", "surrogatepass"), np.uint32)
        kinds = (codes + (codes >> 8) * 157).astype(np.uint8)
        begins = np.cumsum(size[order]) - size[order]
        left = _walks(kinds, begins, size[order])
        for text, a, n in zip(order, begins, size[order], strict=True):
            walk = left[a:a + n]
            sampled = steps[np.arange(BITS), (steps < walk[-1]).sum(axis=1) - 1]
            read = kinds[a + np.searchsorted(walk, sampled, "right")]
            found[text] = np.packbits(bits[read, np.arange(BITS)])
    return found.view(np.int64)


@F.pandas_udf(ArrayType(LongType()))
def fingerprint(text: pd.Series) -> pd.Series:
    """The fingerprint of a text column, as eight 64-bit words."""
    return pd.Series(list(fingerprints(text.tolist())))


def as_hex(words: Column) -> Column:
    """A fingerprint as a string of hex digits."""
    return F.array_join(F.transform(words, lambda w: F.lower(F.lpad(F.hex(w), 16, "0"))), "")


def differing_bits(a: Column, b: Column) -> Column:
    return F.aggregate(F.zip_with(a, b, lambda x, y: F.bit_count(x.bitwiseXOR(y))), F.lit(0), lambda n, x: n + x)


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are, from 0 (as unrelated texts) to 1 (equal): half of the bits are equal by chance."""
    return F.greatest(1 - F.lit(2.0) * differing_bits(a, b) / BITS, F.lit(0.0))


def _bands(words: Column) -> Column:
    """A key for each band: the bits that it samples, hashed."""
    draw = np.random.default_rng(7)
    masks = np.zeros((BANDS, BITS), np.uint8)
    for mask in masks:
        mask[draw.choice(BITS, BAND_BITS, replace=False)] = 1
    masks = np.packbits(masks, axis=1).view(np.int64).tolist()
    table = F.array(*[F.array(*[F.lit(m) for m in mask]) for mask in masks])
    return F.transform(table, lambda mask, i: F.xxhash64(i, F.zip_with(words, mask, lambda w, m: w.bitwiseAND(m))))


def _links(rest: pd.DataFrame, members: pd.DataFrame, most: int) -> pd.DataFrame:
    """Links that connect each of ``rest`` with all of ``members`` that differ in ``most`` bits or fewer."""
    if not len(rest) or not len(members):
        return pd.DataFrame({"a": [], "b": []}, dtype="int64")
    both = pd.concat([rest, members]).drop_duplicates("node", ignore_index=True)
    prints, group = np.stack(both["words"]).view(np.uint64), np.arange(len(both))
    for i in range(len(rest)):
        near = np.bitwise_count(prints ^ prints[i]).sum(axis=1, dtype=np.int64) <= most
        joined = np.unique(group[near])
        if len(joined) > 1:
            group[np.isin(group, joined)] = joined[0]
    moved = np.flatnonzero(group != np.arange(len(both)))
    node = both["node"].to_numpy()
    return pd.DataFrame({"a": node[moved], "b": node[group[moved]]})


def near_copies(docs: DataFrame, least: float = 0.8) -> DataFrame:
    """(doc_id, component_id) of every row of ``docs(doc_id, text)``.

    Documents whose fingerprints have a likeness of ``least`` or more are
    linked if they share a band, and ``component_id`` is the smallest doc_id
    that links reach. Two texts of exactly 0.8 share a band with a chance of
    96 %, closer ones nearly always. In a bucket, all members are first
    compared with one of them; only those that are not near it are compared
    with the whole bucket, in blocks. So a large group of near copies costs
    one comparison each.

    Null texts count as empty, and equal texts are always together. Rows that
    repeat a doc_id count on their own. No rows give no rows; other columns are ignored.
    """
    most = int((1 - least) / 2 * BITS)
    prints = staged(docs.select(F.col("doc_id").cast("long"), fingerprint("text").alias("words")), "edit_fingerprints")
    distinct = prints.groupBy("words").agg(F.min("doc_id").alias("first")).withColumn("node", F.monotonically_increasing_id())
    distinct = staged(distinct, "distinct_edit_fingerprints")
    index = staged(distinct.select(F.explode(_bands(F.col("words"))).alias("bucket"), "node"), "bands")
    heads = index.groupBy("bucket").agg(F.min("node").alias("head"), F.count("*").alias("n")).where("n > 1")
    other = distinct.select(F.col("node").alias("head"), F.col("words").alias("head_words"))
    met = staged(index.join(heads, "bucket").where("node <> head").select("node", "head").distinct()
                 .join(distinct.select("node", "words"), "node").join(other, "head")
                 .select("node", "head", (differing_bits(F.col("words"), F.col("head_words")) <= most).alias("near")), "compared_with_heads")
    links = met.where("near").select(F.col("node").alias("a"), F.col("head").alias("b"))
    far = index.join(heads, "bucket").join(met.where("not near").select("node", "head"), ["node", "head"]).select("bucket", "node")
    sizes = far.groupBy("bucket").agg(F.ceil(F.count("*") / CHUNK).alias("far_blocks")).join(heads.select("bucket", F.ceil(F.col("n") / CHUNK).alias("blocks")), "bucket")

    def dealt(rows: DataFrame, own: str, others: str) -> DataFrame:
        every = F.explode(F.sequence(F.lit(0).cast("long"), F.col(others) - 1)).alias(others)
        return (rows.join(sizes, "bucket").select("bucket", "node", F.pmod(F.xxhash64("node"), own).alias(own), every)
                .join(distinct.select("node", "words"), "node").toDF("node", "bucket", own, others, "words").groupBy("bucket", "blocks", "far_blocks"))

    more = dealt(far, "far_blocks", "blocks").cogroup(dealt(index, "blocks", "far_blocks")).applyInPandas(
        lambda rest, members: _links(rest, members, most), "a long, b long")
    groups = connected_components(links.unionByName(more))
    placed = distinct.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = placed.join(placed.groupBy("component").agg(F.min("first").alias("component_id")), "component").select("words", "component_id")
    return prints.join(placed, "words").select("doc_id", "component_id")
