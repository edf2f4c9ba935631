"""How the vocabulary of each source differs from that of the other sources of its language.

The audit compares smoothed term shares over the terms that a language really
uses: those in at least ``min_docs`` of its documents. Most different terms of
a large corpus are rarer than that. They are found out early by an iceberg
search over byte prefixes: a prefix in too few documents cannot begin a term
in enough of them. So the search counts the documents of short prefixes first,
keeps the frequent ones, and only extends those, level by level, until whole
terms remain. Rare terms are therefore never shuffled.

The prefixes that a level keeps reach the next level as a bit table of fixed
size. A chance hit in it lets a rare prefix through to the next count, which
is exact again; it never loses a frequent one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.llm.staging import staged

#: Bytes of a prefix at each level before whole terms are counted.
LEVELS = (4, 8)
#: Size of the bit table of kept prefixes (1 MB).
BITS = 1 << 23
#: Bytes of text that a task breaks into terms at once.
PIECE = 20_000_000
#: Terms, and sources on each side, that are compared in one go.
BLOCK_TERMS, BLOCK_SOURCES = 4096, 256
SHARES = 1_000_000_000

#: Every byte that no term contains becomes a space; A-Z become a-z.
_LETTERS = bytes(c if c >= 0x80 or chr(c).islower() else c + 32 if chr(c).isupper() else 32 for c in range(256))


def terms(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """All terms of an array of texts, in order, and the position of the text that each is from.

    Terms are the runs of ASCII letters and non-ASCII characters, as UTF-8 with A-Z lowered.
    """
    ends = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, texts.offset * 4)
    data = (texts.buffers()[2] or pa.py_buffer(b"")).to_pybytes()[ends[0]:ends[-1]].translate(_LETTERS)
    data, ends = np.frombuffer(data, np.uint8), ends - ends[0]
    letter = data != 32
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    begins = ends[:-1][ends[:-1] < len(data)]
    first[begins] = letter[begins]
    letters = data[letter]
    cuts = np.append(np.flatnonzero(first[letter]), len(letters)).astype(np.int32)
    found = pa.Array.from_buffers(pa.binary(), len(cuts) - 1, [None, pa.py_buffer(cuts), pa.py_buffer(letters)])
    return found.dictionary_encode(), np.searchsorted(ends, np.flatnonzero(first), "right") - 1


def _distinct(numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different numbers in order, and how often each occurs."""
    numbers = np.sort(numbers)
    first = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[:len(numbers)])
    return numbers[first], np.diff(np.append(first, len(numbers)))


def _places(prefixes: pa.Array, width: int) -> np.ndarray:
    """Where each prefix of at most ``width`` bytes falls in the bit table, before its language moves it."""
    words = -(-width // 8)
    whole = np.array(prefixes.to_pylist(), f"S{words * 8}").view(np.uint64).reshape(len(prefixes), words)
    mixed = np.zeros(len(prefixes), np.uint64)
    for word in whole.T:
        mixed = (mixed ^ word) * np.uint64(0x9E3779B97F4A7C15)
        mixed ^= mixed >> np.uint64(29)
    return (mixed % np.uint64(BITS)).astype(np.int64)


def _kept_prefixes(counts: DataFrame, min_docs: int) -> np.ndarray:
    """A bit table over the prefixes that at least ``min_docs`` documents hold."""
    words = (counts.groupBy("lang", "term", "place").agg(F.sum("docs").alias("docs")).where(F.col("docs") >= min_docs)
             .groupBy(F.expr("place div 64").alias("word"))
             .agg(F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toPandas())
    table = np.zeros(BITS // 64, np.int64)
    table[words["word"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64)
    return table.view(np.uint8)


def _counts(docs: DataFrame, width: int | None, last_width: int | None, kept: np.ndarray | None) -> DataFrame:
    """(lang, source, term, docs, count, place) of parts of ``docs``, for prefixes of ``width`` bytes or whole terms.

    Only what extends a prefix of ``last_width`` bytes in ``kept`` comes out.
    A document is one row, hence in one part, so numbers of documents add up.
    ``source`` is empty for prefixes, ``place`` 0 for whole terms.
    """
    def counted(part: pa.RecordBatch) -> pa.RecordBatch:
        found, doc = terms(part["text"])
        term, names = found.indices.to_numpy().astype(np.int64), found.dictionary
        lang, source = part["lang"].dictionary_encode(), part["source"].dictionary_encode()
        moved = np.array([xxhash.xxh32_intdigest(name.encode("utf-8", "surrogatepass")) for name in lang.dictionary.to_pylist()], np.int64)
        lang_of = lang.indices.to_numpy()
        if kept is not None:
            begins = pc.binary_slice(names, 0, last_width).dictionary_encode()
            place = (_places(begins.dictionary, last_width)[begins.indices.to_numpy()][term] + moved[lang_of[doc]]) % BITS
            stays = kept[place >> 3] >> (place & 7) & 1 == 1
            term, doc = term[stays], doc[stays]
        if width is not None:
            begins = pc.binary_slice(names, 0, width).dictionary_encode()
            term, names = begins.indices.to_numpy().astype(np.int64)[term], begins.dictionary
            source = pa.array([""] * len(part)).dictionary_encode()
        # Each (language, source) is a group, and each (group, term) one number.
        kinds, sources = max(len(names), 1), max(len(source.dictionary), 1)
        group = lang_of.astype(np.int64) * sources + source.indices.to_numpy()
        held, _ = _distinct(doc * kinds + term)
        held, docs = _distinct(group[held // kinds] * kinds + held % kinds)
        _, count = _distinct(group[doc] * kinds + term)
        group, term = held // kinds, held % kinds
        place = (_places(names, width)[term] + moved[group // sources]) % BITS if width else np.zeros(len(term), np.int64)
        return pa.RecordBatch.from_arrays(
            [lang.dictionary.take(pa.array(group // sources)), source.dictionary.take(pa.array(group % sources)),
             names.take(pa.array(term)), pa.array(docs), pa.array(count), pa.array(place)],
            ["lang", "source", "term", "docs", "count", "place"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            piece = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False)) // PIECE
            cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(batch)]
            yield from (counted(batch.slice(a, b - a)) for a, b in zip(cuts, cuts[1:], strict=False) if b > a)

    return docs.mapInArrow(run, "lang string, source string, term binary, docs long, count long, place long")


def frequent_terms(docs: DataFrame, min_docs: int = 3, levels: tuple[int, ...] = LEVELS) -> DataFrame:
    """(lang, source, term, count, lang_count) of every term in ``min_docs`` documents of its language.

    ``docs`` has text, lang and source without nulls. ``term`` is UTF-8 bytes.
    """
    kept, last = None, None
    for width in levels:
        kept, last = _kept_prefixes(_counts(docs, width, last, kept), min_docs), width
    everywhere = Window.partitionBy("lang", "term")
    # One shuffle serves both sums; a term has one row for each source and piece of text at most.
    counts = (_counts(docs, None, last, kept).repartition("lang", "term").groupBy("lang", "source", "term")
              .agg(F.sum("docs").alias("docs"), F.sum("count").alias("count"))
              .withColumns({"docs": F.sum("docs").over(everywhere), "lang_count": F.sum("count").over(everywhere)}))
    return staged(counts.where(F.col("docs") >= min_docs).drop("docs"), "frequent_terms")


def _share(count: Column, total: Column, kinds: Column) -> Column:
    """1 + floor(SHARES * (count + 1) / (total + kinds)), exact; 1 where there are no terms."""
    whole = [F.lit(SHARES).cast("decimal(10,0)") * (count + 1).cast("decimal(20,0)"), F.greatest(total + kinds, F.lit(1)).cast("decimal(20,0)")]
    return F.lit(1) + F.call_function("div", *whole)


def _differences(mine: pd.DataFrame, others: pd.DataFrame) -> pd.DataFrame:
    """Divergence of every source in ``mine`` from every one in ``others``, over one block of terms.

    Rows hold the share of a term in a source. Rows without a term hold the
    share of terms that the source lacks, rows without a source name the terms.
    """
    names = pd.Index(pd.concat([mine["term"], others["term"]]).dropna().unique())

    def table(rows: pd.DataFrame) -> tuple[pd.Index, np.ndarray]:
        rows = rows[rows["source"].notna()]
        rest = rows[rows["term"].isna()]
        sources = pd.Index(rest["source"])
        shares = np.repeat(rest["share"].to_numpy(np.int64)[:, None], len(names), axis=1)
        has = rows[rows["term"].notna()]
        shares[sources.get_indexer(has["source"]), names.get_indexer(has["term"])] = has["share"].to_numpy(np.int64)
        return sources, shares

    (left, p), (right, q) = table(mine), table(others)
    value = np.array([((row - q) ** 2 // q).sum(axis=1) for row in p], np.int64).reshape(len(left), len(right))
    found = pd.DataFrame({"lang": mine["lang"].iloc[0] if len(mine) else "", "source": np.repeat(left.to_numpy(object), len(right)),
                          "item": np.tile(right.to_numpy(object), len(left)), "value": value.ravel()})
    return found[found["source"] != found["item"]]


def _pairs(groups: DataFrame, found: DataFrame) -> DataFrame:
    """(lang, source, item, value): divergence between every two sources of a language.

    Terms and sources are dealt to blocks, and each task compares two blocks
    of sources over one block of terms.
    """
    sizes = groups.groupBy("lang").agg(
        F.greatest(F.ceil(F.max("kinds") / BLOCK_TERMS), F.lit(1)).alias("blocks"),
        F.ceil(F.count("*") / BLOCK_SOURCES).alias("sides"))

    def every(n: str) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.col(n) - 1))

    block = F.pmod(F.xxhash64("term"), "blocks").alias("block")
    side = F.pmod(F.xxhash64("source"), "sides").alias("side")
    shares = (found.join(sizes, "lang").select("lang", block, side, "sides", "source", "term", "share")
              .unionByName(groups.join(sizes, "lang").withColumn("block", every("blocks"))
                           .select("lang", "block", side, "sides", "source", F.lit(None).cast("binary").alias("term"), F.col("rest").alias("share"))))
    named = (found.select("lang", "term").distinct().join(sizes, "lang").withColumn("side", every("sides"))
             .select("lang", block, "side", "sides", F.lit(None).cast("string").alias("source"), "term", F.lit(0).cast("long").alias("share")))
    key = ["lang", "block", "side", "other"]
    mine = shares.unionByName(named).withColumn("other", every("sides")).drop("sides")
    others = shares.toDF("lang", "block", "other", "sides", "source", "term", "share").withColumn("side", every("sides")).drop("sides")
    parts = mine.groupBy(*key).cogroup(others.groupBy(*key)).applyInPandas(_differences, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def audit_sources(docs: DataFrame, min_docs: int = 3, top_terms: int = 200) -> DataFrame:
    """How far each source of ``docs(text, lang, source)`` diverges, and by which terms.

    Returns lang, source, part, item, value and rank. Part ``pair`` has the
    divergence from every other source of the language; part ``term`` the
    ``top_terms`` terms that the source uses more than its language does.
    A term's share p is smoothed and in billionths, and a term adds
    (p - q)^2 / q, rounded down, where q is the share on the other side.

    Null text, lang and source count as empty. Repeated rows are documents of
    their own. Sources without any term are compared too; ties rank by the
    item's UTF-8 bytes. No rows give no rows, and other columns are ignored.
    """
    docs = docs.select(*[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    terms_of = frequent_terms(docs, min_docs)
    kinds = terms_of.groupBy("lang", "term").agg(F.first("lang_count").alias("n")).groupBy("lang").agg(F.count("*").alias("kinds"), F.sum("n").alias("lang_total"))
    totals = terms_of.groupBy("lang", "source").agg(F.sum("count").alias("total"))
    zero = F.lit(0).cast("long")
    groups = (docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(kinds, "lang", "left")
              .na.fill(0, ["total", "kinds", "lang_total"]))
    groups = staged(groups.withColumn("rest", _share(zero, F.col("total"), F.col("kinds"))), "source_totals")
    found = staged(terms_of.join(groups, ["lang", "source"]).select(
        "lang", "source", "term", _share(F.col("count"), F.col("total"), F.col("kinds")).alias("share"),
        _share(F.col("lang_count"), F.col("lang_total"), F.col("kinds")).alias("lang_share")), "term_shares")

    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")).alias("rank")
    excess = F.col("share") - F.col("lang_share")
    typical = (found.where(excess > 0)
               .select("lang", "source", F.lit("term").alias("part"), F.col("term").cast("string").alias("item"),
                       F.call_function("div", excess * excess, F.col("lang_share")).alias("value"))
               .select("*", rank).where(F.col("rank") <= top_terms))
    pairs = _pairs(groups, found).select("lang", "source", F.lit("pair").alias("part"), "item", "value", rank)
    return pairs.unionByName(typical)


def document_sources(spark, sf_dir: str) -> DataFrame:
    """The audit of all documents in the folder ``sf_dir``."""
    return audit_sources(spark.read.parquet(f"{sf_dir}/documents.parquet"))
