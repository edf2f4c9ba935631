"""Counts over whole texts, computed by Spark expressions alone."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

#: ASCII white space, one by one: Java looks listed characters up in a table, which is several times as fast as ranges.
SPACES = r" \t\n\x0B\f\r"
SPACE = f"[{SPACES}]+"
SYMBOLS = r"[#*$%&|<>]+"


def once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often and deep in lambdas ``use`` names it."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def words(text: Column) -> Column:
    """The words of a text, split at ASCII white space; none for null."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SPACE), "")


def word_characters(words: Column) -> Column:
    return F.char_length(F.array_join(words, "")).cast("long")


def matches(text: Column, pattern: str) -> Column:
    """How many characters of a text the runs of ``pattern`` cover."""
    text = F.coalesce(text, F.lit(""))
    return (F.char_length(text) - F.char_length(F.regexp_replace(text, pattern, ""))).cast("long")


def lines_with_words(text: Column) -> Column:
    return F.filter(F.split(F.coalesce(text, F.lit("")), "\n"), lambda line: line.rlike(f"[^{SPACES}]"))


def duplicate_lines(lines: Column) -> Column:
    return (F.size(lines) - F.size(F.array_distinct(lines))).cast("long")


def window_hashes(words: Column, width: int = 3) -> Column:
    """One hash for each run of ``width`` words."""
    def hashes(words: Column) -> Column:
        starts = F.sequence(F.lit(0), F.size(words) - width)
        return F.when(F.size(words) >= width, F.transform(starts, lambda i: F.xxhash64(*[F.get(words, i + j) for j in range(width)])))

    return F.coalesce(once(words, hashes), F.array().cast("array<bigint>"))


def words_in_repeated_windows(hashes: Column, width: int = 3) -> Column:
    """How many words lie in a window that occurs more than once.

    Most texts repeat no window, which one pass over the hashes tells. In the
    others, sorting (hash, place) puts equal windows side by side; the places
    of the repeated ones, in order, then cover ``width`` words each, less what
    they share with the next.
    """
    def places(placed: Column) -> Column:
        def again(x: Column, i: Column) -> Column:
            return F.coalesce(F.get(placed, i - 1).hash == x.hash, F.lit(False)) | F.coalesce(F.get(placed, i + 1).hash == x.hash, F.lit(False))

        return F.sort_array(F.transform(F.filter(placed, again), lambda x: x.place))

    def covered(places: Column) -> Column:
        return F.aggregate(
            places, F.struct(F.lit(0).alias("words"), F.lit(-width).alias("last")),
            lambda seen, place: F.struct((seen.words + F.least(place - seen["last"], F.lit(width))).alias("words"), place.alias("last")),
            lambda seen: seen.words)

    def count(hashes: Column) -> Column:
        placed = F.sort_array(F.transform(hashes, lambda h, i: F.struct(h.alias("hash"), i.alias("place"))))
        return F.when(F.size(F.array_distinct(hashes)) == F.size(hashes), F.lit(0)).otherwise(once(once(placed, places), covered))

    return once(hashes, count).cast("long")
