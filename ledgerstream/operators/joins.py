"""Joins of records and streams: equality, window, theta, interval and as-of joins.

All are inner joins that keep duplicates.  The time-bounded joins add a time
bucket to the join key, so a key that holds a large share of all rows is
spread over many tasks instead of meeting all its partners in one.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.operators.ordered import running_aggregate, time_slice


def equi_join(left: DataFrame, right: DataFrame, on: Column | list[str]) -> DataFrame:
    """Every pair of rows with equal keys; no time bound, duplicates kept.

    Spark picks the strategy; adaptive execution splits a skewed key's
    partition and broadcasts a side only when its measured size is small.
    """
    return left.join(right, on, "inner")


def window_start(time: str | Column, duration_ms: int) -> Column:
    """Start of the epoch-aligned window ``[start, start + duration)`` holding ``time``."""
    return F.timestamp_millis(time_slice(time, duration_ms) * F.lit(duration_ms))


def window_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                duration_ms: int, left_time: str, right_time: str,
                condition: Column | None = None, name: str = "window_start") -> DataFrame:
    """Pairs with equal keys whose times fall in the same tumbling window.

    The window start joins the key, so each (key, window) is a separate join
    group.  ``condition`` adds any further predicate on the pair.
    """
    lw = left.withColumn(name, window_start(left_time, duration_ms))
    rw = right.withColumn("__rw", window_start(right_time, duration_ms))
    cond = (lw[left_key] == rw[right_key]) & (lw[name] == rw["__rw"])
    if condition is not None:
        cond = cond & condition
    return lw.join(rw, cond, "inner").drop("__rw")


def window_theta_join(left: DataFrame, right: DataFrame, condition: Column, duration_ms: int,
                      left_time: str, right_time: str, name: str = "window_start") -> DataFrame:
    """Pairs in the same tumbling window that satisfy any predicate.

    The window is the only equality; without a key in ``condition`` one busy
    window meets all its pairs in one task.
    """
    lw = left.withColumn(name, window_start(left_time, duration_ms))
    rw = right.withColumn("__rw", window_start(right_time, duration_ms))
    return lw.join(rw, (lw[name] == rw["__rw"]) & condition, "inner").drop("__rw")


def theta_join(left: DataFrame, right: DataFrame, condition: Column) -> DataFrame:
    """Every pair satisfying ``condition`` (hash or sort-merge when it holds an equality)."""
    return left.join(right, condition, "inner")


def interval_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str,
                  left_time: str, right_time: str, lower_ms: int, upper_ms: int) -> DataFrame:
    """Pairs with equal keys and ``lower_ms <= right_time - left_time <= upper_ms`` (both ends in).

    The right side gets a time bucket of the bound's width; each left row is
    sent to the (at most three) buckets its range can meet, and the exact
    bound is checked after the equi-join on (key, bucket).  The smaller table
    belongs on the left, as its rows are the ones copied.
    """
    width = max(abs(lower_ms), abs(upper_ms), 1)
    rb = right.withColumn("__rb", time_slice(right_time, width))
    lt = F.unix_millis(F.col(left_time))
    first = F.floor((lt + F.lit(lower_ms)) / F.lit(width)).cast("long")
    last = F.floor((lt + F.lit(upper_ms)) / F.lit(width)).cast("long")
    lb = left.withColumn("__b", F.explode(F.sequence(first, last)))
    gap = F.unix_millis(rb[right_time]) - F.unix_millis(lb[left_time])
    cond = ((lb[left_key] == rb[right_key]) & (lb["__b"] == rb["__rb"])
            & (gap >= F.lit(lower_ms)) & (gap <= F.lit(upper_ms)))
    return lb.join(rb, cond, "inner").drop("__b", "__rb")


@dataclass(frozen=True)
class Band:
    """Two numeric columns that may differ by ``reach`` at most, both ends included, in double arithmetic."""
    left: str
    right: str
    reach: float

    @property
    def width(self) -> float:
        """Width of a cell: only a quarter of all rows lie within reach of its borders."""
        return 8 * self.reach

    def cell(self, value: Column) -> Column:
        # A double, as cells of huge values exceed a long; adding 0.0 makes one cell of -0.0 and 0.0.
        return F.rint(value.cast("double") / self.width) + F.lit(0.0)

    def cells(self, value: Column) -> Column:
        """The cell of a value, and the next one where its reach extends over a border."""
        value = value.cast("double")
        # Rounding may push a partner over a border that exact arithmetic leaves it within.
        reach = self.reach * (1 + 1e-9) + F.abs(value) * 4e-16
        return F.array_distinct(F.array(self.cell(value - reach), self.cell(value), self.cell(value + reach)))


def band_join(left: DataFrame, right: DataFrame, bands: list[Band], condition: Column | None = None) -> DataFrame:
    """Pairs of rows whose columns differ by no more than each band allows; no column need be equal.

    Every band cuts its columns into cells, and the cells are the join key. A
    right row lies in one cell; a left row is copied only to the cells across
    the borders that it is near to. So a pair meets exactly once, in one of
    many small groups, and there is no nested loop over all rows. The smaller
    side belongs on the left. ``condition`` adds any further predicate.
    """
    names = [f"__cell{i}" for i in range(len(bands))]
    for name, band in zip(names, bands, strict=True):
        left = left.withColumn(name, F.explode(band.cells(F.col(band.left))))
        right = right.withColumn(f"{name}r", band.cell(F.col(band.right)))
    matches = [left[name] == right[f"{name}r"] for name in names]
    matches += [F.abs(right[band.right] - left[band.left]) <= F.lit(band.reach) for band in bands]
    return left.join(right, reduce(and_, matches if condition is None else [*matches, condition])).drop(*names, *[f"{n}r" for n in names])


def asof_join(events: DataFrame, changes: DataFrame, event_key: str, change_key: str,
              carry: list[str], slice_ms: int = 600_000, prefix: str = "stated_",
              order: tuple[str, str, str] = ("timestamp", "partition", "offset")) -> DataFrame:
    """Each event with the newest change of its key at or before its time (inner).

    "Newest" is greatest by (timestamp, partition, offset); a change at the
    same instant counts.  Events and changes are merged into one ordered
    stream per key and the newest change is carried forward by a running
    maximum, sliced in time (see ``running_aggregate``), so a key with a huge
    number of events is never held by one task.  ``carry`` columns of the
    change come out with ``prefix``; ``<prefix>ts`` is its time.
    """
    ts, part, off = order
    ch_struct = F.struct(F.col(ts).alias("t"), F.col(part).alias("p"), F.col(off).alias("o"),
                         *[F.col(c).alias(c) for c in carry])
    null_event_cols = [F.lit(None).cast(events.schema[c].dataType).alias(c) for c in events.columns]
    ch = changes.select(
        *null_event_cols, F.col(change_key).alias("__k"), F.col(ts).alias("__ts"),
        F.lit(0).alias("__side"), F.col(part).alias("__p"), F.col(off).alias("__o"),
        ch_struct.alias("__chg"))
    ev = events.select(
        *[F.col(c) for c in events.columns],
        F.col(event_key).alias("__k"), F.col(ts).alias("__ts"), F.lit(1).alias("__side"),
        F.col(part).alias("__p"), F.col(off).alias("__o"),
        F.lit(None).cast(ch.schema["__chg"].dataType).alias("__chg"))
    merged = ev.unionByName(ch)
    run = running_aggregate(merged, ["__k"], ["__ts", "__side", "__p", "__o"],
                            time_slice("__ts", slice_ms), "__chg", "max", "__cur")
    out = run.filter((F.col("__side") == 1) & F.col("__cur").isNotNull())
    return out.select(*events.columns, *[F.col(f"__cur.{c}").alias(prefix + c) for c in carry],
                      F.col("__cur.t").alias(prefix + "ts"))
