"""Running aggregates in a total order without putting a whole key in one task.

A plain ``Window.partitionBy(key).orderBy(...)`` sends every row of a key to
one task; a clearing account or a busy topic partition then becomes a single
straggler holding a large share of all rows.  These operators cut each key's
order into slices (a coarse, order-preserving bucket such as a time slice or
an offset range), run the window within (key, slice), and add the total of all
earlier slices, found by a window over the much smaller per-slice totals.
The largest task then holds one slice of one key, not the whole key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerstream.session import checkpoint_root

_AGG = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.count}
# How per-slice totals combine across slices.
_MERGE = {"sum": F.sum, "max": F.max, "min": F.min, "count": F.sum}


def time_slice(ts: str | Column, slice_ms: int) -> Column:
    """Order-preserving slice number of a timestamp: whole ``slice_ms`` periods since the epoch."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_millis(c) / F.lit(slice_ms)).cast("long")


def _combine(agg: str, before: Column, local: Column) -> Column:
    if agg == "sum":
        return F.when(before.isNull(), local).otherwise(before + F.coalesce(local, F.lit(0)))
    if agg == "count":
        return F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0))
    if agg == "max":
        return F.greatest(before, local)
    return F.least(before, local)


def running_aggregates(df: DataFrame, keys: list[str], order: list[str], slice_col: Column,
                       specs: dict[str, tuple], inclusive: bool = True, copies: bool = False) -> DataFrame:
    """Add one column per ``specs`` entry ``out: (value, agg)``: ``agg`` of ``value``
    over the rows of the same ``keys`` up to this row in ``order``.
    A third item in an entry is its own ``inclusive``.

    ``order`` must be a total order within ``keys`` and ``slice_col`` must be
    non-decreasing along it.  ``inclusive=False`` leaves the row itself out.
    ``agg`` is sum, count, max or min; the results equal plain
    unbounded-preceding windows.  All specs share one window pass, one
    per-slice aggregate and one join.  With ``copies`` equal rows count once;
    they meet in the same shuffle.
    """
    s = "__slice"
    base = df.withColumn(s, slice_col)
    vals, local_windows = {}, {}
    for i, (out, (value, agg, *own)) in enumerate(specs.items()):
        vals[out] = (f"__v{i}", agg)
        end = Window.currentRow if (own[0] if own else inclusive) else -1
        local_windows[f"__v{i}"] = Window.partitionBy(*keys, s).orderBy(*order).rowsBetween(Window.unboundedPreceding, end)
        base = base.withColumn(f"__v{i}", F.col(value) if isinstance(value, str) else value)
    # The input is shuffled by (keys, slice) once and checkpointed to the
    # shared folder: the window and the slice totals both read it, keeping its
    # partitioning, so the input plan (decoding, de-duplication) runs once.
    checkpoint_root(df.sparkSession)
    dealt = base.repartition(*keys, s)
    part = (dealt.distinct() if copies else dealt).checkpoint(eager=True)
    local = part.select("*", *[_AGG[agg](v).over(local_windows[v]).alias(f"{v}_l") for v, agg in vals.values()])
    totals = part.groupBy(*keys, s).agg(*[_AGG[agg](v).alias(f"{v}_t") for v, agg in vals.values()])
    w_prev = Window.partitionBy(*keys).orderBy(s).rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*keys, s, *[_MERGE[agg](f"{v}_t").over(w_prev).alias(f"{v}_b")
                                       for v, agg in vals.values()])
    # Null-safe equality: a plain equi-join would make the optimizer add
    # not-null filters to one side only, and the two uses of the exchange
    # above would no longer be recognised as the same.
    b = before.select(*[F.col(c).alias(f"__j_{c}") for c in [*keys, s]],
                      *[f"{v}_b" for v, _ in vals.values()])
    cond = [local[c].eqNullSafe(b[f"__j_{c}"]) for c in [*keys, s]]
    joined = local.join(b, cond).drop(*[f"__j_{c}" for c in [*keys, s]])
    for out, (v, agg) in vals.items():
        joined = joined.withColumn(out, _combine(agg, F.col(f"{v}_b"), F.col(f"{v}_l")))
    drop = [s] + [c for v, _ in vals.values() for c in (v, f"{v}_l", f"{v}_b")]
    return joined.drop(*drop)


def running_aggregate(df: DataFrame, keys: list[str], order: list[str], slice_col: Column,
                      value: str | Column, agg: str = "sum", out: str = "running",
                      inclusive: bool = True) -> DataFrame:
    """One running aggregate; see ``running_aggregates``."""
    return running_aggregates(df, keys, order, slice_col, {out: (value, agg)}, inclusive)


def previous_row(df: DataFrame, keys: list[str], order: list[str], slice_col: Column,
                 value: str | Column, out: str = "previous") -> DataFrame:
    """Add ``out``: ``value`` of the row just before this one in ``order`` within ``keys`` (a lag).

    Null for a key's first row.  Sliced like ``running_aggregates``.
    """
    val = F.col(value) if isinstance(value, str) else value
    last = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)], val.alias("v"))
    res = running_aggregate(df, keys, order, slice_col, last, "max", "__prev", inclusive=False)
    return res.withColumn(out, F.col("__prev.v")).drop("__prev")
