"""Bounded-memory sketches for large inputs.

``heavy_hitters`` is the Misra-Gries frequent-items summary: each task keeps
at most ``k`` counters over its rows, batch by batch, and the per-task
summaries are summed.  Every count is an under-estimate by at most
``N / (k + 1)`` (N = all rows), so keys holding a given share of the rows are
found in one pass with memory independent of the data size.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _misra_gries(key: str, k: int):
    def summarize(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counters = pd.Series(dtype="int64")
        n = 0
        for pdf in batches:
            n += len(pdf)
            counts = pdf[key].value_counts()
            counters = counters.add(counts, fill_value=0).astype("int64")
            if len(counters) > k:
                # Merging summaries: subtract the (k+1)-th largest count from all and keep the positive ones.
                cut = counters.nlargest(k + 1).iloc[-1]
                counters = counters[counters > cut] - cut
        out = pd.DataFrame({key: counters.index.astype("int64"), "cnt": counters.values.astype("int64"),
                            "rows": 0})
        yield pd.concat([out, pd.DataFrame({key: [None], "cnt": [0], "rows": [n]})], ignore_index=True) \
            .astype({key: "Int64", "cnt": "int64", "rows": "int64"})
    return summarize


def heavy_hitters(df: DataFrame, key: str, k: int = 2000) -> DataFrame:
    """Misra-Gries summary of a long ``key`` column, one row per candidate key.

    Columns: ``key``, ``estimate`` (a lower bound, off by at most N/(k+1)),
    and ``total`` (N).  The summary has at most ``k`` rows per input partition
    and is written to the checkpoint folder once, so the input is read once.
    """
    schema = f"{key} long, cnt long, rows long"
    summ = df.select(key).mapInPandas(_misra_gries(key, k), schema).checkpoint(eager=True)
    total = summ.agg(F.sum("rows")).first()[0] or 0
    est = summ.filter(F.col(key).isNotNull()).groupBy(key).agg(F.sum("cnt").alias("estimate"))
    return est.withColumn("total", F.lit(total).cast("long"))
