"""Let a landed topic table arrive part by part, so that tests can stop and resume a stream in between."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def arrival_part(raw: DataFrame, parts: int) -> DataFrame:
    """Add ``arrival``: which of ``parts`` equal offset ranges of its partition a record falls in.

    Records arrive in offset order within a topic partition, so part ``i``
    holds what a consumer would have seen in the ``i``-th stretch of the log.
    The offset bounds are one row per topic partition.
    """
    bounds = raw.groupBy("topic", "partition").agg(F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    j = raw.join(bounds, ["topic", "partition"])
    part = F.floor((F.col("offset") - F.col("lo")) * F.lit(parts) / (F.col("hi") - F.col("lo") + 1))
    return j.withColumn("arrival", part.cast("int")).drop("lo", "hi")


def replay(raw: DataFrame, folder: str, parts: int, after_each: Callable[[int], None]) -> None:
    """Append the records to ``folder`` part by part, calling ``after_each(i)`` once part ``i`` landed.

    Between parts the caller runs its stream, which so sees the topic grow as
    it would live.  Each part is read from ``raw`` and written once.
    """
    arriving = arrival_part(raw, parts)
    for i in range(parts):
        arriving.filter(F.col("arrival") == i).select(*raw.columns).write.mode("append").parquet(folder)
        after_each(i)
