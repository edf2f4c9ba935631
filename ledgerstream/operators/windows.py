"""Event time, tumbling windows and time slices."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_event_time(df: DataFrame, column: str = "timestamp", delay: str = "10 seconds") -> DataFrame:
    """Use ``column`` as event time and declare how late rows may arrive (a watermark)."""
    return df.withColumn(column, F.col(column).cast("timestamp")).withWatermark(column, delay)


def tumble(df: DataFrame, duration: str, time: str | None = "timestamp", name: str = "window") -> DataFrame:
    """Assign every row to a fixed, epoch-aligned window ``[start, end)``.

    ``time=None`` uses processing time (the moment the row is processed).
    """
    t: Column = F.current_timestamp() if time is None else F.col(time)
    return df.withColumn(name, F.window(t, duration))


def batch_within(df: DataFrame, duration: str, by: list[str], item: Column,
                 time: str = "timestamp") -> DataFrame:
    """Rows of each time slice and group as one list, with window bounds.

    ``by`` keeps one slice of a busy stream from becoming one huge row.
    """
    return (df.groupBy(*by, F.window(time, duration).alias("window"))
            .agg(F.collect_list(item).alias("items"), F.count(F.lit(1)).alias("n")))
