"""Intermediate tables and arrow batches shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.session import run_folder


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    Cuts the lineage, so a lost executor costs a re-read and not a re-run of
    what came before. Reading back also forgets how the rows were partitioned,
    which leaves adaptive execution free to split hot keys in later joins.
    """
    path = run_folder(df.sparkSession, name) + "/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(batches: Iterator[pd.DataFrame], column: str, max_chars: int = 4_000_000) -> Iterator[pd.DataFrame]:
    """Cut arrow batches so that the texts of a piece hold about ``max_chars`` characters."""
    for batch in batches:
        if not len(batch):
            continue
        size = batch[column].str.len().fillna(0).cumsum() // max_chars
        for _, part in batch.groupby(size.to_numpy(), sort=True):
            yield part


def text_key(text: Column) -> Column:
    """A 16-byte key of a text; null counts as the empty text."""
    return F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))


def unused_name(df: DataFrame, name: str) -> str:
    """``name`` with as many underscores before it as make it differ from all columns of ``df``, in any case."""
    taken = {c.lower() for c in df.columns}
    while name in taken:
        name = f"_{name}"
    return name
