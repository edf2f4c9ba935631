"""Exact laws for the jobs whose result plain SQL does not state: round trips and partitions."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from ledgerstream.plans import inputs, ledger


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/odd"


def test_flattened_entities_are_the_ledger_rows(spark, folder):
    ent = ledger.user_entities(spark, folder)
    flat = (ent.select(F.col("id").alias("userId"), "address", F.explode("accounts").alias("a"))
            .select("userId", "address", F.col("a.id").alias("accountId"), F.col("a.balance").alias("balance"),
                    F.explode("a.transactions").alias("t"))
            .select("userId", "address", "accountId", "balance", "t.transactionId", "t.value", "t.transactionType"))
    rows = ledger.ledger_rows(spark, folder).select("userId", "address", "accountId", "balance", "transactionId",
                                                   "value", "transactionType")
    assert sorted(map(tuple, flat.collect())) == sorted(map(tuple, rows.collect()))
    for r in ent.collect():
        ids = [a["id"] for a in r["accounts"]]
        assert ids == sorted(ids)
        for a in r["accounts"]:
            keys = [(t["transactionId"], t["value"], t["transactionType"]) for t in a["transactions"]]
            assert keys == sorted(keys)


def test_flattened_lists_are_the_postings(spark, folder):
    lists = ledger.account_transaction_lists(spark, folder).collect()
    got = sorted((r["accountId"], t["transactionId"], t["value"], t["transactionType"])
                 for r in lists for t in r["transactions"])
    exp = sorted((r["accountId"], r["transactionId"], r["value"], r["transactionType"])
                 for r in inputs.postings(spark, folder).collect())
    assert got == exp
    assert all(r["postings"] == len(r["transactions"]) for r in lists)


def _envelope(df):
    return df.select("key", F.col("value").cast("binary").alias("value"), F.lit("t").alias("topic"),
                     F.lit(0).alias("partition"), F.monotonically_increasing_id().alias("offset"),
                     F.current_timestamp().alias("timestamp"))
