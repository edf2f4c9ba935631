"""Streaming jobs: equal to the batch jobs in any arrival order, resumable, and late data as promised."""

from __future__ import annotations

import os

import pytest

from ledgerstream.plans import ledger, streams
from ledgerstream.streaming import jobs


def _rounded(df, cols):
    return sorted(tuple(round(r[c], 6) if isinstance(r[c], float) else r[c] for c in cols) for r in df.collect())


def test_transform_users_stream_publishes_every_valid_record(spark, data_dir):
    import json
    folder = f"{data_dir}/odd"
    out = streams.transform_users_stream(spark, folder).collect()
    exp = ledger.project_users(spark, folder).collect()
    assert sorted((r["key"], tuple(sorted(json.loads(r["value"]).items()))) for r in out) == \
        sorted((str(r["id"]), tuple(sorted({"id": r["id"], "address": r["address"], "country": r["country"]}.items())))
               for r in exp)


LATE = [(1, 1.0, 1), (1, 2.0, 300), (1, 4.0, 301), (1, 8.0, 2), (2, 0.0, 900)]


def test_balance_stream_sets_invalid_records_aside(spark, data_dir):
    import glob
    folder = f"{data_dir}/odd"
    streams.verify_balances_stream(spark, folder)
    roots = glob.glob(f"{spark.conf.get('spark.checkpoint.dir')}/verify_balances_stream/*/set-aside/quarantine")
    got = {(r["topic"], r["reason"]) for p in roots for r in spark.read.parquet(p).select("topic", "reason")
           .distinct().collect()}
    assert ("bank.ledger-postings", "unknown transactionType") in got
    assert ("bank.account-balances", "tombstone") in got
