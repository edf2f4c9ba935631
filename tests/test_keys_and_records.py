"""Record keys, encoding round trips, compaction and re-keying."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F
from ledgerstream.operators.records import (compact_topic, decode_records, encode_records, quarantined,
                                            rekey)
from ledgerstream.schemas import ACCOUNT, TRANSACTION
from ledgerstream.sources.landed import read_landed
from tests.landing import account, land, posting, record

EXTREMES = [-(2 ** 63), -1, 0, 1, 255, 256, 2 ** 63 - 1, 1234567890123456789]


def test_encode_then_decode_gives_the_rows_back(spark, tmp_path):
    rows = [record("account_records", account(i, ~i, b), n, n) for n, (i, b) in
            enumerate(zip(EXTREMES, [0.1, -9.835999999996508, 1e300, 3.0, -0.0, 1653.7235638822203, 5e-324, 7.25]))]
    folder = land(spark, str(tmp_path), {"account_records": rows})
    decoded = decode_records(read_landed(spark, folder, "account_records"), ACCOUNT)
    enc = encode_records(decoded, ["id", "userId", "balance"], "id", "long")
    envelope = enc.select("key", F.col("value").cast("binary").alias("value"), "partition", "offset", "timestamp")
    again = decode_records(envelope.withColumn("topic", F.lit("t")), ACCOUNT)
    a = sorted(tuple(r) for r in decoded.select("id", "userId", "balance").collect())
    b = sorted(tuple(r) for r in again.select("id", "userId", "balance").collect())
    assert a == b and len(a) == len(EXTREMES)
    for r in enc.collect():
        assert int.from_bytes(bytes(r["key"]), "big", signed=True) == json.loads(r["value"])["id"]


def test_compaction_keeps_newest_per_key_and_drops_tombstoned_keys(spark, tmp_path):
    # Records made up for the test, one of them deliberately broken.
    t = "account_records"
    rows = [
        record(t, account(1, 1, 1.0), 10, 1, key=1),
        record(t, account(1, 1, 2.0), 11, 2, key=1),
        record(t, account(2, 1, 1.0), 12, 3, key=2),
        record(t, None, 13, 4, key=2),                       # tombstone: key 2 vanishes
        record(t, "{broken", 14, 5, key=3, raw=True),        # newest payload kept even if broken
        record(t, account(4, 1, 1.0), 15, 6, key=None),      # no key: dropped
        record(t, account(1, 1, 5.0), 3, 7, partition=1, key=1),
    ]
    folder = land(spark, str(tmp_path), {t: rows + rows[:2]})
    got = {(r["partition"], int.from_bytes(bytes(r["key"]), "big")): r["offset"]
           for r in compact_topic(read_landed(spark, folder, t)).collect()}
    assert got == {(0, 1): 11, (0, 3): 14, (1, 1): 3}


def test_rekey_and_quarantine_split_the_records(spark, tmp_path):
    # Postings made up for the test, with a deliberately broken payload and a tombstone.
    t = "transaction_records"
    rows = [
        record(t, posting(1, 77, 5.0, "Insertion"), 1, 1, key=1),
        record(t, posting(2, -5, 5.0, "Transfer"), 2, 2, key=2),
        record(t, '{"transactionId":3,"accountId":77,"value":NaN,"transactionType":"Insertion"}', 3, 3, raw=True),
        record(t, None, 4, 4, key=4),
    ]
    folder = land(spark, str(tmp_path), {t: rows + rows})
    raw = read_landed(spark, folder, t)
    re = {r["offset"]: int.from_bytes(bytes(r["key"]), "big", signed=True) for r in rekey(raw, TRANSACTION, "accountId").collect()}
    assert re == {1: 77, 2: -5}
    q = {r["offset"]: r["reason"] for r in quarantined(raw, TRANSACTION, known_types_only=True).collect()}
    assert set(q) == {2, 3, 4} and q[4] == "tombstone"


def test_decode_fails_on_invalid_by_default(spark, tmp_path):
    # A deliberately broken payload, made up for the test.
    folder = land(spark, str(tmp_path), {"account_records": [record("account_records", "{bad", 1, 1, raw=True)]})
    with pytest.raises(Exception, match="invalid account"):
        decode_records(read_landed(spark, folder, "account_records"), ACCOUNT).collect()
