"""Strict payload decoding: the JSON rules of the fixed record schemas."""

from __future__ import annotations

import json

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerstream.functions.payload import decode_columns
from ledgerstream.schemas import ACCOUNT, ORIGINAL_USER, SPEC_BY_TABLE, TRANSACTION

# Payloads made up for the tests, many of them deliberately broken.
ACCOUNT_CASES = [
    ('{"id":1,"userId":2,"balance":3}', (1, 2, 3.0)),
    ('{"id":1,"userId":2,"balance":3.5,"x":0}', (1, 2, 3.5)),
    ('{"balance":-1.5E+2,"userId":2,"id":1}', (1, 2, -150.0)),
    ('  {"id":1,\n "userId":2, "balance":0.1}\n', (1, 2, 0.1)),
    ('{"id":-9223372036854775808,"userId":9223372036854775807,"balance":1}',
     (-9223372036854775808, 9223372036854775807, 1.0)),
    ('{"id":1,"userId":2}', None),
    ('{"id":1,"userId":2,"balance":null}', None),
    ('{"ID":1,"userId":2,"balance":3}', None),
    ('{"id":"1","userId":2,"balance":3}', None),
    ('{"id":1,"userId":2,"balance":"3"}', None),
    ('{"id":1.0,"userId":2,"balance":3}', None),
    ('{"id":9223372036854775808,"userId":2,"balance":3}', None),
    ('{"id":1,"userId":2,"balance":NaN}', None),
    ('{"id":1,"userId":2,"balance":1e999}', None),
    ("{'id':1,'userId':2,'balance':3}", None),
    ('{"id":1,"userId":2,"balance":3}{"id":2}', None),
    ('{"id":1,"userId":2,"balance":3} x', None),
    ('{"id":1,"userId":2,"balance":3},', None),
    ('{"id":1,"userId":2,"balance":3,}', None),
    ('[{"id":1,"userId":2,"balance":3}]', None),
    ('{bad', None),
    ('[1]', None),
    ('5', None),
    ('{}', None),
    ('', None),
    (None, None),
]


def _decode(spark, spec, values):
    df = spark.createDataFrame([(None if v is None else v.encode("utf-8") if isinstance(v, str) else v,)
                                for v in values], "value binary")
    cols, reason = decode_columns(F.col("value"), spec)
    return [(None if r["reason"] else tuple(r[n] for n in spec.names), r["reason"])
            for r in df.select(*cols, reason.alias("reason")).collect()]


def test_account_payload_rules(spark):
    got = _decode(spark, ACCOUNT, [v for v, _ in ACCOUNT_CASES])
    for (payload, expected), (row, reason) in zip(ACCOUNT_CASES, got):
        assert row == expected, (payload, row, reason)
        assert (reason is None) == (expected is not None)


def test_tombstone_reason(spark):
    (_, reason), = _decode(spark, ACCOUNT, [None])
    assert reason == "tombstone"


def test_user_strings_and_ints(spark):
    # An invented profile, then deliberately broken variants of it.
    good = {"id": 7, "name": "Zoë", "surname": "O'Neil", "address": " 1, Rua, S̃ao\nPaulo ", "age": 2147483647,
            "country": "São Tomé"}
    cases = [
        (json.dumps(good), True),
        (json.dumps({**good, "email_opt_in": True}), True),
        (json.dumps({**good, "age": 2147483648}), False),
        (json.dumps({**good, "age": 30.5}), False),
        (json.dumps({**good, "name": 12}), False),
        (json.dumps({**good, "country": None}), False),
        ('{"id":7,"name":"a","surname":"b","address":"c","age":1,"Country":"d"}', False),
    ]
    got = _decode(spark, ORIGINAL_USER, [c for c, _ in cases])
    for (payload, ok), (row, reason) in zip(cases, got):
        assert (row is not None) == ok, (payload, reason)
    row = got[0][0]
    # Strings come back exactly: blanks, line breaks and decomposed Unicode untouched.
    assert row == (7, "Zoë", "O'Neil", " 1, Rua, S̃ao\nPaulo ", 2147483647, "São Tomé")


def test_invalid_utf8_is_rejected(spark):
    # Deliberately corrupted bytes, made up for the test.
    (row, reason), = _decode(spark, TRANSACTION, [b'{"transactionId":1,"accountId":2,"value":3,'
                                                  b'"transactionType":"\xff"}'])
    assert row is None and reason == "malformed"


def _python_strict(value: bytes | None, spec):
    """Plain-Python statement of the validity rule, record by record."""
    if value is None:
        return None
    try:
        def no_constants(name):
            raise ValueError(name)
        obj = json.loads(value.decode("utf-8"), parse_constant=no_constants)
    except ValueError:
        return None
    if not isinstance(obj, dict):
        return None
    out = []
    for f in spec.fields:
        x = obj.get(f.name)
        if f.kind == "string":
            if not isinstance(x, str):
                return None
        elif f.kind in ("long", "int"):
            bits = 63 if f.kind == "long" else 31
            if isinstance(x, bool) or not isinstance(x, int) or not -(2 ** bits) <= x < 2 ** bits:
                return None
        else:
            if isinstance(x, bool) or not isinstance(x, (int, float)):
                return None
            x = float(x)
            if x != x or x in (float("inf"), float("-inf")):
                return None
        out.append(x)
    return tuple(out)


@pytest.mark.parametrize("table", sorted(SPEC_BY_TABLE))
def test_decoder_matches_python_on_dirty_tables(spark, data_dir, table):
    spec = SPEC_BY_TABLE[table]
    path = f"{data_dir}/odd/{table}.parquet"
    df = spark.read.parquet(path)
    cols, reason = decode_columns(F.col("value"), spec)
    got = {(r["partition"], r["offset"]): (None if r["reason"] else tuple(r[n] for n in spec.names))
           for r in df.select("partition", "offset", *cols, reason.alias("reason")).collect()}
    rows = pq.read_table(path).to_pylist()
    bad = [r["value"] for r in rows if _python_strict(r["value"], spec) != got[(r["partition"], r["offset"])]]
    assert not bad, bad[:3]
    assert any(v is None for v in got.values()) and any(v is not None for v in got.values())
