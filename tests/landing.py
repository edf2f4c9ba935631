"""Build small landed topic tables from hand-written records for tests."""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from ledgerstream.schemas import ENVELOPE, TOPICS

EPOCH = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def at(seconds: float) -> dt.datetime:
    """A producer time ``seconds`` after the start of the test period."""
    return EPOCH + dt.timedelta(seconds=seconds)


def key_bytes(i: int | None) -> bytes | None:
    return None if i is None else i.to_bytes(8, "big", signed=True)


def record(table: str, payload, offset: int, seconds: float, partition: int = 0, key: int | None = None,
           raw: bool = False) -> tuple:
    """One envelope row; ``payload`` is a dict (sent as JSON) or, with ``raw``, the exact text."""
    if payload is None:
        value = None
    elif raw:
        value = payload.encode("utf-8") if isinstance(payload, str) else payload
    else:
        value = json.dumps(payload).encode("utf-8")
    return (key_bytes(key), value, TOPICS[table], partition, offset, at(seconds), 0)


def land(spark, root: str, tables: dict[str, list[tuple]]) -> str:
    """Write each table's rows as ``<root>/<table>.parquet``; every topic gets a table, maybe empty."""
    folder = os.path.join(root, uuid.uuid4().hex)
    for table in TOPICS:
        rows = tables.get(table, [])
        spark.createDataFrame(rows, ENVELOPE).coalesce(1).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def account(id_: int, user: int, balance: float) -> dict:
    return {"id": id_, "userId": user, "balance": balance}


def posting(tid: int, acc: int, value: float, kind: str) -> dict:
    return {"transactionId": tid, "accountId": acc, "value": value, "transactionType": kind}


def user(id_: int, country: str = "Norway", address: str = "1, Main Street, Oslo, Norway") -> dict:
    # Invented profile for the tests.
    return {"id": id_, "name": "Ana", "surname": "Berg", "address": address, "age": 40, "country": country}

