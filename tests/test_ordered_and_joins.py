"""Sliced running aggregates and time-bounded joins against brute force, with boundary rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerstream.operators import ledger
from ledgerstream.operators.joins import asof_join, interval_join, window_join
from ledgerstream.operators.ordered import previous_row, running_aggregates, time_slice

T0 = dt.datetime(2026, 5, 1, tzinfo=dt.timezone.utc)


def _events(n: int, keys: int, seed: int):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        # One hot key holds about a third of the rows.
        k = 0 if rnd.random() < 0.33 else rnd.randrange(1, keys)
        ms = rnd.randrange(0, 3 * 3_600_000)
        rows.append((k, T0 + dt.timedelta(milliseconds=ms), rnd.randrange(2), i, round(rnd.uniform(-50, 50), 2)))
    # Ties on time, split by partition and offset.
    rows.append((0, T0, 1, n, 1.0))
    rows.append((0, T0, 0, n + 1, 2.0))
    return rows


SCHEMA = "k long, ts timestamp, p int, o long, v double"


def test_running_aggregates_equal_plain_prefix(spark):
    rows = _events(600, 7, 1)
    df = spark.createDataFrame(rows, SCHEMA)
    got = running_aggregates(df, ["k"], ["ts", "p", "o"], time_slice("ts", 600_000),
                             {"s": ("v", "sum"), "n": (F.lit(1), "count"), "m": ("v", "max")})
    got = {r["o"]: (round(r["s"], 6), r["n"], r["m"]) for r in got.collect()}
    exp = {}
    for k in {r[0] for r in rows}:
        acc, n, m = 0.0, 0, None
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3])):
            acc += r[4]
            n += 1
            m = r[4] if m is None else max(m, r[4])
            exp[r[3]] = (round(acc, 6), n, m)
    assert got == exp


def test_previous_row_is_a_lag(spark):
    rows = _events(300, 5, 2)
    df = spark.createDataFrame(rows, SCHEMA)
    got = {r["o"]: r["prev"] for r in previous_row(df, ["k"], ["ts", "p", "o"], time_slice("ts", 300_000), "v",
                                                   "prev").collect()}
    exp = {}
    for k in {r[0] for r in rows}:
        prev = None
        for r in sorted((r for r in rows if r[0] == k), key=lambda r: (r[1], r[2], r[3])):
            exp[r[3]] = prev
            prev = r[4]
    assert got == exp


def test_asof_join_takes_newest_change_at_or_before(spark):
    ev = _events(400, 4, 3)
    ch = _events(60, 4, 4)
    events = spark.createDataFrame(ev, "accountId long, timestamp timestamp, partition int, offset long, signed double")
    changes = spark.createDataFrame(ch, "id long, timestamp timestamp, partition int, offset long, balance double")
    got = {r["offset"]: r["stated_balance"]
           for r in asof_join(events, changes, "accountId", "id", ["balance"], slice_ms=900_000).collect()}
    exp = {}
    for e in ev:
        cands = [c for c in ch if c[0] == e[0] and c[1] <= e[1]]
        if cands:
            exp[e[3]] = max(cands, key=lambda c: (c[1], c[2], c[3]))[4]
    assert got == exp


def test_interval_join_includes_both_ends(spark):
    left = spark.createDataFrame([(1, T0, "a"), (2, T0, "b")], "k long, lt timestamp, l string")
    offsets = [-30_001, -30_000, -1, 0, 29_999, 30_000, 30_001, 90_000]
    right = spark.createDataFrame([(1, T0 + dt.timedelta(milliseconds=d), d) for d in offsets] +
                                  [(3, T0, 0)], "rk long, rt timestamp, d long")
    got = sorted(r["d"] for r in interval_join(left, right, "k", "rk", "lt", "rt", -30_000, 30_000).collect())
    assert got == [-30_000, -1, 0, 29_999, 30_000]


def test_window_join_splits_at_window_end(spark):
    a = spark.createDataFrame([(1, T0 + dt.timedelta(milliseconds=29_999))], "id long, at timestamp")
    t = spark.createDataFrame([(1, T0 + dt.timedelta(milliseconds=ms)) for ms in (0, 29_999, 30_000)],
                              "accountId long, tt timestamp")
    got = window_join(a, t, "id", "accountId", 30_000, "at", "tt").collect()
    assert len(got) == 2 and len({r["window_start"] for r in got}) == 1
    assert {r["tt"].second for r in got} == {0, 29}


def test_window_theta_join_pairs_any_predicate_within_a_window(spark):
    from ledgerstream.operators.joins import window_theta_join
    left = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=s), v) for s, v in ((1, 5), (2, 50), (31, 5))],
                                 "a long, lt timestamp, lv long")
    right = spark.createDataFrame([(2, T0 + dt.timedelta(seconds=s), v) for s, v in ((3, 10), (29, 1), (32, 10))],
                                  "b long, rt timestamp, rv long")
    got = sorted((r["lv"], r["rv"]) for r in window_theta_join(left, right, F.col("rv") > F.col("lv"), 30_000,
                                                                "lt", "rt").collect())
    assert got == [(5, 10), (5, 10)]


def test_tumble_and_batch_within(spark):
    from ledgerstream.operators.windows import batch_within, tumble
    df = spark.createDataFrame([(1, T0 + dt.timedelta(seconds=s), s) for s in (0, 29, 30, 59, 60)],
                               "k long, timestamp timestamp, s long")
    starts = sorted(r["window"]["start"].second for r in tumble(df, "30 seconds").collect())
    assert starts == [0, 0, 0, 30, 30]
    lists = sorted(sorted(r["items"]) for r in batch_within(df, "30 seconds", ["k"], F.col("s")).collect())
    assert lists == [[0, 29], [30, 59], [60]]


def test_reduce_pairs_gives_one_report_per_statement(spark):
    from ledgerstream.operators.ledger import reduce_pairs
    pairs = spark.createDataFrame([
        (0, 1, 10, 100, 70.0, 100.0), (0, 1, 10, 100, 70.0, -30.0),
        (0, 2, 10, 100, 71.0, 100.0), (0, 2, 10, 100, 71.0, -30.0),
        (1, 5, 11, 100, -20.0, -20.0),
    ], "account_partition int, account_offset long, accountId long, userId long, balance double, signed double")
    got = sorted(tuple(r) for r in reduce_pairs(pairs).collect())
    assert got == [(100, 10, 70.0, 70.0, True), (100, 10, 71.0, 70.0, False), (100, 11, -20.0, -20.0, True)]


def test_overdrafts_count_landing_copies_once_and_number_only_overdrawn_postings(spark, monkeypatch):
    rows = [(7, T0 + dt.timedelta(hours=h), 0, h, amount) for h, amount in enumerate([5.0, -6.0, -1.0, 4.0, 1.0, 1.0])]
    signed = spark.createDataFrame(rows + rows[:3], "accountId long, timestamp timestamp, partition int, offset long, signed double")
    running = ledger.running_balances(signed, copies=True)
    assert [r.runningBalance for r in running.orderBy("offset").collect()] == [5.0, -1.0, -2.0, 2.0, 3.0, 4.0]
    numbered = []
    plain = ledger.running_aggregate
    monkeypatch.setattr(ledger, "running_aggregate", lambda df, *rest: numbered.append(df.count()) or plain(df, *rest))
    assert [(r.offset, r.postings, r.lowestBalance) for r in ledger.overdraft_periods(running).collect()] == [(1, 2, -2.0)]
    assert numbered == [3]
