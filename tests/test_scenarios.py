"""Generated small ledgers, checked against plain Python.

Everything here is invented for the tests: a fixed seed draws 1-10 users,
1-10 accounts per user and 1-10 postings per account, with unique ids.
"""

from __future__ import annotations

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from ledgerstream.operators.joins import theta_join
from ledgerstream.plans import ledger
from tests.landing import account, land, posting, record, user

COUNTRIES = ["Norway", "Japan", "Côte d'Ivoire", "Peru", "Iceland", "Portugal"]


def _scenario(seed: int, correct: bool):
    rnd = random.Random(seed)
    ids = rnd.sample(range(-10 ** 15, 10 ** 15), 2000)
    users, accounts, postings, expected = [], [], [], {}
    for _ in range(rnd.randint(1, 10)):
        uid = ids.pop()
        country = rnd.choice(COUNTRIES)
        users.append((uid, country))
        for _ in range(rnd.randint(1, 10)):
            aid = ids.pop()
            net = 0.0
            for _ in range(rnd.randint(1, 10)):
                value = rnd.uniform(10, 2000)
                kind = rnd.choice(["Insertion", "Withdrawal"])
                net += value if kind == "Insertion" else -value
                postings.append((ids.pop(), aid, value, kind, country))
            balance = net if correct else net + rnd.choice([-1, 1]) * rnd.uniform(1, 5000)
            accounts.append((aid, uid, balance))
            expected[aid] = (uid, balance, net)
    return users, accounts, postings, expected


def _land(spark, tmp_path, users, accounts, postings):
    u = [record("user_records", user(uid, country, f"1, Main Street, Town, {country}"), n, n)
         for n, (uid, country) in enumerate(users)]
    a = [record("account_records", account(aid, uid, b), n, 1000 + n) for n, (aid, uid, b) in enumerate(accounts)]
    t = [record("transaction_records", posting(tid, aid, v, k), n, 2000 + n)
         for n, (tid, aid, v, k, _) in enumerate(postings)]
    return land(spark, str(tmp_path), {"user_records": u, "account_records": a, "transaction_records": t})


def test_statistics_and_users_on_a_generated_ledger(spark, tmp_path):
    users, accounts, postings, _ = _scenario(13, True)
    folder = _land(spark, tmp_path, users, accounts, postings)
    sums = defaultdict(lambda: [0.0, 0])
    for _, _, value, kind, country in postings:
        sums[(country, kind)][0] += value
        sums[(country, kind)][1] += 1
    got = {(r["country"], r["transactionType"]): r["value"]
           for r in ledger.country_statistics(spark, folder).collect()}
    assert got.keys() == sums.keys()
    for key, (total, n) in sums.items():
        assert got[key] == pytest.approx(total / n, rel=1e-12)
    projected = sorted((r["id"], r["country"]) for r in ledger.project_users(spark, folder).collect())
    assert projected == sorted(users)


@pytest.mark.parametrize("left,right,expected", [
    (range(0, 10), range(0, 10), [(i, i) for i in range(10)]),
    (range(0, 10), range(300, 310), []),
    (range(40, 60), range(50, 70), [(i, i) for i in range(50, 60)]),
])
def test_theta_join_self_disjoint_and_partial(spark, left, right, expected):
    lf = spark.createDataFrame([(i,) for i in left], "a long")
    rf = spark.createDataFrame([(i,) for i in right], "b long")
    got = sorted(tuple(r) for r in theta_join(lf, rf, F.col("a") == F.col("b")).collect())
    assert got == expected
