"""Publishing entities, merging profile history and the streamed statistics table."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from ledgerstream.plans import inputs, ledger, streams
from ledgerstream.streaming.sinks import UpsertTable
from tests.landing import account, land, posting, record, user


def test_profile_history_merge_equals_history_of_all(spark, data_dir):
    folder = f"{data_dir}/odd"
    users = inputs.users(spark, folder)
    first = users.filter(F.col("timestamp") < "2026-05-14")
    later = users.filter(F.col("timestamp") >= "2026-05-14")
    merged = ledger.merge_profile_history(ledger.profile_versions(first), later)
    full = ledger.user_profile_history(spark, folder)
    assert sorted(map(tuple, merged.collect())) == sorted(map(tuple, full.collect()))


def _entity_ledger(spark, tmp_path, owner):
    return land(spark, str(tmp_path), {
        "user_records": [record("user_records", user(u), u, 0) for u in (1, 2)],
        "account_records": [record("account_records", account(7, 1, 5.0), 0, 1), record("account_records", account(7, owner, 5.0), 1, 2)],
        "transaction_records": [record("transaction_records", posting(1, 7, 5.0, "Insertion"), 0, 3)]})


def test_a_published_entity_goes_with_its_last_account(spark, tmp_path):
    table = str(tmp_path / "entities")
    first = ledger.publish_user_entities(spark, _entity_ledger(spark, tmp_path, 1), table)
    assert [json.loads(r["value"])["id"] for r in first.collect()] == [1]
    again = ledger.publish_user_entities(spark, _entity_ledger(spark, tmp_path, 2), table)
    assert [json.loads(r["value"])["id"] for r in again.collect()] == [2]


def test_kept_history_takes_in_new_records_only(spark, tmp_path, data_dir):
    history = str(tmp_path / "history")
    ledger.keep_profile_history(spark, f"{data_dir}/sf0.001", history)
    again = ledger.keep_profile_history(spark, f"{data_dir}/sf0.001", history)
    full = ledger.user_profile_history(spark, f"{data_dir}/sf0.001")
    assert sorted(map(tuple, again.select(*full.columns).collect())) == sorted(map(tuple, full.collect()))


def test_statistics_resume_and_drop_emptied_groups(spark, tmp_path):
    work, topics = str(tmp_path / "job"), str(tmp_path / "topics")

    def catch_up(rows):
        folder = land(spark, str(tmp_path / "new"), rows)
        for table in ("user_records", "account_records", "transaction_records"):
            spark.read.parquet(f"{folder}/{table}.parquet").write.mode("append").parquet(f"{topics}/{table}.parquet")
        return {(r["key"], r["value"]) for r in streams.country_statistics_stream(spark, topics, work).collect()}

    assert catch_up({"user_records": [record("user_records", user(1), 0, 0)], "account_records": [record("account_records", account(7, 1, 5.0), 0, 1)],
                     "transaction_records": [record("transaction_records", posting(1, 7, 4.0, "Insertion"), 0, 3)]}) == {("Norway:Insertion", 4.0)}
    # The only customer moves; no posting arrives.
    assert catch_up({"user_records": [record("user_records", user(1, "Peru"), 1, 9)]}) == {("Peru:Insertion", 4.0)}
    assert catch_up({"transaction_records": [record("transaction_records", posting(2, 7, 8.0, "Insertion"), 1, 12)]}) == {("Peru:Insertion", 6.0)}


def test_a_compacted_table_reads_the_same(spark, tmp_path):
    table = UpsertTable(str(tmp_path / "table"), ["k"])
    for batch, rows in enumerate([[(1, "a"), (2, "b")], [(2, "c")], [(3, "d")]]):
        table.write_batch(spark.createDataFrame(rows, "k int, v string"), batch)
        table.compact(spark)
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "a"), (2, "c"), (3, "d")]
    assert spark.read.parquet(*[folders[0] for folders in table.merged_parts(spark, 2).values()]).count() == 3
    table.write_batch(spark.createDataFrame([(1, "e")], "k int, v string"), 3)
    assert sorted(map(tuple, table.read(spark).collect())) == [(1, "e"), (2, "c"), (3, "d")]


def test_pages_hold_the_whole_lists(spark, data_dir):
    folder = f"{data_dir}/odd"
    pages = ledger.account_transaction_pages(spark, folder).groupBy("accountId").agg(
        F.sort_array(F.flatten(F.collect_list("transactions"))).alias("transactions"))
    lists = ledger.account_transaction_lists(spark, folder).select("accountId", "transactions")
    assert sorted(map(tuple, pages.collect())) == sorted(map(tuple, lists.collect()))


def test_streamed_statistics_equal_batch(spark, data_dir):
    folder = f"{data_dir}/odd"
    got = {(r["country"], r["transactionType"]): round(r["value"], 6)
           for r in streams.country_statistics_stream(spark, folder).collect()}
    exp = {(r["country"], r["transactionType"]): round(r["value"], 6)
           for r in ledger.country_statistics(spark, folder).collect()}
    assert got == exp
