"""Streaming ledger jobs.

Each job reads topics as streams from their first record, removes landing
copies (a record id seen before is dropped), decodes with the fixed schema
and sets invalid records aside without stopping.  Results go to folders
through idempotent per-batch writes; every query is named and checkpointed,
so a stopped job resumes where it left off without losing or repeating
output.  ``run`` drives a query to the end of the available input.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerstream.functions.keys import decimal_key
from ledgerstream.operators.records import (RECORD_ID, classify_records, decode_records, signed_transactions,
                                            unusable_records)
from ledgerstream.schemas import ACCOUNT, ORIGINAL_USER, SPEC_BY_TABLE, TRANSACTION, RecordSpec
from ledgerstream.operators.windows import tumble, with_event_time
from ledgerstream.streaming.sinks import UpsertTable, append_batch


@dataclass(frozen=True)
class StreamPaths:
    """Where one streaming job keeps its checkpoint, its output and its quarantine."""
    root: str

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def output(self) -> str:
        return f"{self.root}/output"

    @property
    def quarantine(self) -> str:
        return f"{self.root}/quarantine"


def run(query: StreamingQuery) -> StreamingQuery:
    """Wait until a query started with an available-now trigger has processed all input."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def run_all(queries: list[StreamingQuery]) -> list[StreamingQuery]:
    """Wait for several queries that were started together; if one fails, the others are stopped."""
    try:
        for q in queries:
            run(q)
    finally:
        for q in queries:
            if q.isActive:
                q.stop()
    return queries


def decoded_stream(raw: DataFrame, spec: RecordSpec) -> DataFrame:
    """Valid records of a topic stream, each record id once (the state holds the ids seen)."""
    return decode_records(raw.dropDuplicates(RECORD_ID), spec, on_error="drop", distinct=False)


def decoded_repeatedly(raw: DataFrame, spec: RecordSpec) -> DataFrame:
    """Valid records of a topic stream, landing copies included.

    For results that a copy cannot change, such as the newest or first record
    of an id: they need no memory of the record ids seen.
    """
    return decode_records(raw, spec, on_error="drop", distinct=False)


def transform_users(raw: DataFrame, paths: StreamPaths, name: str = "transform_users") -> StreamingQuery:
    """Profiles reduced to (id, address, country), published keyed by the decimal user id.

    Each micro-batch writes its valid records to the output folder and its
    invalid ones, unchanged, to the quarantine folder.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        c = classify_records(batch, ORIGINAL_USER).persist()
        try:
            ok = c.filter(F.col("reason").isNull())
            out = ok.select(decimal_key(F.col("rec.id")).alias("key"),
                            F.to_json(F.struct(F.col("rec.id").alias("id"), F.col("rec.address").alias("address"),
                                               F.col("rec.country").alias("country"))).alias("value"))
            append_batch(paths.output)(out, batch_id)
            bad = c.filter(F.col("reason").isNotNull()).select(
                "topic", "partition", "offset", "timestamp", "key", "value", "reason")
            append_batch(paths.quarantine)(bad, batch_id)
        finally:
            c.unpersist()
    return (raw.dropDuplicates(RECORD_ID).writeStream.queryName(name)
            .option("checkpointLocation", paths.checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def balance_changelog(raw_transactions: DataFrame, paths: StreamPaths,
                      name: str = "balance_changelog") -> StreamingQuery:
    """Signed posting balance per account, upserted after each micro-batch.

    An unwindowed aggregate in update mode: late postings always count and
    the state is one row per account.
    """
    post = signed_transactions(decoded_stream(raw_transactions, TRANSACTION), "drop")
    bal = post.groupBy("accountId").agg(F.sum("signed").alias("balance"))
    return (bal.writeStream.queryName(name).outputMode("update")
            .option("checkpointLocation", paths.checkpoint)
            .foreachBatch(UpsertTable(paths.output, ["accountId"])).trigger(availableNow=True).start())


def account_books(raw_accounts: DataFrame, raw_transactions: DataFrame, **totals: Column) -> DataFrame:
    """A stream of accounts with their newest statement ``stmt``, signed sum ``net`` and number ``n`` of postings.

    ``totals`` are further aggregates over ``value`` and ``transactionType`` of the postings.

    A stream-stream join cannot feed an unwindowed aggregate, so both topics
    are merged into one stream keyed by account and aggregated once: the
    newest statement by (timestamp, partition, offset) and the signed sum.
    The state is one row per account and the final rows do not depend on
    arrival order; those along the way are provisional.
    """
    acc = decoded_repeatedly(raw_accounts, ACCOUNT)
    post = signed_transactions(decoded_stream(raw_transactions, TRANSACTION), "drop")
    stmt = F.struct("timestamp", "partition", "offset", "userId", "balance")
    a = acc.select(F.col("id").alias("accountId"), stmt.alias("stmt"),
                   F.lit(None).cast("double").alias("signed"), F.lit(0).alias("n"))
    p = post.select("accountId", F.lit(None).cast(a.schema["stmt"].dataType).alias("stmt"),
                    "signed", F.lit(1).alias("n"), "value", "transactionType")
    return a.unionByName(p, allowMissingColumns=True).groupBy("accountId").agg(
        F.max("stmt").alias("stmt"), F.sum("signed").alias("net"), F.sum("n").alias("n"), *[c.alias(name) for name, c in totals.items()])


def reports_of(books: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """The balance reports, keyed by account, of ``account_books`` with a statement and a posting."""
    return books.filter(F.col("stmt").isNotNull() & (F.col("n") > 0)).select(
        F.col("accountId").cast("string").alias("key"), F.col("stmt.userId").alias("userId"), "accountId", F.col("stmt.balance").alias("accountBalance"),
        F.col("net").alias("transactionsBalance"),
        (F.abs(F.col("stmt.balance") - F.col("net")) <= F.lit(tolerance)).alias("passed"))


def verify_balances(raw_accounts: DataFrame, raw_transactions: DataFrame, paths: StreamPaths,
                    tolerance: float = 0.01, name: str = "verify_balances") -> StreamingQuery:
    """Balance reports keyed by account, kept current in a table as statements and postings arrive."""
    reports = reports_of(account_books(raw_accounts, raw_transactions), tolerance)
    return (reports.writeStream.queryName(name).outputMode("update")
            .option("checkpointLocation", paths.checkpoint)
            .foreachBatch(UpsertTable(paths.output, ["key"])).trigger(availableNow=True).start())


def latest_records(raw: DataFrame, spec: RecordSpec, paths: StreamPaths, name: str) -> StreamingQuery:
    """Current record per id, upserted as records arrive; a late older record never wins.

    The table keeps, per id, the greatest record by (timestamp, partition,
    offset), however the records are cut into batches.
    """
    rec = decoded_repeatedly(raw, spec)
    fields = [f for f in spec.names if f != spec.id_field]
    newest = rec.groupBy(spec.id_field).agg(F.max(F.struct("timestamp", "partition", "offset", *fields)).alias("n"))
    out = newest.select(spec.id_field, *[F.col(f"n.{f}").alias(f) for f in fields],
                        F.col("n.timestamp").alias("updated_at"))
    return (out.writeStream.queryName(name).outputMode("update")
            .option("checkpointLocation", paths.checkpoint)
            .foreachBatch(UpsertTable(paths.output, [spec.id_field], newest_by=["updated_at"]))
            .trigger(availableNow=True).start())


def dedup_transactions(raw_transactions: DataFrame, paths: StreamPaths,
                       name: str = "dedup_transactions") -> StreamingQuery:
    """One posting per transactionId: the first by (timestamp, partition, offset).

    The first record is kept in state per id and replaced only by a record
    that comes earlier in event time, so the final table does not depend on
    arrival order or batch boundaries.
    """
    t = decoded_repeatedly(raw_transactions, TRANSACTION)
    first = t.groupBy("transactionId").agg(
        F.min(F.struct("timestamp", "partition", "offset", "accountId", "value", "transactionType")).alias("f"))
    out = first.select(F.col("f.partition").alias("partition"), F.col("f.offset").alias("offset"),
                       F.col("f.timestamp").alias("timestamp"), "transactionId",
                       F.col("f.accountId").alias("accountId"), F.col("f.value").alias("value"),
                       F.col("f.transactionType").alias("transactionType"))
    return (out.writeStream.queryName(name).outputMode("update")
            .option("checkpointLocation", paths.checkpoint)
            .foreachBatch(UpsertTable(paths.output, ["transactionId"])).trigger(availableNow=True).start())


def window_totals(raw_transactions: DataFrame, paths: StreamPaths, window: str = "30 seconds",
                  delay: str = "10 seconds", name: str = "window_totals") -> StreamingQuery:
    """30 s window sums per account in append mode: a window is written once the watermark passes it.

    A posting is dropped once the watermark has passed its window, and only
    then.  Copies are told by record id and window, so the ids seen are
    forgotten together with their window.
    """
    post = signed_transactions(decoded_repeatedly(with_event_time(raw_transactions, "timestamp", delay), TRANSACTION), "drop")
    once = tumble(post, window, "timestamp", "w").dropDuplicates(["partition", "offset", "w"])
    tot = once.groupBy("w", "accountId").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("signed").alias("net"))
    out = tot.select("accountId", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                     "postings", "net")
    return (out.writeStream.queryName(name).outputMode("append")
            .option("checkpointLocation", paths.checkpoint).format("parquet")
            .trigger(availableNow=True).start(paths.output))


def posting_totals(raw_transactions: DataFrame, paths: StreamPaths, on_batch=None,
                   name: str = "posting_totals") -> StreamingQuery:
    """Count and unsigned amount per (account, transaction type), upserted after each micro-batch.

    The state is one row per account and type; late postings always count.
    ``on_batch(batch_id)`` runs after each batch's upsert, for jobs that
    refresh a result built from the totals.
    """
    post = signed_transactions(decoded_stream(raw_transactions, TRANSACTION), "drop")
    tot = post.groupBy("accountId", "transactionType").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("value").alias("amount"))
    table = UpsertTable(paths.output, ["accountId", "transactionType"])

    def write(batch: DataFrame, batch_id: int) -> None:
        table.write_batch(batch, batch_id)
        if on_batch is not None:
            on_batch(batch_id)
    return (tot.writeStream.queryName(name).outputMode("update")
            .option("checkpointLocation", paths.checkpoint)
            .foreachBatch(write).trigger(availableNow=True).start())


def country_statistics(raw_users: DataFrame, raw_accounts: DataFrame, raw_transactions: DataFrame, root: str) -> UpsertTable:
    """Mean posting amount per owner country and type, kept under ``root`` and resumed from there.

    Three checkpointed queries keep the current profiles, the current
    statements and the posting totals per account and type.  After each batch of postings,
    and once more at the end, the statistics are computed anew from those
    tables (a row per account, type and user, never per posting).  Each
    refresh is whole, so a group that lost its last account is gone with it.
    """
    spark = raw_users.sparkSession
    users, accounts, totals = (StreamPaths(f"{root}/{t}") for t in ("users", "accounts", "totals"))
    stats = UpsertTable(f"{root}/statistics", ["key"], schema=StructType.fromDDL(
        "key string, country string, transactionType string, value double"))
    tables = [UpsertTable(users.output, ["id"], ["updated_at"]), UpsertTable(accounts.output, ["id"], ["updated_at"]),
              UpsertTable(totals.output, ["accountId", "transactionType"])]

    def refresh(_: int = 0) -> None:
        profiles, statements, sums = (t.read(spark) for t in tables)
        if profiles is None or statements is None or sums is None:
            return
        owned = (statements.select(F.col("id").alias("accountId"), F.col("userId"))
                 .join(profiles.select(F.col("id").alias("userId"), "country"), "userId"))
        groups = sums.join(owned, "accountId").groupBy("country", "transactionType").agg(
            (F.sum("amount") / F.sum("postings")).alias("value"))
        stats.write_batch(groups.select(F.concat_ws(":", "country", "transactionType").alias("key"),
                                        "country", "transactionType", "value"), stats.newest_batch(spark) + 1)

    run_all([latest_records(raw_users, ORIGINAL_USER, users, "latest_user_profiles"),
             latest_records(raw_accounts, ACCOUNT, accounts, "latest_account_statements")])
    run(posting_totals(raw_transactions, totals, refresh))
    for table in tables:
        table.compact(spark)
    refresh()
    return stats


def quarantine_stream(raws: dict[str, DataFrame], paths: StreamPaths, name: str = "quarantine",
                      known_types_only: bool = True) -> StreamingQuery:
    """Unusable records of several topic streams, once each and unchanged, in one quarantine folder.

    ``raws`` maps a landed table name (which fixes the record schema) to its
    raw stream.  Each record is judged by its own table's schema, and the
    streams are merged into one query.  With
    ``known_types_only`` valid postings of an unknown type are set aside too.
    Runs next to the jobs that decode the same topics, so that what they
    leave out can be inspected and replayed.
    """
    found = [unusable_records(raw, SPEC_BY_TABLE[table], known_types_only and SPEC_BY_TABLE[table] is TRANSACTION)
             for table, raw in raws.items()]
    # Only the few records set aside are remembered, to leave out their copies.
    bad = reduce(DataFrame.unionByName, found).dropDuplicates(RECORD_ID)
    return (bad.writeStream.queryName(name).outputMode("append")
            .option("checkpointLocation", f"{paths.root}/quarantine-checkpoint")
            .format("parquet").trigger(availableNow=True).start(paths.quarantine))
