"""Reports from streams that late records still correct.

One stream decodes the records of several topics into a ``RecordLog``, a
table per topic.  After each catch-up, the reports of the accounts that had new records are
computed anew by the batch operators and replace the old ones.
No record is too late, no watermark holds back the newest reports, and
there is no state beside the tables: a stopped job goes on from the last batch that it reported on.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstream.operators.ledger import current_profiles, current_statements, entity_pages, overdraft_periods, running_balances
from ledgerstream.operators.triples import (TRIPLE, accounts_near_postings, triple_accounts, triple_postings, triple_users,
                                            users_near_accounts)
from ledgerstream.operators.records import signed_transactions, sorted_out
from ledgerstream.operators.verification import verify_balances, window_reports
from ledgerstream.schemas import ACCOUNT, ENVELOPE, ORIGINAL_USER, SPEC_BY_TABLE
from ledgerstream.session import checkpoint_root
from ledgerstream.streaming.jobs import StreamPaths, latest_records, run, run_all
from ledgerstream.streaming.sinks import UpsertTable, append_batch


class RecordLog:
    """Decoded and set-aside records of topics, written by one stream to a table per topic under ``root``.

    Landing copies stay in the log, as they may come in different batches;
    readers leave them out.  With ``by_day`` each batch is also split by the
    day of the records, so that readers of a few days open only their files.
    """

    def __init__(self, spark: SparkSession, root: str, by_day: bool = False):
        self.spark, self.root = spark, root.rstrip("/")
        self.parts = ["usable", "day"] if by_day else ["usable"]

    def catch_up(self, topics: dict[str, DataFrame], name: str, after_batch: Callable[[int], None] | None = None) -> None:
        """Stream what is new in ``topics`` (landed table name to raw stream) into the log.

        ``after_batch`` gets the number of each batch once its records are in
        the log. It is part of the batch: after a failure both run again.
        """
        def write(batch: DataFrame, batch_id: int) -> None:
            for table in topics:
                rows = sorted_out(batch.filter(F.col("__table") == table), SPEC_BY_TABLE[table], distinct=False)
                rows.withColumns({"usable": F.col("reason").isNull(), "day": F.to_date("timestamp")}).select(*rows.columns, *self.parts) \
                    .write.mode("overwrite").partitionBy(*self.parts).parquet(f"{self.root}/{table}/batch={batch_id}")
            if after_batch is not None:
                after_batch(batch_id)

        merged = reduce(DataFrame.unionByName, [raw.withColumn("__table", F.lit(t)) for t, raw in topics.items()])
        run(merged.writeStream.queryName(name).option("checkpointLocation", f"{self.root}/checkpoint")
            .foreachBatch(write).trigger(availableNow=True).start())

    def _rows(self, table: str) -> DataFrame:
        nothing = sorted_out(self.spark.createDataFrame([], ENVELOPE), SPEC_BY_TABLE[table]).limit(0)
        # Writing no rows makes sure that the table is there, also for a topic without records.
        day = "/day=1970-01-01" if "day" in self.parts else ""
        nothing.write.mode("ignore").parquet(f"{self.root}/{table}/batch=-1/usable=true{day}")
        schema = nothing.schema.add("batch", "long").add("usable", "boolean")
        schema = schema.add("day", "date") if day else schema
        return self.spark.read.schema(schema).parquet(f"{self.root}/{table}")

    def records(self, table: str, after: int = -1, distinct: bool = True) -> DataFrame:
        """Usable records from the batches after ``after``, each once unless ``distinct`` is false."""
        names = SPEC_BY_TABLE[table].names
        rows = self._rows(table).filter(F.col("usable") & (F.col("batch") > after)).select("partition", "offset", "timestamp", *names)
        return rows.distinct() if distinct else rows

    def split_at(self, table: str, batch: int, days: list[date] | None = None) -> tuple[DataFrame, DataFrame]:
        """Usable records that came before ``batch``, and those that it brought first; of a log by day.

        A copy of an earlier record is no new one. ``days`` limits the earlier
        records; the new ones are all there.
        """
        columns = ["partition", "offset", "timestamp", *SPEC_BY_TABLE[table].names]
        rows = self._rows(table).filter("usable")
        came = rows.filter(F.col("batch") == batch)
        # Copies agree in their time, so they lie on the same days.
        same_days = [r.day for r in came.select("day").distinct().collect()]
        before = rows.filter(F.col("batch") < batch)
        new = came.select(*columns).distinct().join(
            before.filter(F.col("day").isin(same_days)).select("partition", "offset"), ["partition", "offset"], "left_anti")
        return (before if days is None else before.filter(F.col("day").isin(days))).select(*columns).distinct(), new.select(*columns)

    def days_near(self, tables: Iterable[str], batch: int, reach_ms: int) -> list[date]:
        """The days on which a usable record of ``batch`` has neighbours within ``reach_ms``."""
        reach = F.make_dt_interval(secs=F.lit(reach_ms / 1000))
        near = [self._rows(t).filter(F.col("usable") & (F.col("batch") == batch)).select(
            F.explode(F.array(F.to_date(F.col("timestamp") - reach), F.to_date(F.col("timestamp") + reach))).alias("day")) for t in tables]
        return [r.day for r in reduce(DataFrame.unionByName, near).distinct().collect()]

    def postings(self, after: int = -1, distinct: bool = True) -> DataFrame:
        return signed_transactions(self.records("transaction_records", after, distinct), "drop")

    def set_aside(self, table: str) -> DataFrame:
        """Unusable records with their envelope and reason, each once."""
        return self._rows(table).filter(~F.col("usable")).select(
            "topic", "partition", "offset", "timestamp", F.col("record_key").alias("key"), F.col("payload").alias("value"),
            "reason").distinct()

    def newest_batch(self, tables: list[str]) -> int:
        """The newest batch that brought a record, -1 before the first."""
        newest = [self._rows(t).agg(F.max("batch")).first()[0] for t in tables]
        return max([-1, *[n for n in newest if n is not None]])


def _changed_accounts(log: RecordLog, after: int) -> tuple[DataFrame, DataFrame]:
    """All statements and postings of the accounts with new records since the batch ``after``."""
    changed = log.records("account_records", after).select(F.col("id").alias("accountId")).unionByName(
        log.records("transaction_records", after).select("accountId")).distinct()
    accounts = log.records("account_records")
    return (accounts.join(changed, accounts["id"] == changed["accountId"], "left_semi"),
            log.postings().join(changed, "accountId", "left_semi"))


def _refresh(log: RecordLog, progress: UpsertTable, tables: list[str], refresh) -> None:
    """Call ``refresh(done, newest)`` if the log has batches after the last one reported on; remember the newest."""
    done, newest = progress.newest_batch(log.spark), log.newest_batch(tables)
    if newest > done:
        refresh(done, newest)
        progress.write_batch(log.spark.range(1), newest)


def asof_reports(accounts: DataFrame, transactions: DataFrame, root: str, table: UpsertTable,
                 tolerance: float = 0.01, name: str = "verify_balances_asof") -> RecordLog:
    """Keep in ``table`` a report for every statement against its account's postings up to its time."""
    topics = {"account_records": accounts, "transaction_records": transactions}
    log = RecordLog(accounts.sparkSession, f"{root}/records")
    checkpoint_root(log.spark)
    log.catch_up(topics, name)
    _refresh(log, UpsertTable(f"{root}/progress", ["id"]), list(topics), lambda done, newest: table.write_batch(
        verify_balances(*_changed_accounts(log, done), "asof", tolerance), newest))
    return log


def window_reports_kept(accounts: DataFrame, transactions: DataFrame, root: str, balances: UpsertTable, table: UpsertTable,
                        tolerance: float = 0.01, window_ms: int = 30_000, name: str = "verify_balances_window") -> RecordLog:
    """Keep every posting's running balance in ``balances``, and in ``table`` its reports against statements of its window."""
    topics = {"account_records": accounts, "transaction_records": transactions}
    log = RecordLog(accounts.sparkSession, f"{root}/records")
    checkpoint_root(log.spark)
    log.catch_up(topics, name)

    def refresh(done: int, newest: int) -> None:
        statements, postings = _changed_accounts(log, done)
        balances.write_batch(running_balances(postings).select(
            "accountId", "partition", "offset", "timestamp", "transactionId", "seq", "runningBalance"), newest)
        table.write_batch(window_reports(statements, balances.read_batch(log.spark, newest), tolerance, window_ms), newest)

    _refresh(log, UpsertTable(f"{root}/progress", ["id"]), list(topics), refresh)
    return log


def overdrafts_kept(transactions: DataFrame, root: str, name: str = "overdraft_periods") -> tuple[DataFrame, DataFrame]:
    """Keep the periods in which accounts were overdrawn, and one alert for each posting that begins one.

    Late postings may move, split or join periods, so those of an account with
    new postings are found anew and replace its old ones as a whole. An alert,
    once written, stays and is not repeated. Returns both tables.
    """
    log = RecordLog(transactions.sparkSession, f"{root}/records")
    checkpoint_root(log.spark)
    log.catch_up({"transaction_records": transactions}, name)
    versions = UpsertTable(f"{root}/versions", ["accountId"], schema=StructType.fromDDL("accountId long, version long"))
    rows = StructType.fromDDL("accountId long, partition int, offset long, began_at timestamp, ended_at timestamp, postings long, lowestBalance double")
    periods = UpsertTable(f"{root}/periods", ["partition", "offset"], schema=StructType([*rows.fields]).add("version", "long"))
    alerts = UpsertTable(f"{root}/alerts", ["partition", "offset"], schema=StructType.fromDDL("partition int, offset long, accountId long, began_at timestamp"))

    def refresh(done: int, newest: int) -> None:
        changed = log.postings(done, distinct=False).select("accountId").distinct()
        postings = log.postings(distinct=False).select("accountId", "timestamp", "partition", "offset", "signed")
        if done >= 0:
            postings = postings.join(changed, "accountId", "left_semi")
        found = overdraft_periods(running_balances(postings, copies=True))
        periods.write_batch(found.withColumn("version", F.lit(newest).cast("long")), newest)
        # From here on readers see the new periods of these accounts, and only those.
        versions.write_batch(changed.withColumn("version", F.lit(newest).cast("long")), newest)
        begun = periods.read_batch(log.spark, newest).select("partition", "offset", "accountId", "began_at")
        if alerts.newest_batch(log.spark) < newest:
            alerts.write_batch(begun.join(alerts.read(log.spark).select("partition", "offset"), ["partition", "offset"], "left_anti"), newest)

    _refresh(log, UpsertTable(f"{root}/progress", ["id"]), ["transaction_records"], refresh)
    kept = periods.read(log.spark).join(versions.read(log.spark), ["accountId", "version"])
    return kept.select(*rows.names), alerts.read(log.spark)


def interval_rows(users: DataFrame, accounts: DataFrame, transactions: DataFrame, root: str, bound_ms: int = 30_000,
                  name: str = "ledger_rows_interval") -> str:
    """Append each triple of a profile, a statement and a posting within the bounds, once its last record has come.

    Every batch joins what it brought with the records around it, in the log.
    So the join keeps no state: a record may come however late, the newest
    ones need no later ones to appear, and a batch reads only the days that
    its records touch. A batch that runs again replaces its own triples.
    Returns the folder of the triples.
    """
    topics = {"user_records": users, "account_records": accounts, "transaction_records": transactions}
    log = RecordLog(users.sparkSession, f"{root}/records", by_day=True)

    def join(batch_id: int) -> None:
        days = log.days_near(topics, batch_id, 2 * bound_ms)
        (old_users, new_users), (old_accounts, new_accounts), (old_posts, new_posts) = (log.split_at(t, batch_id, days) for t in topics)
        old_users, new_users = triple_users(old_users), triple_users(new_users)
        old_accounts, new_accounts = triple_accounts(old_accounts), triple_accounts(new_accounts)
        old_posts, new_posts = (triple_postings(signed_transactions(t, "drop")) for t in (old_posts, new_posts))
        # A triple is new with its newest record: a profile or statement, or else a posting.
        owned = users_near_accounts(new_users, old_accounts.unionByName(new_accounts), bound_ms).unionByName(
            users_near_accounts(old_users, new_accounts, bound_ms))
        known = old_accounts.join(accounts_near_postings(old_accounts, new_posts, bound_ms).select("account_partition", "account_offset").distinct(),
                                  ["account_partition", "account_offset"], "left_semi")
        triples = accounts_near_postings(owned, old_posts.unionByName(new_posts), bound_ms).unionByName(
            accounts_near_postings(users_near_accounts(old_users, known, bound_ms), new_posts, bound_ms))
        append_batch(f"{root}/triples")(triples.select(*TRIPLE), batch_id)

    log.catch_up(topics, name, join)
    return f"{root}/triples"


def published_entity_pages(users: DataFrame, accounts: DataFrame, transactions: DataFrame, root: str, table: UpsertTable,
                           name: str = "user_entity_pages") -> RecordLog:
    """Publish each user's accounts and postings of a day as JSON keyed by user id and day.

    A publication replaces the one before as a whole, so pages that lost their last posting are gone.
    """
    topics = {"user_records": users, "account_records": accounts, "transaction_records": transactions}
    log = RecordLog(users.sparkSession, f"{root}/records")
    log.catch_up(topics, name)

    def refresh(_: int, newest: int) -> None:
        pages = entity_pages(current_profiles(log.records("user_records")), current_statements(log.records("account_records")),
                             log.postings())
        table.write_batch(pages.select(F.concat_ws(":", "id", "day").alias("key"), F.to_json(F.struct(*pages.columns)).alias("value")), newest)

    _refresh(log, UpsertTable(f"{root}/progress", ["id"]), list(topics), refresh)
    return log


def customer_accounts(raw_users: DataFrame, raw_accounts: DataFrame, root: str) -> DataFrame:
    """Keep the current profiles, the current statements, and the accounts joined with their owners.

    Returns the joined table, which every catch-up writes as a whole: an
    account without a known owner has no row in it.
    """
    spark = raw_users.sparkSession
    users, accounts = StreamPaths(f"{root}/users"), StreamPaths(f"{root}/accounts")
    run_all([latest_records(raw_users, ORIGINAL_USER, users, "customer_profiles"),
             latest_records(raw_accounts, ACCOUNT, accounts, "customer_statements")])

    def current(paths: StreamPaths, fields: str) -> DataFrame:
        table = UpsertTable(paths.output, ["id"], ["updated_at"], StructType.fromDDL(f"id long, {fields}, updated_at timestamp"))
        table.compact(spark)
        return table.read(spark)

    profiles = current(users, "name string, surname string, address string, age int, country string").select(
        F.col("id").alias("userId"), "name", "surname", "address", "country", F.col("updated_at").alias("profile_at"))
    statements = current(accounts, "userId long, balance double").select(
        F.col("id").alias("accountId"), "balance", F.col("updated_at").alias("stated_at"), "userId")
    joined = statements.join(profiles, "userId").select(
        "accountId", "balance", "stated_at", "userId", "name", "surname", "address", "country", "profile_at")
    table = UpsertTable(f"{root}/joined", ["accountId"], schema=joined.schema)
    version = table.newest_batch(spark) + 1
    table.write_batch(joined, version)
    return table.read_batch(spark, version)
