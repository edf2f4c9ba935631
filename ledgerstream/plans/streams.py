"""Streaming jobs run over landed topic tables until all their records are processed.

Each call streams the tables and returns what the job wrote, as a table.  A
call with a ``folder`` keeps its checkpoint and output there, and a later call
with the same folder goes on where it stopped; without one, a call starts from
the first record in a new folder under the checkpoint root.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ledgerstream.plans import inputs
from ledgerstream.schemas import ACCOUNT, ORIGINAL_USER, SPEC_BY_TABLE
from ledgerstream.session import prepare, run_folder
from ledgerstream.sources.landed import read_landed, stream_landed
from ledgerstream.sources.topics import land_by_arrival, read_topic
from ledgerstream.streaming import corrected, jobs, published
from ledgerstream.streaming.sinks import UpsertTable


def _schema(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def _paths(spark: SparkSession, job: str, folder: str | None) -> jobs.StreamPaths:
    prepare(spark)
    return jobs.StreamPaths(folder.rstrip("/") if folder else run_folder(spark, job))


def _current(spark: SparkSession, table: UpsertTable) -> DataFrame:
    table.compact(spark)
    return table.read(spark)


def _set_aside(spark: SparkSession, base_dir: str, paths: jobs.StreamPaths, tables: list[str]) -> StreamingQuery:
    """Start streaming the unusable records of ``tables`` into the job's quarantine folder, in one query."""
    raws = {t: stream_landed(spark, base_dir, t) for t in tables}
    return jobs.quarantine_stream(raws, jobs.StreamPaths(f"{paths.root}/set-aside"),
                                  f"quarantine_{uuid.uuid4().hex}")


def transform_users_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Profiles published as (decimal id key, JSON of id, address, country), one per valid record."""
    paths = _paths(spark, "transform_users_stream", folder)
    jobs.run(jobs.transform_users(stream_landed(spark, base_dir, "user_records"), paths))
    return spark.read.parquet(paths.output).select("key", "value")


def balance_changelog(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The compacted changelog of signed posting balances per account."""
    paths = _paths(spark, "balance_changelog", folder)
    jobs.run(jobs.balance_changelog(stream_landed(spark, base_dir, "transaction_records"), paths))
    return _current(spark, UpsertTable(paths.output, ["accountId"], schema=_schema("accountId long, balance double"))) \
        .select("accountId", "balance")


def dedup_transactions_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The first record of every transactionId, after streaming all postings."""
    paths = _paths(spark, "dedup_transactions_stream", folder)
    jobs.run(jobs.dedup_transactions(stream_landed(spark, base_dir, "transaction_records"), paths))
    cols = ("partition int, offset long, timestamp timestamp, transactionId long, accountId long, value double, "
            "transactionType string")
    return _current(spark, UpsertTable(paths.output, ["transactionId"], schema=_schema(cols))).select(
        "partition", "offset", "timestamp", "transactionId", "accountId", "value", "transactionType")


def verify_balances_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Balance reports kept current by a stream over both topics; the final reports."""
    paths = _paths(spark, "verify_balances_stream", folder)
    jobs.run_all([
        _set_aside(spark, base_dir, paths, ["account_records", "transaction_records"]),
        jobs.verify_balances(stream_landed(spark, base_dir, "account_records"),
                             stream_landed(spark, base_dir, "transaction_records"), paths)])
    cols = "key string, userId long, accountId long, accountBalance double, transactionsBalance double, passed boolean"
    return _current(spark, UpsertTable(paths.output, ["key"], schema=_schema(cols))).select(
        "userId", "accountId", "accountBalance", "transactionsBalance", "passed")


def latest_account_statements_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The accounts table upserted by a stream of statements."""
    paths = _paths(spark, "latest_account_statements_stream", folder)
    jobs.run(jobs.latest_records(stream_landed(spark, base_dir, "account_records"), ACCOUNT, paths,
                                 "latest_account_statements"))
    cols = "id long, userId long, balance double, updated_at timestamp"
    return _current(spark, UpsertTable(paths.output, ["id"], ["updated_at"], _schema(cols))).select(
        "id", "userId", "balance", "updated_at")


def latest_user_profiles_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The users table upserted by a stream of profiles."""
    paths = _paths(spark, "latest_user_profiles_stream", folder)
    jobs.run(jobs.latest_records(stream_landed(spark, base_dir, "user_records"), ORIGINAL_USER, paths,
                                 "latest_user_profiles"))
    cols = ("id long, name string, surname string, address string, age int, country string, "
            "updated_at timestamp")
    return _current(spark, UpsertTable(paths.output, ["id"], ["updated_at"], _schema(cols))).select(
        "id", "name", "surname", "address", "age", "country", "updated_at")


def late_dropped_window_totals(spark: SparkSession, base_dir: str, batches: int = 4) -> DataFrame:
    """30 s window sums per account from a stream that takes the postings topic in ``batches`` steps, in order of arrival.

    Postings that arrive after the watermark (newest event time minus 10 s)
    has passed their window are dropped, later ones in an open window are not;
    windows the watermark has not yet closed are not written.
    """
    paths = _paths(spark, "late_dropped_window_totals", None)
    topic_dir = f"{paths.root}/topic"
    raw = read_landed(spark, base_dir, "transaction_records")
    # Files of up to a million records, so that none is too much for a task.
    per_batch = -(-raw.count() // (1_000_000 * batches)) or 1
    land_by_arrival(raw, topic_dir, per_batch * batches)
    options = {"maxFilesPerTrigger": per_batch}
    jobs.run(jobs.window_totals(read_topic(spark, "bank.ledger-postings", "files", topic_dir, options), paths))
    cols = "accountId long, window_start timestamp, window_end timestamp, postings long, net double"
    return spark.read.schema(_schema(cols)).parquet(paths.output).select(
        "accountId", "window_start", "window_end", "postings", "net")


# DuckDB statements of the final tables of the streaming jobs, over the landed tables.
DEDUP_TRANSACTIONS_STREAM_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT partition, "offset", timestamp, transactionId, accountId, value, transactionType FROM (
  SELECT *, row_number() OVER (PARTITION BY transactionId ORDER BY timestamp, partition, "offset") AS rn
  FROM transactions) WHERE rn = 1"""

BALANCE_CHANGELOG_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT accountId, sum(signed) AS balance FROM postings GROUP BY accountId"""


def country_statistics_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Statistics per country and type kept current by streams over all three topics.

    The final table equals the batch statistics.
    """
    root = _paths(spark, "country_statistics_stream", folder).root
    tables = ["user_records", "account_records", "transaction_records"]
    aside = _set_aside(spark, base_dir, jobs.StreamPaths(root), tables)
    stats = jobs.country_statistics(*[stream_landed(spark, base_dir, t) for t in tables], root)
    jobs.run(aside)
    return stats.read_newest(spark).select("key", "country", "transactionType", "value")


def verify_balances_asof_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """A report for every statement against the postings up to its time, corrected when postings come late."""
    root = _paths(spark, "verify_balances_asof_stream", folder).root
    cols = ("partition int, offset long, userId long, accountId long, accountBalance double, "
            "transactionsBalance double, passed boolean")
    reports = UpsertTable(f"{root}/reports", ["partition", "offset"], schema=_schema(cols))
    corrected.asof_reports(stream_landed(spark, base_dir, "account_records"),
                           stream_landed(spark, base_dir, "transaction_records"), root, reports)
    return _current(spark, reports)


def verify_balances_window_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Every statement against each running balance of its 30 s window, corrected when postings come late."""
    root = _paths(spark, "verify_balances_window_stream", folder).root
    cols = ("account_partition int, account_offset long, txn_partition int, txn_offset long, window_start timestamp, "
            "userId long, accountId long, accountBalance double, transactionsBalance double, passed boolean")
    reports = UpsertTable(f"{root}/reports", ["account_partition", "account_offset", "txn_partition", "txn_offset"],
                          schema=_schema(cols))
    corrected.window_reports_kept(stream_landed(spark, base_dir, "account_records"),
                                  stream_landed(spark, base_dir, "transaction_records"), root,
                                  UpsertTable(f"{root}/balances", ["partition", "offset"]), reports)
    return _current(spark, reports)


def user_entity_pages_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Each user's accounts and postings of a day as one record, published as JSON; returns the records."""
    root = _paths(spark, "user_entity_pages_stream", folder).root
    pages = UpsertTable(f"{root}/pages", ["key"], schema=_schema("key string, value string"))
    corrected.published_entity_pages(*[stream_landed(spark, base_dir, t) for t in SPEC_BY_TABLE], root, pages)
    page = ("id long, day date, address string, accounts array<struct<id: long, balance: double, transactions: "
            "array<struct<transactionId: long, accountId: long, value: double, transactionType: string>>>>")
    return pages.read_newest(spark).select(F.from_json("value", page).alias("page")).select("page.*")


def ledger_rows_interval_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Profile, statement and posting triples within 30 s of each other, each written as soon as its last record came."""
    root = _paths(spark, "ledger_rows_interval_stream", folder).root
    triples = corrected.interval_rows(*[stream_landed(spark, base_dir, t) for t in SPEC_BY_TABLE], root)
    cols = ("user_partition int, user_offset long, account_partition int, account_offset long, txn_partition int, txn_offset long, "
            "userId long, country string, accountId long, balance double, transactionId long, signed double")
    return spark.read.schema(_schema(cols)).parquet(triples).select(*_schema(cols).names)


def overdraft_periods_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """When each account was overdrawn, for how long and how deeply, corrected when postings come late."""
    root = _paths(spark, "overdraft_periods_stream", folder).root
    return corrected.overdrafts_kept(stream_landed(spark, base_dir, "transaction_records"), root)[0]


OVERDRAFT_PERIODS_STREAM_SQL = inputs.DECODED_VIEWS_SQL + """,
rb AS (SELECT *, sum(signed) OVER (PARTITION BY accountId ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS running
       FROM postings),
marked AS (SELECT *, running < -0.005 AS negative, lead(timestamp) OVER o AS next_at,
                  coalesce(lag(running) OVER o < -0.005, false) AS before FROM rb
           WINDOW o AS (PARTITION BY accountId ORDER BY timestamp, partition, "offset")),
runs AS (SELECT *, count(*) FILTER (WHERE negative AND NOT before) OVER (
           PARTITION BY accountId ORDER BY timestamp, partition, "offset" ROWS UNBOUNDED PRECEDING) AS run FROM marked)
SELECT accountId, arg_min(partition, (timestamp, partition, "offset")) AS partition, arg_min("offset", (timestamp, partition, "offset")) AS "offset",
       min(timestamp) AS began_at, CASE WHEN count(next_at) = count(*) THEN max(next_at) END AS ended_at, count(*) AS postings,
       min(running) AS lowestBalance
FROM runs WHERE negative GROUP BY accountId, run"""


def ledger_topics_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """The whole scenario as one job: what the topics of users, balance reports and statistics hold after all input."""
    root = _paths(spark, "ledger_topics_stream", folder).root
    published.ledger_topics(*[stream_landed(spark, base_dir, t) for t in SPEC_BY_TABLE], root)
    users = published.standing_records(spark, root, "users").withColumnRenamed("id", "userId")
    rows = users.withColumn("topic", F.lit("users"))
    for topic in ("balance_reports", "statistics"):
        rows = rows.unionByName(published.standing_records(spark, root, topic).withColumn("topic", F.lit(topic)), allowMissingColumns=True)
    return rows.select("topic", "key", "userId", "address", "country", "accountId", "accountBalance", "transactionsBalance", "passed",
                       "transactionType", "value")


LEDGER_TOPICS_STREAM_SQL = inputs.DECODED_VIEWS_SQL + """,
nets AS (SELECT accountId, sum(signed) AS net FROM postings GROUP BY accountId)
SELECT 'users' AS topic, CAST(id AS VARCHAR) AS key, id AS userId, address, country, NULL AS accountId, NULL AS accountBalance,
       NULL AS transactionsBalance, NULL AS passed, NULL AS transactionType, NULL AS value FROM profiles
UNION ALL
SELECT 'balance_reports', CAST(n.accountId AS VARCHAR), s.userId, NULL, NULL, n.accountId, s.balance, n.net,
       abs(s.balance - n.net) <= 0.01, NULL, NULL FROM statements s JOIN nets n ON s.id = n.accountId
UNION ALL
SELECT 'statistics', country || ':' || transactionType, NULL, NULL, country, NULL, NULL, NULL, NULL, transactionType, avg(value)
FROM ledger GROUP BY country, transactionType"""


def customer_accounts_stream(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Accounts with their owners, kept current by streams of profiles and statements."""
    root = _paths(spark, "customer_accounts_stream", folder).root
    tables = ["user_records", "account_records"]
    aside = _set_aside(spark, base_dir, jobs.StreamPaths(root), tables)
    joined = corrected.customer_accounts(*[stream_landed(spark, base_dir, t) for t in tables], root)
    jobs.run(aside)
    return joined


CUSTOMER_ACCOUNTS_STREAM_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT s.id AS accountId, balance, s.updated_at AS stated_at, userId, name, surname, address, country,
       p.updated_at AS profile_at
FROM statements s JOIN profiles p ON s.userId = p.id"""

VERIFY_BALANCES_STREAM_SQL = inputs.DECODED_VIEWS_SQL + """,
nets AS (SELECT accountId, sum(signed) AS net FROM postings GROUP BY accountId)
SELECT s.userId, n.accountId, s.balance AS accountBalance, n.net AS transactionsBalance,
       abs(s.balance - n.net) <= 0.01 AS passed
FROM statements s JOIN nets n ON s.id = n.accountId"""

COUNTRY_STATISTICS_STREAM_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT country || ':' || transactionType AS key, country, transactionType, avg(value) AS value
FROM ledger GROUP BY country, transactionType"""
