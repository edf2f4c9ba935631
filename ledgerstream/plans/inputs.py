"""The decoded inputs every ledger job starts from."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerstream.operators.ledger import current_profiles, current_statements, join_ledger
from ledgerstream.operators.records import decode_records, signed_transactions
from ledgerstream.schemas import ACCOUNT, ORIGINAL_USER, TRANSACTION
from ledgerstream.session import prepare, run_folder
from ledgerstream.sources.landed import read_landed

# Settings of the scenario: tumbling windows and the allowed lateness.
WINDOW_MS = 30_000
WATERMARK_MS = 10_000
TOLERANCE = 0.01


def raw(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    return read_landed(prepare(spark), base_dir, table)


def users(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """Valid customer-profile records (invalid ones set aside)."""
    return decode_records(raw(spark, base_dir, "user_records"), ORIGINAL_USER, "drop", distinct)


def accounts(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """Valid account statements (invalid ones set aside)."""
    return decode_records(raw(spark, base_dir, "account_records"), ACCOUNT, "drop", distinct)


def transactions(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """Valid postings of any type (invalid ones set aside)."""
    return decode_records(raw(spark, base_dir, "transaction_records"), TRANSACTION, "drop", distinct)


def postings(spark: SparkSession, base_dir: str, distinct: bool = True) -> DataFrame:
    """Valid postings of a known type with their signed amount."""
    return signed_transactions(transactions(spark, base_dir, distinct), "drop")


def statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current statement per account id (copies need no removal for a maximum)."""
    return current_statements(accounts(spark, base_dir, distinct=False))


def profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current profile per user id."""
    return current_profiles(users(spark, base_dir, distinct=False))


def ledger(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings with their account's current statement and owner's current profile."""
    return join_ledger(profiles(spark, base_dir), statements(spark, base_dir), postings(spark, base_dir))


def _valid_sql(checks: list[str]) -> str:
    body = " AND ".join(checks)
    return f"json_type(j) = 'OBJECT' AND coalesce({body}, false)"


def _long(f: str) -> str:
    return (f"json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string(j, '$.{f}') AS BIGINT) IS NOT NULL")


def _int(f: str) -> str:
    return (f"json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT') "
            f"AND TRY_CAST(json_extract_string(j, '$.{f}') AS INTEGER) IS NOT NULL")


def _str(f: str) -> str:
    return f"json_type(j, '$.{f}') = 'VARCHAR'"


def _num(f: str) -> str:
    return (f"json_type(j, '$.{f}') IN ('BIGINT', 'UBIGINT', 'DOUBLE') "
            f"AND isfinite(TRY_CAST(json_extract_string(j, '$.{f}') AS DOUBLE))")


# DuckDB statement of the decoded inputs over the landed tables (views named
# user_records, account_records, transaction_records): valid records once
# each, current statements and profiles, usable postings and the joined ledger.
DECODED_VIEWS_SQL = f"""
WITH
u_raw AS (SELECT partition, "offset", timestamp, CASE WHEN json_valid(t) THEN t END AS j FROM (
  SELECT DISTINCT partition, "offset", timestamp, decode(value) AS t FROM user_records WHERE value IS NOT NULL)),
users AS (
  SELECT partition, "offset", timestamp,
         CAST(json_extract_string(j, '$.id') AS BIGINT) AS id, json_extract_string(j, '$.name') AS name,
         json_extract_string(j, '$.surname') AS surname, json_extract_string(j, '$.address') AS address,
         CAST(json_extract_string(j, '$.age') AS INTEGER) AS age, json_extract_string(j, '$.country') AS country
  FROM u_raw
  WHERE {_valid_sql([_long('id'), _str('name'), _str('surname'), _str('address'), _int('age'), _str('country')])}),
a_raw AS (SELECT partition, "offset", timestamp, CASE WHEN json_valid(t) THEN t END AS j FROM (
  SELECT DISTINCT partition, "offset", timestamp, decode(value) AS t FROM account_records WHERE value IS NOT NULL)),
accounts AS (
  SELECT partition, "offset", timestamp, CAST(json_extract_string(j, '$.id') AS BIGINT) AS id,
         CAST(json_extract_string(j, '$.userId') AS BIGINT) AS userId,
         CAST(json_extract_string(j, '$.balance') AS DOUBLE) AS balance
  FROM a_raw WHERE {_valid_sql([_long('id'), _long('userId'), _num('balance')])}),
t_raw AS (SELECT partition, "offset", timestamp, CASE WHEN json_valid(t) THEN t END AS j FROM (
  SELECT DISTINCT partition, "offset", timestamp, decode(value) AS t FROM transaction_records WHERE value IS NOT NULL)),
transactions AS (
  SELECT partition, "offset", timestamp, CAST(json_extract_string(j, '$.transactionId') AS BIGINT) AS transactionId,
         CAST(json_extract_string(j, '$.accountId') AS BIGINT) AS accountId,
         CAST(json_extract_string(j, '$.value') AS DOUBLE) AS value,
         json_extract_string(j, '$.transactionType') AS transactionType
  FROM t_raw
  WHERE {_valid_sql([_long('transactionId'), _long('accountId'), _num('value'), _str('transactionType')])}),
postings AS (
  SELECT *, CASE transactionType WHEN 'Insertion' THEN value ELSE -value END AS signed
  FROM transactions WHERE transactionType IN ('Insertion', 'Withdrawal')),
statements AS (
  SELECT id, userId, balance, timestamp AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM accounts) WHERE rn = 1),
profiles AS (
  SELECT id, name, surname, address, age, country, timestamp AS updated_at FROM (
    SELECT *, row_number() OVER (PARTITION BY id ORDER BY timestamp DESC, partition DESC, "offset" DESC) AS rn
    FROM users) WHERE rn = 1),
ledger AS (
  SELECT p.partition, p."offset", p.transactionId, p.accountId, p.value, p.transactionType, p.timestamp,
         s.balance, s.userId, u.address, u.country
  FROM postings p JOIN statements s ON p.accountId = s.id JOIN profiles u ON s.userId = u.id)
"""


def write_output(spark: SparkSession, job: str, df: DataFrame, location: str | None = None) -> DataFrame:
    """Write a job's result as Parquet and return the written table.

    Without ``location`` the result goes to a new run folder under the
    checkpoint root.  Reading it back cuts the lineage: consumers of the
    returned DataFrame never recompute the job.
    """
    dest = location or f"{run_folder(spark, job)}/output"
    df.write.parquet(dest)
    return spark.read.parquet(dest)
