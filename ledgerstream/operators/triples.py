"""Profiles, statements and postings of the same customer that lie close together in time."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerstream.operators.joins import interval_join

#: Columns of a triple: the ids of its three records, and what they say.
TRIPLE = ["user_partition", "user_offset", "account_partition", "account_offset", "txn_partition", "txn_offset",
          "userId", "country", "accountId", "balance", "transactionId", "signed"]


def triple_users(users: DataFrame) -> DataFrame:
    return users.select(F.col("partition").alias("user_partition"), F.col("offset").alias("user_offset"),
                        F.col("id").alias("userId"), "country", F.col("timestamp").alias("u_ts"))


def triple_accounts(accounts: DataFrame) -> DataFrame:
    return accounts.select(F.col("partition").alias("account_partition"), F.col("offset").alias("account_offset"),
                           F.col("id").alias("aid"), F.col("userId").alias("a_user"), "balance", F.col("timestamp").alias("a_ts"))


def triple_postings(postings: DataFrame) -> DataFrame:
    return postings.select(F.col("partition").alias("txn_partition"), F.col("offset").alias("txn_offset"),
                           "accountId", "transactionId", "signed", F.col("timestamp").alias("t_ts"))


def users_near_accounts(users: DataFrame, accounts: DataFrame, bound_ms: int) -> DataFrame:
    """Each statement with the profiles of its user within the bound, both ends included."""
    return interval_join(users, accounts, "userId", "a_user", "u_ts", "a_ts", -bound_ms, bound_ms).drop("u_ts", "a_user")


def accounts_near_postings(accounts: DataFrame, postings: DataFrame, bound_ms: int) -> DataFrame:
    """Each posting with the statements of its account within the bound, both ends included."""
    return interval_join(accounts, postings, "aid", "accountId", "a_ts", "t_ts", -bound_ms, bound_ms)
