"""Ledger operators: current records, balances, reports, averages and nesting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.operators.ordered import running_aggregate, running_aggregates, time_slice

RECORD_ORDER = ["timestamp", "partition", "offset"]


def latest_by(df: DataFrame, key: str, cols: list[str], order: list[str] = RECORD_ORDER,
              out_key: str | None = None) -> DataFrame:
    """One row per ``key``: ``cols`` of the row greatest by ``order`` (timestamp, partition, offset).

    A max over a struct, merged partially before the shuffle, so a key with
    many records costs one row per map task; landing copies change nothing.
    """
    newest = df.groupBy(key).agg(F.max(F.struct(*order, *cols)).alias("__n"))
    sel = [F.col(key).alias(out_key or key)] + [F.col(f"__n.{c}").alias(c) for c in [*order, *cols]]
    return newest.select(*sel)


def earliest_by(df: DataFrame, key: str, cols: list[str], order: list[str] = RECORD_ORDER) -> DataFrame:
    """One row per ``key``: ``cols`` of the row least by ``order``; see ``latest_by``."""
    first = df.groupBy(key).agg(F.min(F.struct(*order, *cols)).alias("__n"))
    return first.select(key, *[F.col(f"__n.{c}").alias(c) for c in [*order, *cols]])


def current_statements(accounts: DataFrame) -> DataFrame:
    """Current statement per account id: id, userId, balance, updated_at."""
    cur = latest_by(accounts, "id", ["userId", "balance"])
    return cur.select("id", "userId", "balance", F.col("timestamp").alias("updated_at"))


def current_profiles(users: DataFrame) -> DataFrame:
    """Current profile per user id, fields copied exactly, with updated_at."""
    cur = latest_by(users, "id", ["name", "surname", "address", "age", "country"])
    return cur.select("id", "name", "surname", "address", "age", "country",
                      F.col("timestamp").alias("updated_at"))


def net_balances(signed: DataFrame) -> DataFrame:
    """Signed sum and record count per account, with partial aggregation before the shuffle."""
    return signed.groupBy("accountId").agg(
        F.sum("signed").alias("transactionsBalance"), F.count(F.lit(1)).alias("postings"))


def within(a: Column, b: Column, tolerance: float) -> Column:
    """|a - b| <= tolerance in double arithmetic, bound inclusive."""
    return F.abs(a - b) <= F.lit(tolerance)


def balance_report(statements: DataFrame, nets: DataFrame, tolerance: float = 0.01,
                   extra: list[str] = ()) -> DataFrame:
    """Join statements (id, userId, balance) to account nets and judge each pair.

    Inner join: accounts without postings and postings without a statement
    give no report.  Failing reports are kept with ``passed`` false.
    """
    j = statements.join(nets, statements["id"] == nets["accountId"])
    return j.select(
        "userId", "accountId", F.col("balance").alias("accountBalance"), "transactionsBalance",
        *extra, within(F.col("balance"), F.col("transactionsBalance"), tolerance).alias("passed"))


def running_balances(signed: DataFrame, slice_ms: int = 600_000, copies: bool = False) -> DataFrame:
    """Balance of each account after every posting, in (timestamp, partition, offset) order.

    Adds ``runningBalance``, the balance before it (``previousBalance``, null at
    an account's first posting) and the 1-based position ``seq``.  Each account's
    history is cut into ``slice_ms`` time slices so that an account holding a
    large share of all postings is spread over many tasks.  ``copies`` says
    that ``signed`` may hold landing copies, which count once.
    """
    return running_aggregates(signed, ["accountId"], RECORD_ORDER, time_slice("timestamp", slice_ms),
                              {"runningBalance": ("signed", "sum"), "previousBalance": ("signed", "sum", False),
                               "seq": (F.lit(1), "count")}, copies=copies)


def overdraft_periods(running: DataFrame, slice_ms: int = 600_000) -> DataFrame:
    """Longest runs of postings after which an account is overdrawn (below -0.005), from ``running_balances``.

    A row has the first posting of a run and its time, the time of the posting
    that ended it (null while it lasts), the number of its postings and the
    lowest balance. Runs are numbered slice by slice, so no task holds a whole account.
    """
    negative, before = F.col("runningBalance") < -0.005, F.coalesce(F.col("previousBalance") < -0.005, F.lit(False))
    # The other postings begin no period and belong to none, so they need no number.
    numbered = running_aggregate(running.filter(negative | before), ["accountId"], RECORD_ORDER, time_slice("timestamp", slice_ms),
                                 F.when(negative & ~before, F.lit(1)), "count", "period")
    first = F.min(F.when(negative, F.struct("timestamp", "partition", "offset"))).alias("first")
    periods = numbered.groupBy("accountId", "period").agg(
        first, F.min(F.when(~negative, F.col("timestamp"))).alias("ended_at"), F.count_if(negative).alias("postings"),
        F.min("runningBalance").alias("lowestBalance"))
    return periods.select("accountId", "first.partition", "first.offset", F.col("first.timestamp").alias("began_at"), "ended_at",
                          "postings", "lowestBalance")


def collect_transactions(signed: DataFrame) -> DataFrame:
    """Each account's postings as one list ordered by (transactionId, value, transactionType).

    Lists are built partially on the map side and sorted once per account.
    """
    item = F.struct("transactionId", "value", "transactionType")
    lists = signed.groupBy("accountId").agg(F.sort_array(F.collect_list(item)).alias("transactions"))
    return lists.select("accountId", F.size("transactions").cast("long").alias("postings"), "transactions")


def join_ledger(profiles: DataFrame, statements: DataFrame, signed: DataFrame) -> DataFrame:
    """One row per posting with its account's current statement and its owner's current profile.

    Accounts meet their owners first, so postings are shuffled once.  Both
    sides of that last join are shuffled for it alone, which lets adaptive
    execution split an account with a large share of all postings.
    """
    return signed.join(owned_accounts(profiles, statements), "accountId")


def owned_accounts(profiles: DataFrame, statements: DataFrame) -> DataFrame:
    """One row per account with a current statement and an owner: accountId, balance, userId, address, country."""
    st = statements.select(F.col("id").alias("accountId"), "balance", "userId")
    pr = profiles.select(F.col("id").alias("userId"), "address", "country")
    return st.join(pr, "userId").select("accountId", "balance", "userId", "address", "country")


def owner_totals(profiles: DataFrame, statements: DataFrame, signed: DataFrame, by: list[str]) -> DataFrame:
    """Posting count and amount per account and ``by``, joined to the account's owner and country.

    Postings are reduced to one row per (account, ``by``) with partial
    merging before any join, so both joins see at most one row per account
    and group, however many postings a hot account has.  Accounts without a
    current statement or owner profile drop out, as in ``join_ledger``.
    """
    per = signed.groupBy("accountId", *by).agg(F.count(F.lit(1)).alias("postings"), F.sum("value").alias("amount"))
    st = statements.select(F.col("id").alias("accountId"), "userId")
    pr = profiles.select(F.col("id").alias("userId"), "country")
    return per.join(st, "accountId").join(pr, "userId")


def average_amounts_by_owner(totals: DataFrame, by: list[str]) -> DataFrame:
    """Count and mean unsigned amount per ``by`` from ``owner_totals`` rows."""
    agg = totals.groupBy(*by).agg(F.sum("postings").alias("postings"), F.sum("amount").alias("amount"))
    return agg.select(*by, "postings", (F.col("amount") / F.col("postings")).alias("value"))


def average_amounts(ledger: DataFrame, by: list[str]) -> DataFrame:
    """Count and mean unsigned amount per group; every posting weighs the same."""
    return ledger.groupBy(*by).agg(F.count(F.lit(1)).alias("postings"), F.avg("value").alias("value"))


def nest_entities(profiles: DataFrame, statements: DataFrame, signed: DataFrame) -> DataFrame:
    """One row per user: its accounts by id, each with its postings by (transactionId, value, type).

    Postings are gathered per account (a partial list per map task) before
    they meet the account and its owner, so no join sees single postings.
    """
    txn = F.struct("transactionId", "accountId", "value", "transactionType")
    lists = signed.groupBy("accountId").agg(F.sort_array(F.collect_list(txn)).alias("transactions"))
    per_account = lists.join(owned_accounts(profiles, statements), "accountId")
    acct = F.struct(F.col("accountId").alias("id"), "balance", "transactions")
    per_user = per_account.groupBy("userId").agg(
        F.first("address").alias("address"), F.sort_array(F.collect_list(acct)).alias("accounts"))
    return per_user.select(F.col("userId").alias("id"), "address", "accounts")


def entity_pages(profiles: DataFrame, statements: DataFrame, signed: DataFrame) -> DataFrame:
    """``nest_entities`` cut by the UTC day of the postings: one row per user and day, so no row grows with the years."""
    txn = F.struct("transactionId", "accountId", "value", "transactionType")
    lists = signed.groupBy("accountId", F.to_date("timestamp").alias("day")).agg(
        F.sort_array(F.collect_list(txn)).alias("transactions"))
    acct = F.struct(F.col("accountId").alias("id"), "balance", "transactions")
    pages = lists.join(owned_accounts(profiles, statements), "accountId").groupBy("userId", "day").agg(
        F.first("address").alias("address"), F.sort_array(F.collect_list(acct)).alias("accounts"))
    return pages.select(F.col("userId").alias("id"), "day", "address", "accounts")


def project_users(users: DataFrame) -> DataFrame:
    """Profiles reduced to the fields consumers need: id, address, country (one row per row in)."""
    keep = [c for c in ("partition", "offset") if c in users.columns]
    return users.select(*keep, "id", "address", "country")


def reduce_pairs(pairs: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Reduce (statement, posting) pairs to one balance report per statement.

    ``pairs`` holds a statement's ``account_partition``, ``account_offset``,
    ``accountId``, ``userId`` and ``balance`` next to each paired posting's
    ``signed``.  Grouping by the statement's record id, rather than by account,
    keeps two statements of one account apart.
    """
    per = pairs.groupBy("account_partition", "account_offset", "accountId", "userId", "balance").agg(
        F.sum("signed").alias("transactionsBalance"))
    return per.select("userId", "accountId", F.col("balance").alias("accountBalance"), "transactionsBalance",
                      within(F.col("balance"), F.col("transactionsBalance"), tolerance).alias("passed"))
