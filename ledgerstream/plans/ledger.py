"""Jobs over the joined ledger: current tables, statistics, nested entities and account activity."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerstream.operators.ledger import (average_amounts_by_owner, collect_transactions, nest_entities,
                                           owner_totals)
from ledgerstream.operators.ledger import project_users as project_user_fields
from ledgerstream.operators.ordered import previous_row, running_aggregate, time_slice
from ledgerstream.operators.triples import (TRIPLE, accounts_near_postings, triple_accounts, triple_postings, triple_users,
                                            users_near_accounts)
from ledgerstream.plans import inputs
from ledgerstream.session import run_folder
from ledgerstream.streaming.sinks import UpsertTable


def project_users(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each valid profile record reduced to id, address and country."""
    return project_user_fields(inputs.users(spark, base_dir))


def latest_user_profiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current profile of every user id."""
    return inputs.profiles(spark, base_dir)


def latest_account_statements(spark: SparkSession, base_dir: str) -> DataFrame:
    """The current statement of every account id."""
    return inputs.statements(spark, base_dir)


def user_profile_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every version of every profile with the period it was current.

    The next version's time comes from a lag in reverse order, sliced by day
    so that an id with very many versions is spread over tasks.
    """
    return profile_versions(inputs.users(spark, base_dir))


def ledger_rows(spark: SparkSession, base_dir: str) -> DataFrame:
    """One row per usable posting with its current account statement and owner's profile."""
    return inputs.ledger(spark, base_dir).select(
        "partition", "offset", "transactionId", "accountId", "value", "transactionType", "timestamp",
        "balance", "userId", "address", "country")


def country_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Mean unsigned posting amount per owner country and transaction type.

    Postings are summed per account and type before meeting the statements
    and profiles; the mean is the summed amount over the summed count.
    """
    totals = owner_totals(inputs.profiles(spark, base_dir), inputs.statements(spark, base_dir),
                          inputs.postings(spark, base_dir), ["transactionType"])
    return average_amounts_by_owner(totals, ["country", "transactionType"]).select(
        "country", "transactionType", "value")


def daily_country_statistics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Posting count and mean unsigned amount per UTC day, owner country and transaction type."""
    post = inputs.postings(spark, base_dir).withColumn("day", F.to_date("timestamp"))
    totals = owner_totals(inputs.profiles(spark, base_dir), inputs.statements(spark, base_dir), post,
                          ["day", "transactionType"])
    return average_amounts_by_owner(totals, ["day", "country", "transactionType"]).select(
        "day", "country", "transactionType", "postings", "value")


def user_entities(spark: SparkSession, base_dir: str) -> DataFrame:
    """One nested record per user: accounts by id, each with its postings."""
    return nest_entities(inputs.profiles(spark, base_dir), inputs.statements(spark, base_dir), inputs.postings(spark, base_dir))


def users_per_country(spark: SparkSession, base_dir: str) -> DataFrame:
    """Customers and their mean stated age per country of the current profile."""
    return inputs.profiles(spark, base_dir).groupBy("country").agg(
        F.count(F.lit(1)).alias("users"), F.avg("age").alias("avg_age"))


def account_transaction_lists(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's usable postings gathered into one ordered list."""
    return collect_transactions(inputs.postings(spark, base_dir))


def account_activity_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per account: postings, distinct ids, money in, money out, first and last posting time."""
    p = inputs.postings(spark, base_dir)
    return p.groupBy("accountId").agg(
        F.count(F.lit(1)).alias("postings"), F.count_distinct("transactionId").alias("distinct_ids"),
        F.coalesce(F.sum(F.when(F.col("transactionType") == "Insertion", F.col("value"))),
                   F.lit(0.0)).alias("inserted"),
        F.coalesce(F.sum(F.when(F.col("transactionType") == "Withdrawal", F.col("value"))),
                   F.lit(0.0)).alias("withdrawn"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))


def orphan_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings naming an account with no valid account record, per account id.

    Postings shrink to one row per account before the anti-join with the
    (copy-tolerant) set of known account ids.
    """
    per_account = inputs.postings(spark, base_dir).groupBy("accountId").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("value").alias("amount"),
        F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
    known = inputs.accounts(spark, base_dir, distinct=False).select(F.col("id").alias("accountId"))
    return per_account.join(known, "accountId", "left_anti")


def accounts_without_transactions(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current statements of accounts that no usable posting names.

    Postings shrink to the distinct account ids on the map side before the anti-join.
    """
    used = inputs.postings(spark, base_dir, distinct=False).select(F.col("accountId").alias("id")).distinct()
    return inputs.statements(spark, base_dir).join(used, "id", "left_anti")


def accounts_with_unknown_user(spark: SparkSession, base_dir: str) -> DataFrame:
    """Current statements whose owner has no valid profile record."""
    known = inputs.users(spark, base_dir, distinct=False).select(F.col("id").alias("userId"))
    st = inputs.statements(spark, base_dir)
    return st.join(known, "userId", "left_anti").select("id", "userId", "balance", "updated_at")


def onboarding_latency(spark: SparkSession, base_dir: str) -> DataFrame:
    """Time from a user's first profile record to the first statement of an account naming the user."""
    first_seen = inputs.users(spark, base_dir, distinct=False).groupBy("id").agg(
        F.min("timestamp").alias("first_seen"))
    first_acct = inputs.accounts(spark, base_dir, distinct=False).groupBy(F.col("userId").alias("id")).agg(
        F.min("timestamp").alias("first_account"))
    j = first_seen.join(first_acct, "id")
    return j.select("id", "first_seen", "first_account",
                    (F.unix_millis("first_account") - F.unix_millis("first_seen")).alias("latency_ms"))


def transactions_before_account_open(spark: SparkSession, base_dir: str) -> DataFrame:
    """Postings dated before their account's first statement.

    The opening times leave their aggregate in another partitioning than the
    join's.  Both sides are then shuffled for the join, and adaptive execution
    may split an account with a large share of the postings.
    """
    opened = inputs.accounts(spark, base_dir, distinct=False).groupBy(F.col("id").alias("accountId")).agg(
        F.min("timestamp").alias("opened_at")).repartition("opened_at")
    j = inputs.postings(spark, base_dir).join(opened, "accountId").filter(
        F.col("timestamp") < F.col("opened_at"))
    return j.select("partition", "offset", "accountId", "transactionId", "timestamp", "opened_at",
                    (F.unix_millis("opened_at") - F.unix_millis("timestamp")).alias("lead_ms"))


def top_accounts_per_day(spark: SparkSession, base_dir: str, k: int = 3, spread: int = 64) -> DataFrame:
    """The ``k`` accounts with the most postings on each UTC day (ties by account id).

    Two-stage top-k: candidates per (day, account-hash group) first, so no
    task ranks all accounts of a day; then the final rank over the candidates.
    """
    counts = inputs.postings(spark, base_dir).groupBy(F.to_date("timestamp").alias("day"), "accountId") \
        .agg(F.count(F.lit(1)).alias("postings"))
    rank_order = [F.col("postings").desc(), F.col("accountId").asc()]
    grp = F.pmod(F.xxhash64("accountId"), F.lit(spread))
    w1 = Window.partitionBy("day", grp).orderBy(*rank_order)
    cand = counts.withColumn("r", F.row_number().over(w1)).filter(F.col("r") <= k)
    w2 = Window.partitionBy("day").orderBy(*rank_order)
    top = cand.withColumn("rank", F.row_number().over(w2).cast("int")).filter(F.col("rank") <= k)
    return top.select("day", "rank", "accountId", "postings")


def top_accounts_by_turnover(spark: SparkSession, base_dir: str, k: int = 100) -> DataFrame:
    """The ``k`` accounts with the largest total unsigned posting amount.

    Sort-and-limit becomes a distributed top-k (each task keeps its best
    ``k``); only the ``k`` winners are ranked in one place.
    """
    per_account = inputs.postings(spark, base_dir).groupBy("accountId").agg(
        F.sum("value").alias("turnover"), F.count(F.lit(1)).alias("postings"))
    top = per_account.orderBy(F.col("turnover").desc(), F.col("accountId").asc()).limit(k)
    w = Window.orderBy(F.col("turnover").desc(), F.col("accountId").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "accountId", "turnover", "postings")


def ledger_rows_interval(spark: SparkSession, base_dir: str, bound_ms: int = 30_000) -> DataFrame:
    """Profile, statement and posting triples, each adjacent pair within 30 s (both ends in)."""
    owned = users_near_accounts(triple_users(inputs.users(spark, base_dir)), triple_accounts(inputs.accounts(spark, base_dir)), bound_ms)
    return accounts_near_postings(owned, triple_postings(inputs.postings(spark, base_dir)), bound_ms).select(*TRIPLE)


# DuckDB statements of what the ledger jobs return, over the landed tables.
PROJECT_USERS_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT partition, "offset", id, address, country FROM users"""

LATEST_USER_PROFILES_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT id, name, surname, address, age, country, updated_at FROM profiles"""

LATEST_ACCOUNT_STATEMENTS_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT id, userId, balance, updated_at FROM statements"""

USER_PROFILE_HISTORY_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT id, row_number() OVER w AS version, partition, "offset", name, surname, address, age, country,
       timestamp AS valid_from, lead(timestamp) OVER w AS valid_to, lead(timestamp) OVER w IS NULL AS is_current
FROM users WINDOW w AS (PARTITION BY id ORDER BY timestamp, partition, "offset")"""

LEDGER_ROWS_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT partition, "offset", transactionId, accountId, value, transactionType, timestamp, balance, userId,
       address, country FROM ledger"""

COUNTRY_STATISTICS_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT country, transactionType, avg(value) AS value FROM ledger GROUP BY country, transactionType"""

DAILY_COUNTRY_STATISTICS_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, country, transactionType, count(*) AS postings, avg(value) AS value
FROM ledger GROUP BY ALL"""

USERS_PER_COUNTRY_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT country, count(*) AS users, avg(age) AS avg_age FROM profiles GROUP BY country"""

ACCOUNT_ACTIVITY_SUMMARY_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT accountId, count(*) AS postings, count(DISTINCT transactionId) AS distinct_ids,
       coalesce(sum(value) FILTER (WHERE transactionType = 'Insertion'), 0) AS inserted,
       coalesce(sum(value) FILTER (WHERE transactionType = 'Withdrawal'), 0) AS withdrawn,
       min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM postings GROUP BY accountId"""

ORPHAN_TRANSACTIONS_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT accountId, count(*) AS postings, sum(value) AS amount, min(timestamp) AS first_ts, max(timestamp) AS last_ts
FROM postings WHERE accountId NOT IN (SELECT id FROM accounts) GROUP BY accountId"""

ACCOUNTS_WITHOUT_TRANSACTIONS_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT id, userId, balance, updated_at FROM statements WHERE id NOT IN (SELECT accountId FROM postings)"""

ACCOUNTS_WITH_UNKNOWN_USER_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT id, userId, balance, updated_at FROM statements WHERE userId NOT IN (SELECT id FROM users)"""

ONBOARDING_LATENCY_SQL = inputs.DECODED_VIEWS_SQL + """,
f AS (SELECT id, min(timestamp) AS first_seen FROM users GROUP BY id),
g AS (SELECT userId AS id, min(timestamp) AS first_account FROM accounts GROUP BY userId)
SELECT id, first_seen, first_account, epoch_ms(first_account) - epoch_ms(first_seen) AS latency_ms
FROM f JOIN g USING (id)"""

TRANSACTIONS_BEFORE_ACCOUNT_OPEN_SQL = inputs.DECODED_VIEWS_SQL + """,
o AS (SELECT id, min(timestamp) AS opened_at FROM accounts GROUP BY id)
SELECT p.partition, p."offset", p.accountId, p.transactionId, p.timestamp, o.opened_at,
       epoch_ms(o.opened_at) - epoch_ms(p.timestamp) AS lead_ms
FROM postings p JOIN o ON p.accountId = o.id WHERE p.timestamp < o.opened_at"""

TOP_ACCOUNTS_PER_DAY_SQL = inputs.DECODED_VIEWS_SQL + """,
c AS (SELECT CAST(timezone('UTC', timestamp) AS DATE) AS day, accountId, count(*) AS postings FROM postings GROUP BY ALL)
SELECT day, CAST(rank AS INTEGER) AS rank, accountId, postings FROM (
  SELECT *, row_number() OVER (PARTITION BY day ORDER BY postings DESC, accountId) AS rank FROM c)
WHERE rank <= 3"""

TOP_ACCOUNTS_BY_TURNOVER_SQL = inputs.DECODED_VIEWS_SQL + """,
c AS (SELECT accountId, sum(value) AS turnover, count(*) AS postings FROM postings GROUP BY accountId)
SELECT CAST(rank AS INTEGER) AS rank, accountId, turnover, postings FROM (
  SELECT *, row_number() OVER (ORDER BY turnover DESC, accountId) AS rank FROM c) WHERE rank <= 100"""

LEDGER_ROWS_INTERVAL_SQL = inputs.DECODED_VIEWS_SQL + """
SELECT u.partition AS user_partition, u."offset" AS user_offset, a.partition AS account_partition,
       a."offset" AS account_offset, t.partition AS txn_partition, t."offset" AS txn_offset,
       u.id AS userId, u.country, t.accountId, a.balance, t.transactionId, t.signed
FROM users u JOIN accounts a ON a.userId = u.id
  AND abs(epoch_ms(a.timestamp) - epoch_ms(u.timestamp)) <= 30000
JOIN postings t ON t.accountId = a.id AND abs(epoch_ms(t.timestamp) - epoch_ms(a.timestamp)) <= 30000"""


def user_entity_records(spark: SparkSession, base_dir: str) -> DataFrame:
    """User entities as records to publish: decimal user id key, JSON entity value."""
    ent = user_entities(spark, base_dir)
    return ent.select(F.col("id").cast("string").alias("key"), F.to_json(F.struct("id", "address", "accounts"))
                      .alias("value"))


def publish_user_entities(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Publish every user's entity as keyed JSON into the table at ``folder``; returns what it now holds.

    A publication replaces the one before as a whole, so a changed entity is
    replaced and a user without accounts is gone.  Without a folder the table is a new one.
    """
    target = UpsertTable(folder or f"{run_folder(spark, 'user_entities')}/table", ["key"])
    target.write_batch(user_entity_records(spark, base_dir), target.newest_batch(spark) + 1)
    return target.read_newest(spark)


def keep_profile_history(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Merge the profile records that the history at ``folder`` lacks into it; returns the new history.

    Each merge writes the next version of the table.  Without a folder the history is a new one.
    """
    table = UpsertTable(folder or f"{run_folder(spark, 'profile_history')}/table", ["partition", "offset"])
    records, version = inputs.users(spark, base_dir), table.newest_batch(spark)
    if version < 0:
        merged = profile_versions(records)
    else:
        history = table.read_newest(spark)
        merged = merge_profile_history(history, records.join(history.select("partition", "offset"), ["partition", "offset"], "left_anti"))
    table.write_batch(merged, version + 1)
    return table.read_newest(spark)


def account_transaction_pages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each account's postings of one UTC day as one ordered list.

    A list per day keeps every row small, also for an account whose whole
    history would not fit in one.
    """
    day = F.to_date("timestamp").alias("day")
    item = F.struct("transactionId", "value", "transactionType")
    pages = inputs.postings(spark, base_dir).groupBy("accountId", day).agg(F.sort_array(F.collect_list(item)).alias("transactions"))
    return pages.select("accountId", "day", F.size("transactions").cast("long").alias("postings"), "transactions")


def merge_profile_history(history: DataFrame, new_users: DataFrame) -> DataFrame:
    """Merge newly arrived profile records into a profile history table.

    Only the ids with new records are rebuilt: their existing versions and the
    new records are ordered again, which closes the previous current row
    and numbers the new versions.  Other ids pass through unchanged.  Writing
    the result as the table's next version completes the merge.
    """
    cols = ["id", "partition", "offset", "name", "surname", "address", "age", "country"]
    touched = new_users.select("id").distinct()
    keep = history.join(touched, "id", "left_anti")
    old = history.join(touched, "id", "left_semi").select(*cols, F.col("valid_from").alias("timestamp"))
    redo = old.unionByName(new_users.select(*cols, "timestamp")).dropDuplicates(["partition", "offset"])
    return keep.unionByName(profile_versions(redo))


def profile_versions(users: DataFrame, slice_ms: int = 86_400_000) -> DataFrame:
    """Every profile record as a version with its validity period (see user_profile_history)."""
    order = ["timestamp", "partition", "offset"]
    rev = users.select("*", (-F.unix_micros("timestamp")).alias("r_ts"), (-F.col("partition")).alias("r_p"),
                       (-F.col("offset")).alias("r_o"))
    nxt = previous_row(rev, ["id"], ["r_ts", "r_p", "r_o"],
                       F.floor(F.col("r_ts") / F.lit(slice_ms * 1000)).cast("long"), "timestamp", "valid_to")
    ver = running_aggregate(nxt, ["id"], order, time_slice("timestamp", slice_ms), F.lit(1), "count", "version")
    return ver.select("id", "version", "partition", "offset", "name", "surname", "address", "age", "country",
                      F.col("timestamp").alias("valid_from"), "valid_to",
                      F.col("valid_to").isNull().alias("is_current"))
