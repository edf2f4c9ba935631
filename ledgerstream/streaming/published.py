"""The ledger as topics: users, balance reports and statistics, published from the three input topics.

The published topics read like the input topics. Their newest record per key
stands for the key; a record without a value withdraws it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerstream.schemas import INSERTION, ORIGINAL_USER, WITHDRAWAL
from ledgerstream.sources.topics import snapshot_topic, topic_batch
from ledgerstream.streaming.jobs import StreamPaths, account_books, decoded_repeatedly, quarantine_stream, reports_of, run_all
from ledgerstream.streaming.sinks import UpsertTable

#: What the values of each topic hold.
TOPICS = {
    "users": "id long, address string, country string",
    "balance_reports": "userId long, accountId long, accountBalance double, transactionsBalance double, passed boolean",
    "statistics": "country string, transactionType string, value double",
}


KINDS = (INSERTION, WITHDRAWAL)
#: What is kept of each account: its newest statement and its postings, in all and by type.
BOOKS = ("accountId long, stmt struct<timestamp: timestamp, partition: int, offset: long, userId: long, balance: double>, net double, n long, "
         + ", ".join(f"{kind} struct<postings: long, amount: double>" for kind in KINDS))


def _totals(kind: str) -> Column:
    """Count and unsigned amount of the postings of one type."""
    hit = F.col("transactionType") == kind
    return F.struct(F.count_if(hit).alias("postings"), F.sum(F.when(hit, F.col("value"))).alias("amount"))


def _records(rows: DataFrame, key, topic: str) -> DataFrame:
    """Keyed JSON records of a topic."""
    return rows.select(key.alias("key"), F.to_json(F.struct(*StructType.fromDDL(TOPICS[topic]).names)).alias("value"))


def standing_records(spark: SparkSession, root: str, topic: str) -> DataFrame:
    """The record that stands for each key of a published topic: key and decoded fields."""
    rows = snapshot_topic(spark, topic, "files", f"{root}/topics/{topic}")
    newest = rows.groupBy("key").agg(F.max(F.struct("offset", "value")).alias("newest")).filter("newest.value is not null")
    decoded = F.from_json(F.col("newest.value").cast("string"), StructType.fromDDL(TOPICS[topic]))
    return newest.select(F.col("key").cast("string").alias("key"), decoded.alias("r")).select("key", "r.*")


def _publish_statistics(spark: SparkSession, root: str, books: UpsertTable) -> None:
    """Publish the statistics that changed, and withdraw those of groups without postings; owners are the published users."""
    kinds = F.array(*[F.struct(F.lit(kind).alias("transactionType"), f"{kind}.postings", f"{kind}.amount") for kind in KINDS])
    totals = books.read(spark).select(F.col("stmt.userId").alias("userId"), F.inline(kinds)).filter("postings > 0")
    owners = standing_records(spark, root, "users").select(F.col("id").alias("userId"), "country")
    now = (totals.join(owners, "userId").groupBy("country", "transactionType").agg((F.sum("amount") / F.sum("postings")).alias("value"))
           .withColumn("key", F.concat_ws(":", "country", "transactionType")))
    before = standing_records(spark, root, "statistics").select("key", F.col("value").alias("published"))
    changed = now.join(before, "key", "full").filter("not (value <=> published)").persist()
    try:
        if not changed.isEmpty():
            newest = snapshot_topic(spark, "statistics", "files", f"{root}/topics/statistics").agg(F.max("offset")).first()[0]
            batch = 0 if newest is None else (newest >> 33) + 1
            record = F.to_json(F.struct(*StructType.fromDDL(TOPICS["statistics"]).names))
            topic_batch(f"{root}/topics/statistics", "statistics")(
                changed.select("key", F.when(F.col("value").isNotNull(), record).alias("value")), batch)
    finally:
        changed.unpersist()


def ledger_topics(raw_users: DataFrame, raw_accounts: DataFrame, raw_transactions: DataFrame, root: str) -> None:
    """Bring the topics users, balance_reports and statistics under ``root`` up to date with the input topics.

    Every query has a checkpoint and writes each batch once, so a stopped job
    goes on where it was. Unusable records are set aside under ``root``.
    """
    spark = raw_users.sparkSession
    for topic in TOPICS:
        # An empty batch makes sure that the topic is there.
        topic_batch(f"{root}/topics/{topic}", topic)(spark.createDataFrame([], "key string, value string"), -1)
    newest = decoded_repeatedly(raw_users, ORIGINAL_USER).groupBy("id").agg(
        F.max(F.struct("timestamp", "partition", "offset", "address", "country")).alias("n")).select("id", "n.address", "n.country")

    def written(rows: DataFrame, topic: str, write):
        return (rows.writeStream.queryName(f"publish_{topic}").outputMode("update").option("checkpointLocation", f"{root}/{topic}-checkpoint")
                .foreachBatch(write).trigger(availableNow=True).start())

    books = UpsertTable(f"{root}/books", ["accountId"], schema=StructType.fromDDL(BOOKS))

    def keep_and_report(batch: DataFrame, batch_id: int) -> None:
        books.write_batch(batch, batch_id)
        # Read back, so that the postings are added up once.
        reports = reports_of(books.read_batch(spark, batch_id))
        topic_batch(f"{root}/topics/balance_reports", "balance_reports")(_records(reports, F.col("key"), "balance_reports"), batch_id)

    run_all([
        quarantine_stream({"user_records": raw_users, "account_records": raw_accounts, "transaction_records": raw_transactions}, StreamPaths(root)),
        written(_records(newest, F.col("id").cast("string"), "users"), "users", topic_batch(f"{root}/topics/users", "users")),
        written(account_books(raw_accounts, raw_transactions, **{kind: _totals(kind) for kind in KINDS}), "balance_reports", keep_and_report)])
    books.compact(spark)
    _publish_statistics(spark, root, books)
