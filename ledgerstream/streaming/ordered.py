"""Ordered per-account streams: running balances and as-of balance reports.

Analytic windows are not allowed on streams, and a stream's rows arrive in
no particular order.  Each account's statements and postings therefore go
through one state function (``applyInPandasWithState``): rows wait in the
account's state until the watermark has passed them, are then released in
(time, side, partition, offset) order, and update a running sum kept in
state.  An event-time timeout wakes an account whose rows are waiting when
no new rows come.  The state of an account is its running sum plus the rows
of the last watermark delay; rows older than what was already released are
too late and are dropped.
"""

from __future__ import annotations

import json
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from ledgerstream.streaming.jobs import StreamPaths

POSTING, STATEMENT = 0, 1
_COLS = ["t", "side", "partition", "offset", "transactionId", "signed", "userId", "balance"]
STATE_SCHEMA = "total double, n long, last string, buf string"
RUNNING_SCHEMA = ("accountId long, partition int, offset long, timestamp timestamp, transactionId long, "
                  "seq long, runningBalance double")
ASOF_SCHEMA = ("partition int, offset long, userId long, accountId long, accountBalance double, "
               "transactionsBalance double, passed boolean")


def merged_events(statements: DataFrame | None, postings: DataFrame, delay: str) -> DataFrame:
    """Statements and signed postings as one watermarked stream keyed by account.

    Long columns are never null (0 where a side has no value), so that no id
    passes through a nullable pandas column and loses precision.
    """
    p = postings.select("accountId", "timestamp", F.lit(POSTING).alias("side"), "partition", "offset",
                        "transactionId", "signed", F.lit(0).cast("long").alias("userId"),
                        F.lit(0.0).alias("balance"))
    if statements is None:
        return p.withColumn("t", F.unix_micros("timestamp")).withWatermark("timestamp", delay)
    a = statements.select(F.col("id").alias("accountId"), "timestamp", F.lit(STATEMENT).alias("side"),
                          "partition", "offset", F.lit(0).cast("long").alias("transactionId"),
                          F.lit(0.0).alias("signed"), "userId", "balance")
    both = a.unionByName(p).withColumn("t", F.unix_micros("timestamp"))
    return both.withWatermark("timestamp", delay)


def _release(emit: str, tolerance: float):
    def fn(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        account = int(key[0])
        if state.exists:
            total, n, last, buf = state.get
            last = json.loads(last) if last else None
            buf = json.loads(buf)
        else:
            total, n, last, buf = 0.0, 0, None, []
        if not state.hasTimedOut:
            for pdf in pdfs:
                buf.extend(pdf[_COLS].astype(object).values.tolist())
        wm = state.getCurrentWatermarkMs() * 1000
        buf.sort(key=lambda r: (r[0], r[1], r[2], r[3]))
        out = []
        keep = []
        for r in buf:
            order = [r[0], r[1], r[2], r[3]]
            if r[0] >= wm:
                keep.append(r)
                continue
            if last is not None and order <= last:
                continue  # arrived after later rows were released: too late
            last = order
            if r[1] == POSTING:
                total += float(r[5])
                n += 1
                if emit == "running":
                    out.append((account, int(r[2]), int(r[3]), pd.Timestamp(int(r[0]), unit="us"), int(r[4]), n,
                                total))
            elif emit == "asof" and n > 0:
                out.append((int(r[2]), int(r[3]), int(r[6]), account, float(r[7]), total,
                            abs(float(r[7]) - total) <= tolerance))
        state.update((total, n, json.dumps(last), json.dumps(keep)))
        if keep:
            state.setTimeoutTimestamp(int(min(r[0] for r in keep) // 1000) + 1)
        cols = RUNNING_SCHEMA if emit == "running" else ASOF_SCHEMA
        names = [c.split()[0] for c in cols.split(", ")]
        yield pd.DataFrame(out, columns=names)
    return fn


def _start(events: DataFrame, emit: str, paths: StreamPaths, name: str, tolerance: float = 0.01) -> StreamingQuery:
    schema = RUNNING_SCHEMA if emit == "running" else ASOF_SCHEMA
    out = events.groupBy("accountId").applyInPandasWithState(
        _release(emit, tolerance), schema, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    return (out.writeStream.queryName(name).outputMode("append")
            .option("checkpointLocation", paths.checkpoint).format("parquet")
            .trigger(availableNow=True).start(paths.output))


def running_balances_stream(postings: DataFrame, paths: StreamPaths, delay: str = "10 seconds",
                            name: str = "running_balances") -> StreamingQuery:
    """Balance of each account after every posting, released in event-time order as the watermark passes."""
    return _start(merged_events(None, postings, delay), "running", paths, name)


def asof_reports_stream(statements: DataFrame, postings: DataFrame, paths: StreamPaths,
                        delay: str = "10 seconds", tolerance: float = 0.01,
                        name: str = "verify_balances_asof") -> StreamingQuery:
    """One report per statement: its balance against the signed sum of the postings up to its time.

    Postings at the statement's instant count.  Equal to the batch reports
    for rows that arrive within the watermark delay.
    """
    return _start(merged_events(statements, postings, delay), "asof", paths, name, tolerance)


def window_reports_stream(statements: DataFrame, running: DataFrame, paths: StreamPaths,
                          window: str = "30 seconds", delay: str = "10 seconds", tolerance: float = 0.01,
                          name: str = "verify_balances_window") -> StreamingQuery:
    """Each statement paired with every running balance of its account in the same tumbling window.

    ``running`` is the stream of running balances (``running_balances_stream``
    output read back as a stream).  Both sides carry a watermark and join on
    the account and the event-time window itself, so join state is dropped
    once the watermark passes a window.
    """
    a = (statements.withWatermark("timestamp", delay)
         .select(F.col("partition").alias("account_partition"), F.col("offset").alias("account_offset"),
                 F.col("id").alias("a_id"), "userId", "balance", F.window("timestamp", window).alias("a_w")))
    r = (running.withWatermark("timestamp", delay)
         .select("accountId", F.col("partition").alias("txn_partition"), F.col("offset").alias("txn_offset"),
                 "runningBalance", F.window("timestamp", window).alias("r_w")))
    j = a.join(r, (F.col("a_id") == F.col("accountId")) & (F.col("a_w") == F.col("r_w")))
    out = j.select("account_partition", "account_offset", "txn_partition", "txn_offset",
                   F.col("a_w.start").alias("window_start"), "userId", "accountId",
                   F.col("balance").alias("accountBalance"), F.col("runningBalance").alias("transactionsBalance"),
                   (F.abs(F.col("balance") - F.col("runningBalance")) <= F.lit(tolerance)).alias("passed"))
    return (out.writeStream.queryName(name).outputMode("append")
            .option("checkpointLocation", paths.checkpoint).format("parquet")
            .trigger(availableNow=True).start(paths.output))
