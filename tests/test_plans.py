"""Physical plans: what must hold for the jobs to scale."""

from __future__ import annotations

import pytest

from ledgerstream.operators.records import quarantined, rekey
from ledgerstream.plans import  inputs, ledger
from ledgerstream.schemas import TRANSACTION


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_a_payload_is_parsed_once_and_not_sorted(spark, data_dir):
    raw = inputs.raw(spark, f"{data_dir}/sf0.001", "transaction_records")
    rekeyed = _plan(rekey(raw, TRANSACTION, "accountId"))
    assert rekeyed.count("parseJson") == 1 and "Sort" not in rekeyed
    assert _plan(quarantined(raw, TRANSACTION, known_types_only=True)).count("parseJson") == 1


@pytest.mark.parametrize("job", [ledger.ledger_rows, ledger.transactions_before_account_open], ids=lambda j: j.__name__)
def test_the_clearing_account_is_split_in_joins(spark, data_dir, job):
    low = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
           "spark.sql.adaptive.coalescePartitions.enabled": "false", "spark.sql.shuffle.partitions": "64",
           "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k", "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
           "spark.ledgerstream.decodePartitions": "8"}
    before = {k: spark.conf.get(k, None) for k in low}
    try:
        for k, v in low.items():
            spark.conf.set(k, v)
        df = job(spark, f"{data_dir}/sf0.01")
        df.collect()
        assert "skew=true" in _plan(df)
    finally:
        for k, v in before.items():
            spark.conf.unset(k) if v is None else spark.conf.set(k, v)
