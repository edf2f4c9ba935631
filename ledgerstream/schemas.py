"""Record types of the ledger topics and of the reports built from them."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The envelope every topic record arrives in, as a topic consumer sees it.
ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# Landed table name and the topic each one copies.
TOPICS = {
    "user_records": "bank.customer-profiles",
    "account_records": "bank.account-balances",
    "transaction_records": "bank.ledger-postings",
}

# The two posting types with a sign; any other type is unusable for balances.
INSERTION = "Insertion"
WITHDRAWAL = "Withdrawal"


@dataclass(frozen=True)
class Field:
    name: str
    kind: str  # "long", "int", "string" or "number"

    @property
    def spark_type(self) -> T.DataType:
        return {"long": T.LongType(), "int": T.IntegerType(),
                "string": T.StringType(), "number": T.DoubleType()}[self.kind]


@dataclass(frozen=True)
class RecordSpec:
    """A fixed payload schema: every field is required and non-null."""
    name: str
    fields: tuple[Field, ...]
    id_field: str

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(f.name, f.spark_type) for f in self.fields])

    @property
    def names(self) -> list[str]:
        return [f.name for f in self.fields]


ORIGINAL_USER = RecordSpec("original_user", (
    Field("id", "long"), Field("name", "string"), Field("surname", "string"),
    Field("address", "string"), Field("age", "int"), Field("country", "string"),
), "id")

ACCOUNT = RecordSpec("account", (
    Field("id", "long"), Field("userId", "long"), Field("balance", "number"),
), "id")

TRANSACTION = RecordSpec("transaction", (
    Field("transactionId", "long"), Field("accountId", "long"),
    Field("value", "number"), Field("transactionType", "string"),
), "transactionId")

SPEC_BY_TABLE = {
    "user_records": ORIGINAL_USER,
    "account_records": ACCOUNT,
    "transaction_records": TRANSACTION,
}

USER = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("address", T.StringType()),
    T.StructField("country", T.StringType()),
])

BALANCE_REPORT = T.StructType([
    T.StructField("userId", T.LongType()), T.StructField("accountId", T.LongType()),
    T.StructField("accountBalance", T.DoubleType()),
    T.StructField("transactionsBalance", T.DoubleType()),
    T.StructField("passed", T.BooleanType()),
])
