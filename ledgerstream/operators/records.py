"""Topic records: de-duplication, strict decoding, quarantine, encoding, re-keying and compaction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerstream.functions.keys import decimal_key, long_to_key
from ledgerstream.functions.payload import is_single_value, judged_fields, members, parse_wrapped
from ledgerstream.operators.ordered import running_aggregate
from ledgerstream.schemas import INSERTION, TRANSACTION, WITHDRAWAL, RecordSpec

RECORD_ID = ["topic", "partition", "offset"]
ON_ERROR = ("fail", "drop")


def distinct_records(raw: DataFrame) -> DataFrame:
    """Each topic record once: rows agreeing on (topic, partition, offset) are landing copies.

    Producer retries sit at other offsets and stay.  On a stream the state
    holds every record id seen, since a replayed copy may come at any time.
    """
    return raw.dropDuplicates(RECORD_ID)


def classify_records(raw: DataFrame, spec: RecordSpec) -> DataFrame:
    """The envelope plus ``rec`` (the decoded fields) and ``reason`` (null when the payload is valid).

    The fields stay in a struct because a payload field may share a name
    with an envelope column (a posting's ``value``).

    The parsed payload and its members are columns of their own on the way.
    Within one expression, Spark would parse the payload again for every
    field whose check is in a branch of ``reason``.
    """
    parsed = raw.withColumn("__json", parse_wrapped(F.col("value")))
    found = parsed.select(*raw.columns, is_single_value(F.col("__json")).alias("__single"),
                          *[m.alias(f"__member_{name}") for name, m in members(F.col("__json"), spec).items()])
    cols, reason = judged_fields(F.col("value"), F.col("__single"), {name: F.col(f"__member_{name}") for name in spec.names}, spec)
    return found.select(*raw.columns, F.struct(*cols).alias("rec"), reason.alias("reason"))


def emit_where(df: DataFrame, flag: str, column: str, keep: list[str]) -> DataFrame:
    """``keep`` columns and ``column`` of the rows whose boolean ``flag`` is true.

    ``column`` leaves through a generator (zero or one copy per row) rather
    than a filter.  The optimizer would push a filter on a decoded field,
    such as the not-null condition it infers for a join key, below any
    repartition into the scan and parse the payload there a second time;
    a condition on a generator's output stays above the generator.
    """
    return df.select(*keep, F.explode(F.when(F.col(flag), F.array(F.col(column)))).alias(column))


def _fail_on(reason: Column, what: str) -> Column:
    return F.when(reason.isNotNull(),
                  F.raise_error(F.concat(F.lit(f"invalid {what}: "), reason))).isNull()


def decode_records(raw: DataFrame, spec: RecordSpec, on_error: str = "fail",
                   distinct: bool = True) -> DataFrame:
    """Typed records of a topic: partition, offset, timestamp and the record's fields.

    ``on_error="fail"`` stops the job on the first invalid payload;
    ``"drop"`` sets invalid payloads aside (``quarantined`` returns them).
    Landing copies are removed after decoding, on the narrow typed columns,
    so the shuffle moves no payload bytes.  ``distinct=False`` keeps copies,
    for callers whose result does not change with them (max, min, exists).
    """
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}")
    classified = classify_records(raw, spec)
    if on_error == "fail":
        flag = _fail_on(F.col("reason"), spec.name)
    else:
        flag = F.col("reason").isNull()
    valid = emit_where(classified.withColumn("__ok", flag), "__ok", "rec", ["partition", "offset", "timestamp"])
    out = valid.select("partition", "offset", "timestamp", *[F.col(f"rec.{n}").alias(n) for n in spec.names])
    # Copies of a record agree in every column, so removing duplicate rows is
    # removing duplicate (partition, offset) pairs; as a plain distinct it runs
    # as a hash aggregate with map-side merging.
    return out.distinct() if distinct else out


def quarantined(raw: DataFrame, spec: RecordSpec, known_types_only: bool = False) -> DataFrame:
    """Records that cannot be used, once each, with their envelope unchanged and a reason.

    With ``known_types_only`` valid postings of a type other than Insertion or
    Withdrawal are set aside too.
    """
    return unusable_records(raw, spec, known_types_only).dropDuplicates(RECORD_ID)


def unusable_records(raw: DataFrame, spec: RecordSpec, known_types_only: bool = False) -> DataFrame:
    """``quarantined`` with landing copies."""
    classified = classify_records(raw, spec)
    reason = F.col("reason")
    if known_types_only:
        reason = F.coalesce(reason, F.when(
            ~F.col("rec.transactionType").isin(INSERTION, WITHDRAWAL), F.lit("unknown transactionType")))
    flagged = classified.withColumn("reason", reason).withColumn("__bad", F.col("reason").isNotNull())
    return emit_where(flagged, "__bad", "reason", ["topic", "partition", "offset", "timestamp", "key", "value"])


def sorted_out(raw: DataFrame, spec: RecordSpec, known_types_only: bool = True, distinct: bool = True) -> DataFrame:
    """Every record once, decoded or set aside, from one decode.

    Usable records have their decoded fields; the others have a ``reason``
    and their unchanged key and value, as ``record_key`` and ``payload``
    (a posting has a field named value).  With ``known_types_only`` valid
    postings of an unknown type are set aside too.  ``distinct=False`` keeps
    landing copies, for callers that remove them later.
    """
    c = classify_records(raw, spec)
    if known_types_only and spec is TRANSACTION:
        unknown = F.when(~F.col("rec.transactionType").isin(INSERTION, WITHDRAWAL), F.lit("unknown transactionType"))
        c = c.withColumn("reason", F.coalesce("reason", unknown))
    ok = F.col("reason").isNull()
    out = c.select(*RECORD_ID, "timestamp", F.when(~ok, F.col("key")).alias("record_key"),
                   F.when(~ok, F.col("value")).alias("payload"), "reason",
                   *[F.when(ok, F.col(f"rec.{n}")).alias(n) for n in spec.names])
    # Copies agree in every column, so one distinct removes them.
    return out.distinct() if distinct else out


def signed_transactions(decoded: DataFrame, on_unknown: str = "fail") -> DataFrame:
    """Postings with their signed amount: Insertion adds the value, Withdrawal subtracts it.

    Types match exactly (case and blanks matter).  Other types stop the job
    (``"fail"``) or are left out (``"drop"``); no sign is guessed.
    """
    if on_unknown not in ON_ERROR:
        raise ValueError(f"on_unknown must be one of {ON_ERROR}")
    tt = F.col("transactionType")
    signed = (F.when(tt == INSERTION, F.col("value"))
              .when(tt == WITHDRAWAL, -F.col("value")))
    if on_unknown == "fail":
        signed = signed.otherwise(F.raise_error(F.concat(F.lit("unknown transactionType: "), tt)))
        return decoded.withColumn("signed", signed)
    return decoded.filter(tt.isin(INSERTION, WITHDRAWAL)).withColumn("signed", signed)


def encode_records(df: DataFrame, fields: list[str], key: str, key_format: str = "long") -> DataFrame:
    """Keyed JSON records: value is a JSON object of ``fields``, key is ``key`` encoded.

    ``key_format="long"`` gives 8 bytes big-endian; ``"decimal"`` gives the id as text.
    Other columns of ``df`` are kept.
    """
    value = F.to_json(F.struct(*[F.col(f) for f in fields]))
    if key_format == "long":
        k = long_to_key(key)
    elif key_format == "decimal":
        k = decimal_key(key)
    else:
        raise ValueError("key_format must be 'long' or 'decimal'")
    return df.withColumn("__key", k).withColumn("__value", value) \
        .drop("key", "value").withColumnRenamed("__key", "key").withColumnRenamed("__value", "value")


def rekey(raw: DataFrame, spec: RecordSpec, field: str) -> DataFrame:
    """Valid records keyed by one of their long fields, value bytes unchanged.

    All valid records pass, whatever their content, so a consumer that
    partitions by key sees every record of one field value together.
    """
    flagged = classify_records(raw, spec).withColumn("__ok", F.col("reason").isNull())
    classified = emit_where(flagged, "__ok", "rec", ["partition", "offset", "timestamp", "value"])
    return (classified.select("partition", "offset", "timestamp",
                              long_to_key(F.col(f"rec.{field}")).alias("key"), "value")
            # Copies agree in every column; a distinct needs no sort, unlike dropDuplicates with payloads in its rows.
            .distinct())


def compact_topic(raw: DataFrame) -> DataFrame:
    """Log compaction: per (partition, key) the record with the greatest offset, unless it is a tombstone.

    Payloads are not judged; records without a key are dropped.  One
    aggregate with partial merging, so a hot key costs no more than others.
    """
    newest = (raw.filter(F.col("key").isNotNull())
              .groupBy("partition", "key")
              .agg(F.max(F.struct("offset", "timestamp", "value")).alias("n")))
    return (newest.select("partition", "key", "n.offset", "n.timestamp", "n.value")
            .filter(F.col("value").isNotNull()))


def late_records(raw: DataFrame, delay_ms: int, offsets_per_slice: int = 1_000_000) -> DataFrame:
    """Records whose time is more than ``delay_ms`` behind the newest time seen earlier in their partition.

    ``seen`` is the greatest timestamp among records of the same topic
    partition with a smaller offset.  A topic partition is one long ordered
    log, so the running maximum is taken in offset slices (see
    ``running_aggregate``) rather than in one task per partition.
    """
    recs = raw.select("topic", "partition", "offset", "timestamp").dropDuplicates(RECORD_ID)
    seen = running_aggregate(
        recs, ["topic", "partition"], ["offset"],
        F.floor(F.col("offset") / F.lit(offsets_per_slice)).cast("long"),
        "timestamp", agg="max", out="seen", inclusive=False)
    lateness = F.unix_millis("seen") - F.unix_millis("timestamp")
    return (seen.filter(F.col("seen").isNotNull() & (lateness > delay_ms))
            .select("topic", "partition", "offset", "timestamp", "seen", lateness.alias("lateness_ms")))
