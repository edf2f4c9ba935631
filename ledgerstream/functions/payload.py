"""Strict decoding of JSON payloads against a fixed record schema.

A payload is valid when it is exactly one JSON object, with nothing after it,
holding every field of the record under its exact, case-sensitive name with a
non-null value of the declared JSON type.  Extra members are ignored.

Spark's ``from_json`` is lenient (a number is accepted in a string field and
text after the closing brace is ignored), so the payload is parsed once into a
VARIANT, which keeps the JSON type of every value.  The variant parser is
strict about quoting, NaN, leading zeros and trailing commas but stops after
the first complete value, so the text is wrapped as ``[payload, END]``: the
wrapper parses to a two-element array ending in END only when the payload is
a single value with nothing after it.  Everything runs inside the JVM.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerstream.schemas import Field, RecordSpec

# A JSON string no real payload ends with: control characters must be escaped
# in JSON text, so it cannot be produced by accident.
END_MARK = "\u0001end-of-payload\u0002"
_END_JSON = '"\\u0001end-of-payload\\u0002"'

_INT_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
INT_MIN, INT_MAX = -(2 ** 31), 2 ** 31 - 1


def payload_text(value: Column) -> Column:
    """The payload bytes as text; null when they are not valid UTF-8."""
    text = value.cast("string")
    return F.when(F.is_valid_utf8(text), text)


def parse_wrapped(value: Column) -> Column:
    """VARIANT of ``[payload, END]``; null when that text is not JSON."""
    return F.try_parse_json(F.concat(F.lit("["), payload_text(value), F.lit("," + _END_JSON + "]")))


def is_single_value(wrapped: Column) -> Column:
    """True when the wrapped parse saw the whole payload as one JSON value."""
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    return F.coalesce(
        (F.size(items) == 2) & (F.try_variant_get(wrapped, "$[1]", "string") == F.lit(END_MARK)),
        F.lit(False))


def _member(wrapped: Column, name: str) -> Column:
    # Bracket notation keeps any member name literal; lookups are case-sensitive.
    escaped = name.replace("\\", "\\\\").replace("'", "\\'")
    return F.try_variant_get(wrapped, f"$[0]['{escaped}']", "variant")


def members(wrapped: Column, spec: RecordSpec) -> dict[str, Column]:
    """The VARIANT of each field of the record by name; null for a missing one."""
    return {name: _member(wrapped, name) for name in spec.names}


def field_value(raw: Column, field: Field) -> tuple[Column, Column]:
    """(value, ok) for the VARIANT of one field: ok is true when present, non-null and of its JSON type."""
    kind = F.schema_of_variant(raw)
    if field.kind == "string":
        return F.try_variant_get(raw, "$", "string"), F.coalesce(kind == "STRING", F.lit(False))
    if field.kind == "long":
        return F.try_variant_get(raw, "$", "bigint"), F.coalesce(kind.isin(*_INT_TYPES), F.lit(False))
    if field.kind == "int":
        big = F.try_variant_get(raw, "$", "bigint")
        ok = kind.isin(*_INT_TYPES) & big.between(INT_MIN, INT_MAX)
        return big.try_cast("int"), F.coalesce(ok, F.lit(False))
    if field.kind == "number":
        # Through the decimal text, so the double is the correctly rounded one.
        num = F.try_variant_get(raw, "$", "string").cast("double")
        numeric = kind.isin("BIGINT", "DOUBLE", *_INT_TYPES[1:]) | kind.startswith("DECIMAL")
        ok = numeric & ~F.isnan(num) & (F.abs(num) < F.lit(float("inf")))
        return num, F.coalesce(ok, F.lit(False))
    raise ValueError(f"unknown field kind {field.kind}")


def decode_columns(value: Column, spec: RecordSpec) -> tuple[list[Column], Column]:
    """Typed field columns of a payload and a reason column (null when valid).

    The reason names the first failure: a tombstone, text that is not one
    JSON value, or the first field that is missing, null or of the wrong type.
    """
    wrapped = parse_wrapped(value)
    return judged_fields(value, is_single_value(wrapped), members(wrapped, spec), spec)


def judged_fields(value: Column, single: Column, found: dict[str, Column], spec: RecordSpec) -> tuple[list[Column], Column]:
    """``decode_columns`` of a payload that is parsed already: whether it is a single value, and its ``members``."""
    cols: list[Column] = []
    reason = F.when(value.isNull(), F.lit("tombstone")).when(~single, F.lit("malformed"))
    for field in spec.fields:
        val, ok = field_value(found[field.name], field)
        cols.append(val.alias(field.name))
        reason = reason.when(~ok, F.lit(f"bad field {field.name}"))
    return cols, reason
