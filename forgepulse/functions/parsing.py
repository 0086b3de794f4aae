"""Column expressions that turn wire and stored text into typed values.

Everything here is a built-in Spark expression, so it stays inside whole-stage
codegen and needs no Python worker.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A base-10 integer with an optional leading minus and nothing else. ``\z`` is
# the true end of input; ``$`` would also accept a trailing newline.
INTEGER_TEXT = r"^-?[0-9]+\z"

# How the type of a variant that holds a JSON integer is named.
INTEGER_KINDS = ("TINYINT", "SMALLINT", "INT", "BIGINT")

# Exactly YYYY-MM-DDTHH:MM:SSZ.
UTC_SECOND_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}Z\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def decode_payload(value: Column | str) -> Column:
    """Bytes to text as UTF-8; each invalid byte sequence becomes U+FFFD.

    Nothing is trimmed, so a trailing newline stays.
    """
    return F.make_valid_utf8(_col(value).cast("string"))


def stored_counter(text: Column | str) -> Column:
    """Stored counter text to ``bigint``.

    Accepts a base-10 integer with an optional leading minus that fits in 64
    bits; anything else (empty, fraction, exponent, NaN, junk) is NULL.
    """
    c = _col(text)
    return F.when(c.rlike(INTEGER_TEXT), c.try_cast("bigint"))


def unwrap_number(value: Column | str, literal: Column | None = None) -> Column:
    """The plain text a wire counter carries, without validating it.

    ``value`` is the counter as a variant, so its JSON type is known: the wrapped
    forms ``{"$numberInt": s}`` and ``{"$numberLong": s}`` give ``s``, a string its
    content, whatever that looks like. A variant does not keep how a number was
    written (``7.0``); give the counter's JSON text as ``literal`` where
    that matters.
    """
    v = _col(value)
    wrapped = F.coalesce(
        F.try_variant_get(v, "$['$numberInt']", "string"),
        F.try_variant_get(v, "$['$numberLong']", "string"),
    )
    plain = F.try_variant_get(v, "$", "string") if literal is None else literal
    return F.when(F.schema_of_variant(v).startswith("OBJECT"), wrapped).when(F.schema_of_variant(v) != "VOID", plain)


def wire_counter(value: Column | str) -> Column:
    """Wire counter, given as a variant, to ``bigint``: unwrap, then read as a
    stored counter.

    Junk, fractions, booleans, null and absent values give NULL.
    """
    kind = F.schema_of_variant(_col(value))
    counts = kind.startswith("OBJECT") | kind.isin("STRING", *INTEGER_KINDS)
    return stored_counter(F.when(counts, unwrap_number(value)))


def utc_time(text: Column | str) -> Column:
    """Text of the exact form YYYY-MM-DDTHH:MM:SSZ naming a real instant.

    The offset is parsed explicitly, so the result does not depend on the
    session time zone; impossible dates such as Feb 30 give NULL.
    """
    c = _col(text)
    return F.when(
        c.rlike(UTC_SECOND_TEXT),
        F.try_to_timestamp(
            F.concat(F.substring(c, 1, 19), F.lit("+0000")),
            F.lit("yyyy-MM-dd'T'HH:mm:ssZ"),
        ),
    )


def utc_day(text: Column | str) -> Column:
    """UTC calendar date of a valid time text; NULL when the text is not one."""
    c = _col(text)
    return F.when(utc_time(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))


def utc_hour_start(ts: Column | str) -> Column:
    """A timestamp truncated to its UTC hour, independent of the session zone."""
    secs = F.unix_seconds(_col(ts))
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def utc_date(ts: Column | str) -> Column:
    """UTC calendar date of a timestamp, independent of the session zone."""
    secs = F.unix_seconds(_col(ts))
    return F.date_from_unix_date(F.floor(secs / F.lit(86400)).cast("int"))


def id_order(id_text: Column | str) -> list[Column]:
    """Sort keys that order integer ids of any length by value: the number of
    digits (negative for negative ids), then the digits (reversed in value for
    negative ids). Both are NULL when the id is not an integer."""
    c = _col(id_text)
    digits = F.regexp_replace(c, r"^-?0*", "")
    negative = c.startswith("-")
    size = F.when(negative, -F.length(digits)).otherwise(F.length(digits))
    value = F.when(negative, F.translate(digits, "0123456789", "9876543210")).otherwise(digits)
    integer = c.rlike(INTEGER_TEXT)
    return [F.when(integer, size), F.when(integer, value)]


def event_order(id_text: Column | str, created_at: Column | str) -> list[Column]:
    """Sort keys of the event order, ascending.

    Time first, then the id as an integer (ids that are not integers after
    all that are), then the id as text.
    """
    i = _col(id_text)
    size, digits = id_order(i)
    return [_col(created_at), size.isNull(), size, digits, i]


def event_order_desc(id_text: Column | str, created_at: Column | str) -> list[Column]:
    """The event order reversed, for "latest first"."""
    return [k.desc() for k in event_order(id_text, created_at)]
