"""Scalar column expressions shared by the jobs. All are built-in Spark expressions (JVM side, codegen)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Epoch-millisecond text: an optional minus sign and ASCII digits, nothing else (\z: true end of input).
EPOCH_MILLIS_TEXT = r"^-?[0-9]+\z"
# Timestamps Spark can hold end at 9999-12-31 23:59:59 UTC.
_MAX_SECONDS = 253402300799
# 0001-01-01 00:00:00
_MIN_SECONDS = -62_135_596_800


def _c(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def cast_key(col: Column | str, type_name: str = "bigint") -> Column:
    """Cast a key column. Under ANSI mode an overflowing value raises, so a load whose keys exceed the
    declared width fails instead of writing mangled keys; a fraction is truncated."""
    return _c(col).cast(type_name)


def decode_text(col: Column | str) -> Column:
    """Message bytes as a UTF-8 string."""
    return _c(col).cast("string")


def utc(ts: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime; naive values are taken to be UTC already."""
    return ts.replace(tzinfo=dt.timezone.utc) if ts.tzinfo is None else ts.astimezone(dt.timezone.utc)


def ts_lit(ts: dt.datetime) -> Column:
    """A timestamp literal for an instant (naive datetimes are UTC)."""
    return F.lit(utc(ts)).cast("timestamp")


def audit_timestamp(as_of: dt.datetime | None = None) -> Column:
    """The load time stamped on every row of one run: ``as_of`` if given, else the query's start time."""
    return F.current_timestamp() if as_of is None else ts_lit(as_of)


def shift_from_utc(col: Column | str, zone: str = "UTC-3") -> Column:
    """Render a UTC instant as wall-clock time of ``zone`` (``UTC-3`` moves it back three hours)."""
    return F.from_utc_timestamp(_c(col), zone)


def epoch_millis(col: Column | str) -> Column:
    """Epoch milliseconds from text of an optional minus sign and digits; any other text gives null."""
    c = _c(col)
    return F.when(c.rlike(EPOCH_MILLIS_TEXT), c.try_cast("bigint"))


def epoch_millis_to_timestamp(col: Column | str) -> Column:
    """Epoch-millisecond text to a whole-second UTC timestamp, truncating toward zero ("-1500" gives
    1969-12-31 23:59:59); invalid or out-of-range text gives null."""
    ms = epoch_millis(col)
    in_range = ms.between(_MIN_SECONDS * 1000, _MAX_SECONDS * 1000 + 999)
    # |ms| < 2^53 here, so the double quotient truncates exactly toward zero.
    return F.when(in_range, F.timestamp_seconds((ms / F.lit(1000)).cast("bigint")))


def year_month(col: Column | str) -> tuple[Column, Column]:
    """Calendar year and month (UTC session)."""
    return F.year(_c(col)), F.month(_c(col))


def subtract_interval(col: Column | str, hours: float = 0, days: int = 0) -> Column:
    return _c(col) - F.make_dt_interval(F.lit(days), F.lit(int(hours)), F.lit(int((hours % 1) * 60)))


def seeded_hash32(seed: int, *parts: Column) -> Column:
    """Unsigned 32-bit number from the first 8 hex digits of md5 of "<seed>:<part>:<part>...".

    The same text hashes alike in any engine that offers md5, so generated data is reproducible anywhere.
    """
    text = F.concat_ws(":", F.lit(str(seed)), *[p.cast("string") for p in parts])
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def random_letters(row_id: Column | str, column_no: int, length: int, seed: int) -> Column:
    """``length`` capital letters; letter k of column c in row r is chr(65 + h mod 26) with
    h = seeded_hash32(seed, r, c, k). Depends only on (seed, r, c, k), never on partitioning."""
    r = _c(row_id)
    return F.array_join(
        F.transform(
            F.sequence(F.lit(1), F.lit(length)),
            lambda k: F.chr(F.lit(65) + seeded_hash32(seed, r, F.lit(column_no), k) % 26),
        ),
        "",
    )


def parse_json_column(col: Column | str, schema, options: dict | None = None) -> Column:
    """Typed, permissive JSON parse (malformed text gives nulls). With no options Spark parses only the
    fields a query reads."""
    return F.from_json(_c(col), schema, options or {})


def pack_struct(*cols: Column | str) -> Column:
    """A struct of the columns, compared field by field (e.g. ``max(struct(offset, value))``)."""
    return F.struct(*cols)
