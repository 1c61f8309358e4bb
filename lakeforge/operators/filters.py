"""Projections and row filters. Every time filter compares the raw column with a literal so Parquet and
JDBC sources receive it as a pushed predicate."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lakeforge.functions.columns import audit_timestamp, cast_key, ts_lit, utc


def select_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep and order columns."""
    return df.select(*names)


def flatten_struct(df: DataFrame, path: str, fields: Sequence[str], aliases: Sequence[str] | None = None) -> DataFrame:
    """Lift ``path.field`` to top-level columns; a null struct gives nulls."""
    aliases = aliases or [f.lower() for f in fields]
    return df.select(*[F.col(f"{path}.{f}").alias(a) for f, a in zip(fields, aliases)])


def conform_rows(df: DataFrame, as_of: dt.datetime | None, key: str = "id", key_type: str = "bigint",
                 stamp: str = "integrated_at") -> DataFrame:
    """Append the audit stamp and cast the key in place (an overflowing key fails the job)."""
    return df.withColumns({key: cast_key(key, key_type), stamp: audit_timestamp(as_of)})


def filter_lookback(df: DataFrame, column: str, lookback: dt.timedelta, as_of: dt.datetime) -> DataFrame:
    """Rows with ``column`` strictly after ``as_of - lookback``; no upper bound; nulls never qualify.

    The lookback must cover the interval between runs, or changes between runs are never read.
    """
    return df.where(F.col(column) > ts_lit(utc(as_of) - lookback))


def filter_window(df: DataFrame, column: str, start_exclusive: dt.datetime, end_inclusive: dt.datetime) -> DataFrame:
    """Rows with ``start_exclusive < column <= end_inclusive``."""
    c = F.col(column)
    return df.where((c > ts_lit(start_exclusive)) & (c <= ts_lit(end_inclusive)))


def month_bounds(year: int, month: int) -> tuple[dt.datetime, dt.datetime]:
    start = dt.datetime(year, month, 1, tzinfo=dt.timezone.utc)
    nxt = dt.datetime(year + (month == 12), month % 12 + 1, 1, tzinfo=dt.timezone.utc)
    return start, nxt


def month_predicate(column: str, year: int, month: int) -> Column:
    start, nxt = month_bounds(year, month)
    c = F.col(column)
    return (c >= ts_lit(start)) & (c < ts_lit(nxt))


def filter_month(df: DataFrame, column: str, year: int, month: int) -> DataFrame:
    """One calendar month as a half-open range, which Parquet receives as a pushed range filter."""
    return df.where(month_predicate(column, year, month))


def drop_null_values(df: DataFrame, column: str = "value") -> DataFrame:
    """Drop rows whose ``column`` is null; empty values survive."""
    return df.where(F.col(column).isNotNull())


def split_corrupt(df: DataFrame, column: str = "_corrupt_record") -> tuple[DataFrame, DataFrame]:
    """``(valid, corrupt)`` rows of a JSON read; the marker column is dropped from the valid rows."""
    if column not in df.columns:
        return df, df.limit(0)
    return df.where(F.col(column).isNull()).drop(column), df.where(F.col(column).isNotNull())
