"""Data-quality reports over the source and bronze tables: freshness, reconciliation, missed changes,
null profiles, key integrity and monthly snapshot sizes. All are single-pass aggregations."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import session
from lakeforge.functions.columns import ts_lit, utc
from lakeforge.sources.files import read_input

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)
# Whitespace that makes a value "padded": space, tab and line breaks.
PADDING = r"^[ \t\n\r]|[ \t\n\r]$"
LONG_VALUE = 100


def freshness(bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """One row: rows, null change times, newest change and load times, rows changed in the last hour and day
    (strictly after the cutoff, no upper bound), and rows dated after ``as_of``."""
    d = F.col("data_ref")
    return bronze.agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(d.isNull()).alias("null_data_ref"),
        F.max(d).alias("max_data_ref"), F.max("integrated_at").alias("max_integrated_at"),
        F.count_if(d > ts_lit(utc(as_of) - dt.timedelta(hours=1))).alias("rows_last_hour"),
        F.count_if(d > ts_lit(utc(as_of) - dt.timedelta(days=1))).alias("rows_last_day"),
        F.count_if(d > ts_lit(as_of)).alias("future_rows"))


def reconcile_multisets(source: DataFrame, bronze: DataFrame, key: str = "id",
                        values: tuple[str, ...] = ("col1", "col2", "data_ref")) -> DataFrame:
    """Keys whose rows differ between two tables, comparing each key's rows as a multiset of ``values``.

    Both sides are tagged and unioned, then counted per (key, values) and per key: two aggregations with
    map-side combining and no join. Null keys form one key.
    """
    cols = [key, *values]
    tagged = (source.select(*cols, F.lit(1).alias("__s"), F.lit(0).alias("__b"))
              .unionByName(bronze.select(*cols, F.lit(0).alias("__s"), F.lit(1).alias("__b"))))
    per_value = tagged.groupBy(*cols).agg(F.sum("__s").alias("s"), F.sum("__b").alias("b"))
    per_key = per_value.groupBy(key).agg(F.sum("s").alias("source_rows"), F.sum("b").alias("bronze_rows"),
                                         F.max((F.col("s") != F.col("b")).cast("int")).alias("__diff"))
    status = (F.when(F.col("bronze_rows") == 0, "missing_in_bronze").when(F.col("source_rows") == 0, "missing_in_source")
              .when(F.col("__diff") == 1, "differs"))
    return (per_key.select(key, status.alias("status"), F.col("source_rows").cast("bigint").alias("source_rows"),
                           F.col("bronze_rows").cast("bigint").alias("bronze_rows"))
            .where(F.col("status").isNotNull()))


def missed_by_schedule(source: DataFrame, as_of: dt.datetime, every_hours: int = 2, lookback_hours: int = 1) -> DataFrame:
    """Rows a load that runs every ``every_hours`` (at whole multiples since the epoch) and reads
    ``(R - lookback, R]`` never picks up.

    With P the run period and L the lookback, a time at phase p = t mod P is read by the run at t (p = 0)
    or by the next run (p > P - L); it is missed when 0 < p <= P - L. Rows without a change time or
    dated after ``as_of`` are not reported.
    """
    period = every_hours * 3600 * 1_000_000
    lookback = lookback_hours * 3600 * 1_000_000
    phase = F.pmod(F.unix_micros("data_ref"), F.lit(period))
    missed = (phase > 0) & (phase <= F.lit(period - lookback))
    return (source.where(F.col("data_ref").isNotNull() & (F.col("data_ref") <= ts_lit(as_of)) & missed)
            .select("id", "data_ref"))


def null_profile(df: DataFrame, table_name: str) -> DataFrame:
    """Per column: rows, nulls, empty strings, padded values and values over 100 characters, from one
    aggregation over the table (non-string columns report 0 for the text measures)."""
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count_if(c.isNull()).alias(f"{f.name}__nulls"))
        if isinstance(f.dataType, T.StringType):
            aggs += [F.count_if(c == "").alias(f"{f.name}__empty"),
                     F.count_if((c != "") & c.rlike(PADDING)).alias(f"{f.name}__padded"),
                     F.count_if(F.length(c) > LONG_VALUE).alias(f"{f.name}__long")]
        else:
            aggs += [F.lit(0).cast("bigint").alias(f"{f.name}__{m}") for m in ("empty", "padded", "long")]
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(f.name).alias("column_name"), F.col(f"{f.name}__nulls").alias("nulls"),
                     F.col(f"{f.name}__empty").alias("empty"), F.col(f"{f.name}__padded").alias("padded"),
                     F.col(f"{f.name}__long").alias("long_values")) for f in df.schema.fields]
    return (wide.select(F.col("__rows").alias("rows"), F.explode(F.array(*rows)).alias("p"))
            .select(F.lit(table_name).alias("table_name"), "p.column_name", "rows", "p.nulls", "p.empty",
                    "p.padded", "p.long_values"))


def key_integrity(df: DataFrame, table_name: str, key: str = "id") -> DataFrame:
    """One row: rows, null keys, distinct keys, keys occurring more than once, rows carrying such keys,
    and distinct keys outside the 32-bit integer range."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    k = F.col(key)
    return per_key.agg(
        F.sum("n").alias("rows"), F.sum(F.when(k.isNull(), F.col("n")).otherwise(0)).alias("null_ids"),
        F.count_if(k.isNotNull()).alias("distinct_ids"),
        F.count_if(k.isNotNull() & (F.col("n") > 1)).alias("repeated_ids"),
        F.sum(F.when(k.isNotNull() & (F.col("n") > 1), F.col("n")).otherwise(0)).alias("rows_in_repeats"),
        F.count_if(k.isNotNull() & ((k < -2147483648) | (k > 2147483647))).alias("ids_beyond_int32"),
    ).select(F.lit(table_name).alias("table_name"), *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in (
        "rows", "null_ids", "distinct_ids", "repeated_ids", "rows_in_repeats", "ids_beyond_int32")])


def month_counts(bronze: DataFrame) -> DataFrame:
    """Rows and distinct ids per calendar month of ``data_ref`` (rows without one are left out)."""
    d = bronze.where(F.col("data_ref").isNotNull())
    return (d.groupBy(F.year("data_ref").alias("year"), F.month("data_ref").alias("month"))
            .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("id").alias("distinct_ids")))


# -- jobs over an input folder -----------------------------------------------------------------------------

def bronze_freshness_report(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return freshness(read_input(spark, folder, "bronze_batch"), AS_OF)


def bronze_source_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return reconcile_multisets(read_input(spark, folder, "batch_source"), read_input(spark, folder, "bronze_batch"))


def missed_change_audit(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return missed_by_schedule(read_input(spark, folder, "batch_source"), AS_OF)


def source_null_profile(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    parts = [null_profile(read_input(spark, folder, t), t) for t in ("batch_source", "user_source", "contact_roster")]
    return reduce(DataFrame.unionByName, parts)


def key_integrity_check(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    tables = ("batch_source", "bronze_batch", "user_source", "user_target")
    return reduce(DataFrame.unionByName, [key_integrity(read_input(spark, folder, t), t) for t in tables])


def silver_month_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    session.prepare(spark)
    return month_counts(read_input(spark, folder, "bronze_batch"))


# -- what the jobs return, stated in SQL over the input tables (used by the tests) -----------------------

BRONZE_FRESHNESS_REPORT_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE data_ref IS NULL) AS null_data_ref, max(data_ref) AS max_data_ref,
       max(integrated_at) AS max_integrated_at,
       count(*) FILTER (WHERE data_ref > TIMESTAMPTZ '2024-03-31 23:00:00+00') AS rows_last_hour,
       count(*) FILTER (WHERE data_ref > TIMESTAMPTZ '2024-03-31 00:00:00+00') AS rows_last_day,
       count(*) FILTER (WHERE data_ref > TIMESTAMPTZ '2024-04-01 00:00:00+00') AS future_rows
FROM bronze_batch
"""

BRONZE_SOURCE_RECONCILE_SQL = """
WITH s AS (SELECT id, col1, col2, data_ref, count(*) AS n FROM batch_source GROUP BY ALL),
b AS (SELECT id, col1, col2, data_ref, count(*) AS n FROM bronze_batch GROUP BY ALL),
j AS (SELECT coalesce(s.id, b.id) AS id, coalesce(s.n, 0) AS sn, coalesce(b.n, 0) AS bn
      FROM s FULL OUTER JOIN b ON s.id IS NOT DISTINCT FROM b.id AND s.col1 IS NOT DISTINCT FROM b.col1
        AND s.col2 IS NOT DISTINCT FROM b.col2 AND s.data_ref IS NOT DISTINCT FROM b.data_ref),
k AS (SELECT id, sum(sn) AS source_rows, sum(bn) AS bronze_rows, bool_or(sn <> bn) AS diff FROM j GROUP BY id)
SELECT id, CASE WHEN bronze_rows = 0 THEN 'missing_in_bronze' WHEN source_rows = 0 THEN 'missing_in_source'
                ELSE 'differs' END AS status,
       CAST(source_rows AS BIGINT) AS source_rows, CAST(bronze_rows AS BIGINT) AS bronze_rows
FROM k WHERE diff
"""

MISSED_CHANGE_AUDIT_SQL = """
SELECT id, data_ref FROM batch_source
WHERE data_ref IS NOT NULL AND data_ref <= TIMESTAMPTZ '2024-04-01 00:00:00+00'
  AND epoch_us(data_ref) % 7200000000 > 0 AND epoch_us(data_ref) % 7200000000 <= 3600000000
"""

_PROFILE = """
SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows, count(*) FILTER (WHERE {c} IS NULL) AS nulls,
       {empty} AS empty, {padded} AS padded, {long} AS long_values FROM {t}
"""


def _profile_sql(table: str, column: str, text: bool) -> str:
    if not text:
        return _PROFILE.format(t=table, c=column, empty="0::BIGINT", padded="0::BIGINT", long="0::BIGINT")
    return _PROFILE.format(
        t=table, c=column, empty=f"count(*) FILTER (WHERE {column} = '')",
        padded=f"count(*) FILTER (WHERE {column} <> '' AND regexp_matches({column}, '^[ \\t\\n\\r]|[ \\t\\n\\r]$'))",
        long=f"count(*) FILTER (WHERE length({column}) > 100)")


SOURCE_NULL_PROFILE_SQL = " UNION ALL ".join(
    [_profile_sql("batch_source", c, c in ("col1", "col2")) for c in ("id", "col1", "col2", "data_ref")]
    + [_profile_sql("user_source", c, c in ("name", "surname", "phone"))
       for c in ("id", "name", "surname", "phone", "updated_at")]
    + [_profile_sql("contact_roster", c, True) for c in ("name", "surname", "phone")])

KEY_INTEGRITY_CHECK_SQL = " UNION ALL ".join("""
SELECT '{t}' AS table_name, sum(n)::BIGINT AS rows, coalesce(sum(n) FILTER (WHERE id IS NULL), 0)::BIGINT AS null_ids,
       count(*) FILTER (WHERE id IS NOT NULL) AS distinct_ids,
       count(*) FILTER (WHERE id IS NOT NULL AND n > 1) AS repeated_ids,
       coalesce(sum(n) FILTER (WHERE id IS NOT NULL AND n > 1), 0)::BIGINT AS rows_in_repeats,
       count(*) FILTER (WHERE id < -2147483648 OR id > 2147483647) AS ids_beyond_int32
FROM (SELECT id, count(*) AS n FROM {t} GROUP BY id)
""".format(t=t) for t in ("batch_source", "bronze_batch", "user_source", "user_target"))

SILVER_MONTH_ROW_COUNTS_SQL = """
SELECT CAST(year(data_ref AT TIME ZONE 'UTC') AS INTEGER) AS year, CAST(month(data_ref AT TIME ZONE 'UTC') AS INTEGER) AS month,
       count(*) AS rows, count(DISTINCT id) AS distinct_ids
FROM bronze_batch WHERE data_ref IS NOT NULL GROUP BY 1, 2
"""
