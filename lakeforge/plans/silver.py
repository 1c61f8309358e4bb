"""Silver snapshots that follow the source: deletes, moved rows, and what a snapshot lacks after a later load."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import session
from lakeforge.operators.filters import month_bounds, month_predicate
from lakeforge.operators.keyed import latest_per_key
from lakeforge.operators.merge import merge_into, merge_rows
from lakeforge.plans.bronze import (AS_OF, BRONZE_COLUMNS, SILVER_BASE, SOURCE_COLUMNS, UTC, load_bronze_batch, source_window,
                                    write_snapshots)
from lakeforge.sources.files import read_input, saved
from lakeforge.sources.lake import Lake, LakeTable


def latest_window(source: DataFrame, as_of: dt.datetime, lookback: dt.timedelta) -> DataFrame:
    """The source rows of a load's window, of each id only the greatest by change time and values (null is lowest)."""
    rows = source_window(source, as_of, lookback)
    return latest_per_key(rows, ["id"], ["data_ref", "col1", "col2", "integrated_at"]).select(*BRONZE_COLUMNS)


def follow_source(source: DataFrame, bronze: LakeTable, as_of: dt.datetime, lookback: dt.timedelta) -> int:
    """Merge the window of recent changes into bronze and drop every row whose id the source no longer has.

    Deletes leave no trace in the source, so they are found by comparing keys: one semi-join of the merged rows with
    the ids of the source, of which only that column is read. Both steps commit one version together.
    """
    base = bronze.version()
    merged = merge_rows(bronze.read(base), saved(latest_window(source, as_of, lookback)), ["id"])
    return bronze.overwrite(merged.join(source.select("id"), "id", "left_semi").select(*BRONZE_COLUMNS), as_of, base)


def changed_months(before: DataFrame, after: DataFrame) -> list[tuple[int, int]]:
    """Calendar months of ``data_ref`` whose rows, repeats counted, differ between two states of a table.

    Each state sums up to a few numbers a month: the row count and the sums of two row hashes, which don't depend on
    the order. Only these sums are shuffled and compared, never the rows.
    """
    values = [*SOURCE_COLUMNS, *(F.isnull(c) for c in SOURCE_COLUMNS)]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(38,0)") * F.col("side")).alias(f"sum{seed}") for seed in (1, 2)]
    rows = before.withColumn("side", F.lit(-1)).unionByName(after.withColumn("side", F.lit(1))).where("data_ref is not null")
    months = rows.groupBy(F.year("data_ref").alias("year"), F.month("data_ref").alias("month")).agg(F.sum("side").alias("rows"), *sums)
    return sorted((row.year, row.month) for row in months.where("rows <> 0 or sum1 <> 0 or sum2 <> 0").collect())


def sync_silver(source: DataFrame, bronze: LakeTable, lake: Lake, as_of: dt.datetime, lookback: dt.timedelta,
                base: str = SILVER_BASE) -> DataFrame:
    """Bring bronze in line with the source, then replace the snapshot of every month whose rows that changed.

    Other snapshots stay as they are. Returns the replaced ones with ``year`` and ``month``; nothing if nothing changed.
    """
    before = bronze.version()
    after = follow_source(source, bronze, as_of, lookback)
    months = changed_months(bronze.read(before), bronze.read(after))
    return write_snapshots(bronze.read(after), lake, months, base, as_of)


def sync_touched_silver_months(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze follows a day of source changes and all deletes; returns the monthly snapshots this changed."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "sync_touched_silver_months")
    bronze = load_bronze_batch(spark, folder, lake, AS_OF - dt.timedelta(days=1))
    return sync_silver(read_input(spark, folder, "batch_source"), bronze, lake, AS_OF, dt.timedelta(days=1))


#: Rows of a month that bronze and the snapshot hold in different numbers. Both are tables an analyst can name.
SNAPSHOT_LAG = """
SELECT id, col1, col2, data_ref, count_if(side = 'bronze') AS bronze_rows, count_if(side = 'silver') AS silver_rows
FROM (SELECT id, col1, col2, data_ref, 'bronze' AS side FROM BATCHTABLE
      WHERE data_ref >= :month AND data_ref < :next_month
      UNION ALL
      SELECT id, col1, col2, data_ref, 'silver' FROM BATCHTABLE_LAST_MONTH)
GROUP BY id, col1, col2, data_ref
HAVING count_if(side = 'bronze') <> count_if(side = 'silver')
"""


def snapshot_lag_sql(spark: SparkSession, folder: str) -> DataFrame:
    """What the month's silver snapshot lacks after bronze was loaded again, asked in SQL over the tables' names."""
    session.prepare(spark)
    as_of = dt.datetime(2024, 3, 31, 23, 30, tzinfo=UTC)
    lake = Lake.for_run(spark, "snapshot_lag_sql")
    bronze = load_bronze_batch(spark, folder, lake, as_of - dt.timedelta(hours=2), sql_name="BATCHTABLE")
    silver = lake.table(f"{SILVER_BASE}_2024-3", sql_name="BATCHTABLE_LAST_MONTH")
    silver.overwrite(bronze.read().where(month_predicate("data_ref", 2024, 3)).select(*SOURCE_COLUMNS), as_of)
    merge_into(bronze, latest_window(read_input(spark, folder, "batch_source"), as_of, dt.timedelta(hours=1)),
               committed_at=as_of)
    first, after = month_bounds(2024, 3)
    return spark.sql(SNAPSHOT_LAG, args={"month": first, "next_month": after})


# -- what the jobs return, stated in SQL over the input tables (used by the tests) -----------------------

_MERGED = """
WITH w AS (
  SELECT id, col1, col2, data_ref FROM batch_source WHERE data_ref > TIMESTAMPTZ '{cutoff}+00'
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_ref DESC, col1 DESC NULLS LAST, col2 DESC NULLS LAST) = 1),
merged AS (
  SELECT w.* FROM bronze_batch b JOIN w ON b.id = w.id
  UNION ALL SELECT id, col1, col2, data_ref FROM bronze_batch WHERE id NOT IN (SELECT id FROM w)
  UNION ALL SELECT * FROM w WHERE id NOT IN (SELECT id FROM bronze_batch))
"""

SYNC_TOUCHED_SILVER_MONTHS_SQL = _MERGED.format(cutoff="2024-03-31 00:00:00") + """
, after AS (SELECT date_trunc('month', data_ref AT TIME ZONE 'UTC') AS m, * FROM merged
            WHERE id IN (SELECT id FROM batch_source) AND data_ref IS NOT NULL),
before AS (SELECT date_trunc('month', data_ref AT TIME ZONE 'UTC') AS m, id, col1, col2, data_ref FROM bronze_batch
           WHERE data_ref IS NOT NULL),
touched AS (SELECT DISTINCT m FROM ((SELECT * FROM after EXCEPT ALL SELECT * FROM before)
                                    UNION ALL (SELECT * FROM before EXCEPT ALL SELECT * FROM after)))
SELECT CAST(year(m) AS INTEGER) AS year, CAST(month(m) AS INTEGER) AS month, id, col1, col2, data_ref
FROM after WHERE m IN (SELECT m FROM touched)
"""

SNAPSHOT_LAG_SQL = _MERGED.format(cutoff="2024-03-31 22:30:00") + """
SELECT id, col1, col2, data_ref, count(*) FILTER (WHERE side = 1) AS bronze_rows, count(*) FILTER (WHERE side = 2) AS silver_rows
FROM (SELECT *, 1 AS side FROM merged UNION ALL SELECT id, col1, col2, data_ref, 2 FROM bronze_batch)
WHERE data_ref >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND data_ref < TIMESTAMPTZ '2024-04-01 00:00:00+00'
GROUP BY ALL HAVING bronze_rows <> silver_rows
"""
