"""A day of the lake's schedule in one job, and the repair of what such a schedule misses."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import session
from lakeforge.functions.columns import ts_lit
from lakeforge.operators.filters import conform_rows, filter_window
from lakeforge.operators.keyed import latest_per_key
from lakeforge.operators.merge import merge_into
from lakeforge.plans.bronze import AS_OF, BRONZE_COLUMNS, SOURCE_COLUMNS, UTC, load_bronze_batch, refresh_silver
from lakeforge.plans.change_requests import apply_requests
from lakeforge.sources.files import read_input, saved
from lakeforge.sources.lake import Lake, LakeTable

#: New ids that one task lists.
IDS_PER_TASK = 1_000_000


def newest_source_rows(source: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Of each id the source row with the greatest change time and values (null is lowest), stamped ``as_of``."""
    return conform_rows(latest_per_key(source.select(*SOURCE_COLUMNS), ["id"], ["data_ref", "col1", "col2"]), as_of).select(*BRONZE_COLUMNS)


def merge_increments(source: DataFrame, bronze: LakeTable, start: dt.datetime, end: dt.datetime, every: dt.timedelta) -> DataFrame:
    """Merge all source changes after ``start`` into bronze by loads that leave no gap; returns bronze.

    Each load takes what changed since the one before; the last, at ``end``, also takes rows dated later. For a source
    without deletes and repeated ids, bronze then holds what a full load would give.
    """
    changes, before = saved(source.select(*SOURCE_COLUMNS).where(F.col("data_ref") > ts_lit(start))), start
    # Of the changed ids bronze has those found in it now and, later on, those of the loads before.
    version = bronze.version()
    found = saved(bronze.read(version).select("id").join(changes.select("id"), "id", "left_semi"))
    while before < end:
        now = min(before + every, end)
        later = F.col("data_ref") > ts_lit(before)
        window = changes.where(later if now == end else later & (F.col("data_ref") <= ts_lit(now)))
        held = found.unionByName(changes.where(F.col("data_ref") <= ts_lit(before)).select("id"))
        version = merge_into(bronze, newest_source_rows(window, now), committed_at=now, held=held, base=version)
        before = now
    return bronze.read()


def rows_held(tables: dict[str, DataFrame]) -> DataFrame:
    """Every row (without its load time) that one of ``tables`` holds, and in column ``<name>_rows`` how often each does."""
    tagged = [rows.select(*SOURCE_COLUMNS, *[F.lit(int(name == other)).alias(f"{other}_rows") for other in tables])
              for name, rows in tables.items()]
    return reduce(DataFrame.unionByName, tagged).groupBy(*SOURCE_COLUMNS).agg(
        *[F.sum(f"{name}_rows").alias(f"{name}_rows") for name in tables])


def replay_day(source: LakeTable, requests: DataFrame, bronze: LakeTable, lake: Lake, day: dt.datetime) -> DataFrame:
    """Run the schedule of ``day`` and return bronze after its last load.

    Every full hour the requests of the hour before change the source. At 01:00 and every even hour bronze takes the
    source changes of that hour; what changed in between stays missing. The month's silver snapshot follows the 01:00
    load, the vacuum that of 02:00. The tables may have any format that :class:`LakeTable` takes.
    """
    requests, version = saved(requests), source.version()
    # Requests change no id and add only ids above the largest, so the ids they probe are looked up once for the day.
    largest = max_key = source.read(version).agg(F.max("id")).first()[0] or 0
    probed = saved(source.read(version).select("id").join(requests.select(F.col("probe_id").alias("id")), "id", "left_semi"))
    for hour in range(1, 25):
        now, before = day + dt.timedelta(hours=hour), day + dt.timedelta(hours=hour - 1)
        arrived = (F.col("requested_at") >= ts_lit(before)) & (F.col("requested_at") < ts_lit(now))
        added = source.spark.range(largest + 1, max_key + 1, numPartitions=1 + (max_key - largest) // IDS_PER_TASK)
        applied = apply_requests(source, requests.where(arrived), now, max_key, probed.unionByName(added), version)
        max_key, version = applied["max_key"], applied["version"]
        if hour == 1 or hour % 2 == 0:
            window = filter_window(source.read(), "data_ref", before, now)
            merge_into(bronze, newest_source_rows(window, now), committed_at=now)
        if hour == 1:
            refresh_silver(bronze.read(), lake, day.year, day.month, committed_at=now)
        if hour == 2:
            bronze.vacuum(now)
    return bronze.read()


def replay_lake_schedule(spark: SparkSession, folder: str, format: str = "parquet") -> DataFrame:
    """Bronze after the schedule of 2024-03-31: hourly traffic, incremental loads, silver refresh and vacuum."""
    session.prepare(spark)
    day = dt.datetime(2024, 3, 31, tzinfo=UTC)
    lake = Lake.for_run(spark, "replay_lake_schedule", format)
    source = lake.table("source/BATCHTABLE", key="id")
    source.overwrite(read_input(spark, folder, "batch_source").select(*SOURCE_COLUMNS), day)
    return replay_day(source, read_input(spark, folder, "change_requests").distinct(), load_bronze_batch(spark, folder, lake, day),
                      lake, day)


def missed_rows(source: DataFrame, bronze: DataFrame, as_of: dt.datetime) -> DataFrame:
    """The newest source row of each id that bronze lacks or holds only with earlier change times (null is earliest)."""
    newest = newest_source_rows(source, as_of)
    held = bronze.groupBy(F.col("id").alias("held_id")).agg(F.max("data_ref").alias("held"))
    later = F.col("data_ref").isNotNull() & (F.col("held").isNull() | (F.col("data_ref") > F.col("held")))
    return newest.join(held, F.col("id") == F.col("held_id"), "left").where(F.col("held_id").isNull() | later).select(*BRONZE_COLUMNS)


def catch_up_missed_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze with every source change that the windows of earlier loads never read."""
    session.prepare(spark)
    bronze = load_bronze_batch(spark, folder, Lake.for_run(spark, "catch_up_missed_changes"), AS_OF - dt.timedelta(hours=1))
    merge_into(bronze, missed_rows(read_input(spark, folder, "batch_source"), bronze.read(), AS_OF), committed_at=AS_OF)
    return bronze.read()


# -- what the jobs return, stated in SQL over the input tables (used by the tests) -----------------------

CATCH_UP_MISSED_CHANGES_SQL = """
WITH newest AS (
  SELECT * FROM batch_source
  QUALIFY row_number() OVER (PARTITION BY id ORDER BY data_ref DESC NULLS LAST, col1 DESC NULLS LAST, col2 DESC NULLS LAST) = 1),
held AS (SELECT id, max(data_ref) AS held, count(*) AS copies FROM bronze_batch GROUP BY id),
missed AS (
  SELECT n.id, n.col1, n.col2, n.data_ref, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS integrated_at, coalesce(copies, 1) AS copies
  FROM newest n LEFT JOIN held h ON h.id = n.id
  WHERE h.id IS NULL OR n.data_ref > coalesce(held, TIMESTAMPTZ '0001-01-01 00:00:00+00'))
SELECT id, col1, col2, data_ref, integrated_at FROM missed, range(copies)
UNION ALL
SELECT id, col1, col2, data_ref, integrated_at FROM bronze_batch WHERE id NOT IN (SELECT id FROM missed)
"""
