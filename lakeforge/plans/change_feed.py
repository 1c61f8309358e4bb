"""A feed of what each load changed in bronze, from which copies of the table are kept current."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import session
from lakeforge.functions.columns import ts_lit
from lakeforge.operators.filters import filter_window
from lakeforge.operators.merge import merge_into
from lakeforge.plans.bronze import AS_OF, SOURCE_COLUMNS, load_bronze_batch
from lakeforge.plans.schedule import newest_source_rows
from lakeforge.sources.batches import BatchTable
from lakeforge.sources.files import read_input, saved
from lakeforge.sources.lake import Lake, LakeTable
from lakeforge.sources.partitioned import schema_of

FEED_SCHEMA = schema_of(version="long", id="long", col1="string", col2="string", data_ref="timestamp", delta="long")


def row_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows that one table holds more or less often than the other; ``delta`` is the count in ``after`` less that in ``before``."""
    counted = lambda rows, sign: rows.select(*SOURCE_COLUMNS, F.lit(sign).alias("delta"))
    return (counted(after, 1).unionByName(counted(before, -1)).groupBy(*SOURCE_COLUMNS)
            .agg(F.sum("delta").alias("delta")).where("delta <> 0"))


def publish_changes(bronze: LakeTable, version: int, feed: BatchTable) -> None:
    """Append to ``feed`` what the merge that wrote ``version`` changed.

    A merge stamps the rows it writes with its own time. Their ids are the only ones compared with the version before, so
    the unchanged part of the table is scanned but not shuffled. A version already in the feed is left as it is.
    """
    rows = bronze.read(version)
    written = saved(rows.where(F.col("integrated_at") == ts_lit(bronze.versions()[version])).select("id").distinct())
    of_load = lambda table: table.join(written, "id", "left_semi")
    changed = row_changes(of_load(bronze.read(version - 1)), of_load(rows))
    feed.append(changed.withColumn("version", F.lit(version).cast("long")), version)


def follow(copy: DataFrame, changes: DataFrame) -> DataFrame:
    """Rows of a copy of bronze after ``changes`` of the feed; rows of ids without a change pass through as they are."""
    changes = saved(changes.select(*SOURCE_COLUMNS, "delta"))
    ids = changes.select("id").distinct()
    held = copy.join(ids, "id", "left_semi").select(*SOURCE_COLUMNS, F.lit(1).cast("long").alias("delta"))
    counts = held.unionByName(changes).groupBy(*SOURCE_COLUMNS).agg(F.sum("delta").alias("rows")).where("rows > 0")
    again = counts.withColumn("row", F.explode(F.sequence(F.lit(1), F.col("rows")))).select(*SOURCE_COLUMNS)
    return copy.join(ids, "id", "left_anti").select(*SOURCE_COLUMNS).unionByName(again)


def load_and_publish(source: DataFrame, bronze: LakeTable, feed: BatchTable, copy: LakeTable, runs: list[dt.datetime],
                     lookback: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Merge the source window ``(R - lookback, R]`` of each run R into bronze, publish what changed, then update ``copy``.

    The copy is brought up to date from the feed alone. Returns the feed.
    """
    runs, start = sorted(runs), bronze.version()
    span = saved(filter_window(source.select(*SOURCE_COLUMNS), "data_ref", runs[0] - lookback, runs[-1]))
    for run in runs:
        window = newest_source_rows(filter_window(span, "data_ref", run - lookback, run), run)
        publish_changes(bronze, merge_into(bronze, window, committed_at=run), feed)
    copy.overwrite(follow(copy.read(), feed.read().where(F.col("version") > start)), committed_at=runs[-1])
    return feed.read()


def bronze_change_feed(spark: SparkSession, folder: str) -> DataFrame:
    """What each of a day's two-hourly merges changed in bronze: old values with a negative ``delta``, new ones with a positive."""
    session.prepare(spark)
    lake, start = Lake.for_run(spark, "bronze_change_feed"), AS_OF - dt.timedelta(days=1)
    bronze, copy = load_bronze_batch(spark, folder, lake, start), lake.table("copies/BATCHTABLE")
    copy.overwrite(bronze.read().select(*SOURCE_COLUMNS), start)
    feed = BatchTable(spark, lake.path("feeds/BATCHTABLE"), FEED_SCHEMA)
    return load_and_publish(read_input(spark, folder, "batch_source"), bronze, feed, copy,
                            [start + dt.timedelta(hours=h) for h in range(2, 25, 2)])


# -- what the job returns, stated in SQL over the input tables (used by the tests) -------------------------

# A row that bronze holds k times is replaced k times; a version's state of an id is that of the last run that read it.
BRONZE_CHANGE_FEED_SQL = """
WITH runs AS (SELECT k AS version, TIMESTAMPTZ '2024-03-31 00:00:00+00' + k * INTERVAL 2 HOUR AS loaded FROM range(1, 13) r(k)),
windows AS (
  SELECT version, id, col1, col2, data_ref FROM batch_source
  JOIN runs ON data_ref > loaded - INTERVAL 1 HOUR AND data_ref <= loaded
  QUALIFY row_number() OVER (PARTITION BY version, id ORDER BY data_ref DESC, col1 DESC NULLS LAST, col2 DESC NULLS LAST) = 1),
copies AS (SELECT id, count(*) AS held FROM bronze_batch GROUP BY id),
loads AS (
  SELECT w.*, coalesce(held, 1) AS copies,
         lag(version) OVER (PARTITION BY w.id ORDER BY version) AS before
  FROM windows w LEFT JOIN copies c ON c.id = w.id),
signed AS (
  SELECT version, id, col1, col2, data_ref, copies AS delta FROM loads
  UNION ALL
  SELECT l.version, l.id, p.col1, p.col2, p.data_ref, -l.copies FROM loads l JOIN windows p ON p.id = l.id AND p.version = l.before
  UNION ALL
  SELECT l.version, l.id, b.col1, b.col2, b.data_ref, -1 FROM loads l JOIN bronze_batch b ON b.id = l.id WHERE l.before IS NULL)
SELECT version, id, col1, col2, data_ref, CAST(sum(delta) AS BIGINT) AS delta FROM signed GROUP BY ALL HAVING sum(delta) <> 0
"""
