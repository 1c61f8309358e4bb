"""Bronze and silver batch jobs: full load, incremental merge, monthly snapshots, replays and vacuum.

The bronze table holds the source rows plus ``integrated_at``, the load time of the run that wrote them.
It is a lake table merged by ``id``.
Silver snapshots are one table per calendar month, ``<base>_<year>-<month>`` (month not zero-padded),
without the audit column.
"""

from __future__ import annotations

import datetime as dt
import logging
import uuid
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import session
from lakeforge.operators.filters import conform_rows, filter_lookback, filter_window, month_predicate
from lakeforge.operators.merge import merge_into
from lakeforge.sources.files import read_input
from lakeforge.sources.lake import Lake, LakeTable
from lakeforge.sources.storage import Storage

log = logging.getLogger(__name__)

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)
SOURCE_COLUMNS = ["id", "col1", "col2", "data_ref"]
BRONZE_COLUMNS = SOURCE_COLUMNS + ["integrated_at"]
BRONZE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("col1", T.StringType()),
    T.StructField("col2", T.StringType()),
    T.StructField("data_ref", T.TimestampType()),
    T.StructField("integrated_at", T.TimestampType()),
])
SILVER_SCHEMA = T.StructType(BRONZE_SCHEMA.fields[:4])
SILVER_BASE = "BATCHTABLE"


def bronze_table(lake: Lake, name: str = "bronze/BATCHTABLE", sql_name: str | None = None) -> LakeTable:
    return lake.table(name, key="id", sql_name=sql_name)


def snapshot_name(base: str, year: int, month: int) -> str:
    return f"{base}_{year}-{month}"


# -- pipeline steps --------------------------------------------------------------------------------------

def full_load(source: DataFrame, bronze: LakeTable, as_of: dt.datetime, key_type: str = "bigint") -> DataFrame:
    """Replace bronze with every source row stamped ``integrated_at = as_of``; returns the table read back.

    Nothing is filtered or deduplicated. ``key_type="int"`` narrows keys to 32 bits and fails on overflow.
    """
    rows = conform_rows(source.select(*SOURCE_COLUMNS), as_of, key_type=key_type).select(*BRONZE_COLUMNS)
    bronze.create_if_absent(BRONZE_SCHEMA, committed_at=as_of)
    bronze.overwrite(rows, committed_at=as_of)
    return bronze.read()


def source_window(source: DataFrame, as_of: dt.datetime, lookback: dt.timedelta, column: str = "data_ref",
                  keep_extra: bool = False) -> DataFrame:
    """Source rows changed strictly after ``as_of - lookback`` (no upper bound), stamped with ``as_of``.

    Only the bronze columns are kept unless ``keep_extra`` (schema evolution), which appends the rest.
    """
    extra = [c for c in source.columns if c not in SOURCE_COLUMNS] if keep_extra else []
    rows = conform_rows(filter_lookback(source.select(*SOURCE_COLUMNS, *extra), column, lookback, as_of), as_of)
    return rows.select(*BRONZE_COLUMNS, *extra)


def preview(df: DataFrame, n: int = 20) -> DataFrame:
    """A repeatable first page: ordered by id, data_ref, col1, col2 (nulls first), then limited.

    Planned as a top-k (TakeOrderedAndProject): each task keeps its n best rows, no full sort.
    """
    return df.orderBy(F.col("id").asc_nulls_first(), F.col("data_ref").asc_nulls_first(),
                      F.col("col1").asc_nulls_first(), F.col("col2").asc_nulls_first()).limit(n)


def incremental_load(source: DataFrame, bronze: LakeTable, as_of: dt.datetime,
                     lookback: dt.timedelta = dt.timedelta(hours=1), preview_rows: int = 20,
                     evolve: bool = False) -> DataFrame:
    """Upsert the source window into bronze by id; returns the merged table read back.

    The window is read from the source once and checkpointed, so the preview and the merge see the same
    rows even though the window is defined by the clock. An ambiguous match fails before any write. With
    ``evolve``, source columns bronze lacks are added to it (null on untouched rows).
    """
    window = source_window(source, as_of, lookback, keep_extra=evolve).checkpoint(eager=True)
    for row in preview(window, preview_rows).collect():
        log.info("window row %s", row)
    merge_into(bronze, window, evolve=evolve, committed_at=as_of)
    return bronze.read()


def refresh_silver(bronze: DataFrame, lake: Lake, year: int, month: int, base: str = SILVER_BASE,
                   committed_at: dt.datetime | None = None) -> DataFrame:
    """Replace snapshot ``<base>_<year>-<month>`` with bronze rows of that month, without the audit column.

    The month is a half-open range on ``data_ref``, pushed to the Parquet scan; other months' snapshots
    are untouched.
    """
    rows = bronze.where(month_predicate("data_ref", year, month)).select(*SOURCE_COLUMNS)
    table = lake.table(snapshot_name(base, year, month))
    table.create_if_absent(SILVER_SCHEMA, committed_at=committed_at)
    table.overwrite(rows, committed_at=committed_at)
    return table.read()


def refresh_medallion(source: DataFrame, bronze: LakeTable, lake: Lake, as_of: dt.datetime,
                      lookback: dt.timedelta = dt.timedelta(hours=1), base: str = SILVER_BASE) -> DataFrame:
    """Merge the source window into bronze, then rebuild the month of ``as_of`` from the merged bronze.

    One ``as_of`` drives both steps. If the merge fails, the exception stops the job before the
    snapshot is touched.
    """
    merged = incremental_load(source, bronze, as_of, lookback)
    return refresh_silver(merged, lake, as_of.year, as_of.month, base, committed_at=as_of)


def write_snapshots(bronze: DataFrame, lake: Lake, months: Sequence[tuple[int, int]] | None = None,
                    base: str = SILVER_BASE, committed_at: dt.datetime | None = None) -> DataFrame:
    """Replace the snapshots of ``months`` (default: every month that bronze has rows of) by one scan and one write.

    Spark writes the rows partitioned by month; each partition folder then becomes the next version of its month's
    table. A listed month without rows gets an empty snapshot. Returns all rows written, with ``year`` and ``month``.
    """
    stage = lake.path(f"_snapshots/{uuid.uuid4().hex}")
    wanted = F.col("data_ref").isNotNull()
    if months is not None:
        wanted = reduce(Column.__or__, [month_predicate("data_ref", *month) for month in months], F.lit(False))
    dated = {"year": F.year("data_ref"), "month": F.month("data_ref")}
    rows = bronze.where(wanted).select(*SOURCE_COLUMNS).withColumns(dated)
    rows.hint("rebalance", "year", "month").write.partitionBy("year", "month").format(lake.format).save(stage)
    found = {}
    for folder in Storage(bronze.sparkSession, stage).matching(f"{stage}/year=*/month=*"):
        year, month = (int(part.split("=")[1]) for part in folder.rsplit("/", 2)[1:])
        found[year, month] = folder

    def replaced(month: tuple[int, int]) -> str:
        table = lake.table(snapshot_name(base, *month))
        if month in found:
            return table.folder(table.publish(found[month], committed_at))
        return table.folder(table.overwrite(bronze.sparkSession.createDataFrame([], SILVER_SCHEMA), committed_at))

    # A few calls to the file system each; the months don't depend on each other.
    with ThreadPoolExecutor(16) as pool:
        folders = list(pool.map(replaced, sorted(found) if months is None else months))
    spark = bronze.sparkSession
    written = spark.read.schema(SILVER_SCHEMA).format(lake.format).load(folders) if folders else spark.createDataFrame([], SILVER_SCHEMA)
    return written.withColumns(dated).select("year", "month", *SOURCE_COLUMNS)


def replay_incremental_runs(source: DataFrame, bronze: LakeTable, runs: list[dt.datetime],
                            lookback: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Run the incremental merge at each time in ``runs`` (in order), each over ``(R - lookback, R]``.

    The source rows of all windows are read once and checkpointed; each run then merges its slice and
    commits one bronze version stamped ``R``.
    """
    runs = sorted(runs)
    span = filter_window(source.select(*SOURCE_COLUMNS), "data_ref", runs[0] - lookback, runs[-1])
    span = span.checkpoint(eager=True)
    for run in runs:
        window = filter_window(span, "data_ref", run - lookback, run)
        merge_into(bronze, conform_rows(window, run).select(*BRONZE_COLUMNS), committed_at=run)
    return bronze.read()


# -- jobs over an input folder -----------------------------------------------------------------------------

def load_bronze_batch(spark: SparkSession, folder: str, lake: Lake, committed_at: dt.datetime,
                      sql_name: str | None = None) -> LakeTable:
    """Bronze as earlier loads left it: the ``bronze_batch`` input committed as the table's first version."""
    table = bronze_table(lake, sql_name=sql_name)
    table.overwrite(read_input(spark, folder, "bronze_batch").select(*BRONZE_COLUMNS), committed_at=committed_at)
    return table


def full_load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild bronze from a full read of ``batch_source``, stamping every row with the load time."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "full_load_bronze")
    return full_load(read_input(spark, folder, "batch_source"), bronze_table(lake), AS_OF)


def incremental_merge_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the source rows changed in the last hour into bronze by id."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "incremental_merge_bronze")
    bronze = load_bronze_batch(spark, folder, lake, AS_OF - dt.timedelta(hours=2))
    return incremental_load(read_input(spark, folder, "batch_source"), bronze, AS_OF, dt.timedelta(hours=1))


def preview_source_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The first 20 rows of the last hour's source window, in a repeatable order."""
    session.prepare(spark)
    window = source_window(read_input(spark, folder, "batch_source"), AS_OF, dt.timedelta(hours=1))
    return preview(window, 20)


def refresh_silver_month(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the March 2024 silver snapshot from bronze."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "refresh_silver_month")
    return refresh_silver(read_input(spark, folder, "bronze_batch"), lake, 2024, 3, committed_at=AS_OF)


def count_silver_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Row count of the March 2024 snapshot, read back from its table after it is written."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "count_silver_snapshot")
    refresh_silver(read_input(spark, folder, "bronze_batch"), lake, 2024, 3, committed_at=AS_OF)
    return lake.table(snapshot_name(SILVER_BASE, 2024, 3)).count_rows()


def refresh_medallion_job(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the last hour into bronze, then rebuild the current month's snapshot from the merged bronze."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "refresh_medallion")
    as_of = dt.datetime(2024, 3, 31, 23, 30, tzinfo=UTC)
    bronze = load_bronze_batch(spark, folder, lake, as_of - dt.timedelta(hours=2))
    return refresh_medallion(read_input(spark, folder, "batch_source"), bronze, lake, as_of)


def silver_backfill_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Write every monthly snapshot bronze has data for; returns them all with year and month."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "silver_backfill_all_months")
    return write_snapshots(read_input(spark, folder, "bronze_batch"), lake, committed_at=AS_OF)


def incremental_runs_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Replay a day of two-hourly merges (2024-03-31 02:00 .. 2024-04-01 00:00) over bronze."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "incremental_runs_replay")
    start = dt.datetime(2024, 3, 31, tzinfo=UTC)
    bronze = load_bronze_batch(spark, folder, lake, start)
    runs = [start + dt.timedelta(hours=h) for h in range(2, 25, 2)]
    return replay_incremental_runs(read_input(spark, folder, "batch_source"), bronze, runs)


def vacuum_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Build three bronze versions (seed, full load, incremental merge), then vacuum with 7 days' retention.

    Returns one row per version with its supersession time and whether its files were removed.
    """
    session.prepare(spark)
    lake = Lake.for_run(spark, "vacuum_bronze")
    source = read_input(spark, folder, "batch_source")
    bronze = load_bronze_batch(spark, folder, lake, dt.datetime(2024, 3, 20, tzinfo=UTC))
    full_load(source, bronze, dt.datetime(2024, 3, 23, tzinfo=UTC))
    incremental_load(source, bronze, dt.datetime(2024, 3, 31, tzinfo=UTC), dt.timedelta(hours=1))
    superseded = bronze.superseded()
    removed = bronze.vacuum(AS_OF, 168)
    return spark.createDataFrame([(version, at, removed[version]) for version, at in superseded.items()],
                                 "version bigint, superseded_at timestamp, files_removed boolean")


def vacuum_dry_run(spark: SparkSession, folder: str) -> DataFrame:
    """The files that a vacuum with 7 days' retention would delete after four weekly versions of bronze."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "vacuum_dry_run")
    bronze = load_bronze_batch(spark, folder, lake, dt.datetime(2024, 3, 18, tzinfo=UTC))
    for day in (20, 23, 25):
        as_of = dt.datetime(2024, 3, day, tzinfo=UTC)
        bronze.overwrite(conform_rows(read_input(spark, folder, "batch_source").select(*SOURCE_COLUMNS), as_of), as_of)
    return bronze.due_files(AS_OF, 168)


def version_history(table: LakeTable) -> DataFrame:
    """Per version that exists: commit time, rows, and how many of them the load of that time wrote."""
    spark, times = table.spark, table.versions()
    commits = spark.createDataFrame(list(times.items()), "version bigint, committed_at timestamp")
    found = spark.read.parquet(*map(table.folder, times)).select(
        F.element_at(F.split("_metadata.file_path", "/"), -2).cast("bigint").alias("version"), "integrated_at")
    counts = found.groupBy("version", "integrated_at").count()
    return commits.join(counts, "version", "left").groupBy("version", "committed_at").agg(
        F.coalesce(F.sum("count"), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("integrated_at") == F.col("committed_at"), F.col("count"))), F.lit(0)).alias("loaded_rows"))


def bronze_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """What each load wrote to bronze: a full load at 2024-03-31 00:00 and the day of two-hourly merges after it."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "bronze_version_history")
    start = dt.datetime(2024, 3, 31, tzinfo=UTC)
    source = read_input(spark, folder, "batch_source")
    bronze = bronze_table(lake)
    full_load(source, bronze, start)
    replay_incremental_runs(source, bronze, [start + dt.timedelta(hours=h) for h in range(2, 25, 2)])
    return version_history(bronze)


# -- what the jobs return, stated in SQL over the input tables (used by the tests) -----------------------

FULL_LOAD_BRONZE_SQL = """
SELECT id, col1, col2, data_ref, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS integrated_at FROM batch_source
"""

_MERGED_BRONZE_SQL = """
WITH w AS (
  SELECT id, col1, col2, data_ref, TIMESTAMPTZ '{as_of}+00' AS integrated_at
  FROM batch_source WHERE data_ref > TIMESTAMPTZ '{cutoff}+00')
SELECT w.id, w.col1, w.col2, w.data_ref, w.integrated_at FROM bronze_batch b JOIN w ON b.id = w.id
UNION ALL
SELECT b.id, b.col1, b.col2, b.data_ref, b.integrated_at FROM bronze_batch b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = b.id)
UNION ALL
SELECT w.id, w.col1, w.col2, w.data_ref, w.integrated_at FROM w
WHERE NOT EXISTS (SELECT 1 FROM bronze_batch b WHERE b.id = w.id)
"""

INCREMENTAL_MERGE_BRONZE_SQL = _MERGED_BRONZE_SQL.format(as_of="2024-04-01 00:00:00", cutoff="2024-03-31 23:00:00")

PREVIEW_SOURCE_ROWS_SQL = """
SELECT id, col1, col2, data_ref, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS integrated_at FROM batch_source
WHERE data_ref > TIMESTAMPTZ '2024-03-31 23:00:00+00'
ORDER BY id NULLS FIRST, data_ref NULLS FIRST, col1 NULLS FIRST, col2 NULLS FIRST LIMIT 20
"""

REFRESH_SILVER_MONTH_SQL = """
SELECT id, col1, col2, data_ref FROM bronze_batch
WHERE data_ref >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND data_ref < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

COUNT_SILVER_SNAPSHOT_SQL = """
SELECT count(*) AS rows FROM bronze_batch
WHERE data_ref >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND data_ref < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""

REFRESH_MEDALLION_SQL = """
WITH merged AS ({merged})
SELECT id, col1, col2, data_ref FROM merged
WHERE data_ref >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND data_ref < TIMESTAMPTZ '2024-04-01 00:00:00+00'
""".format(merged=_MERGED_BRONZE_SQL.format(as_of="2024-03-31 23:30:00", cutoff="2024-03-31 22:30:00"))

SILVER_BACKFILL_ALL_MONTHS_SQL = """
SELECT CAST(year(data_ref AT TIME ZONE 'UTC') AS INTEGER) AS year,
       CAST(month(data_ref AT TIME ZONE 'UTC') AS INTEGER) AS month, id, col1, col2, data_ref
FROM bronze_batch WHERE data_ref IS NOT NULL
"""

# Each run R (even hours 2024-03-31 02:00 .. 2024-04-01 00:00) reads (R - 1 hour, R]: a row belongs to the
# run at the next whole hour at or after its data_ref, if that hour is an even one in the span. Ids seen in
# some window end with the row of their last run (once per bronze row with that id, at least once).
INCREMENTAL_RUNS_REPLAY_SQL = """
WITH s AS (
  SELECT id, col1, col2, data_ref,
         date_trunc('hour', data_ref AT TIME ZONE 'UTC') +
           CASE WHEN date_trunc('hour', data_ref AT TIME ZONE 'UTC') = data_ref AT TIME ZONE 'UTC'
                THEN INTERVAL 0 HOUR ELSE INTERVAL 1 HOUR END AS run
  FROM batch_source WHERE data_ref IS NOT NULL),
w AS (
  SELECT id, col1, col2, data_ref, run AT TIME ZONE 'UTC' AS integrated_at FROM s
  WHERE hour(run) % 2 = 0 AND run >= TIMESTAMP '2024-03-31 02:00:00' AND run <= TIMESTAMP '2024-04-01 00:00:00'),
last AS (SELECT * FROM w QUALIFY integrated_at = max(integrated_at) OVER (PARTITION BY id)),
copies AS (SELECT id, count(*) AS n FROM bronze_batch GROUP BY id)
SELECT l.id, l.col1, l.col2, l.data_ref, l.integrated_at
FROM last l LEFT JOIN copies c ON c.id = l.id, range(coalesce(c.n, 1)) r
UNION ALL
SELECT b.id, b.col1, b.col2, b.data_ref, b.integrated_at FROM bronze_batch b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.id = b.id)
"""

VACUUM_BRONZE_SQL = """
SELECT * FROM (VALUES
  (0::BIGINT, TIMESTAMPTZ '2024-03-23 00:00:00+00', true),
  (1::BIGINT, TIMESTAMPTZ '2024-03-31 00:00:00+00', false),
  (2::BIGINT, NULL::TIMESTAMPTZ, false)) t(version, superseded_at, files_removed)
"""

# Versions 0 (empty table) and 1 (full load) at 2024-03-31 00:00, then one merge per even hour, which stamps every
# row whose id its window (R - 1 hour, R] holds.
BRONZE_VERSION_HISTORY_SQL = """
WITH runs AS (SELECT TIMESTAMPTZ '2024-03-31 00:00:00+00' + to_hours(2 * i) AS r, i FROM range(1, 13) t(i)),
total AS (SELECT count(*) AS n FROM batch_source)
SELECT 0::BIGINT AS version, TIMESTAMPTZ '2024-03-31 00:00:00+00' AS committed_at, 0::BIGINT AS rows, 0::BIGINT AS loaded_rows
UNION ALL
SELECT 1, TIMESTAMPTZ '2024-03-31 00:00:00+00', n, n FROM total
UNION ALL
SELECT 1 + i, r, n, (SELECT count(*) FROM batch_source WHERE id IN (
                       SELECT id FROM batch_source WHERE data_ref > r - INTERVAL 1 HOUR AND data_ref <= r))
FROM runs, total
"""

# Without the files' paths.
VACUUM_DRY_RUN_SQL = """
SELECT 0::BIGINT AS version, TIMESTAMPTZ '2024-03-20 00:00:00+00' AS superseded_at, 288::BIGINT AS age_hours,
       (SELECT count(*) FROM bronze_batch) AS file_rows
UNION ALL
SELECT 1, TIMESTAMPTZ '2024-03-23 00:00:00+00', 216, (SELECT count(*) FROM batch_source)
"""
