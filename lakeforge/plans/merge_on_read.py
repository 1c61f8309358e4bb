"""A bronze table whose loads only append: readers resolve the newest row per id."""

from __future__ import annotations

import datetime as dt

import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import session
from lakeforge.operators.filters import conform_rows, filter_window
from lakeforge.operators.keyed import latest_per_key
from lakeforge.plans.bronze import AS_OF, BRONZE_COLUMNS, BRONZE_SCHEMA, SOURCE_COLUMNS
from lakeforge.sources.batches import BatchTable
from lakeforge.sources.files import read_input
from lakeforge.sources.lake import Lake

RUN_SCHEMA = T.StructType([*BRONZE_SCHEMA, T.StructField("run", T.IntegerType())])
#: Loads after which base and deltas are folded into one row per id.
COMPACT_EVERY = 6
#: Buckets of the base. A reader's task takes one, so they should hold about a gigabyte each.
BUCKETS = 16


def newest_rows(rows: DataFrame) -> DataFrame:
    """Per id the row of its latest ``run``; within a run the greatest change time, load time and values."""
    return latest_per_key(rows, ["id"], ["run", "data_ref", "integrated_at", "col1", "col2"])


class DeltaBronze:
    """A bronze table under ``path``: a base of one row per id, and the rows each later load appended.

    The base is a Spark table bucketed and sorted by id. Readers drop its rows whose id a delta has and add the newest
    delta rows, so the base is never shuffled: small deltas are broadcast, larger ones are dealt to the base's buckets.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = BUCKETS):
        self.spark, self.path, self.buckets = spark, path.rstrip("/"), buckets
        self.deltas = BatchTable(spark, f"{self.path}/deltas", RUN_SCHEMA)

    def _base(self, run: int) -> tuple[str, str]:
        """Folder and catalog name of the base written at ``run``; the name is declared if this session lacks it."""
        folder = f"{self.path}/base/{run:08d}"
        name = f"bronze_base_{xxhash.xxh3_64_hexdigest(folder)}"
        columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RUN_SCHEMA)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet CLUSTERED BY (id) SORTED BY (id) "
                       f"INTO {self.buckets} BUCKETS LOCATION '{folder}'")
        return folder, name

    def runs(self) -> list[int]:
        """Runs at which a complete base was written."""
        return [int(p.rsplit("/", 2)[1]) for p in self.deltas.storage.matching(f"{self.path}/base/*/_SUCCESS")]

    def write_base(self, rows: DataFrame, run: int) -> None:
        """State all rows as of ``run``; a base that is there already stays."""
        if run not in self.runs():
            _, name = self._base(run)
            newest_rows(rows).select(*RUN_SCHEMA.fieldNames()).repartition(self.buckets, "id").write.insertInto(name, overwrite=True)
            self.spark.catalog.refreshTable(name)

    def append(self, rows: DataFrame, run: int) -> None:
        self.deltas.append(rows, run)

    def read(self) -> DataFrame:
        run = max(self.runs())
        base = self.spark.table(self._base(run)[1])
        newer = newest_rows(self.deltas.read().where(F.col("run") > run))
        return base.join(newer.select("id"), "id", "left_anti").unionByName(newer)


def load_deltas(base: DataFrame, source: DataFrame, path: str, runs: list[dt.datetime],
                lookback: dt.timedelta = dt.timedelta(hours=1), compact_every: int = COMPACT_EVERY) -> DataFrame:
    """Start a table under ``path`` from ``base`` and append the source window ``(R - lookback, R]`` of each run R.

    A run writes its own rows and leaves earlier files alone; a repeated run writes nothing. Returns the table as
    readers see it, which compaction doesn't change.
    """
    table = DeltaBronze(base.sparkSession, path)
    table.write_base(base.select(*BRONZE_COLUMNS).withColumn("run", F.lit(0)), 0)
    for number, run in enumerate(sorted(runs), 1):
        window = filter_window(source.select(*SOURCE_COLUMNS), "data_ref", run - lookback, run)
        table.append(conform_rows(window, run).withColumn("run", F.lit(number)), number)
        if number % compact_every == 0:
            table.write_base(table.read(), number)
    return table.read().select(*BRONZE_COLUMNS)


def merge_on_read_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze after a day of two-hourly loads that append their window and rewrite nothing."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "merge_on_read_bronze")
    runs = [AS_OF - dt.timedelta(hours=2 * k) for k in range(12)]
    return load_deltas(read_input(spark, folder, "bronze_batch"), read_input(spark, folder, "batch_source"),
                       lake.path("bronze/BATCHTABLE"), runs)


MERGE_ON_READ_BRONZE_SQL = """
WITH runs AS (SELECT k AS run, TIMESTAMPTZ '2024-03-31 00:00:00+00' + k * INTERVAL 2 HOUR AS loaded FROM range(1, 13) r(k)),
found AS (
  SELECT id, col1, col2, data_ref, integrated_at, 0 AS run FROM bronze_batch
  UNION ALL
  SELECT id, col1, col2, data_ref, loaded, run FROM batch_source
  JOIN runs ON data_ref > loaded - INTERVAL 1 HOUR AND data_ref <= loaded)
SELECT id, col1, col2, data_ref, integrated_at FROM found
QUALIFY row_number() OVER (PARTITION BY id ORDER BY run DESC, data_ref DESC NULLS LAST, integrated_at DESC NULLS LAST,
                           col1 DESC NULLS LAST, col2 DESC NULLS LAST) = 1
"""
