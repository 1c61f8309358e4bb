import datetime as dt
import glob
import os

import pytest

from lakeforge.plans import bronze as B
from tests.support import assert_same, spark_rows


@pytest.mark.parametrize("job,sql", [
    (B.full_load_bronze, B.FULL_LOAD_BRONZE_SQL),
    (B.incremental_merge_bronze, B.INCREMENTAL_MERGE_BRONZE_SQL),
    (B.preview_source_rows, B.PREVIEW_SOURCE_ROWS_SQL),
    (B.refresh_silver_month, B.REFRESH_SILVER_MONTH_SQL),
    (B.count_silver_snapshot, B.COUNT_SILVER_SNAPSHOT_SQL),
    (B.refresh_medallion_job, B.REFRESH_MEDALLION_SQL),
    (B.silver_backfill_all_months, B.SILVER_BACKFILL_ALL_MONTHS_SQL),
    (B.incremental_runs_replay, B.INCREMENTAL_RUNS_REPLAY_SQL),
    (B.vacuum_bronze, B.VACUUM_BRONZE_SQL),
])
def test_job_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def test_full_load_twice_replaces(spark, sf, tmp_path):
    from lakeforge.sources.files import read_input
    from lakeforge.sources.lake import Lake

    lake = Lake(spark, str(tmp_path))
    table = B.bronze_table(lake)
    src = read_input(spark, sf, "batch_source")
    first = spark_rows(B.full_load(src, table, B.AS_OF))
    second = spark_rows(B.full_load(src, table, B.AS_OF))
    assert first == second
    assert len(table.versions()) == 3  # create + two overwrites


def test_vacuum_keeps_current_rows(spark, sf, tmp_path):
    from lakeforge.sources.files import read_input
    from lakeforge.sources.lake import Lake

    lake = Lake(spark, str(tmp_path))
    table = B.bronze_table(lake)
    src = read_input(spark, sf, "batch_source")
    B.full_load(src, table, dt.datetime(2024, 3, 1))  # versions 0 (empty, created) and 1
    B.full_load(src, table, dt.datetime(2024, 3, 10))  # version 2 replaces every file of version 1
    B.incremental_load(src, table, dt.datetime(2024, 3, 31, 23))  # version 3
    before = spark_rows(table.read())
    assert table.vacuum(dt.datetime(2024, 4, 1), 168) == {0: True, 1: True, 2: False, 3: False}
    assert spark_rows(table.read()) == before


def test_version_history(spark, sf):
    assert_same(B.bronze_version_history(spark, sf), sf, B.BRONZE_VERSION_HISTORY_SQL)


def test_dry_run_lists_what_a_vacuum_deletes(spark, sf, tmp_path):
    from lakeforge.sources.lake import Lake

    listed = B.vacuum_dry_run(spark, sf)
    assert_same(listed.drop("files"), sf, B.VACUUM_DRY_RUN_SQL)
    assert all(os.path.exists(path.removeprefix("file:")) for row in listed.collect() for path in row.files)
    table = Lake(spark, str(tmp_path)).table("t")
    for day in (1, 2, 20, 25):
        table.overwrite(spark.range(day), committed_at=dt.datetime(2024, 1, day))
    files = lambda: {path for path in glob.glob(f"{tmp_path}/t/*/*.parquet")}
    due = {f.removeprefix("file:") for row in table.due_files(dt.datetime(2024, 1, 27)).collect() for f in row.files}
    before = files()
    table.vacuum(dt.datetime(2024, 1, 27))
    assert due and before - files() == due
    # A table object of a later run lists old versions and leaves them to the owner of the storage.
    later = Lake(spark, str(tmp_path)).table("t")
    assert later.vacuum(dt.datetime(2025, 1, 1)) == {1: False, 2: False, 3: False}
