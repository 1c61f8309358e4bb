import datetime as dt

import pytest

from lakeforge.plans import silver as S
from lakeforge.plans.bronze import BRONZE_SCHEMA, bronze_table, snapshot_name
from lakeforge.sources.lake import Lake
from tests.support import assert_same

UTC = dt.timezone.utc


@pytest.mark.parametrize("job,sql", [
    (S.sync_touched_silver_months, S.SYNC_TOUCHED_SILVER_MONTHS_SQL),
    (S.snapshot_lag_sql, S.SNAPSHOT_LAG_SQL),
])
def test_job_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def test_snapshots_follow_moved_and_deleted_rows(spark, tmp_path):
    day = lambda month, n, hour=0: dt.datetime(2024, month, n, hour, tzinfo=UTC)
    as_of, lake = day(4, 1), Lake(spark, str(tmp_path))
    bronze = bronze_table(lake)
    old = [(1, "a", "x", day(1, 5)), (2, "b", None, day(1, 6)), (3, "c", "y", day(2, 7)), (4, "d", "z", day(3, 8)),
           (5, None, "e", None)]
    bronze.overwrite(spark.createDataFrame([(*row, day(3, 9)) for row in old], BRONZE_SCHEMA), day(3, 9))
    S.write_snapshots(bronze.read(), lake, committed_at=day(3, 9))
    # Id 1 moves from January to March, id 3 is gone and leaves February empty, id 2 and 5 stay.
    source = spark.createDataFrame([(1, "a", "x", day(3, 31, 9)), *old[1:2], old[3], old[4]], "id long, col1 string, col2 string, data_ref timestamp")
    got = S.sync_silver(source, bronze, lake, as_of, dt.timedelta(days=1)).collect()
    assert sorted((r.year, r.month, r.id) for r in got) == [(2024, 1, 2), (2024, 3, 1), (2024, 3, 4)]
    ids = lambda month: sorted(r.id for r in lake.table(snapshot_name("BATCHTABLE", 2024, month)).read().collect())
    assert (ids(1), ids(2), ids(3)) == ([2], [], [1, 4])
    assert sorted(r.id for r in bronze.read().collect()) == [1, 2, 4, 5]
    assert S.sync_silver(source, bronze, lake, as_of, dt.timedelta(days=1)).collect() == []
    assert [lake.table(snapshot_name("BATCHTABLE", 2024, m)).version() for m in (1, 2, 3)] == [1, 1, 1]


def test_values_that_change_places_with_a_null_change_their_month(spark):
    schema, at = "id long, col1 string, col2 string, data_ref timestamp", dt.datetime(2024, 2, 1, tzinfo=UTC)
    one, other = (spark.createDataFrame([row], schema) for row in [(1, "a", None, at), (1, None, "a", at)])
    assert S.changed_months(one, other) == [(2024, 2)]
    assert S.changed_months(one.union(other), other.union(one)) == []
    assert S.changed_months(one, one.union(one)) == [(2024, 2)]
