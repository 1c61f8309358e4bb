import datetime as dt
import os

import pytest

from lakeforge.operators.merge import merge_into
from lakeforge.plans import schedule as S
from lakeforge.plans.bronze import BRONZE_COLUMNS, UTC, full_load, load_bronze_batch
from lakeforge.sources.files import read_input
from lakeforge.sources.lake import ConflictError, Lake, LakeTable
from tests.support import assert_same, norm_rows, spark_rows


@pytest.fixture
def scans(monkeypatch):
    """For each version that a test commits, the table's path and how often the plan of its rows reads that table."""
    found, overwrite = [], LakeTable.overwrite

    def noted(table, df, *args, **kwargs):
        leaves = df._jdf.queryExecution().optimizedPlan().collectLeaves()
        leaves = [leaves.apply(i) for i in range(leaves.size())]
        paths = [leaf.relation().location().rootPaths().mkString() for leaf in leaves if leaf.nodeName().startswith("LogicalRelation")]
        found.append((table.path, sum(f"{table.path}/" in path for path in paths)))
        return overwrite(table, df, *args, **kwargs)

    monkeypatch.setattr(LakeTable, "overwrite", noted)
    return found


def test_catch_up_matches_sql(spark, sf):
    assert_same(S.catch_up_missed_changes(spark, sf), sf, S.CATCH_UP_MISSED_CHANGES_SQL)


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_bronze_equals_a_plain_replay_of_its_loads(spark, data_dir, tmp_path, format):
    folder, day = os.path.join(data_dir, "sf0.001"), dt.datetime(2024, 3, 31, tzinfo=UTC)
    lake = Lake(spark, str(tmp_path), format)
    source = lake.table("source", key="id")
    source.overwrite(read_input(spark, folder, "batch_source"), day)
    requests = read_input(spark, folder, "change_requests").distinct()
    got = S.replay_day(source, requests, load_bronze_batch(spark, folder, lake, day), lake, day)
    rows = [tuple(r) for r in read_input(spark, folder, "bronze_batch").select(*BRONZE_COLUMNS).collect()]
    lowest = lambda row: [(v is not None, v.encode() if isinstance(v, str) else v) for v in row]
    for version in [1, *range(2, 25, 2)]:  # The source after each hour with a load.
        now = dt.datetime(2024, 3, 31) + dt.timedelta(hours=version)
        window = {}
        for r in source.read(version).collect():
            if r.data_ref and now - dt.timedelta(hours=1) < r.data_ref <= now:
                row = (r.id, r.col1, r.col2, r.data_ref, now)
                window[r.id] = max(window.get(r.id, row), row, key=lambda row: lowest((row[3], row[1], row[2])))
        known = {row[0] for row in rows}
        rows = [window.get(row[0], row) for row in rows] + [row for key, row in window.items() if key not in known]
    assert spark_rows(got) == norm_rows(rows)


def test_requests_of_a_day_look_up_their_ids_once(spark, tmp_path, scans):
    at = lambda hour, minute=0: dt.datetime(2024, 3, 31, hour, minute, tzinfo=UTC)
    lake, day = Lake(spark, str(tmp_path)), at(0)
    # Rows made up for the test: id 2 comes twice, so its request adds id 5, which a request of the next hour changes.
    rows = [(1, "a", None, at(0)), (2, "b", "x", at(0)), (2, "c", "y", None), (4, "d", "z", at(0))]
    asked = [(1, 1, "A", "A", at(0, 5)), (2, 2, "B", "B", at(0, 6)), (3, 5, "C", None, at(1, 5)), (4, 9, "D", "D", at(1, 6)), (5, 4, "E", "E", at(1, 7))]
    source, bronze = lake.table("source", key="id"), lake.table("bronze", key="id")
    source.overwrite(spark.createDataFrame(rows, "id long, col1 string, col2 string, data_ref timestamp"), day)
    full_load(source.read(), bronze, day)
    requests = spark.createDataFrame(asked, "req_id long, probe_id long, col1 string, col2 string, requested_at timestamp")
    S.replay_day(source, requests, bronze, lake, day)
    got = sorted(tuple(r) for r in source.read().select("id", "col1").collect())
    assert got == [(1, "A"), (2, "b"), (2, "c"), (4, "E"), (5, "C"), (6, "D")]
    assert [times for path, times in scans if path == source.path] == [0] + 24 * [1]


def test_known_keys_hold_for_one_version(spark, tmp_path):
    table = Lake(spark, str(tmp_path)).table("t", key="id")
    rows = lambda *values: spark.createDataFrame(values, "id long, v string")
    table.overwrite(rows((1, "a"), (None, "n"), (1, "b")))
    held, base = table.read().select("id"), table.version()
    merge_into(table, rows((1, "c"), (2, "d"), (None, "m")), held=held, base=base)
    assert spark_rows(table.read()) == norm_rows([(1, "c"), (1, "c"), (2, "d"), (None, "m"), (None, "n")])
    with pytest.raises(ConflictError):
        merge_into(table, rows((2, "e")), held=held, base=base)


def test_increments_without_gaps_give_the_full_table(spark, tmp_path, scans):
    at = lambda hour: dt.datetime(2024, 3, 31, hour, tzinfo=UTC)
    # Source rows made up for the test: unchanged, changed on the edge of a load, changed twice, new, and dated after the last load.
    then = [(1, "a", None, at(0)), (2, "b", "x", at(0)), (3, "c", "y", None), (4, "d", "z", at(0))]
    now = [(1, "a", None, at(0)), (2, "B", None, at(2)), (3, "C", "y", at(3)), (4, "D", "z", at(9)), (5, None, "n", at(1))]
    rows = lambda values: spark.createDataFrame(values, "id long, col1 string, col2 string, data_ref timestamp")
    bronze = Lake(spark, str(tmp_path)).table("bronze", key="id")
    full_load(rows(then), bronze, at(0))
    merged = S.merge_increments(rows(now), bronze, at(0), at(5), dt.timedelta(hours=2))
    assert bronze.version() == 4  # An empty table, the full load and three merges.
    assert [times for _, times in scans] == [0, 0, 1, 1, 1]
    held = S.rows_held({"full": rows(now), "merged": merged})
    assert held.count() == 5 and held.where("full_rows <> 1 or merged_rows <> 1").isEmpty()


def test_increments_keep_repeated_and_missing_ids(spark, tmp_path):
    at = lambda hour: dt.datetime(2024, 3, 31, hour, tzinfo=UTC)
    rows = lambda values: spark.createDataFrame(values, "id long, col1 string, col2 string, data_ref timestamp")
    # Rows made up for the test: id 1 is held twice, id 2 arrives in two loads, and some rows have no id.
    bronze = Lake(spark, str(tmp_path)).table("bronze", key="id")
    full_load(rows([(1, "a", None, at(0)), (1, "b", "x", at(0)), (None, "n", None, at(0))]), bronze, at(0))
    changes = [(1, "c", None, at(1)), (2, "d", None, at(2)), (2, "e", None, at(3)), (None, "m", None, at(1)), (None, "o", None, at(4))]
    merged = S.merge_increments(rows(changes), bronze, at(0), at(4), dt.timedelta(hours=2))
    assert spark_rows(merged.select("id", "col1")) == norm_rows([(1, "c"), (1, "c"), (2, "e"), (None, "n"), (None, "m"), (None, "o")])
