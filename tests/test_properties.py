import datetime as dt

from pyspark.sql import functions as F

from lakeforge.operators.json_schema import read_json_records
from lakeforge.operators.merge import merge_into
from lakeforge.plans import bronze as B
from lakeforge.sources.files import read_input
from lakeforge.sources.lake import Lake
from tests.support import spark_rows

UTC = dt.timezone.utc


def test_merge_is_idempotent(spark, sf, tmp_path):
    table = B.bronze_table(Lake(spark, str(tmp_path)))
    table.overwrite(read_input(spark, sf, "bronze_batch").select(*B.BRONZE_COLUMNS))
    window = B.source_window(read_input(spark, sf, "batch_source"), B.AS_OF, dt.timedelta(hours=1))
    merge_into(table, window)
    once = spark_rows(table.read())
    merge_into(table, window)
    assert spark_rows(table.read()) == once


def test_full_load_then_increments_equals_fresh_full_load(spark, sf, tmp_path):
    """Without deletes at the source, a load at T0 plus gap-free increments equals a full load at T1."""
    source = read_input(spark, sf, "batch_source").dropDuplicates(["id"])
    t0, t1 = dt.datetime(2024, 3, 30, tzinfo=UTC), dt.datetime(2024, 4, 4, tzinfo=UTC)
    # The source as it stood at T0: rows changed later did not exist yet or held their earlier values.
    at_t0 = source.where(F.col("data_ref").isNull() | (F.col("data_ref") <= F.lit(t0)))
    lake = Lake(spark, str(tmp_path))
    grown = B.bronze_table(lake, "grown")
    B.full_load(at_t0, grown, t0)
    B.replay_incremental_runs(source, grown, [t0 + dt.timedelta(hours=6 * i) for i in range(1, 21)],
                              lookback=dt.timedelta(hours=6))
    fresh = B.bronze_table(lake, "fresh")
    B.full_load(source, fresh, t1)
    cols = ["id", "col1", "col2", "data_ref"]
    assert spark_rows(grown.read().select(*cols)) == spark_rows(fresh.read().select(*cols))


def test_incremental_load_with_new_column(spark, tmp_path):
    table = B.bronze_table(Lake(spark, str(tmp_path)))
    base = spark.createDataFrame([(1, "a", "b", dt.datetime(2024, 3, 1, tzinfo=UTC))],
                                 "id bigint, col1 string, col2 string, data_ref timestamp")
    B.full_load(base, table, dt.datetime(2024, 3, 2, tzinfo=UTC))
    wider = spark.createDataFrame([(2, "c", "d", dt.datetime(2024, 3, 31, 23, 30, tzinfo=UTC), "n")],
                                  "id bigint, col1 string, col2 string, data_ref timestamp, col3 string")
    out = B.incremental_load(wider, table, B.AS_OF, evolve=True)
    assert sorted((r["id"], r["col3"]) for r in out.collect()) == [(1, None), (2, "n")]


def test_read_json_records(spark):
    # Documents made up for the test; the last one is deliberately malformed.
    docs = spark.createDataFrame([('{"a":1,"b":{"c":"x"}}',), ('{"a":2.5}',), ('{bad',)], "doc string")
    out = read_json_records(docs, "doc")
    assert out.columns == ["a", "b"]
    assert dict(out.dtypes) == {"a": "double", "b": "struct<c:string>"}
    assert sorted((r["a"] for r in out.collect()), key=repr) == sorted([1.0, 2.5, None], key=repr)
