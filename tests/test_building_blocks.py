import datetime as dt

from pyspark.sql import functions as F

from lakeforge.functions.columns import (epoch_millis_to_timestamp, parse_json_column, subtract_interval, ts_lit,
                                         year_month)
from lakeforge.operators.filters import drop_null_values, flatten_struct, select_columns, split_corrupt

UTC = dt.timezone.utc


def test_projection_helpers(spark):
    df = spark.createDataFrame([(1, (2, "x"))], "a int, s struct<ID:int,COL1:string>")
    assert select_columns(df, ["s", "a"]).columns == ["s", "a"]
    flat = flatten_struct(df, "s", ["ID", "COL1"])
    assert flat.columns == ["id", "col1"] and tuple(flat.first()) == (2, "x")
    nulls = spark.createDataFrame([(None,)], "s struct<ID:int,COL1:string>")
    assert tuple(flatten_struct(nulls, "s", ["ID", "COL1"]).first()) == (None, None)


def test_null_values_and_corrupt_split(spark):
    df = spark.createDataFrame([("",), (None,), ("x",)], "value string")
    assert sorted(r[0] for r in drop_null_values(df).collect()) == ["", "x"]
    # JSON lines made up for the test; the second one is deliberately broken.
    rows = spark.createDataFrame([('{"a":1}',), ('{broken',)], "t string")
    parsed = rows.select(parse_json_column("t", "a int, _corrupt_record string",
                                           {"columnNameOfCorruptRecord": "_corrupt_record"}).alias("j")).select("j.*")
    valid, corrupt = split_corrupt(parsed)
    assert valid.columns == ["a"] and [r[0] for r in valid.collect()] == [1]
    assert [r["_corrupt_record"] for r in corrupt.collect()] == ["{broken"]
    assert split_corrupt(valid)[1].count() == 0


def test_time_helpers(spark):
    t = ts_lit(dt.datetime(2024, 3, 1, 0, 30, tzinfo=UTC))
    row = spark.range(1).select(subtract_interval(t, hours=1).alias("h"), subtract_interval(t, days=1).alias("d"),
                                *[c.alias(n) for c, n in zip(year_month(t), ["y", "m"])]).first()
    assert row["h"] == dt.datetime(2024, 2, 29, 23, 30) and row["d"] == dt.datetime(2024, 2, 29, 0, 30)
    assert (row["y"], row["m"]) == (2024, 3)
    texts = spark.createDataFrame([("1704164645678",), ("-1500",), ("abc",), ("",), ("1.7e12",),
                                   ("99999999999999999999",), (None,)], "t string")
    got = [r[0] for r in texts.select(epoch_millis_to_timestamp("t")).collect()]
    assert got == [dt.datetime(2024, 1, 2, 3, 4, 5), dt.datetime(1969, 12, 31, 23, 59, 59), None, None, None,
                   None, None]
