import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeforge.functions.cdc import after_image, message_id, with_envelope
from lakeforge.operators.keyed import (latest_per_key, previous_in_key, running_count_in_key, running_max_in_key,
                                       top_k_per_group)
from lakeforge.operators.merge import AmbiguousMergeError, merge_into, merge_rows
from lakeforge.sources.lake import ConflictError, Lake

UTC = dt.timezone.utc


@pytest.fixture(scope="module")
def hot_rows(spark):
    """Rows where key 7 holds most of the traffic, with gaps in the offsets (made up for the test)."""
    rnd = random.Random(5)
    rows, offset = [], 0
    for _ in range(3000):
        offset += rnd.randint(1, 5)
        key = 7 if rnd.random() < 0.6 else rnd.randint(1, 40)
        rows.append((key, offset, rnd.randint(0, 10_000)))
    return spark.createDataFrame(rows, "k bigint, o bigint, v bigint")


@pytest.mark.parametrize("width", [3, 50, 1 << 16])
def test_segmented_helpers_match_plain_windows(spark, hot_rows, width):
    w = Window.partitionBy("k").orderBy("o")
    want = (hot_rows.withColumn("prev_v", F.lag("v").over(w))
            .withColumn("mx", F.max("v").over(w.rowsBetween(Window.unboundedPreceding, -1)))
            .withColumn("pos", F.row_number().over(w)))
    got = previous_in_key(hot_rows, ["k"], "o", ["v"], segment_width=width)
    got = running_max_in_key(got, ["k"], "o", "v", "mx", segment_width=width)
    got = running_count_in_key(got, ["k"], "o", "pos", segment_width=width)
    cols = ["k", "o", "v", "prev_v", "mx", "pos"]
    assert sorted(tuple(r) for r in got.select(*cols).collect()) == sorted(tuple(r) for r in want.select(*cols).collect())


def test_latest_per_key_and_top_k(spark, hot_rows):
    got = {r["k"]: (r["o"], r["v"]) for r in latest_per_key(hot_rows, ["k"], ["o"], ["v"]).collect()}
    want = {}
    for k, o, v in hot_rows.collect():
        if k not in want or o > want[k][0]:
            want[k] = (o, v)
    assert got == want
    counts = hot_rows.groupBy("k").count().withColumn("g", F.lit(1))
    top = top_k_per_group(counts, ["g"], [F.col("count").desc(), F.col("k").asc()], 3, spread_by="k", spread=4)
    expected = sorted(((r["count"], r["k"]) for r in counts.collect()), key=lambda x: (-x[0], x[1]))[:3]
    assert [(r["count"], r["k"]) for r in top.orderBy("rank").collect()] == expected


# Merge cases written as (ID, COL1).
MERGE_CASES = [
    ([(1, "a"), (2, "b")], [(2, "x"), (3, "y")], [(1, "a"), (2, "x"), (3, "y")]),
    ([(1, "a")], [(1, None)], [(1, None)]),
    ([(None, "a")], [(None, "x")], [(None, "a"), (None, "x")]),
    ([], [(1, "x"), (1, "y")], [(1, "x"), (1, "y")]),
    ([(1, "a"), (1, "b")], [(1, "x")], [(1, "x"), (1, "x")]),
    ([(1, "a")], [], [(1, "a")]),
]


@pytest.mark.parametrize("target,source,expected", MERGE_CASES)
@pytest.mark.parametrize("threshold", ["-1", "10MB"])
def test_merge_cases(spark, tmp_path, target, source, expected, threshold):
    schema = "id bigint, col1 string"
    table = Lake(spark, str(tmp_path)).table("t", key="id")
    table.overwrite(spark.createDataFrame(target, schema))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    try:
        merge_into(table, spark.createDataFrame(source, schema))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert sorted(table.read().collect(), key=repr) == sorted([tuple(r) for r in expected], key=repr)


def test_overlapping_merges_lose_no_commit(spark, tmp_path):
    schema = "id bigint, col1 string"
    table = Lake(spark, str(tmp_path)).table("t", key="id")
    table.overwrite(spark.createDataFrame([(1, "a")], schema))
    late = merge_rows(table.read(), spark.createDataFrame([(2, "late")], schema), ["id"])
    merge_into(table, spark.createDataFrame([(1, "first")], schema))
    with pytest.raises(ConflictError):
        table.overwrite(late, base=0)
    assert [tuple(r) for r in table.read().collect()] == [(1, "first")]


def test_second_vacuum_reports_nothing(spark, tmp_path):
    table = Lake(spark, str(tmp_path)).table("t")
    for day in (1, 2):
        table.overwrite(spark.range(day), committed_at=dt.datetime(2024, 1, day))
    assert table.vacuum(dt.datetime(2024, 2, 1)) == {0: True, 1: False}
    assert table.vacuum(dt.datetime(2024, 2, 1)) == {1: False}


def test_a_write_that_fails_leaves_the_table_as_it_was(spark, tmp_path):
    table = Lake(spark, str(tmp_path)).table("t", sql_name="t_now")
    table.overwrite(spark.range(3), dt.datetime(2024, 1, 1))
    broken = spark.range(5).select((F.lit(1) / (F.col("id") - 4)).alias("id"))
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.overwrite(broken)
    assert table.version() == 0 and spark.table("t_now").count() == 3
    # What a writer leaves that ends before its commit: due once it is old, and never read.
    spark.range(7).write.parquet(f"{tmp_path}/t/draft-cut-off")
    assert table.read().count() == 3
    due = table.due_files(dt.datetime(2100, 1, 1)).where("size(files) > 0").collect()
    assert {row.version for row in due} == {None} and all("draft-" in f for row in due for f in row.files)
    assert table.due_files(dt.datetime(2024, 1, 2)).isEmpty()


def test_ambiguous_merge_fails_and_keeps_target(spark, tmp_path):
    schema = "id bigint, col1 string"
    table = Lake(spark, str(tmp_path)).table("t", key="id")
    table.overwrite(spark.createDataFrame([(1, "a")], schema))
    with pytest.raises(AmbiguousMergeError):
        merge_into(table, spark.createDataFrame([(1, "x"), (1, "y")], schema))
    assert [tuple(r) for r in table.read().collect()] == [(1, "a")]
    assert len(table.versions()) == 1


def test_merge_with_new_column(spark, tmp_path):
    table = Lake(spark, str(tmp_path)).table("t", key="id")
    table.overwrite(spark.createDataFrame([(1, "a"), (2, "b")], "id bigint, col1 string"))
    merge_into(table, spark.createDataFrame([(2, "x", "n")], "id bigint, col1 string, extra string"), evolve=True)
    assert sorted(tuple(r) for r in table.read().collect()) == [(1, "a", None), (2, "x", "n")]


def test_merge_rows_explicit_columns(spark):
    target = spark.createDataFrame([(1, "a", "keep"), (2, "b", "keep")], "id bigint, col1 string, note string")
    source = spark.createDataFrame([(2, "x", "new"), (3, "y", "new")], "id bigint, col1 string, note string")
    got = merge_rows(target, source, ["id"], update_cols=["col1"], insert_cols=["id", "col1"])
    assert sorted(tuple(r) for r in got.collect()) == [(1, "a", "keep"), (2, "x", "keep"), (3, "y", None)]


# Message values and the after-image (ID, COL1, DATA_REF) they decode to (made up for the test).
DECODE_CASES = [
    ('{"op":"c","after":{"ID":1,"COL1":"a","DATA_REF":"1704164645678"}}', (1, "a", dt.datetime(2024, 1, 2, 3, 4, 5))),
    ('{"op":"c","after":{"ID":1,"COL1":"a","DATA_REF":1704164645678}}', (1, "a", None)),
    ('{"op":"u","after":{"ID":1,"COL1":"b","DATA_REF":"-1500","COL3":"n"}}', (1, "b", dt.datetime(1969, 12, 31, 23, 59, 59))),
    ('{"op":"c","after":{"ID":"2","COL1":"a","DATA_REF":"abc"}}', (None, "a", None)),
    ('{"op":"c","after":{"id":2,"COL1":"a","DATA_REF":"1.7e12"}}', (None, "a", None)),
    ('{"op":"d","before":{"ID":1},"after":null}', (None, None, None)),
    ('{"payload":{"after":{"ID":1}}}', (None, None, None)),
    ('{bad', (None, None, None)),
    (None, (None, None, None)),
]


@pytest.mark.parametrize("value,expected", DECODE_CASES)
def test_after_image_decoding(spark, value, expected):
    df = spark.createDataFrame([(None if value is None else bytearray(value.encode()),)], "value binary")
    (row,) = with_envelope(df, ("COL1",)).select(*after_image("msg", ("COL1",))).collect()
    assert (row["id"], row["col1"], row["data_ref"]) == expected


def test_delete_message_id_comes_from_before(spark):
    # A delete message made up for the test.
    df = spark.createDataFrame([(bytearray(b'{"op":"d","before":{"ID":9},"after":null}'),)], "value binary")
    assert with_envelope(df).select(message_id("msg")).first()[0] == 9


def test_int_key_overflow_fails(spark, tmp_path):
    from lakeforge.plans import bronze as B

    big = spark.createDataFrame([(3_000_000_000, "a", "b", None)], "id bigint, col1 string, col2 string, data_ref timestamp")
    with pytest.raises(Exception):
        B.full_load(big, B.bronze_table(Lake(spark, str(tmp_path))), dt.datetime(2024, 4, 1, tzinfo=UTC), key_type="int")


def test_lookback_and_month_edges(spark):
    from lakeforge.operators.filters import filter_lookback, filter_month

    as_of = dt.datetime(2024, 1, 31, tzinfo=UTC)
    times = [dt.datetime(2024, 1, 30, tzinfo=UTC), dt.datetime(2024, 1, 30, 0, 0, 0, 1, tzinfo=UTC),
             dt.datetime(2024, 2, 5, tzinfo=UTC), None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(times)], "i int, t timestamp")
    assert sorted(r[0] for r in filter_lookback(df, "t", dt.timedelta(days=1), as_of).collect()) == [1, 2]
    months = [dt.datetime(2023, 12, 1, tzinfo=UTC), dt.datetime(2023, 12, 31, 23, 59, 59, 999999, tzinfo=UTC),
              dt.datetime(2024, 1, 1, tzinfo=UTC), dt.datetime(2022, 12, 15, tzinfo=UTC)]
    dm = spark.createDataFrame([(i, t) for i, t in enumerate(months)], "i int, t timestamp")
    assert sorted(r[0] for r in filter_month(dm, "t", 2023, 12).collect()) == [0, 1]


def test_shift_to_utc_minus_three(spark):
    from lakeforge.functions.columns import shift_from_utc, ts_lit

    got = spark.range(1).select(shift_from_utc(ts_lit(dt.datetime(2024, 1, 2, 1, tzinfo=UTC)))).first()[0]
    assert got == dt.datetime(2024, 1, 1, 22)


def test_latest_non_null_value_survives_tombstone(spark):
    from lakeforge.plans.cdc import compact_latest

    # Messages made up for the test: two values, then a tombstone.
    rows = [(b"k", b"a", 1), (b"k", b"b", 2), (b"k", None, 3)]
    df = spark.createDataFrame([(bytearray(k), None if v is None else bytearray(v), "t", 0, o) for k, v, o in rows],
                               "key binary, value binary, topic string, partition int, offset bigint")
    (row,) = compact_latest(df).collect()
    assert bytes(row["value"]) == b"b" and row["offset"] == 2


@pytest.mark.parametrize("format", ["parquet", "orc"])
def test_rows_are_counted_from_footers(spark, tmp_path, format):
    table = Lake(spark, str(tmp_path), format).table("t")
    table.overwrite(spark.range(0).selectExpr("id", "'x' AS name"))
    assert table.count_rows().collect() == [(0,)]
    table.overwrite(spark.range(1000).repartition(3).selectExpr("nullif(id, 5) AS id", "'x' AS name"))
    counted = table.count_rows()
    assert counted.collect() == [(1000,)]
    assert "PushedAggregation: [COUNT(*)]" in counted._jdf.queryExecution().toString()
    assert table.read().count() == 1000
