"""Messages at the edges of the JSON rules, schemas at any depth, numbering over partitions. All input is made up."""

from pyspark.sql import functions as F

from lakeforge.functions.cdc import after_data_ref, with_envelope
from lakeforge.operators.changes import dense_sequence
from lakeforge.operators.json_schema import flatten_struct_type, infer_json_schema
from lakeforge.operators.keyed import running_max_in_key
from lakeforge.plans.cdc import changed_columns


def test_times_out_of_range_and_loose_json_decode_to_null(spark):
    texts = ['{"after":{"ID":1,"DATA_REF":"-9223372036854775808"},"op":"c"}', "{'op':'c','after':{'ID':2}}",
             '{"op":"c","after":{"ID":3,"DATA_REF":"1000"},"ts_ms":NaN}']
    df = with_envelope(spark.createDataFrame([(t.encode(),) for t in texts], "value binary"))
    rows = df.select(F.col("msg.after.ID").alias("id"), after_data_ref().cast("string").alias("at")).collect()
    assert rows[0].id == 1 and rows[0].at is None
    assert rows[1].id is None


def test_only_text_counts_as_operation(spark):
    texts = ['{"op":5,"after":{"ID":1}}', '{"op":"c","after":{"ID":1}}', '{"op":null}', '{"op":["c"]}', "[1]", None]
    df = with_envelope(spark.createDataFrame([(t and t.encode(),) for t in texts], "value binary"))
    assert [r.op for r in df.select("msg.op").collect()] == [None, "c", None, None, None, None]


def test_schema_of_deep_documents(spark):
    deep = '{"a":' * 40 + '{"x":1.0}' + "}" * 40
    schema = infer_json_schema(spark.createDataFrame([(deep,), ('{"n":1}',), ("[1]",), ("no",), (None,)], "doc string"), "doc")
    assert dict(flatten_struct_type(schema)) == {".".join(["a"] * k): "struct" for k in range(1, 41)} | {
        ".".join(["a"] * 40 + ["x"]): "double", "n": "bigint"}


def test_numbers_are_dense_over_partitions(spark):
    got = dense_sequence(spark.range(5000).repartition(7).withColumn("k", -F.col("id")), ["k"], "n", 11).collect()
    assert all(r.n == 11 + 4999 - r.id for r in got) and len(got) == 5000


def test_null_keys_meet_across_segments(spark):
    df = spark.createDataFrame([(None, 65535, 1), (None, 65536, 2)], "k string, o long, v int")
    assert [r.m for r in running_max_in_key(df, ["k"], "o", "v", "m").orderBy("o").collect()] == [None, 1]


def test_changes_compare_json_values(spark):
    texts = ['{"op":"u","before":{"COL1":5,"COL2":null,"COL3":"a"},"after":{"ID":1,"COL1":"5","COL3":"a "}}',
             '{"op":"u","before":{"COL1":"null"},"after":{"ID":"2","COL1":null}}',
             '{"op":"u","before":{"COL1":{"a":1,"b":2}},"after":{"ID":3,"COL1":{"b":2,"a":1}}}',
             '{"op":"u","before":null,"after":{"ID":4}}', '{"op":"c","before":{},"after":{"ID":5}}', "no", None]
    df = spark.createDataFrame([("t", 0, i, t and t.encode()) for i, t in enumerate(texts)],
                               "topic string, partition int, offset long, value binary")
    assert [(r.offset, r.id, r.changed) for r in changed_columns(df).orderBy("offset").collect()] == [
        (0, 1, ["COL1", "COL3"]), (1, None, ["COL1"]), (2, 3, [])]


def test_a_message_is_one_whole_object(spark):
    from lakeforge.functions.cdc import with_envelope

    # Values made up for the test: only the first two are whole objects.
    values = ['{"op":"c"}', ' {"op":"c"}\n', '{"op":"c"} junk', '{"op":"c"}{"op":"d"}', '{"op":"c"},{"op":"d"}', '{"op":"c"}]',
              '{"op":"c"}}', '{"op":"c"}]}', '[{"op":"c"}]', '{"op":"c"', '"c"', "null", ""]
    rows = with_envelope(spark.createDataFrame([(k, v) for k, v in enumerate(values)], "k int, value string"), ())
    assert sorted(row.k for row in rows.where("msg.op is not null").collect()) == [0, 1]
