import datetime as dt
import os


from lakeforge.functions.cdc import TOPIC_SCHEMA
from lakeforge.plans.cdc import discover_schema
from lakeforge.sources.lake import Lake
from lakeforge.sources.topic import TopicSource
from lakeforge.streaming.cdc_streams import dedup_stream

UTC = dt.timezone.utc


def _topic(spark, folder, name, rows):
    """Write Kafka-shaped records (key, value, offset, minute) as one file of a topic folder."""
    data = [(None if k is None else bytearray(k.encode()), None if v is None else bytearray(v.encode()), "t", 0, o,
             dt.datetime(2024, 1, 1, tzinfo=UTC) + dt.timedelta(minutes=m), 0) for k, v, o, m in rows]
    spark.createDataFrame(data, TOPIC_SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


def test_schema_discovery_types_and_store(spark, tmp_path):
    folder = str(tmp_path / "topic")
    # Documents made up for the test: the last non-null value per key is what counts.
    _topic(spark, folder, "a", [
        ("1", '{"a":1,"b":{"c":"x"},"d":null,"e":true}', 0, 0),
        ("4", '{"a":1,"b":{"c":3}}', 0, 0),
        ("1", '{"zz":1}', 1, 1),
        ("1", None, 2, 2),
        ("2", '{"a":1.5,"b":{"c":2},"d":null,"f":[1,2]}', 3, 3),
        ("3", '{bad', 4, 4),
        (None, '{"payload":{"g":1}}', 5, 5),
    ])
    source = TopicSource.files(folder, "*")
    store = str(tmp_path / "schemas")
    got = {(r["field"], r["type"]) for r in discover_schema(spark, source, ["t"], store, refresh=True).collect()}
    assert got == {("zz", "bigint"), ("a", "double"), ("b", "struct"), ("b.c", "bigint"), ("d", "string"),
                   ("f", "array"), ("payload", "struct"), ("payload.g", "bigint")}
    # A stored schema is reused unless a refresh is asked for.
    _topic(spark, folder, "b", [("9", '{"new":1}', 6, 6)])
    again = {(r["field"], r["type"]) for r in discover_schema(spark, source, ["t"], store).collect()}
    assert again == got
    refreshed = {r["field"] for r in discover_schema(spark, source, ["t"], store, refresh=True).collect()}
    assert "new" in refreshed


def test_dedup_across_micro_batches(spark, tmp_path):
    folder = str(tmp_path / "topic")
    os.makedirs(folder)
    # key, value, offset, minute: a copy 30 minutes later is dropped, one 90 minutes later is passed.
    _topic(spark, str(tmp_path / "stage"), "p0", [("k", "v", 0, 0), ("k", "w", 1, 5), (None, "n", 2, 6)])
    _topic(spark, str(tmp_path / "stage"), "p1", [("k", "v", 3, 30), ("k", "w", 4, 95), (None, "n", 5, 20),
                                                   ("k", None, 6, 40), ("k", None, 7, 41)])
    lake = Lake(spark, str(tmp_path / "lake"))
    out, state, ckpt = lake.path("out"), lake.path("state"), lake.path("ckpt")
    source = TopicSource.files(folder, "*.parquet")

    def publish(part):
        src = str(tmp_path / "stage" / part)
        for name in os.listdir(src):
            if name.endswith(".parquet"):
                os.link(os.path.join(src, name), os.path.join(folder, f"{part}-{name}"))

    publish("p0")
    dedup_stream(spark, source, out, state, ckpt)
    publish("p1")
    got = sorted(r["offset"] for r in dedup_stream(spark, source, out, state, ckpt).collect())
    assert got == [0, 1, 2, 4, 6, 7]
    again = sorted(r["offset"] for r in dedup_stream(spark, source, out, state, ckpt).collect())
    assert again == got


def test_schema_keeps_case_long_integers_and_empty_objects(spark):
    from lakeforge.operators.json_schema import flatten_struct_type, infer_json_schema

    # Documents made up for the test; the last ones are no JSON objects or have text after them.
    texts = ['{"ID":1,"id":"x","e":{},"n":12345678901234567890}', '{"e":{ },"a":[{}],"t":"{}","m":{"k":{}}}', '{"m":{"k":{"z":1}}}',
             '{"junk":1} x', '{"junk":1}{"junk":2}', '[{"junk":1}]', None]
    schema = infer_json_schema(spark.createDataFrame([(t,) for t in texts], "doc string"), "doc")
    assert sorted(flatten_struct_type(schema)) == [
        ("ID", "bigint"), ("a", "array"), ("e", "struct"), ("id", "string"), ("m", "struct"), ("m.k", "struct"),
        ("m.k.z", "bigint"), ("n", "bigint"), ("t", "string")]
