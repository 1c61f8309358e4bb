import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from lakeforge.plans import cdc as C
from lakeforge.streaming import jobs as S
from lakeforge.streaming.cdc_streams import declare_log_schema, dedup_batch, digested, fold_log, ingest_cdc, log_rows, log_schema, windowed_op_counts
from lakeforge.sources.lake import Lake
from lakeforge.sources.storage import Storage
from lakeforge.sources.topic import TopicSource
from tests.support import assert_same, duck_rows, spark_rows


@pytest.mark.parametrize("job,sql", [
    (S.stream_dedup_messages, S.STREAM_DEDUP_MESSAGES_SQL),
    (S.stream_op_counts_windowed, S.STREAM_OP_COUNTS_WINDOWED_SQL),
    (S.stream_batch_equivalence, S.STREAM_BATCH_EQUIVALENCE_SQL),
    (S.cdc_silver_month, S.CDC_SILVER_MONTH_SQL),
])
def test_job_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def test_ingest_matches_batch_decoding(spark, sf):
    log = S.ingest_cdc_topic(spark, sf)
    decoded = C.REBUILD_CDC_LOG_BATCH_SQL.replace(", TIMESTAMPTZ '2024-03-31 21:00:00+00' AS integrated_at", "")
    assert_same(log.select("id", "col1", "col2", "data_ref"), sf, decoded)
    stamps = [r[0] for r in log.select("integrated_at").distinct().collect()]
    assert len(stamps) == 1
    now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    assert abs((now - dt.timedelta(hours=3)) - stamps[0]) < dt.timedelta(minutes=10)


def test_widened_ingest_keeps_added_columns(spark, sf):
    log = S.ingest_cdc_topic_widened(spark, sf)
    got = spark_rows(log.select("id", "col1", "col2", "col3", "col4", "data_ref"))
    want = duck_rows(sf, C._DECODED + """
        SELECT after_id, col1, col2, CASE WHEN has_after THEN j->>'$.after.COL3' END,
               CASE WHEN has_after THEN j->>'$.after.COL4' END, data_ref
        FROM ev WHERE topic = 'cdc.core.STREAMTABLE_DDL'""")
    assert got == want
    assert any(r[3] is not None for r in got) and any(r[3] is None for r in got)


def test_stream_upsert_equals_current_state(spark, sf):
    got = S.cdc_stream_upsert(spark, sf)
    assert_same(got.drop("integrated_at"), sf, C.CDC_CURRENT_STATE_SQL)


def _write_topic_parts(spark, folder, sf, parts):
    """Split the archived topic into ``parts`` files by offset so a stream sees several micro-batches."""
    topic = spark.read.parquet(os.path.join(sf, "cdc_topic.parquet"))
    for i in range(parts):
        (topic.where(F.pmod(F.col("offset"), F.lit(parts)) == i).coalesce(1)
         .write.mode("overwrite").parquet(os.path.join(folder, f"part{i}")))
    return [os.path.join(folder, f"part{i}") for i in range(parts)]


def test_restart_neither_loses_nor_repeats(spark, sf):
    root = tempfile.mkdtemp(prefix="topic-restart-")
    parts = _write_topic_parts(spark, os.path.join(root, "staging"), sf, 3)
    topic_dir = os.path.join(root, "topic")
    os.makedirs(topic_dir)
    source = TopicSource.files(topic_dir, "*.parquet")
    lake = Lake(spark, os.path.join(root, "lake"))
    log_path, ckpt = lake.path("log"), lake.path("ckpt")

    def publish(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(topic_dir, f"p{i}-{name}"))

    publish(0)
    first = ingest_cdc(spark, source, C.STREAM_TOPIC, log_path, ckpt).count()
    publish(1)
    publish(2)
    second = ingest_cdc(spark, source, C.STREAM_TOPIC, log_path, ckpt).count()
    third = ingest_cdc(spark, source, C.STREAM_TOPIC, log_path, ckpt).count()
    total = spark.read.parquet(os.path.join(sf, "cdc_topic.parquet")).where(F.col("topic") == C.STREAM_TOPIC).count()
    assert 0 < first < second == third == total


def test_log_schema_rejects_type_change(spark, tmp_path):
    from pyspark.sql import types as T

    path = str(tmp_path / "log")
    declare_log_schema(spark, path, log_schema(("COL1", "COL2")))
    widened = declare_log_schema(spark, path, log_schema(("COL1", "COL2", "COL3")))
    assert widened.fieldNames()[-1] == "col3"
    bad = T.StructType([T.StructField("id", T.StringType())])
    with pytest.raises(TypeError):
        declare_log_schema(spark, path, bad)


def test_state_upsert_over_several_micro_batches(spark, sf):
    from lakeforge.streaming.cdc_streams import upsert_state

    root = tempfile.mkdtemp(prefix="topic-upsert-")
    topic = spark.read.parquet(os.path.join(sf, "cdc_topic.parquet"))
    # Earlier offsets first: each file holds one offset range, published in offset order.
    bounds = [0, 300, 800, 10**12]
    parts = []
    for i in range(3):
        path = os.path.join(root, "staging", f"part{i}")
        (topic.where((F.col("offset") >= bounds[i]) & (F.col("offset") < bounds[i + 1])).coalesce(1)
         .write.parquet(path))
        parts.append(path)
    topic_dir = os.path.join(root, "topic")
    os.makedirs(topic_dir)

    def publish(i):
        for name in os.listdir(parts[i]):
            if name.endswith(".parquet"):
                os.link(os.path.join(parts[i], name), os.path.join(topic_dir, f"p{i}-{name}"))

    lake = Lake(spark, os.path.join(root, "lake"))
    state = lake.path("state")
    source = TopicSource.files(topic_dir, "*.parquet")
    publish(0)
    upsert_state(spark, source, C.STREAM_TOPIC, state, lake.path("ckpt"), max_per_trigger=1, fold_every=2)
    publish(1)
    publish(2)
    got = upsert_state(spark, source, C.STREAM_TOPIC, state, lake.path("ckpt"), max_per_trigger=1, fold_every=2)
    assert len(Storage(spark, state).matching(f"{state}/batch-*-rows-*")) == 3
    assert_same(got.drop("integrated_at"), sf, C.CDC_CURRENT_STATE_SQL)


def test_window_counts_do_not_depend_on_the_batches(spark, sf):
    root = tempfile.mkdtemp(prefix="topic-windows-")
    os.makedirs(topic_dir := os.path.join(root, "topic"))
    for i, part in enumerate(_write_topic_parts(spark, os.path.join(root, "staging"), sf, 3)):
        for name in os.listdir(part):
            if name.endswith(".parquet"):
                os.link(os.path.join(part, name), os.path.join(topic_dir, f"p{i}-{name}"))
    source, lake = TopicSource.files(topic_dir, "*.parquet"), Lake(spark, os.path.join(root, "lake"))
    got = windowed_op_counts(spark, source, lake.path("out"), lake.path("open"), lake.path("ckpt"), max_per_trigger=1)
    assert_same(got, sf, S.STREAM_OP_COUNTS_WINDOWED_SQL)
    assert len(Storage(spark, root).matching(lake.path("out/batch-*"))) == 3


def test_log_compaction(spark, sf):
    assert_same(S.bronze_log_compaction(spark, sf).drop("integrated_at"), sf, S.BRONZE_LOG_COMPACTION_SQL)
    day = lambda n: dt.datetime(2024, 1, n)
    rows = [(1, "a", None, None, day(9)), (1, "b", None, day(1), day(2)), (1, "c", None, day(1), day(1)), (None, "x", "x", day(3), day(3)),
            (2, None, None, None, day(1)), (2, None, None, None, day(1))]
    log = spark.createDataFrame(rows, log_schema())
    folded = fold_log(log)
    assert sorted(tuple(r) for r in folded.collect()) == [rows[1], rows[4]]
    assert sorted(tuple(r) for r in fold_log(folded).collect()) == [rows[1], rows[4]]


def test_empty_images_can_be_left_out(spark):
    # Messages made up for the test.
    texts = ['{"op":"c","after":{"ID":1}}', '{"op":"d","before":{"ID":1},"after":null}', None]
    records = spark.createDataFrame([(t and t.encode(),) for t in texts], "value binary")
    assert log_rows(records).count() == 3
    assert [r.id for r in log_rows(records, drop_empty=True).collect()] == [1]


def _messages(spark, rows):
    """Messages made up for a test from (offset, minute, key, value)."""
    at = lambda minute: dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc) + dt.timedelta(minutes=minute)
    return spark.createDataFrame([(k and k.encode(), None if v is None else v.encode(), "t", 0, o, at(m)) for o, m, k, v in rows],
                                 "key binary, value binary, topic string, partition int, offset long, timestamp timestamp")


def test_deduplication_keeps_only_what_the_horizon_needs(spark):
    hour, wide = dt.timedelta(hours=1), 1 << 17  # Offsets so far apart lie in different segments.
    first = _messages(spark, [(0, 0, "a", "x"), (1, 60, "a", "x"), (2, 121, "a", "x"), (3, 5, "b", ""), (4, 130, None, "y"), (wide, 140, None, "y"),
                              (wide + 1, 150, "a", None), (wide + 2, 150, "a", None)])
    nothing = digested(first.limit(0)).selectExpr("topic", "key", "digest", "size", "timestamp AS last_ts")
    passed, state = dedup_batch(digested(first), nothing, hour)
    assert sorted(r.offset for r in passed.collect()) == [0, 2, 3, 4, wide + 1, wide + 2]
    assert state._jdf.queryExecution().optimizedPlan().nodeName() == "Aggregate"  # Nothing is left to drop after the grouping.
    assert sorted((r.key or b"-", r.last_ts.hour * 60 + r.last_ts.minute) for r in state.collect()) == [(b"-", 140), (b"a", 121)]
    later = _messages(spark, [(wide + 3, 181, "a", "x"), (wide + 4, 201, None, "y"), (wide + 5, 10, "b", "")])
    passed, state = dedup_batch(digested(later), state, hour)
    assert sorted(r.offset for r in passed.collect()) == [wide + 4, wide + 5]
    assert sorted((r.key or b"-", r.last_ts.hour * 60 + r.last_ts.minute) for r in state.collect()) == [(b"-", 201), (b"a", 181)]
