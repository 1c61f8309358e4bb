"""Batch jobs over change topics: decoding, compaction, current state, history, audits and profiles.

Every job reads the topic once, decodes only the envelope fields it needs, and aggregates with
map-side combining. Per-key ordering questions (history, out-of-order detection) use the segmented
helpers of :mod:`lakeforge.operators.keyed`, so a key carrying a large share of the traffic does not
become one task.
"""

from __future__ import annotations

import datetime as dt
import json
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import session
from lakeforge.functions.cdc import (BASE_COLUMNS, WIDENED_COLUMNS, after_data_ref, after_data_ref_millis,
                                     after_image, message_id, with_envelope,
                                     with_object)
from lakeforge.functions.columns import EPOCH_MILLIS_TEXT, decode_text, shift_from_utc, ts_lit
from lakeforge.operators.filters import drop_null_values, split_corrupt
from lakeforge.operators.json_schema import flatten_struct_type, infer_json_schema
from lakeforge.operators.keyed import (latest_per_key, previous_in_key, running_count_in_key, running_max_in_key,
                                       top_k_per_group)
from lakeforge.sources.files import saved
from lakeforge.sources.lake import Lake, LakeTable
from lakeforge.sources.storage import Storage
from lakeforge.sources.topic import TopicSource

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)
STREAM_TOPIC = "cdc.core.STREAMTABLE"
WIDENED_TOPIC = "cdc.core.STREAMTABLE_DDL"
TOPICS = (STREAM_TOPIC, WIDENED_TOPIC)
LOG_ZONE = "UTC-3"
STATE_OPS = ("r", "c", "u")


def topic_of(folder: str) -> TopicSource:
    """The change topics archived as ``cdc_topic.parquet`` in ``folder``."""
    return TopicSource.files(folder, "cdc_topic.parquet")


# -- building blocks -------------------------------------------------------------------------------------

def decode_log_rows(records: DataFrame, columns=BASE_COLUMNS) -> DataFrame:
    """One typed after-image per message (undecodable messages give all-null images), plus the record's
    position and time."""
    d = with_envelope(records, columns)
    return d.select("topic", "partition", "offset", "timestamp", *after_image("msg", columns))


def eligible_changes(records: DataFrame, columns=BASE_COLUMNS) -> DataFrame:
    """Decoded messages that change the table: op r, c or u with an after object, or op d; with a non-null id.

    Columns: id, op, offset, partition, timestamp, value, col1.., data_ref.
    """
    d = with_envelope(records, columns)
    op = F.col("msg.op")
    ok = (op.isin(*STATE_OPS) & F.col("msg.after").isNotNull()) | (op == "d")
    return (d.select(message_id("msg").alias("id"), op.alias("op"), "offset", "partition", "timestamp", "value",
                     *[F.col(f"msg.after.{c}").alias(c.lower()) for c in columns],
                     after_data_ref("msg").alias("data_ref"))
            .where(ok & F.col("id").isNotNull()))


def table_state(changes: DataFrame, columns=BASE_COLUMNS) -> DataFrame:
    """Apply changes per id: the highest offset wins, a delete removes the id.

    Latest-per-id is a ``max(struct(offset, ...))`` aggregation, combined map-side before the shuffle.
    """
    cols = [c.lower() for c in columns]
    latest = latest_per_key(changes, ["id"], ["offset", "partition"], ["op", *cols, "data_ref"])
    return latest.where(F.col("op") != "d").select("id", *cols, "data_ref", F.col("offset").alias("last_offset"))


def compact_latest(records: DataFrame) -> DataFrame:
    """Per topic and key (null keys are one key; partition ignored): the non-null message with the highest
    offset. Columns: topic, key, offset, value (binary)."""
    live = drop_null_values(records, "value")
    return latest_per_key(live, ["topic", "key"], ["offset", "partition"], ["value"]).drop("partition")


# -- jobs ------------------------------------------------------------------------------------------------

def topic_partition_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic partition: message count, offset range, offsets missing from the range, null values and
    first and last broker times.

    An offset is unique within a topic partition, so the number of distinct offsets is the row count and
    no distinct aggregation (an extra shuffle) is needed.
    """
    session.prepare(spark)
    r = topic_of(folder).read_batch(spark)
    return (r.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("min_offset"),
                 F.max("offset").alias("max_offset"), F.count_if(F.col("value").isNull()).alias("null_values"),
                 F.min("timestamp").alias("first_ts"), F.max("timestamp").alias("last_ts"))
            .select("topic", "partition", "messages", "min_offset", "max_offset",
                    (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
                    "null_values", "first_ts", "last_ts"))


def op_column(records: DataFrame) -> DataFrame:
    return with_envelope(records, (), parts=("op",)).withColumn("op", F.col("msg.op")).drop("msg")


def cdc_op_counts_hourly(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic, broker hour and operation (null op for undecodable messages)."""
    session.prepare(spark)
    r = op_column(topic_of(folder).read_batch(spark))
    return (r.groupBy("topic", F.date_trunc("hour", "timestamp").alias("hour"), "op")
            .agg(F.count(F.lit(1)).alias("messages")))


def cdc_key_skew_topk(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """The ``k`` busiest keys per topic with their share of the topic's messages (null keys count in the
    total only). Ties go to the smaller key bytes."""
    session.prepare(spark)
    r = topic_of(folder).read_batch(spark).select("topic", "key")
    totals = r.groupBy("topic").agg(F.count(F.lit(1)).alias("total"))
    per_key = r.where(F.col("key").isNotNull()).groupBy("topic", "key").agg(F.count(F.lit(1)).alias("messages"))
    top = top_k_per_group(per_key, ["topic"], [F.col("messages").desc(), F.col("key").asc()], k, "rank",
                          spread_by="key")
    return (top.join(totals, "topic")
            .select("topic", F.col("rank").cast("int").alias("rank"), F.col("key").cast("string").alias("key"),
                    "messages", (F.col("messages") / F.col("total")).alias("share")))


def cdc_change_lag_quantiles(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per topic and broker day: approximate 50th, 95th and 99th percentiles of broker time minus source
    commit time (``source.ts_ms``), in milliseconds. Rank error is at most 1/accuracy of the group size."""
    session.prepare(spark)
    d = with_envelope(topic_of(folder).read_batch(spark), (), parts=("source",))
    lag = (F.unix_millis("timestamp") - F.col("msg.source.ts_ms")).alias("lag_ms")
    d = d.where(F.col("msg.source.ts_ms").isNotNull()).select("topic", F.to_date("timestamp").alias("day"), lag)
    q = F.percentile_approx("lag_ms", [0.5, 0.95, 0.99], accuracy)
    return (d.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("messages"), q.alias("q"))
            .select("topic", "day", "messages", F.col("q")[0].alias("p50_ms"), F.col("q")[1].alias("p95_ms"),
                    F.col("q")[2].alias("p99_ms")))


def cdc_distinct_keys_daily_approx(spark: SparkSession, folder: str, rsd: float = 0.01,
                                   exact_below: int = 1000) -> DataFrame:
    """Per topic and broker day: messages with a key and an estimate of distinct keys.

    HyperLogLog++ (relative standard deviation ``rsd``) gives the estimate; groups whose estimate is
    under ``exact_below`` are counted exactly, as small counts must be exact, with a second pass that
    touches only those groups' rows.
    """
    session.prepare(spark)
    r = (topic_of(folder).read_batch(spark).where(F.col("key").isNotNull())
         .select("topic", F.to_date("timestamp").alias("day"), "key"))
    est = r.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("messages"),
                                        F.approx_count_distinct("key", rsd).alias("estimate"))
    small = est.where(F.col("estimate") < exact_below).select("topic", "day")
    exact = (r.join(small, ["topic", "day"], "left_semi").select("topic", "day", "key").distinct()
             .groupBy("topic", "day").agg(F.count(F.lit(1)).alias("exact")))
    return (est.join(exact, ["topic", "day"], "left")
            .select("topic", "day", "messages", F.coalesce("exact", "estimate").cast("bigint").alias("distinct_keys")))


def message_size_profile(spark: SparkSession, folder: str, accuracy: int = 10000) -> DataFrame:
    """Per topic: non-null messages, null values, total and largest value size in bytes, and approximate
    50th and 99th percentile sizes."""
    session.prepare(spark)
    r = topic_of(folder).read_batch(spark).select("topic", F.length("value").alias("n"))
    q = F.percentile_approx("n", [0.5, 0.99], accuracy)
    return (r.groupBy("topic")
            .agg(F.count("n").alias("messages"), F.count_if(F.col("n").isNull()).alias("null_values"),
                 F.sum("n").cast("bigint").alias("total_bytes"), F.max("n").cast("bigint").alias("max_bytes"),
                 q.alias("q"))
            .select("topic", "messages", "null_values", "total_bytes", "max_bytes",
                    F.col("q")[0].cast("bigint").alias("p50_bytes"), F.col("q")[1].cast("bigint").alias("p99_bytes")))


def cdc_redelivered_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of non-null messages with equal topic, partition, key bytes and value bytes delivered two or
    more times: first and last offset and the number of copies.

    Values are grouped by their SHA-256 digest and length instead of the bytes themselves, which keeps
    the shuffle small; equal digests stand for equal bytes.
    """
    session.prepare(spark)
    r = topic_of(folder).read_batch(spark).where(F.col("value").isNotNull())
    return (r.groupBy("topic", "partition", "key", F.sha2("value", 256).alias("digest"),
                      F.length("value").alias("size"))
            .agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset"),
                 F.count(F.lit(1)).alias("copies"))
            .where(F.col("copies") >= 2)
            .select("topic", "partition", "first_offset", "last_offset", "copies"))


def changed_columns(records: DataFrame, columns=(*WIDENED_COLUMNS, "DATA_REF")) -> DataFrame:
    """For each update with both row images: the sorted names of the ``columns`` whose JSON values differ.

    The number 5 and the text "5" differ; null and absent are equal.
    """
    image = [T.StructField(c, T.VariantType()) for c in columns]
    schema = T.StructType([T.StructField("before", T.StructType(image)),
                           T.StructField("after", T.StructType([T.StructField("ID", T.LongType()), *image])),
                           T.StructField("op", T.VariantType())])
    d = with_object(records, decode_text("value"), schema, "msg")
    value = lambda side, c: F.nullif(F.to_json(f"msg.{side}.{c}"), F.lit("null"))
    diffs = F.array(*[F.when(~value("before", c).eqNullSafe(value("after", c)), F.lit(c)) for c in columns])
    return (d.where((F.to_json("msg.op") == '"u"') & F.col("msg.before").isNotNull() & F.col("msg.after").isNotNull())
            .select("topic", "partition", "offset", F.col("msg.after.ID").alias("id"),
                    F.array_sort(F.filter(diffs, lambda x: x.isNotNull())).alias("changed")))


def cdc_changed_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns each update message of both topics modified."""
    session.prepare(spark)
    return changed_columns(topic_of(folder).read_batch(spark))


def topic_schema_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Per topic and broker day: messages with an ``after`` object and the sorted field names they carry."""
    session.prepare(spark)
    r = topic_of(folder).read_batch(spark)
    d = (r.select("topic", F.to_date("timestamp").alias("day"),
                  F.json_object_keys(F.get_json_object(F.col("value").cast("string"), "$.after")).alias("keys"))
         .where(F.col("keys").isNotNull()))
    counts = d.groupBy("topic", "day").agg(F.count(F.lit(1)).alias("messages"))
    fields = (d.select("topic", "day", F.explode("keys").alias("field")).distinct()
              .groupBy("topic", "day").agg(F.array_sort(F.collect_list("field")).alias("after_fields")))
    return counts.join(fields, ["topic", "day"], "left").select(
        "topic", "day", "messages", F.coalesce("after_fields", F.array().cast("array<string>")).alias("after_fields"))


def cdc_delete_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Each delete: deleted id, its last COL1, broker time and whether a tombstone (same topic, partition
    and key, null value) follows at a larger offset."""
    session.prepare(spark)
    r = topic_of(folder).read_batch(spark)
    d = with_envelope(r).where(F.col("msg.op") == "d")
    tombs = (r.where(F.col("value").isNull()).groupBy("topic", "partition", "key")
             .agg(F.max("offset").alias("last_tombstone")))
    joined = d.alias("d").join(tombs.alias("t"), (F.col("d.topic") == F.col("t.topic")) &
                               (F.col("d.partition") == F.col("t.partition")) &
                               F.col("d.key").eqNullSafe(F.col("t.key")), "left")
    return joined.select(F.col("d.topic").alias("topic"), F.col("d.partition").alias("partition"),
                         F.col("d.offset").alias("offset"), F.col("msg.before.ID").alias("id"),
                         F.col("msg.before.COL1").alias("last_col1"), F.col("d.timestamp").alias("deleted_at"),
                         F.coalesce(F.col("t.last_tombstone") > F.col("d.offset"), F.lit(False))
                         .alias("tombstone_follows"))


def log_rows_from_batch(records: DataFrame, as_of: dt.datetime, columns=BASE_COLUMNS, zone: str = LOG_ZONE) -> DataFrame:
    """Bronze log rows from a bounded read: after-images stamped with ``as_of`` shifted to ``zone``."""
    cols = [c.lower() for c in columns]
    rows = decode_log_rows(records, columns)
    return rows.select("id", *cols, "data_ref", shift_from_utc(ts_lit(as_of), zone).alias("integrated_at"))


def rebuild_cdc_log(topic: TopicSource, spark: SparkSession, log_table: LakeTable, topic_name: str,
                    as_of: dt.datetime, columns=BASE_COLUMNS) -> DataFrame:
    """Replace the bronze change log with a bounded read of the whole topic (missing offsets tolerated)."""
    records = topic.read_batch(spark, [topic_name], fail_on_data_loss=False)
    log_table.overwrite(log_rows_from_batch(records, as_of, columns), committed_at=as_of)
    return log_table.read()


def rebuild_cdc_log_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the STREAMTABLE bronze log from a batch read of the whole topic."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "rebuild_cdc_log_batch")
    return rebuild_cdc_log(topic_of(folder), spark, lake.table("bronze/STREAMTABLE"), STREAM_TOPIC, AS_OF)


def cdc_state_as_of(spark: SparkSession, folder: str, at: dt.datetime = dt.datetime(2024, 3, 15, tzinfo=UTC)) -> DataFrame:
    """The stream table as it stood at ``at``: changes with broker time at or before it, applied per id."""
    session.prepare(spark)
    r = topic_of(folder).read_batch(spark, [STREAM_TOPIC]).where(F.col("timestamp") <= ts_lit(at))
    return table_state(eligible_changes(r))


def cdc_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """The current stream table rebuilt from its whole change log."""
    session.prepare(spark)
    return table_state(eligible_changes(topic_of(folder).read_batch(spark, [STREAM_TOPIC])))


def row_history(changes: DataFrame) -> DataFrame:
    """Versions per id with validity intervals.

    A non-delete change opens a version unless the ``digest`` of its value equals that of the id's previous change (a
    redelivery); a version is valid from its broker time until the next change that opens a version or
    deletes the row.
    """
    d = previous_in_key(changes, ["id"], "offset", ["digest"], prefix="prev_")
    opens = (F.col("op") != "d") & ~F.coalesce(F.col("digest") == F.col("prev_digest"), F.lit(False))
    bounds = d.where(opens | (F.col("op") == "d")).withColumn("opens", opens)
    bounds = bounds.withColumn("neg_offset", -F.col("offset"))
    bounds = previous_in_key(bounds, ["id"], "neg_offset", ["timestamp"], prefix="next_")
    versions = bounds.where("opens")
    versions = running_count_in_key(versions, ["id"], "offset", "version_no")
    return versions.select("id", "version_no", "offset", "col1", "col2", "data_ref",
                           F.col("timestamp").alias("valid_from"), F.col("next_timestamp").alias("valid_to"))


def cdc_row_history(spark: SparkSession, folder: str) -> DataFrame:
    """Version history of every STREAMTABLE row with validity intervals."""
    session.prepare(spark)
    changes = eligible_changes(topic_of(folder).read_batch(spark, [STREAM_TOPIC]))
    return row_history(saved(changes.withColumn("digest", F.sha2("value", 256)).drop("value")))


def cdc_late_messages(spark: SparkSession, folder: str, threshold: dt.timedelta = dt.timedelta(hours=1)) -> DataFrame:
    """Messages whose broker time is more than ``threshold`` after the change time they carry."""
    session.prepare(spark)
    d = with_envelope(topic_of(folder).read_batch(spark), ())
    d = d.select("topic", "partition", "offset", "timestamp", message_id("msg").alias("id"),
                 after_data_ref("msg").alias("data_ref"))
    micros = F.unix_micros("timestamp") - F.unix_micros("data_ref")
    return (d.where(F.col("data_ref").isNotNull() & (micros > F.lit(int(threshold.total_seconds() * 1_000_000))))
            .select("topic", "partition", "offset", "id", "data_ref",
                    F.floor(micros / F.lit(1_000_000)).cast("bigint").alias("delay_seconds")))


def cdc_out_of_order_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose DATA_REF is older than the newest DATA_REF already delivered (earlier offset) for the
    same topic and id."""
    session.prepare(spark)
    d = with_envelope(topic_of(folder).read_batch(spark), ())
    d = (d.select("topic", "partition", "offset", message_id("msg").alias("id"),
                  after_data_ref_millis("msg").alias("data_ref_ms"))
         .where(F.col("id").isNotNull() & F.col("data_ref_ms").isNotNull()))
    d = running_max_in_key(saved(d), ["topic", "id"], "offset", "data_ref_ms", "max_prior_ms")
    return (d.where(F.col("data_ref_ms") < F.col("max_prior_ms"))
            .select("topic", "partition", "offset", "id", "data_ref_ms", "max_prior_ms"))


def message_reason(msg: str = "msg") -> Column:
    """Why a message is no change event, or null if it is one; ``msg`` is its decoded envelope of ``with_envelope``.

    The first that applies: null_value; malformed (not one JSON object); unexpected_shape (no top-level ``op``);
    bad_field (``after`` is an object but its ID is not a JSON integer or its DATA_REF is not epoch-millisecond text).
    """
    after = F.col(f"{msg}.after")
    bad_field = after.isNotNull() & (
        after.ID.isNull() | ~F.coalesce(after.DATA_REF.rlike(EPOCH_MILLIS_TEXT), F.lit(False)))
    # An op that is no text decodes to null but is there; only then is the message looked at again.
    has_op = F.col(f"{msg}.op").isNotNull() | F.array_contains(F.json_object_keys(F.col("value").cast("string")), "op")
    return (F.when(F.col("value").isNull(), "null_value").when(F.col(msg).isNull(), "malformed")
            .when(~has_op, "unexpected_shape").when(bad_field, "bad_field"))


def classify_messages(records: DataFrame) -> DataFrame:
    """Add ``reason``: why a message cannot be decoded into a change event, or null when it can."""
    return with_envelope(records, ()).withColumn("reason", message_reason()).drop("msg")


def quarantine(records: DataFrame, clean: LakeTable, bad: LakeTable, as_of: dt.datetime | None = None) -> DataFrame:
    """Write decodable messages to ``clean`` and the rest, with their reason, to ``bad``; returns ``bad``.

    The classification is checkpointed once so both writes see the same rows.
    """
    classified = classify_messages(records).checkpoint(eager=True)
    clean.overwrite(classified.where(F.col("reason").isNull()).drop("reason"), committed_at=as_of)
    bad.overwrite(classified.where(F.col("reason").isNotNull())
                  .select("topic", "partition", "offset", "reason"), committed_at=as_of)
    return bad.read()


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantined messages of both topics with the reason they cannot be decoded."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "quarantine_bad_messages")
    return quarantine(topic_of(folder).read_batch(spark), lake.table("topics/clean"), lake.table("topics/quarantine"),
                      AS_OF)


def topic_latest_per_key(spark: SparkSession, folder: str) -> DataFrame:
    """Each topic compacted to the latest non-null message per key."""
    session.prepare(spark)
    c = compact_latest(topic_of(folder).read_batch(spark))
    return c.select("topic", "key", "offset", F.col("value").cast("string").alias("value"))


def discover_schema(spark: SparkSession, topic: TopicSource, topics: list[str], store: str,
                    refresh: bool = False) -> DataFrame:
    """Each topic's JSON schema, inferred from its compacted contents and kept in ``store``.

    A stored schema is reused unless it is missing or ``refresh`` is set. The topics are compacted once, and each
    one that needs it is inferred in one pass; a topic's new schema document is committed only after the inference
    succeeded (a new numbered file per version, the newest one wins). Returns (topic, field, type) rows.
    """
    storage = Storage(spark, store)
    stored: dict[str, T.StructType] = {}
    for t in topics:
        versions = [n for n in storage.list_names(f"{store}/{t}") if n.endswith(".json")]
        if versions and not refresh:
            stored[t] = T.StructType.fromJson(json.loads(storage.read_text(f"{store}/{t}/{max(versions)}")))
    pending = [t for t in topics if t not in stored]
    if pending:
        docs = compact_latest(topic.read_batch(spark, pending)).select("topic", F.col("value").cast("string").alias("doc")).persist()
        for t in pending:
            schema = infer_json_schema(docs.where(F.col("topic") == t), "doc")
            versions = [n for n in storage.list_names(f"{store}/{t}") if n.endswith(".json")]
            nxt = 0 if not versions else int(max(versions).split(".")[0]) + 1
            storage.mkdirs(f"{store}/{t}")
            storage.write_text(f"{store}/{t}/{nxt:020d}.json", schema.json())
            stored[t] = schema
        docs.unpersist()
    rows = [(t, path, typ) for t in topics for path, typ in flatten_struct_type(stored[t])]
    return spark.createDataFrame(rows, "topic string, field string, type string")


def discover_topic_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Schema discovery for both topics with a refresh requested."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "discover_topic_schema")
    return discover_schema(spark, topic_of(folder), list(TOPICS), lake.path("schemas"), refresh=True)


def without_empty_structs(schema: T.StructType) -> T.StructType:
    """``schema`` without objects that never have a field, which Parquet can't hold."""
    def settled(kind: T.DataType) -> T.DataType | None:
        if isinstance(kind, T.StructType):
            return without_empty_structs(kind) if len(without_empty_structs(kind)) else None
        if isinstance(kind, T.ArrayType):
            element = settled(kind.elementType)
            return T.ArrayType(T.StringType() if element is None else element)
        return kind

    kinds = [(f.name, settled(f.dataType)) for f in schema]
    return T.StructType([T.StructField(name, kind) for name, kind in kinds if kind is not None])


def load_documents(records: DataFrame, topics: list[str], lake: Lake, as_of: dt.datetime | None = None) -> DataFrame:
    """Write each topic's JSON documents to a typed table ``documents/<topic>`` and all other values to ``documents/corrupt``.

    The tables' columns are the message's place and ``document``, with every field that any document of the topic has.
    Returns what the tables hold, one row per message: the fields every envelope has, and the corrupt value as text.
    """
    spark, place = records.sparkSession, ["topic", "partition", "offset"]
    live = drop_null_values(records).select(*place, decode_text("value").alias("text"))
    before = spark.conf.get("spark.sql.caseSensitive")
    spark.conf.set("spark.sql.caseSensitive", "true")
    try:
        found, corrupt = [], []
        for topic in topics:
            texts = live.where(F.col("topic") == topic)
            schema = without_empty_structs(infer_json_schema(texts, "text"))
            parsed = saved(with_object(texts, F.col("text"), schema, "document").withColumn(
                "corrupt_record", F.when(F.col("document").isNull(), F.col("text"))).drop("text"))
            good, bad = split_corrupt(parsed, "corrupt_record")
            table = lake.table(f"documents/{topic}")
            table.overwrite(good, as_of)
            corrupt.append(bad.drop("document"))
            found.append(table.read().select(*place, *(
                _field(schema, path, kind).alias(name) for name, path, kind in DOCUMENT_FIELDS)))
        table = lake.table("documents/corrupt")
        table.overwrite(reduce(DataFrame.union, corrupt), as_of)
        empty = [F.lit(None).cast(kind).alias(name) for name, _, kind in DOCUMENT_FIELDS]
        documents = reduce(DataFrame.union, found).withColumn("corrupt_record", F.lit(None).cast("string"))
        return saved(documents.union(table.read().select(*place, *empty, "corrupt_record")))
    finally:
        spark.conf.set("spark.sql.caseSensitive", before)


#: Column, path in the document and type of the fields that are reported of every document.
DOCUMENT_FIELDS = [("op", "op", "string"), ("ts_ms", "ts_ms", "bigint"), ("source_table", "source.table", "string"),
                   ("source_ts_ms", "source.ts_ms", "bigint"), ("tx_id", "source.txId", "string"),
                   ("commit_scn", "source.commit_scn", "string")]


def _field(schema: T.StructType, path: str, kind: str) -> Column:
    """The field at ``path`` of the document, null if no document of the topic has it."""
    column, at = F.col("document"), schema
    for name in path.split("."):
        if not isinstance(at, T.StructType) or name not in at.fieldNames():
            return F.lit(None).cast(kind)
        column, at = column[name], at[name].dataType
    return (F.to_json(column) if isinstance(at, (T.StructType, T.ArrayType)) else column).try_cast(kind)


def load_topic_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics' JSON documents as typed tables whose columns come from the data, corrupt values apart."""
    session.prepare(spark)
    return load_documents(topic_of(folder).read_batch(spark), list(TOPICS), Lake.for_run(spark, "load_topic_documents"), AS_OF)


# -- what the jobs return, stated in SQL over the input tables (used by the tests) -----------------------

# Messages decoded the way the jobs decode them: JSON objects only, case-sensitive names, an id only when a
# JSON integer, DATA_REF only when epoch-millisecond text (truncated toward zero to whole seconds).
_DECODED = """
WITH raw AS (
  SELECT topic, "partition", "offset", "timestamp" AS ts, key, value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT'
              THEN decode(value) END AS j
  FROM cdc_topic),
dec AS (
  SELECT *, j->>'$.op' AS op,
         coalesce(json_type(j, '$.after') = 'OBJECT', false) AS has_after,
         coalesce(json_type(j, '$.before') = 'OBJECT', false) AS has_before,
         CASE WHEN json_type(j, '$.after') = 'OBJECT' AND json_type(j, '$.after.ID') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.after.ID' AS BIGINT) END AS after_id,
         CASE WHEN json_type(j, '$.before') = 'OBJECT' AND json_type(j, '$.before.ID') IN ('BIGINT', 'UBIGINT')
              THEN TRY_CAST(j->>'$.before.ID' AS BIGINT) END AS before_id,
         CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN j->>'$.after.COL1' END AS col1,
         CASE WHEN json_type(j, '$.after') = 'OBJECT' THEN j->>'$.after.COL2' END AS col2,
         CASE WHEN json_type(j, '$.before') = 'OBJECT' THEN j->>'$.before.COL1' END AS before_col1,
         CASE WHEN json_type(j, '$.after') = 'OBJECT' AND regexp_full_match(j->>'$.after.DATA_REF', '-?[0-9]+')
              THEN TRY_CAST(j->>'$.after.DATA_REF' AS BIGINT) END AS ms
  FROM raw),
ev AS (
  SELECT *, CASE WHEN op = 'd' THEN before_id ELSE after_id END AS id,
         to_timestamp(CAST((ms - ms % 1000) / 1000 AS BIGINT)) AS data_ref
  FROM dec)
"""

TOPIC_PARTITION_OFFSETS_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS min_offset, max("offset") AS max_offset,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing_offsets,
       count(*) FILTER (WHERE value IS NULL) AS null_values, min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM cdc_topic GROUP BY topic, "partition"
"""

CDC_OP_COUNTS_HOURLY_SQL = _DECODED + """
SELECT topic, date_trunc('hour', ts AT TIME ZONE 'UTC') AT TIME ZONE 'UTC' AS hour, op, count(*) AS messages
FROM ev GROUP BY ALL
"""

CDC_KEY_SKEW_TOPK_SQL = """
WITH t AS (SELECT topic, count(*) AS total FROM cdc_topic GROUP BY topic),
k AS (SELECT topic, key, count(*) AS messages FROM cdc_topic WHERE key IS NOT NULL GROUP BY topic, key),
r AS (SELECT *, row_number() OVER (PARTITION BY topic ORDER BY messages DESC, key ASC) AS rank FROM k)
SELECT r.topic, CAST(r.rank AS INTEGER) AS rank, decode(r.key) AS key, r.messages, r.messages / t.total AS share
FROM r JOIN t USING (topic) WHERE r.rank <= 10
"""

CDC_REDELIVERED_MESSAGES_SQL = """
SELECT topic, "partition", min("offset") AS first_offset, max("offset") AS last_offset, count(*) AS copies
FROM cdc_topic WHERE value IS NOT NULL GROUP BY topic, "partition", key, value HAVING count(*) >= 2
"""

CDC_CHANGED_COLUMNS_SQL = _DECODED + """
SELECT topic, "partition", "offset", after_id AS id,
       list_sort(list_filter([
         CASE WHEN nullif(CAST(j->'$.before.COL1' AS VARCHAR), 'null') IS DISTINCT FROM nullif(CAST(j->'$.after.COL1' AS VARCHAR), 'null') THEN 'COL1' END,
         CASE WHEN nullif(CAST(j->'$.before.COL2' AS VARCHAR), 'null') IS DISTINCT FROM nullif(CAST(j->'$.after.COL2' AS VARCHAR), 'null') THEN 'COL2' END,
         CASE WHEN nullif(CAST(j->'$.before.COL3' AS VARCHAR), 'null') IS DISTINCT FROM nullif(CAST(j->'$.after.COL3' AS VARCHAR), 'null') THEN 'COL3' END,
         CASE WHEN nullif(CAST(j->'$.before.COL4' AS VARCHAR), 'null') IS DISTINCT FROM nullif(CAST(j->'$.after.COL4' AS VARCHAR), 'null') THEN 'COL4' END,
         CASE WHEN nullif(CAST(j->'$.before.DATA_REF' AS VARCHAR), 'null') IS DISTINCT FROM nullif(CAST(j->'$.after.DATA_REF' AS VARCHAR), 'null') THEN 'DATA_REF' END],
         lambda x: x IS NOT NULL)) AS changed
FROM ev WHERE op = 'u' AND has_before AND has_after
"""

TOPIC_SCHEMA_DRIFT_SQL = _DECODED + """
SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS messages,
       list_sort(list_distinct(flatten(list(json_keys(j, '$.after'))))) AS after_fields
FROM raw WHERE json_type(j, '$.after') = 'OBJECT' GROUP BY ALL
"""

CDC_DELETE_AUDIT_SQL = _DECODED + """
, tomb AS (SELECT topic, "partition" AS p, key, max("offset") AS last_t FROM cdc_topic WHERE value IS NULL GROUP BY ALL)
SELECT e.topic, e."partition", e."offset", e.before_id AS id, e.before_col1 AS last_col1, e.ts AS deleted_at,
       coalesce(t.last_t > e."offset", false) AS tombstone_follows
FROM ev e LEFT JOIN tomb t ON t.topic = e.topic AND t.p = e."partition" AND t.key IS NOT DISTINCT FROM e.key
WHERE e.op = 'd'
"""

REBUILD_CDC_LOG_BATCH_SQL = _DECODED + """
SELECT after_id AS id, col1, col2, data_ref, TIMESTAMPTZ '2024-03-31 21:00:00+00' AS integrated_at
FROM ev WHERE topic = 'cdc.core.STREAMTABLE'
"""

_ELIGIBLE = """
, el AS (
  SELECT * FROM ev
  WHERE topic = 'cdc.core.STREAMTABLE' AND {time_filter}
    AND ((op IN ('r', 'c', 'u') AND has_after) OR op = 'd') AND id IS NOT NULL)
"""

_STATE = _DECODED + _ELIGIBLE + """
, last AS (SELECT * FROM el QUALIFY row_number() OVER (PARTITION BY id ORDER BY "offset" DESC, "partition" DESC) = 1)
SELECT id, col1, col2, data_ref, "offset" AS last_offset FROM last WHERE op <> 'd'
"""

CDC_CURRENT_STATE_SQL = _STATE.format(time_filter="true")
CDC_STATE_AS_OF_SQL = _STATE.format(time_filter="ts <= TIMESTAMPTZ '2024-03-15 00:00:00+00'")

CDC_ROW_HISTORY_SQL = _DECODED + _ELIGIBLE.format(time_filter="true") + """
, p AS (SELECT *, lag(value) OVER (PARTITION BY id ORDER BY "offset") AS prev_value FROM el),
b AS (SELECT *, op <> 'd' AND (prev_value IS NULL OR prev_value <> value) AS opens FROM p),
bb AS (SELECT *, lead(ts) OVER (PARTITION BY id ORDER BY "offset") AS next_ts FROM b WHERE opens OR op = 'd'),
v AS (SELECT * FROM bb WHERE opens)
SELECT id, CAST(row_number() OVER (PARTITION BY id ORDER BY "offset") AS INTEGER) AS version_no, "offset", col1, col2,
       data_ref, ts AS valid_from, next_ts AS valid_to
FROM v
"""

CDC_LATE_MESSAGES_SQL = _DECODED + """
SELECT topic, "partition", "offset", id, data_ref,
       CAST(floor((epoch_us(ts) - epoch_us(data_ref)) / 1000000) AS BIGINT) AS delay_seconds
FROM ev WHERE data_ref IS NOT NULL AND epoch_us(ts) - epoch_us(data_ref) > 3600000000
"""

CDC_OUT_OF_ORDER_UPDATES_SQL = _DECODED + """
, x AS (SELECT topic, "partition", "offset", id, ms AS data_ref_ms FROM ev WHERE id IS NOT NULL AND ms IS NOT NULL),
y AS (SELECT *, max(data_ref_ms) OVER (PARTITION BY topic, id ORDER BY "offset"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS max_prior_ms FROM x)
SELECT topic, "partition", "offset", id, data_ref_ms, max_prior_ms FROM y WHERE data_ref_ms < max_prior_ms
"""

QUARANTINE_BAD_MESSAGES_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset", value,
         CASE WHEN value IS NOT NULL AND json_valid(decode(value)) THEN decode(value) END AS j
  FROM cdc_topic),
c AS (
  SELECT topic, "partition", "offset",
         CASE WHEN value IS NULL THEN 'null_value'
              WHEN j IS NULL OR json_type(j) <> 'OBJECT' THEN 'malformed'
              WHEN NOT list_contains(json_keys(j), 'op') THEN 'unexpected_shape'
              WHEN json_type(j, '$.after') = 'OBJECT'
                   AND (coalesce(json_type(j, '$.after.ID') NOT IN ('BIGINT', 'UBIGINT'), true)
                        OR NOT coalesce(regexp_full_match(j->>'$.after.DATA_REF', '-?[0-9]+'), false))
                THEN 'bad_field' END AS reason
  FROM r)
SELECT * FROM c WHERE reason IS NOT NULL
"""

TOPIC_LATEST_PER_KEY_SQL = """
SELECT topic, key, "offset", decode(value) AS value FROM cdc_topic WHERE value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, key ORDER BY "offset" DESC, "partition" DESC) = 1
"""

LOAD_TOPIC_DOCUMENTS_SQL = _DECODED + """
SELECT topic, "partition", "offset", j->>'$.op' AS op, TRY_CAST(j->>'$.ts_ms' AS BIGINT) AS ts_ms,
       j->>'$.source.table' AS source_table, TRY_CAST(j->>'$.source.ts_ms' AS BIGINT) AS source_ts_ms,
       j->>'$.source.txId' AS tx_id, j->>'$.source.commit_scn' AS commit_scn,
       CASE WHEN j IS NULL THEN decode(value) END AS corrupt_record
FROM dec WHERE value IS NOT NULL
"""
