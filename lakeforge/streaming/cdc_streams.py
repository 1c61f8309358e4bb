"""Structured Streaming jobs over change topics.

* ``ingest_cdc``: topic -> append-only bronze log, one typed after-image per message, stamped with the
  micro-batch time shifted to UTC-3. The file sink's commit log plus the query checkpoint give
  exactly-once output across stops and restarts. The log keeps a declared schema: added columns are
  accepted (older files read them as null), a type change of an existing column is rejected.
* ``upsert_state``: topic -> current state keyed by id, upserting and deleting per micro-batch.
* ``dedup_stream``: passes each message on once, dropping redelivered copies within a one-hour horizon.
* ``windowed_op_counts``: ten-minute event-time windows per topic and operation, emitted when the latest
  event time is 30 minutes past their end and corrected when messages arrive later still.

Stateful batch-level steps run in ``foreachBatch`` and write one folder per batch id
(:class:`~lakeforge.sources.batches.BatchTable`), so a micro-batch replayed after a failure changes nothing.
"""

from __future__ import annotations

import datetime as dt
import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.functions.cdc import BASE_COLUMNS, after_image, message_id, with_envelope
from lakeforge.functions.columns import shift_from_utc
from lakeforge.operators.keyed import latest_per_key, running_max_in_key
from lakeforge.sources.batches import BatchTable
from lakeforge.sources.storage import Storage
from lakeforge.sources.topic import TopicSource

LOG_ZONE = "UTC-3"
STATE_OPS = ("r", "c", "u")
#: Micro-batches after which the changes kept for a state table are folded into one row per id.
FOLD_EVERY = 50


# -- bronze log ------------------------------------------------------------------------------------------

def log_schema(columns=BASE_COLUMNS) -> T.StructType:
    fields = [T.StructField("id", T.LongType())]
    fields += [T.StructField(c.lower(), T.StringType()) for c in columns]
    fields += [T.StructField("data_ref", T.TimestampType()), T.StructField("integrated_at", T.TimestampType())]
    return T.StructType(fields)


def log_rows(records: DataFrame, columns=BASE_COLUMNS, zone: str = LOG_ZONE, drop_empty: bool = False) -> DataFrame:
    """One typed after-image per message; deletes and undecodable messages give all-null images, which
    ``drop_empty`` leaves out. ``integrated_at`` is the micro-batch time (the same for every row of a
    micro-batch) shifted to ``zone``."""
    images = with_envelope(records, columns).select(*after_image("msg", columns))
    if drop_empty:
        images = images.dropna("all")
    return images.withColumn("integrated_at", shift_from_utc(F.current_timestamp(), zone))


def declared_schema(spark: SparkSession, path: str) -> T.StructType | None:
    storage = Storage(spark, path)
    docs = [n for n in storage.list_names(f"{path}/_schema") if n.endswith(".json")]
    if not docs:
        return None
    return T.StructType.fromJson(json.loads(storage.read_text(f"{path}/_schema/{max(docs)}")))


def declare_log_schema(spark: SparkSession, path: str, schema: T.StructType) -> T.StructType:
    """Create the log table's schema if absent; accept added columns, reject changed types.

    Returns the schema readers use (existing columns first, added ones appended).
    """
    storage = Storage(spark, path)
    current = declared_schema(spark, path)
    if current is not None:
        have = {f.name: f.dataType for f in current.fields}
        for f in schema.fields:
            if f.name in have and have[f.name] != f.dataType:
                raise TypeError(f"log column {f.name} would change type from {have[f.name].simpleString()} "
                                f"to {f.dataType.simpleString()}")
        added = [f for f in schema.fields if f.name not in have]
        if not added:
            return current
        schema = T.StructType(current.fields + added)
    docs = [n for n in storage.list_names(f"{path}/_schema") if n.endswith(".json")]
    nxt = 0 if not docs else int(max(docs).split(".")[0]) + 1
    storage.mkdirs(f"{path}/_schema")
    storage.write_text(f"{path}/_schema/{nxt:020d}.json", schema.json())
    return schema


def read_log(spark: SparkSession, path: str) -> DataFrame:
    """The log table: files committed by the stream, read with the declared (possibly widened) schema."""
    schema = declared_schema(spark, path)
    if not Storage(spark, path).exists(f"{path}/_spark_metadata"):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def append_stream(df: DataFrame, path: str, checkpoint: str, available_now: bool = True,
                  processing_time: str | None = None):
    """Append a stream's micro-batches to the Parquet table at ``path``; progress lives in ``checkpoint``.

    ``available_now`` consumes what is available and stops; otherwise the query runs until stopped,
    triggered every ``processing_time`` if given. Returns the started query.
    """
    writer = df.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(path)


def ingest_cdc(spark: SparkSession, topic: TopicSource, topic_name: str, log_path: str, checkpoint: str,
               columns=BASE_COLUMNS, max_per_trigger: int | None = None, drop_empty: bool = False) -> DataFrame:
    """Consume everything available on ``topic_name`` into the log at ``log_path`` and stop.

    Progress is kept in ``checkpoint``; calling again resumes where the last run stopped, adding no row
    twice and losing none. ``drop_empty`` keeps messages without an after-image out of the log. Returns the
    whole log table.
    """
    declare_log_schema(spark, log_path, log_schema(columns))
    stream = log_rows(topic.read_stream(spark, [topic_name], max_per_trigger=max_per_trigger), columns, drop_empty=drop_empty)
    query = append_stream(stream, log_path, checkpoint)
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return read_log(spark, log_path)


def fold_log(log: DataFrame) -> DataFrame:
    """The newest row per id of a bronze log: greatest ``data_ref``, then ``integrated_at``, then the values in
    column order. Rows without an id are left out. Folding the result again changes nothing."""
    values = [c for c in log.columns if c not in ("id", "data_ref", "integrated_at")]
    return latest_per_key(log.where("id is not null"), ["id"], ["data_ref", "integrated_at", *values]).select(*log.columns)


# -- micro-batches ---------------------------------------------------------------------------------------

def run_batches(stream: DataFrame, checkpoint: str, each: Callable[[DataFrame, int], None]) -> None:
    """Hand everything available to ``each`` in micro-batches, remember the progress in ``checkpoint`` and stop."""
    query = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(each).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


# -- current state ---------------------------------------------------------------------------------------

CHANGE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()), T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
    T.StructField("op", T.StringType()), T.StructField("col1", T.StringType()), T.StructField("col2", T.StringType()),
    T.StructField("data_ref", T.TimestampType()), T.StructField("integrated_at", T.TimestampType()),
])


def latest_changes(records: DataFrame) -> DataFrame:
    """Per id, the eligible message with the highest offset: op r/c/u with an after object, or op d."""
    d = with_envelope(records, BASE_COLUMNS)
    op = F.col("msg.op")
    ok = (op.isin(*STATE_OPS) & F.col("msg.after").isNotNull()) | (op == "d")
    changes = (d.select(message_id("msg").alias("id"), op.alias("op"), "offset", "partition",
                        *[c for c in after_image("msg", BASE_COLUMNS)[1:]])
               .where(ok & F.col("id").isNotNull()))
    return latest_per_key(changes, ["id"], ["offset", "partition"], ["op", "col1", "col2", "data_ref"])


def newest_changes(changes: DataFrame) -> DataFrame:
    """Per id the change with the highest offset, deletes included."""
    return latest_per_key(changes, ["id"], ["offset", "partition"])


def upsert_state(spark: SparkSession, topic: TopicSource, topic_name: str, path: str, checkpoint: str,
                 max_per_trigger: int | None = None, fold_every: int = FOLD_EVERY) -> DataFrame:
    """Current contents of the source table behind ``topic_name``, kept under ``path``.

    A micro-batch writes its own latest change per id and no other row. Readers take the newest change of each
    id, so a change delivered late never overwrites a newer one, not even a delete; every ``fold_every`` batches
    the changes are folded to keep reads short.
    """
    changes = BatchTable(spark, path, CHANGE_SCHEMA)

    def each(records: DataFrame, batch_id: int) -> None:
        changes.append(latest_changes(records).withColumn("integrated_at", F.current_timestamp()), batch_id)
        if (batch_id + 1) % fold_every == 0:
            changes.replace(newest_changes(changes.read(before=batch_id + 1)), batch_id)

    run_batches(topic.read_stream(spark, [topic_name], max_per_trigger=max_per_trigger), checkpoint, each)
    return newest_changes(changes.read()).where("op <> 'd'").select(
        "id", "col1", "col2", "data_ref", F.col("offset").alias("last_offset"), "integrated_at")


# -- deduplication ---------------------------------------------------------------------------------------

DEDUP_STATE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("key", T.BinaryType()),
    T.StructField("digest", T.StringType()), T.StructField("size", T.IntegerType()),
    T.StructField("last_ts", T.TimestampType()),
])
PASSED_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()), T.StructField("timestamp", T.TimestampType()),
])


def digested(records: DataFrame) -> DataFrame:
    """Messages with the SHA-256 ``digest`` and the ``size`` of their value in its place, both null if it is null."""
    return records.select(*PASSED_SCHEMA.fieldNames(), "key", F.sha2("value", 256).alias("digest"), F.length("value").alias("size"))


def dedup_batch(messages: DataFrame, state: DataFrame, horizon: dt.timedelta) -> tuple[DataFrame, DataFrame]:
    """``(passed, new_state)`` for the :func:`digested` messages of one micro-batch.

    A message with a value is a copy when an earlier message (an earlier batch, or a smaller offset in
    this batch) of the same topic has equal key and value bytes and a broker time at most ``horizon``
    earlier. Messages are grouped by value digest and size. The new state keeps, per (topic, key,
    value), the latest broker time seen, and drops entries older than the horizon behind the newest time.
    """
    group = ["topic", "key", "digest", "size"]
    valued = messages.where(F.col("size").isNotNull())
    # Latest broker time among earlier copies, computed per (copy group, offset segment) so that one group
    # of copies holding a large share of the batch is still spread over many tasks.
    live = running_max_in_key(valued, group, "offset", "timestamp", "__prev")
    s = state.select(*[F.col(c) for c in group], F.col("last_ts").alias("__state"))
    live = live.join(s, [live[c].eqNullSafe(s[c]) for c in group], "left").drop(*[s[c] for c in group])
    prev = F.greatest("__prev", "__state")
    secs = int(horizon.total_seconds())
    copy = prev.isNotNull() & (F.col("timestamp") <= prev + F.make_dt_interval(F.lit(0), F.lit(0), F.lit(0), F.lit(secs)))
    passed = (live.where(~copy).select(*PASSED_SCHEMA.fieldNames())
              .unionByName(messages.where(F.col("size").isNull()).select(*PASSED_SCHEMA.fieldNames())))
    seen = state.unionByName(valued.select(*group, F.col("timestamp").alias("last_ts")))
    newest = seen.agg(F.max("last_ts")).first()[0]
    if newest is not None:  # Before the grouping, so that only what the state keeps is shuffled.
        seen = seen.where(F.col("last_ts") >= F.lit(newest) - horizon)
    return passed, seen.groupBy(*group).agg(F.max("last_ts").alias("last_ts"))


def dedup_stream(spark: SparkSession, topic: TopicSource, output: str, state: str, checkpoint: str,
                 horizon: dt.timedelta = dt.timedelta(hours=1), max_per_trigger: int | None = None) -> DataFrame:
    """Stream both topics and pass each message on once, to folder ``output``; folder ``state`` holds what was
    seen within the horizon."""
    passed_on, seen = BatchTable(spark, output, PASSED_SCHEMA), BatchTable(spark, state, DEDUP_STATE_SCHEMA)

    def each(records: DataFrame, batch_id: int) -> None:
        batch = digested(records).persist()
        try:
            passed, new_state = dedup_batch(batch, seen.read(before=batch_id), horizon)
            passed_on.append(passed, batch_id)
            seen.replace(new_state, batch_id)
        finally:
            batch.unpersist()

    run_batches(topic.read_stream(spark, max_per_trigger=max_per_trigger), checkpoint, each)
    return passed_on.read()


# -- windowed counts -------------------------------------------------------------------------------------

WINDOW_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("window_start", T.TimestampType()),
    T.StructField("window_end", T.TimestampType()), T.StructField("op", T.StringType()),
    T.StructField("messages", T.LongType()), T.StructField("latest", T.TimestampType()),
])


def windowed_op_counts(spark: SparkSession, topic: TopicSource, emitted: str, pending: str, checkpoint: str,
                       window: str = "10 minutes", delay: dt.timedelta = dt.timedelta(minutes=30),
                       max_per_trigger: int | None = None) -> DataFrame:
    """Messages per topic, operation and tumbling event-time window.

    A window's counts go to folder ``emitted`` once the latest event time is ``delay`` past its end; until then
    folder ``pending`` keeps them. Messages for a window emitted before add a further row there, which corrects
    its count. Returns the sums of both folders, so every message counts once however the topic is cut into
    batches, and windows still open when the topic ends are included.
    """
    closed, still_open = BatchTable(spark, emitted, WINDOW_SCHEMA), BatchTable(spark, pending, WINDOW_SCHEMA)
    keys = ["topic", "window_start", "window_end", "op"]

    def each(records: DataFrame, batch_id: int) -> None:
        new = (with_envelope(records, (), parts=("op",)).groupBy("topic", F.window("timestamp", window).alias("w"), "msg.op")
               .agg(F.count("*").alias("messages"), F.max("timestamp").alias("latest"))
               .select("topic", F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "op",
                       "messages", "latest"))
        counts = (still_open.read(before=batch_id).unionByName(new).groupBy(*keys)
                  .agg(F.sum("messages").alias("messages"), F.max("latest").alias("latest")).persist())
        try:
            newest = counts.agg(F.max(F.unix_micros("latest"))).first()[0] or 0
            due = F.unix_micros("window_end") <= newest - delay // dt.timedelta(microseconds=1)
            closed.append(counts.where(due), batch_id)
            still_open.replace(counts.where(~due), batch_id)
        finally:
            counts.unpersist()

    run_batches(topic.read_stream(spark, max_per_trigger=max_per_trigger), checkpoint, each)
    return closed.read().unionByName(still_open.read()).groupBy(*keys).agg(F.sum("messages").alias("messages"))
