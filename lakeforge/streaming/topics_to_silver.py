"""Both change topics from stream to silver: bronze logs, quarantine, current state and a month's snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge import session
from lakeforge.functions.cdc import WIDENED_COLUMNS, after_image, message_id, with_envelope
from lakeforge.functions.columns import shift_from_utc
from lakeforge.operators.filters import month_predicate
from lakeforge.operators.keyed import latest_per_key
from lakeforge.plans.cdc import _DECODED, TOPICS, message_reason, topic_of
from lakeforge.sources.batches import BatchTable
from lakeforge.sources.lake import Lake
from lakeforge.sources.topic import TopicSource
from lakeforge.streaming.cdc_streams import FOLD_EVERY, LOG_ZONE, STATE_OPS, log_schema, run_batches

_IMAGE = ["id", *(c.lower() for c in WIDENED_COLUMNS), "data_ref"]
LOG_SCHEMA = log_schema(WIDENED_COLUMNS)
BAD_SCHEMA = T.StructType([T.StructField("topic", T.StringType()), T.StructField("partition", T.IntegerType()),
                           T.StructField("offset", T.LongType()), T.StructField("reason", T.StringType())])
CHANGES_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()), T.StructField("offset", T.LongType()), T.StructField("partition", T.IntegerType()),
    T.StructField("op", T.StringType()), *[f for f in LOG_SCHEMA if f.name in _IMAGE]])


def newest_changes(changes: DataFrame) -> DataFrame:
    """Per topic and id the change with the greatest offset, then partition; deletes included."""
    return latest_per_key(changes, ["topic", "id"], ["offset", "partition"])


def stream_to_state(spark: SparkSession, source: TopicSource, topics: tuple[str, ...], lake: Lake,
                    max_per_trigger: int | None = None, fold_every: int = FOLD_EVERY) -> DataFrame:
    """Take everything available on ``topics`` into bronze logs, a quarantine and the current state; return the state.

    One micro-batch feeds all tables: ``bronze/<topic>`` gets the row images, ``quarantine`` the messages that are no
    change events with their reason, ``changes`` the newest change of each id. Every table has a folder per micro-batch.
    If the job dies between two of them, the batch is repeated: complete folders stay as they are and the others are
    written, so nothing is lost or doubled. The state is the newest change of each id, unless that is a delete.
    """
    logs = {topic: BatchTable(spark, lake.path(f"bronze/{topic}"), LOG_SCHEMA) for topic in topics}
    bad = BatchTable(spark, lake.path("quarantine"), BAD_SCHEMA)
    changes = BatchTable(spark, lake.path("changes"), CHANGES_SCHEMA)

    def each(records: DataFrame, batch_id: int) -> None:
        decoded = with_envelope(records).select(
            "topic", "partition", "offset", F.col("msg.op").alias("op"), message_reason().alias("reason"),
            message_id().alias("changed_id"), *after_image("msg", WIDENED_COLUMNS)).persist()
        try:
            loaded = shift_from_utc(F.current_timestamp(), LOG_ZONE)
            for topic, log in logs.items():
                rows = decoded.where(F.col("topic") == topic).dropna("all", subset=_IMAGE)
                log.append(rows.withColumn("integrated_at", loaded), batch_id)
            bad.append(decoded.where("reason is not null"), batch_id)
            valid = F.col("op").isin(*STATE_OPS, "d") & F.col("changed_id").isNotNull()
            changed = decoded.where(valid).withColumn("id", F.col("changed_id")).select(*CHANGES_SCHEMA.fieldNames())
            changes.append(newest_changes(changed), batch_id)
        finally:
            decoded.unpersist()
        if (batch_id + 1) % fold_every == 0:
            changes.replace(newest_changes(changes.read(before=batch_id + 1)), batch_id)

    run_batches(source.read_stream(spark, list(topics), max_per_trigger=max_per_trigger), lake.path("_checkpoints/topics"), each)
    return newest_changes(changes.read()).where("op <> 'd'").select("topic", *_IMAGE)


def snapshot_month(state: DataFrame, lake: Lake, year: int, month: int) -> DataFrame:
    """Replace the snapshot ``silver/STREAMTABLES_<year>-<month>`` by the rows whose current ``data_ref`` is in that month."""
    table = lake.table(f"silver/STREAMTABLES_{year}-{month}")
    table.overwrite(state.where(month_predicate("data_ref", year, month)))
    return table.read()


def cdc_topics_to_silver(spark: SparkSession, folder: str) -> DataFrame:
    """Both change topics streamed to their tables; returns the snapshot of March 2024."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "cdc_topics_to_silver")
    return snapshot_month(stream_to_state(spark, topic_of(folder), TOPICS, lake), lake, 2024, 3)


# -- what the job returns, stated in SQL over the input tables (used by the tests) ------------------------

CDC_TOPICS_TO_SILVER_SQL = _DECODED + """
, newest AS (
  SELECT *, CASE WHEN has_after THEN j->>'$.after.COL3' END AS col3, CASE WHEN has_after THEN j->>'$.after.COL4' END AS col4
  FROM ev WHERE op IN ('r', 'c', 'u', 'd') AND id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY topic, id ORDER BY "offset" DESC, "partition" DESC) = 1)
SELECT topic, id, col1, col2, col3, col4, data_ref FROM newest
WHERE op <> 'd' AND data_ref >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND data_ref < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""
