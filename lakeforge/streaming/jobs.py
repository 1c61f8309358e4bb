"""Streaming jobs over the change topics archived in an input folder (``cdc_topic.parquet``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import session
from lakeforge.functions.cdc import BASE_COLUMNS, WIDENED_COLUMNS
from lakeforge.operators.filters import month_predicate
from lakeforge.plans.cdc import _DECODED, AS_OF, STREAM_TOPIC, WIDENED_TOPIC, log_rows_from_batch, topic_of
from lakeforge.sources.lake import Lake
from lakeforge.streaming.cdc_streams import dedup_stream, fold_log, ingest_cdc, upsert_state, windowed_op_counts


def _ingest_twice(spark: SparkSession, folder: str, lake: Lake, topic_name: str, columns, table: str) -> DataFrame:
    """Run the ingest, stop, and restart it from its checkpoint (the restart must add nothing twice)."""
    topic = topic_of(folder)
    log_path, checkpoint = lake.path(f"bronze/{table}"), lake.path(f"_checkpoints/{table}")
    ingest_cdc(spark, topic, topic_name, log_path, checkpoint, columns)
    return ingest_cdc(spark, topic, topic_name, log_path, checkpoint, columns)


def ingest_cdc_topic(spark: SparkSession, folder: str) -> DataFrame:
    """Stream STREAMTABLE's change topic into its append-only bronze log (with one stop and restart)."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "ingest_cdc_topic")
    return _ingest_twice(spark, folder, lake, STREAM_TOPIC, BASE_COLUMNS, "STREAMTABLE")


def ingest_cdc_topic_widened(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the widened topic into its seven-column log; older messages give null COL3 and COL4."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "ingest_cdc_topic_widened")
    log = _ingest_twice(spark, folder, lake, WIDENED_TOPIC, WIDENED_COLUMNS, "STREAMTABLE_DDL")
    return log.select("id", "col1", "col2", "col3", "col4", "data_ref", "integrated_at")


def cdc_stream_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Maintain STREAMTABLE's current-state table from its topic, upserting and deleting per micro-batch."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "cdc_stream_upsert")
    state, checkpoint = lake.path("state/STREAMTABLE"), lake.path("_checkpoints/STREAMTABLE_STATE")
    upsert_state(spark, topic_of(folder), STREAM_TOPIC, state, checkpoint)
    return upsert_state(spark, topic_of(folder), STREAM_TOPIC, state, checkpoint)


def bronze_log_compaction(spark: SparkSession, folder: str) -> DataFrame:
    """Fold STREAMTABLE's bronze log into its newest row per id, for readers that need state and not history.

    The row with the greatest change time stays, then load time, then values; null is lowest. The log has no ids
    of deleted rows, so a deleted id keeps its last image.
    """
    session.prepare(spark)
    lake = Lake.for_run(spark, "bronze_log_compaction")
    log = _ingest_twice(spark, folder, lake, STREAM_TOPIC, BASE_COLUMNS, "STREAMTABLE")
    table = lake.table("state/STREAMTABLE")
    table.overwrite(fold_log(log))
    return table.read()


def stream_dedup_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Both topics streamed with redelivered copies dropped within a one-hour horizon."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "stream_dedup_messages")
    out, state = lake.path("topics/deduplicated"), lake.path("_state/dedup")
    checkpoint = lake.path("_checkpoints/dedup")
    dedup_stream(spark, topic_of(folder), out, state, checkpoint)
    return dedup_stream(spark, topic_of(folder), out, state, checkpoint)


def stream_op_counts_windowed(spark: SparkSession, folder: str) -> DataFrame:
    """Messages per topic and operation in ten-minute windows, late ones included."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "stream_op_counts_windowed")
    return windowed_op_counts(spark, topic_of(folder), lake.path("reports/op_counts_10m"),
                              lake.path("_state/op_counts_10m"), lake.path("_checkpoints/op_counts_10m"))


def stream_batch_equivalence(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts per (id, col1, col2, data_ref) from the streamed log (with a restart) and from a
    bounded batch read of the same topic; equal counts on every row show the two paths agree."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "stream_batch_equivalence")
    streamed = _ingest_twice(spark, folder, lake, STREAM_TOPIC, BASE_COLUMNS, "STREAMTABLE")
    batch = log_rows_from_batch(topic_of(folder).read_batch(spark, [STREAM_TOPIC]), AS_OF)
    keys = ["id", "col1", "col2", "data_ref"]
    tagged = (streamed.select(*keys, F.lit(1).alias("s"), F.lit(0).alias("b"))
              .unionByName(batch.select(*keys, F.lit(0).alias("s"), F.lit(1).alias("b"))))
    return tagged.groupBy(*keys).agg(F.sum("s").cast("bigint").alias("stream_rows"),
                                     F.sum("b").cast("bigint").alias("batch_rows"))


def cdc_silver_month(spark: SparkSession, folder: str, year: int = 2024, month: int = 3) -> DataFrame:
    """Snapshot one calendar month of the streamed bronze log into table STREAMTABLE_<year>-<month>."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "cdc_silver_month")
    log = _ingest_twice(spark, folder, lake, STREAM_TOPIC, BASE_COLUMNS, "STREAMTABLE")
    table = lake.table(f"silver/STREAMTABLE_{year}-{month}")
    table.overwrite(log.where(month_predicate("data_ref", year, month)).select("id", "col1", "col2", "data_ref"),
                    committed_at=dt.datetime.now(dt.timezone.utc))
    return table.read()


# -- what the jobs return, stated in SQL over the input tables (used by the tests) -----------------------
# The logs' integrated_at is the processing time of a micro-batch, so only the decoded columns are stated.


STREAM_DEDUP_MESSAGES_SQL = """
WITH m AS (SELECT topic, "partition", "offset", "timestamp", key, value FROM cdc_topic),
c AS (SELECT *, max("timestamp") OVER (PARTITION BY topic, key, value ORDER BY "offset", "partition"
                                     ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM m WHERE value IS NOT NULL)
SELECT topic, "partition", "offset", "timestamp" FROM c WHERE prev IS NULL OR "timestamp" > prev + INTERVAL 1 HOUR
UNION ALL
SELECT topic, "partition", "offset", "timestamp" FROM m WHERE value IS NULL
"""

STREAM_OP_COUNTS_WINDOWED_SQL = _DECODED + """
, w AS (SELECT topic, op, make_timestamp(epoch_us(ts) // 600000000 * 600000000) AT TIME ZONE 'UTC' AS window_start
        FROM ev)
SELECT topic, window_start, window_start + INTERVAL 10 MINUTE AS window_end, op, count(*) AS messages FROM w
GROUP BY ALL
"""

# Without integrated_at; the batches of one run share it, so it decides between no two rows.
BRONZE_LOG_COMPACTION_SQL = _DECODED + """
SELECT after_id AS id, col1, col2, data_ref FROM ev WHERE topic = 'cdc.core.STREAMTABLE' AND after_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY after_id ORDER BY data_ref DESC NULLS LAST, col1 DESC NULLS LAST,
                           col2 DESC NULLS LAST) = 1
"""

STREAM_BATCH_EQUIVALENCE_SQL = _DECODED + """
SELECT after_id AS id, col1, col2, data_ref, count(*) AS stream_rows, count(*) AS batch_rows
FROM ev WHERE topic = 'cdc.core.STREAMTABLE' GROUP BY ALL
"""

CDC_SILVER_MONTH_SQL = _DECODED + """
SELECT after_id AS id, col1, col2, data_ref FROM ev
WHERE topic = 'cdc.core.STREAMTABLE'
  AND data_ref >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND data_ref < TIMESTAMPTZ '2024-04-01 00:00:00+00'
"""
