"""Closing values per day of the rows behind the change topics, in a table of which new arrivals replace single days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import session
from lakeforge.functions.cdc import BASE_COLUMNS, after_image, with_envelope
from lakeforge.functions.columns import ts_lit
from lakeforge.operators.keyed import latest_per_key
from lakeforge.plans.cdc import _DECODED, STATE_OPS, TOPICS, UTC, topic_of
from lakeforge.sources.files import saved
from lakeforge.sources.lake import Lake
from lakeforge.sources.partitioned import PartitionedTable, schema_of

DAY = ["topic", "day"]
CHANGES_SCHEMA = schema_of(topic="string", month="date", day="date", id="long", digest="string", partition="integer",
                           offset="long", col1="string", col2="string", data_ref="timestamp")
CLOSING_SCHEMA = schema_of(topic="string", day="date", id="long", changes="long", col1="string", col2="string",
                           data_ref="timestamp")


def dated_changes(records: DataFrame) -> DataFrame:
    """The messages that give a row new values at a known time, with the UTC day of that time and a digest of their bytes."""
    decoded = with_envelope(records, BASE_COLUMNS).select(
        "topic", "partition", "offset", F.col("msg.op").alias("op"), F.sha2("value", 256).alias("digest"), *after_image("msg"))
    return (decoded.where(F.col("op").isin(*STATE_OPS) & F.col("id").isNotNull() & F.col("data_ref").isNotNull())
            .withColumns({"day": F.to_date("data_ref"), "month": F.trunc("data_ref", "month")}).select(*CHANGES_SCHEMA.fieldNames()))


def closing_values(changes: DataFrame) -> DataFrame:
    """Per topic, day and id the values of the latest change and the number of changes; redelivered copies count once."""
    order = ["data_ref", "offset", "partition"]
    once = latest_per_key(changes, [*DAY, "id", "digest"], order)
    last = F.max(F.struct(*order, "col1", "col2")).alias("last")
    return once.groupBy(*DAY, "id").agg(F.count("*").alias("changes"), last).select(
        *DAY, "id", "changes", "last.col1", "last.col2", "last.data_ref")


class ClosingValues:
    """The changes that arrived so far, divided by topic and month, and their closing values, divided by topic and day."""

    def __init__(self, lake: Lake):
        self.changes = PartitionedTable(lake.spark, lake.path("bronze/dated_changes"), CHANGES_SCHEMA, ["topic", "month"])
        self.table = PartitionedTable(lake.spark, lake.path("silver/closing_values"), CLOSING_SCHEMA, DAY)

    def absorb(self, records: DataFrame) -> DataFrame:
        """Add newly arrived messages, rebuild the days their changes fall on from all changes, and return those days.

        All other days keep their files. Messages handed over again, as after a failure, change nothing.
        """
        arrived = saved(dated_changes(records))
        self.changes.append(arrived)
        days = arrived.select(*DAY, "month").distinct()
        self.table.replace(closing_values(self.changes.read().join(days, [*DAY, "month"], "left_semi")))
        return self.table.read().join(days, DAY, "left_semi")


def daily_closing_values(spark: SparkSession, folder: str, until: dt.datetime = dt.datetime(2024, 3, 25, tzinfo=UTC)) -> DataFrame:
    """Build the closing values from what arrived before ``until``, add all later arrivals and return the days these replaced."""
    session.prepare(spark)
    closing = ClosingValues(Lake.for_run(spark, "daily_closing_values"))
    records = topic_of(folder).read_batch(spark, TOPICS)
    closing.absorb(records.where(F.col("timestamp") < ts_lit(until)))
    return closing.absorb(records.where(F.col("timestamp") >= ts_lit(until)))


# -- what the job returns, stated in SQL over the input tables (used by the tests) -------------------------

DAILY_CLOSING_VALUES_SQL = _DECODED + """
, changes AS (
  SELECT *, CAST(data_ref AT TIME ZONE 'UTC' AS DATE) AS day FROM ev
  WHERE op IN ('r', 'c', 'u') AND after_id IS NOT NULL AND data_ref IS NOT NULL),
replaced AS (SELECT DISTINCT topic, day FROM changes WHERE ts >= TIMESTAMPTZ '2024-03-25 00:00:00+00')
SELECT topic, day, after_id AS id, count(DISTINCT value) AS changes,
       arg_max(struct_pack(v := col1), (data_ref, "offset", "partition")).v AS col1,
       arg_max(struct_pack(v := col2), (data_ref, "offset", "partition")).v AS col2, max(data_ref) AS data_ref
FROM changes SEMI JOIN replaced USING (topic, day) GROUP BY topic, day, after_id
"""
