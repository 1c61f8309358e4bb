"""Change topics read in batch (bounded, earliest to latest) or as a stream.

In production a topic is Kafka (``format="kafka"`` with ``kafka.bootstrap.servers``). The same jobs run
over Parquet files holding Kafka's record columns (key, value, topic, partition, offset, timestamp,
timestampType), e.g. a topic archive, read with a topic filter that Parquet pushes down.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from lakeforge.functions.cdc import TOPIC_SCHEMA

PLACE = ["topic", "partition"]
#: Offsets per key of the join that matches messages with ranges of offsets.
_BLOCK = 4096


def in_ranges(rows: DataFrame, ranges: DataFrame, many: bool = False) -> DataFrame:
    """Rows with a ``topic``, ``partition`` and ``offset`` inside one of ``ranges``, with the other columns of that range.

    A range runs from ``from_offset`` up to, not including, ``until_offset``; a row comes once per range that holds it.
    Both sides are cut into blocks of offsets, so a busy partition spreads over many tasks. With ``many``, for ranges
    that grow with the rows, they meet in a shuffle and are never broadcast.
    """
    block = lambda offset: F.floor(offset / _BLOCK)
    cut = ranges.where("from_offset < until_offset").withColumn(
        "__block", F.explode(F.sequence(block(F.col("from_offset")), block(F.col("until_offset") - 1))))
    inside = (F.col("offset") >= F.col("from_offset")) & (F.col("offset") < F.col("until_offset"))
    cut = cut.hint("merge") if many else cut
    return (rows.withColumn("__block", block(F.col("offset"))).join(cut, [*PLACE, "__block"]).where(inside)
            .select(*rows.columns, *[c for c in ranges.columns if c not in (*PLACE, "from_offset", "until_offset")]))


def spans_of(ranges: DataFrame, most: int) -> DataFrame:
    """At most ``most`` spans per topic partition, numbered by ``slot``, that cover all ``ranges``; neighbours share a span."""
    ends = ranges.groupBy(*PLACE).agg(F.min("from_offset").alias("first"), F.max("until_offset").alias("last"))
    slot = F.floor((F.col("from_offset") - F.col("first")) * most / (F.col("last") - F.col("first")))
    return (ranges.where("from_offset < until_offset").join(ends, PLACE).groupBy(*PLACE, slot.alias("slot"))
            .agg(F.min("from_offset").alias("from_offset"), F.max("until_offset").alias("until_offset")))


def kafka_offsets(spans: Sequence[Row]) -> dict[str, str]:
    """Options of a Kafka read that takes one span of each listed topic partition."""
    listed: dict[str, dict[str, dict[str, int]]] = {"assign": {}, "startingOffsets": {}, "endingOffsets": {}}
    for span in spans:
        listed["assign"].setdefault(span.topic, []).append(span.partition)
        listed["startingOffsets"].setdefault(span.topic, {})[str(span.partition)] = span.from_offset
        listed["endingOffsets"].setdefault(span.topic, {})[str(span.partition)] = span.until_offset
    return {option: json.dumps(value) for option, value in listed.items()}


@dataclass(frozen=True)
class TopicSource:
    """Where topic records come from: ``kafka`` with its options, or Parquet files in ``folder``
    matching ``pattern``."""

    format: str = "kafka"
    options: dict = field(default_factory=dict)
    folder: str | None = None
    pattern: str = "*.parquet"

    @staticmethod
    def files(folder: str, pattern: str = "*.parquet") -> "TopicSource":
        return TopicSource(format="parquet", folder=folder, pattern=pattern)

    def read_batch(self, spark: SparkSession, topics: Sequence[str] | None = None,
                   fail_on_data_loss: bool = False) -> DataFrame:
        """All records from the earliest to the latest offset; missing offsets are tolerated."""
        if self.format == "kafka":
            reader = (spark.read.format("kafka").options(**self.options)
                      .option("startingOffsets", "earliest").option("endingOffsets", "latest")
                      .option("failOnDataLoss", str(fail_on_data_loss).lower()))
            if topics:
                reader = reader.option("subscribe", ",".join(topics))
            return reader.load()
        df = spark.read.schema(TOPIC_SCHEMA).options(**self.options).parquet(f"{self.folder.rstrip('/')}/{self.pattern}")
        return df.where(F.col("topic").isin(list(topics))) if topics else df

    def read_ranges(self, spark: SparkSession, ranges: DataFrame, most: int = 16) -> DataFrame:
        """The records at the offsets of ``ranges`` (see :func:`in_ranges`); offsets that the topic has lost are skipped.

        The source is asked only for spans of offsets around the ranges, at most ``most`` per topic partition: Kafka by
        start and end offsets, files by a pushed filter. The list of spans is all that the driver sees.
        """
        spans = spans_of(ranges, most).collect()
        if not spans:
            return spark.createDataFrame([], TOPIC_SCHEMA)
        if self.format == "kafka":
            reads = [spark.read.format("kafka").options(**self.options).option("failOnDataLoss", "false")
                     .options(**kafka_offsets([s for s in spans if s.slot == slot])).load() for slot in {s.slot for s in spans}]
            return in_ranges(reduce(DataFrame.unionByName, reads), ranges)

        def covered(some: Sequence[Row]) -> Column:
            if len(some) > 1:  # Halves keep the condition shallow.
                return covered(some[:len(some) // 2]) | covered(some[len(some) // 2:])
            span = some[0]
            return ((F.col("topic") == span.topic) & (F.col("partition") == span.partition)
                    & (F.col("offset") >= span.from_offset) & (F.col("offset") < span.until_offset))

        return in_ranges(self.read_batch(spark).where(covered(spans)), ranges)

    def extents(self, spark: SparkSession, topics: Sequence[str] | None = None) -> DataFrame:
        """Per topic partition the first offset and the one after the last, as ``from_offset`` and ``until_offset``.

        Only the records' places are read from files. Where a Kafka broker can list its offsets, take its list instead.
        """
        return self.read_batch(spark, topics).groupBy(*PLACE).agg(
            F.min("offset").alias("from_offset"), (F.max("offset") + 1).alias("until_offset"))

    def read_stream(self, spark: SparkSession, topics: Sequence[str] | None = None,
                    starting_offsets: str = "earliest", max_per_trigger: int | None = None) -> DataFrame:
        """An unbounded read; progress lives in the checkpoint of the query that consumes it."""
        if self.format == "kafka":
            reader = (spark.readStream.format("kafka").options(**self.options)
                      .option("startingOffsets", starting_offsets))
            if topics:
                reader = reader.option("subscribe", ",".join(topics))
            if max_per_trigger:
                reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
            return reader.load()
        from lakeforge.sources.storage import Storage

        reader = spark.readStream.schema(TOPIC_SCHEMA).options(**self.options)
        if max_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
        whole = f"{self.folder.rstrip('/')}/{self.pattern}"
        if Storage(spark, whole).is_dir(whole):
            df = reader.parquet(whole)
        else:
            df = reader.option("pathGlobFilter", self.pattern).parquet(self.folder)
        return df.where(F.col("topic").isin(list(topics))) if topics else df
