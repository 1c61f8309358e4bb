"""Tables of which a job rewrites only the parts its input falls on: closing values per day and the repaired change log."""

import datetime as dt
import json
import os

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from lakeforge import session
from lakeforge.plans import closing_values as C
from lakeforge.plans.cdc import TOPICS, topic_of
from lakeforge.sources.lake import Lake
from lakeforge.sources.topic import kafka_offsets, spans_of
from tests.support import assert_same, spark_rows

RANGES = "topic string, partition int, from_offset long, until_offset long"


@pytest.fixture
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_closing_values_match_sql(spark, sf):
    assert_same(C.daily_closing_values(spark, sf), sf, C.DAILY_CLOSING_VALUES_SQL)


def test_late_arrivals_replace_only_their_days(spark, small, tmp_path):
    session.prepare(spark)
    records = topic_of(small).read_batch(spark, TOPICS)
    cut = dt.datetime(2024, 3, 25)
    closing = C.ClosingValues(Lake(spark, str(tmp_path)))
    files = lambda: {os.path.join(at, name) for at, _, names in os.walk(closing.table.path) for name in names if name.endswith(".parquet")}
    closing.absorb(records.where(F.col("timestamp") < cut))
    before = files()
    replaced = closing.absorb(records.where(F.col("timestamp") >= cut))
    days = {f"topic={r.topic}/day={r.day}" for r in replaced.select("topic", "day").distinct().collect()}
    kept = {path for path in before if not any(day in path for day in days)}
    assert days and kept and before & files() == kept
    whole = spark_rows(closing.table.read())
    assert whole == spark_rows(C.closing_values(C.dated_changes(records)))
    closing.absorb(records.withColumn("offset", F.col("offset") + 10**6))  # Every message delivered once more.
    assert spark_rows(closing.table.read()) == whole
    one_day = closing.table.read().where("topic = 'cdc.core.STREAMTABLE' and day = date'2024-03-20'")
    assert len(one_day.inputFiles()) > 1 and "PartitionFilters: [isnotnull(topic" in one_day._jdf.queryExecution().executedPlan().toString()


def test_spans_cover_all_ranges_and_stay_few(spark):
    ranges = [("t", 0, 10 * k, 10 * k + 3) for k in range(100)] + [("t", 1, 5, 6), ("t", 2, 4, 4)]
    spans = spans_of(spark.createDataFrame(ranges, RANGES), 4).collect()
    assert sum(s.partition == 0 for s in spans) <= 4 and not any(s.partition == 2 for s in spans)
    for topic, partition, start, end in ranges[:-1]:
        assert any(s.partition == partition and s.from_offset <= start and end <= s.until_offset for s in spans)


def test_kafka_takes_one_span_per_partition():
    spans = [Row(topic="t", partition=0, from_offset=3, until_offset=9), Row(topic="t", partition=2, from_offset=0, until_offset=1)]
    options = {name: json.loads(text) for name, text in kafka_offsets(spans).items()}
    assert options == {"assign": {"t": [0, 2]}, "startingOffsets": {"t": {"0": 3, "2": 0}}, "endingOffsets": {"t": {"0": 9, "2": 1}}}
