import datetime as dt
import uuid

import pytest

from lakeforge.operators.filters import filter_lookback, filter_month
from lakeforge.plans import cdc as C
from lakeforge.sources.files import read_input, saved

UTC = dt.timezone.utc


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_time_filters_reach_the_scan(spark, sf):
    src = read_input(spark, sf, "batch_source")
    lookback = _plan(filter_lookback(src, "data_ref", dt.timedelta(hours=1), dt.datetime(2024, 4, 1, tzinfo=UTC)))
    assert "PushedFilters: [IsNotNull(data_ref), GreaterThan(data_ref," in lookback
    month = _plan(filter_month(src, "data_ref", 2024, 3))
    assert "GreaterThanOrEqual(data_ref," in month and "LessThan(data_ref," in month


def test_projection_prunes_columns(spark, sf):
    plan = _plan(C.topic_partition_offsets(spark, sf))
    assert "ReadSchema: struct<value:binary,topic:string,partition:int,offset:bigint,timestamp:timestamp>" in plan


@pytest.mark.parametrize("job", [C.cdc_current_state, C.cdc_row_history, C.quarantine_bad_messages,
                                 C.cdc_out_of_order_updates, C.cdc_changed_columns])
def test_no_python_in_cdc_plans(spark, sf, job):
    plan = _plan(job(spark, sf))
    assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_each_message_is_parsed_once(spark, sf):
    assert _plan(C.cdc_current_state(spark, sf)).count("from_json") == 1


def test_merge_plan_follows_the_size_of_the_source(spark, sf):
    from lakeforge.operators.merge import merge_rows
    from lakeforge.plans import bronze as B

    target = read_input(spark, sf, "bronze_batch").select(*B.BRONZE_COLUMNS)
    window = saved(B.source_window(read_input(spark, sf, "batch_source"), B.AS_OF, dt.timedelta(hours=1)))
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    plans = {}
    try:
        for threshold in ("10MB", "1"):
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
            plans[threshold] = _plan(merge_rows(target, window, ["id"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "BroadcastHashJoin" in plans["10MB"] and "BroadcastHashJoin" not in plans["1"]
    assert not any("FullOuter" in plan for plan in plans.values())
