import math

import pytest

from lakeforge.plans import cdc as C
from tests.support import assert_same, duck, spark_rows


@pytest.mark.parametrize("job,sql", [
    (C.topic_partition_offsets, C.TOPIC_PARTITION_OFFSETS_SQL),
    (C.cdc_op_counts_hourly, C.CDC_OP_COUNTS_HOURLY_SQL),
    (C.cdc_key_skew_topk, C.CDC_KEY_SKEW_TOPK_SQL),
    (C.cdc_redelivered_messages, C.CDC_REDELIVERED_MESSAGES_SQL),
    (C.cdc_changed_columns, C.CDC_CHANGED_COLUMNS_SQL),
    (C.topic_schema_drift, C.TOPIC_SCHEMA_DRIFT_SQL),
    (C.cdc_delete_audit, C.CDC_DELETE_AUDIT_SQL),
    (C.rebuild_cdc_log_batch, C.REBUILD_CDC_LOG_BATCH_SQL),
    (C.cdc_state_as_of, C.CDC_STATE_AS_OF_SQL),
    (C.cdc_current_state, C.CDC_CURRENT_STATE_SQL),
    (C.cdc_row_history, C.CDC_ROW_HISTORY_SQL),
    (C.cdc_late_messages, C.CDC_LATE_MESSAGES_SQL),
    (C.cdc_out_of_order_updates, C.CDC_OUT_OF_ORDER_UPDATES_SQL),
    (C.quarantine_bad_messages, C.QUARANTINE_BAD_MESSAGES_SQL),
    (C.topic_latest_per_key, C.TOPIC_LATEST_PER_KEY_SQL),
])
def test_job_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def _exact_ranks(values, qs):
    values = sorted(values)
    n = len(values)
    return [math.ceil(q * n) for q in qs], values


def _rank_ok(value, values, exact_rank, tolerance):
    """True if value sits at some ascending rank within tolerance of exact_rank."""
    ranks = [i + 1 for i, v in enumerate(values) if v == value]
    return any(abs(r - exact_rank) <= tolerance for r in ranks)


def test_lag_quantiles_within_one_percent(spark, sf):
    got = {(r["topic"], r["day"]): r for r in C.cdc_change_lag_quantiles(spark, sf).collect()}
    lags = duck(sf).execute(C._DECODED + """
        SELECT topic, CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day,
               list(epoch_ms(ts) - CAST(j->>'$.source.ts_ms' AS BIGINT)) AS lags
        FROM raw WHERE json_type(j, '$.source.ts_ms') IN ('BIGINT', 'UBIGINT') GROUP BY ALL""").fetchall()
    assert len(got) == len(lags)
    for topic, day, values in lags:
        row = got[(topic, day)]
        assert row["messages"] == len(values)
        ranks, ordered = _exact_ranks(values, [0.5, 0.95, 0.99])
        tol = max(1, len(values) // 100)
        for col, rank in zip(["p50_ms", "p95_ms", "p99_ms"], ranks):
            assert _rank_ok(row[col], ordered, rank, tol), (topic, day, col)


def test_message_sizes(spark, sf):
    got = {r["topic"]: r for r in C.message_size_profile(spark, sf).collect()}
    rows = duck(sf).execute("""SELECT topic, list(octet_length(value)) FILTER (WHERE value IS NOT NULL),
                               count(*) FILTER (WHERE value IS NULL) FROM cdc_topic GROUP BY topic""").fetchall()
    for topic, sizes, nulls in rows:
        r = got[topic]
        assert (r["messages"], r["null_values"], r["total_bytes"], r["max_bytes"]) == (
            len(sizes), nulls, sum(sizes), max(sizes))
        ranks, ordered = _exact_ranks(sizes, [0.5, 0.99])
        tol = max(1, len(sizes) // 100)
        assert _rank_ok(r["p50_bytes"], ordered, ranks[0], tol)
        assert _rank_ok(r["p99_bytes"], ordered, ranks[1], tol)


def test_distinct_keys_within_five_percent(spark, sf):
    got = spark_rows(C.cdc_distinct_keys_daily_approx(spark, sf))
    exact = {(t, d): (m, k) for t, d, m, k in duck(sf).execute("""
        SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE), count(*), count(DISTINCT key)
        FROM cdc_topic WHERE key IS NOT NULL GROUP BY ALL""").fetchall()}
    assert len(got) == len(exact)
    for topic, day, messages, estimate in got:
        m, k = exact[(topic, day)]
        assert messages == m
        if k < 100:
            assert estimate == k
        else:
            assert abs(estimate - k) <= 0.05 * k


def test_distinct_keys_large_group_uses_estimate(spark):
    from pyspark.sql import functions as F

    from lakeforge.functions.cdc import TOPIC_SCHEMA
    import datetime as dt
    import tempfile

    folder = tempfile.mkdtemp(prefix="topic-")
    n = 20000
    df = (spark.range(n).select(F.concat(F.lit('{"ID":'), F.col("id").cast("string"), F.lit("}")).cast("binary").alias("key"),
                                F.lit(None).cast("binary").alias("value"), F.lit("t").alias("topic"),
                                F.lit(0).alias("partition"), F.col("id").alias("offset"),
                                F.lit(dt.datetime(2024, 1, 1, 12, tzinfo=dt.timezone.utc)).alias("timestamp"),
                                F.lit(0).alias("timestampType")))
    spark.createDataFrame(df.rdd, TOPIC_SCHEMA).write.parquet(f"{folder}/cdc_topic.parquet")
    (row,) = C.cdc_distinct_keys_daily_approx(spark, folder).collect()
    assert row["messages"] == n
    assert abs(row["distinct_keys"] - n) <= 0.05 * n
