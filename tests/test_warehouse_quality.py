import pytest

from lakeforge.plans import quality as Q
from lakeforge.plans import warehouse as W
from tests.support import assert_same


@pytest.mark.parametrize("job,sql", [
    (W.users_changed_last_day, W.USERS_CHANGED_LAST_DAY_SQL),
    (W.stage_users_updates, W.STAGE_USERS_UPDATES_SQL),
    (W.sync_users_warehouse, W.SYNC_USERS_WAREHOUSE_SQL),
    (W.merge_users_bronze_evolving, W.MERGE_USERS_BRONZE_EVOLVING_SQL),
    (W.users_target_reconcile, W.USERS_TARGET_RECONCILE_SQL),
    (W.users_version_history, W.USERS_VERSION_HISTORY_SQL),
    (W.phone_validation, W.PHONE_VALIDATION_SQL),
    (W.contacts_dedup, W.CONTACTS_DEDUP_SQL),
    (W.land_contacts_raw, W.LAND_CONTACTS_RAW_SQL),
    (Q.bronze_freshness_report, Q.BRONZE_FRESHNESS_REPORT_SQL),
    (Q.bronze_source_reconcile, Q.BRONZE_SOURCE_RECONCILE_SQL),
    (Q.missed_change_audit, Q.MISSED_CHANGE_AUDIT_SQL),
    (Q.source_null_profile, Q.SOURCE_NULL_PROFILE_SQL),
    (Q.key_integrity_check, Q.KEY_INTEGRITY_CHECK_SQL),
    (Q.silver_month_row_counts, Q.SILVER_MONTH_ROW_COUNTS_SQL),
])
def test_job_matches_sql(spark, sf, job, sql):
    assert_same(job(spark, sf), sf, sql)


def test_phone_reasons(spark):
    from pyspark.sql import functions as F

    # Phone numbers made up for the test.
    rows = [("012345678901",), ("12345678901",), ("0123 4567-8901",), (None,), ("012345678901\n",), ("0123456789012",)]
    df = spark.createDataFrame(rows, "phone string").select("phone", W.phone_reason(F.col("phone")).alias("r"))
    got = {r["phone"]: r["r"] for r in df.collect()}
    assert got == {"012345678901": None, "12345678901": "length", "0123 4567-8901": "formatting", None: "null",
                   "012345678901\n": "formatting", "0123456789012": "length"}


def test_contact_normalization(spark):
    # Names and phones made up for the test.
    rows = [("  José  ", "Da   Silva", "(01) 2345-6789"), ("josé", "da silva ", "01 2345 6789"),
            ("", None, "---")]
    got = sorted((tuple(r) for r in W.dedup_contacts(spark.createDataFrame(rows, "name string, surname string, phone string"))
                  .collect()), key=repr)
    assert got == sorted([(None, None, None, 1), ("josé", "da silva", "0123456789", 2)], key=repr)


def test_missed_schedule_edges(spark):
    import datetime as dt

    ts = [dt.datetime(2024, 3, 31, 2, 0, tzinfo=dt.timezone.utc),            # on a run: read
          dt.datetime(2024, 3, 31, 2, 0, 0, 1, tzinfo=dt.timezone.utc),      # just after an even hour: missed
          dt.datetime(2024, 3, 31, 3, 0, tzinfo=dt.timezone.utc),            # the odd hour itself: missed
          dt.datetime(2024, 3, 31, 3, 0, 0, 1, tzinfo=dt.timezone.utc),      # read by the 04:00 run
          dt.datetime(2024, 4, 1, 0, 30, tzinfo=dt.timezone.utc),            # after as_of: not reported
          None]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(ts)], "id bigint, data_ref timestamp")
    got = sorted(r["id"] for r in Q.missed_by_schedule(df, Q.AS_OF).collect())
    assert got == [1, 2]


def test_second_history_run_changes_nothing(spark):
    # Users made up for the test.
    users = "id long, name string, surname string, phone string, updated_at timestamp"
    source = spark.createDataFrame([(1, "a", None, "1", None), (2, "b ", "x", "2", None), (None, "n", "x", "3", None)], users)
    target = spark.createDataFrame([(1, "a", None, "1", None), (2, "b", "x", "2", None), (4, "d", "x", "4", None)], users)
    first = W.user_versions(source, target.withColumn("integrated_at", W.audit_timestamp(W.AS_OF)), W.AS_OF)
    assert sorted((r.name, r.is_current) for r in first.collect()) == [
        ("a", True), ("b", False), ("b ", True), ("d", False), ("n", True)]
    current = first.where("is_current").withColumnRenamed("valid_from", "integrated_at")
    assert all(r.is_current for r in W.user_versions(source, current, W.AS_OF).collect())
    assert W.user_versions(source, current, W.AS_OF).count() == 3
