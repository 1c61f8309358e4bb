"""Users synced to a warehouse, contact lists landed and cleaned.

The warehouse tables here are lake tables; in production the staging write goes through any Spark
connector (``write_staging`` takes a format and options) and the merge runs the same way against the
target's data.
"""

from __future__ import annotations

import datetime as dt

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge import session
from lakeforge.operators.filters import filter_lookback
from lakeforge.operators.merge import merge_into
from lakeforge.sources.files import read_input, write_parquet
from lakeforge.sources.lake import Lake, LakeTable
from lakeforge.functions.columns import audit_timestamp

UTC = dt.timezone.utc
AS_OF = dt.datetime(2024, 4, 1, tzinfo=UTC)
USER_COLUMNS = ["id", "name", "surname", "phone", "updated_at"]
STAGED_COLUMNS = USER_COLUMNS + ["integrated_at"]
# A valid phone: exactly 12 ASCII digits starting with 0 (\A and \z anchor the whole text).
VALID_PHONE = r"\A0[0-9]{11}\z"


def changed_users(users: DataFrame, as_of: dt.datetime, lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Users changed strictly after ``as_of - lookback`` (no upper bound, nulls out), stamped ``as_of``."""
    return (filter_lookback(users.select(*USER_COLUMNS), "updated_at", lookback, as_of)
            .withColumn("integrated_at", audit_timestamp(as_of)))


def write_staging(df: DataFrame, format: str, options: dict, mode: str = "overwrite") -> None:
    """Replace a warehouse staging table through a named connector (e.g. a warehouse format or jdbc)."""
    df.write.format(format).options(**options).mode(mode).save()


def sync_warehouse(users: DataFrame, staging: LakeTable, target: LakeTable, as_of: dt.datetime,
                   lookback: dt.timedelta = dt.timedelta(days=1)) -> DataFrame:
    """Stage the users changed in the window, then merge them into ``target`` by id.

    Matched rows take name, surname, phone, updated_at and integrated_at from the staged row (nulls
    included); new ids are inserted with all columns. The merge runs synchronously and any failure
    raises. Returns the merged target read back.
    """
    staged = changed_users(users, as_of, lookback)
    staging.overwrite(staged, committed_at=as_of)
    merge_into(target, staging.read(), update_cols=["name", "surname", "phone", "updated_at", "integrated_at"],
               insert_cols=STAGED_COLUMNS, committed_at=as_of)
    return target.read()


def reconcile_users(source: DataFrame, target: DataFrame, columns=("name", "surname", "phone", "updated_at")) -> DataFrame:
    """Ids missing on either side or differing in ``columns`` (byte-exact, two nulls equal), with the
    sorted names of the differing columns.

    Both sides are tagged, unioned and aggregated once per id (each side's values packed in a struct), so
    the plan is one map-side-combined aggregation instead of a join.
    """
    cols = list(columns)
    packed = F.struct(*[F.col(c) for c in cols])
    tagged = (source.select("id", packed.alias("v"), F.lit(True).alias("is_s"))
              .unionByName(target.select("id", packed.alias("v"), F.lit(False).alias("is_s"))))
    per_id = tagged.groupBy("id").agg(F.max(F.when(F.col("is_s"), F.col("v"))).alias("s"),
                                      F.max(F.when(~F.col("is_s"), F.col("v"))).alias("t"),
                                      F.count_if(F.col("is_s")).alias("n_s"), F.count_if(~F.col("is_s")).alias("n_t"))
    diffs = F.array(*[F.when(~F.col(f"s.{c}").eqNullSafe(F.col(f"t.{c}")), F.lit(c)) for c in cols])
    differing = F.array_sort(F.filter(diffs, lambda x: x.isNotNull()))
    status = (F.when(F.col("n_t") == 0, "missing_in_target").when(F.col("n_s") == 0, "missing_in_source")
              .when(F.size(differing) > 0, "differs"))
    empty = F.array().cast("array<string>")
    both = (F.col("n_s") > 0) & (F.col("n_t") > 0)
    return (per_id.select("id", status.alias("status"), F.when(both, differing).otherwise(empty).alias("differing"))
            .where(F.col("status").isNotNull()))


def user_versions(source: DataFrame, versions: DataFrame, as_of: dt.datetime) -> DataFrame:
    """Dated versions of every user after comparing the open ``versions`` with the users as they are now.

    Each open version starts at its ``integrated_at``. It stays open while the source holds the same row (id and all
    values, nulls equal), else it ends at ``as_of``. Source rows without an open version start one at ``as_of``.
    A null id is compared like any other, so a second run changes nothing.
    """
    now = F.lit(as_of).cast("timestamp")

    def with_match(rows: DataFrame, others: DataFrame) -> DataFrame:
        known = others.select(*[F.col(c).alias(f"other_{c}") for c in USER_COLUMNS]).distinct().withColumn("known", F.lit(True))
        same = [F.col(c).eqNullSafe(F.col(f"other_{c}")) for c in USER_COLUMNS]
        return rows.join(known, same, "left").withColumn("known", F.coalesce("known", F.lit(False)))

    held = with_match(versions, source).select(
        *USER_COLUMNS, F.col("integrated_at").alias("valid_from"), F.when(~F.col("known"), now).alias("valid_to"),
        F.col("known").alias("is_current"))
    opened = with_match(source, versions).where(~F.col("known")).select(
        *USER_COLUMNS, now.alias("valid_from"), F.lit(None).cast("timestamp").alias("valid_to"), F.lit(True).alias("is_current"))
    return held.unionByName(opened)


def phone_reason(phone: Column) -> Column:
    """Why a phone is invalid: ``null``, ``formatting`` (its digits alone are valid) or ``length``; null
    for a valid phone."""
    digits = F.regexp_replace(phone, "[^0-9]", "")
    return (F.when(phone.isNull(), "null").when(phone.rlike(VALID_PHONE), None)
            .when(digits.rlike(VALID_PHONE), "formatting").otherwise("length"))


def split_phones(users: DataFrame, clean: LakeTable, quarantine: LakeTable, as_of: dt.datetime | None = None) -> DataFrame:
    """Write users with a valid phone to ``clean`` and the others, with a reason, to ``quarantine``;
    returns the quarantine read back."""
    checked = users.withColumn("reason", phone_reason(F.col("phone")))
    clean.overwrite(checked.where(F.col("reason").isNull()).drop("reason"), committed_at=as_of)
    quarantine.overwrite(checked.where(F.col("reason").isNotNull()).select("id", "phone", "reason"), committed_at=as_of)
    return quarantine.read()


def _nfc_batch(text: pd.Series) -> pd.Series:
    import unicodedata

    return text.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def nfc(col: Column) -> Column:
    """Unicode NFC as a Pandas UDF over Arrow batches (Spark has no built-in normalization)."""
    return F.pandas_udf(_nfc_batch, "string")(col)


def normalize_name(col: Column) -> Column:
    """NFC, trimmed, inner whitespace runs collapsed to one space, lower case; empty becomes null."""
    s = F.lower(F.regexp_replace(F.regexp_replace(nfc(col), r"^\s+|\s+$", ""), r"\s+", " "))
    return F.when(s != "", s)


def normalize_phone(col: Column) -> Column:
    """Only the ASCII digits of a phone; empty becomes null."""
    s = F.regexp_replace(col, "[^0-9]", "")
    return F.when(s != "", s)


def dedup_contacts(contacts: DataFrame) -> DataFrame:
    """Groups of contact rows that are the same person after normalization, with their row count."""
    norm = contacts.select(normalize_name(F.col("name")).alias("name_norm"),
                           normalize_name(F.col("surname")).alias("surname_norm"),
                           normalize_phone(F.col("phone")).alias("phone_norm"))
    return norm.groupBy("name_norm", "surname_norm", "phone_norm").agg(F.count(F.lit(1)).alias("copies"))


# -- jobs over an input folder -----------------------------------------------------------------------------

def users_changed_last_day(spark: SparkSession, folder: str) -> DataFrame:
    """Users changed in the last day, stamped with the load time."""
    session.prepare(spark)
    return changed_users(read_input(spark, folder, "user_source"), AS_OF)


def stage_users_updates(spark: SparkSession, folder: str) -> DataFrame:
    """Replace the staging table with the users changed in the last day; returns it read back."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "stage_users_updates")
    staging = lake.table("warehouse/USUARIOS_STAGE")
    staging.overwrite(changed_users(read_input(spark, folder, "user_source"), AS_OF), committed_at=AS_OF)
    return staging.read()


def _user_target(spark: SparkSession, folder: str, lake: Lake, columns: list[str]) -> LakeTable:
    target = lake.table("warehouse/USUARIOS", key="id")
    target.overwrite(read_input(spark, folder, "user_target").select(*columns), committed_at=AS_OF - dt.timedelta(days=1))
    return target


def sync_users_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Stage the last day's users and merge them into the warehouse users table."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "sync_users_warehouse")
    target = _user_target(spark, folder, lake, STAGED_COLUMNS)
    return sync_warehouse(read_input(spark, folder, "user_source"), lake.table("warehouse/USUARIOS_STAGE"),
                          target, AS_OF)


def merge_users_bronze_evolving(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the last day's users into a bronze users table with an older schema (id, name, surname,
    updated_at); phone and integrated_at are added by schema evolution."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "merge_users_bronze_evolving")
    target = _user_target(spark, folder, lake, ["id", "name", "surname", "updated_at"])
    merge_into(target, changed_users(read_input(spark, folder, "user_source"), AS_OF), evolve=True, committed_at=AS_OF)
    return target.read()


def users_target_reconcile(spark: SparkSession, folder: str) -> DataFrame:
    """Ids missing from or differing between the source users and the warehouse copy."""
    session.prepare(spark)
    return reconcile_users(read_input(spark, folder, "user_source"), read_input(spark, folder, "user_target"))


def users_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """History of the warehouse users as dated versions, which a merge would overwrite, written as a table."""
    session.prepare(spark)
    history = Lake.for_run(spark, "users_version_history").table("users/history")
    history.overwrite(user_versions(read_input(spark, folder, "user_source"), read_input(spark, folder, "user_target"), AS_OF),
                      committed_at=AS_OF)
    return history.read()


def phone_validation(spark: SparkSession, folder: str) -> DataFrame:
    """Users whose phone is not twelve digits with a leading zero, with the reason (quarantine table)."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "phone_validation")
    return split_phones(read_input(spark, folder, "user_source").select(*USER_COLUMNS), lake.table("users/clean"),
                        lake.table("users/quarantine"), AS_OF)


def contacts_dedup(spark: SparkSession, folder: str) -> DataFrame:
    """Contact rows grouped by normalized name, surname and phone."""
    session.prepare(spark)
    return dedup_contacts(read_input(spark, folder, "contact_roster"))


def land_contacts_raw(spark: SparkSession, folder: str) -> DataFrame:
    """The contact list landed unchanged as a Parquet folder (overwritten) and read back."""
    session.prepare(spark)
    lake = Lake.for_run(spark, "land_contacts_raw")
    path = lake.path("raw/SPARKUSERS")
    write_parquet(read_input(spark, folder, "contact_roster"), path)
    return spark.read.parquet(path)


# -- what the jobs return, stated in SQL over the input tables (used by the tests) -----------------------

USERS_CHANGED_LAST_DAY_SQL = """
SELECT id, name, surname, phone, updated_at, TIMESTAMPTZ '2024-04-01 00:00:00+00' AS integrated_at
FROM user_source WHERE updated_at > TIMESTAMPTZ '2024-03-31 00:00:00+00'
"""

STAGE_USERS_UPDATES_SQL = USERS_CHANGED_LAST_DAY_SQL

SYNC_USERS_WAREHOUSE_SQL = """
WITH s AS (""" + USERS_CHANGED_LAST_DAY_SQL + """)
SELECT s.* FROM s
UNION ALL
SELECT t.id, t.name, t.surname, t.phone, t.updated_at, t.integrated_at FROM user_target t
WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id = t.id)
"""

MERGE_USERS_BRONZE_EVOLVING_SQL = """
WITH s AS (""" + USERS_CHANGED_LAST_DAY_SQL + """)
SELECT s.id, s.name, s.surname, s.updated_at, s.phone, s.integrated_at FROM s
UNION ALL
SELECT t.id, t.name, t.surname, t.updated_at, NULL::VARCHAR AS phone, NULL::TIMESTAMPTZ AS integrated_at
FROM user_target t WHERE NOT EXISTS (SELECT 1 FROM s WHERE s.id = t.id)
"""

USERS_TARGET_RECONCILE_SQL = """
SELECT coalesce(s.id, t.id) AS id,
       CASE WHEN t.id IS NULL THEN 'missing_in_target' WHEN s.id IS NULL THEN 'missing_in_source' ELSE 'differs' END
         AS status,
       CASE WHEN s.id IS NULL OR t.id IS NULL THEN []::VARCHAR[] ELSE list_filter([
         CASE WHEN s.name IS DISTINCT FROM t.name THEN 'name' END,
         CASE WHEN s.phone IS DISTINCT FROM t.phone THEN 'phone' END,
         CASE WHEN s.surname IS DISTINCT FROM t.surname THEN 'surname' END,
         CASE WHEN s.updated_at IS DISTINCT FROM t.updated_at THEN 'updated_at' END], lambda x: x IS NOT NULL) END
         AS differing
FROM user_source s FULL OUTER JOIN user_target t ON s.id = t.id
WHERE s.id IS NULL OR t.id IS NULL OR s.name IS DISTINCT FROM t.name OR s.surname IS DISTINCT FROM t.surname
   OR s.phone IS DISTINCT FROM t.phone OR s.updated_at IS DISTINCT FROM t.updated_at
"""

USERS_VERSION_HISTORY_SQL = """
WITH s AS (SELECT id, name, surname, phone, updated_at FROM user_source),
     t AS (SELECT id, name, surname, phone, updated_at FROM user_target),
     closed AS (SELECT * FROM t EXCEPT SELECT * FROM s), opened AS (SELECT * FROM s EXCEPT SELECT * FROM t)
SELECT u.id, u.name, u.surname, u.phone, u.updated_at, u.integrated_at AS valid_from,
       CASE WHEN c.gone THEN TIMESTAMPTZ '2024-04-01 00:00:00+00' END AS valid_to, c.gone IS NULL AS is_current
FROM user_target u LEFT JOIN (SELECT *, true AS gone FROM closed) c
  ON (u.id, u.name, u.surname, u.phone, u.updated_at) IS NOT DISTINCT FROM (c.id, c.name, c.surname, c.phone, c.updated_at)
UNION ALL
SELECT *, TIMESTAMPTZ '2024-04-01 00:00:00+00', NULL, true FROM opened
"""

PHONE_VALIDATION_SQL = """
SELECT id, phone,
       CASE WHEN phone IS NULL THEN 'null'
            WHEN regexp_full_match(regexp_replace(phone, '[^0-9]', '', 'g'), '0[0-9]{11}') THEN 'formatting'
            ELSE 'length' END AS reason
FROM user_source WHERE phone IS NULL OR NOT regexp_full_match(phone, '0[0-9]{11}')
"""

LAND_CONTACTS_RAW_SQL = "SELECT name, surname, phone FROM contact_roster"

_NORMALIZED_NAME = ("nullif(lower(regexp_replace(regexp_replace(nfc_normalize({c}), '^\\s+|\\s+$', '', 'g'), "
                    "'\\s+', ' ', 'g')), '')")

CONTACTS_DEDUP_SQL = """
WITH n AS (
  SELECT {name} AS name_norm, {surname} AS surname_norm,
         nullif(regexp_replace(phone, '[^0-9]', '', 'g'), '') AS phone_norm
  FROM contact_roster)
SELECT name_norm, surname_norm, phone_norm, count(*) AS copies FROM n GROUP BY ALL
""".format(name=_NORMALIZED_NAME.format(c="name"), surname=_NORMALIZED_NAME.format(c="surname"))
