import os

import pandas as pd
import pytest
from tests.support import  norm_rows, spark_rows


def _replay_hourly(source: pd.DataFrame, requests: pd.DataFrame) -> list[tuple]:
    """Apply requests hour by hour, row by row in plain pandas."""
    table = source.copy()
    reqs = requests.drop_duplicates("req_id").copy()
    reqs["hour"] = reqs["requested_at"].dt.floor("h")
    for _, batch in reqs.sort_values("hour").groupby("hour", sort=True):
        counts = table["id"].value_counts()
        batch = batch.assign(matches=batch["probe_id"].map(counts).fillna(0))
        upd = batch[batch["matches"] == 1].sort_values(["requested_at", "req_id"])
        for _, r in upd.iterrows():
            m = table["id"] == r["probe_id"]
            table.loc[m, ["col1", "col2", "data_ref"]] = [r["col1"], r["col2"], r["requested_at"]]
        ins = batch[batch["matches"] != 1].sort_values(["requested_at", "req_id"])
        start = int(table["id"].max())
        new = pd.DataFrame({"id": range(start + 1, start + 1 + len(ins)), "col1": ins["col1"].values,
                            "col2": ins["col2"].values, "data_ref": ins["requested_at"].values})
        table = pd.concat([table, new], ignore_index=True)
    return norm_rows([tuple(None if pd.isna(v) else (v.to_pydatetime() if isinstance(v, pd.Timestamp) else v)
                            for v in row) for row in table[["id", "col1", "col2", "data_ref"]].itertuples(index=False)])


def test_known_letters(spark):
    from lakeforge.functions.columns import random_letters

    (row,) = spark.range(7, 8).select(random_letters("id", 1, 20, 42).alias("s")).collect()
    assert row["s"] == "MJRGNQSGMJHSDBSMITSF"


def test_numbering_a_small_batch_leaves_few_tasks(spark):
    from lakeforge.operators.changes import dense_sequence

    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        numbered = dense_sequence(spark.range(0, 400, 1, 8), ["id"], "n", 11)
        assert spark_rows(numbered) == spark_rows(spark.range(400).selectExpr("id", "id + 11 AS n"))
        assert numbered.rdd.getNumPartitions() <= 16
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_empty_batch_counts_zero(spark):
    from lakeforge.operators.changes import change_counts, classify_changes

    empty = spark.createDataFrame([], "req_id bigint, probe_id bigint, col1 string, col2 string, requested_at timestamp")
    target = spark.createDataFrame([(1, "a")], "id bigint, col1 string")
    (row,) = change_counts(classify_changes(empty, target)).collect()
    assert tuple(row) == (0, 0, 0)


def test_classification_counts_repeats(spark):
    from lakeforge.operators.changes import classify_changes

    target = spark.createDataFrame([(1,), (2,), (2,)], "id bigint")
    reqs = spark.createDataFrame([(10, 1), (11, 2), (12, 3)], "req_id bigint, probe_id bigint")
    got = {r["req_id"]: (r["matches"], r["action"]) for r in classify_changes(reqs, target).collect()}
    assert got == {10: (1, "update"), 11: (2, "insert"), 12: (0, "insert")}
