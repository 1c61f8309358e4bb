import datetime as dt

from lakeforge.plans.bronze import AS_OF
from lakeforge.plans.merge_on_read import MERGE_ON_READ_BRONZE_SQL, load_deltas, merge_on_read_bronze
from lakeforge.sources.files import read_input
from tests.support import assert_same, spark_rows


def test_job_matches_sql(spark, sf):
    assert_same(merge_on_read_bronze(spark, sf), sf, MERGE_ON_READ_BRONZE_SQL)


def test_compaction_and_repeated_runs_change_nothing(spark, sf, tmp_path):
    base, source = read_input(spark, sf, "bronze_batch"), read_input(spark, sf, "batch_source")
    runs = [AS_OF - dt.timedelta(hours=k) for k in range(3)]
    load = lambda name, every: spark_rows(load_deltas(base, source, str(tmp_path / name), runs, compact_every=every))
    assert load("a", 100) == load("b", 2) == load("b", 2)


def test_readers_do_not_shuffle_the_base(spark, sf, tmp_path):
    base, source = read_input(spark, sf, "bronze_batch"), read_input(spark, sf, "batch_source")
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    for threshold in ("-1", "10MB"):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        try:
            rows = load_deltas(base, source, str(tmp_path / threshold), [AS_OF])
            plan = rows._jdf.queryExecution().executedPlan().toString()
        finally:
            spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
        lines = plan.split("\n")
        (scan,) = [k for k, line in enumerate(lines) if "bronze_base_" in line]
        depth = lambda line: len(line) - len(line.lstrip(" :+-"))
        above, at = [], depth(lines[scan])
        for line in reversed(lines[:scan]):
            if depth(line) < at:
                above.append(line)
                at = depth(line)
        assert any("Join" in line for line in above) and not any("Exchange" in line for line in above), plan
