"""Change requests against a keyed table: classification, application and fresh sequence keys.

A request probes a key. It is an update when exactly one target row has that key, otherwise an insert
(no row, or several). Updates set the payload and the change time of the matched row; inserts become new
rows under keys that continue above the table's largest key, in request order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeforge.sources.files import saved


def distinct_requests(requests: DataFrame, key: str = "req_id") -> DataFrame:
    """Requests with retried copies counted once (a retry repeats the whole row)."""
    return requests.dropDuplicates([key])


def key_matches(target: DataFrame, probes: DataFrame, key: str = "id", probe: str = "probe_id") -> DataFrame:
    """``(probe, matches)`` for each distinct probed key: the number of target rows with that key.

    Only target rows whose key is probed are counted. The distinct probes come out of a shuffle, so
    adaptive execution measures them and, when they fit under the broadcast threshold, broadcasts them
    to filter the target scan; the target is then never shuffled in full. Larger probe sets get a
    shuffle join.
    """
    keys = probes.select(F.col(probe).alias(key)).distinct()
    hits = target.select(key).join(keys, key, "left_semi").groupBy(key).agg(F.count(F.lit(1)).alias("matches"))
    return hits.withColumnRenamed(key, probe)


def classify_changes(requests: DataFrame, target: DataFrame, key: str = "id", probe: str = "probe_id") -> DataFrame:
    """Add ``matches`` (target rows with key = probe) and ``action`` (update when exactly one, else insert)."""
    counts = key_matches(target, requests, key, probe)
    out = requests.join(counts, probe, "left").withColumn("matches", F.coalesce("matches", F.lit(0)).cast("bigint"))
    return out.withColumn("action", F.when(F.col("matches") == 1, "update").otherwise("insert"))


def change_counts(classified: DataFrame) -> DataFrame:
    """One row: requests, updates and inserts (zeros for an empty batch)."""
    return classified.agg(F.count(F.lit(1)).alias("requests"),
                          F.count_if(F.col("action") == "update").alias("updates"),
                          F.count_if(F.col("action") == "insert").alias("inserts"))


def dense_sequence(df: DataFrame, order_by: Sequence[Column | str], out: str, start: int | Column = 1) -> DataFrame:
    """Number rows ``start, start + 1, ...`` in ``order_by`` order (which must be a total order).

    The rows are range-partitioned and sorted; inside each sorted partition
    ``monotonically_increasing_id`` gives (partition, position). The row count of every partition, one
    row per partition, is turned into a running offset that is broadcast back, so no single task ever
    sees all rows.
    """
    first = F.lit(start) if not isinstance(start, Column) else start
    ordered = df.orderBy(*order_by).withColumn("__mid", F.monotonically_increasing_id())
    ordered = ordered.withColumns({"__part": F.shiftright("__mid", 33),
                                   "__pos": F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))})
    ordered = saved(ordered)
    sizes = ordered.groupBy("__part").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("__part", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__before"))
    return (ordered.join(F.broadcast(offsets), "__part")
            .withColumn(out, (first + F.col("__before") + F.col("__pos")).cast("bigint"))
            .drop("__mid", "__part", "__pos", "__before"))


def requests_to_rows(classified: DataFrame, max_key: int, key: str = "id", probe: str = "probe_id",
                     payload: Sequence[str] = ("col1", "col2"), changed_at: str = "requested_at",
                     time_col: str = "data_ref", order: Sequence[str] = ("requested_at", "req_id")) -> DataFrame:
    """Rows to merge into the target: one per updated key (the request with the greatest ``order``
    wins) and one per insert, keyed ``max_key + 1, max_key + 2, ...`` in ``order``."""
    payload = list(payload)
    order = list(order)
    updates = classified.where(F.col("action") == "update")
    packed = F.struct(*[F.col(c) for c in order], *[F.col(c) for c in payload], F.col(changed_at).alias("__t"))
    winners = (updates.groupBy(probe).agg(F.max(packed).alias("w"))
               .select(F.col(probe).alias(key), *[F.col(f"w.{c}").alias(c) for c in payload],
                       F.col("w.__t").alias(time_col)))
    numbered = dense_sequence(classified.where(F.col("action") == "insert"), order, "__seq", max_key + 1)
    inserted = numbered.select(F.col("__seq").alias(key), *payload, F.col(changed_at).alias(time_col))
    return winners.unionByName(inserted)
