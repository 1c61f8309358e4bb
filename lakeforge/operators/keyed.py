"""Per-key selections that stay safe when one key holds a large share of the rows.

``latest_per_key`` is an aggregation (``max`` of a struct led by the ordering columns), so Spark combines
rows map-side before the shuffle and a hot key never gathers its rows in one task. ``previous_in_key``
and ``running_max_in_key`` compute window-style values over a key's rows in order without
partitioning a window by the key alone: rows are cut into (key, order-range) segments, each segment is
processed on its own, and segment boundaries are stitched with a small per-segment summary.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[str], columns: Sequence[str] | None = None,
                   prefix: str = "") -> DataFrame:
    """One row per key: the row with the greatest ``order_by`` tuple (null keys form one group)."""
    keys = list(keys)
    order_by = list(order_by)
    columns = [c for c in (columns if columns is not None else df.columns) if c not in keys and c not in order_by]
    packed = F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order_by)],
                      *[F.col(c).alias(f"v_{c}") for c in columns])
    agg = df.groupBy(*keys).agg(F.max(packed).alias("__latest"))
    return agg.select(*keys, *[F.col(f"__latest.o{i}").alias(prefix + c) for i, c in enumerate(order_by)],
                      *[F.col(f"__latest.v_{c}").alias(prefix + c) for c in columns])


def _segment(order_col: str, width: int) -> Column:
    return F.floor(F.col(order_col) / F.lit(width))


def _join_summary(df: DataFrame, summary: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Left join in which null keys are equal, as they are in windows and groupings."""
    renamed = summary.withColumnsRenamed({k: f"__of_{k}" for k in keys})
    same = [df[k].eqNullSafe(renamed[f"__of_{k}"]) for k in keys]
    return df.join(renamed, same, "left").drop(*[f"__of_{k}" for k in keys])


def previous_in_key(df: DataFrame, keys: Sequence[str], order_col: str, columns: Sequence[str],
                    segment_width: int = 1 << 16, prefix: str = "prev_") -> DataFrame:
    """Add ``prefix + c``: the value of ``c`` on the previous row of the same key in ``order_col`` order.

    ``order_col`` must be a long, unique within a key (an offset). The window runs per (key, segment of
    ``segment_width`` consecutive order values), so a hot key is spread over many tasks; the first row
    of a segment takes the last row of the key's closest earlier segment through a summary join.
    """
    keys = list(keys)
    seg = "__seg"
    d = df.withColumn(seg, _segment(order_col, segment_width))
    w = Window.partitionBy(*keys, seg).orderBy(order_col)
    for c in columns:
        d = d.withColumn(prefix + c, F.lag(c).over(w))
    d = d.withColumn("__first", F.row_number().over(w) == 1)
    last = latest_per_key(d.select(*keys, seg, order_col, *columns), keys + [seg], [order_col], columns)
    # Previous non-empty segment of the same key: a window over the summary (one row per segment).
    ws = Window.partitionBy(*keys).orderBy(seg)
    carry = last.select(*keys, F.col(seg), *[F.lag(c).over(ws).alias(f"__carry_{c}") for c in columns])
    d = _join_summary(d, carry, keys + [seg])
    for c in columns:
        d = d.withColumn(prefix + c, F.when(F.col("__first"), F.col(f"__carry_{c}")).otherwise(F.col(prefix + c)))
    return d.drop(seg, "__first", *[f"__carry_{c}" for c in columns])


def running_max_in_key(df: DataFrame, keys: Sequence[str], order_col: str, column: str, out: str,
                       segment_width: int = 1 << 16) -> DataFrame:
    """Add ``out``: the greatest ``column`` over earlier rows (by ``order_col``) of the same key, null if none.

    Segmented like :func:`previous_in_key`: a running max inside each (key, segment) plus the max of all
    earlier segments of the key taken from a per-segment summary.
    """
    keys = list(keys)
    seg = "__seg"
    d = df.withColumn(seg, _segment(order_col, segment_width))
    w = Window.partitionBy(*keys, seg).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    d = d.withColumn("__in_seg", F.max(column).over(w))
    summary = d.groupBy(*keys, seg).agg(F.max(column).alias("__seg_max"))
    ws = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    # Most keys lie in one segment and have nothing to hand on.
    summary = summary.select(*keys, seg, F.max("__seg_max").over(ws).alias("__before")).where("__before is not null")
    d = _join_summary(d, summary, keys + [seg])
    return d.withColumn(out, F.greatest(F.col("__in_seg"), F.col("__before"))).drop(seg, "__in_seg", "__before")


def running_count_in_key(df: DataFrame, keys: Sequence[str], order_col: str, out: str,
                         segment_width: int = 1 << 16) -> DataFrame:
    """Add ``out``: 1-based position of each row within its key in ``order_col`` order (a skew-safe
    ``row_number``): the position inside the (key, segment) plus the row count of earlier segments."""
    keys = list(keys)
    seg = "__seg"
    d = df.withColumn(seg, _segment(order_col, segment_width))
    w = Window.partitionBy(*keys, seg).orderBy(order_col)
    d = d.withColumn("__pos", F.row_number().over(w))
    summary = d.groupBy(*keys, seg).agg(F.count(F.lit(1)).alias("__n"))
    ws = Window.partitionBy(*keys).orderBy(seg).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(*keys, seg, F.coalesce(F.sum("__n").over(ws), F.lit(0)).alias("__before"))
    d = _join_summary(d, summary, keys + [seg])
    return d.withColumn(out, (F.col("__pos") + F.col("__before")).cast("int")).drop(seg, "__pos", "__before")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int, out: str = "rank",
                    spread_by: str | None = None, spread: int = 64) -> DataFrame:
    """The first ``k`` rows per group by ``order``, numbered 1..k in column ``out``.

    With ``spread_by`` the selection runs in two stages: first per (group, hash of ``spread_by`` mod
    ``spread``), then over at most ``spread * k`` survivors per group, so a group with many rows is never
    sorted in a single task.
    """
    groups = list(groups)
    d = df
    if spread_by is not None:
        d = d.withColumn("__spread", F.pmod(F.xxhash64(spread_by), F.lit(spread)))
        w1 = Window.partitionBy(*groups, "__spread").orderBy(*order)
        d = d.withColumn("__r1", F.row_number().over(w1)).where(F.col("__r1") <= k).drop("__r1", "__spread")
    w = Window.partitionBy(*groups).orderBy(*order)
    return d.withColumn(out, F.row_number().over(w)).where(F.col(out) <= k)
