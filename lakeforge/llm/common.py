"""Helpers shared by the training-data operators: intermediate tables and connected components."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeforge.sources.files import saved

#: What separates words: the blank and the control characters from tab to carriage return.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

#: Links that a task contracts at a time.
CONTRACTED_ROWS = 500_000
#: Bits of the bitmap that tells which rows a join may need.
BITMAP_BITS = 1 << 26


def _contracted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace the links of each run of rows by links from every node to the smallest one joined to it there."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += batch.num_rows
        if rows >= CONTRACTED_ROWS:
            yield _stars(held)
            held, rows = [], 0
    if held:
        yield _stars(held)


def _stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    root: dict[int, int] = {}

    def find(node: int) -> int:
        while (above := root.setdefault(node, node)) != node:
            root[node] = root[above]
            node = above
        return node

    for batch in batches:
        for high, low in zip(*(column.to_pylist() for column in batch.columns)):
            one, other = find(high), find(low)
            root[max(one, other)] = min(one, other)
    ends = [(node, find(node)) for node in list(root)]
    ends = [(node, top) for node, top in ends if node != top]
    return pa.RecordBatch.from_arrays([pa.array([e[k] for e in ends], pa.int64()) for k in (0, 1)], ["high", "low"])


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from each node: ``(node, component)``, without nodes that have no edge.

    ``edges`` has long columns ``a`` and ``b``; rows with a null end are ignored. Tasks first contract the links
    they happen to hold. Then each round points all neighbours of a node at the smallest of them, first the larger
    neighbours and then the smaller ones, until every node points at the end of its chain. The number of rounds is
    logarithmic, and no task ever needs all neighbours of a node.
    """
    ends = "high long, low long"
    links = saved(edges.where("a <> b").select("a", "b").mapInArrow(_contracted, ends).distinct())
    while True:
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(links.select("low", "high"))
        nodes = both.groupBy("node").agg(F.min("other").alias("least"), F.max("other").alias("most"),
                                         F.count_if(F.col("other") < F.col("node")).alias("lower"))
        if nodes.where("lower > 1 OR (lower = 1 AND most > node)").isEmpty():
            return nodes.select("node", F.least("node", "least").alias("component"))
        lowest = nodes.select("node", F.least("node", "least").alias("lowest"))
        larger = (both.where("other > node").join(lowest, "node")
                  .select(F.col("other").alias("high"), F.col("lowest").alias("low")))
        lowest = larger.groupBy("high").agg(F.min("low").alias("lowest"))
        smaller = larger.join(lowest, "high").select(F.col("low").alias("high"), F.col("lowest").alias("low"))
        links = saved(smaller.where("high <> low").union(lowest).mapInArrow(_contracted, ends).distinct())


def marked(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """``row`` (all columns of ``df``) and ``listed``: false only where ``column`` is surely not in the one column of ``ids``.

    A bitmap of id hashes answers, so wide rows that a join would drop need no shuffle. Its size is fixed: at most
    8 MB go to each executor however many ids there are. Beyond some ten million ids more rows are marked than need be.
    """
    place = lambda name: F.pmod(F.xxhash64(F.col(name).cast("long")), F.lit(BITMAP_BITS)) + 1
    bitmaps = ids.select(place(ids.columns[0]).alias("place")).groupBy(
        F.bitmap_bucket_number("place").alias("bitmap_number")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("place")).alias("bitmap"))
    bit = F.bitmap_bit_position("place")
    octet = F.conv(F.hex(F.substring("bitmap", (bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    packed = df.select(F.struct("*").alias("row"), place(column).alias("place"))
    found = packed.join(F.broadcast(bitmaps), F.bitmap_bucket_number("place") == F.col("bitmap_number"), "left")
    return found.select("row", F.coalesce(F.getbit(octet, (bit % 8).cast("int")) == 1, F.lit(False)).alias("listed"))


def rows_without(df: DataFrame, column: str, ids: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``column`` is not in ``ids``, null included; only doubtful ones are shuffled."""
    found = marked(df, column, ids)
    doubtful = found.where("listed").select("row.*").join(ids, column, "left_anti").select(df.columns)
    return found.where("not listed").select("row.*").union(doubtful)
