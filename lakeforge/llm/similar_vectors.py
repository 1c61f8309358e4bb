"""Near-duplicate embeddings: an exact range join of unit vectors over cells around pivots."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import connected_components, saved
from lakeforge.sources import read_input

MIN_COSINE = 0.98
#: Pivots over all labels together. Any set gives the same links; more make smaller cells.
PIVOTS = 256
#: Vectors of a cell that a task compares with as many others. Larger cells are split into blocks of about this size.
CELL_ROWS = 20_000
_SLACK = 1e-7


def unit(vector: list | None) -> np.ndarray | None:
    """The vector at length 1 in double precision; None where it is null, zero or holds nulls or non-finite values."""
    if not vector or None in vector:
        return None
    values = np.array(vector, np.float64)
    largest = np.abs(values).max()
    if not np.isfinite(largest) or largest == 0:
        return None
    values /= largest
    return values / np.linalg.norm(values) + 0.0


def _prepared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        units = [unit(v) for v in batch.column("vector").to_pylist()]
        yield pa.RecordBatch.from_arrays(
            [batch.column("vec_id"),
             pa.array([None if label is None or u is None else f"{len(u)}:{label}" for label, u in
                       zip(batch.column("label").to_pylist(), units)], pa.string()),
             pa.array([None if u is None else xxhash.xxh3_128_digest(u.tobytes()) for u in units], pa.binary()),
             pa.array([None if u is None else u.tobytes() for u in units], pa.binary())],
            ["vec_id", "space", "digest", "vector"])


def cells_of(points: np.ndarray, pivots: np.ndarray, reach: float) -> tuple[np.ndarray, np.ndarray]:
    """The nearest pivot of each point, and whether the point may have links in each pivot's cell.

    The cell of pivot p holds what is nearer to p than to the point's own pivot h. By the triangle inequality no
    point within ``reach`` lies there if the point is further than that from the plane between p and h.
    """
    squares = np.maximum(2 - 2 * points @ pivots.T, 0)
    home = squares.argmin(axis=1)
    apart = np.sqrt(np.maximum(2 - 2 * pivots @ pivots.T, 0))[home]
    beyond = squares - squares[np.arange(len(points)), home][:, None]
    return home, beyond <= 2 * apart * reach + _SLACK


def cell_links(own: np.ndarray, points: np.ndarray, copies: np.ndarray, same: np.ndarray, cosine: float,
               block: int = 512) -> tuple[np.ndarray, list[tuple[int, int]]]:
    """For the vectors ``own`` the number of linked ones among ``points``, and links that join what all links join.

    ``copies`` says how many vectors each point stands for, ``same`` which point each own vector is (-1: none).
    """
    counts, edges, found = np.zeros(len(own), np.int64), [], same >= 0
    nodes = np.where(found, same, len(points) + np.arange(len(own)))
    group = np.arange(len(points) + len(own))
    for start in range(0, len(own), block):
        rows = slice(start, start + block)
        near = own[rows] @ points.T >= cosine
        near[found[rows].nonzero()[0], same[rows][found[rows]]] = True
        counts[rows] = near @ copies - found[rows]
        for row in np.flatnonzero(near.sum(axis=1) > found[rows]):
            others = np.flatnonzero(near[row])
            groups, first = np.unique(group[others], return_index=True)
            joined = group[nodes[start + row]]
            if (new := groups != joined).any():
                edges += [(start + int(row), int(others[k])) for k in first[new]]
                group[np.isin(group, groups)] = joined
    return counts, edges


def near_vectors(vectors: DataFrame, cosine: float = MIN_COSINE, id_col: str = "vec_id", vector_col: str = "embedding",
                 label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Returns one row per input row: ``vec_id``, ``n_links`` (other vectors linked directly), ``component_id``
    (smallest id reachable, its own included), ``kept`` (whether it has that id). Rows without a label or without
    a usable vector (null, zero, null or non-finite parts) link with nothing; vectors of different lengths don't
    either. Repeated rows count as further vectors.

    Equal vectors are folded first. The others go to the cell of their nearest pivot, and as visitors to every cell
    in which a vector could be near enough; each cell then finds the links of its own vectors by itself. A cell
    with too many vectors for one task is split into blocks, and every pair of blocks is a task.
    """
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).cast("string").alias("label"),
                          F.col(vector_col).alias("vector"))
    prepared = saved(rows.mapInArrow(_prepared, "vec_id long, space string, digest binary, vector binary"))
    points = saved(prepared.where("space is not null").groupBy("space", "digest").agg(
        F.min("vec_id").alias("first_id"), F.count("*").alias("copies"), F.any_value("vector").alias("vector")))
    pivots: dict[str, list[np.ndarray]] = {}
    for row in points.orderBy(F.xxhash64("digest"), "digest").limit(PIVOTS).select("space", "vector").collect():
        pivots.setdefault(row.space, []).append(np.frombuffer(row.vector))
    reach = float(np.sqrt(2 - 2 * cosine))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spaces = np.array(batch.column("space").to_pylist(), object)
            blobs = batch.column("vector").to_pylist()
            taken, cells, own = [], [], []
            for space in set(spaces):
                at = np.flatnonzero(spaces == space)
                if space in pivots:
                    home, near = cells_of(np.stack([np.frombuffer(blobs[i]) for i in at]), np.stack(pivots[space]), reach)
                else:
                    home, near = np.zeros(len(at), np.int64), np.ones((len(at), 1), bool)
                point, cell = np.nonzero(near)
                taken.append(at[point])
                cells.append(cell)
                own.append(cell == home[point])
            if taken:
                chosen = batch.take(pa.array(np.concatenate(taken)))
                yield pa.RecordBatch.from_arrays([*chosen.columns, pa.array(np.concatenate(cells), pa.int32()),
                                                  pa.array(np.concatenate(own))], [*batch.schema.names, "cell", "own"])

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def links() -> pa.RecordBatch:
            own, others = ([row for row in held if row[-1] == mine] for mine in (True, False))
            counts, edges = [], []
            if own and others:
                place = {row[1]: k for k, row in enumerate(others)}
                counts, edges = cell_links(*(np.stack([np.frombuffer(row[4]) for row in side]) for side in (own, others)),
                                           np.array([row[3] for row in others]),
                                           np.array([place.get(row[1], -1) for row in own]), cosine)
            else:
                own = []
            pad = [None] * len(edges)
            ends = ([own[e[0]][2] for e in edges], [others[e[1]][2] for e in edges])
            return pa.RecordBatch.from_arrays(
                [pa.array([row[0] for row in own] + pad, pa.string()), pa.array([row[1] for row in own] + pad, pa.binary()),
                 pa.array([int(n) for n in counts] + pad, pa.int64()),
                 *(pa.array([None] * len(own) + end, pa.int64()) for end in ends)],
                ["space", "digest", "n_links", "a", "b"])

        at, held = None, []
        for batch in batches:
            names = ("space", "digest", "first_id", "copies", "vector", "mine", "cell", "left", "right")
            for *row, cell, left, right in zip(*(batch.column(n).to_pylist() for n in names)):
                if (row[0], cell, left, right) != at:
                    yield links()
                    at, held = (row[0], cell, left, right), []
                held.append(row)
        yield links()

    cells = saved(points.mapInArrow(placed, "space string, digest binary, first_id long, copies long, vector binary, "
                                            "cell int, own boolean"))
    blocks = cells.groupBy("space", "cell").agg(F.ceil(F.count("*") / CELL_ROWS).cast("int").alias("blocks"))
    keys = ["space", "cell", "left", "right"]
    # Each vector is looked at by the own vectors of every block, and as an own one looks at every block.
    tasks = F.expr("""explode(concat(
        transform(sequence(0, blocks - 1), k -> struct(k AS left, block AS right, false AS mine)),
        if(own, transform(sequence(0, blocks - 1), k -> struct(block AS left, k AS right, true AS mine)), array())))""")
    dealt = (cells.join(blocks, ["space", "cell"]).withColumn("block", F.pmod(F.xxhash64("digest"), "blocks").cast("int"))
             .select("space", "cell", "digest", "first_id", "copies", "vector", tasks.alias("task"))
             .select("*", "task.*").drop("task"))
    found = saved(dealt.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(
        linked, "space string, digest binary, n_links long, a long, b long"))
    groups = connected_components(found.where("n_links is null").select("a", "b"))

    counts = points.select("space", "digest", "first_id").join(
        found.where("n_links is not null").groupBy("space", "digest").agg(F.sum("n_links").alias("n_links")),
        ["space", "digest"])
    counts = counts.join(groups, F.col("first_id") == F.col("node"), "left").select(
        "space", "digest", "n_links", F.coalesce("component", "first_id").alias("component"))
    return (prepared.select("vec_id", "space", "digest").join(counts, ["space", "digest"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id"))
            .withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id"))))


def embedding_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every embedding."""
    return near_vectors(read_input(spark, folder, "embeddings"))
