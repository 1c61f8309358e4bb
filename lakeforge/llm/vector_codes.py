"""Vector compression: each part of a vector is stored as the number of its nearest codebook entry, in exact integers."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.llm.common import saved
from lakeforge.sources import read_input

#: Steps per unit of a component.
SCALE = 1024
PARTS, ENTRIES, ROUNDS = 4, 256, 4


def limbs(values: np.ndarray, bits: int) -> list[np.ndarray]:
    """The integers as floats ``v[0] + v[1] * 2**bits + ...``, none of them over ``2**bits`` in size."""
    out = []
    while np.abs(values).max(initial=0) > 1 << bits:
        out.append((values & ((1 << bits) - 1)).astype(np.float64))
        values = values >> bits
    return [*out, values.astype(np.float64)]


def dot_products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b.T`` of integers, exact: float64 products of limbs stay within 2**53 and are put together in int64."""
    bits = (53 - max(a.shape[1] - 1, 0).bit_length()) // 2
    total = np.zeros((len(a), len(b)), np.int64)
    right = limbs(b, bits)
    for i, high in enumerate(limbs(a, bits)):
        for j, low in enumerate(right):
            total += (high @ low.T).astype(np.int64) << bits * (i + j)
    return total


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each point the first of its nearest entries, and the squared distance to it."""
    distances = (entries ** 2).sum(axis=1) - 2 * dot_products(points, entries)
    index = distances.argmin(axis=1)
    return index, distances[np.arange(len(points)), index] + (points ** 2).sum(axis=1)


def integer_parts(vectors: np.ndarray, parts: int) -> np.ndarray:
    """``floor(SCALE * x)`` by part: an array (part, vector, position)."""
    width, left = divmod(vectors.shape[1], parts)
    if left:
        raise ValueError(f"vectors of length {vectors.shape[1]} can't be cut into {parts} equal parts")
    values = np.floor(vectors.astype(np.float64) * SCALE)
    if np.abs(values).max(initial=0) >= 2.0 ** ((61 - max(width - 1, 0).bit_length()) // 2):
        raise OverflowError(f"a component is too large for exact distances in 64 bits: {np.abs(vectors).max()}")
    return values.astype(np.int64).reshape(len(vectors), parts, width).transpose(1, 0, 2)


def _matrix(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("vector").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding",
                   label_col: str = "label") -> DataFrame:
    """``vec_id``, ``label`` and ``vector`` of the rows whose vector has parts, all of them finite numbers."""
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(label_col).alias("label"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    finite = lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False))
    return rows.where((F.size("vector") > 0) & F.forall("vector", finite))


def fit_codebooks(usable: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, position) for ``usable_vectors``: the first ``entries`` ids, then ``rounds`` of refinement.

    A round gives every part to its nearest entry and moves each entry to the floored mean of its parts; an entry
    without parts stays. Tasks add up their own parts, so only sums leave them, and the driver holds the codebooks
    alone. The vectors are read once a round. All must be as long as the one with the smallest id; others are left out.
    """
    first = usable.orderBy("vec_id", "vector").select("vector")
    start = first.limit(1).collect()
    if not start:
        return np.zeros((parts, 0, 0), np.int64)
    fitting = F.size("vector") == len(start[0].vector)
    books = integer_parts(np.array([row.vector for row in first.where(fitting).limit(entries).collect()]), parts)
    width = books.shape[2]
    for _ in range(rounds):
        def added(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros(books.shape, np.int64), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for part, points in enumerate(integer_parts(_matrix(batch), parts)):
                    index, _ = nearest(points, books[part])
                    counts[part] += np.bincount(index, minlength=books.shape[1])
                    np.add.at(sums[part], index, points)
            part, entry = counts.nonzero()
            yield pa.RecordBatch.from_arrays(
                [pa.array(part, pa.int32()), pa.array(entry, pa.int32()), pa.array(counts[part, entry]),
                 pa.array(list(sums[part, entry]), pa.list_(pa.int64()))], ["part", "entry", "members", "sums"])

        found = usable.where(fitting).select("vector").mapInArrow(
            added, "part int, entry int, members long, sums array<long>")
        totals = found.groupBy("part", "entry").agg(
            F.sum("members").alias("members"), F.array(*(F.sum(F.col("sums")[k]) for k in range(width))).alias("sums"))
        books = books.copy()
        for row in totals.collect():
            books[row.part, row.entry] = np.array(row.sums, np.int64) // row.members
    return books


def encode(usable: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id``, ``label``, ``code`` (entry of each part, two hex digits each or more) and ``error`` (squared distance).

    A vector of another length than the codebooks' gets a null code and error.
    """
    parts, entries, width = books.shape
    digits = max(2, len(f"{max(entries - 1, 0):x}"))

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            codes, error = np.full(batch.num_rows, "", object), np.zeros(batch.num_rows, np.int64)
            for part, points in enumerate(integer_parts(_matrix(batch), parts)):
                index, distance = nearest(points, books[part])
                codes += np.array([f"{entry:0{digits}x}" for entry in range(entries)], object)[index]
                error += distance
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(codes, pa.string()),
                                              pa.array(error)], ["vec_id", "label", "code", "error"])

    schema = T.StructType([*usable.select("vec_id", "label").schema, T.StructField("code", T.StringType()),
                           T.StructField("error", T.LongType())])
    fits = F.size("vector") == parts * width
    others = usable.where(~fits).select("vec_id", "label", F.lit(None).cast("string").alias("code"),
                                        F.lit(None).cast("long").alias("error"))
    return usable.where(fits).mapInArrow(coded, schema).union(others)


def embedding_codes(spark: SparkSession, folder: str) -> DataFrame:
    """Code and error of every embedding, with the error of its label and a digest of the codebooks."""
    usable = usable_vectors(read_input(spark, folder, "embeddings"))
    books = fit_codebooks(usable)
    coded = saved(encode(usable, books))
    labels = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
