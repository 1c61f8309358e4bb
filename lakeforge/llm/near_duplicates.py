"""Near-duplicate documents by circulant MinHash, banding and an exact check of the full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import connected_components, marked, saved
from lakeforge.sources import read_input

SHINGLE_WORDS = 5
#: Signature layout. At a similarity of 0.75 a pair shares no band with probability (1 - 0.75^5)^32 = 0.0002.
BANDS, BAND_ROWS = 32, 5
#: Shingles compared in one task. Larger cells are split into blocks.
BLOCK_SHINGLES = 4_000_000

_WORD_WEIGHTS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0xD6E8FEB86659FD93,
                          0xFF51AFD7ED558CCD], np.uint64)
_FIRST, _SECOND, _STEP = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB), np.uint64(0xD1342543DE82EF95)
_CHUNK = 256


def shingles(text: bytes) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct five-word shingles of a UTF-8 text, in lower case for A-Z.

    A text of fewer words is one shingle; a text without words has none.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    width = min(SHINGLE_WORDS, len(words))
    count = len(words) - width + 1
    total = np.full(count, width, np.uint64)
    for k in range(width):
        total += hashes[k:k + count] * _WORD_WEIGHTS[k]
    return np.unique(total)


def signature(values: np.ndarray) -> np.ndarray:
    """Circulant MinHash: permute the shingles once, then take the minimum under one further permutation that is
    shifted circularly (modulo 2^64) by one step for each coordinate."""
    shifts = np.arange(BANDS * BAND_ROWS, dtype=np.uint64) * _STEP
    placed = values * _FIRST
    placed ^= placed >> np.uint64(31)
    lowest = np.full(len(shifts), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(placed), _CHUNK):
        shifted = placed[start:start + _CHUNK] + shifts[:, None]
        shifted ^= shifted >> np.uint64(32)
        shifted *= _SECOND
        np.minimum(lowest, shifted.min(axis=1), out=lowest)
    return lowest


def band_keys(values: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of the signature."""
    rows = signature(values).reshape(BANDS, BAND_ROWS)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP
    for k in range(BAND_ROWS):
        keys = (keys ^ rows[:, k]) * _FIRST
        keys ^= keys >> np.uint64(29)
    return keys.view(np.int64)


def _signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        counts, digests, bands = [], [], []
        for text in batch.column("text"):
            found = shingles(text.as_py() or b"")
            counts.append(len(found))
            digests.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            bands.append(band_keys(found) if len(found) else None)
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), pa.array(counts, pa.int64()), pa.array(digests, pa.binary()),
             pa.array(bands, pa.list_(pa.int64()))], ["doc_id", "n_shingles", "digest", "bands"])


def linked_pairs(sets: list[np.ndarray], known: list[int] | None = None) -> list[tuple[int, int]]:
    """Links with 100 * intersection >= 75 * union that join the same groups as all such links do.

    Sets with equal ``known`` are in one group from the start. A set is compared with all others at once. As soon
    as the sets not yet used that way lie in one group, no link between groups can be left.
    """
    order = sorted(range(len(sets)), key=lambda i: len(sets[i]))
    sizes = np.array([len(sets[i]) for i in order])
    starts = np.concatenate([[0], np.cumsum(sizes)])
    _, ids = np.unique(np.concatenate([sets[i] for i in order]), return_inverse=True)
    marked = np.zeros(int(ids.max()) + 1, np.int32)
    group = np.arange(len(order)) if known is None else np.unique([known[i] for i in order], return_inverse=True)[1]
    waiting = np.ones(len(order), bool)
    found = []
    while len(open_groups := np.unique(group[waiting])) > 1:
        largest = open_groups[np.argmax(np.bincount(group[waiting], minlength=len(order))[open_groups])]
        outside = np.flatnonzero(waiting & (group != largest))
        pivot = int(outside[len(outside) // 2])
        waiting[pivot] = False
        low = int(np.searchsorted(sizes * 100, 75 * sizes[pivot]))
        high = int(np.searchsorted(sizes * 75, 100 * sizes[pivot], side="right"))
        own = ids[starts[pivot]:starts[pivot + 1]]
        marked[own] = 1
        shared = np.add.reduceat(marked[ids[starts[low]:starts[high]]], starts[low:high] - starts[low])
        marked[own] = 0
        for other in low + np.flatnonzero(100 * shared >= 75 * (sizes[low:high] + sizes[pivot] - shared)):
            if group[other] != group[pivot]:
                found.append((order[pivot], order[int(other)]))
                group[group == group[other]] = group[pivot]
    return found


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links within each cell; the rows of a cell follow each other."""
    def links() -> pa.RecordBatch:
        pairs = linked_pairs(sets, known) if len(sets) > 1 else []
        return pa.RecordBatch.from_arrays([pa.array([ids[p[k]] for p in pairs], pa.int64()) for k in (0, 1)], ["a", "b"])

    cell, ids, known, sets = None, [], [], []
    for batch in batches:
        for anchor, left, right, doc_id, group, text in zip(*(batch.column(i) for i in range(6))):
            at = (anchor.as_py(), left.as_py(), right.as_py())
            if at != cell:
                yield links()
                cell, ids, known, sets = at, [], [], []
            if len(found := shingles(text.as_py())):
                ids.append(doc_id.as_py())
                known.append(group.as_py())
                sets.append(found)
    yield links()


def candidate_cells(signed: DataFrame) -> DataFrame:
    """``(anchor, doc_id, n_shingles)``: each document beside the smallest id of every band that it shares.

    Whoever shares a band also shares a cell. A cell only holds documents that have a band in common with its
    anchor, so cells don't grow into each other over chains of documents with a little text in common.
    """
    banded = signed.where("doc_id is not null").select("doc_id", "n_shingles", F.explode("bands").alias("band"))
    shared = saved(banded.groupBy("band").agg(F.min("doc_id").alias("anchor"), F.max("doc_id").alias("last"))
                   .where("anchor < last").select("band", "anchor"))
    # Few bands are shared. The others are dropped before the join has to shuffle them.
    members = marked(banded, "band", shared.select("band")).where("listed").select("row.*")
    return (members.join(shared, "band").groupBy("anchor", "doc_id")
            .agg(F.max("n_shingles").alias("n_shingles")))


def _links(texts: DataFrame, placed: DataFrame) -> DataFrame:
    """Links ``(a, b)`` within the cells (``anchor``, ``left``, ``right``) that ``placed`` puts documents into."""
    keys = ["anchor", "left", "right"]
    listed = marked(texts.where("text is not null"), "doc_id", placed.select("doc_id")).where("listed").select("row.*")
    cells = listed.join(placed, "doc_id").select(*keys, "doc_id", "known", "text")
    return cells.repartition(*keys).sortWithinPartitions(*keys).mapInArrow(_compared, "a long, b long")


def _block(blocks: str) -> Column:
    return F.pmod(F.xxhash64("doc_id"), F.col(blocks)).cast("int")


def _every(blocks: str) -> Column:
    return F.explode(F.expr(f"sequence(0, {blocks} - 1)"))


def _groups(texts: DataFrame, cells: DataFrame) -> DataFrame:
    """Groups ``(node, component)`` over the links within ``cells``.

    A cell too large for one task is cut into blocks, each with the anchor added. That already joins most members
    of a large group of near copies. Only those still apart from their anchor then meet the other blocks.
    """
    size = F.ceil(F.sum("n_shingles") / BLOCK_SHINGLES).cast("int")
    cells = saved(cells)
    sizes = saved(cells.groupBy("anchor").agg(size.alias("blocks")).where("blocks > 1"))
    placed = cells.join(sizes, "anchor", "left").fillna(1, ["blocks"]).withColumn("own", _block("blocks"))
    anchors = placed.where("doc_id = anchor").select("anchor", "doc_id", _every("blocks").alias("left"))
    first = placed.select("anchor", "doc_id", F.col("own").alias("left")).union(anchors).distinct()
    groups = connected_components(_links(texts, first.select("*", F.lit(0).alias("right"), F.col("doc_id").alias("known"))))
    if sizes.isEmpty():
        return groups

    known = placed.where("blocks > 1").join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn(
        "known", F.coalesce("component", "doc_id")).drop("component")
    joined = known.where("doc_id = anchor").select("anchor", F.col("known").alias("joined"))
    known = saved(known.join(joined, "anchor"))
    apart = known.where("known <> joined")
    apart = apart.join(apart.groupBy("anchor").agg(size.alias("parts")), "anchor").withColumn("part", _block("parts"))
    parts = apart.select("anchor", "parts").distinct()
    second = known.join(parts, "anchor").select("anchor", _every("parts").alias("left"), F.col("own").alias("right"), "doc_id", "known")
    second = second.union(apart.select("anchor", F.col("part").alias("left"), _every("blocks").alias("right"), "doc_id", "known"))
    return connected_components(groups.toDF("a", "b").union(_links(texts, second.distinct())))


def _one_of_each(signed: DataFrame, copies: DataFrame) -> DataFrame:
    """``signed`` with only the first of equal shingle sets; sets that stand there once pass without a shuffle."""
    short = F.xxhash64("digest").alias("short")
    found = marked(signed.select("*", short), "short", copies.select(short))
    repeated = found.where("listed").select("row.*").join(copies, "digest", "left").where("first_id is null or doc_id = first_id")
    return found.where("not listed").select("row.*").union(repeated.select(*signed.columns, "short")).drop("short")


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose sets of five-word shingles have a Jaccard similarity of at least 0.75.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (smallest id reachable through
    links, its own included) and ``kept`` (whether it has that id).

    Equal shingle sets are first folded into one, so a group of copies costs as much as one document. The rest
    is banded, documents that share a band meet in a cell, and the full texts of each cell are compared. Groups are
    joined over confirmed links alone. A cell with too many shingles for one task is split into blocks.

    Null or blank texts have no shingles and link with nothing. A row with a null id joins the group of its
    exact copies and is otherwise alone. Repeated ids are one node: their rows share a component.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    signed = saved(texts.mapInArrow(_signed, "doc_id long, n_shingles long, digest binary, bands array<long>"))
    copies = saved(signed.where("digest is not null").groupBy("digest").agg(
        F.min("doc_id").alias("first_id"), F.count("*").alias("n")).where("n > 1").drop("n"))
    folded = signed.select("doc_id", "n_shingles", "digest").join(copies, "digest", "left")

    found = _groups(texts, candidate_cells(_one_of_each(signed, copies)))

    first = F.coalesce("first_id", "doc_id")
    return (folded.withColumn("node", first).join(found, "node", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate group of every document."""
    return near_duplicates(read_input(spark, folder, "documents"))
