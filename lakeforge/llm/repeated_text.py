"""Removal of repeated text: every byte inside a string of 200 bytes that starts anywhere else in the corpus as well.

Texts are cut into pieces so that equal strings always lie in pieces of one group. Each group is then sorted like the
suffixes of a suffix array, one column of symbols at a time, and neighbours with long common prefixes are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import saved
from lakeforge.sources import read_input

LENGTH = 200
#: Bytes of an anchor, the string inside a longer one that decides its group.
ANCHOR = 32
#: Texts that a task cuts at a time, in bytes, and pieces that it sorts at a time.
CUT_BYTES, SORTED_PIECES = 1 << 20, 20_000
#: Groups with more different pieces are compared string by string, so that many tasks share them.
LARGE_GROUP = 2_000

_MIX = np.uint64(0x9E3779B97F4A7C15)


def anchor_hashes(data: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR bytes from each place on."""
    hashes, factor, step = (data.astype(np.uint64) + np.uint64(1)) * _MIX, 0xD6E8FEB86659FD93, 1
    hashes ^= hashes >> np.uint64(29)
    while step < ANCHOR:
        hashes = hashes[:-step] * np.uint64(factor) + hashes[step:]
        factor, step = factor * factor % (1 << 64), 2 * step
    hashes ^= hashes >> np.uint64(32)
    return hashes * _MIX


def pieces(data: np.ndarray, bounds: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Cut texts that lie one after the other in ``data`` into pieces: text, start, strings, lead and anchor hash.

    The anchor of a string of ``length`` bytes is the substring with the least hash, the first of equals. Strings that
    start next to each other and have the same anchor form a piece, ``lead`` bytes from the start to the anchor. Equal
    strings thus have equal anchors, equally far from their starts.
    """
    if len(data) < length:
        return tuple(np.zeros(0, np.int64) for _ in range(5))
    hashes = anchor_hashes(data)
    bits = np.uint64(len(hashes).bit_length())
    least = (hashes >> bits << bits) | np.arange(len(hashes), dtype=np.uint64)
    span, reach = length - ANCHOR + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least, reach = np.minimum(least[:-step], least[step:]), reach + step
    anchors = (least & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(anchors), bool)
    new[1:] = anchors[1:] != anchors[:-1]
    edges = np.concatenate([bounds[:-1], bounds[1:] - length + 1])
    new[edges[(edges >= 0) & (edges < len(new))]] = True
    starts = np.flatnonzero(new)
    counts = np.diff(starts, append=len(anchors))
    texts = np.searchsorted(bounds, starts, "right") - 1
    whole = starts + length <= bounds[texts + 1]
    texts, starts, counts = texts[whole], starts[whole], counts[whole]
    return texts, starts - bounds[texts], counts, anchors[starts] - starts, hashes[anchors[starts]].view(np.int64)


def repeated_strings(group: np.ndarray, texts: list[bytes], leads: np.ndarray, copies: np.ndarray,
                     length: int) -> np.ndarray:
    """Which strings of ``length`` bytes occur twice or more among pieces of the same ``group`` (equal ones adjoin).

    Returns a matrix of (bytes before the anchor, piece), the greatest distance first. Pieces lie in columns of symbols
    with their anchors side by side. Each round puts one more symbol in front of every piece, from right to left: the
    order of the pieces is that of the last round, sorted stably by the new symbol, and the common prefix of two
    neighbours is one longer than the shortest one between their last places, or empty if the symbols differ. Pieces
    that share ``length`` symbols are neighbours. ``copies`` says how often each piece occurs.
    """
    before, count = length - ANCHOR, len(texts)
    width = before + length
    rows = b"".join(text.rjust(len(text) + before - lead, b"\0").ljust(width, b"\0") for text, lead in zip(texts, leads))
    columns = np.frombuffer(rows, np.uint8).reshape(count, width).T.astype(np.int64)
    first = before - leads
    last = first + np.array([len(text) for text in texts])
    inside = np.arange(width)[:, None]
    columns[(inside < first) | (inside >= last)] = 256
    columns += group * 257
    order, common = np.arange(count), np.zeros(count, np.int64)
    found = np.zeros((before + 1, count), bool)
    for column in range(width - 1, -1, -1):
        symbols = columns[column][order]
        place = np.argsort(symbols, kind="stable")
        symbols, order = symbols[place], order[place]
        common = np.where(np.diff(symbols, prepend=-1) | (symbols % 257 == 256), 0, 1 + _least_between(common, place))
        if column <= before:
            block = np.cumsum(common < length) - 1
            often = np.bincount(block, copies[order])[block] > 1
            found[column, order] = often & (first[order] <= column) & (last[order] >= column + length)
    return found


def _least_between(values: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For each of ``places`` but the first, the least value after the place before it and up to itself."""
    steps = np.diff(places, prepend=places[0] - 1)
    out = values[places]
    far = np.flatnonzero(steps > 1)
    reach = 1
    while far.size:
        # ``values[k]`` holds the least of ``reach`` values up to k.
        ends, level = places[far], steps[far] < 2 * reach
        done = far[level]
        out[done] = np.minimum(values[ends[level]], values[places[done] - steps[done] + reach])
        far = far[~level]
        values = np.concatenate([values[:reach], np.minimum(values[reach:], values[:-reach])])
        reach *= 2
    return out


def _spans(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Stretches of true values in each column of a matrix: column, first row and row after the last."""
    padded = np.zeros((found.shape[1], found.shape[0] + 2), np.int8)
    padded[:, 1:-1] = found.T
    change = np.diff(padded, axis=1)
    column, begin = np.nonzero(change == 1)
    return column, begin, np.nonzero(change == -1)[1]


def repeated_spans(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``version`` (hash of the text) and ``spans`` (first byte, end) of repeated strings, for texts with any."""
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"),
                        F.col(text_col).cast("binary").alias("text")).where(F.octet_length("text") >= length)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.cumsum(pa.compute.binary_length(batch.column("text")).to_numpy()) // CUT_BYTES
            for part in np.split(np.arange(len(sizes)), np.flatnonzero(np.diff(sizes)) + 1):
                rows = batch.slice(part[0], len(part))
                held = rows.column("text").to_pylist()
                data = b"".join(held)
                bounds = np.concatenate([[0], np.cumsum([len(text) for text in held])])
                text, start, strings, lead, anchor = pieces(np.frombuffer(data, np.uint8), bounds, length)
                begin = (bounds[text] + start).tolist()
                view, ends = memoryview(data), (bounds[text] + start + strings + length - 1).tolist()
                digest = np.array([xxhash.xxh3_64_intdigest(view[a:b]) for a, b in zip(begin, ends)], np.uint64)
                yield pa.RecordBatch.from_arrays(
                    [*(rows.column(name).take(pa.array(text)) for name in ("doc_id", "version")), pa.array(anchor),
                     pa.array(digest.view(np.int64)), pa.array(start), pa.array(strings << 16 | lead, pa.int32())],
                    ["doc_id", "version", "anchor", "digest", "start", "shape"])

    cuts = saved(texts.mapInArrow(cut, "doc_id long, version long, anchor long, digest long, start long, shape int"))
    # Written first, so that Spark joins two plain sides and can split an anchor that many pieces share.
    anchors = saved(cuts.groupBy("anchor").count().where("count > 1").select("anchor"))
    cuts = saved(cuts.join(anchors, "anchor", "left_semi"))
    kinds = saved(cuts.groupBy("anchor", "digest").agg(
        F.count("*").alias("copies"), F.min(F.struct("doc_id", "version", "start", "shape")).alias("sample")))
    large = kinds.groupBy("anchor").count().where(F.col("count") > LARGE_GROUP).select("anchor", F.lit(True).alias("large"))
    wanted = kinds.join(large, "anchor", "left").groupBy("sample.doc_id", "sample.version").agg(F.collect_list(
        F.struct("anchor", "digest", "copies", "sample.start", "sample.shape",
                 F.coalesce("large", F.lit(False)).alias("large"))).alias("pieces"))

    def fetched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, found in zip(batch.column("text"), batch.column("pieces")):
                text, found = text.as_py(), found.values
                parts = [text[start:start + (shape >> 16) + length - 1] for start, shape in
                         zip(found.field("start").to_pylist(), found.field("shape").to_pylist())]
                yield pa.RecordBatch.from_arrays(
                    [*(found.field(name) for name in ("anchor", "digest", "copies", "shape", "large")),
                     pa.array(parts, pa.binary())], ["anchor", "digest", "copies", "shape", "large", "text"])

    same = (F.col("w.version") == F.col("t.version")) & F.col("w.doc_id").eqNullSafe(F.col("t.doc_id"))
    strings = saved(texts.alias("t").join(wanted.alias("w"), same).select("text", "pieces").mapInArrow(
        fetched, "anchor long, digest long, copies long, shape int, large boolean, text binary"))
    found_in = "anchor long, digest long, first int, after int"

    def sorted_(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def found() -> pa.RecordBatch:
            anchor, digest, copies, shape, text = (list(c) for c in zip(*held.values()))
            lead = np.array(shape) & 0xFFFF
            group = np.unique(anchor, return_inverse=True)[1]
            piece, begin, end = _spans(repeated_strings(group, text, lead, np.array(copies), length))
            shift = lead[piece] - (length - ANCHOR)
            return pa.RecordBatch.from_arrays(
                [pa.array(np.array(anchor)[piece]), pa.array(np.array(digest)[piece]),
                 pa.array(begin + shift, pa.int32()), pa.array(end + shift, pa.int32())], ["anchor", "digest", "first", "after"])

        held, at = {}, None
        for batch in batches:
            for row in zip(*(batch.column(k).to_pylist() for k in ("anchor", "digest", "copies", "shape", "text"))):
                if row[0] != at and len(held) >= SORTED_PIECES:
                    yield found()
                    held = {}
                at = row[0]
                held[row[:2]] = row
        if held:
            yield found()

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for anchor, digest, copies, shape, text in zip(*(batch.column(k).to_pylist() for k in (
                    "anchor", "digest", "copies", "shape", "text"))):
                count = shape >> 16
                keys = [xxhash.xxh3_128_digest(text[k:k + length]) for k in range(count)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([value] * count, pa.int64()) for value in (anchor, digest, copies)]
                    + [pa.array(range(count), pa.int32()), pa.array(keys, pa.binary())],
                    ["anchor", "digest", "copies", "first", "string"])

    small = strings.where("not large").repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sorted_, found_in)
    single = strings.where("large").dropDuplicates(["anchor", "digest"]).mapInArrow(
        listed, "anchor long, digest long, copies long, first int, string binary")
    often = single.groupBy("string").agg(F.sum("copies").alias("copies"), F.collect_list(
        F.struct("anchor", "digest", "first")).alias("places")).where("copies > 1")
    single = often.select(F.inline("places")).select("anchor", "digest", "first", (F.col("first") + 1).alias("after"))
    spans = cuts.join(small.union(single), ["anchor", "digest"]).groupBy("doc_id", "version").agg(F.collect_list(
        F.struct((F.col("start") + F.col("first")).alias("start"),
                 (F.col("start") + F.col("after") + length - 1).alias("end"))).alias("spans"))
    return spans


def remove_repeats(docs: DataFrame, length: int = LENGTH, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Remove each byte of the texts that a string of ``length`` bytes covers which also starts anywhere else.

    Texts count as UTF-8; strings lie within one text, may overlap, and are judged on the texts as given, so the first
    occurrence goes as well. Returns one row per input row: ``doc_id``, ``n_bytes``, ``spans`` (``start`` and ``end`` of each
    removed stretch, in bytes) and ``kept`` (the bytes left). A null text is empty. Equal rows count as copies.
    """
    found = repeated_spans(docs, length, id_col, text_col)
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text_col).alias("version"),
                        F.coalesce(F.col(text_col), F.lit("")).cast("binary").alias("text"))

    def removed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch.column("text"), batch.column("spans")):
                text, merged = text.as_py(), []
                for span in sorted(found.as_py() or [], key=lambda span: span["start"]):
                    if merged and span["start"] <= merged[-1]["end"]:
                        merged[-1]["end"] = max(merged[-1]["end"], span["end"])
                    else:
                        merged.append(span)
                edges = [0, *(edge for span in merged for edge in (span["start"], span["end"])), len(text)]
                sizes.append(len(text))
                spans.append(merged)
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    same = (F.col("t.version") == F.col("f.version")) & F.col("t.doc_id").eqNullSafe(F.col("f.doc_id"))
    return texts.alias("t").join(found.alias("f"), same, "left").select("t.doc_id", "text", "spans").mapInArrow(
        removed, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What the removal of repeated 200-byte strings takes from every document, with a digest of the rest."""
    found = remove_repeats(read_input(spark, folder, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span.end - span.start)
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
