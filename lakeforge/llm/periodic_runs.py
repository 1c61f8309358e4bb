"""Periodic runs of words: stretches that repeat themselves three times or more, found by exact block convolution."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run has at least this many words, and at least this many periods.
MIN_WORDS, MIN_PERIODS = 24, 3
#: The smallest block; every run of MIN_WORDS holds a whole one that comes again a period later.
BLOCK = 8
#: A prime with roots of unity of order 2**27, and a generator of its group.
PRIME, GENERATOR = 15 * (1 << 27) + 1, 31
#: Words and numbers that a task transforms at a time.
GROUP_WORDS, CHUNK = 500_000, 1 << 18

_P = np.uint64(PRIME)


def _reduced(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P


@cache
def _powers(size: int, inverse: bool) -> np.ndarray:
    """The first half of the powers of a root of unity of order ``size``."""
    root = pow(GENERATOR, (PRIME - 1) // size * (-1 if inverse else 1), PRIME)
    powers = np.ones(1, np.uint64)
    while len(powers) < size // 2:
        powers = np.concatenate([powers, _reduced(powers * np.uint64(pow(root, len(powers), PRIME)))])
    return powers


def transform(columns: np.ndarray) -> np.ndarray:
    """Number-theoretic transform of each column, in bit-reversed order. The length is a power of two."""
    size = half = len(columns)
    while half > 1:
        half //= 2
        pairs = columns.reshape(size // (2 * half), 2, half, -1)
        low, high = pairs[:, 0], pairs[:, 1]
        total = low + high
        apart = _reduced((low + _P - high) * _powers(2 * half, False)[:, None])
        columns = np.stack([np.minimum(total, total - _P), apart], axis=1).reshape(columns.shape)
    return columns


def restored(columns: np.ndarray) -> np.ndarray:
    """The inverse of ``transform``, times the length."""
    size, half = len(columns), 1
    while half < size:
        pairs = columns.reshape(size // (2 * half), 2, half, -1)
        low, high = pairs[:, 0], _reduced(pairs[:, 1] * _powers(2 * half, True)[:, None])
        total, apart = low + high, low + _P - high
        columns = np.stack([np.minimum(total, total - _P), np.minimum(apart, apart - _P)], axis=1).reshape(columns.shape)
        half *= 2
    return columns


def block_matches(words: np.ndarray, starts: np.ndarray, block: int, nearest: int) -> tuple[np.ndarray, np.ndarray]:
    """Which blocks of ``words`` come again ``nearest`` to ``nearest + block - 1`` words later: starts and distances.

    The squared differences of a block and all places of its window come from one convolution modulo a prime. A sum
    is zero where the words agree, and by rare chance elsewhere. ``starts`` ascend, and so do the results.
    """
    squares = np.concatenate([[0], np.cumsum(_reduced(words * words))]).astype(np.uint64)
    size, found = 2 * block, []
    scale = np.uint64(PRIME - 2 * pow(size, -1, PRIME) % PRIME)
    for at in range(0, len(starts), max(1, CHUNK // size)):
        begin = starts[at:at + max(1, CHUNK // size)]
        own = np.zeros((size, len(begin)), np.uint64)
        own[:block] = _reduced(words[begin + np.arange(block)[::-1, None]] * scale)
        places = begin + nearest + np.arange(size)[:, None]
        later = words[np.minimum(places, len(words) - 1)]
        products = restored(_reduced(transform(own) * transform(later)))[block - 1:size - 1]
        ends = np.minimum(places[:block] + block, len(words))
        sums = squares[begin + block] - squares[begin] + squares[ends] - squares[np.minimum(places[:block], len(words))]
        which, distance = np.nonzero((_reduced(sums + products) == 0).T)
        found.append((begin[which], distance + nearest))
    return tuple(np.concatenate([f[k] for f in found]) if found else np.zeros(0, np.int64) for k in (0, 1))


def _agreeing(left: np.ndarray, right: np.ndarray) -> int:
    """How many leading values of two equally long arrays agree."""
    at, step = 0, 64
    while at < len(left):
        differ = left[at:at + step] != right[at:at + step]
        first = int(differ.argmax())
        if differ[first]:
            return at + first
        at, step = at + step, step * 2
    return len(left)


def find_runs(words: np.ndarray, bounds: np.ndarray) -> list[tuple[int, int, int]]:
    """All runs ``(start, end, period)`` of texts that lie one after the other in ``words`` (text k from ``bounds[k]``).

    Block lengths double from one scale to the next, and each scale finds the periods from its block length up to
    twice that. A matching block is extended as far as its distance stays a period. Blocks inside a stretch whose
    period divides their distance tell nothing new.
    """
    words, sizes = words.astype(np.uint64), np.diff(bounds)
    stretches: list[tuple[int, int, int]] = []
    block, nearest = BLOCK, 1
    while (texts := np.flatnonzero(sizes >= max(MIN_WORDS, MIN_PERIODS * nearest))).size:
        counts = (sizes[texts] - nearest) // block
        first = np.repeat(np.cumsum(counts) - counts, counts)
        starts = np.repeat(bounds[texts], counts) + (np.arange(counts.sum()) - first) * block
        begin, distance = block_matches(words, starts, block, nearest)
        text = np.searchsorted(bounds, begin, "right") - 1
        open_ = begin + distance + block <= bounds[text + 1]

        def close(start: int, end: int, period: int) -> None:
            inside = slice(*np.searchsorted(begin, [start, end]))
            open_[inside] &= (distance[inside] % period > 0) | (begin[inside] + distance[inside] + block > end)

        for stretch in stretches:
            close(*stretch)
        for hit in np.flatnonzero(open_):
            if not open_[hit]:
                continue
            at, period = int(begin[hit]), int(distance[hit])
            low, high = int(bounds[text[hit]]), int(bounds[text[hit] + 1])
            end = at + period + _agreeing(words[at:high - period], words[at + period:high])
            if end < at + period + block:
                continue
            start = at - _agreeing(words[low:at][::-1], words[low + period:at + period][::-1])
            stretches.append((start, end, period))
            close(start, end, period)
        block, nearest = (block, block) if nearest == 1 else (2 * block, 2 * block)
    return [(start, end, period) for start, end, period in stretches
            if end - start >= max(MIN_WORDS, MIN_PERIODS * period)]


def _searched(texts: list[bytes]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """For each text its runs ``(start, length, period)`` and the text with every run cut to its first period."""
    split, numbers = [text.split() for text in texts], defaultdict(count().__next__)
    words = np.fromiter(map(numbers.__getitem__, chain.from_iterable(split)), np.int64)
    bounds = np.concatenate([[0], np.cumsum([len(text) for text in split])]).astype(np.int64)
    runs: dict[int, list[tuple[int, int, int]]] = {}
    for start, end, period in find_runs(words, bounds):
        text = int(np.searchsorted(bounds, start, "right")) - 1
        runs.setdefault(text, []).append((start - int(bounds[text]), end - start, period))
    for k, text in enumerate(split):
        found = sorted((start, period, length) for start, length, period in runs.get(k, []))
        if found:
            kept = np.ones(len(text), bool)
            for start, period, length in found:
                kept[start + period:start + length] = False
            text = [text[i] for i in np.flatnonzero(kept)]
        yield [(start, length, period) for start, period, length in found], b" ".join(text)


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find the periodic runs of every whole text and cut each to its first period.

    Words are what blanks and the control characters from tab to carriage return separate. A run is a stretch of at
    least 24 words and three times its smallest period that no neighbouring word extends. Returns one row per input
    row: ``doc_id``, ``runs`` (``start``, ``length`` and ``period`` in words, by start and period) and ``collapsed``, the
    words that are in the first period of every run that holds them, joined by single blanks. A null text has no words.
    """
    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, found, held, size = batch.column("text").cast(pa.binary()), [], [], 0
            for text in texts:
                held.append(text.as_py())
                size += len(held[-1]) // 6
                if size >= GROUP_WORDS:
                    found += _searched(held)
                    held, size = [], 0
            found += _searched(held)
            runs = [run for runs, _ in found for run in runs]
            parts = [pa.array([run[k] for run in runs], pa.int64()) for k in range(3)]
            offsets = np.concatenate([[0], np.cumsum([len(runs) for runs, _ in found])])
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"),
                 pa.ListArray.from_arrays(pa.array(offsets, pa.int32()),
                                          pa.StructArray.from_arrays(parts, ["start", "length", "period"])),
                 pa.array([text for _, text in found], pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"])

    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(text_col, F.lit("")).alias("text")).mapInArrow(
        searched, f"doc_id {docs.schema[id_col].dataType.simpleString()}, "
                  "runs array<struct<start: long, length: long, period: long>>, collapsed string")


def run_digests(found: DataFrame) -> DataFrame:
    """One row per result of ``collapse_runs``: its most periodic run, and digests of all runs and of the text left.

    The most periodic run has the greatest ``length / period``; of equals the first, and of those the shortest period.
    """
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        (run.length / run.period).alias("exponent"), (-run.start).alias("start"), (-run.period).alias("period"),
        run.length.alias("length"))))
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run.start, run.length, run.period), F.lit("\n")))
    return found.withColumn("best", best).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("best.start")).alias("start"),
        F.col("best.length").alias("length"), (-F.col("best.period")).alias("period"),
        F.expr("1000 * best.length div -best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
