"""Document quality by a small convolutional network over bytes, trained and run in numpy."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.sources import read_input

#: Bytes that a filter sees, and the distance between two such chunks: neighbours overlap by half.
CHUNK_BYTES, CHUNK_STEP = 32, 16
#: Learned numbers for each byte. One more input says whether the byte repeats what stood up to REPEAT_BYTES before.
BYTE_SIZE, REPEAT_BYTES, FILTERS = 4, 24, 16
#: The fit takes at most this many labelled documents, none of more bytes than TRAINING_BYTES.
TRAINING_DOCS, TRAINING_BYTES = 2000, 65_536
KEEP_SCORE = 0.3
_BLOCK = 1 << 17


def repeats(data: np.ndarray) -> np.ndarray:
    """1 where the four bytes from here also stood 3 to ``REPEAT_BYTES`` bytes earlier, else 0."""
    found = np.zeros(len(data), bool)
    words = data[3:].astype(np.uint32)
    for k in range(3):
        words = words << np.uint32(8) | data[2 - k:len(data) - 1 - k]
    for lag in range(3, min(REPEAT_BYTES, len(words) - 1) + 1):
        found[lag:len(words)] |= words[lag:] == words[:-lag]
    return found.astype(np.float32)


@dataclass
class ByteNetwork:
    """Byte vectors, filters over chunks of them, the highest answer of each filter, one logistic unit."""

    vectors: np.ndarray
    filters: np.ndarray
    bias: np.ndarray
    output: np.ndarray

    @classmethod
    def fresh(cls, seed: int = 5) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        draw = lambda *shape, scale: (rng.standard_normal(shape) * scale).astype(np.float32)
        return cls(draw(256, BYTE_SIZE, scale=0.5), draw(CHUNK_BYTES * (BYTE_SIZE + 1), FILTERS, scale=0.1),
                   np.zeros(FILTERS, np.float32), np.append(draw(FILTERS, scale=0.3), np.float32(0)))

    def weights(self) -> list[np.ndarray]:
        return [self.vectors, self.filters, self.bias, self.output]

    def inputs(self, data: np.ndarray, repeated: np.ndarray) -> np.ndarray:
        return np.concatenate([self.vectors[data], repeated[..., None]], axis=-1)

    def pooled(self, text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """For each filter its highest answer anywhere in the text, and the bytes and repeats of that chunk."""
        data = np.frombuffer(text.ljust(CHUNK_BYTES, b"\0"), np.uint8)
        data = np.append(data, np.zeros(-(len(data) - CHUNK_BYTES) % CHUNK_STEP, np.uint8))
        repeated, width = repeats(data), BYTE_SIZE + 1
        best, at = np.full(FILTERS, -np.inf, np.float32), np.zeros(FILTERS, np.int64)
        for start in range(0, len(data) - CHUNK_BYTES + 1, _BLOCK):
            here = slice(start, start + _BLOCK + CHUNK_BYTES - CHUNK_STEP)
            block = self.inputs(data[here], repeated[here]).ravel()
            chunks = np.lib.stride_tricks.sliding_window_view(block, CHUNK_BYTES * width)[::CHUNK_STEP * width]
            answers = np.ascontiguousarray(chunks) @ self.filters
            where = answers.argmax(axis=0)
            highest = answers[where, np.arange(FILTERS)]
            at = np.where(highest > best, start + where * CHUNK_STEP, at)
            best = np.maximum(best, highest)
        won = at[:, None] + np.arange(CHUNK_BYTES)
        return np.tanh(best + self.bias), data[won], repeated[won]

    def score(self, text: bytes) -> float:
        """Probability from 0 to 1 that the text is good."""
        values, _, _ = self.pooled(text)
        return float(1 / (1 + np.exp(-np.clip(values @ self.output[:-1] + self.output[-1], -30, 30))))


def fit(texts: list[bytes], labels: list[int], epochs: int = 6, rate: float = 0.01, batch: int = 32,
        seed: int = 5) -> ByteNetwork:
    """Train by Adam on the log loss; both classes weigh the same. Only the winning chunks carry a gradient."""
    network, rng = ByteNetwork.fresh(seed), np.random.default_rng(seed)
    target = np.array(labels, np.float32)
    balance = np.where(target > 0, 0.5 / max(target.mean(), 1e-6), 0.5 / max(1 - target.mean(), 1e-6)) if labels else target
    means = [(np.zeros_like(w), np.zeros_like(w)) for w in network.weights()]
    step = 0
    for _ in range(epochs):
        order = rng.permutation(len(texts))
        for first in range(0, len(order), batch):
            slopes = [np.zeros_like(w) for w in network.weights()]
            for i in order[first:first + batch]:
                values, chunks, repeated = network.pooled(texts[i])
                chance = 1 / (1 + np.exp(-np.clip(values @ network.output[:-1] + network.output[-1], -30, 30)))
                error = (chance - target[i]) * balance[i] / batch
                slopes[3] += error * np.append(values, 1)
                inner = error * network.output[:-1] * (1 - values ** 2)
                slopes[2] += inner
                slopes[1] += network.inputs(chunks, repeated).reshape(FILTERS, -1).T * inner
                np.add.at(slopes[0], chunks, (network.filters * inner).T.reshape(FILTERS, CHUNK_BYTES, -1)[..., :BYTE_SIZE])
            step += 1
            for weight, slope, (mean, square) in zip(network.weights(), slopes, means):
                mean += 0.1 * (slope - mean)
                square += 0.001 * (slope ** 2 - square)
                weight -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    return network


def held_out(doc_id: Column) -> Column:
    """Whether the document is in the fifth of the ids that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string")) % 5 == 0, F.lit(False))


def train_quality(docs: DataFrame, labels: DataFrame) -> ByteNetwork:
    """Fit the network to a bounded sample of the labelled documents outside the held-out fifth.

    Documents with contradictory or null labels are left out. Without any example every score is near 0.5.
    """
    known = (labels.where("doc_id is not null and quality is not null").where(~held_out(F.col("doc_id")))
             .groupBy("doc_id").agg(F.min("quality").alias("quality"), F.max("quality").alias("other"))
             .where("quality = other").select("doc_id", "quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_DOCS)
    rows = (docs.select("doc_id", F.col("text").cast("binary").alias("text")).join(F.broadcast(chosen), "doc_id")
            .where(F.length("text") <= TRAINING_BYTES).orderBy(F.xxhash64("doc_id"), "text").limit(TRAINING_DOCS).collect())
    return fit([bytes(r.text) for r in rows], [int(r.quality) for r in rows])


def score_quality(docs: DataFrame, network: ByteNetwork, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Score every whole text: ``doc_id``, ``held_out``, ``score``, ``predicted`` (1 from a score of 0.3).

    Null texts score as empty ones.
    """
    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [network.score(text.as_py() or b"") for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(scores, pa.float64())], ["doc_id", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(scored, "doc_id long, score double").select(
        "doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= KEEP_SCORE).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, learned from the labels."""
    docs = read_input(spark, folder, "documents")
    return score_quality(docs, train_quality(docs, read_input(spark, folder, "labels")))


def keep_good(docs: DataFrame, network: ByteNetwork, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, with all their columns, whose text reaches the score to stay."""
    at = docs.columns.index(text_col)

    def passed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = [network.score((text.as_py() or "").encode()) >= KEEP_SCORE for text in batch.column(at)]
            yield batch.filter(pa.array(good, pa.bool_()))

    return docs.mapInArrow(passed, docs.schema)
