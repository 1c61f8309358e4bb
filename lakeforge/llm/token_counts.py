"""Token counts without token ids: each distinct pre-token of the corpus is counted once and weighted by its frequencies."""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import defaultdict
from collections.abc import Iterator
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import saved
from lakeforge.sources import read_input

TOKEN_LIMIT = 1024
#: Characters of text that form a block, whose frequencies stay together in one row.
BLOCK_CHARS = 1 << 23
#: Places where a byte-level splitter always cuts: before a single blank between two other characters.
_CUT = re.compile(r"(?<=\S)(?= \S)")


class PreTokens:
    """Splits texts into the pre-tokens of a ``tokenizers`` tokenizer and counts the pieces of single ones."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        self.added = [token.content for token in self.tokenizer.get_added_tokens_decoder().values()]
        splitter = json.loads(definition).get("pre_tokenizer") or {}
        self.by_blanks = splitter.get("type") == "ByteLevel" and splitter["use_regex"] and not splitter["add_prefix_space"]

    def whole(self, text: str) -> int | None:
        """Tokens of a text that spells an added token, which the library finds before it splits; else None."""
        if any(content in text for content in self.added):
            return len(self.tokenizer.encode(text, add_special_tokens=False))
        return None

    def frequencies(self, texts: list[str]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Distinct pre-tokens; for each pair of a text and one of them ``text * len(distinct) + pre-token``; frequencies.

        Pairs ascend. Where the splitter allows, texts are cut at blanks first, and only distinct chunks are split any further.
        """
        if self.tokenizer.normalizer:
            texts = [self.tokenizer.normalizer.normalize_str(text) for text in texts]
        chunks = [_CUT.split(text) if self.by_blanks else [text] for text in texts]
        known: dict[str, int] = defaultdict(count().__next__)
        chunk = np.fromiter(map(known.__getitem__, chain.from_iterable(chunks)), np.int64)
        text = np.repeat(np.arange(len(texts)), [len(c) for c in chunks])
        names: dict[str, int] = defaultdict(count().__next__)
        split = [[names[piece] for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(c)] for c in known]
        sizes = np.array([len(pieces) for pieces in split], np.int64)
        firsts = np.cumsum(sizes) - sizes
        pieces = np.fromiter(chain.from_iterable(split), np.int64)
        repeats = sizes[chunk]
        ends = np.cumsum(repeats)
        place = np.arange(ends[-1] if len(ends) else 0) + np.repeat(firsts[chunk] - (ends - repeats), repeats)
        return list(names), *np.unique(np.repeat(text, repeats) * len(names) + pieces[place], return_counts=True)

    def count(self, pre_token: str) -> int:
        return len(self.tokenizer.model.tokenize(pre_token))


def packed(pairs: np.ndarray, times: np.ndarray) -> bytes:
    """Both arrays in little space: ascending pairs as steps, and the bytes of equal weight side by side."""
    values = np.concatenate([np.diff(pairs, prepend=0), times]).astype(np.int64)
    return pa.compress(values.view(np.uint8).reshape(-1, 8).T.tobytes(), codec="zstd", asbytes=True)


def unpacked(data: bytes, count: int) -> tuple[np.ndarray, np.ndarray]:
    planes = np.frombuffer(pa.decompress(data, 16 * count, codec="zstd", asbytes=True), np.uint8).reshape(8, -1)
    steps, times = np.ascontiguousarray(planes.T).view(np.int64).reshape(2, -1)
    return np.cumsum(steps), times


def count_tokens(docs: DataFrame, tokenizer_path: str, limit: int = TOKEN_LIMIT, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """Tokens of every whole text: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens``, ``over_limit``.

    ``tokenizer_path`` names a ``tokenizers`` JSON file; its content goes to the executors, which need no copy.
    No begin, end or other token is added, and nothing is cut or padded. A text that spells a special token
    gets that token, as the library does by default. Null texts are empty. One row per input row.

    Tasks write the frequencies of each block of texts to one row, with the block's distinct pre-tokens. Equal ones of all
    blocks then meet and are counted once; the counts are joined to the blocks, whose tasks multiply and sum. Frequencies
    never leave their block, so a word in every text weighs no more than any other. A pre-token that a block holds only
    once is counted there, which takes less than to send it.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        definition = docs.sparkSession.sparkContext.broadcast(file.read())

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter = PreTokens(definition.value)

        def block() -> pa.RecordBatch:
            whole = [splitter.whole(text) for text in texts]
            names, pairs, times = splitter.frequencies(["" if n is not None else t for t, n in zip(texts, whole)])
            tokens = np.array([n or 0 for n in whole])
            text, name = np.divmod(pairs, max(len(names), 1))
            once = np.bincount(name, times, len(names)) == 1
            here = once[name]
            np.add.at(tokens, text[here], [splitter.count(names[k]) for k in name[here]])
            names = [names[k] for k in np.flatnonzero(~once)]
            pairs, times = (text * len(names) + (np.cumsum(~once) - 1)[name])[~here], times[~here]
            return pa.RecordBatch.from_arrays(
                [pa.array([uuid.uuid4().int >> 65]), pa.array([ids], pa.list_(pa.int64())), pa.array([sizes], pa.list_(pa.int64())),
                 pa.array([tokens], pa.list_(pa.int64())), pa.array([names], pa.list_(pa.string())),
                 pa.array([len(pairs)]), pa.array([packed(pairs, times)], pa.binary())],
                ["block", "ids", "sizes", "tokens", "names", "pairs", "frequencies"])

        ids, sizes, texts, held = [], [], [], 0
        for batch in batches:
            for doc_id, size, text in zip(*(batch.column(k).to_pylist() for k in ("doc_id", "n_bytes", "text"))):
                ids.append(doc_id)
                sizes.append(size)
                texts.append(text)
                held += len(text)
                if held >= BLOCK_CHARS:
                    yield block()
                    ids, sizes, texts, held = [], [], [], 0
        if ids:
            yield block()

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        splitter, last, size = PreTokens(definition.value), None, 0
        for batch in batches:
            pieces = []
            for name in batch.column("name").to_pylist():
                if name != last:
                    last, size = name, splitter.count(name)
                pieces.append(size)
            yield pa.RecordBatch.from_arrays([batch.column("block"), batch.column("place"), pa.array(pieces, pa.int32())],
                                             ["block", "place", "pieces"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                ids, sizes, tokens, counts = (batch.column(c)[k].values for c in ("ids", "sizes", "tokens", "counts"))
                tokens = tokens.to_numpy().copy()
                if counts is not None:
                    pairs, times = unpacked(batch.column("frequencies")[k].as_py(), batch.column("pairs")[k].as_py())
                    pieces = np.zeros(len(counts), np.int64)
                    pieces[counts.field("place").to_numpy()] = counts.field("pieces").to_numpy()
                    np.add.at(tokens, pairs // len(pieces), pieces[pairs % len(pieces)] * times)
                yield pa.RecordBatch.from_arrays([ids, sizes, pa.array(tokens)], ["doc_id", "n_bytes", "n_tokens"])

    text = F.coalesce(F.col(text_col), F.lit(""))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.octet_length(text).cast("long").alias("n_bytes"),
                        text.alias("text"))
    blocks = saved(texts.mapInArrow(split, "block long, ids array<long>, sizes array<long>, tokens array<long>, "
                                           "names array<string>, pairs long, frequencies binary"))
    names = blocks.select("block", F.posexplode("names").alias("place", "name"))
    pieces = names.repartition("name").sortWithinPartitions("name").mapInArrow(counted, "block long, place int, pieces int")
    counts = pieces.groupBy("block").agg(F.collect_list(F.struct("place", "pieces")).alias("counts"))
    return blocks.drop("names").join(counts, "block", "left").mapInArrow(
        summed, "doc_id long, n_bytes long, n_tokens long").withColumn("over_limit", F.col("n_tokens") > limit)


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document under the 50k byte-level vocabulary in ``TOKENIZER_DIR``."""
    return count_tokens(read_input(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
