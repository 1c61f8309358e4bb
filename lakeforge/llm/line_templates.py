"""Lines that recur across documents, found as log templates: equal but for a few variable fields."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import saved
from lakeforge.sources import read_input

#: Leading tokens on the way to a leaf of the tree, after the token count.
LEADING_TOKENS = 3
#: The share of a line's characters that may be numbers, and the tokens of a line that may have a variable field.
NUMBER_SHARE, FIELD_TOKENS = 0.25, 8
#: Different documents in which a field must take a new value each before it counts as variable.
FIELD_DOCUMENTS = 10

_NUMBER = re.compile(r"\d+")


def parse_line(line: str) -> tuple[int, int, list[int]] | None:
    """``(leaf, line, fields)`` hashes of a line, None for a blank one.

    Numbers count as variable, the text around them does not. A line of which they make up more than
    :data:`NUMBER_SHARE` counts as one token, so only its exact copies match. The leaf is the token count with the
    leading tokens. ``fields`` has a hash for each stretch of up to a quarter of the tokens after them, of all tokens but
    those: lines that differ in that stretch alone have the same one.
    """
    words = line.split()
    if not words:
        return None
    if numbers := _NUMBER.findall(line):
        few = sum(map(len, numbers)) <= NUMBER_SHARE * sum(map(len, words))
        words = _NUMBER.sub("*", line).split() if few else [" ".join(words)]
    count, fields = len(words), []
    leaf = xxhash.xxh3_64_intdigest(f"{count} {' '.join(words[:LEADING_TOKENS])}")
    if count >= FIELD_TOKENS:
        step = count // 8
        parts = [xxhash.xxh3_64_digest(" ".join(words[k:k + step])) for k in range(LEADING_TOKENS, count, step)]
        fields = [xxhash.xxh32_intdigest(b"".join(parts[:k] + parts[k + 2:])) - 2**31 for k in range(len(parts) - 1)]
    return leaf - 2**63, xxhash.xxh3_64_intdigest(" ".join(words)) - 2**63, fields


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each line of a document once, with its number."""
    for batch in batches:
        rows, found = [], []
        for row, text in enumerate(batch.column("text")):
            seen = set()
            for number, line in enumerate((text.as_py() or "").split("\n")):
                parsed = parse_line(line)
                if parsed:
                    rows.append(row)
                    found.append((number, parsed[1] not in seen, *parsed))
                    seen.add(parsed[1])
        numbers, first, leaves, lines, fields = zip(*found) if found else [[]] * 5
        docs = [batch.column(name).take(pa.array(rows, pa.int64())) for name in ("doc_id", "digest")]
        yield pa.RecordBatch.from_arrays(
            [*docs, pa.array(numbers, pa.int32()), pa.array(first, pa.bool_()), pa.array(leaves, pa.int64()),
             pa.array(lines, pa.int64()), pa.array(fields, pa.list_(pa.int32()))],
            ["doc_id", "digest", "number", "first", "leaf", "line", "fields"])


def drop_recurring_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Drop lines whose template recurs in other documents, but for its first occurrence.

    A tree of fixed depth sorts the lines: by token count, by the leading tokens, and by the tokens outside of one field.
    A line recurs if another document has it too, numbers aside where they are at most a quarter of the line; rows of a
    table, say, match only exact copies. Lines that differ in one field, up to a quarter of eight or more tokens, are one
    template only if at least :data:`FIELD_DOCUMENTS` documents bring a new value: a footer with changing names, not two
    sentences that say different things. The first occurrence is that in the document with the smallest id (null last).

    Returns the input with ``text_col`` shortened and two more columns, which replace any of their names:
    ``n_lines`` (lines that aren't blank) and ``n_dropped``. Null texts stay null; repeated rows count as one document.
    Every step is an aggregation or a join, so no leaf of the tree ever meets in one task.
    """
    digest = F.unhex(F.md5(F.coalesce(F.col(text_col), F.lit("")).cast("binary")))
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), digest.alias("digest"),
                        F.col(text_col).alias("text"))
    lines = saved(texts.mapInArrow(_parsed, "doc_id long, digest binary, number int, first boolean, leaf long, line long, "
                                            "fields array<int>"))
    order = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "digest")
    distinct = saved(lines.where("first").groupBy("leaf", "line").agg(
        F.min(order).alias("doc"), F.max(order).alias("last"), F.any_value("fields").alias("fields")))
    wide = distinct.where(F.size("fields") > 0).groupBy("leaf").count().where(F.col("count") >= FIELD_DOCUMENTS).select("leaf")
    keys = ["leaf", "place", "field"]
    varied = distinct.join(wide, "leaf", "left_semi").select("leaf", "line", "doc", F.posexplode("fields").alias("place", "field"))
    varied = saved(varied)
    templates = varied.groupBy(*keys, "doc").agg(F.lit(1).alias("one")).groupBy(*keys).agg(
        F.count("*").alias("documents"), F.min("doc").alias("first")).where(F.col("documents") >= FIELD_DOCUMENTS)
    common = (distinct.where("doc <> last").select("line", "doc")
              .union(varied.join(templates, keys).select("line", "first")).groupBy("line").agg(F.min("doc").alias("doc")))
    common = saved(common.select("line", F.col("doc.doc_id").alias("kept_id"), F.col("doc.digest").alias("kept_digest")))
    kept = F.col("doc_id").eqNullSafe(F.col("kept_id")) & (F.col("digest") == F.col("kept_digest"))
    changes = (lines.select("doc_id", "digest", "line", "number").join(common, "line", "left")
               .groupBy("doc_id", "digest").agg(
                   F.countDistinct("number").alias("n_lines"),
                   F.collect_set(F.when(F.col("kept_digest").isNotNull() & ~kept, F.col("number"))).alias("gone"))
               .select(F.col("doc_id").alias("of_id"), F.col("digest").alias("of_digest"), "n_lines", "gone"))

    packed = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("doc_id"), digest.alias("digest"))
    found = packed.join(changes, F.col("doc_id").eqNullSafe(F.col("of_id")) & (packed["digest"] == F.col("of_digest")), "left")
    text = F.col("row")[text_col]
    rest = F.filter(F.split(text, "\n"), lambda line, at: ~F.array_contains("gone", at))
    shorter = F.when(F.size("gone") > 0, F.array_join(rest, "\n")).otherwise(text)
    return found.select(
        *[(shorter if c == text_col else F.col("row")[c]).alias(c) for c in docs.columns if c not in ("n_lines", "n_dropped")],
        F.coalesce("n_lines", F.lit(0)).cast("long").alias("n_lines"),
        F.greatest(F.size("gone"), F.lit(0)).cast("long").alias("n_dropped"))


def documents_without_recurring_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the lines that recur elsewhere."""
    docs = read_input(spark, folder, "documents").select("doc_id", "text")
    return drop_recurring_lines(docs)
