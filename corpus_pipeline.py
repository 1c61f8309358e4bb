"""Turn a table of raw documents into a training mix.

``STAGES`` names the steps in order. Each takes ``(spark, docs, folder)``, where ``docs`` is what the step before
kept and ``folder`` holds the other tables (``labels``, ``benchmark``). All but the last return documents with
their columns unchanged; the last says how many words the mix takes of each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import rows_without, saved
from lakeforge.llm.decontamination import find_contamination
from lakeforge.llm.line_templates import drop_recurring_lines
from lakeforge.llm.mixing import mix_sources
from lakeforge.llm.near_duplicates import near_duplicates
from lakeforge.llm.quality import keep_good, train_quality
from lakeforge.sources import read_input


def remove_poor_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return keep_good(docs, train_quality(docs, read_input(spark, folder, "labels")))


def remove_recurring_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop lines that recur in other documents, and documents of which nothing else is left."""
    shorter = drop_recurring_lines(docs.select(F.struct("*").alias("document"), "doc_id", "text"))
    row = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        row = row.withField("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return shorter.where((F.col("n_dropped") == 0) | F.col("text").rlike(r"\S")).select(row.alias("document")).select("document.*")


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near copies: that with the smallest id, null last.

    Rows are numbered first, so that repeated and missing ids don't matter. The numbers are written, as a second
    reading of ``docs`` could number its rows differently.
    """
    numbered = saved(docs.select(F.struct("*").alias("document"), "doc_id", "text",
                                 F.monotonically_increasing_id().alias("row_number")))
    groups = near_duplicates(numbered, "row_number").select(F.col("doc_id").alias("row_number"), "component_id")
    rows = saved(groups.join(numbered.select("row_number", "doc_id"), "row_number"))
    first = rows.groupBy("component_id").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row_number")).alias("first"))
    copies = rows.join(first.select("first.row_number"), "row_number", "left_anti").select("row_number")
    return rows_without(numbered, "row_number", saved(copies)).select("document.*")


def remove_contaminated(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that repeat benchmark passages. The text alone decides, whatever the id."""
    keyed = docs.select(F.struct("*").alias("document"), "text", F.xxhash64("text").alias("text_hash"))
    found = find_contamination(keyed, read_input(spark, folder, "benchmark"), "text_hash").where("contaminated")
    return rows_without(keyed, "text_hash", saved(found.select(F.col("doc_id").alias("text_hash")).distinct())).select("document.*")


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """How many words of each document the training mix takes."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", remove_poor_documents),
    ("line deduplication", remove_recurring_lines),
    ("near-duplicate removal", remove_near_duplicates),
    ("benchmark decontamination", remove_contaminated),
    ("source mix", mix),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents in ``folder``. Each stage is written before the next one reads it."""
    docs = read_input(spark, folder, "documents")
    for _, stage in STAGES:
        docs = saved(stage(spark, docs, folder))
    return docs
