"""Mix sources to target weights: weighted sampling without replacement up to a word budget for each source."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeforge.llm.common import WORD_PATTERN, saved
from lakeforge.operators.changes import dense_sequence
from lakeforge.sources import read_input

SOURCE_WEIGHTS = (3, 1, 2)
#: Words of the mix as a share of all words, and the most that a source may be repeated.
MIX_SHARE, MOST_EPOCHS = 1.5, 2
#: Marks that prose rarely holds: table rules, markup remains, runs of punctuation.
_ODD_MARKS = r"[^\p{L}\p{N}\s]{2,}|[|#$%&*@<>{}\\^~=_]"


def prose_quality(text: Column, words: Column) -> Column:
    """A weight from 0.05 to 1 that falls with the share of words that carry marks prose rarely holds."""
    return F.greatest(F.lit(0.05), 1 - F.coalesce(F.regexp_count(text, F.lit(_ODD_MARKS)) / F.nullif(words, F.lit(0)),
                                                  F.lit(0.0)))


def allocate(sources: DataFrame, budget: float, most_epochs: float = MOST_EPOCHS) -> DataFrame:
    """Add ``target``: the budget shared by ``weight``, at most ``most_epochs`` times ``source_size`` each.

    What a full source can't take goes to the others by weight. The shares are ``min(most, level * weight)``;
    each pass over the sources raises the level until no further source is full. Only two sums per pass
    reach the driver.
    """
    most, level, before = F.col("source_size") * float(most_epochs), 0.0, None
    while level != before:
        before = level
        full = most <= F.lit(before) * F.col("weight")
        taken, weight = sources.agg(F.sum(F.when(full, most).otherwise(0.0)),
                                    F.sum(F.when(full, 0.0).otherwise(F.col("weight")))).first()
        level = max(level, (budget - taken) / weight) if weight else before
    return sources.withColumn("target", F.least(most, F.lit(level) * F.col("weight")))


def mix_sources(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, share: float = MIX_SHARE,
                most_epochs: float = MOST_EPOCHS, quality: Column | None = None, id_col: str = "doc_id",
                source_col: str = "source", text_col: str = "text", seed: int = 17) -> DataFrame:
    """How many words of each document a mix of sources takes.

    The sources, by code point with null last, weigh ``weights`` in turn and share ``share`` times all words,
    none more than ``most_epochs`` times its own. A source first gives as many complete epochs as its target
    holds. For the rest its documents are ordered by exponential keys ``-ln(u) / quality`` (Efraimidis and
    Spirakis) and taken until the target is met; the last one is cut at the budget. ``u`` comes from a hash of
    the id, so reruns agree. ``quality`` (a positive column of ``docs``) defaults to :func:`prose_quality`.

    Returns one row per input row: ``doc_id``, ``size`` (words), ``source_size``, ``target`` (both of its
    source), ``taken`` (words with repeats), ``source``. Null texts have size 0; an empty source has target 0.

    Running sums are kept over range partitions of (source, key), so a source may hold any share of the rows.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORD_PATTERN)), F.lit(0)).cast("long")
    uniform = (F.xxhash64(F.lit(seed), F.col(id_col)).bitwiseAND(F.lit((1 << 52) - 1)) + 0.5) / float(1 << 52)
    weight = prose_quality(F.col(text_col), size) if quality is None else quality
    sized = saved(docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"), size.alias("size"),
                              (-F.log(uniform) / weight).alias("key")))

    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    turns = F.array(*[F.lit(float(w)) for w in weights])
    totals = saved(dense_sequence(totals, [F.col("source").asc_nulls_last()], "turn", 0).withColumn(
        "weight", F.get(turns, (F.col("turn") % len(weights)).cast("int"))).drop("turn"))
    words = totals.agg(F.coalesce(F.sum("source_size"), F.lit(0))).first()[0]
    targets = allocate(totals, share * words, most_epochs)

    ranged = saved(sized.repartitionByRange("source", "key", "doc_id").withColumn("part", F.spark_partition_id()))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = (ranged.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
             .withColumn("before", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
             .select(F.col("source").alias("of"), F.col("part").alias("at"), "before"))
    parts = parts.join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source", "weight")
    within = Window.partitionBy("source", "part").orderBy("key", "doc_id", "size").rowsBetween(
        Window.unboundedPreceding, -1)
    placed = (ranged.withColumn("within", F.coalesce(F.sum("size").over(within), F.lit(0)))
              .join(parts, F.col("of").eqNullSafe(F.col("source")) & (F.col("at") == F.col("part"))))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.greatest("source_size", F.lit(1)))).otherwise(0)
    rest = budget - epochs * F.col("source_size") - F.col("before") - F.col("within")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select("doc_id", "size", "source_size", "target", taken.cast("long").alias("taken"), "source")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Mix of all documents."""
    return mix_sources(read_input(spark, folder, "documents"))
