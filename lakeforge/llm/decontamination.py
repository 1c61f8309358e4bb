"""Benchmark passages in documents: winnowed fingerprints find candidates, exact word windows decide.

Everything here is DataFrame and SQL work; no row passes through Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeforge.llm.common import saved
from lakeforge.sources import read_input

#: Words that an item and a document must share in a row.
WINDOW_WORDS = 13
#: Words of a fingerprint. Every span of 13 shared words holds six of them, and both sides keep the least of six.
GRAM_WORDS = 8
#: A document is contaminated when at least one in this many of its words lies in such a window.
HIT_SHARE = 20

_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words_of(text: Column) -> Column:
    """Words of a text with A-Z in lower case; other letters keep their case. Null has no words."""
    lower = F.when(F.octet_length(text) == F.length(text), F.lower(text)).otherwise(
        F.translate(text, _CAPITALS, _CAPITALS.lower()))
    return F.array_remove(F.split(F.coalesce(lower, F.lit("")), _SEPARATORS), "")


def with_grams(df: DataFrame) -> DataFrame:
    """Add hashes ``g1, g2, g4, g8`` of the 1, 2, 4 and 8 words from each position of ``words``.

    A hash of 2n words combines two hashes of n words. Positions too near the end have meaningless values.
    """
    df = df.withColumn("g1", F.expr("transform(words, w -> xxhash64(w))"))
    for n in (1, 2, 4):
        df = df.withColumn(f"g{2 * n}", F.expr(f"transform(g{n}, (h, i) -> xxhash64(h, get(g{n}, i + {n})))"))
    return df


def window_hashes(width: int) -> Column:
    """Hash of the ``width`` words (1 to 15) from each position that has so many, as an array.

    Two overlapping hashes of n words cover a window of n to 2n words. Both come from one array, which keeps
    Spark from computing that array anew for each position.
    """
    n = 1 << (width.bit_length() - 1)
    return F.expr(f"slice(transform(g{n}, (h, i) -> xxhash64(h, get(g{n}, i + {width - n}))), 1, "
                  f"greatest(size(words) - {width - 1}, 0))")


def with_fingerprints(df: DataFrame) -> DataFrame:
    """Add ``fingerprints``: of each six neighbouring 8-word hashes the least, without repeats (winnowing)."""
    df = df.withColumn("least", F.expr(f"slice(g8, 1, greatest(size(words) - {GRAM_WORDS - 1}, 0))"))
    for step in (1, 2, 2):
        df = df.withColumn("least", F.expr(f"transform(least, (h, i) -> least(h, get(least, i + {step})))"))
    return df.withColumn("fingerprints", F.array_distinct("least")).drop("least")


def item_windows(items: DataFrame) -> DataFrame:
    """``(item_id, width, window)``: each 13 words of an item in a row, or all words of a shorter one."""
    grams = with_grams(items.select("item_id", words_of(F.col("text")).alias("words")))
    width = F.least(F.size("words"), F.lit(WINDOW_WORDS))
    hashes = F.coalesce(*[F.when(width == n, window_hashes(n)) for n in range(1, WINDOW_WORDS + 1)])
    return grams.select("item_id", width.alias("width"), F.explode_outer(hashes).alias("window")).where(
        "window is not null").distinct()


def find_contamination(docs: DataFrame, items: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Which words of each document stand in a 13-word window of a benchmark item (``item_id``, ``text``).

    Returns one row per input row: ``doc_id``, ``n_words``, ``n_hit`` (words inside any occurring window),
    ``n_items`` and ``items_sha256`` (items with occurring windows, as a count and as a digest of their sorted
    ids), ``contaminated`` (some hit, and at least a twentieth of the words). An item of fewer than 13 words is
    one window. Null or wordless texts hit nothing.

    Winnowing leaves about two in seven word positions to compare and still meets every shared span of 13 words.
    Only texts that share a fingerprint are then compared window by window, equal texts once. Items shorter
    than a window are looked up at every position. The item tables are written first, so Spark knows their true
    size when it chooses between a broadcast and a shuffle. Arrays are unnested by outer explodes: for the inner
    kind Spark would compute the whole array a second time, in a filter on its size.
    """
    text = F.col(text_col)
    digest = F.unhex(F.md5(F.coalesce(text, F.lit("")).cast("binary")))
    windows = saved(item_windows(items))
    known = saved(with_fingerprints(with_grams(items.select(words_of(F.col("text")).alias("words"))))
                  .select(F.explode_outer("fingerprints").alias("mark")).distinct())
    short = sorted(r.width for r in windows.where(F.col("width") < WINDOW_WORDS).select("width").distinct().collect())

    marked = with_fingerprints(with_grams(docs.select(
        F.col(id_col).alias("doc_id"), digest.alias("digest"), words_of(text).alias("words"))))
    marked = saved(marked.select("doc_id", "digest", F.size("words").cast("long").alias("n_words"), "fingerprints",
                                 *[F.array_distinct(window_hashes(n)).alias(f"short{n}") for n in short]))
    candidates = marked.select("digest", F.explode_outer("fingerprints").alias("mark")).join(known, "mark", "left_semi")
    for n in short:
        found = marked.select("digest", F.explode_outer(f"short{n}").alias("window")).join(
            windows.where(F.col("width") == n), "window", "left_semi")
        candidates = candidates.select("digest").union(found.select("digest"))
    candidates = saved(candidates.select("digest").distinct())

    suspects = (docs.select(digest.alias("digest"), text.alias("text")).join(candidates, "digest", "left_semi")
                .groupBy("digest").agg(F.any_value("text").alias("text")))
    suspects = with_grams(suspects.select("digest", words_of(F.col("text")).alias("words")))
    placed = [suspects.select("digest", F.lit(n).alias("width"), F.posexplode_outer(window_hashes(n)).alias("at", "window"))
              for n in (*short, WINDOW_WORDS)]
    hits = placed[0]
    for more in placed[1:]:
        hits = hits.union(more)
    hits = hits.join(windows, ["width", "window"]).groupBy("digest").agg(
        F.sort_array(F.collect_set(F.struct("at", "width"))).alias("spans"),
        F.sort_array(F.collect_set(F.col("item_id").cast("string"))).alias("items"))
    covered = F.expr("""aggregate(spans, named_struct('total', 0L, 'until', 0L), (s, x) -> named_struct(
        'total', s.total + greatest(0L, x.at + x.width - greatest(s.until, CAST(x.at AS LONG))),
        'until', greatest(s.until, CAST(x.at + x.width AS LONG))), s -> s.total)""")
    hits = hits.select("digest", covered.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
                       F.sha2(F.array_join("items", ","), 256).alias("items_sha256"))
    none = F.lit(0).cast("long")
    return (marked.select("doc_id", "digest", "n_words").join(hits, "digest", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", none).alias("n_hit"), F.coalesce("n_items", none).alias("n_items"),
                    F.coalesce("items_sha256", F.sha2(F.lit(""), 256)).alias("items_sha256"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (F.col("n_hit") * HIT_SHARE >= F.col("n_words"))))


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Contamination of every document with the benchmark items."""
    return find_contamination(read_input(spark, folder, "documents"), read_input(spark, folder, "benchmark"))
