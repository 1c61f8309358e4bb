"""Key merges (upsert) between a target and a batch of source rows.

Semantics, the same for every variant:
  * a target row whose key equals a source row's key takes that source row's values (nulls included);
  * a source row matching no target key is inserted; repeated new keys are all inserted;
  * every other target row stays as it is; several target rows with one key are all updated;
  * null keys never match;
  * two source rows matching one target row make the merge ambiguous: it fails and nothing is written.
Values are chosen by presence flags, never by coalescing, so a null in the source overwrites.

Plan: the source is written first and read back, so it is computed once and Spark knows its true size. Spark
then broadcasts a small source, and target rows meet it without a shuffle; a large one is joined by a shuffle (a
left outer join of the target with the source, which adaptive execution splits when a key is skewed, and an
anti-join for the inserts). A merge into a lake table writes a whole new version; loads that come often and change
little are cheaper as deltas (:mod:`lakeforge.plans.merge_on_read`).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeforge.sources.files import saved
from lakeforge.sources.lake import LakeTable

_T, _S = "__in_target", "__in_source"


class AmbiguousMergeError(RuntimeError):
    """Several source rows match one target row."""


def ambiguous_keys(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keys that occur more than once in the source and exist in the target."""
    non_null = F.lit(True)
    for k in keys:
        non_null = non_null & F.col(k).isNotNull()
    dup = source.where(non_null).groupBy(*keys).count().where(F.col("count") > 1).select(*keys)
    return target.select(*keys).join(dup, list(keys), "left_semi").distinct()


def check_unambiguous(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> None:
    bad = ambiguous_keys(target, source, keys).limit(5).collect()
    if bad:
        raise AmbiguousMergeError(f"several source rows match one target row for keys {[tuple(r) for r in bad]}")


def _result_columns(target: DataFrame, source: DataFrame, evolve: bool) -> list[T.StructField]:
    fields = list(target.schema.fields)
    if evolve:
        have = {f.name for f in fields}
        fields += [f for f in source.schema.fields if f.name not in have]
    return fields


def merge_rows(target: DataFrame, source: DataFrame, keys: Sequence[str], update_cols: Sequence[str] | None = None,
               insert_cols: Sequence[str] | None = None, evolve: bool = False, held: DataFrame | None = None) -> DataFrame:
    """All rows of ``target`` after merging ``source`` into it by ``keys``.

    ``update_cols`` (default: every source column) are set on matched rows, other columns keep their
    target values; ``insert_cols`` (default: every source column) are filled on inserted rows, the rest are
    null. With ``evolve``, source-only columns are appended to the result (null on untouched rows).

    To find the inserts, the target's keys are read a second time. A caller that knows which keys the target has passes
    them as ``held``; it may leave out keys that the source lacks.
    """
    keys = list(keys)
    update_cols = list(source.columns) if update_cols is None else list(update_cols)
    insert_cols = list(source.columns) if insert_cols is None else list(insert_cols)
    fields = _result_columns(target, source, evolve)
    if not evolve:
        missing = [c for c in set(update_cols) | set(insert_cols) if c not in target.columns]
        if missing:
            raise ValueError(f"source columns {missing} are not in the target; merge with evolve=True")

    t = target.select(*[F.col(c).alias(f"t_{c}") for c in target.columns], F.lit(True).alias(_T))
    s = source.select(*[F.col(c).alias(f"s_{c}") for c in source.columns], F.lit(True).alias(_S))
    cond = [F.col(f"t_{k}") == F.col(f"s_{k}") for k in keys]
    cond_all = cond[0]
    for c in cond[1:]:
        cond_all = cond_all & c

    def pick(f: T.StructField, matched, inserted, has_target: bool = True):
        c = f.name
        tv = F.col(f"t_{c}") if c in target.columns and has_target else F.lit(None)
        sv = F.col(f"s_{c}") if c in source.columns else F.lit(None)
        on_match = sv if c in update_cols else tv
        on_insert = sv if c in insert_cols else F.lit(None)
        return F.when(matched, on_match).when(inserted, on_insert).otherwise(tv).cast(f.dataType).alias(c)

    # Target side: each target row meets at most one source row (ambiguity is checked before).
    joined = t.join(s, cond_all, "left")
    matched = F.col(_S).isNotNull()
    updated = joined.select(*[pick(f, matched, F.lit(False)) for f in fields])
    known = t if held is None else held.select(*[F.col(k).alias(f"t_{k}") for k in keys])
    hit_keys = (known.join(s.select(*[f"s_{k}" for k in keys]), cond_all, "left_semi")
                .select(*[F.col(f"t_{k}").alias(f"s_{k}") for k in keys]).distinct())
    inserts = s.join(hit_keys, [f"s_{k}" for k in keys], "left_anti")
    inserted = inserts.select(*[pick(f, F.lit(False), F.lit(True), False) for f in fields])
    return updated.unionByName(inserted)


def merge_into(table: LakeTable, source: DataFrame, update_cols: Sequence[str] | None = None,
               insert_cols: Sequence[str] | None = None, evolve: bool = False,
               committed_at: dt.datetime | None = None, held: DataFrame | None = None, base: int | None = None) -> int:
    """Merge ``source`` into a lake table by its key, as a new version whose number is returned.

    An ambiguous match fails with :class:`AmbiguousMergeError` before anything is written; the target is searched for
    one only if a source key repeats. If another writer commits to the table meanwhile, the merge fails rather than
    undo that commit. Keys passed as ``held`` (see :func:`merge_rows`) are those of version ``base``; the merge also fails
    if that is no longer the current one.
    """
    if not table.key:
        raise ValueError("merge_into needs a table with a key")
    base = table.version() if base is None else base
    source, target = saved(source), table.read(base)
    if evolve:
        for f in source.schema.fields:
            if f.name in target.columns and target.schema[f.name].dataType != f.dataType:
                raise TypeError(f"column {f.name} changes type from {target.schema[f.name].dataType} to {f.dataType}")
    if not source.where(F.col(table.key).isNotNull()).groupBy(table.key).count().where("count > 1").isEmpty():
        check_unambiguous(target, source, [table.key])
    return table.overwrite(merge_rows(target, source, [table.key], update_cols, insert_cols, evolve, held), committed_at, base)
