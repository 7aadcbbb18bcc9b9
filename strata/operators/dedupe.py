"""Row selection per key and duplicate handling.

The pick-one-row-per-key operators are aggregates, not window functions:
``max``/``min`` over a struct is combined map-side before the shuffle, so a
key holding a third of all rows is reduced to one row per input partition
instead of being sorted in a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  columns: Sequence[str] | None, pick) -> DataFrame:
    keys = list(keys)
    order = list(order)
    cols = list(columns) if columns is not None else [c for c in df.columns if c not in keys]
    rest = [c for c in cols if c not in order and c not in keys]
    # Struct order = ordering columns first, then the remaining columns, which
    # makes the choice among rows tied on ``order`` deterministic.
    rec = F.struct(*[F.col(c) for c in order + rest])
    out = df.groupBy(*keys).agg(pick(rec).alias("_pick"))
    return out.select(*keys, *[F.col(f"_pick.{c}").alias(c) for c in cols if c not in keys])


def latest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row greatest by ``order`` (then by the other columns)."""
    return _pick_per_key(df, keys, order, columns, F.max)


def earliest_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                     columns: Sequence[str] | None = None) -> DataFrame:
    """One row per key: the row smallest by ``order`` (then by the other columns)."""
    return _pick_per_key(df, keys, order, columns, F.min)


def merge_latest(current: DataFrame | None, incoming: DataFrame, keys: Sequence[str],
                 order: Sequence[str]) -> DataFrame:
    """Upsert ``incoming`` into ``current`` by key: a row replaces the current one
    only when it is later by ``order``.  Merging in any split of batches ends in
    the same table, because the result is the latest row over everything seen."""
    cols = incoming.columns
    both = incoming if current is None else current.select(*cols).unionByName(incoming)
    return latest_per_key(both, keys, order, [c for c in cols if c not in keys]).select(*cols)


def distinct_rows(df: DataFrame) -> DataFrame:
    """One copy of each identical row (NULLs compare equal)."""
    return df.distinct()


def duplicate_groups(df: DataFrame, id_col: str, value_col: str) -> DataFrame:
    """Ids sharing an identical value, for values held by two or more rows.

    Returns ``canonical`` (smallest id), ``copies`` and the sorted ids.
    Values are grouped by their SHA-256 digest, so only 32 bytes per row cross
    the shuffle instead of whole values.
    """
    g = (df.groupBy(F.sha2(F.col(value_col), 256).alias("_h"))
         .agg(F.count(F.lit(1)).alias("copies"), F.min(id_col).alias("canonical"),
              F.sort_array(F.collect_list(id_col)).alias("ids")))
    return g.where(F.col("copies") >= 2).drop("_h")
