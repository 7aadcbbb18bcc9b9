"""String-similarity joins that avoid comparing every pair of values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def deletion_variants(values: DataFrame, column: str) -> DataFrame:
    """``(value, pos, variant)``: each value with one code point removed at ``pos``."""
    v = F.col(column)
    positions = F.sequence(F.lit(0), F.char_length(v) - 1)
    exploded = values.where(F.char_length(v) > 0).select(
        v.alias("value"), F.explode(positions).alias("pos"))
    variant = F.concat(F.expr("substring(value, 1, pos)"), F.expr("substring(value, pos + 2)"))
    return exploded.select("value", "pos", variant.alias("variant"))


def edit_distance_one_pairs(values: DataFrame, column: str) -> DataFrame:
    """Links ``(src, dst)`` whose closure joins every two distinct values at
    edit distance one (one insertion, deletion or substitution of a code point).

    * Substitution: two values of equal length that differ at position ``pos``
      share the deletion variant at ``pos``.  Every value of such a group is at
      distance one from every other, so each is linked to the group's smallest
      value instead of emitting all pairs.
    * Insertion or deletion: the shorter value equals a deletion variant of
      the longer one, which is an equi-join on the variant.

    Work and output are linear in the total length of the values.
    """
    distinct = values.select(F.col(column).alias("value")).where(F.col("value").isNotNull()).distinct()
    variants = deletion_variants(distinct, "value")
    roots = variants.groupBy("variant", "pos").agg(F.min("value").alias("root"))
    substitution = (variants.join(roots, ["variant", "pos"])
                    .where(F.col("value") != F.col("root"))
                    .select(F.col("value").alias("src"), F.col("root").alias("dst")))
    shorter = distinct.select(F.col("value").alias("variant"))
    indel = variants.join(shorter, "variant").select(F.col("value").alias("src"),
                                                     F.col("variant").alias("dst"))
    return substitution.unionByName(indel).distinct()
