"""Near-duplicate search by word shingles, MinHash and banding (LSH).

No pair of documents is compared unless the pair shares a band bucket:

1. A document's shingles are its runs of ``k`` consecutive words (the whole
   word sequence when shorter), each reduced to a 64-bit hash.
2. Documents with identical shingle sets (equal size and two independent
   64-bit hash sums) are collapsed to one representative, so exact copies
   never flood a bucket; their pairs have similarity 1.
3. Each representative gets ``bands * rows`` MinHash values; each band of
   ``rows`` values is one bucket key.  Two sets with Jaccard similarity s share
   a bucket with probability 1 - (1 - s^rows)^bands (16 bands of 5 rows: more
   than 0.99999 at s = 0.9, under 0.5 at s = 0.5).
4. Candidate pairs get their exact Jaccard index from the shingle sets and
   are kept at ``threshold`` or above.
5. Representatives are expanded back to the documents they stand for.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.model import spread
from strata.sinks.datasets import saved


def _shingle_sets(texts: pd.Series, k: int) -> pd.Series:
    def one(text):
        w = text.split() if text else []
        if not w:
            return np.zeros(0, "int64")
        starts = range(max(len(w) - k + 1, 1))
        hs = {xxhash.xxh64_intdigest(" ".join(w[i:i + k])) for i in starts}
        # Unsigned 64-bit digests as signed longs.
        return np.fromiter(hs, "uint64", len(hs)).view("int64")

    return texts.map(one)


def shingle_hashes(text: Column, k: int = 5) -> Column:
    """Distinct 64-bit hashes of the text's k-word shingles (empty for no words).

    Words are maximal runs of non-white-space characters (Python's ``split()``).
    The sliding window runs in a vectorized UDF, one Arrow batch of documents
    at a time; everything after it is JVM work.
    """
    from pyspark.sql import SparkSession

    from strata.session import bound_batches, ship_package

    spark = SparkSession.getActiveSession()
    if spark is not None:
        bound_batches(spark)
        ship_package(spark)
    udf = F.pandas_udf(lambda s: _shingle_sets(s, k), "array<bigint>")
    return udf(text)


def jaccard(a: Column, b: Column) -> Column:
    """Jaccard index of two arrays of distinct values."""
    return F.size(F.array_intersect(a, b)) / F.size(F.array_union(a, b))


def near_duplicate_pairs(docs: DataFrame, id_col: str, text_col: str, threshold: float = 0.8,
                         k: int = 5, bands: int = 16, rows: int = 5) -> DataFrame:
    """Pairs ``(id_a < id_b, jaccard)`` of documents with shingle similarity at
    least ``threshold``, found without comparing all pairs."""
    # The sets are worked out once and kept, as four steps below read them.
    texts = spread(docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")))
    sets = saved(texts.select("id", shingle_hashes(F.col("text"), k).alias("sh")), "shingles").where(F.size("sh") > 0)
    # One row per (document, shingle); MinHash values are plain aggregates over them.
    flat = sets.select("id", F.explode("sh").alias("h"))
    n = bands * rows
    sig = flat.groupBy("id").agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum(F.col("h").cast("decimal(38,0)")).alias("_s1"),
        F.sum(F.xxhash64("h").cast("decimal(38,0)")).alias("_s2"),
        *[F.min(F.xxhash64(F.lit(j), "h")).alias(f"_m{j}") for j in range(n)])
    # Identical shingle sets (same size and two independent hash sums) form one group.
    sig = sig.withColumn("set_key", F.xxhash64("_n", "_s1", "_s2"))
    groups = sig.groupBy("set_key").agg(F.min("id").alias("rep"))
    members = sig.join(groups, "set_key").select("id", "rep")
    reps = sig.join(groups.withColumnRenamed("rep", "id"), ["set_key", "id"])
    keys = F.array(*[F.xxhash64(F.lit(b), *[F.col(f"_m{b * rows + r}") for r in range(rows)])
                     for b in range(bands)])
    buckets = reps.select("id", F.posexplode(keys).alias("band", "bucket"))
    a, b = buckets.alias("a"), buckets.alias("b")
    cand = (a.join(b, (F.col("a.band") == F.col("b.band")) & (F.col("a.bucket") == F.col("b.bucket"))
                   & (F.col("a.id") < F.col("b.id")))
            .select(F.col("a.id").alias("ra"), F.col("b.id").alias("rb")).distinct())
    rep_sets = sets.join(reps.select("id"), "id")
    scored = (cand.join(rep_sets.select(F.col("id").alias("ra"), F.col("sh").alias("sa")), "ra")
              .join(rep_sets.select(F.col("id").alias("rb"), F.col("sh").alias("sb")), "rb")
              .select("ra", "rb", jaccard(F.col("sa"), F.col("sb")).alias("jaccard"))
              .where(F.col("jaccard") >= threshold))
    # Expand representatives to their members; copies of one set pair up with similarity 1.
    ma = members.select(F.col("rep").alias("ra"), F.col("id").alias("ia"))
    mb = members.select(F.col("rep").alias("rb"), F.col("id").alias("ib"))
    across = (scored.join(ma, "ra").join(mb, "rb")
              .select(F.least("ia", "ib").alias("a"), F.greatest("ia", "ib").alias("b"), "jaccard"))
    m1, m2 = members.alias("m1"), members.alias("m2")
    within = (m1.join(m2, (F.col("m1.rep") == F.col("m2.rep")) & (F.col("m1.id") < F.col("m2.id")))
              .select(F.col("m1.id").alias("a"), F.col("m2.id").alias("b"), F.lit(1.0).alias("jaccard")))
    return across.unionByName(within).select(
        F.col("a").alias(f"{id_col}_a"), F.col("b").alias(f"{id_col}_b"), "jaccard")
