"""Near-duplicate embeddings, by comparing vectors within the cells of spherical k-means.

Cell centres are fitted on a bounded sample; every vector is then filed in its
nearest cell and in those almost as near, so that near pairs share a cell though a
border runs between them.  There are as many cells as vectors call for: where these need more
than the sample can teach, each cell is parted again by the direction in which its vectors lie from
the centre.  Cells are compared in blocks of bounded size.  Equal
vectors are compared once, and blocks report counts and connecting links, never all pairs.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.llm.workers import prepare
from strata.operators.graph import component_links
from strata.session import checkpoint_root

MIN_COSINE = 0.95
#: Vectors that the cell centres are fitted on.
SAMPLE_VECTORS = 20_000
#: Vectors for each cell, and centres of the first level; all vectors are compared with each of these.
CELL_VECTORS, CENTRES = 500, 4096
#: A vector also joins cells whose centre's cosine is this much below the nearest one's; within a cell, parts of it.
MARGIN, PART_MARGIN = 0.05, 0.1
#: Vectors of a cell in one block.
BLOCK_VECTORS = 1024


def usable(embedding: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    limit = F.lit(float("inf"))
    return embedding.isNotNull() & F.forall(
        embedding, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double")) < limit))


def spherical_kmeans(vectors: np.ndarray, k: int, rounds: int = 10, seed: int = 1) -> np.ndarray:
    """``k`` unit centres for unit vectors; an empty cell keeps its centre."""
    centres = vectors[np.random.default_rng(seed).permutation(len(vectors))[:k]].copy()
    for _ in range(rounds):
        cell = np.concatenate([(vectors[at:at + 4096] @ centres.T).argmax(axis=1)
                               for at in range(0, len(vectors), 4096)])
        sums = np.zeros_like(centres)
        np.add.at(sums, cell, vectors)
        length = np.linalg.norm(sums, axis=1, keepdims=True)
        centres = np.where(length > 0, sums / np.where(length > 0, length, 1), centres)
    return centres


def _unit(vectors: pd.Series, width: int) -> np.ndarray:
    """Unit vectors as rows; shorter ones are filled up with zeros."""
    m = np.zeros((len(vectors), width))
    for row, v in enumerate(vectors):
        m[row, :len(v)] = v
    m /= np.abs(m).max(axis=1, keepdims=True)  # so that squares neither vanish nor overflow
    return m / np.linalg.norm(m, axis=1, keepdims=True)


@dataclass
class Cells:
    """Centres of cells and, from there, of the directions that part each of them."""

    centres: np.ndarray
    directions: np.ndarray

    @classmethod
    def fit(cls, vectors: np.ndarray, n: int) -> Cells:
        """Cells for ``n`` vectors like the given ones."""
        wanted = max(1, n // CELL_VECTORS)
        centres = spherical_kmeans(vectors, min(wanted, CENTRES))
        parts = -(-wanted // CENTRES)
        if parts == 1:
            return cls(centres, np.zeros((1, vectors.shape[1])))
        own = np.concatenate([(vectors[at:at + 4096] @ centres.T).argmax(axis=1) for at in range(0, len(vectors), 4096)])
        return cls(centres, spherical_kmeans(_away(vectors, centres[own]), parts))

    def of(self, vectors: np.ndarray, margin: float) -> list[np.ndarray]:
        """The cells that each vector is filed in, in ascending order."""
        near = vectors @ self.centres.T
        row, cell = np.nonzero(near >= near.max(axis=1, keepdims=True) - margin)
        parts = len(self.directions)
        if parts > 1:
            near = _away(vectors[row], self.centres[cell]) @ self.directions.T
            at, part = np.nonzero(near >= near.max(axis=1, keepdims=True) - PART_MARGIN)
            row, cell = row[at], cell[at] * parts + part
        return np.split(cell, np.searchsorted(row, np.arange(1, len(vectors))))


def _away(vectors: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Directions from unit centres to unit vectors, at right angles to the centre."""
    away = vectors - (vectors * centres).sum(axis=1, keepdims=True) * centres
    length = np.linalg.norm(away, axis=1, keepdims=True)
    return away / np.where(length > 0, length, 1)


def _met_before(cells: list[np.ndarray], cell: int) -> np.ndarray:
    """Whether two vectors share a cell before this one."""
    row = np.repeat(np.arange(len(cells)), [len(c) for c in cells])
    earlier = np.concatenate(cells) if cells else np.zeros(0, dtype=np.int64)
    row, earlier = row[earlier < cell], earlier[earlier < cell]
    column = np.unique(earlier, return_inverse=True)[1]
    member = np.zeros((len(cells), int(column.max(initial=-1)) + 1), dtype=np.float32)
    member[row, column] = 1
    return member @ member.T > 0


def _compare(rows: pd.DataFrame, cell: int, same: bool, width: int, min_cosine: float) -> pd.DataFrame:
    """Counts of links of a block's vectors (or between two blocks') and links that connect them.

    A pair that shares several cells is counted in the first of them.
    """
    ids, weight = rows["id"].to_numpy(), rows["copies"].to_numpy()
    unit, side = _unit(rows["embedding"], width), rows["block"].to_numpy()
    linked = unit @ unit.T >= min_cosine
    np.fill_diagonal(linked, False)
    if not same:
        linked &= side[:, None] != side[None, :]
    some = np.flatnonzero(linked.any(axis=1))
    linked, ids, weight = linked[np.ix_(some, some)], ids[some], weight[some]
    linked &= ~_met_before([rows["cells"].iat[i] for i in some], cell)
    root = ids.copy()
    while len(root):
        low = np.minimum(root, np.where(linked, root[None, :], np.iinfo(np.int64).max).min(axis=1))
        if (low == root).all():
            break
        root = low
    return pd.DataFrame({"id": ids, "root": root, "n": linked @ weight})


def near_duplicate_vectors(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
                           min_cosine: float = MIN_COSINE, margin: float = MARGIN) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for every row of ``vectors``.

    Rows link if their cosine is ``min_cosine`` or more; ``component_id`` is the smallest id that links
    lead to, and the row of that id is kept.  Null and zero vectors and those with a null or
    non-finite component link with nothing, nor do rows with a null id, whose component is null.  Repeated
    rows are vectors like others.
    """
    spark = vectors.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(embedding).alias("embedding"))
    good = usable(F.col("embedding")) & F.exists("embedding", lambda x: x != 0)
    distinct = (rows.where(good & F.col("vec_id").isNotNull()).groupBy("embedding")
                .agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")).checkpoint())
    n, width = distinct.agg(F.count(F.lit(1)), F.coalesce(F.max(F.size("embedding")), F.lit(0))).first()
    sample = distinct.orderBy(F.xxhash64("id"), "id").limit(SAMPLE_VECTORS).select("embedding").toPandas()
    cells = spark.sparkContext.broadcast(Cells.fit(_unit(sample["embedding"], width), n) if n else None)

    @F.pandas_udf("array<bigint>")
    def cells_of(found: pd.Series) -> pd.Series:
        return pd.Series(cells.value.of(_unit(found, width), margin), dtype="object")

    filed = (distinct.withColumn("cells", cells_of("embedding"))
             .withColumn("cell", F.explode("cells")).checkpoint())
    # At most one row per cell.
    blocks = filed.groupBy("cell").agg(F.ceil(F.count(F.lit(1)) / BLOCK_VECTORS).cast("int").alias("blocks"))
    met = (filed.join(F.broadcast(blocks), "cell")
           .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
           .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
           .withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other")))

    def compare(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        return _compare(group, int(key[0]), key[1] == key[2], width, min_cosine)

    found = (met.select("cell", "low", "high", "block", "id", "copies", "embedding", "cells")
             .groupBy("cell", "low", "high").applyInPandas(compare, "id bigint, root bigint, n bigint").checkpoint())
    links = found.groupBy("id").agg(F.sum("n").alias("n"))
    roots = component_links(found.select(F.col("id").alias("src"), F.col("root").alias("dst")))
    summary = (distinct.join(links, "id", "left").join(roots, "id", "left")
               .select("embedding", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
                       F.coalesce("component", "id").alias("component_id")))
    joined = (rows.where("vec_id is not null").join(summary, "embedding", "left")
              .unionByName(rows.where("vec_id is null"), allowMissingColumns=True))
    return (joined.select("vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
                          F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(False))))


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Link count and near-duplicate group of every embedding."""
    return near_duplicate_vectors(read(spark, tables_dir, "embeddings"))
