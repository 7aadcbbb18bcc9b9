"""Embedding whitening on distributed block matrices.

The distinct vectors, centred, are the numbered rows of a block matrix.  Its transpose
times itself is the scatter matrix, which is as wide as a vector and is taken apart
locally; the block matrix times the whitening matrix then projects all vectors.
"""

from __future__ import annotations

from itertools import accumulate, combinations_with_replacement

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.mllib.linalg import DenseMatrix
from pyspark.mllib.linalg.distributed import BlockMatrix, IndexedRowMatrix
from pyspark.mllib.util import MLUtils
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.llm.vectors import usable
from strata.llm.workers import prepare
from strata.session import checkpoint_root

#: Components returned for each vector.
COMPONENTS = 4
#: Steps that a vector's components are rounded down to, for each unit.
STEPS = 256
#: Vectors in one block of the matrix, and blocks whose products are summed in one task.
BLOCK_ROWS, TASK_BLOCKS = 1024, 64
#: A component with a smaller share of the largest variance has none.
NO_VARIANCE = 1e-12

RESULT = ("vec_id long, component int, n long, deviation long, whitened double, explained double, "
          "identity_error double")


def numbered(rows: DataFrame, name: str) -> DataFrame:
    """``rows``, a checkpointed table, with a gapless number from 0 in the column ``name``.

    Only the number of rows in each partition goes to the driver.
    """
    spark = rows.sparkSession
    placed = rows.withColumn("_partition", F.spark_partition_id()).withColumn("_id", F.monotonically_increasing_id())
    sizes = sorted(placed.groupBy("_partition").agg(F.count(F.lit(1)), F.min("_id")).collect())
    starts = [0, *accumulate(n for _, n, _ in sizes)]
    shift = spark.createDataFrame([(p, start - low) for (p, _, low), start in zip(sizes, starts)],
                                  "_partition int, _shift long")
    return (placed.join(F.broadcast(shift), "_partition").withColumn(name, F.col("_id") + F.col("_shift"))
            .drop("_partition", "_id", "_shift"))


def scatter(rows: BlockMatrix) -> np.ndarray:
    """The transpose of ``rows`` times ``rows``.

    The result is one block.  Summed by one task it would need the whole matrix there, so the
    product's inner dimension is split; only the Scala method takes the number of splits.
    """
    splits = max(1, -(-rows.numRowBlocks // TASK_BLOCKS))
    turned = rows.transpose()
    product = turned._java_matrix_wrapper.call("multiply", rows._java_matrix_wrapper._java_model, splits)
    return BlockMatrix(product, turned.rowsPerBlock, rows.colsPerBlock).toLocalMatrix().toArray()


def whitening_matrix(covariance: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The strongest eigenvectors over the square root of their variance, as columns, and these variances.

    A component without variance is a column of zeros.
    """
    variance, vectors = np.linalg.eigh(covariance)
    strongest = np.argsort(-variance, kind="stable")[:components]
    variance, vectors = variance[strongest], vectors[:, strongest]
    some = variance > NO_VARIANCE * max(variance[0], 0)
    return np.where(some, vectors / np.sqrt(np.where(some, variance, 1)), 0), np.where(some, variance, 0)


def whiten(vectors: DataFrame, vec_id: str = "vec_id", embedding: str = "embedding",
           components: int = COMPONENTS) -> DataFrame:
    """Each vector on the strongest components of all vectors, scaled to variance 1.

    Components are rounded down to steps of 1/256 first, and equal vectors count once when the
    covariance is fitted.  Returns a row per vector and component: ``n`` distinct vectors, the vector's squared
    distance from their mean times ``n`` squared (``deviation``, null if it passes 64 bits), its ``whitened``
    coordinate (null for a component without variance), the component's share of all variance (``explained``), and how far the
    covariance of all coordinates is from the identity at most (``identity_error``).

    Vectors that are null or hold a null or non-finite component have no rows; shorter vectors are
    filled up with zeros.  Repeated and null ids keep their rows.
    """
    spark = vectors.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    steps = F.transform(embedding, lambda c: F.floor(c.cast("double") * STEPS))
    rows = vectors.where(usable(F.col(embedding))).select(F.col(vec_id).alias("vec_id"), steps.alias("x"))
    width = rows.agg(F.max(F.size("x"))).first()[0] or 0
    if not width:
        return spark.createDataFrame([], RESULT)
    filled = F.concat("x", F.array_repeat(F.lit(0).cast("long"), F.lit(width) - F.size("x")))
    # Two independent 64-bit hashes stand for a vector wherever it is only looked up.
    rows = rows.select("vec_id", filled.alias("x")).select("vec_id", "x", F.xxhash64("x").alias("h1"), F.xxhash64(F.lit(1), "x").alias("h2"))
    fit = rows.groupBy("h1", "h2").agg(F.first("x").alias("x")).checkpoint()
    n, *sums = fit.agg(F.count(F.lit(1)), *[F.sum(F.col("x")[i].cast("decimal(38,0)")).cast("long") for i in range(width)]).first()

    total = F.array(*[F.lit(s).cast("long") for s in sums])
    away = F.zip_with("x", total, lambda x, s: F.try_subtract(F.try_multiply(x, F.lit(n).cast("long")), s))
    squares = F.aggregate(away, F.lit(0).cast("long"), lambda all_, d: F.try_add(all_, F.try_multiply(d, d)))
    fit = numbered(fit, "row").withColumn("deviation", squares)
    centred = F.zip_with("x", F.array(*[F.lit(s / n) for s in sums]), lambda x, mean: x.cast("double") - mean)
    indexed = MLUtils.convertVectorColumnsFromML(fit.select("row", array_to_vector(centred).alias("x")), "x")
    matrix = IndexedRowMatrix(indexed, n, width).toBlockMatrix(BLOCK_ROWS, width)

    covariance = scatter(matrix) / n
    onto, variance = whitening_matrix(covariance, components)
    kept = len(variance)
    projection = spark.sparkContext.parallelize([((0, 0), DenseMatrix(width, kept, onto.ravel(order="F")))], 1)
    blocks = matrix.multiply(BlockMatrix(projection, width, kept)).blocks
    lines = blocks.flatMap(lambda block: ((block[0][0] * BLOCK_ROWS + at, line)
                                          for at, line in enumerate(block[1].toArray().tolist())))
    projected = spark.createDataFrame(lines, "row long, w array<double>", verifySchema=False).checkpoint()

    pairs = [(i, j) for i, j in combinations_with_replacement(range(kept), 2) if variance[i] and variance[j]]
    found = projected.agg(F.count(F.lit(1)), *[F.covar_pop(F.col("w")[i], F.col("w")[j]) for i, j in pairs]).first()[1:]
    error = max((abs(c - (i == j)) for c, (i, j) in zip(found, pairs)), default=0.0)

    trace = float(np.trace(covariance))
    of = F.array(*[F.struct(F.lit(i + 1).alias("component"),
                            (F.col("w")[i] if v else F.lit(None).cast("double")).alias("whitened"),
                            F.lit(float(v / trace) if v else 0.0).alias("explained")) for i, v in enumerate(variance)])
    summary = fit.join(projected, "row").select("h1", "h2", "deviation", of.alias("of"))
    return (rows.select("vec_id", "h1", "h2").join(summary, ["h1", "h2"])
            .select("vec_id", "deviation", F.explode("of").alias("of"))
            .select("vec_id", "of.component", F.lit(n).cast("long").alias("n"), "deviation", "of.whitened", "of.explained",
                    F.lit(float(error)).alias("identity_error")))


def whitened_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All embeddings on their four strongest components."""
    return whiten(read(spark, tables_dir, "embeddings"))
