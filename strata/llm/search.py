"""Exact search for the largest inner products.

Vectors are held in blocks by descending length.  The longest vectors give each
query a first score to beat.  A block is then passed over if its longest vector
cannot reach that score, and vectors of other blocks are dropped as soon as a part
of their inner product, in coordinates rotated to put most of their length first,
plus the Cauchy-Schwarz bound on the rest stays below it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.llm.tables import read
from strata.llm.vectors import usable
from strata.llm.workers import prepare
from strata.session import checkpoint_root

#: Vectors in a block of candidates, and queries in a block.
BLOCK_VECTORS, BLOCK_QUERIES = 4096, 1024

_BLOCK = "longest double, ids binary, vectors binary"


def _blocks(vectors: DataFrame, width: int, size: int) -> DataFrame:
    """Runs of ``size`` rows, in the order of ``vectors``, as one row each."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, rows = [], []

        def block() -> pa.RecordBatch:
            m = np.zeros((len(rows), width))
            for k, row in enumerate(rows):
                m[k, :len(row)] = row
            return pa.RecordBatch.from_pydict({
                "longest": [float(np.linalg.norm(m, axis=1).max())],
                "ids": [np.array(ids, dtype=np.int64).tobytes()], "vectors": [m.tobytes()]})

        for batch in batches:
            for name, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                ids.append(name)
                rows.append(row)
                if len(rows) == size:
                    yield block()
                    ids, rows = [], []
        if rows:
            yield block()

    return vectors.select("vec_id", "v").mapInArrow(pack, _BLOCK)


def _rotation(vectors: DataFrame, width: int) -> np.ndarray:
    """The right singular vectors of all rows, strongest first.

    Spark sums the products of components, a matrix as wide as the vectors.
    """

    def products(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((width, width))
        for batch in batches:
            m = np.zeros((batch.num_rows, width))
            for k, row in enumerate(batch.column(0).to_pylist()):
                m[k, :len(row)] = row
            total += m.T @ m
        i, j = np.indices(total.shape)
        yield pa.RecordBatch.from_pydict({"i": i.ravel(), "j": j.ravel(), "x": total.ravel()})

    sums = (vectors.select("v").mapInArrow(products, "i long, j long, x double")
            .groupBy("i", "j").agg(F.sum("x").alias("x")).toPandas())
    total = np.zeros((width, width))
    total[sums["i"], sums["j"]] = sums["x"]
    return np.linalg.eigh(total)[1][:, ::-1]


def _best(queries: np.ndarray, ids: np.ndarray, scores: np.ndarray, k: int) -> Iterator[tuple]:
    """The ``k`` best (query, id, score) of each query among pairs, ties to the smaller id."""
    order = np.lexsort((ids, -scores, queries))
    queries, ids, scores = queries[order], ids[order], scores[order]
    first = np.searchsorted(queries, queries)
    keep = np.arange(len(queries)) - first < k
    return queries[keep], ids[keep], scores[keep]


def _surviving(q: np.ndarray, c: np.ndarray, beat: np.ndarray, rotation: np.ndarray) -> np.ndarray:
    """Numbers of the candidates that may reach the score to beat of some query."""
    alive, width = np.arange(len(c)), q.shape[1]
    qr, cr = q @ rotation, c @ rotation
    slack = 1e-9 * (1 + np.linalg.norm(q, axis=1).max(initial=0) * np.linalg.norm(c, axis=1).max(initial=0))
    part, at = np.zeros((len(q), len(c))), 0
    for stop in (width // 4, width // 2, 3 * width // 4):
        if stop > at:
            part = part + qr[:, at:stop] @ cr[alive, at:stop].T
            rest = np.outer(np.linalg.norm(qr[:, stop:], axis=1), np.linalg.norm(cr[alive, stop:], axis=1))
            stay = (part + rest + slack >= beat[:, None]).any(axis=0)
            alive, part, at = alive[stay], part[:, stay], stop
    return alive


def top_k(vectors: DataFrame, is_query: str, k: int = 5) -> DataFrame:
    """``(query_id, rank, vec_id, score)``: for each query, the ``k`` vectors with the highest inner product.

    ``vectors`` has ``vec_id`` and ``v``, whole numbers as ``array<double>``; ``is_query`` is a condition on
    ``vec_id``.  A query is not compared with its own id, ties go to the smaller id, and repeated rows count
    once.  Short vectors are filled up with zeros.  Scores are exact up to 2**53.
    """
    spark = vectors.sparkSession
    prepare(spark)
    checkpoint_root(spark)
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda a, x: a + x * x))
    rows = vectors.select("vec_id", "v").distinct().withColumn("length", length).checkpoint()
    width = rows.agg(F.coalesce(F.max(F.size("v")), F.lit(0))).first()[0]
    rotation = _rotation(rows, width)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (rows.repartitionByRange(parts, F.desc("length"), "vec_id")
               .sortWithinPartitions(F.desc("length"), "vec_id"))
    longest = rows.orderBy(F.desc("length"), "vec_id").limit(BLOCK_QUERIES).toPandas()  # a block at most
    first_ids = longest["vec_id"].to_numpy(dtype=np.int64)
    first = np.zeros((len(longest), width))
    for row, v in enumerate(longest["v"]):
        first[row, :len(v)] = v

    # The queries meet the candidates block by block.
    asked = _blocks(rows.where(is_query), width, BLOCK_QUERIES).select(
        F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"),
        F.monotonically_increasing_id().alias("query_block")).checkpoint()
    held = _blocks(ordered, width, BLOCK_VECTORS)
    numbers = asked.agg(F.sort_array(F.collect_list("query_block"))).first()[0]
    pairs = (held.withColumn("query_block", F.explode(F.array(*map(F.lit, numbers)).cast("array<long>")))
             .join(asked, "query_block").select("longest", "ids", "vectors", "query_ids", "queries"))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for pair in batch.to_pylist():
                ids, query_ids = (np.frombuffer(pair[x], dtype=np.int64) for x in ("ids", "query_ids"))
                c, q = (np.frombuffer(pair[x]).reshape(-1, width) for x in ("vectors", "queries"))
                known = np.where(query_ids[:, None] == first_ids, -np.inf, q @ first.T)
                beat = np.full(len(q), -np.inf)
                if known.shape[1] >= k:
                    beat = np.partition(known, -k, axis=1)[:, -k]
                ask = np.linalg.norm(q, axis=1) * pair["longest"] * (1 + 1e-9) >= beat
                q, query_ids, beat = q[ask], query_ids[ask], beat[ask]
                alive = _surviving(q, c, beat, rotation)
                found = q @ c[alive].T
                i, j = np.nonzero((found >= beat[:, None]) & (query_ids[:, None] != ids[alive]))
                best = _best(query_ids[i], ids[alive][j], found[i, j], k)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(best[0]), pa.array(best[1]), pa.array(best[2].astype(np.int64))],
                    names=["query_id", "vec_id", "score"])

    found = pairs.mapInArrow(score, "query_id bigint, vec_id bigint, score bigint")
    by_score = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(by_score)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five best matches of every fiftieth embedding, in steps of 1/256 per component."""
    vectors = read(spark, tables_dir, "embeddings").where(usable(F.col("embedding")))
    steps = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256).cast("double"))
    return top_k(vectors.select("vec_id", steps.alias("v")), "vec_id % 50 = 0")
