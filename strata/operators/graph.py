"""Connected components of a graph held as two DataFrames.

Alternating star contraction: every vertex hangs its larger neighbours below
the smallest vertex it knows, then its smaller ones, until each component is a
star around its smallest vertex.  The number of rounds grows with the logarithm
of the longest chain, so no cap is needed.  Each round is two aggregates joined
back to the links; its result is checkpointed to the shared checkpoint folder,
which keeps lineage short when an executor is lost.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import checkpoint_root


def _large_star(links: DataFrame) -> DataFrame:
    """Link each vertex's larger neighbours to the smallest vertex around it."""
    both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
    low = both.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("low"))
    return (both.where("v > u").join(low, "u")
            .select(F.col("v").alias("u"), F.col("low").alias("v")).distinct())


def _small_star(links: DataFrame) -> DataFrame:
    """Link each vertex and its smaller neighbours to the smallest of them.

    ``links`` holds every link once, from the larger to the smaller vertex.
    """
    low = links.groupBy("u").agg(F.min("v").alias("low"))
    moved = links.join(low, "u").where("v > low").select(F.col("v").alias("u"), F.col("low").alias("v"))
    return moved.unionByName(low.select("u", F.col("low").alias("v"))).distinct()


def _state(links: DataFrame) -> tuple:
    """Row count and an order-free fingerprint, to tell when links stop changing."""
    h = F.xxhash64("u", "v")
    row = links.agg(F.count(F.lit(1)), F.sum(F.shiftrightunsigned(h, 32)),
                    F.sum(h.bitwiseAND(F.lit(0xFFFFFFFF)))).first()
    return tuple(row)


def component_links(edges: DataFrame) -> DataFrame:
    """``(id, component)`` for the vertices of ``edges`` (``src``, ``dst``) that are
    not the smallest of their component; links to itself or to NULL are ignored."""
    checkpoint_root(edges.sparkSession)
    links = (edges.where("src <> dst")
             .select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v"))
             .distinct().checkpoint())
    before = _state(links)
    while True:
        links = _small_star(_large_star(links)).checkpoint()
        after = _state(links)
        if after == before:
            return links.select(F.col("u").alias("id"), F.col("v").alias("component"))
        before = after


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """``(id, component)`` for every vertex; ``edges`` has ``src`` and ``dst``.

    ``component`` is the smallest ``id`` of the vertex's component.
    """
    return (vertices.select("id").distinct().join(component_links(edges), "id", "left")
            .select("id", F.coalesce("component", "id").alias("component")))
