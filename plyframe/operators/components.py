"""Connected components of any undirected graph given as an edge table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plyframe.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; component = smallest node reachable.

    ``a`` and ``b`` share one orderable type. Self-loops, repeated edges and either
    direction are fine; rows with a null end are ignored.

    Alternates two contractions until the edges stop changing: every node hangs its
    larger neighbours on its smallest neighbour, then every node hangs its smaller
    neighbours on the smallest of them. Distances shrink geometrically, so a chain of
    n nodes takes about log n rounds. The result is a star around each component's
    smallest node. Both steps join the edges with one partially aggregated row per
    node, so a hub with many edges only makes a join side that Spark can split; no
    neighbourhood is ever gathered. Edges are checkpointed each round.
    """
    checkpoint_dir(edges.sparkSession)
    ends = edges.select("a", "b").where(F.col("a").isNotNull() & F.col("b").isNotNull()).checkpoint()
    nodes = ends.select(F.col("a").alias("node")).union(ends.select("b")).distinct()
    links = _oriented(ends.where(F.col("a") != F.col("b")), "a", "b").checkpoint()
    state = _state(links)
    while True:
        both = links.unionByName(links.select(F.col("low").alias("high"), F.col("high").alias("low")))
        links = _oriented(_hang(both, F.col("low") > F.col("high")), "low", "root")
        links = _oriented(_hang(links, F.lit(True)), "low", "root").unionByName(
            _least(links).select("high", F.col("root").alias("low"))).distinct().checkpoint()
        before, state = state, _state(links)
        if state == before:
            break
    return (nodes.join(links.withColumnRenamed("high", "node"), "node", "left")
            .select("node", F.coalesce("low", "node").alias("component")))


def _oriented(pairs: DataFrame, one: str, other: str) -> DataFrame:
    return pairs.where(F.col(one) != F.col(other)).select(
        F.greatest(one, other).alias("high"), F.least(one, other).alias("low")).distinct()


def _least(links: DataFrame) -> DataFrame:
    """Each ``high`` with the smallest of itself and its neighbours."""
    return links.groupBy("high").agg(F.min("low").alias("_m")).select(
        "high", F.least("high", "_m").alias("root"))


def _hang(links: DataFrame, which) -> DataFrame:
    """Neighbours chosen by ``which`` with the root that their ``high`` node sees."""
    return links.where(which).join(_least(links), "high").select("low", "root")


def _state(links: DataFrame) -> tuple:
    """Count and order-free digest of the edges: equal states mean nothing changed."""
    row = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    return tuple(row)
