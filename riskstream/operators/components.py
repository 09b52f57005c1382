"""Connected components of a large graph, by repeated hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskstream.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (columns ``a`` and ``b`` of one sortable type).

    A component is named after its smallest node (text by code point); edges from a
    node to itself are ignored.  Each round replaces every edge by edges to the
    smallest neighbour of its ends, so the graph turns into stars in a few rounds;
    each round's edges are written and their lineage cut.  A node is never joined
    with all its neighbours' neighbours, so hubs do no harm.
    """
    edges = materialize(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .where("a <> b").distinct(), "components")
    while True:
        # Every node's larger neighbours move to its smallest one (itself included) ...
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        # ... then its smaller ones, and the node itself, do.
        lowest = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(lowest, "a").select(F.when(F.col("b") == F.col("least"), F.col("a")).otherwise(F.col("b"))
                                               .alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        small = materialize(small, "components")
        ends = small.select("b").distinct().join(small.select(F.col("a").alias("b")), "b", "left_semi")
        repeated = small.groupBy("a").count().where("count > 1")
        if ends.isEmpty() and repeated.isEmpty():
            break
        edges = small
    return small.select(F.col("a").alias("node"), F.col("b").alias("component")) \
        .unionByName(small.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
