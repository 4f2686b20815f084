"""Connected components of a graph whose edges are rows of a table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidewater.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest id that each node reaches over ``edges`` (a, b): node, root.

    Alternates two star operations (Kiveris and others, 2014) until no edge
    changes: every node's larger neighbours are tied to its smallest
    neighbour, then its smaller ones are.  The number of edges never grows.
    Nodes without an edge to another node are not returned.
    """
    edges = stored(edges.filter("a <> b").select(F.greatest("a", "b").alias("a"),
                                                 F.least("a", "b").alias("b")).distinct(), "edges")
    before = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m"))
        edges = (both.join(least, "a").filter("b > a")
                     .select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct())
        least = edges.groupBy("a").agg(F.min("b").alias("m"))
        edges = stored(edges.join(least, "a").filter("b <> m").select(F.col("b").alias("a"),
                                                                      F.col("m").alias("b"))
                            .union(least.select("a", "m")).distinct(), "edges")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct())
        before = now
