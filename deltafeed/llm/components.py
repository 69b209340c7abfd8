"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from deltafeed.llm.staging import staged


def _least_neighbours(edges: DataFrame) -> DataFrame:
    """Each node's least neighbour or itself, as ``node`` and ``least``."""
    return edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("least"))


def _relinked(edges: DataFrame) -> DataFrame:
    """Link each node's neighbours to the least of them."""
    return edges.join(_least_neighbours(edges), F.col("a") == F.col("node"))


def components(spark: SparkSession, edges: DataFrame) -> DataFrame:
    """``node`` and the least node it is connected with, ``component``, for every node but those least ones.

    Edges are two columns ``a`` and ``b``. In turn, the greater and then the
    smaller neighbours of each node are linked to its least neighbour, until
    every component is a star around its least node. Edges are only ever
    rewritten, so their number does not grow.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _relinked(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = _relinked(large)
        small = small.select(F.inline(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))))
        edges = staged(spark, small.where("a <> b").distinct(), "components")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = state
