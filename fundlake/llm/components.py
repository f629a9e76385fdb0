"""Connected components of a large graph."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlake.llm.tables import staged


def connected_components(edges: DataFrame) -> DataFrame:
    """(``node``, ``component``) for all nodes of the pairs (``a``, ``b``).

    A component is named by its smallest node.  Two steps alternate until nothing
    changes: each node's larger neighbours are linked to the smallest node around it, then
    each node's smaller neighbours are.  Both only take minima by key, so a node with very
    many neighbours is combined before the shuffle.
    """
    def linked(pairs: DataFrame) -> tuple[DataFrame, tuple]:
        done = staged(pairs.where("a <> b").distinct(), "components")
        return done, tuple(done.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    current, mark = linked(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")))
    while True:
        both = current.union(current.select("b", "a")).toDF("u", "v")
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("a"), F.col("m").alias("b"))
        large = staged(large.distinct(), "components")
        lowest = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(lowest, "a").select(F.col("b").alias("a"), F.col("m").alias("b")) \
            .union(lowest.select("a", "m"))
        last, (current, mark) = mark, linked(small)
        if mark == last:
            roots = current.select("b").distinct()
            return current.toDF("node", "component").union(roots.select("b", "b"))
