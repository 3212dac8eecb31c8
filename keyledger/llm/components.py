"""Connected components of a graph held as a table of links.

The links are rewired in rounds until every node points straight at the smallest id of its
component: each round links a node's larger neighbours, then its smaller ones, to the
smallest neighbour.  A round is two aggregations and joins, so no component ever has to fit
one task, and the number of rounds grows with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keyledger.llm.arrays import materialise


def _star(links: DataFrame, larger: bool) -> DataFrame:
    """Link every node's larger (or smaller) neighbours to its smallest neighbour or itself."""
    seen = links.union(links.select("b", "a")) if larger else links
    least = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    rewired = seen.join(least, "a")
    if larger:
        rewired = rewired.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        rewired = rewired.select(F.col("b").alias("a"), F.col("least").alias("b")).union(least.select("a", "least"))
    return rewired.where("a > b").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) for every id in ``links`` (a, b) but the components' smallest ids.

    Links may repeat, point either way or join an id to itself; those with a null are left out.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    mark = None
    while True:
        links = materialise(links, "components")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == mark or now[0] == 0:
            return links.select(F.col("a").alias("id"), F.col("b").alias("component"))
        mark = now
        links = _star(_star(links, larger=True), larger=False)
