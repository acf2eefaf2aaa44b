"""Connected components of links between numbered items."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitalflow.llm.shared_tables import written


def components(links: DataFrame) -> DataFrame:
    """The smallest item reachable from each: item, component. Items without links have no row.

    ``links`` has two long columns. Each round points every item and its larger neighbours
    at the smallest of them, then every item's smaller neighbours likewise, until nothing
    changes. The rounds grow with the logarithm of the longest chain, and links only shrink
    to stars, so an item with very many neighbours costs no more than they do.
    """
    a, b = (F.col(c) for c in links.columns)
    edges = written(links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(), "links")
    while True:
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("low"))
        large = both.join(lowest, "u").where("v > u").select(F.col("v").alias("u"), F.col("low").alias("v"))
        large = written(large.union(both.join(lowest, "u").where("v < u AND v = low").select("u", "v")).where("u > v").distinct(), "large-stars")
        lowest = large.groupBy("u").agg(F.min("v").alias("low"))
        small = large.join(lowest, "u")
        small = small.select(F.col("v").alias("u"), F.col("low").alias("v")).union(small.select("u", F.col("low").alias("v")))
        small = written(small.where("u > v").distinct(), "small-stars")
        if small.count() == edges.count() and small.exceptAll(edges).isEmpty():
            break
        edges = small
    return edges.select(F.col("u").alias("item"), F.col("v").alias("component")).union(edges.select("v", "v")).distinct()
