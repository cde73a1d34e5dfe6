"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stayflow.llm.staging import staged


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for each node of the links (a, b); a component is named by its smallest node.

    Each round, nodes take the smallest name among themselves and their neighbours, and then that name's
    own name, so that the distance covered doubles.
    """
    edges = staged(links.select("a", "b").union(links.select("b", "a")).distinct(), "component-edges")
    names = staged(edges.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.first("a")).alias("component")), "component-names")
    while True:
        heard = edges.join(names, F.col("b") == F.col("node")).groupBy("a").agg(F.min("component").alias("heard"))
        nearer = names.join(heard, F.col("node") == F.col("a")).select("node", F.least("component", "heard").alias("near"), F.col("component").alias("old"))
        own = names.select(F.col("node").alias("name"), F.col("component").alias("own"))
        named = nearer.join(own, F.col("near") == F.col("name"), "left")
        named = staged(named.select("node", F.least("near", F.coalesce("own", "near")).alias("component"), "old"), "component-names")
        names = named.select("node", "component")
        if named.where("component != old").isEmpty():
            return names
