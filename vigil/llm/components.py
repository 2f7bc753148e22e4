"""Connected components of a table of links, by alternating star contraction
(Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vigil.llm.staging import staged


def _towards_lowest(edges: DataFrame) -> DataFrame:
    """One contraction: every node's higher neighbours, then its lower ones,
    are linked to the lowest node that it knows. Components stay as they are."""
    around = edges.select(F.col("low").alias("at"), F.col("high").alias("other")).unionByName(
        edges.select(F.col("high").alias("at"), F.col("low").alias("other"))
    )
    lowest = around.groupBy("at").agg(F.min("other").alias("to"))
    lowest = lowest.select(F.col("at").alias("low"), F.least("at", "to").alias("to"))
    edges = edges.join(lowest, "low").select("high", F.col("to").alias("low")).distinct()
    lowest = edges.groupBy("high").agg(F.min("low").alias("to"))
    both = F.explode(F.array(F.struct(F.col("high").alias("high"), F.col("to").alias("low")),
                             F.struct(F.col("low").alias("high"), F.col("to").alias("low"))))
    return edges.join(lowest, "high").select(both.alias("e")).select("e.*").filter("high != low").distinct()


def components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node but the roots; ``links`` has columns
    a and b, and a component's root is its smallest node. Links to itself and
    repeated links do no harm. The number of passes grows with the logarithm
    of the number of nodes, and each pass writes its links to shared storage."""
    edges = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    edges = staged(edges.filter("high != low").distinct(), "links")
    before = None
    while True:
        state = tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first())
        if state == before or state[0] == 0:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("root"))
        before = state
        edges = staged(_towards_lowest(edges), "links")
