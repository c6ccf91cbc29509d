"""Connected components of a link table that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyline.llm.working import stored


def _toward_lowest(links: DataFrame) -> DataFrame:
    """One round: every node points its higher neighbours, then its lower ones, at the lowest it knows.

    The lowest neighbour of a node is a partial aggregate, so a node with very many links is
    never gathered in one task; the join that hands it back out can be split by adaptive execution.
    """
    both = links.unionByName(links.select(F.col("low").alias("node"), F.col("node").alias("low")))
    lowest = both.groupBy("node").agg(F.min("low").alias("lowest"))
    raised = both.join(lowest, "node").where("low > node").select(
        F.col("low").alias("node"), F.least("node", "lowest").alias("low")).distinct()
    lowest = raised.groupBy("node").agg(F.min("low").alias("lowest"))
    joined = raised.join(lowest, "node")
    ends = F.explode(F.array("node", "low")).alias("node")
    return joined.select(ends, F.col("lowest").alias("low")).where("node > low").distinct()


def components(links: DataFrame) -> DataFrame:
    """The lowest node that each linked node can reach.

    ``links`` has two columns of node ids, in any order and with repeats.  Returns ``node`` and
    ``component`` for nodes that are not themselves the lowest of their component; links to
    oneself and links with a null end say nothing.  An empty table gives an empty table.
    """
    one, other = (F.col(name) for name in links.columns)
    current = stored(links.where(one != other).select(
        F.greatest(one, other).alias("node"), F.least(one, other).alias("low")).distinct(), "links")
    before = None
    while (now := current.agg(F.count("*"), F.sum(F.xxhash64("node", "low").cast("decimal(38,0)"))).first()) != before:
        before, current = now, stored(_toward_lowest(current), "links")
    return current.withColumnRenamed("low", "component")
