"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cloudbill.llm.work import WorkTables
from cloudbill.sql import query


def connected_components(links: DataFrame, work: WorkTables, label: str) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has bigint columns ``a`` and ``b``; repeats, self-links and
    either direction are fine.  Returns ``node`` and ``component``, a row for
    every node of a link.  Alternates two steps until every node is linked with
    the smallest one of its component alone: every node points its larger
    neighbours, then its smaller ones, at its smallest neighbour.  Both are an aggregation and a join of narrow rows, so a node
    with very many links is pre-aggregated and its join can be split.
    """
    edges = work.keep(
        f"{label}-0", links.where("a <> b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct()
    )
    step = 0
    # a node with two smaller neighbours, or with a smaller and a larger one, is not yet in place
    while query(
            """SELECT node FROM (SELECT hi AS node, 1 AS up, 0 AS down FROM {e} UNION ALL SELECT lo, 0, 1 FROM {e})
               GROUP BY node HAVING sum(up) + max(down) > 1""", e=edges).count():
        both = edges.unionByName(edges.select(F.col("lo").alias("hi"), F.col("hi").alias("lo")))
        least = both.groupBy("hi").agg(F.least(F.min("lo"), F.col("hi")).alias("to"))
        large = (
            both.where("lo > hi").join(least, "hi").select(F.col("lo").alias("hi"), F.col("to").alias("lo")).where("hi > lo").distinct()
        )
        lowest = large.groupBy("hi").agg(F.min("lo").alias("to"))
        small = (
            large.join(lowest, "hi").select(F.explode(F.array(F.struct("hi", "to"), F.struct(F.col("lo").alias("hi"), "to"))).alias("e"))
            .select("e.hi", F.col("e.to").alias("lo")).where("hi > lo").distinct()
        )
        step += 1
        edges = work.keep(f"{label}-{step}", small)
    tops = edges.select(F.col("lo").alias("node")).distinct()
    return edges.select(F.col("hi").alias("node"), F.col("lo").alias("component")).unionByName(tops.select("node", F.col("node").alias("component")))
