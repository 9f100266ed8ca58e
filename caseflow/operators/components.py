"""Connected components of a graph too large for one machine.

The edges are rewired in two alternating steps until each component is a star around its
smallest node.  The large step links every node's larger neighbours to the smallest
member of its neighbourhood, the small step does so with the smaller neighbours and the
node itself.  Both keep components as they are, and long chains shrink quickly because
whole neighbourhoods move at once, so there is no limit on the number of steps.

Each step is an aggregation that combines map-side and an equi-join, which adaptive
execution splits at a node with very many neighbours.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from caseflow.sources.workspace import work_root


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component) for each node that ``edges`` links to another one.

    ``edges`` has two columns of one integer type.  ``component`` is the smallest node of
    the component.  Rows with a NULL or with the same node twice link nothing.
    """
    work_root(edges.sparkSession)
    one, other = (F.col(c) for c in edges.columns)
    pairs = edges.select(F.greatest(one, other).alias("node"), F.least(one, other).alias("low")).where(one != other)
    pairs, state = _stored(pairs.distinct())
    while state[0]:
        both = pairs.union(pairs.select("low", "node")).toDF("node", "next")
        least = both.groupBy("node").agg(F.least(F.min("next"), F.col("node")).alias("low"))
        large = both.where("next > node").join(least, "node").select(F.col("next").alias("node"), "low").distinct()
        least = large.groupBy("node").agg(F.min("low").alias("least"))
        small = large.join(least, "node").where("low > least").select("low", "least").union(least)
        pairs, before = small.toDF("node", "low").distinct(), state
        pairs, state = _stored(pairs)
        if state == before:
            break
    roots = pairs.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    return pairs.toDF("node", "component").union(roots)


def _stored(pairs: DataFrame) -> tuple[DataFrame, tuple]:
    """The pairs kept in the shared checkpoint folder, with their number and a checksum."""
    pairs = pairs.checkpoint(eager=True)
    checksum = F.sum(F.xxhash64(*pairs.columns).cast("decimal(38,0)"))
    return pairs, tuple(pairs.agg(F.count(F.lit(1)), checksum).first())
