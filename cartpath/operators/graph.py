"""Connected components of a graph stored as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartpath.operators.relational import join_back
from cartpath.sources.tables import remove_run_folder, run_folder, save_at


def _with_smallest(links: DataFrame) -> DataFrame:
    """Links ``(u, v)`` with ``low``, the smallest of ``u`` and all its neighbours."""
    # One row per node: shuffled, as the driver would have to hold it for a broadcast.
    low = links.groupBy("u").agg(F.min("v").alias("low")).hint("merge")
    return join_back(links, low, ["u"], "low").withColumn("low", F.least("u", "low"))


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``links``; a component is named by its smallest node.

    Each round rewires the graph with two star steps: every node first hands
    its larger neighbours to the smallest node it sees, then its smaller
    neighbours and itself. Components stay connected, links only ever move to
    smaller nodes, and long chains shorten by a constant factor per round, so
    the rounds grow with the logarithm of the longest chain. The loop ends
    when every node links to its component's smallest node and nothing else.

    Only minima are taken per node, never lists of neighbours, and the join
    that hands them out can be split when one node has most links. Each
    round is stored, which cuts the lineage. Links with a NULL end and links
    from a node to itself are left out.
    """
    spark = links.sparkSession
    folder = run_folder(spark, "components")
    a, b = F.col(left), F.col(right)
    step = links.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct()
    current = save_at(step, f"{folder}/round-0")
    before, number = None, 0
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(
                current.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            )
        both = current.unionByName(current.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _with_smallest(both).where(F.col("v") > F.col("u")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        small = _with_smallest(large.distinct())
        rewired = small.select("u", F.col("low").alias("v")).unionByName(
            small.where(F.col("v") != F.col("low")).select(F.col("v").alias("u"), F.col("low").alias("v"))
        )
        number += 1
        following = save_at(rewired.distinct(), f"{folder}/round-{number}")
        remove_run_folder(spark, f"{folder}/round-{number - 1}")
        before, current = state, following
