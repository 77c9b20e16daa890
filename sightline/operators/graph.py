"""Connected components of a large undirected graph with DataFrame joins.

The links are rewritten until every component is a star around its smallest
id. A round has two steps. First each node links its larger neighbours to the
smallest id of its neighbourhood; then each node links its smaller neighbours,
and itself, to the smallest of them. Both steps keep components as they are
and shorten every path, so long chains close in a few rounds.

Smallest neighbours are aggregates, combined before the exchange, and the rest
are equi-joins that adaptive execution can split: a component that holds most
of the graph is never one task's work. Each round's links are written to the
shared work folder, so a lost executor costs the current round only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sightline import workspace


def _star_round(links: DataFrame) -> DataFrame:
    """One round over ``links(high, low)`` with high > low; returns distinct links of the same form."""
    both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).union(
        links.select(F.col("low").alias("node"), F.col("high").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    smallest = smallest.select("node", F.least("node", "least").alias("least"))
    wide = links.select(F.col("low").alias("node"), "high").join(smallest, "node").select(
        "high", F.col("least").alias("low")
    )
    lowest = wide.groupBy("high").agg(F.min("low").alias("least"))
    narrow = wide.join(lowest, "high").where(F.col("low") != F.col("least")).select(
        F.col("low").alias("high"), F.col("least").alias("low")
    )
    return narrow.union(lowest.select("high", F.col("least").alias("low"))).distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def component_links(spark: SparkSession, edges: DataFrame, work_dir: str) -> DataFrame:
    """``edges(src, dst)`` -> ``(id, component)`` for every id that is not the smallest of its component.

    Loops, repeated edges and edges with a null end are ignored.
    """
    links = workspace.materialize(
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct(),
        f"{work_dir}/links-0",
    )
    seen, r = _fingerprint(links), 0
    while seen[0]:
        r += 1
        links = workspace.materialize(_star_round(links), f"{work_dir}/links-{r}")
        now = _fingerprint(links)
        if now == seen:
            break
        seen = now
    return links.select(F.col("high").alias("id"), F.col("low").alias("component"))


def connected_components(spark: SparkSession, nodes: DataFrame, edges: DataFrame, work_dir: str) -> DataFrame:
    """``nodes(id)``, ``edges(src, dst)`` -> ``(id, component)``; component = smallest id."""
    return nodes.select("id").distinct().join(component_links(spark, edges, work_dir), "id", "left").select(
        "id", F.coalesce("component", "id").alias("component")
    )
