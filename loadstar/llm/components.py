"""Connected components of a link table, by DataFrame operations alone.

The links are rewritten round by round with the large-star and small-star
steps of Kiveris et al. (2014), a distributed union-find: each node's links
move to the smallest node it knows, until every component is a star around its
smallest node. Each step is checkpointed, which cuts the lineage and survives
lost executors.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loadstar.runtime import checkpoint_root


def _with_minimum(links: DataFrame) -> DataFrame:
    """Each link ``(u, v)`` with ``m``, the smallest node that ``u`` is linked with.
    Spark splits the links of a node that is linked with a large part of all others."""
    return links.join(links.groupBy("u").agg(F.min("v").alias("m")), "u")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v")))))
    return _with_minimum(both).where("v > u").select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    # The link with the smallest node stays; the others' ends move there.
    return _with_minimum(links).select(F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")).distinct()


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """``(node, component)`` for every node of ``links`` that is not its
    component's smallest; ``component`` is that smallest node.

    Nodes are longs. Links may repeat, run either way, or join a node with
    itself; links with a null end are ignored. No links give no rows.
    """
    checkpoint_root(links.sparkSession)
    state = (
        links.select(F.greatest(left, right).alias("u"), F.least(left, right).alias("v"))
        .where(F.col(left).isNotNull() & F.col(right).isNotNull() & (F.col("u") != F.col("v")))
        .distinct()
        .checkpoint()
    )
    seen = None
    while True:
        now = state.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == seen or now[0] == 0:
            return state.select(F.col("u").alias("node"), F.col("v").alias("component"))
        seen = now
        # One step at a time: each reads its links twice, and a plan of both would hold the first step twice.
        state = _small_star(_large_star(state).checkpoint()).checkpoint()
