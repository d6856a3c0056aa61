"""Connected components of a bipartite graph held as an edge table.

Edges link an entity (e.g. a client) to a shared item (e.g. an account).  Each item
links its entities to the smallest of them, so an item with n entities gives n - 1
links and one with a single entity, as most have, gives none.  Only these links take
part in the rounds that follow, which grow with the logarithm of the longest chain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.operators import links
from sluice.workspace import stage_table


def components(edges: DataFrame, entity: str, item: str) -> DataFrame:
    """``entity, component`` for every entity in ``edges``; ``component`` is the
    smallest entity (binary order) reachable through shared items."""
    e = stage_table(edges.select(entity, item).distinct(), "edges")
    shared = e.groupBy(item).agg(F.min(entity).alias("first"), F.max(entity).alias("last")).where("first < last")
    linked = links.components(e.join(shared, item).select(entity, "first"), entity, "first").withColumnRenamed("node", entity)
    return e.select(entity).distinct().join(linked, entity, "left").select(entity, F.coalesce("component", entity).alias("component"))
