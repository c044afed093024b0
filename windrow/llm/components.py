"""Connected components of an edge list, computed by hooking and pointer jumping."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from windrow.operators.joins import ROW_OVERHEAD_BYTES, lookup
from windrow.sources.workspace import checkpointed

_PARENT_ROW_BYTES = ROW_OVERHEAD_BYTES + 32


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node (``high``) to the smallest node in its component (``low``), omitting self-mappings.

    ``edges`` must satisfy ``high`` > ``low``. A node's parent is its smallest neighbour. Each iteration redirects an
    edge to a parent to the grandparent, and moves any other edge to the parents of its endpoints. The edge count never
    grows, and path lengths halve.
    """
    edges = checkpointed(edges.select("high", "low"))
    while True:
        parents = checkpointed(edges.groupBy("high").agg(F.min("low")))
        parents_bytes = _PARENT_ROW_BYTES * parents.count()
        for endpoint in ("high", "low"):
            edges = lookup(
                edges,
                parents.toDF(endpoint, f"{endpoint}_parent"),
                endpoint,
                parents_bytes,
            )
        src = when(col("low") == col("high_parent"), col("high")).otherwise(
            col("high_parent")
        )
        dst = coalesce("low_parent", "low")
        moved = ((src != col("high")) | (dst != col("low"))).alias("moved")
        edges = checkpointed(
            edges.select(
                greatest(src, dst).alias("high"), least(src, dst).alias("low"), moved
            )
        )
        if not edges.filter("moved").count():
            return parents.toDF("high", "low")
        edges = edges.filter("high > low").drop("moved")
