"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstream.llm.tasks import store
from tillstream.operators.relational import broadcast_if_small


def connected_components(edges: DataFrame, folder: str) -> DataFrame:
    """Return (node, root) for each non-root node in `edges` (left, right). A component's root is its smallest node.

    Each iteration is materialized under `folder`. Neighbours are aggregated to their minimum, never collected, and
    joins run on materialized tables, so adaptive query execution can split the skew from high-degree nodes.
    """
    links = edges.select(
        F.greatest("left", "right").alias("node"),
        F.least("left", "right").alias("parent"),
    )
    for step in count():
        links = store(
            links.filter(F.col("node") != F.col("parent")).distinct(),
            f"links-{step}",
            folder,
        )
        min_parents = store(
            links.groupBy("node").agg(F.min("parent").alias("least")),
            f"least-{step}",
            folder,
        )
        if step % 2 and links.count() > min_parents.count():
            # Small-star: connect a node and all its smaller neighbours to the smallest of them.
            joined = links.join(broadcast_if_small(min_parents), "node")
            links = joined.select(
                F.explode(F.array("node", "parent")).alias("node"),
                F.col("least").alias("parent"),
            )
            continue
        # Large-star: connect a node's larger neighbours to its smallest neighbour.
        joined = links.join(
            broadcast_if_small(min_parents).withColumnRenamed("node", "parent"),
            "parent",
            "left",
        )
        if step % 2 and joined.filter(F.col("least").isNotNull()).isEmpty():
            return links.withColumnRenamed("parent", "root")
        links = joined.select("node", F.coalesce("least", "parent").alias("parent"))
