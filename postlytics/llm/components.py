"""Connected components by alternating large-star and small-star steps.

Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Both sides of the one join
are stored tables, so adaptive execution splits the partition of a root with very many leaves.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from postlytics.sources.scratch import materialize


def find_connected_components(links: DataFrame) -> DataFrame:
    """From links ``(node, root)`` with ``root < node``, one per node to its component's least node.

    The least nodes themselves have no row. This runs jobs, and few even for a very long chain.
    """
    links = materialize(links, "links")
    while True:
        ends = links.selectExpr("stack(2, node, root, root, NULL) AS (node, below)")
        nodes = ends.groupBy("node").agg(
            F.min("below").alias("least"),
            (F.every(F.isnotnull("below")) & (F.min("below") == F.max("below"))).alias(
                "is_leaf"
            ),
        )
        nodes = materialize(nodes.filter(F.isnotnull("least")), "least-neighbours")
        if nodes.filter(~F.col("is_leaf")).isEmpty():
            return nodes.select("node", F.col("least").alias("root"))
        links = materialize(_small_star(_large_star(links, nodes)), "links")


def _large_star(links: DataFrame, nodes: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to its least one."""
    relinked = links.join(
        nodes.select(F.col("node").alias("root"), "least"), "root", "left"
    )
    return relinked.select("node", F.coalesce("least", "root").alias("root"))


def _small_star(links: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to its least one."""
    least = F.min("root").over(Window.partitionBy("node"))
    relinked = links.repartition("node").distinct().withColumn("least", least)
    moved = F.when(F.col("root") == F.col("least"), F.col("node")).otherwise(
        F.col("root")
    )
    return relinked.select(moved.alias("node"), F.col("least").alias("root"))
