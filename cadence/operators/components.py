"""Connected components of an undirected graph held as an edge table.

Each node starts labelled with itself. Every round, a node takes the least
label among itself and its neighbours (a join and a grouped min), then the
label of its label (pointer jumping, another join), which shortens chains
so the number of rounds grows with the logarithm of the component diameter
rather than the diameter itself. Rounds go on until no label changes. Every
round is checkpointed so the lineage, and the plan, stay the same size no
matter how many rounds run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.session import checkpointed


def connected_components(
    nodes: DataFrame, edges: DataFrame, node: str = "node"
) -> DataFrame:
    """``(node, component)`` where component is the least node of its component.

    ``nodes`` has a ``node`` column; ``edges`` has ``src`` and ``dst``.
    Nodes without edges are their own component.
    """
    spark = nodes.sparkSession
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = checkpointed(spark, both.where(F.col("src") != F.col("dst")).distinct())
    labels = checkpointed(
        spark, nodes.select(F.col(node).alias("node")).distinct().withColumn("label", F.col("node"))
    )
    while True:
        offered = (
            both.join(labels.withColumnRenamed("node", "src"), "src")
            .groupBy(F.col("dst").alias("node"))
            .agg(F.min("label").alias("offer"))
        )
        stepped = labels.join(offered, "node", "left").select(
            "node", F.least("label", F.coalesce("offer", "label")).alias("label")
        )
        jumped = (
            stepped.alias("s")
            .join(stepped.alias("p"), F.col("s.label") == F.col("p.node"), "left")
            .select(
                F.col("s.node").alias("node"),
                F.least(F.col("s.label"), F.coalesce(F.col("p.label"), F.col("s.label"))).alias("label"),
            )
        )
        jumped = checkpointed(spark, jumped)
        changed = (
            jumped.alias("n")
            .join(labels.alias("o"), "node")
            .where(F.col("n.label") != F.col("o.label"))
            .limit(1)
            .count()
        )
        labels = jumped
        if changed == 0:
            break
    return labels.select(F.col("node").alias(node), F.col("label").alias("component"))
