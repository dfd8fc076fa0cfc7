"""Connected components of a bipartite graph, by iterated minimum-label propagation.

Items (e.g. objects) are linked through shared attributes (e.g. constituents).
Instead of materialising item-item edges, which explodes for attributes shared by
many items, labels flow item -> attribute -> item: each attribute takes the
smallest label of its items and each item the smallest label of its attributes.
Both steps are aggregations with map-side combining, so a hub attribute shared by
a third of all items costs one partial row per partition.  After each propagation
step every item also takes the label of its label (pointer jumping), which shortens
long chains geometrically, so chains converge in about log2(n) rounds rather than n.
Lineage is cut with reliable checkpoints.

Labels grow with the graph, so no join may broadcast them: all joins are merge joins.  A hub's or a large
component's key is on many rows of one side only.  The other side is checkpointed first, so that both are
plain shuffles and adaptive execution can split such a key over several tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vitrine.session import work_root


def connected_components(nodes: DataFrame, links: DataFrame, node: str = "node", via: str = "via") -> DataFrame:
    """(node, group_id, group_size) with group_id = the smallest node id in its component.

    ``nodes`` holds every node in column ``node``; ``links`` holds (node, via) pairs,
    two nodes being linked when they share a ``via`` value.  Nodes without links form
    singleton groups.  Iterates until no label changes.
    """
    work_root(nodes.sparkSession)  # makes sure the session has a checkpoint folder
    edges = links.select(F.col(node).alias("n"), F.col(via).alias("v")).where(
        F.col("n").isNotNull() & F.col("v").isNotNull()).distinct().checkpoint()
    labels = nodes.select(F.col(node).alias("n")).distinct().withColumn("label", F.col("n")).checkpoint()
    while True:
        via_label = edges.join(labels.hint("merge"), "n").groupBy("v").agg(F.min("label").alias("vlabel")).checkpoint()
        proposed = edges.join(via_label.hint("merge"), "v").groupBy("n").agg(F.min("vlabel").alias("proposed"))
        stepped = (labels.join(proposed.hint("merge"), "n", "left")
                   .select("n", F.col("label").alias("_old"),
                           F.least("label", F.coalesce("proposed", "label")).alias("label")).checkpoint())
        # Pointer jumping: a label is itself a node of the same component; take its label.
        hop = stepped.select(F.col("n").alias("_l"), F.col("label").alias("_ll"))
        updated = (stepped.join(hop.hint("merge"), stepped["label"] == hop["_l"], "left")
                   .select("n", F.least("label", F.coalesce("_ll", "label")).alias("label"), "_old")
                   .withColumn("_changed", F.col("label") < F.col("_old")).drop("_old").checkpoint())
        changed = updated.where("_changed").limit(1).count()
        labels = updated.drop("_changed")
        if changed == 0:
            break
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).checkpoint()
    return labels.join(sizes.hint("merge"), "label").select(F.col("n").alias(node), F.col("label").alias("group_id"),
                                              "group_size")
