"""Connected components of a link table, as joins and grouped minimums.

Every node starts with the smallest neighbour as its label. A round then does three things:

1. a node takes the label of its label, which halves chains;
2. a node takes the smallest such label among its neighbours;
3. the node's *old* label takes that smallest value too, so a whole tree of nodes moves at once
   instead of one link per round.

Rounds repeat until nothing moves; their number grows with the logarithm of the longest chain,
so no limit is needed. Each round is checkpointed to the shared folder, which keeps the plan
short and lets a lost executor recompute one round at most. No step pairs up the members of a
group: a node with millions of links sends one minimum per task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.settings import checkpoint_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` -> ``component``, the smallest node reachable over ``links``.

    ``links`` has columns ``src`` and ``dst`` of one orderable type; direction and repeats do
    not matter, links with a null end are ignored, and a node linked to itself alone forms its
    own component.
    """
    checkpoint_root(links.sparkSession)  # rounds need a shared folder
    links = links.select("src", "dst").where("src IS NOT NULL AND dst IS NOT NULL")
    both = links.union(links.select("dst", "src")).distinct().checkpoint()
    labels = both.groupBy("src").agg(F.min("dst").alias("low")).select(
        F.col("src").alias("node"), F.least("src", "low").alias("label")
    )
    while True:
        parents = labels.select(F.col("node").alias("parent"), F.col("label").alias("top"))
        jumped = labels.join(parents, F.col("label") == F.col("parent")).drop("parent")
        around = (
            both.join(jumped.select(F.col("node").alias("dst"), "top"), "dst")
            .groupBy("src")
            .agg(F.min("top").alias("low"))
        )
        state = jumped.join(around, F.col("node") == F.col("src")).drop("src").checkpoint()
        if state.where("low < label OR top < label").isEmpty():
            return state.select("node", F.col("label").alias("component"))
        offers = state.select("node", F.least("low", "top").alias("label")).union(
            state.select("label", "low")
        )
        labels = offers.groupBy("node").agg(F.min("label").alias("label"))
