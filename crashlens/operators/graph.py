"""Connected components of a bipartite graph, by min-label propagation on DataFrames.

Nodes of one kind (e.g. crashes) are linked through shared nodes of another kind (e.g.
VINs). Building node-to-node edges would emit every pair within a shared group, which is
quadratic for a popular VIN. Instead labels flow through the shared nodes: each shared node
takes the smallest label of its members, each member takes the smallest label of its shared
nodes. Every step is a join plus a grouped ``min``, which Spark pre-aggregates map-side, so a
shared node with a third of all edges is reduced before it is shuffled.

A label names a member, so labels form trees. In each round the smallest label that any
holder of a label sees is also handed to the member which that label names, and every member
then takes the label of its label. Whole trees merge that way, and the number of rounds grows
with the logarithm of the longest chain, not with its length.

Labels are checkpointed each round to the session's checkpoint folder, which cuts the
lineage (plans stay small) and lets a lost executor's work restart from the last round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _require_checkpoint_dir(df: DataFrame) -> None:
    if not df.sparkSession.sparkContext.getCheckpointDir():
        raise RuntimeError("connected components need a checkpoint folder: set "
                           "spark.checkpoint.dir or call SparkContext.setCheckpointDir")


def bipartite_components(edges: DataFrame, member: str, shared: str) -> DataFrame:
    """Label each ``member`` with the smallest member of its connected component.

    ``edges`` holds (member, shared) pairs; members must be orderable; pairs with a NULL are
    ignored. Returns ``(member, component_id)`` for every member that appears in ``edges``.
    Iterates until no label changes, which labels that only ever fall guarantee to happen.
    """
    _require_checkpoint_dir(edges)
    links = (edges.select(F.col(member).alias("node"), F.col(shared).alias("via"))
                  .where("node IS NOT NULL AND via IS NOT NULL").distinct().checkpoint())
    labels = links.select("node").distinct().withColumn("label", F.col("node"))
    while True:
        via = links.join(labels, "node").groupBy("via").agg(F.min("label").alias("seen"))
        seen = links.join(via, "via").groupBy("node").agg(F.min("seen").alias("seen"))
        step = labels.join(seen, "node")
        handed = step.groupBy(F.col("label").alias("node")).agg(F.min("seen").alias("handed"))
        lower = (step.join(handed, "node", "left")
                     .select("node", "label", F.least("seen", "handed").alias("lower")).checkpoint())
        above = lower.select(F.col("node").alias("lower"), F.col("lower").alias("above"))
        moved = (lower.join(above, "lower")
                      .select("node", F.least("lower", "above").alias("label"),
                              (F.least("lower", "above") < F.col("label")).alias("moved"))
                      .checkpoint())
        labels = moved.select("node", "label")
        if moved.where("moved").isEmpty():
            return labels.select(F.col("node").alias(member), F.col("label").alias("component_id"))
