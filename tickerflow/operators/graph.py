"""Connected components of an undirected graph held as DataFrames.

Min-label propagation with pointer jumping: every round each vertex takes the smallest
label among itself and its neighbours, then the label of its label.  Each round is a few
joins and aggregations; the labels are checkpointed to the session's checkpoint folder
so the lineage stays one round long and a lost executor recomputes only that round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickerflow.session import storage_root


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each vertex ``v`` with the smallest vertex ``label`` of its component.

    ``vertices`` has column ``v``; ``edges`` has ``root`` and ``v`` (undirected).
    Runs until a round changes no label.  Labels only ever decrease, so this always
    ends, and with pointer jumping it takes about log2 of the longest path rounds.
    """
    spark = vertices.sparkSession
    storage_root(spark)  # makes sure a checkpoint folder is registered
    both = (edges.select(F.col("root").alias("src"), F.col("v").alias("dst"))
            .unionByName(edges.select(F.col("v").alias("src"), F.col("root").alias("dst")))
            .distinct().checkpoint())
    labels = vertices.select("v", F.col("v").alias("label")).checkpoint()
    while True:
        spread = (both.join(labels, both["src"] == labels["v"])
                  .select(both["dst"].alias("v"), labels["label"].alias("label")))
        step = (labels.unionByName(spread).groupBy("v").agg(F.min("label").alias("label")))
        parent = step.select(F.col("v").alias("p"), F.col("label").alias("plabel"))
        jumped = (step.join(parent, step["label"] == parent["p"], "left")
                  .select("v", F.least(F.col("label"), F.coalesce("plabel", F.col("label"))).alias("label")))
        new_labels = jumped.checkpoint()
        changed = (new_labels.join(labels.withColumnRenamed("label", "old"), "v")
                   .where(F.col("label") != F.col("old")).limit(1).count())
        labels = new_labels
        if changed == 0:
            break
    return labels
