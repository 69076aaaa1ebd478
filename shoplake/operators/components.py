"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.lineage import checkpoint


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (the smallest node reachable) of every end of
    ``edges``, whose ends are integers and not NULL.

    In each round a node takes the smallest label among its own, its neighbours'
    and its label's label, so long chains shrink by doubling steps. Labels only
    fall; the loop ends when none has moved. Both sides of each join are read from
    the checkpoint folder, so adaptive execution can split a node with many edges.
    """
    links = edges.select(F.col(a).alias("node"), F.col(b).alias("near")).where("node != near")
    links = checkpoint(links.unionByName(links.select(F.col("near").alias("node"), F.col("node").alias("near"))).distinct())
    ends = edges.select(F.explode(F.array(a, b)).alias("node"))
    labels = checkpoint(ends.groupBy("node").agg(F.min("node").alias("label")))
    total = None
    while True:
        of = labels.select(F.col("node").alias("near"), "label")
        heard = links.join(of, "near").select("node", "label")
        jumped = (labels.select("node", F.col("label").alias("near")).join(of, "near").select("node", "label"))
        labels = checkpoint(heard.unionByName(jumped).groupBy("node").agg(F.min("label").alias("label")))
        now = labels.agg(F.sum(F.col("label").cast("decimal(38,0)"))).first()[0]
        if now == total:
            return labels.withColumnRenamed("label", "component")
        total = now
