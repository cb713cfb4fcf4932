"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bramble.session import work_path


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, component) for every node of ``edges`` (a, b: long); a component is named by one of its nodes.

    Every round each node merges into the first of itself and its neighbours, in a new order
    each time, and the graph shrinks to the nodes merged into. Their number falls by a good
    part a round, whatever the graph's diameter. Each round is stored in the shared checkpoint
    folder, so a lost executor costs one round. An empty graph has no components.
    """
    spark = edges.sparkSession
    folder = work_path(spark, "components")
    masks = random.Random(7)

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    edges = stored(edges.where("a <> b").select("a", "b").distinct(), "edges-0")
    labels = edges.select(F.col("a").alias("node")).union(edges.select("b")).distinct().withColumn("component", F.col("node"))
    step = 0
    while not edges.isEmpty():
        step += 1
        mask = F.lit(masks.getrandbits(63))
        both = edges.union(edges.select("b", "a"))
        into = stored(both.groupBy("a").agg(F.min(F.col("b").bitwiseXOR(mask)).alias("first"))
                      .select("a", F.least("first", F.col("a").bitwiseXOR(mask)).bitwiseXOR(mask).alias("into")), f"into-{step}")
        labels = stored(labels.join(into, labels["component"] == into["a"], "left")
                        .select("node", F.coalesce("into", "component").alias("component")), f"labels-{step}")
        moved = edges.join(into, "a").select(F.col("into").alias("a"), F.col("b").alias("old")) \
            .join(into.select(F.col("a").alias("old"), F.col("into").alias("b")), "old")
        edges = stored(moved.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
                       .distinct(), f"edges-{step}")
    return labels
