"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from regionlens.operators.joins import LookupTable
from regionlens.runtime.scratch import materialize, checkpoint_with_metrics

NODE_ROW_BYTES = 48


def connected_components(pairs: DataFrame) -> DataFrame:
    """Given edges (``a``, ``b``), map each ``node`` to the smallest node in its ``component``.

    The smallest node itself has no output row. Each iteration shortens every path by a constant
    factor, and no step collects all of a node's neighbours in one task.
    """
    edges = pairs.select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    )
    while True:
        edges = materialize(edges.filter("node != other").distinct())
        symmetric_edges = edges.union(edges.select("other", "node"))
        min_neighbours, metrics = checkpoint_with_metrics(
            symmetric_edges.groupBy("node").agg(
                F.expr("min(other) low"), F.expr("count(*) degree")
            ),
            nodes=F.count("*"),
            unsettled=F.count_if(F.expr("low < node AND degree > 1")),
        )
        if not metrics["unsettled"]:
            return edges.withColumnRenamed("other", "component")

        # Large star: connect each node's larger neighbours to the minimum of its neighbourhood.
        edges = (
            LookupTable(
                min_neighbours.drop("degree"),
                ["node"],
                metrics["nodes"],
                NODE_ROW_BYTES,
            )
            .attach(edges.toDF("other", "node"))
            .select(F.col("other").alias("node"), F.least("node", "low").alias("other"))
        )
        # Small star: connect each node and its smaller neighbours to the smallest of them.
        min_neighbours = edges.groupBy("node").agg(F.min("other").alias("low"))
        lookup = LookupTable.of(min_neighbours, ["node"], NODE_ROW_BYTES)
        edges = lookup.attach(edges).select("other", "low").union(lookup.table)
        edges = edges.toDF("node", "other")


def with_component(df: DataFrame, components: DataFrame) -> DataFrame:
    """Add the ``component`` of each row's ``node``, defaulting to the node itself if unmatched."""
    joined = LookupTable.of(components, ["node"], NODE_ROW_BYTES).attach(df, "left")
    return joined.withColumn("component", F.coalesce("component", "node"))
