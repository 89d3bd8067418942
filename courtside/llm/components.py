"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scratch import Workspace, materialize


def _aggregate_neighbourhoods(edges: DataFrame) -> DataFrame:
    """Compute each node's degree and the minimum of the node and its neighbours."""
    endpoints = edges.select(F.explode(F.array("high", "low")).alias("node"), "low")
    return endpoints.groupBy("node").agg(
        F.count("*").alias("degree"), F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    min_nodes = neighbourhoods.select(F.col("node").alias("low"), "smallest")
    return skew_safe_join(edges, min_nodes, ["low"], "left").select(
        "high", F.least("low", "smallest").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum node among them."""
    min_nodes = edges.groupBy("high").agg(F.min("low").alias("smallest"))
    joined = skew_safe_join(edges, min_nodes, ["high"])
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    return joined.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the smallest node in its connected component.

    The columns of ``edges`` are the two endpoints of each edge. The number of iterations is logarithmic in the
    longest path. Each iteration is checkpointed to shared storage, and a node's neighbours are never collected
    into a single task.
    """
    high = F.greatest(*edges.columns)
    low = F.least(*edges.columns)
    with Workspace(edges.sparkSession, keep=2) as workspace:
        edges = workspace.save(
            edges.filter(high != low)
            .select(high.alias("high"), low.alias("low"))
            .distinct()
        )
        while True:
            # At convergence, every node is either the centre of a star or has a single edge to the centre.
            unconverged = workspace.save(
                _aggregate_neighbourhoods(edges).filter(
                    "smallest < node AND degree > 1"
                )
            )
            if unconverged.count() == 0:
                return materialize(
                    edges.select(
                        F.col("high").alias("node"), F.col("low").alias("root")
                    )
                )
            edges = workspace.save(_small_star(_large_star(edges, unconverged)))
