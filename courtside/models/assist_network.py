"""PageRank on the assist graph, with edges directed from scorer to assister."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import lookup, sum_where
from courtside.scaling.groups import group_limit
from courtside.scaling.iteration import add_terms, checkpoint_with_metrics
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.resident import resident
from courtside.scaling.scratch import Workspace, materialize

_NODE_KEYS = ["era", "player_id"]


def build_assist_edges(credited_plays: DataFrame) -> DataFrame:
    """Count assisted ``baskets`` by era, scorer (``player_id``) and assister (``assist_by``)."""
    assisted_plays = credited_plays.filter(F.col("player_id") != F.col("assist_by"))
    return assisted_plays.groupBy(*_NODE_KEYS, "assist_by").agg(
        F.count("*").alias("baskets")
    )


def _build_nodes(edges: DataFrame) -> DataFrame:
    endpoints = edges.unpivot(
        ["era", "baskets"], ["player_id", "assist_by"], "role", "node"
    )
    is_assister = F.col("role") == "assist_by"
    return endpoints.groupBy("era", F.col("node").alias("player_id")).agg(
        sum_where(is_assister, F.col("baskets")).alias("assists"),
        sum_where(~is_assister, F.col("baskets")).alias("assisted"),
    )


def _assign_edge_partitions(
    edges: DataFrame, nodes: DataFrame, num_partitions: int
) -> DataFrame:
    """Assign each edge a partition (``part``) by scorer, salting scorers that may have too many edges for one task."""
    num_salts = F.ceil(F.col("assisted") / group_limit(edges.sparkSession))
    partition_id = F.pmod(
        F.hash(*_NODE_KEYS, F.pmod(F.hash("assist_by"), num_salts)),
        F.lit(num_partitions),
    )
    return skew_safe_join(edges, nodes, _NODE_KEYS).select(
        *edges.columns, partition_id.alias("part")
    )


def compute_playmaker_pagerank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Return the assist count and PageRank score per era and player. Scores sum to 1 within each era.

    The scores of dangling nodes (players who were never assisted) are redistributed evenly across the era. This
    dangling mass is one value per era, collected while each iteration is checkpointed, so it needs no extra pass.
    """
    edges = materialize(edges)
    nodes = materialize(_build_nodes(edges))
    node_counts = dict(nodes.groupBy("era").count().collect())
    if not node_counts:
        return nodes.select(*_NODE_KEYS, "assists", F.lit(0.0).alias("score"))

    era = F.col("era")
    dangling_exprs = [
        f"sum(IF(era = '{name}' AND assisted = 0, score, 0)) AS `{name}`"
        for name in node_counts
    ]
    initial_scores = {name: 1 / size for name, size in node_counts.items()}
    spark = edges.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    with Workspace(spark, keep=1) as workspace, resident(
        _assign_edge_partitions(edges, nodes, num_partitions),
        "part",
        num_partitions,
        _NODE_KEYS,
    ) as join:
        scores, dangling_mass = checkpoint_with_metrics(
            workspace,
            nodes.withColumn("score", lookup(initial_scores, era, default=0.0)),
            *dangling_exprs,
        )
        for _ in range(iterations):
            contributions = join(
                scores.filter("assisted > 0").selectExpr(
                    *_NODE_KEYS, "score / assisted AS share"
                )
            )
            terms = contributions.selectExpr(
                "era", "assist_by AS player_id", "baskets * share AS term"
            )
            base_scores = {
                name: (1 - damping + damping * dangling_mass[name]) / size
                for name, size in node_counts.items()
            }
            score = lookup(base_scores, era, default=0.0) + damping * F.col("score")
            updated = add_terms(scores, _NODE_KEYS, terms, "score").withColumn(
                "score", score
            )
            scores, dangling_mass = checkpoint_with_metrics(
                workspace, updated, *dangling_exprs
            )
        return materialize(scores.drop("assisted"))
