"""Build four-ratio profiles of each player's clutch style and cluster them into archetypes."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import safe_ratio, sums
from courtside.games.credits import possessions_used
from courtside.scaling.iteration import cached
from courtside.scaling.scratch import materialize

PROFILE_FEATURES = ("three_share", "fg_pct", "ft_share", "turnover_share")


def build_player_profiles(clutch: DataFrame, min_attempts: int = 10) -> DataFrame:
    """Build a profile for each player with at least ``min_attempts`` field-goal attempts. All ratios are in [0, 1]."""
    by_player = clutch.dropna(subset="player_id").groupBy("player_id")
    totals = by_player.agg(*sums("three_pt", "fgm", "fga", "fta", "turnover"))
    return totals.filter(F.col("fga") >= min_attempts).select(
        "player_id",
        safe_ratio("three_pt", "fga").alias("three_share"),
        safe_ratio("fgm", "fga").alias("fg_pct"),
        safe_ratio("fta", possessions_used()).alias("ft_share"),
        safe_ratio("turnover", possessions_used()).alias("turnover_share"),
    )


def assign_archetypes(
    profiles: DataFrame, num_clusters: int = 5, num_runs: int = 3
) -> DataFrame:
    """Add an ``archetype`` to each profile using the lowest-cost model from ``num_runs`` k-means runs."""
    vectors = materialize(profiles).withColumn(
        "features", array_to_vector(F.array(*PROFILE_FEATURES))
    )
    if vectors.isEmpty():
        return vectors.withColumn("archetype", F.lit(0)).drop("features")
    with cached(vectors):
        # The block solver fails when there are fewer distinct profiles than clusters.
        k_means = KMeans(
            k=num_clusters, maxIter=100, solver="row", predictionCol="archetype"
        )
        models = [k_means.setSeed(seed).fit(vectors) for seed in range(num_runs)]
    return (
        min(models, key=lambda model: model.summary.trainingCost)
        .transform(vectors)
        .drop("features")
    )
