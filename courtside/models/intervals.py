"""Cluster bootstrap confidence intervals that resample whole games, since shots within a game are not independent."""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.arithmetic import sums

_INTERVALS_SCHEMA = "era string, games bigint, fga bigint, fg_pct double, lower_bound double, upper_bound double"


def bootstrap_fg_intervals(
    clutch_plays: DataFrame,
    confidence: float = 0.95,
    resamples: int = 5_000,
    min_games: int = 30,
    seed: int = 0,
) -> DataFrame:
    """Return each era's field-goal rate and confidence interval, with null bounds below ``min_games`` games.

    Games with the same makes and attempts are interchangeable, so Spark aggregates each era into a histogram of
    those totals, with a few hundred bins regardless of the number of games. Sampling games with replacement is then
    equivalent to a single multinomial draw over the bins.
    """

    def bootstrap(histogram: pd.DataFrame) -> pd.DataFrame:
        bins = histogram.sort_values(["fga", "fgm"])
        games, makes, attempts = (
            bins[column].to_numpy() for column in ("games", "fgm", "fga")
        )
        num_games, bounds = games.sum(), (None, None)
        if num_games >= min_games:
            rng = np.random.default_rng(seed)
            draws = (
                rng.multinomial(num_games, games / num_games) for _ in range(resamples)
            )
            rates = [(draw @ makes) / (draw @ attempts) for draw in draws]
            bounds = np.quantile(
                rates,
                [(1 - confidence) / 2, (1 + confidence) / 2],
                method="inverted_cdf",
            )
        return pd.DataFrame(
            [
                (
                    bins.era.iloc[0],
                    num_games,
                    games @ attempts,
                    (games @ makes) / (games @ attempts),
                    *bounds,
                )
            ]
        )

    game_totals = (
        clutch_plays.where(F.col("fga") == 1)
        .groupBy("game_id", "era")
        .agg(*sums("fga", "fgm"))
    )
    histograms = game_totals.groupBy("era", "fga", "fgm").agg(
        F.count("*").alias("games")
    )
    return histograms.groupBy("era").applyInPandas(bootstrap, _INTERVALS_SCHEMA)
