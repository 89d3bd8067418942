"""Diagnostics for known weaknesses of the published rules: assumed ties, substring matches and missing names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside import codes
from courtside.functions.arithmetic import safe_ratio, sum_where, sums
from courtside.functions.parsing import clock_seconds, parse_margin
from courtside.functions.situations import (
    is_player,
    acting_side_description,
    person_id_or_null,
)
from courtside.functions.text import KEYWORDS, mentions, mentions_word
from courtside.operators.cleaning import (
    clean_dimensions,
    join_dimensions,
    aggregate_per_game,
)
from courtside.settings import CLUTCH_WINDOW
from courtside.sources.archive import Sources

# A rebound description is the player's surname followed by this suffix.
_REBOUND_SUFFIX = " REBOUND"


def compute_filter_funnel(sources: Sources) -> DataFrame:
    """Count, per season, the plays that pass each clutch filter and those that pass only due to a null margin.

    Plays are pre-aggregated by game and player before the dimension joins. Join fan-out multiplies these counts
    exactly as it would the individual plays.
    """
    seconds_left = F.col("seconds_left")
    margin = F.col("score_margin")
    is_final_period = F.col("period") == codes.FINAL_PERIOD
    is_late_game = is_final_period & (seconds_left <= CLUTCH_WINDOW.max_seconds)
    funnel_steps = {
        "plays": F.lit(True),
        "unparsed_clocks": seconds_left.isNull(),
        "fourth_period": is_final_period,
        "last_five_minutes": is_late_game,
        "clutch_plays": is_late_game
        & (
            margin.isNull()
            | margin.between(-CLUTCH_WINDOW.max_margin, CLUTCH_WINDOW.max_margin)
        ),
        "assumed_ties": is_late_game & margin.isNull(),
    }
    parsed_plays = sources.plays.withColumns(
        {
            "seconds_left": clock_seconds(F.col("pctimestring")),
            "score_margin": parse_margin(F.col("scoremargin")),
        }
    )
    step_counts = aggregate_per_game(
        parsed_plays,
        "player1_id",
        **{step: F.count_if(condition) for step, condition in funnel_steps.items()}
    )
    season_counts = (
        join_dimensions(step_counts, clean_dimensions(sources))
        .groupBy("season_id")
        .agg(*sums(*funnel_steps))
    )
    return season_counts.withColumn("clutch_share", safe_ratio("clutch_plays", "plays"))


def audit_keywords(plays: DataFrame) -> DataFrame:
    """Count matches, non-matches, null results and substring-only matches per keyword and event code."""
    outcomes = {}
    for keyword in KEYWORDS.values():
        word = keyword.strip()
        is_match = mentions(keyword)
        match_type = F.when(mentions_word(word), "word").otherwise("inside")
        outcomes[word] = (
            F.when(is_match, match_type).when(~is_match, "absent").otherwise("unknown")
        )
    outcome_counts = (
        plays.withColumns(outcomes).groupBy("eventmsgtype", *outcomes).count()
    )

    def count_plays_with(*outcome_labels: str) -> Column:
        return sum_where(F.col("outcome").isin(*outcome_labels), F.col("count"))

    return (
        outcome_counts.unpivot(
            ["eventmsgtype", "count"], list(outcomes), "keyword", "outcome"
        )
        .groupBy("keyword", "eventmsgtype")
        .agg(
            count_plays_with("word", "inside").alias("hits"),
            count_plays_with("absent").alias("non_hits"),
            count_plays_with("unknown").alias("unknowns"),
            count_plays_with("inside").alias("inside_word"),
        )
    )


def recover_names(plays: DataFrame, players: DataFrame) -> DataFrame:
    """Return players with missing names, each with the most frequent surname in their rebound descriptions."""
    description = acting_side_description()
    surname = F.left(description, F.length(description) - len(_REBOUND_SUFFIX))
    has_rebounder_name = (
        (F.col("eventmsgtype") == codes.REBOUND)
        & description.endswith(_REBOUND_SUFFIX)
        & (surname != "")
    )
    candidates = (
        plays.filter(is_player(F.col("person1type")))
        .select(
            person_id_or_null(F.col("player1_id")).alias("player_id"),
            F.when(has_rebounder_name, surname).alias("name"),
        )
        .dropna(subset="player_id")
        .groupBy("player_id", "name")
        .agg(F.count("*").alias("votes"))
    )
    top_candidate = F.min(
        F.when(F.col("name").isNotNull(), F.struct(-F.col("votes"), "name", "votes"))
    )
    named_players = players.dropna(subset="player_name_full").select(
        F.col("person_id").alias("player_id")
    )
    return (
        candidates.groupBy("player_id")
        .agg(F.sum("votes").alias("plays"), top_candidate.alias("favourite"))
        .join(named_players, "player_id", "left_anti")
        .select(
            "player_id",
            "plays",
            F.col("favourite.name").alias("recovered_name"),
            F.coalesce("favourite.votes", F.lit(0)).alias("votes"),
        )
    )
