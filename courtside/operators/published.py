"""Definitions of the ten published tables: their dependencies, transformations and rebuild stages."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from courtside.operators import eras, leaderboards
from courtside.operators.classification import with_event_features
from courtside.operators.cleaning import build_enriched_plays
from courtside.operators.clutch import clutch_events
from courtside.operators.player_stats import (
    compute_player_rankings,
    compute_player_stats,
)
from courtside.settings import PUBLISHED_RULES, Rules
from courtside.sources.archive import Sources


class TableSpec(NamedTuple):
    """Specification for building a table from its parent table, or from the sources if it has no parent.

    Each output file is sorted by ``clustered_by`` to enable data skipping for filters on that column.
    """

    stage: int
    parent: str | None
    make: Callable[[DataFrame | Sources, Rules], DataFrame]
    clustered_by: str | None = None


# Listed in dependency order. Classified plays inherit the sort order of the cleaned plays.
PUBLISHED_TABLES = {
    "cleaned_plays": TableSpec(
        1,
        None,
        lambda sources, rules: build_enriched_plays(sources, rules.missing_margin),
        "period",
    ),
    "classified_events": TableSpec(
        1,
        "cleaned_plays",
        lambda plays, rules: with_event_features(plays, rules.null_safe_text),
    ),
    "clutch_events": TableSpec(
        2,
        "classified_events",
        lambda plays, rules: clutch_events(plays, window=rules.window),
    ),
    "player_clutch_stats": TableSpec(
        3, "clutch_events", lambda events, _: compute_player_stats(events)
    ),
    "clutch_player_rankings": TableSpec(
        4, "player_clutch_stats", lambda stats, _: compute_player_rankings(stats)
    ),
    "top_clutch_scorers": TableSpec(
        4,
        "clutch_player_rankings",
        lambda rankings, rules: leaderboards.top_scorers(rankings, rules.list_length),
    ),
    "top_clutch_fg_pct": TableSpec(
        4,
        "clutch_player_rankings",
        lambda rankings, rules: leaderboards.top_fg_pct(
            rankings, rules.list_length, rules.shooters
        ),
    ),
    "high_usage_low_eff": TableSpec(
        4,
        "clutch_player_rankings",
        lambda rankings, rules: leaderboards.high_usage_low_efficiency(
            rankings, rules.list_length, rules.high_usage
        ),
    ),
    "low_usage_high_eff": TableSpec(
        4,
        "clutch_player_rankings",
        lambda rankings, rules: leaderboards.low_usage_high_efficiency(
            rankings, rules.list_length, rules.low_usage
        ),
    ),
    "era_bias_summary": TableSpec(
        4, "clutch_events", lambda events, _: eras.summarize_eras(events)
    ),
}


def derive_table(
    sources: Sources, table_name: str, rules: Rules = PUBLISHED_RULES
) -> DataFrame:
    """Build a published table from the sources as a single query plan, without materializing intermediate tables.

    Spark pushes the clutch filter down below the joins and prunes unused columns.
    """
    spec = PUBLISHED_TABLES[table_name]
    return spec.make(
        derive_table(sources, spec.parent, rules) if spec.parent else sources, rules
    )
