"""Reports available after a rebuild. Each report depends on exactly one stored table."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import DataFrame

from courtside.operators import eras, leaderboards
from courtside.sources.warehouse import Warehouse


class ReportSpec(NamedTuple):
    """A report's source table and presentation transform; ``None`` leaves the rows unchanged."""

    table: str
    present: Callable[[DataFrame], DataFrame] | None = None


REPORTS = {
    "scoring_preview": ReportSpec("player_clutch_stats", leaderboards.scoring_preview),
    "top_clutch_scorers": ReportSpec("top_clutch_scorers"),
    "top_clutch_fg_pct": ReportSpec("top_clutch_fg_pct"),
    "high_usage_low_eff": ReportSpec("high_usage_low_eff"),
    "low_usage_high_eff": ReportSpec("low_usage_high_eff"),
    "era_report": ReportSpec("era_bias_summary", eras.era_report),
    "era_fg_series": ReportSpec("era_bias_summary", eras.era_fg_series),
    "final_two_minutes_split": ReportSpec(
        "clutch_events",
        lambda df: eras.build_window_split_series(eras.compute_window_split(df)),
    ),
}


def read_report(warehouse: Warehouse, name: str) -> DataFrame:
    """Return the named leaderboard, comparison or chart series from the rebuilt warehouse tables."""
    table_name, transform = REPORTS[name]
    df = warehouse.read_table(table_name)
    return transform(df) if transform else df
