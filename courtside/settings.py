"""Definitions and thresholds for the published statistics. All defaults match the published values."""

from dataclasses import dataclass
from typing import Literal

MarginStrategy = Literal["zero", "carry_forward"]

LEADERBOARD_SIZE = 20
FINAL_STRETCH_SECONDS = 120


@dataclass(frozen=True)
class ClutchWindow:
    """The period, score margin and clock bounds that define clutch time. All bounds are inclusive."""

    periods: tuple[int, ...] = (4,)
    max_margin: int = 5
    max_seconds: int = 300
    overtime: bool = False


@dataclass(frozen=True)
class Cohort:
    """Inclusive thresholds on a player's clutch statistics; ``None`` disables a threshold."""

    min_games: int | None = None
    min_possessions: int | None = None
    min_attempts: int | None = None
    min_usage: float | None = None
    max_usage: float | None = None
    min_efficiency: float | None = None
    max_efficiency: float | None = None


CLUTCH_WINDOW = ClutchWindow()
QUALIFIED_SHOOTERS = Cohort(min_attempts=50)
HIGH_USAGE = Cohort(
    min_games=20, min_possessions=50, min_attempts=30, min_usage=3.0, max_efficiency=0.9
)
LOW_USAGE = Cohort(
    min_games=20, min_possessions=20, min_attempts=10, max_usage=2.0, min_efficiency=1.1
)


@dataclass(frozen=True)
class Rules:
    """Configuration options for rebuilding the published tables.

    By default, a play with a null margin counts as a tie, and a free throw with one null description is
    neither made nor missed. Set ``missing_margin="carry_forward"`` and ``null_safe_text=True`` to fix these cases.
    """

    window: ClutchWindow = CLUTCH_WINDOW
    missing_margin: MarginStrategy = "zero"
    null_safe_text: bool = False
    shooters: Cohort = QUALIFIED_SHOOTERS
    high_usage: Cohort = HIGH_USAGE
    low_usage: Cohort = LOW_USAGE
    list_length: int = LEADERBOARD_SIZE


PUBLISHED_RULES = Rules()
