"""Build each game's ordered timeline of valid plays, with the score forward-filled."""

from abc import ABC, abstractmethod
from functools import cached_property

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.parsing import canonical_game_id
from courtside.functions.situations import in_closing_time, in_window, play_sort_keys
from courtside.games.credits import add_credit_columns, parse_descriptions
from courtside.operators.cleaning import standardize_plays
from courtside.quality.register import game_register
from courtside.quality.validation import filter_valid_plays, with_clock_and_version
from courtside.scaling.groups import (
    GroupJob,
    GroupSizeSplit,
    split_and_count_groups,
    repartition_groups,
    union_all,
)
from courtside.scaling.joins import skew_safe_join
from courtside.scaling.scans import (
    Scan,
    previous_non_null,
    running_count,
    scan_split_groups,
    scan_whole_groups,
)

TIMELINE_COLUMNS = (
    "game_id",
    "eventnum",
    "seq",
    "season_year",
    "period",
    "seconds_left",
    "eventmsgtype",
    "margin_before",
    "margin_after",
    "clutch",
)


def _parse_plays(raw_plays: DataFrame) -> DataFrame:
    """Standardise the raw plays and parse their text fields."""
    return parse_descriptions(with_clock_and_version(standardize_plays(raw_plays)))


def order_plays(plays: DataFrame, scan: Scan) -> DataFrame:
    """Add each play's ``seq``, the margins before and after it, and a flag for starting in clutch time."""
    margin = F.col("score_margin")
    ordered = scan(
        plays,
        ["game_id"],
        play_sort_keys(),
        seq=running_count(),
        margin_before=previous_non_null(margin),
    )
    return ordered.withColumns(
        {
            "seq": F.col("seq").cast("int"),
            "margin_before": F.coalesce("margin_before", F.lit(0)),
            "margin_after": F.coalesce(margin, "margin_before", F.lit(0)),
        }
    ).withColumn("clutch", in_window("margin_before"))


class GameLog(ABC):
    """The credited plays and game register used as input to every corrected analysis."""

    def __init__(self, raw_games: DataFrame):
        self.register = game_register(raw_games)

    @abstractmethod
    def credited(self) -> DataFrame:
        """Return valid plays with their numeric, timeline, credit and game register columns."""

    @abstractmethod
    def per_game(self, job: GroupJob) -> DataFrame:
        """Run a job that processes each game's credited plays in order.

        Games too large for one task are split across tasks, so the job must use the provided scan for all
        order-dependent operations.
        """

    def clutch(self) -> DataFrame:
        """Return the credited plays that started in clutch time, without ``seq``."""
        return self.credited().filter("clutch").drop("seq")


class ReplayedGameLog(GameLog):
    """A game log computed from raw plays. Validation, ordering and the per-game job share one shuffle by game."""

    def __init__(self, raw_plays: DataFrame, raw_games: DataFrame):
        super().__init__(raw_games)
        self._raw_plays = raw_plays.filter("game_id != ''")

    def credited(self) -> DataFrame:
        return self.per_game(lambda credited, _: credited)

    def per_game(self, job: GroupJob) -> DataFrame:
        return self._replay(F.lit(True), job)

    def clutch(self) -> DataFrame:
        """Return clutch plays. Only scores matter before closing time, so other early plays are dropped before sorting."""
        predicate = in_closing_time() | F.col("score_margin").isNotNull()
        return self._replay(
            predicate, lambda credited, _: credited.filter("clutch").drop("seq")
        )

    @cached_property
    def _sized_games(self) -> tuple[GroupSizeSplit, int]:
        """Split games by size, once for all jobs. Each raw ID gets its whole game's count, avoiding per-play ID parsing."""
        game_window = Window.partitionBy(canonical_game_id(F.col("game_id")))
        sizes = self._raw_plays.groupBy("game_id").agg(F.count("*").alias("rows"))
        return split_and_count_groups(
            self._raw_plays,
            "game_id",
            sizes.withColumn("count", F.sum("rows").over(game_window)),
        )

    def _replay(self, predicate: Column, job: GroupJob) -> DataFrame:
        (regular, oversized), regular_row_count = self._sized_games
        plays = filter_valid_plays(
            repartition_groups(_parse_plays(regular), "game_id", regular_row_count)
        ).filter(predicate)
        timeline = order_plays(plays, scan_whole_groups).join(self.register, "game_id")
        timelines: list[tuple[DataFrame, Scan]] = [(timeline, scan_whole_groups)]
        if oversized is not None:
            plays = filter_valid_plays(_parse_plays(oversized)).filter(predicate)
            timeline = skew_safe_join(
                order_plays(plays, scan_split_groups), self.register, ["game_id"]
            )
            timelines.append((timeline, scan_split_groups))
        return union_all(
            job(add_credit_columns(timeline), scan) for timeline, scan in timelines
        )
