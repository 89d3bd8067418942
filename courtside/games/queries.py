"""Game-level analyses of the corrected plays, computed from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from courtside.games import expectancy, flow, lineups, possessions, splits, units
from courtside.games.credits import CREDIT_COLUMNS
from courtside.games.stored_log import read_game_log
from courtside.games.timeline import TIMELINE_COLUMNS
from courtside.operators.published import derive_table
from courtside.sources.archive import read_sources


def game_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid plays in order, forward-filling the score so a missing margin is not treated as a tie."""
    return read_game_log(spark, data_dir).credited().select(*TIMELINE_COLUMNS)


def credited_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timeline with corrected points and player attribution for assists, steals and blocks."""
    return (
        read_game_log(spark, data_dir)
        .credited()
        .select(*TIMELINE_COLUMNS, *CREDIT_COLUMNS)
    )


def score_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each game's official score with its play-by-play point totals."""
    game_log = read_game_log(spark, data_dir)
    return flow.reconcile_scores(game_log.credited(), game_log.register)


def game_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """How close each game was: lead changes, ties, largest leads and the comeback."""
    return read_game_log(spark, data_dir).per_game(flow.game_flow)


def clutch_scoring_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of eight or more unanswered points that overlap clutch time."""
    return read_game_log(spark, data_dir).per_game(flow.clutch_runs)


def game_winning_shots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find scoring plays in the final two minutes that gave the winner a permanent lead."""
    return flow.find_winning_shots(read_game_log(spark, data_dir).credited())


def team_possessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per possession, derived from the play-by-play."""
    return read_game_log(spark, data_dir).per_game(possessions.team_possessions)


def player_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconstruct each player's on-court stints from substitutions."""
    return read_game_log(spark, data_dir).per_game(lineups.player_stints)


def clutch_plus_minus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clutch points scored and allowed while each player was on court."""
    return lineups.plus_minus(read_game_log(spark, data_dir).credited())


def clutch_lineup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute clutch points for, points against and net rating per five-player lineup."""
    return units.compute_lineup_ratings(read_game_log(spark, data_dir).credited())


def win_expectancy_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the home win rate by score margin and minute of the fourth period."""
    return expectancy.compute_win_expectancy(read_game_log(spark, data_dir).credited())


def clutch_win_probability_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the win probability added by each player's clutch scoring plays."""
    return expectancy.compute_win_probability_added(
        read_game_log(spark, data_dir).credited()
    )


def clutch_split_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate clutch shooting and scoring by era, phase, side and stretch, with all subtotals."""
    return splits.compute_split_totals(read_game_log(spark, data_dir).clutch())


def clutch_definition_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare volume, accuracy and the top scorer across clutch definitions."""
    return splits.sweep_clutch_definitions(read_game_log(spark, data_dir).credited())


def team_clutch_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's season record, overall and in games that reached clutch time."""
    game_log = read_game_log(spark, data_dir)
    return splits.compute_team_records(game_log.clutch(), game_log.register)


def era_correction_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare published and corrected clutch metrics for each era."""
    published = derive_table(read_sources(spark, data_dir), "era_bias_summary")
    return splits.era_correction_impact(
        published, read_game_log(spark, data_dir).clutch()
    )
