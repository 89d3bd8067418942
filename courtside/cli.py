"""The command line: one subcommand per job."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from courtside.catalog import discover_queries
from courtside.filesystem import exists
from courtside.games.stored_log import store_game_log
from courtside.operators.cleaning import Dimensions, clean_dimensions, clean_plays
from courtside.operators.published import PUBLISHED_TABLES, derive_table
from courtside.plans.backfill import SeasonTable
from courtside.plans.consolidation import consolidate_deliveries
from courtside.plans.deliveries import ingest_deliveries, read_delivered_plays
from courtside.plans.incremental import ClutchTable, PlayerStatsTable
from courtside.plans.play_table import PlayTable
from courtside.plans.queries import revised_clutch_events
from courtside.plans.rebuild import STAGES, Rebuild, StageFailed
from courtside.plans.reports import REPORTS, read_report
from courtside.quality.versions import diff_versions
from courtside.scaling.iteration import cached
from courtside.scaling.scratch import materialize
from courtside.session import build_session
from courtside.settings import CLUTCH_WINDOW, LEADERBOARD_SIZE, ClutchWindow, Rules
from courtside.sources import schemas
from courtside.sources.archive import read_sources
from courtside.sources.discovery import SourceNotFound
from courtside.sources.warehouse import UnfinishedTable, Warehouse
from courtside.streaming.clutch import LiveClutchEvents, LiveLeaderboard
from courtside.streaming.jobs import read_feed
from courtside.streaming.messages import FeedIngest, FeedLag
from courtside.streaming.rebounds import MissRebounds
from courtside.streaming.scoreboard import LiveScoreboard

# How much is printed of a result that can be as large as the sources.
_PREVIEW_ROWS = 50

_FEED_JOBS = {
    "ingest": FeedIngest,
    "lag": FeedLag,
    "rebounds": MissRebounds,
    "scoreboard": LiveScoreboard,
}
_FEED_JOBS_WITH_DIMENSIONS = {
    "clutch": LiveClutchEvents,
    "leaderboard": LiveLeaderboard,
}

_log = logging.getLogger("courtside")


def _show_preview(rows: DataFrame) -> None:
    rows.show(_PREVIEW_ROWS, truncate=False)


def _show_all_rows(rows: DataFrame) -> None:
    """Print all rows of a report."""
    with cached(rows):
        rows.show(rows.count(), truncate=False)


def _build_rules(args: argparse.Namespace) -> Rules:
    return Rules(
        window=ClutchWindow(
            max_margin=args.max_margin,
            max_seconds=args.max_seconds,
            overtime=args.overtime,
        ),
        missing_margin=args.missing_margin,
        null_safe_text=args.null_safe_text,
        list_length=args.list_length,
    )


def rebuild(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the ten published tables from the three CSV files."""
    job = Rebuild(
        args.source_root,
        Warehouse(spark, args.output_root),
        _build_rules(args),
        args.multiline,
    )
    _show_all_rows(job.resume() if args.resume else job.run(args.stage or STAGES))


def build(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace one published table, from the stored table that it is made of."""
    Rebuild(None, Warehouse(spark, args.output_root), _build_rules(args)).build_table(
        args.table
    )


def report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the lists, the era comparison and the chart series from the stored tables."""
    for name in args.only or REPORTS:
        print(name)
        _show_all_rows(read_report(Warehouse(spark, args.output_root), name))


def prepare(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replay all games once and keep the result in the data folder, for the corrected analyses to share."""
    _log.info("stored %d plays", store_game_log(spark, args.data_dir).count())


def query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a folder of source tables."""
    rows = discover_queries()[args.name](spark, args.data_dir)
    if args.output_root:
        Warehouse(spark, args.output_root).write_table(args.name, rows)
    else:
        _show_preview(rows)


def ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Parse all play files below a folder and quarantine their malformed lines."""
    lines = ingest_deliveries(
        read_delivered_plays(spark, args.delivery_root),
        Warehouse(spark, args.output_root),
    )
    _show_all_rows(lines.groupBy("status").count())


def consolidate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the ten published tables from all complete deliveries below a folder."""
    _show_all_rows(
        consolidate_deliveries(
            spark, args.delivery_root, args.output_root, _build_rules(args)
        )
    )


def diff(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store what differs between two Parquet tables of cleaned plays, and print the totals by kind of change."""
    differences = diff_versions(
        spark.read.parquet(args.old), spark.read.parquet(args.new)
    )
    stored = Warehouse(spark, args.output_root).write_table(
        "source_version_diff", differences
    )
    _show_all_rows(
        stored.groupBy("change").sum(
            "old_rows", "new_rows", "old_clutch_rows", "new_clutch_rows"
        )
    )


def merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Apply one batch of feed messages to the stored plays and player statistics, creating them at first use."""
    sources = read_sources(spark, args.data_dir)
    plays = PlayTable(spark, args.folder)
    plays.start_from(clean_plays(sources.plays))
    stats = PlayerStatsTable(ClutchTable(spark, args.folder, clean_dimensions(sources)))
    stats.start_from(derive_table(sources, "clutch_events"))
    messages = spark.read.schema(schemas.ddl(schemas.FEED)).parquet(args.messages)
    for table in (plays, stats):
        table.apply(messages, args.batch)
    _show_all_rows(stats.read_with_changes().groupBy("changed").count())


def backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    """Replace a range of seasons of a stored clutch table with revised data, creating the table at first use."""
    table = SeasonTable(spark, args.table)
    if not exists(spark, args.table):
        table.create(derive_table(read_sources(spark, args.data_dir), "clutch_events"))
    _show_all_rows(
        table.backfill(
            revised_clutch_events(spark, args.data_dir), args.first, args.last
        ).orderBy("season_year")
    )


def stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a job on the live feed, resuming from its checkpoint."""
    if args.job in _FEED_JOBS:
        job = _FEED_JOBS[args.job](spark, args.folder)
    elif args.data_dir:
        cleaned_once = Dimensions(
            *map(materialize, clean_dimensions(read_sources(spark, args.data_dir)))
        )
        job = _FEED_JOBS_WITH_DIMENSIONS[args.job](spark, args.folder, cleaned_once)
    else:
        raise SystemExit(
            f"the {args.job} job needs --data-dir, for the games and the players"
        )
    job.start(
        read_feed(spark, args.landing), args.every, args.partitions
    ).awaitTermination()
    _show_preview(job.read())


def _build_rules_parser() -> argparse.ArgumentParser:
    options = argparse.ArgumentParser(add_help=False)
    options.add_argument(
        "--max-margin",
        type=int,
        default=CLUTCH_WINDOW.max_margin,
        help="the widest margin that is close",
    )
    options.add_argument(
        "--max-seconds",
        type=int,
        default=CLUTCH_WINDOW.max_seconds,
        help="when clutch time begins",
    )
    options.add_argument(
        "--overtime", action="store_true", help="count overtimes as clutch time too"
    )
    options.add_argument(
        "--missing-margin", choices=["zero", "carry_forward"], default="zero"
    )
    options.add_argument(
        "--null-safe-text",
        action="store_true",
        help="read a missing description as empty",
    )
    options.add_argument(
        "--list-length",
        type=int,
        default=LEADERBOARD_SIZE,
        help="how many players a top list has",
    )
    return options


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="courtside", description="Basketball play-by-play analytics on Spark."
    )
    commands = parser.add_subparsers(required=True)

    def command(run: Callable, *positional: str, **options) -> argparse.ArgumentParser:
        added = commands.add_parser(
            run.__name__, help=run.__doc__, description=run.__doc__, **options
        )
        added.set_defaults(run=run)
        for name in positional:
            added.add_argument(name)
        return added

    rebuilding = command(
        rebuild, "source_root", "output_root", parents=[_build_rules_parser()]
    )
    extent = rebuilding.add_mutually_exclusive_group()
    extent.add_argument(
        "--stage", type=int, choices=STAGES, action="append", help="run only this stage"
    )
    extent.add_argument(
        "--resume",
        action="store_true",
        help="keep the finished stages and run the rest",
    )
    rebuilding.add_argument(
        "--multiline",
        action=argparse.BooleanOptionalAction,
        default=True,
        help="whether fields may hold line breaks",
    )

    building = command(build, "output_root", parents=[_build_rules_parser()])
    building.add_argument(
        "table",
        choices=[name for name, recipe in PUBLISHED_TABLES.items() if recipe.parent],
    )

    command(report, "output_root").add_argument(
        "--only", choices=REPORTS, action="append"
    )

    command(prepare, "data_dir")

    queries = discover_queries()
    listing = "\n".join(
        f"  {name}: {inspect.getdoc(function)}" for name, function in queries.items()
    )
    querying = command(
        query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    querying.add_argument("name", choices=queries, metavar="name")
    querying.add_argument("data_dir")
    querying.add_argument(
        "--output-root",
        help="store the result below this folder instead of previewing it",
    )

    command(ingest, "delivery_root", "output_root")
    command(
        consolidate, "delivery_root", "output_root", parents=[_build_rules_parser()]
    )
    command(diff, "old", "new", "output_root")
    command(merge, "data_dir", "folder", "messages").add_argument(
        "--batch", type=int, required=True
    )

    backfilling = command(backfill, "data_dir", "table")
    backfilling.add_argument(
        "--first", type=int, required=True, help="starting year of the first season"
    )
    backfilling.add_argument(
        "--last", type=int, required=True, help="starting year of the last season"
    )

    streaming = command(stream)
    streaming.add_argument("job", choices=[*_FEED_JOBS, *_FEED_JOBS_WITH_DIMENSIONS])
    streaming.add_argument("landing")
    streaming.add_argument("folder")
    streaming.add_argument(
        "--data-dir", help="the folder of the games and players tables"
    )
    streaming.add_argument(
        "--every", help="keep running at this interval, such as '10 seconds'"
    )
    streaming.add_argument(
        "--partitions",
        type=int,
        help="shuffle partitions, and the buckets of new tables",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    _log.setLevel(logging.INFO)
    try:
        args.run(build_session(), args)
    except (
        AnalysisException,
        SourceNotFound,
        StageFailed,
        UnfinishedTable,
        ValueError,
    ) as failure:
        _log.error("%s", failure)
        return 1
    return 0
