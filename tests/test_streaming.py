"""Tests for the streaming jobs, using a small feed with duplicate, out-of-order and delete messages."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from courtside.operators.cleaning import clean_dimensions
from courtside.sources import schemas
from courtside.streaming.clutch import LiveClutchEvents, LiveLeaderboard
from courtside.streaming.jobs import FeedJob, read_feed
from courtside.streaming.messages import FeedIngest, FeedLag
from courtside.streaming.rebounds import MissRebounds
from courtside.streaming.scoreboard import LiveScoreboard
from tests.support import (
    make_arrow_table,
    make_delete_message,
    make_sources,
    make_message,
    make_player,
    play,
    values,
)

SECONDS_PER_DAY = 86_400


@pytest.fixture
def folder(tmp_path) -> str:
    return f"{tmp_path}/job"


@pytest.fixture
def deliver(spark, tmp_path):
    """Lands messages as a new file and has the job, which stopped after the last one, catch up."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_and_process(job: FeedJob, *messages: dict) -> None:
        pq.write_table(
            make_arrow_table(schemas.FEED, messages),
            landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet",
        )
        job.catch_up(read_feed(spark, str(landing_dir)), partitions=2)

    return write_and_process


def delete_first_commit(job: FeedJob) -> None:
    """Clear the checkpoint commit log to simulate a crash between writing and committing the first batch."""
    for commit_file in Path(job.folder, "checkpoint", "commits").iterdir():
        commit_file.unlink()


def test_ingests_each_message_exactly_once(spark, folder, deliver):
    job = FeedIngest(spark, folder)
    assert job.read().count() == 0
    first_message = make_message(1, 0, play(1, game_id="001"), lag=600)
    deliver(
        job,
        first_message,
        first_message,
        make_message(2, 30 * SECONDS_PER_DAY, play(None)),
    )
    delete_first_commit(job)
    deliver(job, first_message, make_message(3, 1, play(1, margin="-2"), lag=600.001))
    assert values(
        job.read(), "message_id", "game_id", "score_margin", "usable", "late"
    ) == [
        (1, "1", 0, True, False),
        (2, "1", 0, False, False),
        (3, "1", -2, True, True),
    ]


@pytest.mark.parametrize("make_job", [FeedIngest, FeedLag, MissRebounds])
def test_drops_duplicate_months_later_without_state_store(
    spark, folder, deliver, make_job
):
    job = make_job(spark, folder)
    first_message = make_message(1, 0, play(1, 2))
    deliver(job, first_message, make_message(2, 200 * SECONDS_PER_DAY, play(9, 2)))
    rows_before = values(job.read())
    deliver(job, first_message)
    assert values(job.read()) == rows_before
    assert len(rows_before) == 2
    assert not Path(folder, "checkpoint", "state").exists()


def test_late_message_is_counted_in_its_event_time_hour(spark, folder, deliver):
    job = FeedLag(spark, folder)
    first_message = make_message(1, 3599, play(1), lag=-0.5)
    deliver(
        job,
        first_message,
        make_delete_message(2, 3600, 1),
        make_delete_message(3, 30 * SECONDS_PER_DAY, 1),
    )
    delete_first_commit(job)
    deliver(job, first_message, make_message(4, 0, play(2), lag=1000.5))
    assert [row[1:] for row in values(job.read())] == [
        (2, 0, 1, 500.0, 1000.5),
        *[(1, 1, 0, 1.0, 1.0)] * 2,
    ]


def test_joins_rebounds_to_misses_regardless_of_arrival_order(spark, folder, deliver):
    job = MissRebounds(spark, folder)
    miss_message = make_message(1, 29, play(10, 2))
    deliver(
        job,
        miss_message,
        make_message(2, 130, play(22, 4, person1type=0)),
        make_message(3, 200, play(30, 2)),
    )
    assert values(job.read(), "miss_message_id", "rebound_message_id") == [
        (1, None),
        (3, None),
    ]
    delete_first_commit(job)
    deliver(
        job,
        miss_message,
        make_message(4, 29, play(11, 4, person1type=2)),
        make_message(5, 59, play(12, 4, person1type=5)),
        make_message(6, 100, play(20, 2)),
        make_message(7, 230.001, play(31, 4)),
        make_message(8, 199, play(31, 4)),
        make_message(9, 201, play(33, 4)),
    )
    pairs = values(job.read(), "miss_message_id", "rebound_message_id", "offensive")
    assert pairs == [(1, 4, True), (1, 5, False), (3, None, None), (6, 2, None)]


def test_scoreboard_applies_corrections(spark, folder, deliver):
    job = LiveScoreboard(spark, folder)
    game_start_message = make_message(1, 0, play(0, 12, "12:00", period=1))
    score_messages = [
        make_message(2, 1, play(1, 1, "4:00", margin="3")),
        make_message(3, 2, play(2, 1, "3:00", margin="6")),
    ]
    deliver(
        job,
        game_start_message,
        *score_messages,
        make_message(4, 3, play(3, None, "2:00")),
        make_message(5, 3, play(1, game_id="2")),
    )
    assert values(job.read()) == [("1", 4, 3, 4, 120, 6, False)]
    deliver(job, make_delete_message(6, 4, 2), score_messages[1])
    assert values(job.read()) == [("1", 3, 3, 4, 120, 3, True)]
    deliver(job, make_delete_message(7, 5, 0))
    assert values(job.read()) == []


def test_removes_play_updated_to_outside_clutch_window(spark, folder, deliver):
    sources = make_sources(
        spark, [], players=[make_player(1, "Ada Lark"), make_player(1, "A. Lark")]
    )
    job = LiveClutchEvents(spark, folder, clean_dimensions(sources))
    deliver(job, make_message(1, 0, play(1)), make_message(2, 0, play(2, player=2)))
    assert values(job.read(), "eventnum", "player_name") == [
        (1, "A. Lark"),
        (1, "Ada Lark"),
        (2, None),
    ]
    deliver(
        job,
        make_message(3, 5, play(1, margin="9")),
        make_message(4, -SECONDS_PER_DAY, play(2, player=1)),
    )
    assert values(job.read(), "eventnum", "player_id") == [(2, 2)]


def test_leaderboard_is_published_after_each_batch(spark, folder, deliver):
    sources = make_sources(
        spark, [], players=[make_player(1, "Ada Lark"), make_player(2, "Bo Finch")]
    )
    job = LiveLeaderboard(spark, folder, clean_dimensions(sources))
    deliver(
        job,
        make_message(1, 0, play(1, text="3PT Shot")),
        make_message(2, 0, play(2, player=2)),
    )
    assert values(job.read(), "place", "player_id", "clutch_points") == [
        (1, 1, 3),
        (2, 2, 2),
    ]
    delete_first_commit(job)
    deliver(job, make_message(3, 5, play(1, code=2)))
    assert values(job.read(), "place", "player_id", "clutch_points") == [
        (1, 2, 2),
        (2, 1, 0),
    ]
