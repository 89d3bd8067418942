"""Test forward-filling score margins when the input is too large for the default partition count."""

import re

from courtside.operators.cleaning import clean_plays
from courtside.sources.schemas import PLAYS
from tests.support import get_executed_plan, make_dataframe, play, values


def test_forward_fill_scales_partitions_with_row_count(spark, configure):
    configure({"spark.courtside.rowsPerTask": 20})
    plays = [
        play(n, game_id=str(game_id), margin=None if n else str(game_id))
        for game_id in range(200)
        for n in range(2)
    ]
    filled_df = clean_plays(
        make_dataframe(spark, PLAYS, plays), missing_margin="carry_forward"
    )
    assert re.findall(
        r"hashpartitioning\(game_id#\d+, (\d+)\)", get_executed_plan(filled_df)
    ) == ["20"]
    assert values(filled_df, "game_id", "score_margin") == sorted(
        [(str(game_id), game_id) for game_id in range(200)] * 2
    )
