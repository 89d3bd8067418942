"""Edge case tests for the column expressions."""

import pytest
from pyspark.sql import functions as F

from courtside.functions import parsing, seasons
from courtside.functions.arithmetic import clamp, lookup, safe_ratio
from courtside.functions.situations import acting_side, final_minutes_flag
from courtside.functions.text import (
    DESCRIPTION_COLUMNS,
    mentions,
    mentions_word,
    shot_distance,
)
from tests.support import make_dataframe

# The malformed values are synthetic.
CASES = {
    "game id": (
        parsing.canonical_game_id,
        "string",
        {
            "0021400001": "21400001",
            "000": "0",
            "0": "0",
            "100": "100",
            "00A": "00A",
            " 07": " 07",
            "07\n": "07\n",
        }
        | {"0" + "9" * 30: "9" * 30, "-07": "-07", "0٣": "0٣", "": None, None: None},
    ),
    "margin": (
        parsing.parse_margin,
        "string",
        {"TIE": 0, "-3": -3, "+4": 4, " 3 ": 3, "\t007\r\n": 7, "-2147483648": -(2**31)}
        | dict.fromkeys(
            ["tie", " TIE", "3.0", "2147483648", "\x013", "３", "- 3", "", None]
        ),
    ),
    "clock": (
        parsing.clock_seconds,
        "string",
        {"4:59": 299, "12:00": 720, "05:00": 300, "0:00": 0, "72:00": 4320}
        | dict.fromkeys(
            [
                "4:75",
                "0:04.3",
                " 2:10",
                "2:10\n",
                "３:15",
                "100:00",
                "4:5",
                "00:03:12",
                "",
                None,
            ]
        ),
    ),
    "exported integer": (
        lambda text: parsing.parse_exported_integer(text, "int"),
        "string",
        {"4": 4, "4.0": 4, " -4.0 ": -4}
        | dict.fromkeys(["4.00", "4.5", "4.", ".0", "1e3", "5000000000", "four"]),
    ),
    "season year": (
        seasons.season_start_year,
        "string",
        {
            "22014": 2014,
            " 42014 ": 2014,
            "-22014": -2014,
            "1999": 1999,
            "2014-15": None,
            None: None,
        },
    ),
    "phase": (
        seasons.season_phase,
        "string",
        {"10000": "preseason", "29999": "regular", "42014": "playoffs"}
        | dict.fromkeys(["9999", "32014", "50000", "-22014", "n/a", None], "other"),
    ),
    "era": (
        seasons.era_label,
        "int",
        {1990: "1990s", 1999: "1990s", 2000: "2000s", 2014: "2010s", 2029: "2020s"}
        | dict.fromkeys([1989, 2030, -2014, None], "Other/Unknown"),
    ),
    "final minutes": (final_minutes_flag, "int", {0: 1, 120: 1, 121: 0, None: 0}),
    "side": (
        acting_side,
        "int",
        {2: "home", 4: "home", 3: "away", 5: "away", 0: None, None: None},
    ),
    "ratio": (
        lambda divisor: safe_ratio(F.lit(1), divisor),
        "int",
        {4: 0.25, 0: None, None: None},
    ),
    "clamp": (
        lambda value: clamp(value, -2, 2),
        "int",
        {-3: -2, 1: 1, 3: 2, None: None},
    ),
    "lookup": (
        lambda key: lookup({-7: 0.1 + 0.2}, key, default=1.0),
        "int",
        {-7: 0.1 + 0.2, 7: 1.0, None: 1.0},
    ),
}


@pytest.mark.parametrize("case", CASES)
def test_expression(spark, case):
    expression, data_type, expected = CASES[case]
    input_df = make_dataframe(
        spark, {"value": data_type}, [(value,) for value in expected]
    )
    assert (
        dict(input_df.select("value", expression(F.col("value"))).collect()) == expected
    )


@pytest.mark.parametrize(
    ("home", "visitor", "anywhere", "null_safe", "whole_word"),
    [
        ("MISS Lark Layup", None, True, True, True),
        (None, "(miss)", True, True, True),
        ("Missler Free Throw", "-", True, True, False),
        ("Missler: miss", None, True, True, True),
        ("émiss_", None, True, True, True),
        ("Lark Free Throw", "-", False, False, False),
        ("Lark Free Throw", None, None, False, False),
        ("mi", "ss", False, False, False),
        (None, None, None, False, False),
    ],
)
def test_keyword_search(spark, home, visitor, anywhere, null_safe, whole_word):
    df = make_dataframe(
        spark, dict.fromkeys(DESCRIPTION_COLUMNS, "string"), [(home, visitor)]
    )
    matches = df.select(
        mentions("miss"), mentions("miss", null_safe=True), mentions_word("miss")
    ).first()
    assert tuple(matches) == (anywhere, null_safe, whole_word)


def test_shot_distance_is_parsed_from_either_description(spark):
    descriptions = [
        ("Lark 25' 3PT Jump Shot", None),
        ("O'Dell BLOCK", "MISS Lark 2' Layup"),
        ("Lark Dunk", None),
    ]
    df = make_dataframe(
        spark, dict.fromkeys(DESCRIPTION_COLUMNS, "string"), descriptions
    )
    assert [feet for (feet,) in df.select(shot_distance()).collect()] == [25, 2, None]
