"""A small random league with every kind of dirt in it. All names and corrupted values are made up for the tests."""

from datetime import date, timedelta
from random import Random

from courtside.sources.schemas import PLAYS
from tests.support import make_delete_message, game, make_message, make_player

_INT_MIN, _INT_MAX = -(2**31), 2**31 - 1

_GAME_IDS = [*map(str, range(1, 15)), "0", "A07", "007x", "-5", " 12", "٣"]
_SEASONS = [
    "21996",
    "22005",
    "42005",
    "22017",
    "22019",
    "22021",
    "12022",
    " +22014 ",
    "21989",
    "-22014",
    "n/a",
    "",
]
_PERSON_IDS = [*range(1, 13), 5_000_000_000, -4]
_SURNAMES = [
    "Lark",
    "Missler",
    "Astor",
    "Blocker",
    "Steale",
    "Žorn",
    'O"Dell, Jr.',
    "lark",
]
_EDGE_CASE_CLOCKS = [
    "4:75",
    "0:04.3",
    " 2:10",
    "72:00",
    "",
    "３:15",
    "1:05\n",
    "00:03:12",
    "12:01",
    "05:00",
]
_EDGE_CASE_MARGINS = [
    "tie",
    "3.0",
    " 3 ",
    "\t-2\n",
    "+4",
    "99999999999",
    "",
    "-",
    str(_INT_MIN),
    str(_INT_MAX),
]
_FILLER_DESCRIPTIONS = [
    None,
    None,
    "-",
    "-",
    "",
    "Rival STEAL",
    "Rival BLOCK",
    'a note, "quoted"\nover two lines ',
]
_DESCRIPTION_TEMPLATES = {
    1: ["{} 2' Layup", "{} 25' 3PT Jump Shot (Lark AST)", "{} dunk"],
    2: ["MISS {} 12' Jump Shot", "miss {} 26' 3pt pullup"],
    3: ["{} Free Throw 1 of 2", "MISS {} Free Throw 2 of 2"],
    4: ["{} REBOUND", "Team Rebound", " REBOUND"],
    5: ["{} Bad Pass Turnover"],
    6: ["{} Blocking Foul"],
    8: ["SUB: Lark FOR {}"],
    12: ["Period Start"],
    13: ["Period End"],
}


def _inject_nulls(random: Random, row: dict, null_rate: float) -> dict:
    return {
        name: None if random.random() < null_rate else value
        for name, value in row.items()
    }


def _randomly_zero_pad(random: Random, game_id: str) -> str:
    return (
        game_id.zfill(random.choice([0, 12]))
        if game_id.isascii() and game_id.isdigit()
        else game_id
    )


def _generate_play(random: Random, game_id: str, eventnum: int) -> dict:
    event_type = random.choice([1, 1, 1, 2, 2, 2, 3, 3, 4, 4, 5, 6, 8, 8, 8, 12, 13])
    seconds = random.choice(
        [0, 60, 120, 121, 300, 301, *(random.randrange(330) for _ in range(9)), 720]
    )
    person_type = random.choice([4, 4, 4, 4, 5, 5, 5, 5, 2, 3, 0])
    descriptions = [
        random.choice(_DESCRIPTION_TEMPLATES[event_type]).format(
            random.choice(_SURNAMES)
        ),
        random.choice(_FILLER_DESCRIPTIONS),
    ]
    home_description, visitor_description = (
        descriptions if person_type % 2 == 0 else descriptions[::-1]
    )
    margin = str(random.randint(-8, 8) or "TIE") if event_type in (1, 3, 13) else None
    row = {
        "game_id": _randomly_zero_pad(random, game_id),
        "eventnum": eventnum,
        "eventmsgtype": event_type,
        "eventmsgactiontype": random.randrange(4),
        "period": random.choice([1, 1, 3, 5, 0] if random.random() < 0.3 else [4]),
        "pctimestring": (
            random.choice(_EDGE_CASE_CLOCKS)
            if random.random() < 0.04
            else f"{seconds // 60}:{seconds % 60:02}"
        ),
        "homedescription": home_description,
        "visitordescription": visitor_description,
        "scoremargin": (
            random.choice(_EDGE_CASE_MARGINS) if random.random() < 0.04 else margin
        ),
        "person1type": person_type,
        "player1_id": random.choice([0, 1, 1, 1, *_PERSON_IDS]),
        "player1_team_id": random.choice([10, 10, 20, 30]),
        "player2_id": random.choice([0, 0, *_PERSON_IDS]),
        "player3_id": random.choice([0, 0, 0, *_PERSON_IDS]),
    }
    return _inject_nulls(random, row, 0.015)


def _plays(random: Random) -> list[dict]:
    """Generate skewed plays: game 1 has a third of them, game 14 has none, and game 99 is missing from the games table."""
    play_counts = dict.fromkeys([*_GAME_IDS, "99", ""], 70) | {"1": 700, "14": 0}
    rows = [
        _generate_play(random, game_id, eventnum)
        for game_id, play_count in play_counts.items()
        for eventnum in range(play_count)
    ]
    rows += [_generate_play(random, "2", eventnum) for eventnum in (_INT_MIN, _INT_MAX)]
    exact_duplicates = random.choices(rows, k=120)
    non_key_columns = list(PLAYS)[2:]
    conflicting_duplicates = [
        row | {name: _generate_play(random, "1", 0).get(name)}
        for name in non_key_columns
        for row in random.sample(rows, 4)
    ]
    swapped_duplicates = [
        row
        | {
            "homedescription": row["visitordescription"],
            "visitordescription": row["homedescription"],
        }
        for row in random.sample(rows, 12)
    ]
    rows += exact_duplicates + conflicting_duplicates + swapped_duplicates
    random.shuffle(rows)
    return rows


def _generate_games(random: Random) -> list[dict]:
    rows = [
        game(
            _randomly_zero_pad(random, game_id),
            _SEASONS[index % len(_SEASONS)],
            game_date=date(2015, 1, 1) + timedelta(days=random.randrange(12)),
            team_id_home=random.choice([10, 20, 30]),
            team_id_away=random.choice([20, 30, 40, 50]),
            pts_home=random.randint(95, 105),
            pts_away=random.randint(95, 105),
        )
        for index, game_id in enumerate([*_GAME_IDS, "3", "4", ""])
    ]
    return (
        rows[:1]
        + [_inject_nulls(random, row, 0.04) for row in rows[1:]]
        + random.sample(rows, 4)
    )


def _generate_players(random: Random) -> list[dict]:
    players = [
        make_player(person_id, f"Ada {random.choice(_SURNAMES)}")
        for person_id in _PERSON_IDS
        if person_id not in (3, 4, 5)
    ]
    return (
        players
        + players[:2]
        + [
            make_player(2, " ada lark "),
            make_player(4, ""),
            make_player(6, None),
            make_player(None, "No Id"),
        ]
    )


def _generate_feed(random: Random) -> list[dict]:
    rows = []
    for message_id in range(900):
        game_id = random.choice(["1", "5", "6", "7", "14", "14", "A07", "99"])
        eventnum = random.choice([*range(40), _INT_MIN, _INT_MAX])
        offset_seconds = random.randrange(90) + 3570 * random.randrange(3)
        if random.random() < 0.15:
            rows.append(
                make_delete_message(
                    message_id,
                    offset_seconds,
                    eventnum,
                    _randomly_zero_pad(random, game_id),
                )
            )
        else:
            op = random.choice(["upsert"] * 30 + ["UPSERT", "replace"])
            lag = random.choice([0.25, 3, 40, 600, 600.000001, -2, 9_000])
            rows.append(
                make_message(
                    message_id,
                    offset_seconds,
                    _generate_play(random, game_id, eventnum),
                    op,
                    lag,
                )
            )
    rows += random.choices(rows, k=100)
    random.shuffle(rows)
    return rows


def _generate_votes(random: Random) -> list[dict]:
    rows = [
        {
            "person_id": random.choice([*_PERSON_IDS, 777]),
            "season_year": random.choice([1996, 2017, 2019, 1950]),
            "vote_share": random.choice(
                [random.random(), random.random(), 0.0, 1.0, 1.5, -0.1, float("nan")]
            ),
        }
        for _ in range(40)
    ]
    return [_inject_nulls(random, row, 0.05) for row in rows]


def generate_messy_league(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of each source table, keyed by table name."""
    random = Random(seed)
    generators = {
        "play_by_play": _plays,
        "games": _generate_games,
        "players": _generate_players,
        "play_feed": _generate_feed,
        "mvp_votes": _generate_votes,
    }
    return {name: generate(random) for name, generate in generators.items()}
