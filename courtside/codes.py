"""Play-by-play event codes, person types and period constants."""

# Event types (eventmsgtype).
MADE_SHOT = 1
MISSED_SHOT = 2
FREE_THROW = 3
REBOUND = 4
TURNOVER = 5
FOUL = 6
SUBSTITUTION = 8
PERIOD_START = 12
PERIOD_END = 13

# Actor types (person1type).
HOME_TEAM = 2
AWAY_TEAM = 3
HOME_PLAYER = 4
AWAY_PLAYER = 5

# Sentinel id used when no person is involved.
NO_PERSON = 0

FINAL_PERIOD = 4
PERIOD_SECONDS = 720
OVERTIME_SECONDS = 300
