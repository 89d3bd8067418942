"""Season id parsing. An id is a phase digit followed by the start year: 22014 is the 2014-15 regular season."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from courtside.functions.parsing import parse_integer

OTHER_ERA = "Other/Unknown"


def season_start_year(season_id: Column) -> Column:
    """Return the season's start year regardless of phase, or null if the id is not numeric."""
    return parse_integer(season_id) % 10000


def season_phase(season_id: Column) -> Column:
    """Return the season phase: ``preseason``, ``regular``, ``playoffs`` or ``other``."""
    phase_digit = F.floor(parse_integer(season_id) / 10000)
    return (
        F.when(phase_digit == 1, "preseason")
        .when(phase_digit == 2, "regular")
        .when(phase_digit == 4, "playoffs")
        .otherwise("other")
    )


def era_label(year: Column, first: int = 1990, last: int = 2029) -> Column:
    """Return a year's decade label, such as ``1990s``. Labels sort chronologically, with ``OTHER_ERA`` last."""
    decade = (year - year % 10).cast("string")
    return F.when(year.between(first, last), F.concat(decade, F.lit("s"))).otherwise(
        OTHER_ERA
    )
