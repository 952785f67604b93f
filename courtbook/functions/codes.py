"""League codes and helpers that normalize them across eras."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

COVERED_LEAGUE = "NBA"
DISPERSAL_ROUND = 99
OPENING_STINT = 1
FINAL_ROUND = "F"
PLAYER = "Player"
COACH = "Coach"

# Depth of each playoff round code, covering all historical playoff formats.
ROUND_ORDER = {
    "RR": 1,
    "QF": 2,
    "DSF": 2,
    "DF": 3,
    "SF": 3,
    "CFR": 4,
    "CSF": 5,
    "CF": 6,
    "F": 7,
}
FINAL_ROUND_ORDER = ROUND_ORDER[FINAL_ROUND]

# Division-to-conference mapping for the years before conferences existed.
DIVISION_CONFERENCES = {"ED": "EC", "WD": "WC", "CD": "WC"}

# Conference by (team, playoff year) for playoff runs whose season is missing from the source.
CONFERENCE_OVERRIDES = {("LAL", 1983): "WC"}
UNKNOWN_CONFERENCE = "Unknown"


def translate_code(code: Column, mapping: Mapping[str, object]) -> Column:
    """Look up a code in a small static mapping, returning null for unmapped codes."""
    map_expr = F.create_map(
        *[F.lit(item) for entry in mapping.items() for item in entry]
    )
    return F.try_element_at(map_expr, code)


def round_order(code: Column) -> Column:
    """Return the depth of a playoff round (1 to 7), or 0 for tie-breaks and unknown codes."""
    return F.coalesce(translate_code(code, ROUND_ORDER), F.lit(0)).cast("long")


def normalized_depth(depth: Column, year_max_depth: Column) -> Column:
    """Offset a round depth so that the deepest round played that year counts as the final."""
    return FINAL_ROUND_ORDER - (year_max_depth - depth)


def normalized_conference(
    conference: Column, division: Column, team: Column, playoff_year: Column
) -> Column:
    """Return the conference, falling back to the division mapping, an override, then 'Unknown'."""
    overrides = [
        F.when(
            (team == override_team) & (playoff_year == override_year),
            override_conference,
        )
        for (
            override_team,
            override_year,
        ), override_conference in CONFERENCE_OVERRIDES.items()
    ]
    division_conference = translate_code(division, DIVISION_CONFERENCES)
    return F.coalesce(
        conference, division_conference, *overrides, F.lit(UNKNOWN_CONFERENCE)
    )
