"""Synthetic raw tables with a high rate of edge cases.

Values are sampled from small pools to force frequent ID collisions, duplicate keys and tied scores.
Any source column may be null, and text has deliberately inconsistent case, padding and punctuation.
"""

import random

from courtbook.sources.schemas import DOUBLE, SOURCE_SCHEMAS, STRING, LONG

# The last two IDs sort in opposite orders by code point and by UTF-16 code unit.
_PERSON_IDS = [*(f"p{i:02}" for i in range(40)), "", "P01", "o'p01", "ｐ", "\U0001d429"]
_TEAMS = ["AAA", "AAB", "BBB", "CCC", "LAL", "aaa", ""]
_YEARS = [1958, 1959, 1960, 1981, 1982, 1983, 1984, 2009, 2010, 2024]
_LEAGUES = [*["NBA"] * 20, "ABA", "nba", "NBA "]
_FIRST_NAMES = ["Al", "al", " Al ", "Bo", "Émile", "ÉMILE", "Emile", ""]
_LAST_NAMES = ["Doe", "DOE ", "O'Roe", "van Poe", ""]
_ROUNDS = [
    *["F"] * 5,
    "RR",
    "QF",
    "DSF",
    "DF",
    "SF",
    "CFR",
    "CSF",
    "CF",
    "DT",
    "f",
    "",
    " ",
]
_WIN_LOSS_COUNTS = [0, 0, 1, 3, 20, 30, 41, 41, 60, -1]
_AWARDS = [
    "Most Valuable Player",
    "most valuable player",
    "Finals MVP",
    "Finals MVP ",
    "Rookie of the Year",
    "Sixth Man of the Year",
    "All-NBA First Team",
    "All-NBA Defensive\nAll-Rookie Team",
    "All-Rookie Team",
    "",
]

_POOLS = {
    ("player_id", "playerid", "bioid", "hofid"): _PERSON_IDS,
    ("coachid",): _PERSON_IDS[-14:],
    ("tmid", "tmidwinner", "tmidloser"): _TEAMS,
    ("franchid",): [*[None] * 30, "AAA", "F1", "F2", "F3", "F4", "F5", "F6", ""],
    ("year", "season_id", "draftyear"): _YEARS,
    ("lgid", "league_id", "lgidwinner", "lgidloser"): _LEAGUES,
    ("firstname", "usefirst", "first_name"): _FIRST_NAMES,
    ("lastname", "last_name"): _LAST_NAMES,
    ("name",): [
        "Al Doe",
        " AL DOE ",
        "Bo  Doe",
        "émile o'roe",
        "Bo van Poe",
        "Doe",
        "",
    ],
    ("birthdate",): [
        "1963/02/07",
        " 1963/2/7 ",
        "1940/12/31",
        "1963/02/30",
        "0000/00/00",
        "",
    ],
    ("college", "draftfrom"): [
        "North",
        " north ",
        "Südhang",
        "SÜDHANG",
        "Unknown",
        "",
        " ",
    ],
    ("category",): [*["Player", "Coach"] * 4, "player", "Team"],
    ("award",): _AWARDS,
    ("round", "playoff"): _ROUNDS,
    ("confid",): [None, None, "EC", "WC", "E", "W", ""],
    ("divid",): ["ED", "WD", "CD", "ed", "AT"],
    ("stint",): [1, 1, 1, 1, 1, 2, 3, 0],
    ("won", "lost"): _WIN_LOSS_COUNTS,
    ("draftround",): [0, 1, 2, 99],
    ("draftoverall",): [-1, 0, 1, 2, 3, 60, 61, 100_000],
}
_COLUMN_POOLS = {column: pool for columns, pool in _POOLS.items() for column in columns}
_TYPE_POOLS = {
    STRING: ["", " ", "plain", 'a "quoted", text\nover two lines'],
    LONG: [0, 1, 2, 3, 4, 7],
    DOUBLE: [0.0, 78.5, float("nan")],
}
_TABLE_SIZES = {
    "bios": 55,
    "hall_of_fame": 40,
    "coach_awards": 15,
    "playoff_results": 120,
}
_CENTS = [
    1234.5,
    -1234.5,
    1234.49,
    0.5,
    -0.4,
    1e16,
    9e15,
    float("nan"),
    float("inf"),
    None,
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    tables = {table: _generate_source_rows(rng, table) for table in SOURCE_SCHEMAS}
    tables["allstar_id_corrections"] = [
        {"old_id": old_id, "new_id": rng.choice(_PERSON_IDS)}
        for old_id in rng.sample(_PERSON_IDS, 25)
    ]
    composite_keys = [
        (person_id, name) for person_id in _PERSON_IDS for name in _FIRST_NAMES
    ]
    tables["player_id_composite_corrections"] = [
        {
            "source_id": person_id,
            "source_first_name": name,
            "canonical_id": rng.choice(_PERSON_IDS),
        }
        for person_id, name in rng.sample(composite_keys, 80)
    ]
    tables["orders"] = [
        {"o_orderkey": key, "o_totalprice": cents} for key, cents in enumerate(_CENTS)
    ]
    return tables


def _generate_source_rows(rng: random.Random, table: str) -> list[dict]:
    pools = {
        field.name: _COLUMN_POOLS.get(field.name, _TYPE_POOLS[field.dataType])
        for field in SOURCE_SCHEMAS[table]
    }
    base_rows = [
        {
            name: None if rng.random() < 0.07 else rng.choice(pool)
            for name, pool in pools.items()
        }
        for _ in range(_TABLE_SIZES.get(table, 90))
    ]
    return base_rows + rng.choices(base_rows, k=len(base_rows) // 8)
