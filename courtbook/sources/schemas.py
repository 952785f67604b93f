"""Declared schemas of the raw tables. The library never uses schema inference for sources."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()

# Season totals by their raw abbreviation. Each is recorded for the team (o_) and opponents (d_).
TEAM_STAT_NAMES = {
    "fgm": "field_goals_made",
    "fga": "field_goals_attempted",
    "ftm": "free_throws_made",
    "fta": "free_throws_attempted",
    "3pm": "three_pointers_made",
    "3pa": "three_pointers_attempted",
    "oreb": "offensive_rebounds",
    "dreb": "defensive_rebounds",
    "reb": "total_rebounds",
    "asts": "assists",
    "pf": "personal_fouls",
    "stl": "steals",
    "blk": "blocks",
    "to": "turnovers",
    "pts": "points",
}


def _schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SOURCE_SCHEMAS = {
    "all_star_data": _schema(
        player_id=STRING,
        first_name=STRING,
        last_name=STRING,
        season_id=LONG,
        conference=STRING,
        league_id=STRING,
        minutes=LONG,
        points=LONG,
        o_rebounds=LONG,
        d_rebounds=LONG,
        rebounds=LONG,
        assists=LONG,
        steals=LONG,
        blocks=LONG,
        turnovers=LONG,
        personal_fouls=LONG,
        fg_made=LONG,
        fg_attempted=LONG,
        ft_made=LONG,
        ft_attempted=LONG,
        three_made=LONG,
        three_attempted=LONG,
    ),
    "bios": _schema(
        bioid=STRING,
        usefirst=STRING,
        firstname=STRING,
        lastname=STRING,
        pos=STRING,
        height=DOUBLE,
        weight=LONG,
        college=STRING,
        birthdate=STRING,
        birthcity=STRING,
        birthstate=STRING,
        birthcountry=STRING,
        deathdate=STRING,
    ),
    "coach_awards": _schema(year=LONG, coachid=STRING, award=STRING, lgid=STRING),
    "coaches": _schema(
        coachid=STRING,
        year=LONG,
        tmid=STRING,
        lgid=STRING,
        stint=LONG,
        won=LONG,
        lost=LONG,
        post_wins=LONG,
        post_losses=LONG,
    ),
    "drafts": _schema(
        draftyear=LONG,
        draftround=LONG,
        draftselection=LONG,
        draftoverall=LONG,
        tmid=STRING,
        firstname=STRING,
        playerid=STRING,
        draftfrom=STRING,
        lgid=STRING,
    ),
    "hall_of_fame": _schema(year=LONG, hofid=STRING, name=STRING, category=STRING),
    "player_awards": _schema(
        playerid=STRING, award=STRING, year=LONG, lgid=STRING, pos=STRING
    ),
    "playoff_results": _schema(
        year=LONG,
        round=STRING,
        tmidwinner=STRING,
        lgidwinner=STRING,
        tmidloser=STRING,
        lgidloser=STRING,
        w=LONG,
        l=LONG,
    ),
    "team_results": _schema(
        year=LONG,
        tmid=STRING,
        franchid=STRING,
        lgid=STRING,
        name=STRING,
        confid=STRING,
        divid=STRING,
        rank=LONG,
        confrank=LONG,
        playoff=STRING,
        won=LONG,
        lost=LONG,
        games=LONG,
        homewon=LONG,
        homelost=LONG,
        awaywon=LONG,
        awaylost=LONG,
        neutwon=LONG,
        neutloss=LONG,
        confwon=LONG,
        confloss=LONG,
        divwon=LONG,
        divloss=LONG,
        **{f"{side}_{stat}": LONG for side in ("o", "d") for stat in TEAM_STAT_NAMES},
        pace=DOUBLE,
        arena=STRING,
        attendance=LONG,
        min=LONG,
    ),
}

CORRECTION_SCHEMAS = {
    "allstar_id_corrections": _schema(old_id=STRING, new_id=STRING),
    "player_id_composite_corrections": _schema(
        source_id=STRING, source_first_name=STRING, canonical_id=STRING
    ),
}

SCHEMAS = {
    **SOURCE_SCHEMAS,
    **CORRECTION_SCHEMAS,
    "orders": _schema(o_orderkey=LONG, o_totalprice=DOUBLE),
}
