"""Test person entity resolution using synthetic records with deliberately misspelled IDs."""

from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest

from courtbook.identity.people import (
    propose_composite_corrections,
    resolve_person_identities,
)
from courtbook.identity.register import build_register
from courtbook.sources.schemas import SOURCE_SCHEMAS
from courtbook.sources.tables import read_table
from tests.support.comparison import run_query, values
from tests.support.tables import read_rows, make_rows

BIOS = make_rows(
    "bioid firstname usefirst lastname birthdate college",
    ("roeem01", "Émile", "Mo", "Roe", "1960/03/04", "North"),
    ("roeem01b", "Emile", None, "ROE", "1960/3/4", "north"),
    ("roeem77", "Emile", None, "Roe", "1910/03/04", "North"),
    ("roeed01", "Edgar", None, "Roe", "1962/01/01", "South"),
    ("poeal01", "Alvin", None, "Poe", "1961/05/05", "East"),
    ("poeal55", "Alvin", None, "Poe", "1961/05/05", "West"),
    ("loech01", "Christopher", None, "Loe", "1963/01/01", None),
    ("noero01", "Robert", None, "Noe", "1964/01/01", None),
    ("zoero01", "Robert", "Bob", "Zoe", "1965/01/01", None),
    ("yoeiv01", "Ivo", None, "Yoe", "1866/01/01", None),
    ("twice01", "Gil", None, "Foe", "1950/02/02", None),
    ("twice01", "Gil", None, "Foe", "1950/02/20", None),
    ("twice01", "Hal", None, "Hoe", "1967/03/03", None),
)
UNDATED_BIOS = make_rows(
    "bioid college height weight",
    ("doesa01", "North", 80.0, 220),
    ("doesa02", "North", 80.0, 220),
    ("doesa03", "North", 70.0, 170),
    ("doesa04", None, 80.0, 220),
)

# Maps each raw 1990 all-star record to its expected person ID and match rule.
ALL_STARS = {
    ("roeem01", "MO", "Roe"): ("roeem01", "id"),
    ("roeem01b", "Emile", "Roe"): ("roeem01", "id"),
    ("first-typo", "Edgar", "Roe"): ("roeed01", "id"),
    ("ROE'ED01", "Ed", "Roe"): ("roeed01", "loose_id"),
    ("poal55", "Alvin", "Poe"): ("poeal55", "similar_id"),
    ("poeal01", "Edgar", "Roe"): ("roeed01", "name"),
    (None, "Emile", "Roe"): ("roeem01", "name"),
    (None, "Alvin", "Poe"): ("~alvin~poe~1990", "ambiguous"),
    ("roeed01", "Zeno", "Roe"): ("~roeed01~zeno~roe", "new_id"),
    ("moeka01", "Karl", "Moe"): ("moeka01", "own_id"),
    (None, "Karl", "Moe"): ("moeka01", "other_record"),
    (None, None, "Roe"): (None, "unidentified"),
    ("loech01", "Christo", "Loe"): ("loech01", "loose_id"),
    ("loech01", "C.", "Loe"): ("loech01", "loose_id"),
    ("loch01", "Chris", "Loe"): ("loech01", "similar_id"),
    ("loch01", "Christo", "Loe"): ("loech01", "similar_id"),
    ("noero01", "Bob", "Noe"): ("noero01", "nickname"),
    ("yoeiv01", "Ivo", "Yoe"): ("yoeiv01", "id"),
    ("twice01", "Gil", "Foe"): ("twice01", "id"),
    ("twice01", "Hal", "Hoe"): ("~twice01~1967-03-03", "id"),
}

# Maps each raw draft pick to its expected person ID. Correction tables only apply to all-stars.
PICKS = {
    ("roeem01b", "Emile"): "roeem01",
    ("moeka01", "Karl"): "moeka01",
    ("doesa03", "Sam"): "doesa03",
    (None, "Al"): None,
}


@pytest.fixture(scope="module")
def people_dir(sources):
    return sources(
        bios=BIOS + UNDATED_BIOS,
        all_star_data=make_rows("player_id first_name last_name", *ALL_STARS),
        allstar_id_corrections=make_rows(
            "old_id new_id",
            ("first-typo", "second-typo"),
            ("second-typo", "roeed01"),
            ("doesa03", "doesa04"),
        ),
        drafts=make_rows("playerid firstname", *PICKS),
        hall_of_fame=make_rows(
            "name category", ("Edgar Roe", "Player"), ("Edgar Roe", "Team")
        ),
    )


@pytest.fixture(scope="module")
def warehouse_dir(tmp_path_factory):
    return str(tmp_path_factory.mktemp("warehouse"))


@pytest.fixture(scope="module")
def people(spark, people_dir, warehouse_dir):
    return resolve_person_identities(spark, people_dir, warehouse_dir).collect()


def get_resolved_ids(people, table):
    return {row.source_id: row.person_id for row in people if row.source_table == table}


def test_merges_duplicate_identities_but_not_distinct_people_with_same_name(people):
    identity_mapping = {bio["bioid"]: bio["bioid"] for bio in BIOS + UNDATED_BIOS}
    non_colliding = [row for row in people if row.last_name != "Hoe"]
    assert get_resolved_ids(non_colliding, "bios") == identity_mapping | {
        "roeem01b": "roeem01",
        "doesa02": "doesa01",
    }


def test_disambiguates_people_sharing_an_id(people):
    colliding = [row for row in people if row[:2] == ("bios", "twice01")]
    assert sorted(
        (row.first_name, row.row_count, row.person_id) for row in colliding
    ) == [
        ("Gil", 2, "twice01"),
        ("Hal", 1, "~twice01~1967-03-03"),
    ]


def test_all_stars_match_by_highest_confidence_rule(people):
    actual = {
        row[1:4]: row[-2:] for row in people if row.source_table == "all_star_data"
    }
    assert actual == ALL_STARS


def test_picks_and_inductees_resolve_to_canonical_ids(people):
    assert {
        row[1:3]: row.person_id for row in people if row.source_table == "drafts"
    } == PICKS
    assert get_resolved_ids(people, "hall_of_fame") == {None: "roeed01"}


@pytest.mark.usefixtures("people")
def test_proposes_corrections_for_incorrect_staged_ids(
    spark, people_dir, warehouse_dir
):
    proposals = values(propose_composite_corrections(spark, people_dir, warehouse_dir))
    assert len(list(Path(warehouse_dir).glob("person_register/version=*"))) == 1
    assert proposals == [
        ("ROE'ED01", "Ed", "roeed01", "ROE'ED01", 1),
        ("first-typo", "Edgar", "roeed01", "second-typo", 1),
        ("loch01", "Chris", "loech01", "loch01", 1),
        ("loch01", "Christo", "loech01", "loch01", 1),
        ("poal55", "Alvin", "poeal55", "poal55", 1),
        ("poeal01", "Edgar", "roeed01", "poeal01", 1),
    ]


def test_no_proposals_remain_after_applying_corrections(spark, sample_dir, sources):
    tables = {
        table: read_rows(sample_dir, table) for table in ("bios", "all_star_data")
    }
    columns = "source_id source_first_name canonical_id"
    proposals = values(propose_composite_corrections(spark, sources(**tables)), columns)
    corrected_dir = sources(
        **tables, player_id_composite_corrections=make_rows(columns, *proposals)
    )
    assert (
        proposals
        and propose_composite_corrections(spark, corrected_dir).collect() == []
    )


@pytest.mark.parametrize("tables", ["odd_dir", "empty_dir"])
def test_resolved_row_counts_reconcile_with_sources(request, spark, tables):
    source_dir = request.getfixturevalue(tables)
    counts_df = (
        resolve_person_identities(spark, source_dir)
        .groupBy("source_table")
        .sum("row_count")
    )
    assert values(counts_df) == run_query(
        source_dir,
        """SELECT source_table, count(*) FROM (
               SELECT 'bios' AS source_table FROM bios
               UNION ALL SELECT 'all_star_data' FROM all_star_data
               UNION ALL SELECT 'drafts' FROM drafts
               UNION ALL SELECT 'hall_of_fame' FROM hall_of_fame
                         WHERE category IS DISTINCT FROM 'Team'
           ) GROUP BY ALL ORDER BY ALL""",
    )


def test_recovers_held_out_curated_corrections(spark, sample_dir, sources):
    curated = run_query(
        sample_dir,
        """SELECT DISTINCT player_id, first_name, last_name, new_id
           FROM all_star_data JOIN allstar_id_corrections ON old_id = player_id
           WHERE new_id IN (SELECT bioid FROM bios)
             AND old_id NOT IN (SELECT source_id FROM player_id_composite_corrections)""",
    )
    uncorrected_dir = sources(
        **{table: read_rows(sample_dir, table) for table in SOURCE_SCHEMAS}
    )
    people = resolve_person_identities(spark, uncorrected_dir).collect()
    person_id_by_bio_id = get_resolved_ids(people, "bios")
    actual = {
        row[1:4]: row.person_id for row in people if row.source_table == "all_star_data"
    }
    matched_count = sum(actual[entry[:3]] in person_id_by_bio_id for entry in curated)
    correct_count = sum(
        actual[entry[:3]] == person_id_by_bio_id[entry[3]] for entry in curated
    )
    assert correct_count / len(curated) >= 0.9
    assert correct_count / matched_count >= 0.98


def test_shared_last_name_and_birth_date_alone_materialize_no_match_evidence(
    spark, sources, tmp_path
):
    people = [
        (f"doe{number}", f"Sam{number}", "1960/01/01", "North") for number in range(50)
    ]
    bios = make_rows(
        "bioid firstname birthdate college", *people, ("second", *people[0][1:])
    )
    with patch("courtbook.runtime.scratch.shared_folder", return_value=str(tmp_path)):
        register_df = build_register(read_table(spark, sources(bios=bios), "bios"))
    expected = {person[0]: person[0] for person in people} | {"second": "doe0"}
    assert sorted(values(register_df, "source_id person_id")) == sorted(
        expected.items()
    )
    materialized = map(pq.read_table, tmp_path.rglob("*.parquet"))
    compared_ids = [
        table["bearer_id"].to_pylist()
        for table in materialized
        if "clue" in table.column_names
    ]
    assert set().union(*compared_ids) == {"doe0", "second"}
