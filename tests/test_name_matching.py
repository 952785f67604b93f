"""Tests for suggested ID and team code corrections, using synthetic rows with known results."""

import pytest

from courtbook.identity.name_matching import (
    find_candidate_groups,
    suggest_id_corrections,
)
from courtbook.identity.team_codes import suggest_team_code_corrections
from tests.support.comparison import values
from tests.support.tables import make_rows


def test_person_matching_multiple_names_counts_as_one_candidate(spark, sources):
    source_dir = sources(
        bios=make_rows(
            "bioid firstname usefirst",
            ("al1", "Al", None),
            ("al2", "AL ", None),
            ("albo", "Al", "Bo"),
            ("bocy", "Bo", "Cy"),
            ("died", "Di", "Ed"),
        ),
        all_star_data=[
            {"player_id": names, "first_name": name, "last_name": "doe"}
            for names in ("Al Bo Cy", "Bo Cy", "Di Ed", "Cy Zed", "Zed")
            for name in names.split()
        ],
    )
    assert values(suggest_id_corrections(spark, source_dir)) == [
        ("Al Bo Cy", 3, 4, None),
        ("Bo Cy", 2, 2, None),
        ("Cy Zed", 2, 1, "bocy"),
        ("Di Ed", 2, 1, "died"),
        ("Zed", 1, 0, None),
    ]


@pytest.mark.parametrize("ids", [500, 2000])
def test_candidate_pairs_scale_linearly_with_two_common_names(spark, ids):
    searches_df = spark.range(ids).selectExpr(
        "explode(array('al', 'bo', string(id))) AS first",
        "'doe' AS last",
        "id AS names_sought",
    )
    groups_df = spark.range(2 * ids).selectExpr(
        "explode(array(if(id % 2 = 0, 'al', 'bo'), string(id DIV 2))) AS first",
        "'doe' AS last",
        "id AS names_borne",
        "1 AS people",
    )
    assert (
        find_candidate_groups(searches_df, groups_df)
        .groupBy()
        .sum("other_names")
        .first()[0]
        == 2 * ids
    )


def test_team_code_is_suggested_only_for_unambiguous_match(spark, sources):
    source_dir = sources(
        coaches=make_rows(
            "coachid tmid won lost", ("a", "CHR", 7, 9), ("b", "DAX", 8, 8)
        ),
        team_results=make_rows(
            "tmid won lost", ("CHA", 7, 9), ("CHI", 9, 7), ("DAL", 8, 8), ("DAY", 8, 8)
        ),
    )
    suggestions_df = suggest_team_code_corrections(spark, source_dir)
    assert values(suggestions_df, "team_id suggested_team_id") == [
        ("CHR", "CHA"),
        ("DAX", None),
    ]
