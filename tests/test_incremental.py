"""Tests that incremental updates are idempotent and match a full rebuild."""

from courtbook.incremental.coach_careers import (
    build_coach_careers,
    merge_coach_delivery,
)
from courtbook.incremental.playoff_years import replace_playoff_year
from courtbook.marts.jobs import mart_playoff_trends
from courtbook.plans.definitions import get_definition_sql
from courtbook.sources.warehouse import Warehouse
from tests.support.comparison import assert_matches_sql, values
from tests.support.faults import stopping_at
from tests.support.odd_tables import generate_edge_case_tables
from tests.support.tables import make_rows

STINT_COLUMNS = "coachid year tmid won"
HISTORICAL_ROWS = make_rows(
    STINT_COLUMNS,
    ("old", 1990, "A", 10),
    ("both", 1989, "A", 20),
    ("both", 1990, "B", 1),
)
INCREMENTAL_ROWS = make_rows(
    STINT_COLUMNS, ("both", 1991, "A", 30), *[("new", 1991, "B", 40)] * 2
)
CAREER_COLUMNS = "coach_id seasons_coached teams_coached career_wins last_change"


def test_merge_is_idempotent_across_failure_and_rerun(spark, sources, tmp_path):
    build_coach_careers(spark, sources(coaches=HISTORICAL_ROWS), str(tmp_path))
    batch_dir = sources(coaches=INCREMENTAL_ROWS)
    with stopping_at("coach_careers"):
        merge_coach_delivery(spark, batch_dir, str(tmp_path))
    for _ in range(2):
        assert values(
            merge_coach_delivery(spark, batch_dir, str(tmp_path)), CAREER_COLUMNS
        ) == [
            ("both", 3, 2, 51, "updated"),
            ("new", 1, 1, 80, "inserted"),
            ("old", 1, 1, 10, "unchanged"),
        ]


def test_merge_applies_correction_to_existing_season(spark, sources, tmp_path):
    build_coach_careers(spark, sources(coaches=HISTORICAL_ROWS), str(tmp_path))
    merge_coach_delivery(spark, sources(coaches=INCREMENTAL_ROWS), str(tmp_path))
    correction_dir = sources(coaches=make_rows(STINT_COLUMNS, ("both", 1991, "A", 35)))
    assert values(
        merge_coach_delivery(spark, correction_dir, str(tmp_path)), CAREER_COLUMNS
    ) == [
        ("both", 3, 2, 56, "updated"),
        ("new", 1, 1, 80, "unchanged"),
        ("old", 1, 1, 10, "unchanged"),
    ]


def test_merge_upserts_late_arriving_and_corrected_stints(spark, sources, tmp_path):
    columns = "coachid year stint won"
    historical_rows = make_rows(columns, ("late", 1990, 1, 30), ("fixed", 1990, 1, 5))
    batch_rows = make_rows(
        columns, ("late", 1990, 3, 2), ("late", 1991, 1, 40), ("fixed", 1990, 1, 6)
    )
    build_coach_careers(spark, sources(coaches=historical_rows), str(tmp_path))
    careers_df = merge_coach_delivery(spark, sources(coaches=batch_rows), str(tmp_path))
    assert values(careers_df, CAREER_COLUMNS) == [
        ("fixed", 1, 1, 6, "updated"),
        ("late", 2, 1, 72, "updated"),
    ]


def test_year_refresh_matches_full_rebuild_without_rewriting_other_years(
    spark, sources, tmp_path
):
    tables = generate_edge_case_tables(seed=3)
    finals = make_rows("year round tmidwinner", (2030, "CF", "AAA"), (2030, "F", "BBB"))
    stale_dir, full_dir = (
        sources(**tables | {"playoff_results": tables["playoff_results"] + extra_rows})
        for extra_rows in (finals[:1], finals)
    )
    mart_playoff_trends(spark, stale_dir, str(tmp_path))
    original_files = {path: path.read_bytes() for path in tmp_path.rglob("*.parquet")}

    with stopping_at("mart_playoff_trends"):
        replace_playoff_year(spark, full_dir, str(tmp_path))
    report_df = replace_playoff_year(spark, full_dir, str(tmp_path))
    assert values(report_df.filter("refreshed")) == [(2031, True, 2, 3, 0, 1, 6, 7)]
    replace_playoff_year(spark, full_dir, str(tmp_path))

    mart_df = Warehouse(spark, str(tmp_path)).table("mart_playoff_trends").read()
    assert_matches_sql(
        mart_df.toArrow(), get_definition_sql("mart_playoff_trends"), full_dir
    )
    assert all(path.read_bytes() == content for path, content in original_files.items())
    new_paths = [
        str(path) for path in tmp_path.rglob("*.parquet") if path not in original_files
    ]
    assert set(values(spark.read.parquet(*new_paths), "playoff_year")) == {2031}
