"""Test the published warehouse as consumers access it, through the catalog and plain SQL."""

import pyarrow.parquet as pq
import pytest

from courtbook.plans.build import build_warehouse
from courtbook.plans.definitions import get_definition_sql
from courtbook.plans.dependencies import INPUTS, MART_INPUTS
from courtbook.plans.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from courtbook.plans.publishing import publish_catalog, reload_warehouse
from courtbook.quality.suite import DECLARED_CHECKS
from courtbook.sources.tables import load_tables, read_table
from courtbook.staging.layer import STAGING_VIEWS
from tests.support.comparison import assert_matches_sql, run_query, values
from tests.support.tables import make_rows


@pytest.fixture(scope="module")
def folders(spark, empty_dir, tmp_path_factory):
    """Publish an empty warehouse as ``league`` and return the raw and warehouse directories."""
    raw_dir, warehouse_dir = (
        str(tmp_path_factory.mktemp(name)) for name in ("raw", "warehouse")
    )
    load_tables(
        spark, raw_dir, {name: read_table(spark, empty_dir, name) for name in INPUTS}
    )
    build_warehouse(spark, raw_dir, warehouse_dir)
    publish_catalog(spark, raw_dir, warehouse_dir, "league")
    return raw_dir, warehouse_dir


@pytest.fixture(scope="module")
def reloaded(spark, odd_dir, folders):
    return reload_warehouse(spark, odd_dir, *folders, "league").collect()


def test_views_refresh_on_load_and_tables_on_rebuild(odd_dir, reloaded):
    models = {row.model: row for row in reloaded}
    assert len(models) == 15
    for model, row in models.items():
        [(count,)] = run_query(odd_dir, f"SELECT count(*) FROM {model}")
        expected = (
            ("view", count, count) if model in STAGING_VIEWS else ("table", 0, count)
        )
        assert (
            count
            and (row.materialized, row.rows_before_rebuild, row.row_count) == expected
        )


def test_descriptions_persist_after_rebuild_and_cover_all_tested_columns(reloaded):
    for row in reloaded:
        assert row.model_description == MODEL_DESCRIPTIONS[row.model]
        assert row.column_description == COLUMN_DESCRIPTIONS.get(row.column_name)
    published_columns = {row.column_name for row in reloaded}
    assert (
        {check.column for check in DECLARED_CHECKS}
        <= COLUMN_DESCRIPTIONS.keys()
        <= published_columns
    )


@pytest.mark.parametrize("model", [*STAGING_VIEWS, *MART_INPUTS])
def test_new_session_reads_current_rows_by_model_name(spark, odd_dir, reloaded, model):
    actual_df = spark.newSession().sql(f"SELECT * FROM league.{model}")
    assert_matches_sql(actual_df.toArrow(), get_definition_sql(model), odd_dir)


def test_mart_location_contains_only_current_rows(spark, odd_dir, reloaded):
    metadata_df = spark.sql("DESCRIBE EXTENDED league.mart_coach_performance")
    [location] = values(metadata_df.filter("col_name = 'Location'"), "data_type")
    actual = spark.read.parquet(location).toArrow()
    assert_matches_sql(actual, get_definition_sql("mart_coach_performance"), odd_dir)


def test_views_read_source_files_in_place(spark, sources, folders):
    for bio_id in ("first", "second"):
        publish_catalog(
            spark, sources(bios=make_rows("bioid", bio_id)), folders[1], "in_place"
        )
        assert values(spark.newSession().table("in_place.stage_bios"), "bio_id") == [
            bio_id
        ]


def test_publish_before_build_fails_without_creating_database(spark, odd_dir, tmp_path):
    with pytest.raises(FileNotFoundError, match="Not built yet"):
        publish_catalog(spark, odd_dir, str(tmp_path), "unbuilt")
    assert not spark.catalog.databaseExists("unbuilt")


def test_draft_view_applies_filter_and_group_limit_before_shuffle(
    spark, folders, capsys
):
    spark.table("league.stage_drafts").explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange")[-1]
    assert (
        "WindowGroupLimit" in pre_shuffle_plan
        and "EqualTo(lgid,NBA)" in pre_shuffle_plan
    )


def test_loaded_tables_use_zstd_compression(spark, odd_dir, tmp_path):
    load_tables(spark, str(tmp_path), {"bios": read_table(spark, odd_dir, "bios")})
    footers = map(pq.read_metadata, tmp_path.rglob("*.parquet"))
    assert {footer.row_group(0).column(0).compression for footer in footers} == {"ZSTD"}
