"""Tests for full warehouse builds, restarts, data tests and queries."""

import logging

import pyarrow.parquet as pq
import pytest

from courtbook.plans.build import build_warehouse, data_test_report
from courtbook.plans.definitions import get_definition_sql
from courtbook.plans.query import query_warehouse
from courtbook.quality.findings import check_not_null
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import STAGING_VIEWS, Staging
from tests.support.comparison import assert_matches_sql, values
from tests.support.faults import stopping_at


def test_failed_build_resumes_and_rebuild_gives_same_results(spark, odd_dir, tmp_path):
    def build_and_count_versions(build_id):
        report_df = build_warehouse(spark, odd_dir, str(tmp_path), build_id)
        assert_matches_sql(
            report_df.toArrow(), get_definition_sql("build_warehouse"), odd_dir
        )
        return len(list(tmp_path.glob("mart_player_accolades/version=*")))

    with stopping_at("mart_draft_performance"):
        build_and_count_versions("monday")
    assert build_and_count_versions("monday") == 1
    assert build_and_count_versions("tuesday") == 2

    stored_df = query_warehouse(
        spark, odd_dir, str(tmp_path), "SELECT * FROM mart_draft_performance"
    )
    assert_matches_sql(
        stored_df.toArrow(), get_definition_sql("mart_draft_performance"), odd_dir
    )


def test_build_fails_on_missing_column(spark, sources):
    source_dir = sources()
    path = f"{source_dir}/coaches.parquet"
    pq.write_table(pq.read_table(path).drop_columns("stint"), path)
    with pytest.raises(ValueError, match="coaches.stint"):
        build_warehouse(spark, source_dir)


def test_report_validates_stored_marts_without_publishing_any(
    spark, empty_dir, tmp_path, caplog
):
    warehouse = Warehouse(spark, str(tmp_path))
    invalid_df = spark.createDataFrame(
        [("a",), ("a",), (None,), (None,)], "coach_id string"
    )
    warehouse.table("mart_coach_performance").replace(invalid_df)
    with caplog.at_level(logging.INFO, "courtbook"):
        report_df = data_test_report(spark, empty_dir, warehouse.folder)
    failed_df = report_df.filter("NOT passed")
    assert values(failed_df, "test_name failures") == [("not_null", 2), ("unique", 1)]
    assert "28 data tests ran: 26 passed, 2 failed" in caplog.text
    assert warehouse.table_names() == ["data_test_results", "mart_coach_performance"]


def test_nulls_are_counted_in_every_staged_column(spark, odd_dir):
    staging = Staging(spark, odd_dir)
    tables = {view: staging.model(view).toArrow() for view in STAGING_VIEWS}
    null_counts = values(check_not_null(spark, odd_dir))
    assert [row[:4] for row in null_counts] == sorted(
        (view, name, table.num_rows, table[name].null_count)
        for view, table in tables.items()
        for name in table.column_names
    )
    assert sum(is_tested for *_, is_tested in null_counts) == 13
