"""Tests for stored tables, table maintenance and checkpoint storage."""

from unittest.mock import Mock

import pytest
from courtbook.plans.maintenance import (
    compact_table,
    compare_warehouses,
    list_unused_folders,
)
from courtbook.runtime.scratch import CHECKPOINT_SETTING, materialize, shared_folder
from courtbook.sources.stored import StoredTable
from tests.support.comparison import values
from tests.support.faults import stopping_at


@pytest.fixture
def frame(spark):
    return lambda *rows: spark.createDataFrame(
        list(rows), "key string, value long"
    ).coalesce(1)


@pytest.fixture
def table(spark, tmp_path):
    return StoredTable(spark, f"{tmp_path}/totals", ("key",), compact_after=3)


def test_reading_unpublished_table_raises(table, frame):
    with stopping_at("totals"):
        table.replace(frame(("a", 1)))
    assert not table.exists()
    with pytest.raises(FileNotFoundError):
        table.read()


def test_interrupted_write_leaves_table_unchanged(table, frame):
    table.replace(frame(("a", 1)))
    with stopping_at("totals"):
        table.replace(frame(("b", 2)))
    assert values(table.read()) == [("a", 1)]
    table.replace(frame(("c", 3)))
    assert values(table.read()) == [("c", 3)]


def test_merge_replaces_all_rows_with_matching_keys(table, frame):
    table.replace(frame(("a", 1), ("a", 2), ("b", 3), (None, 4)))
    table.merge(frame(("a", 5), ("c", 6)))
    table.merge(frame(("c", 7), ("c", 7), (None, 8)))
    assert values(table.read()) == [(None, 8), ("a", 5), ("b", 3), ("c", 7), ("c", 7)]


def test_merge_triggers_compaction_at_threshold(table, frame):
    for batch_id in range(4):
        table.merge(frame(("ab"[batch_id % 2], batch_id)), f"batch-{batch_id}")
    assert values(table.read()) == [("a", 2), ("b", 3)]
    assert len({path.rpartition("/")[0] for path in table.read().inputFiles()}) == 1
    assert table.has_write("batch-3")


def test_append_with_same_label_is_idempotent(spark, tmp_path, frame):
    log_table = StoredTable(spark, str(tmp_path))
    for label in ("first", "second", "second"):
        log_table.merge(frame(("a", 1)), label)
    assert values(log_table.read()) == [("a", 1)] * 2


def test_compaction_preserves_rows_and_leaves_older_versions_unused(
    spark, tmp_path, frame
):
    log_table = StoredTable(spark, f"{tmp_path}/log")
    for label in ("first", "second"):
        log_table.merge(frame(("a", 1)), label)
    assert list_unused_folders(spark, str(tmp_path)).isEmpty()

    compact_table(spark, str(tmp_path), "log")
    log_table.merge(frame(("a", 1)), "second")
    with stopping_at("log"):
        log_table.merge(frame(("b", 2)), "still-being-written")
    assert values(log_table.read()) == [("a", 1)] * 2
    unused = values(list_unused_folders(spark, str(tmp_path)))
    assert unused == [
        ("log", f"{log_table.path}/version={version}") for version in (1, 2)
    ]


def test_compare_warehouses_reports_differences_by_key(spark, tmp_path, frame):
    common_rows = [("same", None), ("same", 1), (None, 0)]
    builds = {
        "old": frame(*common_rows, ("gone", 1), ("doubled", 2), (None, None)),
        "new": frame(
            *common_rows, ("fresh", 1), ("doubled", 2), ("doubled", 2), (None, 3)
        ),
    }
    for name, df in builds.items():
        StoredTable(spark, f"{tmp_path}/{name}/totals").replace(df)
    diff_df = compare_warehouses(
        spark, f"{tmp_path}/old", f"{tmp_path}/new", "totals", "key"
    )
    assert values(diff_df) == [
        (None, "changed", 2, 2, 1, 1, ["value"]),
        ("doubled", "changed", 1, 2, 0, 1, []),
        ("fresh", "added", 0, 1, 0, 1, []),
        ("gone", "removed", 1, 0, 1, 0, []),
    ]


def test_catalog_stays_in_sync_after_replace_merge_and_retry(spark, tmp_path, frame):
    table = StoredTable(spark, f"{tmp_path}/o'neal's totals", ("key",))
    table.register("followed", table.replace(frame(("a", 1))).schema, "Totals")
    table.replace(frame(("a", 2), ("b", 2)))
    assert values(spark.newSession().table("followed")) == [("a", 2), ("b", 2)]
    with stopping_at("o'neal's totals", published=True):
        table.merge(frame(("b", 3)), "late")
    table.merge(frame(("b", 3)), "late")
    assert values(spark.newSession().table("followed")) == [("a", 2), ("b", 3)]
    assert spark.catalog.getTable("followed").description == "Totals"


def test_catalog_updates_column_type_and_preserves_comments(spark, table, frame):
    commented_df = table.replace(frame(("a", 1))).withMetadata(
        "value", {"comment": "Points"}
    )
    table.register("retyped", commented_df.schema, "Totals")
    table.replace(frame(("a", 1)).selectExpr("key", "value / 2 AS value"))
    catalog_df = spark.newSession().table("retyped")
    assert values(catalog_df) == [("a", 0.5)]
    assert catalog_df.schema["value"].metadata["comment"] == "Points"
    assert spark.catalog.getTable("retyped").description == "Totals"


def test_catalog_name_resolves_to_last_registered_table(spark, tmp_path, frame):
    old_table, new_table = (
        StoredTable(spark, f"{tmp_path}/{name}") for name in ("old", "new")
    )
    for table, value in ((old_table, 1), (new_table, 2)):
        table.register("taken_over", table.replace(frame(("a", value))).schema)
    assert values(old_table.read()) == [("a", 1)]
    old_table.replace(frame(("a", 3)))
    assert values(spark.newSession().table("taken_over")) == [("a", 2)]


def test_register_does_not_overwrite_managed_table(spark, table, frame):
    frame(("a", 1)).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="not an external table"):
        table.register("managed", table.replace(frame()).schema)
    assert values(spark.table("managed")) == [("a", 1)]


def test_replace_rejects_path_traversal_in_label(table, frame):
    with pytest.raises(ValueError, match="label"):
        table.replace(frame(), "../other")


def test_materialize_writes_to_configured_checkpoint_dir(spark, frame):
    stored_df = materialize(frame(("a", 1)))
    assert values(stored_df) == [("a", 1)]
    assert [
        spark.conf.get(CHECKPOINT_SETTING) in path for path in stored_df.inputFiles()
    ] == [True]


def test_cluster_requires_shared_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.sparkContext.master = "yarn"
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        shared_folder(mock_spark)
