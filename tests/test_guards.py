"""Tests for rejecting input that would silently corrupt tables, and for safe scratch cleanup."""

import pyarrow.parquet as pq
import pytest

from courtbook.marts.jobs import mart_coach_performance
from courtbook.runtime import files
from courtbook.runtime.scratch import materialize, release
from courtbook.sources.tables import read_table
from courtbook.sources.warehouse import Warehouse
from courtbook.streaming.running_totals import stream_award_counts
from tests.support.comparison import values


@pytest.mark.parametrize(
    "job, source, table",
    [
        (mart_coach_performance, "coaches", "mart_coach_performance"),
        (stream_award_counts, "player_awards", "award_counts"),
    ],
)
def test_missing_column_leaves_existing_table_unchanged(
    spark, sources, tmp_path, job, source, table
):
    source_dir = sources()
    path = f"{source_dir}/{source}.parquet"
    read_table(spark, source_dir, source)
    target_table = Warehouse(spark, str(tmp_path)).table(table)
    target_table.replace(spark.range(2))
    pq.write_table(pq.read_table(path).drop_columns("lgid"), path)
    with pytest.raises(ValueError, match=f"{source}.lgid"):
        job(spark, source_dir, str(tmp_path))
    assert values(target_table.read()) == [0, 1]


def test_stream_rejects_table_loaded_from_csv(spark, odd_dir, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path))
    warehouse.table("player_awards").replace(
        read_table(spark, odd_dir, "player_awards")
    )
    with pytest.raises(ValueError, match="loaded from CSV"):
        stream_award_counts(spark, warehouse.folder)


def test_release_deletes_only_scratch_tables(spark, odd_dir):
    scratch_df = materialize(spark.range(1))
    source_df = read_table(spark, odd_dir, "bios")
    paths = [df.inputFiles()[0] for df in (scratch_df, source_df)]
    release(scratch_df, source_df)
    assert [files.exists(spark, path) for path in paths] == [False, True]
