"""The output location of the jobs: one stored table per name."""

from collections.abc import Iterable

from pyspark.sql import SparkSession

from courtbook.runtime import files
from courtbook.runtime.scratch import create_scratch_folder
from courtbook.sources.stored import StoredTable

# Merge keys of the tables that are updated incrementally.
TABLE_KEYS = {
    "mart_playoff_trends": ("playoff_year",),
    "data_test_results": ("model", "column_name", "test_name"),
    "coach_seasons": ("coach_id", "team_id", "season_year", "stint"),
    "coach_careers": ("coach_id",),
    "award_counts": ("player_id",),
    "draft_entries": ("player_id",),
    "playoff_runs": ("playoff_year", "team_id"),
}


class Warehouse:
    """The tables stored in ``folder``.

    If no folder is given, tables are written to scratch space and last only for the lifetime of
    the application, as a dry run.
    """

    def __init__(self, spark: SparkSession, folder: str | None = None):
        self.spark = spark
        self.folder = folder or create_scratch_folder(spark)

    def table(self, name: str) -> StoredTable:
        return StoredTable(
            self.spark, f"{self.folder}/{name}", TABLE_KEYS.get(name, ())
        )

    def require(self, names: Iterable[str]) -> None:
        if missing := [name for name in names if not self.table(name).exists()]:
            raise FileNotFoundError(
                f"Not built yet in {self.folder}: {', '.join(missing)}"
            )

    def table_names(self) -> list[str]:
        folders = (
            path.rsplit("/")[-1]
            for path in files.glob_paths(self.spark, f"{self.folder}/*")
        )
        return sorted(name for name in folders if self.table(name).exists())

    def stream_checkpoint(self, stream_name: str) -> str:
        """Return a stream's checkpoint location, kept with the tables so that they stay in sync."""
        return f"{self.folder}/_streams/{stream_name}"
