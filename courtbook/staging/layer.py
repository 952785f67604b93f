"""The staging layer over one folder of raw tables."""

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.runtime.scratch import materialize
from courtbook.sources.tables import read_table
from courtbook.staging import models
from courtbook.staging.corrections import correct_ids

VIEW_PREFIX = "stage_"

# Maps each staging view to its raw source table.
STAGING_VIEWS = {
    "stage_bios": "bios",
    "stage_coach_info": "coaches",
    "stage_coach_awards": "coach_awards",
    "stage_drafts": "drafts",
    "stage_hall_of_fame": "hall_of_fame",
    "stage_player_awards": "player_awards",
    "stage_allstars": "all_star_data",
    "stage_playoffs": "playoff_results",
    "stage_regular_season": "team_results",
}


class Staging:
    """The staging models as lazy DataFrames, from which marts and analyses are built.

    Raw tables are read from ``source_dir``, unless overridden by a keyword argument of that name.
    """

    def __init__(self, spark: SparkSession, source_dir: str, **raw_tables: DataFrame):
        self.spark = spark
        self.source_dir = source_dir
        self._raw_tables = raw_tables
        self._has_stored_drafts = False

    def raw(self, table: str) -> DataFrame:
        if table not in self._raw_tables:
            self._raw_tables[table] = read_table(self.spark, self.source_dir, table)
        return self._raw_tables[table]

    def model(self, view: str) -> DataFrame:
        """Return the model for a view name, such as 'stage_bios'."""
        return getattr(self, view.removeprefix(VIEW_PREFIX))

    def publish(self, view: str) -> DataFrame:
        """Register a model as a temporary view and return it."""
        self.model(view).createOrReplaceTempView(view)
        return self.spark.table(view)

    def with_corrected_ids(self, df: DataFrame) -> DataFrame:
        return correct_ids(
            df,
            self.raw("allstar_id_corrections"),
            self.raw("player_id_composite_corrections"),
        )

    @cached_property
    def bios(self) -> DataFrame:
        return models.bios(self.raw("bios"))

    @cached_property
    def known_ids(self) -> DataFrame:
        """Distinct ``player_id`` values that have a biography, with ``has_bio`` set to true."""
        ids_df = self.bios.select(F.col("bio_id").alias("player_id")).distinct()
        return ids_df.withColumn("has_bio", F.lit(True))

    @cached_property
    def coach_info(self) -> DataFrame:
        return models.coach_info(self.raw("coaches"))

    @cached_property
    def coach_awards(self) -> DataFrame:
        return models.coach_awards(self.raw("coach_awards"))

    @cached_property
    def draft_entries(self) -> DataFrame:
        return models.draft_entries(self.raw("drafts"))

    @cached_property
    def drafts(self) -> DataFrame:
        return models.drafts(self.raw("drafts"))

    def store_drafts(self) -> None:
        """Materialize the deduplicated draft entries once, for reuse by ``drafts`` and ``picks``."""
        if not self._has_stored_drafts:
            non_null_id_df = self.drafts.filter(F.isnotnull("player_id"))
            null_id_df = models.deduplicate_null_id_entries(self.draft_entries)
            self.drafts = materialize(non_null_id_df.unionByName(null_id_df))
            self._has_stored_drafts = True

    def picks(self, *columns: str) -> DataFrame:
        """Return the id, ``draft_year`` and ``columns`` of deduplicated picks with a player id."""
        if self._has_stored_drafts:
            deduplicated_df = self.drafts.filter(F.isnotnull("player_id"))
            return deduplicated_df.select("player_id", "draft_year", *columns)
        non_null_id_df = self.draft_entries.filter(F.col("player_id").isNotNull())
        return models.deduplicate_draft_entries(non_null_id_df, columns).drop(
            "entries_seen"
        )

    @cached_property
    def hall_of_fame(self) -> DataFrame:
        return models.hall_of_fame(self.raw("hall_of_fame"))

    @cached_property
    def player_awards(self) -> DataFrame:
        return models.player_awards(self.raw("player_awards"))

    @cached_property
    def allstars_as_filed(self) -> DataFrame:
        return models.allstars_as_filed(self.raw("all_star_data"))

    @cached_property
    def allstars(self) -> DataFrame:
        return self.with_corrected_ids(self.allstars_as_filed).drop("filed_id")

    @cached_property
    def playoffs(self) -> DataFrame:
        return models.playoffs(self.raw("playoff_results"))

    @cached_property
    def regular_season(self) -> DataFrame:
        return models.regular_season(self.raw("team_results"))
