"""Reconcile team codes that are spelled differently in the coaching and team records."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.text import deletion_neighbourhood_keys
from courtbook.operators.joins import lookup
from courtbook.quality.season_audits import audit_coach_records
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging

_BLOCKING_KEY = ["season_year", "wins", "losses", "slip"]


def suggest_team_code_corrections(spark: SparkSession, source_dir: str) -> DataFrame:
    """Suggest a correction for each team code that appears only in the coaching records.

    A season matches a team that has no coach on record that year, has the coaches' combined
    win-loss record, and has a code that differs by a single typo. A team is suggested if it is the
    only match across all seasons.
    """
    findings = materialize(audit_coach_records(spark, source_dir))

    def build_blocking_keys(side: str, finding: str) -> DataFrame:
        return findings.filter(F.col("finding") == finding).select(
            "team_id",
            "season_year",
            F.col(f"{side}_wins").alias("wins"),
            F.col(f"{side}_losses").alias("losses"),
            F.explode(deletion_neighbourhood_keys(F.col("team_id"))).alias("slip"),
        )

    known_team_ids = (
        Staging(spark, source_dir).regular_season.select("team_id").distinct()
    )
    orphans = lookup(
        build_blocking_keys("coach", "no_team_row"), known_team_ids, ["team_id"], "anti"
    )
    teams_without_coach = (
        build_blocking_keys("team", "no_coach_row").dropna().groupBy(*_BLOCKING_KEY)
    )
    candidates = teams_without_coach.agg(
        F.min("team_id").alias("lowest"), F.max("team_id").alias("highest")
    )
    matched_season = F.when(F.isnotnull("lowest"), F.col("season_year"))
    return (
        lookup(orphans, candidates, _BLOCKING_KEY)
        .groupBy("team_id")
        .agg(
            F.count_distinct("season_year").alias("seasons"),
            F.count_distinct(matched_season).alias("matched_seasons"),
            F.when(F.min("lowest") == F.max("highest"), F.min("lowest")).alias(
                "suggested_team_id"
            ),
        )
    )
