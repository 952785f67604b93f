"""Analyses of playoff success by conference and regular-season performance.

The playoff mart fans out each run by season row and opening coach. These reports count each run
once, so when reading raw tables they start from the runs directly and avoid that fan-out.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.analyses.league import get_team_seasons
from courtbook.functions.codes import round_order
from courtbook.marts.playoffs import playoff_decade, playoff_year_of_season
from courtbook.marts.subjects import Subjects
from courtbook.operators.joins import lookup
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging


def conference_balance(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare playoff success by conference and year.

    For years before conferences existed, divisions are mapped to conferences. ``title_share`` is
    the conference's share of the year's champions. ``avg_depth`` is normalized so that the year's
    last round is 7.
    """
    runs = Subjects(spark, source_dir, warehouse_dir).conference_runs()
    conference_stats = materialize(
        runs.groupBy("playoff_year", "conference_normalized").agg(
            F.count("*").alias("playoff_teams"),
            F.sum("series_won").alias("series_won"),
            F.count_if("reached_finals").alias("finalists"),
            F.count_if("won_championship").alias("champions"),
            F.avg("deepest_round_normalized").alias("avg_depth"),
        )
    )
    yearly_titles = conference_stats.groupBy("playoff_year").agg(
        F.sum("champions").alias("titles")
    )
    joined = lookup(conference_stats, yearly_titles, ["playoff_year"])
    return joined.withColumn("title_share", F.try_divide("champions", "titles")).drop(
        "titles"
    )


def playoff_upsets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the playoff upset rate by decade and round.

    An upset is a series won by the team with the lower regular-season win share. A series is
    ``comparable`` if both teams have a win share and the two differ.
    """
    staged = Staging(spark, source_dir)
    win_shares = get_team_seasons(staged).select(
        playoff_year_of_season(), "team_id", "win_share"
    )
    series = staged.playoffs
    for side in ("winner", "loser"):
        join_keys = ["playoff_year", f"{side}_team_id"]
        series = lookup(series, win_shares.toDF(*join_keys, f"{side}_share"), join_keys)
    comparable_count = F.count_if(F.col("winner_share") != F.col("loser_share"))
    upset_count = F.count_if(F.col("winner_share") < F.col("loser_share"))
    round_depth = round_order(F.col("playoff_round")).alias("round_order")
    return series.groupBy(playoff_decade(), round_depth).agg(
        F.count("*").alias("series"),
        F.count_if(F.col("series_losses") == 0).alias("sweeps"),
        comparable_count.alias("comparable"),
        upset_count.alias("upsets"),
        F.try_divide(upset_count, comparable_count).alias("upset_rate"),
    )


def playoff_depth_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Summarize regular-season strength by deepest playoff round, normalized across eras.

    Returns one row per decade and depth. Each run counts once, even with multiple season rows.
    """
    runs = Subjects(spark, source_dir, warehouse_dir).rated_runs()
    return runs.groupBy(playoff_decade(), "deepest_round_normalized").agg(
        F.count("*").alias("runs"),
        F.count_if("won_championship").alias("champions"),
        F.count_if(F.isnull("win_pct")).alias("runs_without_record"),
        F.avg("win_pct").alias("avg_win_pct"),
        F.avg("point_differential").alias("avg_point_differential"),
    )
