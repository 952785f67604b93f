"""Championship analyses: run rankings, dynasties, title concentration and franchise history."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.marts.playoffs import (
    RUN_KEY,
    get_final_series,
    playoff_decade,
    aggregate_playoff_runs,
    playoff_year_of_season,
    get_championship_runs,
)
from courtbook.operators.joins import lookup
from courtbook.operators.ranking import first_row, add_rank
from courtbook.operators.runs import add_streak_start
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging


def greatest_playoff_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank championship runs by fewest games lost, overall and within each year.

    Ties share a rank. The rank is null for champions with no recorded games.
    """
    runs = aggregate_playoff_runs(Staging(spark, source_dir).playoffs).filter(
        "won_championship"
    )
    losses_col = "total_series_losses"
    champions = materialize(
        runs.select(*RUN_KEY, "series_won", "total_series_wins", losses_col)
    )
    ranked = add_rank(champions, losses_col, "run_rank", descending=False)
    return add_rank(
        ranked,
        losses_col,
        "year_rank",
        within=["playoff_year"],
        descending=False,
        among=champions,
    )


def playoff_dynasties(
    spark: SparkSession, source_dir: str, max_gap: int = 3
) -> DataFrame:
    """Find teams that won two or more titles, each at most ``max_gap`` years after the last.

    ``longest_streak`` is the most titles in consecutive years. ``finals`` counts the years with a
    finals appearance, won or lost, from the first title to the last.
    """
    finals = aggregate_playoff_runs(
        get_final_series(Staging(spark, source_dir).playoffs)
    )
    titles = finals.filter("won_championship").select(*RUN_KEY)
    titles = add_streak_start(
        titles, ["team_id"], "playoff_year", "first_title_year", max_gap
    )
    titles = add_streak_start(titles, ["team_id"], "playoff_year", "streak_start")
    title_spans = titles.groupBy("team_id", "first_title_year").agg(
        F.max("playoff_year").alias("last_title_year"),
        F.count("*").alias("titles"),
        F.max(F.col("playoff_year") - F.col("streak_start") + 1).alias(
            "longest_streak"
        ),
    )
    # Both sides have at most one row per team and year, so the number of years bounds the fan-out.
    return (
        title_spans.filter(F.col("titles") > 1)
        .join(finals.select(*RUN_KEY), "team_id")
        .filter(
            F.col("playoff_year").between(
                F.col("first_title_year"), F.col("last_title_year")
            )
        )
        .groupBy(*title_spans.columns)
        .agg(F.count("*").alias("finals"))
    )


def title_concentration(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute title concentration per decade as a Herfindahl-Hirschman index.

    ``concentration`` is the sum of the teams' squared title shares, and is 1 if one team won every
    title. ``repeat_titles`` counts defended titles.
    """
    titles = get_championship_runs(Staging(spark, source_dir).playoffs)
    streaks = add_streak_start(titles, ["team_id"], "playoff_year", "streak_start")
    titles_by_team = streaks.groupBy(playoff_decade(), "team_id").agg(
        F.count("*").alias("won"),
        F.count_if(F.col("playoff_year") > F.col("streak_start")).alias("repeats"),
    )
    titles_won = F.col("won")
    return titles_by_team.groupBy("playoff_decade").agg(
        F.sum(titles_won).alias("titles"),
        F.count("*").alias("champions"),
        F.sum("repeats").alias("repeat_titles"),
        first_row([-titles_won], ["team_id"])["team_id"].alias("top_team_id"),
        F.max(titles_won).alias("top_team_titles"),
        (F.sum(titles_won * titles_won) / F.sum(titles_won) ** 2).alias(
            "concentration"
        ),
    )


def franchise_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize each franchise's seasons, record, playoffs and titles across its team codes."""
    staged = Staging(spark, source_dir)
    rows = staged.regular_season.filter(F.isnotnull("franchise_id"))
    seasons = rows.groupBy(
        "franchise_id", "team_id", "season_year", playoff_year_of_season()
    ).agg(
        F.min("team_name").alias("team_name"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.bool_or("made_playoffs").alias("made_playoffs"),
    )
    with_titles = lookup(
        seasons,
        get_championship_runs(staged.playoffs).withColumn("title", F.lit(True)),
        RUN_KEY,
    )
    year = F.col("season_year")
    return with_titles.groupBy("franchise_id").agg(
        first_row([F.isnull("team_name"), -year], ["team_name"])["team_name"].alias(
            "latest_name"
        ),
        F.count_distinct("team_id").alias("team_codes"),
        F.count_distinct(year).alias("seasons"),
        F.min(year).alias("first_season"),
        F.max(year).alias("last_season"),
        F.sum("wins").alias("wins"),
        F.sum("losses").alias("losses"),
        F.count_distinct(F.when(F.col("made_playoffs"), year)).alias("playoff_seasons"),
        F.count("title").alias("titles"),
    )
