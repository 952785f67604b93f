"""Draft class comparisons adjusted for small sample sizes and incomplete careers.

The windows in this module are unpartitioned, but each runs over at most one row per year.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtbook.functions.numbers import zero_if_null
from courtbook.functions.scoring import ON_COURT_WEIGHTS, weighted_score
from courtbook.marts.drafts import score_summary_aggs
from courtbook.marts.players import aggregate_season_honours
from courtbook.marts.subjects import Subjects
from courtbook.runtime.scratch import materialize_with_metrics
from courtbook.staging.layer import Staging


def draft_class_shrunk_strength(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Rank draft classes by average score, using shrinkage to dampen outliers in small classes.

    Each class average is shrunk towards the overall average by the fraction of its variance due to
    sampling noise. ``reliability`` is the remaining fraction, from 0 to 1. The within-class and
    between-class variances are method-of-moments estimates from a one-way ANOVA.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    by_year = marts.drafted_players().groupBy("draft_year")
    classes = by_year.agg(
        *score_summary_aggs(), F.var_pop("draft_pick_score").alias("variance")
    )

    def global_sum(value: Column) -> Column:
        return F.sum(value.cast("double")).over(Window.partitionBy())

    size = F.col("players")
    total_players = global_sum(size)
    class_count = global_sum(F.lit(1))
    pooled_stats = classes.withColumns(
        {
            "mean": global_sum(F.col("total_score")) / total_players,
            "noise": F.try_divide(
                global_sum(size * F.col("variance")), total_players - class_count
            ),
        }
    )
    mean, within_var = F.col("mean"), F.col("noise")
    deviation = F.col("avg_score") - mean
    excess_sum_sq = global_sum(size * deviation**2) - (class_count - 1) * within_var
    between_var = F.greatest(
        F.try_divide(
            excess_sum_sq, total_players - global_sum(size**2) / total_players
        ),
        F.lit(0.0),
    )
    reliability = F.coalesce(
        F.try_divide(between_var, between_var + within_var / size), F.lit(0.0)
    )
    shrunk_scores = pooled_stats.withColumn("reliability", reliability).select(
        "draft_year",
        "players",
        "avg_score",
        "reliability",
        (mean + F.col("reliability") * deviation).alias("shrunk_score"),
    )
    rank = F.rank().over(Window.orderBy(F.desc("shrunk_score")))
    return shrunk_scores.withColumn("shrunk_rank", rank.cast("long"))


def draft_class_early_career(
    spark: SparkSession, source_dir: str, seasons: int = 5
) -> DataFrame:
    """Compare draft classes on their first seasons only, to avoid penalising incomplete careers.

    A class is ``complete`` once the data covers the last of those seasons.
    """
    careers, latest_season = _get_career_seasons(Staging(spark, source_dir))
    early_score = F.sum(
        F.when(F.col("career_season").between(1, seasons), F.col("season_score"))
    )
    players = careers.groupBy("player_id", "draft_year").agg(
        zero_if_null(early_score).alias("early_score")
    )
    classes = players.groupBy("draft_year").agg(
        F.count("*").alias("players"),
        F.count_if(F.col("early_score") > 0).alias("honoured_players"),
        F.sum("early_score").alias("total_early_score"),
        (F.sum("early_score") / F.count("*")).alias("avg_early_score"),
    )
    is_complete = _career_season_number(F.lit(latest_season)) >= seasons
    return classes.withColumn("complete", is_complete.eqNullSafe(True))


def draft_class_projection(
    spark: SparkSession, source_dir: str, as_of_season: int | None = None
) -> DataFrame:
    """Project the full-career score of each draft class.

    Each remaining career season is estimated from the average score per player that older classes
    earned in the same career season. Hall of Fame induction is excluded from the score.

    Honours after ``as_of_season`` are ignored. The cutoff defaults to the season of the latest
    honour, so set it explicitly if the data may contain mistyped years.
    """
    careers, latest_season = _get_career_seasons(
        Staging(spark, source_dir), as_of_season
    )
    scored_seasons = careers.filter(F.col("career_season") >= 1)
    season_totals = scored_seasons.groupBy("career_season").agg(
        F.sum("season_score").alias("earned")
    )
    score_to_date = F.sum(F.when(F.col("career_season") >= 1, F.col("season_score")))
    classes = careers.groupBy("draft_year").agg(
        F.count_distinct("player_id").alias("players"),
        zero_if_null(score_to_date).alias("score_so_far"),
        _career_season_number(F.lit(latest_season or 0)).alias("career_season"),
    )

    # Each class is keyed by its last observed career season. In descending order, the running sum
    # of players is therefore the number of players who have reached the current row's season.
    season_desc_window = Window.orderBy(F.desc("career_season"))
    rate = F.col("earned") / F.sum("players").over(season_desc_window)
    future_rate_sum = F.sum("rate").over(
        season_desc_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    projections = (
        classes.join(season_totals, "career_season", "full")
        .withColumn("rate", rate)
        .withColumn("score_to_come", F.col("players") * zero_if_null(future_rate_sum))
    )
    return projections.filter(F.isnotnull("draft_year")).select(
        "draft_year",
        "players",
        F.greatest("career_season", F.lit(0)).alias("seasons_observed"),
        "score_so_far",
        "score_to_come",
        F.expr("(score_so_far + score_to_come) / players").alias("projected_avg_score"),
    )


def _get_career_seasons(
    staging: Staging, as_of_season: int | None = None
) -> tuple[DataFrame, int | None]:
    """Return all picks left-joined to their season honour scores, and the last observed season."""
    season_honours = aggregate_season_honours(staging)
    if as_of_season is not None:
        season_honours = season_honours.filter(F.col("season_year") <= as_of_season)
    season_scores, metrics = materialize_with_metrics(
        season_honours.select(
            "player_id",
            "season_year",
            weighted_score(ON_COURT_WEIGHTS).alias("season_score"),
        ),
        latest_season=F.max("season_year"),
    )
    # A player has at most one row of honours per year, so this join has no hot key.
    careers = staging.picks().join(season_scores, "player_id", "left")
    career_seasons = careers.withColumn(
        "career_season", _career_season_number(F.col("season_year"))
    )
    return career_seasons, (
        metrics["latest_season"] if as_of_season is None else as_of_season
    )


def _career_season_number(season_year: Column) -> Column:
    """Return the career season number, where the season starting in the draft year is 1."""
    return season_year - F.col("draft_year") + 1
