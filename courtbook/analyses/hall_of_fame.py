"""Hall of Fame analyses: inductee profiles, induction rates, snubs and wait times."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from courtbook.functions.codes import COACH, PLAYER
from courtbook.functions.numbers import zero_if_null
from courtbook.functions.scoring import ON_COURT_WEIGHTS, weighted_score
from courtbook.marts.players import COUNTERS, last_accolade_year
from courtbook.marts.subjects import Subjects
from courtbook.operators.joins import lookup
from courtbook.operators.quantiles import histogram
from courtbook.operators.ranking import top_k
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import materialize
from courtbook.staging.layer import Staging


def hall_of_fame_profile(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compare inducted and non-inducted all-stars on each accolade.

    Returns one row per accolade and induction status, with the mean, median, max and non-zero share.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    players = marts.decorated_players().filter(F.col("all_star_appearances") > 0)
    group_columns = ["metric", "inducted_to_hof"]
    unpivoted = players.unpivot("inducted_to_hof", list(COUNTERS), "metric", "value")
    value = F.col("value")
    frequency = F.col("frequency")
    player_count = F.sum("frequency")
    return (
        histogram(unpivoted, group_columns, "value")
        .groupBy(*group_columns)
        .agg(
            player_count.alias("players"),
            (F.sum(value * frequency) / player_count).alias("mean_value"),
            F.percentile(value, 0.5, frequency).alias("median_value"),
            F.max(value).alias("max_value"),
            (F.sum(F.when(value > 0, frequency).otherwise(0)) / player_count).alias(
                "share_with_any"
            ),
        )
    )


def hall_rate_by_allstar_count(
    spark: SparkSession, source_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Compute induction rates by number of all-star appearances, with and without an MVP award.

    ``induction_rate`` is for exactly that many appearances and ``rate_at_or_above`` for at least
    that many.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    players = marts.players()
    has_mvp = (F.col("mvp_awards") > 0).alias("has_mvp")
    induction_counts = players.groupBy(has_mvp, "all_star_appearances").agg(
        F.count("*").alias("players"), F.count_if("inducted_to_hof").alias("inducted")
    )
    cumulative_window = Window.partitionBy("has_mvp").orderBy(
        F.desc("all_star_appearances")
    )
    return induction_counts.withColumns(
        {
            "induction_rate": F.col("inducted") / F.col("players"),
            "rate_at_or_above": F.sum("inducted").over(cumulative_window)
            / F.sum("players").over(cumulative_window),
        }
    )


def hall_of_fame_snubs(
    spark: SparkSession,
    source_dir: str,
    places: int = 100,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """List the most decorated non-inducted players, and how many inductees each outscores.

    ``accolade_score`` is the career score without the points for induction.
    """
    marts = Subjects(spark, source_dir, warehouse_dir)
    score = F.col("accolade_score")
    is_inducted = F.col("inducted_to_hof")
    scored_players = marts.players().select(
        "player_id",
        "player_name",
        "inducted_to_hof",
        weighted_score(ON_COURT_WEIGHTS).alias("accolade_score"),
        last_accolade_year().alias("last_accolade_year"),
    )
    players = materialize(scored_players.filter(is_inducted | (score > 0)))
    snubs = top_k(players.filter(~is_inducted), [], [score.desc(), "player_id"], places)
    # This window is unpartitioned, but runs over only one row per distinct score.
    lower_scores_window = Window.orderBy(score).rowsBetween(
        Window.unboundedPreceding, -1
    )
    inductee_counts = players.groupBy(score).agg(
        F.count_if(is_inducted).alias("inductees")
    )
    cumulative_counts = inductee_counts.withColumn(
        "inductees_below", zero_if_null(F.sum("inductees").over(lower_scores_window))
    )
    return lookup(snubs, cumulative_counts, ["accolade_score"]).select(
        "place",
        "player_id",
        "player_name",
        score,
        "inductees_below",
        "last_accolade_year",
    )


def hall_induction_wait(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the years from each inductee's last accolade or last season coached to induction.

    Returns one row per person and category, using their first induction in that category. The wait
    is negative for someone inducted while still active.
    """
    staging = Staging(spark, source_dir)
    join_keys = ["hof_id", "category"]
    activity_dfs = [
        staging.player_awards.select("player_id", F.lit(PLAYER), "award_year"),
        staging.allstars.select("player_id", F.lit(PLAYER), "season_year"),
        staging.coach_info.select("coach_id", F.lit(COACH), "season_year"),
    ]
    careers = union_all(df.toDF(*join_keys, "year") for df in activity_dfs).groupBy(
        *join_keys
    )
    wait_times = materialize(
        staging.hall_of_fame.groupBy(*join_keys)
        .agg(F.min("induction_year").alias("induction_year"))
        .join(careers.agg(F.max("year").alias("last_active_year")), join_keys, "left")
        .withColumn("wait_years", F.col("induction_year") - F.col("last_active_year"))
    )
    category_averages = wait_times.groupBy("category").agg(
        F.avg("wait_years").alias("category_avg_wait")
    )
    # Safe to broadcast: staging allows only two categories.
    return lookup(wait_times, F.broadcast(category_averages), ["category"])
