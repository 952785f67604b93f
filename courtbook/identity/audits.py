"""Audits of player id collisions, duplicate identities and the impact of id corrections."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.functions.scoring import PLAYER_WEIGHTS
from courtbook.functions.text import folded
from courtbook.operators.joins import lookup
from courtbook.operators.reshape import unpivot_participants
from courtbook.runtime.scratch import materialize
from courtbook.staging.corrections import with_canonical_id
from courtbook.staging.layer import Staging


def audit_allstar_id_collisions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find all-stars whose first name matches none of the biographies for their id.

    A mismatch suggests that two people share one id. ``canonical_id`` is null where the composite
    correction list has no matching entry yet.
    """
    staged = Staging(spark, source_dir)
    allstars = staged.allstars_as_filed.filter(F.col("first_name").isNotNull())
    by_name = allstars.groupBy(
        "player_id", "first_name", folded("first_name").alias("name")
    ).agg(
        F.count("*").alias("appearances"),
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
    )
    bio_names = staged.bios.select(
        F.col("bio_id").alias("player_id"),
        F.explode(F.array(folded("first_name"), folded("preferred_name"))).alias(
            "name"
        ),
    )
    names_per_id = allstars.groupBy("player_id").agg(
        F.count_distinct(folded("first_name")).alias("names_under_id")
    )
    unmatched = lookup(
        by_name, bio_names.distinct(), ["player_id", "name"], "anti"
    ).drop("name")
    collisions = lookup(unmatched, staged.known_ids, ["player_id"], "semi")
    return with_canonical_id(
        lookup(collisions, names_per_id, ["player_id"]),
        staged.raw("player_id_composite_corrections"),
    )


def audit_correction_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how the correction lists change each id's all-star appearances and score.

    Returns one row per id that gains or loses an all-star row. The score changes sum to zero.
    """
    staged = Staging(spark, source_dir)
    allstars = staged.with_corrected_ids(staged.allstars_as_filed)
    old_id = F.col("filed_id")
    new_id = F.col("corrected_id")
    unpivoted = unpivot_participants(
        allstars.withColumnRenamed("player_id", "corrected_id"),
        {"player_id": (old_id, new_id), "is_before": (F.lit(True), F.lit(False))},
    )
    is_before = F.col("is_before")
    is_after = ~F.col("is_before")
    is_changed = old_id != new_id
    net_change = F.count_if(is_after) - F.count_if(is_before)
    impact_by_id = unpivoted.groupBy("player_id").agg(
        F.count_if(is_before).alias("appearances_before"),
        F.count_if(is_after).alias("appearances_after"),
        F.count_if(is_before & is_changed).alias("rows_lost"),
        F.count_if(is_after & is_changed).alias("rows_gained"),
        (net_change * PLAYER_WEIGHTS["all_star_appearances"]).alias("score_change"),
    )
    affected_ids = impact_by_id.filter(F.col("rows_lost") + F.col("rows_gained") > 0)
    return affected_ids.join(staged.known_ids, "player_id", "left").fillna(
        {"has_bio": False}
    )


def audit_namesakes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check ids that share a name for duplicates, using a profile of birth year and college.

    Ids with the same name and profile are suspected duplicates. Ids without a complete profile
    cannot be verified.
    """
    name_cols = ["first_name", "last_name"]
    profile_cols = ["birth_year", "college"]
    bios = Staging(spark, source_dir).bios.withColumn(
        "birth_year", F.year("birth_date")
    )
    named_bios = bios.filter(F.isnotnull("first_name")).select(
        *name_cols, *profile_cols, "bio_id"
    )
    is_shared = (F.min("bio_id") != F.max("bio_id")).alias("is_shared")
    profiles = materialize(
        named_bios.dropna().groupBy(*name_cols, *profile_cols).agg(is_shared)
    )
    id_flags = (
        lookup(named_bios, profiles.filter("is_shared"), [*name_cols, *profile_cols])
        .groupBy(*name_cols, "bio_id")
        .agg(
            (F.count("is_shared") > 0).alias("is_suspect"),
            F.bool_and(F.isnull("birth_year") | F.isnull("college")).alias(
                "is_unverifiable"
            ),
        )
    )
    counts_by_name = id_flags.groupBy(*name_cols).agg(
        F.count("*").alias("id_count"),
        F.count_if("is_suspect").alias("suspect_ids"),
        F.count_if("is_unverifiable").alias("unverifiable_ids"),
    )
    return (
        counts_by_name.filter(F.col("id_count") > 1)
        .join(
            profiles.groupBy(*name_cols).agg(F.count("*").alias("profile_count")),
            name_cols,
            "left",
        )
        .fillna({"profile_count": 0})
        .select(
            *name_cols, "id_count", "profile_count", "suspect_ids", "unverifiable_ids"
        )
    )
