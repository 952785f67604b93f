"""Transitive resolution of id correction chains and franchise lineage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.operators.graphs import connected_components, resolve_chains
from courtbook.operators.joins import lookup
from courtbook.sources.tables import read_table
from courtbook.staging.layer import Staging


def resolve_correction_chains(spark: SparkSession, source_dir: str) -> DataFrame:
    """Resolve each id correction chain to its final id.

    Staging applies only one correction per id, so a 'chained' entry is only partly corrected, and
    a 'loop' (cycle) cannot be resolved. Both need a manual fix in the correction list.
    """
    corrections = read_table(spark, source_dir, "allstar_id_corrections")
    hops = F.col("hops")
    status = F.when(hops == 1, "direct").when(hops > 1, "chained").otherwise("loop")
    chains = resolve_chains(corrections.toDF("source", "target"))
    return chains.toDF("old_id", "final_id", "hops").withColumn("status", status)


def franchise_lineage(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group team codes into lineages: connected components linked by shared franchise ids.

    Teams change code when they relocate and are sometimes recorded under another franchise. Returns
    one row per team code, with the size and season range of its lineage. ``lineage_id`` is the
    smallest team code in the lineage.
    """
    grouped = Staging(spark, source_dir).regular_season.groupBy(
        "team_id", "franchise_id"
    )
    season_ranges = grouped.agg(
        F.min("season_year").alias("first_season"),
        F.max("season_year").alias("last_season"),
    )
    components = connected_components(
        season_ranges, "team_id", "franchise_id", "lineage_id"
    )
    members = lookup(season_ranges, components, ["team_id"])
    members = members.withColumn("lineage_id", F.coalesce("lineage_id", "team_id"))
    lineage_stats = members.groupBy("lineage_id").agg(
        F.count_distinct("team_id").alias("lineage_teams"),
        F.count_distinct("franchise_id").alias("lineage_franchises"),
        F.min("first_season").alias("first_season"),
        F.max("last_season").alias("last_season"),
    )
    return lookup(
        members.select("team_id", "lineage_id").distinct(),
        lineage_stats,
        ["lineage_id"],
    )
