"""Ingest all-star records: correct ids, store valid rows and quarantine the rest."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtbook.operators.joins import lookup
from courtbook.operators.reshape import union_all
from courtbook.runtime.scratch import materialize, release
from courtbook.sources.tables import stream_table
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.admission import filter_admitted_rows, rejection_reason
from courtbook.staging.layer import Staging
from courtbook.streaming.runner import FILES_PER_BATCH, run_stream

_SOURCE_TABLE = "all_star_data"


def stream_allstar_intake(
    spark: SparkSession,
    source_dir: str,
    warehouse_dir: str | None = None,
    files_per_batch: int = FILES_PER_BATCH,
    poll_every: str | None = None,
) -> DataFrame:
    """Route incoming all-star records, and return counts of all stored rows by route and season.

    Accepted rows are appended to ``allstar_intake`` with corrected ids. Rows that fail the staging
    admission rule, and orphans whose id has no biography, go to ``quarantine_allstars``.
    Biographies are read once at startup; the correction tables are reloaded for every batch.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    intake_table = warehouse.table("allstar_intake")
    quarantine_table = warehouse.table("quarantine_allstars")
    is_accepted = F.col("route") == "accepted"
    stream_df = stream_table(spark, source_dir, _SOURCE_TABLE, files_per_batch)
    known_ids_df = materialize(Staging(spark, source_dir).known_ids)

    def write_batch(batch_df: DataFrame, label: str) -> None:
        corrected_df = materialize(
            Staging(spark, source_dir).with_corrected_ids(
                filter_admitted_rows(batch_df, _SOURCE_TABLE)
            )
        )
        routed_df = materialize(_route_rows(batch_df, corrected_df, known_ids_df))
        quarantine_table.merge(routed_df.filter(~is_accepted), label)
        intake_table.merge(routed_df.filter(is_accepted), label)
        release(corrected_df, routed_df)

    accepted_df = run_stream(
        stream_df, warehouse, "allstar_intake", write_batch, poll_every
    )
    release(known_ids_df)
    stored_df = accepted_df.unionByName(quarantine_table.read())
    return stored_df.groupBy("route", F.col("season_id").alias("season_year")).agg(
        F.count("*").alias("row_count"),
        F.count_if(F.col("player_id") != F.col("filed_id")).alias("corrected_rows"),
    )


def _route_rows(
    raw_df: DataFrame, corrected_df: DataFrame, known_ids_df: DataFrame
) -> DataFrame:
    """Assign a ``route`` to each row of a batch, taking the admitted rows from ``corrected_df``.

    The known ids are first semi-joined to the batch's ids, which needs no shuffle for a small batch.
    """
    matched_ids_df = lookup(
        known_ids_df, corrected_df.select("player_id").distinct(), ["player_id"], "semi"
    )
    route = F.when(F.col("has_bio"), "accepted").otherwise("orphan")
    admitted_df = lookup(corrected_df, matched_ids_df, ["player_id"]).withColumn(
        "route", route
    )
    rejected_df = raw_df.filter(rejection_reason(_SOURCE_TABLE).isNotNull())
    return union_all(
        [
            admitted_df.drop("has_bio"),
            rejected_df.withColumn("route", F.lit("rejected")),
        ]
    )
