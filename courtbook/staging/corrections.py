"""Correct all-star player ids using the two curated correction tables.

Both tables have unique join keys, so the joins do not fan out. They grow with the data, so Spark
decides whether they are small enough to broadcast.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtbook.operators.joins import lookup


def correct_ids(
    df: DataFrame, simple_corrections_df: DataFrame, composite_corrections_df: DataFrame
) -> DataFrame:
    """Correct ``player_id`` and keep the original value as ``filed_id``.

    A match on both id and ``first_name`` takes precedence over a match on id alone. Corrections
    are not chained, so two ids can be swapped.
    """
    joined_df = lookup(
        df,
        simple_corrections_df.withColumnRenamed("old_id", "player_id"),
        ["player_id"],
    )
    id_columns = {
        "filed_id": F.col("player_id"),
        "player_id": F.coalesce("canonical_id", "new_id", "player_id"),
    }
    return (
        with_canonical_id(joined_df, composite_corrections_df)
        .withColumns(id_columns)
        .drop("canonical_id", "new_id")
    )


def with_canonical_id(df: DataFrame, composite_corrections_df: DataFrame) -> DataFrame:
    """Look up ``canonical_id`` by ``player_id`` and ``first_name``, leaving it null if unmatched."""
    lookup_df = composite_corrections_df.withColumnsRenamed(
        {"source_id": "player_id", "source_first_name": "first_name"}
    )
    return lookup(df, lookup_df, ["player_id", "first_name"])
