"""Skew handling for large joins, by salting hot keys on both sides."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.llm.rows import checkpoint_and_free_shuffle
from courtbook.operators.joins import lookup

TILE_COLUMNS = ("left_tile", "right_tile")


def assign_join_tiles(
    left_df: DataFrame,
    right_df: DataFrame,
    join_key: str,
    id_column: str,
    rows_per_tile: int,
) -> tuple[DataFrame, DataFrame]:
    """Add the ``TILE_COLUMNS`` salts so that each pair of matching rows joins in exactly one tile.

    A tile holds up to roughly ``rows_per_tile`` rows from each side. Rows with a skewed key are
    salted by the hash of ``id_column`` and replicated across all salt values of the other side.
    """
    keys_df = left_df.select(join_key, F.lit(0).alias("side")).union(
        right_df.select(join_key, F.lit(1))
    )
    num_left_salts, num_right_salts = (
        F.ceil(F.count_if(F.col("side") == side) / rows_per_tile) for side in (0, 1)
    )
    grids_df = keys_df.groupBy(join_key).agg(
        F.array(num_left_salts, num_right_salts).alias("_grid")
    )
    skewed_keys_df = checkpoint_and_free_shuffle(
        grids_df.filter(F.col("_grid")[0] * F.col("_grid")[1] > 1)
    )

    def num_salts(side: int) -> Column:
        return F.coalesce(F.col("_grid")[side], F.lit(1))

    def add_salts(df: DataFrame, side: int) -> DataFrame:
        hashed_salt = F.pmod(F.xxhash64(id_column), num_salts(side)).alias(
            TILE_COLUMNS[side]
        )
        exploded_salt = F.explode(F.sequence(F.lit(0), num_salts(1 - side) - 1)).alias(
            TILE_COLUMNS[1 - side]
        )
        return lookup(df, skewed_keys_df, [join_key]).select(
            *df.columns, hashed_salt, exploded_salt
        )

    return add_salts(left_df, 0), add_salts(right_df, 1)
