"""Operators that union, unpivot or repeat rows."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtbook.runtime.session import get_shuffle_partitions


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def unpivot_participants(
    df: DataFrame, column_pairs: Mapping[str, tuple[Column, Column]]
) -> DataFrame:
    """Unpivot each match into one row per participant in a single scan.

    ``column_pairs`` maps each output column to its values for the first and second participant.
    """
    participants = [
        F.struct(*[pair[side].alias(name) for name, pair in column_pairs.items()])
        for side in (0, 1)
    ]
    return df.select("*", F.inline(F.array(*participants)))


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, then drop that column.

    Rows are repartitioned round-robin first so that no single task explodes an entire group.
    """
    repartitioned_df = df.filter(F.col(count_col) > 0).repartition(
        get_shuffle_partitions(df.sparkSession)
    )
    return repartitioned_df.withColumn(
        count_col, F.explode(F.sequence(F.lit(1), count_col))
    ).drop(count_col)


def create_small_dataframe(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a few literal rows, such as a model report."""
    row_type = StructType.fromDDL(schema)
    return spark.tvf.inline(
        F.array(*[F.struct(*map(F.lit, row)).cast(row_type) for row in rows])
    )
