"""Exact percentiles for low-cardinality columns, such as scores and win shares."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def histogram(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``frequency`` of each non-null value in each group."""
    non_null_df = df.filter(F.col(value_col).isNotNull())
    return non_null_df.groupBy(*group_cols, value_col).agg(
        F.count("*").alias("frequency")
    )


def exact_percentiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, **quantiles: float
) -> DataFrame:
    """Compute linearly interpolated percentiles per group, one column per entry in ``quantiles``.

    Value counts are pre-aggregated in parallel, so each group's task processes only those counts.
    """
    percentiles = [
        F.percentile(value_col, quantile, F.col("frequency")).alias(name)
        for name, quantile in quantiles.items()
    ]
    return histogram(df, group_cols, value_col).groupBy(*group_cols).agg(*percentiles)
