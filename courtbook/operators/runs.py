"""Streak detection over years (gaps and islands)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def add_streak_start(
    df: DataFrame,
    keys: Sequence[str],
    year_col: str,
    output_col: str,
    max_step: int = 1,
) -> DataFrame:
    """Add the first year of each row's streak. A step above ``max_step`` years starts a new streak.

    ``df`` must have one row per key and year, which bounds each window by the number of years.
    """
    window = Window.partitionBy(*keys).orderBy(year_col)
    continues_streak = F.col(year_col) - F.lag(year_col).over(window) <= max_step
    starts_df = df.withColumn(
        output_col, F.when(continues_streak, None).otherwise(F.col(year_col))
    )
    return starts_df.withColumn(output_col, F.max(output_col).over(window))
