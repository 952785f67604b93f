"""Column profiling for wide tables."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField

Measure = Callable[[str, bool], str]


def profile_columns(
    df: DataFrame, group_cols: Sequence[str] = (), **measures: Measure
) -> DataFrame:
    """Return ``row_count``, ``null_count`` and the named ``measures`` per column and group.

    A measure takes a quoted column name and whether it is a string column, and returns a SQL
    aggregate expression. All columns are profiled in one wide aggregation, and only its small
    result is unpivoted.
    """

    def build_struct_sql(field: StructField) -> str:
        column = f"`{field.name}`"
        is_string = isinstance(field.dataType, StringType)
        aggs = [
            f"{measure(column, is_string)} AS {name}"
            for name, measure in measures.items()
        ]
        null_count = f"count(*) - count({column}) AS null_count"
        return (
            f"struct('{field.name}' AS column_name, {', '.join([null_count, *aggs])})"
        )

    structs = ", ".join(
        build_struct_sql(field) for field in df.schema if field.name not in group_cols
    )
    wide_df = df.groupBy(*group_cols).agg(
        F.count("*").alias("row_count"), F.expr(f"array({structs})").alias("columns")
    )
    long_df = wide_df.select("*", F.inline("columns"))
    return long_df.select(
        "column_name", *group_cols, "row_count", "null_count", *measures
    )
