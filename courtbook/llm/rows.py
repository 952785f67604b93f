"""Helpers for passing input columns through an operator and checkpointing intermediate results."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtbook.runtime.scratch import materialize

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def pack_columns(df: DataFrame, **derived_cols: Column) -> DataFrame:
    """Pack all columns into the ``row`` struct to avoid name collisions with temporary columns."""
    aliased_cols = [column.alias(name) for name, column in derived_cols.items()]
    return df.select(F.struct("*").alias("row"), *aliased_cols)


def unpack_columns(df: DataFrame, **output_cols: Column) -> DataFrame:
    """Restore the packed columns and add ``output_cols``, overwriting columns of the same name."""
    original_cols = {
        name: F.col("row")[name] for name in df.schema["row"].dataType.names
    }
    named_cols = [*original_cols.items(), *output_cols.items()]
    return df.select(
        *{name.lower(): column.alias(name) for name, column in named_cols}.values()
    )


def checkpoint_and_free_shuffle(df: DataFrame) -> DataFrame:
    """Materialize ``df`` to shared storage and delete its shuffle files immediately.

    Spark otherwise keeps them until garbage collection, so they accumulate across operator steps.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
