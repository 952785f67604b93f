"""Batch and streaming readers for raw tables, using their declared schemas."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from courtbook.runtime import files
from courtbook.runtime.session import run_concurrently
from courtbook.sources import external
from courtbook.sources.schemas import SCHEMAS
from courtbook.sources.stored import StoredTable

# By default a stream skips files more than a week older than the latest file it has seen.
_MAX_FILE_AGE = "36500d"

# Cache of validated (path, modification time) pairs, since reading a schema triggers a Spark job.
_VALIDATED_TABLES: set[tuple[str, int]] = set()


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` (a file or a folder), falling back to the table loaded from CSV."""
    parquet_path = _parquet_path(source_dir, name)
    if files.exists(spark, parquet_path):
        _validate_columns(spark, parquet_path, name)
        return spark.read.schema(SCHEMAS[name]).parquet(parquet_path)
    return StoredTable(spark, f"{source_dir}/{name}").read().to(SCHEMAS[name])


def load_tables(
    spark: SparkSession, raw_dir: str, source_dfs: Mapping[str, DataFrame]
) -> None:
    """Write raw tables to ``raw_dir``, overwriting any previous load."""
    for name in source_dfs:
        if files.exists(spark, _parquet_path(raw_dir, name)):
            raise ValueError(
                f"{_parquet_path(raw_dir, name)} would be read instead of the load"
            )
    tables = {name: StoredTable(spark, f"{raw_dir}/{name}") for name in source_dfs}
    run_concurrently(
        spark, [partial(tables[name].replace, source_dfs[name]) for name in tables]
    )


def register_table(
    spark: SparkSession, source_dir: str, name: str, database: str
) -> None:
    """Register the data that ``read_table`` reads in a catalog database, with its declared schema."""
    schema = read_table(spark, source_dir, name).schema
    parquet_path = _parquet_path(source_dir, name)
    if files.exists(spark, parquet_path):
        external.register_external_table(
            spark, f"{database}.{name}", parquet_path, schema
        )
    else:
        StoredTable(spark, f"{source_dir}/{name}").register(
            f"{database}.{name}", schema
        )


def stream_table(
    spark: SparkSession, source_dir: str, name: str, files_per_batch: int
) -> DataFrame:
    """Read the Parquet files that arrive in ``<name>.parquet`` as a stream."""
    parquet_path = _parquet_path(source_dir, name)
    if files.exists(spark, parquet_path):
        _validate_columns(spark, parquet_path, name)
    elif StoredTable(spark, f"{source_dir}/{name}").exists():
        raise ValueError(
            f"{name} was loaded from CSV, and each load replaces it whole. "
            f"A stream needs Parquet files that arrive in {parquet_path}"
        )
    # Spark's file source requires a directory unless it is given a glob. This glob matches
    # exactly one path, so a single file works as well.
    pattern = f"{source_dir}/{{{name}}}.parquet"
    reader = spark.readStream.schema(SCHEMAS[name])
    return reader.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge=_MAX_FILE_AGE
    ).parquet(pattern)


def validate_source_columns(
    spark: SparkSession, source_dir: str, names: Iterable[str]
) -> None:
    """Validate the tables' columns concurrently, so that a build fails before writing anything."""
    run_concurrently(
        spark, [partial(read_table, spark, source_dir, name) for name in names]
    )


def _validate_columns(spark: SparkSession, path: str, name: str) -> None:
    """Raise if a Parquet table lacks a declared column, which Spark would read as all nulls."""
    cache_key = path, files.get_modification_time(spark, path)
    if cache_key in _VALIDATED_TABLES:
        return
    try:
        actual_columns = {column.lower() for column in spark.read.parquet(path).columns}
    except AnalysisException as error:
        # A folder with no files yet has no schema to validate.
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            return
        raise
    if missing := [
        f"{name}.{column}"
        for column in SCHEMAS[name].names
        if column not in actual_columns
    ]:
        raise ValueError(
            f"Declared columns are missing from {path}: {', '.join(missing)}"
        )
    _VALIDATED_TABLES.add(cache_key)


def _parquet_path(source_dir: str, name: str) -> str:
    return f"{source_dir}/{name}.parquet"
