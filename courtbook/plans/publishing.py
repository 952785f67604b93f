"""Publish the warehouse to the Spark catalog for SQL-only consumers.

Staging models are views over the raw tables, so they reflect a load as soon as it is written.
Lookups and marts are external tables, each pointing to the single folder with its current data.
"""

import re
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from courtbook.plans.build import build_warehouse, count_rows, load_stored_weights
from courtbook.plans.dependencies import INPUTS, MART_INPUTS
from courtbook.plans.descriptions import COLUMN_DESCRIPTIONS, MODEL_DESCRIPTIONS
from courtbook.runtime.scratch import materialize
from courtbook.runtime.session import run_concurrently
from courtbook.sources.csv_files import require_valid_corrections
from courtbook.sources.external import quote_sql_string
from courtbook.sources.schemas import CORRECTION_SCHEMAS, SOURCE_SCHEMAS
from courtbook.sources.tables import load_tables, read_table, register_table
from courtbook.sources.warehouse import Warehouse
from courtbook.staging.layer import STAGING_VIEWS
from courtbook.staging.views import build_view_query

DATABASE = "courtbook"

_TABLES = (*CORRECTION_SCHEMAS, *MART_INPUTS)
_DICTIONARY_SCHEMA = (
    "model string, column_name string, position bigint, data_type string, materialized string, "
    "model_description string, column_description string"
)


def publish_catalog(
    spark: SparkSession, source_dir: str, warehouse_dir: str, database: str = DATABASE
) -> DataFrame:
    """Publish a built warehouse to a catalog database as views and tables with comments.

    The underlying raw tables are registered in ``<database>_raw``. This only needs to run once: any
    job on the same catalog that loads a raw table or writes a mart also updates its entry. Returns
    the output of ``describe_catalog``.
    """
    if not re.fullmatch(r"\w+", database, re.ASCII):
        raise ValueError(
            f"A database name may hold only letters, digits and '_': {database!r}"
        )
    warehouse = Warehouse(spark, warehouse_dir)
    raw_database = f"{database}_raw"
    warehouse.require(_TABLES)

    def publish_table(model: str) -> None:
        table = warehouse.table(model)
        schema = StructType(
            [_add_column_comment(field) for field in table.read().schema]
        )
        table.register(f"{database}.{model}", schema, MODEL_DESCRIPTIONS[model])

    def publish_view(model: str) -> None:
        query = build_view_query(model, raw_database, database)
        columns_ddl = ", ".join(map(_view_column_ddl, spark.sql(query).columns))
        spark.sql(
            f"CREATE OR REPLACE VIEW {database}.{model} ({columns_ddl}) "
            f"COMMENT {quote_sql_string(MODEL_DESCRIPTIONS[model])} AS {query}"
        )

    for name in (database, raw_database):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    publish_source = partial(register_table, spark, source_dir, database=raw_database)
    run_concurrently(spark, [partial(publish_source, name) for name in SOURCE_SCHEMAS])
    run_concurrently(spark, [partial(publish_table, model) for model in _TABLES])
    run_concurrently(spark, [partial(publish_view, model) for model in STAGING_VIEWS])
    return describe_catalog(spark, database)


def describe_catalog(spark: SparkSession, database: str = DATABASE) -> DataFrame:
    """List every published column with its type and descriptions, as read from a new session."""
    new_session, rows = spark.newSession(), []
    for model in MODEL_DESCRIPTIONS:
        table = new_session.catalog.getTable(f"{database}.{model}")
        table_type = "view" if table.tableType == "VIEW" else "table"
        for position, field in enumerate(
            new_session.table(f"{database}.{model}").schema, start=1
        ):
            column_info = model, field.name, position, field.dataType.simpleString()
            rows.append(
                (
                    *column_info,
                    table_type,
                    table.description,
                    field.metadata.get("comment"),
                )
            )
    return spark.createDataFrame(rows, _DICTIONARY_SCHEMA)


def reload_warehouse(
    spark: SparkSession,
    delivery_dir: str,
    raw_dir: str,
    warehouse_dir: str,
    database: str = DATABASE,
) -> DataFrame:
    """Load a full Parquet delivery into a published warehouse, rebuild it, and report row counts.

    Returns the output of ``describe_catalog`` plus two counts, both queried through the catalog in
    a new session. ``rows_before_rebuild`` is taken between the load and the rebuild, when views are
    current but tables are stale. ``row_count`` is taken after the rebuild. Marts keep their
    existing weights. Nothing is loaded unless all tables and correction lists are valid.
    """
    if not spark.catalog.databaseExists(database):
        raise ValueError(
            f"The catalog has no database {database}. Run publish_catalog first"
        )
    weights = load_stored_weights(Warehouse(spark, warehouse_dir))
    input_dfs = {name: read_table(spark, delivery_dir, name) for name in INPUTS}
    require_valid_corrections({name: input_dfs[name] for name in CORRECTION_SCHEMAS})
    load_tables(spark, raw_dir, input_dfs)
    counts_before = _count_published_rows(spark, database).toDF(
        "model", "rows_before_rebuild"
    )
    build_warehouse(spark, raw_dir, warehouse_dir, **weights)
    counts_after = _count_published_rows(spark, database)
    catalog_df = describe_catalog(spark, database)
    *metadata_cols, model_description_col, column_description_col = catalog_df.columns
    report_df = (
        catalog_df.join(counts_before, "model", "left")
        .join(counts_after, "model", "left")
        .fillna(0)
    )
    return report_df.select(
        *metadata_cols,
        "rows_before_rebuild",
        "row_count",
        model_description_col,
        column_description_col,
    )


def _count_published_rows(spark: SparkSession, database: str) -> DataFrame:
    new_session = spark.newSession()
    models = {
        model: new_session.table(f"{database}.{model}") for model in MODEL_DESCRIPTIONS
    }
    return materialize(count_rows(models))


def _add_column_comment(field: StructField) -> StructField:
    description = COLUMN_DESCRIPTIONS.get(field.name)
    return StructField(
        field.name, field.dataType, True, description and {"comment": description}
    )


def _view_column_ddl(name: str) -> str:
    description = COLUMN_DESCRIPTIONS.get(name)
    return (
        f"`{name}` COMMENT {quote_sql_string(description)}"
        if description
        else f"`{name}`"
    )
