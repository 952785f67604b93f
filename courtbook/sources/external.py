"""External Parquet tables in Spark's catalog. The catalog does not manage their data files."""

from pyspark.sql import SparkSession
from pyspark.sql.types import StructField, StructType

from courtbook.runtime import files


def register_external_table(
    spark: SparkSession,
    name: str,
    location: str,
    schema: StructType,
    description: str = "",
) -> None:
    """Register an external table at ``location``, replacing any external table of the same name.

    A managed table is never replaced, as dropping it would delete its data.
    """
    if spark.catalog.tableExists(name):
        if spark.catalog.getTable(name).tableType != "EXTERNAL":
            raise ValueError(f"{name} exists and is not an external table")
        spark.sql(f"DROP TABLE {name}")
    spark.catalog.createTable(
        name, files.qualify_path(spark, location), "parquet", schema, description
    )


def update_table_location(
    spark: SparkSession, name: str, location: str, schema: StructType
) -> None:
    """Point a table at a sibling directory, preserving its table and column comments.

    This is a single ALTER TABLE, unless the schema has changed and the table must be recreated.
    Does nothing if the table is not in this catalog, or if its name now refers to data outside the
    parent directory of ``location``.
    """
    if not spark.catalog.tableExists(name):
        return
    location = files.qualify_path(spark, location)
    details = {
        row[0]: row[1] for row in spark.sql(f"DESCRIBE EXTENDED {name}").collect()
    }
    if "Location" not in details or _get_parent_path(
        spark, details["Location"]
    ) != _get_parent_path(spark, location):
        return
    current_schema = spark.table(name).schema
    if current_schema.simpleString() == schema.simpleString():
        spark.sql(f"ALTER TABLE {name} SET LOCATION {quote_sql_string(location)}")
        return
    metadata = {field.name: field.metadata for field in current_schema}
    fields = [
        StructField(field.name, field.dataType, True, metadata.get(field.name))
        for field in schema
    ]
    register_external_table(
        spark, name, location, StructType(fields), details.get("Comment", "")
    )


def quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _get_parent_path(spark: SparkSession, path: str) -> str:
    return files.qualify_path(spark, path).rpartition("/")[0]
