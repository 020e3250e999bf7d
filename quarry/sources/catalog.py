"""Catalog tables and text sinks: create, replace, drop and write jobs' results.

Parquet-backed catalog tables stand in for keyed tables. A table change never rewrites a table
in place while reading it: results go to a new table or a named destination, and Spark's file
writers commit them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def _quote(name: str) -> str:
    return ".".join(f"`{part}`" for part in name.split("."))


def create_table_if_missing(
    spark: SparkSession, namespace: str, table: str, ddl_columns: str, location: str | None = None
) -> DataFrame:
    """Create ``namespace`` and ``namespace.table`` when missing; leave existing ones as they are.

    Returns the catalog's view of the table: ``namespace, table, created`` where ``created``
    tells whether this call made it.
    """
    existed = spark.catalog.databaseExists(namespace) and spark.catalog.tableExists(
        f"{namespace}.{table}"
    )
    ns_clause = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{ns_clause}")
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({ddl_columns}) USING parquet"
    )
    return spark.createDataFrame(
        [(namespace, table, not existed)], "namespace string, table string, created boolean"
    )


def drop_table_and_empty_namespace(spark: SparkSession, namespace: str, table: str) -> DataFrame:
    """Drop ``namespace.table`` if present, then the namespace if that left it empty.

    Returns ``namespace, table, table_dropped, namespace_dropped``.
    """
    if not spark.catalog.databaseExists(namespace):
        return spark.createDataFrame(
            [(namespace, table, False, False)],
            "namespace string, table string, table_dropped boolean, namespace_dropped boolean",
        )
    existed = spark.catalog.tableExists(f"{namespace}.{table}")
    spark.sql(f"DROP TABLE IF EXISTS `{namespace}`.`{table}`")
    ns_dropped = False
    if not spark.catalog.listTables(namespace):
        # Without CASCADE this refuses to drop a namespace that still holds something.
        spark.sql(f"DROP DATABASE `{namespace}`")
        ns_dropped = True
    return spark.createDataFrame(
        [(namespace, table, existed, ns_dropped)],
        "namespace string, table string, table_dropped boolean, namespace_dropped boolean",
    )


def create_table_as(df: DataFrame, name: str) -> DataFrame:
    """Create table ``name`` from ``df``'s own schema and rows; fail if it already exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def replace_table(df: DataFrame, name: str) -> DataFrame:
    """Replace table ``name`` (creating it when missing) with ``df``; return it read back."""
    df.write.mode("overwrite").format("parquet").saveAsTable(name)
    return df.sparkSession.table(name)


def write_text_lines(df: DataFrame, column: str, folder: str) -> None:
    """Write one line per row from string ``column`` as part files; fail if ``folder`` exists."""
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(folder)


def write_key_value_text(df: DataFrame, key: str, value: str, folder: str) -> None:
    """Write ``key:value`` lines as text part files, as the reporting jobs publish them."""
    lines = df.select(F.concat_ws(":", F.col(key), F.col(value).cast("string")).alias("value"))
    lines.write.mode("errorifexists").text(folder)
