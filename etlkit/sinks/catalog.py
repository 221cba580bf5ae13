"""Catalog management: tables, databases and cached views.

Names are bound with IDENTIFIER(:name) parameters rather than pasted into SQL
text, so a name cannot change the statement.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def drop_table(spark: SparkSession, name: str) -> None:
    """Drop the table if present; an external table's files stay."""
    spark.sql("DROP TABLE IF EXISTS IDENTIFIER(:t)", args={"t": name})


def truncate_table(spark: SparkSession, name: str) -> None:
    """Remove all rows, keep the schema.  Spark refuses external tables."""
    spark.sql("TRUNCATE TABLE IDENTIFIER(:t)", args={"t": name})


def table_exists(spark: SparkSession, name: str) -> bool:
    return spark.catalog.tableExists(name)


def count_rows(spark: SparkSession, name: str) -> int:
    return spark.table(name).count()


def is_partitioned(spark: SparkSession, name: str) -> bool:
    return any(c.isPartition for c in spark.catalog.listColumns(name))


def rename_table(spark: SparkSession, old: str, new: str) -> bool:
    """Rename; False when `old` does not exist.  A partitioned table's
    partitions are recovered after the rename, because the catalog keeps the
    old partition locations while the files move."""
    if not table_exists(spark, old):
        return False
    spark.sql("ALTER TABLE IDENTIFIER(:o) RENAME TO IDENTIFIER(:n)", args={"o": old, "n": new})
    if is_partitioned(spark, new):
        spark.catalog.recoverPartitions(new)
    return True


def create_database(spark: SparkSession, name: str, location: str | None = None) -> None:
    """Create the database if absent, optionally at a given folder."""
    if location is None:
        spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:d)", args={"d": name})
    else:
        spark.sql(
            "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:d) LOCATION :loc",
            args={"d": name, "loc": location},
        )


def use_database(spark: SparkSession, name: str) -> None:
    spark.catalog.setCurrentDatabase(name)


def current_database(spark: SparkSession) -> str:
    return spark.catalog.currentDatabase()


def list_tables(spark: SparkSession, database: str, include_views: bool = False) -> list[str]:
    """Table names of a database; temporary views only when asked for."""
    tables = spark.catalog.listTables(database)
    return [t.name for t in tables if include_views or not t.isTemporary]


def list_databases(spark: SparkSession) -> list[str]:
    return [d.name for d in spark.catalog.listDatabases()]


def drop_database(spark: SparkSession, name: str, cascade: bool = False) -> None:
    """Drop if present; without cascade Spark refuses a non-empty database."""
    mode = "CASCADE" if cascade else "RESTRICT"
    spark.sql(f"DROP DATABASE IF EXISTS IDENTIFIER(:d) {mode}", args={"d": name})


def cache_and_register(df: DataFrame, name: str, global_view: bool = False) -> DataFrame:
    """Persist to memory and disk (lazily) and create or replace a view.

    A session view is read as `name`, a global view as `global_temp.name`
    from any session of the application.  The persisted frame is returned so
    the caller can unpersist it."""
    cached = df.persist(StorageLevel.MEMORY_AND_DISK)
    if global_view:
        cached.createOrReplaceGlobalTempView(name)
    else:
        cached.createOrReplaceTempView(name)
    return cached
