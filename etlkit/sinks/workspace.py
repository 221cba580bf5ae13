"""A job's own database and folders under the session's shared work folder."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import SparkSession

from etlkit.session import fresh_folder, fresh_name
from etlkit.sinks.catalog import create_database


@dataclass(frozen=True)
class Workspace:
    """A database located in `folder`, plus sub-folders for external tables,
    checkpoints and state.  Tables are named `database.table`."""

    spark: SparkSession
    folder: str
    database: str

    def table(self, name: str) -> str:
        return f"{self.database}.{name}"

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}"


def open_workspace(spark: SparkSession, label: str, folder: str | None = None) -> Workspace:
    """Create a uniquely named database under `folder` (by default a new folder
    under the shared work folder)."""
    folder = folder or fresh_folder(spark, label)
    database = fresh_name(label)
    create_database(spark, database, f"{folder}/warehouse")
    return Workspace(spark, folder, database)
