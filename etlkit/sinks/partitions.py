"""Replace and merge whole partitions of a catalog table.

New files are written to a folder of their own, and then the catalog points the
partition to that folder, in one change.  Until then the old rows are read, and
from then on the new ones; a job that stops in between leaves the table as it
was.  Old files stay where they are, so that running queries can finish; they go
with the table.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TARGET_BYTES = 128 << 20
_SIMPLE = re.compile(r"[A-Za-z0-9._-]+")


def table_location(spark: SparkSession, table: str) -> str:
    rows = spark.sql("DESCRIBE TABLE EXTENDED IDENTIFIER(:t)", args={"t": table}).where("col_name = 'Location'")
    return rows.first()["data_type"]


def replace_partitions(rows: DataFrame, table: str, column: str) -> list:
    """Make `rows` the content of all partitions of a Parquet table that they
    have values of; other partitions stay.  `column` is the table's one
    partition column, with values of letters, digits, '.', '_' and '-'.
    Returns the values."""
    spark = rows.sparkSession
    folder = f"{table_location(spark, table)}/_parts-{uuid.uuid4().hex[:12]}"
    columns = [c for c in spark.table(table).columns if c != column]
    rows.select(*columns, column).write.partitionBy(column).parquet(folder)
    kind = rows.schema[column].dataType.simpleString()
    written = spark.read.schema(f"{column} {kind}").option("basePath", folder).parquet(folder)
    values = sorted(r[0] for r in written.distinct().collect())  # one per partition
    for value in values:
        if not _SIMPLE.fullmatch(str(value)):
            raise ValueError(f"partition value {value!r} has characters that folder names escape")
        place = f"PARTITION ({column} = '{value}')"
        args = {"t": table}
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) ADD IF NOT EXISTS {place} LOCATION '{folder}/{column}={value}'", args=args)
        spark.sql(f"ALTER TABLE IDENTIFIER(:t) {place} SET LOCATION '{folder}/{column}={value}'", args=args)
    spark.catalog.refreshTable(table)
    return values


def partition_files(spark: SparkSession, table: str, column: str, small: int = TARGET_BYTES // 2) -> dict:
    """Per partition value: its rows, files, bytes and files below `small` bytes.
    Reads file footers and row counts only."""
    files = spark.table(table).groupBy(column, F.col("_metadata.file_path").alias("path")).agg(
        F.count(F.lit(1)).alias("n"), F.max("_metadata.file_size").alias("bytes"))
    found = files.groupBy(column).agg(
        F.sum("n").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("bytes").alias("bytes"),
        F.count_if(F.col("bytes") < small).alias("small"))
    return {r[column]: r for r in found.collect()}


def _files_wanted(found: Mapping, target_bytes: int) -> dict:
    """How many files each partition that is worth a merge should have."""
    wanted = {value: max(1, round(r["bytes"] / target_bytes)) for value, r in found.items()}
    return {value: n for value, n in wanted.items()
            if n < found[value]["files"] and (n == 1 or found[value]["small"] > 1)}


def merge_small_files(spark: SparkSession, table: str, column: str, target_bytes: int = TARGET_BYTES) -> DataFrame:
    """Merge the small files of each partition of a Parquet table into files of
    about `target_bytes`; a partition with less than that ends as one file.

    Partitions without small files are left alone, so a second run rewrites
    nothing.  Returns `column`, row_count, files_before and files_after."""
    before = partition_files(spark, table, column, target_bytes // 2)
    wanted = _files_wanted(before, target_bytes)
    if wanted:
        starts, total = [], 0
        for value, n in wanted.items():
            starts.append((value, total, n))
            total += n
        rows = spark.table(table)
        kind = rows.schema[column].dataType.simpleString()
        places = spark.createDataFrame(starts, f"_value {kind}, _first INT, _files INT")
        own = [c for c in rows.columns if c != column]
        # Every row names its file; equal rows the same one, so a repeated task writes what it wrote before.
        file = F.col("_first") + F.pmod(F.xxhash64(*own), F.col("_files")).cast("int")
        placed = rows.where(F.col(column).isin(list(wanted))).join(places, F.col(column) == F.col("_value"))
        replace_partitions(placed.repartitionById(total, file).select(*rows.columns), table, column)
    after = partition_files(spark, table, column)
    report = [(v, r["row_count"], before[v]["files"], r["files"]) for v, r in sorted(after.items())]
    kind = spark.table(table).schema[column].dataType.simpleString()
    return spark.createDataFrame(report, f"{column} {kind}, row_count BIGINT, files_before BIGINT, files_after BIGINT")
